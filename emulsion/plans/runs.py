"""Jobs with side effects: fetching, writing files, saving tables, and the two resumable runs.

The harvest and the download run follow one rule for every step that touches the outside
world: decide the work from tables, **write the work list first**, fetch, write the fetched
rows once, and branch only from what was written.

Both work on a catalogue folder on shared storage and extend what earlier runs left there:
``images``, ``action_log``, the stored fetches and the files.  A run that was stopped anywhere
is resumed by starting it again on the same folder; what is already fetched is not fetched
again.  The working tables of each run lie under ``runs``, one partition for each run.

The fetch step takes either a fetcher callable (real HTTP, see ``emulsion.sources.fetch``)
or a table of stored fetches to replay: page snapshots for the harvest, a mirror of asset
bodies keyed by URL for downloads.  The replay answers the same questions offline.

Write order in a harvest: records, then item log rows, then page log rows.  Records already in
the catalogue are left out before the append, so a rerun after a crash between two writes
adds nothing twice.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.operators import downloads as dlops
from emulsion.operators import files as fileops
from emulsion.operators import harvest as hv
from emulsion.operators.ledger import DOWNLOAD, FAILURE, PAGE_PROCESS, SUCCESS
from emulsion.session import scratch_path
from emulsion.sources import fetch as fx
from emulsion.sources.files import copy_files, list_files, save_table, write_files
from emulsion.sources.pages import decoded_pages, latest_snapshots
from emulsion.sources.tables import SCHEMAS, Tables, read_or_empty

DOWNLOAD_FOLDER = "IMAGES/DOWNLOAD"
BACKUP_FOLDER = "IMAGES/BACKUP"
# Assets whose planned path another URL's file already has, each in a folder named for its URL.
FURTHER_FOLDER = "IMAGES/FURTHER"
PAGE_COLUMNS = ["url", "fetched_at", "http_status", "html", "error"]


def _written(df: DataFrame, path: str, mode: str = "append") -> DataFrame:
    save_table(df, path, mode)
    return df.sparkSession.read.parquet(path)


# ----------------------------------------------------------------------------------------
# Fetching


def fetch_page_rows(urls: DataFrame, fetcher=None, stored: DataFrame | None = None,
                    delay_s: float = 1.0) -> DataFrame:
    """Page fetches ``(url, fetched_at, http_status, html, error)`` for distinct ``urls``.

    With a fetcher, each host is fetched politely over HTTP.  Without one, the latest fetch of
    each URL in ``stored`` is replayed and URLs with none are left out.
    """
    wanted = urls.select("url").distinct()
    if fetcher is not None:
        return fx.as_page(fx.fetch_urls(wanted, fetcher, delay_s=delay_s)).select(*PAGE_COLUMNS)
    return latest_snapshots(stored.join(wanted, "url", "left_semi")).select(*PAGE_COLUMNS)


def fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """The listing pages of the valid searches and the item pages they link to, as page table
    rows; the stored fetches are replayed."""
    t = Tables(spark, root)
    frontier, _ = hv.page_frontier(t.searches)
    items = hv.with_item_urls(hv.listing_links(frontier, hv.read_pages(t.page_snapshots)))
    urls = frontier.select("url").union(items.select("item_url"))
    return fetch_page_rows(urls, stored=t.page_snapshots)


def fetch_asset_rows(plan: DataFrame, fetcher=None, mirror: DataFrame | None = None,
                     delay_s: float = 1.0) -> DataFrame:
    """Asset fetches for a plan ``(class, source, id, url, path, ...)``: plan columns plus
    ``fetched_at, http_status, body, error, ok``.  Error bodies are failures and keep no
    bytes.  Without a fetcher the plan is answered from ``mirror``, a table of stored
    fetches ``(url, fetched_at, http_status, body, error)`` joined on the URL; planned
    assets the mirror lacks are left out (they were not attempted)."""
    if fetcher is not None:
        fetched = fx.fetch_urls(plan, fetcher, delay_s=delay_s)
    else:
        fetched = plan.join(mirror.select("url", "fetched_at", "http_status", "body", "error"), "url")
    return fx.asset_outcome(fetched)


def fetch_assets(spark: SparkSession, root: str) -> DataFrame:
    """Fetch the bytes of each planned asset, recording failures instead of error bodies; the
    stored fetches are replayed."""
    t = Tables(spark, root)
    plan, _ = dlops.plan_downloads(t.images, t.action_log, t.medium_rules, t.classes)
    fetched = fetch_asset_rows(plan, mirror=fx.stored_assets(t.asset_fetches))
    return fetched.select("class", "source", "id", "url", "path", "http_status", "ok", "error",
                          F.length("body").cast("long").alias("bytes"))


# ----------------------------------------------------------------------------------------
# Files and tables


def write_assets(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the stored downloaded asset files into class folders under ``out_root``
    (overwriting), returning the outcome of each write."""
    files = fileops.downloaded_files(Tables(spark, root).image_files, Tables(spark, root).classes)
    out = out_root or scratch_path(spark, "assets")
    rel = F.concat_ws("/", F.col("class"), F.col("name"))
    written = write_files(files.select(rel.alias("path"), "content"), out)
    return _written(written, os.path.join(out, "_writes.parquet"), "fail")


def save_images(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Save the image records to a named table in each mode: fail-if-present creates it,
    replace swaps it whole, append adds the rows again.  Returns the final table."""
    images = Tables(spark, root).images
    path = os.path.join(out_root or scratch_path(spark, "tables"), "images.parquet")
    save_table(images, path, "fail")
    save_table(images, path, "replace")
    save_table(images, path, "append")
    return spark.read.schema(SCHEMAS["images"]).parquet(path)


# ----------------------------------------------------------------------------------------
# Harvest


def _now() -> str:
    return datetime.now().isoformat(" ", "seconds")


class Run:
    """One run over the catalogue folder ``root``: its own tables, and those it extends."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.part = f"run={datetime.now():%Y%m%d-%H%M%S-%f}"

    def at(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as this run's part of the table ``name``, read back."""
        path = os.path.join(self.at(name), self.part)
        save_table(df, path, "fail")
        return self.spark.read.schema(df.schema).parquet(path)

    def kept(self, name: str, schema) -> DataFrame:
        """What all runs have left in the table ``name``."""
        rows = read_or_empty(self.spark, self.at(name), schema)
        return rows.drop("run")

    def extended(self, given: DataFrame, name: str) -> DataFrame:
        return given.unionByName(self.kept(name, SCHEMAS[name]))


def _newest(pages: DataFrame, fetched: DataFrame) -> DataFrame:
    """Read pages brought up to date with those of later fetches."""
    both = pages.unionByName(fetched)
    value = F.struct(*[c for c in both.columns if c != "url"])
    return both.groupBy("url").agg(F.max_by(value, F.struct("fetched_at", "good")).alias("p")).select("url", "p.*")


def harvest_run(t: Tables, out_root: str, run_ts: str | None = None, fetcher=None, delay_s: float = 1.0) -> DataFrame:
    """Harvest what the catalogue folder ``out_root`` and the tables ``t`` don't hold yet;
    returns the log rows it appended.

    The folder's ``page_snapshots``, ``images`` and ``action_log`` are read together with the
    tables of ``t`` and extended.  Every attempt gets a log row, failed listing pages included.
    """
    run = Run(t.spark, out_root)
    log = run.extended(t.action_log, "action_log")
    frontier, _ = hv.page_frontier(t.searches)
    hints = hv.search_hints(t.searches, t.classes)

    def fetch(urls: DataFrame, name: str) -> DataFrame:
        """The pages at ``urls``, of which those already in the folder are not fetched again."""
        new = urls.select("url").join(run.kept("page_snapshots", SCHEMAS["page_snapshots"]), "url", "left_anti")
        rows = fetch_page_rows(new, fetcher, t.page_snapshots, delay_s)
        path = os.path.join(run.at("page_snapshots"), f"{run.part}-{name}")
        save_table(rows, path, "fail")
        return hv.read_pages(t.spark.read.schema(SCHEMAS["page_snapshots"]).parquet(path))

    # 1. the work list, written before anything is fetched
    known = run.write(hv.read_pages(run.extended(t.page_snapshots, "page_snapshots")), "runs/pages")
    work = run.write(hv.work_list(frontier, hv.listing_links(frontier, known), log), "runs/work_list")

    # 2. its listing pages, the item links on them and the items to process
    known = run.write(_newest(known, fetch(work.where(F.col("kind") == "listing"), "listing")), "runs/listed_pages")
    links = run.write(hv.listing_links(frontier, known), "runs/links")
    todo = run.write(hv.unprocessed_links(hv.claimed_links(links), log), "runs/todo")
    items = hv.with_item_urls(todo).select(F.col("item_url").alias("url"))
    known = run.write(_newest(known, fetch(items, "items")), "runs/all_pages")

    # 3. records that the catalogue lacks
    records = hv.item_records(todo, known, hints)
    save_table(run.write(hv.new_records(records, run.extended(t.images, "images")), "runs/records"), run.at("images"), "append")

    # 4. item log rows, then page log rows
    rows = run.write(hv.run_log_rows(hv.work_list(frontier, links, log), known, run_ts or _now(), failed_pages=True),
                     "runs/log_rows")
    save_table(rows.where(F.col("action") != PAGE_PROCESS), run.at("action_log"), "append")
    save_table(rows.where(F.col("action") == PAGE_PROCESS), run.at("action_log"), "append")
    return rows


def harvest_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Run a harvest over the stored searches and pages into a fresh output folder and
    return the log rows it appended."""
    return harvest_run(Tables(spark, root), scratch_path(spark, "harvest"))


def continue_harvest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Carry on a stopped harvest from its images, log and stored pages until no stored page is
    left to process; returns the images table it ends with.  New rows go to ``out_root``."""
    t = Tables(spark, root)
    out = out_root or scratch_path(spark, "harvest")
    harvest_run(t, out)
    return Run(spark, out).extended(t.images, "images")


def import_raw_pages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Read raw page responses as text by their character set and append them to the page store
    ``store``, skipping fetches it already holds; returns the store's rows of these responses."""
    responses = Tables(spark, root).page_responses
    path = store or os.path.join(scratch_path(spark, "pages"), "page_snapshots.parquet")
    fetch = ["url", "fetched_at"]
    held = read_or_empty(spark, path, SCHEMAS["page_snapshots"]).select(*fetch)
    new = responses.join(held, fetch, "left_anti").dropDuplicates(fetch)
    save_table(decoded_pages(new).select(*PAGE_COLUMNS), path, "append")
    pages = spark.read.schema(SCHEMAS["page_snapshots"]).parquet(path)
    return pages.join(responses.select(*fetch), fetch, "left_semi").select("url", "fetched_at", "http_status", "html", "error")


# ----------------------------------------------------------------------------------------
# Acquisition


WRITES = "path string, bytes long, outcome string, error string, url string, planned string"
FETCHED = ("class string, source string, id string, url string, path string, ok boolean, error string, body binary, "
           "length long, sha256 string")


def extended_log(t: Tables, out_root: str) -> DataFrame:
    """The action log of ``t`` with the rows that runs in the folder ``out_root`` appended."""
    return Run(t.spark, out_root).extended(t.action_log, "action_log")


def placed_files(fetched: DataFrame, writes: DataFrame) -> DataFrame:
    """Where each fetched asset ``(url, path, body)`` is saved: ``(url, planned, path, content)``.

    Several URLs of one catalogue item plan the same path.  It belongs to the URL whose file is there
    from an earlier run (``writes``), else to the smallest one; the others keep theirs in a folder of
    their own, so no file replaces another."""
    claims = writes.where("outcome = 'written'").select("url", "planned", "path", F.lit(0).alias("turn")).unionByName(
        fetched.select("url", F.col("path").alias("planned"), F.concat(F.lit(DOWNLOAD_FOLDER + "/"), "path").alias("path"), F.lit(1).alias("turn")))
    claims = claims.where(F.col("path") == F.concat(F.lit(DOWNLOAD_FOLDER + "/"), "planned"))
    owners = claims.groupBy("planned").agg(F.min_by("url", F.struct("turn", "url")).alias("owner"))
    folder = F.when(F.col("url") == F.col("owner"), F.lit(DOWNLOAD_FOLDER)).otherwise(F.concat(F.lit(FURTHER_FOLDER + "/"), F.sha2("url", 256)))
    return fetched.withColumnRenamed("path", "planned").join(owners, "planned").select(
        "url", "planned", F.concat_ws("/", folder, "planned").alias("path"), F.col("body").alias("content"))


def acquire_run(t: Tables, out_root: str, n: int = dlops.DEFAULT_QUOTA, run_ts: str | None = None,
                fetcher=None, mirror: DataFrame | None = None, plan: DataFrame | None = None,
                delay_s: float = 1.0) -> DataFrame:
    """Download what the catalogue folder ``out_root`` lacks; returns the log rows it appended.

    Assets go to ``files/IMAGES/DOWNLOAD/<class>/`` in the folder and are backed up under
    ``files/IMAGES/BACKUP/``; see ``placed_files`` for URLs that plan the same file.  The manifest is written before any fetch.  Bodies that a stopped
    run had fetched but not logged are taken from the folder.
    """
    run = Run(t.spark, out_root)
    if plan is None:
        plan, _ = dlops.plan_downloads(t.images, run.extended(t.action_log, "action_log"), t.medium_rules, t.classes, n)
    manifest = run.write(plan, "runs/manifest")

    earlier = run.kept("runs/fetched", FETCHED).join(manifest.select("url", "path"), ["url", "path"], "left_semi")
    missing = manifest.join(earlier.select("url"), "url", "left_anti")
    fetched = run.write(fetch_asset_rows(missing, fetcher, mirror, delay_s=delay_s)
                        .select("class", "source", "id", "url", "path", "ok", "error", "body",
                                F.length("body").cast("long").alias("length"), F.sha2("body", 256).alias("sha256")),
                        "runs/fetched")
    fetched = fetched.unionByName(earlier.select(*fetched.columns))

    files_root = os.path.join(out_root, "files")
    to_write = placed_files(fetched.where("ok"), run.kept("runs/writes", WRITES))
    writes = run.write(write_files(to_write, files_root, keep=("url", "planned")), "runs/writes")

    # back up before logging: existing backup names win, then the first class in config order
    listing = writes.where((F.col("outcome") == "written") & F.col("path").startswith(DOWNLOAD_FOLDER)).select("path")
    backups = list_files(t.spark, os.path.join(files_root, BACKUP_FOLDER))
    existing = backups.select(F.concat(F.lit(BACKUP_FOLDER + "/"), F.element_at(F.split("path", "/"), -1))
                              .alias("path"))
    plan_b = fileops.backup_plan(listing.unionByName(existing), t.classes, BACKUP_FOLDER)
    run.write(copy_files(plan_b, files_root), "runs/backups")

    written = writes.where(F.col("outcome") == "written").select("url", F.lit(True).alias("stored"))
    attempts = fetched.select("url").join(written, "url", "left").select(
        F.lit("").alias("source"), F.lit(DOWNLOAD).alias("action"),
        F.when(F.col("stored"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"), "url",
        F.date_format(F.lit(run_ts or _now()).cast("timestamp_ntz"), "dd/MM/yyyy HH:mm:ss").alias("date"))
    rows = run.write(attempts, "runs/download_log")
    save_table(rows, run.at("action_log"), "append")
    return rows


def acquire_assets(spark: SparkSession, root: str, out_root: str | None = None, run_ts: str | None = None) -> DataFrame:
    """Run a download over the stored fetches: files, backups and log; returns the log rows."""
    t = Tables(spark, root)
    return acquire_run(t, out_root or scratch_path(spark, "acquire"), run_ts=run_ts,
                       mirror=fx.stored_assets(t.asset_fetches))


def acquired_files(spark: SparkSession, out_root: str, log: DataFrame) -> DataFrame:
    """Per URL of the ``log`` rows one run appended: its owner and status, and the path, length
    and digest of the saved file."""
    fetched = read_or_empty(spark, os.path.join(out_root, "runs", "fetched.parquet"), f"{FETCHED}, run string")
    newest = fetched.groupBy("url").agg(F.max_by(F.struct("class", "source", "id", "path", "length", "sha256"), "run").alias("f"))
    rows = log.select("url", "status").join(newest, "url")
    saved = [F.when(F.col("status") == SUCCESS, F.col(f"f.{c}")).alias(c) for c in ("path", "length", "sha256")]
    return rows.select("url", "f.class", "f.source", "f.id", "status", *saved)


def download_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Run a download over the stored fetches and report each planned asset's outcome."""
    out = scratch_path(spark, "acquire")
    acquire_assets(spark, root, out)
    return run_outcomes(spark, out)


def run_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """Per asset of the latest download run in the folder ``out_root``: its class, path and
    outcome ('written', 'failed' with the reason, or 'not_attempted' when the run had no
    answer for it)."""
    def table(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(out_root, "runs", f"{name}.parquet"))

    manifest, writes = table("manifest"), table("writes")
    manifest = manifest.where(F.col("run") == manifest.agg(F.max("run")).scalar()).drop("run")
    writes = writes.where(F.col("run") == table("manifest").agg(F.max("run")).scalar())
    fetched = table("fetched").select("url", "path", "ok", "error")
    writes = writes.select("url", F.col("outcome").alias("write_outcome"), F.col("error").alias("write_error"))
    rows = manifest.join(fetched, ["url", "path"], "left").join(writes, "url", "left")
    outcome = (F.when(F.col("ok").isNull(), F.lit("not_attempted"))
               .when(F.col("write_outcome") == "written", F.lit("written"))
               .otherwise(F.lit("failed")))
    reason = F.when(F.col("ok") == F.lit(False), F.col("error")).otherwise(F.col("write_error"))
    return rows.select("class", "rank", "source", "id", "url", "path", outcome.alias("outcome"),
                       F.when(outcome == "failed", reason).alias("reason"))
