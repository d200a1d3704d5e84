"""Harvest jobs over the stored searches, page fetches and action log.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame.  Queries whose answer needs no HTML parsing also have DuckDB SQL (``*_SQL``)
over the same tables; the HTML-reading ones are tested against a plain Python reading
of the same pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.operators import harvest as hv
from emulsion.operators import layouts
from emulsion.operators.ledger import PAGE_PROCESS
from emulsion.plans.runs import Run
from emulsion.session import scratch_path
from emulsion.sources.files import save_table
from emulsion.sources.pages import latest_fetches, latest_snapshots
from emulsion.sources.tables import Tables

# run time written into the log rows of a run when the caller gives none
DEFAULT_RUN_TS = "2025-07-01 00:00:00"


class _Harvest:
    """The shared intermediate frames of one harvest over one table folder, and over what earlier runs
    left in the folder of ``run``."""

    def __init__(self, spark: SparkSession, root: str, run: Run | None = None):
        self.t = Tables(spark, root)
        self.run = run
        self.log = run.extended(self.t.action_log, "action_log") if run else self.t.action_log
        self.latest = hv.read_pages(self.t.page_snapshots)
        self.frontier, self.bad_searches = hv.page_frontier(self.t.searches)

    def links(self) -> DataFrame:
        return hv.listing_links(self.frontier, self.latest)

    def claimed(self) -> DataFrame:
        return hv.claimed_links(self.links())

    def unprocessed(self) -> DataFrame:
        return hv.unprocessed_links(self.claimed(), self.log)

    def hints(self) -> DataFrame:
        return hv.search_hints(self.t.searches, self.t.classes)

    def work_list(self) -> DataFrame:
        return hv.work_list(self.frontier, self.links(), self.log)

    def add_records(self) -> DataFrame:
        """Write the run's records and append those that are new to its ``images`` table."""
        records = self.run.write(hv.item_records(self.unprocessed(), self.latest, self.hints()), "runs/item_records")
        save_table(hv.new_records(records, self.run.extended(self.t.images, "images")), self.run.at("images"), "append")
        return records


def page_frontier(spark: SparkSession, root: str) -> DataFrame:
    """One listing-page URL per page number of each valid search, both ends inclusive."""
    return _Harvest(spark, root).frontier


PAGE_FRONTIER_SQL = """SELECT search_id, page::INTEGER AS page, prefix || page::VARCHAR AS url, source
FROM (SELECT search_id, source, prefix, unnest(range(first_page, last_page + 1)) AS page FROM searches
      WHERE first_page IS NOT NULL AND last_page IS NOT NULL AND first_page <= last_page)"""


def quarantined_searches(spark: SparkSession, root: str) -> DataFrame:
    """Searches set aside because a page bound is null."""
    return _Harvest(spark, root).bad_searches


QUARANTINED_SEARCHES_SQL = """SELECT search_id, source, prefix, first_page, last_page, 'null_page_bound' AS reason
FROM searches WHERE first_page IS NULL OR last_page IS NULL"""


def url_medium_hint(spark: SparkSession, root: str) -> DataFrame:
    """The class each search prefix names, which overrides the medium of its items."""
    return _Harvest(spark, root).hints()


URL_MEDIUM_HINT_SQL = """SELECT s.search_id, arg_max(c.class, c.config_pos) AS hint
FROM searches s LEFT JOIN classes c ON contains(upper(s.prefix), c.class) GROUP BY s.search_id"""


def ingest_page_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each URL's latest fetch when it is good; URLs whose latest fetch is bad are set aside."""
    latest = latest_snapshots(Tables(spark, root).page_snapshots)
    return latest.where("good").select("url", "fetched_at", "http_status", "html")


def quarantined_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """URLs whose latest fetch is bad, with its status, error and time."""
    latest = latest_fetches(Tables(spark, root).page_snapshots)
    return latest.where(~F.col("good")).select("url", "http_status", "error", "fetched_at")


_GOOD_SQL = "(http_status BETWEEN 200 AND 299 AND error IS NULL AND html IS NOT NULL)"

INGEST_PAGE_SNAPSHOTS_SQL = f"""WITH r AS (
  SELECT url, fetched_at, http_status, html, {_GOOD_SQL} AS good,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, {_GOOD_SQL} DESC,
                            coalesce(length(html), -1) DESC, sha256(html) DESC NULLS LAST) AS rn
  FROM page_snapshots)
SELECT url, fetched_at, http_status, html FROM r WHERE rn = 1 AND good"""

QUARANTINED_SNAPSHOTS_SQL = f"""WITH r AS (
  SELECT url, fetched_at, http_status, error, coalesce({_GOOD_SQL}, false) AS good,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, {_GOOD_SQL} DESC,
                            coalesce(length(html), -1) DESC, sha256(html) DESC NULLS LAST) AS rn
  FROM page_snapshots)
SELECT url, http_status, error, fetched_at FROM r WHERE rn = 1 AND NOT good"""


def item_id(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue ID of each stored item-page URL: the first digit run after a slash."""
    snaps = Tables(spark, root).page_snapshots.select("url").distinct()
    source = hv.item_page_profile(F.col("url"), hv.DEFAULT_PROFILES)
    items = snaps.where(source.isNotNull())
    return items.select("url", hv.profile_item_id(F.col("url"), source, hv.DEFAULT_PROFILES).alias("id"))


_ITEM_PREFIXES = [p.base_url + p.item_prefix if p.item_prefix.startswith("/") else p.item_prefix
                  for p in hv.DEFAULT_PROFILES]

ITEM_ID_SQL = ("SELECT url, nullif(regexp_extract(url, '/([0-9]+)', 1), '') AS id "
               "FROM (SELECT DISTINCT url FROM page_snapshots) WHERE "
               + " OR ".join(f"starts_with(url, '{p}')" for p in _ITEM_PREFIXES))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Item-page links on each stored listing page, by the site's link prefix."""
    return _Harvest(spark, root).links().select("search_id", "page", "listing_url", "link")


def distinct_links(spark: SparkSession, root: str) -> DataFrame:
    """Each item link once, claimed by the first listing page that shows it."""
    return _Harvest(spark, root).claimed().select("link", "search_id", "page", "listing_url")


def unprocessed_urls(spark: SparkSession, root: str) -> DataFrame:
    """Claimed item links the log has not seen (any status), with the claiming crawler."""
    return _Harvest(spark, root).unprocessed().select("link", "source")


def _item_pages(h: _Harvest) -> DataFrame:
    items = h.latest.where("good").select(F.col("url").alias("item_url"), "good", "tags")
    items = items.where(hv.item_page_profile(F.col("item_url"), hv.DEFAULT_PROFILES).isNotNull())
    return hv.parse_items(items)


def extract_formats(spark: SparkSession, root: str) -> DataFrame:
    """The dc.format texts of each good stored item page, and their comma-joined medium."""
    d = _item_pages(_Harvest(spark, root))
    return d.select(F.col("item_url").alias("url"), "formats", F.col("page_medium").alias("medium"))


def extract_asset_url(spark: SparkSession, root: str) -> DataFrame:
    """The master-image URL each good stored item page offers (null when none)."""
    d = _item_pages(_Harvest(spark, root))
    return d.select(F.col("item_url").alias("url"), "asset_url")


def effective_medium(spark: SparkSession, root: str) -> DataFrame:
    """Per claimed link with a good item page: the search hint, the page text and the result."""
    h = _Harvest(spark, root)
    return hv.effective_mediums(h.claimed(), h.latest, h.hints())


def item_records(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """New image records from stored item pages not yet processed.  Those that the catalogue lacks are
    appended to the ``images`` table under ``out_root``."""
    return _Harvest(spark, root, Run(spark, out_root or scratch_path(spark, "item-records"))).add_records()


def item_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Success or failure, with the reason, of each fetched unprocessed item link."""
    h = _Harvest(spark, root)
    return hv.item_outcomes(h.unprocessed(), h.latest).select("link", "status", "reason")


def page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per listing page: links claimed, skipped, succeeded, failed and not yet fetched."""
    h = _Harvest(spark, root)
    return hv.page_outcomes(h.frontier, h.latest, h.claimed(), h.t.action_log)


def resume_harvest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The work list a stopped harvest resumes with: unlogged listing pages and item links.  It is written
    under ``out_root``, where the fetching step reads it."""
    h = _Harvest(spark, root, Run(spark, out_root or scratch_path(spark, "resumed-harvest")))
    return h.run.write(h.work_list(), "runs/work_list")


def log_outcomes(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS, out_root: str | None = None) -> DataFrame:
    """The action-log rows of a run over the work list.  They are appended to the ``action_log`` under
    ``out_root`` once the run's records are in ``images`` there, item rows before page rows, so a
    run stopped in between is taken up again."""
    h = _Harvest(spark, root, Run(spark, out_root or scratch_path(spark, "logged-harvest")))
    h.latest = h.run.write(h.latest, "runs/pages")
    rows = h.run.write(hv.run_log_rows(h.work_list(), h.latest, run_ts), "runs/log_rows")
    h.add_records()
    for page_rows in (False, True):
        save_table(rows.where((F.col("action") == PAGE_PROCESS) == F.lit(page_rows)), h.run.at("action_log"), "append")
    return rows


def site_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Records read from every good stored item page by its site's profile (no hints)."""
    return hv.site_records(hv.read_pages(Tables(spark, root).page_snapshots))


def learn_site_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Where each site's item pages keep the asset URL and the medium, learnt from the pages
    whose records the catalogue already holds."""
    t = Tables(spark, root)
    return layouts.learn_layouts(t.page_snapshots, t.action_log, t.images)


def changed_records(spark: SparkSession, root: str) -> DataFrame:
    """Harvested items whose page has been corrected or digitised since, which later harvests skip."""
    h = _Harvest(spark, root)
    return hv.changed_records(h.latest, h.t.images, h.t.classes)
