"""Fetching pages and assets as Spark jobs: politely over HTTP, or replayed from stored fetches.

``fetch_urls`` hash-partitions the URLs by host, so each host's requests run one after
another in a single task with a pause between them, while different hosts are fetched in
parallel.  Politeness therefore scales with the number of hosts, not with cores; a host
holding a third of all URLs is one long task by design (requests to one site are never
concurrent).  Turn speculative execution off for these jobs: a speculative copy of a task
would request its URLs again.

A fetcher is any picklable callable ``url -> (http_status, body bytes, error)``, with the content type
header as a fourth value if it has one.
``http_fetcher`` is the standard-library one.  Failures never raise: a network error gives a
null status and an error text, and a non-2xx status keeps its status and an error text.

Fetching is at-least-once (a retried task fetches again), so callers write the fetched
rows to a table once and branch from that table, never from the lazy frame.

``replay_fetch`` answers the same question offline from a table of stored fetches, by a
join (no driver-side lookup and no broadcast of the stored bodies).
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.session import ship_package
from emulsion.sources.pages import CHARSET, decoded_pages

Fetcher = Callable[[str], tuple]

# Bodies a fetching task holds before it returns them.
HELD_BYTES = 32 << 20

FETCH_FIELDS = "fetched_at timestamp, http_status int, body binary, error string, content_type string"


def http_fetcher(timeout: float = 30.0, user_agent: str = "emulsion-harvester") -> Fetcher:
    """A GET with the standard library; (status, body, error, content type), never raising."""
    def get(url: str) -> tuple:
        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read(), None, resp.headers.get("Content-Type")
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"http {exc.code}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"
    return get


def host_of(url: Column) -> Column:
    """The lower-cased host of an absolute URL ('' for a relative one)."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))


def fetch_urls(urls: DataFrame, fetcher: Fetcher, url_col: str = "url", delay_s: float = 1.0,
               partitions: int | None = None) -> DataFrame:
    """Every column of ``urls`` plus ``fetched_at, http_status, body, error, content_type``.

    Rows are hash-partitioned by host and sorted by (host, url) inside each task; the task
    waits ``delay_s`` seconds between two requests to the same host.  ``partitions`` bounds
    how many hosts are fetched at once (default: the shuffle partition count).
    """
    keep = urls.columns
    in_types = {f.name: f.dataType.simpleString() for f in urls.schema.fields}
    schema = ", ".join([f"{c} {in_types[c]}" for c in keep] + [FETCH_FIELDS])
    with_host = urls.withColumn("__host", host_of(F.col(url_col)))
    n = partitions or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = with_host.repartition(n, "__host").sortWithinPartitions("__host", url_col)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_host, last_at = None, 0.0
        columns = [*keep, "fetched_at", "http_status", "body", "error", "content_type"]
        for pdf in batches:
            out, held = [], 0
            for row in pdf.to_dict("records"):
                host = row.pop("__host")
                if host == last_host and delay_s > 0:
                    wait = delay_s - (time.monotonic() - last_at)
                    if wait > 0:
                        time.sleep(wait)
                status, body, error, *header = fetcher(row[url_col])
                last_host, last_at = host, time.monotonic()
                if status is not None and not 200 <= int(status) <= 299 and error is None:
                    error = f"http {status}"
                row.update(fetched_at=pd.Timestamp.now(tz="UTC").tz_localize(None), http_status=status,
                           body=body, error=error, content_type=header[0] if header else None)
                out.append(row)
                held += len(body or b"")
                if held > HELD_BYTES:  # hand large bodies on before the next ones arrive
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=columns)

    ship_package(urls.sparkSession)
    return ordered.mapInPandas(run, schema)


def as_page(fetched: DataFrame) -> DataFrame:
    """Fetch rows in the page table's shape: the body as text in ``html``.

    The character set that the header declares decides.  Without one, bytes that are not valid UTF-8 are
    read as Latin-1, which has a character for every byte."""
    if "content_type" not in fetched.columns:
        fetched = fetched.withColumn("content_type", F.lit(None).cast("string"))
    as_utf8 = F.col("body").cast("string")
    guess = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(F.col("body"), "ISO-8859-1"))
    declared = F.coalesce(F.col("content_type").rlike(CHARSET), F.lit(False))
    pages = decoded_pages(fetched.withColumn("guess", F.when(~declared, guess)))
    return pages.withColumn("html", F.coalesce("guess", "html")).drop("guess")


def replay_fetch(urls: DataFrame, stored: DataFrame, url_col: str = "url") -> DataFrame:
    """Answer fetches from stored ones: ``urls`` plus the stored fetch columns of the same
    URL (``stored`` holds one row per URL, for example ``latest_snapshots``).  A URL with no
    stored fetch gets a null status and the error 'not_stored'."""
    extra = [c for c in stored.columns if c != "url"]
    joined = urls.join(stored.withColumnRenamed("url", url_col), url_col, "left")
    missing = F.col("fetched_at").isNull() if "fetched_at" in extra else F.lit(False)
    return joined.withColumn("error", F.when(missing, F.lit("not_stored")).otherwise(F.col("error")))


# ----------------------------------------------------------------------------------------
# Asset bodies

WHITE_SPACE = " \t\n\v\f\r"


def is_html(body: Column) -> Column:
    """True when the body, after white space, starts as an HTML page."""
    return F.substring(F.ltrim(body.cast("string"), F.lit(WHITE_SPACE)), 1, 14).rlike("(?i)^<(!doctype )?html")


def asset_fault() -> Column:
    """What keeps a fetched asset (``http_status``, ``error``, ``body``) from being saved:
    'error', 'status', 'empty' or 'html'; null when it is usable, whatever its format."""
    status_ok = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    return (F.when(F.col("error").isNotNull(), F.lit("error"))
            .when(~status_ok, F.lit("status"))
            .when(F.col("body").isNull() | (F.length("body") == 0), F.lit("empty"))
            .when(is_html(F.col("body")), F.lit("html")))


def stored_assets(fetches: DataFrame) -> DataFrame:
    """One stored fetch for each URL: its latest usable one, or its latest when none is."""
    order = F.struct(asset_fault().isNull(), F.col("fetched_at"))
    best = F.max_by(F.struct("fetched_at", "http_status", "body", "error"), order)
    return fetches.groupBy("url").agg(best.alias("f")).select("url", "f.*")


def asset_outcome(fetched: DataFrame) -> DataFrame:
    """Fetched assets with ``ok``.  Those with a fault keep its text or name in ``error`` and lose
    their body, so error pages are never saved as images; decoding judges the pixels later."""
    rows = fetched.withColumn("__fault", asset_fault()).withColumn("ok", F.col("__fault").isNull())
    reason = F.when(F.col("__fault") == "error", F.col("error")).otherwise(F.col("__fault"))
    return rows.withColumns({"error": reason, "body": F.when(F.col("ok"), F.col("body"))}).drop("__fault")
