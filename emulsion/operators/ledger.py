"""The action log: one row per attempt, the state that makes harvests and downloads resumable.

Every report here is an aggregation keyed by (action, url) with map-side partial
aggregation, so a URL retried many times never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.functions.logtime import parse_log_time, parse_log_time_ltz
from emulsion.functions.urls import item_id
from emulsion.operators.mapping import with_class

PAGE_PROCESS = "page process"
IMAGE_PROCESS = "image process"
DOWNLOAD = "download"
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"


def log_timestamp(log: DataFrame) -> DataFrame:
    """Every log row with its day-first date read as TIMESTAMP_NTZ (null when unreadable)."""
    return log.select("source", "action", "status", "url", parse_log_time("date").alias("logged_at"))


def latest_log_status(log: DataFrame) -> DataFrame:
    """Latest status, attempt count and latest readable time per (action, url).

    Unreadable dates sort before all others; at equal times SUCCESS wins.
    """
    t = parse_log_time("date")
    rows = log.where(F.col("url").isNotNull()).select("action", "url", "status", t.alias("t"))
    agg = (rows.groupBy("action", "url")
           .agg(F.max(F.struct(F.col("t"), (F.col("status") == SUCCESS).alias("ok"), F.col("status"))).alias("w"),
                F.count(F.lit(1)).alias("attempts"), F.max("t").alias("last_at")))
    return agg.select("action", "url", F.col("w.status").alias("status"), "attempts", "last_at")


def retry_failed(log: DataFrame) -> DataFrame:
    """(action, url) pairs whose every attempt failed, with failure count and latest time."""
    t = parse_log_time_ltz("date")
    rows = log.where(F.col("url").isNotNull()).select("action", "url", "status", t.alias("t"))
    agg = (rows.groupBy("action", "url")
           .agg(F.count_if(F.col("status") == SUCCESS).alias("ok"), F.count(F.lit(1)).alias("failures"),
                F.max("t").alias("last_at")))
    return agg.where(F.col("ok") == 0).select("action", "url", "failures", "last_at")


def logged_urls(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Stored page URLs the log records as processed (page or item), whatever the outcome."""
    processed = (log.where(F.col("action").isin(PAGE_PROCESS, IMAGE_PROCESS) & F.col("url").isNotNull())
                 .select("url", "action").distinct())
    return processed.join(snapshots.select("url"), "url", "left_semi")


def daily_activity(log: DataFrame) -> DataFrame:
    """Rows per (calendar day, action, status); unreadable dates left out."""
    day = F.to_date(parse_log_time("date"))
    return (log.select(day.alias("day"), "action", "status").where(F.col("day").isNotNull())
            .groupBy("day", "action", "status").agg(F.count(F.lit(1)).alias("n")))


def harvest_growth(images: DataFrame, log: DataFrame, rules: DataFrame) -> DataFrame:
    """Records each run added, per source and class.

    A source's item rows of one calendar day are one run, and an item was added by the first
    run that logged it as a success.  An item whose records fall in several classes counts
    once in each."""
    rows = log.where((F.col("action") == IMAGE_PROCESS) & (F.col("status") == SUCCESS))
    added = (rows.select("source", item_id("url").alias("id"), F.to_date(parse_log_time("date")).alias("run_date"))
             .where(F.col("id").isNotNull() & F.col("run_date").isNotNull())
             .groupBy("source", "id").agg(F.min("run_date").alias("run_date")))
    held = with_class(images.select("source", "id", "medium").distinct(), rules, "class")
    held = held.select("source", "id", "class").distinct()
    return (held.join(added, ["source", "id"]).groupBy("run_date", "source", "class")
            .agg(F.count(F.lit(1)).alias("records")))


def harvest_progress(images: DataFrame, log: DataFrame) -> DataFrame:
    """Per crawler: records held, distinct catalogue IDs, item pages processed or failed
    (an item counts as failed only when none of its attempts succeeded) and listing pages
    done.  Crawlers appear when they have records or crawl log rows; download rows (logged
    without a crawler) are left out."""
    crawl = log.where(F.col("action").isin(PAGE_PROCESS, IMAGE_PROCESS) & F.col("url").isNotNull())
    per_url = (crawl.groupBy("source", "action", "url")
               .agg(F.max((F.col("status") == SUCCESS).cast("int")).alias("ok")))
    log_counts = per_url.groupBy("source").agg(
        F.count_if((F.col("action") == IMAGE_PROCESS) & (F.col("ok") == 1)).alias("items_ok"),
        F.count_if((F.col("action") == IMAGE_PROCESS) & (F.col("ok") == 0)).alias("items_failed"),
        F.count_if(F.col("action") == PAGE_PROCESS).alias("pages_done"))
    held = images.groupBy("source").agg(F.count(F.lit(1)).alias("records"),
                                        F.countDistinct("id").alias("distinct_ids"))
    out = held.join(log_counts, "source", "full")
    zero = F.lit(0).cast("bigint")
    return out.select("source", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                                  for c in ("records", "distinct_ids", "items_ok", "items_failed", "pages_done")])
