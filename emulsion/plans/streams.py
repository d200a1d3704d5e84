"""Streaming jobs run to completion over a table folder, returning their current result.

Each function starts its stream with an available-now trigger (every file present is
processed, then the query stops), writes the change table and checkpoint under the
session's shared checkpoint folder, and reads the current result back.  Long-running
deployments call ``emulsion.streaming.jobs`` directly with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.plans.catalogue import CLASS_STATS_SQL
from emulsion.plans.ledger import LOG_TIME_SQL
from emulsion.session import scratch_path
from emulsion.sources.tables import Tables, table_path
from emulsion.streaming import crawl, jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return os.path.join(base, "changes"), os.path.join(base, "checkpoint")


def stream_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Image rows per class, kept current while records are appended."""
    changes, checkpoint = _folders(spark, "stream-class-counts")
    rules = Tables(spark, root).medium_rules
    jobs.class_counts(spark, table_path(root, "images"), rules, changes, checkpoint).awaitTermination()
    return jobs.current_state(spark, changes, ["new_medium"], jobs.CLASS_COUNTS).select("new_medium", "n")


STREAM_CLASS_COUNTS_SQL = CLASS_STATS_SQL


def stream_log_activity(spark: SparkSession, root: str) -> DataFrame:
    """Attempts per (day, action, status), kept current as the log grows, late rows included."""
    changes, checkpoint = _folders(spark, "stream-log-activity")
    jobs.log_activity(spark, table_path(root, "action_log"), changes, checkpoint).awaitTermination()
    return jobs.current_state(spark, changes, ["day", "action", "status"], jobs.LOG_ACTIVITY).select("day", "action", "status", "n")


STREAM_LOG_ACTIVITY_SQL = f"""SELECT day, action, status, count(*)::BIGINT AS n FROM (
  SELECT CAST({LOG_TIME_SQL} AS DATE) AS day, action, status FROM action_log)
WHERE day IS NOT NULL GROUP BY ALL"""


def stream_item_records(spark: SparkSession, root: str) -> DataFrame:
    """Records from item-page fetches arriving in any order; older late fetches never win."""
    changes, checkpoint = _folders(spark, "stream-item-records")
    jobs.item_records(spark, table_path(root, "page_snapshots"), changes, checkpoint).awaitTermination()
    state = jobs.current_state(spark, changes, ["page_url"], jobs.ITEM_RECORDS)
    return state.where(F.col("is_record")).select("page_url", "source", "id", "url", "medium")


def stream_harvest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Crawl the pages of searches as they arrive, answered from the stored fetches in their order;
    returns one row for each answered request.  A crawl stopped in the folder ``store`` goes on there."""
    t, base = Tables(spark, root), store or scratch_path(spark, "stream-harvest")
    site = crawl.StoredSite(t.page_snapshots, os.path.join(base, "site.parquet"))
    crawl.harvest(spark, table_path(root, "searches"), t.action_log, site, os.path.join(base, "page_store.parquet"),
                  os.path.join(base, "checkpoint")).awaitTermination()
    return crawl.page_store(spark, os.path.join(base, "page_store.parquet")).select("url", "attempt", "host", "good", "requested_at")
