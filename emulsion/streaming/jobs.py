"""Structured Streaming versions of the catalogue reports, for tables that keep growing.

Every job reads a table as a stream of appended files and keeps a result table current.
Results are written as a change table: each micro-batch appends the keys it changed,
tagged with the batch id, through ``foreachBatch``.  ``current_state`` reads the change
table back as the current result (the newest change per key), so sinks never rewrite
old files and a restarted query resumes from its checkpoint without double counting
(a replayed batch id is skipped).

* ``class_counts``: image rows per class, kept current as records are appended.
* ``log_activity``: attempts per (day, action, status).  Late rows count in their own day;
  there is no watermark, because the state is one row per day and outcome and stays small.
* ``item_records``: records from page fetches arriving in any order.  Per URL only the
  fetch with the greatest ``fetched_at`` counts, however late it arrives.  The state keeps
  the tags of that fetch, never its body.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emulsion.functions.medium import classify
from emulsion.operators import harvest as hv
from emulsion.operators.ledger import daily_activity
from emulsion.sources.tables import SCHEMAS, path_is_file, read_or_empty

BATCH_COL = "__batch"

# Columns of the change tables, for ``current_state``.
CLASS_COUNTS = "new_medium string, n long"
LOG_ACTIVITY = "day date, action string, status string, n long"
ITEM_RECORDS = "page_url string, is_record boolean, source string, id string, url string, medium string"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream of appended files."""
    if path_is_file(spark, path):
        # the file source lists folders; a one-character glob names the single file instead
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _append_changes(out_path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        (rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(out_path))
    return write


def current_state(spark: SparkSession, changes_path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest change per key of a change table with the columns of ``schema`` (a re-run
    batch id is counted once).  A stream that has seen no row gives an empty table."""
    changes = read_or_empty(spark, changes_path, f"{schema}, {BATCH_COL} long")
    cols = [c for c in changes.columns if c != BATCH_COL]
    value = F.struct(*[c for c in cols if c not in keys])
    latest = changes.groupBy(*keys).agg(F.max_by(value, F.col(BATCH_COL)).alias("v"))
    return latest.select(*keys, "v.*").select(*cols)


def _start(stream: DataFrame, changes_path: str, checkpoint: str, output_mode: str,
           prepare: Callable[[DataFrame], DataFrame] | None, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_append_changes(changes_path, prepare)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ----------------------------------------------------------------------------------------
# Class counts


def class_counts(spark: SparkSession, images_path: str, rules: DataFrame, changes_path: str,
                 checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Keep image rows per class current; read with ``current_state(..., ["new_medium"], CLASS_COUNTS)``."""
    images = read_stream(spark, images_path, SCHEMAS["images"], max_files_per_trigger)
    counts = (classify(images.select("medium"), "medium", rules, "new_medium")
              .groupBy("new_medium").agg(F.count(F.lit(1)).alias("n")))
    return _start(counts, changes_path, checkpoint, "update", None, available_now, processing_time)


# ----------------------------------------------------------------------------------------
# Log activity


def log_activity(spark: SparkSession, log_path: str, changes_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Keep attempts per (day, action, status) current, late rows included."""
    log = read_stream(spark, log_path, SCHEMAS["action_log"], max_files_per_trigger)
    return _start(daily_activity(log), changes_path, checkpoint, "update", None, available_now, processing_time)


# ----------------------------------------------------------------------------------------
# Item records from page fetches

def _records_of(latest: DataFrame, profiles: Sequence[hv.SiteProfile]) -> DataFrame:
    """Per changed URL: its record fields, null when its newest fetch gives no record."""
    source = hv.item_page_profile(F.col("url"), profiles)
    items = latest.select(F.col("url").alias("item_url"), source.alias("source"), "good", "tags")
    details = hv.parse_items(items.where(F.col("source").isNotNull()), profiles)
    ok = hv.item_reason().isNull()
    return details.select(F.col("item_url").alias("page_url"), ok.alias("is_record"),
                          F.when(ok, F.col("source")).alias("source"), F.when(ok, F.col("id")).alias("id"),
                          F.when(ok, F.col("asset_url")).alias("url"), F.when(ok, F.col("page_medium")).alias("medium"))


def item_records(spark: SparkSession, snapshots_path: str, changes_path: str, checkpoint: str,
                 profiles: Sequence[hv.SiteProfile] = hv.DEFAULT_PROFILES,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Keep one record per item page current from its newest fetch; read with
    ``current_state(..., ["page_url"], ITEM_RECORDS)`` and keep ``is_record`` rows."""
    snaps = read_stream(spark, snapshots_path, SCHEMAS["page_snapshots"], max_files_per_trigger)
    items = snaps.where(hv.item_page_profile(F.col("url"), profiles).isNotNull())
    return _start(hv.read_pages(items, profiles), changes_path, checkpoint, "update", lambda b: _records_of(b, profiles),
                  available_now, processing_time)
