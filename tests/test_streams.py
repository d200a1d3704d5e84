"""Streams over tables arriving as many files, in shuffled order, equal the batch answers."""

import os

import pytest
from sqlcheck import data_root
from pyspark.sql import functions as F

from emulsion.operators import harvest as hv
from emulsion.operators import ledger, mapping
from emulsion.session import scratch_path
from emulsion.sources.pages import latest_snapshots
from emulsion.sources.tables import SCHEMAS, Tables
from emulsion.streaming import jobs


def split_into_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order: each file is a separate append,
    so later files hold rows older than earlier ones."""
    shuffled = df.withColumn("__part", (F.abs(F.xxhash64(F.lit(seed), *df.columns)) % parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def run(query):
    query.awaitTermination()


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_root("0.01"))


def test_class_counts_stream(spark, tables):
    base = scratch_path(spark, "t-stream-classes")
    src = split_into_files(tables.images, os.path.join(base, "images"), 5, 3)
    run(jobs.class_counts(spark, src, tables.medium_rules, os.path.join(base, "out"), os.path.join(base, "ck"),
                          max_files_per_trigger=1))
    got = {r["new_medium"]: r["n"] for r in jobs.current_state(spark, os.path.join(base, "out"), ["new_medium"], jobs.CLASS_COUNTS).collect()}
    want = {r["new_medium"]: r["n"] for r in mapping.class_stats(tables.images, tables.medium_rules).collect()}
    assert got == want


def test_log_activity_counts_late_rows(spark, tables):
    base = scratch_path(spark, "t-stream-log")
    src = split_into_files(tables.action_log, os.path.join(base, "log"), 4, 9)
    run(jobs.log_activity(spark, src, os.path.join(base, "out"), os.path.join(base, "ck"), max_files_per_trigger=1))
    got = {(r["day"], r["action"], r["status"]): r["n"]
           for r in jobs.current_state(spark, os.path.join(base, "out"), ["day", "action", "status"], jobs.LOG_ACTIVITY).collect()}
    want = {(r["day"], r["action"], r["status"]): r["n"] for r in ledger.daily_activity(tables.action_log).collect()}
    assert got == want


def test_item_records_newest_fetch_wins_in_any_order(spark, tables):
    base = scratch_path(spark, "t-stream-items")
    src = split_into_files(tables.page_snapshots, os.path.join(base, "pages"), 6, 5)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    run(jobs.item_records(spark, src, out, ck, max_files_per_trigger=1))
    state = jobs.current_state(spark, out, ["page_url"], jobs.ITEM_RECORDS).where("is_record")
    got = {tuple(r) for r in state.select("page_url", "source", "id", "url", "medium").collect()}
    want = {tuple(r) for r in hv.site_records(hv.read_pages(tables.page_snapshots)).collect()}
    assert got == want


def test_item_records_restart_resumes_from_checkpoint(spark, tables):
    base = scratch_path(spark, "t-stream-restart")
    folder = os.path.join(base, "pages")
    snaps = tables.page_snapshots
    first, second = snaps.where(F.col("fetched_at") >= "2024-06-01"), snaps.where(F.col("fetched_at") < "2024-06-01")
    first.write.parquet(folder)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    run(jobs.item_records(spark, folder, out, ck))
    # older fetches arrive after a restart; they must not replace newer ones
    second.write.mode("append").parquet(folder)
    run(jobs.item_records(spark, folder, out, ck))
    state = jobs.current_state(spark, out, ["page_url"], jobs.ITEM_RECORDS).where("is_record")
    got = {tuple(r) for r in state.select("page_url", "source", "id", "url", "medium").collect()}
    want = {tuple(r) for r in hv.site_records(hv.read_pages(snaps)).collect()}
    assert got == want
    assert spark.read.schema(SCHEMAS["page_snapshots"]).parquet(folder).count() == snaps.count()
