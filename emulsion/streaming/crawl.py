"""A crawl that goes on as searches arrive.

Searches are read as a stream.  Each micro-batch asks for its listing pages and for the item pages they
link to, one attempt of every due URL in a round, and writes the answers of a round to the page
store before it decides on the next one.  The store is the crawl's only memory: what to ask,
how often it was asked and when each host may be asked again are read from it.  So a crawl that was stopped anywhere is
started again on the same store and checkpoint and repeats no stored request.

Every request has a time from which it is due: an item page after the listing page that shows it, a failed
URL after ``retry_s`` seconds, and each request to a host at least ``pause_s`` after the one before.

A site answers requests.  ``LiveSite`` fetches them over HTTP, ``StoredSite`` replays stored fetches in
the order of their times and keeps a clock of its own instead of waiting.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emulsion.operators import harvest as hv
from emulsion.operators.ledger import IMAGE_PROCESS, PAGE_PROCESS
from emulsion.sources import fetch, pages
from emulsion.sources.tables import SCHEMAS, path_exists, read_or_empty
from emulsion.streaming.jobs import read_stream

ANSWERS = ("url string, attempt int, host string, good boolean, requested_at timestamp, fetched_at timestamp, http_status int, "
           "html string, error string, hrefs array<string>")
REQUESTS = ["url", "attempt", "host", "due_at"]


def page_store(spark: SparkSession, path: str) -> DataFrame:
    """Every answer of the crawl, with the columns of the page table and those of its request."""
    return read_or_empty(spark, path, f"{ANSWERS}, round string").drop("round")


def _after(at: Column, seconds: float | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(at) + (F.lit(1_000_000) * seconds).cast("long"))


class StoredSite:
    """Answers the nth request for a URL with its nth stored fetch, in order of time."""

    def __init__(self, snapshots: DataFrame, path: str):
        spark = snapshots.sparkSession
        if not path_exists(spark, path):
            by_time = pages.latest_fetches(snapshots.withColumns({"page": F.col("url"), "url": F.struct("url", "fetched_at")}), F.col("page"), F.col("html"))
            attempt = F.row_number().over(Window.partitionBy("page").orderBy("fetched_at"))
            by_time.select(F.col("page").alias("url"), attempt.alias("attempt"), "fetched_at", "http_status", "html", "error").write.parquet(path)
        self.fetches = spark.read.parquet(path)

    def answer(self, requests: DataFrame, pause_s: float) -> DataFrame:
        """The answered requests with the time of each: in order of their due times, a pause apart on each host."""
        line = Window.partitionBy("host").orderBy("due_at", "url")
        before = requests.join(self.fetches, ["url", "attempt"]).withColumn("place", F.row_number().over(line) - 1)
        # a request waits for its own due time and for all before it, each a pause long
        start = F.max(F.unix_micros("due_at") - F.col("place") * int(pause_s * 1e6)).over(line)
        return before.withColumn("requested_at", F.timestamp_micros(start + F.col("place") * int(pause_s * 1e6)))

    def wait(self, requests: DataFrame, pause_s: float) -> DataFrame:
        """The requests to answer now: all, since this site's clock can run ahead."""
        return requests


class LiveSite:
    """Asks the hosts themselves, at most ``attempts`` times for each URL."""

    def __init__(self, fetcher: fetch.Fetcher, attempts: int = 5):
        self.fetcher, self.attempts = fetcher, attempts

    def answer(self, requests: DataFrame, pause_s: float) -> DataFrame:
        return fetch.as_page(fetch.fetch_urls(requests, self.fetcher, delay_s=pause_s)).withColumn("requested_at", F.col("fetched_at"))

    def wait(self, requests: DataFrame, pause_s: float) -> DataFrame:
        """Sleep until a request is due and return those that are by then."""
        left = requests.where(F.col("attempt") <= self.attempts)
        first = left.agg(F.unix_micros(F.min("due_at"))).first()[0]
        if first is not None:
            time.sleep(max(0.0, first / 1e6 - time.time()))
        return left.where(F.col("due_at") <= F.timestamp_micros(F.lit(int(time.time() * 1e6))))


def due_requests(frontier: DataFrame, log: DataFrame, answers: DataFrame, profiles: Sequence[hv.SiteProfile], now: Column,
                 pause_s: float, retry_s: float) -> DataFrame:
    """``(url, attempt, host, due_at)``: pages of the searches, and items on the listing pages received so far, that
    the log doesn't know and that have no good answer yet."""
    listing = frontier.join(hv.logged(log, PAGE_PROCESS), "url", "left_anti")
    shown = answers.where("good").select("url", "hrefs", "requested_at")
    prefix = hv.profile_value(profiles, F.col("source"), "item_prefix")
    links = listing.join(shown, "url").select("source", "requested_at", F.explode(F.filter("hrefs", lambda h: h.startswith(prefix))).alias("link"))
    links = hv.with_item_urls(links.join(hv.logged(log, IMAGE_PROCESS).withColumnRenamed("url", "link"), "link", "left_anti"), profiles)
    wanted = listing.select("url", now.alias("known_at")).unionByName(links.select(F.col("item_url").alias("url"), _after(F.col("requested_at"), pause_s).alias("known_at")))
    wanted = wanted.groupBy("url").agg(F.min("known_at").alias("known_at"))

    asked = answers.groupBy("url").agg(F.count(F.lit(1)).alias("asked"), F.bool_or("good").alias("done"), F.max("requested_at").alias("last"))
    hosts = answers.groupBy("host").agg(F.max("requested_at").alias("host_last"))
    waiting = wanted.join(asked, "url", "left").where(~F.coalesce("done", F.lit(False))).withColumn("host", fetch.host_of(F.col("url")))
    due = F.greatest("known_at", now, _after(F.col("last"), retry_s), _after(F.col("host_last"), pause_s))
    return waiting.join(hosts, "host", "left").select("url", (F.coalesce("asked", F.lit(0)) + 1).cast("int").alias("attempt"), "host", due.alias("due_at"))


def harvest(spark: SparkSession, searches_path: str, log: DataFrame, site: StoredSite | LiveSite, store: str, checkpoint: str,
            profiles: Sequence[hv.SiteProfile] = hv.DEFAULT_PROFILES, pause_s: float = 1.0, retry_s: float = 60.0,
            max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start the crawl; it stops after the searches now present, or goes on with a ``processing_time``."""
    def crawl(batch: DataFrame, batch_id: int) -> None:
        frontier, _ = hv.page_frontier(batch)
        number = 0
        while True:
            now = F.timestamp_micros(F.lit(int(time.time() * 1e6)))
            due = due_requests(frontier, log, page_store(spark, store), profiles, now, pause_s, retry_s)
            answered = site.answer(site.wait(due, pause_s), pause_s).withColumn("good", pages.good_fetch())
            # links are read once, from listing pages only
            listed = F.when(F.col("good") & hv.item_page_profile(F.col("url"), profiles).isNull(), F.col("html"))
            hrefs = pages.tag_values(pages.page_tags(listed, F.lit(None).cast("string"), ("a",)), "a", "href")
            while path_exists(spark, part := f"{store}/round={batch_id}-{number}"):
                number += 1
            rows = answered.withColumn("hrefs", hrefs).select(*[c.split()[0] for c in ANSWERS.split(", ")])
            rows.write.parquet(part)
            if spark.read.schema(ANSWERS).parquet(part).isEmpty():
                return

    hv.ship_package(spark)
    writer = read_stream(spark, searches_path, SCHEMAS["searches"], max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(crawl)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
