"""The endless crawl over stored fetches and made-up sites, without any network."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sqlcheck import data_root

from emulsion.operators import harvest as hv
from emulsion.plans import streams
from emulsion.session import scratch_path
from emulsion.sources.pages import latest_snapshots, read_tags
from emulsion.sources.tables import SCHEMAS, Tables, table_path
from emulsion.streaming import crawl


def plain_crawl(t):
    """{(url, attempt, good)} by following the stored fetches of one URL after another."""
    fetches = defaultdict(list)
    for url, at in {(r["url"], r["fetched_at"]) for r in t.page_snapshots.collect()}:
        fetches[url].append(at)
    one = t.page_snapshots.withColumn("url", F.concat_ws(" ", "url", F.unix_micros("fetched_at").cast("string")))
    rows = {(r["url"].rsplit(" ", 1)[0], r["fetched_at"]): r for r in latest_snapshots(one).collect()}
    log = {(r["action"], r["url"]) for r in t.action_log.collect()}
    out = set()

    def ask(url):
        for k, at in enumerate(sorted(fetches.get(url, [])), 1):
            row = rows[url, at]
            out.add((url, k, row["good"]))
            if row["good"]:
                return row["html"]
        return None

    prefix = {p.source: p.item_prefix for p in hv.DEFAULT_PROFILES}
    frontier, _ = hv.page_frontier(t.searches)
    items = set()
    for row in frontier.collect():
        if ("page process", row["url"]) not in log:
            for tag in read_tags(ask(row["url"]), ("a",)) or []:
                link = tag["attrs"].get("href") or ""
                if link.startswith(prefix[row["source"]]) and ("image process", link) not in log:
                    items.add("https://coastal-gallery.example" + link if link.startswith("/") else link)
    for url in items:
        ask(url)
    return out


def _answers(rows):
    return {(r["url"], r["attempt"], r["good"]) for r in rows}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_crawl_follows_the_stored_fetches(spark, where):
    root = data_root("0.01").replace("sf0.01", where)
    rows = streams.stream_harvest(spark, root).collect()
    assert _answers(rows) == plain_crawl(Tables(spark, root)) and len(rows) == len(_answers(rows))
    times = defaultdict(list)
    for r in rows:
        times[r["host"]].append(r["requested_at"])
    for at in times.values():
        at.sort()
        assert all((b - a).total_seconds() >= 1 for a, b in zip(at, at[1:]))


# a made-up site: pages that fail at first, and an item shown on two listings
PAGES = {"https://www.northgate-library.example/s?p=1": ["<a href='https://www.northgate-library.example/pictures/item/1'>", 1],
         "https://www.northgate-library.example/s?p=2": ["<a href='https://www.northgate-library.example/pictures/item/1'><a href='https://www.northgate-library.example/pictures/item/2'>", 2],
         "https://www.northgate-library.example/pictures/item/1": ["<p>", 3], "https://www.northgate-library.example/pictures/item/2": ["<p>", 1]}


def test_a_stopped_crawl_repeats_no_request(spark, monkeypatch):
    """Every URL is asked until it answers, in a crawl that is stopped in each of its rounds."""
    base = scratch_path(spark, "t-crawl")
    snapshots = [(url, f"2025-01-0{k + 1}", 200 if k + 1 == n else 503, html, None) for url, (html, n) in PAGES.items() for k in range(n)]
    snapshots = spark.createDataFrame(snapshots, "url string, at string, http_status int, html string, error string").select(
        "url", F.to_timestamp("at").alias("fetched_at"), "http_status", "html", "error")
    searches = spark.createDataFrame([(1, "NorthgateLibraryCrawler", "https://www.northgate-library.example/s?p=", 1, 2)], SCHEMAS["searches"])
    searches.write.parquet(table_path(base, "searches"))
    log = spark.createDataFrame([], SCHEMAS["action_log"])
    site = crawl.StoredSite(snapshots, f"{base}/site.parquet")
    plain, rounds = site.answer, []

    def run(stop_after):
        def answer(requests, pause_s):
            rounds.append(1)
            if len(rounds) > stop_after:
                raise RuntimeError("stopped by the test")
            return plain(requests, pause_s)

        rounds.clear()
        monkeypatch.setattr(site, "answer", answer)
        crawl.harvest(spark, table_path(base, "searches"), log, site, f"{base}/store", f"{base}/checkpoint").awaitTermination()

    for _ in range(2):
        with pytest.raises(Exception, match="stopped by the test"):
            run(1)
    run(99)
    rows = crawl.page_store(spark, f"{base}/store").collect()
    assert sorted((r["url"], r["attempt"], r["good"]) for r in rows) == sorted((u, k + 1, k + 1 == n) for u, (_, n) in PAGES.items() for k in range(n))
    at = {(r["url"], r["attempt"]): r["requested_at"] for r in rows}
    listing, item = list(PAGES)[0], list(PAGES)[2]
    assert at[listing, 1] < at[item, 1]
    assert all((at[item, k + 1] - at[item, k]).total_seconds() >= 60 for k in (1, 2))  # the delay before asking again


def test_a_live_site_is_asked_again_after_a_failure(spark, tmp_path):
    """A made-up site that answers each URL with an error once; what it was asked is kept in files."""
    asked = str(tmp_path)

    def fetcher(url):
        mark = os.path.join(asked, url.encode().hex())
        again = os.path.exists(mark)
        open(mark, "a").close()
        return (200, PAGES[url][0].encode(), None) if again else (500, b"", None)

    base = scratch_path(spark, "t-live")
    spark.createDataFrame([(1, "NorthgateLibraryCrawler", "https://www.northgate-library.example/s?p=", 1, 2)], SCHEMAS["searches"]).write.parquet(table_path(base, "searches"))
    log = spark.createDataFrame([], SCHEMAS["action_log"])
    crawl.harvest(spark, table_path(base, "searches"), log, crawl.LiveSite(fetcher), f"{base}/store", f"{base}/checkpoint",
                  pause_s=0.05, retry_s=0.2).awaitTermination()
    assert _answers(crawl.page_store(spark, f"{base}/store").collect()) == {(u, k, k == 2) for u in PAGES for k in (1, 2)}
