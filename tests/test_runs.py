"""Fetching, file writing, table modes and the two resumable runs, without any network.

Fetchers and mirrors here are made up for the tests: they answer from small in-memory
tables of invented URLs and bodies.
"""

import datetime as dt
import hashlib
import os
from collections import Counter
from types import SimpleNamespace

import pytest
from sqlcheck import data_root
from imagefiles import formula, png
from pyspark.sql import functions as F

from emulsion.operators import downloads as dlops
from emulsion.plans import downloads, harvest, runs
from emulsion.session import scratch_path
from emulsion.sources import fetch as fx
from emulsion.sources.pages import read_tags
from emulsion.sources.files import copy_files, list_files, save_table, write_files
from emulsion.sources.tables import SCHEMAS, Tables


def made_up_fetcher():
    # defined inside a function so that it is shipped to the workers by value
    def fetch(url):
        if "missing" in url:
            return 404, b"not here", None
        if "down" in url:
            return None, None, "ConnectionError: made up"
        return 200, f"<html>{url}</html>".encode(), None
    return fetch


def test_fetch_is_polite_per_host(spark):
    urls = [f"https://a.example/{i}" for i in range(4)] + [f"https://b.example/{i}" for i in range(3)] + [
        "https://b.example/missing", "https://c.example/down"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    out = fx.fetch_urls(df, made_up_fetcher(), delay_s=0.2, partitions=4).collect()
    assert sorted(r["url"] for r in out) == sorted(urls)
    by_host = {}
    for r in out:
        by_host.setdefault(r["url"].split("/")[2], []).append(r["fetched_at"])
    for times in by_host.values():
        times.sort()
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        assert all(g >= 0.19 for g in gaps), gaps
    got = {r["url"]: (r["http_status"], r["error"]) for r in out}
    assert got["https://b.example/missing"] == (404, "http 404")
    assert got["https://c.example/down"][0] is None and got["https://c.example/down"][1].startswith("ConnectionError")
    pages = fx.as_page(fx.fetch_urls(df, made_up_fetcher(), delay_s=0)).collect()
    assert {r["url"]: r["html"] for r in pages}["https://a.example/0"] == "<html>https://a.example/0</html>"


def test_asset_outcome_drops_error_bodies(spark):
    image = png(formula(4, 4))
    # made-up bodies: an image, an error page, a failed request, an empty body, other formats
    jpeg = b"\xff\xd8\xff\xe0" + b"\x00" * 20 + b"\xff\xd9"
    rows = [("u1", 200, bytearray(image), None), ("u2", 200, bytearray(b"<html>oops</html>"), None),
            ("u3", 503, None, "http 503"), ("u4", 200, bytearray(b""), None),
            ("u5", 200, bytearray(image[:-5]), None), ("u6", 200, bytearray(jpeg), None),
            ("u7", 200, bytearray(jpeg + b"\x00\x00"), None), ("u8", 200, bytearray(b"GIF89a\x01\x00\x01\x00"), None),
            ("u9", 200, bytearray(b"\x00\x00\x00\x0cjP  \r\n\x87\n"), None), ("u10", 200, bytearray(b"MM\x00\x2b\x00\x08"), None),
            ("u11", 200, bytearray(b"Not found\n"), None)]
    df = spark.createDataFrame(rows, "url string, http_status int, body binary, error string")
    got = {r["url"]: (r["ok"], r["error"], r["body"] is None) for r in fx.asset_outcome(df).collect()}
    assert got == {"u1": (True, None, False), "u2": (False, "html", True), "u3": (False, "http 503", True),
                   "u4": (False, "empty", True),
                   **{u: (True, None, False) for u in ("u5", "u6", "u7", "u8", "u9", "u10", "u11")}}


def test_pages_in_other_character_sets_are_read(spark):
    rows = [("utf", bytearray("caf\u00e9".encode())), ("latin", bytearray("caf\u00e9".encode("latin-1"))), ("none", None)]
    pages = fx.as_page(spark.createDataFrame(rows, "url string, body binary"))
    assert {r["url"]: r["html"] for r in pages.collect()} == {"utf": "caf\u00e9", "latin": "caf\u00e9", "none": None}


def test_links_after_odd_markup_are_kept():
    tags = read_tags('<a href="/1"><![foo[x]]><a href="/2"><![if IE]><a href="/3">')
    assert [t["attrs"]["href"] for t in tags if t["tag"] == "a"] == ["/1", "/2", "/3"]


def test_write_and_copy_files(spark):
    root = scratch_path(spark, "t-files")
    rows = [("A/x.bin", bytearray(b"one")), ("B/y.bin", bytearray(b"two")), ("../escape.bin", bytearray(b"no")),
            ("C//z.bin", bytearray(b"no"))]
    df = spark.createDataFrame(rows, "path string, content binary")
    out = {r["path"]: r["outcome"] for r in write_files(df, root).collect()}
    assert out == {"A/x.bin": "written", "B/y.bin": "written", "../escape.bin": "rejected", "C//z.bin": "rejected"}
    assert open(os.path.join(root, "A/x.bin"), "rb").read() == b"one"
    again = spark.createDataFrame([("A/x.bin", bytearray(b"new"))], "path string, content binary")
    assert write_files(again, root).first()["outcome"] == "written"
    assert open(os.path.join(root, "A/x.bin"), "rb").read() == b"new"
    plan = spark.createDataFrame([("A/x.bin", "K/x.bin"), ("B/y.bin", "A/x.bin")], "source_path string, target_path string")
    copied = {r["target_path"]: r["outcome"] for r in copy_files(plan, root).collect()}
    assert copied == {"K/x.bin": "written", "A/x.bin": "exists"}
    assert open(os.path.join(root, "K/x.bin"), "rb").read() == b"new"
    assert sorted(os.path.basename(r["path"]) for r in list_files(spark, os.path.join(root, "A")).collect()) == ["x.bin"]
    assert list_files(spark, os.path.join(root, "nothing")).count() == 0


def test_save_table_modes(spark):
    path = os.path.join(scratch_path(spark, "t-save"), "images.parquet")
    images = Tables(spark, data_root("0.001")).images
    n = images.count()
    save_table(images, path, "fail")
    with pytest.raises(Exception):
        save_table(images, path, "fail")
    save_table(images, path, "append")
    assert spark.read.parquet(path).count() == 2 * n
    save_table(images, path, "replace")
    assert spark.read.parquet(path).count() == n
    empty = os.path.join(scratch_path(spark, "t-save"), "empty.parquet")
    save_table(spark.createDataFrame([], SCHEMAS["images"]), empty, "replace")
    assert spark.read.parquet(empty).columns == ["source", "id", "url", "medium"]
    with pytest.raises(ValueError):
        save_table(images, path, "upsert")


def _with(t, **tables):
    names = ["searches", "page_snapshots", "action_log", "images", "classes", "medium_rules", "image_files"]
    base = {n: getattr(t, n) for n in names}
    base.update(tables)
    return SimpleNamespace(spark=t.spark, **base)


def test_harvest_rerun_adds_nothing(spark):
    t = Tables(spark, data_root("0.01"))
    out1 = scratch_path(spark, "t-harvest")
    log1 = runs.harvest_run(t, out1, run_ts="2025-07-01 10:00:00")
    images1 = spark.read.parquet(os.path.join(out1, "images.parquet"))
    assert log1.count() > 0 and images1.count() > 0
    assert images1.join(t.images, ["source", "id", "url"], "left_semi").count() == 0
    assert log1.groupBy("action", "url").count().where("count > 1").count() == 0
    n = images1.count()
    assert runs.harvest_run(t, out1, run_ts="2025-07-02 10:00:00").count() == 0
    assert spark.read.parquet(os.path.join(out1, "images.parquet")).count() == n


@pytest.mark.parametrize("stop_at", ["images.parquet", "runs/links.parquet", "action_log.parquet"])
def test_stopped_harvest_goes_on_in_the_same_folder(spark, monkeypatch, stop_at):
    t = Tables(spark, data_root("0.001"))
    whole, broken = scratch_path(spark, "t-harvest"), scratch_path(spark, "t-harvest")
    runs.harvest_run(t, whole, run_ts="2025-07-01 10:00:00")

    def save_then_stop(df, path, mode="append"):
        save_table(df, path, mode)
        if stop_at in path:
            raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(runs, "save_table", save_then_stop)
        with pytest.raises(KeyboardInterrupt):
            runs.harvest_run(t, broken, run_ts="2025-07-01 10:00:00")
    runs.harvest_run(t, broken, run_ts="2025-07-01 10:00:00")
    for name in ("images", "action_log", "page_snapshots"):
        def rows(root):
            table = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))
            return sorted(map(repr, table.select(*SCHEMAS[name].names).collect()))
        assert rows(broken) == rows(whole), name


def test_acquire_writes_logs_backs_up_and_resumes(spark):
    t = Tables(spark, data_root("0.01"))
    plan, _ = dlops.plan_downloads(t.images, t.action_log, t.medium_rules, t.classes, n=5)
    image = bytearray(png(formula(5, 6)))
    ts = dt.datetime(2025, 7, 1)
    # odd ranks get an image, even ranks an error page
    mirror = plan.select("url", F.lit(ts).alias("fetched_at"), F.lit(200).alias("http_status"),
                         F.when(F.col("rank") % 2 == 1, F.lit(image)).otherwise(F.lit(bytearray(b"<html>"))).alias("body"),
                         F.lit(None).cast("string").alias("error"))
    out = scratch_path(spark, "t-acquire")
    log = runs.acquire_run(t, out, n=5, run_ts="2025-07-01 12:00:00", mirror=mirror)
    rows = log.collect()
    assert len(rows) == plan.count() and all(r["action"] == "download" and r["source"] == "" for r in rows)
    status = {r["url"]: r["status"] for r in rows}
    for r in plan.collect():
        assert status[r["url"]] == ("SUCCESS" if r["rank"] % 2 == 1 else "FAILURE")
        path = os.path.join(out, "files", "IMAGES", "DOWNLOAD", r["path"])
        assert os.path.exists(path) == (r["rank"] % 2 == 1)
    backups = os.listdir(os.path.join(out, "files", "IMAGES", "BACKUP"))
    assert len(backups) == sum(1 for r in rows if r["status"] == "SUCCESS")
    outcomes = {r["url"]: (r["outcome"], r["reason"]) for r in runs.run_outcomes(spark, out).collect()}
    assert outcomes == {r["url"]: ("written", None) if r["status"] == "SUCCESS" else ("failed", "html")
                        for r in rows}
    again = runs.acquire_run(t, out, n=5, run_ts="2025-07-02 12:00:00", mirror=mirror)
    assert again.join(log, "url", "left_semi").count() == 0
    t2 = _with(t, action_log=t.action_log.unionByName(log))
    plan2, _ = dlops.plan_downloads(t2.images, t2.action_log, t2.medium_rules, t2.classes, n=5)
    assert plan2.join(plan, "url", "left_semi").count() == 0


def test_continued_harvest_adds_each_new_record_once(spark):
    root, out = data_root("0.01"), scratch_path(spark, "t-harvest")
    key = ["source", "id", "url"]
    given = [tuple(r) for r in Tables(spark, root).images.collect()]
    held = {r[:3] for r in given}
    new = {}
    for r in sorted(harvest.item_records(spark, root).collect(), key=lambda r: r["link"]):
        new.setdefault(tuple(r[c] for c in key), r["medium"])
    want = Counter(given + [(*k, m) for k, m in new.items() if k not in held])
    for _ in range(2):
        assert Counter(tuple(r) for r in runs.continue_harvest(spark, root, out).collect()) == want


def test_resumed_downloads_save_every_format_and_end(spark):
    root, out = data_root("0.01"), scratch_path(spark, "t-downloads")
    rows = downloads.resume_downloads(spark, root, out).collect()
    assert {r["status"] for r in rows} == {"SUCCESS", "FAILURE"}
    for r in rows:
        if r["status"] == "SUCCESS":
            with open(os.path.join(out, "files", "IMAGES", "DOWNLOAD", r["path"]), "rb") as f:
                assert hashlib.sha256(f.read()).hexdigest() == r["sha256"]
    assert downloads.resume_downloads(spark, root, out).count() == 0


def test_raw_pages_are_read_by_their_character_set(spark, tmp_path):
    # made-up responses: (content type, body, expected text)
    cases = [("text/html; Charset=\"Shift_JIS\"", "\u5199\u771f".encode("shift_jis"), "\u5199\u771f"),
             ("text/html", "caf\u00e9".encode("latin-1"), "caf\u00e9"), (None, b"\xe9", "\u00e9"),
             ("text/html; charset=x-archive", "caf\u00e9".encode(), "caf\u00e9"),
             ("text/html; charset=unicode_escape", b"\\u00e9", "\\u00e9"),
             ("text/html; charset= 'UTF-8' ; v=1", b"a\xe9\r\n&amp;", "a\ufffd\r\n&amp;"), ("text/html; charset=utf-8", b"", ""),
             (None, None, None)]
    at = dt.datetime(2025, 1, 1)
    rows = [(f"u{i}", at, 200, c, None if b is None else bytearray(b), None) for i, (c, b, _) in enumerate(cases)]
    spark.createDataFrame(rows + rows[:2], SCHEMAS["page_responses"]).write.parquet(str(tmp_path / "page_responses.parquet"))
    store = str(tmp_path / "store.parquet")
    for _ in range(2):
        got = {r["url"]: r["html"] for r in runs.import_raw_pages(spark, str(tmp_path), store).collect()}
        assert got == {f"u{i}": text for i, (_, _, text) in enumerate(cases)}
        assert spark.read.parquet(store).count() == len(cases)


def test_file_uris_name_the_same_local_folder(spark):
    root = scratch_path(spark, "t-uri")
    df = spark.createDataFrame([("A/x.bin", bytearray(b"uri"))], "path string, content binary")
    for form in (root, "file:" + root, "file://" + root):
        assert write_files(df, form).first()["outcome"] == "written"
    assert open(os.path.join(root, "A/x.bin"), "rb").read() == b"uri"


def test_assets_of_one_item_keep_their_own_files(spark):
    """Invented records: one catalogue item under three URLs, which all plan the same file."""
    urls = [f"https://a.example/{name}.tif" for name in "abc"]
    bodies = {u: f"body of {u}".encode() for u in urls}
    mirror = spark.createDataFrame([(u, dt.datetime(2024, 1, 1), 200, b, None) for u, b in bodies.items()],
                                   "url string, fetched_at timestamp, http_status int, body binary, error string")
    t, out = Tables(spark, data_root("0.001")), scratch_path(spark, "clash")

    def run(part):
        plan = spark.createDataFrame([("POP", 1, "s", "7", u, "POP/s_7.tif") for u in part],
                                     "class string, rank int, source string, id string, url string, path string")
        return runs.acquire_run(t, out, plan=plan, mirror=mirror).collect()

    log = run(urls[1:]) + run(urls[:1])
    assert sorted((r["url"], r["status"]) for r in log) == [(u, "SUCCESS") for u in urls]
    saved = {r["url"]: r["path"] for r in spark.read.parquet(f"{out}/runs/writes.parquet").collect()}
    assert saved[urls[1]] == "IMAGES/DOWNLOAD/POP/s_7.tif"
    for url in urls:
        with open(f"{out.removeprefix('file:')}/files/{saved[url]}", "rb") as fh:
            assert fh.read() == bodies[url]
    assert runs.run_outcomes(spark, out).where("outcome = 'written'").count() == 1


def test_live_pages_are_read_in_the_declared_character_set(spark):
    # made-up answers of one word: declared, wrongly cased and unknown character sets, and no header
    word = "épreuve"
    answers = {"a": (word.encode("utf-16-le"), "text/html; charset=utf-16-le"), "b": (word.encode("cp1252"), 'text/html; Charset="Windows-1252"'),
               "c": (word.encode(), "text/html"), "d": (word.encode("latin-1"), "text/html"), "e": (word.encode(), "text/html; charset=nonsense")}

    def fetcher(url):
        if url[-1] not in answers:
            return 200, word.encode(), None
        body, header = answers[url[-1]]
        return 200, body, None, header

    urls = spark.createDataFrame([(f"https://one.example/{x}",) for x in "abcdef"], "url string")
    pages = fx.as_page(fx.fetch_urls(urls, fetcher, delay_s=0)).collect()
    assert {r["url"][-1]: r["html"] for r in pages} == dict.fromkeys("abcdef", word)
