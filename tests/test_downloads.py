"""Download planning on a small made-up catalogue and log, with the stored rules and classes."""

import pytest
from sqlcheck import data_root
from pyspark.sql import functions as F

from emulsion.functions.urls import asset_extension
from emulsion.operators import downloads as dl
from emulsion.sources.tables import SCHEMAS, Tables

DAY = "01/01/2024 00:00:00"


@pytest.fixture(scope="module")
def config(spark):
    t = Tables(spark, data_root("0.01"))
    return t.medium_rules, t.classes


def catalogue(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["images"])


def log_of(spark, rows):
    return spark.createDataFrame([(s, a, st, u, DAY) for s, a, st, u in rows], SCHEMAS["action_log"])


def test_quota_takes_n_per_run_and_the_next_run_continues(spark, config):
    rules, classes = config
    # five made-up cyanotypes, quota 2
    images = catalogue(spark, [("S", str(i), f"https://h.example/{i}.tif", "Cyanotype") for i in range(5)])
    first, _ = dl.plan_downloads(images, log_of(spark, []), rules, classes, n=2)
    taken = [r["id"] for r in first.orderBy("rank").collect()]
    assert taken == ["0", "1"]
    log = log_of(spark, [("", "download", "SUCCESS", f"https://h.example/{i}.tif") for i in taken])
    second, _ = dl.plan_downloads(images, log, rules, classes, n=2)
    assert [r["id"] for r in second.orderBy("rank").collect()] == ["2", "3"]


def test_each_record_is_classed_by_its_own_medium(spark, config):
    rules, classes = config
    # the same made-up id under two sources, one cyanotype and one rejected
    images = catalogue(spark, [("a", "1", "https://h.example/a1.tif", "Cyanotype"),
                               ("b", "1", "https://h.example/b1.tif", "Chromolithograph")])
    rows = dl.pending_by_class(images, log_of(spark, []), rules, classes).collect()
    assert [(r["class"], r["source"], r["id"]) for r in rows] == [("CYANOTYPE", "a", "1")]


def test_log_rows_that_block_and_that_do_not(spark, config):
    rules, classes = config
    images = catalogue(spark, [("S", str(i), f"https://h.example/{i}.tif", "Cyanotype") for i in range(4)])
    log = log_of(spark, [("", "download", "FAILURE", "https://h.example/0.tif"),
                         ("S", "image process", "SUCCESS", "https://h.example/1.tif"),
                         ("", "download", "SUCCESS", None)])
    pending = {r["id"] for r in dl.pending_downloads(images, log).collect()}
    assert pending == {"1", "2", "3"}      # a failure blocks; item rows and null URLs do not
    retried = {r["id"] for r in dl.pending_downloads(images, log, retry_failed=True).collect()}
    assert retried == {"0", "1", "2", "3"}


def test_shared_url_is_fetched_once_by_the_first_class(spark, config):
    rules, classes = config
    shared = "https://h.example/placeholder.tif"
    images = catalogue(spark, [("S", "1", shared, "Salt print"), ("S", "2", shared, "Albumen print"),
                               ("T", "3", shared, "Albumen print")])
    owners = dl.distinct_assets(images, log_of(spark, []), rules, classes).collect()
    assert len(owners) == 1
    o = owners[0]
    assert (o["class"], o["source"], o["id"], o["sharers"]) == ("ALBUMEN_PRINT", "S", "2", 3)


def test_extensions_and_unsafe_keys(spark, config):
    rules, classes = config
    urls = spark.createDataFrame([("https://h.example/b.tif?x=1",), ("https://h.example/scan.TIFF#p",),
                                  ("https://h.example/dir.v2/file",), ("https://h.example/a.",)], "url string")
    got = [r["e"] for r in urls.select(asset_extension("url").alias("e")).collect()]
    assert got == ["tif", "TIFF", "bin", "bin"]
    images = catalogue(spark, [("S/x", "1", "https://h.example/1.tif", "Cyanotype"),
                               ("S", "2", "https://h.example/2.tif", "Cyanotype")])
    manifest, rejected = dl.plan_downloads(images, log_of(spark, []), rules, classes)
    assert [r["path"] for r in manifest.collect()] == ["CYANOTYPE/S_2.tif"]
    assert [r["source"] for r in rejected.collect()] == ["S/x"]
    assert manifest.where(F.col("rank") != 1).count() == 0


def test_classes_from_a_stored_mediums_table(spark, config):
    rules, classes = config
    # made-up records: the same id under two sources, one reviewed to another class
    images = catalogue(spark, [("a", "1", "https://h.example/a1.tif", "Albumen print"),
                               ("b", "1", "https://h.example/b1.tif", "Chromolithograph")])
    mediums = spark.createDataFrame([("a", "1", "CYANOTYPE"), ("b", "1", "REMOVE")], SCHEMAS["mediums"])
    by_key = {(r["class"], r["source"]) for r in
              dl.pending_by_class(images, log_of(spark, []), rules, classes, mediums=mediums).collect()}
    assert by_key == {("CYANOTYPE", "a")}
    by_id = {(r["class"], r["source"]) for r in
             dl.pending_by_class(images, log_of(spark, []), rules, classes, mediums=mediums, keys=("id",)).collect()}
    assert by_id == {("CYANOTYPE", "a"), ("CYANOTYPE", "b")}     # an ID-only join lends classes across sources
    manifest, _ = dl.plan_downloads(images, log_of(spark, []), rules, classes, mediums=mediums)
    assert [r["path"] for r in manifest.collect()] == ["CYANOTYPE/a_1.tif"]


def _python_extension(url):
    import re
    path = re.split(r"[?#]", url, maxsplit=1)[0]
    segment = path.rsplit("/", 1)[-1]
    if "." not in segment:
        return "bin"
    m = re.search(r"[A-Za-z0-9]+$", segment.rsplit(".", 1)[1])
    return m.group(0) if m else "bin"


def _python_item_id(url):
    import re
    m = re.search(r"/([0-9]+)", url)
    return m.group(1) if m else None


def test_extension_and_id_rules_on_random_urls(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from emulsion.functions.urls import item_id

    # made-up URL-like text: path separators, dots, queries, fragments, digits and letters
    url_text = st.text(alphabet="ab.TIF09/?#-_:é", max_size=24)

    @settings(max_examples=4, deadline=None)
    @given(st.lists(url_text, min_size=50, max_size=200))
    def check(urls):
        df = spark.createDataFrame([(u,) for u in urls], "url string")
        rows = df.select(asset_extension("url").alias("e"), item_id("url").alias("i")).collect()
        assert [r["e"] for r in rows] == [_python_extension(u) for u in urls]
        assert [r["i"] for r in rows] == [_python_item_id(u) for u in urls]

    check()
