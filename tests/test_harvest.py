"""Harvest jobs against a row-by-row Python reading of the same stored pages, plus
hand-made pages for the tokenizer cases (the pages below are made up for the tests)."""

import datetime as dt
import os

import pytest
from brute_harvest import Harvest, load
from sqlcheck import assert_same, data_root

from emulsion.operators import harvest as hv
from emulsion.plans import harvest
from emulsion.sources.pages import latest_snapshots, read_tags
from emulsion.sources.tables import SCHEMAS, Tables


def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


ROOTS = [pytest.param(lambda: data_root("0.01"), id="sf0.01"), pytest.param(odd_root, id="odd")]


@pytest.fixture(scope="module", params=ROOTS)
def case(request):
    root = request.param()
    return root, Harvest(root)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_links_match_python_reading(spark, case):
    root, h = case
    got = rows(harvest.extract_links(spark, root))
    assert got == {(s, p, u, link) for s, p, u, link, _ in h.links()}
    claimed = rows(harvest.distinct_links(spark, root))
    assert claimed == {(link, s, p, u) for link, (s, p, u, _) in h.claimed().items()}


def test_unprocessed_and_records(spark, case):
    root, h = case
    assert rows(harvest.unprocessed_urls(spark, root)) == {(k, v[3]) for k, v in h.unprocessed().items()}
    assert rows(harvest.item_records(spark, root)) == h.item_records()
    assert rows(harvest.item_outcomes(spark, root)) == h.item_outcomes()


def test_page_outcomes_add_up(spark, case):
    root, h = case
    got = rows(harvest.page_outcomes(spark, root))
    assert got == h.page_outcomes()
    for _, _, links, skipped, ok, bad, unfetched in got:
        assert links == skipped + ok + bad + unfetched


def test_work_list(spark, case):
    root, h = case
    assert rows(harvest.resume_harvest(spark, root)) == h.work_list()


def test_item_pages_and_mediums(spark, case):
    root, h = case
    formats = {(r["url"], tuple(r["formats"]), r["medium"]) for r in harvest.extract_formats(spark, root).collect()}
    assert formats == {(u, f, m) for u, f, m, _ in h.formats()}
    assets = {tuple(r) for r in harvest.extract_asset_url(spark, root).collect()}
    assert assets == {(u, a) for u, _, _, a in h.formats()}
    assert rows(harvest.effective_medium(spark, root)) == h.effective()
    assert rows(harvest.site_profiles(spark, root)) == h.site_records()


def test_log_rows_of_a_run(spark, case):
    root, h = case
    got = rows(harvest.log_outcomes(spark, root, run_ts="2025-07-01 08:09:10"))
    assert got == h.log_rows("01/07/2025 08:09:10")


def test_sql_stated_queries(spark):
    root = data_root("0.01")
    assert_same(harvest.page_frontier(spark, root), root, harvest.PAGE_FRONTIER_SQL)
    assert_same(harvest.url_medium_hint(spark, root), root, harvest.URL_MEDIUM_HINT_SQL)
    assert_same(harvest.ingest_page_snapshots(spark, root), root, harvest.INGEST_PAGE_SNAPSHOTS_SQL)
    assert_same(harvest.item_id(spark, root), root, harvest.ITEM_ID_SQL)


def test_tokenizer_cases():
    # made-up page: quoting, case, entities, comments and scripts
    page = ("<A HREF=/objects/1>x</A><a href='https://h.example/a?x=1&amp;y=2'>y</a>"
            "<a href=unquoted>z</a><!-- <a href='/objects/2'> --><script>'<a href=\"/objects/3\">'</script>"
            "<meta name=dc.format content='Albumen print'><meta name='DC.Format' content='no'>"
            "<link type='image/tiff' href='a.tiff'><link type=image/tif href='b.tif'>")
    tags = read_tags(page)
    hrefs = [a["href"] for t, a in ((x["tag"], x["attrs"]) for x in tags) if t == "a"]
    assert hrefs == ["/objects/1", "https://h.example/a?x=1&y=2", "unquoted"]
    assert read_tags(None) is None


def test_item_details_on_made_up_pages(spark):
    # made-up item pages covering the record rules
    ts = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 1, 2)
    base = "https://archive.valley-history.example/record/"
    snaps = [
        (base + "0012", ts, 200, "<meta name='dc.format' content='Salt print'><meta name='dc.format'>"
         "<link type='image/tif' href='https://x.example/m.tif'><link type='image/tif' href='second'>", None),
        (base + "abc", ts, 200, "<link type='image/tif' href='https://x.example/n.tif'>", None),
        (base + "77", ts, 200, "<link type='image/tiff' href='x'>", None),
        (base + "88", ts, 200, "<link type='image/tif' href='ok'>", None),
        (base + "88", later, 503, "busy", None),
    ]
    latest = hv.read_pages(spark.createDataFrame(snaps, SCHEMAS["page_snapshots"]))
    wanted = latest.select(latest.url.alias("item_url"))
    got = {r["item_url"]: r for r in hv.item_details(wanted, latest).collect()}
    first = got[base + "0012"]
    assert first["id"] == "0012" and first["formats"] == ["Salt print", ""]
    assert first["page_medium"] == "Salt print," and first["asset_url"] == "https://x.example/m.tif"
    assert got[base + "abc"]["id"] is None
    assert not got[base + "77"]["has_asset"]
    assert not got[base + "88"]["good"]


def test_log_outcomes_dates(spark):
    root = data_root("0.001")
    out = harvest.log_outcomes(spark, root, run_ts="2025-03-04 05:06:07").collect()
    assert out and all(r["date"] == "04/03/2025 05:06:07" for r in out)
    assert {r["action"] for r in out} <= {"image process", "page process"}


def test_site_with_its_own_extractor(spark):
    # a made-up catalogue whose item pages name the medium and the scan in plain text
    import re

    def extract(html):
        medium = re.findall(r"Process: ([^<]+)<", html)
        scan = re.search(r"Master: (\S+)<", html)
        return medium, scan.group(1) if scan else None

    site = hv.SiteProfile("HillsideCrawler", "https://hill.example/item/", id_pattern=r"item/(\w+)/",
                          extractor=extract)
    profiles = (*hv.DEFAULT_PROFILES, site)
    ts = dt.datetime(2024, 1, 1)
    snaps = spark.createDataFrame([
        ("https://hill.example/item/ab12/", ts, 200, "<p>Process: Salt print</p><p>Master: https://hill.example/m.tif</p>", None),
        ("https://hill.example/item/cd34/", ts, 200, "<p>Process: Cyanotype</p>", None),
        ("https://archive.valley-history.example/record/7", ts, 200,
         "<meta name='dc.format' content='Albumen print'><link type='image/tif' href='https://v.example/7.tif'>", None),
    ], SCHEMAS["page_snapshots"])
    got = {r["page_url"]: tuple(r)[1:] for r in hv.site_records(hv.read_pages(snaps, profiles), profiles).collect()}
    assert got == {
        "https://hill.example/item/ab12/": ("HillsideCrawler", "ab12", "https://hill.example/m.tif", "Salt print"),
        "https://archive.valley-history.example/record/7": ("ValleyArchiveCrawler", "7", "https://v.example/7.tif",
                                                            "Albumen print"),
    }


def test_retry_failed_requeues_items_without_success(spark):
    # made-up log rows and links
    log = spark.createDataFrame([
        ("S", "image process", "FAILURE", "https://x.example/1", "01/01/2024 00:00:00"),
        ("S", "image process", "FAILURE", "https://x.example/2", "01/01/2024 00:00:00"),
        ("S", "image process", "SUCCESS", "https://x.example/2", "02/01/2024 00:00:00"),
    ], SCHEMAS["action_log"])
    claimed = spark.createDataFrame([(u, 1, 1, "l", "S") for u in
                                     ("https://x.example/1", "https://x.example/2", "https://x.example/3")],
                                    "link string, search_id long, page int, listing_url string, source string")
    assert {r["link"] for r in hv.unprocessed_links(claimed, log).collect()} == {"https://x.example/3"}
    assert {r["link"] for r in hv.unprocessed_links(claimed, log, retry_failed=True).collect()} == {
        "https://x.example/1", "https://x.example/3"}


def test_hints_and_ranges(spark):
    classes = spark.read.parquet(os.path.join(data_root("0.01"), "classes.parquet"))
    # made-up searches: hints from plain substrings, and page ranges in both directions
    searches = spark.createDataFrame([
        (1, "S", "https://c.example.org/?q=Cyanotypes.&sp=", 1, 3),
        (2, "S", "https://c.example.org/?q=albumen+print&sp=", 2, 2),
        (3, "S", "https://c.example.org/?q=albumen_print&sp=", 3, 1),
        (4, "S", "https://c.example.org/?q=cyanotype&sort=popular&sp=", 1, None),
    ], SCHEMAS["searches"])
    hints = {r["search_id"]: r["hint"] for r in hv.search_hints(searches, classes).collect()}
    assert hints == {1: "CYANOTYPE", 2: None, 3: "ALBUMEN_PRINT", 4: "POP"}
    frontier, bad = hv.page_frontier(searches)
    assert sorted((r["search_id"], r["page"]) for r in frontier.collect()) == [(1, 1), (1, 2), (1, 3), (2, 2)]
    assert [r["search_id"] for r in bad.collect()] == [4]


def test_listing_page_links(spark):
    # a made-up listing page with repeats, case, entities, a relative link, a comment and a script
    page = ('<a href="https://c.example.org/item/007/">thumbnail</a>'
            "<A class=t HREF='https://c.example.org/item/007/'>title</A>"
            '<a href="https://c.example.org/item/8/?a=1&amp;b=2">entity</a>'
            '<a href="/item/9/">relative</a> <a name="top">no href</a>'
            '<!-- <a href="https://c.example.org/item/10/">comment</a> -->'
            "<script>var s = '<a href=\"https://c.example.org/item/11/\">';</script>")
    site = hv.SiteProfile("ExampleCrawler", "https://c.example.org/item/")
    frontier = spark.createDataFrame([(1, 1, "https://c.example.org/?p=1", "ExampleCrawler")],
                                     "search_id long, page int, url string, source string")
    snaps = spark.createDataFrame([("https://c.example.org/?p=1", dt.datetime(2024, 1, 1), 200, page, None)],
                                  SCHEMAS["page_snapshots"])
    links = hv.listing_links(frontier, hv.read_pages(snaps, (site,)), (site,))
    assert sorted(r["link"] for r in links.collect()) == ["https://c.example.org/item/007/",
                                                          "https://c.example.org/item/8/?a=1&b=2"]


def test_latest_fetch_on_random_fetches(spark):
    from brute_harvest import latest
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # made-up fetches of a few URLs at a few times, good and bad, with short bodies
    fetch = st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 3),
                      st.sampled_from([200, 204, 404, 503, None]), st.sampled_from(["", "a", "ab", "ba", None]),
                      st.sampled_from([None, None, "timeout"]))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(fetch, min_size=1, max_size=40))
    def check(rows):
        base = dt.datetime(2024, 1, 1)
        data = [(u, base + dt.timedelta(hours=h), s, html, err) for u, h, s, html, err in rows]
        df = spark.createDataFrame(data, SCHEMAS["page_snapshots"])
        got = {r["url"]: (r["fetched_at"], r["http_status"], r["html"], r["error"])
               for r in latest_snapshots(df).collect()}
        want = {u: (s["fetched_at"], s["http_status"], s["html"], s["error"])
                for u, s in latest([dict(zip(["url", "fetched_at", "http_status", "html", "error"], d))
                                    for d in data]).items()}
        assert got == want

    check()


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_changed_records_match_plain_reading(spark, where):
    root = os.path.join(os.environ["TEST_DATA_DIR"], where)
    want = Harvest(root).changed_records(load(root, "images"))
    assert rows(harvest.changed_records(spark, root)) == want and (want or where == "odd")


def test_records_and_log_rows_are_appended_once(spark, tmp_path):
    root, out = data_root("0.01"), str(tmp_path / "run")
    log = harvest.log_outcomes(spark, root, out_root=out)
    kept = spark.read.parquet(f"{out}/action_log.parquet")
    assert rows(kept.select(log.columns)) == rows(log)
    added = spark.read.parquet(f"{out}/images.parquet").collect()
    held = {(r["source"], r["id"], r["url"]) for r in Tables(spark, root).images.collect()}
    want = {(r[1], r[2], r[3]) for r in Harvest(root).item_records()} - held
    assert {(r["source"], r["id"], r["url"]) for r in added} == want and len(added) == len(want)
    # what is logged is no longer on the work list, and a second run adds nothing
    again = harvest.resume_harvest(spark, root, out)
    assert not rows(again.select("url")) & {(r["url"],) for r in log.collect()}
    assert rows(spark.read.parquet(f"{out}/runs/work_list.parquet").select(again.columns)) == rows(again)
    assert harvest.log_outcomes(spark, root, out_root=out).count() == 0
    assert spark.read.parquet(f"{out}/images.parquet").count() == len(added)
