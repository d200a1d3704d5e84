"""Learnt page layouts, suggested aliases and repeated photographs against plain comparisons."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from imagefiles import png, tiff
from sqlcheck import data_root

from emulsion.operators import aliases, harvest, layouts, likeness
from emulsion.plans import harvest as harvest_jobs
from emulsion.plans import images as image_jobs
from emulsion.sources import pages
from emulsion.sources.images import DecodeError, decode
from emulsion.sources.tables import SCHEMAS, Tables


def plain_layouts(t):
    """Every example page read on its own, every place counted in dictionaries."""
    held = defaultdict(lambda: {"url": set(), "medium": set()})
    for r in t.images.collect():
        held[r["source"], r["id"]]["url"].add(r["url"])
        held[r["source"], r["id"]]["medium"].add(r["medium"])
    done = {(r["url"], r["source"]) for r in t.action_log.collect() if r["action"] == "image process" and r["status"] == "SUCCESS"}
    sources = {s for _, s in done}
    hits, seen, tags = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for page in pages.latest_snapshots(t.page_snapshots).where("good").collect():
        link = page["url"].removeprefix("https://coastal-gallery.example") if "/objects/" in page["url"] else page["url"]
        digits = [p for p in page["url"].split("/") if p[:1].isdigit() and p[0].isascii()]
        for source in sources:
            item = (source, "".join(c if c.isdigit() else " " for c in digits[0]).split()[0]) if digits else None
            if (link, source) not in done or item not in held:
                continue
            for *place, text, n in layouts.page_places(page["html"]):
                seen[source][tuple(place)] += 1
                tags[source][tuple(place)] += n
                for field in ("url", "medium"):
                    hits[source, field][tuple(place)] += text in held[item][field]
    out = set()
    for (source, field), found in hits.items():
        rated = [(seen[source][p] - 2 * h, tags[source][p], p, h) for p, h in found.items() if h]
        if rated:
            _, _, place, h = min(rated)
            out.add((source, field, *place, h, seen[source][place] - h))
    return out


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_layouts_equal_a_plain_count(spark, where):
    root = data_root("0.01").replace("sf0.01", where)
    got = {tuple(r) for r in harvest_jobs.learn_site_profiles(spark, root).collect()}
    assert got == plain_layouts(Tables(spark, root))
    assert where == "odd" or len(got) >= 4


def test_a_changed_layout_is_harvested_without_new_code(spark):
    """A made-up site that keeps its texts in other tags than the profile says."""
    site = harvest.SiteProfile("NewCrawler", "https://new.example/item/")
    body = "<html><span itemprop='material' data-text='{m}'></span><a class=master href='https://new.example/{i}.tif'>get</a><a class=x href=y></a></html>"
    mediums = ["Cyanotype", "Albumen print", "Carbon", "Cyanotype"]
    page = [(f"https://new.example/item/{i}", None, 200, body.format(m=m, i=i), None) for i, m in enumerate(mediums * 2)]
    snapshots = spark.createDataFrame(page, SCHEMAS["page_snapshots"])
    known = [("NewCrawler", str(i), f"https://new.example/{i}.tif", m) for i, m in enumerate(mediums)]
    log = [("NewCrawler", "image process", "SUCCESS", p[0], "01/01/2025 00:00:00") for p in page]
    learnt = layouts.learn_layouts(snapshots, spark.createDataFrame(log, SCHEMAS["action_log"]), spark.createDataFrame(known, SCHEMAS["images"]), [site])
    assert {(r["field"], r["tag"], r["attribute"], r["value"], r["read"], r["hits"], r["misses"]) for r in learnt.collect()} == {
        ("medium", "span", "itemprop", "material", "data-text", 4, 0), ("url", "a", "class", "master", "href", 4, 0)}
    profile = layouts.learnt_profile(site, learnt)
    records = harvest.site_records(harvest.read_pages(snapshots, [profile]), [profile]).collect()
    assert {(r["id"], r["url"], r["medium"]) for r in records} == {(str(i), f"https://new.example/{i}.tif", m) for i, m in enumerate(mediums * 2)}


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(4)
    words = ["SILVER", "GELATIN", "PRINT", "ALBUMEN", "TYPE", "É", "AB"]
    texts = [sorted({" ".join(rng.choices(words, k=rng.randrange(1, 5))) for _ in range(n)}) for n in (120, 90)]
    left, right = (spark.createDataFrame([(x,) for x in t], "text string") for t in texts)
    runs = {x: {x[i:i + 3] for i in range(len(x) - 2)} for t in texts for x in t}
    for percent in (40, 75):
        expected = {(a, b) for a in texts[0] for b in texts[1] if runs[a] and runs[b] and 100 * len(runs[a] & runs[b]) >= percent * len(runs[a] | runs[b])}
        assert {(r["text"], r["other"]) for r in aliases.similar_texts(left, right, percent).collect()} == expected
    plan = aliases.similar_texts(left, right, 40)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_each_block_gives_one_alias_for_a_text(spark, monkeypatch):
    """The best of every block, so the number of rows doesn't grow with the number of similar pairs."""
    monkeypatch.setattr(aliases, "BLOCK", 50)
    left, right = ([f"ALBUMEN PRINT {side} {i}" for i in range(n)] for side, n in (("A", 60), ("B", 120)))
    tables = [spark.createDataFrame([(x,) for x in t], "text string") for t in (left, right)]
    pairs = aliases.similar_texts(*tables, 40).collect()
    best = aliases.similar_texts(*tables, 40, best=True).collect()
    assert len(pairs) > 2000 and len(best) <= 3 * len(left)

    def first(rows):
        return {text: min((-r["similarity"], r["other"]) for r in rows if r["text"] == text) for text in left}

    assert first(best) == first(pairs)


def plain_repeats(photos, most=3):
    out = set()
    for path, marks in photos.items():
        for other in sorted(photos):
            differing = bin((marks ^ photos[other]) & (1 << 64) - 1).count("1")
            if other < path and differing <= most:
                out.add((path, other, differing))
                break
    return out


def test_repeated_photos_equal_all_pairs(spark):
    root = data_root("0.01")
    classes = {r["class"] for r in Tables(spark, root).classes.collect()}
    photos = {}
    for r in Tables(spark, root).image_files.collect():
        parts = r["path"].split("/")
        if len(parts) == 4 and parts[:2] == ["IMAGES", "DOWNLOAD"] and parts[2] in classes:
            try:
                marks = likeness.tone_marks(decode(r["content"])[2])
            except DecodeError:
                continue
            if marks is not None:
                photos[r["path"]] = marks
    assert len(photos) > 20
    assert {tuple(r) for r in image_jobs.repeated_photos(spark, root).collect()} == plain_repeats(photos)
    rng = random.Random(2)
    marks = [rng.getrandbits(64) - (1 << 63) for _ in range(40)]
    for _ in range(400):  # a few marks changed, now and then none
        changed = rng.choice(marks) ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(6)))
        marks.append(changed)
    photos = {f"p{i:04}": m for i, m in enumerate(rng.sample(marks, len(marks)))}
    table = spark.createDataFrame(list(photos.items()), "path string, marks long")
    assert {tuple(r) for r in likeness.repeated_photos(table).collect()} == plain_repeats(photos)


def test_resized_and_brighter_copies_are_found(spark):
    """Made-up pictures: smooth tones, twice as large and lighter in the copy."""
    y, x = np.mgrid[0:40, 0:45]
    pictures = [np.repeat((100 + 60 * np.sin(x / (4 + k) + k) * np.cos(y / (7 + 2 * k)))[:, :, None], 3, 2).astype(np.uint8) for k in range(6)]
    files = [(f"a{k}", png(p)) for k, p in enumerate(pictures)] + [(f"b{k}", tiff(p.repeat(2, 0).repeat(2, 1) + 40)) for k, p in enumerate(pictures)]
    files += [("c", png(pictures[0][:8])), ("d", b"no image"), ("e", None)]
    table = spark.createDataFrame(files, "path string, content binary")
    found = {r["path"]: (r["copy_of"], r["differing"]) for r in likeness.repeated_photos(likeness.photo_marks(table)).collect()}
    assert found == {f"b{k}": (f"a{k}", 0) for k in range(6)}


def test_tags_are_not_gathered_over_thousands_of_pages(spark):
    """Tags take many times the memory of their page, and an Arrow batch holds up to 10,000 pages."""
    snapshots = spark.createDataFrame([], SCHEMAS["page_snapshots"])
    plan = harvest.read_pages(snapshots).select("tags")._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
