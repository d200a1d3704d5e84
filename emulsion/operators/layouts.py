"""Learning where a site's item pages keep the asset URL and the medium.

Pages whose records are already in the catalogue are examples.  A place on a page is the first
tag of some name whose attribute has some value and which has another attribute, whose text
is read: for ``<meta name="dc.format" content="Cyanotype">`` it is (meta, name, dc.format,
content).  A place hits an example when its text is what the catalogue holds for the item, and
misses with any other text.  For each site and field the place with the most hits less misses
is learnt, and ``learnt_profile`` turns it into a site profile that a harvest can use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.operators.harvest import DEFAULT_PROFILES, SiteProfile, item_page_profile, profile_item_id
from emulsion.operators.ledger import IMAGE_PROCESS, SUCCESS
from emulsion.session import scratch_path, ship_package
from emulsion.sources import pages

PLACE = ["tag", "attribute", "value", "read"]
FIELDS = ("url", "medium")


def page_places(html: str | None) -> list[tuple]:
    """``(tag, attribute, value, read, text, tags)`` of every place on a page: the text of the
    first tag that fits, and how many do.  An attribute without a value has an empty text."""
    found: dict[tuple, list] = {}
    for tag in pages.read_tags(html, None) or []:
        attrs = {k: v or "" for k, v in tag["attrs"].items()}
        for attribute, value in attrs.items():
            for read, text in attrs.items():
                if read != attribute:
                    found.setdefault((tag["tag"], attribute, value, read), [text, 0])[1] += 1
    return [(*place, text, n) for place, (text, n) in found.items()]


def example_pages(snapshots: DataFrame, log: DataFrame, images: DataFrame, profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """``(page, source, id, places)`` of good item pages that the log calls processed and whose item
    is in ``images``.  Only pages in the log are read, and their bodies stay where they are scanned."""
    link = F.col("url")
    for p in profiles:
        if p.item_prefix.startswith("/"):  # the log has the link as the site writes it
            link = F.when(F.col("url").startswith(p.base_url + p.item_prefix), F.substr("url", F.lit(len(p.base_url) + 1))).otherwise(link)
    done = log.where((F.col("action") == IMAGE_PROCESS) & (F.col("status") == SUCCESS)).select(F.col("url").alias("link"), "source").distinct()

    # few pages at a time, since the places of a page take many times its memory
    places = F.udf(page_places, "array<struct<tag:string,attribute:string,value:string,read:string,text:string,tags:bigint>>", useArrow=False)

    ship_package(snapshots.sparkSession)
    logged = snapshots.withColumn("link", link).join(done.select("link"), "link", "left_semi")
    latest = pages.latest_fetches(logged, places(F.when(pages.good_fetch(), F.col("html"))).alias("places")).where("good")
    items = latest.select(F.col("url").alias("page"), link.alias("link"), profile_item_id(
        F.col("url"), item_page_profile(F.col("url"), profiles), profiles).alias("id"), "places")
    held = images.select("source", "id").distinct()
    return items.join(done, "link").join(held, ["source", "id"], "left_semi").select("page", "source", "id", "places")


def learn_layouts(snapshots: DataFrame, log: DataFrame, images: DataFrame, profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """``(source, field, tag, attribute, value, read, hits, misses)``: the best place of each site for
    the fields ``url`` and ``medium``.  Of equal places the rarer tag wins, then the smaller name."""
    spark = snapshots.sparkSession
    path = scratch_path(spark, "example-pages")
    examples = example_pages(snapshots, log, images, profiles)
    examples.write.parquet(path)
    examples = spark.read.schema(examples.schema).parquet(path)

    known = images.select("source", "id", F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in FIELDS])).alias("v"))
    known = known.select("source", "id", "v.*").where("text IS NOT NULL").distinct()
    # each value meets the pages of its item, so neither values nor pages are gathered
    fitting = F.filter("places", lambda p: p["text"] == F.col("text"))
    hits = (examples.join(known, ["source", "id"]).select("source", "field", "page", F.explode(fitting).alias("p"))
            .select("source", "field", "page", *[f"p.{c}" for c in PLACE]).distinct()
            .groupBy("source", "field", *PLACE).agg(F.count(F.lit(1)).alias("hits")))
    seen = (examples.select("source", F.explode("places").alias("p")).groupBy("source", *[F.col(f"p.{c}").alias(c) for c in PLACE])
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("p.tags").alias("tags")))
    rated = hits.join(seen, ["source", *PLACE]).withColumn("misses", F.col("pages") - F.col("hits"))
    order = F.struct((F.col("misses") - F.col("hits")).alias("balance"), "tags", *PLACE)
    best = rated.groupBy("source", "field").agg(F.min_by(F.struct(*PLACE, "hits", "misses"), order).alias("b"))
    return best.select("source", "field", "b.*")


def learnt_profile(profile: SiteProfile, layouts: DataFrame) -> SiteProfile:
    """``profile`` with an extractor that reads the places learnt for its source (two rows at most)."""
    places = {r["field"]: tuple(r[c] for c in PLACE) for r in layouts.where(F.col("source") == profile.source).collect()}

    def extract(html: str) -> tuple[list[str], str | None]:
        texts = {p[:4]: p[4] for p in page_places(html)}
        medium, url = (texts.get(places.get(f)) for f in ("medium", "url"))
        return ([] if medium is None else [medium]), url

    return SiteProfile(profile.source, profile.item_prefix, profile.base_url, id_pattern=profile.id_pattern, extractor=extract)
