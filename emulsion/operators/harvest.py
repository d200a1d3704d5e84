"""The catalogue harvest as DataFrame jobs over stored page fetches.

A harvest walks searches -> listing pages -> item pages -> image records.  Here every level
is a table: the search table expands to a page frontier, stored listing fetches give item
links, stored item fetches give records, and the action log decides what is new.  Nothing
loops over rows on the Spark driver; each step is a join, an aggregation or a
per-page Python tag stage (see ``emulsion.sources.pages``).

Site specifics live in a small profile table (``SiteProfile``): the item-link prefix, the
base URL that resolves relative item links, the metadata tag that holds the medium and the
link type of the master image.  Profiles and classes are configuration (a handful of
rows), so they become literal maps inside expressions instead of joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.functions.logtime import format_log_time
from emulsion.functions.medium import class_hints
from emulsion.operators.ledger import FAILURE, IMAGE_PROCESS, PAGE_PROCESS, SUCCESS
from emulsion.session import ship_package
from emulsion.sources import pages


@dataclass(frozen=True)
class SiteProfile:
    """How one catalogue's pages turn into records.

    Most catalogues need only the declarative fields.  A site whose item pages keep the
    medium or the master image elsewhere supplies ``extractor``: a function from the page
    body to ``(medium texts, master-image URL or None)``.  It runs in the same Python
    stage as the tokenizer, and its answer is turned into tags, so every later step is
    the same for all sites.
    """

    source: str                 # crawler name stored in images.source and the log
    item_prefix: str            # an item link starts with this text (relative links allowed)
    base_url: str = ""          # prefixed to item links that start with '/'
    meta_name: str = "dc.format"  # meta tag that holds the medium text
    meta_value: str = "content"   # attribute of that tag read as the text
    link_type: str = "image/tif"  # type of the link tag holding the master-image URL
    id_pattern: str = r"/([0-9]+)"  # the catalogue ID is the first group of the first match
    extractor: Callable[[str], tuple[list[str], str | None]] | None = field(default=None, compare=False)

    def tag_reader(self):
        """The extractor as a tag reader: its texts as meta tags, its URL as a link tag."""
        fn, meta_name, value_attr, link_type = self.extractor, self.meta_name, self.meta_value, self.link_type

        def read(html: str) -> list:
            texts, asset = fn(html)
            tags = [{"tag": "meta", "attrs": {"name": meta_name, value_attr: t}} for t in texts]
            if asset is not None:
                tags.append({"tag": "link", "attrs": {"type": link_type, "href": asset}})
            return tags
        return read


# The catalogues the default configuration harvests.
DEFAULT_PROFILES: tuple[SiteProfile, ...] = (
    SiteProfile("NorthgateLibraryCrawler", "https://www.northgate-library.example/pictures/item/"),
    SiteProfile("HarbourMuseumCrawler", "https://collection.harbour-museum.example/objects/"),
    SiteProfile("ValleyArchiveCrawler", "https://archive.valley-history.example/record/"),
    SiteProfile("CoastalGalleryCrawler", "/objects/", base_url="https://coastal-gallery.example"),
)


def _lit_map(pairs: Sequence[tuple[str, str]]) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def profile_value(profiles: Sequence[SiteProfile], source: Column, field: str) -> Column:
    return F.try_element_at(_lit_map([(p.source, getattr(p, field)) for p in profiles]), source)


def item_page_url(link: Column, source: Column, profiles: Sequence[SiteProfile]) -> Column:
    """The fetchable URL of an item link: relative links are put under the site's base."""
    base = F.coalesce(profile_value(profiles, source, "base_url"), F.lit(""))
    return F.when(link.startswith("/"), F.concat(base, link)).otherwise(link)


def profile_item_id(url: Column, source: Column, profiles: Sequence[SiteProfile]) -> Column:
    """The catalogue ID by the site's own pattern: the first group of its first match, or
    null when the URL has none."""
    expr = None
    for p in profiles:
        cond = source == F.lit(p.source)
        found = F.nullif(F.regexp_extract(url, p.id_pattern, 1), F.lit(""))
        expr = F.when(cond, found) if expr is None else expr.when(cond, found)
    return expr if expr is not None else F.lit(None).cast("string")


def item_page_profile(url: Column, profiles: Sequence[SiteProfile]) -> Column:
    """The source whose absolute item prefix the URL starts with, else null."""
    expr = None
    for p in profiles:
        prefix = p.item_prefix if not p.item_prefix.startswith("/") else p.base_url + p.item_prefix
        cond = url.startswith(prefix)
        expr = F.when(cond, F.lit(p.source)) if expr is None else expr.when(cond, F.lit(p.source))
    return expr if expr is not None else F.lit(None).cast("string")


def read_pages(snapshots: DataFrame, profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """Each URL's latest fetch with the ``tags`` of its page (null for a bad fetch) instead of
    the body: what every step below takes as ``latest``."""
    ship_package(snapshots.sparkSession)
    readers = {p.source: p.tag_reader() for p in profiles if p.extractor is not None}
    tags = pages.page_tags(F.when(pages.good_fetch(), F.col("html")), item_page_profile(F.col("url"), profiles), readers=readers)
    return pages.latest_fetches(snapshots, tags.alias("tags"))


# ----------------------------------------------------------------------------------------
# Searches


def page_frontier(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per listing page of each valid search; searches with a null page bound).

    ``sequence`` counts down when first > last, so reversed ranges are filtered first and
    give no rows.  Equal prefixes under different search ids each keep their own rows.
    """
    valid = searches.where(F.col("first_page").isNotNull() & F.col("last_page").isNotNull())
    bad = (searches.where(F.col("first_page").isNull() | F.col("last_page").isNull())
           .select("search_id", "source", "prefix", "first_page", "last_page",
                   F.lit("null_page_bound").alias("reason")))
    pages_ = (valid.where(F.col("first_page") <= F.col("last_page"))
              .select("search_id", "source", "prefix",
                      F.explode(F.sequence("first_page", "last_page")).alias("page")))
    frontier = pages_.select("search_id", F.col("page").cast("int").alias("page"),
                             F.concat(F.col("prefix"), F.col("page").cast("string")).alias("url"), "source")
    return frontier, bad


def search_hints(searches: DataFrame, classes: DataFrame) -> DataFrame:
    """(search_id, hint): the class with the greatest config_pos named in the upper-cased
    prefix as a plain substring, else null.  Each search has its own hint."""
    return class_hints(searches, F.upper("prefix"), classes, "hint").select("search_id", "hint")


# ----------------------------------------------------------------------------------------
# Listing pages


def listing_links(frontier: DataFrame, latest: DataFrame,
                  profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """(search_id, page, listing_url, source, link): item links on good latest listing fetches.

    The hrefs are matched against the item prefix of each search's own source.  Repeats
    within a page collapse.
    """
    hrefs = latest.where("good").select("url", pages.tag_values("tags", "a", "href").alias("hrefs"))
    joined = frontier.join(hrefs, "url")
    prefix = profile_value(profiles, F.col("source"), "item_prefix")
    links = joined.select("search_id", "page", F.col("url").alias("listing_url"), "source",
                          F.explode(F.filter("hrefs", lambda h: h.startswith(prefix))).alias("link"))
    return links.dropDuplicates(["search_id", "page", "link"])


def listing_pages(frontier: DataFrame, latest: DataFrame) -> DataFrame:
    """Frontier rows whose listing URL has a good latest fetch."""
    return frontier.join(latest.where("good").select("url"), "url", "left_semi")


def claimed_links(links: DataFrame) -> DataFrame:
    """Each link once, claimed by the smallest (search_id, page) that shows it.

    ``min`` of a struct is reduced map-side, so a link repeated on many pages (or one page
    repeated by many searches) contributes one row per task to the shuffle.
    """
    first = F.min(F.struct("search_id", "page", "listing_url", "source")).alias("c")
    return links.groupBy("link").agg(first).select("link", "c.search_id", "c.page", "c.listing_url", "c.source")


def logged(log: DataFrame, action: str, succeeded_only: bool = False) -> DataFrame:
    """URLs with at least one log row of ``action``, whatever the status (or only with a
    SUCCESS row when ``succeeded_only``)."""
    rows = log.where((F.col("action") == action) & F.col("url").isNotNull())
    if succeeded_only:
        rows = rows.where(F.col("status") == SUCCESS)
    return rows.select("url")


def unprocessed_links(claimed: DataFrame, log: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Claimed links without an 'image process' log row for the link as written.

    By default a failed item is never tried again; ``retry_failed`` re-queues links none
    of whose attempts succeeded.  A left anti join: the log is never collected or
    broadcast, since it keeps growing.
    """
    done = logged(log, IMAGE_PROCESS, succeeded_only=retry_failed).withColumnRenamed("url", "link")
    return claimed.join(done, "link", "left_anti")


# ----------------------------------------------------------------------------------------
# Item pages


def parse_items(fetched: DataFrame, profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """The record fields of item pages, from their tags.

    ``fetched`` has ``item_url``, ``good`` and ``tags`` (null for a missing or bad fetch) plus
    any columns to carry along.  Returns the same columns without the tags, plus ``id``,
    ``formats``, ``page_medium``, ``asset_url`` and ``has_asset``.
    """
    cols = [c for c in fetched.columns if c != "tags"]
    source = item_page_profile(F.col("item_url"), profiles)
    meta_name = profile_value(profiles, source, "meta_name")
    meta_value = profile_value(profiles, source, "meta_value")
    link_type = profile_value(profiles, source, "link_type")
    formats = F.transform(
        F.filter("tags", lambda t: (t["tag"] == "meta")
                 & F.coalesce(pages.attr(t, "name") == meta_name, F.lit(False))),
        lambda t: F.coalesce(F.try_element_at(t["attrs"], meta_value), F.lit("")))
    asset_links = F.transform(
        F.filter("tags", lambda t: (t["tag"] == "link")
                 & F.coalesce(pages.attr(t, "type") == link_type, F.lit(False))),
        lambda t: pages.attr(t, "href"))
    parsed = fetched.select(*cols, formats.alias("formats"), asset_links.alias("asset_links"))
    return parsed.select(*cols, profile_item_id(F.col("item_url"), source, profiles).alias("id"), "formats",
                         F.array_join(F.coalesce("formats", F.array().cast("array<string>")), ",")
                         .alias("page_medium"),
                         F.get("asset_links", 0).alias("asset_url"),
                         (F.coalesce(F.size("asset_links"), F.lit(0)) > 0).alias("has_asset"))


def item_details(items: DataFrame, latest: DataFrame, profiles: Sequence[SiteProfile] = DEFAULT_PROFILES,
                 keep_unfetched: bool = False) -> DataFrame:
    """``items`` (with ``item_url``) joined to each page's latest fetch and read once:
    good flag, id, medium formats and asset URL.  Items without a fetch are dropped, or kept
    with null details when ``keep_unfetched``."""
    fetched = latest.select(F.col("url").alias("item_url"), "good", "tags")
    joined = items.join(fetched, "item_url", "left" if keep_unfetched else "inner")
    return parse_items(joined, profiles)


def item_reason() -> Column:
    """Why an item page gives no record: fetch, no_id, no_asset, or null when it does."""
    return (F.when(~F.col("good"), F.lit("fetch"))
            .when(F.col("id").isNull(), F.lit("no_id"))
            .when(~F.col("has_asset"), F.lit("no_asset")))


def with_item_urls(links: DataFrame, profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    return links.withColumn("item_url", item_page_url(F.col("link"), F.col("source"), profiles))


def item_outcomes(unprocessed: DataFrame, latest: DataFrame,
                  profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """Per unprocessed link whose item page has a fetch: status and reason."""
    details = item_details(with_item_urls(unprocessed, profiles), latest, profiles)
    reason = item_reason()
    return details.select("link", "search_id", "page", "source", "item_url",
                          F.when(reason.isNull(), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"),
                          reason.alias("reason"), "id", "asset_url", "page_medium")


def item_records(unprocessed: DataFrame, latest: DataFrame, hints: DataFrame,
                 profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """New image records: (link, source, id, url, medium) for each successful item page.

    The medium is the claiming search's hint when it has one, else the page's own text.
    """
    outcomes = item_outcomes(unprocessed, latest, profiles).where(F.col("status") == SUCCESS)
    with_hint = outcomes.join(hints, "search_id", "left")
    return with_hint.select("link", "source", "id", F.col("asset_url").alias("url"),
                            F.coalesce(F.col("hint"), F.col("page_medium")).alias("medium"))


def new_records(records: DataFrame, images: DataFrame) -> DataFrame:
    """The ``images`` rows that ``records`` add: one for each (source, id, url) not there yet."""
    keys = ("source", "id", "url")
    one = records.groupBy(*keys).agg(F.min_by("medium", "link").alias("medium"))
    held = images.select(*[F.col(c).alias(f"_{c}") for c in keys])
    return one.join(held, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left_anti")


def effective_mediums(claimed: DataFrame, latest: DataFrame, hints: DataFrame,
                      profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """Per claimed link with a good item fetch: hint, the page's medium text and the result."""
    details = item_details(with_item_urls(claimed, profiles), latest, profiles).where("good")
    joined = details.join(hints, "search_id", "left")
    return joined.select("link", "hint", "page_medium",
                         F.coalesce(F.col("hint"), F.col("page_medium")).alias("medium"))


def page_outcomes(frontier: DataFrame, latest: DataFrame, claimed: DataFrame, log: DataFrame,
                  profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """Per good listing page: links claimed, skipped, succeeded, failed and not yet fetched.

    Links already logged are counted as skipped."""
    listing = listing_pages(frontier, latest).select("search_id", "page")
    done = logged(log, IMAGE_PROCESS).distinct().select(F.col("url").alias("link"), F.lit(True).alias("skipped"))
    links = with_item_urls(claimed, profiles).join(done, "link", "left")
    fetched = latest.select(F.col("url").alias("item_url"), "good", "tags")
    joined = links.join(fetched, "item_url", "left")
    details = parse_items(joined.select("search_id", "page", "link", "item_url", "skipped", "good", "tags"), profiles)
    state = details.select("search_id", "page",
                           F.when(F.col("skipped"), F.lit("skipped"))
                           .when(F.col("good").isNull(), F.lit("unfetched"))
                           .when(item_reason().isNull(), F.lit("success"))
                           .otherwise(F.lit("failure")).alias("state"))
    counts = state.groupBy("search_id", "page").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("state") == "skipped").alias("skipped"),
        F.count_if(F.col("state") == "success").alias("successes"),
        F.count_if(F.col("state") == "failure").alias("failures"),
        F.count_if(F.col("state") == "unfetched").alias("unfetched"))
    zero = F.lit(0).cast("bigint")
    out = listing.join(counts, ["search_id", "page"], "left")
    return out.select("search_id", "page", *[F.coalesce(c, zero).alias(c)
                                             for c in ("links", "skipped", "successes", "failures", "unfetched")])


# ----------------------------------------------------------------------------------------
# Resuming and logging a run


def work_list(frontier: DataFrame, links: DataFrame, log: DataFrame) -> DataFrame:
    """(url, kind, source): listing pages without a 'page process' row and item links
    without an 'image process' row, whatever the status.  The source is that of the
    smallest search id giving the URL."""
    listing = (frontier.groupBy("url").agg(F.min_by("source", "search_id").alias("source"))
               .join(logged(log, PAGE_PROCESS), "url", "left_anti")
               .select("url", F.lit("listing").alias("kind"), "source"))
    items = (links.groupBy("link").agg(F.min_by("source", "search_id").alias("source"))
             .withColumnRenamed("link", "url")
             .join(logged(log, IMAGE_PROCESS), "url", "left_anti")
             .select("url", F.lit("item").alias("kind"), "source"))
    return listing.unionByName(items)


def run_log_rows(work: DataFrame, latest: DataFrame, run_ts: str,
                 profiles: Sequence[SiteProfile] = DEFAULT_PROFILES, failed_pages: bool = False) -> DataFrame:
    """The log rows one run appends: an 'image process' row per fetched work-list item and
    a 'page process' SUCCESS row per work-list listing page with a good fetch.  With
    ``failed_pages``, listing pages whose fetch failed get a FAILURE row."""
    date = format_log_time(F.lit(run_ts).cast("timestamp_ntz"))
    items = with_item_urls(work.where(F.col("kind") == "item").withColumnRenamed("url", "link"), profiles)
    item_rows = item_details(items, latest, profiles).select(
        "source", F.lit(IMAGE_PROCESS).alias("action"),
        F.when(item_reason().isNull(), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"),
        F.col("link").alias("url"), date.alias("date"))
    page_rows = (work.where(F.col("kind") == "listing")
                 .join(latest.where(F.col("good") | F.lit(failed_pages)).select("url", "good"), "url")
                 .select("source", F.lit(PAGE_PROCESS).alias("action"),
                         F.when(F.col("good"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"),
                         "url", date.alias("date")))
    return item_rows.unionByName(page_rows)


def site_records(latest: DataFrame, profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """Records straight from stored item pages by site profile, no searches or hints:
    (page_url, source, id, url, medium) for each good item page with an id and asset link."""
    source = item_page_profile(F.col("url"), profiles)
    items = latest.select(F.col("url").alias("item_url"), source.alias("source"), "good", "tags")
    details = parse_items(items.where(F.col("source").isNotNull()), profiles)
    return details.where(item_reason().isNull()).select(
        F.col("item_url").alias("page_url"), "source", "id", F.col("asset_url").alias("url"),
        F.col("page_medium").alias("medium"))


def changed_records(latest: DataFrame, images: DataFrame, classes: DataFrame,
                    profiles: Sequence[SiteProfile] = DEFAULT_PROFILES) -> DataFrame:
    """Harvested items whose page now shows an asset URL or a medium that none of their ``images`` rows has.

    Of several pages of one item the one fetched last counts, then the smallest page URL.  A medium
    counts as unchanged when the page gives none, or when a row of the item holds a class name, which
    a search's hint put there.
    """
    source = item_page_profile(F.col("url"), profiles)
    items = latest.select(F.col("url").alias("item_url"), source.alias("source"), "fetched_at", "good", "tags")
    found = parse_items(items.where(F.col("source").isNotNull()), profiles).where(item_reason().isNull())
    newest = F.struct((-F.unix_micros("fetched_at")).alias("age"), "item_url", "asset_url", "page_medium")
    shown = found.groupBy("source", "id").agg(F.min(newest).alias("p")).select("source", "id", "p.asset_url", "p.page_medium")

    names = classes.select(F.col("class").alias("medium"), F.lit(True).alias("hinted")).distinct()
    held = images.select("source", "id", "url", "medium").distinct().join(names, "medium", "left")
    seen = shown.join(held, ["source", "id"]).groupBy("source", "id", "asset_url", "page_medium").agg(
        F.coalesce(F.bool_or(F.col("url") == F.col("asset_url")), F.lit(False)).alias("url_held"),
        F.coalesce(F.bool_or((F.col("medium") == F.col("page_medium")) | F.col("hinted")), F.lit(False)).alias("medium_held"))
    news = seen.select("source", "id", F.col("asset_url").alias("url"), F.col("page_medium").alias("medium"),
                       (F.col("asset_url").isNotNull() & ~F.col("url_held")).alias("url_changed"),
                       ((F.col("page_medium") != "") & ~F.col("medium_held")).alias("medium_changed"))
    return news.where(F.col("url_changed") | F.col("medium_changed"))
