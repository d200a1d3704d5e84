"""Stored page fetches: choosing each URL's latest fetch, and reading HTML tags from it.

A page table has one row per fetch: ``(url, fetched_at, http_status, html, error)``.
Refetches, error bodies and late rows are normal, so every job reduces the table to each
URL's latest fetch (one partially aggregated shuffle on ``url``).  Tags are read before that,
where the page is scanned, so that no page body is sorted or shuffled.

Tag reading runs once per fetch in a Python UDF, which holds few pages at a time, with the standard library's
HTML tokenizer (``html.parser``): tag and attribute names are lower-cased, quoted and
unquoted values are accepted, character references are decoded, and comments and the
insides of ``script`` and ``style`` hold no tags.  Only the tags a caller asks for leave
the Python stage, as ``array<struct<tag, attrs map>>`` in document order; everything else
(which link, which meta tag) is a native higher-order expression over that array.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Mapping, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.session import ship_package

TAGS_TYPE = "array<struct<tag:string,attrs:map<string,string>>>"
# the tags the catalogue jobs read: links on listing pages, metadata and asset links on items
DEFAULT_TAGS = ("a", "meta", "link")


def good_fetch() -> Column:
    """A fetch worked: status 200 to 299, no error and a body (never null)."""
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False)) & F.col("error").isNull() \
        & F.col("html").isNotNull()


def latest_fetches(snapshots: DataFrame, *content: Column) -> DataFrame:
    """``url, fetched_at, http_status, error, good`` of each URL's latest fetch, and the
    ``content`` columns, which are computed where the fetch is read.

    At equal times a good fetch wins over a bad one, then the longer body, then the greater
    SHA-256 digest of the body (so exact repeats collapse and the choice never depends on
    row order).  Only what ``content`` names of a body crosses the shuffle.
    """
    order = F.struct(F.col("fetched_at"), good_fetch().alias("good"), F.coalesce(F.length("html"), F.lit(-1)),
                     F.sha2("html", 256), F.col("http_status"), F.col("error"))
    rows = snapshots.select("url", "fetched_at", "http_status", "error", good_fetch().alias("good"), *content,
                            order.alias("__order"))
    value = F.struct(*[c for c in rows.columns if c not in ("url", "__order")])
    return rows.groupBy("url").agg(F.max_by(value, "__order").alias("s")).select("url", "s.*")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each URL's latest fetch with its body, and a ``good`` flag."""
    return latest_fetches(snapshots, F.col("html")).select("url", "fetched_at", "http_status", "html", "error", "good")


# codecs of Python itself that are no character sets of the web
PYTHON_CODECS = {"idna", "mbcs", "oem", "punycode", "raw_unicode_escape", "undefined", "unicode_escape"}


def known_charset(name: str) -> str:
    """``name`` when it names a character set, else UTF-8."""
    try:
        found = codecs.lookup(name)
        b"".decode(name)
        return "utf-8" if found.name.replace("-", "_") in PYTHON_CODECS else name
    except (LookupError, ValueError):
        return "utf-8"


# the charset parameter of a content type header
CHARSET = r"(?i)(?:^|;)\s*charset\s*=([^;]*)"


def decoded_pages(responses: DataFrame) -> DataFrame:
    """Raw responses (``content_type``, ``body``) with the body as text in ``html``.

    The charset parameter of the header decides; without one it is ISO-8859-1, and an unknown
    name counts as UTF-8.  Invalid bytes become U+FFFD.
    """
    header = F.coalesce("content_type", F.lit(""))
    named = F.lower(F.regexp_replace(F.regexp_extract(header, CHARSET, 1), r"[\s\"']", ""))

    @F.pandas_udf("string")
    def read(bodies: pd.Series, charsets: pd.Series) -> pd.Series:
        known = {name: known_charset(name) for name in charsets.unique()}
        texts = [None if b is None else bytes(b).decode(known[c], "replace") for b, c in zip(bodies, charsets)]
        return pd.Series(texts, dtype=object)

    ship_package(responses.sparkSession)
    charset = F.when(header.rlike(CHARSET), named).otherwise(F.lit("iso-8859-1"))
    return responses.withColumn("html", read("body", charset)).drop("body", "content_type")


class _TagReader(HTMLParser):
    def __init__(self, wanted: frozenset[str] | None):
        super().__init__(convert_charrefs=True)
        self.wanted = wanted
        self.tags: list[dict] = []

    def parse_marked_section(self, i, report=1):
        # markup such as <![if x]> or <![foo[x]]> is a comment up to the next > in HTML
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        if self.wanted is None or tag in self.wanted:
            found: dict[str, str | None] = {}
            for key, value in attrs:
                # the first of repeated attributes counts, as in the HTML standard
                found.setdefault(key, value)
            self.tags.append({"tag": tag, "attrs": found})


def read_tags(html: str | None, wanted: Sequence[str] | None = DEFAULT_TAGS) -> list[dict] | None:
    """The wanted start tags (all for None) of one page in document order, or None for a missing body."""
    if html is None:
        return None
    reader = _TagReader(None if wanted is None else frozenset(wanted))
    reader.feed(html)
    reader.close()
    return reader.tags


TagReader = Callable[[str], list]


def page_tags(html: Column, site: Column, wanted: Sequence[str] = DEFAULT_TAGS,
              readers: Mapping[str, TagReader] | None = None) -> Column:
    """The wanted tags of a body column.

    ``readers`` maps values of ``site`` to a function that reads a body its own way and
    returns tags in the same shape; of such a page the tokenizer only reads the links.
    """
    readers, wanted = dict(readers or {}), tuple(wanted)

    def read(body: str | None, name: str | None) -> list[dict] | None:
        own = readers.get(name) if body is not None else None
        return read_tags(body, ("a",)) + own(body) if own else read_tags(body, wanted)

    # tags take many times the memory of their page, so they aren't gathered in Arrow batches of thousands of pages
    return F.udf(read, TAGS_TYPE, useArrow=False)(html, site)


# ----------------------------------------------------------------------------------------
# Expressions over the tags array


def attr(tag: Column, name: str) -> Column:
    return F.try_element_at(tag["attrs"], F.lit(name))


def tag_values(tags: Column | str, tag: str, value_attr: str, where_attr: str | None = None,
               where_value: str | None = None, missing: str | None = None) -> Column:
    """``value_attr`` of every ``tag`` (optionally only where ``where_attr`` equals
    ``where_value`` exactly), in document order; a missing value gives ``missing``."""
    t = F.col(tags) if isinstance(tags, str) else tags

    def keep(x):
        cond = x["tag"] == F.lit(tag)
        if where_attr is not None:
            cond = cond & F.coalesce(attr(x, where_attr) == F.lit(where_value), F.lit(False))
        return cond

    picked = F.filter(t, keep)
    values = F.transform(picked, lambda x: attr(x, value_attr))
    if missing is not None:
        values = F.transform(values, lambda v: F.coalesce(v, F.lit(missing)))
    return values
