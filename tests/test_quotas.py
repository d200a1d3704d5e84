"""Sharing out assets between classes: as many places filled as an exact matching fills."""

import random
from collections import Counter

import pytest
from sqlcheck import data_root

from emulsion.operators.quotas import fill_quotas, share_out
from emulsion.plans import downloads

PENDING = "class string, source string, id string, url string"


def most_places(urls: dict[str, set[str]], n: int) -> int:
    """The size of the largest assignment, found URL by URL with single take-overs."""
    place: dict[tuple[str, int], str] = {}

    def settle(url, tried):
        for spot in ((c, i) for c in sorted(urls[url]) for i in range(n)):
            if spot not in tried:
                tried.add(spot)
                if spot not in place or settle(place[spot], tried):
                    place[spot] = url
                    return True
        return False

    return sum(settle(url, set()) for url in urls)


@pytest.mark.parametrize("seed", range(40))
def test_shares_fill_as_many_places_as_a_matching(seed):
    # made-up URLs, each with one to four of five classes
    draw = random.Random(seed)
    urls = {f"u{i}": set(draw.sample("ABCDE", draw.choice([1, 1, 2, 3, 4]))) for i in range(draw.randint(1, 30))}
    n = draw.randint(0, 8)
    kinds = Counter(tuple(sorted(c)) for c in urls.values())
    given = share_out(dict(kinds), n)
    assert sum(given.values()) == most_places(urls, n)
    for kind, many in kinds.items():
        assert sum(v for (k, _), v in given.items() if k == kind) <= many
    for name in "ABCDE":
        assert sum(v for (_, c), v in given.items() if c == name) <= n
    assert all(c in k and v > 0 for (k, c), v in given.items())


def test_each_url_serves_the_class_that_needs_it(spark):
    # made-up records: both classes could use a, only DOP can use b; b is stored twice
    rows = [("DOP", "s", "2", "a"), ("DOP", "s", "1", "a"), ("POP", "s", "2", "a"), ("DOP", "s", "3", "b"), ("DOP", "s", "3", "b")]
    got = {tuple(r) for r in fill_quotas(spark.createDataFrame(rows, PENDING), 1).collect()}
    assert got == {("a", "POP", "s", "2"), ("b", "DOP", "s", "3")}
    assert fill_quotas(spark.createDataFrame([], PENDING), 3).collect() == []


def test_stored_assets_fill_the_quotas(spark):
    root, n = data_root("0.01"), 60
    pending = downloads.pending_by_class(spark, root).collect()
    owners, urls = {}, {}
    for r in pending:
        urls.setdefault(r["url"], set()).add(r["class"])
        key = (r["url"], r["class"])
        owners[key] = min(owners.get(key, (r["source"], r["id"])), (r["source"], r["id"]))
    got = downloads.fill_quotas(spark, root, n).collect()
    assert len({r["url"] for r in got}) == len(got) == most_places(urls, n)
    assert max(Counter(r["class"] for r in got).values()) <= n
    assert all(owners[r["url"], r["class"]] == (r["source"], r["id"]) for r in got)
    assert sorted(downloads.fill_quotas(spark, root, n).collect()) == sorted(got)
