"""Sharing out assets that several classes could use, so that a download run fills most places.

URLs that may go to the same classes are interchangeable, so only the number of URLs for each
set of classes matters.  There are few such sets, however many URLs there are: Spark counts them, the
numbers are shared out exactly, and Spark then hands each URL to its class by its rank in its set.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.operators.downloads import ranked_rows

Kind = tuple[str, ...]


def share_out(available: dict[Kind, int], n: int) -> dict[tuple[Kind, str], int]:
    """How many URLs of each kind (the classes that may take them) go to each class: at most ``n``
    for a class and as many in total as possible.

    Classes with the fewest URLs are served first.  A class that finds no free URL takes over some
    of another class that can replace them, so no class loses a place once it is filled.
    """
    spare = dict(sorted(available.items()))
    given: dict[tuple[Kind, str], int] = {}
    supply = {c: sum(v for k, v in spare.items() if c in k) for k in spare for c in k}
    for needy in sorted(supply, key=lambda c: (supply[c], c)):
        missing = n
        while missing > 0:
            # the shortest chain of take-overs from the needy class to a kind with free URLs
            taken_from: dict[str, tuple[str, Kind]] = {}
            queue, end = deque([needy]), None
            while queue and end is None:
                c = queue.popleft()
                for kind in spare:
                    if c not in kind:
                        continue
                    if spare[kind] > 0:
                        end = (c, kind)
                        break
                    for other in kind:
                        if other != needy and other not in taken_from and given.get((kind, other), 0) > 0:
                            taken_from[other] = (c, kind)
                            queue.append(other)
            if end is None:
                break
            c, free = end
            chain = []
            while c != needy:
                taker, kind = taken_from[c]
                chain.append((kind, c, taker))
                c = taker
            amount = min([missing, spare[free], *[given[kind, loser] for kind, loser, _ in chain]])
            spare[free] -= amount
            given[free, end[0]] = given.get((free, end[0]), 0) + amount
            for kind, loser, taker in chain:
                given[kind, loser] -= amount
                given[kind, taker] = given.get((kind, taker), 0) + amount
            missing -= amount
    return {place: v for place, v in given.items() if v}


def fill_quotas(pending: DataFrame, n: int) -> DataFrame:
    """``(url, class, source, id)``: each URL of ``pending (class, source, id, url)`` in at most one of its
    classes, at most ``n`` in a class and as many as possible in total.

    ``source`` and ``id`` are the smallest pair that ``pending`` has for the URL and class.  The same
    input always gives the same rows, whatever its order and repeats.
    """
    spark = pending.sparkSession
    owners = pending.groupBy("url", "class").agg(F.min(F.struct("source", "id")).alias("owner"))
    choices = owners.groupBy("url").agg(F.sort_array(F.collect_list(F.struct("class", "owner"))).alias("choices"))
    ranked = ranked_rows(choices.withColumn("kind", F.col("choices.class")), "kind", ["url"])

    counts = {tuple(r["kind"]): r["n"] for r in ranked.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranges, used = [], {}
    for (kind, name), amount in sorted(share_out(counts, n).items()):
        first = used.get(kind, 0)
        ranges.append((list(kind), name, first, first + amount))
        used[kind] = first + amount
    places = spark.createDataFrame(ranges, "kind array<string>, class string, after long, last long")
    placed = ranked.join(places, "kind").where((F.col("rank") > F.col("after")) & (F.col("rank") <= F.col("last")))
    owner = F.get(F.filter("choices", lambda c: c["class"] == F.col("class")), 0)["owner"]
    return placed.select("url", "class", owner.alias("owner")).select("url", "class", "owner.source", "owner.id")
