"""Near-duplicate documents by fast similarity sketching, banding and exact comparison.

A document is the set of its runs of ``words`` words, in lower case A to Z.  Its sketch has a
fixed number of coordinates.  In each round every member of the set is hashed into one
coordinate, which keeps the smallest value of the earliest round; after as many rounds as
there are coordinates, later rounds fill one given coordinate each, so none stays empty.
Two sets agree in a coordinate with a chance equal to their similarity, and the share of equal
coordinates is as concentrated around it as with independent samples.

Documents that agree in a whole band of coordinates meet.  Equal sets are joined first and
count once.  In each band group everyone is compared with the smallest document, and after
that only documents that are still in different components; every link is confirmed on the
full sets.  Links are followed to connected components.

A null text or one without words has an empty set and is linked with nothing.  A text of
fewer words than a run is one run.  Ids may be numbers or text.  Rows that repeat a ``doc_id`` are
judged by their own texts; a row without an id is linked with nothing.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.llm.frames import stored, whole_row
from emulsion.llm.words import mix, run_hashes, word_bounds, word_hashes
from emulsion.session import ship_package

# 40 bands of 6 coordinates: two documents of similarity 0.8 miss each other in all bands
# with a chance of (1 - 0.8 ** 6) ** 40, about 5 in a million.
BANDS, ROWS = 40, 6

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of words."""
    data = _LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    hashes = word_hashes(data, *word_bounds(data))
    return np.unique(run_hashes(hashes, max(1, min(words, len(hashes)))))


def sketch(members: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """One value for each coordinate, from a set that isn't empty."""
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, -(-7 * size // len(members)))
    for first in range(0, 2 * size, step):
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        h = mix(members[None, :] + rounds * np.uint64(0xD6E8FEB86659FD93))
        place = np.where(rounds < size, ((h >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32), rounds - np.uint64(size))
        # coordinate, then round, then hash: the first of each coordinate is its value
        keys = np.sort((place << np.uint64(48) | rounds << np.uint64(32) | h & np.uint64(0xFFFFFFFF)).ravel())
        at = keys >> np.uint64(48)
        start = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        found = at[start].astype(np.int64)
        out[found] = np.minimum(out[found], keys[start])
        if out.max() != np.iinfo(np.uint64).max:
            break
    return out


def bands(members: np.ndarray) -> np.ndarray:
    """A hash of each band of the sketch."""
    parts = sketch(members).reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out * np.uint64(3) + parts[:, k])
    return out.view(np.int64)


def _digest(members: np.ndarray) -> bytes | None:
    """What names a set: equal sets have equal digests."""
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    @F.pandas_udf("n_shingles bigint, node binary, bands array<bigint>")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            members = shingles(text, words)
            out.append((len(members), _digest(members), bands(members) if len(members) else None))
        return pd.DataFrame(out, columns=["n_shingles", "node", "bands"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketches("text").alias("s")).select("doc_id", "text_key", "s.*")


def _full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``(node, set)`` for each of ``nodes (node, first_id)``, read from a text with that id."""
    @F.pandas_udf("digest binary, set binary")
    def members(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, words) for t in texts]
        return pd.DataFrame({"digest": [_digest(s) for s in sets], "set": [s.tobytes() for s in sets]})

    texts = docs.select("doc_id", "text").join(nodes, F.col("doc_id") == F.col("first_id"))
    members = members.asNondeterministic()  # else Spark reads each text once for the filter and once for the set
    found = texts.select("node", members("text").alias("s")).where("node = s.digest")  # the id may have other texts too
    return stored(found.select("node", "s.set").dropDuplicates(["node"]), "shingle-sets")


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(left, "a").join(right, "b").where(similar("set_a", "set_b")).select("a", "b")


def _bridges(components: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between documents of different components, enough to connect all components
    that any link connects.  Only members outside the largest component are looked up in
    the others, since every pair across components has at least one of them."""
    _, label, size = np.unique(components, return_inverse=True, return_counts=True)
    lengths = np.array([len(s) for s in sets])
    vocabulary, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], lengths.cumsum()[:-1]])
    present, found = np.zeros(len(vocabulary), np.int64), []
    for i in np.flatnonzero(label != size.argmax()):
        own = place[starts[i]: starts[i] + lengths[i]]
        present[own] = 1
        shared = np.add.reduceat(present[place], starts)
        present[own] = 0
        linked = 100 * shared >= percent * (lengths + lengths[i] - shared)
        for j in np.flatnonzero(linked & (label != label[i])):
            if label[j] != label[i]:
                found.append((i, j))
                label[label == label[j]] = label[i]
    return found


def _cross_links(placed: DataFrame, sets: DataFrame, percent: int, cell: int = 1000, cell_bytes: int = 1 << 26) -> DataFrame:
    """Links ``(a, b)`` between components whose documents meet in a band group.  A component counts as one,
    however many of its documents have links and in however many groups.  A group is cut into blocks of
    about ``cell`` documents, or fewer when their sets take more than ``cell_bytes``, and each pair
    of blocks is compared in a task of its own."""
    sized = placed.join(sets.select("node", F.length("set").alias("bytes")), "node")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / cell), F.ceil(F.sum("bytes") / cell_bytes))
    groups = sized.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks.alias("blocks")).where("low <> high")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    cells = (placed.join(groups.select("band", "blocks"), "band")
             .select("band", "node", "component", block.alias("block"), other.alias("other"))
             .select("band", "node", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["component"].to_numpy()
        found = _bridges(ids, [np.frombuffer(s, np.uint64) for s in group["set"]], percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype=ids.dtype)

    kind = placed.schema["component"].dataType.simpleString()
    links = cells.join(sets, "node").groupBy("band", "x", "y").applyInPandas(compared, f"a {kind}, b {kind}")
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``: the smallest id reachable.  Each id points to its
    smallest neighbour, and what points to the same id in the end becomes one.  Only links between the
    ids that are left go into the next round, so most links are followed once."""
    found = []
    while not found or not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        tops = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
        moved = True
        while moved:  # each step doubles how far the pointers reach
            above = tops.select(F.col("id").alias("before"), "component")
            steps = stored(tops.withColumnRenamed("component", "before").join(above, "before").select("id", "before", "component"), "labels")
            tops, moved = steps.select("id", "component"), not steps.where("before <> component").isEmpty()
        found.append(tops)
        ends = links.join(tops.toDF("a", "x"), "a").join(tops.toDF("b", "y"), "b").where("x <> y")
        links = stored(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    labels = found[0]
    for tops in found[1:]:
        labels = labels.join(tops.toDF("component", "top"), "component", "left").select("id", F.coalesce("top", "component").alias("component"))
    return stored(labels, "components") if len(found) > 1 else labels


def _placed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, kept)`` for every row."""
    ship_package(docs.sparkSession)
    sketched = stored(_sketched(docs, words), "sketches")
    nodes = stored(sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands")), "distinct-sets")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(banded.join(met, "band"), "band-members")
    # who meets many others is near the middle of its group, and most of the group is near it
    central = stored(members.groupBy("node").agg(F.sum("size").alias("weight")), "centrality")
    sets = _full_sets(docs, nodes.select("node", "first_id").join(central, "node", "left_semi"), words)
    middle = members.join(central, "node").groupBy("band").agg(
        F.min_by("node", F.struct(-F.col("weight"), "node")).alias("middle"))
    stars = (members.join(middle, "band").where("node <> middle")
             .select(F.least("node", "middle").alias("a"), F.greatest("node", "middle").alias("b")).distinct())
    links = stored(_similar_pairs(stars, sets, percent), "links")

    first = components(links)
    placed = stored(members.join(first.withColumnRenamed("id", "node"), "node", "left")
                    .select("band", "node", F.coalesce("component", "node").alias("component")), "placed")
    more = stored(_cross_links(placed, sets, percent), "links")
    final = components(more).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    known = nodes.select("node", "first_id").join(first.withColumnRenamed("id", "node"), "node", "left")
    named = stored(known.withColumn("component", F.coalesce("component", "node")).join(final, "component", "left").select(
        "node", "first_id", F.coalesce("joined", "component").alias("component")), "placed-sets")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return sketched.join(named.join(smallest, "component").select("node", "smallest"), "node", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row: documents whose sets share at
    least ``percent`` of their union are linked, and the smallest id of a component stays."""
    return _placed(docs, words, percent).drop("text_key")


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, all columns as they were.  Of rows that share
    an id, only those go whose own text is a copy of another document."""
    gone = _placed(docs, words, percent).where("NOT kept").select(F.col("doc_id").alias("gone"), F.col("text_key").alias("gone_text")).distinct()
    rows = docs.select(whole_row(docs).alias("row"), F.xxhash64("text").alias("text_key"))
    same = (F.col("row.doc_id") == F.col("gone")) & (F.col("text_key") == F.col("gone_text"))
    return rows.join(gone, same, "left_anti").select("row.*")
