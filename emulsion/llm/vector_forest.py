"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label again and again by a random direction, at the median of
a bounded sample, until a leaf holds about ``leaf`` vectors.  Vectors close to a split go to both sides,
as far as the projections of a linked pair usually lie apart, so one tree rarely parts a pair
and all trees hardly ever do.  Within a leaf all vectors are compared in double precision.  A pair
that meets in several leaves counts in the first of them only, which both vectors can tell from
the leaves they are in, so no list of pairs is ever built.

Equal vectors are compared once and counted as often as they occur.  A leaf that can't be split, since
its vectors lie closer together than a split is wide, is cut into blocks, and each pair of blocks is
compared in a task of its own.

A label or vector that is null, a zero vector, and one with a null or non-finite component are
linked with nothing.  So are vectors of different lengths.  Rows that repeat a ``vec_id`` are vectors of
their own; a component is named by its smallest id, null only if all its ids are.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.llm.frames import stored, unit_hash
from emulsion.llm.near_dedup import components
from emulsion.llm.words import mix
from emulsion.session import ship_package

LEVELS = 5  # splits below each other that one sample settles
SAMPLE = 4096  # vectors that settle them
NODES = 2 ** (LEVELS + 1) - 1
DIRECTIONS = 1024  # random directions that the splits choose from


def _units(vectors: pd.Series, kind: str) -> np.ndarray:
    """Vectors, stored as numbers of ``kind``, as rows of length 1 in double precision."""
    rows = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(1)[:, None]  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1)[:, None]


@lru_cache(maxsize=4)
def _all_directions(dims: int) -> np.ndarray:
    rows = np.random.default_rng(dims).normal(size=(DIRECTIONS, dims))
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _directions(places: np.ndarray | int, nodes: np.ndarray | int, dims: int) -> np.ndarray:
    """The unit direction that splits each of ``nodes`` below ``places``."""
    split = np.asarray(places, np.int64).astype(np.uint64) + np.asarray(nodes, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return _all_directions(dims)[(mix(split) % np.uint64(DIRECTIONS)).astype(np.int64)]


def _sides(at: np.ndarray, cut: float, gap: float) -> tuple[np.ndarray, np.ndarray]:
    return at < cut + gap, at >= cut - gap


def find_cuts(units: np.ndarray, place: int, share: float, leaf: int, gap: float) -> np.ndarray:
    """Where each node below ``place`` is split, NaN where it isn't.  ``units`` is a ``share`` of its vectors."""
    cuts = np.full(NODES // 2, np.nan)
    towards = units @ _directions(place, np.arange(NODES // 2), units.shape[1]).T
    held = {0: np.arange(len(units))}
    for node in range(NODES // 2):
        rows = held.pop(node, None)
        if rows is None or len(rows) <= leaf * share:
            continue
        at = towards[rows, node]
        left, right = _sides(at, cut := np.median(at), gap)
        if max(left.sum(), right.sum()) > 0.9 * len(rows):
            continue  # too close together for this split to part them
        cuts[node] = cut
        held[2 * node + 1], held[2 * node + 2] = rows[left], rows[right]
    return cuts


def leaves_below(units: np.ndarray, places: np.ndarray | int, cuts: np.ndarray, gap: float) -> np.ndarray:
    """Which of the nodes below its place end up holding each vector.  ``places`` and ``cuts`` are those of
    each vector, or the same for all; vectors of many places take no longer than those of one."""
    n, dims = units.shape
    places, cuts = np.broadcast_to(places, n), np.broadcast_to(cuts, (n, NODES // 2))
    held = np.zeros((n, NODES), bool)
    held[:, 0] = True
    for node in range(NODES // 2):
        rows = np.flatnonzero(held[:, node] & ~np.isnan(cuts[:, node]))
        at = np.einsum("ij,ij->i", units[rows], _directions(places[rows], node, dims))
        held[rows, 2 * node + 1], held[rows, 2 * node + 2] = _sides(at, cuts[rows, node], gap)
        held[rows, node] = False
    return held


def _distinct_vectors(rows: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Every row with the digest of its label and vector, null if it links with nothing, and the
    distinct vectors ``(node, label, vector, copies)``."""
    @F.pandas_udf("node binary, vector binary")
    def packed(labels: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        out = []
        for label, vector in zip(labels, vectors):
            data = np.asarray(vector, kind) + np.zeros(1, kind) if vector is not None else np.zeros(0)  # one kind of zero
            if label is None or not np.isfinite(data).all() or not data.any():
                out.append((None, None))
                continue
            out.append((hashlib.blake2b(f"{label}\n".encode() + data.tobytes(), digest_size=16).digest(), data.tobytes()))
        return pd.DataFrame(out, columns=["node", "vector"])

    label = F.col("label").cast("string")
    named = stored(rows.select("vec_id", label.alias("label"), packed(label, "embedding").alias("p")).select("vec_id", "label", "p.*"), "vectors")
    points = named.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    return named.select("vec_id", "node"), stored(points, "distinct-vectors")


def grow_forest(points: DataFrame, trees: int, leaf: int, reach: float, kind: str) -> DataFrame:
    """``(node, place)``: the leaves of all trees that hold each vector.  A round settles ``LEVELS``
    splits of every place that is still too large."""
    def gap(dims: int) -> float:
        return reach / 2 / np.sqrt(dims)

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        place, units = int(group["place"].iloc[0]), _units(group["vector"], kind)
        cuts = find_cuts(units, place, len(units) / group["n"].iloc[0], leaf, gap(units.shape[1]))
        return pd.DataFrame({"place": [place], "cuts": [cuts]})

    @F.pandas_udf("array<bigint>")
    def below(places: pd.Series, vectors: pd.Series, cuts: pd.Series) -> pd.Series:
        out, sizes = np.empty(len(places), object), vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = _units(vectors.iloc[rows], kind)
            held = leaves_below(units, places.to_numpy()[rows], np.stack(cuts.iloc[rows]), gap(units.shape[1]))
            for row, nodes in zip(rows, np.split(np.nonzero(held)[1], held.sum(1).cumsum()[:-1])):
                out[row] = nodes
        return pd.Series(out)

    tree = F.explode(F.expr(f"sequence(0, {trees - 1})"))
    start = F.xxhash64("label", F.length("vector"), "tree")
    members = stored(points.select("node", "label", "vector", tree.alias("tree")).select("node", start.alias("place")), "places")
    settled = None
    while True:
        sizes = members.groupBy("place").agg(F.count(F.lit(1)).alias("n"))
        large = stored(sizes.where(F.col("n") > leaf), "large-places")
        small = members.join(large, "place", "left_anti")
        settled = small if settled is None else settled.unionByName(small)
        if large.isEmpty():
            return stored(settled, "forest")
        waiting = members.join(large, "place")
        chosen = waiting.where(unit_hash("node", "place") * F.col("n") < SAMPLE)
        cuts = stored(chosen.join(points.select("node", "vector"), "node").groupBy("place").applyInPandas(cut, "place long, cuts array<double>"), "cuts")
        whole = F.forall("cuts", F.isnan)  # the place can't be split
        moved = (waiting.join(cuts, "place").join(points.select("node", "vector"), "node")
                 .select("node", "place", whole.alias("whole"), F.explode(F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(
                     below("place", "vector", "cuts"))).alias("below")))
        moved = stored(moved.select("node", F.when(F.col("whole"), F.col("place")).otherwise(F.xxhash64("place", "below")).alias("place"), "whole"), "places")
        settled = settled.unionByName(moved.where("whole").select("node", "place"))
        members = moved.where("NOT whole").select("node", "place")


def _spanning(linked: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Links that connect whatever the matrix connects; its rows and columns are points below ``n``."""
    label, found = np.arange(n), []
    for i in np.flatnonzero(linked.any(1)):
        near = right[linked[i]]
        _, first = np.unique(label[near], return_index=True)
        for j in near[first]:
            if label[j] != label[left[i]]:
                found.append((left[i], j))
                label[label == label[j]] = label[left[i]]
    return found


def _compare(group: pd.DataFrame, similarity: float, kind: str) -> pd.DataFrame:
    """Links within a block, or between two: how many each vector has, and enough of them to connect all."""
    place, x, y = group["place"].iloc[0], group["x"].iloc[0], group["y"].iloc[0]
    units, copies, nodes = _units(group["vector"], kind), group["copies"].to_numpy(), group["node"].to_numpy()
    block = group["block"].to_numpy()
    left, right = np.flatnonzero(block == x), np.flatnonzero(block == y)
    # single precision tells which vectors may have a link here; only those are compared exactly
    rough = units.astype(np.float32)
    near = rough[left] @ rough[right].T >= similarity - 1e-7 * (units.shape[1] + 2)
    if x == y:
        np.fill_diagonal(near, False)
    left, right = left[near.any(1)], right[near.any(0)]
    # an earlier leaf that holds both vectors has counted their link
    both = np.union1d(left, right)
    earlier = [p[p < place] for p in map(np.asarray, group["places"].iloc[both])]
    _, leaf = np.unique(np.concatenate([*earlier, np.zeros(0, np.int64)]), return_inverse=True)
    met = np.zeros((len(both), leaf.max(initial=-1) + 1), np.float32)
    met[np.repeat(np.arange(len(both)), [len(e) for e in earlier]), leaf] = 1
    linked = (units[left] @ units[right].T >= similarity) & (left[:, None] != right)
    linked &= met[np.searchsorted(both, left)] @ met[np.searchsorted(both, right)].T == 0
    n_links = np.zeros(len(group), np.int64)
    if x != y:
        n_links[right] = copies[left] @ linked
    n_links[left] += linked @ copies[right]
    pairs = _spanning(linked, left, right, len(group))
    some = np.flatnonzero(n_links)
    return pd.DataFrame({"a": [*nodes[some], *[nodes[i] for i, _ in pairs]], "b": [None] * len(some) + [nodes[j] for _, j in pairs],
                         "n": [*n_links[some], *[0] * len(pairs)]})


def near_vectors(rows: DataFrame, similarity: float = 0.93, trees: int = 6, leaf: int = 2048) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``rows (vec_id, embedding, label)``:
    vectors of one label are linked when their cosine is at least ``similarity``."""
    ship_package(rows.sparkSession)
    kind = "f4" if dict(rows.dtypes)["embedding"] == "array<float>" else "f8"
    named, points = _distinct_vectors(rows, kind)
    # the distance of two unit vectors that are just similar enough
    forest = grow_forest(points, trees, leaf, float(np.sqrt(2 - 2 * similarity)), kind)
    shared = forest.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / leaf).alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    known = points.join(forest.groupBy("node").agg(F.collect_set("place").alias("places")), "node")
    cells = (forest.join(shared, "place").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("node", "place", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return _compare(group, similarity, kind)

    compared = stored(cells.join(known, "node").groupBy("place", "x", "y").applyInPandas(
        compare, "a binary, b binary, n long"), "links")

    joined = components(compared.where("b IS NOT NULL").select("a", "b"))
    counts = compared.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    placed = stored(points.select("node", "copies").join(counts, "node", "left").join(joined.withColumnRenamed("id", "node"), "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component")), "placed")
    found = stored(named.join(placed, "node", "left"), "placed-rows")
    first = found.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return found.join(first, "component", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                                                         F.col("vec_id").eqNullSafe(component).alias("kept"))
