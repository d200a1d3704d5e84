"""Hard negatives for contrastive training: rows of another label that are nearly as similar to an
anchor as the anchor's own positives are.

Similarity is the inner product of components scaled and rounded down to whole numbers, so scores
are exact (up to 64 bits) and ties mean the same on every machine.

Anchors are taken in blocks of bounded size, and each block visits all rows where they lie.  A
block's anchors are clustered by direction.  For a cluster, the rows of a task are sorted once by
the highest score that any direction within the cluster's angle could give them, and every
member walks that shared list from the top.  It stops as soon as the bound of the next row is
below the worst result it holds, which proves that nothing better follows.  What the tasks
find is then merged.

Rows with a null id or label, a null vector, or a null or non-finite component take no part.  A
shorter vector counts as if zeros followed.  Rows with an anchor's own id are never its positives.
An anchor without positives or without negatives in range has no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emulsion.llm.frames import stored
from emulsion.session import scratch_path, ship_package

SLICE = 16_384  # rows a task sorts and walks at a time
STRIDE = 1024  # rows a cluster's members look at before they ask whether to go on
TEAM = 128  # members that walk together


def _matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, cut or filled with zeros to ``width``."""
    sizes = np.asarray(vectors.value_lengths())
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
    values = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
    out = np.zeros((len(sizes), width))
    inside = place < width
    out[row[inside], place[inside]] = values[inside]
    return out


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-300)[:, None]


def cluster_directions(rows: np.ndarray, size: int = 64, passes: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres and the cluster of each row, about ``size`` rows each."""
    units = _units(rows)
    centres = units[np.linspace(0, len(units) - 1, max(1, len(units) // size)).astype(int)]
    for _ in range(passes):
        place = (units @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, place, units)
        empty = ~total.any(1)
        total[empty] = centres[empty]
        centres = _units(total)
    return centres, (units @ centres.T).argmax(1)


class Seekers:
    """What a block of anchors looks for: for each seeker its anchor, the range of scores that
    counts, and how many results.  ``same`` says whether labels must agree or differ."""

    def __init__(self, ids, labels, vectors, anchor, low, high, keep: int, same: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.anchor, self.low, self.high, self.keep, self.same = anchor, low, high, keep, same
        self.norms = np.linalg.norm(vectors, axis=1)
        centres, place = cluster_directions(vectors)
        angle = np.arccos(np.clip((_units(vectors) * centres[place]).sum(1), -1, 1))
        self.teams = []  # (centre, widest angle, seekers)
        for c in range(len(centres)):
            members = np.flatnonzero(place == c)
            for first in range(0, len(members), TEAM):
                team = members[first: first + TEAM]
                self.teams.append((centres[c], angle[team].max(), np.flatnonzero(np.isin(anchor, team))))

    def scores(self, anchors: np.ndarray, rows: np.ndarray, longest: float) -> np.ndarray:
        a = self.vectors[anchors]
        if self.norms[anchors].max() * longest < 2.0 ** 52:
            return a @ rows.T
        return a.astype(np.int64) @ rows.astype(np.int64).T

    def walk(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, found: list[np.ndarray]) -> list[np.ndarray]:
        """Merge a slice of rows into ``found``: arrays of seekers, scores and ids, best first."""
        norms = np.linalg.norm(rows, axis=1)
        angles = _units(rows)
        for centre, width, team in self.teams:
            apart = np.arccos(np.clip(angles @ centre, -1, 1))
            bound = norms * np.cos(np.maximum(apart - width, 0))
            order = np.argsort(-bound, kind="stable")
            # a little above the bound, so that rounding never ends a walk early
            bound = bound[order] + 1e-7 * norms.max(initial=0)
            held = np.isin(found[0], team)
            best, rest = [f[held] for f in found], [f[~held] for f in found]
            going = team
            for first in range(0, len(order), STRIDE):
                worst = self._worst(best, len(self.anchor))[going]
                ahead = bound[first] * self.norms[self.anchor[going]]
                going = going[(ahead >= worst) & (ahead >= self.low[going])]
                if not len(going):
                    break
                at = order[first: first + STRIDE]
                members, mine = np.unique(self.anchor[going], return_inverse=True)
                scores = self.scores(members, rows[at], norms[at].max())
                fits = (self.labels[members][:, None] == labels[at]) == self.same
                if self.same:
                    fits &= self.ids[members][:, None] != ids[at]
                seen = scores[mine]
                worst = self._worst(best, len(self.anchor))[going]
                hit = fits[mine] & (seen >= np.maximum(self.low[going], worst)[:, None]) & (seen <= self.high[going][:, None])
                i, j = np.nonzero(hit)
                best = self._best([np.concatenate(p) for p in zip(best, (going[i], seen[i, j].astype(np.int64), ids[at][j]))])
            found = [np.concatenate(p) for p in zip(rest, best)]
        return found

    def _best(self, found: list[np.ndarray]) -> list[np.ndarray]:
        order = np.lexsort((found[2], -found[1], found[0]))
        who = found[0][order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        return [f[order[rank < self.keep]] for f in found]

    def _worst(self, best: list[np.ndarray], n: int) -> np.ndarray:
        """The score each seeker must reach: that of its last result, once it has all it wants."""
        out = np.full(n, -np.inf)
        full = np.flatnonzero(np.bincount(best[0], minlength=n) >= self.keep)
        out[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        return out


def _search(items: DataFrame, seekers: Seekers, scale: float) -> DataFrame:
    """``(seeker, score, id)``: the best rows of all tasks, ranked from 1."""
    sent = items.sparkSession.sparkContext.broadcast(seekers)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seekers, found, waiting = sent.value, [np.empty(0, np.int64)] * 3, []

        def flush(found):
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            for first in range(0, len(table), SLICE):
                ids, labels, vectors = (table[c].slice(first, SLICE).combine_chunks() for c in ("id", "label", "vector"))
                found = seekers.walk(np.asarray(ids), np.asarray(labels), _matrix(vectors, seekers.vectors.shape[1], scale), found)
            return found

        for batch in batches:
            if len(batch):
                waiting.append(batch)
            if sum(map(len, waiting)) >= SLICE:
                found = flush(found)
        if waiting:
            found = flush(found)
        yield pa.RecordBatch.from_arrays([pa.array(f, pa.int64()) for f in found], ["seeker", "score", "id"])

    hits = items.mapInArrow(visit, "seeker long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("seeker").orderBy(F.col("score").desc(), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= seekers.keep)


def mine_hard_negatives(rows: DataFrame, anchor: Column, low: int = 30, high: int = 90, positives: int = 5, negatives: int = 10,
                        scale: float = 256.0, block: int = 8192) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` over
    ``rows (vec_id, embedding, label)``.

    ``anchor`` picks the anchors.  Each is paired with its ``positives`` best rows of the same label,
    and each pair with the ``negatives`` best rows of other labels whose score lies between
    ``low`` and ``high`` percent of the positive's.  About ``block`` anchors are held at a time."""
    spark = rows.sparkSession
    ship_package(spark)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    items = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(sound)
    codes = F.xxhash64(F.col("label").cast("string")) if dict(rows.dtypes)["label"] == "string" else F.col("label").cast("long")
    picked = items.select(F.col("vec_id").cast("long").alias("id"), codes.alias("label"), F.col("embedding").alias("vector"), anchor.alias("asks"))
    items = picked.drop("asks")
    anchors = stored(picked.where("asks").drop("asks").withColumn("turn", F.xxhash64(F.monotonically_increasing_id())), "anchors")
    blocks = -(-anchors.count() // block)
    written = []
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for b in range(blocks):
        held = anchors.where(F.pmod("turn", F.lit(blocks)) == b).orderBy("id").toArrow()
        if not len(held):
            continue
        ids, labels = np.asarray(held["id"]), np.asarray(held["label"])
        vectors = held["vector"].combine_chunks()
        matrix = _matrix(vectors, max(1, int(np.asarray(vectors.value_lengths()).max())), scale)
        everyone, anything = np.arange(len(ids)), np.full(len(ids), np.inf)
        near = _search(items, Seekers(ids, labels, matrix, everyone, -anything, anything, positives, True), scale).orderBy("seeker", "rank").toArrow()
        who, score = np.asarray(near["seeker"]), np.asarray(near["score"])
        if not len(who):
            continue
        # the range in whole scores, since products with a hundred could leave the exact numbers
        least, most = -(-low * score // 100), high * score // 100
        hard = _search(items, Seekers(ids, labels, matrix, who, least.astype(float), most.astype(float), negatives, False), scale)
        pairs = spark.createDataFrame(pa.table({"seeker": np.arange(len(who)), "anchor_id": ids[who], "positive_id": near["id"], "positive_score": score}))
        written.append(scratch_path(spark, "hard-negatives"))
        hard.join(pairs, "seeker").select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"),
                                          "positive_score", F.col("score").alias("negative_score")).write.parquet(written[-1])
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
