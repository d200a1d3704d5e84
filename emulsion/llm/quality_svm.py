"""A quality classifier: naive Bayes features under a linear support vector machine.

A text is the set of its n-grams: up to three neighbouring bytes, and up to three neighbouring word
shapes (case, length, digits, last character, whether the word repeats the one before).
Each n-gram present counts with the log ratio of how often either class has it, and a hinge
loss is minimised over these by dual coordinate descent.  Only n-grams of the whole text and
no other column reach the model.

It is fitted on a bounded sample of labelled documents.  A null or empty text has no n-grams
and scores by the intercept alone.  Without labels of both kinds every text scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emulsion.llm.frames import stored, stratified_sample, unit_hash
from emulsion.llm.words import mix, word_bounds, word_hashes
from emulsion.session import ship_package

BUCKETS = 1 << 17


def _upper_bytes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[65:91] = 1
    return table


_UPPER = _upper_bytes()


def _runs(codes: np.ndarray, kind: int) -> list[np.ndarray]:
    """Buckets of the runs of one, two and three codes."""
    out = []
    for n in (1, 2, 3):
        if len(codes) >= n:
            run = np.full(len(codes) - n + 1, kind * 4 + n, np.uint64)
            for k in range(n):
                run = run * np.uint64(65537) + codes[k: len(codes) - n + 1 + k]
            out.append((mix(run) >> np.uint64(47)).astype(np.int64))
    return out


def ngrams(text: str | None) -> np.ndarray:
    """The distinct n-gram buckets of one text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.int64)
    hashes = word_hashes(data, starts, ends)
    upper = np.add.reduceat(_UPPER[data], starts)
    length = ends - starts
    last, first = data[ends - 1], data[starts]
    shape = (np.minimum(length, 12) // 4 + 4 * np.minimum(upper, 2) + 12 * (upper == length)
             + 24 * ((first >= 48) & (first < 58)) + 48 * (np.append(0, hashes[:-1]) == hashes)
             + 96 * np.where(last < 65, last, 0)).astype(np.uint64)
    seen = np.zeros(BUCKETS, bool)
    for run in _runs(data.astype(np.uint64), 0) + _runs(shape, 1):
        seen[run] = True
    return np.flatnonzero(seen)


@dataclass
class Classifier:
    weight: np.ndarray
    ratio: np.ndarray
    intercept: float
    slope: float

    def score(self, text: str | None) -> float:
        """The chance, from 0 to 1, that the text is of label 1."""
        found = ngrams(text)
        size = np.sqrt((self.ratio[found] ** 2).sum()) or 1.0
        margin = self.weight[found].sum() / size + self.intercept
        return float(1 / (1 + np.exp(-self.slope * margin)))


def fit_classifier(texts: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 15, smooth: float = 1.0,
                   seed: int = 3) -> Classifier:
    """Fit to n-gram sets and labels (1 or 0).  Both classes weigh the same in the loss."""
    counts = np.full((2, BUCKETS), smooth)
    for found, label in zip(texts, labels):
        counts[int(label), found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    size = [np.sqrt((ratio[f] ** 2).sum()) or 1.0 for f in texts]
    sign = np.where(labels == 1, 1.0, -1.0)
    limit = cost * len(labels) / (2 * np.bincount(labels.astype(int), minlength=2))[labels.astype(int)]
    weight, intercept, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(labels))
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(labels)):
            found = texts[i]
            row = ratio[found] / size[i]  # made anew each time, since all rows take twice the memory of the texts
            slack = sign[i] * (weight[found] @ row + intercept) - 1
            new = min(max(dual[i] - slack / (row @ row + 1), 0.0), limit[i])
            if new != dual[i]:
                step, dual[i] = (new - dual[i]) * sign[i], new
                weight[found] += step * row
                intercept += step
    return Classifier(weight * ratio, ratio, intercept, slope=3.0)


def learn_classifier(docs: DataFrame, labels: DataFrame, sample: int = 3000, most: int = 40_000_000) -> Classifier | None:
    """A classifier fitted on about ``sample`` documents of each ``quality`` (0 or 1) in
    ``labels``; ``None`` when one kind is missing.

    The fit holds 4 bytes for each n-gram of a sampled text, and texts are left out of the sample once those of
    their quality have half of ``most`` n-grams.  The first text of each quality always stays."""
    ship_package(docs.sparkSession)
    chosen = stratified_sample(labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), "quality"),
                               "quality", "labelled", sample)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t).astype(np.int32) for t in texts], dtype=object)

    read = stored(marked.select("doc_id", found("text").alias("ngrams"), "quality"), "sampled-ngrams")
    turn = Window.partitionBy("quality").orderBy(unit_hash("doc_id", seed=1), "doc_id")
    before = F.sum(F.size("ngrams")).over(turn) - F.size("ngrams")
    got = read.withColumn("before", before).where((F.col("before") == 0) | (F.col("before") + F.size("ngrams") <= most // 2)).drop("before").toArrow()
    quality, order = got["quality"].to_numpy(), np.argsort(got["doc_id"].to_numpy())
    if len(np.unique(quality)) < 2:
        return None
    texts = [found.values.to_numpy() for found in got["ngrams"]]  # views of the collected buffers
    return fit_classifier([texts[i] for i in order], quality[order])


def quality_score(spark, classifier: Classifier | None, text: str = "text") -> Column:
    """The score of a text column: 0 to 1, higher for better texts."""
    ship_package(spark)
    model = spark.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(t) if model.value else 0.5 for t in texts], dtype="float64")

    return scored(text)
