"""Quality rules learnt by gradient-boosted trees over document statistics.

The trees are grown on a bounded sample of labelled documents, with splits that may only
raise or only lower the score as a chosen statistic grows, and are kept as flat node arrays:
all documents of a batch walk down all trees together in NumPy.

Plain rules come first: too few words, or too many words inside repeated runs.  A null or
empty text fails them.  Without labels of both kinds the plain rules alone decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.llm.frames import stratified_sample
from emulsion.llm.text_stats import COUNTS, SHARES, measure
from emulsion.session import ship_package

# More symbols, repeats or shouting never make a document better.
MONOTONE = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "echo_share": -1, "mark_share": -1}


@dataclass
class Trees:
    """Nodes of all trees side by side: children of node ``i`` are ``2i + 1`` and ``2i + 2``;
    a node without a split sends every row left."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row is of label 1."""
        tree = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        for _ in range(self.depth):
            right = np.take_along_axis(rows, self.feature[tree, node], 1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.start + self.value[tree, node].sum(1))))


def fit_trees(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, n_trees: int = 60, depth: int = 4,
              rate: float = 0.2, bins: int = 32, least: int = 20, damp: float = 1.0) -> Trees:
    """Boost ``n_trees`` trees of logistic loss.  ``monotone`` holds 1, -1 or 0 per column."""
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], 1)
    nodes = 2 ** (depth + 1) - 1
    feature, threshold = np.zeros((n_trees, nodes), np.int64), np.full((n_trees, nodes), np.inf)
    value = np.zeros((n_trees, nodes))
    mean = labels.mean().clip(1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    score = np.full(len(rows), start)
    for t in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        grad, hess = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        value[t, 0] = grad.sum() / (hess.sum() + damp)
        for i in range(2 ** depth - 1):
            left, right = 2 * i + 1, 2 * i + 2
            value[t, left] = value[t, right] = value[t, i]
            low[[left, right]], high[[left, right]] = low[i], high[i]
            here = np.flatnonzero(node == i)
            node[here] = left
            best = 1e-6
            for f in range(rows.shape[1]) if len(here) >= 2 * least else ():
                sums = [np.bincount(binned[here, f], w, bins + 1).cumsum() for w in (grad[here], hess[here], np.ones(len(here)))]
                (g, h, n), (all_g, all_h, all_n) = [s[:len(edges[f])] for s in sums], [s[-1] for s in sums]
                a = (g / (h + damp)).clip(low[i], high[i])
                b = ((all_g - g) / (all_h - h + damp)).clip(low[i], high[i])
                gain = g * a - a * a * (h + damp) / 2 + (all_g - g) * b - b * b * (all_h - h + damp) / 2
                gain -= all_g ** 2 / (all_h + damp) / 2
                gain[(n < least) | (all_n - n < least) | (monotone[f] * (b - a) < 0)] = 0
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best, cut = gain[k], (f, edges[f][k], a[k], b[k])
            if best > 1e-6:
                f, edge, a, b = cut
                feature[t, i], threshold[t, i], value[t, left], value[t, right] = f, edge, a, b
                node[here[rows[here, f] > edge]] = right
                if monotone[f]:  # later splits on either side keep to their side of the middle
                    middle = (a + b) / 2
                    (low if monotone[f] < 0 else high)[left] = middle
                    (high if monotone[f] < 0 else low)[right] = middle
        value[t] *= rate
        score += value[t, node]
    return Trees(feature, threshold, value, depth, start)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> Trees | None:
    """Trees fitted on about ``sample`` documents of each ``quality`` (0 or 1) in ``labels``;
    ``None`` when one kind is missing."""
    ship_package(docs.sparkSession)
    chosen = stratified_sample(labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), "quality"),
                               "quality", "labelled", sample)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    @F.pandas_udf("array<double>")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t)[1] for t in texts], dtype=object)

    got = marked.select(shares("text").alias("shares"), "quality").toPandas()
    if got["quality"].nunique() < 2:
        return None
    got = got.sort_values(["quality", "shares"], key=lambda c: c if c.name == "quality" else c.map(tuple))
    return fit_trees(np.array(got["shares"].tolist()), got["quality"].to_numpy(float),
                     np.array([MONOTONE.get(name, 0) for name in SHARES]))


def apply_rules(docs: DataFrame, trees: Trees | None, least_words: int = 10, most_repeats: int = 20,
                least_score: float = 0.5) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    score)`` for every document.  ``most_repeats`` is a percentage of the words."""
    ship_package(docs.sparkSession)

    counts = ", ".join(f"{c} bigint" for c in COUNTS)

    @F.pandas_udf(f"{counts}, base_failed boolean, kept boolean, score double")
    def ruled(texts: pd.Series) -> pd.DataFrame:
        got = [measure(t) for t in texts]
        out = pd.DataFrame([c for c, _ in got], columns=COUNTS, dtype="int64")
        failed = (out["n_words"] < least_words) | (100 * out["n_repeat_words"] > most_repeats * out["n_words"])
        score = trees.score(np.array([s for _, s in got])) if trees and got else (~failed).astype(float)
        return out.assign(base_failed=failed, kept=~failed & (score >= least_score), score=score)

    return docs.select("doc_id", ruled("text").alias("found")).select("doc_id", "found.*")
