"""One softmax layer trained in mini-batches on all executors until it stops improving.

In each pass every task starts from the same weights, learns from its own rows in mini-batches and
returns its weights; their mean, weighted by rows, starts the next pass.  Only the weights travel, whose size
is that of the model.  While it learns, the layer doesn't see a random part of each row's
features, so it can't rely on a few of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.functions.scores import LOSS_FLOOR
from emulsion.session import ship_package

# Training ends after PATIENCE passes in a row whose loss is not more than LEAST_GAIN below the last improved one.
PATIENCE, LEAST_GAIN, MOST_PASSES = 10, 0.01, 150
DROPPED, BATCH, STEP, SEED = 0.5, 32, 0.02, 1
HISTORY = "pass int, loss double, accuracy double, val_loss double, val_accuracy double"


def _shares(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class probabilities of rows ``x`` by a layer whose last column is the bias."""
    scores = x @ weights[:, :-1].T + weights[:, -1]
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def _judge(shares: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Rows, summed log loss and rows predicted right."""
    given = shares[np.arange(len(truth)), truth]
    return np.array([len(truth), -np.log(np.maximum(given, LOSS_FLOOR)).sum(), (shares.argmax(1) == truth).sum()])


def one_pass(rows: DataFrame, weights: np.ndarray, number: int, seed: int = SEED, learn: bool = True
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(weights after the pass, what ``_judge`` sums over the training rows as they are learnt, and over the
    validation rows before the pass) for ``rows (trains, class_idx, features)``."""
    def run(batches):
        local = weights.copy()
        chance = np.random.default_rng([seed, number, TaskContext.get().partitionId()])
        learnt, checked = np.zeros(3), np.zeros(3)
        for pdf in batches:
            x = np.stack(pdf["features"].to_list()).astype(float)
            truth, trains = pdf["class_idx"].to_numpy(int), pdf["trains"].to_numpy(bool)
            checked += _judge(_shares(x[~trains], weights), truth[~trains]) if not trains.all() else 0
            order = chance.permutation(np.flatnonzero(trains)) if learn else []
            for start in range(0, len(order), BATCH):
                at = order[start:start + BATCH]
                seen = x[at] * (chance.random((len(at), x.shape[1])) >= DROPPED) / (1 - DROPPED)
                shares = _shares(seen, local)
                learnt += _judge(shares, truth[at])
                shares[np.arange(len(at)), truth[at]] -= 1
                local -= STEP * np.column_stack([shares.T @ seen, shares.sum(0)]) / len(at)
        yield pd.DataFrame({"sums": [np.concatenate([learnt, checked, local.ravel() * learnt[0]])]})

    parts = rows.select("trains", "class_idx", "features").mapInPandas(run, "sums array<double>")
    cells = parts.select(F.posexplode("sums").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.array([r["value"] for r in sorted(cells.collect())])
    after = total[6:].reshape(weights.shape) / total[0] if total[0] else weights
    return after, total[:3], total[3:6]


def train_layer(rows: DataFrame, n_classes: int, size: int, seed: int = SEED) -> tuple[np.ndarray, list[tuple]]:
    """(weights, learning curve with the columns of ``HISTORY``) of a layer trained on the rows that have ``trains``.

    ``rows`` should be a written table: every pass reads it again.
    """
    ship_package(rows.sparkSession)
    weights = np.zeros((n_classes, size + 1))
    curve: list[tuple] = []
    best, stale = float("inf"), 0
    while True:
        going = stale < PATIENCE and len(curve) < MOST_PASSES
        # the validation rows are judged on the way, by the weights that the last pass left
        after, learnt, checked = one_pass(rows, weights, len(curve) + 1, seed, learn=going)
        if curve and checked[0]:
            curve[-1] = (*curve[-1][:3], float(checked[1] / checked[0]), float(checked[2] / checked[0]))
        if not going or not learnt[0]:
            return weights, curve
        loss = float(learnt[1] / learnt[0])
        curve.append((len(curve) + 1, loss, float(learnt[2] / learnt[0]), None, None))
        best, stale = (loss, 0) if loss < best - LEAST_GAIN else (best, stale + 1)
        weights = after


def as_model(spark, weights: np.ndarray) -> PipelineModel:
    """The layer as a model that saves, loads and scores like the other classifiers."""
    classes, size = weights.shape[0], weights.shape[1] - 1
    sc = spark.sparkContext
    matrix = DenseMatrix(classes, size, weights[:, :-1].ravel(order="F").tolist())
    java = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        "trained-layer", _py2java(sc, matrix), _py2java(sc, Vectors.dense(weights[:, -1].tolist())), classes, True)
    model = LogisticRegressionModel(java)
    return PipelineModel(stages=[model.setFeaturesCol("vec")])
