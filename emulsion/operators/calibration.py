"""Class probabilities corrected so that they match how often the model is right.

The correction of a model has two numbers.  ``sharpness`` raises every probability to a power before they are
scaled back to 1: below one it takes confidence away, above one it adds some.  ``doubt`` is the
share that is spread evenly over all classes, for errors that even a sure model makes.  Neither changes which
class is more probable.  Both are fitted by log loss: every task sums the loss of its rows for a
grid of corrections, and the next grid lies around the best one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.functions.scores import LOSS_FLOOR, binary_probs
from emulsion.operators.evaluation import BINARY, BINARY_POSITIVE, scored_outputs
from emulsion.session import ship_package

Correction = tuple[float, float]
SHARPEST, MOST_DOUBT = 8.0, 0.5
STEPS, ZOOMS = 9, 4


def _pairs(probs: Column) -> Column:
    """The probabilities of all classes: a binary model's single one becomes two."""
    return F.when(F.col("model") == BINARY, binary_probs("probs")).otherwise(probs)


def labelled_probabilities(outputs: DataFrame, features: DataFrame, classes: DataFrame) -> DataFrame:
    """``(model, split, truth, probs)`` of the labelled images that count for accuracy; ``truth`` is the place of
    the true class in ``probs``."""
    rows = scored_outputs(outputs, features, classes)
    truth = F.when(F.col("model") == BINARY, (F.col("label") == BINARY_POSITIVE).cast("int")).otherwise(F.col("true_idx"))
    rows = rows.select("image_id", "model", "split", truth.alias("truth"), _pairs(F.col("probs")).alias("probs"))
    whole = F.forall("probs", lambda p: p.isNotNull() & (p >= 0) & (p <= 1))
    return rows.where(whole & (F.size("probs") > F.col("truth")))


def grid_losses(rows: DataFrame, grids: dict[str, list[Correction]]) -> DataFrame:
    """``(model, place, loss)``: the summed log loss of ``rows`` under each correction of their model's grid."""
    def run(batches):
        for pdf in batches:
            for (model, _), part in pdf.groupby(["model", pdf["probs"].map(len)]):
                given = np.maximum(np.stack(part["probs"].to_list()), 1e-300)
                true = part["truth"].to_numpy(int)[:, None]
                sums = []
                for sharpness, doubt in grids[model]:
                    powers = given ** sharpness
                    share = np.take_along_axis(powers, true, 1)[:, 0] / powers.sum(1)
                    sums.append(-np.log(np.maximum((1 - doubt) * share + doubt / given.shape[1], LOSS_FLOOR)).sum())
                yield pd.DataFrame({"model": model, "place": range(len(sums)), "loss": sums})

    ship_package(rows.sparkSession)
    parts = rows.select("model", "truth", "probs").mapInPandas(run, "model string, place int, loss double")
    return parts.groupBy("model", "place").agg(F.sum("loss").alias("loss"))


def fit_corrections(rows: DataFrame) -> dict[str, Correction]:
    """The (sharpness, doubt) with the least log loss for each model in ``rows``, from ``labelled_probabilities``."""
    models = [r["model"] for r in rows.select("model").distinct().collect()]
    # bounds of log2 sharpness and of doubt
    spans = {m: ((-np.log2(SHARPEST), np.log2(SHARPEST)), (0.0, MOST_DOUBT)) for m in models}
    best: dict[str, Correction] = {}
    for _ in range(ZOOMS if models else 0):
        axes = {m: [np.linspace(*span, STEPS) for span in spans[m]] for m in models}
        grids = {m: [(float(2 ** a), float(d)) for a in axes[m][0] for d in axes[m][1]] for m in models}
        least = grid_losses(rows, grids).groupBy("model").agg(F.min(F.struct("loss", "place")).alias("b"))
        for r in least.collect():
            model, place = r["model"], r["b"]["place"]
            best[model] = grids[model][place]
            spans[model] = tuple((axis[max(at - 1, 0)], axis[min(at + 1, STEPS - 1)])
                                 for axis, at in zip(axes[model], divmod(place, STEPS)))
    return best


def corrected(outputs: DataFrame, corrections: dict[str, Correction]) -> DataFrame:
    """``outputs`` with corrected ``probs``; models without a correction keep theirs.

    Where rounding would make two different probabilities equal, or carry a binary one across a half, the row
    keeps its values, so the order of the classes always stays.
    """
    if not corrections:
        return outputs
    by_model = F.create_map(*[x for m, (s, d) in sorted(corrections.items())
                              for x in (F.lit(m), F.struct(F.lit(s).alias("sharpness"), F.lit(d).alias("doubt")))])
    rest = [c for c in outputs.columns if c != "probs"]
    rows = outputs.select(*rest, "probs", F.try_element_at(by_model, F.col("model")).alias("fix"), _pairs(F.col("probs")).alias("given"))
    rows = rows.select(*rest, "probs", "fix", "given", F.transform("given", lambda p: F.pow(p, F.col("fix.sharpness"))).alias("powers"))
    rows = rows.withColumn("total", F.aggregate("powers", F.lit(0.0), lambda acc, p: acc + p))
    even = F.col("fix.doubt") / F.size("given")
    rows = rows.withColumn("new", F.transform("powers", lambda p: F.try_divide((1 - F.col("fix.doubt")) * p, F.col("total")) + even))
    order_kept = F.size(F.array_distinct("new")) == F.size(F.array_distinct("given"))
    whole = F.forall("new", lambda p: p.isNotNull() & ~F.isnan(p))
    half_kept = (F.get("new", 1) > 0.5) == (F.get("probs", 0) > 0.5)
    binary = F.when(half_kept, F.slice("new", 2, 1)).otherwise(F.col("probs"))
    new = F.when(F.col("model") == BINARY, binary).otherwise(F.col("new"))
    return rows.select(*rest, F.when(order_kept & whole, new).otherwise(F.col("probs")).alias("probs")).select(*outputs.columns)


def reliability(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Per model, split and bin of the predicted class's probability: how many images, the probability stated on
    average and the share predicted correctly."""
    stated = F.array_max("probs")
    right = F.array_position("probs", stated) - 1 == F.col("truth")
    marked = rows.select("model", "split", stated.alias("stated"), right.cast("double").alias("right"),
                         F.least(F.floor(stated * bins), F.lit(bins - 1)).cast("int").alias("bin"))
    return marked.groupBy("model", "split", "bin").agg(
        F.count(F.lit(1)).alias("images"), F.avg("stated").alias("stated"), F.avg("right").alias("correct"))
