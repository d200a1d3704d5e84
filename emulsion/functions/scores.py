"""Score maths on probability arrays, as native column expressions (no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The least probability that a log loss counts, so that one sure mistake stays finite.
LOSS_FLOOR = 1e-7


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def argmax(probs: Column | str) -> Column:
    """Zero-based position of the largest value; the first position wins a tie."""
    p = _c(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def binary_probs(probs: Column | str) -> Column:
    """[1 - p, p] from a one-value sigmoid output (index 1 is the positive class)."""
    p = F.get(_c(probs), 0)
    return F.array(F.lit(1.0) - p, p)


def topk(probs: Column | str, k: int) -> Column:
    """The k largest entries as an array of struct(class_idx, prob), ranked.

    Ranking sorts struct(-prob, index) inside the row, so a tie goes to the lower index and
    no shuffle is needed.
    """
    keyed = F.transform(_c(probs), lambda x, i: F.struct((-x).alias("neg"), i.alias("class_idx")))
    ranked = F.slice(F.array_sort(keyed), 1, k)
    return F.transform(ranked, lambda s: F.struct(s["class_idx"].cast("int").alias("class_idx"),
                                                  (-s["neg"]).alias("prob")))


def percent(prob: Column | str) -> Column:
    """A probability as a percentage rounded half up to two decimals: floor(p*100*100+0.5)/100."""
    return F.floor(_c(prob) * 100 * 100 + 0.5) / 100


def percent_scaled(prob: Column | str) -> Column:
    """floor(p * 10000 + 0.5) / 100, the display rounding of the scoring page."""
    return F.floor(_c(prob) * 10000 + 0.5) / 100


def clipped_log_loss(q: Column | str, eps: float = LOSS_FLOOR) -> Column:
    """-ln(max(q, eps)): cross-entropy of the probability given to the truth."""
    return -F.log(F.greatest(_c(q), F.lit(eps)))
