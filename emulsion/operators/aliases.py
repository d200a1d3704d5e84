"""Suggesting classes for descriptions that neither a rule nor a reviewer has decided.

Every undecided description is compared with the decided ones by the three-character runs that
both have.  Both sides are cut into blocks, and each pair of blocks meets in a task of its own, where an
index tells which texts have a run.  Only texts move between tasks, never pairs of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.functions.medium import UNDEFINED, normalise_medium
from emulsion.operators import mapping
from emulsion.session import scratch_path, ship_package

GRAM = 3
BLOCK = 4096  # texts of a side that one task compares


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def decided_texts(rules: DataFrame, overrides: DataFrame, classes: DataFrame) -> DataFrame:
    """``(text, target)``: what the rules compare whole descriptions with and what reviewers
    decided, cleaned.  A review beats a rule, and an earlier rule a later one."""
    reviews, _ = mapping.review_decisions(overrides, classes)
    given = rules.where("test = 'equals'").select(normalise_medium("pattern").alias("text"), "target", F.lit(1).alias("turn"), F.col("rule_pos").cast("long").alias("place"))
    given = given.unionByName(reviews.select(F.col("norm").alias("text"), "target", F.lit(0).alias("turn"), F.lit(0).cast("long").alias("place")))
    first = given.groupBy("text").agg(F.min_by("target", F.struct("turn", "place")).alias("target"))
    return first.where(F.col("target") != UNDEFINED)


def undecided_texts(images: DataFrame, rules: DataFrame, overrides: DataFrame, classes: DataFrame) -> DataFrame:
    """``(text, n)``: cleaned descriptions left undefined by the rules and not reviewed, with their image rows."""
    found = mapping.custom_rules(images, rules, overrides, classes)
    counted = mapping.medium_counts(images).where("medium IS NOT NULL").withColumnRenamed("medium", "old_medium").join(found, "old_medium")
    # asking for the count too keeps the filter above the join, where the rules have run once per description
    undecided = F.when((F.col("n") > 0) & (F.col("origin") == "rule"), F.col("new_medium")) == UNDEFINED
    return counted.where(undecided).groupBy(normalise_medium("old_medium").alias("text")).agg(F.sum("n").alias("n"))


def text_runs(text: str) -> np.ndarray:
    """The distinct runs of a text, each as one number; a shorter text has none."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    runs = np.zeros(max(0, len(letters) - GRAM + 1), np.int64)
    for k in range(GRAM):
        runs = runs << 21 | letters[k: k + len(runs)]  # a character is less than 2 ** 21
    return np.unique(runs)


def _compared(left: pd.DataFrame, right: pd.DataFrame, percent: int, best: bool) -> pd.DataFrame:
    """``(text, other, similarity)`` of two blocks: all pairs similar enough, or the first of the most similar for each text."""
    others = sorted(right["text"])  # so that ties go to the smaller text
    runs = [text_runs(o) for o in others]
    sizes = np.array([len(r) for r in runs], np.int64)
    known, place = np.unique(np.concatenate([*runs, np.zeros(0, np.int64)]), return_inverse=True)
    having = np.repeat(np.arange(len(others)), sizes)[np.argsort(place, kind="stable")]
    ends = np.bincount(place, minlength=len(known)).cumsum()
    index = np.split(having, ends[:-1]) if len(known) else []
    found = []
    for text in left["text"]:
        own = text_runs(text)
        at = np.flatnonzero(np.isin(known, own, assume_unique=True))
        if not len(at):
            continue
        shared = np.bincount(np.concatenate([index[k] for k in at]), minlength=len(others))
        every = len(own) + sizes - shared
        near = np.flatnonzero((shared > 0) & (100 * shared >= percent * every))
        if best and len(near):
            near = near[[np.argmax(shared[near] / every[near])]]
        found += [(text, others[k], shared[k] / every[k]) for k in near]
    return pd.DataFrame(found, columns=["text", "other", "similarity"])


def similar_texts(left: DataFrame, right: DataFrame, percent: int, best: bool = False) -> DataFrame:
    """``(text, other, similarity)`` for every ``text`` of ``left`` and ``other`` of ``right`` that share at
    least ``percent`` of their runs.  With ``best``, each text only has the most similar one of every block of
    ``right``.  Texts are distinct on each side."""
    ship_package(left.sparkSession)
    left, right = (side.select("text").where(F.length("text") >= GRAM) for side in (left, right))
    rows, columns = (max(1, -(-side.count() // BLOCK)) for side in (left, right))

    def block(n: int):
        return F.pmod(F.xxhash64("text"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _compared(a, b, percent, best)

    left = left.select("text", block(rows).alias("x"), every(columns).alias("y"))
    right = right.select("text", block(columns).alias("y"), every(rows).alias("x"))
    return left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInPandas(compare, "text string, other string, similarity double")


def suggest_aliases(images: DataFrame, rules: DataFrame, overrides: DataFrame, classes: DataFrame, percent: int = 40) -> DataFrame:
    """``(medium, n, alias, target, similarity)``: the decided text most like each undecided
    description, if any shares ``percent`` of their runs; ties go to the smaller text."""
    # both sides are used several times, so the rules and the cleaning run once and are written
    open_ = _written(undecided_texts(images, rules, overrides, classes), "undecided-texts")
    decided = _written(decided_texts(rules, overrides, classes), "decided-texts")
    pairs = similar_texts(open_, decided, percent, best=True).join(decided.withColumnRenamed("text", "other"), "other")
    best = pairs.groupBy("text").agg(F.min_by(F.struct("other", "target", "similarity"), F.struct(-F.col("similarity"), "other")).alias("b"))
    return best.join(open_, "text").select(F.col("text").alias("medium"), "n", F.col("b.other").alias("alias"), "b.target", "b.similarity")
