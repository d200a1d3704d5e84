"""Skewed inputs: one key holding most rows gives the same answers as a plain computation.

The rows are made up for the tests: one class (or label) holds most of them.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from emulsion.operators import downloads, sampling


def test_quota_with_a_dominant_class_matches_one_window(spark):
    rows = ([("BIG", f"s{i % 7}", f"{i:06d}", f"https://h.example/{i}") for i in range(30000)]
            + [("MID", "s1", f"{i:06d}", f"https://m.example/{i}") for i in range(1800)]
            + [("SMALL", "s2", f"{i:06d}", f"https://s.example/{i}") for i in range(40)])
    owners = spark.createDataFrame(rows, "class string, source string, id string, url string").repartition(8)
    n = 1500    # above the optimizer's partial-limit threshold
    got = {tuple(r) for r in downloads.download_quota(owners, n)
           .select("class", "rank", "source", "id", "url").collect()}
    w = Window.partitionBy("class").orderBy("source", "id", "url")
    want = {tuple(r) for r in owners.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("class", "rank", "source", "id", "url").collect()}
    assert got == want
    assert sum(1 for r in got if r[0] == "SMALL") == 40


def test_exact_split_and_balance_with_a_dominant_label(spark):
    rows = [(i, "A" if i % 10 else "B") for i in range(20000)]
    df = spark.createDataFrame(rows, "k long, label string")
    positions = sampling.hash_positions(df, "k", seed=3, group_cols=("label",))
    by_label = {}
    for r in positions.collect():
        by_label.setdefault(r["label"], []).append(r["pos"])
    for label, pos in by_label.items():
        assert sorted(pos) == list(range(len(pos)))        # a permutation of 0..n-1 per label
    held = sampling.exact_split(df, "k", seed=3, share=0.2)
    assert held.where("held_out").count() == 4000
    balanced = sampling.balanced_sample(df, "k", "label", seed=3)
    assert {r["label"]: r["count"] for r in balanced.groupBy("label").count().collect()} == {"A": 2000, "B": 2000}
