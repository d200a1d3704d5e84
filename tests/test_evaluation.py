"""Prediction reports and evaluation on small hand-made score tables (made up for the tests)."""

import pytest
from sqlcheck import data_root
from pyspark.sql import functions as F

from emulsion.operators import evaluation as ev
from emulsion.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def classes(spark):
    return Tables(spark, data_root("0.01")).classes


def onehot(i, p=0.9):
    rest = (1 - p) / 8
    return [p if j == i else rest for j in range(9)]


def test_confusion_percent_example(spark, classes):
    # truth 0,0,0,0,1,1 and predictions 0,0,0,1,1,0 as in the report's worked example
    names = {0: "ALBUMEN_PRINT", 1: "AMBROTYPE_TINTYPE_FERROTYPE"}
    truth, pred = [0, 0, 0, 0, 1, 1], [0, 0, 0, 1, 1, 0]
    outputs = spark.createDataFrame([(i, "multiclass", onehot(p)) for i, p in enumerate(pred)], SCHEMAS["model_outputs"])
    feats = spark.createDataFrame([(i, "VAL", names[t], [0.0] * 32) for i, t in enumerate(truth)], SCHEMAS["features"])
    cm = {(r["true_idx"], r["pred_idx"]): r["n"] for r in ev.confusion_matrix(outputs, feats, classes).collect()}
    assert len(cm) == 81 and cm[(0, 0)] == 3 and cm[(0, 1)] == 1 and cm[(1, 1)] == 1 and cm[(1, 0)] == 1
    pct = {(r["true_idx"], r["pred_idx"]): r["pct"] for r in ev.confusion_percent(outputs, feats, classes).collect()}
    assert (pct[(0, 0)], pct[(0, 1)], pct[(1, 0)], pct[(1, 1)]) == (75.0, 25.0, 50.0, 50.0)
    assert pct[(5, 5)] is None


def test_topk_ties_share_and_percent(spark):
    probs = [0.3, 0.1, 0.3, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03]
    outputs = spark.createDataFrame([(1, "multiclass", probs), (1, "multiclass", probs), (2, "binary", [0.123456])],
                                    SCHEMAS["model_outputs"])
    top = {(r["image_id"], r["rank"]): (r["class_idx"], r["prob"]) for r in ev.topk_classes(outputs).collect()}
    assert [top[(1, k)][0] for k in (1, 2, 3)] == [0, 2, 1]          # ties go to the lower index
    assert top[(2, 1)] == (0, pytest.approx(0.876544)) and top[(2, 2)][0] == 1
    pct = {(r["image_id"], r["rank"]): r["pct"] for r in ev.topk_percent(outputs).collect()}
    assert pct[(2, 2)] == 12.35 and len(pct) == 5
    share = {(r["image_id"], r["rank"]): (r["share"], r["offset"]) for r in ev.topk_share(outputs).collect()}
    assert share[(1, 1)] == (pytest.approx(0.3 / 0.7), 0.0)
    assert share[(1, 3)][1] == pytest.approx(0.6 / 0.7)


def test_share_example(spark):
    # percentages 40, 30, 10 give shares 0.5, 0.375, 0.125 and offsets 0, 0.5, 0.875
    probs = [0.4, 0.3, 0.1] + [0.2 / 6] * 6
    outputs = spark.createDataFrame([(7, "multiclass", probs)], SCHEMAS["model_outputs"])
    rows = sorted((r["rank"], r["share"], r["offset"]) for r in ev.topk_share(outputs).collect())
    assert rows == [(1, 0.5, 0.0), (2, 0.375, 0.5), (3, 0.125, 0.875)]


def test_percent_rounds_half_up(spark):
    from emulsion.functions.scores import percent
    df = spark.createDataFrame([(0.123456,), (0.00125,), (0.5,), (1.0,), (0.0,)], "p double")
    got = [r["pct"] for r in df.select(percent("p").alias("pct")).collect()]
    assert got == [12.35, 0.13, 50.0, 100.0, 0.0]


def test_binary_probabilities_and_names(spark, classes):
    outputs = spark.createDataFrame([(3, "binary", [0.25])], SCHEMAS["model_outputs"])
    assert ev.binary_probabilities(outputs).first()["probs2"] == [0.75, 0.25]
    named = {r["rank"]: (r["class_name"], r["pct"]) for r in ev.named_predictions(outputs, classes).collect()}
    assert named == {1: ("Albumen Print", 75.0), 2: ("Salted Paper Print", 25.0)}


def test_recall_covers_every_class(spark):
    root = data_root("0.01")
    t = Tables(spark, root)
    out = ev.class_recall(t.model_outputs, t.features, t.classes)
    assert out.count() == 9
    assert out.where(F.col("n") == 0).where(F.col("recall").isNotNull()).count() == 0


def test_class_names_file_keeps_last_line(spark, tmp_path):
    # made-up class-name files, with and without a final newline
    with_newline = tmp_path / "a.txt"
    with_newline.write_text("Albumen Print\nCyanotype\n")
    without = tmp_path / "b.txt"
    without.write_text("Albumen Print\r\nCyanotype")
    for path in (with_newline, without):
        rows = sorted(tuple(r) for r in ev.read_class_names(spark, str(path)).collect())
        assert rows == [(0, "Albumen Print"), (1, "Cyanotype")]


def test_topk_and_argmax_trace(spark):
    # a made-up five-class score row
    df = spark.createDataFrame([([0.1, 0.3, 0.3, 0.05, 0.25],)], "probs array<double>")
    from emulsion.functions.scores import argmax, topk
    row = df.select(topk("probs", 3).alias("t"), argmax("probs").alias("a")).first()
    assert [t["class_idx"] for t in row["t"]] == [1, 2, 4] and row["a"] == 1


def test_binary_pair_in_class_order_on_request(spark):
    # a made-up binary output
    outputs = spark.createDataFrame([(1, "binary", [0.75])], SCHEMAS["model_outputs"])
    ranked = [r["class_idx"] for r in ev.topk_classes(outputs).orderBy("rank").collect()]
    ordered = [r["class_idx"] for r in ev.topk_classes(outputs, rank_binary=False).orderBy("rank").collect()]
    assert ranked == [1, 0] and ordered == [0, 1]


def test_rounding_and_ranking_on_random_scores(spark):
    import math

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from emulsion.functions.scores import percent, percent_scaled, topk

    # made-up score rows: values from a small set, so ties are common
    row = st.lists(st.sampled_from([0.0, 0.005, 0.125, 0.123456, 0.33, 0.5, 0.999995, 1.0]), min_size=9, max_size=9)

    @settings(max_examples=4, deadline=None)
    @given(st.lists(row, min_size=20, max_size=80))
    def check(rows):
        df = spark.createDataFrame([(r,) for r in rows], "probs array<double>")
        out = df.select(topk("probs", 3).alias("t"),
                        F.transform("probs", lambda p: percent(p)).alias("a"),
                        F.transform("probs", lambda p: percent_scaled(p)).alias("b")).collect()
        for probs, got in zip(rows, out):
            want = sorted(range(9), key=lambda i: (-probs[i], i))[:3]
            assert [t["class_idx"] for t in got["t"]] == want
            assert got["a"] == [math.floor(p * 100 * 100 + 0.5) / 100 for p in probs]
            assert got["b"] == [math.floor(p * 10000 + 0.5) / 100 for p in probs]

    check()


def test_many_classes(spark):
    n = 12_000
    classes = spark.range(n).selectExpr("'C' || id AS class", "int(id) AS config_pos", "int(id) AS class_idx", "'Class ' || id AS class_name")
    features = spark.createDataFrame([(i, "VAL", f"C{n - i}", [0.0] * 32) for i in range(4)], SCHEMAS["features"])  # C12000 is no class
    outputs = spark.createDataFrame([(i, "multiclass", [0.0] * (n - 1) + [1.0]) for i in range(4)], SCHEMAS["model_outputs"])
    assert [tuple(r) for r in ev.accuracy(outputs, features, classes).collect()] == [("multiclass", "VAL", 3, pytest.approx(1 / 3))]
    assert {r["class_name"] for r in ev.named_predictions(outputs, classes).where("rank = 1").collect()} == {f"Class {n - 1}"}
