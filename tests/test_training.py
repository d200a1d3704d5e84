"""Training-set preparation and linear models on frozen features."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from imagefiles import png
from sqlcheck import data_root
from pyspark.sql import functions as F

from emulsion.operators import models, sampling
from emulsion.plans import training
from emulsion.sources.tables import SCHEMAS, Tables


def test_validation_reasons(spark):
    classes = Tables(spark, data_root("0.01")).classes
    # made-up feature rows, one per validation outcome
    good = [0.5] * 32
    rows = [(1, "TRAIN", "DOP", good), (2, None, "DOP", None), (3, "VAL", "DOP", good[:31]),
            (4, "VAL", "DOP", good[:31] + [float("nan")]), (5, "VAL", "dop", good),
            (6, "VAL", "DOP", good[:31] + [float("inf")])]
    feats = spark.createDataFrame(rows, SCHEMAS["features"])
    valid, bad = models.validate_features(feats, classes)
    assert [r["image_id"] for r in valid.collect()] == [1]
    assert {r["image_id"]: r["reason"] for r in bad.collect()} == {
        2: "null", 3: "length", 4: "not_finite", 5: "label", 6: "not_finite"}


def test_split_is_exact_disjoint_and_partition_independent(spark):
    root = data_root("0.01")
    pool = Tables(spark, root).features.where(F.col("split").isNull())
    n = pool.count()
    out = training.train_val_split(spark, root)
    rows = {r["image_id"]: r["subset"] for r in out.collect()}
    assert len(rows) == n == out.count()
    assert sum(v == "validation" for v in rows.values()) == round(0.2 * n)
    again = sampling.exact_split(pool.select("image_id").repartition(7), "image_id", 1, 0.2)
    assert {r["image_id"]: r["held_out"] for r in again.collect()} == {k: v == "validation" for k, v in rows.items()}


def test_batches_hold_32_but_the_last(spark):
    root = data_root("0.01")
    out = training.shuffled_batches(spark, root)
    n = Tables(spark, root).features.where(F.col("split") == "TRAIN").count()
    sizes = sorted(((r["batch"], r["count"]) for r in out.groupBy("batch").count().collect()))
    assert out.count() == n and out.select("image_id").distinct().count() == n
    assert len(sizes) == math.ceil(n / 32)
    assert all(c == 32 for _, c in sizes[:-1]) and sizes[-1][1] == n - 32 * (len(sizes) - 1)


def test_balanced_sample_exact(spark):
    # made-up keys with two labels
    rows = [(i, "A" if i % 3 else "B") for i in range(100)]
    df = spark.createDataFrame(rows, "k long, label string")
    out = sampling.balanced_sample(df, "k", "label", seed=5).groupBy("label").count().collect()
    m = min(sum(1 for _, lab in rows if lab == x) for x in ("A", "B"))
    assert {r["label"]: r["count"] for r in out} == {"A": m, "B": m}


@pytest.fixture(scope="module")
def model_dir(spark):
    from emulsion.session import scratch_path
    return scratch_path(spark, "test-models")


def test_models_reach_accuracy_and_round_trip(spark, model_dir):
    root = data_root("0.01")
    valid = training.validate_features(spark, root)
    multi = training.train_multiclass(spark, root, os.path.join(model_dir, "multi")).join(valid, "image_id")
    acc = multi.select(F.avg((F.col("pred_idx") == F.col("class_idx")).cast("double"))).first()[0]
    assert acc >= 0.9
    binary = training.train_binary(spark, root, os.path.join(model_dir, "binary")).join(valid, "image_id")
    hit = (F.col("p") > 0.5) == (F.col("label") == "SALTED_PAPER_PRINT")
    assert binary.select(F.avg(hit.cast("double"))).first()[0] >= 0.9
    assert binary.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    loaded, index = models.load_model(spark, os.path.join(model_dir, "multi"))
    assert index.count() == 9
    again = models.score(loaded, valid.join(Tables(spark, root).features.select("image_id", "features"), "image_id")
                         .where(F.col("split") == "VAL"))
    first = {r["image_id"]: r["pred_idx"] for r in multi.collect()}
    assert {r["image_id"]: r["pred_idx"] for r in again.collect()} == first


def test_photos_are_identified_from_their_pixels(spark, tmp_path):
    # made-up images: dark albumen prints and bright cyanotypes
    def image(shade):
        return bytearray(png(np.full((20, 24, 3), shade, dtype=np.uint8)))
    at = dt.datetime(2025, 1, 1)
    shades = {"ALBUMEN_PRINT": (10, 25, 40, 55), "CYANOTYPE": (200, 215, 230, 245)}
    files = [(f"IMAGES/BALANCED/{split}/{label}/{shade}.png", image(shade + (split == "VAL")))
             for label, group in shades.items() for shade in group for split in ("TRAIN", "VAL")]
    files += [("IMAGES/DOWNLOAD/DOP/page.png", bytearray(b"<html>"))]
    rows = [(path, at, len(content), content) for path, content in files]
    spark.createDataFrame(rows, SCHEMAS["image_files"]).write.parquet(str(tmp_path / "image_files.parquet"))
    Tables(spark, data_root("0.001")).classes.write.parquet(str(tmp_path / "classes.parquet"))
    got = training.identify_photos(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert len(got) == 3 * 8 and {r["rank"] for r in got} == {1, 2, 3}
    names = {r["class"]: r["class_name"] for r in Tables(spark, str(tmp_path)).classes.collect()}
    assert all(r["class_name"] == names[r["path"].split("/")[3]] for r in got if r["rank"] == 1)
    bad = spark.read.parquet(str(tmp_path / "out" / "undecodable.parquet")).collect()
    assert [r["path"] for r in bad] == ["IMAGES/DOWNLOAD/DOP/page.png"]
    spark.createDataFrame([], SCHEMAS["image_files"]).write.mode("overwrite").parquet(str(tmp_path / "image_files.parquet"))
    assert training.identify_photos(spark, str(tmp_path), str(tmp_path / "none")).collect() == []


def test_scores_are_distributions(spark):
    out = training.score_images(spark, data_root("0.01"))
    bad = out.where((F.size("probs") != 9) | ~F.forall("probs", lambda p: p >= 0)
                    | (F.abs(F.aggregate("probs", F.lit(0.0), lambda a, p: a + p) - 1) > 1e-9))
    assert bad.count() == 0


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_training_stops_when_it_no_longer_improves(spark, tmp_path, sf):
    root, out = data_root(sf), str(tmp_path / "out")
    curve = training.training_history(spark, root, out).collect()
    assert [r["pass"] for r in curve] == list(range(1, len(curve) + 1))
    best, stale = math.inf, 0
    for r in curve:
        assert stale < 10
        best, stale = (r["loss"], 0) if r["loss"] < best - 0.01 else (best, stale + 1)
    assert stale == 10 or len(curve) == 150
    assert curve[-1]["val_accuracy"] >= 0.9
    # the saved model is the one the last pass left
    t = Tables(spark, root)
    model, index = models.load_model(spark, f"{out}/model")
    valid, _ = models.validate_features(t.features, t.classes)
    scored = models.score(model, valid.where("split = 'VAL'"))
    right = scored.agg(F.avg((F.col("pred_idx") == F.col("class_idx")).cast("double"))).first()[0]
    assert right == pytest.approx(curve[-1]["val_accuracy"]) and index.count() == t.classes.count()


def test_training_without_rows(spark, tmp_path):
    # made-up tables: one folder has no training rows, the other no validation rows
    t = Tables(spark, data_root("0.001"))
    for split in ("VAL", "TRAIN"):
        folder = tmp_path / split
        t.classes.write.parquet(str(folder / "classes.parquet"))
        t.features.where(F.col("split") == split).write.parquet(str(folder / "features.parquet"))
        curve = training.training_history(spark, str(folder)).collect()
        assert bool(curve) == (split == "TRAIN") and all(r["val_loss"] is None for r in curve)
