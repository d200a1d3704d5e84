"""Corrected probabilities match how often the models are right, and keep every order."""

import os

import numpy as np
import pytest
from sqlcheck import data_root
from pyspark.sql import functions as F

from emulsion.operators import calibration as cal
from emulsion.operators import evaluation as ev
from emulsion.plans import evaluation
from emulsion.sources.tables import SCHEMAS, Tables


def ranks(values):
    return np.unique(values, return_inverse=True)[1].tolist()


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_stored_probabilities_are_no_worse_and_keep_their_order(spark, tmp_path, where):
    root = os.path.join(os.environ["TEST_DATA_DIR"], where)
    t = Tables(spark, root)
    out = evaluation.calibrate_probabilities(spark, root, str(tmp_path / "out"))
    given = {(r["image_id"], r["model"]): r["probs"] for r in t.model_outputs.distinct().collect()}
    new = {(r["image_id"], r["model"]): r["probs"] for r in out.collect()}
    assert new.keys() == given.keys()
    for key, probs in new.items():
        assert ranks(probs) == ranks(given[key])
        if key[1] == "binary":
            assert (probs[0] > 0.5) == (given[key][0] > 0.5)
        else:
            assert sum(probs) == pytest.approx(1, abs=1e-9)
    unseen = t.features.where("split IS NULL")
    before = {r["model"]: r["loss"] for r in ev.log_loss(t.model_outputs, unseen, t.classes).collect()}
    after = {r["model"]: (r["n"], r["loss"]) for r in ev.log_loss(out, unseen, t.classes).collect()}
    report = spark.read.parquet(str(tmp_path / "out" / "reliability.parquet")).where("probabilities = 'corrected' AND split IS NULL")
    shown = {r["model"]: r for r in report.groupBy("model").agg(
        (F.sum(F.col("stated") * F.col("images")) / F.sum("images")).alias("stated"),
        (F.sum(F.col("correct") * F.col("images")) / F.sum("images")).alias("correct")).collect()}
    for model, (n, loss) in after.items():
        if n >= 50:
            assert loss <= before[model] + 0.01
            assert abs(shown[model]["stated"] - shown[model]["correct"]) < 0.1


def test_overconfident_model_is_corrected(spark):
    # made-up outputs: the model always claims 0.99 and is right three times in four; image ids over 400 have no label
    classes = Tables(spark, data_root("0.01")).classes
    outputs = [(i, "binary", [0.99]) for i in range(400)] + [(500, "other", [0.3, 0.7]), (501, "binary", [0.5]), (502, "binary", [0.0])]
    labels = [(i, "VAL", "ALBUMEN_PRINT" if i % 4 == 0 else "SALTED_PAPER_PRINT", None) for i in range(400)]
    outputs = spark.createDataFrame(outputs, SCHEMAS["model_outputs"])
    rows = cal.labelled_probabilities(outputs, spark.createDataFrame(labels, SCHEMAS["features"]), classes)
    got = {r["image_id"]: r["probs"] for r in cal.corrected(outputs, cal.fit_corrections(rows)).collect()}
    assert got[7][0] == pytest.approx(0.75, abs=0.02)
    assert got[500] == [0.3, 0.7] and got[501] == [0.5] and got[502][0] < 0.5
    assert cal.fit_corrections(rows.where("false")) == {}
