"""Prediction reports and model evaluation jobs over stored model outputs and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.operators import calibration
from emulsion.operators import evaluation as ev
from emulsion.session import scratch_path
from emulsion.sources.files import save_table
from emulsion.sources.tables import Tables


def class_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The display name of each model class index."""
    return ev.class_dictionary(Tables(spark, root).classes)


CLASS_DICTIONARY_SQL = "SELECT class_idx, class_name FROM classes"


def predicted_class(spark: SparkSession, root: str) -> DataFrame:
    """The predicted class index of each multiclass score row."""
    return ev.predicted_class(Tables(spark, root).model_outputs)


PREDICTED_CLASS_SQL = """SELECT image_id, (list_position(probs, list_max(probs)) - 1)::INTEGER AS pred_idx
FROM (SELECT DISTINCT * FROM model_outputs WHERE model = 'multiclass')"""


def binary_probs(spark: SparkSession, root: str) -> DataFrame:
    """Each binary model output expanded into [albumen, salted paper] probabilities."""
    return ev.binary_probabilities(Tables(spark, root).model_outputs)


BINARY_PROBS_SQL = """SELECT image_id, [1 - probs[1], probs[1]] AS probs2
FROM (SELECT DISTINCT * FROM model_outputs WHERE model = 'binary')"""


_TOPK = """d AS (SELECT DISTINCT * FROM model_outputs WHERE model IN ('multiclass', 'binary')),
a AS (SELECT image_id, model, CASE WHEN model = 'binary' THEN [1 - probs[1], probs[1]] ELSE probs END AS arr,
             CASE WHEN model = 'binary' THEN 2 ELSE 3 END AS k FROM d),
e AS (SELECT image_id, model, k, unnest(arr) AS prob, unnest(range(len(arr))) AS class_idx FROM a),
r AS (SELECT image_id, model, k, class_idx, prob,
             row_number() OVER (PARTITION BY image_id, model ORDER BY prob DESC, class_idx) AS rank FROM e),
topk AS (SELECT image_id, model, rank::INTEGER AS rank, class_idx::INTEGER AS class_idx, prob FROM r WHERE rank <= k)"""


def topk_classes(spark: SparkSession, root: str) -> DataFrame:
    """The k most probable classes of each scored image, ranked."""
    return ev.topk_classes(Tables(spark, root).model_outputs)


TOPK_CLASSES_SQL = f"WITH {_TOPK} SELECT image_id, model, rank, class_idx, prob FROM topk"


def percent(spark: SparkSession, root: str) -> DataFrame:
    """Each top-k probability as a two-decimal percentage."""
    return ev.topk_percent(Tables(spark, root).model_outputs)


PERCENT_SQL = f"WITH {_TOPK} SELECT image_id, model, rank, floor(prob * 100 * 100 + 0.5) / 100 AS pct FROM topk"


def named_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Top-k predictions with class display names and percentages."""
    t = Tables(spark, root)
    return ev.named_predictions(t.model_outputs, t.classes)


NAMED_PREDICTIONS_SQL = f"""WITH {_TOPK}
SELECT t.image_id, t.model, t.rank,
       CASE WHEN t.model = 'binary' THEN (CASE t.class_idx WHEN 0 THEN 'Albumen Print' ELSE 'Salted Paper Print' END)
            ELSE c.class_name END AS class_name,
       floor(t.prob * 10000 + 0.5) / 100 AS pct
FROM topk t LEFT JOIN classes c ON c.class_idx = t.class_idx"""


def topk_share(spark: SparkSession, root: str) -> DataFrame:
    """Each reported percentage as a share of the top-k total, with the running pie offset."""
    return ev.topk_share(Tables(spark, root).model_outputs)


TOPK_SHARE_SQL = f"""WITH {_TOPK},
p AS (SELECT image_id, model, rank, floor(prob * 100 * 100 + 0.5) / 100 AS pct FROM topk),
s AS (SELECT *, CASE WHEN sum(pct) OVER w <> 0 THEN pct / sum(pct) OVER w END AS share FROM p
      WINDOW w AS (PARTITION BY image_id, model))
SELECT image_id, model, rank, share,
       coalesce(sum(share) OVER (PARTITION BY image_id, model ORDER BY rank
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS "offset"
FROM s"""

_LABELLED = """d AS (SELECT DISTINCT * FROM model_outputs WHERE model IN ('multiclass', 'binary')),
l AS (SELECT d.image_id, d.model, d.probs, f.split, f.label, c.class_idx AS true_idx,
             CASE WHEN d.model = 'multiclass' THEN list_position(d.probs, list_max(d.probs)) - 1 END AS pred_idx,
             CASE WHEN d.model = 'binary' THEN d.probs[1] END AS p
      FROM d JOIN features f ON f.image_id = d.image_id JOIN classes c ON c.class = f.label),
s AS (SELECT *, CASE WHEN model = 'multiclass' THEN pred_idx = true_idx
                     ELSE (p > 0.5) = (label = 'SALTED_PAPER_PRINT') END AS correct
      FROM l WHERE model = 'multiclass' OR label IN ('ALBUMEN_PRINT', 'SALTED_PAPER_PRINT'))"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of true against predicted class for the multiclass model, over the full grid."""
    t = Tables(spark, root)
    return ev.confusion_matrix(t.model_outputs, t.features, t.classes)


CONFUSION_MATRIX_SQL = f"""WITH {_LABELLED},
cnt AS (SELECT true_idx, pred_idx, count(*) AS n FROM s WHERE model = 'multiclass' GROUP BY ALL)
SELECT a.class_idx AS true_idx, b.class_idx AS pred_idx, coalesce(cnt.n, 0)::BIGINT AS n
FROM classes a CROSS JOIN classes b
LEFT JOIN cnt ON cnt.true_idx = a.class_idx AND cnt.pred_idx = b.class_idx"""


def confusion_percent(spark: SparkSession, root: str) -> DataFrame:
    """Each confusion cell as a percentage of its true class's row."""
    t = Tables(spark, root)
    return ev.confusion_percent(t.model_outputs, t.features, t.classes)


CONFUSION_PERCENT_SQL = f"""WITH cm AS ({CONFUSION_MATRIX_SQL})
SELECT true_idx, pred_idx,
       CASE WHEN sum(n) OVER (PARTITION BY true_idx) <> 0
            THEN 100.0 * n / sum(n) OVER (PARTITION BY true_idx) END AS pct
FROM cm"""


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct predictions per model and data split."""
    t = Tables(spark, root)
    return ev.accuracy(t.model_outputs, t.features, t.classes)


ACCURACY_SQL = f"""WITH {_LABELLED}
SELECT model, split, count(*)::BIGINT AS n, avg(correct::INTEGER)::DOUBLE AS accuracy FROM s GROUP BY model, split"""


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy of each model's probabilities against the true labels."""
    t = Tables(spark, root)
    return ev.log_loss(t.model_outputs, t.features, t.classes)


LOG_LOSS_SQL = f"""WITH {_LABELLED},
q AS (SELECT model, CASE WHEN model = 'multiclass' THEN probs[true_idx + 1]
                         WHEN label = 'SALTED_PAPER_PRINT' THEN p ELSE 1 - p END AS q FROM s)
SELECT model, count(*)::BIGINT AS n, avg(-ln(greatest(q, 1e-7))) AS loss FROM q GROUP BY model"""


def class_recall(spark: SparkSession, root: str) -> DataFrame:
    """Per true class: images seen by the multiclass model and the share it got right."""
    t = Tables(spark, root)
    return ev.class_recall(t.model_outputs, t.features, t.classes)


CLASS_RECALL_SQL = f"""WITH {_LABELLED},
r AS (SELECT true_idx, count(*) AS n, count(*) FILTER (WHERE correct) AS correct
      FROM s WHERE model = 'multiclass' GROUP BY true_idx)
SELECT c.class, coalesce(r.n, 0)::BIGINT AS n, coalesce(r.correct, 0)::BIGINT AS correct,
       CASE WHEN coalesce(r.n, 0) > 0 THEN r.correct / r.n END AS recall
FROM classes c LEFT JOIN r ON r.true_idx = c.class_idx"""


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Binary against multiclass model on images both scored with an albumen or salted-paper label."""
    t = Tables(spark, root)
    return ev.model_comparison(t.model_outputs, t.features, t.classes)


MODEL_COMPARISON_SQL = f"""WITH {_LABELLED},
b AS (SELECT image_id, label, max(correct::INTEGER) AS b FROM s WHERE model = 'binary' GROUP BY ALL),
m AS (SELECT image_id, label, max(correct::INTEGER) AS m FROM s WHERE model = 'multiclass'
      AND label IN ('ALBUMEN_PRINT', 'SALTED_PAPER_PRINT') GROUP BY ALL)
SELECT b.label, count(*)::BIGINT AS n, sum(b)::BIGINT AS binary_correct, sum(m)::BIGINT AS multiclass_correct,
       sum(b * m)::BIGINT AS both_correct
FROM b JOIN m USING (image_id, label) GROUP BY b.label"""


def calibrate_probabilities(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The models' probabilities, corrected on the validation images so that the percentages shown match how
    often they are right.

    Under ``out_root`` stay the ``corrections`` of each model and its ``reliability``: stated against true shares by split, as given
    and as corrected.
    """
    t = Tables(spark, root)
    out = out_root or scratch_path(spark, "calibration")
    outputs = ev.distinct_outputs(t.model_outputs)
    save_table(calibration.labelled_probabilities(outputs, t.features, t.classes), f"{out}/labelled.parquet", "fail")
    labelled = spark.read.parquet(f"{out}/labelled.parquet")
    fixes = calibration.fit_corrections(labelled.where(F.col("split") == "VAL"))
    rows = [(m, sharpness, doubt) for m, (sharpness, doubt) in sorted(fixes.items())]
    save_table(spark.createDataFrame(rows, "model string, sharpness double, doubt double"), f"{out}/corrections.parquet", "fail")

    result = calibration.corrected(outputs, fixes)
    report = calibration.reliability(labelled).withColumn("probabilities", F.lit("given")).unionByName(
        calibration.reliability(calibration.labelled_probabilities(result, t.features, t.classes))
        .withColumn("probabilities", F.lit("corrected")))
    save_table(report, f"{out}/reliability.parquet", "fail")
    return result
