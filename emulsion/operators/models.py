"""Training data checks and linear classifiers on frozen image features (MLlib).

The classifiers are one dense layer (sigmoid or softmax) with cross-entropy loss on pooled
backbone features, fitted with MLlib's distributed LogisticRegression.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.operators.evaluation import BINARY_NEGATIVE, BINARY_POSITIVE, class_lookup

FEATURE_SIZE = 32
MAX_PASSES = 150
# Stop once the loss changes by less than this fraction between passes: the counterpart of
# early stopping on a training-loss delta, and far fewer distributed passes than 1e-6.
TOLERANCE = 1e-4


def validate_features(features: DataFrame, classes: DataFrame, size: int = FEATURE_SIZE
                      ) -> tuple[DataFrame, DataFrame]:
    """(valid rows with class_idx, quarantined rows with the first failing check)."""
    index = F.try_element_at(class_lookup(classes, "class", "class_idx"), F.col("label")).cast("int")
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    reason = (F.when(F.col("features").isNull(), F.lit("null"))
              .when(F.size("features") != size, F.lit("length"))
              .when(~finite, F.lit("not_finite"))
              .when(F.col("class_idx").isNull(), F.lit("label")))
    checked = features.withColumn("class_idx", index).withColumn("reason", reason)
    valid = (checked.where(F.col("reason").isNull())
             .select("image_id", "split", "label", "class_idx", "features"))
    bad = checked.where(F.col("reason").isNotNull()).select("image_id", "reason")
    return valid, bad


def _vectors(df: DataFrame, size: int = FEATURE_SIZE) -> DataFrame:
    """Model input vectors.  A vector of another length becomes zeros of the right length:
    the optimizer may evaluate the model before a validity filter that drops such rows
    (conjuncts of combined filters have no fixed order), and the model must not fail on
    them."""
    arr = F.col("features").cast("array<double>")
    safe = F.when(F.size(arr) == size, arr).otherwise(F.array_repeat(F.lit(0.0), size))
    return df.withColumn("vec", array_to_vector(safe))


def fit_multiclass(train: DataFrame, max_iter: int = MAX_PASSES, reg: float = 1e-4,
                   tol: float = TOLERANCE, size: int = FEATURE_SIZE) -> PipelineModel:
    """Softmax regression on (features, class_idx)."""
    lr = LogisticRegression(featuresCol="vec", labelCol="label_idx", family="multinomial",
                            maxIter=max_iter, regParam=reg, tol=tol)
    data = _vectors(train, size).withColumn("label_idx", F.col("class_idx").cast("double"))
    return PipelineModel(stages=[Pipeline(stages=[lr]).fit(data).stages[0]])


def fit_binary(train: DataFrame, max_iter: int = MAX_PASSES, reg: float = 1e-4,
               tol: float = TOLERANCE) -> PipelineModel:
    """Sigmoid regression separating the positive (salted paper) from the negative class."""
    lr = LogisticRegression(featuresCol="vec", labelCol="label_idx", family="binomial",
                            maxIter=max_iter, regParam=reg, tol=tol)
    data = _vectors(train).withColumn("label_idx", (F.col("label") == BINARY_POSITIVE).cast("double"))
    return PipelineModel(stages=[Pipeline(stages=[lr]).fit(data).stages[0]])


def binary_rows(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("label").isin(BINARY_NEGATIVE, BINARY_POSITIVE))


def score(model: PipelineModel, rows: DataFrame, n_classes: int | None = None) -> DataFrame:
    """Rows with ``probs`` (class probabilities by index) and ``pred_idx``."""
    out = model.transform(_vectors(rows, model.stages[-1].numFeatures))
    probs = vector_to_array("probability")
    if n_classes is not None:
        probs = F.when(F.size(probs) >= n_classes, F.slice(probs, 1, n_classes)).otherwise(
            F.concat(probs, F.array_repeat(F.lit(0.0), n_classes - F.size(probs))))
    return out.withColumn("probs", probs).withColumn("pred_idx", F.col("prediction").cast("int")) \
        .drop("vec", "rawPrediction", "probability", "prediction")


def save_model(model: PipelineModel, classes: DataFrame, path: str) -> None:
    """Save the model and, beside it, the class index it predicts in and (for a model
    fitted in this session) its loss per pass."""
    model.write().overwrite().save(os.path.join(path, "model"))
    index = classes.select("class_idx", "class", "class_name")
    index.write.mode("overwrite").parquet(os.path.join(path, "class_index"))
    lr = model.stages[-1]
    if lr.hasSummary:
        history = [(i, float(v)) for i, v in enumerate(lr.summary.objectiveHistory)]
        classes.sparkSession.createDataFrame(history, "pass int, loss double") \
            .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "loss_history"))


def load_model(spark, path: str) -> tuple[PipelineModel, DataFrame]:
    return PipelineModel.load(os.path.join(path, "model")), spark.read.parquet(os.path.join(path, "class_index"))
