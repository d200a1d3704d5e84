"""Prediction reports and model evaluation over stored model outputs.

Per-image work (argmax, top-k, percentages, pie shares) is array arithmetic inside the
row, so it needs no shuffle.  Evaluation joins outputs to the labelled features on
image_id once and then aggregates per (model, split) or per class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emulsion.functions.scores import argmax, binary_probs, clipped_log_loss, percent, percent_scaled, topk

MULTICLASS = "multiclass"
BINARY = "binary"
# The binary model separates these two classes; index 1 is the positive class.
BINARY_NEGATIVE = "ALBUMEN_PRINT"
BINARY_POSITIVE = "SALTED_PAPER_PRINT"
BINARY_NAMES = ("Albumen Print", "Salted Paper Print")
TOP_K = {MULTICLASS: 3, BINARY: 2}


def class_lookup(classes: DataFrame, key: str, value: str) -> Column:
    """A map from one column of the class table to another, from a scalar subquery."""
    entries = classes.groupBy(key).agg(F.max(value).alias(value))
    return entries.agg(F.map_from_entries(F.collect_list(F.struct(key, value)))).scalar()


def class_dictionary(classes: DataFrame) -> DataFrame:
    return classes.select("class_idx", "class_name")


def read_class_names(spark, path: str) -> DataFrame:
    """(class_idx, class_name) from a text file with one display name per line, the first
    line being index 0.  Only an empty piece after the final newline is dropped, so a file
    without a trailing newline keeps its last class."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\n")).alias("class_idx", "class_name"))
    last = F.max("class_idx").over(Window.partitionBy(F.lit(1)))
    return (lines.withColumn("__last", last)
            .where(~((F.col("class_idx") == F.col("__last")) & (F.col("class_name") == "")))
            .select(F.col("class_idx").cast("int").alias("class_idx"),
                    F.regexp_replace("class_name", "\r$", "").alias("class_name")))


def distinct_outputs(outputs: DataFrame, model: str | None = None) -> DataFrame:
    df = outputs if model is None else outputs.where(F.col("model") == model)
    return df.distinct()


def predicted_class(outputs: DataFrame) -> DataFrame:
    return distinct_outputs(outputs, MULTICLASS).select("image_id", argmax("probs").alias("pred_idx"))


def binary_probabilities(outputs: DataFrame) -> DataFrame:
    return distinct_outputs(outputs, BINARY).select("image_id", binary_probs("probs").alias("probs2"))


def _ranked_arrays(outputs: DataFrame, rank_binary: bool = True) -> DataFrame:
    """Distinct outputs with their top-k array (k = 3 multiclass, 2 binary over [1 - p, p]).

    With ``rank_binary`` off, the binary pair keeps class order (Albumen Print first), as a
    two-entry list is shown unsorted when k equals the number of classes."""
    d = distinct_outputs(outputs).where(F.col("model").isin(MULTICLASS, BINARY))
    arr = F.when(F.col("model") == BINARY, binary_probs("probs")).otherwise(F.col("probs"))
    k = F.when(F.col("model") == BINARY, F.lit(TOP_K[BINARY])).otherwise(F.lit(TOP_K[MULTICLASS]))
    ranked = F.slice(topk(arr, max(TOP_K.values())), 1, k)
    if not rank_binary:
        in_order = F.transform(arr, lambda p, i: F.struct(i.cast("int").alias("class_idx"), p.alias("prob")))
        ranked = F.when(F.col("model") == BINARY, in_order).otherwise(ranked)
    return d.select("image_id", "model", ranked.alias("top"))


def topk_classes(outputs: DataFrame, rank_binary: bool = True) -> DataFrame:
    """(image_id, model, rank, class_idx, prob), ranks from 1 by probability, ties to the lower index."""
    r = _ranked_arrays(outputs, rank_binary).select("image_id", "model", F.posexplode("top").alias("pos", "t"))
    return r.select("image_id", "model", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("t.class_idx").alias("class_idx"), F.col("t.prob").alias("prob"))


def topk_percent(outputs: DataFrame) -> DataFrame:
    return topk_classes(outputs).select("image_id", "model", "rank", percent("prob").alias("pct"))


def named_predictions(outputs: DataFrame, classes: DataFrame) -> DataFrame:
    """Top-k rows with display names and two-decimal percentages."""
    names = class_lookup(classes, "class_idx", "class_name")
    binary_names = F.create_map(F.lit(0), F.lit(BINARY_NAMES[0]), F.lit(1), F.lit(BINARY_NAMES[1]))
    t = topk_classes(outputs)
    name = F.when(F.col("model") == BINARY, F.try_element_at(binary_names, F.col("class_idx"))) \
        .otherwise(F.try_element_at(names, F.col("class_idx")))
    return t.select("image_id", "model", "rank", name.alias("class_name"), percent_scaled("prob").alias("pct"))


def topk_share(outputs: DataFrame) -> DataFrame:
    """Each reported percentage as a share of the top-k total, with the running pie offset.

    Computed on each row's ranked array, so the running sum needs no window and no shuffle.
    Each intermediate array is its own projected column: written as one nested expression,
    every lambda would re-expand the arrays it refers to and recompute them per element.
    """
    r = _ranked_arrays(outputs).select("image_id", "model",
                                       F.transform("top", lambda t: percent(t["prob"])).alias("pcts"))
    r = r.select("image_id", "model", "pcts",
                 F.aggregate("pcts", F.lit(0.0), lambda acc, x: acc + x).alias("total"))
    r = r.select("image_id", "model",
                 F.transform("pcts", lambda x: F.when(F.col("total") != 0, x / F.col("total"))).alias("shares"))
    e = r.select("image_id", "model", "shares", F.posexplode("shares").alias("pos", "share"))
    offset = F.aggregate(F.slice("shares", 1, F.col("pos")), F.lit(0.0), lambda acc, x: acc + x)
    return e.select("image_id", "model", (F.col("pos") + 1).cast("int").alias("rank"), "share",
                    F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(offset).alias("offset"))


# ----------------------------------------------------------------------------------------
# Evaluation against labels


def labelled_outputs(outputs: DataFrame, features: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct outputs joined to their features label; labels must be configured classes.

    Adds true_idx (the label's class_idx), pred_idx (argmax, multiclass rows), p (binary
    rows) and split.
    """
    index = F.try_element_at(class_lookup(classes, "class", "class_idx"), F.col("label"))
    labels = features.select("image_id", "split", "label", index.cast("int").alias("true_idx")).where(F.col("true_idx").isNotNull())
    d = distinct_outputs(outputs).where(F.col("model").isin(MULTICLASS, BINARY))
    j = d.join(labels, "image_id")
    return j.select("image_id", "model", "split", "label", "true_idx", "probs",
                    F.when(F.col("model") == MULTICLASS, argmax("probs")).alias("pred_idx"),
                    F.when(F.col("model") == BINARY, F.get(F.col("probs"), 0)).alias("p"))


def _correct() -> F.Column:
    binary_ok = (F.col("p") > 0.5) == (F.col("label") == BINARY_POSITIVE)
    return F.when(F.col("model") == MULTICLASS, F.col("pred_idx") == F.col("true_idx")).otherwise(binary_ok)


def scored_outputs(outputs: DataFrame, features: DataFrame, classes: DataFrame) -> DataFrame:
    """The labelled outputs that count for accuracy: a binary model is only judged on its two classes."""
    rows = labelled_outputs(outputs, features, classes)
    keep = (F.col("model") == MULTICLASS) | F.col("label").isin(BINARY_NEGATIVE, BINARY_POSITIVE)
    return rows.where(keep)


def accuracy(outputs: DataFrame, features: DataFrame, classes: DataFrame) -> DataFrame:
    rows = scored_outputs(outputs, features, classes)
    return (rows.groupBy("model", "split")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(_correct().cast("double")).alias("accuracy")))


def log_loss(outputs: DataFrame, features: DataFrame, classes: DataFrame) -> DataFrame:
    rows = scored_outputs(outputs, features, classes)
    q = F.when(F.col("model") == MULTICLASS, F.try_element_at(F.col("probs"), F.col("true_idx") + 1)) \
        .otherwise(F.when(F.col("label") == BINARY_POSITIVE, F.col("p")).otherwise(1 - F.col("p")))
    return rows.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(clipped_log_loss(q)).alias("loss"))


def _class_grid(classes: DataFrame) -> DataFrame:
    """Every (true_idx, pred_idx) pair of class indices, which is the size of the result."""
    indices = classes.agg(F.collect_set("class_idx")).scalar()
    return classes.select(F.col("class_idx").alias("true_idx"), F.explode(indices).alias("pred_idx"))


def confusion_matrix(outputs: DataFrame, features: DataFrame, classes: DataFrame) -> DataFrame:
    rows = labelled_outputs(outputs.where(F.col("model") == MULTICLASS), features, classes)
    counts = rows.groupBy("true_idx", "pred_idx").agg(F.count(F.lit(1)).alias("n"))
    grid = _class_grid(classes)
    return (grid.join(counts, ["true_idx", "pred_idx"], "left")
            .select("true_idx", "pred_idx", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def confusion_percent(outputs: DataFrame, features: DataFrame, classes: DataFrame) -> DataFrame:
    """Cells as a percentage of their true-class row (81 rows, so the window is small)."""
    cm = confusion_matrix(outputs, features, classes)
    total = F.sum("n").over(Window.partitionBy("true_idx"))
    return cm.select("true_idx", "pred_idx", F.when(total != 0, 100.0 * F.col("n") / total).alias("pct"))


def class_recall(outputs: DataFrame, features: DataFrame, classes: DataFrame) -> DataFrame:
    rows = labelled_outputs(outputs.where(F.col("model") == MULTICLASS), features, classes)
    per = rows.groupBy("true_idx").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if(F.col("pred_idx") == F.col("true_idx")).alias("correct"))
    out = classes.select("class", F.col("class_idx").alias("true_idx")).join(per, "true_idx", "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    c = F.coalesce("correct", F.lit(0)).cast("bigint")
    return out.select("class", n.alias("n"), c.alias("correct"), F.when(n > 0, c / n).alias("recall"))


def model_comparison(outputs: DataFrame, features: DataFrame, classes: DataFrame) -> DataFrame:
    """Binary against multiclass on images both scored with an albumen or salted-paper label."""
    rows = labelled_outputs(outputs, features, classes).where(
        F.col("label").isin(BINARY_NEGATIVE, BINARY_POSITIVE))
    per_image = (rows.groupBy("image_id", "label")
                 .agg(F.max(F.when(F.col("model") == BINARY, _correct().cast("int"))).alias("b"),
                      F.max(F.when(F.col("model") == MULTICLASS, _correct().cast("int"))).alias("m"))
                 .where(F.col("b").isNotNull() & F.col("m").isNotNull()))
    return (per_image.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("b").cast("bigint").alias("binary_correct"),
                 F.sum("m").cast("bigint").alias("multiclass_correct"),
                 F.sum(F.col("b") * F.col("m")).cast("bigint").alias("both_correct")))
