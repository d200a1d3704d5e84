"""Training-set preparation and model jobs over the stored features table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.functions.scores import percent, topk
from emulsion.operators import files as fileops
from emulsion.operators import imaging, learning, models, sampling
from emulsion.session import scratch_path
from emulsion.sources.files import save_table
from emulsion.sources.tables import Tables

SPLIT_SEED = 1
VALIDATION_SHARE = 0.2
BATCH_SIZE = 32


def validate_features(spark: SparkSession, root: str) -> DataFrame:
    """Valid feature rows with their class index; bad rows are set aside with a reason."""
    t = Tables(spark, root)
    valid, _ = models.validate_features(t.features, t.classes)
    return valid.select("image_id", "split", "label", "class_idx")


def quarantined_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows failing validation, with the first failing check."""
    t = Tables(spark, root)
    _, bad = models.validate_features(t.features, t.classes)
    return bad


QUARANTINED_FEATURES_SQL = """SELECT image_id, CASE
    WHEN features IS NULL THEN 'null'
    WHEN len(features) <> 32 THEN 'length'
    WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
    ELSE 'label' END AS reason
FROM features
WHERE features IS NULL OR len(features) <> 32
   OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0
   OR label IS NULL OR label NOT IN (SELECT class FROM classes)"""


VALIDATE_FEATURES_SQL = """SELECT f.image_id, f.split, f.label, c.class_idx FROM features f JOIN classes c ON c.class = f.label
WHERE f.features IS NOT NULL AND len(f.features) = 32
  AND len(list_filter(f.features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0"""


def train_val_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED,
                    share: float = VALIDATION_SHARE) -> DataFrame:
    """Seeded, disjoint 80/20 split of the unsplit pool; exactly round(share * n) held out."""
    pool = Tables(spark, root).features.where(F.col("split").isNull()).select("image_id")
    marked = sampling.exact_split(pool, "image_id", seed, share)
    return marked.select("image_id", F.when(F.col("held_out"), F.lit("validation"))
                         .otherwise(F.lit("training")).alias("subset"))


def shuffled_batches(spark: SparkSession, root: str, seed: int = SPLIT_SEED,
                     batch_size: int = BATCH_SIZE) -> DataFrame:
    """Training rows in a seeded shuffle, cut into batches of 32."""
    train = Tables(spark, root).features.where(F.col("split") == "TRAIN").select("image_id")
    return sampling.batches(train, "image_id", seed, batch_size).select("image_id", "batch")


def _valid(spark, root):
    t = Tables(spark, root)
    valid, _ = models.validate_features(t.features, t.classes)
    return t, valid


def train_multiclass(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit a softmax classifier on TRAIN rows, save it with its class index and predict VAL rows."""
    t, valid = _valid(spark, root)
    model = models.fit_multiclass(valid.where(F.col("split") == "TRAIN"))
    models.save_model(model, t.classes, model_path or scratch_path(spark, "multiclass-model"))
    scored = models.score(model, valid.where(F.col("split") == "VAL"))
    return scored.select("image_id", "pred_idx")


def train_binary(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit a sigmoid classifier of salted paper against albumen prints and score VAL rows."""
    t, valid = _valid(spark, root)
    rows = models.binary_rows(valid)
    model = models.fit_binary(rows.where(F.col("split") == "TRAIN"))
    models.save_model(model, t.classes, model_path or scratch_path(spark, "binary-model"))
    scored = models.score(model, rows.where(F.col("split") == "VAL"))
    return scored.select("image_id", F.get(F.col("probs"), 1).alias("p"))


def score_images(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities for every valid image from a multiclass model fitted on TRAIN rows."""
    t, valid = _valid(spark, root)
    n_classes = t.classes.count()
    model = models.fit_multiclass(valid.where(F.col("split") == "TRAIN"))
    return models.score(model, valid, n_classes).select("image_id", "probs")


def model_roundtrip(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit, save with the class index, load back and score the VAL rows with class names."""
    t, valid = _valid(spark, root)
    path = model_path or scratch_path(spark, "roundtrip-model")
    models.save_model(models.fit_multiclass(valid.where(F.col("split") == "TRAIN")), t.classes, path)
    loaded, index = models.load_model(spark, path)
    scored = models.score(loaded, valid.where(F.col("split") == "VAL"))
    names = index.select(F.col("class_idx").alias("pred_idx"), F.col("class").alias("pred_class"))
    return scored.join(names, "pred_idx", "left").select("image_id", "label", "pred_idx", "pred_class")


def training_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Train the multiclass layer in passes until it stops improving and return its learning curve.

    Under ``out_root`` stay the rows it learnt from and the ``model`` with its class index.  Without training rows there is no
    curve and no model.
    """
    t, valid = _valid(spark, root)
    out = out_root or scratch_path(spark, "trained-layer")
    used = valid.where(F.col("split").isin("TRAIN", "VAL"))
    used = used.select((F.col("split") == "TRAIN").alias("trains"), "class_idx", "features", F.xxhash64("image_id").alias("place"))
    save_table(used.repartition("place").sortWithinPartitions("place"), f"{out}/rows.parquet", "fail")
    rows = spark.read.schema(used.schema).parquet(f"{out}/rows.parquet")
    n_classes = t.classes.agg(F.max("class_idx") + 1).first()[0] or 0
    weights, curve = learning.train_layer(rows, n_classes, models.FEATURE_SIZE)
    if curve:
        models.save_model(learning.as_model(spark, weights), t.classes, f"{out}/model")
    return spark.createDataFrame(curve, learning.HISTORY)


PHOTO_CLASSES = "path string, rank int, class_name string, prob double, percent double"


def identify_photos(spark: SparkSession, root: str, out_root: str | None = None, backbone=None) -> DataFrame:
    """The three most probable classes of every stored image outside the training folders, by a
    model fitted on the labelled images in them.

    Each file is decoded once.  Under ``out_root`` stay the ``features``, the files that are no
    images (``undecodable``) and the model with its class index.  Without training images there
    are no rows.
    """
    t = Tables(spark, root)
    out = out_root or scratch_path(spark, "photos")
    files = fileops.with_labels(t.image_files.select("path", "content"))
    read = imaging.read_features(files, backbone or imaging.grid_pool_backbone(), ("split", "label"))
    save_table(read, f"{out}/features.parquet", "fail")
    read = spark.read.schema(read.schema).parquet(f"{out}/features.parquet")
    save_table(read.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason")),
               f"{out}/undecodable.parquet", "fail")

    classes = t.classes.select(F.col("class").alias("label"), "class_idx")
    images = read.where(F.col("error").isNull()).join(classes, "label", "left")
    teaches = F.coalesce(F.col("split") == "TRAIN", F.lit(False)) & F.col("class_idx").isNotNull()
    train = images.where(teaches)
    first = train.select(F.size("features")).first()
    if first is None:
        return spark.createDataFrame([], PHOTO_CLASSES)
    model = models.fit_multiclass(train, size=first[0])
    models.save_model(model, t.classes, f"{out}/model")
    scored = models.score(model, images.where(~teaches).select("path", "features"), t.classes.count())
    top = scored.select("path", F.posexplode(topk("probs", 3)).alias("place", "t"))
    top = top.select("path", (F.col("place") + 1).cast("int").alias("rank"), "t.class_idx", "t.prob")
    return (top.join(t.classes.select("class_idx", "class_name"), "class_idx")
            .select("path", "rank", "class_name", "prob", percent("prob").alias("percent")))
