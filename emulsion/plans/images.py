"""Image dataset jobs over the stored image files table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.operators import files as fileops
from emulsion.operators import imaging, likeness, sampling
from emulsion.plans.runs import Run
from emulsion.session import scratch_path
from emulsion.sources.files import publish_folder, write_files
from emulsion.sources.tables import Tables, path_exists

# Crop sides for the stored test-scale images (16 to 64 pixels a side); the models'
# full-scale settings are 400-pixel crops of 1000-pixel squares.
CROP_SIDE = 16
RESIZE_SIDE = 32
SEED = 1
LABELLED_FOLDER = "IMAGES/BALANCED"


def decode_images(spark: SparkSession, root: str) -> DataFrame:
    """Every stored image file decoded to RGB; files that are not images are set aside."""
    good, _ = imaging.decoded(Tables(spark, root).image_files)
    return good


def undecodable_files(spark: SparkSession, root: str) -> DataFrame:
    _, bad = imaging.decoded(Tables(spark, root).image_files)
    return bad


def center_crop(spark: SparkSession, root: str, side: int = CROP_SIDE) -> DataFrame:
    """The central square crop used for validation images."""
    return imaging.center_crop(Tables(spark, root).image_files, side)


def random_crop(spark: SparkSession, root: str, side: int = CROP_SIDE, seed: int = SEED, epoch: int = 0) -> DataFrame:
    """A seeded random square crop per image, repeatable for a seed and epoch."""
    return imaging.random_crop(Tables(spark, root).image_files, side, seed, epoch)


def crop_resize(spark: SparkSession, root: str, side: int = RESIZE_SIDE) -> DataFrame:
    """The largest centred square of each image resampled to a fixed side for training."""
    return imaging.crop_resize(Tables(spark, root).image_files, side)


def stretch_resize(spark: SparkSession, root: str, side: int = RESIZE_SIDE) -> DataFrame:
    """Each whole image resampled to a fixed square, as the scoring page does."""
    return imaging.stretch_resize(Tables(spark, root).image_files, side)


def rescale_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Decoded pixel bytes scaled from 0..255 to -1..1."""
    return imaging.rescale_pixels(Tables(spark, root).image_files)


def pool_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each colour channel over the whole image."""
    return imaging.pool_features(Tables(spark, root).image_files)


def map_images(spark: SparkSession, root: str, fn=imaging.flip_horizontal) -> DataFrame:
    """Apply a pixel function (by default a horizontal flip) to every labelled image."""
    files = Tables(spark, root).image_files
    return imaging.map_images(fileops.labelled_files(files.select("path", "content")), fn, "label")


def extract_features(spark: SparkSession, root: str, backbone=None) -> DataFrame:
    """Pooled backbone features for every decodable stored image, with its split and label
    when it sits in a labelled training folder (null otherwise)."""
    files = Tables(spark, root).image_files
    return imaging.extract_features(fileops.with_labels(files.select("path", "content")), backbone or imaging.grid_pool_backbone(), ("split", "label"))


def box_crop(spark: SparkSession, root: str) -> DataFrame:
    """Each downloaded image cut to the latest region a person marked on it."""
    t = Tables(spark, root)
    good, _ = imaging.box_crop(t.crop_boxes, t.image_files)
    return good


def quarantined_boxes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    _, bad = imaging.box_crop(t.crop_boxes, t.image_files)
    return bad


def balance_classes(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Training folders cut to the size of the smallest class."""
    return imaging.balance_classes(Tables(spark, root).image_files, seed)


def screen_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Files that break the upload advice: not JPEG or PNG by name, or under 1 MB."""
    return fileops.screen_inputs(Tables(spark, root).image_files.select("path", "length"))


SCREEN_INPUTS_SQL = """WITH s AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS name FROM image_files),
e AS (SELECT path, length, CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '[^.]*$')) ELSE '' END AS ext
      FROM s)
SELECT path, ext, ext NOT IN ('jpg', 'jpeg', 'png') AS bad_type, length < 1048576 AS small,
       ext NOT IN ('jpg', 'jpeg', 'png') OR length < 1048576 AS flagged FROM e"""


def class_index(spark: SparkSession, root: str) -> DataFrame:
    """Class folders numbered in sorted name order, the index the models output."""
    return fileops.class_index(Tables(spark, root).image_files.select("path"))


_LABELLED_SQL = """lab AS (SELECT path, split_part(path, '/', 3) AS split, split_part(path, '/', 4) AS label
  FROM image_files WHERE len(string_split(path, '/')) = 5 AND split_part(path, '/', 1) = 'IMAGES'
  AND split_part(path, '/', 2) = 'BALANCED' AND split_part(path, '/', 3) IN ('TRAIN', 'VAL')),
idx AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS class_idx FROM (SELECT DISTINCT label FROM lab))"""

CLASS_INDEX_SQL = f"WITH {_LABELLED_SQL} SELECT label, class_idx FROM idx"


def scan_labelled_images(spark: SparkSession, root: str) -> DataFrame:
    """Labelled image files with their split, class folder and class index."""
    return fileops.scan_labelled_images(Tables(spark, root).image_files.select("path"))


SCAN_LABELLED_IMAGES_SQL = f"WITH {_LABELLED_SQL} SELECT path, split, label, class_idx FROM lab JOIN idx USING (label)"


def backup_assets(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Downloaded files to copy into the flat backup folder, skipping names already there.  The copies are
    written under ``out_root``, where no file is replaced; the outcome of each stays in ``runs/backups``."""
    t = Tables(spark, root)
    run = Run(spark, out_root or scratch_path(spark, "backup"))
    plan = run.write(fileops.backup_plan(t.image_files.select("path"), t.classes), "runs/backup_plan")
    chosen = plan.select(F.col("source_path").alias("path"), "target_path").join(t.image_files.select("path", "content"), "path")
    run.write(write_files(chosen, f"{run.root}/files", path_col="target_path", overwrite=False), "runs/backups")
    return plan


_DL_SQL = """dl AS (SELECT i.path, split_part(i.path, '/', 3) AS class, split_part(i.path, '/', 4) AS name, c.config_pos
  FROM image_files i JOIN classes c ON c.class = split_part(i.path, '/', 3)
  WHERE len(string_split(i.path, '/')) = 4 AND split_part(i.path, '/', 1) = 'IMAGES'
  AND split_part(i.path, '/', 2) = 'DOWNLOAD'),
bk AS (SELECT path, split_part(path, '/', 3) AS name FROM image_files
  WHERE len(string_split(path, '/')) = 3 AND split_part(path, '/', 1) = 'IMAGES' AND split_part(path, '/', 2) = 'BACKUP')"""

BACKUP_ASSETS_SQL = f"""WITH {_DL_SQL},
best AS (SELECT name, class, path, row_number() OVER (PARTITION BY name ORDER BY config_pos, class, path) AS rn FROM dl)
SELECT name, class, path AS source_path, 'IMAGES/BACKUP/' || name AS target_path
FROM best WHERE rn = 1 AND name NOT IN (SELECT name FROM bk)"""


def backup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded files whose name is already in the backup folder, and whether bytes agree."""
    t = Tables(spark, root)
    return fileops.backup_conflicts(t.image_files, t.classes)


BACKUP_CONFLICTS_SQL = f"""WITH {_DL_SQL}
SELECT dl.path AS download_path, bk.path AS backup_path, a.content = b.content AS same
FROM dl JOIN bk USING (name) JOIN image_files a ON a.path = dl.path JOIN image_files b ON b.path = bk.path"""


def labelled_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Decoded labelled images with their split and class index (the model input table)."""
    files = Tables(spark, root).image_files
    lab = fileops.scan_labelled_images(files.select("path", "content"))
    out = imaging.map_images(lab.withColumn("meta", F.struct("split", "class_idx")), lambda p: p, "meta")
    return out.select("path", "meta.split", F.col("meta.class_idx").alias("label"), "height", "width", "pixels")


def repeated_photos(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded photographs that are alike to one with a smaller path, resized or brighter copies too."""
    t = Tables(spark, root)
    files = fileops.downloaded_files(t.image_files.select("path", "content"), t.classes)
    return likeness.repeated_photos(likeness.photo_marks(files))


def build_training_set(spark: SparkSession, root: str, out_root: str | None = None, seed: int = SEED,
                       val_share: float = 0.2) -> DataFrame:
    """Balanced training and validation folders of the regions people marked on downloaded photographs.

    A photograph alike to another one is used once, so none is in both folders.  The crops are written to
    a folder of this run under ``out_root``, which takes the place of ``files/IMAGES/BALANCED`` only when every file is
    there; the former folder moves to ``former``.  Boxes that can't be used stay in ``runs/rejected_boxes``.
    """
    t = Tables(spark, root)
    run = Run(spark, out_root or scratch_path(spark, "training-set"))
    good, bad = imaging.box_crop(t.crop_boxes, t.image_files)
    run.write(bad, "runs/rejected_boxes")
    crops = run.write(fileops.downloaded_files(good, t.classes), "runs/crops")

    photos = likeness.photo_marks(t.image_files.select("path", "content").join(crops.select("path"), "path", "left_semi"))
    repeated = likeness.repeated_photos(photos).select("path")
    usable = run.write(crops.select("path", F.col("class").alias("label"), "name").join(repeated, "path", "left_anti"), "runs/usable")
    split = F.when(F.col("held_out"), F.lit("VAL")).otherwise(F.lit("TRAIN"))
    # classes share names, so the class is part of the new one
    file = F.concat_ws("/", F.lit(LABELLED_FOLDER), "split", "label", F.concat_ws(".", "name", "label", F.lit("png")))
    chosen = run.write(sampling.balanced_split(usable, "path", "label", seed, val_share).withColumn("split", split)
                       .select("path", "label", "split", file.alias("file")), "runs/chosen")

    staged = f"{run.root}/staged/{run.part}"
    content = imaging.as_png(F.col("height"), F.col("width"), F.col("pixels"))
    marked = chosen.join(crops, "path").select("file", content.alias("content"))
    writes = run.write(write_files(marked, staged, path_col="file"), "runs/training_files")
    failed = writes.where(F.col("outcome") != "written").first()
    if failed is not None:
        raise OSError(f"cannot write {failed['path']}: {failed['error']}")
    if path_exists(spark, f"{staged}/{LABELLED_FOLDER}"):  # there is none without a usable photograph
        publish_folder(spark, f"{staged}/{LABELLED_FOLDER}", f"{run.root}/files/{LABELLED_FOLDER}",
                       f"{run.root}/former/{run.part}/{LABELLED_FOLDER}")
    return chosen.join(crops.select("path", "height", "width"), "path").select("path", "label", "split", "height", "width", "file")
