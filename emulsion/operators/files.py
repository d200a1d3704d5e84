"""Jobs over the listing of stored image files: folders, labels, backups and upload checks.

Only paths, lengths and content digests travel through joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emulsion.functions.medium import class_position

MIN_UPLOAD_BYTES = 1048576
UPLOAD_TYPES = ("jpg", "jpeg", "png")


def _parts():
    return F.split(F.col("path"), "/")


def screen_inputs(files: DataFrame) -> DataFrame:
    """Flag files that are not JPEG or PNG by name, or smaller than 1 MB."""
    name = F.substring_index("path", "/", -1)
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    out = files.select("path", ext.alias("ext"), F.col("length"))
    out = out.withColumn("bad_type", ~F.col("ext").isin(*UPLOAD_TYPES)) \
        .withColumn("small", F.col("length") < MIN_UPLOAD_BYTES)
    return out.select("path", "ext", "bad_type", "small", (F.col("bad_type") | F.col("small")).alias("flagged"))


def labelled_files(files: DataFrame) -> DataFrame:
    """IMAGES/BALANCED/SPLIT/LABEL/FILE paths (SPLIT exactly TRAIN or VAL) with split and label."""
    p = _parts()
    return files.where(_is_labelled()).select("path", F.get(p, 2).alias("split"), F.get(p, 3).alias("label"), *(
        [c for c in ("content",) if c in files.columns]))


def _is_labelled():
    p = _parts()
    return (F.size(p) == 5) & (F.get(p, 0) == "IMAGES") & (F.get(p, 1) == "BALANCED") & F.get(p, 2).isin("TRAIN", "VAL")


def with_labels(files: DataFrame) -> DataFrame:
    """All files with the split and label their path gives, null outside the labelled folders."""
    p = _parts()
    return files.withColumns({"split": F.when(_is_labelled(), F.get(p, 2)), "label": F.when(_is_labelled(), F.get(p, 3))})


def class_index(files: DataFrame) -> DataFrame:
    """Distinct label folders numbered from 0 in code point order.

    The ranking runs over the distinct folder names only (one row per class folder).
    """
    labels = labelled_files(files).select("label").distinct()
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("class_idx"))


def scan_labelled_images(files: DataFrame) -> DataFrame:
    """Labelled files (with their ``content``, if given) and their class index.

    The index is looked up in the sorted folder names, one array with an entry per class, so
    no join ever moves file bytes."""
    names = labelled_files(files.select("path")).agg(F.sort_array(F.collect_set("label"))).scalar()
    return labelled_files(files).withColumn("class_idx", (F.array_position(names, F.col("label")) - 1).cast("int"))


def downloaded_files(files: DataFrame, classes: DataFrame) -> DataFrame:
    """IMAGES/DOWNLOAD/CLASS/NAME paths of configured classes, with class, name and config_pos."""
    p = _parts()
    position = class_position(F.get(p, 2), classes)
    keep = (F.size(p) == 4) & (F.get(p, 0) == "IMAGES") & (F.get(p, 1) == "DOWNLOAD") & position.isNotNull()
    return files.where(keep).select("path", F.get(p, 2).alias("class"), F.get(p, 3).alias("name"), position.alias("config_pos"), *(
        [c for c in files.columns if c != "path"]))


def backup_files(files: DataFrame) -> DataFrame:
    p = _parts()
    keep = (F.size(p) == 3) & (F.get(p, 0) == "IMAGES") & (F.get(p, 1) == "BACKUP")
    return files.where(keep).select("path", F.get(p, 2).alias("name"), *(
        [c for c in files.columns if c != "path"]))


def backup_plan(files: DataFrame, classes: DataFrame, backup_folder: str = "IMAGES/BACKUP") -> DataFrame:
    """Downloaded names missing from the backup folder; the first class in config order wins."""
    dl = downloaded_files(files.select("path"), classes)
    best = (dl.groupBy("name").agg(F.min(F.struct("config_pos", "class", "path")).alias("b"))
            .select("name", F.col("b.class").alias("class"), F.col("b.path").alias("source_path")))
    missing = best.join(backup_files(files.select("path")).select("name"), "name", "left_anti")
    return missing.withColumn("target_path", F.concat(F.lit(backup_folder.rstrip("/") + "/"), F.col("name")))


def backup_conflicts(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Downloaded files whose name exists in the backup folder, and whether the bytes agree.

    Bytes are reduced to a SHA-256 digest and their length where they are read; only these
    are joined.
    """
    marks = files.select("path", F.struct(F.sha2("content", 256), F.length("content")).alias("mark"))
    ours = downloaded_files(marks, classes).select(F.col("path").alias("download_path"), "name", F.col("mark").alias("ours"))
    theirs = backup_files(marks).select(F.col("path").alias("backup_path"), "name", F.col("mark").alias("theirs"))
    return ours.join(theirs, "name").select("download_path", "backup_path", (F.col("ours") == F.col("theirs")).alias("same"))


def scan_label_folders(spark, folder: str, splits: tuple[str, ...] = ("TRAIN", "VAL")) -> DataFrame:
    """Image files under ``folder`` laid out as SPLIT/LABEL/FILE (SPLIT one of ``splits``) or,
    for a data set not split in advance, LABEL/FILE.  Returns (path, split, label,
    class_idx), split null for the second layout; class_idx numbers the label folders in
    code point order.  Only paths are listed: the ``binaryFile`` source reads no bytes."""
    from emulsion.sources.files import list_files

    listed = list_files(spark, folder)
    base = F.regexp_replace(F.lit(folder.rstrip("/")), "^file:/*", "/")
    path = F.regexp_replace(F.col("path"), "^file:/*", "/")
    parts = F.split(F.substring(path, F.length(base) + 2, 1 << 30), "/")
    rows = listed.select(F.col("path"), parts.alias("p")).where(
        ((F.size("p") == 3) & F.get("p", 0).isin(*splits)) | (F.size("p") == 2))
    rows = rows.select("path", F.when(F.size("p") == 3, F.get("p", 0)).alias("split"),
                       F.when(F.size("p") == 3, F.get("p", 1)).otherwise(F.get("p", 0)).alias("label"))
    labels = rows.select("label").distinct()
    idx = labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("class_idx"))
    return rows.join(idx, "label").select("path", "split", "label", "class_idx")
