"""Explicit schemas and readers for the catalogue tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reading with a fixed schema
avoids inference, keeps types stable across files and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, TS, D = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # allowed processes: config order (download order, hint priority) and model index
    "classes": _schema(("class", S), ("config_pos", I), ("class_idx", I), ("class_name", S)),
    # labelling rules tried in rule_pos order; test is 'contains' or 'equals'
    "medium_rules": _schema(("rule_pos", I), ("test", S), ("pattern", S), ("target", S)),
    "searches": _schema(("search_id", L), ("source", S), ("prefix", S), ("first_page", I), ("last_page", I)),
    "page_snapshots": _schema(("url", S), ("fetched_at", TS), ("http_status", I), ("html", S), ("error", S)),
    # fetches of master images, and raw responses of pages in any character set
    "asset_fetches": _schema(("url", S), ("fetched_at", TS), ("http_status", I), ("body", T.BinaryType()), ("error", S)),
    "page_responses": _schema(("url", S), ("fetched_at", TS), ("http_status", I), ("content_type", S),
                              ("body", T.BinaryType()), ("error", S)),
    "images": _schema(("source", S), ("id", S), ("url", S), ("medium", S)),
    "action_log": _schema(("source", S), ("action", S), ("status", S), ("url", S), ("date", S)),
    "medium_overrides": _schema(("review_id", L), ("old_medium", S), ("new_medium", S),
                                ("reviewed_at", TS), ("reviewer", S)),
    "image_files": _schema(("path", S), ("modification_time", TS), ("length", L), ("content", T.BinaryType())),
    "crop_boxes": _schema(("path", S), ("y0", I), ("x0", I), ("box_height", I), ("box_width", I), ("drawn_at", TS)),
    "features": _schema(("image_id", L), ("split", S), ("label", S), ("features", T.ArrayType(T.FloatType()))),
    "model_outputs": _schema(("image_id", L), ("model", S), ("probs", T.ArrayType(D))),
    "mediums": _schema(("source", S), ("id", S), ("new_medium", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalogue table with its declared schema.  A table that does not exist yet
    (a first run has no log and no mediums) reads as an empty frame of its schema."""
    path = table_path(root, name)
    if name in SCHEMAS:
        return read_or_empty(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path, fs = _fs_path(spark, path)
    return fs.exists(jvm_path)


def path_is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file (not a folder) on any Hadoop file system."""
    jvm_path, fs = _fs_path(spark, path)
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet table that may not exist yet; a missing table is an empty typed frame."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).images``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
