"""Sinks: tables in the three write modes, and loose files written from executors.

Loose files (downloaded assets, backup copies) are written by the executors themselves
through ``pyarrow.fs``, so the same code writes to a local path, HDFS or an object store.
Each file is written under a temporary name beside its target and then moved into place,
so a task that dies midway never leaves a partial file under the final name.  A retried
task simply writes the same bytes again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from emulsion.session import ship_package

WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def save_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` as the Parquet table at ``path``: 'append' adds files, 'replace' swaps
    the whole table, 'fail' refuses when the table exists.  An empty frame still writes a
    typed (empty) table."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}, not {mode!r}")
    df.write.mode(WRITE_MODES[mode]).parquet(path)


def list_files(spark, folder: str) -> DataFrame:
    """Paths of the files under ``folder`` (recursively); none when it does not exist.
    Only the ``path`` column is read, so the ``binaryFile`` source never loads the bytes."""
    from emulsion.sources.tables import path_exists

    if not path_exists(spark, folder):
        return spark.createDataFrame([], "path string")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path"))


def _filesystem(root: str):
    """(pyarrow file system, path in it) for a plain path, a ``file:`` URI in any of its
    forms, or a URI of another file system (hdfs://, s3://, ...)."""
    from pyarrow import fs

    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), os.path.abspath(root)


def _write_one(filesystem, target: str, data: bytes, overwrite: bool) -> str:
    from pyarrow import fs

    parent = target.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    if not overwrite and filesystem.get_file_info(target).type != fs.FileType.NotFound:
        return "exists"
    tmp = f"{parent}/.{target.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, target)
    return "written"


def write_files(df: DataFrame, root: str, path_col: str = "path", content_col: str = "content",
                overwrite: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Write each row's bytes to ``root/<path>`` on the executors.

    Returns ``(path, bytes, outcome, error)`` per row, and the columns ``keep``: outcome 'written', 'exists' (when
    ``overwrite`` is off and the file is there), 'rejected' for a path that would leave
    ``root`` or has an empty segment, or 'failed' with the error text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(root)
        base = base.rstrip("/")
        for pdf in batches:
            out = []
            for rel, data, *kept in zip(pdf[path_col], pdf[content_col], *[pdf[c] for c in keep]):
                rec = {"path": rel, "bytes": None if data is None else len(data), "outcome": None, "error": None, **dict(zip(keep, kept))}
                parts = [] if rel is None else rel.split("/")
                if not parts or any(p in ("", ".", "..") for p in parts) or "\\" in rel or data is None:
                    rec["outcome"] = "rejected"
                else:
                    try:
                        rec["outcome"] = _write_one(filesystem, f"{base}/{rel}", bytes(data), overwrite)
                    except Exception as exc:
                        rec.update(outcome="failed", error=f"{type(exc).__name__}: {exc}")
                out.append(rec)
            yield pd.DataFrame(out, columns=["path", "bytes", "outcome", "error", *keep])

    ship_package(df.sparkSession)
    types = dict(df.dtypes)
    return df.select(path_col, content_col, *keep).mapInPandas(
        run, ", ".join(["path string, bytes long, outcome string, error string", *[f"{c} {types[c]}" for c in keep]]))


def copy_files(plan: DataFrame, root: str, source_col: str = "source_path", target_col: str = "target_path",
               overwrite: bool = False) -> DataFrame:
    """Copy ``root/<source>`` to ``root/<target>`` on the executors, by default never
    replacing a file that exists.  Returns ``(source_path, target_path, outcome, error)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(root)
        base = base.rstrip("/")
        for pdf in batches:
            out = []
            for src, dst in zip(pdf[source_col], pdf[target_col]):
                rec = {"source_path": src, "target_path": dst, "outcome": None, "error": None}
                try:
                    with filesystem.open_input_stream(f"{base}/{src}") as inp:
                        data = inp.read()
                    rec["outcome"] = _write_one(filesystem, f"{base}/{dst}", data, overwrite)
                except Exception as exc:
                    rec.update(outcome="failed", error=f"{type(exc).__name__}: {exc}")
                out.append(rec)
            yield pd.DataFrame(out, columns=["source_path", "target_path", "outcome", "error"])

    ship_package(plan.sparkSession)
    return plan.select(source_col, target_col).mapInPandas(
        run, "source_path string, target_path string, outcome string, error string")


def publish_folder(spark, staged: str, target: str, former: str) -> None:
    """Put the finished folder ``staged`` in the place of ``target``; what was there moves to ``former``.

    Nothing is deleted, and the old folder comes back if the new one can't take its place."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    new, place, old = path(staged), path(target), path(former)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    replaces = fs.exists(place)
    fs.mkdirs(place.getParent())
    if replaces:
        fs.mkdirs(old.getParent())
        if not fs.rename(place, old):
            raise OSError(f"cannot move {target} to {former}")
    moved = False
    try:
        moved = fs.rename(new, place)
    finally:
        if replaces and not moved:
            fs.rename(old, place)
    if not moved:
        raise OSError(f"cannot move {staged} to {target}")


VERSION_COL = "version"


def upsert_table(updates: DataFrame, path: str, keys: list[str]) -> int:
    """Upsert ``updates`` into the keyed table at ``path`` without rewriting it.

    The table is append-only: each upsert adds its rows with the next ``version`` number,
    and ``read_upserted`` keeps the newest row per key.  Nothing already written is
    deleted or rewritten; Spark publishes the files of a write when it completes, so an upsert
    that dies midway leaves the table as it was.  Returns the version written.
    """
    from pyspark.sql import functions as F

    from emulsion.sources.tables import read_or_empty

    spark = updates.sparkSession
    current = read_or_empty(spark, path, f"{VERSION_COL} long").agg(F.max(VERSION_COL)).first()[0] or 0
    version = int(current) + 1
    updates.select(*updates.columns, F.lit(version).cast("long").alias(VERSION_COL)) \
        .write.mode("append").parquet(path)
    return version


def read_upserted(spark, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The current rows of an upserted table: per key, the row of the newest version.  With its
    ``schema``, a table that never got a row reads as empty."""
    from pyspark.sql import functions as F

    from emulsion.sources.tables import read_or_empty

    table = read_or_empty(spark, path, f"{schema}, {VERSION_COL} long") if schema else spark.read.parquet(path)
    cols = [c for c in table.columns if c != VERSION_COL]
    rest = [c for c in cols if c not in keys]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*rest), VERSION_COL).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in rest]).select(*cols)
