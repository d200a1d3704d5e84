"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (stored timestamps are UTC instants),
# adaptive execution for skewed keys and small shuffles, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # image and page batches are wide rows; keep Arrow batches small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
}


def build_session(master: str = "local[*]", app: str = "emulsion", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context).
    On a cluster it must be storage every executor can reach.  Only when neither is set is
    a folder of our own installed: ``fallback`` when given, or a fresh temporary folder for a
    ``local`` master (one machine, so its disk is shared by all tasks).  On a cluster a missing
    setting is an error: executors would write to disks that no other machine can read.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if fallback is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every machine of the cluster shares")
        fallback = tempfile.mkdtemp(prefix="emulsion-checkpoints-")
    sc.setCheckpointDir(fallback)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's intermediate output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


_SHIPPED: set[str] = set()


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(root):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    data = buf.getvalue()
    return data, hashlib.sha256(data).hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``'s application.

    Python stages (tag reading, pixel decoding, fetching, file writing) run functions
    defined in this package, so the workers must import it.  Once per application the
    package is zipped on the driver and added with ``addPyFile``; Spark serves the zip to
    every executor, so no executor reads the driver's disk.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    data, digest = _package_zip()
    folder = tempfile.mkdtemp(prefix="emulsion-pyfiles-")
    path = os.path.join(folder, f"emulsion-{digest}.zip")
    with open(path, "wb") as fh:
        fh.write(data)
    sc.addPyFile(path)
    _SHIPPED.add(app)
