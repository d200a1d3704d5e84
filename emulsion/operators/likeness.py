"""Photographs that are stored more than once, also resized or brightened.

Each image is divided into 8 rows of 9 cells.  Every cell is compared with its right neighbour, which
gives 64 marks that neither the size nor an even change of brightness alters.  Images whose marks differ in
a few places are alike.  The marks are cut into parts; images that differ in at most ``most`` marks
agree in all but ``most`` parts, so they meet under one of the choices of the other parts.
Images with equal marks are one row by then, however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.session import scratch_path
from emulsion.sources.images import map_pixels

ROWS, CELLS = 8, 9


def tone_marks(pix: np.ndarray) -> int | None:
    """The 64 marks of an (h, w, 3) image as a signed number; None for one under 9 pixels a side.  Means
    are compared as fractions of whole numbers, so rounding never sets a mark."""
    h, w = pix.shape[:2]
    if min(h, w) < CELLS:
        return None
    rows, cells = np.arange(h) * ROWS // h, np.arange(w) * CELLS // w
    tones = np.zeros((ROWS, CELLS), np.int64)
    np.add.at(tones, (rows[:, None], cells[None, :]), pix.sum(2, dtype=np.int64))
    width = np.bincount(cells)
    marks = tones[:, 1:] * width[:-1] > tones[:, :-1] * width[1:]
    return int(np.packbits(marks).view(">i8")[0])


def photo_marks(files: DataFrame) -> DataFrame:
    """``(path, marks)`` of every image in ``files (path, content)`` that is large enough."""
    found = map_pixels(files, lambda pix, row: {"marks": tone_marks(pix)}, "marks long")
    return found.where("error IS NULL AND marks IS NOT NULL").select("path", "marks")


def repeated_photos(photos: DataFrame, most: int = 3, parts: int = 6) -> DataFrame:
    """``(path, copy_of, differing)`` for each of ``photos (path, marks)`` that differs in at most ``most``
    marks from one with a smaller path: the smallest such path."""
    spark = photos.sparkSession
    path = scratch_path(spark, "photo-marks")
    photos.write.parquet(path)
    photos = spark.read.schema(photos.schema).parquet(path)
    looks = photos.groupBy("marks").agg(F.min("path").alias("first"))

    edges = [64 * k // parts for k in range(parts + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    chosen = [sum(m) for m in combinations(masks, parts - most)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    keys = F.posexplode(F.array(*[F.col("marks").bitwiseAND(F.lit(m)) for m in signed]))
    placed = looks.select("marks", "first", keys.alias("choice", "key"))
    differing = F.bit_count(F.col("marks").bitwiseXOR(F.col("other")))
    near = (placed.select("marks", "choice", "key").join(placed.select(F.col("marks").alias("other"), "first", "choice", "key"), ["choice", "key"])
            .select("marks", "first", differing.cast("int").alias("differing")).where(F.col("differing") <= most))
    best = near.groupBy("marks").agg(F.min(F.struct("first", "differing")).alias("b"))
    return photos.join(best, "marks").where(F.col("b.first") < F.col("path")).select("path", F.col("b.first").alias("copy_of"), "b.differing")
