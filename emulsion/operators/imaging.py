"""Pixel jobs: crops, resizes, rescaling, pooling, hand-marked boxes and class balancing.

Each job decodes the stored files and applies its NumPy step in the same Python stage, so
pixels leave the JVM once and are never shuffled.  Geometry that depends only on metadata
(which box, which files) is decided with DataFrame operations before the Python stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.operators import sampling
from emulsion.session import scratch_path, ship_package
from emulsion.sources.images import DecodeError, decode, encode_png, map_pixels

# ----------------------------------------------------------------------------------------
# NumPy steps (array in, array out)


def center_offsets(h: int, w: int, s: int) -> tuple[int, int]:
    return (h - s) // 2, (w - s) // 2


def random_offsets(path: str, h: int, w: int, s: int, seed: int, epoch: int) -> tuple[int, int]:
    """Offsets chosen from seed, path and epoch alone (no dependence on partitioning)."""
    def draw(axis: str, span: int) -> int:
        digest = hashlib.sha256(f"{seed}|{epoch}|{axis}|{path}".encode()).digest()
        return int.from_bytes(digest[:8], "big") % span
    return draw("y", h - s + 1), draw("x", w - s + 1)


def bilinear_resize(pix: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resampling with half-pixel centres, uint8 in and out."""
    h, w = pix.shape[:2]
    ys = (np.arange(out_h) + 0.5) * h / out_h - 0.5
    xs = (np.arange(out_w) + 0.5) * w / out_w - 0.5
    ys, xs = np.clip(ys, 0, h - 1), np.clip(xs, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    wy, wx = (ys - y0)[:, None, None], (xs - x0)[None, :, None]
    p = pix.astype(np.float64)
    top = p[y0][:, x0] * (1 - wx) + p[y0][:, x1] * wx
    bottom = p[y1][:, x0] * (1 - wx) + p[y1][:, x1] * wx
    return np.clip(np.rint(top * (1 - wy) + bottom * wy), 0, 255).astype(np.uint8)


def rescale(pix: np.ndarray) -> np.ndarray:
    """Bytes 0..255 to floats -1..1: x / 127.5 - 1."""
    return (pix.astype(np.float64) / 127.5 - 1.0).astype(np.float32)


def channel_means(pix: np.ndarray) -> list[float]:
    return [float(v) for v in pix.reshape(-1, 3).astype(np.float64).mean(axis=0)]


def flip_horizontal(pix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(pix[:, ::-1, :])


def grid_pool_backbone(grid: int = 4) -> Callable[[np.ndarray], np.ndarray]:
    """A small deterministic stand-in backbone: rescale, then mean-pool each cell of a
    grid x grid layout per channel (grid * grid * 3 features).  Any callable taking and
    returning arrays of the same shapes, or an ONNX model via ``onnx_backbone``, can be used instead."""
    def run(pix: np.ndarray) -> np.ndarray:
        x = rescale(pix)
        h, w = x.shape[:2]
        ys = np.linspace(0, h, grid + 1).astype(int)
        xs = np.linspace(0, w, grid + 1).astype(int)
        cells = [x[ys[i]:max(ys[i + 1], ys[i] + 1), xs[j]:max(xs[j + 1], xs[j] + 1)].mean(axis=(0, 1))
                 for i in range(grid) for j in range(grid)]
        return np.concatenate(cells).astype(np.float32)
    return run


def onnx_backbone(model_path: str, side: int) -> Callable[[np.ndarray], np.ndarray]:
    """A frozen ONNX backbone (NHWC float input in -1..1), loaded once per Python worker and
    followed by global average pooling over its spatial output."""
    state: dict = {}

    def run(pix: np.ndarray) -> np.ndarray:
        if "sess" not in state:
            import onnxruntime as ort
            state["sess"] = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        sess = state["sess"]
        x = rescale(bilinear_resize(pix, side, side))[None]
        out = sess.run(None, {sess.get_inputs()[0].name: x})[0]
        return out.reshape(out.shape[0], -1, out.shape[-1]).mean(axis=1)[0].astype(np.float32)
    return run


# ----------------------------------------------------------------------------------------
# Spark jobs


def decoded(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded path, height, width, pixels; set-aside path, reason)."""
    out = map_pixels(files, None, "")
    good = out.where(F.col("error").isNull()).select("path", "height", "width", "pixels")
    bad = out.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    return good, bad


def center_crop(files: DataFrame, side: int) -> DataFrame:
    def step(pix, row):
        h, w = pix.shape[:2]
        if h < side or w < side:
            return None
        y0, x0 = center_offsets(h, w, side)
        return {"y0": y0, "x0": x0, "pixels": pix[y0:y0 + side, x0:x0 + side].tobytes()}
    out = map_pixels(files, step, "y0 int, x0 int, pixels binary")
    return out.where(F.col("error").isNull()).select("path", "y0", "x0", "pixels")


def random_crop(files: DataFrame, side: int, seed: int = 1, epoch: int = 0) -> DataFrame:
    def step(pix, row):
        h, w = pix.shape[:2]
        if h < side or w < side:
            return None
        y0, x0 = random_offsets(row.path, h, w, side, seed, epoch)
        return {"y0": y0, "x0": x0, "pixels": pix[y0:y0 + side, x0:x0 + side].tobytes()}
    out = map_pixels(files, step, "y0 int, x0 int, pixels binary")
    return out.where(F.col("error").isNull()).select("path", "y0", "x0", "pixels")


def crop_resize(files: DataFrame, side: int) -> DataFrame:
    """Largest centred square, resampled bilinearly to side x side."""
    def step(pix, row):
        h, w = pix.shape[:2]
        s = min(h, w)
        y0, x0 = center_offsets(h, w, s)
        out = bilinear_resize(pix[y0:y0 + s, x0:x0 + s], side, side)
        return {"y0": y0, "x0": x0, "box": s, "height": side, "width": side, "pixels": out.tobytes()}
    out = map_pixels(files, step, "y0 int, x0 int, box int, height int, width int, pixels binary")
    return out.where(F.col("error").isNull()).select("path", "y0", "x0", "box", "height", "width", "pixels")


def stretch_resize(files: DataFrame, side: int) -> DataFrame:
    """The whole image resampled to side x side, ignoring aspect ratio."""
    def step(pix, row):
        return {"height": side, "width": side, "pixels": bilinear_resize(pix, side, side).tobytes()}
    out = map_pixels(files, step, "height int, width int, pixels binary")
    return out.where(F.col("error").isNull()).select("path", "height", "width", "pixels")


def rescale_pixels(files: DataFrame) -> DataFrame:
    out = map_pixels(files, lambda pix, row: {"values": rescale(pix).reshape(-1)}, "values array<float>")
    return out.where(F.col("error").isNull()).select("path", "values")


def pool_features(files: DataFrame) -> DataFrame:
    out = map_pixels(files, lambda pix, row: {"means": channel_means(pix)}, "means array<double>")
    return out.where(F.col("error").isNull()).select("path", "means")


def map_images(files: DataFrame, fn: Callable[[np.ndarray], np.ndarray], label_col: str = "label") -> DataFrame:
    """Apply ``fn`` to each image's (h, w, 3) pixels, keeping its label column."""
    def step(pix, row):
        res = np.ascontiguousarray(fn(pix)).astype(np.uint8)
        return {"height": int(res.shape[0]), "width": int(res.shape[1]), "pixels": res.tobytes()}
    out = map_pixels(files, step, "height int, width int, pixels binary", extra_cols=(label_col,))
    return out.where(F.col("error").isNull()).select("path", label_col, "height", "width", "pixels")


def read_features(files: DataFrame, backbone: Callable[[np.ndarray], np.ndarray],
                  extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Pooled backbone ``features`` of every file, or the ``error`` of one that isn't an image."""
    def step(pix, row):
        return {"features": np.asarray(backbone(pix), dtype=np.float32).reshape(-1)}
    return map_pixels(files, step, "features array<float>", extra_cols=extra_cols)


def extract_features(files: DataFrame, backbone: Callable[[np.ndarray], np.ndarray],
                     extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Run a frozen backbone over every decodable image; output pooled feature vectors."""
    out = read_features(files, backbone, extra_cols)
    return out.where(F.col("error").isNull()).select("path", *extra_cols, "features")


def latest_boxes(boxes: DataFrame) -> DataFrame:
    """The box drawn last for each path (ties: smallest y0, x0, box_height, box_width)."""
    key = F.struct(F.col("drawn_at"), -F.col("y0").cast("long"), -F.col("x0").cast("long"),
                   -F.col("box_height").cast("long"), -F.col("box_width").cast("long"))
    best = F.max_by(F.struct("y0", "x0", "box_height", "box_width"), key)
    return boxes.groupBy("path").agg(best.alias("b")).select("path", "b.*")


def box_crop(boxes: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(crops of the latest valid box per path; quarantined boxes with a reason)."""
    latest = latest_boxes(boxes)
    joined = latest.join(files.select("path", "content"), "path")
    orphans = latest.join(files.select("path"), "path", "left_anti").select("path", F.lit("orphan").alias("reason"))

    def step(pix, row):
        h, w = pix.shape[:2]
        box = [row.y0, row.x0, row.box_height, row.box_width]
        if any(v is None or v != v for v in box):  # a null coordinate
            return {"ok": False}
        y0, x0, bh, bw = map(int, box)
        if y0 < 0 or x0 < 0 or bh <= 0 or bw <= 0 or y0 + bh > h or x0 + bw > w:
            return {"ok": False, "height": bh, "width": bw, "pixels": None}
        return {"ok": True, "height": bh, "width": bw, "pixels": pix[y0:y0 + bh, x0:x0 + bw].tobytes()}

    out = map_pixels(joined, step, "ok boolean, height int, width int, pixels binary",
                     extra_cols=("y0", "x0", "box_height", "box_width"))
    good = out.where(F.col("error").isNull() & F.col("ok")).select("path", "height", "width", "pixels")
    bad = out.where(F.col("error").isNotNull() | ~F.coalesce(F.col("ok"), F.lit(False))).select(
        "path", F.coalesce(F.concat(F.lit("undecodable:"), F.col("error")), F.lit("invalid_box")).alias("reason"))
    return good, bad.unionByName(orphans)


def as_png(height: Column, width: Column, pixels: Column) -> Column:
    """RGB pixels as the bytes of a PNG file."""
    @F.pandas_udf("binary")
    def encode(heights: pd.Series, widths: pd.Series, bodies: pd.Series) -> pd.Series:
        return pd.Series([encode_png(int(h), int(w), bytes(p)) for h, w, p in zip(heights, widths, bodies)], dtype=object)

    return encode(height, width, pixels)


def decodable(files: DataFrame) -> DataFrame:
    """Paths whose content decodes (no pixels are carried out of the Python stage)."""
    def run(batches):
        import pandas as pd
        for pdf in batches:
            ok = []
            for content in pdf["content"]:
                try:
                    decode(content)
                    ok.append(True)
                except DecodeError:
                    ok.append(False)
            yield pd.DataFrame({"path": pdf["path"], "ok": ok})
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(run, "path string, ok boolean").where("ok").select("path")


def balance_classes(files: DataFrame, seed: int = 1) -> DataFrame:
    """Exactly m decodable TRAIN files of every label, m being the smallest label count."""
    parts = F.split("path", "/")
    labelled = files.where((F.size(parts) == 5) & (F.get(parts, 0) == "IMAGES") & (F.get(parts, 1) == "BALANCED")
                           & (F.get(parts, 2) == "TRAIN"))
    candidates = decodable(labelled).withColumn("label", F.get(F.split("path", "/"), 3))
    # written once, so that counting and choosing don't decode the files again
    found = scratch_path(files.sparkSession, "decodable")
    candidates.write.parquet(found)
    candidates = files.sparkSession.read.schema(candidates.schema).parquet(found)
    return sampling.balanced_sample(candidates, "path", "label", seed).select("path", "label")
