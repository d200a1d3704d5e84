"""Pixel jobs on formula images, so every expected byte is known.

The image files below are made up for the tests: formula pixels written as PNG (every
filter type, grey, grey+alpha, RGB, RGBA) and baseline TIFF (both byte orders), plus an
HTML error page, an empty file and a truncated PNG saved under image names.
"""

import datetime as dt

import numpy as np
import pytest
from sqlcheck import data_root
from imagefiles import formula, png, tiff
from pyspark.sql import functions as F

from emulsion.operators import files as fileops
from emulsion.operators import imaging
from emulsion.plans import images as image_jobs
from emulsion.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def _rgb(pix):
    if pix.shape[2] == 1:
        return np.repeat(pix, 3, axis=2)
    if pix.shape[2] == 2:
        return np.repeat(pix[:, :, :1], 3, axis=2)
    return pix[:, :, :3]


CASES = {
    "IMAGES/BALANCED/TRAIN/A/f0.png": formula(20, 24, 3, 1),
    "IMAGES/BALANCED/TRAIN/A/f1.png": formula(17, 19, 3, 2),
    "IMAGES/BALANCED/TRAIN/B/f2.png": formula(18, 30, 3, 3),
    "IMAGES/BALANCED/TRAIN/B/f3.png": formula(16, 16, 3, 4),
    "IMAGES/BALANCED/TRAIN/B/f4.png": formula(21, 22, 3, 5),
    "IMAGES/CROP/A/grey.png": formula(19, 23, 1, 6),
    "IMAGES/CROP/A/greyalpha.png": formula(16, 18, 2, 7),
    "IMAGES/CROP/A/rgba.png": formula(25, 17, 4, 8),
    "IMAGES/DOWNLOAD/A/le.tif": formula(22, 26, 3, 9),
    "IMAGES/DOWNLOAD/A/be.tif": formula(18, 20, 3, 10),
    "IMAGES/DOWNLOAD/A/small.tif": formula(8, 9, 3, 11),
}


@pytest.fixture(scope="module")
def files(spark):
    rows = []
    for i, (path, pix) in enumerate(CASES.items()):
        if path.endswith(".png"):
            data = png(pix, ftype=i % 5)
        else:
            data = tiff(pix, big_endian=path.endswith("be.tif"))
        rows.append((path, T0, len(data), bytearray(data)))
    good_png = png(formula(16, 16), 4)
    for path, data in [("IMAGES/DOWNLOAD/A/error.tif", b"<html><body>503</body></html>"),
                       ("IMAGES/DOWNLOAD/A/empty.tif", b""),
                       ("IMAGES/BALANCED/TRAIN/A/cut.png", good_png[: len(good_png) // 2])]:
        rows.append((path, T0, len(data), bytearray(data)))
    return spark.createDataFrame(rows, SCHEMAS["image_files"]).repartition(3)


def test_decode_exact_pixels_and_set_aside(files):
    good, bad = imaging.decoded(files)
    got = {r["path"]: r for r in good.collect()}
    assert set(got) == set(CASES)
    for path, pix in CASES.items():
        r = got[path]
        want = _rgb(pix)
        assert (r["height"], r["width"]) == want.shape[:2]
        assert bytes(r["pixels"]) == want.tobytes(), path
    assert {r["path"] for r in bad.collect()} == {"IMAGES/DOWNLOAD/A/error.tif", "IMAGES/DOWNLOAD/A/empty.tif",
                                                 "IMAGES/BALANCED/TRAIN/A/cut.png"}


def test_center_and_random_crops(files):
    s = 16
    center = {r["path"]: r for r in imaging.center_crop(files, s).collect()}
    assert "IMAGES/DOWNLOAD/A/small.tif" not in center
    for path, pix in CASES.items():
        want = _rgb(pix)
        h, w = want.shape[:2]
        if h < s or w < s:
            continue
        y0, x0 = (h - s) // 2, (w - s) // 2
        r = center[path]
        assert (r["y0"], r["x0"]) == (y0, x0)
        assert bytes(r["pixels"]) == want[y0:y0 + s, x0:x0 + s].tobytes()
    first = {r["path"]: r for r in imaging.random_crop(files, s, seed=1, epoch=0).collect()}
    again = {r["path"]: r for r in imaging.random_crop(files.repartition(1), s, seed=1, epoch=0).collect()}
    assert {p: (r["y0"], r["x0"]) for p, r in first.items()} == {p: (r["y0"], r["x0"]) for p, r in again.items()}
    for path, r in first.items():
        want = _rgb(CASES[path])
        h, w = want.shape[:2]
        assert 0 <= r["y0"] <= h - s and 0 <= r["x0"] <= w - s
        assert bytes(r["pixels"]) == want[r["y0"]:r["y0"] + s, r["x0"]:r["x0"] + s].tobytes()


def test_pool_rescale_and_resize(files):
    means = {r["path"]: r["means"] for r in imaging.pool_features(files).collect()}
    values = {r["path"]: r["values"] for r in imaging.rescale_pixels(files).collect()}
    for path, pix in CASES.items():
        want = _rgb(pix).astype(np.float64)
        assert np.allclose(means[path], want.reshape(-1, 3).mean(axis=0))
        assert np.allclose(values[path], (want / 127.5 - 1).reshape(-1), atol=1e-6)
    stretched = imaging.stretch_resize(files, 8).collect()
    assert all(len(r["pixels"]) == 8 * 8 * 3 for r in stretched)
    squared = {r["path"]: r for r in imaging.crop_resize(files, 12).collect()}
    r = squared["IMAGES/BALANCED/TRAIN/B/f2.png"]
    assert (r["box"], r["y0"], r["x0"]) == (18, 0, 6) and len(r["pixels"]) == 12 * 12 * 3
    # a resize to the same size keeps every pixel
    same = imaging.bilinear_resize(formula(10, 10), 10, 10)
    assert (same == formula(10, 10)).all()


def test_box_crop_latest_box_and_quarantine(spark, files):
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    boxes = spark.createDataFrame([
        ("IMAGES/DOWNLOAD/A/le.tif", 1, 2, 5, 6, t1),
        ("IMAGES/DOWNLOAD/A/le.tif", 3, 4, 7, 8, t2),        # the latest box counts
        ("IMAGES/DOWNLOAD/A/be.tif", 0, -1, 4, 4, t1),       # negative x0
        ("IMAGES/DOWNLOAD/A/small.tif", 0, 0, 0, 3, t1),     # zero height
        ("IMAGES/CROP/A/grey.png", 10, 10, 10, 20, t1),      # past the edge
        ("IMAGES/DOWNLOAD/A/error.tif", 0, 0, 2, 2, t1),     # undecodable
        ("IMAGES/NOPE.tif", 0, 0, 2, 2, t1),                 # no such file
    ], SCHEMAS["crop_boxes"])
    good, bad = imaging.box_crop(boxes, files)
    rows = {r["path"]: r for r in good.collect()}
    assert set(rows) == {"IMAGES/DOWNLOAD/A/le.tif"}
    want = _rgb(CASES["IMAGES/DOWNLOAD/A/le.tif"])[3:10, 4:12]
    assert (rows["IMAGES/DOWNLOAD/A/le.tif"]["height"], rows["IMAGES/DOWNLOAD/A/le.tif"]["width"]) == (7, 8)
    assert bytes(rows["IMAGES/DOWNLOAD/A/le.tif"]["pixels"]) == want.tobytes()
    assert {r["path"] for r in bad.collect()} == {"IMAGES/DOWNLOAD/A/be.tif", "IMAGES/DOWNLOAD/A/small.tif",
                                                 "IMAGES/CROP/A/grey.png", "IMAGES/DOWNLOAD/A/error.tif",
                                                 "IMAGES/NOPE.tif"}


def test_balance_classes_cuts_to_smallest(files):
    out = imaging.balance_classes(files, seed=1).collect()
    labels = [r["label"] for r in out]
    assert sorted(labels) == ["A", "A", "B", "B"]      # A has two decodable files, B three
    again = imaging.balance_classes(files.repartition(1), seed=1).collect()
    assert sorted(r["path"] for r in out) == sorted(r["path"] for r in again)


def test_balance_classes_on_catalogue(spark):
    out = image_jobs.balance_classes(spark, data_root("0.01"))
    counts = [r["count"] for r in out.groupBy("label").count().collect()]
    assert counts and len(set(counts)) == 1
    assert out.select("path").distinct().count() == out.count()


def test_map_images_keeps_labels(spark, files):
    lab = fileops.labelled_files(files)
    out = imaging.map_images(lab, imaging.flip_horizontal, "label").collect()
    by_path = {r["path"]: r for r in out}
    pix = _rgb(CASES["IMAGES/BALANCED/TRAIN/A/f0.png"])
    assert bytes(by_path["IMAGES/BALANCED/TRAIN/A/f0.png"]["pixels"]) == pix[:, ::-1].tobytes()
    assert by_path["IMAGES/BALANCED/TRAIN/A/f0.png"]["label"] == "A"


def test_features_from_a_user_backbone(files):
    lab = files.withColumn("label", F.lit("x"))
    out = imaging.extract_features(lab, imaging.grid_pool_backbone(2), ("label",)).collect()
    assert len(out) == len(CASES) and all(len(r["features"]) == 12 for r in out)


def test_image_folder_through_the_image_source(spark, tmp_path):
    # made-up files: two PNG images (RGB and grey) and an HTML page saved as .png
    from emulsion.sources.images import read_image_folder
    rgb, grey = formula(6, 7, 3, 1), formula(5, 4, 1, 2)
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "rgb.png").write_bytes(png(rgb))
    (tmp_path / "a" / "grey.png").write_bytes(png(grey))
    (tmp_path / "a" / "bad.png").write_bytes(b"<html>no</html>")
    got = {r["path"].rsplit("/", 1)[1]: r for r in read_image_folder(spark, str(tmp_path)).collect()}
    assert bytes(got["rgb.png"]["pixels"]) == rgb.tobytes()
    assert bytes(got["grey.png"]["pixels"]) == np.repeat(grey, 3, axis=2).tobytes()
    assert got["bad.png"]["error"] == "unreadable" and got["bad.png"]["pixels"] is None


def test_label_folders(spark, tmp_path):
    # made-up folder trees: one split into TRAIN and VAL, one not split
    from emulsion.operators.files import scan_label_folders
    for rel in ("TRAIN/B/1.png", "TRAIN/A/2.png", "VAL/A/3.png", "TRAIN/A/deep/4.png", "OTHER/A/5.png"):
        f = tmp_path / "split" / rel
        f.parent.mkdir(parents=True, exist_ok=True)
        f.write_bytes(b"x")
    got = {(r["path"].rsplit("/split/", 1)[1], r["split"], r["label"], r["class_idx"])
           for r in scan_label_folders(spark, str(tmp_path / "split")).collect()}
    assert got == {("TRAIN/B/1.png", "TRAIN", "B", 1), ("TRAIN/A/2.png", "TRAIN", "A", 0), ("VAL/A/3.png", "VAL", "A", 0)}
    for rel in ("ALBUMEN_PRINT/1.tif", "CYANOTYPE/2.tif"):
        f = tmp_path / "flat" / rel
        f.parent.mkdir(parents=True, exist_ok=True)
        f.write_bytes(b"x")
    flat = {(r["label"], r["split"], r["class_idx"]) for r in scan_label_folders(spark, "file://" + str(tmp_path / "flat")).collect()}
    assert flat == {("ALBUMEN_PRINT", None, 0), ("CYANOTYPE", None, 1)}


def test_png_rows_with_mixed_filters():
    from emulsion.sources.images import decode
    rng = np.random.default_rng(7)
    # made-up pixels: random noise and a formula, rows cycling through all five filters
    for pix in (rng.integers(0, 256, size=(37, 53, 3), dtype=np.uint8), formula(40, 31, 4, 3), formula(9, 70, 1, 5)):
        for order in ([0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [1, 4], [2, 3]):
            h, w, px = decode(png(pix, order))
            assert (h, w) == pix.shape[:2]
            assert px.tobytes() == _rgb(pix).tobytes()


def test_large_png_takes_the_diagonal_path():
    from emulsion.sources.images import DIAGONAL_MIN_PIXELS, decode
    side = int(DIAGONAL_MIN_PIXELS ** 0.5) + 3
    # made-up noise image large enough for the array-step path
    pix = np.random.default_rng(11).integers(0, 256, size=(side, side + 5, 3), dtype=np.uint8)
    for order in ([4], [3, 1, 4, 0, 2]):
        assert decode(png(pix, order))[2].tobytes() == pix.tobytes()


@pytest.mark.parametrize("size", [(1, 1), (3, 5), (8, 8), (21, 13)])
def test_interlaced_png(size):
    from emulsion.sources.images import decode

    for channels in (1, 3, 4):
        pix = formula(*size, channels)
        h, w, got = decode(png(pix, [0, 1, 2, 3, 4], interlaced=True))
        assert (h, w) == size and (got == (pix[:, :, :3] if channels > 1 else pix.repeat(3, 2))).all()


def test_a_box_with_a_null_coordinate_is_set_aside(spark):
    files = spark.createDataFrame([("a", png(formula(20, 20))), ("b", png(formula(20, 20)))], "path string, content binary")
    at = dt.datetime(2025, 1, 1)
    boxes = spark.createDataFrame([("a", None, 1, 4, 4, at), ("b", 2, 1, 4, 4, at)], SCHEMAS["crop_boxes"])
    good, bad = imaging.box_crop(boxes, files)
    assert [r["path"] for r in good.collect()] == ["b"]
    assert [tuple(r) for r in bad.collect()] == [("a", "invalid_box")]


def test_pixel_values_leave_a_task_in_small_parts():
    from emulsion.sources import images as decoding

    records = ({"path": str(i), "values": np.zeros(decoding.HELD_BYTES // 16, np.float32)} for i in range(10))
    parts = list(decoding.in_parts(records, ["path", "values"]))
    assert max(map(len, parts)) == 4 and [p for part in parts for p in part["path"]] == [str(i) for i in range(10)]
