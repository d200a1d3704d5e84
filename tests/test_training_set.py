"""Balanced training and validation folders cut from downloaded photographs."""

import os
from collections import Counter

import pytest
from imagefiles import png, formula
from sqlcheck import data_root

from emulsion.operators import likeness
from emulsion.plans import images
from emulsion.sources.files import publish_folder
from emulsion.sources.images import decode, encode_png
from emulsion.sources.tables import Tables


def test_png_keeps_every_pixel():
    for h, w in ((1, 1), (3, 7), (20, 5)):
        pix = formula(h, w)
        assert decode(encode_png(h, w, pix.tobytes()))[2].tobytes() == pix.tobytes()


def test_training_set_from_stored_files(spark, tmp_path):
    root, out = data_root("0.01"), str(tmp_path / "out")
    got = images.build_training_set(spark, root, out).collect()
    crops = {r["path"]: r for r in images.box_crop(spark, root).collect()}
    classes = {r["class"] for r in Tables(spark, root).classes.collect()}

    # candidates and their marks, compared pair by pair
    paths = sorted(p for p in crops if p.startswith("IMAGES/DOWNLOAD/") and p.count("/") == 3 and p.split("/")[2] in classes)
    files = Tables(spark, root).image_files.where("path LIKE 'IMAGES/DOWNLOAD/%'")
    marks = {r["path"]: r["marks"] & (2**64 - 1) for r in likeness.photo_marks(files).collect()}
    usable = [p for i, p in enumerate(paths) if p not in marks
              or all(q not in marks or (marks[p] ^ marks[q]).bit_count() > 3 for q in paths[:i])]
    least = min(Counter(p.split("/")[2] for p in usable).values())

    assert {r["path"] for r in got} <= set(usable)
    per_class = Counter(r["label"] for r in got)
    assert set(per_class) == {p.split("/")[2] for p in usable} and set(per_class.values()) == {least}
    held = Counter(r["label"] for r in got if r["split"] == "VAL")
    assert sum(held.values()) == round(0.2 * len(got))
    assert max(held[c] for c in per_class) - min(held[c] for c in per_class) <= 1
    assert len({r["file"] for r in got}) == len(got)
    for r in got:
        assert r["file"].startswith(f"IMAGES/BALANCED/{r['split']}/{r['label']}/")
        with open(os.path.join(out, "files", r["file"]), "rb") as fh:
            assert decode(fh.read())[2].tobytes() == bytes(crops[r["path"]]["pixels"])
        assert (r["height"], r["width"]) == (crops[r["path"]]["height"], crops[r["path"]]["width"])
    # a second run gives the same rows and keeps the folder of the first
    assert sorted(images.build_training_set(spark, root, out).collect()) == sorted(got)
    assert len(os.listdir(os.path.join(out, "former"))) == 1


def test_no_boxes_give_no_rows(spark, tmp_path):
    # made-up tables: one photograph that nobody marked
    t = Tables(spark, data_root("0.01"))
    t.classes.write.parquet(str(tmp_path / "classes.parquet"))
    spark.createDataFrame([("IMAGES/DOWNLOAD/DOP/a.png", None, 1, png(formula(12, 12)))], t.image_files.schema) \
        .write.parquet(str(tmp_path / "image_files.parquet"))
    assert images.build_training_set(spark, str(tmp_path)).collect() == []


def test_former_folder_returns_when_the_new_one_is_missing(spark, tmp_path):
    (tmp_path / "live").mkdir()
    (tmp_path / "live" / "kept.txt").write_text("kept")
    with pytest.raises(Exception):
        publish_folder(spark, str(tmp_path / "missing"), str(tmp_path / "live"), str(tmp_path / "former" / "live"))
    assert (tmp_path / "live" / "kept.txt").read_text() == "kept"
