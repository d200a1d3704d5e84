"""Decoding stored image bytes to row-major RGB pixels inside Spark tasks.

Spark's ``image`` source reads files, not a binary column, so the stored files are decoded
by a small NumPy routine run with ``mapInPandas``: PNG (8-bit grey, grey+alpha, RGB or
RGBA, interlaced or not) and uncompressed baseline TIFF (8-bit RGB, either byte order).
Greyscale is repeated into three channels and alpha is dropped.  Anything else, including
empty, truncated or HTML bodies saved under an image name, is reported with a reason
instead of a picture.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.session import ship_package

PNG_MAGIC = b"\x89PNG\r\n\x1a\n"
# PNG colour type -> samples per pixel (0 grey, 2 RGB, 4 grey+alpha, 6 RGBA)
PNG_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


# First row and column, and the steps to the next ones, of each pass of an interlaced PNG.
PNG_PASSES = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]


class DecodeError(ValueError):
    pass


# From this many pixels on, Average and Paeth rows are undone along diagonals (array steps);
# below it a byte-by-byte pass is faster.
DIAGONAL_MIN_PIXELS = 128 * 128


def _unfilter(raw: bytes, height: int, width: int, bpp: int) -> np.ndarray:
    """Undo PNG row filters.

    Rows using only None, Sub and Up are undone row by row with array operations (Sub is a
    running sum per channel, since addition modulo 256 is associative).  Average and Paeth
    read the pixel just decoded to the left, so when any row uses them the image is undone
    along anti-diagonals instead: every pixel on a diagonal depends only on pixels of
    earlier diagonals (left, above, above-left), so each diagonal is one array step and an
    image takes height + width steps rather than one Python step per byte.  Small images
    keep the byte-by-byte pass, which has less overhead.
    """
    stride = width * bpp
    if len(raw) < height * (stride + 1):
        raise DecodeError("truncated")
    rows = np.frombuffer(raw, dtype=np.uint8, count=height * (stride + 1)).reshape(height, stride + 1)
    ftypes = rows[:, 0]
    if height and int(ftypes.max()) > 4:
        raise DecodeError("bad_filter")
    line = rows[:, 1:]
    if height and int(ftypes.max()) >= 3 and height * width >= DIAGONAL_MIN_PIXELS:
        return _unfilter_diagonals(line.reshape(height, width, bpp), ftypes).reshape(height, stride)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        ftype = int(ftypes[y])
        if ftype == 0:
            cur = line[y].copy()
        elif ftype == 2:
            cur = line[y] + prev
        elif ftype == 1:
            pixels = line[y].reshape(width, bpp).astype(np.uint64)
            cur = (np.cumsum(pixels, axis=0) % 256).astype(np.uint8).reshape(stride)
        else:
            cur = _unfilter_row(line[y].tolist(), prev.tolist(), bpp, ftype)
        out[y] = cur
        prev = out[y]
    return out


def _unfilter_row(line: list[int], prev: list[int], bpp: int, ftype: int) -> np.ndarray:
    """One Average or Paeth row, byte by byte (cheaper than array steps for small images)."""
    cur = [0] * len(line)
    for x, v in enumerate(line):
        a = cur[x - bpp] if x >= bpp else 0
        b = prev[x]
        if ftype == 3:
            pred = (a + b) >> 1
        else:
            c = prev[x - bpp] if x >= bpp else 0
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
        cur[x] = (v + pred) & 0xFF
    return np.asarray(cur, dtype=np.uint8)


def _unfilter_diagonals(filtered: np.ndarray, ftypes: np.ndarray) -> np.ndarray:
    height, width, _ = filtered.shape
    data = filtered.astype(np.int32)
    out = np.zeros(data.shape, dtype=np.int32)
    for d in range(height + width - 1):
        ys = np.arange(max(0, d - width + 1), min(height - 1, d) + 1)
        xs = d - ys
        has_left, has_up = (xs > 0)[:, None], (ys > 0)[:, None]
        a = np.where(has_left, out[ys, np.maximum(xs - 1, 0)], 0)
        b = np.where(has_up, out[np.maximum(ys - 1, 0), xs], 0)
        c = np.where(has_left & has_up, out[np.maximum(ys - 1, 0), np.maximum(xs - 1, 0)], 0)
        ft = ftypes[ys].astype(np.int32)[:, None]
        p = a + b - c
        pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
        paeth = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
        pred = np.select([ft == 0, ft == 1, ft == 2, ft == 3], [0, a, b, (a + b) >> 1], default=paeth)
        out[ys, xs] = (data[ys, xs] + pred) & 0xFF
    return out.astype(np.uint8)


def decode_png(data: bytes) -> tuple[int, int, np.ndarray]:
    pos = 8
    width = height = None
    depth = ctype = interlace = None
    idat = []
    ended = False
    while pos + 8 <= len(data):
        length, ctype_tag = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length or pos + 12 + length > len(data):
            raise DecodeError("truncated")
        if ctype_tag == b"IHDR":
            width, height, depth, ctype, _comp, _filt, interlace = struct.unpack(">IIBBBBB", body[:13])
        elif ctype_tag == b"IDAT":
            idat.append(body)
        elif ctype_tag == b"IEND":
            ended = True
            break
        pos += 12 + length
    if width is None or not ended:
        raise DecodeError("truncated")
    if depth != 8 or ctype not in PNG_CHANNELS or interlace not in (0, 1):
        raise DecodeError("unsupported_png")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError("corrupt") from exc
    bpp = PNG_CHANNELS[ctype]
    if not interlace:
        return height, width, _to_rgb(_unfilter(raw, height, width, bpp).reshape(height, width, bpp))
    pix, at = np.zeros((height, width, bpp), np.uint8), 0
    for top, left, down, across in PNG_PASSES:
        part = pix[top::down, left::across]
        if part.size:
            part[:] = _unfilter(raw[at:], *part.shape[:2], bpp).reshape(part.shape)
            at += part.shape[0] * (part.shape[1] * bpp + 1)
    return height, width, _to_rgb(pix)


def _to_rgb(pix: np.ndarray) -> np.ndarray:
    channels = pix.shape[2]
    if channels == 1:
        return np.repeat(pix, 3, axis=2)
    if channels == 2:
        return np.repeat(pix[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(pix[:, :, :3])


def encode_png(height: int, width: int, pixels: bytes) -> bytes:
    """Row-major RGB bytes as a PNG file, without loss."""
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    # every row starts with the number of its filter; 0 is none
    rows = np.insert(np.frombuffer(pixels, np.uint8).reshape(height, width * 3), 0, 0, axis=1)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows.tobytes())) + chunk(b"IEND", b"")


def decode_tiff(data: bytes) -> tuple[int, int, np.ndarray]:
    if len(data) < 8:
        raise DecodeError("truncated")
    end = "<" if data[:2] == b"II" else ">"
    (ifd,) = struct.unpack(end + "I", data[4:8])
    if ifd + 2 > len(data):
        raise DecodeError("truncated")
    (count,) = struct.unpack(end + "H", data[ifd:ifd + 2])
    sizes = {1: 1, 3: 2, 4: 4}
    tags: dict[int, list[int]] = {}
    for i in range(count):
        off = ifd + 2 + 12 * i
        if off + 12 > len(data):
            raise DecodeError("truncated")
        tag, typ, n = struct.unpack(end + "HHI", data[off:off + 8])
        if typ not in sizes:
            continue
        width = sizes[typ] * n
        fmt = {1: "B", 3: "H", 4: "I"}[typ]
        if width <= 4:
            raw = data[off + 8:off + 8 + width]
        else:
            (ptr,) = struct.unpack(end + "I", data[off + 8:off + 12])
            raw = data[ptr:ptr + width]
            if len(raw) < width:
                raise DecodeError("truncated")
        tags[tag] = list(struct.unpack(end + fmt * n, raw))
    try:
        width, height = tags[256][0], tags[257][0]
        offsets, counts = tags[273], tags[279]
    except KeyError as exc:
        raise DecodeError("unsupported_tiff") from exc
    compression = tags.get(259, [1])[0]
    samples = tags.get(277, [1])[0]
    bits = tags.get(258, [8])
    photometric = tags.get(262, [2])[0]
    planar = tags.get(284, [1])[0]
    if compression != 1 or samples != 3 or any(b != 8 for b in bits) or photometric != 2 or planar != 1:
        raise DecodeError("unsupported_tiff")
    need = width * height * 3
    chunks = []
    for o, c in zip(offsets, counts):
        piece = data[o:o + c]
        if len(piece) < c:
            raise DecodeError("truncated")
        chunks.append(piece)
    buf = b"".join(chunks)
    if len(buf) < need:
        raise DecodeError("truncated")
    pix = np.frombuffer(buf, dtype=np.uint8, count=need).reshape(height, width, 3)
    return height, width, pix


def decode(data: bytes | None) -> tuple[int, int, np.ndarray]:
    """(height, width, RGB uint8 array) or DecodeError with a short reason."""
    if data is None or len(data) == 0:
        raise DecodeError("empty")
    if data[:8] == PNG_MAGIC:
        return decode_png(data)
    if data[:4] in (b"II*\x00", b"MM\x00*"):
        return decode_tiff(data)
    raise DecodeError("not_image")


# ----------------------------------------------------------------------------------------
# Spark stage

DECODED_SCHEMA = "path string, height int, width int, pixels binary, error string"
# Bytes of pixels or values that a task gathers before it hands them on; a single image may be larger.
HELD_BYTES = 1 << 23


def in_parts(records: Iterable[dict], names: list[str]) -> Iterator[pd.DataFrame]:
    """``records`` as tables of about ``HELD_BYTES``, so that memory doesn't depend on how many files Spark sends at once."""
    out, held = [], 0
    for rec in records:
        out.append(rec)
        held += sum(v.nbytes if isinstance(v, np.ndarray) else len(v) if isinstance(v, bytes) else 0 for v in rec.values())
        if held >= HELD_BYTES:
            yield pd.DataFrame(out, columns=names, dtype=object)
            out, held = [], 0
    yield pd.DataFrame(out, columns=names, dtype=object)


def map_pixels(df, step: Callable | None, out_schema: str, extra_cols: tuple[str, ...] = ()):
    """Decode each file and apply ``step(pixels, row) -> dict`` in the same Python stage.

    Pixels leave the JVM once.  ``step`` receives the (h, w, 3) uint8 array and the row's
    pandas Series (path, extra columns) and returns the output fields; ``None`` drops the
    row.  Undecodable files come out with ``error`` set and no pixels.
    """
    extras = list(extra_cols)
    if step is None:
        schema = DECODED_SCHEMA
    else:
        schema = f"path string, error string, {out_schema}"
    if extras:
        in_fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        schema += ", " + ", ".join(f"{c} {in_fields[c]}" for c in extras)

    names = [f.split(" ")[0] for f in _fields(schema)]

    def read(pdf: pd.DataFrame) -> Iterator[dict]:
        for row in pdf.itertuples(index=False):
            # every output field starts as None so that set-aside rows carry nulls
            rec = dict.fromkeys(names)
            rec["path"] = row.path
            for c in extras:
                rec[c] = getattr(row, c)
            try:
                h, w, pix = decode(row.content)
            except DecodeError as exc:
                rec["error"] = str(exc)
                yield rec
                continue
            if step is None:
                rec.update(height=h, width=w, pixels=pix.tobytes())
            else:
                res = step(pix, row)
                if res is None:
                    continue
                rec.update(res)
            yield rec

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield from in_parts(read(pdf), names)

    cols = ["path", "content", *extras]
    ship_package(df.sparkSession)
    return df.select(*cols).mapInPandas(run, schema)


def _fields(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur.strip())
    return parts


# ----------------------------------------------------------------------------------------
# Loose image files through Spark's image source

IMAGE_FILE_SCHEMA = "path string, height int, width int, pixels binary, error string"


def read_image_folder(spark, folder: str) -> DataFrame:
    """Decode a folder tree of image files with Spark's ``image`` source (JPEG, PNG, TIFF,
    BMP, GIF).  The source gives BGR or BGRA bytes (one channel for greyscale) and height
    -1 for a file it cannot read; this returns row-major RGB in ``(path, height, width,
    pixels, error)``, with ``error`` set and no pixels for unreadable files."""
    images = (spark.read.format("image").option("dropInvalid", "false")
              .option("recursiveFileLookup", "true").load(folder))
    rows = images.select(F.col("image.origin").alias("path"), F.col("image.height").alias("height"),
                         F.col("image.width").alias("width"), F.col("image.nChannels").alias("channels"),
                         F.col("image.data").alias("data"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, h, w, c, data in zip(pdf["path"], pdf["height"], pdf["width"], pdf["channels"], pdf["data"]):
                if h is None or h < 0 or data is None or c not in (1, 3, 4):
                    out.append((path, None, None, None, "unreadable"))
                    continue
                pix = np.frombuffer(bytes(data), dtype=np.uint8).reshape(int(h), int(w), int(c))
                rgb = np.repeat(pix, 3, axis=2) if c == 1 else pix[:, :, 2::-1]
                out.append((path, int(h), int(w), np.ascontiguousarray(rgb).tobytes(), None))
            yield pd.DataFrame(out, columns=["path", "height", "width", "pixels", "error"], dtype=object)

    ship_package(spark)
    return rows.mapInPandas(run, IMAGE_FILE_SCHEMA)
