"""Small PNG and TIFF writers for test images whose pixels follow a formula."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def formula(h: int, w: int, channels: int = 3, seed: int = 0) -> np.ndarray:
    y, x = np.mgrid[0:h, 0:w]
    planes = [((y * 7 + x * 13 + c * 51 + seed) % 256) for c in range(channels)]
    return np.stack(planes, axis=2).astype(np.uint8)


def _chunk(tag: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + tag + body + struct.pack(">I", zlib.crc32(tag + body) & 0xFFFFFFFF)


def _filter_rows(pix: np.ndarray, ftype) -> bytes:
    h = pix.shape[0]
    rows = pix.reshape(h, -1).astype(np.int32)
    bpp = pix.shape[2]
    out = bytearray()
    prev = np.zeros(rows.shape[1], dtype=np.int32)
    for y in range(h):
        f = ftype[y % len(ftype)] if isinstance(ftype, (list, tuple)) else ftype
        line = rows[y]
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
        up_left = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if f == 0:
            pred = np.zeros_like(line)
        elif f == 1:
            pred = left
        elif f == 2:
            pred = prev
        elif f == 3:
            pred = (left + prev) >> 1
        else:
            p = left + prev - up_left
            pa, pb, pc = np.abs(p - left), np.abs(p - prev), np.abs(p - up_left)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, up_left))
        out.append(f)
        out.extend(((line - pred) & 0xFF).astype(np.uint8).tobytes())
        prev = line
    return bytes(out)


def png(pix: np.ndarray, ftype=0, interlaced: bool = False) -> bytes:
    """PNG bytes of an (h, w, c) uint8 array, c in 1 (grey), 2, 3 or 4; every row filtered with
    ``ftype``, or with the filter types of a list taken in turn."""
    h, w, c = pix.shape
    color = {1: 0, 2: 4, 3: 2, 4: 6}[c]
    ihdr = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, int(interlaced))
    # the seven passes: every eighth pixel first, then those halfway between
    parts = [pix[0::8, 0::8], pix[0::8, 4::8], pix[4::8, 0::4], pix[0::4, 2::4], pix[2::4, 0::2], pix[0::2, 1::2], pix[1::2]] if interlaced else [pix]
    rows = b"".join(_filter_rows(p, ftype) for p in parts if p.size)
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", ihdr)
            + _chunk(b"IDAT", zlib.compress(rows)) + _chunk(b"IEND", b""))


def tiff(pix: np.ndarray, big_endian: bool = False) -> bytes:
    """Uncompressed baseline RGB TIFF bytes of an (h, w, 3) uint8 array, one strip."""
    h, w, _ = pix.shape
    e = ">" if big_endian else "<"
    data = pix.tobytes()
    entries = [(256, 4, 1, w), (257, 4, 1, h), (258, 3, 3, None), (259, 3, 1, 1), (262, 3, 1, 2),
               (273, 4, 1, None), (277, 3, 1, 3), (278, 4, 1, h), (279, 4, 1, len(data))]
    ifd_at = 8
    ifd_len = 2 + 12 * len(entries) + 4
    bits_at = ifd_at + ifd_len
    data_at = bits_at + 6
    out = (b"MM" if big_endian else b"II") + struct.pack(e + "HI", 42, ifd_at)
    out += struct.pack(e + "H", len(entries))
    for tag, typ, n, value in entries:
        if tag == 258:
            out += struct.pack(e + "HHII", tag, typ, n, bits_at)
        elif tag == 273:
            out += struct.pack(e + "HHII", tag, typ, n, data_at)
        elif typ == 3:
            out += struct.pack(e + "HHIHH", tag, typ, n, value, 0)
        else:
            out += struct.pack(e + "HHII", tag, typ, n, value)
    out += struct.pack(e + "I", 0)
    out += struct.pack(e + "HHH", 8, 8, 8)
    return out + data
