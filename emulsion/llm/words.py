"""Words of a text as NumPy arrays: where each one starts and ends in the UTF-8 bytes, and
64-bit hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np

_SEED = np.random.default_rng(20240229)
_BYTE = _SEED.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_FORTH, _BACK = _powers(_STEP, 1 << 12), _powers(_STEP_BACK, 1 << 12)


def _with_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _FORTH, _BACK
    if n > len(_FORTH):
        size = 1 << n.bit_length()
        _FORTH, _BACK = _powers(_STEP, size), _powers(_STEP_BACK, size)
    return _FORTH[:n], _BACK[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of non-blank bytes."""
    edge = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
    return edge[::2], edge[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, equal for equal words wherever they stand."""
    if not len(starts):
        return np.empty(0, np.uint64)
    forth, back = _with_powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * forth[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words; none when there are fewer words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(3) + words[k: len(words) - n + 1 + k])
    return out
