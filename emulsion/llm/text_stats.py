"""Statistics of a document that quality rules and classifiers look at."""

from __future__ import annotations

import numpy as np

from emulsion.llm.frames import BLANKS
from emulsion.llm.words import run_hashes, word_bounds, word_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Counts that the plain rules use, then the shares and averages a model sees.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share", "echo_share",
          "upper_share", "digit_share", "mark_share", "longest_word", "line_words"]


def _byte_set(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


_SYMBOL, _UPPER = _byte_set(SYMBOLS), _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT, _MARK = _byte_set("0123456789"), _byte_set("!?;:\"'()[]{}=_~^\\/")


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    runs = run_hashes(hashes, window)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    if not len(runs) or times.max() < 2:
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    hit = np.flatnonzero(times[which] > 1)
    edges[hit] += 1
    edges[hit + window] -= 1
    return int((edges.cumsum() > 0).sum())


def measure(text: str | None) -> tuple[list[int], list[float]]:
    """``COUNTS`` and ``SHARES`` of one text; all zero when it has no words."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = word_bounds(data)
    n = len(starts)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(SHARES)
    hashes = word_hashes(data, starts, ends)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    dup_lines = len(lines) - len(set(lines))
    of_byte = np.bincount(data, minlength=256)
    chars = len(text) - int(of_byte[[9, 10, 11, 12, 13, 32]].sum())
    symbols = int(of_byte[_SYMBOL].sum())
    repeats = repeated_words(hashes)
    shares = [np.log1p(n), chars / n, symbols / chars, dup_lines / len(lines), repeats / n, len(np.unique(hashes)) / n,
              (hashes[1:] == hashes[:-1]).sum() / n, of_byte[_UPPER].sum() / chars, of_byte[_DIGIT].sum() / chars,
              of_byte[_MARK].sum() / chars, np.log1p((ends - starts).max()), np.log1p(n / len(lines))]
    return [n, chars, symbols, dup_lines, repeats], [float(s) for s in shares]
