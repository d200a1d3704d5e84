"""Token counts by section: a whole text is encoded once and its tokens are dealt out to the
sections or fields it consists of.

Sections lie end to end and are given by their lengths in characters, so they may be the
lines of a document, or the fields of a record joined into one text.  Token spans and section
borders are intervals on the same byte line, joined by binary search.  A token that crosses
a border counts where it starts (``rule="first"``) or where it ends (``rule="last"``), so
the counts always add up to the count of the whole text.

The vocabulary is a file of ranks of the ``tiktoken`` library.  A null text counts as empty.
Tokens after the last section belong to it; a text without sections has no counts.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.llm.bpe import PIECES
from emulsion.session import ship_package


# Runs of blanks from this length on are encoded apart: the library's pattern fails on a million.
LONG_BLANKS = 100_000


class _Counter:
    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}

        def encoder(pattern: str):
            return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={}).encode_ordinary

        self.encode_text, self.encode_piece = encoder(PIECES.pattern), encoder(r"(?s:.+)")
        self.width = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            self.width[i] = len(token)

    def encode(self, text: str) -> list[int]:
        """Token ids.  A run of blanks is a piece of its own, but for its last blank when a word
        follows, so cutting there changes no token."""
        out, done = [], 0
        for run in regex.finditer(rf"\p{{White_Space}}{{{LONG_BLANKS},}}", text):
            end = run.end() - (run.end() < len(text))
            out += self.encode_text(text[done: run.start()]) + self.encode_piece(text[run.start(): end])
            done = end
        return out + self.encode_text(text[done:]) if done else self.encode_text(text)

    def count(self, text: str, lengths: np.ndarray, rule: str) -> np.ndarray:
        """Tokens of each section."""
        if not len(lengths):
            return np.zeros(0, np.int64)
        ends = self.width[self.encode(text)].cumsum() if text else np.zeros(0, np.int64)
        borders = np.asarray(lengths, np.int64).cumsum()
        data = text.encode()
        if len(data) != len(text):  # characters to bytes
            first = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
            borders = first[np.minimum(borders, len(text))]
        at = np.concatenate([[0], ends[:-1]]) if rule == "first" else ends - 1
        section = np.minimum(np.searchsorted(borders, at[: len(ends)], "right"), len(lengths) - 1)
        return np.bincount(section, minlength=len(lengths))


@lru_cache(2)
def _counter(ranks: bytes) -> _Counter:
    return _Counter(ranks)


def tokens_by_section(spark, path: str, text: Column, lengths: Column, rule: str = "first") -> Column:
    """An array with the token count of each section of ``text``."""
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be 'first' or 'last', not {rule!r}")
    ship_package(spark)
    with open(path, "rb") as fh:
        ranks = spark.sparkContext.broadcast(fh.read())

    @F.pandas_udf("array<bigint>")
    def counted(texts: pd.Series, sections: pd.Series) -> pd.Series:
        count = _counter(ranks.value).count
        return pd.Series([count(t or "", s, rule) for t, s in zip(texts, sections)], dtype=object)

    return counted(text, lengths)


def count_line_tokens(docs: DataFrame, path: str, rule: str = "first") -> DataFrame:
    """``(doc_id, line, n_chars, n_tokens)`` for every line of every document.  A line's
    characters include its line feed."""
    text = F.coalesce("text", F.lit(""))
    lengths = F.transform(F.split(text, "\n", -1), lambda line: F.length(line) + 1)
    counts = tokens_by_section(docs.sparkSession, path, F.col("text"), F.col("lengths"), rule)
    rows = docs.select("doc_id", text.alias("text"), lengths.alias("lengths")).select("doc_id", "lengths", counts.alias("tokens"))
    return (rows.select("doc_id", F.size("lengths").alias("lines"), F.posexplode(F.arrays_zip("lengths", "tokens")).alias("line", "at"))
            .select("doc_id", "line", (F.col("at.lengths") - (F.col("line") == F.col("lines") - 1).cast("int")).alias("n_chars"),
                    F.col("at.tokens").alias("n_tokens")))


def count_field_tokens(rows: DataFrame, key: str, fields: list[str], path: str, separator: str = "\n", rule: str = "first") -> DataFrame:
    """``(key, field, n_tokens)``: each record's fields are joined by ``separator`` and encoded
    as one text, as a model would read them.  A separator belongs to the field before it."""
    values = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    lengths = F.array(*[F.length(v) + len(separator) for v in values])
    counts = tokens_by_section(rows.sparkSession, path, F.col("_text"), F.col("_lengths"), rule)
    joined = rows.select(F.col(key), F.concat_ws(separator, *values).alias("_text"), lengths.alias("_lengths"))
    named = F.arrays_zip(F.array(*[F.lit(f) for f in fields]).alias("field"), counts.alias("n_tokens"))
    return joined.select(key, F.inline(named))
