"""Byte-pair encoding by dynamic programming over prefixes, with exactly the ids that
repeated merging gives.

Every prefix of a piece of text has one last token in its encoding.  An automaton lists the
vocabulary tokens that end at a position; the last token is the one whose predecessor, the
last token of the prefix before it, can stand next to it.  Two tokens can stand together when
no merge across their border would have come before the merges that made them.  Following
the last tokens back from the end of the piece gives the encoding in linear time, also for
pieces of many thousand characters.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library.  Null texts encode as
empty ones.  Encoded texts are binary columns of little-endian unsigned 32-bit ids.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.session import ship_package

# How byte-level vocabularies cut text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words and pieces whose encoding a Python worker remembers, besides as many earlier ones.
REMEMBERED = 150_000
NEVER = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable characters of
    Latin-1 stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Remembered(dict):
    """Answers of ``find``: the latest ones and as many earlier ones."""

    def __init__(self, find):
        super().__init__()
        self.find, self.earlier = find, {}

    def __missing__(self, key: str) -> bytes:
        value = self.earlier.get(key) or self.find(key)
        if len(key) < 100:
            if len(self) >= REMEMBERED:
                self.earlier = dict(self)
                self.clear()
            self[key] = value
        return value


class Pairs(dict):
    """Whether one token can follow another, by both ids in one number."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, pair: int) -> bool:
        if len(self) >= 4 * REMEMBERED:
            self.clear()
        value = self[pair] = self.find(pair >> 32, pair & 0xFFFFFFFF)
        return value


class Vocabulary:
    """Encodes texts to packed ids and back."""

    def __init__(self, spec: str):
        self.pieces, self.words = Remembered(self._encode_piece), Remembered(self._encode_word)
        parsed = json.loads(spec)
        letters = _byte_letters()
        ids = parsed["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.bytes = [b""] * (max([*ids.values(), *self.added.values()]) + 1)
        self.endings = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self.added:
                self.bytes[i] = bytes(letters[c] for c in token)
                self.endings.add_word(self.bytes[i].decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()
        for token, i in self.added.items():
            self.bytes[i] = token.encode()
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.bytes))]
        self.split_added = regex.compile("(" + "|".join(regex.escape(t) for t in self.added) + ")") if self.added else None
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.rank = {(ids[a], ids[b]): k for k, (a, b) in enumerate(merges)}
        self.made = {ids[a + b]: (k, ids[a], ids[b]) for k, (a, b) in reversed(list(enumerate(merges)))}
        self.can_follow = Pairs(self._can_follow)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one end of ``token`` while it grew, each with the rank of
        the merge that swallowed it."""
        out, until = [], NEVER
        while True:
            out.append((token, until))
            if token not in self.made:
                return out
            until, token = self.made[token][0], self.made[token][side]

    def _can_follow(self, left: int, right: int) -> bool:
        # of equal merges the leftmost comes first: before one inside ``right``, after one inside ``left``
        return not any((rank := self.rank.get((a, b), NEVER)) < a_until and rank <= b_until and rank < NEVER
                       for a, a_until in self._edge(left, 2) for b, b_until in self._edge(right, 1))

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        last, starts = [-1] * (len(data) + 1), [0] * (len(data) + 1)
        can_follow, done = self.can_follow, -1
        for end, match in self.endings.iter(data):
            if end != done:
                token, length = match
                before = end + 1 - length
                if not before or can_follow[last[before] << 32 | token]:
                    last[end + 1], starts[end + 1], done = token, before, end
        ids, at = [], len(data)
        while at:
            ids.append(self.packed[last[at]])
            at = starts[at]
        return b"".join(reversed(ids))

    def encode(self, text: str) -> bytes:
        if self.split_added is None:
            return self._encode_plain(text)
        return b"".join(self.packed[self.added[part]] if k % 2 else self._encode_plain(part)
                        for k, part in enumerate(self.split_added.split(text)))

    def _encode_plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return b"".join([self._by_piece(first), *map(self.words.__getitem__, rest)])
        except LookupError:  # neighbouring blanks belong together
            return self._by_piece(text)

    def _by_piece(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def _encode_word(self, word: str) -> bytes:
        """What stands between two spaces, with the space before it.  Where it is empty or has
        a blank at either end, pieces reach across the space."""
        if word.isalpha():
            return self._encode_piece(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise LookupError(word)
        if word[:-1].isalpha():
            return self.words[word[:-1]] + self.pieces[word[-1]]
        return self._by_piece(" " + word)

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(2)
def _vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


class Codec:
    """Encode and decode columns with the vocabulary file at ``path``, which only the driver
    reads; executors receive it by broadcast."""

    def __init__(self, spark, path: str):
        ship_package(spark)
        with open(path, encoding="utf-8") as fh:
            self.spec = spark.sparkContext.broadcast(fh.read())

    def encode(self, text: Column) -> Column:
        spec = self.spec

        @F.pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            encode = _vocabulary(spec.value).encode
            return pd.Series([encode(t or "") for t in texts], dtype=object)

        # so marked, a column that is read several times is still encoded once
        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        spec = self.spec

        @F.pandas_udf("string")
        def decoded(packed: pd.Series) -> pd.Series:
            decode = _vocabulary(spec.value).decode
            return pd.Series([decode(p or b"") for p in packed], dtype=object)

        return decoded(ids)


    def round_trip(self, text: Column) -> Column:
        """A struct of the packed ``ids`` and the ``text`` they decode to.  Both come from one
        worker, which needs half the memory of two columns that are encoded and decoded apart."""
        spec = self.spec

        @F.pandas_udf("ids binary, text string")
        def there_and_back(texts: pd.Series) -> pd.DataFrame:
            vocabulary = _vocabulary(spec.value)
            ids = [vocabulary.encode(t or "") for t in texts]
            return pd.DataFrame({"ids": ids, "text": [vocabulary.decode(i) for i in ids]}, dtype=object)

        return there_and_back.asNondeterministic()(text)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for every row of ``docs``."""
    codec = Codec(docs.sparkSession, path)
    return docs.select("doc_id", codec.encode(F.col("text")).alias("ids")).select(
        "doc_id", F.expr("CAST(length(ids) div 4 AS BIGINT)").alias("n_tokens"), "ids")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the ``text`` its ``ids`` stand for."""
    return encoded.withColumn("text", Codec(encoded.sparkSession, path).decode(F.col("ids")))
