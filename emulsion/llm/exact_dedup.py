"""Exact duplicates: a two-pass Bloom filter finds the digests that may repeat, and only
rows that carry such a digest are shuffled and compared.

First pass: every document sets a few positions of a bit table; positions set twice or more
form the filter.  Second pass: a document whose positions are all in the filter may have a
copy; any other document certainly has none and passes straight through.  The table has 64
positions or more for each document, so about one in a thousand passes for a suspect without
need.  It stops growing at ``MOST_BITS``, where the filter is as large as can be broadcast; with
hundreds of millions of documents more of them are compared than need be, and the result is the same.

Texts are equal when they are identical without blanks.  Null texts count as empty, and all
empty texts are copies of each other.  Of equal texts the one with the most characters stays,
then the one with the smallest ``doc_id`` (a null id sorts first).  Of rows that repeat this id
and text any one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.llm.frames import BLANKS, stored, whole_row

HASHES = 2
MOST_BITS = 1 << 31


def _digest(text: Column) -> Column:
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), BLANKS, ""), 256)


def _position(digest: Column, k: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(k), digest), F.lit(bits))


def repeat_filter(digests: DataFrame, bits: int) -> DataFrame:
    """The positions that two or more rows set, as ``(word, mask)`` rows of 64 bits each."""
    at = F.explode(F.array(*[_position(F.col("digest"), k, bits) for k in range(HASHES)]))
    hits = digests.select(at.alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.expr("shiftleft(1L, CAST(at % 64 AS INT))")
    return hits.groupBy(F.expr("at div 64").alias("word")).agg(F.bit_or(bit).alias("mask"))


def _with_suspicion(rows: DataFrame, repeats: DataFrame, bits: int) -> DataFrame:
    """Add ``suspect``: whether the row's digest may occur more than once."""
    suspect = F.lit(True)
    for k in range(HASHES):
        at = _position(F.col("digest"), k, bits)
        probe = F.broadcast(repeats.select(F.col("word").alias(f"word{k}"), F.col("mask").alias(f"mask{k}")))
        rows = rows.join(probe, F.floor(at / 64) == F.col(f"word{k}"), "left")
        bit = F.getbit(F.col(f"mask{k}"), F.pmod(at, F.lit(64)).cast("int"))
        suspect = suspect & (F.coalesce(bit, F.lit(0)) == 1)
    return rows.withColumn("suspect", suspect).drop(*[f"{n}{k}" for n in ("word", "mask") for k in range(HASHES)])


def _copies(docs: DataFrame, bits: int | None) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """The documents' digests, the filter over them, the groups of equal texts and the filter's positions."""
    digests = stored(docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
                                 _digest(F.col("text")).alias("digest")), "digests")
    bits = bits or min(MOST_BITS, 64 << max(10, digests.count().bit_length()))
    repeats = stored(repeat_filter(digests, bits), "repeat-filter")
    suspects = _with_suspicion(digests, repeats, bits).where("suspect")
    groups = suspects.groupBy("digest").agg(
        F.min(F.struct((-F.col("chars")).alias("order"), "doc_id")).alias("first"),
        F.count(F.lit(1)).alias("size")).where("size > 1")
    return digests, repeats, stored(groups.select(F.col("digest").alias("shared"),
                                                  F.col("first.doc_id").alias("keep_id"), "size"), "copy-groups"), bits


def find_copies(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the document that stays for it),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without blanks).  Rows that
    repeat the id of the document that stays are all marked as kept."""
    digests, repeats, groups, bits = _copies(docs, bits)
    rows = _with_suspicion(digests, repeats, bits)
    alone = rows.where("NOT suspect").select("doc_id", F.col("doc_id").alias("keep_id"),
                                             F.lit(1).cast("long").alias("group_size"),
                                             F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    compared = rows.where("suspect").join(groups, F.col("digest") == F.col("shared"), "left").select(
        "doc_id", F.when(F.col("shared").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("shared").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"))
    return alone.unionByName(compared)


def drop_copies(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.  Documents
    without a possible copy are never shuffled."""
    _, repeats, groups, bits = _copies(docs, bits)
    rows = _with_suspicion(docs.select(whole_row(docs).alias("row"), _digest(F.col("text")).alias("digest")),
                           repeats, bits)
    alone = rows.where("NOT suspect").select("row.*")
    compared = (rows.where("suspect").join(groups, F.col("digest") == F.col("shared"), "left")
                .where(F.col("shared").isNull() | F.col("row.doc_id").eqNullSafe(F.col("keep_id")))
                .dropDuplicates(["digest"]).select("row.*"))
    return alone.unionByName(compared)
