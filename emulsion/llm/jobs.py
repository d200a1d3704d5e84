"""The corpus operators run over a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.llm import (bpe, disclosure, exact_dedup, language, near_dedup, perspectives, quality_svm, quality_trees, source_mix,
                          token_counts, vector_forest)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


# The same result stated in SQL.
EXACT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS chars,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
           FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes, sources weighing
    5, 2 and 1 in turn and giving at most twice their size."""
    docs = _table(spark, folder, "documents")
    mix = source_mix.mix_sources(docs, source_mix.cyclic_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants would have it as training text."""
    return perspectives.render_perspectives(_table(spark, folder, "conversations"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether it may stay."""
    docs = _table(spark, folder, "documents")
    return quality_trees.apply_rules(docs, quality_trees.learn_quality(docs, _table(spark, folder, "labels")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    trip = bpe.Codec(spark, _tokenizer("byte_bpe_50k.json")).round_trip(F.col("text"))
    rows = _table(spark, folder, "documents").select("doc_id", trip.alias("trip")).select("doc_id", "trip.*")
    return rows.select("doc_id", F.expr("CAST(length(ids) div 4 AS BIGINT)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def _held_out(parts: int, rest: int):
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == rest


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those that name one."""
    docs = _table(spark, folder, "documents")
    found = language.identify_languages(docs, language.learn_languages(docs.where(~_held_out(4, 2))))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_line_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    classifier = quality_svm.learn_classifier(docs, _table(spark, folder, "labels").where(~_held_out(3, 1)))
    scored = docs.select("doc_id", quality_svm.quality_score(spark, classifier).alias("score"))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_copies(_table(spark, folder, "documents"), words=2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, or terms that give it away."""
    docs = _table(spark, folder, "documents")
    found = disclosure.find_personal_data(docs, disclosure.disclosing_terms(docs))
    count = [disclosure.count_kind("base", kind).alias(f"n_{kind}") for kind in disclosure.KINDS]
    return found.select("doc_id", *count, F.sha2(disclosure.span_list("base"), 256).alias("base_sha256"),
                        disclosure.span_list("spans").alias("spans"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that point nearly the same way."""
    return vector_forest.near_vectors(_table(spark, folder, "embeddings"))
