"""From raw documents to token ids for training: low-quality texts, copies and near copies
go, the sources are mixed to target weights, and what remains is encoded.

Each stage takes the documents its predecessor kept and the folder of tables, and every stage
but the last returns the columns of ``documents``.  Stage results are written as tables, so a
failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.llm import bpe, exact_dedup, near_dedup, quality_svm, source_mix
from emulsion.llm.frames import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labels, does not reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    classifier = quality_svm.learn_classifier(docs, labels)
    return docs.where(quality_svm.quality_score(spark, classifier) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.take_mix(docs, source_mix.cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, restored)``: the token ids, and whether they decode to the text."""
    codec = bpe.Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), codec.round_trip(F.col("text")).alias("trip"))
    return encoded.select("doc_id", F.expr("CAST(length(trip.ids) div 4 AS BIGINT)").alias("n_tokens"), "trip.ids",
                          (F.col("trip.text") == F.col("text")).alias("restored"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
