"""Learnt operators: held-out accuracy, constraints and odd rows."""

import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from emulsion.llm import jobs, language, quality_svm, quality_trees, text_stats


def test_quality_is_learnt(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = jobs.quality_scores(spark, root).where("held_out").join(labels, "doc_id")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()
    ruled = jobs.quality_rules(spark, root).join(labels, "doc_id").where("NOT base_failed")
    assert ruled.where("kept = (quality = 1)").count() >= 0.95 * ruled.count()


def test_rules_hold_on_texts_they_were_not_fitted_on(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 1
    ruled = quality_trees.apply_rules(docs, quality_trees.learn_quality(docs, labels.where(~held))).join(labels.where(held), "doc_id").where("NOT base_failed")
    assert ruled.where("kept = (quality = 1)").count() >= 0.9 * ruled.count() > 50


def test_a_small_budget_leaves_a_smaller_sample(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 1
    classifier = quality_svm.learn_classifier(docs, labels.where(~held), most=200_000)
    scored = docs.select("doc_id", quality_svm.quality_score(spark, classifier).alias("s")).join(labels.where(held), "doc_id")
    assert scored.where("(s >= 0.5) = (quality = 1)").count() >= 0.9 * scored.count()
    assert quality_svm.learn_classifier(docs, labels, most=2) is not None


def test_ngrams_reach_the_fit_as_arrays(spark, root, monkeypatch):
    """As Python numbers they take nine times the memory, whatever the session says of Arrow."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    arrow, given = "spark.sql.execution.arrow.pyspark.enabled", []
    monkeypatch.setattr(quality_svm, "fit_classifier", lambda texts, quality: given.extend(zip(texts, quality)))
    before = spark.conf.get(arrow)
    spark.conf.set(arrow, "false")
    try:
        quality_svm.learn_classifier(docs, labels)
    finally:
        spark.conf.set(arrow, before)
    assert given and all(isinstance(found, np.ndarray) and found.dtype == np.int32 for found, _ in given)


def test_languages_are_learnt(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("lang IS NOT NULL")
    found = jobs.document_languages(spark, root).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    assert found.where("score < 0 OR score > 1").count() == 0


def test_counts_equal_a_plain_reading():
    texts = ["a b c d e\na b c d e\n\n \nx", "", None, "#*$ é| <b>\n#*$ é| <b>", "a " * 50, "a b c d e f a b c d e"]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]
        assert text_stats.measure(text)[0] == expected


def test_trees_keep_to_their_direction():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(12 * rows[:, 0]) + rng.normal(0, 0.2, 3000) > 0.5).astype(float)
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], 1)
    assert (np.diff(quality_trees.fit_trees(rows, labels, np.array([1, 0])).score(line)) >= -1e-12).all()
    assert (np.diff(quality_trees.fit_trees(rows, labels, np.array([0, 0])).score(line)) < 0).any()


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 0), (77, 1)], "doc_id long, quality int")
    for docs, n in ((odd_documents, 11), (no_documents, 0)):
        assert quality_trees.apply_rules(docs, quality_trees.learn_quality(docs, labels)).count() == n
        score = quality_svm.quality_score(spark, quality_svm.learn_classifier(docs, labels))
        assert docs.select(score.alias("s")).where("s BETWEEN 0 AND 1").count() == n
        found = language.identify_languages(docs, language.learn_languages(docs))
        assert found.count() == n and found.where("lang_pred = 'und'").count() == (3 if n else 0)


def test_pipeline(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    encoded = corpus_pipeline.run(spark, root)
    assert encoded.columns == ["doc_id", "n_tokens", "ids", "restored"]
    assert encoded.where("NOT restored").count() == 0
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 0").join(encoded, "doc_id", "left_semi")
    assert good.count() <= 2 and 0.5 * docs.count() < encoded.select("doc_id").distinct().count()
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs.limit(0), root).columns == docs.columns
    assert docs.select(F.count("*")).first()[0] >= 1000
