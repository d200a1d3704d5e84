"""Hand-traced cases for medium cleaning, the labelling rules and reviewers' decisions.

The descriptions and reviews below are made up for the tests; the rule table is the
stored one.
"""

import datetime as dt

import pytest
from sqlcheck import data_root
from pyspark.sql import functions as F

from emulsion.functions.medium import normalise_medium
from emulsion.operators import mapping
from emulsion.plans import catalogue
from emulsion.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def rules(spark):
    return Tables(spark, data_root("0.01")).medium_rules


def images_of(spark, mediums):
    rows = [("S", str(i), f"https://h.example/{i}.tif", m) for i, m in enumerate(mediums)]
    return spark.createDataFrame(rows, SCHEMAS["images"])


NORMALISED = [
    ("Salt\tprint", "SALT\tPRINT"),            # one inner tab stays
    ("  albumen  print. ", "ALBUMEN PRINT"),    # strip, collapse runs, dot becomes a space
    ("Albúmen print", "ALB MEN PRINT"),    # accented letters become spaces
    ("　Cyanotype　", "CYANOTYPE"),     # ideographic spaces are whitespace
    ("gelatin silver print", "GELATIN SILVER PRINT"),  # a single no-break space stays
    ("platinum  print", "PLATINUM PRINT"),
    ("collodion printing-out paper print", "COLLODION PRINTING OUT PAPER PRINT"),
    ("", ""),
    (None, None),
]


def test_normalise_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in NORMALISED], "medium string")
    got = dict(df.select("medium", normalise_medium("medium").alias("n")).collect())
    for raw, want in NORMALISED:
        assert got[raw] == want, (raw, got[raw], want)


def test_normalise_is_idempotent_on_catalogue(spark):
    root = data_root("0.01")
    df = catalogue.normalise_medium(spark, root)
    again = df.select("normalised", normalise_medium("normalised").alias("twice"))
    assert again.where(~F.col("twice").eqNullSafe(F.col("normalised"))).count() == 0
    ws = "[\t-\r\x1c-\x1f\x85\\p{Z}]"
    assert df.where(F.col("normalised").rlike(f"^{ws}|{ws}$")).count() == 0


CLASSIFIED = [
    ("Albumen print", "ALBUMEN_PRINT"),                          # case folding
    ("  albumen   silver print. ", "ALBUMEN_PRINT"),            # strip and collapse
    ("Albumen silver print, printed ca. 1870", "ALBUMEN_PRINT"),  # the substring rule
    ("Tintype", "AMBROTYPE_TINTYPE_FERROTYPE"),
    ("1 ambrotype", "AMBROTYPE_TINTYPE_FERROTYPE"),              # digits are removed
    ("Carbon", "CARBON_PRINT"),
    ("Cyanotypes.", "CYANOTYPE"),                                # a listed plural
    ("\tDaguerreotype\n", "DAGUERREOTYPE"),                     # stripping more than spaces
    ("Gelatin silver print", "DOP"),
    ("Gelatin silver print on chloro-bromide printing-out paper", "DOP"),
    ("Platinum print", "PLATINOTYPE_PALLADIOTYPE"),
    ("Gelatin silver printing-out paper print", "POP"),          # a hyphen becomes a space
    ("POP", "POP"),
    ("SALTED_PAPER_PRINT", "SALTED_PAPER_PRINT"),                # underscores become spaces
    ("Salt\u00a0 print", "SALTED_PAPER_PRINT"),                  # a whitespace run collapses
    ("Chromolithograph", "REMOVE"),                              # a reject term inside a word
    ("Albumen silver print, printed as inkjet", "REMOVE"),       # rejection comes first
    ("Collodion printing-out paper print", "UNDEFINED"),         # the hyphenated alias never matches
    ("Ferrotype", "UNDEFINED"),
    ("Albumen prints", "UNDEFINED"),                             # an unlisted plural
    ("DOP", "UNDEFINED"),                                        # class names are no aliases of themselves
    ("PLATINOTYPE_PALLADIOTYPE", "UNDEFINED"),
    ("AMBROTYPE_TINTYPE_FERROTYPE", "UNDEFINED"),
    ("dc.format,dc.format", "UNDEFINED"),
    ("Salt\tprint", "UNDEFINED"),                                # a single tab survives
    ("Salt\u00a0print", "UNDEFINED"),                            # a single no-break space survives
    ("Daguerréotype", "UNDEFINED"),                         # an accent splits the word
    ("", "UNDEFINED"),
    ("Bromide print", "DOP"),
    (None, "UNDEFINED"),
]


def test_rule_cases(spark, rules):
    images = images_of(spark, [m for m, _ in CLASSIFIED])
    got = dict((r["medium"], r["class"]) for r in mapping.classify_mediums(images, rules).collect())
    for raw, want in CLASSIFIED:
        assert got[raw] == want, (raw, got[raw], want)


def test_class_counts_sum_to_row_count(spark):
    root = data_root("0.01")
    total = Tables(spark, root).images.count()
    assert catalogue.class_stats(spark, root).agg(F.sum("n")).first()[0] == total
    ranked = catalogue.class_stats_ranked(spark, root).orderBy("rank").collect()
    assert [r["n"] for r in ranked] == sorted(r["n"] for r in ranked)


def test_approximate_counts_are_close(spark):
    root = data_root("0.01")
    images = Tables(spark, root).images
    exact = images.where(F.col("medium").isNotNull()).select(normalise_medium("medium")).distinct().count()
    est = catalogue.approx_distinct_mediums(spark, root).first()["n_distinct"]
    assert abs(est - exact) <= 0.05 * exact
    per_source = {r["source"]: r["n"] for r in images.where(F.col("url").isNotNull())
                  .groupBy("source").agg(F.countDistinct("url").alias("n")).collect()}
    for r in catalogue.approx_distinct_assets(spark, root).collect():
        assert abs(r["n_urls"] - per_source.get(r["source"], 0)) <= 0.05 * max(per_source.get(r["source"], 0), 1)
    total = images.count()
    counts = {r["medium"]: r["n"] for r in images.where(F.col("medium").isNotNull()).groupBy("medium").count()
              .withColumnRenamed("count", "n").collect()}
    top = {r["medium"]: r["n"] for r in catalogue.approx_top_mediums(spark, root).collect()}
    assert {m for m, n in counts.items() if n >= 0.01 * total} <= set(top)
    assert all(counts[m] >= 0.005 * total and abs(n - counts[m]) <= 0.01 * counts[m] for m, n in top.items())


def test_reviews_latest_wins_and_unknown_targets_are_quarantined(spark, rules):
    classes = Tables(spark, data_root("0.01")).classes
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    reviews = spark.createDataFrame([
        (1, "Gelatin silver print", "pop", t0, "ana"),
        (2, "gelatin  silver print.", " cyanotype ", t1, "bo"),    # same text once normalised; later
        (3, "Salt print", "FERROTYPE", t1, "ana"),                 # unknown target: quarantined
        (4, "Tintype", None, t1, "bo"),                            # a retraction
        (5, "Carbon", "DOP", t1, "ana"),                           # tie on time: greatest target wins
        (6, "Carbon", "CYANOTYPE", t1, "bo"),
        (7, None, "DOP", t1, "ana"),                               # no description: never applies
    ], SCHEMAS["medium_overrides"])
    images = images_of(spark, ["Gelatin silver print", "Salt print", "Tintype", "Carbon", "Albumen print"])
    got = {r["old_medium"]: (r["new_medium"], r["origin"])
           for r in mapping.custom_rules(images, rules, reviews, classes).collect()}
    assert got["Gelatin silver print"] == ("CYANOTYPE", "review")
    assert got["Salt print"] == ("SALTED_PAPER_PRINT", "rule")
    assert got["Tintype"] == ("AMBROTYPE_TINTYPE_FERROTYPE", "rule")
    assert got["Carbon"] == ("DOP", "review")
    assert got["Albumen print"] == ("ALBUMEN_PRINT", "rule")
    _, quarantined = mapping.review_decisions(reviews, classes)
    assert [r["review_id"] for r in quarantined.collect()] == [3]


def test_lookup_medium_gives_null_for_unknown_keys(spark, rules):
    images = images_of(spark, ["Albumen print", "Salt print"])
    mediums = mapping.standardise_mediums(images, rules)
    keys = spark.createDataFrame([("S", "0"), ("S", "1"), ("T", "0"), ("S", "00")], "source string, id string")
    got = {(r["source"], r["id"]): r["new_medium"] for r in mapping.lookup_medium(keys, mediums).collect()}
    assert got == {("S", "0"): "ALBUMEN_PRINT", ("S", "1"): "SALTED_PAPER_PRINT", ("T", "0"): None, ("S", "00"): None}


def test_empty_images_give_empty_typed_results(spark, rules):
    empty = spark.createDataFrame([], SCHEMAS["images"])
    out = mapping.standardise_mediums(empty, rules)
    assert out.count() == 0 and out.columns == ["source", "id", "new_medium"]
    assert mapping.scan_images(empty).count() == 0


def test_mediums_table_replace_and_upsert(spark, rules):
    import os

    from emulsion.session import scratch_path
    from emulsion.sources.files import read_upserted, upsert_table

    root = data_root("0.01")
    folder = scratch_path(spark, "t-mediums")
    path = os.path.join(folder, "mediums.parquet")
    first = catalogue.standardise_mediums(spark, root, path)
    assert first.count() == Tables(spark, root).images.count()
    empty = spark.createDataFrame([], SCHEMAS["images"])
    empty_path = os.path.join(folder, "empty.parquet")
    from emulsion.sources.files import save_table
    save_table(mapping.standardise_mediums(empty, rules), empty_path, "replace")
    assert spark.read.parquet(empty_path).count() == 0
    keys = ["source", "id", "medium"]
    table = os.path.join(folder, "keyed.parquet")
    rows1 = [("S", "1", "a", "DOP", "rule"), ("S", "2", "b", "POP", "rule")]
    rows2 = [("S", "2", "b", "CYANOTYPE", "review"), ("T", "1", None, "UNDEFINED", "rule")]
    schema = "source string, id string, medium string, new_medium string, origin string"
    assert upsert_table(spark.createDataFrame(rows1, schema), table, keys) == 1
    assert upsert_table(spark.createDataFrame(rows2, schema), table, keys) == 2
    got = {tuple(r) for r in read_upserted(spark, table, keys).collect()}
    assert got == {("S", "1", "a", "DOP", "rule"), ("S", "2", "b", "CYANOTYPE", "review"),
                   ("T", "1", None, "UNDEFINED", "rule")}


def test_missing_tables_read_as_empty(spark, tmp_path):
    t = Tables(spark, str(tmp_path))
    assert t.action_log.count() == 0 and t.action_log.columns == ["source", "action", "status", "url", "date"]
    assert t.mediums.count() == 0


def test_apply_supplied_mapping(spark, rules):
    images = images_of(spark, ["Albumen print", "Salt print", None])
    proposal = mapping.proposed_mappings(images, rules)
    out = {r["id"]: r["new_medium"] for r in mapping.apply_mapping(images, proposal).collect()}
    assert out == {"0": "ALBUMEN_PRINT", "1": "SALTED_PAPER_PRINT", "2": "UNDEFINED"}
    stale = proposal.where(F.col("old_medium") != "Salt print")
    loose = {r["id"]: r["new_medium"] for r in mapping.apply_mapping(images, stale, strict=False).collect()}
    assert loose["1"] == "UNDEFINED"
    with pytest.raises(Exception, match="no mapping for medium"):
        mapping.apply_mapping(images, stale).collect()


def _python_normalise(text):
    # the rule stated with Python's own Unicode whitespace (re's \s and str.strip)
    import re
    spaced = re.sub(r"[^A-Za-z\s]", " ", text)
    return re.sub(r"\s{2,}", " ", spaced.upper().strip())


# made-up characters: ASCII, digits, punctuation, every kind of Unicode whitespace, letters
# outside ASCII and a zero-width space (not whitespace)
ALPHABET = list("aBcZ09.,-_/()'") + [
    " ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", "\x85", "\xa0", "\u1680", "\u2000", "\u200a",
    "\u2028", "\u2029", "\u202f", "\u205f", "\u3000", "\u00e9", "\u00df", "\u03a9", "\u200b"]


def test_normalise_matches_the_rule_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=4, deadline=None)
    @given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=50, max_size=200))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "medium string")
        got = [r["n"] for r in df.select(normalise_medium("medium").alias("n")).collect()]
        assert got == [_python_normalise(t) for t in texts]

    check()


def test_classification_matches_the_rules_on_random_descriptions(spark, rules):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    table = sorted((r["rule_pos"], r["test"], r["pattern"], r["target"]) for r in rules.collect())

    def python_class(text):
        if text is None:
            return "UNDEFINED"
        norm = _python_normalise(text)
        for _, test, pattern, target in table:
            if (test == "contains" and pattern in norm) or (test == "equals" and norm == pattern):
                return target
        return "UNDEFINED"

    # made-up descriptions assembled from rule words, separators and stray characters
    words = st.sampled_from(["albumen", "Albumen", "silver", "print", "prints", "printed", "salt", "Salt",
                             "inkjet", "carbon", "platinum", "gelatin", "POP", "dop", "tintype", "cyanotype",
                             "chloride", "printing", "out", "paper", "on", "1870", "é"])
    seps = st.sampled_from([" ", "  ", ", ", "-", ".", "\t", " "])
    description = st.one_of(st.none(), st.lists(st.tuples(words, seps), max_size=6).map(
        lambda parts: "".join(w + s for w, s in parts)))

    @settings(max_examples=4, deadline=None)
    @given(st.lists(description, min_size=50, max_size=150))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "medium string")
        got = [r["c"] for r in mapping.classify(df, "medium", rules, "c").collect()]
        assert got == [python_class(t) for t in texts]

    check()
