"""Catalogue mapping jobs: what the harvested images are and how they are labelled.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over the same
tables (registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emulsion.operators import aliases, mapping
from emulsion.plans.sql_parts import classified_cte, norm_sql
from emulsion.session import scratch_path
from emulsion.sources.files import read_upserted, save_table, upsert_table
from emulsion.sources.tables import SCHEMAS, Tables


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    """All harvested image records projected to (source, id, medium)."""
    return mapping.scan_images(Tables(spark, root).images)


SCAN_IMAGES_SQL = "SELECT source, id, medium FROM images"


def distinct_mediums(spark: SparkSession, root: str) -> DataFrame:
    """The distinct raw medium descriptions before any cleaning (null is one value)."""
    return mapping.distinct_mediums(Tables(spark, root).images)


DISTINCT_MEDIUMS_SQL = "SELECT DISTINCT medium FROM images"


def medium_counts(spark: SparkSession, root: str) -> DataFrame:
    """Image rows per raw medium description."""
    return mapping.medium_counts(Tables(spark, root).images)


MEDIUM_COUNTS_SQL = "SELECT medium, count(*)::BIGINT AS n FROM images GROUP BY medium"


def normalise_medium(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw description with the canonical text the rules compare."""
    return mapping.normalised_mediums(Tables(spark, root).images)


NORMALISE_MEDIUM_SQL = f"SELECT medium, {norm_sql('medium')} AS normalised FROM (SELECT DISTINCT medium FROM images)"


def classify_medium(spark: SparkSession, root: str) -> DataFrame:
    """The class of each distinct raw description under the labelling rules."""
    t = Tables(spark, root)
    return mapping.classify_mediums(t.images, t.medium_rules)


CLASSIFY_MEDIUM_SQL = f"WITH {classified_cte('images', 'medium')} SELECT medium, class FROM classified"


def proposed_mappings(spark: SparkSession, root: str) -> DataFrame:
    """The mapping proposal a reviewer checks: (old_medium, new_medium)."""
    t = Tables(spark, root)
    return mapping.proposed_mappings(t.images, t.medium_rules)


PROPOSED_MAPPINGS_SQL = (f"WITH {classified_cte('images', 'medium')} "
                         "SELECT medium AS old_medium, class AS new_medium FROM classified")


def mapped_counts(spark: SparkSession, root: str) -> DataFrame:
    """Image count per raw description with its proposed class."""
    t = Tables(spark, root)
    return mapping.mapped_counts(t.images, t.medium_rules)


MAPPED_COUNTS_SQL = f"""WITH {classified_cte('images', 'medium')},
counts AS (SELECT medium, count(*)::BIGINT AS n FROM images GROUP BY medium)
SELECT c.medium AS old_medium, c.n, k.class AS new_medium
FROM counts c JOIN classified k ON c.medium IS NOT DISTINCT FROM k.medium"""


def class_stats(spark: SparkSession, root: str) -> DataFrame:
    """How many catalogue images there are for each process, REMOVE and UNDEFINED included."""
    t = Tables(spark, root)
    return mapping.class_stats(t.images, t.medium_rules)


CLASS_STATS_SQL = f"""WITH {classified_cte('images', 'medium')}
SELECT k.class AS new_medium, count(*)::BIGINT AS n
FROM images i JOIN classified k ON i.medium IS NOT DISTINCT FROM k.medium
GROUP BY k.class"""


def class_stats_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Class counts with a rank, smallest first, as the review report prints them."""
    t = Tables(spark, root)
    return mapping.class_stats_ranked(t.images, t.medium_rules)


CLASS_STATS_RANKED_SQL = f"""WITH stats AS ({CLASS_STATS_SQL})
SELECT (row_number() OVER (ORDER BY n, new_medium))::INTEGER AS rank, new_medium, n FROM stats"""


def undefined_mediums(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw descriptions no rule matches, with their row counts."""
    t = Tables(spark, root)
    return mapping.undefined_mediums(t.images, t.medium_rules)


UNDEFINED_MEDIUMS_SQL = f"""WITH m AS ({MAPPED_COUNTS_SQL})
SELECT old_medium, n FROM m WHERE new_medium = 'UNDEFINED'"""


def rule_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many images and descriptions each labelling rule matches and decides, to find dead
    and shadowed rules."""
    t = Tables(spark, root)
    return mapping.rule_usage(t.images, t.medium_rules)


RULE_USAGE_SQL = f"""WITH m AS (
  SELECT medium, {norm_sql('medium')} AS norm, n FROM (SELECT medium, count(*) AS n FROM images GROUP BY medium)),
h AS (
  SELECT r.rule_pos, m.n, row_number() OVER (PARTITION BY m.medium ORDER BY r.rule_pos) AS place
  FROM m JOIN medium_rules r
    ON (r.test = 'contains' AND contains(m.norm, r.pattern)) OR (r.test = 'equals' AND m.norm = r.pattern))
SELECT r.rule_pos, r.test, r.pattern, r.target, coalesce(sum(h.n), 0)::BIGINT AS matched,
       coalesce(sum(h.n) FILTER (WHERE place = 1), 0)::BIGINT AS decided,
       count(*) FILTER (WHERE place = 1)::BIGINT AS mediums
FROM medium_rules r LEFT JOIN h ON r.rule_pos = h.rule_pos GROUP BY ALL"""


def allowed_images(spark: SparkSession, root: str) -> DataFrame:
    """Image rows whose class is one of the configured processes, with config_pos."""
    t = Tables(spark, root)
    return mapping.allowed_images(t.images, t.medium_rules, t.classes)


ALLOWED_IMAGES_SQL = f"""WITH {classified_cte('images', 'medium')}
SELECT i.source, i.id, i.url, i.medium, k.class, c.config_pos
FROM images i JOIN classified k ON i.medium IS NOT DISTINCT FROM k.medium
JOIN classes c ON c.class = k.class"""


def standardise_mediums(spark: SparkSession, root: str, mediums_path: str | None = None) -> DataFrame:
    """Classify every image row and replace the mediums table whole with the result
    (an empty catalogue writes an empty typed table).  Returns the table as written.

    ``mediums_path`` defaults to a fresh folder under the session's checkpoint folder."""
    t = Tables(spark, root)
    path = mediums_path or os.path.join(scratch_path(spark, "mediums"), "mediums.parquet")
    save_table(mapping.standardise_mediums(t.images, t.medium_rules), path, "replace")
    return spark.read.schema(SCHEMAS["mediums"]).parquet(path)


STANDARDISE_MEDIUMS_SQL = f"""WITH {classified_cte('images', 'medium')}
SELECT i.source, i.id, k.class AS new_medium
FROM images i JOIN classified k ON i.medium IS NOT DISTINCT FROM k.medium"""


_REVIEWS_CTE = f"""
rv AS (
  SELECT *, {norm_sql('old_medium')} AS norm FROM medium_overrides WHERE old_medium IS NOT NULL),
rv_latest AS (
  SELECT norm, upper(trim(new_medium)) AS target,
         row_number() OVER (PARTITION BY norm ORDER BY reviewed_at DESC, new_medium DESC NULLS LAST,
                            review_id DESC) AS rn
  FROM rv),
rv_ok AS (
  SELECT norm, target FROM rv_latest
  WHERE rn = 1 AND (target IN (SELECT class FROM classes) OR target IN ('REMOVE', 'UNDEFINED')))"""


def custom_rules(spark: SparkSession, root: str) -> DataFrame:
    """The mapping proposal after reviewers' decisions, which beat the built-in rules."""
    t = Tables(spark, root)
    return mapping.custom_rules(t.images, t.medium_rules, t.medium_overrides, t.classes)


CUSTOM_RULES_SQL = f"""WITH {classified_cte('images', 'medium')}, {_REVIEWS_CTE}
SELECT k.medium AS old_medium, coalesce(o.target, k.class) AS new_medium,
       CASE WHEN o.target IS NOT NULL THEN 'review' ELSE 'rule' END AS origin
FROM classified k LEFT JOIN rv_ok o ON k.norm = o.norm"""


MEDIUM_KEYS = ["source", "id", "medium"]


def apply_reviewed_mappings(spark: SparkSession, root: str, mediums_path: str | None = None) -> DataFrame:
    """Reviewers' decisions merged over the rule-based classes, upserted into the keyed
    mediums table by (source, id, medium); returns the table's current rows.  Reviews with
    an unknown target are set aside (``quarantined_reviews``) and leave the rules in force.

    ``mediums_path`` defaults to a fresh folder under the session's checkpoint folder."""
    t = Tables(spark, root)
    path = mediums_path or os.path.join(scratch_path(spark, "reviewed-mediums"), "mediums.parquet")
    merged = mapping.apply_reviewed_mappings(t.images, t.medium_rules, t.medium_overrides, t.classes)
    upsert_table(merged, path, MEDIUM_KEYS)
    return read_upserted(spark, path, MEDIUM_KEYS,
                         "source string, id string, medium string, new_medium string, origin string").select("source", "id", "medium", "new_medium", "origin")


def quarantined_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Winning reviews whose target is not a class, REMOVE or UNDEFINED."""
    t = Tables(spark, root)
    _, bad = mapping.review_decisions(t.medium_overrides, t.classes)
    return bad


APPLY_REVIEWED_MAPPINGS_SQL = f"""WITH cr AS ({CUSTOM_RULES_SQL}),
keys AS (SELECT DISTINCT source, id, medium FROM images)
SELECT k.source, k.id, k.medium, cr.new_medium, cr.origin
FROM keys k JOIN cr ON k.medium IS NOT DISTINCT FROM cr.old_medium"""


def lookup_medium(spark: SparkSession, root: str) -> DataFrame:
    """The stored class of every (source, id) key of the catalogue, from the mediums table
    the standardisation step writes (derived here from the images and rules)."""
    t = Tables(spark, root)
    mediums = mapping.standardise_mediums(t.images, t.medium_rules)
    keys = t.images.select("source", "id").distinct()
    return mapping.lookup_medium(keys, mediums)


LOOKUP_MEDIUM_SQL = f"""WITH {classified_cte('images', 'medium')},
m AS (SELECT i.source, i.id, min(k.class) AS new_medium
      FROM images i JOIN classified k ON i.medium IS NOT DISTINCT FROM k.medium GROUP BY i.source, i.id)
SELECT keys.source, keys.id, m.new_medium
FROM (SELECT DISTINCT source, id FROM images) keys LEFT JOIN m ON keys.source = m.source AND keys.id = m.id"""


def id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue IDs used by more than one source."""
    return mapping.id_collisions(Tables(spark, root).images)


ID_COLLISIONS_SQL = """SELECT id, list_sort(list(DISTINCT source)) AS sources, count(*)::BIGINT AS n_rows
FROM images GROUP BY id HAVING count(DISTINCT source) >= 2"""


def image_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Items harvested more than once with differing asset URL or medium."""
    return mapping.image_key_conflicts(Tables(spark, root).images)


IMAGE_KEY_CONFLICTS_SQL = """WITH v AS (SELECT source, id, url, medium, count(*) AS c FROM images GROUP BY ALL)
SELECT source, id, count(*)::BIGINT AS variants, sum(c)::BIGINT AS n_rows
FROM v GROUP BY source, id HAVING count(*) >= 2"""


def approx_distinct_mediums(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct normalised medium descriptions."""
    return mapping.approx_distinct_mediums(Tables(spark, root).images)


def approx_top_mediums(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent raw descriptions (at least 0.75% of rows) with their counts."""
    return mapping.approx_top_mediums(Tables(spark, root).images)


def approx_distinct_assets(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct asset URLs per source."""
    return mapping.approx_distinct_assets(Tables(spark, root).images)


def review_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per class after reviews: catalogue keys (source, id, medium), how many take their
    class from a reviewer, and that share."""
    t = Tables(spark, root)
    merged = mapping.apply_reviewed_mappings(t.images, t.medium_rules, t.medium_overrides, t.classes)
    return (merged.groupBy("new_medium")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("origin") == "review").alias("from_review"))
            .select("new_medium", "n", "from_review", (F.col("from_review") / F.col("n")).alias("review_share")))


REVIEW_COVERAGE_SQL = f"""WITH a AS ({APPLY_REVIEWED_MAPPINGS_SQL})
SELECT new_medium, count(*)::BIGINT AS n, count(*) FILTER (WHERE origin = 'review')::BIGINT AS from_review,
       count(*) FILTER (WHERE origin = 'review') / count(*) AS review_share
FROM a GROUP BY new_medium"""


def suggest_aliases(spark: SparkSession, root: str) -> DataFrame:
    """For each description that no rule or reviewer has decided, the most similar decided one
    and its class."""
    t = Tables(spark, root)
    return aliases.suggest_aliases(t.images, t.medium_rules, t.medium_overrides, t.classes)


SUGGEST_ALIASES_SQL = f"""WITH {classified_cte('images', 'medium')}, {_REVIEWS_CTE},
undecided AS (SELECT k.norm AS medium, count(*) AS n
  FROM images i JOIN classified k ON i.medium IS NOT DISTINCT FROM k.medium LEFT JOIN rv_ok o ON k.norm = o.norm
  WHERE o.target IS NULL AND k.class = 'UNDEFINED' AND length(k.norm) >= 3 GROUP BY k.norm),
given AS (SELECT norm AS alias, target, 0 AS turn, 0 AS place FROM rv_ok
  UNION ALL SELECT {norm_sql('pattern')}, target, 1, rule_pos FROM medium_rules WHERE test = 'equals'),
decided AS (SELECT alias, arg_min(target, (turn, place)) AS target FROM given WHERE length(alias) >= 3
  GROUP BY alias HAVING arg_min(target, (turn, place)) <> 'UNDEFINED'),
a AS (SELECT *, list_distinct(list_transform(range(1, length(medium) - 1), lambda i: substring(medium, i, 3))) AS g FROM undecided),
b AS (SELECT *, list_distinct(list_transform(range(1, length(alias) - 1), lambda i: substring(alias, i, 3))) AS h FROM decided),
pairs AS (SELECT medium, n, alias, target, len(list_intersect(g, h)) AS shared, len(g) + len(h) - len(list_intersect(g, h)) AS every FROM a, b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY medium ORDER BY shared / every DESC, alias) AS rn FROM pairs WHERE 5 * shared >= 2 * every)
SELECT medium, n, alias, target, shared / every AS similarity FROM ranked WHERE rn = 1"""
