"""Medium standardisation: from raw catalogue descriptions to the nine process classes.

Rules run once per distinct description; outputs per image row join the result back.
Counts are aggregated before classification so only the distinct descriptions are
classified and hot descriptions collapse in the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emulsion.functions.medium import (REMOVE, UNDEFINED, class_position, classify, matching_rules, normalise_medium,
                                       rule_list)


def scan_images(images: DataFrame) -> DataFrame:
    """All image records projected to the columns the mapping step uses."""
    return images.select("source", "id", "medium")


def distinct_mediums(images: DataFrame) -> DataFrame:
    return images.select("medium").distinct()


def medium_counts(images: DataFrame) -> DataFrame:
    """Image rows per raw description (null is one group)."""
    return images.groupBy("medium").agg(F.count(F.lit(1)).alias("n"))


def normalised_mediums(images: DataFrame) -> DataFrame:
    return distinct_mediums(images).withColumn("normalised", normalise_medium("medium"))


def classify_mediums(images: DataFrame, rules: DataFrame) -> DataFrame:
    """(medium, class) for every distinct raw description."""
    return classify(distinct_mediums(images), "medium", rules, "class")


def proposed_mappings(images: DataFrame, rules: DataFrame) -> DataFrame:
    """The mapping proposal a reviewer checks: (old_medium, new_medium)."""
    return classify_mediums(images, rules).select(F.col("medium").alias("old_medium"),
                                                  F.col("class").alias("new_medium"))


def mapped_counts(images: DataFrame, rules: DataFrame) -> DataFrame:
    """Row count per raw description with its proposed class; classified after counting."""
    counted = medium_counts(images)
    return classify(counted, "medium", rules, "new_medium").select(
        F.col("medium").alias("old_medium"), "n", "new_medium")


def class_stats(images: DataFrame, rules: DataFrame) -> DataFrame:
    """Image rows per class, REMOVE and UNDEFINED included; empty classes are absent."""
    return (mapped_counts(images, rules).groupBy("new_medium")
            .agg(F.sum("n").cast("bigint").alias("n")))


def class_stats_ranked(images: DataFrame, rules: DataFrame) -> DataFrame:
    """Class counts ranked smallest first (ties by class name).

    The ranking window has no partition key, but its input holds one row per rule target
    plus UNDEFINED, so the single-partition step is bounded by the rule table.
    """
    w = Window.orderBy(F.col("n").asc(), F.col("new_medium").asc())
    return (class_stats(images, rules).withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "new_medium", "n"))


def undefined_mediums(images: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct descriptions that no rule matches, with their row counts.

    The filter asks for the count too: on the class alone, Spark would move it below the
    grouping and run the rules on every image row."""
    return (mapped_counts(images, rules).where(F.when(F.col("n") > 0, F.col("new_medium")) == UNDEFINED)
            .select("old_medium", "n"))


def rule_usage(images: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: image rows it matches, image rows it decides as the first match, and the
    distinct descriptions among those; zeros for a rule that matches nothing."""
    counted = medium_counts(images).withColumns({"norm": normalise_medium("medium"), "ordered": rule_list(rules)})
    hits = counted.select("n", F.posexplode(matching_rules(F.col("norm"), F.col("ordered"))).alias("place", "rule"))
    used = hits.groupBy(F.col("rule.rule_pos").alias("rule_pos")).agg(
        F.sum("n").alias("matched"), F.sum(F.when(F.col("place") == 0, F.col("n"))).alias("decided"),
        F.count_if(F.col("place") == 0).alias("mediums"))
    zero = F.lit(0).cast("bigint")
    return rules.join(used, "rule_pos", "left").select(
        "rule_pos", "test", "pattern", "target", *[F.coalesce(c, zero).alias(c) for c in ("matched", "decided", "mediums")])


def with_class(images: DataFrame, rules: DataFrame, out_col: str) -> DataFrame:
    """Every image row with the class of its description.

    Each distinct description is classified once and joined back; adaptive execution splits
    a hot description on the image side.
    """
    found = classify(distinct_mediums(images), "medium", rules, out_col).withColumnRenamed("medium", "__medium")
    return images.join(found, F.col("medium").eqNullSafe(F.col("__medium"))).drop("__medium")


def allowed_images(images: DataFrame, rules: DataFrame, classes: DataFrame) -> DataFrame:
    """Image rows whose rule-based class is a configured class, with its config_pos."""
    found = classify(distinct_mediums(images), "medium", rules, "class").withColumnRenamed("medium", "__medium")
    allowed = found.join(classes.select("class", F.col("config_pos").cast("int")), "class")
    return (images.join(allowed, F.col("medium").eqNullSafe(F.col("__medium")))
            .select("source", "id", "url", "medium", "class", "config_pos"))


def standardise_mediums(images: DataFrame, rules: DataFrame) -> DataFrame:
    """The mediums table: one (source, id, new_medium) per image row, repeats included."""
    return with_class(images, rules, "new_medium").select("source", "id", "new_medium")


# ----------------------------------------------------------------------------------------
# Reviewers' decisions


def review_decisions(overrides: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The winning review per normalised description, and the quarantined winners.

    Per normalised old_medium the latest reviewed_at wins, ties going to the greatest
    new_medium.  A winner whose trimmed, upper-cased target is not a class, REMOVE or
    UNDEFINED is quarantined; a null target is a retraction.  Both leave the rules in force.
    Returns (applicable: norm, target, review_id; quarantined: review_id, old_medium,
    new_medium, reason).
    """
    reviews = (overrides.where(F.col("old_medium").isNotNull())
               .withColumn("norm", normalise_medium("old_medium")))
    latest = (reviews.groupBy("norm")
              .agg(F.max(F.struct("reviewed_at", "new_medium", "review_id", "old_medium")).alias("w"))
              .select("norm", "w.*"))
    latest = latest.withColumn("target", F.upper(F.trim(F.col("new_medium"))))
    ok = F.col("target").isin(REMOVE, UNDEFINED) | class_position(F.col("target"), classes).isNotNull()
    applicable = latest.where(ok).select("norm", "target", "review_id")
    quarantined = (latest.where(F.col("new_medium").isNotNull() & ~ok)
                   .select("review_id", "old_medium", "new_medium", F.lit("unknown_target").alias("reason")))
    return applicable, quarantined


def custom_rules(images: DataFrame, rules: DataFrame, overrides: DataFrame, classes: DataFrame) -> DataFrame:
    """The proposal after reviews: a review target beats the built-in rules."""
    applicable, _ = review_decisions(overrides, classes)
    proposal = classify(distinct_mediums(images), "medium", rules, "rule_class", keep_normalised="norm")
    merged = proposal.join(applicable, "norm", "left")
    return merged.select(
        F.col("medium").alias("old_medium"),
        F.coalesce(F.col("target"), F.col("rule_class")).alias("new_medium"),
        F.when(F.col("target").isNotNull(), F.lit("review")).otherwise(F.lit("rule")).alias("origin"))


def apply_reviewed_mappings(images: DataFrame, rules: DataFrame, overrides: DataFrame,
                            classes: DataFrame) -> DataFrame:
    """One (source, id, medium, new_medium, origin) per distinct image key and medium.

    The mapping is computed once per distinct description and joined back on the raw
    text; adaptive execution splits a hot description on the image side.
    """
    mapping = custom_rules(images, rules, overrides, classes)
    keys = images.select("source", "id", "medium").distinct()
    return (keys.join(mapping, keys["medium"].eqNullSafe(mapping["old_medium"]), "left")
            .select("source", "id", "medium", "new_medium", "origin"))


def apply_mapping(images: DataFrame, mapping_table: DataFrame, strict: bool = True) -> DataFrame:
    """The mediums table from a supplied (old_medium, new_medium) mapping, such as a reviewed
    proposal: one (source, id, new_medium) per image row, descriptions matched exactly
    (null matches null).  A description the mapping lacks fails the job when ``strict``,
    since the mapping is out of date; otherwise it becomes UNDEFINED.  The mapping holds one
    row per distinct description, so the join is partitioned, never collected.
    """
    m = mapping_table.select(F.col("old_medium"), F.col("new_medium").alias("__new"), F.lit(True).alias("__hit"))
    joined = images.join(m, images["medium"].eqNullSafe(m["old_medium"]), "left")
    missing = F.concat(F.lit("no mapping for medium: "), F.coalesce(F.col("medium"), F.lit("<null>")))
    fallback = F.raise_error(missing).cast("string") if strict else F.lit(UNDEFINED)
    value = F.when(F.col("__hit").isNull(), fallback).otherwise(F.col("__new"))
    return joined.select("source", "id", value.alias("new_medium"))


def lookup_medium(keys: DataFrame, mediums: DataFrame) -> DataFrame:
    """The stored class of each (source, id) key: the smallest stored class, or null."""
    stored = mediums.groupBy("source", "id").agg(F.min("new_medium").alias("new_medium"))
    return keys.select("source", "id").join(stored, ["source", "id"], "left")


# ----------------------------------------------------------------------------------------
# Catalogue quality reports


def id_collisions(images: DataFrame) -> DataFrame:
    """Catalogue IDs held by two or more sources (IDs compared as text)."""
    per_source = images.groupBy("id", "source").agg(F.count(F.lit(1)).alias("c"))
    return (per_source.groupBy("id")
            .agg(F.array_sort(F.collect_list("source")).alias("sources"), F.sum("c").cast("bigint").alias("n_rows"))
            .where(F.size("sources") >= 2))


def image_key_conflicts(images: DataFrame) -> DataFrame:
    """(source, id) keys harvested with two or more distinct (url, medium) pairs."""
    variants = images.groupBy("source", "id", "url", "medium").agg(F.count(F.lit(1)).alias("c"))
    return (variants.groupBy("source", "id")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("c").cast("bigint").alias("n_rows"))
            .where(F.col("variants") >= 2))


def approx_distinct_mediums(images: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct normalised descriptions (nulls not counted).

    One pass: every task cleans its rows into a sketch, and only the sketches are merged.
    """
    return images.select(F.approx_count_distinct(normalise_medium("medium"), rsd).cast("bigint").alias("n_distinct"))


def approx_distinct_assets(images: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null asset URLs per source."""
    return images.groupBy("source").agg(F.approx_count_distinct("url", rsd).cast("bigint").alias("n_urls"))


def approx_top_mediums(images: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Frequent raw descriptions with their counts.

    A frequent-items sketch tracks 65,536 descriptions, so its counts are off by less than
    0.01% of all rows.  At most ``1 / min_share`` descriptions can pass the cut.
    """
    k = int(1 / min_share) + 1
    top = images.select(F.expr(f"approx_top_k(medium, {k}, 65536) FILTER (WHERE medium IS NOT NULL)").alias("top"),
                        F.count(F.lit(1)).alias("total"))
    return (top.select("total", F.inline("top").alias("medium", "n")).where(F.col("n") >= F.col("total") * min_share)
            .select("medium", F.col("n").cast("bigint").alias("n")))
