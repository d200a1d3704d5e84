"""Download planning: which assets are pending, who owns a shared URL and the per-run quota.

Skew: a single placeholder asset URL can be shared by a large share of all records.
Everything keyed by URL is therefore aggregated to one row per URL (partial aggregation
collapses the hot URL map-side) *before* it meets the action log, so the anti join sees
one row per key on both sides.  Per-record outputs use a plain anti join; adaptive
execution splits a skewed URL partition on the record side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emulsion.functions.urls import asset_path, safe_key
from emulsion.operators.mapping import allowed_images
from emulsion.session import scratch_path
from emulsion.sources.fetch import asset_fault

DEFAULT_QUOTA = 250


def attempted_urls(log: DataFrame, action: str = "download") -> DataFrame:
    """Distinct URLs the log records for ``action`` (any status); null URLs block nothing."""
    return log.where((F.col("action") == action) & F.col("url").isNotNull()).select("url").distinct()


def retryable_urls(log: DataFrame, action: str = "download") -> DataFrame:
    """URLs whose every ``action`` attempt failed (no SUCCESS row)."""
    return (log.where((F.col("action") == action) & F.col("url").isNotNull())
            .groupBy("url").agg(F.count_if(F.col("status") == "SUCCESS").alias("ok"))
            .where(F.col("ok") == 0).select("url"))


def blocking_urls(log: DataFrame, retry_failed: bool = False) -> DataFrame:
    """URLs that are not pending: all attempted ones, or only succeeded ones with retries."""
    done = attempted_urls(log)
    if retry_failed:
        done = done.join(retryable_urls(log), "url", "left_anti")
    return done


def pending_downloads(images: DataFrame, log: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Distinct (source, id, url) with a URL and no download attempt in the log."""
    records = images.where(F.col("url").isNotNull()).select("source", "id", "url").distinct()
    return records.join(blocking_urls(log, retry_failed), "url", "left_anti").select("source", "id", "url")


def classed_images(images: DataFrame, rules: DataFrame, classes: DataFrame,
                   mediums: DataFrame | None = None, keys: tuple[str, ...] = ("source", "id")) -> DataFrame:
    """Image rows with a URL and a configured class, with config_pos.

    By default each row is classed by its own medium under the rules.  With a stored
    ``mediums`` table (as standardisation or reviewed mappings write it) the class comes
    from that table instead, joined on ``keys``; ``keys=("id",)`` joins on the catalogue ID
    alone, which lets records of another source lend their class.
    """
    with_url = images.where(F.col("url").isNotNull())
    if mediums is None:
        return allowed_images(with_url, rules, classes)
    stored = mediums.select(*keys, F.col("new_medium").alias("class")).distinct()
    allowed = stored.join(classes.select("class", F.col("config_pos").cast("int")), "class")
    return with_url.join(allowed, list(keys)).select(with_url["source"], "id", "url", "medium", "class", "config_pos")


def pending_by_class(images: DataFrame, log: DataFrame, rules: DataFrame, classes: DataFrame,
                     retry_failed: bool = False, mediums: DataFrame | None = None,
                     keys: tuple[str, ...] = ("source", "id")) -> DataFrame:
    """Pending records of configured classes, each classed by its own medium (or by a
    stored mediums table, see ``classed_images``)."""
    allowed = classed_images(images, rules, classes, mediums, keys)
    records = allowed.select("class", "source", "id", "url").distinct()
    return records.join(blocking_urls(log, retry_failed), "url", "left_anti").select("class", "source", "id", "url")


def url_owners(allowed: DataFrame) -> DataFrame:
    """One owner per URL: smallest config_pos, then source, then id; with sharer count.

    ``allowed`` has (class, config_pos, source, id, url).  The first aggregation (per URL
    and key) spreads a hot URL over many tasks; the second sees at most one row per map
    task and key.
    """
    per_key = (allowed.where(F.col("url").isNotNull())
               .groupBy("url", "source", "id")
               .agg(F.min(F.struct("config_pos", "class")).alias("best")))
    return (per_key.groupBy("url")
            .agg(F.min(F.struct(F.col("best.config_pos").alias("config_pos"), "source", "id",
                                F.col("best.class").alias("class"))).alias("o"),
                 F.count(F.lit(1)).alias("sharers"))
            .select("url", F.col("o.class").alias("class"), F.col("o.config_pos").alias("config_pos"),
                    F.col("o.source").alias("source"), F.col("o.id").alias("id"), "sharers"))


def distinct_assets(images: DataFrame, log: DataFrame, rules: DataFrame, classes: DataFrame,
                    retry_failed: bool = False, mediums: DataFrame | None = None,
                    keys: tuple[str, ...] = ("source", "id")) -> DataFrame:
    """One owner per pending asset URL among allowed classes, with the sharer count."""
    allowed = classed_images(images, rules, classes, mediums, keys)
    owners = url_owners(allowed)
    return owners.join(blocking_urls(log, retry_failed), "url", "left_anti")


QUOTA_BUCKETS = 64


def download_quota(owners: DataFrame, n: int = DEFAULT_QUOTA, buckets: int = QUOTA_BUCKETS) -> DataFrame:
    """At most ``n`` owners per class, ranked by (source, id, url).

    There are only a handful of classes, and one of them may hold most rows, so ranking a
    whole class in one window would put it in one task.  Owners are first ranked within
    (class, hash bucket of the URL) and cut at ``n``: a class's first ``n`` owners are
    among its buckets' first ``n``, so the cut is exact.  The per-class ranking then sees
    at most ``buckets * n`` rows per class.  Both windows also get Spark's partial group
    limit before their shuffle when ``n`` is below spark.sql.optimizer.windowGroupLimitThreshold.
    """
    order = ("source", "id", "url")
    bucketed = owners.withColumn("__b", F.pmod(F.xxhash64("url"), F.lit(buckets)))
    inner = Window.partitionBy("class", "__b").orderBy(*order)
    head = (bucketed.withColumn("__r", F.row_number().over(inner)).where(F.col("__r") <= n)
            .drop("__b", "__r"))
    outer = Window.partitionBy("class").orderBy(*order)
    return head.withColumn("rank", F.row_number().over(outer).cast("int")).where(F.col("rank") <= n)


def ranked_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with the ``rank`` of each in its ``group`` by ``order``.

    One group may hold most rows, so no window covers a whole group.  The rows are written
    in range partitions; a rank is the place within the partition plus the group's rows in
    earlier partitions.
    """
    path = scratch_path(rows.sparkSession, "ordered-rows")
    parts = rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id())
    parts.write.parquet(path)
    rows = rows.sparkSession.read.schema(parts.schema).parquet(path)
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (rows.withColumn("place", place).join(offsets, [group, "part"])
            .withColumn("rank", F.col("before") + F.col("place")).drop("part", "place", "before"))


def rank_owners(owners: DataFrame) -> DataFrame:
    """Every owner with its ``rank`` in its class by (source, id, url)."""
    return ranked_rows(owners, "class", ["source", "id", "url"]).withColumn("rank", F.col("rank").cast("int"))


def audit_downloads(log: DataFrame, fetches: DataFrame) -> DataFrame:
    """URLs logged as downloaded whose stored fetches are all unusable, with the latest fetch
    and its fault.  Bodies are judged where they are read and never shuffled."""
    believed = log.where((F.col("action") == "download") & (F.col("status") == "SUCCESS")).select("url")
    seen = fetches.select("url", "fetched_at", "http_status", "error", asset_fault().alias("reason"))
    latest = seen.groupBy("url").agg(F.max(F.struct("fetched_at", "http_status", "error", "reason")).alias("f"),
                                     F.count_if(F.col("reason").isNull()).alias("usable"))
    return latest.where(F.col("usable") == 0).join(believed, "url", "left_semi").select("url", "f.*")


def asset_paths(allowed: DataFrame) -> DataFrame:
    """Relative file path of every distinct allowed (source, id, url, class)."""
    rows = allowed.where(F.col("url").isNotNull()).select("source", "id", "url", "class").distinct()
    return rows.select("source", "id", "url", "class",
                       asset_path("class", "source", "id", "url").alias("path"),
                       (safe_key("source") & safe_key("id")).alias("valid"))


def plan_downloads(images: DataFrame, log: DataFrame, rules: DataFrame, classes: DataFrame,
                   n: int = DEFAULT_QUOTA, retry_failed: bool = False, mediums: DataFrame | None = None,
                   keys: tuple[str, ...] = ("source", "id")) -> tuple[DataFrame, DataFrame]:
    """The manifest of one run and the rejected owners.

    Owners whose source or id holds a path separator are rejected before ranking, so they
    never take a place in the quota.  Returns (manifest, rejected).
    """
    owners = distinct_assets(images, log, rules, classes, retry_failed, mediums, keys)
    ok = safe_key("source") & safe_key("id")
    rejected = owners.where(~ok).select("url", "class", "source", "id", F.lit("path_separator").alias("reason"))
    ranked = download_quota(owners.where(ok), n)
    manifest = ranked.select("class", "rank", "source", "id", "url",
                             asset_path("class", "source", "id", "url").alias("path"))
    return manifest, rejected


def next_download(pending: DataFrame) -> DataFrame:
    """The single smallest pending (source, id, url), or no row (a global min, no sort)."""
    best = pending.agg(F.min(F.struct("source", "id", "url")).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.source", "b.id", "b.url")


def download_summary(images: DataFrame, log: DataFrame, rules: DataFrame, classes: DataFrame,
                     n: int = DEFAULT_QUOTA) -> DataFrame:
    """Attempts, successes, failures and distinct URLs per class, zeros included.

    The log is reduced to one row per URL before it is joined to the URL owners.
    """
    allowed = allowed_images(images.where(F.col("url").isNotNull()), rules, classes)
    owners = url_owners(allowed).select("url", "class")
    per_url = (log.where((F.col("action") == "download") & F.col("url").isNotNull())
               .groupBy("url")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.count_if(F.col("status") == "SUCCESS").alias("successes"),
                    F.count_if(F.col("status") == "FAILURE").alias("failures")))
    per_class = (per_url.join(owners, "url").groupBy("class")
                 .agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"),
                      F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("distinct_urls")))
    out = classes.select("class").join(per_class, "class", "left")
    out = out.select("class", *[_zero(c) for c in ("attempts", "successes", "failures", "distinct_urls")])
    return out.withColumn("reached", F.col("distinct_urls") >= F.lit(n))


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
