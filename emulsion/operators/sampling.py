"""Seeded, partitioning-independent ordering of rows, exact and without a global sort.

``hash_positions`` gives every row its 0-based position in the order of a seeded 64-bit
hash of its key (ties broken by the key), optionally within groups.  Rows are placed in
2^bits buckets by the top bits of the hash; only the per-bucket counts (at most
2^bits rows per group) are ranked in one place, and each bucket is then sorted on its own.
No task ever holds more than one bucket, whatever the data size, and every split, shuffle
or balance built on it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: str) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def hash_positions(df: DataFrame, key: str, seed: int, group_cols: tuple[str, ...] = (),
                   bits: int = 16, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``pos`` (0-based rank by seeded hash within the groups) and ``group_n``.

    ``extra`` columns also feed the hash (for example an epoch).
    """
    groups = list(group_cols)
    h = seeded_hash(seed, key, *extra)
    keyed = df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), 64 - bits))
    counts = keyed.groupBy(*groups, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*groups).orderBy("__b") if groups else Window.orderBy("__b")
    offsets = counts.select(*groups, "__b",
                            (F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
                            F.sum("__c").over(Window.partitionBy(*groups) if groups else Window.partitionBy())
                            .alias("group_n"))
    offsets = offsets.withColumn("__off", F.coalesce("__off", F.lit(0)))
    inner = Window.partitionBy(*groups, "__b").orderBy("__h", key)
    ranked = keyed.withColumn("__r", F.row_number().over(inner) - 1)
    # the bucket table has at most 2^bits rows per group
    joined = ranked.join(F.broadcast(offsets), [*groups, "__b"]) if not groups else ranked.join(offsets, [*groups, "__b"])
    return joined.withColumn("pos", (F.col("__off") + F.col("__r")).cast("long")).drop("__h", "__b", "__r", "__off")


def exact_split(df: DataFrame, key: str, seed: int, share: float, bits: int = 16) -> DataFrame:
    """Mark exactly round(share * n) rows as held out (``held_out`` true), chosen by seeded hash."""
    pos = hash_positions(df, key, seed, bits=bits)
    target = F.round(F.col("group_n") * F.lit(share))
    return pos.withColumn("held_out", F.col("pos") < target).drop("pos", "group_n")


def batches(df: DataFrame, key: str, seed: int, batch_size: int = 32, bits: int = 16) -> DataFrame:
    """Seeded shuffle cut into batches: every batch holds ``batch_size`` rows but the last."""
    pos = hash_positions(df, key, seed, bits=bits)
    return pos.withColumn("batch", F.floor(F.col("pos") / batch_size).cast("int")).drop("pos", "group_n")


def balanced_sample(df: DataFrame, key: str, label: str, seed: int, bits: int = 16) -> DataFrame:
    """Exactly m rows of every label, m being the smallest label count; chosen by seeded hash."""
    pos = hash_positions(df, key, seed, group_cols=(label,), bits=bits)
    m = df.groupBy(label).count().select(F.min("count")).scalar()
    return pos.where(F.col("pos") < m).drop("pos", "group_n")


def balanced_split(df: DataFrame, key: str, label: str, seed: int, share: float) -> DataFrame:
    """As many rows of every label as the rarest one has, of all of which exactly round(share * n) are
    ``held_out``, spread evenly over the labels.  ``df`` is read twice, so it should be a written table."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    least = min(counts.values(), default=0)
    each, over = divmod(round(share * least * len(counts)), max(len(counts), 1))
    quotas = [(name, each + (i < over)) for i, name in enumerate(sorted(counts))]
    quotas = df.sparkSession.createDataFrame(quotas, f"{label} string, quota long")
    rows = hash_positions(df, key, seed, group_cols=(label,)).where(F.col("pos") < least).join(quotas, label)
    return rows.withColumn("held_out", F.col("pos") < F.col("quota")).drop("pos", "group_n", "quota")
