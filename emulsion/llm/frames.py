"""What the corpus operators share: the word pattern, written steps, whole rows and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.session import scratch_path

# Blank characters (space, tab, line feed, vertical tab, form feed, carriage return) and
# a word: a run of anything else.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder and read back, so that a
    lost executor costs one step and nothing before it runs twice."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, out of the way of columns an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def unit_hash(*cols, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) for each combination of values."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def stratified_sample(rows: DataFrame, stratum: str, key: str, size: int, seed: int = 0) -> DataFrame:
    """About ``size`` rows of each value of ``stratum`` (all of a smaller one), picked by a
    hash of ``key``, so that a rerun picks the same rows."""
    counts = rows.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("_rows"))
    return (rows.join(counts, F.col(stratum).eqNullSafe(F.col("_stratum")))
            .where(unit_hash(F.col(key), seed=seed) * F.col("_rows") < size)
            .drop("_stratum", "_rows"))


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows``, written as a table, with the place ``i`` of each in its group, from 0 by ``order``, and the
    group's number of rows ``of``.  Rows are sorted over all tasks, and a group that spans several continues its
    numbers, so no task holds a whole group.  ``group`` must not be null."""
    part = F.shiftright("_at", 33)  # the number that Spark gives a row starts with its partition
    sort = [group, *order]
    rows = stored(rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("_at", F.monotonically_increasing_id()), name)
    runs = rows.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.expr(f"coalesce(sum(n) OVER (PARTITION BY {group} ORDER BY _part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    runs = runs.select(group, "_part", (before - F.col("first")).alias("_shift"), F.expr(f"sum(n) OVER (PARTITION BY {group})").alias("of"))
    return rows.withColumn("_part", part).join(runs, [group, "_part"]).withColumn("i", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
