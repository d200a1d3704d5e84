"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source starts with the same fractional number of copies.  Two documents
with a fractional part meet, and a random amount of words moves from one to the other until
one of them has a whole number of copies; the other meets the next document.  Each meeting
keeps the expected copies of both and the words of the pair, so a source ends within one
document of its target.  Meetings run in small blocks in parallel, longest documents first,
so that short ones settle the rest; the one unfinished document of each block goes on to the
next level of a reduction tree.

A null source is a source of its own.  Rows that repeat a ``doc_id``, or have none, are told apart by
a number, so they spread over the blocks like all others.  Documents without words have no share in the mix and
get the whole part of their copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emulsion.llm.frames import WORD, numbered, stored, unit_hash, whole_row

BLOCK = 200

# How two documents meet: ``a`` is held from earlier meetings, ``b`` is next.  ``mass`` is the
# words a document would get on average from its fractional copy.  With these odds the move
# up or down leaves both expectations unchanged.  The finished document is appended to
# ``done`` and the other is held.
MEET = """
aggregate(
  slice(units, 2, size(units)),
  named_struct('held', units[0], 'done', CAST(array() AS ARRAY<STRUCT<doc_id: {id}, size: BIGINT, up: INT>>)),
  (acc, b) -> CASE
    WHEN pmod(xxhash64({seed}, acc.held.doc_id, b.doc_id), 1073741824) / 1073741824D
         * (least(acc.held.size - acc.held.mass, b.mass) + least(acc.held.mass, b.size - b.mass))
         < least(acc.held.mass, b.size - b.mass)
    THEN CASE WHEN acc.held.size - acc.held.mass <= b.mass
      THEN named_struct('held', named_struct('doc_id', b.doc_id, 'size', b.size, 'mass', b.mass - (acc.held.size - acc.held.mass)),
        'done', concat(acc.done, array(named_struct('doc_id', acc.held.doc_id, 'size', acc.held.size, 'up', 1))))
      ELSE named_struct('held', named_struct('doc_id', acc.held.doc_id, 'size', acc.held.size, 'mass', acc.held.mass + b.mass),
        'done', concat(acc.done, array(named_struct('doc_id', b.doc_id, 'size', b.size, 'up', 0)))) END
    ELSE CASE WHEN acc.held.mass <= b.size - b.mass
      THEN named_struct('held', named_struct('doc_id', b.doc_id, 'size', b.size, 'mass', b.mass + acc.held.mass),
        'done', concat(acc.done, array(named_struct('doc_id', acc.held.doc_id, 'size', acc.held.size, 'up', 0))))
      ELSE named_struct('held', named_struct('doc_id', acc.held.doc_id, 'size', acc.held.size, 'mass', acc.held.mass - (b.size - b.mass)),
        'done', concat(acc.done, array(named_struct('doc_id', b.doc_id, 'size', b.size, 'up', 1)))) END
  END)"""


def cyclic_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``(source, weight)``: the sources in code point order, null last, weigh ``weights`` in
    turn.  One row per source is ranked, never the documents."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    return docs.select("source").distinct().select("source", pick.alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words divided by weight.  No source
    gets more than ``most`` times its size; what it leaves is divided again among the rest.

    In order of size over weight, the sources that reach their limit come first, so the level
    the others share is found from running sums over the sources."""
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
               .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    every = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(every) * F.lit(float(share))
              - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = sources.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    shared = F.max(fits).over(every)
    return levels.withColumn("shared", shared).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target"))


def _round(units: DataFrame, seed: int) -> DataFrame:
    """Give every unit ``(source, doc_id, size, mass)`` a whole result: ``up`` is 1 or 0."""
    id_type = units.schema["doc_id"].dataType.simpleString()
    largest = units.groupBy("source").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    finished, level = [], 0
    while largest > 1:
        counts = units.groupBy(F.col("source").alias("named")).agg(F.count(F.lit(1)).alias("n"))
        block = F.floor(unit_hash("doc_id", seed=seed + level) * F.ceil(F.col("n") / BLOCK))
        unit = F.struct((-F.col("size")).alias("turn"), F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size", "mass")
        met = (units.join(counts, F.col("source").eqNullSafe(F.col("named")))
               .groupBy("source", block.alias("block")).agg(F.array_sort(F.collect_list(unit)).alias("turns"))
               .select("source", F.expr("transform(turns, t -> struct(t.doc_id, t.size, t.mass))").alias("units"))
               .select("source", F.expr(MEET.format(id=id_type, seed=seed)).alias("end")))
        met = stored(met, "rounding")
        finished.append(met.select("source", F.explode("end.done").alias("d")).select("source", "d.*"))
        units, level = met.select("source", "end.held.*"), level + 1
        largest = units.groupBy("source").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    last = (unit_hash("doc_id", seed=seed - 1) * F.col("size") < F.col("mass")).cast("int")
    out = units.select("source", "doc_id", "size", last.alias("up"))
    for part in finished:
        out = out.unionByName(part)
    return out


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words its source should give) and ``copies`` it gets in the mix."""
    sizes = stored(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "source-targets")
    named = targets.withColumnRenamed("source", "named")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def with_target(rows: DataFrame) -> DataFrame:
        # the nudge keeps 1.9999999999999998 from counting as one copy and a fraction
        return (rows.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
                .withColumn("whole", F.floor(rate + F.lit(1e-9))).withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0))))

    placed = with_target(sizes)
    units = placed.where("size > 0 AND part > 1e-9").select(
        "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("grp"), "doc_id", "size", (F.col("size") * F.col("part")).alias("mass"))
    units = numbered(units, "grp", ["doc_id", "size"], "fractions").select("source", F.struct("doc_id", "i").alias("doc_id"), "size", "mass")
    even = placed.where("NOT (size > 0 AND part > 1e-9)").withColumn("up", F.lit(0))
    columns = ["doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("up")).alias("copies")]
    rounded = _round(stored(units, "numbered-fractions"), seed).withColumn("doc_id", F.col("doc_id.doc_id"))
    return even.select(*columns).unionByName(with_target(rounded).select(*columns))


def take_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its document has copies.  Rows
    that repeat a ``doc_id`` share one decision."""
    copies = (mix_sources(docs, weights, share, most, seed).where("copies > 0")
              .groupBy(F.col("doc_id").alias("taken")).agg(F.max("copies").alias("copies")))
    rows = docs.select(whole_row(docs).alias("row"))
    return (rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("taken")))
            .select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy")).select("row.*"))
