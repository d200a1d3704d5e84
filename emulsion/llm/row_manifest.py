"""A Merkle manifest of a table: one digest that vouches for every row, and for each row a short
proof that leads to it.

Every row becomes a leaf, the SHA-256 of its columns.  Leaves are ordered by key within their
group, and runs of ``FANOUT`` neighbours are hashed into a parent until one node is left, the
group's root.  The group roots, in the order of the groups, form a tree of their own.

Each parent is one row that holds its children side by side, a column for each slot: all slots
together give its digest, and all but a child's own slot are that child's siblings.  So proofs
are handed down from parent to children, and no child has to look for its neighbours.

A null column counts as ``-``, which no value can be mistaken for.  A null group comes first.  Rows
that repeat a key are leaves of their own, ordered by digest.  An empty table has no leaf and no
root.  Columns that aren't listed don't take part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.llm.frames import numbered, stored

FANOUT = 3
SLOTS = [f"slot{k}" for k in range(FANOUT)]
STEP = "struct<before: string, after: string>"


def row_digest(columns: list[Column]) -> Column:
    """The digest of a row: each value is preceded by its length in bytes, so that no two rows
    read the same."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


class _Forest:
    """One tree for each group of ``leaves (grp, key, digest, ...)``."""

    def __init__(self, leaves: DataFrame):
        item = F.struct(*[F.col(c) for c in leaves.columns if c != "grp"])
        nodes = stored(numbered(leaves, "grp", ["key", "digest"], "manifest-leaves").select("grp", "i", F.col("of").alias("size"), "digest", item.alias("item")), "manifest-level")
        most = nodes.agg(F.max("size")).first()[0] or 0
        self.levels = [nodes]
        while most > 1:
            slots = [F.max(F.when(F.col("i") % FANOUT == k, F.col("item"))).alias(s) for k, s in enumerate(SLOTS)]
            nodes = nodes.where("size > 1").groupBy("grp", F.expr(f"i div {FANOUT}").alias("i")).agg(
                F.ceil(F.first("size") / FANOUT).alias("size"), *slots)
            digest = F.sha2(F.concat(*[F.coalesce(f"{s}.digest", F.lit("")) for s in SLOTS]), 256)
            # in the levels above, a node is known by its digest alone
            nodes = stored(nodes.withColumn("digest", digest).withColumn("item", F.struct("digest")), "manifest-level")
            self.levels.append(nodes)
            most = -(-most // FANOUT)

    def roots(self) -> DataFrame:
        """``(grp, digest)`` of every group."""
        return reduce(DataFrame.union, [level.where("size = 1").select("grp", "digest") for level in self.levels])

    def proofs(self, above: DataFrame) -> DataFrame:
        """``(grp, item, steps, root)`` for every leaf.  ``above (grp, steps)`` is how each group's
        root goes on; a step is what stands before and after the node in its parent."""
        begun, down = above.select("grp", "steps"), None
        for height in reversed(range(len(self.levels))):
            level = self.levels[height]
            found = level.where("size = 1").join(begun, "grp").withColumn("root", F.col("digest"))
            if down is not None:
                inner = level.where("size > 1").join(down, ["grp", "i"])
                found = found.unionByName(inner)
            if height == 0:
                return found.select("grp", "item", "steps", "root")
            child = F.explode(F.filter(F.array(*[self._child(k) for k in range(FANOUT)]), lambda c: c["item"].isNotNull()))
            children = found.select("grp", (F.col("i") * FANOUT).alias("first"), "root", child.alias("child")).select(
                "grp", (F.col("first") + F.col("child.slot")).alias("i"), "root", "child.item", "child.steps")
            if height == 1:  # the slots hold the leaves themselves
                alone = self.levels[0].where("size = 1").join(begun, "grp").withColumn("root", F.col("digest"))
                return children.select("grp", "item", "steps", "root").unionByName(alone.select("grp", "item", "steps", "root"))
            down = stored(children.select("grp", "i", "root", "steps"), "manifest-proofs")

    @staticmethod
    def _child(slot: int) -> Column:
        def side(names: list[str]) -> Column:
            return F.concat(F.lit(""), *[F.coalesce(f"{s}.digest", F.lit("")) for s in names])

        step = F.struct(side(SLOTS[:slot]).alias("before"), side(SLOTS[slot + 1:]).alias("after"))
        return F.struct(F.lit(slot).alias("slot"), F.col(SLOTS[slot]).alias("item"), F.concat(F.array(step), "steps").alias("steps"))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(steps: Column) -> Column:
    """The digests of a proof in one text, lowest level first and from left to right."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def prove_rows(rows: DataFrame, key: str, group: str, columns: list[str], received: Column | None = None) -> DataFrame:
    """One line for every row: ``key``, its ``leaf``, its group's root ``subroot``, the table's
    ``root``, the proof's ``steps``, and ``folded_root``, to which the proof leads from the row as it
    was ``received``: a struct with the same ``columns``, by default the row itself."""
    leaf = row_digest([F.col(c) for c in columns])
    arrived = leaf if received is None else row_digest([F.col("received")[c] for c in columns])
    # a prefix keeps a null group apart from an empty name, and in front
    grp = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    given = rows if received is None else rows.withColumn("received", received)
    leaves = given.select(grp.alias("grp"), F.col(key).alias("key"), leaf.alias("digest"), arrived.alias("arrived"))
    forest = _Forest(leaves)
    top = _Forest(forest.roots().select(F.lit("").alias("grp"), F.col("grp").alias("key"), "digest"))
    end = rows.sparkSession.range(1).select(F.lit("").alias("grp"), F.array().cast(f"array<{STEP}>").alias("steps"))
    above = stored(top.proofs(end).select(F.col("item.key").alias("grp"), "steps", F.col("root").alias("top")), "manifest-groups")
    root = above.select("top").head()
    return forest.proofs(above).select(
        F.col("item.key").alias(key), F.col("item.digest").alias("leaf"), F.col("root").alias("subroot"),
        F.lit(root[0] if root else None).cast("string").alias("root"), "steps", fold(F.col("item.arrived"), F.col("steps")).alias("folded_root"))
