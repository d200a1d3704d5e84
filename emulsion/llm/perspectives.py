"""Chat formatting by perspective: a dialogue is rendered once for every participant, who
speaks as the assistant while the others are named users.

Speakers in ``narrators`` (the system prompt) take no perspective and keep their own header
in all of them.  A missing speaker is called ``unknown`` and a missing text is empty.  Rows
that repeat a turn, speaker and text count once; different lines of one turn follow each other by
speaker and text.  Lines without a turn are all kept, repeats included, and come last, in parts of
their own numbered from ``LATE`` on.  A line
without a ``conv_id`` belongs to no other line: each is a dialogue of its own, with a ``part`` of its own.

Lines are numbered over all tasks and cut by that number, so a dialogue of up to ``part_turns``
lines is one row and longer ones go on in further parts: no task holds a whole endless chat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emulsion.llm.frames import numbered

LATE = 1 << 62


def render_perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",), part_turns: int = 500) -> DataFrame:
    """``(conv_id, perspective, part, text, n_messages, masks)`` for each participant.

    ``masks`` are the ``[start, end)`` character spans of ``text`` to train on: what the
    participant says, with the closing mark of each message."""
    # a first letter keeps lines without a turn, and a missing id, apart from all others
    chat = F.coalesce(F.concat(F.when(F.col("turn").isNull(), "-").otherwise("="), F.col("conv_id").cast("string")), F.lit(""))
    lines = turns.select(
        "conv_id", chat.alias("chat"), F.col("turn").isNull().alias("late"), "turn",
        F.coalesce(F.col("role"), F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("said"))
    placed = F.col("conv_id").isNotNull() & ~F.col("late")
    lines = numbered(lines.where(placed).distinct().unionByName(lines.where(~placed)), "chat", ["turn", "speaker", "said"], "chat-lines")
    alone = F.col("conv_id").isNull()
    part = F.when(alone, F.col("i")).otherwise(F.floor(F.col("i") / part_turns) + F.when(F.col("late"), LATE).otherwise(0))
    lines = lines.withColumn("part", part)
    parts = lines.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("i", "speaker", "said"))).alias("lines"))
    own = F.when(alone, F.col("part")).alias("own")
    people = lines.where(~F.col("speaker").isin(*narrators)).select(F.col("conv_id").alias("conv"), own, F.col("speaker").alias("perspective")).distinct()
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & F.when(alone, F.col("part")).eqNullSafe(F.col("own"))
    seen = parts.join(people, same)

    own = F.lit("<|im_start|>assistant\n")

    def header(line):
        return (F.when(line["speaker"] == F.col("perspective"), own)
                .when(line["speaker"].isin(*narrators), F.concat(F.lit("<|im_start|>"), line["speaker"], F.lit("\n")))
                .otherwise(F.concat(F.lit("<|im_start|>user name="), line["speaker"], F.lit("\n"))))

    end = F.lit("<|im_end|>")
    pieces = F.transform("lines", lambda x: F.struct(
        (x["speaker"] == F.col("perspective")).alias("own"), header(x).alias("head"),
        F.concat(x["said"], end).alias("body")))
    empty = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,end:int>>").alias("masks"))

    def place(acc, x):
        start = acc["at"] + F.length(x["head"])
        stop = start + F.length(x["body"])
        mask = F.array(F.struct(start.alias("start"), stop.alias("end")))
        return F.struct((stop + 1).alias("at"), F.when(x["own"], F.concat(acc["masks"], mask)).otherwise(acc["masks"]).alias("masks"))

    return seen.withColumn("pieces", pieces).select(
        "conv_id", "perspective", "part",
        F.concat(F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"])), "\n"), F.lit("\n")).alias("text"),
        F.size("pieces").alias("n_messages"),
        F.aggregate("pieces", empty, place)["masks"].alias("masks"))
