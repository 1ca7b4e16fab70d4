"""Chat logs as training texts, without logged snapshots of longer conversations.

Chat services often log a conversation again after every turn, so most logged
conversations are the beginning of a longer one. A rolling hash over the turns
identifies each beginning; conversations whose whole hash is the beginning of
another are removed by an anti join, and the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
NO_ROLE = "unknown"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns numbered from 1, with a rolling hash of the turns so far.

    ``(conv_id, pos, n_turns, role, text, prefix)``. Turns are ordered by
    ``turn``, nulls first, then by role and text, so repeated turn numbers have
    one defined order; exact repeats of a turn collapse. The hash combines
    two independent 64-bit values, each tied to the turn's position.
    """
    distinct = turns.select(
        "conv_id",
        "turn",
        F.when(F.trim("role") != "", F.col("role")).otherwise(NO_ROLE).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = distinct.withColumn("pos", F.row_number().over(order))

    def rolling(salt: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(salt), "pos", "role", "text")).over(so_far)

    return numbered.select(
        "conv_id",
        "pos",
        F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"),
        "role",
        "text",
        F.struct(rolling(1).alias("a"), rolling(2).alias("b")).alias("prefix"),
    )


def maximal_conversations(ordered: DataFrame) -> DataFrame:
    """``(conv_id, n_snapshots)``: conversations that are not the beginning of a longer one.

    Of conversations with equal turns the smallest ``conv_id`` stays;
    ``n_snapshots`` counts them.
    """
    beginnings = ordered.where("pos < n_turns").select("pos", "prefix").distinct()
    whole = ordered.where("pos = n_turns").groupBy("pos", "prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_snapshots")
    )
    return whole.join(beginnings, ["pos", "prefix"], "left_anti").select("conv_id", "n_snapshots")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between its markers; markers inside the text are broken up by a blank."""
    safe = F.replace(text, F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), safe, F.lit(TURN_END + "\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_snapshots, text)``: one training text per maximal conversation.

    ``turns`` holds ``(conv_id, turn, role, text)``. A null text counts as
    empty, a null or blank role as ``unknown``; turns without a ``conv_id``
    belong to no conversation and are left out. Other columns are neither
    read nor returned.
    """
    ordered = ordered_turns(turns.where("conv_id is not null"))
    parts = F.array_sort(F.collect_list(F.struct("pos", render_turn(F.col("role"), F.col("text")).alias("part"))))
    return (
        ordered.join(maximal_conversations(ordered), "conv_id")
        .groupBy("conv_id", "n_turns", "n_snapshots")
        .agg(F.array_join(F.transform(parts, lambda p: p["part"]), "").alias("text"))
    )
