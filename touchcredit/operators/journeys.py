"""Journeys as channel lists.

A journey is built for every conversion: the channels of all the user's touches
with a timestamp at or before the conversion's, in order (timestamp, tie
columns, channel), with the conversion's revenue. Journeys do not reset after a
conversion, and touches that share the conversion's timestamp are included even
when they sort after it. A user who never converts has one journey of all their
touches with revenue 0.0.

The journey of a conversion is a prefix of its user's ordered touches, whose
length the statistics scan already knows. A user's touches are first collected
into blocks of ``block_rows`` channels; each journey end then joins the blocks it
covers, so the join makes one row per block and not one per touch. A heavy user's blocks are
split across tasks by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.sources.storage import reusable

JOURNEY_BLOCK_ROWS = 4096

JOURNEY_COLUMNS = ("user_id", "journey", "total_revenue", "has_conversion")
# Statistics columns that journey assembly reads.
ASSEMBLY_INPUTS = ("user_id", "position", "channel", "is_conv", "dropout_ends", "prefix_length", "revenue")


def journey_end_rows(stats: DataFrame) -> DataFrame:
    """One row per journey end: ``user_id, _end_key, _n, total_revenue, has_conversion``."""
    return stats.where(F.col("is_conv") | (F.col("dropout_ends") > 0)).select(
        "user_id",
        F.col("position").alias("_end_key"),
        F.when(F.col("is_conv"), F.col("prefix_length")).otherwise(F.col("position")).alias("_n"),
        F.when(F.col("is_conv"), F.col("revenue")).otherwise(F.lit(0.0)).alias("total_revenue"),
        F.col("is_conv").alias("has_conversion"),
    )


def assemble_journeys(stats: DataFrame, ends: DataFrame, block_rows: int = JOURNEY_BLOCK_ROWS) -> DataFrame:
    """Channel lists of the given journey ends (see :func:`journey_end_rows`)."""
    block = F.floor((F.col("position") - 1) / F.lit(block_rows)).cast("long").alias("_blk")
    in_order = F.array_sort(F.collect_list(F.struct("position", "channel")))
    blocks = stats.groupBy("user_id", block).agg(F.transform(in_order, lambda x: x["channel"]).alias("_channels"))
    ends = ends.withColumn(
        "_blk",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / F.lit(block_rows)).cast("long"))),
    )
    # The last block of a journey is cut where the journey ends.
    taken = F.slice("_channels", F.lit(1), F.least(F.lit(block_rows), F.col("_n") - F.col("_blk") * block_rows).cast("int"))
    pieces = ends.join(blocks, ["user_id", "_blk"]).withColumn("_piece", F.struct(F.col("_blk"), taken.alias("channels")))
    extra = [c for c in ends.columns if c not in ("user_id", "_end_key", "has_conversion", "_blk", "_n", "total_revenue")]
    grouped = pieces.groupBy("user_id", "_end_key", "has_conversion").agg(
        F.first("total_revenue").alias("total_revenue"),
        *[F.first(c).alias(c) for c in extra],
        F.array_sort(F.collect_list("_piece")).alias("_pieces"),
    )
    return grouped.select(
        "user_id",
        F.flatten(F.transform("_pieces", lambda x: x["channels"])).alias("journey"),
        "total_revenue",
        "has_conversion",
        *extra,
    )


def journeys_from_stats(stats: DataFrame, block_rows: int = JOURNEY_BLOCK_ROWS) -> DataFrame:
    """``user_id, journey ARRAY<STRING>, total_revenue, has_conversion`` per journey.

    The statistics feed both sides of the join, so they are computed once
    (see :func:`touchcredit.sources.storage.reusable`).
    """
    stats = reusable(stats.select(*ASSEMBLY_INPUTS))
    return assemble_journeys(stats, journey_end_rows(stats), block_rows)
