"""Headline metrics and distributions of journeys, from per-touch statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.journeys import ASSEMBLY_INPUTS, assemble_journeys
from touchcredit.sources.storage import reusable


def channel_pair_totals(stats: DataFrame, group_cols: Sequence[str] = (), n_decays: int = 1) -> DataFrame:
    """The statistics added up per previous channel and channel.

    A small table with the columns that models, flows and the summary add up, so that
    several of them can come from one pass over the touches. ``position`` is 1 for
    first touches and 2 for others, ``user_conversions`` 1 for users who convert.
    ``rows`` counts the touches behind each row.
    """
    sums = ["journey_ends", "conversion_ends", "dropout_ends", "end_revenue", "journeys_containing", "linear_weight", "linear_value_weight"]
    sums += [f"{kind}_{i}" for kind in ("decay_weight", "decay_value_weight") for i in range(n_decays)] + ["solo_ends"]
    return stats.groupBy(
        *group_cols,
        "prev_channel",
        "channel",
        F.least("position", F.lit(2)).alias("position"),
        F.least("user_conversions", F.lit(1)).alias("user_conversions"),
    ).agg(F.count(F.lit(1)).alias("rows"), *(F.sum(c).alias(c) for c in sums))


def journey_summary(stats: DataFrame) -> DataFrame:
    """The seven headline metrics in one row; empty input gives zeros.

    ``total_touches`` sums journey lengths, so a touch shared by overlapping
    journeys counts again. ``avg_revenue_per_converting_user`` divides by
    converting users, not conversions.
    """
    rows = F.col("rows") if "rows" in stats.columns else F.lit(1)

    def users(which) -> Column:
        return F.coalesce(F.sum(F.when((F.col("position") == 1) & which, rows)), F.lit(0))

    agg = stats.agg(
        users(F.lit(True)).alias("total_users"),
        F.sum("journeys_containing").alias("total_touches"),
        users(F.col("user_conversions") > 0).alias("conversion_users"),
        users(F.col("user_conversions") == 0).alias("non_conversion_users"),
        F.sum("end_revenue").alias("total_revenue"),
    )
    all_users = F.col("total_users").cast("double")
    conv = F.col("conversion_users").cast("double")
    return agg.select(
        F.col("total_users").cast("long").alias("total_users"),
        F.coalesce(F.col("total_touches"), F.lit(0)).cast("long").alias("total_touches"),
        F.col("conversion_users").cast("long").alias("conversion_users"),
        F.col("non_conversion_users").cast("long").alias("non_conversion_users"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.lit(100.0) * F.try_divide(conv, all_users), F.lit(0.0)).alias("conversion_rate"),
        F.coalesce(F.try_divide(F.coalesce(F.col("total_revenue"), F.lit(0.0)), conv), F.lit(0.0)).alias(
            "avg_revenue_per_converting_user"
        ),
    )


def touches_by_channel(stats: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each channel over all journeys, overlaps counted again."""
    return (
        stats.where(F.col("journeys_containing") > 0)
        .groupBy(*group_cols, "channel")
        .agg(F.sum("journeys_containing").cast("long").alias("touches"))
    )


def journey_ends(stats: DataFrame) -> DataFrame:
    """One row per journey: ``user_id, length, has_conversion, revenue, timestamp``.

    A conversion's journey has the length of its timestamp's prefix; a user
    who never converts has one journey of all their touches.
    """
    ends = stats.where(F.col("is_conv") | (F.col("dropout_ends") > 0))
    return ends.select(
        "user_id",
        F.when(F.col("is_conv"), F.col("prefix_length")).otherwise(F.col("position")).alias("length"),
        F.col("is_conv").alias("has_conversion"),
        F.when(F.col("is_conv"), F.col("revenue")).otherwise(F.lit(0.0)).alias("revenue"),
        "timestamp",
    )


def journey_length_histogram(stats: DataFrame) -> DataFrame:
    """Number of journeys per length, and how many of them convert."""
    return (
        journey_ends(stats)
        .groupBy("length")
        .agg(
            F.count(F.lit(1)).alias("journeys"),
            F.count_if("has_conversion").alias("converting_journeys"),
        )
        .select(F.col("length").cast("long"), "journeys", F.col("converting_journeys").cast("long"))
    )


def journey_length_quantiles(stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of journey length, exact maximum.

    ``accuracy`` bounds the rank error at ``1 / accuracy``; the sketch merges
    partially per task, so nothing is collected in one place.
    """
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (
        journey_ends(stats)
        .agg(q.alias("q"), F.max("length").alias("max_length"))
        .select(
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
            F.col("max_length").cast("long").alias("max_length"),
        )
    )


def daily_conversion_metrics(stats: DataFrame) -> DataFrame:
    """Per conversion date: conversions, converting users, revenue, mean journey length."""
    conv = stats.where(F.col("is_conv"))
    return (
        conv.groupBy(F.to_date("timestamp").alias("conversion_date"))
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            F.countDistinct("user_id").alias("converting_users"),
            F.sum("revenue").alias("revenue"),
            F.avg(F.col("prefix_length").cast("double")).alias("avg_journey_length"),
        )
        .select(
            "conversion_date",
            F.col("conversions").cast("long"),
            F.col("converting_users").cast("long"),
            "revenue",
            "avg_journey_length",
        )
    )


def top_users_by_touches(stats: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` users with most touches, with conversions and journey volume.

    A top-k: Spark keeps the best ``limit`` rows per task and merges them, so
    no global sort runs.
    """
    per_user = stats.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("is_conv").cast("long")).alias("conversions"),
        F.sum("journey_ends").alias("journeys"),
        F.sum("journeys_containing").alias("journey_touches"),
    )
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(limit)
    W = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(W).cast("int").alias("rank"),
        "user_id",
        F.col("events").cast("long"),
        F.col("conversions").cast("long"),
        F.col("journeys").cast("long"),
        F.col("journey_touches").cast("long"),
    )


def _path_ends(stats: DataFrame) -> DataFrame:
    """Journey ends with the identifier of their channel sequence."""
    ends = stats.where(F.col("is_conv") | (F.col("dropout_ends") > 0))
    length = F.when(F.col("is_conv"), F.col("prefix_length")).otherwise(F.col("position"))
    return ends.select(
        "user_id",
        F.col("position").alias("_end_key"),
        length.alias("_n"),
        F.when(F.col("is_conv"), F.col("revenue")).otherwise(F.lit(0.0)).alias("total_revenue"),
        F.col("is_conv").alias("has_conversion"),
        F.struct(length.alias("n"), F.col("path_hash").alias("h1"), F.col("path_hash2").alias("h2")).alias("_path"),
    )


def approx_distinct_paths(stats: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact journey count and an estimate of distinct channel sequences.

    Sequences are identified by length and prefix hash, so no journey list is
    built; the estimate is a mergeable HyperLogLog sketch.
    """
    return _path_ends(stats).agg(
        F.count(F.lit(1)).cast("long").alias("journeys"),
        F.approx_count_distinct(F.xxhash64("_path"), rsd=rsd).cast("double").alias("approx_distinct_paths"),
    )


def _best_paths(stats: DataFrame, score: Column, text: Column, limit: int) -> DataFrame:
    """The ``limit`` channel sequences with the highest ``score``, ties by ``text``.

    ``score`` may use journeys, converting_journeys and revenue, ``text`` the sequence
    itself, ``path``. Sequences are told apart by their length and prefix hash. Only
    those that can reach the top (with at least the ``limit``-th highest score, ties
    all kept) get one representative journey assembled as a list.
    """
    stats = reusable(stats.select(*ASSEMBLY_INPUTS, "path_hash", "path_hash2"))
    per_path = reusable(
        _path_ends(stats)
        .groupBy("_path")
        .agg(
            F.count(F.lit(1)).alias("journeys"),
            F.count_if("has_conversion").alias("converting_journeys"),
            F.sum("total_revenue").alias("revenue"),
            F.min(F.struct("user_id", "_end_key", "has_conversion")).alias("_rep"),
        )
        .withColumn("_score", score)
    )
    # The threshold is a single number taken from a top-k of the per-path table.
    lowest = per_path.orderBy(F.col("_score").desc()).limit(limit).agg(F.min("_score")).first()[0]
    ends = per_path.where(F.col("_score") >= F.lit(lowest)).select(
        F.col("_rep.user_id").alias("user_id"),
        F.col("_rep._end_key").alias("_end_key"),
        F.col("_path.n").alias("_n"),
        F.lit(0.0).alias("total_revenue"),
        F.col("_rep.has_conversion").alias("has_conversion"),
        "journeys",
        "converting_journeys",
        F.col("revenue").alias("_revenue"),
        "_score",
    )
    users = ends.select("user_id").distinct()
    paths = assemble_journeys(stats.join(users, "user_id", "left_semi"), ends).withColumnRenamed("journey", "path")
    order = [F.col("_score").desc(), text.asc()]
    return paths.orderBy(*order).limit(limit).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "path",
        F.col("journeys").cast("long"),
        F.col("converting_journeys").cast("long"),
        F.col("_revenue").alias("revenue"),
    )


def top_journey_paths(stats: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most frequent channel sequences, with conversions and revenue.

    Ties go to the sequence whose channels joined with ' > ' sort first.
    """
    return _best_paths(stats, F.col("journeys"), F.array_join("path", " > "), limit)


def top_journey_paths_by_value(stats: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` channel sequences that earned most, to the cent.

    Ties go to the sequence that sorts first channel by channel.
    """
    best = _best_paths(stats, F.round("revenue", 2), F.col("path"), limit)
    return best.select("rank", "path", F.round("revenue", 2).alias("revenue"), "journeys", "converting_journeys")
