"""Views of single touches: deliveries, credits per touch, and how journeys open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators.metrics import channel_pair_totals
from touchcredit.operators.prepare import prepare_tracker_events
from touchcredit.plans.pipeline import touch_statistics
from touchcredit.sources.storage import reusable
from touchcredit.sources.tables import read_table


def deduplicated_touch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tracked event, its first delivery, all columns unchanged."""
    events = read_table(spark, base_dir, "touch_events")
    first = events.groupBy("event_id").agg(F.min_by(F.struct(*events.columns), "ingested_at").alias("delivery"))
    return first.select("delivery.*")


def conversion_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions and revenue by opening channel and whole days since the first touch."""
    touches = prepare_tracker_events(read_table(spark, base_dir, "touch_events")).select("user_id", "timestamp", "seq", "channel", "revenue")
    opening = touches.groupBy("user_id").agg(F.min(F.struct("timestamp", "seq", "channel")).alias("first"))
    lag = F.expr("timestampdiff(MICROSECOND, first.timestamp, timestamp)") / F.lit(86_400_000_000)
    return (
        touches.where("revenue > 0")
        .join(opening, "user_id")
        .groupBy(F.col("first.channel").alias("first_channel"), F.floor(lag).cast("long").alias("lag_days"))
        .agg(F.count("*").alias("conversions"), F.sum("revenue").alias("revenue"))
    )


def channel_first_touch_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-touch next to last-click credits: which channels open journeys, which close them."""
    stats = touch_statistics(prepare_tracker_events(read_table(spark, base_dir, "touch_events")))
    opened = F.sum(F.when(F.col("position") == 1, F.col("journeys_containing")).otherwise(0))
    channels = reusable(
        channel_pair_totals(stats).groupBy("channel").agg(
            opened.alias("first"), F.sum("journey_ends").alias("last"), F.sum("end_revenue").alias("revenue")
        )
    )
    totals = channels.agg(F.sum("last").alias("journeys"), F.sum("revenue").alias("total")).first()
    if not totals["journeys"]:
        return channels.select("channel", *(F.lit(0.0).alias(c) for c in ("first_touch", "last_click", "delta"))).limit(0)
    share = {c: F.lit(float(totals["total"])) * F.col(c) / F.lit(totals["journeys"]) for c in ("first", "last")}
    return channels.where("first > 0 or last > 0").select(
        "channel", share["first"].alias("first_touch"), share["last"].alias("last_click"), (share["first"] - share["last"]).alias("delta")
    )


def touch_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every single touch earns under last click, linear and time decay.

    Repeated and re-sent deliveries of a touch share a row, with their credits added up.
    """
    touches = prepare_tracker_events(read_table(spark, base_dir, "touch_events"))
    users = touches.groupBy("user_id").agg(F.count_if(F.col("revenue") > 0).alias("n"), F.sum(F.greatest("revenue", F.lit(0.0))).alias("r"))
    # A user who never converts has one journey.
    totals = users.agg(F.sum(F.greatest("n", F.lit(1))).alias("journeys"), F.sum("r").alias("revenue")).first()
    share = F.lit((totals["revenue"] or 0.0) / (totals["journeys"] or 1))
    return (
        touch_statistics(touches)
        .groupBy(F.col("seq").alias("event_id"), "user_id", "timestamp", "channel")
        .agg(
            F.count("*").alias("touches"),
            F.max("journeys_containing").alias("journeys"),
            (share * F.sum("journey_ends")).alias("last_click"),
            (share * F.sum("linear_weight")).alias("linear"),
            (share * F.sum("decay_weight_0")).alias("time_decay"),
        )
    )
