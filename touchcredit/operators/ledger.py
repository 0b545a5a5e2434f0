"""Running sums per user and channel, which new touches extend.

A ledger has a row for each user and channel: what every model's weights add up to over
the journeys that have ended in a conversion, how many touches the user had on the
channel (``seen``), their decayed sum as of the user's latest touch (``faded``), and
whether that touch was on it (``is_last``).

This is all that later journeys need to know of a history. A journey of length ``n`` gives
each earlier touch ``1 / n``, so a channel's earlier touches together get ``seen / n``,
and ``faded * d**k / S(n)`` under time decay, ``k`` being the touches since. So touches
later than all before them extend a ledger without the old ones being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.models import WEIGHT_COLUMNS_1
from touchcredit.operators.scan import EARLIER, journey_touch_stats
from touchcredit.sources.storage import reusable

LEDGER_SCHEMA = (
    "user_id string, channel string, last long, last_value double, linear double, linear_value double, "
    "decay_0 double, decay_value_0 double, solo long, touches long, seen long, faded double, is_last boolean"
)
SUMS = (*WEIGHT_COLUMNS_1, "seen", "faded")


def _decay_total(n: Column, decay: float) -> Column:
    """The sum of ``decay**k`` for k below ``n``."""
    return n.cast("double") if decay == 1.0 else (1.0 - F.pow(F.lit(decay), n)) / (1.0 - decay)


def extended(ledger: DataFrame, touches: DataFrame, decay: float = 0.5) -> DataFrame:
    """``ledger`` after further prepared ``touches``, each later than its user's earlier ones."""
    before = ledger.groupBy("user_id").agg(
        F.sum("seen").alias(EARLIER[0]),
        F.min("channel").alias(EARLIER[1]),
        F.max("channel").alias(EARLIER[2]),
        F.max(F.when(F.col("is_last"), F.col("channel"))).alias(EARLIER[3]),
    )
    going_on = touches.join(before, "user_id", "left").withColumn("is_conv", F.col("revenue") > 0)
    stats = journey_touch_stats(going_on, decays=(decay,))
    at, d = F.col("position"), F.lit(decay)
    faded_share = F.pow(d, at - F.coalesce(EARLIER[0], F.lit(0))) / _decay_total(at, decay)
    gained = reusable(
        stats.groupBy("user_id", "channel").agg(
            F.sum("journey_ends").alias("last"),
            F.sum("end_revenue").alias("last_value"),
            F.sum("linear_weight").alias("linear"),
            F.sum("linear_value_weight").alias("linear_value"),
            F.sum("decay_weight_0").alias("decay_0"),
            F.sum("decay_value_weight_0").alias("decay_value_0"),
            F.sum("solo_ends").alias("solo"),
            F.sum("journeys_containing").alias("touches"),
            F.count("*").alias("seen"),
            F.sum(F.pow(d, F.col("user_touches") - at)).alias("faded"),
            F.max(at == F.col("user_touches")).alias("is_last"),
            # What the new journeys give to each touch before them.
            F.sum(F.col("journey_ends") / at).alias("_linear"),
            F.sum(F.col("end_revenue") / at).alias("_linear_value"),
            F.sum(F.col("journey_ends") * faded_share).alias("_decay_0"),
            F.sum(F.col("end_revenue") * faded_share).alias("_decay_value_0"),
        )
    )
    given = ("_linear", "_linear_value", "_decay_0", "_decay_value_0")
    per_user = gained.groupBy("user_id").agg(*(F.sum(c).alias(c) for c in given), F.sum("last").alias("_touches"), F.sum("seen").alias("_new"))
    old = ledger.join(per_user, "user_id", "left").na.fill(0, [*given, "_touches", "_new"])
    old = old.withColumns(
        {c: F.col(c) + F.col("seen") * F.col(f"_{c}") for c in ("linear", "linear_value", "touches")}
        | {c: F.col(c) + F.col("faded") * F.col(f"_{c}") for c in ("decay_0", "decay_value_0")}
        | {"faded": F.col("faded") * F.pow(d, "_new"), "is_last": F.col("is_last") & (F.col("_new") == 0)}
    )
    rows = old.select(ledger.columns).unionByName(gained.select(ledger.columns))
    return rows.groupBy("user_id", "channel").agg(*(F.sum(c).alias(c) for c in SUMS), F.max("is_last").alias("is_last"))


def user_weights(ledger: DataFrame, decay: float = 0.5) -> DataFrame:
    """Every model's weights per user and channel, as things stand: users without a
    conversion have one journey of all their touches. Adds ``conversions`` per user."""
    user = Window.partitionBy("user_id")
    n, open_end = F.col("_n"), F.col("conversions") == 0
    rows = ledger.withColumns({"_n": F.sum("seen").over(user), "conversions": F.sum("last").over(user), "_channels": F.count("*").over(user)})

    def plus(column: str, share: Column, where: Column = open_end) -> Column:
        return (F.col(column) + F.when(where, share).otherwise(0)).alias(column)

    return rows.select(
        "user_id",
        "channel",
        "conversions",
        plus("last", F.lit(1), open_end & F.col("is_last")),
        "last_value",
        plus("linear", F.col("seen") / n),
        "linear_value",
        plus("decay_0", F.col("faded") / _decay_total(n, decay)),
        "decay_value_0",
        plus("solo", F.lit(1), open_end & (F.col("_channels") == 1)),
        plus("touches", F.col("seen")),
    ).filter("touches > 0")
