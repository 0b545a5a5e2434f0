"""Data-driven credits: revenue by the conversions that would be lost without a channel.

A logistic regression over all users learns how having met a channel changes the chance to
convert. Taking the channel away from everybody who met it lowers the expected number of
conversions by that channel's ``lost_conversions``, and revenue is divided in proportion.
Users who met the same channels are one weighted row, so each step of the fit reads as many
rows as there are different sets of channels.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.sources.storage import reusable

MAX_STEPS = 1000
# Far below what shows in the credits. The fit usually ends because it can't improve.
TOLERANCE = 1e-15


def channel_sets(touches: DataFrame) -> DataFrame:
    """``(channels, converted, users, revenue)``: users by the channels in their journeys.

    Touches after a user's last conversion are in no journey; a user who never converts
    has one journey of all touches.
    """
    met = touches.groupBy("user_id", "channel").agg(
        F.min("timestamp").alias("first_met"),
        F.max(F.when(F.col("revenue") > 0, F.col("timestamp"))).alias("last_conversion"),
        F.sum(F.greatest("revenue", F.lit(0.0))).alias("revenue"),
    )
    users = met.groupBy("user_id").agg(
        F.collect_list(F.struct("channel", "first_met")).alias("met"),
        F.max("last_conversion").alias("last_conversion"),
        F.sum("revenue").alias("revenue"),
    )
    in_journeys = F.filter("met", lambda m: F.col("last_conversion").isNull() | (m["first_met"] <= F.col("last_conversion")))
    return (
        users.select(
            F.array_sort(F.transform(in_journeys, lambda m: m["channel"])).alias("channels"),
            F.col("last_conversion").isNotNull().cast("double").alias("converted"),
            "revenue",
        )
        .groupBy("channels", "converted")
        .agg(F.count("*").alias("users"), F.sum("revenue").alias("revenue"))
    )


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def data_driven_credits(touches: DataFrame) -> DataFrame:
    """``(channel, users, lost_conversions, credit)`` of prepared touches.

    The regression has an intercept and one coefficient per channel, whose squares are
    penalised by half their sum. Credits add up to total revenue; a channel that makes
    conversions less likely loses less than nothing and gets 0.0. If all users convert, or
    none, there is nothing to learn and all credits are 0.0.
    """
    sets = reusable(channel_sets(touches))
    by_channel = sets.select("*", F.explode("channels").alias("channel"))
    totals = sets.agg(
        F.sum("users").alias("users"), F.sum(F.col("users") * F.col("converted")).alias("converted"), F.sum("revenue").alias("revenue")
    ).first()
    if not totals["users"] or totals["converted"] in (0, totals["users"]):
        return by_channel.groupBy("channel").agg(
            F.sum("users").alias("users"), F.lit(0.0).alias("lost_conversions"), F.lit(0.0).alias("credit")
        )
    n_channels = by_channel.select("channel").distinct().count()
    encoder = CountVectorizer(inputCol="channels", outputCol="features", binary=True, vocabSize=n_channels).fit(sets)
    # The fit minimises the mean loss over users, so the penalty is divided by their number too.
    model = LogisticRegression(
        labelCol="converted", weightCol="users", regParam=1 / totals["users"], standardization=False, maxIter=MAX_STEPS, tol=TOLERANCE
    ).fit(encoder.transform(sets))
    effects = touches.sparkSession.createDataFrame(
        list(zip(encoder.vocabulary, model.coefficients.toArray().tolist())), "channel string, effect double"
    )
    odds = vector_to_array("rawPrediction")[1]
    scored = model.transform(encoder.transform(sets)).select("users", odds.alias("odds"), F.explode("channels").alias("channel"))
    lost = _chance(F.col("odds")) - _chance(F.col("odds") - F.col("effect"))
    channels = reusable(
        scored.join(effects, "channel").groupBy("channel").agg(F.sum("users").alias("users"), F.sum(F.col("users") * lost).alias("lost_conversions"))
    )
    gained = F.greatest("lost_conversions", F.lit(0.0))
    all_gained = channels.agg(F.sum(gained)).first()[0]
    credit = F.lit(totals["revenue"]) * gained / F.lit(all_gained) if all_gained else F.lit(0.0)
    return channels.withColumn("credit", credit)
