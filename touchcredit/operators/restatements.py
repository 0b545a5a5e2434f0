"""How a week's credits change after they were first published.

A change history tells what a report saw when its week ended, and what it would show
today. Each version of an event is in force from when it was written until the next one, so
both views come from one pass over the history, and both are attributed in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.models import MODEL_NAMES

EDITIONS = ("published", "restated")


def weekly_editions(history: DataFrame) -> DataFrame:
    """The versions of ``history`` in force for each week, with ``week_start`` and ``edition``.

    ``published`` has what was known when the event's week ended (on Monday at 00:00:00), and
    ``restated`` what is known now. Deleted events are left out of the edition that knows of it.
    """
    next_monday = F.next_day("timestamp", "Mon")
    closed = next_monday.cast("timestamp_ntz")
    replaced = F.lead("updated_at").over(Window.partitionBy("event_id").orderBy("updated_at"))
    in_force = {
        "published": (F.col("updated_at") < closed) & (F.col("_replaced").isNull() | (F.col("_replaced") >= closed)),
        "restated": F.col("_replaced").isNull(),
    }
    editions = F.array_compact(F.array(*(F.when(in_force[e], F.lit(e)) for e in EDITIONS)))
    return (
        history.withColumn("_replaced", replaced)
        .where("timestamp is not null and not coalesce(is_deleted, false)")
        .select(*history.columns, F.date_sub(next_monday, 7).alias("week_start"), F.explode(editions).alias("edition"))
    )


def restated_credits(comparison: DataFrame) -> DataFrame:
    """``(week_start, model, channel, published, restated)`` from a model comparison by
    edition and week. A channel that one edition lacks has 0.0 there."""
    models = F.explode(F.array(*(F.struct(F.lit(m).alias("model"), F.col(m).alias("credit")) for m in MODEL_NAMES))).alias("m")
    sums = [F.sum(F.when(F.col("edition") == e, F.col("m.credit")).otherwise(0.0)).alias(e) for e in EDITIONS]
    return (
        comparison.select("week_start", "edition", "channel", models)
        .groupBy("week_start", F.col("m.model").alias("model"), "channel")
        .agg(*sums)
    )
