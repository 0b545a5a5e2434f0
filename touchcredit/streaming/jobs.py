"""Attribution kept up to date over a stream of touch events.

The source is any streaming ``DataFrame`` of touch_events rows, for example
``spark.readStream.parquet(folder)`` over files landing in arrival order.
Late rows (days after their event time) and re-sent rows are expected.

Channel touch counts are a plain streaming aggregation whose state is one row
per day and channel.

Journey-based results come from running sums per user and channel
(:mod:`touchcredit.operators.ledger`), which cover all touches before a horizon, and
from the touches since then. The horizon follows the stream ``LATE_DAYS`` behind, so late
rows are in time for it. Each micro-batch writes a state of its own: the touches since the
horizon and, when that has moved, the sums extended by the touches that it passed. A batch
reads the state before it and nothing older, so its cost does not grow with their number.

Rows that are later still are set aside. Once a run has read its input, their
users' sums are worked out anew from the touches that the states have left behind.

Every state is committed once per batch id, so a batch replayed after a failure
changes nothing, and the streaming checkpoint makes a restarted query resume where it
stopped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchcredit.operators import models
from touchcredit.operators.ledger import LEDGER_SCHEMA, extended, user_weights
from touchcredit.operators.prepare import prepare_tracker_events
from touchcredit.sources.storage import committed_attempt, committed_parts, stored, write_once

#: Days after which a touch is expected to have arrived.
LATE_DAYS = 14
TOUCH_SCHEMA = "user_id string, timestamp timestamp_ntz, channel string, revenue double, seq long"


def _run_available(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def channel_touch_counts(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Running touches and revenue per event date and channel.

    Late rows count toward their own event date. The aggregation state is one
    row per (date, channel); each micro-batch commits a full snapshot, and the
    latest committed snapshot is returned once the available input is read.
    """
    prepared = prepare_tracker_events(stream)
    counts = prepared.groupBy(F.to_date("timestamp").alias("event_date"), "channel").agg(
        F.count(F.lit(1)).alias("touches"), F.sum("revenue").alias("revenue")
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_once(spark, f"{out_dir}/snapshots/{batch_id:012d}", lambda p: batch.write.parquet(p))

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    return _latest_snapshot(spark, f"{out_dir}/snapshots").select(
        "event_date", "channel", F.col("touches").cast("long"), "revenue"
    )


def _latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    folders = list(committed_parts(spark, root).values())
    if not folders:
        raise RuntimeError("the stream produced no snapshot")
    return spark.read.parquet(folders[-1])


def _state(spark: SparkSession, out_dir: str, batch_id: int) -> str | None:
    """The folder of the state after a batch, with set-aside rows taken in if they were."""
    part = f"{out_dir}/states/{batch_id:012d}"
    return committed_attempt(spark, f"{part}-whole") or committed_attempt(spark, part)


def _table(spark: SparkSession, state: str | None, name: str, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema) if state is None else spark.read.schema(schema).parquet(f"{state}/{name}")


def _advance(spark: SparkSession, out_dir: str, batch: DataFrame, batch_id: int, decay: float) -> None:
    """Commits the state after ``batch``, from the state before it."""
    before = _state(spark, out_dir, batch_id - 1)
    horizon = spark.read.parquet(f"{before}/horizon").first()[0] if before else None
    newest = batch.agg(F.max("ingested_at")).first()[0]
    moved = max(filter(None, [horizon, newest and newest - timedelta(days=LATE_DAYS)]), default=None)
    touches = prepare_tracker_events(batch).select("user_id", "timestamp", "channel", "revenue", "seq")
    passed = F.lit(False) if horizon is None else F.col("timestamp") < F.lit(horizon).cast("timestamp_ntz")
    due = F.lit(False) if moved is None else F.col("timestamp") < F.lit(moved).cast("timestamp_ntz")

    def write(folder: str) -> None:
        open_touches = _table(spark, before, "recent", TOUCH_SCHEMA).union(touches.where(~passed))
        touches.where(passed).write.parquet(f"{folder}/late")
        open_touches.where(~due).write.parquet(f"{folder}/recent")
        settled = stored(open_touches.where(due), f"{folder}/settled")
        sums = _table(spark, before, "sums", LEDGER_SCHEMA)
        (sums if settled.isEmpty() else extended(sums, settled, decay)).write.parquet(f"{folder}/sums")
        spark.createDataFrame([(moved,)], "horizon timestamp_ntz").write.parquet(f"{folder}/horizon")

    write_once(spark, f"{out_dir}/states/{batch_id:012d}", write)


def _take_in_late_rows(spark: SparkSession, out_dir: str, decay: float) -> str | None:
    """The latest state, with the sums of users that have set-aside rows worked out anew."""
    parts = committed_parts(spark, f"{out_dir}/states")
    if not parts:
        return None
    last = max(parts)
    if last.endswith("-whole"):
        return parts[last]
    whole_until = max((p for p in parts if p.endswith("-whole")), default="")
    batches = {p: folder for p, folder in parts.items() if not p.endswith("-whole")}
    new = [f"{folder}/late" for p, folder in batches.items() if p > whole_until]
    late_users = spark.read.schema(TOUCH_SCHEMA).parquet(*new).select("user_id").distinct()
    if late_users.isEmpty():
        return parts[last]

    def write(folder: str) -> None:
        every = [f"{f}/{name}" for f in batches.values() for name in ("late", "settled")]
        history = spark.read.schema(TOUCH_SCHEMA).parquet(*every).join(late_users, "user_id", "left_semi")
        others = _table(spark, parts[last], "sums", LEDGER_SCHEMA).join(late_users, "user_id", "left_anti")
        others.unionByName(extended(spark.createDataFrame([], LEDGER_SCHEMA), history, decay)).write.parquet(f"{folder}/sums")
        for name in ("recent", "horizon"):
            spark.read.parquet(f"{parts[last]}/{name}").write.parquet(f"{folder}/{name}")

    return write_once(spark, f"{out_dir}/states/{last}-whole", write)


def current_user_weights(spark: SparkSession, stream: DataFrame, out_dir: str, decay: float = 0.5) -> DataFrame:
    """Runs the stream to the end of the available input; returns every model's weights
    per user and channel over everything that it has delivered.

    The stream needs the columns of the tracker's event log, ``ingested_at`` among them.
    """
    query = (
        stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(lambda batch, batch_id: _advance(spark, out_dir, batch, batch_id, decay))
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    state = _take_in_late_rows(spark, out_dir, decay)
    recent = _table(spark, state, "recent", TOUCH_SCHEMA)
    return user_weights(extended(_table(spark, state, "sums", LEDGER_SCHEMA), recent, decay), decay)


def streaming_model_comparison(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """The four-model comparison over everything the stream has delivered."""
    weights = current_user_weights(spark, stream, out_dir)
    per_channel = weights.groupBy("channel").agg(*[F.sum(c).alias(c) for c in models.WEIGHT_COLUMNS_1])
    credits = models.rescaled_credits(models.with_totals(per_channel))
    return models.model_comparison(credits).select("channel", *models.MODEL_NAMES, "delta")


def streaming_journey_summary(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """The seven headline journey metrics over everything the stream has delivered."""
    weights = current_user_weights(spark, stream, out_dir)
    current = weights.groupBy("user_id").agg(F.sum("touches").alias("touches"), F.sum("last_value").alias("revenue"), F.max("conversions").alias("conversions"))
    agg = current.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("touches").alias("total_touches"),
        F.count_if(F.col("conversions") > 0).alias("conversion_users"),
        F.count_if(F.col("conversions") == 0).alias("non_conversion_users"),
        F.sum("revenue").alias("total_revenue"),
    )
    users_d = F.col("total_users").cast("double")
    conv_d = F.col("conversion_users").cast("double")
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    return agg.select(
        F.col("total_users").cast("long"),
        F.coalesce(F.col("total_touches"), F.lit(0)).cast("long").alias("total_touches"),
        F.col("conversion_users").cast("long"),
        F.col("non_conversion_users").cast("long"),
        revenue.alias("total_revenue"),
        F.coalesce(F.lit(100.0) * F.try_divide(conv_d, users_d), F.lit(0.0)).alias("conversion_rate"),
        F.coalesce(F.try_divide(revenue, conv_d), F.lit(0.0)).alias("avg_revenue_per_converting_user"),
    )
