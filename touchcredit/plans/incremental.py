"""Keeping a stored journeys table current as events arrive in daily batches.

Batches are the calendar dates of ``ingested_at``, merged in date order. A user's
touches are stored by the day on which they happened, each with its place among the
user's touches of that day. Where a day begins in the user's whole history follows from
the numbers of touches on earlier days, which are added up when the table is
read. So touches that arrive in order extend the journeys without any old touch being
read, and a late one renumbers its own day only, although it changes all later journeys
and may turn a non-converting user into a converting one.

The store is an append-only set of batch folders: the batch's touches by day, and the
days of users that it renumbered. Both are committed once. A batch is known by its date
and by a checksum over its rows and those of all earlier dates, so a new date is
merged when it appears, and rows added to an old date bring that date and the
later ones in again. The current table takes, for each user and day, the latest
batch that touched them. A stopped merge resumes at the first uncommitted
batch, and merging a batch again changes nothing.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.operators.journeys import journeys_from_stats
from touchcredit.operators.prepare import prepare_tracker_events
from touchcredit.plans.pipeline import touch_statistics
from touchcredit.sources.storage import committed_attempt, store_dir, write_once
from touchcredit.sources.tables import read_table

#: What is stored of each touch in its user's day.
PLACED = "user_id string, day date, batch string, position long, prefix_length long, channel string, is_conv boolean, revenue double"
PLACED_COLUMNS = [c.split()[0] for c in PLACED.split(", ")]


def _batches(touches: DataFrame) -> tuple[dict[str, str], dict[str, set[str]]]:
    """For every batch, in date order, its key (a chain of checksums by date) and the
    days on which its touches happened."""
    days = touches.groupBy("batch").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("seq", "ingested_at")).alias("h"),
        F.collect_set(F.col("day").cast("string")).alias("days"),
    )
    keys, happened, chain = {}, {}, ""
    for r in days.orderBy("batch").collect():
        chain = hashlib.sha1(f"{chain}/{r['batch']}/{r['n']}/{r['h']}".encode()).hexdigest()[:16]
        keys[r["batch"]] = f"{r['batch']}-{chain}"
        happened[r["batch"]] = set(r["days"])
    return keys, happened


def merge_journey_batches(spark: SparkSession, events: DataFrame, out_dir: str, parallel_batches: int = 8) -> DataFrame:
    """Merge the new daily batches of ``events`` into the store; return the current table.

    A batch reads the stored touches of its own days only. These depend on the rows
    ingested up to its date alone, so several new batches run as concurrent Spark jobs.
    """
    touches = prepare_tracker_events(events, keep=("ingested_at",)).withColumns(
        {"batch": F.date_format("ingested_at", "yyyy-MM-dd"), "day": F.to_date("timestamp")}
    )
    kept = touches.drop("ingested_at", "batch").schema
    keys, days = _batches(touches)
    done = {batch: committed_attempt(spark, f"{out_dir}/batches/{key}") for batch, key in keys.items()}
    new = [batch for batch, folder in done.items() if folder is None]

    def store(batch: str) -> str:
        arriving = touches.where(F.col("batch") == batch).select(*kept.names, F.col("day").alias("part")).repartition("part")
        return write_once(spark, f"{out_dir}/touches/{keys[batch]}", lambda p: arriving.write.partitionBy("part").parquet(p))

    def merge(batch: str) -> str:
        # The folders of this batch's days, in this batch and those before it.
        paths = {b: [f"{stored[b]}/part={d}" for d in sorted(days[b] & days[batch])] for b in stored if b <= batch}
        rows = spark.read.schema(kept)
        affected = rows.parquet(*paths[batch]).select("user_id", "day").distinct()
        known = rows.parquet(*(path for found in paths.values() for path in found)).join(affected, ["user_id", "day"], "left_semi")
        placed = touch_statistics(known, keys=("user_id", "day")).withColumn("batch", F.lit(batch)).select(*PLACED_COLUMNS)
        return write_once(spark, f"{out_dir}/batches/{keys[batch]}", lambda p: placed.write.parquet(p))

    with ThreadPoolExecutor(max_workers=max(1, parallel_batches)) as pool:
        needed = [b for b in keys if any(b <= n and days[b] & days[n] for n in new)]
        stored = dict(zip(needed, pool.map(store, needed), strict=True))
        done |= dict(zip(new, pool.map(merge, new), strict=True))
    return current_journeys(spark, list(done.values()))


def current_journeys(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The journeys of all users, from the latest batch that touched each of their days."""
    placed = spark.read.schema(PLACED).parquet(*folders) if folders else spark.createDataFrame([], PLACED)
    parts = placed.groupBy("user_id", "day", "batch").agg(F.count("*").alias("_n"), F.count_if("is_conv").alias("_conversions"))
    latest = F.row_number().over(Window.partitionBy("user_id", "day").orderBy(F.desc("batch")))
    user = Window.partitionBy("user_id")
    before = user.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.withColumn("_r", latest)
        .where("_r = 1")
        .select(
            "user_id",
            "day",
            "batch",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
            F.sum("_n").over(user).alias("_all"),
            (F.sum("_conversions").over(user) == 0).alias("_never"),
        )
    )
    position = F.col("position") + F.col("_before")
    stats = placed.join(offsets, ["user_id", "day", "batch"]).withColumns(
        {
            "position": position,
            "prefix_length": F.col("prefix_length") + F.col("_before"),
            "dropout_ends": (F.col("_never") & (position == F.col("_all"))).cast("long"),
        }
    )
    return journeys_from_stats(stats).select("user_id", "journey", "total_revenue", "has_conversion")


def journeys_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge touch_events day by day into a journeys store; return the final table."""
    events = read_table(spark, base_dir, "touch_events")
    return merge_journey_batches(spark, events, store_dir(spark, "journeys_incremental_merge", base_dir))
