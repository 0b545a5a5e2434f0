"""Whole attribution jobs that read a source, attribute, and write their outputs.

Each ``run_*`` function does the full job for one source and writes every
output under ``out_dir`` (see :mod:`touchcredit.sources.storage`); the
``(spark, base_dir)`` wrappers choose ``out_dir`` inside the session's shared
work folder and return the model comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.functions.cleaning import channel_label, lenient_number, strip_unicode_space
from touchcredit.operators import models, transitions
from touchcredit.operators.prepare import (
    ROLES,
    clean_touches,
    filter_date_range,
    map_columns,
    prepare_tracker_events,
    quarantine_split,
)
from touchcredit.operators.restatements import restated_credits, weekly_editions
from touchcredit.plans.pipeline import AttributionRun
from touchcredit.sources import database, landing
from touchcredit.sources.files import prepare_csv_events, read_credits_csv, read_events_csv, write_credits_csv
from touchcredit.sources.storage import committed_parts, new_run_dir, store_dir, stored, write_once
from touchcredit.sources.tables import read_table, table_state

# Bounds of the database report.
DATABASE_START, DATABASE_END = "2026-04-01", "2026-04-30"
# What read_database_query asks for unless the user says otherwise.
DATABASE_QUERY = "SELECT * FROM {events} WHERE channel IS NOT NULL"


@dataclass
class ReportOutputs:
    """Folders written by a whole attribution job, and its comparison."""

    comparison: DataFrame
    summary: DataFrame
    ranking: DataFrame | None
    csv_folder: str | None
    flow_edges: DataFrame | None
    flow_nodes: DataFrame | None


def run_attribution(
    spark: SparkSession,
    run: AttributionRun,
    out_dir: str,
    export_csv: bool = True,
    flows: bool = True,
) -> ReportOutputs:
    """Compute and write summary, comparison, ranking, CSV export and flow graph.

    ``out_dir`` must be new. The ordered scan runs once, for the totals per channel
    pair that all outputs come from.
    """
    run.persist()
    summary = stored(run.summary, f"{out_dir}/summary")
    comparison = stored(run.comparison, f"{out_dir}/comparison")
    ranking = None
    if run.ranking is not None:
        ranking = stored(run.ranking, f"{out_dir}/ranking")
    csv_folder = None
    if export_csv:
        csv_folder = f"{out_dir}/credits_csv"
        write_credits_csv(comparison, csv_folder, run.models)
    edges = nodes = None
    if flows:
        edges = stored(run.flow_edges, f"{out_dir}/flow_edges")
        nodes = stored(transitions.flow_nodes(edges), f"{out_dir}/flow_nodes")
    return ReportOutputs(comparison, summary, ranking, csv_folder, edges, nodes)


def _comparison_columns(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return df.select(*group_cols, "channel", *models.MODEL_NAMES, "delta")


# --------------------------------------------------------------- touch_events


def attribution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job on touch_events with default settings; returns the comparison."""
    events = read_table(spark, base_dir, "touch_events")
    run = AttributionRun(prepare_tracker_events(events))
    out = run_attribution(spark, run, new_run_dir(spark, "attribution_report"))
    return _comparison_columns(out.comparison)


def credits_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the comparison as one CSV file sorted by channel; return its lines."""
    events = read_table(spark, base_dir, "touch_events")
    run = AttributionRun(prepare_tracker_events(events))
    out = run_attribution(
        spark, run, new_run_dir(spark, "credits_csv_export"), flows=False
    )
    return read_credits_csv(spark, out.csv_folder, run.models)


def sankey_flow_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flow diagram's node and edge tables; return edges with node indices."""
    events = read_table(spark, base_dir, "touch_events")
    run = AttributionRun(prepare_tracker_events(events)).persist()
    out_dir = new_run_dir(spark, "sankey_flow_export")
    edges = stored(run.flow_edges, f"{out_dir}/edges")
    nodes = stored(transitions.flow_nodes(edges), f"{out_dir}/nodes")
    return transitions.indexed_flow_edges(edges, nodes)


def quarantine_invalid_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write clean and quarantined touch_events rows; return the quarantined ones."""
    events = read_table(spark, base_dir, "touch_events")
    clean, bad = quarantine_split(events)
    out_dir = new_run_dir(spark, "quarantine_invalid_touches")
    stored(clean, f"{out_dir}/clean")
    bad = stored(bad, f"{out_dir}/quarantined")
    return bad.select("event_id", "ingested_at", "reason")


# ------------------------------------------------------------ segmented views


def _segmented_comparison(prepared: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    run = AttributionRun(prepared, group_cols=tuple(group_cols))
    return _comparison_columns(run.comparison, group_cols)


def weekly_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comparison per calendar week (Monday start), each week on its own."""
    prepared = prepare_tracker_events(read_table(spark, base_dir, "touch_events"))
    prepared = prepared.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("timestamp"))))
    return _segmented_comparison(prepared, ["week_start"])


def country_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comparison per country; a null country is a segment of its own."""
    prepared = prepare_tracker_events(read_table(spark, base_dir, "touch_events"), keep=["country"])
    return _segmented_comparison(prepared, ["country"])


def campaign_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comparison with campaigns (utm_campaign) as channels."""
    prepared = prepare_tracker_events(read_table(spark, base_dir, "touch_events"), channel_col="utm_campaign")
    return _comparison_columns(AttributionRun(prepared).comparison)


def range_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comparison over 2026-04-06 .. 2026-04-19 00:00, earlier history cut off."""
    events = filter_date_range(read_table(spark, base_dir, "touch_events"), "event_time", "2026-04-06", "2026-04-19")
    return _comparison_columns(AttributionRun(prepare_tracker_events(events)).comparison)


def event_type_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comparison with purchases and signups as conversions by event type."""
    prepared = prepare_tracker_events(read_table(spark, base_dir, "touch_events"))
    run = AttributionRun(prepared, conversion_types=("purchase", "signup"))
    return _comparison_columns(run.comparison)


# --------------------------------------------------------- landed CSV exports


def parse_csv_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write typed touches and set-aside lines of landing_csv_rows; return the touches."""
    rows = read_table(spark, base_dir, "landing_csv_rows")
    touches, rejects = landing.parse_landed_lines(rows)
    out_dir = new_run_dir(spark, "parse_csv_touches")
    stored(rejects, f"{out_dir}/set_aside")
    return stored(touches, f"{out_dir}/touches")


def csv_line_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per landed file and outcome (accepted or the reason set aside)."""
    return landing.line_outcome_counts(read_table(spark, base_dir, "landing_csv_rows"))


def csv_attribution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job on landed CSV lines; file_name, line_no break timestamp ties."""
    rows = read_table(spark, base_dir, "landing_csv_rows")
    touches, rejects = landing.parse_landed_lines(rows)
    out_dir = new_run_dir(spark, "csv_attribution_report")
    stored(rejects, f"{out_dir}/set_aside")
    run = AttributionRun(touches, ties=("file_name", "line_no"))
    out = run_attribution(spark, run, out_dir, flows=False)
    return _comparison_columns(out.comparison)


def csv_file_report(
    spark: SparkSession,
    path: str,
    out_dir: str,
    user_col: str,
    timestamp_col: str,
    channel_col: str,
    event_col: str,
    revenue_col: str,
    seq_col: str | None = None,
    model: str = "both",
    decay: float = 0.5,
    start_date: str | None = None,
    end_date: str | None = None,
) -> ReportOutputs:
    """The whole job on CSV files with a header line, written to the new folder ``out_dir``.

    Fails with an error that names the first column the files lack.
    """
    raw = read_events_csv(spark, path)
    touches = prepare_csv_events(raw, user_col, timestamp_col, channel_col, event_col, revenue_col, seq_col)
    touches = filter_date_range(touches, "timestamp", start_date, end_date)
    run = AttributionRun(touches, model_choice=model, decay=decay, ties=("seq",) if seq_col else ())
    return run_attribution(spark, run, out_dir)


# ------------------------------------------------------------- database table


def warehouse_events_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change history into a stored table keyed by event_id; return its events.

    The store keeps a snapshot for each state of the history. A changed history is
    merged into the latest snapshot, and an unchanged one is not merged again.
    """
    root = store_dir(spark, "warehouse_events_current", base_dir)
    snapshots = committed_parts(spark, root)
    state = table_state(spark, base_dir, "warehouse_events")
    latest = max(snapshots, default=None)
    if latest is None or not latest.endswith(state):
        before = None if latest is None else spark.read.parquet(snapshots[latest])
        merged = database.merge_versions(before, read_table(spark, base_dir, "warehouse_events"))
        folder = write_once(spark, f"{root}/{len(snapshots):09d}-{state}", lambda p: merged.write.parquet(p))
    else:
        folder = snapshots[latest]
    return database.current_versions(spark.read.parquet(folder)).select(
        "event_id", "user_id", "timestamp", "channel", "event_type", "revenue", "updated_at"
    )


def read_database_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current database rows as touches, revenue text read leniently."""
    current = database.current_versions(read_table(spark, base_dir, "warehouse_events"))
    return database.database_touches(current)


def read_database_query(spark: SparkSession, base_dir: str, query: str = DATABASE_QUERY) -> DataFrame:
    """Events read through a user's SQL query, which wins over the table name.

    The query sees each event's current version as ``{events}``. Here it
    runs over a table of the lake; against an external database the same query goes
    through :func:`touchcredit.sources.database.read_jdbc`.
    """
    current = database.current_versions(read_table(spark, base_dir, "warehouse_events"))
    return database.database_touches(database.query_events(current, query))


def _database_prepared(current: DataFrame, start: str | None, end: str | None) -> DataFrame:
    touches = database.database_touches(current, start, end)
    return touches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("user_id").cast("string").alias("user_id"),
        "timestamp",
        channel_label("channel").alias("channel"),
        "event_type",
        "revenue",
        F.col("event_id").alias("seq"),
    )


def database_attribution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job on the database table over 2026-04-01 .. 2026-04-30 00:00."""
    current = database.current_versions(read_table(spark, base_dir, "warehouse_events"))
    run = AttributionRun(_database_prepared(current, DATABASE_START, DATABASE_END))
    out_dir = new_run_dir(spark, "database_attribution_report")
    out = run_attribution(spark, run, out_dir, flows=False)
    return _comparison_columns(out.comparison)


def database_connection_report(
    spark: SparkSession,
    out_dir: str,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str = "event_id",
    columns: dict[str, str] | None = None,
    model: str = "both",
    decay: float = 0.5,
    start_date: str | None = None,
    end_date: str | None = None,
    **connection: str,
) -> ReportOutputs:
    """The whole job on events in a database, written to the new folder ``out_dir``.

    ``query`` wins over ``table``; without either the table ``events`` is read.
    ``columns`` names the source columns of roles that are called otherwise there, and
    ``connection`` holds user and password. The read is split by ``partition_column``,
    which also orders touches of one moment.
    """
    raw = database.read_jdbc_split(spark, url, partition_column, table=table, query=query, **connection)
    names = {role: role for role in ROLES} | (columns or {})
    mapped = map_columns(raw, *(names[role] for role in ROLES), seq_col=partition_column)
    touches = clean_touches(mapped.withColumn("revenue", lenient_number("revenue")))
    touches = filter_date_range(touches.withColumn("user_id", F.col("user_id").cast("string")), "timestamp", start_date, end_date)
    return run_attribution(spark, AttributionRun(touches, model_choice=model, decay=decay), out_dir)


def credit_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's credits as published when it ended, next to what they are today."""
    editions = weekly_editions(read_table(spark, base_dir, "warehouse_events"))
    groups = ("edition", "week_start")
    mapped = map_columns(editions, *ROLES, seq_col="event_id", keep=groups)
    mapped = mapped.withColumns({"revenue": lenient_number("revenue"), "user_id": F.col("user_id").cast("string")})
    return restated_credits(AttributionRun(clean_touches(mapped), group_cols=groups).comparison)


def combined_source_touches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared touches of all three sources, tagged with their source."""
    tracker = prepare_tracker_events(read_table(spark, base_dir, "touch_events")).select(
        F.lit("touch_events").alias("source"), "user_id", "timestamp", "channel", "event_type", "revenue"
    )
    csv_touches, _ = landing.parse_landed_lines(read_table(spark, base_dir, "landing_csv_rows"))
    csv_part = csv_touches.select(
        F.lit("landing_csv_rows").alias("source"), "user_id", "timestamp", "channel", "event_type", "revenue"
    )
    current = database.current_versions(read_table(spark, base_dir, "warehouse_events"))
    db_part = _database_prepared(current, None, None).select(
        F.lit("warehouse_events").alias("source"), "user_id", "timestamp", "channel", "event_type", "revenue"
    )
    return tracker.unionByName(csv_part).unionByName(db_part)


# ------------------------------------------------------------------- quality


def touch_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the dirty rows of touch_events, one row per check.

    Repeated rows are counted on (event_id, ingested_at), which identify a
    row's content in this table (a re-send has a later ingested_at).
    """
    ev = read_table(spark, base_dir, "touch_events")
    src = F.col("traffic_source")
    amt = F.col("amount")
    delay_us = F.expr("timestampdiff(MICROSECOND, event_time, ingested_at)")
    main = ev.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("client_id").isNull()).alias("null_client_id"),
        F.count_if(F.col("event_time").isNull()).alias("null_event_time"),
        F.count_if(src.isNull()).alias("null_traffic_source"),
        F.count_if(src == "").alias("empty_traffic_source"),
        F.count_if(src != strip_unicode_space(src)).alias("padded_traffic_source"),
        F.count_if(amt.isNull()).alias("null_amount"),
        F.count_if(F.isnan(amt)).alias("nan_amount"),
        F.count_if(amt < 0).alias("negative_amount"),
        F.count_if((amt > 0) & ~F.isnan(amt)).alias("positive_amount"),
        F.count_if(F.col("event_time") < F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")).alias(
            "early_event_time"
        ),
        F.count_if(delay_us > F.lit(3_600_000_000)).alias("late_rows"),
        F.countDistinct("event_id").alias("_ids"),
    )
    # Rows equal in (event_id, ingested_at) are copies of each other, so the
    # distinct rows are counted on those two columns instead of shuffling
    # whole rows; the per-pair counts give the distinct sends as well.
    sends = ev.groupBy("event_id", "ingested_at").agg(F.count(F.lit(1)).alias("_copies"))
    distinct = sends.agg(F.count(F.lit(1)).alias("_sends"))
    wide = (
        main.withColumn("_one", F.lit(1))
        .join(distinct.withColumn("_one", F.lit(1)), "_one")
        .withColumns(
            {
                "repeated_rows": F.col("total_rows") - F.col("_sends"),
                "resent_events": F.col("_sends") - F.col("_ids"),
            }
        )
    )
    checks = [
        "total_rows", "null_client_id", "null_event_time", "null_traffic_source", "empty_traffic_source",
        "padded_traffic_source", "null_amount", "nan_amount", "negative_amount", "positive_amount",
        "early_event_time", "late_rows", "repeated_rows", "resent_events",
    ]
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows")) for c in checks])
        ).alias("x")
    ).select("x.*")


def channel_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel labels that differ only in case or surrounding white space."""
    ev = read_table(spark, base_dir, "touch_events")
    labels = (
        ev.where(F.col("traffic_source").isNotNull())
        .groupBy(F.col("traffic_source").alias("label"))
        .agg(F.count(F.lit(1)).alias("touches"))
        .withColumn("normalized", F.lower(strip_unicode_space("label")))
    )
    W = Window.partitionBy("normalized")
    return (
        labels.withColumn("_k", F.count(F.lit(1)).over(W))
        .where(F.col("_k") >= 2)
        .select("normalized", "label", F.col("touches").cast("long"))
    )


def late_touch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event date: rows, rows arriving over an hour late, and the longest delay."""
    ev = read_table(spark, base_dir, "touch_events").where(F.col("event_time").isNotNull())
    delay_us = F.expr("timestampdiff(MICROSECOND, event_time, ingested_at)")
    return (
        ev.groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay_us > F.lit(3_600_000_000)).alias("late_rows"),
            F.max(delay_us).alias("_max_us"),
        )
        .select(
            "event_date",
            F.col("rows").cast("long"),
            F.col("late_rows").cast("long"),
            F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


# Sketches of 2**14 registers estimate within about 2%, and small groups almost exactly.
SKETCH_BITS = 14


def approx_users_per_channel_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact touches and approximate distinct users per day and channel."""
    prepared = prepare_tracker_events(read_table(spark, base_dir, "touch_events"))
    return prepared.groupBy(F.to_date("timestamp").alias("event_date"), "channel").agg(
        F.count(F.lit(1)).cast("long").alias("touches"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("double").alias("approx_users"),
    )
