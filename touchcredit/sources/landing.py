"""Landed CSV exports: one row per data line, all fields as text.

A line whose every field equals its column name is a header repeated where
files were concatenated. Lines without a user, or with an event time that
cannot be read, are set aside with a reason; every other line becomes a typed
touch. Lines keep their ``file_name`` and ``line_no``, which order touches that
share a timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.cleaning import channel_label, lenient_number, parse_event_time

# The fields of the storefront's CSV export, in file order.
CSV_FIELDS = (
    "client_id",
    "event_time",
    "traffic_source",
    "action",
    "amount",
    "country",
    "device",
    "browser",
    "utm_campaign",
    "session_id",
)

ACCEPTED = "accepted"


def line_outcome(
    fields: Sequence[str] = CSV_FIELDS,
    user_col: str = "client_id",
    time_col: str = "event_time",
) -> Column:
    """Outcome of a landed line, checked in order: header, missing_user, bad_time, accepted."""
    header = F.lit(True)
    for f in fields:
        header = header & F.coalesce(F.col(f) == F.lit(f), F.lit(False))
    return (
        F.when(header, F.lit("header"))
        .when(F.col(user_col).isNull(), F.lit("missing_user"))
        .when(parse_event_time(time_col).isNull(), F.lit("bad_time"))
        .otherwise(F.lit(ACCEPTED))
    )


def parse_landed_lines(
    rows: DataFrame,
    user_col: str = "client_id",
    timestamp_col: str = "event_time",
    channel_col: str = "traffic_source",
    event_col: str = "action",
    revenue_col: str = "amount",
    fields: Sequence[str] = CSV_FIELDS,
) -> tuple[DataFrame, DataFrame]:
    """Typed touches and set-aside lines of landed CSV rows.

    Touches: ``file_name, line_no, user_id, timestamp, channel, event_type,
    revenue``. The channel keeps its text exactly (null becomes ``(unknown)``);
    revenue is read leniently (unreadable, NaN or infinite amounts give 0.0).
    Set-aside lines: ``file_name, line_no, reason``.
    """
    tagged = rows.withColumn("_outcome", line_outcome(fields, user_col, timestamp_col))
    touches = tagged.where(F.col("_outcome") == ACCEPTED).select(
        "file_name",
        "line_no",
        F.col(user_col).cast("string").alias("user_id"),
        parse_event_time(timestamp_col).alias("timestamp"),
        channel_label(channel_col).alias("channel"),
        F.col(event_col).cast("string").alias("event_type"),
        lenient_number(revenue_col).alias("revenue"),
    )
    rejects = tagged.where(F.col("_outcome") != ACCEPTED).select(
        "file_name", "line_no", F.col("_outcome").alias("reason")
    )
    return touches, rejects


def line_outcome_counts(rows: DataFrame, fields: Sequence[str] = CSV_FIELDS) -> DataFrame:
    """Lines per file and outcome; the lines of a file sum to its row count."""
    return (
        rows.groupBy("file_name", line_outcome(fields).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("file_name", "outcome", F.col("lines").cast("long"))
    )
