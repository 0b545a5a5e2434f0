"""Binding source columns to attribution roles and cleaning touches.

A *touch* is one contact between a user and a marketing channel. Attribution
works on five roles: ``user_id``, ``timestamp``, ``channel``, ``event_type`` and
``revenue``, plus optional tie-breaking columns that fix the order of touches
sharing a timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.cleaning import channel_label, clean_amount, date_bounds

ROLES = ("user_id", "timestamp", "channel", "event_type", "revenue")

# Column binding of the tracker's event log (touch_events).
TRACKER_BINDING = {
    "user_id": "client_id",
    "timestamp": "event_time",
    "channel": "traffic_source",
    "event_type": "action",
    "revenue": "amount",
}


def map_columns(
    df: DataFrame,
    user_col: str,
    timestamp_col: str,
    channel_col: str,
    event_col: str | None,
    revenue_col: str,
    seq_col: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Bind source columns to the attribution roles, values unchanged.

    Raises ``ValueError`` naming the first bound column the table lacks. One
    source column may fill two roles. ``seq_col``, when given, is carried as
    ``seq`` to break ties between touches with equal timestamps. ``keep`` lists
    further columns to carry under their own names.
    """
    binding = [
        ("user_id", user_col),
        ("timestamp", timestamp_col),
        ("channel", channel_col),
        ("event_type", event_col),
        ("revenue", revenue_col),
        ("seq", seq_col),
    ]
    present = set(df.columns)
    for role, src in binding:
        if src is not None and src not in present:
            raise ValueError(f"column {src!r} for role {role!r} is missing from the source table")
    for src in keep:
        if src not in present:
            raise ValueError(f"column {src!r} is missing from the source table")
    cols = [F.col(src).alias(role) for role, src in binding if src is not None]
    if event_col is None:
        cols.insert(3, F.lit(None).cast("string").alias("event_type"))
    cols += [F.col(k) for k in keep]
    return df.select(*cols)


def clean_touches(mapped: DataFrame) -> DataFrame:
    """Prepared touches: drop rows without user or time, clean revenue and channel.

    Revenue null or NaN becomes 0.0 (refunds stay negative) and a null channel
    becomes ``(unknown)``. Channel text is otherwise kept exactly: no trimming,
    case folding or Unicode normalisation. Nothing is deduplicated.
    """
    out = mapped.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return out.withColumns(
        {
            "revenue": clean_amount("revenue"),
            "channel": channel_label("channel"),
        }
    )


def prepare_tracker_events(
    events: DataFrame,
    channel_col: str = "traffic_source",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Prepared touches from the tracker's event log, with ``event_id`` as ``seq``."""
    mapped = map_columns(
        events,
        user_col=TRACKER_BINDING["user_id"],
        timestamp_col=TRACKER_BINDING["timestamp"],
        channel_col=channel_col,
        event_col=TRACKER_BINDING["event_type"],
        revenue_col=TRACKER_BINDING["revenue"],
        seq_col="event_id",
        keep=keep,
    )
    prepared = clean_touches(mapped)
    return prepared.withColumn("user_id", F.col("user_id").cast("string"))


def filter_date_range(
    df: DataFrame,
    ts_col: str,
    start_date: str | None = None,
    end_date: str | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Keep rows whose timestamp lies between two inclusive date bounds.

    Applied before journeys are built, so history before the start is cut off
    too. See :func:`touchcredit.functions.cleaning.date_bounds`.
    """
    return df.where(date_bounds(ts_col, start_date, end_date, whole_end_day))


def conversion_flag(
    conversion_types: Sequence[str] | None = None,
) -> Column:
    """The predicate that makes a prepared touch a conversion.

    By default a conversion is a touch with positive revenue, whatever its event
    type. With ``conversion_types`` it is a touch whose event type is one of
    them, matched exactly, whatever its revenue.
    """
    if conversion_types is None:
        return F.col("revenue") > 0
    return F.coalesce(F.col("event_type").isin(list(conversion_types)), F.lit(False))


def conversion_events(touches: DataFrame) -> DataFrame:
    """Prepared touches that count as conversions: revenue above zero."""
    return touches.where(F.col("revenue") > 0)


def quarantine_split(
    events: DataFrame,
    user_col: str = "client_id",
    time_col: str = "event_time",
) -> tuple[DataFrame, DataFrame]:
    """Split raw events into usable rows and quarantined rows with a reason.

    A row is quarantined as ``missing_user`` when its user is null, otherwise as
    ``missing_time`` when its time is null. The clean rows are returned
    unchanged; together the two outputs are exactly the input.
    """
    reason = (
        F.when(F.col(user_col).isNull(), F.lit("missing_user"))
        .when(F.col(time_col).isNull(), F.lit("missing_time"))
    )
    tagged = events.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad
