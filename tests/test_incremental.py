"""Incremental and streaming jobs end at the batch results, late rows included."""

import datetime as dt
import uuid

import pytest

from touchcredit.operators.prepare import prepare_tracker_events
from touchcredit.plans.incremental import merge_journey_batches
from touchcredit.plans.pipeline import AttributionRun
from touchcredit.sources.storage import work_root
from touchcredit.streaming import jobs as streaming

SCHEMA = (
    "event_id bigint, client_id string, event_time timestamp_ntz, traffic_source string, action string, "
    "amount double, ingested_at timestamp_ntz"
)


def rows():
    """Made-up tracker rows over three ingest days, with a late and a re-sent row."""
    day = dt.datetime(2026, 4, 1, 12, 0)
    out = []
    eid = 0

    def add(user, minutes, channel, action, amount, arrives_days=0, late_days=0):
        nonlocal eid
        eid += 1
        t = day + dt.timedelta(minutes=minutes)
        out.append((eid, user, t, channel, action, amount, t + dt.timedelta(days=arrives_days + late_days, hours=1)))

    add("u1", 0, "email", "click", 0.0)
    add("u1", 5, "ads", "purchase", 40.0)
    add("u2", 0, "ads", "click", 0.0)
    add("u3", 0, "email", "click", 0.0, arrives_days=1)
    add("u3", 30, "organic", "purchase", 25.0, arrives_days=1)
    # Arrives two days late: becomes u2's conversion and extends its journey.
    add("u2", 10, "email", "purchase", 60.0, late_days=2)
    # Arrives late before u1's purchase: changes u1's earlier journey.
    add("u1", 2, "social", "view", 0.0, late_days=2)
    add("u1", 60, None, "click", None, arrives_days=2)
    out.append(out[0][:6] + (out[0][6] + dt.timedelta(days=2),))  # a re-send
    return out


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def as_set(df):
    return sorted((r.user_id, tuple(r.journey), r.total_revenue, r.has_conversion) for r in df.collect())


def test_incremental_merge_ends_at_the_batch_journeys(spark, events):
    out = f"{work_root(spark)}/incremental-test/{uuid.uuid4().hex}"
    merged = merge_journey_batches(spark, events, out)
    expected = AttributionRun(prepare_tracker_events(events)).journeys
    assert as_set(merged) == as_set(expected)
    # Merging again changes nothing.
    assert as_set(merge_journey_batches(spark, events, out)) == as_set(expected)


def _stream(spark, events):
    folder = f"{work_root(spark)}/stream-test/{uuid.uuid4().hex}"
    days = sorted({r.ingested_at.date() for r in events.collect()})
    for i, d in enumerate(days):
        part = events.where(events.ingested_at.cast("date") == d)
        part.coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")
    return spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/arrival=*")


@pytest.mark.parametrize("late_days", [14, 1, 0])
def test_streaming_report_ends_at_the_batch_comparison(spark, events, monkeypatch, late_days):
    # With fewer days, more rows are taken into the sums early, or set aside as too late.
    monkeypatch.setattr(streaming, "LATE_DAYS", late_days)
    out = f"{work_root(spark)}/stream-out/{uuid.uuid4().hex}"
    got = {r.channel: tuple(r)[1:] for r in streaming.streaming_model_comparison(spark, _stream(spark, events), out).collect()}
    want = {r.channel: tuple(r)[1:] for r in AttributionRun(prepare_tracker_events(events)).comparison.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9)


def test_streaming_summary_and_counts(spark, events):
    run = AttributionRun(prepare_tracker_events(events))
    out = f"{work_root(spark)}/stream-out/{uuid.uuid4().hex}"
    got = streaming.streaming_journey_summary(spark, _stream(spark, events), out).first().asDict()
    want = run.summary.first().asDict()
    assert got == pytest.approx(want)
    out = f"{work_root(spark)}/stream-out/{uuid.uuid4().hex}"
    counts = streaming.channel_touch_counts(spark, _stream(spark, events), out)
    total = sum(r.touches for r in counts.collect())
    assert total == prepare_tracker_events(events).count()


def test_a_batch_reads_only_the_state_before_it(spark, events, monkeypatch):
    monkeypatch.setattr(streaming, "LATE_DAYS", 0)
    out = f"{work_root(spark)}/stream-out/{uuid.uuid4().hex}"
    read = []
    real = streaming._table
    monkeypatch.setattr(streaming, "_table", lambda s, state, *a: read.append(state) or real(s, state, *a))
    for batch_id, day in enumerate(sorted({r.ingested_at.date() for r in events.collect()})):
        read.clear()
        streaming._advance(spark, out, events.where(events.ingested_at.cast("date") == day), batch_id, 0.5)
        assert set(read) == {streaming._state(spark, out, batch_id - 1)}
