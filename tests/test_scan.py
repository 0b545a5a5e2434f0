"""The segmented scan and the touch-level forms against brute force."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from fixtures import TOUCH_SCHEMA
from touchcredit.operators import models, scan
from touchcredit.operators.chain import chain_removal_effects
from touchcredit.operators.journeys import journeys_from_stats
from touchcredit.operators.scan import _even_segments
from touchcredit.operators.prepare import clean_touches
from touchcredit.plans.pipeline import touch_statistics
from touchcredit.sources.storage import reusable

STAT_COLUMNS = [
    "position", "prefix_length", "user_touches", "user_conversions", "journey_ends", "conversion_ends",
    "dropout_ends", "end_revenue", "journeys_containing", "linear_weight", "linear_value_weight",
    "decay_weight_0", "decay_value_weight_0", "decay_weight_1", "solo_ends", "prev_channel",
    "path_hash", "path_hash2",
]


def random_rows(seed: int, users: int = 6, max_touches: int = 40):
    rng = random.Random(seed)
    rows = []
    seq = 0
    for u in range(users):
        # One heavy user with many ties, the others short.
        n = rng.randint(1, max_touches) if u else max_touches * 3
        for _ in range(n):
            seq += 1
            conv = rng.random() < 0.15
            rows.append(
                (
                    f"u{u}",
                    rng.randint(0, n // 2),
                    seq if rng.random() > 0.1 else seq - 1,
                    rng.choice("abcd"),
                    "purchase" if conv else "click",
                    round(rng.uniform(1, 100), 2) if conv else rng.choice([0.0, None, -5.0]),
                )
            )
    return rows


def brute_force(rows, decay):
    """Journeys by literal prefixes, then the four models' per-channel sums."""
    df = pd.DataFrame(rows, columns=["user_id", "timestamp", "seq", "channel", "event_type", "revenue"])
    df["revenue"] = df["revenue"].fillna(0.0)
    journeys = []
    for _, g in df.groupby("user_id"):
        g = g.sort_values(["timestamp", "seq", "channel"])
        convs = g[g.revenue > 0]
        if convs.empty:
            journeys.append((list(g.channel), 0.0))
        for _, c in convs.iterrows():
            journeys.append((list(g[g.timestamp <= c.timestamp].channel), c.revenue))
    out = {}
    for path, _ in journeys:
        n = len(path)
        s = sum(decay ** k for k in range(n))
        for i, ch in enumerate(path, start=1):
            d = out.setdefault(ch, {"last": 0, "linear": 0.0, "decay": 0.0, "solo": 0, "touches": 0})
            d["linear"] += 1 / n
            d["decay"] += decay ** (n - i) / s
            d["touches"] += 1
        out[path[-1]]["last"] += 1
        if len(set(path)) == 1:
            out[path[0]]["solo"] += 1
    return journeys, out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("segment_rows", [1, 7])
def test_segmented_scan_equals_unsegmented(spark, seed, segment_rows):
    touches = clean_touches(spark.createDataFrame(random_rows(seed), TOUCH_SCHEMA))
    key = ["user_id", "timestamp", "seq", "channel", "revenue", "position"]

    def collect(seg):
        s = touch_statistics(touches, decays=(0.5, 0.9), segment_rows=seg)
        return sorted((tuple(r[k] for k in key), r) for r in s.collect())

    whole = collect(10_000)
    split = collect(segment_rows)
    assert [k for k, _ in whole] == [k for k, _ in split]
    for (_, a), (_, b) in zip(whole, split):
        for c in STAT_COLUMNS:
            x, y = a[c], b[c]
            if isinstance(x, float):
                assert y == pytest.approx(x, rel=1e-9, abs=1e-12), c
            else:
                assert x == y, c


@pytest.mark.parametrize("seed", [4, 5])
def test_model_sums_match_brute_force(spark, seed):
    rows = random_rows(seed)
    journeys, expected = brute_force(rows, 0.5)
    touches = clean_touches(spark.createDataFrame(rows, TOUCH_SCHEMA))
    stats = touch_statistics(touches, decays=(0.5,), segment_rows=5)
    got = {r.channel: r for r in models.channel_sums(stats).collect()}
    assert set(got) == set(expected)
    for ch, e in expected.items():
        assert got[ch]["last"] == e["last"]
        assert got[ch]["solo"] == e["solo"]
        assert got[ch]["touches"] == e["touches"]
        assert got[ch]["linear"] == pytest.approx(e["linear"], rel=1e-9)
        assert got[ch]["decay_0"] == pytest.approx(e["decay"], rel=1e-9)
    built = sorted((tuple(r.journey), r.total_revenue) for r in journeys_from_stats(stats, block_rows=3).collect())
    assert built == sorted((tuple(p), r) for p, r in journeys)


def test_long_history_decay_has_no_overflow(spark):
    # One user with 5,000 touches and a conversion every 50 touches.
    rows = [
        ("heavy", i, i, "abc"[i % 3], "purchase" if i % 50 == 49 else "click", 10.0 if i % 50 == 49 else 0.0)
        for i in range(5000)
    ]
    touches = clean_touches(spark.createDataFrame(rows, TOUCH_SCHEMA))
    for seg in (100_000, 700):
        stats = touch_statistics(touches, decays=(0.5, 0.99), segment_rows=seg)
        w = {r.channel: r for r in models.channel_sums(stats, n_decays=2).collect()}
        total = sum(r.decay_0 for r in w.values())
        assert total == pytest.approx(100.0, rel=1e-12)
        assert sum(r.decay_1 for r in w.values()) == pytest.approx(100.0, rel=1e-9)
        assert all(math.isfinite(r.decay_0) and math.isfinite(r.decay_1) for r in w.values())


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=2, max_value=7), st.integers(min_value=0, max_value=10_000))
def test_chain_removal_matches_direct_solve(k, seed):
    rng = np.random.default_rng(seed)
    channels = [f"c{i}" for i in range(k)]
    rows = []
    for s in ["START", *channels]:
        targets = channels + ["CONVERSION", "DROPOUT"]
        p = rng.random(len(targets))
        p[-2:] += 0.2
        p /= p.sum()
        rows += [(s, t, float(x)) for t, x in zip(targets, p)]
    df = pd.DataFrame(rows, columns=["source", "target", "probability"])
    got = dict(zip(*chain_removal_effects(df).values.T))

    def absorb(removed=None):
        states = ["START", *channels]
        idx = {s: i for i, s in enumerate(states)}
        Q = np.zeros((len(states), len(states)))
        r = np.zeros(len(states))
        for s, t, p in rows:
            if t == removed:
                continue
            if t == "CONVERSION":
                r[idx[s]] += p
            elif t in idx:
                Q[idx[s], idx[t]] += p
        return np.linalg.solve(np.eye(len(states)) - Q, r)[0]

    base = absorb()
    for c in channels:
        assert got[c] == pytest.approx(1 - absorb(c) / base, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("segment_rows", [3, 10_000])
def test_path_identifiers_separate_exactly_the_distinct_journeys(spark, segment_rows):
    rows = random_rows(6)
    journeys, _ = brute_force(rows, 0.5)
    touches = clean_touches(spark.createDataFrame(rows, TOUCH_SCHEMA))
    stats = touch_statistics(touches, segment_rows=segment_rows)
    ends = stats.where("is_conv or dropout_ends > 0").selectExpr(
        "case when is_conv then prefix_length else position end as n", "path_hash", "path_hash2"
    )
    assert ends.distinct().count() == len({tuple(p) for p, _ in journeys})


def test_comparison_unchanged_when_heavy_users_are_segmented(spark, data_dir):
    import os

    from touchcredit.operators.prepare import prepare_tracker_events
    from touchcredit.plans.pipeline import AttributionRun

    events = spark.read.parquet(os.path.join(data_dir, "sf0.001", "touch_events.parquet"))
    prepared = prepare_tracker_events(events)
    whole = {r.channel: tuple(r)[1:] for r in AttributionRun(prepared).comparison.collect()}
    split = {r.channel: tuple(r)[1:] for r in AttributionRun(prepared, segment_rows=25).comparison.collect()}
    assert whole.keys() == split.keys()
    for k in whole:
        assert split[k] == pytest.approx(whole[k], rel=1e-9, abs=1e-9)


def test_stray_times_leave_segments_even(spark):
    # One row in 1970 and the others within two days, as trackers deliver them.
    times = "timestamp_seconds(if(id = 0, 0, 1770000000 + id * 17))"
    rows = spark.range(10_000).selectExpr("'anonymous' AS user_id", f"{times} AS timestamp", f"unix_micros({times}) AS _t")
    counts = [r["count"] for r in _even_segments(rows, ["user_id"], 500).groupBy("_seg").count().collect()]
    assert sum(counts) == 10_000 and len(counts) == 20 and max(counts) <= 1000


def test_a_crowded_minute_is_split(spark):
    times = "timestamp_seconds(1770000000 + if(id < 200, id * 600, id % 50))"
    rows = spark.range(10_200).selectExpr("'anonymous' AS user_id", f"{times} AS timestamp", f"unix_micros({times}) AS _t")
    segments = _even_segments(rows, ["user_id"], 500)
    counts = [r["count"] for r in segments.groupBy("_seg").count().collect()]
    assert sum(counts) == 10_200 and max(counts) <= 500 + 200
    assert segments.groupBy("timestamp").agg({"_seg": "min"}).count() == segments.select("timestamp", "_seg").distinct().count()


def test_heavy_users_are_spread_over_tasks(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(scan, "reusable", lambda df: stored.append(reusable(df)) or stored[-1])
    times = "timestamp_seconds(1770000000 + id * 600)"
    touches = spark.range(16_000).selectExpr(
        "'anonymous' AS user_id", f"{times} AS timestamp", "id AS seq", "'ads' AS channel", "'click' AS event_type", "0D AS revenue"
    )
    touch_statistics(touches, segment_rows=1000)
    counts = [r["count"] for r in stored[-1].groupBy(spark_partition_id()).count().collect()]
    assert sum(counts) == 16_000 and max(counts) <= 2000
