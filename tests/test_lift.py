"""Data-driven credits against a plain Newton solve over all users."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from touchcredit.operators.lift import data_driven_credits
from touchcredit.plans import jobs

SCHEMA = "user_id string, timestamp timestamp_ntz, channel string, revenue double, seq long"


def plain_credits(touches):
    """The same from lists of touches, one user at a time."""
    users = defaultdict(list)
    for t in touches:
        users[t.user_id].append(t)
    channels_of, converted = [], []
    for rows in users.values():
        last = max((t.timestamp for t in rows if t.revenue > 0), default=None)
        channels_of.append({t.channel for t in rows if last is None or t.timestamp <= last})
        converted.append(last is not None)
    channels = sorted(set().union(*channels_of))
    x = np.array([[c in met for c in channels] for met in channels_of], float)
    y = np.array(converted, float)
    revenue = sum(t.revenue for t in touches if t.revenue > 0)
    full = np.c_[np.ones(len(y)), x]
    penalty = np.diag([0.0] + [1.0] * len(channels))
    b = np.zeros(len(channels) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-full @ b))
        b -= np.linalg.solve((full.T * (p * (1 - p))) @ full + penalty, full.T @ (p - y) + penalty @ b)
    p = 1 / (1 + np.exp(-full @ b))
    lost = np.array([(p - 1 / (1 + np.exp(-(full @ b - x[:, k] * b[k + 1])))).sum() for k in range(len(channels))])
    gained = np.maximum(lost, 0)
    return {c: (int(x[:, k].sum()), lost[k], revenue * gained[k] / gained.sum()) for k, c in enumerate(channels)}


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "odd"])
def test_credits_match_a_plain_solve(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    expected = plain_credits(jobs.clean_touches(spark, folder).collect())
    got = {r.channel: (r.users, r.lost_conversions, r.credit) for r in jobs.data_driven_credits(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for channel, values in expected.items():
        assert got[channel] == pytest.approx(values, rel=1e-5, abs=1e-9)


@pytest.mark.parametrize("amounts", [(), (0.0, 0.0), (5.0, 2.0)])
def test_nothing_to_learn(spark, amounts):
    day = dt.datetime(2026, 4, 1)
    touches = [(f"u{k}", day, c, a, k) for k, a in enumerate(amounts) for c in ("ads", "mail")]
    rows = data_driven_credits(spark.createDataFrame(touches, SCHEMA)).collect()
    assert sorted(map(tuple, rows)) == ([("ads", 2, 0.0, 0.0), ("mail", 2, 0.0, 0.0)] if amounts else [])
