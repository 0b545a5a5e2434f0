"""Sums that are extended touch by touch equal those over the whole history."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from touchcredit.operators import ledger, models
from touchcredit.operators.scan import journey_touch_stats

SCHEMA = "user_id string, timestamp timestamp_ntz, channel string, event_type string, revenue double, seq long"


def made_up_touches(n, seed):
    rng = random.Random(seed)
    start = dt.datetime(2026, 4, 1)
    return [
        (rng.choice(["u1", "u1", "u2", "u3", f"v{k % 9}"]), start + dt.timedelta(minutes=rng.randrange(300)), rng.choice("abc"), "click", rng.choice([0.0, 0.0, 0.0, -3.0, 20.0]), k)
        for k in range(n)
    ]


@pytest.mark.parametrize("decay", [0.0, 0.5, 1.0])
def test_extended_in_steps_equals_the_whole(spark, decay):
    touches = spark.createDataFrame(made_up_touches(300, 5) + [("w", dt.datetime(2026, 4, 1, k), "a", "click", 0.0, 900 + k) for k in (0, 4)], SCHEMA)
    sums = spark.createDataFrame([], ledger.LEDGER_SCHEMA)
    for first, last in ((0, 100), (100, 101), (101, 230), (230, 300)):
        minute = F.hour("timestamp") * 60 + F.minute("timestamp")
        sums = ledger.extended(sums, touches.where((minute >= first) & (minute < last)), decay)
    got = {(r.user_id, r.channel): [r[c] for c in models.WEIGHT_COLUMNS_1] for r in ledger.user_weights(sums, decay).collect()}
    whole = journey_touch_stats(touches.withColumn("is_conv", F.col("revenue") > 0), decays=(decay,))
    want = {(r.user_id, r.channel): [r[c] for c in models.WEIGHT_COLUMNS_1] for r in models.channel_sums(whole, ["user_id"]).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key
