"""Standard errors of credits, against all possible redraws of a few users."""

import itertools
import os
import statistics
from collections import defaultdict

import numpy as np
import pytest

from fixtures import EDGE_JOURNEYS, edge_touches
from touchcredit.operators.resampling import credit_standard_errors, draws_of_block
from touchcredit.plans import jobs
from touchcredit.plans.pipeline import touch_statistics


def brute_credits(journeys):
    """The four models' rescaled credits by (model, channel), from journey lists."""
    n, revenue = len(journeys), sum(j[2] for j in journeys)
    credits = defaultdict(float)
    solo = [path[0] for _, path, _, _ in journeys if len(set(path)) == 1]
    for _, path, _, _ in journeys:
        weights = [0.5 ** (len(path) - i) for i in range(1, len(path) + 1)]
        credits["last_click", path[-1]] += revenue / n
        for channel, weight in zip(path, weights, strict=True):
            credits["linear", channel] += revenue / n / len(path)
            credits["time_decay", channel] += revenue / n * weight / sum(weights)
            credits["markov", channel] += 0.0
    for channel in solo:
        credits["markov", channel] += revenue / len(solo)
    return credits


def test_standard_errors_match_all_redraws(spark):
    users = sorted({j[0] for j in EDGE_JOURNEYS})
    of_user = {u: [j for j in EDGE_JOURNEYS if j[0] == u] for u in users}
    seen = [brute_credits([j for u in drawn for j in of_user[u]]) for drawn in itertools.product(users, repeat=len(users))]
    expected = brute_credits(EDGE_JOURNEYS)
    stats = touch_statistics(edge_touches(spark))
    for block_rows in (10_000, 2):
        rows = credit_standard_errors(stats, redraws=2000, block_rows=block_rows).collect()
        assert {(r.model, r.channel) for r in rows} == set(expected)
        for r in rows:
            key = r.model, r.channel
            assert r.credit == pytest.approx(expected[key])
            assert r.standard_error == pytest.approx(statistics.pstdev(s.get(key, 0.0) for s in seen), rel=0.1), key


def test_one_user_never_varies(spark):
    stats = touch_statistics(edge_touches(spark).where("user_id = 'u1'"))
    assert {r.standard_error for r in credit_standard_errors(stats).collect()} == {0.0}


def test_draws_add_up_over_blocks():
    ends = np.array([0, 3, 3, 10, 14, 15])
    draws = np.array([draws_of_block(b, ends, 4000, seed=1) for b in range(5)])
    assert (draws.sum(axis=0) == 15).all()
    assert draws.mean(axis=1) == pytest.approx(np.diff(ends), abs=0.2)


def test_running_again_gives_the_same_rows(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    first, second = ({(r.model, r.channel): r for r in jobs.credit_standard_errors(spark, path).collect()} for _ in range(2))
    assert first.keys() == second.keys() == {(r.model, r.channel) for r in jobs.rescaled_credits(spark, path).collect()}
    for key, row in first.items():
        assert (row.credit, row.standard_error) == pytest.approx((second[key].credit, second[key].standard_error), rel=1e-9)
