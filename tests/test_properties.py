"""Properties that hold for any input."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import TOUCH_SCHEMA
from touchcredit.operators import metrics, transitions
from touchcredit.operators.prepare import clean_touches
from touchcredit.plans.pipeline import AttributionRun, touch_statistics

touch = st.tuples(
    st.sampled_from(["u1", "u2", "u3", "u4"]),
    st.integers(min_value=0, max_value=6),
    st.integers(min_value=0, max_value=50),
    st.sampled_from(["a", "b", "c", " a", "A"]),
    st.sampled_from(["click", "purchase", "signup"]),
    st.one_of(st.none(), st.sampled_from([0.0, -5.0, 10.0, 25.5, float("nan")])),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(touch, min_size=1, max_size=30))
def test_invariants(spark, rows):
    touches = clean_touches(spark.createDataFrame(rows, TOUCH_SCHEMA))
    run = AttributionRun(touches)
    summary = run.summary.first()
    R = summary.total_revenue
    credits = run.credits.collect()
    for model in ("last_click", "linear", "time_decay", "markov"):
        total = sum(r.credit for r in credits if r.model == model)
        if model == "markov" and total == 0:
            continue
        if R > 0:
            assert total == pytest.approx(R, rel=1e-9, abs=1e-9), model
    stats = run.stats
    probs = {}
    for r in transitions.transition_probabilities(stats).collect():
        probs[r.source] = probs.get(r.source, 0.0) + r.probability
    assert all(v == pytest.approx(1.0) for v in probs.values())
    journeys = sum(r.n for r in transitions.flow_edges(stats).collect() if r.source == "START")
    flow_total = sum(r.n for r in transitions.flow_edges(stats).collect())
    assert flow_total == summary.total_touches + journeys
    hist = metrics.journey_length_histogram(stats).collect()
    assert sum(r.journeys for r in hist) == journeys
    # Partitioning of the input changes nothing.
    shuffled = touch_statistics(touches.repartition(5))
    again = sorted((r.user_id, r.position, r.journeys_containing, r.journey_ends) for r in shuffled.collect())
    assert again == sorted((r.user_id, r.position, r.journeys_containing, r.journey_ends) for r in stats.collect())
