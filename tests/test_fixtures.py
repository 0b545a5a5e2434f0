"""Attribution results on small inputs with known answers."""

import pytest
from pyspark.sql import functions as F

from fixtures import EDGE_JOURNEYS, SAMPLE_CREDITS, edge_touches, sample_touches
from touchcredit.operators import metrics, models, transitions
from touchcredit.operators.chain import markov_chain_credits
from touchcredit.operators.journeys import journeys_from_stats
from touchcredit.plans.pipeline import AttributionRun, touch_statistics


def as_dict(df, key="channel", value="credit"):
    return {r[key]: r[value] for r in df.collect()}


def approx(d, expected, tol=1e-4):
    assert set(d) == set(expected), (d, expected)
    for k, v in expected.items():
        assert d[k] == pytest.approx(v, abs=tol), (k, d[k], v)


@pytest.fixture(scope="module")
def edge(spark):
    return touch_statistics(edge_touches(spark)).cache()


def test_edge_journeys(edge):
    got = sorted((r.user_id, tuple(r.journey), r.total_revenue, r.has_conversion) for r in journeys_from_stats(edge).collect())
    assert got == EDGE_JOURNEYS


def test_edge_summary(edge):
    row = metrics.journey_summary(edge).first().asDict()
    assert row == {
        "total_users": 5,
        "total_touches": 14,
        "conversion_users": 3,
        "non_conversion_users": 2,
        "total_revenue": 240.0,
        "conversion_rate": 60.0,
        "avg_revenue_per_converting_user": 80.0,
    }


def test_edge_models(edge):
    w = models.channel_weights(edge)
    approx(as_dict(metrics.touches_by_channel(edge), value="touches"), {"a": 5, "b": 6, "c": 3})
    approx(as_dict(models.model_credits(w, "last_click")), {"a": 40, "b": 120, "c": 80})
    approx(as_dict(models.model_credits(w, "linear")), {"a": 69.3333, "b": 102.6667, "c": 68})
    approx(as_dict(models.model_credits(w, "time_decay")), {"a": 54.3164, "b": 108.6943, "c": 76.9892})
    approx(as_dict(models.removal_effects(w), value="removal_effect"), {"a": 0, "b": 1 / 6, "c": 1 / 6})
    approx(as_dict(models.model_credits(w, "markov")), {"a": 0, "b": 120, "c": 120})


def test_edge_value_weighted(edge):
    w = models.channel_weights(edge)
    got = {(r.model, r.channel): r.credit for r in models.value_weighted_credits(w).collect()}
    expected = {
        ("last_click", "a"): 50, ("last_click", "b"): 190, ("last_click", "c"): 0,
        ("linear", "a"): 63.3333, ("linear", "b"): 166.6667, ("linear", "c"): 10,
        ("time_decay", "a"): 48.3717, ("time_decay", "b"): 178.7250, ("time_decay", "c"): 12.9032,
    }
    approx(got, expected)


def test_edge_transitions_and_flows(edge):
    tp = {(r.source, r.target): r.probability for r in transitions.transition_probabilities(edge).collect()}
    approx(tp, {("a", "b"): 3 / 4, ("a", "c"): 1 / 4, ("b", "b"): 2 / 3, ("b", "c"): 1 / 3, ("c", "a"): 1.0})
    approx(as_dict(transitions.start_probabilities(edge), value="probability"), {"a": 4 / 6, "b": 1 / 6, "c": 1 / 6})
    approx(as_dict(transitions.ending_rates(edge), value="rate"), {"a": 1 / 4, "b": 3 / 4, "c": 2 / 3})
    flows = {(r.source, r.target): r.n for r in transitions.flow_edges(edge).collect()}
    expected = {
        ("START", "a"): 4, ("START", "b"): 1, ("START", "c"): 1, ("a", "b"): 3, ("a", "c"): 1,
        ("b", "b"): 2, ("b", "c"): 1, ("c", "a"): 1,
        ("a", "CONVERSION"): 1, ("b", "CONVERSION"): 3, ("c", "CONVERSION"): 2,
    }
    assert flows == expected
    split = {(r.source, r.target): r.n for r in transitions.flow_edges(edge, split_outcomes=True).collect()}
    expected.pop(("c", "CONVERSION"))
    expected[("c", "DROPOUT")] = 2
    assert split == expected
    nodes = [r.label for r in transitions.flow_nodes(transitions.flow_edges(edge)).orderBy("node_index").collect()]
    assert nodes == ["CONVERSION", "START", "a", "b", "c"]


def test_edge_chain(edge):
    chain = transitions.absorbing_chain_transitions(edge)
    totals = edge.agg(F.sum("end_revenue").alias("R"))
    rows = {r.channel: (r.removal_effect, r.credit) for r in markov_chain_credits(chain, totals).collect()}
    approx({k: v[0] for k, v in rows.items()}, {"a": 0.8125, "b": 0.767857, "c": 0.1625})
    approx({k: v[1] for k, v in rows.items()}, {"a": 111.8852, "b": 105.7377, "c": 22.3770})


def test_edge_ranking_and_comparison(spark):
    run = AttributionRun(edge_touches(spark))
    ranks = {r.channel: (r.rank, r.label) for r in run.ranking.collect()}
    assert ranks == {"b": (1, "top"), "c": (2, None), "a": (3, "lowest")}
    delta = as_dict(run.comparison, value="delta")
    approx(delta, {"a": -40, "b": 0, "c": 40})


def test_event_type_journeys(spark):
    stats = touch_statistics(edge_touches(spark), conversion_types=("purchase", "signup"))
    got = sorted((r.user_id, tuple(r.journey), r.total_revenue, r.has_conversion) for r in journeys_from_stats(stats).collect())
    expected = [j if j[0] != "u2" else ("u2", ("a", "c"), 0.0, True) for j in EDGE_JOURNEYS]
    assert got == sorted(expected)


def test_sample_credits_to_the_cent(spark):
    run = AttributionRun(sample_touches(spark))
    rows = {r.channel: (r.last_click, r.linear, r.time_decay, r.markov) for r in run.comparison.collect()}
    assert set(rows) == set(SAMPLE_CREDITS)
    for ch, exp in SAMPLE_CREDITS.items():
        for got, want in zip(rows[ch], exp):
            assert got == pytest.approx(want, abs=0.01), (ch, got, want)
    summary = run.summary.first()
    assert (summary.total_users, summary.total_touches, summary.conversion_users) == (100, 267, 100)
    assert summary.total_revenue == pytest.approx(9951.0)
    edges = run.flow_edges.collect()
    assert len(edges) == 44 and sum(r.n for r in edges) == 367


def test_decay_limits_match_last_click_and_linear(spark):
    stats = touch_statistics(edge_touches(spark), decays=(0.0, 1.0))
    w = models.channel_weights(stats, n_decays=2)
    lc = as_dict(models.model_credits(w, "last_click"))
    d0 = as_dict(models.model_credits(w, "time_decay", decay_index=0))
    lin = as_dict(models.model_credits(w, "linear"))
    d1 = as_dict(models.model_credits(w, "time_decay", decay_index=1))
    approx(d0, {k: lc.get(k, 0.0) for k in d0}, tol=1e-9)
    approx(d1, lin, tol=1e-9)


def test_empty_input(spark):
    empty = edge_touches(spark).where(F.lit(False))
    run = AttributionRun(empty)
    assert run.comparison.count() == 0
    row = run.summary.first()
    assert row.total_users == 0 and row.total_revenue == 0.0 and row.conversion_rate == 0.0


def test_channel_named_like_a_node_fails(spark):
    bad = edge_touches(spark).withColumn("channel", F.when(F.col("channel") == "a", "START").otherwise(F.col("channel")))
    with pytest.raises(Exception, match="clashes"):
        transitions.flow_edges(touch_statistics(bad)).collect()


# Credits on the shared events table at sf0.01 with channels derived from the
# k value in props (long, overlapping journeys; every user converts), per
# channel: last_click, linear, time_decay, markov.
EVENTS_CREDITS = {
    "direct": (6649.6195, 6317.3166, 6631.4588, 2807.5226),
    "display": (12672.8256, 12966.4692, 12953.1503, 2807.5226),
    "email": (16864.9770, 17131.4549, 17141.0117, 19652.6585),
    "referral": (9733.5010, 9874.3630, 9650.9543, 14037.6132),
    "search": (29104.1318, 28518.4258, 28417.0544, 30882.7491),
    "social": (20430.7150, 20647.7406, 20662.1404, 25267.7038),
}


def test_events_table_credits(spark, data_dir):
    import os

    events = spark.read.parquet(os.path.join(data_dir, "sf0.01", "events.parquet"))
    k = F.get_json_object("props", "$.k").cast("int")
    channel = (
        F.when(k < 30, "search").when(k < 52, "social").when(k < 70, "email")
        .when(k < 84, "display").when(k < 94, "referral").otherwise("direct")
    )
    touches = events.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("ts").alias("timestamp"),
        F.col("event_id").alias("seq"),
        channel.alias("channel"),
        F.col("event_type"),
        F.when(F.col("event_type") == "purchase", F.col("value")).otherwise(F.lit(0.0)).alias("revenue"),
    )
    rows = {r.channel: (r.last_click, r.linear, r.time_decay, r.markov) for r in AttributionRun(touches).comparison.collect()}
    assert set(rows) == set(EVENTS_CREDITS)
    for ch, exp in EVENTS_CREDITS.items():
        for got, want in zip(rows[ch], exp):
            assert got == pytest.approx(want, abs=1e-3), (ch, got, want)
    assert sum(r[0] for r in rows.values()) == pytest.approx(95455.77, abs=0.01)
