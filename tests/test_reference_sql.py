"""Every job with reference SQL against DuckDB on the small and odd tables."""

import os

import pytest

from compare import duck, rows_equal
from touchcredit.plans import jobs, reports, runs, touch_views
from touchcredit.plans.reference_sql import reference_sql

JOBS = {
    "map_event_columns": jobs.map_event_columns,
    "clean_revenue": jobs.clean_revenue,
    "clean_touches": jobs.clean_touches,
    "touches_in_date_range": jobs.touches_in_date_range,
    "conversion_events": jobs.conversion_events,
    "ordered_touches": jobs.ordered_touches,
    "quarantine_invalid_touches": reports.quarantine_invalid_touches,
    "journeys": jobs.journeys,
    "converting_journeys": jobs.converting_journeys,
    "non_converting_journeys": jobs.non_converting_journeys,
    "event_type_journeys": jobs.event_type_journeys,
    "journey_summary": jobs.journey_summary,
    "touches_by_channel": jobs.touches_by_channel,
    "journey_length_histogram": jobs.journey_length_histogram,
    "top_journey_paths": jobs.top_journey_paths,
    "top_journey_paths_by_value": jobs.top_journey_paths_by_value,
    "top_users_by_touches": jobs.top_users_by_touches,
    "daily_conversion_metrics": jobs.daily_conversion_metrics,
    "last_click_credits": jobs.last_click_credits,
    "linear_credits": jobs.linear_credits,
    "time_decay_credits": jobs.time_decay_credits,
    "removal_effects": jobs.removal_effects,
    "markov_credits": jobs.markov_credits,
    "rescaled_credits": jobs.rescaled_credits,
    "value_weighted_credits": jobs.value_weighted_credits,
    "time_decay_sweep": jobs.time_decay_sweep,
    "channel_rank_by_model": jobs.channel_rank_by_model,
    "transition_probabilities": jobs.transition_probabilities,
    "start_probabilities": jobs.start_probabilities,
    "ending_rates": jobs.ending_rates,
    "model_comparison": jobs.model_comparison,
    "channel_ranking": jobs.channel_ranking,
    "flow_edges": jobs.flow_edges,
    "flow_nodes": jobs.flow_nodes,
    "flow_edges_split_outcomes": jobs.flow_edges_split_outcomes,
    "absorbing_chain_transitions": jobs.absorbing_chain_transitions,
    "sankey_flow_export": reports.sankey_flow_export,
    "credits_csv_export": reports.credits_csv_export,
    "attribution_report": reports.attribution_report,
    "weekly_model_comparison": reports.weekly_model_comparison,
    "country_model_comparison": reports.country_model_comparison,
    "campaign_credits": reports.campaign_credits,
    "range_model_comparison": reports.range_model_comparison,
    "event_type_model_comparison": reports.event_type_model_comparison,
    "parse_csv_touches": reports.parse_csv_touches,
    "csv_line_rejections": reports.csv_line_rejections,
    "csv_attribution_report": reports.csv_attribution_report,
    "warehouse_events_current": reports.warehouse_events_current,
    "read_database_events": reports.read_database_events,
    "database_attribution_report": reports.database_attribution_report,
    "credit_restatements": reports.credit_restatements,
    "combined_source_touches": reports.combined_source_touches,
    "touch_quality_report": reports.touch_quality_report,
    "channel_label_variants": reports.channel_label_variants,
    "late_touch_report": reports.late_touch_report,
    "deduplicated_touch_events": touch_views.deduplicated_touch_events,
    "conversion_lag": touch_views.conversion_lag,
    "channel_first_touch_credits": touch_views.channel_first_touch_credits,
    "touch_credits": touch_views.touch_credits,
}
SQL = reference_sql()
DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_dir):
    out = {}
    for name in DATASETS:
        path = os.path.join(data_dir, name)
        if os.path.isdir(path):
            out[name] = (path, duck(path))
    return out


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, connections, name, dataset):
    if dataset not in connections:
        pytest.skip(f"{dataset} tables not present")
    path, con = connections[dataset]
    got = JOBS[name](spark, path).collect()
    expected = con.sql(SQL[name]).fetchall()
    ok, msg = rows_equal(got, expected)
    assert ok, msg


def test_every_reference_sql_has_a_job():
    streaming_or_incremental = {
        "journeys_incremental_merge",
        "streaming_attribution_report",
        "streaming_journey_summary",
        "streaming_channel_touch_counts",
    }
    assert set(SQL) - streaming_or_incremental == set(JOBS)


def test_run_validation(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    rows = runs.validate_run_requests(spark, path).collect()
    kinds = {r.error_kind for r in rows}
    assert None in kinds and {"source", "table", "column", "model", "decay", "date"} <= kinds
    for r in rows:
        assert (r.valid, r.message is None) == (r.error_kind is None, r.error_kind is None)
