"""Jobs over an empty event table finish without error."""

import os
import uuid

import pytest

from touchcredit.plans import jobs, reports
from touchcredit.sources.storage import work_root

TOUCH_JOBS = [
    jobs.clean_touches, jobs.ordered_touches, jobs.journeys, jobs.event_type_journeys, jobs.journey_summary,
    jobs.touches_by_channel, jobs.journey_length_histogram, jobs.journey_length_quantiles,
    jobs.daily_conversion_metrics, jobs.top_users_by_touches, jobs.last_click_credits, jobs.linear_credits,
    jobs.time_decay_credits, jobs.removal_effects, jobs.markov_credits, jobs.rescaled_credits,
    jobs.value_weighted_credits, jobs.time_decay_sweep, jobs.channel_rank_by_model, jobs.model_comparison,
    jobs.channel_ranking, jobs.markov_chain_credits, jobs.transition_probabilities, jobs.start_probabilities,
    jobs.ending_rates, jobs.flow_edges, jobs.flow_nodes, jobs.flow_edges_split_outcomes,
    jobs.absorbing_chain_transitions, jobs.top_journey_paths, jobs.top_journey_paths_by_value, jobs.credit_standard_errors, jobs.approx_distinct_paths,
    reports.attribution_report, reports.weekly_model_comparison, reports.country_model_comparison,
    reports.touch_quality_report, reports.late_touch_report, reports.approx_users_per_channel_day,
]


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir):
    folder = f"{work_root(spark)}/empty-tables/{uuid.uuid4().hex}"
    events = spark.read.parquet(os.path.join(data_dir, "sf0.001", "touch_events.parquet"))
    events.limit(0).write.parquet(f"{folder}/touch_events.parquet")
    return folder


@pytest.mark.parametrize("job", TOUCH_JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_empty_input(spark, empty_dir, job):
    job(spark, empty_dir).collect()


def test_empty_report_has_no_rows_and_zero_summary(spark, empty_dir):
    assert reports.attribution_report(spark, empty_dir).count() == 0
    summary = jobs.journey_summary(spark, empty_dir).first()
    assert tuple(summary) == (0, 0, 0, 0, 0.0, 0.0, 0.0)
