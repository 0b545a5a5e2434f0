"""Physical plans: pushdown, one scan per comparison, no Python in the hot path."""

import os
import re

from touchcredit.operators.prepare import prepare_tracker_events
from touchcredit.plans import jobs, reports
from touchcredit.plans.pipeline import AttributionRun
from touchcredit.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_date_bounds_reach_the_parquet_scan(spark, data_dir):
    plan = plan_of(reports.range_model_comparison(spark, os.path.join(data_dir, "sf0.001")))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(event_time" in p and "LessThanOrEqual(event_time" in p for p in pushed)


def test_comparison_reads_the_table_once_without_python(spark, data_dir):
    plan = plan_of(jobs.model_comparison(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns(spark, data_dir):
    plan = plan_of(jobs.model_comparison(spark, os.path.join(data_dir, "sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "landing_url" not in schema and "utm_campaign" not in schema


def test_chain_uses_python_only_for_the_solve(spark, data_dir):
    plan = plan_of(jobs.markov_chain_credits(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"^\(\d+\) FlatMapGroupsInPandas", plan, re.M)) == 1
    assert "BatchEvalPython" not in plan


def test_heavy_users_are_split_with_one_scan_left(spark, data_dir):
    events = prepare_tracker_events(read_table(spark, os.path.join(data_dir, "sf0.001"), "touch_events"))
    plan = plan_of(AttributionRun(events, segment_rows=100).comparison)
    # Sizing and setting aside heavy users read the table once each, before this plan.
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
