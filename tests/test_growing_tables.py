"""Reports and stores follow their tables as these grow."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from touchcredit.operators.prepare import prepare_tracker_events
from touchcredit.plans import incremental, jobs, reports, runs
from touchcredit.plans.incremental import merge_journey_batches
from touchcredit.sources.storage import work_root

TABLES = ("touch_events", "landing_csv_rows", "warehouse_events", "run_requests")


@pytest.fixture
def growing(spark, data_dir, tmp_path):
    """A folder of small tables, and a function that appends rows made up from old ones."""
    source = os.path.join(data_dir, "sf0.001")
    for t in TABLES:
        spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{tmp_path}/{t}.parquet")

    def grow():
        def add(table, **changes):
            rows = spark.read.parquet(f"{source}/{table}.parquet")
            rows.limit(20).withColumns({c: F.expr(e) for c, e in changes.items()}).select(rows.columns).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

        add("touch_events", event_id="event_id + 9000000000000", client_id="'new.1'", event_time="TIMESTAMP_NTZ'2026-04-10 10:00:00'", action="'purchase'",
            amount="1000.0D", ingested_at="TIMESTAMP_NTZ'2026-07-01 10:00:00'")
        add("landing_csv_rows", file_name="'new.csv'", client_id="'new.2'", event_time="'2026-04-10 10:00:00'", amount="'500.00'")
        add("warehouse_events", event_id="event_id + 9000000000000", user_id="77L", timestamp="TIMESTAMP_NTZ'2026-04-10 10:00:00'", revenue="'70.00'", is_deleted="false")
        # The bad line is made up too.
        add("touch_events", event_id="event_id + 9100000000000", client_id="CAST(NULL AS STRING)", ingested_at="TIMESTAMP_NTZ'2026-07-02 10:00:00'")

    return str(tmp_path), grow


def content(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def test_reports_show_rows_that_were_added(spark, growing):
    folder, grow = growing
    queries = [
        reports.attribution_report, reports.credits_csv_export, reports.sankey_flow_export, reports.quarantine_invalid_touches, reports.parse_csv_touches,
        reports.csv_attribution_report, reports.database_attribution_report, reports.warehouse_events_current,
    ]
    before = [content(q(spark, folder)) for q in queries]
    grow()
    for query, old in zip(queries, before, strict=True):
        assert content(query(spark, folder)) != old, query.__name__
    report = {r.channel: r.linear for r in reports.attribution_report(spark, folder).collect()}
    assert report == pytest.approx({r.channel: r.linear for r in jobs.model_comparison(spark, folder).collect()})


def test_stored_journeys_take_in_new_days_and_resume(spark, growing, monkeypatch):
    folder, grow = growing
    events = lambda: spark.read.parquet(f"{folder}/touch_events.parquet").where("client_id is null or client_id != 'anonymous'")
    first_days = events().where("ingested_at < '2026-03-06'")
    store = f"{work_root(spark)}/growth-test/{uuid.uuid4().hex}"
    merge_journey_batches(spark, first_days, store)

    merged = []
    real = incremental.write_once

    def stopping(spark, path, write, folder=None):
        if "/batches/" in path:
            if len(merged) == 2:
                raise RuntimeError("stopped")
            merged.append(path)
        return real(spark, path, write, folder)

    more_days = events().where("ingested_at < '2026-03-10'")
    monkeypatch.setattr(incremental, "write_once", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_journey_batches(spark, more_days, store, parallel_batches=1)
    monkeypatch.setattr(incremental, "write_once", lambda s, path, *a: ("/batches/" in path and merged.append(path)) or real(s, path, *a))
    got = merge_journey_batches(spark, more_days, store)
    assert len(merged) == len(set(merged)) <= 5
    expected = incremental.journeys_from_stats(incremental.touch_statistics(prepare_tracker_events(more_days)))
    assert content(got) == content(expected.select(got.columns))


def test_resubmitted_requests_and_changed_tables_run_again(spark, growing):
    folder, grow = growing
    requests = spark.read.parquet(f"{folder}/run_requests.parquet")
    valid = runs.validate_run_requests(spark, folder).where("valid").select("run_id", "requested_at")
    request = requests.join(valid, ["run_id", "requested_at"], "left_semi").where("source_table = 'touch_events' and model = 'both'").orderBy("run_id").first().asDict()
    store = f"{work_root(spark)}/growth-test/{uuid.uuid4().hex}"
    request |= {"start_date": None, "end_date": None, "export_path": "exports/x", "sankey": True}
    first = runs.run_request(spark, folder, request, store)
    assert runs.run_request(spark, folder, request, store) == first
    again = runs.run_request(spark, folder, request | {"requested_at": request["requested_at"].replace(year=2027), "model": "linear"}, store)
    assert {r.model for r in spark.read.parquet(again).collect()} == {"linear"}
    grow()
    grown = runs.run_request(spark, folder, request, store)
    assert content(spark.read.parquet(grown)) != content(spark.read.parquet(first))
    assert spark.read.option("header", "true").csv(f"{store}/exports/x").select("run").distinct().count() == 3
