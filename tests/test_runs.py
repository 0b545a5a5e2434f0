"""A requested run gives the same credits as the equivalent report."""

import os
import uuid

import pytest

from touchcredit.plans import reports, runs
from touchcredit.sources.storage import work_root

BASE = {
    "source": "parquet",
    "source_table": "touch_events",
    "model": "both",
    "start_date": None,
    "end_date": None,
    "user_col": "client_id",
    "timestamp_col": "event_time",
    "channel_col": "traffic_source",
    "event_col": "action",
    "revenue_col": "amount",
    "decay": None,
    "conversion_actions": None,
    "sankey": False,
    "export_path": None,
}


def run_credits(spark, path, **changes):
    req = {**BASE, "run_id": 7, **changes}
    out = f"{work_root(spark)}/runs-test/{uuid.uuid4().hex}"
    folder = runs.run_request(spark, path, req, out)
    return {(r.model, r.channel): r.credit for r in spark.read.parquet(folder).collect()}


def long_form(comparison, models=("last_click", "linear", "time_decay", "markov")):
    return {(m, r.channel): r[m] for r in comparison.collect() for m in models}


@pytest.fixture(scope="module")
def path(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-9), k


def test_parquet_run_equals_the_comparison(spark, path):
    same(run_credits(spark, path), long_form(reports.attribution_report(spark, path)))


def test_database_run_equals_the_database_report(spark, path):
    got = run_credits(
        spark, path, source="postgres", source_table="warehouse_events", user_col="user_id",
        timestamp_col="timestamp", channel_col="channel", event_col="event_type", revenue_col="revenue",
        start_date="2026-04-01", end_date="2026-04-30",
    )
    same(got, long_form(reports.database_attribution_report(spark, path)))


def test_event_type_run_equals_the_event_type_comparison(spark, path):
    got = run_credits(spark, path, conversion_actions=["purchase", "signup"])
    same(got, long_form(reports.event_type_model_comparison(spark, path)))


def test_single_model_run_has_only_that_model(spark, path):
    got = run_credits(spark, path, model="last-click", decay=0.8)
    assert {m for m, _ in got} == {"last_click"}
    # Alone, last click has a row per channel that ends a journey; the full
    # comparison also lists the other channels with 0.0.
    full = long_form(reports.attribution_report(spark, path), ("last_click",))
    same(got, {k: v for k, v in full.items() if k in got})
    assert all(v == 0.0 for k, v in full.items() if k not in got)


def test_a_run_stopped_after_its_csv_goes_on(spark, path, monkeypatch):
    req = {**BASE, "run_id": 7, "export_path": "exports/x"}
    out = f"{work_root(spark)}/runs-test/{uuid.uuid4().hex}"
    real = runs.write_once

    def stopping(spark, part, write, folder=None):
        def then_stop(p):
            write(p)
            raise RuntimeError("stopped")

        return real(spark, part, then_stop, folder)

    monkeypatch.setattr(runs, "write_once", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        runs.run_request(spark, path, req, out)
    monkeypatch.setattr(runs, "write_once", real)
    folder = runs.run_request(spark, path, req, out)
    got = {(r.model, r.channel): r.credit for r in spark.read.parquet(folder).collect()}
    same(got, long_form(reports.attribution_report(spark, path)))
    exported = spark.read.option("header", "true").csv(f"{out}/exports/x")
    assert exported.count() == len({channel for _, channel in got})


def test_tables_are_read_once_for_requests_with_the_same_columns(spark, path, monkeypatch):
    read, ordered = [], []
    real_read, real_scan = runs.table_touches, runs.scan_totals
    monkeypatch.setattr(runs, "table_touches", lambda s, b, r: read.append(runs._input_key(r)) or real_read(s, b, r))
    monkeypatch.setattr(runs, "scan_totals", lambda t, ties, r: ordered.append(runs._scan_key(r)) or real_scan(t, ties, r))
    out = f"{work_root(spark)}/runs-test/{uuid.uuid4().hex}"
    got = runs.run_requests(spark, path, out)
    n_runs = got.select("run_id").distinct().count()
    assert len(read) == len(set(read)) < len(ordered) == len(set(ordered)) <= n_runs
    first = sorted(map(str, got.collect()))
    assert sorted(map(str, runs.run_requests(spark, path, out).collect())) == first
    assert len(ordered) == len(set(ordered))


def test_invalid_requests_in_the_request_table(spark, path):
    got = {r.run_id: r.error_kind for r in runs.validate_run_requests(spark, path).where("not valid").collect()}
    assert got == {
        1099518970739: "model",
        1099518975624: "model",
        1099518980509: "decay",
        1099518986371: "column",
        1099518991256: "source",
        1099518996141: "date",
        1099519002003: "table",
        1099519007865: "column",
    }
