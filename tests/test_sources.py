"""Sources, parsing functions, outputs written once, and approximate jobs."""

import os
import uuid

import duckdb
import pytest

from compare import duck
from touchcredit.functions.cleaning import is_valid_date_text, lenient_number, parse_event_time
from touchcredit.plans import jobs, reports, runs
from touchcredit.plans.reference_sql import JOURNEYS, PREPARED, _with
from touchcredit.sources import database, landing
from touchcredit.sources.storage import committed_attempt, work_root, write_once

FIELDS = landing.CSV_FIELDS


def test_event_time_forms(spark):
    cases = {
        "2026-03-05 10:11:12": "2026-03-05 10:11:12",
        " 2026-03-05T10:11:12 ": "2026-03-05 10:11:12",
        "2026-03-05 10:11": "2026-03-05 10:11:00",
        "05/03/2026 10:11": None,
        "2026-03-05T10:11": None,
        "2026-02-30 10:11:12": None,
        "unknown": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (r.p.strftime("%Y-%m-%d %H:%M:%S") if r.p else None) for r in df.select("t", parse_event_time("t").alias("p")).collect()}
    assert got == cases


def test_lenient_numbers(spark):
    cases = {"12.50": 12.5, " 7 ": 7.0, "-3.25": -3.25, "2,457.80": 0.0, "n/a": 0.0, "NaN": 0.0,
             "1e400": 0.0, "": 0.0, None: 0.0, "0": 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.x for r in df.select("v", lenient_number("v").alias("x")).collect()}
    assert got == cases


def test_date_text(spark):
    df = spark.createDataFrame([("2026-04-01",), ("2026-02-30",), ("next week",), ("2026-4-1",)], "d string")
    got = [r.ok for r in df.select(is_valid_date_text("d").alias("ok")).collect()]
    assert got == [True, False, False, False]


def test_landed_line_outcomes(spark):
    # Made-up landed lines: a repeated header, a line without a user, a bad
    # time, a short line and two good lines (one with a thousands separator).
    header = tuple(FIELDS)
    rows = [
        ("f1", 1, *header),
        ("f1", 2, None, "2026-03-05 10:00:00", "email", "click", "0", None, None, None, None, None),
        ("f1", 3, "1.2", "05/03/2026 10:00", "email", "click", "0", None, None, None, None, None),
        ("f1", 4, "1.2", "2026-03-05 10:00", "Email", "purchase", "2,457.80", None, None, None, None, None),
        ("f1", 5, "1.2", "2026-03-05 10:00:00", None, "purchase", " 12.50", None, None, None, None, None),
    ]
    schema = "file_name string, line_no bigint, " + ", ".join(f"{f} string" for f in FIELDS)
    df = spark.createDataFrame(rows, schema)
    touches, rejects = landing.parse_landed_lines(df)
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [(1, "header"), (2, "missing_user"), (3, "bad_time")]
    got = sorted((r.line_no, r.channel, r.revenue) for r in touches.collect())
    assert got == [(4, "Email", 0.0), (5, "(unknown)", 12.5)]
    counts = {(r.file_name, r.outcome): r.lines for r in landing.line_outcome_counts(df).collect()}
    assert sum(counts.values()) == 5


def test_current_versions_ignore_order_and_repeats(spark):
    rows = [
        (1, 10, "2026-04-01 10:00:00", "email", "purchase", "10.00", False, "2026-04-01 11:00:00"),
        (1, 10, "2026-04-01 10:00:00", "email", "purchase", "12.00", False, "2026-04-02 11:00:00"),
        (2, 11, "2026-04-01 10:00:00", "ads", "click", "0", False, "2026-04-01 11:00:00"),
        (2, 11, "2026-04-01 10:00:00", "ads", "click", "0", True, "2026-04-03 11:00:00"),
    ]
    schema = ("event_id bigint, user_id bigint, timestamp string, channel string, event_type string, "
              "revenue string, is_deleted boolean, updated_at string")
    history = spark.createDataFrame(rows, schema)
    state = database.merge_versions(None, history.where("updated_at > '2026-04-01 12:00:00'"))
    state = database.merge_versions(state, history)
    state = database.merge_versions(state, history.limit(1))
    current = database.current_versions(state).collect()
    assert [(r.event_id, r.revenue) for r in current] == [(1, "12.00")]


def test_jdbc_options_prefer_the_query():
    opts = database.jdbc_options("jdbc:postgresql://db:5432/app", table="events", query="SELECT * FROM t;",
                                 partition_column="event_id", lower_bound=0, upper_bound=100, num_partitions=4)
    assert opts["dbtable"] == "(SELECT * FROM t) AS user_query"
    assert opts["partitionColumn"] == "event_id" and opts["numPartitions"] == "4"
    assert database.jdbc_options("jdbc:x")["dbtable"] == "events"
    with pytest.raises(ValueError):
        database.jdbc_options("jdbc:x", partition_column="event_id")
    assert database.clickhouse_url("h") == "jdbc:clickhouse://h:8123/default"


def test_write_once_commits_and_resumes(spark):
    path = f"{work_root(spark)}/write-once-test/{uuid.uuid4().hex}"
    calls = []

    def write(folder):
        calls.append(folder)
        spark.range(3).write.parquet(folder)

    first = write_once(spark, path, write)
    second = write_once(spark, path, write)
    assert first == second == committed_attempt(spark, path) and len(calls) == 1
    assert spark.read.parquet(first).count() == 3


def test_missing_column_is_named(spark):
    from touchcredit.operators.prepare import map_columns

    df = spark.createDataFrame([("u", 1)], "client_id string, event_time bigint")
    with pytest.raises(ValueError, match="traffic_source"):
        map_columns(df, "client_id", "event_time", "traffic_source", "action", "amount")


def test_journey_length_quantiles_within_rank_error(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = jobs.journey_length_quantiles(spark, path).first()
    lengths = sorted(
        n for (n,) in duck(path).sql(_with(PREPARED, JOURNEYS) + "SELECT len(journey) FROM J").fetchall()
    )
    N = len(lengths)
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        at_most = sum(1 for x in lengths if x <= v)
        below = sum(1 for x in lengths if x < v)
        assert at_most >= (q - 0.01) * N and below <= (q + 0.01) * N
    assert got.max_length == lengths[-1]


def test_approx_users_per_channel_day(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = {(r.event_date, r.channel): (r.touches, r.approx_users) for r in reports.approx_users_per_channel_day(spark, path).collect()}
    exact = duck(path).sql(
        _with(PREPARED) + "SELECT CAST(ts AS DATE), channel, count(*), count(DISTINCT user_id) FROM t GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for d, ch, n, u in exact:
        touches, approx_users = got[(d, ch)]
        assert touches == n and abs(approx_users - u) <= 0.05 * u


def test_read_database_query_applies_the_query(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    rows = reports.read_database_query(spark, path).collect()
    assert rows and all(r.channel is not None for r in rows)


def test_validation_kinds(spark):
    cols = {"touch_events": ["client_id", "event_time", "traffic_source", "action", "amount", "event_id"]}
    base = ("parquet", "touch_events", "both", "2026-04-01", None, "client_id", "event_time", "traffic_source", "action", "amount", 0.5)
    variants = {
        1: base,
        2: ("bigquery",) + base[1:],
        3: base[:1] + ("orders",) + base[2:],
        4: base[:9] + ("revenue_usd",) + base[10:],
        5: base[:2] + ("shapley",) + base[3:],
        6: base[:10] + (2.0,),
        7: base[:3] + ("next week",) + base[4:],
    }
    rows = [(k, "2026-06-01 00:00:00", *v) for k, v in variants.items()]
    schema = ("run_id bigint, requested_at string, source string, source_table string, model string, start_date string, "
              "end_date string, user_col string, timestamp_col string, channel_col string, event_col string, "
              "revenue_col string, decay double")
    got = {r.run_id: r.error_kind for r in runs.validate_requests(spark.createDataFrame(rows, schema), cols).collect()}
    assert got == {1: None, 2: "source", 3: "table", 4: "column", 5: "model", 6: "decay", 7: "date"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_distinct_paths_within_two_percent(spark, data_dir, scale):
    path = os.path.join(data_dir, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{scale} tables not present")
    got = jobs.approx_distinct_paths(spark, path).first()
    n, distinct = duck(path).sql(_with(PREPARED, JOURNEYS) + "SELECT count(*), count(DISTINCT journey) FROM J").fetchall()[0]
    assert got.journeys == n
    assert abs(got.approx_distinct_paths - distinct) <= 0.02 * distinct


def test_credits_export_is_one_sorted_csv_file(spark, data_dir):
    df = reports.credits_csv_export(spark, os.path.join(data_dir, "sf0.001"))
    files = [f for f in df.inputFiles() if f.endswith(".csv")]
    assert len(files) == 1
    text = spark.read.text(files[0]).collect()
    assert text[0].value == "channel,last_click,linear,time_decay,markov"
    channels = [r.channel for r in df.collect()]
    assert channels == sorted(channels)


def test_quarantine_split_partitions_the_input(spark, data_dir):
    from touchcredit.operators.prepare import quarantine_split

    events = spark.read.parquet(os.path.join(data_dir, "odd", "touch_events.parquet"))
    clean, bad = quarantine_split(events)
    assert clean.count() + bad.count() == events.count()
    assert clean.where("client_id is null or event_time is null").count() == 0
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing_user", "missing_time"}
    assert bad.where("client_id is null and reason <> 'missing_user'").count() == 0


def test_date_bounds_on_the_events_table(spark, data_dir):
    from touchcredit.operators.prepare import filter_date_range

    events = spark.read.parquet(os.path.join(data_dir, "sf0.01", "events.parquet"))
    assert filter_date_range(events, "ts", "2024-01-08", "2024-01-21").count() == 4334
    assert filter_date_range(events, "ts", "2024-01-08", "2024-01-21", whole_end_day=True).count() == 4648
    only_start = filter_date_range(events, "ts", start_date="2024-01-08").count()
    only_end = filter_date_range(events, "ts", end_date="2024-01-21").count()
    assert only_start + only_end - events.count() == 4334


def test_only_decimal_numbers_and_real_times_are_read(spark):
    texts = [("12d", "2026-04-01 12:00:60"), ("0x1p3", "2026-02-30 12:00:00"), (" -12.50 ", " 2026-04-01T12:00:05 "), ("1e3", "2026-04-01 12:00"), ("1e400", "2026-04-01")]
    rows = spark.createDataFrame(texts, "n string, t string").select(lenient_number("n").alias("n"), parse_event_time("t").cast("string").alias("t")).collect()
    assert [r.n for r in rows] == [0.0, 0.0, -12.5, 1000.0, 0.0]
    assert [r.t for r in rows] == [None, None, "2026-04-01 12:00:05", "2026-04-01 12:00:00", None]


def test_database_query_sees_current_versions_only(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    asked = reports.read_database_query(spark, path)
    current = reports.read_database_events(spark, path)
    assert asked.exceptAll(current).count() == 0
    assert asked.count() == current.where("channel is not null").count()


def test_database_report_reads_in_ranges(spark, data_dir, monkeypatch):
    events = spark.read.parquet(os.path.join(data_dir, "sf0.001", "warehouse_events.parquet")).where("updated_at is not null")
    asked, conditions = [], []

    def read(spark, predicates=None, **options):
        asked.append(database.jdbc_options(**options))
        conditions.append(predicates)
        if "min(event_id)" in (options.get("query") or ""):
            return events.selectExpr("min(event_id)", "max(event_id)", "count(*)")
        return events

    monkeypatch.setattr(database, "read_jdbc", read)
    out = reports.database_connection_report(
        spark, f"{work_root(spark)}/database-test/{uuid.uuid4().hex}", database.clickhouse_url("h"), query="SELECT * FROM log", model="linear",
        start_date="2026-04-01", **database.CLICKHOUSE_LOGIN,
    )
    assert out.comparison.count() > 0 and out.summary.first().total_users > 0
    assert asked[0]["dbtable"].startswith("(SELECT min(event_id)") and "(SELECT * FROM log)" in asked[0]["dbtable"]
    assert asked[1]["dbtable"] == "(SELECT * FROM log) AS user_query" and conditions == [None, ["1 = 1"]]
    assert all((a["user"], a["password"]) == ("default", "") for a in asked)


@pytest.mark.parametrize("ids", ["range(10000)", "range(0, 40000, 4)", "clusters", "one id", "negative", "none"])
def test_database_ranges_hold_as_many_rows_whatever_the_gaps(spark, monkeypatch, ids):
    con = duckdb.connect()
    values = {
        "range(10000)": "range", "range(0, 40000, 4)": "range * 4", "one id": "CASE WHEN range < 6000 THEN 77 ELSE range END",
        "clusters": "range % 100 + 1000000000000 * (range // 5000) + 100 * (range % 5000 // 100)", "negative": "range * range - 50000000", "none": "NULL::BIGINT",
    }
    con.execute(f"CREATE TABLE log AS SELECT {values[ids]} AS id FROM range(10000) UNION ALL SELECT NULL FROM range(5)")
    queries = []

    def read(spark, predicates=None, **options):
        source = database.jdbc_options(**options)["dbtable"]
        if predicates is None:
            queries.append(source)
            columns = "low long, high long, n long" if "min(id)" in source else "bin double, n long"
            return spark.createDataFrame(con.sql(f"SELECT * FROM {source}").fetchall(), columns)
        return [con.sql(f"SELECT count(*) FROM {source} WHERE {p}").fetchall()[0][0] for p in predicates]

    monkeypatch.setattr(database, "read_jdbc", read)
    sizes = database.read_jdbc_split(spark, "jdbc:x", "id", table="log", rows_per_partition=500)
    assert sum(sizes) == 10005
    if ids == "none":
        assert len(sizes) == 1
    elif ids == "one id":
        assert sorted(sizes)[-2] <= 505 and max(sizes) <= 6500
    else:
        assert max(sizes) <= 505 and len(sizes) <= 41
    assert len(queries) <= 15


def test_csv_report_names_a_missing_column(spark, tmp_path):
    (tmp_path / "events.csv").write_text("who,when\nu,2026-04-01 10:00:00\n")
    with pytest.raises(ValueError, match="source"):
        reports.csv_file_report(spark, str(tmp_path), f"{tmp_path}/out", "who", "when", "source", "what", "worth")
