"""Requested attribution runs: validation and execution.

A run request names a source kind, a table, the five role columns, a model, an
optional date range, decay and conversion event types, and whether to write a
comparison CSV and the flow graph. Requests are validated as a DataFrame; the
valid ones run as independent Spark jobs, several at a time, each writing its
results once under the output folder so that a stopped batch can be rerun and
skips the runs already written.

Requests share what they have in common. Each table is read and prepared once for all
requests with the same columns, and its touches are put in order once for all that
also have the same dates, decay and conversions, whatever their model and outputs.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.functions.cleaning import channel_label, clean_amount, is_valid_date_text, lenient_number
from touchcredit.operators import models, transitions
from touchcredit.operators.prepare import filter_date_range
from touchcredit.plans.pipeline import AttributionRun
from touchcredit.sources import database, landing
from touchcredit.sources.files import write_credits_csv
from touchcredit.sources.storage import committed_attempt, reusable, store_dir, write_once
from touchcredit.sources.tables import read_table, table_state

SOURCE_KINDS = ("parquet", "csv", "postgres", "clickhouse")
EVENT_TABLES = ("touch_events", "landing_csv_rows", "warehouse_events")
ROLE_COLUMNS = ("user_col", "timestamp_col", "channel_col", "event_col", "revenue_col")
DEFAULT_DECAY = 0.5

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("credit", T.DoubleType()),
    ]
)


def validate_requests(requests: DataFrame, table_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """``run_id, requested_at, valid, error_kind, message`` for every request.

    Checks, in order: source kind, table, role columns present in the table
    (exact names), model, decay within 0..1, dates written as real
    ``yyyy-MM-dd`` dates. The first failing check names the error.
    """
    cols_of = F.create_map(
        *[x for t, cols in table_columns.items() for x in (F.lit(t), F.array(*[F.lit(c) for c in cols]))]
    )
    known = cols_of[F.col("source_table")]
    missing = F.filter(
        F.array(*[F.col(c) for c in ROLE_COLUMNS]),
        lambda c: ~F.coalesce(F.array_contains(known, c), F.lit(False)),
    )
    start_bad = F.col("start_date").isNotNull() & ~is_valid_date_text("start_date")
    end_bad = F.col("end_date").isNotNull() & ~is_valid_date_text("end_date")
    decay_bad = F.col("decay").isNotNull() & ~((F.col("decay") >= 0) & (F.col("decay") <= 1))
    kind: Column = (
        F.when(~F.coalesce(F.col("source").isin(list(SOURCE_KINDS)), F.lit(False)), F.lit("source"))
        .when(~F.coalesce(F.col("source_table").isin(list(EVENT_TABLES)), F.lit(False)), F.lit("table"))
        .when(F.size(missing) > 0, F.lit("column"))
        .when(~F.coalesce(F.col("model").isin(list(models.MODEL_CHOICES)), F.lit(False)), F.lit("model"))
        .when(decay_bad, F.lit("decay"))
        .when(start_bad | end_bad, F.lit("date"))
    )
    message = (
        F.when(F.col("error_kind") == "source", F.concat(F.lit("unknown source "), F.coalesce(F.col("source"), F.lit("null"))))
        .when(F.col("error_kind") == "table", F.concat(F.lit("unknown table "), F.coalesce(F.col("source_table"), F.lit("null"))))
        .when(
            F.col("error_kind") == "column",
            F.concat(F.lit("missing column "), F.array_join(F.col("_missing"), ", "), F.lit(" in "), F.col("source_table")),
        )
        .when(F.col("error_kind") == "model", F.concat(F.lit("unknown model "), F.col("model")))
        .when(F.col("error_kind") == "decay", F.concat(F.lit("decay outside 0..1: "), F.col("decay").cast("string")))
        .when(
            F.col("error_kind") == "date",
            F.concat(
                F.lit("invalid date "),
                F.when(start_bad, F.col("start_date")).otherwise(F.col("end_date")),
            ),
        )
    )
    return (
        requests.withColumns({"error_kind": kind, "_missing": missing})
        .withColumn("message", message)
        .select(
            "run_id",
            "requested_at",
            F.col("error_kind").isNull().alias("valid"),
            "error_kind",
            "message",
        )
    )


def table_columns(spark: SparkSession, base_dir: str, tables: Sequence[str] = EVENT_TABLES) -> dict[str, list[str]]:
    """Column names of the event tables, read from their schemas only."""
    return {t: read_table(spark, base_dir, t).columns for t in tables}


def latest_requests(requests: DataFrame) -> DataFrame:
    """Per run_id, only the latest submission."""
    W = Window.partitionBy("run_id").orderBy(F.col("requested_at").desc())
    return requests.withColumn("_r", F.row_number().over(W)).where(F.col("_r") == 1).drop("_r")


def table_touches(spark: SparkSession, base_dir: str, req: Mapping) -> tuple[DataFrame, tuple[str, ...]]:
    """Prepared touches of one request's table and columns, and its tie columns."""
    table = req["source_table"]
    u, ts, ch, ev, rv = (req[c] for c in ROLE_COLUMNS)
    raw = read_table(spark, base_dir, table)
    if table == "landing_csv_rows":
        touches, _ = landing.parse_landed_lines(raw, u, ts, ch, ev, rv)
        ties: tuple[str, ...] = ("file_name", "line_no")
    else:
        if table == "warehouse_events":
            raw = database.current_versions(raw)
        revenue = raw.schema[rv].dataType
        rev = lenient_number(rv) if isinstance(revenue, T.StringType) else clean_amount(rv)
        touches = raw.select(
            F.col(u).cast("string").alias("user_id"),
            F.col(ts).alias("timestamp"),
            channel_label(ch).alias("channel"),
            F.col(ev).cast("string").alias("event_type"),
            rev.alias("revenue"),
            F.col("event_id").alias("seq"),
        )
        ties = ("seq",)
    return touches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()), ties


def _input_key(req: Mapping) -> tuple:
    """Requests with the same key read the same touches."""
    return (req["source_table"], *(req[c] for c in ROLE_COLUMNS))


def _scan_key(req: Mapping) -> tuple:
    """Requests with the same key need the same totals per channel pair."""
    return (*_input_key(req), req.get("start_date"), req.get("end_date"), _decay(req), *sorted(req.get("conversion_actions") or ()))


def _decay(req: Mapping) -> float:
    return DEFAULT_DECAY if req.get("decay") is None else float(req["decay"])


def scan_totals(touches: DataFrame, ties: tuple[str, ...], req: Mapping) -> DataFrame:
    """The stored totals that all outputs of a request come from."""
    conv = req.get("conversion_actions")
    within = filter_date_range(touches, "timestamp", req.get("start_date"), req.get("end_date"))
    return AttributionRun(within, decay=_decay(req), conversion_types=tuple(conv) if conv else None, ties=ties).persist().stats


def request_folder(spark: SparkSession, base_dir: str, req: Mapping, out_dir: str) -> str:
    """Where a request's outputs go.

    A request is known by its id and submission time, and by the state of its table:
    a resubmitted one runs again, and so does one whose table has changed.
    """
    submitted = f"{req['requested_at']:%Y%m%dT%H%M%S%f}" if req.get("requested_at") else "unsubmitted"
    return f"{out_dir}/runs/{req['run_id']}-{submitted}-{table_state(spark, base_dir, req['source_table'])}"


def _export(spark: SparkSession, run_dir: str, target: str, write: Callable[[str], None]) -> None:
    """Writes a run's CSV once. One that a stopped run has finished is kept as it is."""
    try:
        files = spark.read.format("binaryFile").load(f"{target}/attempt=*/part-*").select("path").head(1)
    except AnalysisException:
        files = []
    if files:
        write_once(spark, f"{run_dir}/csv", lambda p: None, folder=files[0].path.rsplit("/", 1)[0])
    else:
        write_once(spark, f"{run_dir}/csv", write, folder=f"{target}/attempt={uuid.uuid4().hex}")


def run_request(spark: SparkSession, base_dir: str, req: Mapping, out_dir: str, totals: DataFrame | None = None) -> str:
    """Run one valid request, writing its credits (and CSV, flows); returns the credits folder.

    ``totals`` are those of :func:`scan_totals`, if they are there already.
    """
    run_dir = request_folder(spark, base_dir, req, out_dir)
    done = committed_attempt(spark, f"{run_dir}/credits")
    if done is not None:
        return done
    if totals is None:
        totals = scan_totals(*table_touches(spark, base_dir, req), req)
    run = AttributionRun.over_totals(totals, req["model"])
    comparison = run.comparison
    long = comparison.select(
        F.lit(int(req["run_id"])).cast("long").alias("run_id"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("credit")) for m in run.models])).alias("x"),
        "channel",
    ).select("run_id", "x.model", "channel", "x.credit")
    if req.get("export_path"):
        # A folder for each run, so that reading the requested path finds them all.
        target = f"{out_dir}/{req['export_path'].strip('/')}/run={run_dir.rsplit('/', 1)[1]}"
        _export(spark, run_dir, target, lambda p: write_credits_csv(comparison, p, run.models))
    if req.get("sankey"):
        edges = write_once(spark, f"{run_dir}/flow_edges", lambda p: run.flow_edges.write.parquet(p))
        nodes = transitions.flow_nodes(spark.read.parquet(edges))
        write_once(spark, f"{run_dir}/flow_nodes", lambda p: nodes.write.parquet(p))
    return write_once(spark, f"{run_dir}/credits", lambda p: long.write.parquet(p))


def _shared_totals(spark: SparkSession, base_dir: str, todo: Sequence[Mapping], pool: ThreadPoolExecutor) -> dict[tuple, DataFrame]:
    """The totals of all requests by scan key. Touches that several scans need are stored."""
    scans = {_scan_key(r): r for r in todo}
    uses = Counter(_input_key(r) for r in scans.values())
    inputs = {_input_key(r): r for r in scans.values()}

    def prepared(req: Mapping) -> tuple[DataFrame, tuple[str, ...]]:
        touches, ties = table_touches(spark, base_dir, req)
        return (reusable(touches) if uses[_input_key(req)] > 1 else touches), ties

    touches = dict(zip(inputs, pool.map(prepared, inputs.values()), strict=True))
    return dict(zip(scans, pool.map(lambda r: scan_totals(*touches[_input_key(r)], r), scans.values()), strict=True))


def run_requests(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    parallel_runs: int = 8,
) -> DataFrame:
    """Validate all requests, record the invalid ones, run the valid latest ones.

    Returns ``run_id, model, channel, credit`` of every run. Runs go to Spark
    as concurrent jobs from a small thread pool.
    """
    requests = read_table(spark, base_dir, "run_requests")
    checks = validate_requests(requests, table_columns(spark, base_dir))
    invalid = checks.where(~F.col("valid"))
    write_once(spark, f"{out_dir}/invalid_requests/{table_state(spark, base_dir, 'run_requests')}", lambda p: invalid.write.parquet(p))
    latest = latest_requests(requests).join(checks.where(F.col("valid")), ["run_id", "requested_at"], "left_semi")
    # The request list is small metadata: it drives which jobs are started.
    todo = [r.asDict() for r in latest.orderBy("run_id").collect()]
    with ThreadPoolExecutor(max_workers=max(1, parallel_runs)) as pool:
        done = pool.map(lambda r: committed_attempt(spark, f"{request_folder(spark, base_dir, r, out_dir)}/credits"), todo)
        totals = _shared_totals(spark, base_dir, [r for r, folder in zip(todo, done, strict=True) if folder is None], pool)
        folders = list(pool.map(lambda r: run_request(spark, base_dir, r, out_dir, totals.get(_scan_key(r))), todo))
    if not folders:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(*folders)


def validate_run_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every requested run and report whether it is valid and why not."""
    requests = read_table(spark, base_dir, "run_requests")
    return validate_requests(requests, table_columns(spark, base_dir))


def run_request_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every valid latest request; per run, model and channel, the credit."""
    return run_requests(spark, base_dir, store_dir(spark, "run_request_reports", base_dir))
