"""Comparing a Spark result with rows from DuckDB, as multisets.

Rows are matched on their non-float values; floats then compare with a
relative tolerance. Lists compare as tuples and NaN equals NaN.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import defaultdict

import duckdb

TABLES = ("touch_events", "landing_csv_rows", "warehouse_events", "run_requests")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _split(row):
    key, floats = [], []
    for v in row:
        if isinstance(v, decimal.Decimal):
            v = float(v)
        if isinstance(v, float):
            floats.append(v)
            key.append("<f>")
        elif isinstance(v, (list, tuple)):
            key.append(tuple(v))
        elif isinstance(v, dt.datetime):
            key.append(v.replace(tzinfo=None))
        else:
            key.append(v)
    return tuple(key), floats


def _close(a: float, b: float, rel: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def rows_equal(spark_rows, duck_rows, rel: float = 1e-7) -> tuple[bool, str]:
    """Multiset equality with float tolerance; returns (ok, message)."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    ga, gb = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        k, f = _split(tuple(r))
        ga[repr(k)].append(f)
    for r in duck_rows:
        k, f = _split(tuple(r))
        gb[repr(k)].append(f)
    if ga.keys() != gb.keys():
        only_a = [k for k in ga if k not in gb][:3]
        only_b = [k for k in gb if k not in ga][:3]
        return False, f"rows differ; spark only {only_a}; duckdb only {only_b}"
    for k in ga:
        xs = sorted(ga[k], key=lambda f: [0 if math.isnan(v) else v for v in f])
        ys = sorted(gb[k], key=lambda f: [0 if math.isnan(v) else v for v in f])
        if len(xs) != len(ys):
            return False, f"row multiplicity differs for {k}"
        for x, y in zip(xs, ys):
            if not all(_close(u, v, rel) for u, v in zip(x, y)):
                return False, f"values differ for {k}: {x} vs {y}"
    return True, ""
