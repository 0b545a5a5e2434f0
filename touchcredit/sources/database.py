"""Event tables held in an analytics database.

The database keeps a change history: one row per version of an event, with
corrections and deletions written as new versions. :func:`current_versions`
reduces it to the latest version per event, and :func:`merge_versions` merges
new versions into a stored state in a way that does not depend on arrival
order and can be repeated without effect.

External databases are read through Spark's JDBC reader, partitioned on a
numeric column so that executors fetch ranges in parallel. The ranges hold about
equally many rows, whatever gaps the column has. A user's own SQL
query takes precedence over a table name and is wrapped as a subquery, so that
date bounds and column pruning are added as Spark filters rather than pasted
into the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.cleaning import date_bounds, lenient_number

WAREHOUSE_COLUMNS = ("event_id", "user_id", "timestamp", "channel", "event_type", "revenue", "is_deleted", "updated_at")


def current_versions(
    history: DataFrame,
    key: str = "event_id",
    version: str = "updated_at",
    deleted: str = "is_deleted",
    keep_deleted: bool = False,
) -> DataFrame:
    """Latest version of every event; deleted events are dropped unless asked for.

    ``max_by`` merges partially per task, so an event with many versions never
    has to meet all of them in one place. Versions of one event are assumed not
    to share a timestamp; repeating a version changes nothing.
    """
    cols = [c for c in history.columns if c != key]
    latest = (
        history.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
    )
    if keep_deleted:
        return latest
    return latest.where(~F.coalesce(F.col(deleted), F.lit(False)))


def merge_versions(state: DataFrame | None, versions: DataFrame, **kw) -> DataFrame:
    """Upsert ``versions`` into a stored state that keeps deletion markers.

    The result holds the latest version per key, deletions included, so that
    merging an older version later cannot bring a deleted event back. Read the
    current table with ``current_versions(state)``.
    """
    merged = versions if state is None else state.unionByName(versions)
    return current_versions(merged, keep_deleted=True, **kw)


def database_touches(
    current: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
    user_col: str = "user_id",
    timestamp_col: str = "timestamp",
    channel_col: str = "channel",
    event_col: str = "event_type",
    revenue_col: str = "revenue",
) -> DataFrame:
    """Current database rows as touches with the default role names.

    Roles are bound first; then the optional date bounds apply (start at
    00:00:00 inclusive, end at 00:00:00 inclusive) and revenue text is read
    leniently. Null users, timestamps and channels are kept as they are.
    """
    out = current.select(
        "event_id",
        F.col(user_col).alias("user_id"),
        F.col(timestamp_col).alias("timestamp"),
        F.col(channel_col).alias("channel"),
        F.col(event_col).alias("event_type"),
        lenient_number(revenue_col).alias("revenue"),
    )
    if start_date is not None or end_date is not None:
        out = out.where(date_bounds("timestamp", start_date, end_date))
    return out


def postgres_url(host: str, database: str, port: int = 5432) -> str:
    return f"jdbc:postgresql://{host}:{port}/{database}"


# What a new ClickHouse server accepts.
CLICKHOUSE_LOGIN = {"user": "default", "password": ""}


def clickhouse_url(host: str, port: int = 8123, database: str = "default") -> str:
    return f"jdbc:clickhouse://{host}:{port}/{database}"


def jdbc_options(
    url: str,
    table: str | None = None,
    query: str | None = None,
    user: str | None = None,
    password: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options for Spark's JDBC reader; a query wins over a table name.

    The query is passed as an aliased subquery in ``dbtable`` (not the
    ``query`` option), because only ``dbtable`` can be combined with
    ``partitionColumn`` for a parallel read. Without either, the table
    ``events`` is read.
    """
    if query:
        source = f"({query.strip().rstrip(';')}) AS user_query"
    else:
        source = table or "events"
    opts = {"url": url, "dbtable": source, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


def read_jdbc(spark: SparkSession, predicates: list[str] | None = None, **options) -> DataFrame:
    """Read a table or a user's query from a database through JDBC.

    With ``predicates``, each condition's rows are read by a task of their own.
    """
    opts = jdbc_options(**options)
    if predicates is None:
        return spark.read.format("jdbc").options(**opts).load()
    return spark.read.jdbc(opts.pop("url"), opts.pop("dbtable"), predicates=predicates, properties=opts)


# Bins of a histogram for each range that its rows will make, and at least.
BINS_PER_RANGE = 4
FEWEST_BINS = 16


def even_cuts(count_rows: Callable[[int, int, int], dict[int, int]], low: int, high: int, rows: int, range_rows: int) -> list[int]:
    """Where to cut ``low`` to ``high`` so that each range has about ``range_rows`` rows.

    ``count_rows(start, end, width)`` gives the rows per bin of that width, by number
    from ``start`` on; empty bins may be missing. Where bins hold too much, they are
    counted again in narrower ones, so gaps and clusters cost a few more counts.
    """
    counts = {}
    stretches = [(low, high, rows)]
    while stretches:
        start, end, held = stretches.pop()
        width = max(1, (end - start) // max(FEWEST_BINS, BINS_PER_RANGE * held // range_rows))
        crowded = []
        for k, n in sorted(count_rows(start, end, width).items()):
            left = start + k * width
            right = min(left + width, end)
            if n <= range_rows or width == 1:
                counts[left] = n
            elif crowded and crowded[-1][1] == left:
                crowded[-1] = (crowded[-1][0], right, crowded[-1][2] + n)
            else:
                crowded.append((left, right, n))
        stretches += crowded
    cuts, held = [], 0
    for left, n in sorted(counts.items()):
        if held and held + n > range_rows:
            cuts.append(left)
            held = 0
        held += n
    return cuts


def range_predicates(column: str, cuts: list[int]) -> list[str]:
    """A condition for each range between ``cuts``. Every row fits exactly one, null included."""
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def read_jdbc_split(
    spark: SparkSession,
    url: str,
    partition_column: str,
    table: str | None = None,
    query: str | None = None,
    rows_per_partition: int = 1_000_000,
    **options,
) -> DataFrame:
    """A table or query read in ranges of ``partition_column``, which must be a number.

    The database is first asked for the column's bounds and the number of rows, and
    for more than one range, how the rows spread over the column.
    """
    source = jdbc_options(url, table=table, query=query)["dbtable"]

    def ask(sql: str) -> list:
        return read_jdbc(spark, url=url, query=sql, **options).collect()

    def count_rows(start: int, end: int, width: int) -> dict[int, int]:
        number = f"floor(({partition_column} - {start}) / {width})"
        inside = f"{partition_column} >= {start} AND {partition_column} < {end}"
        return {int(k): int(n) for k, n in ask(f"SELECT {number} AS bin, count(*) AS n FROM {source} WHERE {inside} GROUP BY {number}")}

    low, high, n = ask(f"SELECT min({partition_column}) AS low, max({partition_column}) AS high, count(*) AS n FROM {source}")[0]
    cuts = []
    if low is not None and n > rows_per_partition:
        cuts = even_cuts(count_rows, math.floor(low), math.floor(high) + 1, int(n), rows_per_partition)
    return read_jdbc(spark, url=url, table=table, query=query, predicates=range_predicates(partition_column, cuts), **options)


def query_events(events: DataFrame, query: str) -> DataFrame:
    """The rows of a user's SQL ``query`` over ``events``, which it names ``{events}``.

    Views of the session are neither needed nor replaced.
    """
    return events.sparkSession.sql(query, events=events)
