"""Reference SQL (DuckDB dialect) for the jobs whose results SQL can state.

The SQL builds journeys the slow, literal way: a range join of every
conversion with all of its user's touches at or before it, then list
aggregation. It shares no shortcut with the Spark plans, which never build
those prefixes for the models, so agreement between the two is a real check.
Tables are expected as views named like the Parquet tables.

Approximate jobs, the absorbing-chain solve and jobs whose output depends on
files written at run time have no entry here; tests check them otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

UNKNOWN = "'(unknown)'"


def _clean_amount(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0.0 ELSE {expr} END"


def _lenient(expr: str) -> str:
    v = f"TRY_CAST(trim(CAST({expr} AS VARCHAR)) AS DOUBLE)"
    return f"CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) THEN 0.0 ELSE {v} END"


def prepared_touches_cte(channel: str = "traffic_source", extra: Sequence[str] = (), where: str = "TRUE") -> str:
    """``t``: touch_events bound to roles, rows without user or time dropped."""
    more = "".join(f", {e}" for e in extra)
    return f"""t AS (
    SELECT CAST(client_id AS VARCHAR) AS user_id, event_time AS ts, event_id AS seq,
           COALESCE({channel}, {UNKNOWN}) AS channel, action AS event_type,
           {_clean_amount('amount')} AS revenue{more}
    FROM touch_events
    WHERE client_id IS NOT NULL AND event_time IS NOT NULL AND {where}
)"""


def _time_sql(expr: str) -> str:
    s = f"trim({expr})"
    pat = r"'^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2})?|T\d{2}:\d{2}:\d{2})$'"
    return (
        f"CASE WHEN regexp_matches({s}, {pat}) THEN "
        f"COALESCE(TRY_STRPTIME({s}, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME({s}, '%Y-%m-%dT%H:%M:%S'), "
        f"TRY_STRPTIME({s}, '%Y-%m-%d %H:%M')) END"
    )


CSV_FIELDS = (
    "client_id", "event_time", "traffic_source", "action", "amount",
    "country", "device", "browser", "utm_campaign", "session_id",
)
_HEADER = " AND ".join(f"COALESCE({f} = '{f}', FALSE)" for f in CSV_FIELDS)
CSV_OUTCOME = (
    f"CASE WHEN {_HEADER} THEN 'header' WHEN client_id IS NULL THEN 'missing_user' "
    f"WHEN ({_time_sql('event_time')}) IS NULL THEN 'bad_time' ELSE 'accepted' END"
)

CSV_TOUCHES_CTE = f"""t AS (
    SELECT file_name, line_no, client_id AS user_id, {_time_sql('event_time')} AS ts,
           COALESCE(traffic_source, {UNKNOWN}) AS channel, action AS event_type,
           {_lenient('amount')} AS revenue
    FROM landing_csv_rows
    WHERE ({CSV_OUTCOME}) = 'accepted'
)"""

WAREHOUSE_CURRENT_CTE = """cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) AS rn
        FROM warehouse_events
    ) WHERE rn = 1 AND NOT is_deleted
)"""


def database_touches_cte(where: str = "TRUE") -> str:
    return f"""{WAREHOUSE_CURRENT_CTE},
t AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, "timestamp" AS ts, event_id AS seq,
           COALESCE(channel, {UNKNOWN}) AS channel, event_type, {_lenient('revenue')} AS revenue
    FROM cur
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND {where}
)"""


def journeys_cte(
    groups: Sequence[str] = (),
    conversion: str = "revenue > 0",
    order: Sequence[str] = ("ts", "seq", "channel"),
) -> str:
    """``J``: journeys of ``t`` by the literal range join, per group and user."""
    gsel = "".join(f"c.{g}, " for g in groups)
    gsel_t = "".join(f"{g}, " for g in groups)
    gjoin = "".join(f" AND x.{g} IS NOT DISTINCT FROM c.{g}" for g in groups)
    gexists = "".join(f" AND c.{g} IS NOT DISTINCT FROM t.{g}" for g in groups)
    ox = ", ".join(f"x.{o}" for o in order)
    ot = ", ".join(order)
    return f"""conv AS (
    SELECT row_number() OVER () AS cid, * FROM t WHERE {conversion}
),
cj AS (
    SELECT c.cid, {gsel}c.user_id, c.revenue AS total_revenue, list(x.channel ORDER BY {ox}) AS journey
    FROM conv c JOIN t x ON x.user_id = c.user_id AND x.ts <= c.ts{gjoin}
    GROUP BY c.cid, {gsel}c.user_id, c.revenue
),
nj AS (
    SELECT {gsel_t}user_id, list(channel ORDER BY {ot}) AS journey
    FROM t
    WHERE NOT EXISTS (SELECT 1 FROM conv c WHERE c.user_id = t.user_id{gexists})
    GROUP BY ALL
),
J AS (
    SELECT {gsel_t}user_id, journey, total_revenue, TRUE AS has_conversion FROM cj
    UNION ALL
    SELECT {gsel_t}user_id, journey, 0.0 AS total_revenue, FALSE AS has_conversion FROM nj
)"""


def models_cte(groups: Sequence[str] = (), decay: float = 0.5) -> str:
    """``credits``: rescaled credits ``(groups..., model, channel, credit)`` from ``J``."""
    g = "".join(f"{x}, " for x in groups)
    on = " AND ".join(["TRUE", *[f"a.{x} IS NOT DISTINCT FROM tot.{x}" for x in groups]])
    gsel = "".join(f"a.{x}, " for x in groups)
    gpart = "".join(f"a.{x}, " for x in groups)
    d = float(decay)
    if d == 0.0:
        w = "CASE WHEN i = n THEN 1.0 ELSE 0.0 END"
    elif d == 1.0:
        w = "1.0 / n"
    else:
        w = f"pow({d}, n - i) / ((1 - pow({d}, n)) / (1 - {d}))"
    return f"""tot AS (
    SELECT {g}count(*) AS n_j, sum(total_revenue) AS r FROM J GROUP BY ALL
),
u AS (
    SELECT {g}total_revenue, len(journey) AS n,
           unnest(journey) AS channel, unnest(range(1, len(journey) + 1)) AS i
    FROM J
),
lc AS (
    SELECT {gsel}a.channel, tot.r * a.k / tot.n_j AS credit
    FROM (SELECT {g}journey[-1] AS channel, count(*) AS k FROM J GROUP BY ALL) a JOIN tot ON {on}
),
lin AS (
    SELECT {gsel}a.channel, tot.r / tot.n_j * a.w AS credit
    FROM (SELECT {g}channel, sum(1.0 / n) AS w FROM u GROUP BY ALL) a JOIN tot ON {on}
),
td AS (
    SELECT {gsel}a.channel, tot.r / tot.n_j * a.w AS credit
    FROM (SELECT {g}channel, sum({w}) AS w FROM u GROUP BY ALL) a JOIN tot ON {on}
),
solo AS (
    SELECT {g}channel, count(*) FILTER (WHERE solo) AS s
    FROM (SELECT {g}journey[1] AS channel, len(list_distinct(journey)) = 1 AS solo FROM J
          UNION ALL SELECT DISTINCT {g}channel, FALSE FROM u)
    GROUP BY ALL
),
mk AS (
    SELECT {gsel}a.channel,
           CASE WHEN sum(a.s) OVER (PARTITION BY {gpart}NULL) > 0
                THEN tot.r * a.s / sum(a.s) OVER (PARTITION BY {gpart}NULL) ELSE 0.0 END AS credit
    FROM solo a JOIN tot ON {on}
),
raw AS (
    SELECT {g}'last_click' AS model, channel, credit FROM lc
    UNION ALL SELECT {g}'linear', channel, credit FROM lin
    UNION ALL SELECT {g}'time_decay', channel, credit FROM td
    UNION ALL SELECT {g}'markov', channel, credit FROM mk
),
credits AS (
    SELECT {gsel}a.model, a.channel,
           a.credit * CASE WHEN s > 0 AND s <> tot.r THEN tot.r / s ELSE 1.0 END AS credit
    FROM (SELECT *, sum(credit) OVER (PARTITION BY {g}model) AS s FROM raw) a JOIN tot ON {on}
)"""


def comparison_select(groups: Sequence[str] = ()) -> str:
    g = "".join(f"{x}, " for x in groups)
    cols = ", ".join(
        f"COALESCE(sum(credit) FILTER (WHERE model = '{m}'), 0.0) AS {m}"
        for m in ("last_click", "linear", "time_decay", "markov")
    )
    return f"""SELECT {g}channel, {cols}, markov - last_click AS delta
FROM credits GROUP BY ALL"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


PREPARED = prepared_touches_cte()
JOURNEYS = journeys_cte()
MODELS = models_cte()

TRACKER_ROLES_SQL = """SELECT client_id AS user_id, event_time AS "timestamp", traffic_source AS channel,
       action AS event_type, amount AS revenue, event_id AS seq
FROM touch_events"""

CLEAN_REVENUE_SQL = f"SELECT event_id, ingested_at, {_clean_amount('amount')} AS revenue FROM touch_events"

CLEAN_TOUCHES_SQL = _with(PREPARED) + 'SELECT user_id, ts AS "timestamp", channel, event_type, revenue, seq FROM t'

DATE_RANGE_SQL = """SELECT * FROM touch_events
WHERE event_time >= TIMESTAMP '2026-04-06 00:00:00' AND event_time <= TIMESTAMP '2026-04-19 00:00:00'"""

CONVERSION_EVENTS_SQL = CLEAN_TOUCHES_SQL + " WHERE revenue > 0"

ORDERED_TOUCHES_SQL = _with(PREPARED) + """SELECT user_id, ts AS "timestamp", channel, event_type, revenue, seq,
       row_number() OVER (PARTITION BY user_id ORDER BY ts, seq, channel) AS position
FROM t"""

QUARANTINE_SQL = """SELECT event_id, ingested_at,
       CASE WHEN client_id IS NULL THEN 'missing_user' ELSE 'missing_time' END AS reason
FROM touch_events WHERE client_id IS NULL OR event_time IS NULL"""

JOURNEYS_SQL = _with(PREPARED, JOURNEYS) + "SELECT user_id, journey, total_revenue, has_conversion FROM J"
CONVERTING_JOURNEYS_SQL = JOURNEYS_SQL + " WHERE has_conversion"
NON_CONVERTING_JOURNEYS_SQL = JOURNEYS_SQL + " WHERE NOT has_conversion"
EVENT_TYPE_JOURNEYS_SQL = (
    _with(PREPARED, journeys_cte(conversion="event_type IN ('purchase', 'signup')"))
    + "SELECT user_id, journey, total_revenue, has_conversion FROM J"
)

JOURNEY_SUMMARY_SQL = _with(PREPARED, JOURNEYS) + """SELECT
    count(DISTINCT user_id) AS total_users,
    CAST(COALESCE(sum(len(journey)), 0) AS BIGINT) AS total_touches,
    count(DISTINCT user_id) FILTER (WHERE has_conversion) AS conversion_users,
    count(DISTINCT user_id) FILTER (WHERE NOT has_conversion) AS non_conversion_users,
    COALESCE(sum(total_revenue), 0.0) AS total_revenue,
    COALESCE(100.0 * count(DISTINCT user_id) FILTER (WHERE has_conversion) / NULLIF(count(DISTINCT user_id), 0), 0.0)
        AS conversion_rate,
    COALESCE(sum(total_revenue) / NULLIF(count(DISTINCT user_id) FILTER (WHERE has_conversion), 0), 0.0)
        AS avg_revenue_per_converting_user
FROM J"""

TOUCHES_BY_CHANNEL_SQL = _with(PREPARED, JOURNEYS) + """SELECT channel, count(*) AS touches
FROM (SELECT unnest(journey) AS channel FROM J) GROUP BY channel"""

HISTOGRAM_SQL = _with(PREPARED, JOURNEYS) + """SELECT CAST(len(journey) AS BIGINT) AS length, count(*) AS journeys,
       count(*) FILTER (WHERE has_conversion) AS converting_journeys
FROM J GROUP BY 1"""

TOP_PATHS_SQL = _with(PREPARED, JOURNEYS) + """SELECT CAST(row_number() OVER (ORDER BY journeys DESC, array_to_string(path, ' > ')) AS INTEGER) AS rank,
       path, journeys, converting_journeys, revenue
FROM (SELECT journey AS path, count(*) AS journeys, count(*) FILTER (WHERE has_conversion) AS converting_journeys,
             sum(total_revenue) AS revenue
      FROM J GROUP BY journey)
ORDER BY rank LIMIT 100"""

TOP_PATHS_BY_VALUE_SQL = _with(PREPARED, JOURNEYS) + """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, path) AS INTEGER) AS rank,
       path, revenue, journeys, converting_journeys
FROM (SELECT journey AS path, round(sum(total_revenue), 2) AS revenue, count(*) AS journeys,
             count(*) FILTER (WHERE has_conversion) AS converting_journeys
      FROM J GROUP BY journey)
ORDER BY rank LIMIT 100"""

TOP_USERS_SQL = _with(PREPARED, JOURNEYS) + """, per_user AS (
    SELECT user_id, count(*) AS events, count(*) FILTER (WHERE revenue > 0) AS conversions FROM t GROUP BY user_id
), per_journey AS (
    SELECT user_id, count(*) AS journeys, CAST(sum(len(journey)) AS BIGINT) AS journey_touches FROM J GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, p.user_id) AS INTEGER) AS rank, p.user_id, events, conversions,
       COALESCE(journeys, 0) AS journeys, COALESCE(journey_touches, 0) AS journey_touches
FROM per_user p LEFT JOIN per_journey q ON p.user_id = q.user_id
ORDER BY rank LIMIT 100"""

DAILY_SQL = _with(PREPARED) + """, c AS (
    SELECT row_number() OVER () AS cid, * FROM t WHERE revenue > 0
), lens AS (
    SELECT c.cid, count(*) AS n FROM c JOIN t x ON x.user_id = c.user_id AND x.ts <= c.ts GROUP BY c.cid
)
SELECT CAST(c.ts AS DATE) AS conversion_date, count(*) AS conversions, count(DISTINCT c.user_id) AS converting_users,
       sum(c.revenue) AS revenue, avg(lens.n) AS avg_journey_length
FROM c JOIN lens USING (cid) GROUP BY 1"""

_MODELS_BASE = _with(PREPARED, JOURNEYS, MODELS)


def _raw_model(name: str, cte: str) -> str:
    return _MODELS_BASE + f"SELECT channel, credit FROM {cte}"


LAST_CLICK_SQL = _raw_model("last_click", "lc")
LINEAR_SQL = _raw_model("linear", "lin")
TIME_DECAY_SQL = _raw_model("time_decay", "td")
MARKOV_SQL = _raw_model("markov", "mk")
REMOVAL_EFFECTS_SQL = _MODELS_BASE + "SELECT channel, CAST(s AS DOUBLE) / (SELECT n_j FROM tot) AS removal_effect FROM solo"
RESCALED_SQL = _MODELS_BASE + "SELECT model, channel, credit FROM credits"
COMPARISON_SQL = _MODELS_BASE + comparison_select()

VALUE_WEIGHTED_SQL = _with(PREPARED, JOURNEYS) + """, u AS (
    SELECT total_revenue, len(journey) AS n, unnest(journey) AS channel, unnest(range(1, len(journey) + 1)) AS i FROM J
)
SELECT 'last_click' AS model, journey[-1] AS channel, sum(total_revenue) AS credit FROM J GROUP BY 2
UNION ALL SELECT 'linear', channel, sum(total_revenue / n) FROM u GROUP BY 2
UNION ALL SELECT 'time_decay', channel, sum(total_revenue * pow(0.5, n - i) / ((1 - pow(0.5, n)) / 0.5)) FROM u GROUP BY 2"""

SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_with(PREPARED, JOURNEYS, models_cte(decay=d))}"
    f"SELECT {d} AS decay, channel, credit FROM td)"
    for d in (0.0, 0.25, 0.5, 0.75, 1.0)
)

RANK_BY_MODEL_SQL = _MODELS_BASE + """SELECT model, channel, credit,
       CASE WHEN (SELECT r FROM tot) = 0 THEN 0.0 ELSE 100.0 * credit / (SELECT r FROM tot) END AS share_pct,
       CAST(row_number() OVER (PARTITION BY model ORDER BY credit DESC, channel) AS INTEGER) AS rank
FROM credits"""

RANKING_SQL = _MODELS_BASE + """SELECT channel, credit, share_pct, rank,
       CASE WHEN rank = 1 THEN 'top' WHEN rank = n AND n >= 2 THEN 'lowest' END AS label
FROM (
    SELECT channel, credit,
           CASE WHEN (SELECT r FROM tot) = 0 THEN 0.0 ELSE 100.0 * credit / (SELECT r FROM tot) END AS share_pct,
           CAST(row_number() OVER (ORDER BY credit DESC, channel) AS INTEGER) AS rank,
           count(*) OVER () AS n
    FROM credits WHERE model = 'markov'
)"""

_PAIRS = """, pairs AS (
    SELECT journey[i] AS source, journey[i + 1] AS target
    FROM (SELECT journey, unnest(range(1, len(journey))) AS i FROM J)
)"""

TRANSITIONS_SQL = _with(PREPARED, JOURNEYS) + _PAIRS + """
SELECT source, target, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS probability
FROM pairs GROUP BY source, target"""

STARTS_SQL = _with(PREPARED, JOURNEYS) + """SELECT journey[1] AS channel, count(*) / (SELECT count(*) FROM J) AS probability
FROM J GROUP BY 1"""

ENDING_RATES_SQL = _with(PREPARED, JOURNEYS) + """, ending AS (
    SELECT journey[-1] AS channel, count(*) AS e FROM J GROUP BY 1
), containing AS (
    SELECT channel, count(*) AS c FROM (SELECT unnest(list_distinct(journey)) AS channel FROM J) GROUP BY 1
)
SELECT channel, e / c AS rate FROM ending JOIN containing USING (channel)"""


def _flow_sql(split: bool) -> str:
    end = "CASE WHEN has_conversion THEN 'CONVERSION' ELSE 'DROPOUT' END" if split else "'CONVERSION'"
    return _with(PREPARED, JOURNEYS) + f""", paths AS (
    SELECT list_concat(['START'], journey, [{end}]) AS p FROM J
), edges AS (
    SELECT p[i] AS source, p[i + 1] AS target FROM (SELECT p, unnest(range(1, len(p))) AS i FROM paths)
)
"""


FLOW_EDGES_SQL = _flow_sql(False) + "SELECT source, target, count(*) AS n FROM edges GROUP BY source, target"
FLOW_SPLIT_SQL = _flow_sql(True) + "SELECT source, target, count(*) AS n FROM edges GROUP BY source, target"
FLOW_NODES_SQL = _flow_sql(False) + """SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS node_index
FROM (SELECT source AS label FROM edges UNION SELECT target FROM edges)"""
CHAIN_TRANSITIONS_SQL = _flow_sql(True) + """SELECT source, target, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS probability
FROM edges GROUP BY source, target"""
SANKEY_SQL = _flow_sql(False) + """, e AS (SELECT source, target, count(*) AS value FROM edges GROUP BY source, target),
nodes AS (
    SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS idx
    FROM (SELECT source AS label FROM e UNION SELECT target FROM e)
)
SELECT source, target, s.idx AS source_index, d.idx AS target_index, value
FROM e JOIN nodes s ON s.label = e.source JOIN nodes d ON d.label = e.target"""

CSV_EXPORT_SQL = _MODELS_BASE + f"SELECT channel, last_click, linear, time_decay, markov FROM ({comparison_select()})"

WEEKLY_SQL = (
    _with(
        prepared_touches_cte(extra=["CAST(date_trunc('week', event_time) AS DATE) AS week_start"]),
        journeys_cte(["week_start"]),
        models_cte(["week_start"]),
    )
    + comparison_select(["week_start"])
)
COUNTRY_SQL = (
    _with(prepared_touches_cte(extra=["country"]), journeys_cte(["country"]), models_cte(["country"]))
    + comparison_select(["country"])
)
CAMPAIGN_SQL = _with(prepared_touches_cte(channel="utm_campaign"), JOURNEYS, MODELS) + comparison_select()
RANGE_SQL = (
    _with(
        prepared_touches_cte(
            where="event_time >= TIMESTAMP '2026-04-06 00:00:00' AND event_time <= TIMESTAMP '2026-04-19 00:00:00'"
        ),
        JOURNEYS,
        MODELS,
    )
    + comparison_select()
)
EVENT_TYPE_COMPARISON_SQL = (
    _with(PREPARED, journeys_cte(conversion="event_type IN ('purchase', 'signup')"), MODELS) + comparison_select()
)

PARSE_CSV_SQL = _with(CSV_TOUCHES_CTE) + 'SELECT file_name, line_no, user_id, ts AS "timestamp", channel, event_type, revenue FROM t'
CSV_REJECTIONS_SQL = f"SELECT file_name, {CSV_OUTCOME} AS outcome, count(*) AS lines FROM landing_csv_rows GROUP BY ALL"
CSV_REPORT_SQL = (
    _with(CSV_TOUCHES_CTE, journeys_cte(order=("ts", "file_name", "line_no", "channel")), MODELS)
    + comparison_select()
)

WAREHOUSE_CURRENT_SQL = _with(WAREHOUSE_CURRENT_CTE) + (
    'SELECT event_id, user_id, "timestamp", channel, event_type, revenue, updated_at FROM cur'
)
DATABASE_EVENTS_SQL = _with(WAREHOUSE_CURRENT_CTE) + f"""SELECT event_id, user_id, "timestamp", channel, event_type,
       {_lenient('revenue')} AS revenue
FROM cur"""
DATABASE_REPORT_SQL = (
    _with(
        database_touches_cte(
            "\"timestamp\" >= TIMESTAMP '2026-04-01 00:00:00' AND \"timestamp\" <= TIMESTAMP '2026-04-30 00:00:00'"
        ),
        JOURNEYS,
        MODELS,
    )
    + comparison_select()
)
_EDITIONS = ("edition", "week_start")
RESTATEMENTS_SQL = _with(
    """weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', "timestamp") AS DATE) AS week_start FROM warehouse_events WHERE "timestamp" IS NOT NULL
),
seen AS (
    SELECT 'published' AS edition, week_start, v.* FROM weeks JOIN warehouse_events v ON v.updated_at < week_start + INTERVAL 7 DAY
    UNION ALL SELECT 'restated', week_start, v.* FROM weeks, warehouse_events v
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY edition, week_start, event_id ORDER BY updated_at DESC) AS rn FROM seen
)""",
    f"""t AS (
    SELECT edition, week_start, CAST(user_id AS VARCHAR) AS user_id, "timestamp" AS ts, event_id AS seq,
           COALESCE(channel, {UNKNOWN}) AS channel, {_lenient('revenue')} AS revenue
    FROM latest
    WHERE rn = 1 AND NOT is_deleted AND user_id IS NOT NULL AND CAST(date_trunc('week', "timestamp") AS DATE) = week_start
)""",
    journeys_cte(_EDITIONS),
    models_cte(_EDITIONS),
) + """, found AS (SELECT DISTINCT week_start, channel FROM u)
SELECT week_start, model, channel,
       COALESCE(sum(credit) FILTER (WHERE edition = 'published'), 0.0) AS published,
       COALESCE(sum(credit) FILTER (WHERE edition = 'restated'), 0.0) AS restated
FROM found CROSS JOIN (SELECT unnest(['last_click', 'linear', 'time_decay', 'markov']) AS model)
LEFT JOIN credits USING (week_start, model, channel) GROUP BY ALL"""
COMBINED_SQL = (
    _with(PREPARED)
    + """SELECT 'touch_events' AS source, user_id, ts AS "timestamp", channel, event_type, revenue FROM t
UNION ALL
SELECT * FROM ("""
    + _with(CSV_TOUCHES_CTE)
    + """SELECT 'landing_csv_rows', user_id, ts, channel, event_type, revenue FROM t)
UNION ALL
SELECT * FROM ("""
    + _with(database_touches_cte())
    + "SELECT 'warehouse_events', user_id, ts, channel, event_type, revenue FROM t)"
)

QUALITY_SQL = """WITH s AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (WHERE client_id IS NULL) AS null_client_id,
           count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
           count(*) FILTER (WHERE traffic_source IS NULL) AS null_traffic_source,
           count(*) FILTER (WHERE traffic_source = '') AS empty_traffic_source,
           count(*) FILTER (WHERE traffic_source <> regexp_replace(traffic_source, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS padded_traffic_source,
           count(*) FILTER (WHERE amount IS NULL) AS null_amount,
           count(*) FILTER (WHERE isnan(amount)) AS nan_amount,
           count(*) FILTER (WHERE amount < 0) AS negative_amount,
           count(*) FILTER (WHERE amount > 0 AND NOT isnan(amount)) AS positive_amount,
           count(*) FILTER (WHERE event_time < TIMESTAMP '2000-01-01') AS early_event_time,
           count(*) FILTER (WHERE ingested_at > event_time + INTERVAL 1 HOUR) AS late_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM touch_events)) AS repeated_rows,
           (SELECT count(*) FROM (SELECT DISTINCT event_id, ingested_at FROM touch_events)) - count(DISTINCT event_id)
               AS resent_events
    FROM touch_events
)
SELECT name AS "check", CAST(value AS BIGINT) AS rows
FROM s UNPIVOT (value FOR name IN (total_rows, null_client_id, null_event_time, null_traffic_source,
    empty_traffic_source, padded_traffic_source, null_amount, nan_amount, negative_amount, positive_amount,
    early_event_time, late_rows, repeated_rows, resent_events))"""

LABEL_VARIANTS_SQL = """SELECT normalized, label, touches FROM (
    SELECT label, touches, normalized, count(*) OVER (PARTITION BY normalized) AS k
    FROM (SELECT traffic_source AS label, count(*) AS touches,
                 lower(regexp_replace(traffic_source, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS normalized
          FROM touch_events WHERE traffic_source IS NOT NULL GROUP BY traffic_source)
) WHERE k >= 2"""

LATE_TOUCH_SQL = """SELECT CAST(event_time AS DATE) AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE ingested_at > event_time + INTERVAL 1 HOUR) AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM touch_events WHERE event_time IS NOT NULL GROUP BY 1"""

STREAM_COUNTS_SQL = _with(PREPARED) + """SELECT CAST(ts AS DATE) AS event_date, channel, count(*) AS touches, sum(revenue) AS revenue
FROM t GROUP BY ALL"""


DEDUPLICATED_SQL = """SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM touch_events
) WHERE rn = 1"""

CONVERSION_LAG_SQL = _with(
    PREPARED,
    """f AS (
    SELECT user_id, min(ts) AS first_ts, arg_min(channel, ROW(ts, seq, channel)) AS first_channel FROM t GROUP BY user_id
)""",
) + """SELECT first_channel, date_diff('microsecond', first_ts, ts) // 86400000000 AS lag_days,
       count(*) AS conversions, sum(revenue) AS revenue
FROM t JOIN f USING (user_id) WHERE revenue > 0 GROUP BY ALL"""

FIRST_TOUCH_SQL = _with(PREPARED, JOURNEYS) + """SELECT channel, r * a / n AS first_touch, r * b / n AS last_click, r * (a - b) / n AS delta
FROM (
    SELECT channel, sum(a) AS a, sum(b) AS b FROM (
        SELECT journey[1] AS channel, 1 AS a, 0 AS b FROM J UNION ALL SELECT journey[-1], 0, 1 FROM J
    ) GROUP BY channel
), (SELECT count(*) AS n, sum(total_revenue) AS r FROM J)"""

TOUCH_CREDITS_SQL = _with(
    PREPARED,
    """js AS (
    SELECT row_number() OVER () AS j, user_id, ts FROM t WHERE revenue > 0
    UNION ALL
    SELECT -row_number() OVER (), user_id, max(ts) FROM t GROUP BY user_id HAVING count(*) FILTER (revenue > 0) = 0
),
el AS (
    SELECT j, x.seq, x.user_id, x.ts, x.channel, count(*) OVER (PARTITION BY j) AS n,
           row_number() OVER (PARTITION BY j ORDER BY x.ts, x.seq, x.channel) AS i
    FROM js JOIN t x ON x.user_id = js.user_id AND x.ts <= js.ts
),
cr AS (
    SELECT seq, user_id, ts, channel, count(DISTINCT j) AS journeys, sum((i = n)::INT) AS lc, sum(1.0 / n) AS lin,
           sum(pow(0.5, n - i) / ((1 - pow(0.5, n)) / 0.5)) AS td
    FROM el GROUP BY ALL
),
rows AS (SELECT seq, user_id, ts, channel, count(*) AS touches FROM t GROUP BY ALL)""",
) + """SELECT rows.seq, rows.user_id, rows.ts, rows.channel, touches, COALESCE(journeys, 0) AS journeys,
       COALESCE(lc, 0) * r / n AS last_click, COALESCE(lin, 0) * r / n AS linear, COALESCE(td, 0) * r / n AS time_decay
FROM rows LEFT JOIN cr USING (seq, user_id, ts, channel),
     (SELECT (SELECT count(*) FROM js) AS n, COALESCE((SELECT sum(revenue) FROM t WHERE revenue > 0), 0) AS r)"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "map_event_columns": TRACKER_ROLES_SQL,
        "clean_revenue": CLEAN_REVENUE_SQL,
        "clean_touches": CLEAN_TOUCHES_SQL,
        "touches_in_date_range": DATE_RANGE_SQL,
        "conversion_events": CONVERSION_EVENTS_SQL,
        "ordered_touches": ORDERED_TOUCHES_SQL,
        "quarantine_invalid_touches": QUARANTINE_SQL,
        "journeys": JOURNEYS_SQL,
        "converting_journeys": CONVERTING_JOURNEYS_SQL,
        "non_converting_journeys": NON_CONVERTING_JOURNEYS_SQL,
        "event_type_journeys": EVENT_TYPE_JOURNEYS_SQL,
        "journey_summary": JOURNEY_SUMMARY_SQL,
        "touches_by_channel": TOUCHES_BY_CHANNEL_SQL,
        "journey_length_histogram": HISTOGRAM_SQL,
        "top_journey_paths": TOP_PATHS_SQL,
        "top_journey_paths_by_value": TOP_PATHS_BY_VALUE_SQL,
        "top_users_by_touches": TOP_USERS_SQL,
        "daily_conversion_metrics": DAILY_SQL,
        "last_click_credits": LAST_CLICK_SQL,
        "linear_credits": LINEAR_SQL,
        "time_decay_credits": TIME_DECAY_SQL,
        "removal_effects": REMOVAL_EFFECTS_SQL,
        "markov_credits": MARKOV_SQL,
        "rescaled_credits": RESCALED_SQL,
        "value_weighted_credits": VALUE_WEIGHTED_SQL,
        "time_decay_sweep": SWEEP_SQL,
        "channel_rank_by_model": RANK_BY_MODEL_SQL,
        "transition_probabilities": TRANSITIONS_SQL,
        "start_probabilities": STARTS_SQL,
        "ending_rates": ENDING_RATES_SQL,
        "model_comparison": COMPARISON_SQL,
        "channel_ranking": RANKING_SQL,
        "flow_edges": FLOW_EDGES_SQL,
        "flow_nodes": FLOW_NODES_SQL,
        "flow_edges_split_outcomes": FLOW_SPLIT_SQL,
        "absorbing_chain_transitions": CHAIN_TRANSITIONS_SQL,
        "sankey_flow_export": SANKEY_SQL,
        "credits_csv_export": CSV_EXPORT_SQL,
        "attribution_report": COMPARISON_SQL,
        "weekly_model_comparison": WEEKLY_SQL,
        "country_model_comparison": COUNTRY_SQL,
        "campaign_credits": CAMPAIGN_SQL,
        "range_model_comparison": RANGE_SQL,
        "event_type_model_comparison": EVENT_TYPE_COMPARISON_SQL,
        "parse_csv_touches": PARSE_CSV_SQL,
        "csv_line_rejections": CSV_REJECTIONS_SQL,
        "csv_attribution_report": CSV_REPORT_SQL,
        "warehouse_events_current": WAREHOUSE_CURRENT_SQL,
        "read_database_events": DATABASE_EVENTS_SQL,
        "database_attribution_report": DATABASE_REPORT_SQL,
        "credit_restatements": RESTATEMENTS_SQL,
        "combined_source_touches": COMBINED_SQL,
        "touch_quality_report": QUALITY_SQL,
        "channel_label_variants": LABEL_VARIANTS_SQL,
        "late_touch_report": LATE_TOUCH_SQL,
        "deduplicated_touch_events": DEDUPLICATED_SQL,
        "conversion_lag": CONVERSION_LAG_SQL,
        "channel_first_touch_credits": FIRST_TOUCH_SQL,
        "touch_credits": TOUCH_CREDITS_SQL,
        # Incremental and streaming jobs end with the batch results.
        "journeys_incremental_merge": JOURNEYS_SQL,
        "streaming_attribution_report": COMPARISON_SQL,
        "streaming_journey_summary": JOURNEY_SUMMARY_SQL,
        "streaming_channel_touch_counts": STREAM_COUNTS_SQL,
    }
