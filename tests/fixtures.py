"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TOUCH_SCHEMA = "user_id string, timestamp bigint, seq bigint, channel string, event_type string, revenue double"

# Journey edge cases: repeated channels, a second conversion keeping history, a
# trailing touch, a non-converter, null revenue, a one-touch journey, a refund,
# and a touch tied with a conversion.
EDGE_ROWS = [
    ("u1", 1, 1, "a", "click", 0.0),
    ("u1", 2, 2, "b", "click", 0.0),
    ("u1", 3, 3, "b", "purchase", 100.0),
    ("u1", 4, 4, "c", "click", 0.0),
    ("u1", 5, 5, "a", "purchase", 50.0),
    ("u1", 6, 6, "d", "click", 0.0),
    ("u2", 1, 7, "a", "click", 0.0),
    ("u2", 2, 8, "c", "signup", None),
    ("u3", 1, 9, "b", "purchase", 70.0),
    ("u4", 1, 10, "c", "refund", -20.0),
    ("u5", 1, 11, "a", "purchase", 20.0),
    ("u5", 1, 12, "b", "click", 0.0),
]

EDGE_JOURNEYS = sorted(
    [
        ("u1", ("a", "b", "b"), 100.0, True),
        ("u1", ("a", "b", "b", "c", "a"), 50.0, True),
        ("u2", ("a", "c"), 0.0, False),
        ("u3", ("b",), 70.0, True),
        ("u4", ("c",), 0.0, False),
        ("u5", ("a", "b"), 20.0, True),
    ]
)


def edge_touches(spark: SparkSession) -> DataFrame:
    from touchcredit.operators.prepare import clean_touches

    return clean_touches(spark.createDataFrame(EDGE_ROWS, TOUCH_SCHEMA))


# Journeys of 100 sample users: how many take each path of channels. Every journey
# earns 99.51 on its last touch.
SAMPLE_PATHS = [
    (14, "organic", "organic"),
    (8, "google_ads", "google_ads"),
    (8, "telegram", "telegram"),
    (6, "email", "facebook_ads", "facebook_ads"),
    (6, "facebook_ads", "direct", "direct"),
    (6, "google_ads", "email", "email"),
    (5, "facebook_ads", "facebook_ads"),
    (5, "yandex_direct", "yandex_direct"),
    (4, "yandex_direct", "direct", "direct"),
    (4, "yandex_direct", "google_ads", "google_ads"),
    (3, "facebook_ads", "email", "email"),
    (3, "yandex_direct", "telegram", "telegram"),
    (2, "email", "email"),
    (2, "organic", "direct", "direct"),
    (2, "telegram", "direct", "direct"),
    (2, "telegram", "google_ads", "google_ads"),
    (2, "telegram", "organic", "organic"),
    (1, "email", "direct", "direct"),
    (1, "email", "email", "direct", "direct"),
    (1, "email", "google_ads", "google_ads"),
    (1, "email", "organic", "organic"),
    (1, "facebook_ads", "email", "organic", "facebook_ads"),
    (1, "facebook_ads", "organic", "organic"),
    (1, "google_ads", "direct", "direct"),
    (1, "google_ads", "email", "facebook_ads", "facebook_ads"),
    (1, "google_ads", "facebook_ads", "direct", "direct"),
    (1, "google_ads", "facebook_ads", "email"),
    (1, "google_ads", "facebook_ads", "yandex_direct", "yandex_direct"),
    (1, "google_ads", "organic", "direct", "direct"),
    (1, "google_ads", "organic", "organic"),
    (1, "google_ads", "yandex_direct", "yandex_direct"),
    (1, "organic", "yandex_direct", "yandex_direct"),
    (1, "telegram", "email", "google_ads", "google_ads"),
    (1, "telegram", "google_ads", "organic", "organic"),
    (1, "yandex_direct", "email", "google_ads", "google_ads"),
]
# Known credits of that sample to the cent, per channel:
# last_click, linear, time_decay, markov.
SAMPLE_CREDITS = {
    "direct": (1890.69, 1210.71, 1603.53, 0.00),
    "email": (1194.12, 1277.05, 1224.45, 473.86),
    "facebook_ads": (1293.63, 1409.73, 1345.75, 1184.64),
    "google_ads": (1691.67, 1816.06, 1734.32, 1895.43),
    "organic": (1990.20, 1923.86, 1981.67, 3317.00),
    "telegram": (1094.61, 1243.87, 1150.53, 1895.43),
    "yandex_direct": (796.08, 1069.73, 910.75, 1184.64),
}


def sample_touches(spark: SparkSession) -> DataFrame:
    rows = []
    user = 0
    seq = 0
    base = dt.datetime(2026, 7, 20)
    for count, *path in SAMPLE_PATHS:
        for _ in range(count):
            user += 1
            for i, channel in enumerate(path):
                seq += 1
                last = i == len(path) - 1
                rows.append(
                    (
                        f"user_{user:03d}",
                        base + dt.timedelta(hours=user, minutes=i),
                        seq,
                        channel,
                        "purchase" if last else "click",
                        99.51 if last else 0.0,
                    )
                )
    schema = "user_id string, timestamp timestamp_ntz, seq bigint, channel string, event_type string, revenue double"
    return spark.createDataFrame(rows, schema)
