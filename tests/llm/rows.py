"""Small documents for the tests, odd ones included. All of it is made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept string, run string"

TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "one two three",
    "the cat sat on the mat and the dog sat on the log while the bird sang in the old tree by the river",
    "the cat sat on the mat and the dog sat on the log while the bird sang in the old tree by the river",
    "THE CAT sat on the mat and the dog sat on the log while the bird sang in the old tree by the river",
    "a b c d e f g h " * 6,
    "first line\nsecond line\nfirst line\n\n\nsecond line\nthird",
    "Été naïve ΣΙΣΥΦΟΣ 日本語 \U0001f600  x y\x1cz",
    "word " * 30_000,
    "#$ && || <x> 12 34",
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls, repeated rows, a very long text and columns that operators also name."""
    rows = [(k, t, ["en", "fr", None][k % 3], [None, "a", "b", ""][k % 4], None, -1, "x", None) for k, t in enumerate(TEXTS)]
    rows += [rows[5], rows[5], (None, "one two three", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
