"""Exact deduplication by merging runs of text digests in a tree.

Every row first joins one of ``runs`` runs, by a hash of its id. A run holds one
entry for each digest: how many rows have it and which of them stays. In each
round, ``fan_in`` neighbouring runs merge into one, until a single run is left;
the entries of a run are spread over tasks by digest throughout. The answer then
goes back to the rows through the first runs' entries. So a text that a third of
all rows share is one entry a run after the first step, and no task ever gathers
its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import checkpointed, utf8_sha256
from touchcredit.sources.tables import read_table

RUNS = 256
FAN_IN = 16


def _text_key(text: Column) -> Column:
    """What tells texts apart: SHA-256, verified by the length and a second hash."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.unhex(utf8_sha256(text)).alias("sha"), F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("check"))


def merge_runs(entries: DataFrame, key: str, runs: int, fan_in: int, keep: str) -> DataFrame:
    """One entry (key, keep_id, group_size) for each key, from entries by run."""
    choose = {"largest": F.max, "smallest": F.min}[keep]
    while runs > 1:
        runs = -(-runs // fan_in)
        entries = (
            entries.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", key)
            .agg(choose("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return entries.drop("run")


def with_keepers(rows: DataFrame, key: str, keep: str, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """``rows`` (doc_id, ``key`` and others) with run, keep_id and group_size.

    ``rows`` are read twice, so they should be cheap to read.
    """
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    choose = {"largest": F.max, "smallest": F.min}[keep]
    first = rows.groupBy("run", key).agg(choose("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    answers = first.select("run", key).join(merge_runs(first, key, runs, fan_in, keep), key)
    return rows.join(answers, ["run", key])


def exact_copies(docs: DataFrame, keep: str = "smallest", runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256. ``keep`` says
    whether the smallest or the largest doc_id of equal texts stays. Texts are
    equal if no character differs; null counts as empty. A null doc_id stays only
    if the whole group has no other. Of rows that repeat both doc_id and text, one
    stays. Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    rows = checkpointed(docs.select("doc_id", _text_key(F.col("text")).alias("text_key")))
    repeat = F.row_number().over(Window.partitionBy("run", "text_key", "doc_id").orderBy("doc_id"))
    return with_keepers(rows, "text_key", keep, runs, fan_in).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (repeat == 1)).alias("kept"),
        F.lower(F.hex("text_key.sha")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each text, all its columns unchanged."""
    copies = exact_copies(docs, keep).filter("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha"))
    sha = utf8_sha256(docs["text"])
    once = Window.partitionBy("_kept_id", "_kept_sha").orderBy(F.lit(0))
    return (
        docs.join(copies, docs["doc_id"].eqNullSafe(copies["_kept_id"]) & (sha == copies["_kept_sha"]))
        .withColumn("_repeat", F.row_number().over(once))
        .filter("_repeat = 1")
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays: the one with the largest id."""
    return exact_copies(read_table(spark, base_dir, "documents"), keep="largest")
