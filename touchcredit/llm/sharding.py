"""Sharding by rendezvous hashing over weighted shards.

Every shard draws a score for a record's key, and the highest score wins. A
further shard can only win records for itself, so growing from ``n`` to ``n + 1``
equal shards moves one record in ``n + 1`` and none between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.sources.tables import read_table

SHARDS = 16
#: Parts of a shard that are numbered side by side.
SLOT_BLOCKS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that wins ``key``.

    Shard ``i`` scores ``-weight / ln(u)``, ``u`` being a hash of key and ``i`` in
    (0, 1), so it wins in proportion to its weight. A shard of weight 0 wins
    nothing. Ties go to the smaller number; a null key is a key like any other.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be 0 or more, and one above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 12)
            uniform = (bits + 0.5) / float(2**52)
            scores.append(F.struct((-weight / F.log(uniform)).alias("score"), F.lit(-shard).alias("shard")))
    return -F.greatest(*scores)["shard"] if len(scores) > 1 else -scores[0]["shard"]


def numbered_slots(df: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """``df`` with ``slot``: 0, 1, 2 and so on within each shard.

    Rows are numbered within hashed blocks of a shard, and blocks start where the
    one before ends. Numbering needs no task to hold a whole shard.
    """
    blocks = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(SLOT_BLOCKS)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.groupBy(shard, "_block")
        .agg(F.count("*").alias("_rows"))
        .select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order)) - 1
    return blocks.withColumn("_within", within).join(starts, [shard, "_block"]).withColumn("slot", F.col("_start") + F.col("_within")).drop("_block", "_within", "_start")


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The shard and slot of every row of ``docs`` (doc_id, text), by doc_id.

    Returns doc_id, size, text_crc32, law, shard, slot and grown_shard, the shard
    after one more of average weight joins. A null text has size 1 and checksum 0.
    Repeated rows share a shard and get slots of their own. Other columns are
    ignored; an empty table gives no rows.
    """
    grown = [*weights, sum(weights) / len(weights)]
    text = F.coalesce("text", F.lit(""))
    sharded = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return numbered_slots(sharded, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, weights: Sequence[float]) -> None:
    """Writes ``docs`` with one folder for each shard; ``path`` must not exist."""
    docs.withColumn("shard", rendezvous_shard(docs["doc_id"], weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents over sixteen equal shards."""
    return shard_documents(read_table(spark, base_dir, "documents"), [1.0] * SHARDS)
