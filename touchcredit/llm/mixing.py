"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equally many words. Blocks go to sources one by one,
each to the source with the highest quotient ``target / (2 * blocks so far + 1)``,
so every source gets its target to within about a block. A source's documents lie
in a seeded random order that is cut into shards; each shard gets an integer quota
of blocks, and the shards' documents are taken up to it. A source that must
give more than it has is taken whole as often as it fits, then in part.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import checkpointed, let, words
from touchcredit.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 16
#: Shards of a source, each numbered by a task of its own.
SHARDS = 4096


def target_words(sizes: np.ndarray, weights: np.ndarray, total: float, max_repeats: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``max_repeats`` times its size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    targets, limits = np.zeros(len(sizes)), max_repeats * sizes.astype(float)
    free = np.ones(len(sizes), bool)
    while free.any():
        share = (total - limits[~free].sum()) * weights / weights[free].sum()
        over = free & (share > limits)
        if not over.any():
            targets[free] = share[free]
            break
        free &= ~over
    targets[~free] = limits[~free]
    return targets


def apportion(targets: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: how many of ``seats`` go to each target.

    A divisor near the last winning quotient settles nearly all seats at once; the
    highest quotients settle the rest. Ties go to the earlier target.
    """
    won = np.zeros(len(targets), np.int64)
    if seats <= 0 or targets.sum() <= 0:
        return won
    won = np.maximum(np.floor(targets * (seats / targets.sum()) + 0.5).astype(np.int64), 0)
    while won.sum() < seats:
        won[np.argmax(targets / (2 * won + 1))] += 1
    while won.sum() > seats:
        last = np.where(won > 0, targets / np.maximum(2 * won - 1, 1), np.inf)
        won[len(won) - 1 - np.argmin(last[::-1])] -= 1
    return won


def source_quotas(sources: Sequence[tuple], weights: Sequence[float], max_repeats: int, block_words: int) -> list[tuple]:
    """(source, source_size, target, blocks) of each (source, size).

    Weights repeat over the sources by code point, null last.
    """
    ordered = sorted(sources, key=lambda s: (s[0] is None, s[0] or ""))
    sizes = np.array([size for _, size in ordered], np.int64)
    by_source = np.resize(np.array(weights, float), len(ordered))
    targets = target_words(sizes, by_source, float(sizes.sum()), max_repeats)
    blocks = apportion(targets, int(round(targets.sum() / block_words)))
    return [(s, int(n), float(t), int(b)) for (s, n), t, b in zip(ordered, targets, blocks, strict=True)]


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, source, text) the mix takes.

    Returns doc_id, size, source_size, target, taken and source. ``taken`` counts
    repeats and is at most ``max_repeats`` times ``size``. In each source at most one
    document is taken in part. Null and blank texts have size 0 and are never taken;
    a null source is a source. Repeated rows are rows of their own. Other columns
    are ignored; an empty table gives no rows. The driver holds one row per source.
    """
    sized = checkpointed(
        docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).withColumn(
            "order", F.xxhash64(F.lit(seed), "doc_id", "size")
        )
    ).withColumn("shard", F.pmod("order", F.lit(shards)))
    shard_sizes = sized.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    sources = [tuple(r) for r in shard_sizes.groupBy("source").agg(F.sum("words")).collect()]
    quotas = docs.sparkSession.createDataFrame(
        source_quotas(sources, weights, max_repeats, block_words), "source string, source_size long, target double, blocks long"
    )

    # A shard's share of the last pass over its source: whole blocks, up to the quota.
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.least(F.col("blocks") * block_words, F.col("source_size") * max_repeats)
    size = F.greatest("source_size", F.lit(1))
    shard_quotas = (
        shard_sizes.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(F.broadcast(quotas.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
        .select(
            F.col("source").alias("of"),
            F.col("shard").alias("of_shard"),
            "source_size",
            "target",
            F.floor(wanted / size).alias("passes"),
            F.greatest(F.lit(0), F.least("words", wanted % size - F.col("start"))).alias("quota"),
        )
    )
    earlier = Window.partitionBy("source", "shard").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    in_part = F.greatest(F.lit(0), F.least("size", F.col("quota") - F.col("position")))
    return (
        sized.withColumn("position", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(shard_quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("of_shard")))
        .select("doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + in_part).cast("long").alias("taken"), "source")
    )


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its word number ``count``, gaps as they are."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return let(pieces, lambda p: F.array_join(F.slice(p, 1, count.cast("int")), ""))


def mixed_corpus(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken.

    All columns stay. A document taken in part ends after its last taken word.
    Takes the options of ``mix_sources``.
    """
    taken = mix_sources(docs, **options).filter("taken > 0").select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    # Rows that repeat an id and a size have one position after another; they count together.
    taken = taken.groupBy("_id", "_size").agg(F.sum("_taken").alias("_taken"), F.count("*").alias("_rows"))
    copies = F.sequence(F.lit(0), F.ceil(F.col("_each") / F.col("_size")).cast("int") - 1)
    left = F.col("_each") - F.col("_copy") * F.col("_size")
    text = F.when(left >= F.col("_size"), F.col("text")).otherwise(first_words(F.col("text"), left))
    return (
        docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]) & (F.size(words(docs["text"])) == taken["_size"]))
        .withColumn("_each", F.ceil(F.col("_taken") / F.col("_rows")))
        .withColumn("_copy", F.explode(copies))
        .select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, mixed so that their sources weigh 5, 2, 1 and so on again."""
    return mix_sources(read_table(spark, base_dir, "documents"))
