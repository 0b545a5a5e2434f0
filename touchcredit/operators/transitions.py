"""Channel transition statistics and the journey flow graph.

All of these are weighted counts over touches: a move from the previous touch
into a touch happens once in every journey that contains the touch, so its
weight is ``journeys_containing``. Nothing here expands journeys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START = "START"
CONVERSION = "CONVERSION"
DROPOUT = "DROPOUT"


def transition_probabilities(stats: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Adjacent channel pairs within journeys and their share of the source's pairs.

    Self-loops count; there are no start or end states and the conversion flag
    is ignored. ``(group..., source, target, transitions, probability)``.
    """
    g = list(group_cols)
    pairs = (
        stats.where(F.col("prev_channel").isNotNull() & (F.col("journeys_containing") > 0))
        .groupBy(*g, F.col("prev_channel").alias("source"), F.col("channel").alias("target"))
        .agg(F.sum("journeys_containing").cast("long").alias("transitions"))
    )
    return pairs.withColumn(
        "probability",
        F.col("transitions") / F.sum("transitions").over(Window.partitionBy(*g, "source")),
    )


def start_probabilities(stats: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Share of journeys that start with each channel."""
    g = list(group_cols)
    starts = (
        stats.where((F.col("position") == 1) & (F.col("journeys_containing") > 0))
        .groupBy(*g, "channel")
        .agg(F.sum("journeys_containing").alias("n"))
    )
    # One row per starting channel: the total comes from a window over that
    # small table, which keeps the statistics on a single plan branch.
    W = Window.partitionBy(*g) if g else Window.partitionBy()
    return starts.select(*g, "channel", (F.col("n") / F.sum("n").over(W)).alias("probability"))


def ending_rates(stats: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Journeys ending with a channel over journeys containing it at least once.

    Only channels that end at least one journey get a row. A user's journeys
    that contain a channel are those reaching its first occurrence, and their
    number is largest there, so a per-(user, channel) maximum counts them.
    """
    g = list(group_cols)
    user_keys = [c for c in stats.columns if c == "user_id"]
    per_user = stats.groupBy(*g, *user_keys, "channel").agg(
        F.max("journeys_containing").alias("c"), F.sum("journey_ends").alias("e")
    )
    per_channel = per_user.groupBy(*g, "channel").agg(F.sum("c").alias("containing"), F.sum("e").alias("ending"))
    return per_channel.where(F.col("ending") > 0).select(
        *g, "channel", (F.col("ending") / F.col("containing")).alias("rate")
    )


def _guarded_channel(labels: Sequence[str]) -> F.Column:
    # A channel spelled like a graph node would merge with it; fail instead.
    msg = F.concat(F.lit("channel name clashes with a flow graph node: "), F.col("channel"))
    return F.when(F.col("channel").isin(list(labels)), F.raise_error(msg)).otherwise(F.col("channel"))


def flow_edges(
    stats: DataFrame,
    split_outcomes: bool = False,
    group_cols: Sequence[str] = (),
    start_label: str = START,
    conversion_label: str = CONVERSION,
    dropout_label: str = DROPOUT,
) -> DataFrame:
    """Counted edges of the journey flow graph ``(group..., source, target, n)``.

    Each journey becomes START, its channels, then CONVERSION. With
    ``split_outcomes`` a non-converting journey ends in DROPOUT instead. Every
    adjacent pair counts once per occurrence, so the counts sum to the number of
    journey touches plus the number of journeys. A channel named like one of
    the node labels makes the job fail.
    """
    g = list(group_cols)
    labels = [start_label, conversion_label] + ([dropout_label] if split_outcomes else [])
    s = stats.where(F.col("journeys_containing") > 0).withColumn("channel", _guarded_channel(labels))
    A = F.col("journeys_containing")

    def edge(source, target, n):
        return F.struct(source.alias("source"), target.alias("target"), n.cast("long").alias("n"))

    # Every touch yields its possible edges in one projection: the start edge
    # of a first touch, the move from the previous touch, and journey ends.
    items = [
        edge(F.lit(start_label), F.col("channel"), F.when(F.col("position") == 1, A).otherwise(F.lit(0))),
        edge(F.col("prev_channel"), F.col("channel"), F.when(F.col("prev_channel").isNotNull(), A).otherwise(F.lit(0))),
    ]
    if split_outcomes:
        items += [
            edge(F.col("channel"), F.lit(conversion_label), F.col("conversion_ends")),
            edge(F.col("channel"), F.lit(dropout_label), F.col("dropout_ends")),
        ]
    else:
        items.append(edge(F.col("channel"), F.lit(conversion_label), F.col("journey_ends")))
    edges = s.select(*g, F.explode(F.array(*items)).alias("_e")).where(F.col("_e.n") > 0)
    return edges.groupBy(*g, F.col("_e.source").alias("source"), F.col("_e.target").alias("target")).agg(
        F.sum("_e.n").cast("long").alias("n")
    )


def flow_nodes(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct node labels numbered from 0 in ascending code-point order."""
    g = list(group_cols)
    labels = edges.select(*g, F.explode(F.array("source", "target")).alias("label")).distinct()
    W = Window.partitionBy(*g).orderBy("label") if g else Window.orderBy("label")
    return labels.select(*g, "label", (F.row_number().over(W) - 1).cast("int").alias("node_index"))


def indexed_flow_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges with the node index of each end, as a flow diagram needs them.

    The node table holds one row per distinct label; adaptive execution
    broadcasts it once its actual size is known.
    """
    src = nodes.select(F.col("label").alias("source"), F.col("node_index").alias("source_index"))
    dst = nodes.select(F.col("label").alias("target"), F.col("node_index").alias("target_index"))
    return (
        edges.join(src, "source")
        .join(dst, "target")
        .select("source", "target", "source_index", "target_index", F.col("n").alias("value"))
    )


def absorbing_chain_transitions(stats: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Transition probabilities of the chain START, channels, CONVERSION, DROPOUT.

    ``(group..., source, target, transitions, probability)``; the probabilities
    leaving each source sum to 1.
    """
    g = list(group_cols)
    edges = flow_edges(stats, split_outcomes=True, group_cols=g)
    return edges.select(
        *g,
        "source",
        "target",
        F.col("n").alias("transitions"),
        (F.col("n") / F.sum("n").over(Window.partitionBy(*g, "source"))).alias("probability"),
    )
