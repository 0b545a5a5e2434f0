"""A Merkle manifest of a dataset: one hash tree per source, and one over all sources.

Every node is labelled with the interval of leaf positions that it covers, so what
contains what can be read off the labels. Nodes are stored in blocks of six levels, at
most 729 leaves or inner nodes wide. A block's root lies within exactly one block of the
next six levels, found by an equality join on the start of the wider interval. Within
a block, a node's siblings are what is left of its parent's interval without its own.
So a document's proof needs one join for every six levels, and no task holds more
than one block, however many rows a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import checkpointed

#: Consecutive nodes that share a parent.
FAN = 3
#: Levels of a block, and how many nodes its lowest level has at most.
BLOCK_LEVELS = 6
BLOCK_WIDTH = FAN**BLOCK_LEVELS
#: The path of a root: it has no siblings on any level.
NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


def record_digest(*fields: Column) -> Column:
    """The digest of a record's fields: each one's size in bytes and its value, or a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def with_places(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree``, and ``total``.

    Rows are sorted over all tasks by ranges, so a tree with most of them is spread.
    Each range then starts where the one before ended.
    """
    ranges = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = checkpointed(ranges.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    parts = placed.groupBy(tree, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(tree)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(tree, "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"), F.sum("_rows").over(whole).alias("total"))
    joined = placed.withColumn("_part", part).join(parts, [tree, "_part"])
    return joined.withColumn("place", F.col("_at") - F.col("_first") + F.col("_start")).drop("_part", "_at", "_first", "_start", "_rows")


def _run(level: Column, number: Column) -> list[Column]:
    """The nodes of a level's run of siblings, null for those that it lacks."""
    return [F.get(level, number * FAN + k) for k in range(FAN)]


def _parents(level: Column) -> Column:
    """The level above: the hash of every run of siblings, over the run's interval."""

    def parent(number: Column) -> Column:
        run = _run(level, number)
        digest = F.sha2(F.concat_ws("", *(n["digest"] for n in run)).cast("binary"), 256)
        return F.struct(run[0]["lo"].alias("lo"), F.greatest(*(n["hi"] for n in run)).alias("hi"), digest.alias("digest"))

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int")), parent)


def blocks_of(nodes: DataFrame, *carried: str) -> DataFrame:
    """The blocks that ``nodes`` (tree, total, place, digest and ``carried``) form.

    Returns tree, total, block (its number within the tree), members (its nodes in order)
    and levels: from the given nodes up to the block's root, each node as the
    interval of places that it covers and its digest.
    """
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK_WIDTH).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", *carried))).alias("members")
    )
    lowest = F.transform("members", lambda m: F.struct(m["place"].alias("lo"), (m["place"] + 1).alias("hi"), m["digest"].alias("digest")))
    # A level has another above it while its tree has more than one node there.
    steps = F.filter(F.array(*(F.lit(FAN**k) for k in range(BLOCK_LEVELS))), lambda width: width < F.col("total"))
    levels = F.aggregate(steps, F.array(lowest), lambda levels, _: F.array_append(levels, _parents(F.element_at(levels, -1))))
    return checkpointed(blocks.withColumn("levels", levels))


def hash_trees(leaves: DataFrame, *carried: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each six levels, lowest first, and the root (tree, digest) of
    each tree. ``leaves`` have tree, total, place, digest and ``carried``."""
    blocks = [blocks_of(leaves, *carried)]
    while True:
        roots = blocks[-1].select(
            "tree",
            F.ceil(F.col("total") / BLOCK_WIDTH).alias("total"),
            F.col("block").alias("place"),
            F.element_at("levels", -1)[0]["digest"].alias("digest"),
        )
        if roots.filter("total > 1").isEmpty():
            return blocks, roots.select("tree", "digest")
        blocks.append(blocks_of(roots))


def _siblings(place: Column, first: Column, levels: Column) -> Column:
    """For each level below the root, the digests before and after the node that
    covers ``place``: what its parent's interval holds besides the node's own."""

    def beside(level: Column, k: Column) -> Column:
        width = F.get(F.array(*(F.lit(FAN ** (j + 1)) for j in range(BLOCK_LEVELS))), k)
        run = _run(level, F.floor((place - first) / width).cast("int"))
        before = F.concat_ws("", *(F.when(n["hi"] <= place, n["digest"]) for n in run))
        after = F.concat_ws("", *(F.when(n["lo"] > place, n["digest"]) for n in run))
        return F.struct(before.alias("before"), after.alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def paths_below(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The members of ``blocks``, each with its siblings on every level up to the top.

    ``above`` has the path of each block's root, by tree and block, and columns that
    all members get.
    """
    first = F.col("block") * BLOCK_WIDTH
    members = F.transform("members", lambda m: F.struct(m.alias("member"), F.concat(_siblings(m["place"], first, F.col("levels")), "path").alias("path")))
    others = [c for c in above.columns if c not in ("tree", "block", "path")]
    return blocks.join(above, ["tree", "block"]).select("tree", *others, F.explode(members).alias("m")).select("tree", *others, "m.member.*", "m.path")


def all_paths(blocks: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their whole paths; ``tops`` has the path of each tree's root."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(blocks[1:]):
        above = paths_below(level, above).drop("digest").withColumnRenamed("place", "block")
    return paths_below(blocks[0], above)


def verify_records(docs: DataFrame, received: str) -> DataFrame:
    """Checks the texts in column ``received`` against a manifest of ``docs``.

    A leaf is the digest of doc_id, source, lang, n_chars and text. The leaves of a
    source, by doc_id, form a tree in which every three nodes have a parent, and so do
    the sources' roots, null first. Returns doc_id, leaf, subroot (the source's), root,
    proof_sha256 (the digest of the leaf's siblings on all levels), folded_root (what the
    received record and these siblings give) and verified (whether that is the root).

    Nulls are fields like others, unlike empty texts. Rows with the same doc_id lie in
    the order of their digests, so repeated rows verify alike. Other columns are ignored;
    an empty table gives no rows.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        "doc_id",
        record_digest(*fields, F.col("text")).alias("digest"),
        record_digest(*fields, F.col(received)).alias("received"),
    )
    blocks, subroots = hash_trees(with_places(leaves, "tree", ["doc_id", "digest"]), "doc_id", "received")
    sources = with_places(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("source")), "tree", ["source"])
    upper, root = hash_trees(sources, "source")
    tops = all_paths(upper, root.select("tree", F.col("digest").alias("root"), F.expr(NO_PATH).alias("path")))
    tops = checkpointed(tops.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "path"))

    folded = F.aggregate("path", F.col("received"), lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]).cast("binary"), 256))
    proof = F.array_join(F.transform("path", lambda beside: F.concat(beside["before"], beside["after"])), "")
    return (
        all_paths(blocks, tops)
        .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(proof.cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
