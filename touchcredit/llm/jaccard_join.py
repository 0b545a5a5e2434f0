"""Documents that share most of their word shingles, by a token-group matrix.

Similar documents are first put into groups: by minimum hashes of their shingles,
five at a time, in many ways. Two documents right at the threshold share no group with
a probability below one in a billion, and less the more alike they are. Each group has
a matrix of its documents and their shingles. A document whose overlap with the union
of the others' shingles is too small for any link is left out; the groups that still
have documents are opened, and their documents compared exactly.

Documents with equal shingle sets count as one throughout. Large groups are cut into
blocks. One block is compared with all others first, which joins most of a group of
copies; then only documents outside the group's largest component are compared with the
rest. Texts such as form letters are alike, but each has much that no other has. Two of
those can't link, so where a group has many, only the others are compared with the rest.
Each comparison reports the links that join its documents, not all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.common import checkpointed
from touchcredit.llm.components import connected_components
from touchcredit.llm.exact_dedup import with_keepers
from touchcredit.sources.tables import read_table

#: Documents link when 100 * intersection >= MIN_PERCENT * union.
SHINGLE_WORDS = 4
MIN_PERCENT = 85
BAND_HASHES = 5
#: Odds that a link right at the threshold shares no group.
MAX_MISSED = 1e-9
#: Documents of a group that are compared with as many others at once.
BLOCK = 256
SLICE_BYTES = 1_000_000
#: Ids that are sent to all tasks, at most.
MAX_SENT = 500_000
U64 = np.uint64


def _constants(n: int, seed: int) -> np.ndarray:
    """Odd random multipliers, the same in every process."""
    return np.random.default_rng(seed).integers(1 << 62, (1 << 63) - 1, n, dtype=np.uint64) | U64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def band_count(min_percent: int) -> int:
    """Bands that two documents at the threshold need to share one almost surely."""
    return math.ceil(math.log(MAX_MISSED) / math.log(1 - (min_percent / 100) ** BAND_HASHES)) if min_percent < 100 else 1


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in parts of about SLICE_BYTES; a longer text goes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_BYTES, "right")))
        yield texts.slice(start, end - start)
        start = end


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, and where each text's begin.

    Words are lower-cased from A to Z. A text of fewer than ``size`` words has all of
    them as its only shingle; one without words has none. The hashes are sorted.
    """
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    first = ~gap
    first[1:] &= gap[:-1]
    at_start = ends[:-1][ends[:-1] < ends[1:]]
    first[at_start] = ~gap[at_start]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)

    # Hash of a word: its bytes times powers of one number, by place in the word.
    letters = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint64) + U64(1)
    letters[gap] = 0
    place = np.arange(len(raw)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    place[gap] = 0
    place = np.maximum(place, 0)
    powers = np.cumprod(np.r_[U64(1), np.full(place.max(), 0x9E3779B97F4A7C15, np.uint64)])
    words = _mixed(np.add.reduceat(letters * powers[place], starts))

    of = np.searchsorted(ends, starts, "right") - 1
    last = np.searchsorted(of, np.arange(len(texts)), "right")  # where each text's words end
    factors = _constants(size, 1)
    index = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = index + k < last[of]
        hashes[inside] += words[index[inside] + k] * factors[k]
    whole = (index + size <= last[of]) | (index == np.searchsorted(of, of))
    hashes, of = _mixed(hashes[whole]), of[whole]
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])]
    hashes, of = hashes[fresh], of[fresh]
    return hashes, np.searchsorted(of, np.arange(len(texts) + 1))


def _sketch(texts: pa.Array, size: int, n_bands: int) -> dict[str, pa.Array]:
    """Size, two checksums and the bands of each text's shingle set."""
    hashes, ends = shingle_sets(texts, size)
    counts = np.diff(ends)
    filled = np.flatnonzero(counts)
    starts = ends[:-1][filled]
    sums = np.zeros((2, len(texts)), np.uint64)
    bands = np.zeros((len(texts), n_bands), np.uint64)
    if len(filled):
        sums[0, filled] = np.add.reduceat(_mixed(hashes), starts)
        sums[1, filled] = np.add.reduceat(_mixed(hashes ^ U64(0x5851F42D4C957F2D)), starts)
        short = (hashes >> U64(32)).astype(np.uint32)
        factors = (_constants(n_bands * BAND_HASHES, 2) >> U64(31)).astype(np.uint32) | np.uint32(1)
        for k, factor in enumerate(factors):
            low = np.minimum.reduceat(short * factor, starts).astype(np.uint64)
            band = k // BAND_HASHES
            bands[filled, band] = _mixed(bands[filled, band] + low + U64(band + 1))
    return {
        "n_shingles": pa.array(counts, pa.int64()),
        "set_key": pa.StructArray.from_arrays([pa.array(s.view(np.int64)) for s in sums], ["x", "y"]),
        "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), n_bands).cast(pa.list_(pa.int64())),
    }


def links_within(counts: np.ndarray, hashes: np.ndarray, min_percent: int) -> np.ndarray:
    """For each document of a group, the first of those that links join it to.

    ``counts`` has the sizes of the documents' sets, whose hashes follow one another.
    """
    n = len(counts)
    joined = np.arange(n)
    doc = np.repeat(np.arange(n), counts)
    _, token, held = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = held[token] > 1
    # The bound: what a document has in common with the union of all others. Whichever
    # document it links to also has shingles of its own, as many as the fewest here.
    overlap = np.bincount(doc[shared], minlength=n)
    open_docs = np.flatnonzero(100 * overlap >= min_percent * (counts + (counts - overlap).min()))
    if len(open_docs) < 2:
        return joined
    row = np.full(n, -1)
    row[open_docs] = np.arange(len(open_docs))
    use = shared & (row[doc] >= 0)
    _, column = np.unique(token[use], return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, rows = column[order], row[doc[use]][order]
    common = np.zeros((len(open_docs), len(open_docs)), np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        matrix = np.zeros((len(open_docs), min(width, int(column[-1]) + 1 - start)), np.float32)
        matrix[rows[a:b], column[a:b] - start] = 1
        common += matrix @ matrix.T
    sizes = counts[open_docs]
    linked = 100 * common >= min_percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.arange(len(open_docs))
    while True:
        new = np.where(linked, label[None, :], len(label)).min(axis=1)
        new = np.minimum(new, label)
        new = new[new]
        if (new == label).all():
            break
        label = new
    joined[open_docs] = open_docs[label]
    return joined


def _blocks(rows: Column | str) -> Column:
    return F.ceil((F.col(rows) if isinstance(rows, str) else rows) / BLOCK).cast("int")


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")


def rows_among(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``members``, and at random a few more.

    Up to MAX_SENT ids go to all tasks, as hashes of 8 bytes; more are shuffled.
    """
    ids = checkpointed(members.select(F.xxhash64("doc_id").alias("_wanted")).distinct())
    ids = F.broadcast(ids) if ids.count() <= MAX_SENT else ids
    return texts.join(ids, F.xxhash64(texts["doc_id"]) == ids["_wanted"], "left_semi")


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The component of every row of ``docs`` (doc_id, text) under links between texts.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach.
    Texts that are null or have no word link with nothing and have their own id. Rows
    that repeat an id are one document; a row without an id gets the component of equal
    texts, or null. Other columns are ignored; an empty table gives no rows.
    """
    n_bands = band_count(min_percent)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _slices(batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(done, len(texts))} | _sketch(texts, shingle_words, n_bands))
                done += len(texts)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _slices(batch["text"]):
                hashes, ends = shingle_sets(texts, shingle_words)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(done, len(texts)), "shingles": lists})
                done += len(texts)

    def compare(group: pa.Table) -> pa.Table:
        lists = group["shingles"].combine_chunks()
        found = links_within(pc.list_value_length(lists).to_numpy(), lists.flatten().to_numpy(), min_percent)
        moved = np.flatnonzero(found != np.arange(len(found)))
        return pa.table({"a": group["doc_id"].take(moved), "b": group["doc_id"].take(found[moved])})

    texts = docs.select("doc_id", "text")
    sketched = checkpointed(texts.mapInArrow(sketches, f"doc_id {id_type}, n_shingles long, set_key struct<x:long,y:long>, bands array<long>"))
    known = with_keepers(sketched.select("doc_id", "n_shingles", "set_key"), "set_key", "smallest").withColumnRenamed("keep_id", "set_id")

    def links(members: DataFrame) -> DataFrame:
        """The links between documents of blocks that meet: an open block meets all."""
        meets = F.sequence(F.lit(0), F.when(F.col("own") < F.col("open"), F.col("blocks")).otherwise(F.col("open")) - 1)
        pairs = members.select("doc_id", "band", "own", F.explode(meets).alias("other"))
        pairs = pairs.select("doc_id", "band", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
        shingles = rows_among(texts, members).mapInArrow(sets, f"doc_id {id_type}, shingles array<long>")
        return pairs.join(shingles, "doc_id").groupBy("band", "left", "right").applyInArrow(compare, f"a {id_type}, b {id_type}")

    def with_loners(members: DataFrame) -> DataFrame:
        """``members`` with ``loner``: whether too many shingles are in no other member.

        What two documents have in common lacks the shingles that one has alone, and what
        they have together includes those that the other has alone. Of two loners, the
        one with fewer such shingles so shows that they can't link.
        """
        shingles = rows_among(texts, members).mapInArrow(sets, f"doc_id {id_type}, shingles array<long>")
        held = shingles.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        alone = held.filter("holders = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
        sizes = alone.join(sketched.select("doc_id", "n_shingles").distinct(), "doc_id")
        loner = 100 * (F.col("n_shingles") - F.col("alone")) < min_percent * (F.col("n_shingles") + F.col("alone"))
        loners = sizes.filter(loner).select("doc_id", F.lit(True).alias("loner"))
        return checkpointed(members.join(loners, "doc_id", "left").na.fill(False, ["loner"]))

    # One document stands for each set. Groups with the same documents are compared once;
    # a repeated id must count once there, or it would cancel itself out in ``who``.
    standing = known.filter("n_shingles > 0 and doc_id = set_id").select("doc_id").distinct()
    members = sketched.join(standing, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band")).distinct()
    groups = members.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("who")).filter("size > 1")
    groups = groups.groupBy("size", "who").agg(F.min("band").alias("band"))
    members = checkpointed(members.join(groups, "band").select("doc_id", "band", _blocks("size").alias("blocks")))
    first = connected_components(links(members.withColumns({"own": _part("blocks"), "open": F.lit(1)})))

    # What the first block has joined needs no more comparing with itself. In each large
    # group, only documents outside its largest component still meet the others.
    component = F.coalesce("component", "doc_id").alias("component")
    large = checkpointed(members.filter("blocks > 1").join(first, F.col("doc_id") == F.col("node"), "left").select("doc_id", "band", component))
    sizes = large.groupBy("band", "component").agg(F.count("*").alias("size"))
    sizes = sizes.groupBy("band").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size")).filter("size > main.size")
    split = large.join(sizes.select("band", F.col("main.component").alias("main")), "band")
    split = with_loners(checkpointed(split.select("doc_id", "band", (F.col("component") != F.col("main")).alias("outside"))))
    sizes = split.groupBy("band").agg(F.count("*").alias("size"), F.count_if("outside").alias("outside"), F.count_if(~F.col("loner")).alias("others"))
    fewest = F.least("outside", "others")
    sizes = sizes.filter(fewest > 0).select("band", (F.col("others") < F.col("outside")).alias("by_loner"), _blocks(fewest).alias("open"), _blocks(F.col("size") - fewest).alias("closed"))
    is_open = F.when(F.col("by_loner"), ~F.col("loner")).otherwise(F.col("outside"))
    own = F.when(is_open, _part("open")).otherwise(F.col("open") + _part("closed"))
    apart = checkpointed(split.join(sizes, "band").select("doc_id", "band", own.alias("own"), "open", (F.col("open") + F.col("closed")).alias("blocks")))
    components = connected_components(links(apart).union(first)).withColumnRenamed("node", "set_id")
    found = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).otherwise(F.col("doc_id"))
    return known.join(components, "set_id", "left").select("doc_id", "n_shingles", found.alias("component_id"))


def keep_one_of_similar(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with the first document of each component, all columns unchanged."""
    others = similar_documents(docs, shingle_words, min_percent).filter("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(others, docs["doc_id"] == others["_dropped"], "left_anti")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the component of near copies that each belongs to."""
    return similar_documents(read_table(spark, base_dir, "documents"))
