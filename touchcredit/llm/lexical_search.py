"""Ranked search by words, with bit-sliced Bloom signatures that rule documents out.

The index holds blocks of documents of similar size. Each document has a Bloom filter of
its terms, and of how often they occur, by doubling steps. A block stores its filters
turned around: for every bit position, a bitmap over its documents. Joining the
bitmaps of a query's terms shows where each may occur, and how often at most, in all
documents of the block at once. Summed by weight this bounds every score from above.

A search first scores the documents with the highest bounds exactly. Their scores set the
bar for each query; all documents whose bound reaches it are then scored exactly too.
A filter never misses a term, so the ranking is the one that scoring everything gives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import checkpointed
from touchcredit.llm.jaccard_join import rows_among
from touchcredit.sources.tables import read_table

BEST = 20
#: Bits of a filter for each of its entries, and how many of them an entry sets.
ENTRY_BITS = 16
ENTRY_HASHES = 4
#: Bytes of text that are indexed together; a longer text goes alone.
SLICE_BYTES = 4_000_000
#: Bytes of query texts that are searched for together.
QUERY_BYTES = 20_000_000
#: What each byte becomes: terms are digits, letters (A-Z in lower case) and all
#: characters beyond ASCII. Others part terms.
TERM_BYTES = np.array([b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
TERM_BYTES[ord("A") : ord("Z") + 1] += 32


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """How often each text holds each of its terms: the texts' positions, the terms'
    positions in the last value, and the counts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    inside = data > 0
    starts = inside & ~np.r_[False, inside[:-1]] if len(data) else inside
    firsts = ends[:-1][ends[:-1] < ends[1:]]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    offsets = np.r_[np.cumsum(inside)[at] - 1, np.count_nonzero(inside)]
    terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    pairs, counts = np.unique(np.searchsorted(ends, at, "right") - 1 << 32 | terms.indices.to_numpy(), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts, terms.dictionary


def _hashes(terms: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in terms.to_pylist()], np.uint64)


def _bits(hashes: np.ndarray, step: np.ndarray | int, width: int) -> Iterator[np.ndarray]:
    """The positions that (term, step) sets in a filter of ``width`` bits."""
    mixed = (hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step, np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    low, high = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    for k in range(ENTRY_HASHES):
        yield ((low + np.uint64(k) * high) & np.uint64(width - 1)).astype(np.int64)


def _index(ids: pa.Array, texts: pa.Array) -> Iterator[dict]:
    """The index rows of some documents: a block for each size of filter."""
    doc, term, count, terms = term_counts(texts)
    if not len(doc):
        return
    length = np.bincount(doc, count, len(ids)).astype(np.int64)
    most = np.zeros(len(ids), np.int64)
    np.maximum.at(most, doc, count)
    # An entry for each step: once, twice, over 2, over 4, over 8 times and so on.
    steps = 1 + np.frexp(count - 1.0)[1]
    entry = np.repeat(np.arange(len(doc)), steps)
    step = np.arange(len(entry)) - np.repeat(np.cumsum(steps) - steps, steps)
    hashes, doc_of = _hashes(terms)[term[entry]], doc[entry]
    widths = np.frexp(np.bincount(doc_of, minlength=len(ids)) * float(ENTRY_BITS))[1]
    vocabulary = {"terms": terms.cast(pa.string()), "held": pa.array(np.bincount(term, minlength=len(terms)))}
    for width in np.unique(widths[length > 0]):
        docs = np.flatnonzero((widths == width) & (length > 0))
        row = np.full(len(ids), -1)
        row[docs] = np.arange(len(docs))
        use = row[doc_of] >= 0
        bitmaps = np.zeros((1 << width, len(docs)), bool)
        for bit in _bits(hashes[use], step[use], 1 << width):
            bitmaps[bit, row[doc_of[use]]] = True
        packed = np.packbits(bitmaps, axis=1).tobytes()
        yield {"docs": ids.take(pa.array(docs)), "length": pa.array(length[docs]), "most": pa.array(most[docs]), "bitmaps": packed} | vocabulary
        vocabulary = {name: values[:0] for name, values in vocabulary.items()}


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in groups of about SLICE_BYTES of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def signature_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text), a row for each block of documents.

    Documents without a term are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"docs array<{id_type}>, length array<long>, most array<long>, terms array<string>, held array<long>, bitmaps binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                for row in _index(part["doc_id"], part["text"]):
                    bitmaps = pa.array([row.pop("bitmaps")], pa.binary())
                    lists = {name: pa.ListArray.from_arrays([0, len(values)], values) for name, values in row.items()}
                    yield pa.RecordBatch.from_pydict(lists | {"bitmaps": bitmaps})

    return checkpointed(docs.select("doc_id", "text").mapInArrow(run, schema))


class Queries:
    """The terms of some queries with their weights, and which queries hold them."""

    def __init__(self, texts: list[str]):
        query, term, self.repeats, terms = term_counts(pa.array(texts, pa.string()))
        order = np.argsort(term, kind="stable")
        self.query, self.repeats = query[order], self.repeats[order]
        self.terms, self.hashes = terms.to_pylist(), _hashes(terms)
        self.number = {t: k for k, t in enumerate(self.terms)}
        self.held_by = np.bincount(term, minlength=len(terms))
        self.first = np.cumsum(self.held_by) - self.held_by
        self.size = len(texts)

    def weigh(self, held: dict[str, int], documents: int, length: int) -> None:
        """Takes in the collection: how many documents hold each term, how many have
        terms at all, and the terms in all of them."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in self.terms], np.int64)
        self.documents, self.length = documents, length

    def scores(self, term: np.ndarray, row: np.ndarray, count: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The score of every document (column) for every query (row), where document
        ``row`` holds ``term`` so many times."""
        norm = 75 + 25 * lengths * self.documents // self.length
        worth = self.weights[term] * (10**9 * count // (1000 * count + 12 * norm[row]))
        times = self.held_by[term]
        cell = np.repeat(np.arange(len(term)), times)
        at = self.first[term[cell]] + np.arange(len(cell)) - np.repeat(np.cumsum(times) - times, times)
        # Sums stay below 2**53, so they are exact as floats.
        sums = np.bincount(self.query[at] * len(lengths) + row[cell], worth[cell] * self.repeats[at], self.size * len(lengths))
        return sums.astype(np.int64).reshape(self.size, len(lengths))

    def bounds(self, block: dict) -> np.ndarray:
        """Scores that no document of an index block exceeds."""
        lengths, most = np.array(block["length"]), np.array(block["most"])
        stride = -(-len(lengths) // 8)
        bitmaps = np.frombuffer(block["bitmaps"], np.uint8).reshape(-1, stride)
        width = len(bitmaps)
        joint = np.bitwise_and.reduce([bitmaps[bit] for bit in _bits(self.hashes, 0, width)])
        term, row = np.nonzero(np.unpackbits(joint, axis=1, count=len(lengths)))
        count, going, step = np.ones(len(term), np.int64), np.arange(len(term)), 1
        while len(going):
            byte, shift = row[going] >> 3, 7 - (row[going] & 7)
            held = np.bitwise_and.reduce([bitmaps[bit, byte] for bit in _bits(self.hashes[term[going]], step, width)])
            going = going[(held >> shift & 1 == 1) & (most[row[going]] > count[going])]
            count[going] = 1 << step
            step += 1
        return self.scores(term, row, np.minimum(count, most[row]), lengths)

    def exact(self, texts: pa.Array) -> np.ndarray:
        """The true scores of some texts."""
        row, term, count, terms = term_counts(texts)
        lengths = np.bincount(row, count, len(texts)).astype(np.int64)
        known = np.array([self.number.get(t, -1) for t in terms.to_pylist()], np.int64)[term]
        use = known >= 0
        return self.scores(known[use], row[use], count[use], lengths)


def _leaders(scored: Iterator[tuple[pa.Array, np.ndarray]], best: int) -> Iterator[pa.RecordBatch]:
    """For each query, the ``best`` highest scores above 0 and their documents."""
    found = None
    for ids, scores in scored:
        query, row = np.nonzero(scores)
        new = pa.table({"query": query, "doc_id": ids.take(pa.array(row)), "score": scores[query, row]})
        found = new if found is None else pa.concat_tables([found, new])
        order = np.lexsort((-found["score"].to_numpy(), found["query"].to_numpy()))
        of = found["query"].to_numpy()[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        found = found.take(order[place < best])
    if found is not None:
        yield from found.combine_chunks().to_batches()


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score. Rare terms weigh more, repeats in a document
    add less and less, and long documents need more of them. Documents that share no
    term with an item, so all null and empty ones, have no rank for it. Equal
    scores are ranked by doc_id, null first. Repeated documents have ranks of their own;
    repeated items count once. Other columns are ignored; no items or no documents
    give no rows.
    """
    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    index = signature_index(docs)
    size = index.select(F.sum(F.size("docs")), F.sum(F.aggregate("length", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    items = checkpointed(items.select("item_id", "text").distinct())
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // QUERY_BYTES)
    ranked = [_search(spark, texts, index, size, items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k), best) for k in range(passes)]
    result = ranked[0]
    for more in ranked[1:]:
        result = result.union(more)
    return result


def _search(spark: SparkSession, texts: DataFrame, index: DataFrame, size: tuple, items: DataFrame, best: int) -> DataFrame:
    """One pass over the index, for as many items as a task can hold."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"query long, doc_id {id_type}, score long"
    rows = items.collect()
    queries = Queries([r["text"] or "" for r in rows])
    if not size[0] or not queries.terms:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {id_type}, score long")
    vocabulary = index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).select("t.terms", "t.held")
    wanted = spark.createDataFrame([(t,) for t in queries.terms], "terms string")
    held = vocabulary.join(wanted, "terms").groupBy("terms").agg(F.sum("held")).collect()
    queries.weigh(dict(map(tuple, held)), *size)
    blocks = index.select("docs", "length", "most", "bitmaps")

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for k in range(len(batch)):
                yield batch["docs"][k].values, queries.bounds(batch.slice(k, 1).to_pylist()[0])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for part in _slices(batch):
                yield part["doc_id"], queries.exact(part["text"])

    def leading(source: Callable) -> Callable:
        return lambda batches: _leaders(source(batches), best)

    def top(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)

    # The bar: at least ``best`` documents score as high, so nothing below it counts.
    likely = top(blocks.mapInArrow(leading(bounded), schema)).select("doc_id")
    first = top(rows_among(texts, likely).mapInArrow(leading(scored), schema))
    bars = np.ones(queries.size, np.int64)
    for query, bar in first.filter(F.col("rank") == best).select("query", "score").collect():
        bars[query] = bar

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in bounded(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": ids.filter(pa.array((bounds >= bars[:, None]).any(axis=0)))})

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, scores in scored(batches):
            query, row = np.nonzero(scores >= bars[:, None])
            yield pa.RecordBatch.from_pydict({"query": query, "doc_id": ids.take(pa.array(row)), "score": scores[query, row]})

    candidates = blocks.mapInArrow(reaching, f"doc_id {id_type}")
    found = top(rows_among(texts, candidates).mapInArrow(final, schema))
    names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)], f"query long, item_id {item_type}")
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
