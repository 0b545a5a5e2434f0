"""Byte-pair encoding of whole texts, and decoding, with a public tokenizer's file.

The distinct words of many texts are encoded together. Their symbols lie in one
flat array, and each round finds the rank of every neighbouring pair by binary
search over the sorted keys of all known pairs, then merges the lowest-ranked pair
of each word. Very long words would need a round for nearly every merge, so these merge
their pairs from a queue instead. The results match the ``tokenizers`` library for files whose model is
BPE over the bytes of split words, with or without a mark on a word's last byte.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchcredit.llm.common import byte_characters, utf8_sha256
from touchcredit.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters of text that are encoded together; a longer text goes alone.
SLICE_CHARS = 2_000_000
#: Bytes from which a word's pairs wait in a queue.
LONG_WORD = 400
NO_PAIR = np.iinfo(np.int64).max
#: Characters outside the ranges that Python and the library surely class alike.
#: Texts with such are split by the library's own rules, which takes longer.
UNCOMMON = regex.compile(
    r"[^\x00-ԯ -⁤₠-₿←-⏿─-➿　-〩ぁ-ゖァ-ヿ一-鿯가-힣\U0001f300-\U0001f64f]"
)


class BytePairs:
    """The tables of one tokenizer file."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        model, splitter = file["model"], file["pre_tokenizer"]
        parts = splitter.get("pretokenizers", [splitter])
        if model["type"] != "BPE" or len(parts) != 2 or [p["type"] for p in parts] != ["Split", "ByteLevel"] or not parts[0]["invert"] or file["decoder"]:
            raise ValueError("only BPE over the bytes of words that a pattern finds, without a decoder, is supported")
        self.library = Tokenizer.from_str(spec)
        self.word = regex.compile(parts[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        letters = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)
        self.last_byte_ids = np.array([vocab[c + end] for c in letters], np.int64)

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        born = np.full(len(self.tokens), -1)
        born[self.merged] = np.arange(len(pairs))
        if (np.maximum(born[left], born[right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge comes before the merge that makes one of its parts")
        keys = left << 32 | right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]

    def split(self, text: str) -> list[str]:
        """The words of ``text``, in order, special tokens among them."""
        if self.special_pattern and "<" in text and self.special_pattern.search(text):
            return [w for part in self.special_pattern.split(text) for w in ([part] if part in self.special else self._plain_words(part))]
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if UNCOMMON.search(text):
            text = self.library.normalizer.normalize_str(text)
            as_bytes = {c: b for b, c in enumerate(byte_characters())}
            return [bytes(as_bytes[c] for c in w).decode() for w, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def pair_ranks(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """For each symbol, the rank of the pair that it begins within its word."""
        ranks = np.full(len(symbols), NO_PAIR)
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = np.flatnonzero((self.keys[at] == keys) & (words[:-1] == words[1:]))
        ranks[known] = self.ranks[at[known]]
        return ranks

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist(), strict=True))

    def merge_from_queue(self, symbols: list[int]) -> list[int]:
        """The token ids of one word: always the lowest-ranked pair merges, leftmost first."""
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))

        def pair(k: int) -> tuple[int, int]:
            known = k >= 0 and after[k] >= 0
            return self.rank_of.get(symbols[k] << 32 | symbols[after[k]], NO_PAIR) if known else NO_PAIR, k

        queue = [p for p in map(pair, range(len(symbols))) if p[0] != NO_PAIR]
        heapify(queue)
        while queue:
            rank, k = heappop(queue)
            if symbols[k] < 0 or pair(k)[0] != rank:
                continue  # one of the two has merged with another since
            gone = after[k]
            symbols[k], symbols[gone], after[k] = int(self.merged[rank]), -1, after[gone]
            if after[k] >= 0:
                before[after[k]] = k
            for new in (pair(before[k]), pair(k)):
                if new[0] != NO_PAIR:
                    heappush(queue, new)
        return [s for s in symbols if s >= 0]

    def encode_words(self, distinct: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each word has."""
        if not len(distinct):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
        raw = np.frombuffer(distinct.buffers()[2], np.uint8)[: ends[-1]]
        symbols = self.byte_ids[raw]
        symbols[ends[1:] - 1] = self.last_byte_ids[raw[ends[1:] - 1]]
        words = np.repeat(np.arange(len(distinct)), np.diff(ends))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        long = np.flatnonzero(np.diff(ends) >= LONG_WORD)
        for k in long.tolist():
            merged = self.merge_from_queue(symbols[ends[k] : ends[k + 1]].tolist())
            done.append((np.full(len(merged), k), np.array(merged, np.int64)))
        if len(long):
            short = (np.diff(ends) < LONG_WORD)[words]
            symbols, words = symbols[short], words[short]
        while len(symbols):
            ranks = self.pair_ranks(symbols, words)
            starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            lengths = np.diff(np.r_[starts, len(words)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            over = lowest == NO_PAIR
            done.append((words[over], symbols[over]))
            symbols, words, ranks, lowest = (x[~over] for x in (symbols, words, ranks, lowest))
            merge = ranks == lowest
            if len(merge):
                # In a run such as "aaaa", every other pair merges, from the left.
                place = np.arange(len(merge))
                run_start = np.maximum.accumulate(np.where(merge & ~np.r_[False, merge[:-1]], place, 0))
                merge &= (place - run_start) % 2 == 0
                symbols[merge] = self.merged[ranks[merge]]
                stay = ~np.r_[False, merge[:-1]]
                symbols, words = symbols[stay], words[stay]
        of, ids = (np.concatenate([d[k] for d in done]) for k in (0, 1))
        ids = ids[np.argsort(of, kind="stable")]
        counts = np.bincount(of, minlength=len(distinct))
        for content, special in self.special.items():
            k = pc.index(distinct, content).as_py()
            if k >= 0:
                at = counts[:k].sum()
                ids = np.r_[ids[:at], special, ids[at + counts[k] :]]
                counts[k] = 1
        return ids, counts

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        split = [self.split(t) for t in texts]
        words = pa.array([w for words in split for w in words], pa.large_string()).dictionary_encode()
        codes = words.indices.to_numpy()
        ids, counts = self.encode_words(words.dictionary)
        lengths = counts[codes]
        ends = np.r_[0, np.cumsum(lengths)]
        flat = ids[np.repeat((np.cumsum(counts) - counts)[codes] - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = ends[np.r_[0, np.cumsum([len(words) for words in split])].astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Each list's tokens, special ones included, joined by a space."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about SLICE_CHARS characters each."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_CHARS, "right")))
        yield start, end
        start = end


def tokenized(docs: DataFrame, tokenizer_path: str | None = None, with_text: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ids, the token ids of the whole text.

    ``with_text`` adds ``decoded``, what the ids decode to. Special tokens spelled out
    in a text count as such; none are added. Null and empty texts have no ids. Each row
    is encoded by itself, so repeated rows get equal ids. Other columns are ignored.
    The file, a few MB, is read by the driver; by default it lies in $TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        tables = BytePairs(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _slices(batch["text"]):
                part = batch.slice(start, end - start)
                ids = tables.encode([t or "" for t in part["text"].to_pylist()])
                columns = {"doc_id": part["doc_id"], "ids": ids}
                if with_text:
                    columns["decoded"] = tables.decode(ids)
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * with_text
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as a count and digests."""
    coded = tokenized(read_table(spark, base_dir, "documents"), with_text=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        utf8_sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        utf8_sha256(F.col("decoded")).alias("decoded_sha256"),
    )
