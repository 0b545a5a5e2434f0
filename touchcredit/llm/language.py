"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent n-grams, in order. A document
is compared with each profile by how far out of place its own most frequent n-grams
are, and gets the language with the smallest sum. N-grams are one to three letters of
lower-cased words, with word ends as letters, known by a hash of 20 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.sources.tables import read_table

HASHES = 1 << 20
#: N-grams of a language's profile, and of a document that are compared with it.
PROFILE = 400
COMPARED = 200
#: Counters that are kept at once for a slice of texts; beyond, its n-grams are sorted.
MAX_COUNTERS = 1 << 24
SLICE_CHARS = 1_000_000
UNKNOWN = "und"


def letter_codes() -> np.ndarray:
    """For every code point, a letter's own number, or 0 for what parts words."""
    points = np.arange(0x110000, dtype=np.uint32)
    is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, points + 1, 0).astype(np.uint32)


def gram_hashes(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, and of which text each is; ``codes`` from ``letter_codes``."""
    joined = "\n".join([*texts, ""])
    lowered = joined.lower()
    if len(lowered) != len(joined):  # a few capitals become two characters
        texts = [t.lower() for t in texts]
        lowered = "\n".join([*texts, ""])
    letters = codes[np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)]
    of = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
    stay = letters != 0
    stay[1:] |= letters[:-1] != 0  # one gap after each word
    letters, of = letters[stay].astype(np.uint64), of[stay]
    if not len(letters):
        return np.zeros(0, np.int64), of
    before = np.r_[np.uint64(0), letters[:-1]]
    before2 = np.r_[np.uint64(0), before[:-1]]
    one, two, three = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
    hashes = [letters * one, letters * one + before * two + two, letters * one + before * two + before2 * three + three]
    whole = [letters != 0, (letters != 0) | (before != 0), before != 0]
    return (
        np.concatenate([(h[w] >> np.uint64(44)).astype(np.int64) for h, w in zip(hashes, whole, strict=True)]),
        np.concatenate([of[w] for w in whole]),
    )


def _slices(texts: pa.Array) -> Iterator[slice]:
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_CHARS, "right")))
        yield slice(start, end)
        start = end


def language_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """The n-grams of each language in ``labelled`` (text, lang), most frequent first.

    Every text counts. Tasks count their own texts first; the driver gets at most
    PROFILE hashes for each language. Ties go to the smaller hash.
    """
    codes = letter_codes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch["text"]):
                texts, langs = batch["text"][part.start : part.stop].to_pylist(), batch["lang"][part.start : part.stop].dictionary_encode()
                hashes, of = gram_hashes(texts, codes)
                by_lang = langs.indices.to_numpy()[of]
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    counts = np.bincount(hashes[by_lang == k], minlength=HASHES)
                    found = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "gram": pa.array(found), "n": pa.array(counts[found])})

    counts = (
        labelled.select("text", "lang")
        .filter("text is not null and lang is not null")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).filter(F.col("place") <= PROFILE)
    grams = F.transform(F.sort_array(F.collect_list(F.struct("place", "gram"))), lambda g: g["gram"])
    return {r.lang: r.grams for r in top.groupBy("lang").agg(grams.alias("grams")).collect()}


def _counted(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, all below ``size``, in order, and how often each occurs."""
    if size > MAX_COUNTERS:
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys, minlength=size)
    found = np.flatnonzero(counts)
    return found, counts[found]


def predict(texts: list[str], profiles: dict[str, list[int]], codes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The nearest language of each text, and one minus its relative distance.

    A text's n-grams are ranked among those that are in any profile.
    """
    langs = sorted(profiles)
    hashes, of = gram_hashes(texts, codes)
    lettered = np.bincount(of, minlength=len(texts)) > 0
    if not langs:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = np.unique(np.concatenate([profiles[lang] for lang in langs]).astype(np.int64))
    number = np.full(HASHES, len(known), np.int64)
    number[known] = np.arange(len(known))
    width = len(known) + 1
    pairs, counts = _counted(of.astype(np.int64) * width + number[hashes], len(texts) * width)
    doc, gram = np.divmod(pairs, width)
    use = gram < len(known)
    doc, gram, counts = doc[use], gram[use], counts[use]
    order = np.lexsort((gram, -counts, doc))
    doc, gram = doc[order], gram[order]
    place = np.arange(len(doc)) - np.searchsorted(doc, doc)
    top = place < COMPARED
    doc, gram, place = doc[top], gram[top], place[top]
    # One language at a time; what is not in its profile is out of place by PROFILE.
    rank = np.full(len(known), PROFILE, np.int64)
    best, nearest = np.zeros(len(texts), np.int64), np.full(len(texts), np.inf)
    for k, lang in enumerate(langs):
        own = number[profiles[lang]]
        rank[own] = np.arange(len(own))
        ranks = rank[gram]
        distance = np.bincount(doc, np.where(ranks < PROFILE, np.abs(ranks - place), PROFILE), len(texts))
        rank[own] = PROFILE
        nearer = distance < nearest
        best[nearer], nearest[nearer] = k, distance[nearer]
    compared = np.maximum(np.bincount(doc, minlength=len(texts)), 1)
    score = np.where(lettered, np.clip(1 - nearest / (PROFILE * compared), 0, 1), 0.0)
    return [langs[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], score


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The language of every row of ``docs`` (doc_id, text), from its text alone.

    Returns doc_id, lang_pred and score (0 to 1). Texts that are null or have no letter
    are ``und`` with score 0, and so is every text without any profile. A text whose
    n-grams are in no profile, and any tie, goes to the first language by name. Repeated
    rows get equal results. Other columns are ignored.
    """
    codes = letter_codes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                langs, score = predict([t or "" for t in rows["text"].to_pylist()], profiles, codes)
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "lang_pred": pa.array(langs, pa.string()), "score": pa.array(score)})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, that no profile learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of all documents, learned from those that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    profiles = language_profiles(docs.filter(~is_held_out(F.col("doc_id"))))
    return identify(docs, profiles).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
