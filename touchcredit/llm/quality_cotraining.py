"""A quality classifier from few labels: co-training of two views of a document.

One classifier sees the text's content: its characters' classes and n-grams. The other
sees what a crawler notes about the page: source, language, length and line layout. In
each round either one labels the documents that it is surest of, out of all there are, and
the other learns from them. Both are then calibrated on labels held back, and combined.

Labels are few, so the driver has the labelled documents. All others stay in Spark: a
round counts how sure a view is of each, which gives the bar for the surest, and then adds
up what those teach the other view: a gradient and a matrix, whatever their number.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.common import checkpointed
from touchcredit.sources.tables import read_table

#: Labelled documents that the classifiers learn from, at most.
MAX_LABELLED = 10_000
ROUNDS = 4
#: Share of all documents that each view labels in the first round; each adds as much.
SURE_SHARE = 0.05
#: What the documents labelled by a view weigh together, next to those with labels.
SURE_WEIGHT = 1.0
#: Steps of sureness that documents are counted by.
BINS = 600
MIN_SCORE = 0.5
GRAMS = 4096
GRAM_FEATURES = 256
SOURCE_FEATURES = 32
LANG_FEATURES = 8
CLASSES = 8
#: Text whose features are worked out together.
SLICE_BYTES = 1_000_000
SLICE_ROWS = 500
COLUMNS = ("doc_id", "text", "source", "lang")


def _byte_classes() -> np.ndarray:
    """Word gap, line feed, digit, capital, small letter, mark, beyond ASCII, control."""
    classes = np.full(256, 7)
    classes[[32, 9]], classes[10] = 0, 1
    classes[48:58], classes[65:91], classes[97:123], classes[128:] = 2, 3, 4, 6
    marks = np.r_[33:48, 58:65, 91:97, 123:127]
    classes[marks] = 5
    return classes


def text_view(raw: np.ndarray, of: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shares of character-class pairs and hashed 3-grams, and how varied the text is."""
    n, scale = len(sizes), np.maximum(sizes, 1)[:, None]
    classes = _byte_classes()[raw]
    same = of[1:] == of[:-1]
    pairs = (of[1:] * CLASSES + classes[1:]) * CLASSES + classes[:-1]
    pairs = np.bincount(pairs[same], minlength=n * CLASSES**2).reshape(n, -1)
    wide = raw.astype(np.uint32)
    hashed = (wide[2:] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B) + wide[:-2] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    grams = np.bincount((of[2:] * GRAMS + hashed)[of[2:] == of[:-2]], minlength=n * GRAMS).reshape(n, -1)
    share = grams / np.maximum(grams.sum(axis=1, keepdims=True), 1)
    entropy = -(share * np.log(np.where(share > 0, share, 1))).sum(axis=1) / np.log(np.clip(sizes, 3, GRAMS))
    folded = grams.reshape(n, GRAM_FEATURES, -1).sum(axis=2)
    return np.column_stack([np.sqrt(pairs / scale), np.sqrt(folded / scale), entropy, entropy**2])


def _one_hot(values: list[str | None], width: int) -> np.ndarray:
    """A column per hashed value; the first is for null."""
    hot = np.zeros((len(values), width))
    hot[np.arange(len(values)), [0 if v is None else 1 + zlib.crc32(v.encode()) % (width - 1) for v in values]] = 1
    return hot


def page_view(raw: np.ndarray, of: np.ndarray, sizes: np.ndarray, source: list, lang: list) -> np.ndarray:
    """Source, language, length, and how many lines of what length there are."""
    lines = 1 + np.bincount(of[raw == 10], minlength=len(sizes))
    length, width = np.log1p(sizes), np.log1p(sizes / lines)
    figures = np.column_stack([length, length**2 / 10, np.log(lines), width, width**2 / 10]) / 5
    return np.hstack([figures, _one_hot(source, SOURCE_FEATURES), _one_hot(lang, LANG_FEATURES)])


def views(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Both views of the rows of ``batch``, in parts of about SLICE_BYTES of text
    and at most SLICE_ROWS rows."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_BYTES, "right")))
        end = min(end, start + SLICE_ROWS)
        part = batch.slice(start, end - start)
        texts = [(t or "").encode() for t in part["text"].to_pylist()]
        raw, lengths = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
        of = np.repeat(np.arange(len(texts)), lengths)
        yield part, text_view(raw, of, lengths), page_view(raw, of, lengths, part["source"].to_pylist(), part["lang"].to_pylist())
        start = end


class Lesson(NamedTuple):
    """What documents that one view labelled teach the other, near its present weights."""

    weights: np.ndarray
    gradient: np.ndarray
    curve: np.ndarray


def fit_logistic(x: np.ndarray, y: np.ndarray, lesson: Lesson | None = None, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights and intercept of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1]) if lesson is None else lesson.weights.copy()
    for _ in range(steps):
        p = probability(x @ weights)
        curve = np.maximum(p * (1 - p), 1e-6)
        slope, bend = x.T @ (p - y) + ridge * weights, (x * curve[:, None]).T @ x + np.diag(ridge)
        if lesson is not None:
            slope, bend = slope + lesson.gradient + lesson.curve @ (weights - lesson.weights), bend + lesson.curve
        weights -= np.linalg.solve(bend, slope)
    return weights


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(x @ weights[:-1] + weights[-1], -30, 30)


class Classifier(NamedTuple):
    text: np.ndarray
    page: np.ndarray
    #: Weights that calibrate and combine the logits of text and page.
    both: np.ndarray

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return probability(_logit(np.column_stack([_logit(text, self.text), _logit(page, self.page)]), self.both))


def sureness(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How sure a view is of each document, from 0 (surely bad) to BINS - 1."""
    return np.minimum((_logit(x, weights) + 30) * (BINS / 60), BINS - 1).astype(np.int64)


def bars(counts: np.ndarray, share: float, good: float) -> tuple[int, int]:
    """The sureness up to which, and from which, a document counts as surely bad or good.

    ``counts`` has all documents by sureness. At least ``share`` of them pass, as far as
    they are on the right side, good and bad ones in proportion.
    """
    wanted = share * counts.sum()
    low = np.searchsorted(np.cumsum(counts), wanted * (1 - good))
    high = BINS - 1 - np.searchsorted(np.cumsum(counts[::-1]), wanted * good)
    return min(int(low), BINS // 2 - 1), max(int(high), BINS // 2)


def taught(sure: np.ndarray, bar: tuple[int, int], x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The summed curve, gradient and number of the documents that pass a bar, as rows."""
    use = (sure <= bar[0]) | (sure >= bar[1])
    x, good = np.column_stack([x[use], np.ones(use.sum())]), sure[use] >= bar[1]
    p = probability(x @ weights)
    return np.vstack([(x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - good), np.full(x.shape[1], len(x))])


class Pool(NamedTuple):
    """The features of all documents, stored in Spark as numbers of 2 bytes."""

    features: DataFrame

    def _summed(self, part: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
        """The sums of the matrices that ``part`` gives for both views of some documents.

        Each task adds up its own; these are added row by row, first in groups.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                for start in range(0, len(batch), SLICE_ROWS):
                    rows = batch.slice(start, SLICE_ROWS)
                    text, page = (np.stack([np.frombuffer(v, np.float16) for v in rows[c].to_pylist()]).astype(float) for c in ("text", "page"))
                    new = part(text, page)
                    sums = new if sums is None else [a + b for a, b in zip(sums, new, strict=True)]
            if sums is not None:
                of = [(k, row) for k, matrix in enumerate(sums) for row in range(len(matrix))]
                values = [row.tobytes() for matrix in sums for row in matrix]
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_pydict({"of": [k for k, _ in of], "row": [r for _, r in of], "task": [task] * len(of), "sums": pa.array(values, pa.binary())})

        def add(group: pa.Table) -> pa.Table:
            total = np.sum([np.frombuffer(v) for v in group["sums"].to_pylist()], axis=0)
            return group.slice(0, 1).select(["of", "row", "task"]).append_column("sums", pa.array([total.tobytes()], pa.binary()))

        schema = "of long, row long, task long, sums binary"
        parts = self.features.mapInArrow(run, schema)
        for groups in (64, 1):
            parts = parts.withColumn("task", F.col("task") % groups).groupBy("of", "row", "task").applyInArrow(add, schema)
        rows = sorted((r["of"], r["row"], r["sums"]) for r in parts.collect())
        return [np.stack([np.frombuffer(v) for k, _, v in rows if k == of]) for of in sorted({k for k, _, _ in rows})]

    def counts(self, weights: list[np.ndarray]) -> list[np.ndarray]:
        """How many documents each view is how sure of."""

        def part(*views: np.ndarray) -> list[np.ndarray]:
            return [np.bincount(sureness(x, w), minlength=BINS).astype(float)[None] for x, w in zip(views, weights, strict=True)]

        return [found[0] for found in self._summed(part)]

    def lessons(self, weights: list[np.ndarray], passed: list[tuple[int, int]]) -> list[np.ndarray]:
        """What the surest documents of each view teach the other, text first."""

        def part(*views: np.ndarray) -> list[np.ndarray]:
            return [taught(sureness(views[1 - k], weights[1 - k]), passed[1 - k], views[k], weights[k]) for k in (0, 1)]

        return self._summed(part)


def co_train(seen: tuple[np.ndarray, np.ndarray], good: np.ndarray, pool: Pool, rounds: int = ROUNDS) -> Classifier | None:
    """A classifier from both views of labelled documents and of all those in ``pool``.

    Every third labelled document is held back: these calibrate the views, and tell
    after which round they did best, since views can also mislead each other. Without
    two of each class there, and among the others, there is no classifier.
    """
    held = np.arange(len(good)) % 3 == 2
    if min((good[part] == c).sum() for part in (held, ~held) for c in (0, 1)) < 2:
        return None
    share = good[~held].mean()

    def combined(weights: list[np.ndarray]) -> tuple[float, Classifier]:
        """The views calibrated on the labels held back, and how far off they are there."""
        logits = np.column_stack([_logit(view[held], w) for view, w in zip(seen, weights, strict=True)])
        both = fit_logistic(logits, good[held])
        p = np.clip(probability(_logit(logits, both)), 1e-6, 1 - 1e-6)
        return -np.log(np.where(good[held] == 1, p, 1 - p)).mean(), Classifier(*weights, both)

    weights = [fit_logistic(view[~held], good[~held]) for view in seen]
    found = [combined(weights)]
    for number in range(1, rounds + 1):
        passed = [bars(counts, SURE_SHARE * number, share) for counts in pool.counts(weights)]
        lessons = []
        for now, sums in zip(weights, pool.lessons(weights, passed), strict=True):
            scale = SURE_WEIGHT * (~held).sum() / max(sums[-1, 0], 1)
            lessons.append(Lesson(now, sums[-2] * scale, sums[:-2] * scale))
        weights = [fit_logistic(view[~held], good[~held], lesson) for view, lesson in zip(seen, lessons, strict=True)]
        found.append(combined(weights))
    return min(found, key=lambda f: f[0])[1]


def _features(docs: DataFrame, *others: str) -> DataFrame:
    """Both views of every row, as bytes, with doc_id and ``others``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text, page in views(batch):
                packed = [pa.array([row.astype(np.float16).tobytes() for row in view], pa.binary()) for view in (text, page)]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), *packed], [*others, "text", "page"])

    return docs.select(*COLUMNS, *(c for c in others if c not in COLUMNS)).mapInArrow(
        run, ", ".join([*(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others), "text binary", "page binary"])
    )


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Classifier | None:
    """Learns from ``labels`` (doc_id, quality 0 or 1) and from all ``docs``.

    The driver gets the features of at most ``max_labelled`` labelled documents, those
    first by a hash of their id. All documents can be labelled by a view in every round.
    """
    labels = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
    some = labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    found = _features(docs.select(*COLUMNS).join(F.broadcast(some), "doc_id"), "doc_id", "good").toArrow().sort_by("doc_id")
    if not found.num_rows:
        return None
    seen = tuple(np.stack([np.frombuffer(v, np.float16) for v in found[c].to_pylist()]).astype(float) for c in ("text", "page"))
    return co_train(seen, found["good"].to_numpy().astype(float), Pool(checkpointed(_features(docs))))


def score_quality(docs: DataFrame, classifier: Classifier | None, min_score: float = MIN_SCORE) -> DataFrame:
    """The quality of every row of ``docs`` (doc_id, text, source, lang).

    Returns doc_id, score (0 to 1) and kept, true from ``min_score``. Texts that are null
    or blank have score 0. Without a classifier all others have score 1. Null source and
    language are values like others; repeated rows get equal scores. Other columns are
    ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text, page in views(batch):
                score = classifier.score(text, page) if classifier else np.ones(part.num_rows)
                score[[not (t or "").strip() for t in part["text"].to_pylist()]] = 0
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score), pa.array(score >= min_score)], ["doc_id", "score", "kept"])

    return docs.select(*COLUMNS).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, kept boolean")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of all documents, learned from those with labels."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs, learn_quality(docs, read_table(spark, base_dir, "labels")))
