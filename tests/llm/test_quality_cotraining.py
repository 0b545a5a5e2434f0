import numpy as np
from rows import no_documents, odd_documents

from touchcredit.llm.quality_cotraining import BINS, Pool, bars, co_train, document_scores, learn_quality, score_quality, sureness, taught


def stored(spark, text, page):
    rows = [tuple(v.astype(np.float16).tobytes() for v in pair) for pair in zip(text, page, strict=True)]
    return Pool(spark.createDataFrame(rows, "text binary, page binary").repartition(5))


def test_views_teach_each_other(spark):
    rng = np.random.default_rng(1)
    good = rng.random(3030) < 0.7
    text, page = (np.column_stack([good + rng.normal(0, 0.45, 3030), rng.normal(size=(3030, 20))]) for _ in range(2))
    seen, unseen, fresh = slice(0, 60), slice(60, 2030), slice(2030, None)
    accuracy = {}
    for rounds in (0, 4):
        found = co_train((text[seen], page[seen]), good[seen].astype(float), stored(spark, text[unseen], page[unseen]), rounds)
        accuracy[rounds] = ((found.score(text[fresh], page[fresh]) > 0.5) == good[fresh]).mean()
    assert accuracy[4] > 0.85 and accuracy[4] >= accuracy[0]


def test_sums_over_tasks_equal_those_over_all_documents(spark):
    rng = np.random.default_rng(2)
    views = [rng.normal(size=(1300, width)).astype(np.float16).astype(float) for width in (6, 3)]
    weights = [rng.normal(size=width) for width in (7, 4)]
    pool = stored(spark, *views)
    counts = pool.counts(weights)
    for found, x, w in zip(counts, views, weights, strict=True):
        assert (found == np.bincount(sureness(x, w), minlength=BINS)).all()
    passed = [bars(c, 0.1, 0.6) for c in counts]
    for k, found in enumerate(pool.lessons(weights, passed)):
        np.testing.assert_allclose(found, taught(sureness(views[1 - k], weights[1 - k]), passed[1 - k], views[k], weights[k]))


def test_a_rare_source_takes_part(spark):
    # One document in a thousand comes from a source that the page view is surest of.
    rare = np.arange(3000) % 1000 == 7
    text, page = np.ones((3000, 1)), np.where(rare, 9.0, 0.5)[:, None]
    weights = [np.zeros(2), np.array([1.0, 0.0])]
    pool = stored(spark, text, page)
    low, high = bars(pool.counts(weights)[1], 0.001, 1.0)
    assert pool.lessons(weights, [(-1, BINS), (low if low < 0 else -1, high)])[0][-1, 0] == rare.sum()


def test_labels_held_out_are_met(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    classifier = learn_quality(docs, labels.filter("doc_id % 4 != 0"))
    rows = score_quality(docs, classifier).join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.98
    assert sum(bad) / len(bad) < 0.2


def test_all_documents_are_scored(spark, data_dir):
    rows = document_scores(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_documents(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(13)] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    rows = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(rows) == docs.count()
    assert {r.score for r in rows if r.doc_id in (0, 1, 2)} == {0.0}
    assert learn_quality(docs, labels.limit(0)) is None
    assert learn_quality(no_documents(spark), labels) is None
    assert score_quality(no_documents(spark), None).count() == 0
