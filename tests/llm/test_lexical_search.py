import math
import random
import re
from collections import Counter

import numpy as np
from rows import no_documents, odd_documents

from touchcredit.llm.lexical_search import benchmark_matches, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain(docs, items, best=20):
    """Scores every document for every item."""
    counted = [(i, c, c.total()) for i, text in docs if (c := terms(text))]
    n_docs, length = len(counted), sum(n for _, _, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in set(items):
        found = []
        for doc_id, counts, n in counted:
            m = 75 + 25 * n * n_docs // length
            score = sum(r * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t, r in terms(text).items() if t in counts)
            if score > 0:
                found.append((-score, doc_id is not None, doc_id or 0, doc_id))
        rows += [(item, k, x[3], -x[0]) for k, x in enumerate(sorted(found)[:best], 1)]
    return sorted(rows, key=str)


def same(spark, docs, items, best=20):
    got = sorted((tuple(r) for r in ranked_documents(docs, items, best).collect()), key=str)
    assert got == plain([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], best)
    return got


def test_ranking_matches_scoring_every_document(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(400)], k=rng.choice([1, 5, 40, 400, 3000]))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:60])), "doc_id long, text string").repartition(5)
    items = spark.createDataFrame([(k, " ".join(rng.choices(words, k=12)) + " W1 w1 w1") for k in range(25)], "item_id long, text string")
    assert len(same(spark, docs, items)) == 500
    assert len(same(spark, docs, items, best=3)) == 75


def test_filters_that_say_yes_too_often_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("touchcredit.llm.lexical_search.ENTRY_BITS", 1)
    docs = spark.createDataFrame([(k, f"common w{k % 7} v{k % 11} " * (k % 5 + 1)) for k in range(200)], "doc_id long, text string")
    same(spark, docs, spark.createDataFrame([(1, "w3 v4 common"), (2, "w6")], "item_id long, text string"), best=5)


def test_odd_documents(spark):
    items = [(1, "The cat, the river"), (1, "The cat, the river"), (2, None), (3, ""), (None, "日本語 été"), (4, "nowhere"), (5, "word one x")]
    items = spark.createDataFrame(items, "item_id long, text string")
    same(spark, odd_documents(spark), items)
    assert ranked_documents(no_documents(spark), items).count() == 0
    assert ranked_documents(odd_documents(spark), items.filter("item_id > 9")).count() == 0


def test_several_passes_over_the_index_give_the_same(spark, monkeypatch):
    monkeypatch.setattr("touchcredit.llm.lexical_search.QUERY_BYTES", 20)
    same(spark, odd_documents(spark), spark.createDataFrame([(1, "the cat sat on the mat"), (2, "one two three"), (3, "a b")], "item_id long, text string"))


def test_all_benchmark_items(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").select(k, "text") for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    got = sorted((tuple(r) for r in benchmark_matches(spark, f"{data_dir}/sf0.001").collect()), key=str)
    assert got == plain(*([tuple(r) for r in t.collect()] for t in tables))
    assert np.bincount([r[0] for r in got]).max() <= 20
