import re
from collections import Counter

from rows import no_documents, odd_documents

from touchcredit.llm.quality_rules import document_quality, judged_documents, keep_good_documents, labelled_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def check(rows, docs):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    for r in rows:
        if r.doc_id is not None:
            expected = statistics(texts[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
            assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
            assert not (r.base_failed and r.kept)


def test_statistics_of_odd_documents(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, None, 0), (None, 1, 0), (5, 1, 0), (5, 1, 0)], "doc_id long, quality int, toxic int")
    rows = judged_documents(docs, labels).collect()
    assert len(rows) == docs.count()
    check(rows, docs)
    assert keep_good_documents(docs, labels).columns == docs.columns
    assert judged_documents(no_documents(spark), labels).count() == 0
    assert judged_documents(docs, labels.limit(0)).count() == docs.count()


def test_rules_reject_bad_documents_and_keep_good_ones(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    learned = labels.filter("doc_id % 2 = 0")
    assert labelled_rules(docs, learned)
    rows = judged_documents(docs, learned).join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("not base_failed").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.98
    assert sum(bad) / len(bad) < 0.3


def test_all_documents_are_judged(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = document_quality(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == docs.count()
    check(rows, docs)
