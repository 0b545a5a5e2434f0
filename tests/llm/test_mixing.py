import re
from collections import defaultdict

import numpy as np
import pytest
from rows import no_documents, odd_documents

from touchcredit.llm.mixing import apportion, document_mix, mix_sources, mixed_corpus, target_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_highest_quotient(targets, seats):
    won = [0] * len(targets)
    for _ in range(seats):
        won[max(range(len(won)), key=lambda i: (targets[i] / (2 * won[i] + 1), -i))] += 1
    return won


@pytest.mark.parametrize("targets", [[53, 24, 23], [1, 1, 1], [1000, 1, 0], [7.5, 2.5, 2.5, 0.1, 90]])
def test_apportionment_matches_one_seat_at_a_time(targets):
    for seats in (0, 1, 2, 7, 100):
        assert apportion(np.array(targets, float), seats).tolist() == by_highest_quotient(targets, seats)


def test_targets_stop_at_the_limit_and_the_excess_is_reshared():
    targets = target_words(np.array([10, 1000, 1000]), np.array([5.0, 2.0, 1.0]), 2010.0, 3)
    assert targets.tolist() == pytest.approx([30, 1320, 660])


def test_documents_meet_their_sources_targets(spark, data_dir):
    rows = document_mix(spark, f"{data_dir}/sf0.01").collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    assert len(rows) == len(docs)
    taken, targets = defaultdict(int), {}
    for r in rows:
        assert r.size == len(WORD.findall(docs[r.doc_id].text or ""))
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 16
    assert sorted(rows) == sorted(document_mix(spark, f"{data_dir}/sf0.01").collect())


def test_mixed_corpus_holds_the_words_taken(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect() if r.taken}
    words, texts = defaultdict(int), {r.doc_id: r.text for r in docs.collect()}
    mixed = mixed_corpus(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
        assert texts[r.doc_id].startswith(r.text)
    assert words == taken


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.taken <= 3 * r.size for r in rows)
    assert mixed_corpus(docs).columns == docs.columns
    assert mixed_corpus(docs).count() > 0
    assert mix_sources(no_documents(spark)).count() == mixed_corpus(no_documents(spark)).count() == 0
