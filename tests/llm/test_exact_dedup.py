import hashlib
from collections import defaultdict

import pytest
from rows import no_documents, odd_documents

from touchcredit.llm.exact_dedup import document_copies, drop_exact_copies, exact_copies


@pytest.mark.parametrize(("keep", "runs", "fan_in"), [("largest", 256, 16), ("smallest", 5, 2), ("smallest", 1, 2)])
def test_copies_match_grouping_by_text(spark, keep, runs, fan_in):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    best = {t: ({"largest": max, "smallest": min}[keep](known) if (known := [i for i in ids if i is not None]) else None) for t, ids in groups.items()}
    expected = sorted(
        ((i, best[t], len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids), key=str
    )
    got = exact_copies(docs, keep, runs, fan_in).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected
    assert sum(r.kept for r in got) == len(groups)


def test_dropping_leaves_each_text_once_with_its_columns(spark):
    docs = odd_documents(spark)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({r.text or "" for r in docs.collect()})


def test_no_documents(spark):
    assert exact_copies(no_documents(spark)).count() == 0
    assert drop_exact_copies(no_documents(spark)).count() == 0


def test_all_documents_are_judged(spark, data_dir):
    got = document_copies(spark, f"{data_dir}/sf0.001")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert got.count() == docs.count()
    assert got.filter("kept").count() == docs.select("text").distinct().count()
