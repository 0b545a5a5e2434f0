import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from rows import no_documents, odd_documents

from touchcredit.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and for each leaf its siblings before and after it on every level."""
    level, paths = [(d, [k]) for k, d in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[k : k + 3] for k in range(0, len(level), 3)]
        for run in runs:
            for k, (_, covered) in enumerate(run):
                for at in covered:
                    paths[at].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
        level = [(digest(*(d for d, _ in run)), [at for _, covered in run for at in covered]) for run in runs]
    return level[0][0], paths


def plain(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append((r.doc_id is not None, r.doc_id or 0, leaf(r, r.text), leaf(r, r.received), r.doc_id))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(by_source[s]), tree([x[2] for x in sorted(by_source[s])])) for s in names]
    root, upper = tree([subroot for _, (subroot, _) in trees])
    for (leaves, (subroot, paths)), above in zip(trees, upper):
        for (_, _, own, received, doc_id), path in zip(leaves, paths):
            folded = received
            for before, after in path + above:
                folded = digest(before, folded, after)
            yield doc_id, own, subroot, root, digest(*(b + a for b, a in path + above)), folded, folded == root


def same(docs):
    got = [tuple(r) for r in merkle.verify_records(docs, "received").collect()]
    assert sorted(got, key=str) == sorted(plain(docs.collect()), key=str)
    return got


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK_WIDTH", 3**levels)
    rows = [(k, f"line {k}\nline", "en", s, k) for s, n in (("a", 100), ("b", 1), ("é", 27), (None, 3), ("", 10), ("z", 28)) for k in range(n)]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    got = same(docs.withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"))).otherwise(F.col("text"))))
    assert sum(r[-1] for r in got) == len(rows) // 2


def test_odd_documents(spark):
    assert len(same(odd_documents(spark).withColumn("received", F.col("text")))) == odd_documents(spark).count()
    one = spark.createDataFrame([(5, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    assert same(one.withColumn("received", F.lit("")))[0][-1] is False
    assert merkle.verify_records(no_documents(spark).withColumn("received", F.col("text")), "received").count() == 0
