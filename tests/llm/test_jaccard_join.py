import random
import re

import pytest
from rows import no_documents, odd_documents

from touchcredit.llm import jaccard_join
from touchcredit.llm.components import connected_components
from touchcredit.llm.jaccard_join import document_components, keep_one_of_similar, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def by_all_pairs(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in texts if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) >= 0.85 * max(len(x), len(y)) and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def near_copies(n, seed):
    """Copies of one text with a few words changed, many of them right at the threshold."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(500)}" for _ in range(150)]
    texts = {}
    for i in range(n):
        copy = list(words)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    return texts


@pytest.mark.parametrize("block", [256, 20])
def test_near_copies_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = near_copies(150, 1) | {i + 1000: t for i, t in near_copies(60, 2).items()}
    got = similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(texts)


@pytest.mark.parametrize("repeated", [lambda i: True, lambda i: i % 3])
def test_repeated_rows_keep_their_links(spark, repeated):
    texts = {100 * k + i: t for k in range(8) for i, t in near_copies(4, k).items()}
    rows = list(texts.items()) + [(i, t) for i, t in texts.items() if repeated(i)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(texts)


def form_letters(n, seed=5):
    """One letter with four words filled in differently each time, too many for any link."""
    rng = random.Random(seed)
    return {i: " ".join(f"f{i}x{k}" if k % 40 == 20 else f"w{k}" for k in range(150 + rng.randrange(2))) for i in range(n)}


def test_form_letters_are_not_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    letters = form_letters(200)
    copies = {i + 1000: t for i, t in near_copies(60, 2).items()} | {2000: letters[7] + " yours", 2001: letters[90] + " truly"}
    met = []
    plain = jaccard_join.rows_among

    def rows_among(texts, members):
        if "own" in members.columns:
            met.append(members.selectExpr("count_if(own < open)").first()[0])
        return plain(texts, members)

    monkeypatch.setattr(jaccard_join, "rows_among", rows_among)
    got = similar_documents(spark.createDataFrame(list((letters | copies).items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(letters | copies)
    # Of the letters, only the two with a copy meet all others again.
    assert met[1] < met[0]


def test_all_documents_match_comparing_all_pairs(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    got = document_components(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(texts)


def test_odd_documents(spark):
    docs = odd_documents(spark)
    got = similar_documents(docs).collect()
    assert len(got) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == by_all_pairs(texts)
    assert keep_one_of_similar(docs).columns == docs.columns
    assert similar_documents(no_documents(spark)).count() == keep_one_of_similar(no_documents(spark)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 150), (119, 90)]
    random.Random(3).shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {i: 90 for i in range(100, 120)} | {200: 150}
