import os
import random

import pytest
from rows import TEXTS, no_documents, odd_documents
from tokenizers import Tokenizer

from touchcredit.llm.token_counts import TokenTransducer, document_token_counts, token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def transducer(path):
    with open(path, encoding="utf-8") as f:
        return TokenTransducer(f.read())


def same(transducer, library, texts):
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert transducer.count(texts).tolist() == expected


def test_counts_match_the_library(transducer, library):
    rng = random.Random(1)
    letters = "aaabbcdeéÉßΣσςİıſK'stllvemrd 0123!?<|>\n\t  \x1c\x85\U0001f600日本한"
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(4000)]
    texts += ["a<|endoftext|>b <|endoftext|><|endoftext|>", "they'll we've it's 'tis x's's '' 'r 're"]
    same(transducer, library, texts)


def test_long_words_are_put_together_from_pieces(transducer, library):
    rng = random.Random(2)
    texts = ["".join(rng.choices(some, k=rng.randrange(60, 600))) for some in ("abcdefghijklmnopqrstuvwxyz", "ab", "-=", "日本語") for _ in range(300)]
    same(transducer, library, [*texts, "a" * 5000, "ab" * 3000, " " * 999 + "x", "-" * 64, "=-" * 64])


def test_states_can_be_forgotten_at_any_time(transducer, library, monkeypatch):
    monkeypatch.setattr("touchcredit.llm.token_counts.KEPT_STATES", 10)
    monkeypatch.setattr("touchcredit.llm.token_counts.PIECES", 7)
    same(transducer, library, ["tokenization of some longer words, and of " + "pneumonoultramicroscopic" * 20])


def test_all_documents_match_the_library(spark, data_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    rows = document_token_counts(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 1024)


def test_odd_documents(spark, library):
    docs = odd_documents(spark)
    got = sorted((str(r.doc_id), r.n_tokens) for r in token_counts(docs).collect())
    assert got == sorted((str(r.doc_id), len(library.encode(r.text or "").ids)) for r in docs.collect())
    assert token_counts(no_documents(spark)).count() == 0
