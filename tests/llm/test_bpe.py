import hashlib
import os
import random

import pytest
from rows import TEXTS, no_documents, odd_documents
from tokenizers import Tokenizer

from touchcredit.llm.bpe import UNCOMMON, BytePairs, document_tokens, tokenized


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pairs(path):
    with open(path, encoding="utf-8") as f:
        return BytePairs(f.read())


def same(pairs, path, texts):
    library = Tokenizer.from_file(path)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids = pairs.encode(texts)
    assert ids.to_pylist() == expected
    assert pairs.decode(ids).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in expected]


def test_matches_the_library(pairs, path):
    rng = random.Random(1)
    letters = "aaabbcdeéÉßΣσςİıſK'stllve 0123!?<|>\n\t  \x1ć\U0001f600日本한"
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b <|startoftext|><|endoftext|>", "x" * 5000, "ababab" * 900, "we'll we've it's"]
    same(pairs, path, texts)


def test_long_words_match_the_library(pairs, path):
    rng = random.Random(4)
    texts = ["".join(rng.choices(some, k=n)) for some in ("abcdefghijklmnopqrstuvwxyz", "ab", "aaaaab", "日本語") for n in (390, 400, 401, 3000)]
    same(pairs, path, [*texts, "a" * 4001, "short words before " + "xy" * 2000 + " and after", "".join(rng.choices("etaoinshr", k=100_000))])


def test_python_classes_common_characters_as_the_library_does(pairs, path):
    same(pairs, path, [f"a{c}1{c}!{c}b" for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)]) if not UNCOMMON.search(c)])


def test_all_documents_match_the_library(spark, data_dir, path):
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    rows = document_tokens(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_odd_documents(spark):
    rows = tokenized(odd_documents(spark), with_text=True).collect()
    assert len(rows) == odd_documents(spark).count()
    assert next(r for r in rows if r.doc_id == 0).ids == []
    assert tokenized(no_documents(spark)).count() == 0
