import zlib

from rows import no_documents, odd_documents

from touchcredit.llm import language
from touchcredit.llm.language import document_languages, gram_hashes, identify, language_profiles, letter_codes


def test_grams_are_those_of_padded_words():
    hashes, of = gram_hashes(["ab c", "", "c!ab"], letter_codes())
    first, last = sorted(hashes[of == 0]), sorted(hashes[of == 2])
    # a b c, _a ab b_ _c c_, _ab ab_ _c_
    assert len(first) == 11 and len(set(first)) == 11
    assert first == last and not (of == 1).any()


def test_held_out_documents_get_their_language(spark, data_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    rows = document_languages(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    judged = [r.lang_pred == docs[r.doc_id].lang for r in rows if r.held_out and docs[r.doc_id].lang]
    assert sum(judged) / len(judged) > 0.97


def test_many_languages_are_all_told_apart(spark, monkeypatch):
    # Made-up languages, each with letters of its own.
    rows = [(k, " ".join(chr(0x4E00 + 3 * k + j) * 2 for j in range(3)), f"l{k:03}") for k in range(520)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_profiles(docs)
    assert {r.doc_id: r.lang_pred for r in identify(docs, profiles).collect()} == {k: lang for k, _, lang in rows}
    texts, codes = [r[1] for r in rows[:50]], letter_codes()
    counted = language.predict(texts, profiles, codes)
    monkeypatch.setattr(language, "MAX_COUNTERS", 0)
    in_order = language.predict(texts, profiles, codes)
    assert counted[0] == in_order[0] and (counted[1] == in_order[1]).all()


def test_odd_documents(spark):
    docs = odd_documents(spark)
    profiles = language_profiles(docs)
    assert set(profiles) == {"en", "fr"}
    rows = identify(docs, profiles).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[k].lang_pred for k in (0, 1, 2)] == ["und"] * 3
    assert by_id[4].lang_pred in profiles and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
    assert identify(no_documents(spark), language_profiles(no_documents(spark))).count() == 0
