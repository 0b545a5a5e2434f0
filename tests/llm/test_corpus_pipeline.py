import hashlib
import os

from rows import odd_documents
from tokenizers import Tokenizer

import corpus_pipeline
from touchcredit.llm.bpe import TOKENIZER_FILE


def test_every_stage_works_on_what_the_last_one_kept(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert corpus_pipeline.run(spark, folder).count() == counts[4]


def test_token_ids_come_with_what_they_decode_to(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    docs = spark.createDataFrame([(1, "The cat sat on the mat."), (2, ""), (3, "Two\nlines, 日本語")], "doc_id long, text string")
    for r in corpus_pipeline.encode_texts(spark, docs, "").collect():
        assert r.decoded_sha256 == hashlib.sha256(library.decode(r.ids, skip_special_tokens=False).encode()).hexdigest()


def test_stages_take_odd_documents(spark, data_dir):
    docs = odd_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() >= 0
        assert stage(spark, docs.limit(0), f"{data_dir}/sf0.001").count() == 0
