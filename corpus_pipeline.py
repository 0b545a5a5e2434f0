"""From raw documents to token ids: each stage works on what the last one kept.

``STAGES`` names the stages in order. Each takes the session, the documents so far and
the folder of the tables, and returns documents again; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.bpe import tokenized
from touchcredit.llm.common import shared_folder, utf8_sha256
from touchcredit.llm.exact_dedup import drop_exact_copies
from touchcredit.llm.jaccard_join import keep_one_of_similar
from touchcredit.llm.mixing import mixed_corpus
from touchcredit.llm.quality_rules import keep_good_documents
from touchcredit.sources.tables import read_table


def reject_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the learned quality rules reject."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those that share 80% of their five-word shingles or more."""
    return keep_one_of_similar(docs, shingle_words=5, min_percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that their sources reach their target weights."""
    return mixed_corpus(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, and a digest of what they decode to."""
    return tokenized(docs, with_text=True).select("doc_id", "ids", utf8_sha256(F.col("decoded")).alias("decoded_sha256"))


STAGES = [
    ("quality rules", reject_bad_documents),
    ("exact dedup", drop_equal_texts),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each one's result stored as Parquet.

    The results go to a new folder below the one that ``spark.checkpoint.dir`` names.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
