import zlib
from collections import Counter

from pyspark.sql import functions as F
from rows import no_documents, odd_documents

from touchcredit.llm.sharding import document_shards, rendezvous_shard, shard_documents, write_shards


def test_growth_moves_few_keys_and_only_to_the_new_shard(spark):
    keys = spark.range(20_000)
    rows = keys.select(rendezvous_shard(F.col("id"), [1.0] * 8).alias("old"), rendezvous_shard(F.col("id"), [1.0] * 9).alias("new")).collect()
    moved = [r for r in rows if r.old != r.new]
    assert {r.new for r in moved} == {8}
    assert 0.09 < len(moved) / len(rows) < 0.13


def test_weights_set_the_shares(spark):
    shares = Counter(r[0] for r in spark.range(20_000).select(rendezvous_shard(F.col("id"), [1.0, 3.0, 0.0])).collect())
    assert set(shares) == {0, 1} and 2.7 < shares[1] / shares[0] < 3.3


def test_slots_are_gapless_and_figures_right(spark):
    docs = odd_documents(spark)
    rows = shard_documents(docs, [1.0] * 4).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect() if r.doc_id is not None}
    assert len(rows) == docs.count()
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for r in rows:
        if r.doc_id is not None:
            assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))


def test_no_documents(spark):
    assert shard_documents(no_documents(spark), [1.0]).count() == 0


def test_written_shards_hold_every_row(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    write_shards(docs, str(tmp_path / "shards"), [1.0] * 16)
    written = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert sorted(map(tuple, written.collect())) == sorted((r.doc_id, r.shard) for r in document_shards(spark, f"{data_dir}/sf0.001").collect())
