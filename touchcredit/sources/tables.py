"""Reading the event tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a base folder
(a local path or any URI Spark can read). Parquet gives column pruning and
predicate pushdown, so the jobs only read the columns and rows they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_state(spark: SparkSession, base_dir: str, name: str) -> str:
    """A short text that changes whenever files of the table are added or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(base_dir, name))
    found = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("h")).first()
    return f"{found['n']}-{(found['h'] or 0) & (2**64 - 1):016x}"
