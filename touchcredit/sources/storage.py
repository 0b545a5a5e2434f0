"""Where jobs write their outputs, and how stores commit theirs.

Everything lives under a work folder, the one named by the session's
``spark.checkpoint.dir`` setting, which on a cluster is shared by all executors.
A report writes to a new folder on every run, so it always shows its input as it
is now. A store that a job keeps current has a folder of its own: each part is
written to a fresh attempt folder and then committed by a marker naming it, and a
rerun goes on after the committed parts. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Part of every store's folder. Raise it when a store's layout or meaning changes.
STORE_VERSION = 4


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the outputs of one run of a job."""
    return f"{work_root(spark)}/touchcredit/runs/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder of a store that a job keeps current over the given inputs.

    It is the same in every process that uses the same work folder, so that a
    stopped job resumes.
    """
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/touchcredit/stores/{job}/v{STORE_VERSION}-{tag}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to the new folder ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The committed folder recorded under ``path``, or None."""
    try:
        rows = spark.read.text(f"{path}/_committed").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    name = rows[0].value
    return name if "/" in name else f"{path}/{name}"


def committed_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Name and committed folder of every committed part under ``root``, by name."""
    try:
        found = spark.read.text(f"{root}/*/_committed").select("value", F.input_file_name().alias("file")).collect()
    except AnalysisException:
        return {}
    parts = {r.file.split("/")[-3]: r.value for r in found}
    return {part: name if "/" in name else f"{root}/{part}/{name}" for part, name in sorted(parts.items())}


def write_once(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    folder: str | None = None,
) -> str:
    """Run ``write(folder)`` into a fresh folder unless ``path`` is already committed.

    The folder defaults to a new attempt folder under ``path``; a caller may
    name another fresh folder (for example a partition of a shared table).
    Returns the committed folder.
    """
    done = committed_attempt(spark, path)
    if done is not None:
        return done
    attempt = f"attempt-{uuid.uuid4().hex}"
    target = folder or f"{path}/{attempt}"
    write(target)
    record = target if folder else attempt
    spark.range(0, 1, 1, 1).select(F.lit(record).alias("value")).write.text(f"{path}/_committed")
    return target


def reusable(df: DataFrame) -> DataFrame:
    """``df`` computed once for several consumers, surviving executor loss.

    With a checkpoint folder (``spark.checkpoint.dir``) the rows are written
    there and lineage is cut; without one they are persisted to memory and
    disk, and lost blocks are recomputed from lineage.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
