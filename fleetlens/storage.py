"""Where jobs keep their state: the cluster's shared checkpoint folder.

Jobs never invent a machine-local folder: state lives under the folder the
session names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint
directory), which on a cluster is shared storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared checkpoint
    folder and return the table: later uses read it (with column pruning and
    filter pushdown) instead of recomputing it, and a lost executor does not
    force a recompute from the raw feeds. Without a shared folder the
    DataFrame is returned as it is (still correct, recomputed per use)."""
    try:
        base = shared_dir(df.sparkSession)
    except RuntimeError:
        return df
    path = f"{base}/fleetlens-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet: no folder,
    or one without any data file. Every other error is raised, so that a table that
    can't be read is never taken for an empty one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def files_mark(df: DataFrame) -> str | None:
    """A short text that changes with the files that ``df`` reads (names, sizes, times), or None
    if it reads none. No column is read for it."""
    try:
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    except AnalysisException as error:
        if error.getCondition() != "UNRESOLVED_COLUMN.WITH_SUGGESTION":
            raise
        return None
    n, mixed = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()
    return f"{n}-{(mixed or 0) & (1 << 64) - 1:016x}"
