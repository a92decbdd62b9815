"""Kilometre sheets unpivoted as they are uploaded.

``km_long`` is a per-row transformation (no shuffle, no state), so the
stream is a plain file-to-file query: the Parquet file sink with a
checkpoint commits each micro-batch exactly once, and a restart resumes at
the first sheet file not yet committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.plans.km import km_long


def start_km_stream(spark: SparkSession, landing: str, sheet_schema: StructType, out_root: str,
                    cfg: FleetConfig = DEFAULT, files_per_batch: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(sheet_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    sheets = reader.parquet(landing)
    return (
        km_long(sheets, cfg).writeStream.format("parquet")
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .option("path", f"{out_root}/km_long")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def km_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The long kilometre fact committed so far (read through the sink's
    metadata log, so files of an uncommitted batch are never seen)."""
    return spark.read.parquet(f"{out_root}/km_long")
