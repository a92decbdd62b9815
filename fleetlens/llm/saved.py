"""Cut lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can read. Where
    none is named, one below the warehouse is used, which is shared as well."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so that later steps and lost
    executors read it again instead of computing it again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, *by: str) -> DataFrame:
    """Like ``saved``, as a Parquet table: smaller for rows with long lists of numbers, and
    later steps read only the columns that they use, and of the columns ``by`` only the values."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    df.write.partitionBy(*by).parquet(path)
    # With its schema, as a table without rows has no files when it is partitioned.
    return spark.read.schema(df.schema).parquet(path)
