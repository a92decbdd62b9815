"""Sinks: publish a report as a Parquet table or a CSV file with header."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    A partition column named ``actual_month`` is derived from ``actual_date``
    when asked for, so readers filtering on a date range prune whole months.
    Reading the written table back also cuts the lineage for later jobs.
    """
    out = df
    if "actual_month" in partition_by and "actual_month" not in df.columns:
        out = out.withColumn("actual_month", F.date_format("actual_date", "yyyy-MM"))
    if partition_by:
        # Few files a partition; Spark splits the partitions that are large.
        out = out.hint("rebalance", *map(F.col, partition_by))
    writer = out.write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a report as CSV with a header row; key columns stay in the file.
    A sorted report is written by as many tasks as its size asks for, in order of
    the file names: a small one is a single file, which keeps downloads simple."""
    df.write.mode(mode).option("header", True).csv(path)


def read_sessions_between(spark: SparkSession, path: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Sessions of a published, month-partitioned session table with
    ``lo <= actual_date <= hi`` (dates). The month filter on the partition
    column prunes whole month folders before any file is opened; the date
    filter then reaches the Parquet scan."""
    months = F.col("actual_month").between(lo.isoformat()[:7], hi.isoformat()[:7])
    table = spark.read.parquet(path)
    return table.filter(months & F.col("actual_date").between(F.lit(lo), F.lit(hi))).drop("actual_month")
