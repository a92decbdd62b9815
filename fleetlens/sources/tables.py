"""Readers for the raw feed tables.

Each feed is one Parquet dataset under a data folder (``<root>/<name>.parquet``).
Readers return lazy DataFrames; Catalyst prunes the columns a report does not
use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("bookings", "booking_cancellations", "driver_shifts", "vehicles", "plate_fixes", "km_sheets", "api_pages")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Feeds:
    """The raw inputs of the session reports."""

    shifts: DataFrame
    bookings: DataFrame
    vehicles: DataFrame
    plate_fixes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(
            shifts=read_table(spark, root, "driver_shifts"),
            bookings=read_table(spark, root, "bookings"),
            vehicles=read_table(spark, root, "vehicles"),
            plate_fixes=read_table(spark, root, "plate_fixes"),
        )
