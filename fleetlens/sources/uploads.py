"""Readers for landed and uploaded files: API extracts (JSON), the van list
CSV and wide kilometre-sheet CSVs.

Kilometre sheets differ in their day columns (each month has its own
headers, a file may carry a ``Total`` column). They are read into the common
row shape of the ``km_sheets`` table: van columns plus a ``days`` array of
(header, km) in file column order. From there ``km_long`` does the unpivot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from pyspark.sql.window import Window

from fleetlens.functions.columns import parse_local_ts
from fleetlens.storage import cut_lineage

# Van columns of a kilometre sheet, as headed in the file, and their names here.
KM_SHEET_COLUMNS = (
    ("Name", "name"), ("Number", "number"), ("Year", "year"), ("Make", "make"), ("Model", "model"),
    ("Fuel Type", "fuel_type"), ("Driver Name", "driver_name"), ("Driver Number", "driver_number"),
)
_DAY_HEADER = r"^\s*\d{1,2}\s*/\s*\d{1,2}\s*$"


def read_vehicles_csv(spark: SparkSession, path: str) -> DataFrame:
    """The van list: header ``EPOD Name, licensePlate, username``; the user
    list is a quoted comma list and stays one string."""
    raw = spark.read.option("header", True).option("quote", '"').option("escape", '"').schema(
        "`EPOD Name` string, licensePlate string, username string").csv(path)
    return raw.select(F.trim(F.col("`EPOD Name`")).alias("epod_name"),
                      F.trim(F.col("licensePlate")).alias("license_plate"), F.col("username"))


def read_km_sheet_csvs(spark: SparkSession, paths: str | Sequence[str], first_sheet_id: int = 0) -> DataFrame:
    """Uploaded wide kilometre sheets (files, folders or patterns) in the ``km_sheets`` row shape.

    All files are read at once, as lines: the first line of each holds its headers, and every
    cell is matched with the header at its place, so any number of different sheets makes one
    plan. Sheets are numbered by the order of their paths, rows by their place in the sheet.
    Empty lines don't count; a cell can't hold a line break.
    """
    lines = in_file_order(spark.read.text(paths).filter(F.trim("value") != ""))
    place = F.row_number().over(Window.partitionBy("file").orderBy("place"))  # a sheet has one row a van
    lines = lines.select("file", "value", (place - 2).cast("int").alias("row_no"))
    width = lines.filter("row_no = -1").agg(F.max(F.size(F.split("value", ",")))).first()[0]
    if width is None:
        width = 1
    record = F.from_csv("value", F.lit(", ".join(f"c{i} string" for i in range(width))), {"quote": '"'})
    cells = lines.withColumn("r", record).select("file", "row_no", F.array(*[F.col(f"r.c{i}") for i in range(width)]).alias("cells"))
    sheets = cells.filter("row_no = -1").select(F.col("file").alias("of"), F.col("cells").alias("headers"), (F.row_number().over(Window.orderBy("file")) - 1 + first_sheet_id).alias("sheet_id"))
    rows = cells.filter("row_no >= 0").join(sheets, F.col("file") == F.col("of"))
    pairs = rows.withColumn("cell", F.filter(F.arrays_zip(F.col("headers").alias("header"), F.col("cells").alias("km")), lambda c: c["header"].isNotNull()))

    def under(header: str) -> Column:
        return F.get(F.filter("cell", lambda c: F.lower(F.trim(c["header"])) == header.lower()), 0)["km"]

    return pairs.select(
        F.col("sheet_id").cast("bigint").alias("sheet_id"), F.url_decode(F.element_at(F.split("file", "/"), -1)).alias("sheet_name"), "row_no",
        *[under(header).alias(name) for header, name in KM_SHEET_COLUMNS],
        F.filter("cell", lambda c: c["header"].rlike(_DAY_HEADER)).alias("days"), under("total").alias("total"),
    )


def in_file_order(df: DataFrame) -> DataFrame:
    """Rows read from files, with ``file`` and ``place``: places count up by file name and by
    position in the file, however many tasks read it. The rows are stored once for this."""
    read = cut_lineage(df.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id")))
    blocks = read.groupBy("file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))  # one row a task's piece of a file
    before = F.coalesce(F.sum("n").over(Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select(F.col("file").alias("f"), F.col("block").alias("b"), (before - F.col("first")).alias("shift"))
    placed = read.join(starts, (F.col("file") == F.col("f")) & (F.col("block") == F.col("b")))
    return placed.withColumn("place", F.col("id") + F.col("shift")).drop("f", "b", "shift", "id", "block")


# Record fields of the landed API extracts ({"data": [records]}), as the
# bookings and driver_shifts tables hold them.
BOOKING_RECORD = (
    "uid string, firstName string, lastName string, driverUid string, driverFirstName string, driverLastName string, "
    "fromTime string, optChargeStartTime string, optChargeEndTime string, optBatteryBeforeChrg string, "
    "optBatteryAfterChrg string, canceled boolean, cancelledPenalty int, subscriptionName string, "
    "location struct<state:string,lat:double,long:double>, created string, chargedAt string"
)
SHIFT_RECORD = (
    "shiftUid string, shiftStartedAt string, shiftEndedAt string, driverUid string, driverFirstName string, "
    "driverLastName string, donorVMode string, licensePlate string, bookingUid string, bookingStatus string, "
    "bookingFromTime string, customerUid string, totalUnitsCharged string, calcSelfChargeDuration string, "
    "selfChargeStationName string, selfChargeStart string"
)


def _extract(spark: SparkSession, path: str, record_schema: str, lines: bool) -> DataFrame:
    """Records of an extract with their position ``pos``."""
    record = StructType.fromDDL(record_schema)
    if lines:
        return in_file_order(spark.read.schema(record).json(path)).withColumnRenamed("place", "pos").drop("file")
    doc = spark.read.schema(StructType([StructField("data", ArrayType(record))])).option("multiLine", True).json(path)
    return doc.select(F.posexplode("data").alias("pos", "r")).select("pos", "r.*")


def read_bookings_extract(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """A landed bookings extract in the bookings table shape: one JSON document
    ``{"data": [...]}``, which a single task reads, or with ``lines`` one record a line,
    which many tasks read. A document without ``data`` gives no rows. Numbers sent as
    JSON numbers are read as their text."""
    rows = spark.read.schema(BOOKING_RECORD).json(path) if lines else _extract(spark, path, BOOKING_RECORD, lines).drop("pos")
    return rows.withColumn("created", parse_local_ts("created")).withColumn("chargedAt", parse_local_ts("chargedAt"))


def read_shifts_extract(spark: SparkSession, path: str, first_export_row: int = 0, lines: bool = False) -> DataFrame:
    """A landed drivers-shifts extract in the driver_shifts table shape, in either form (see
    ``read_bookings_extract``); ``exportRow`` is the record position in the extract plus
    ``first_export_row`` (the count of rows exported before this file)."""
    rows = _extract(spark, path, SHIFT_RECORD, lines)
    return rows.withColumn("exportRow", (F.col("pos") + F.lit(first_export_row)).cast("bigint")).drop("pos")
