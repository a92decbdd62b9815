"""Data-quality reports over the raw feeds: re-exported activities, dirty
energy and battery readings, activities without a booking and bookings
served by several shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import share_within


def duplicate_activities(shifts: DataFrame) -> DataFrame:
    """Groups of export rows equal in every column but ``exportRow``."""
    same = [c for c in shifts.columns if c != "exportRow"]
    groups = shifts.groupBy(*same).agg(
        F.min("exportRow").alias("first_export_row"), F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("exportRow")).alias("export_rows"),
    ).filter(F.col("copies") > 1)
    return groups.select(
        "first_export_row", F.col("shiftUid").alias("shift_uid"), F.col("bookingUid").alias("booking_uid"),
        F.col("donorVMode").alias("donor_v_mode"), "copies", "export_rows",
    )


def kwh_kind(c: str) -> F.Column:
    """Kind of an energy text: null, empty, error ('#...'), non_numeric,
    negative, zero or valid."""
    t = F.trim(F.col(c))
    v = C.to_number(t)
    return (
        F.when(F.col(c).isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(t.startswith("#"), F.lit("error"))
        .when(v.isNull(), F.lit("non_numeric"))
        .when(v < 0, F.lit("negative"))
        .when(v == 0, F.lit("zero"))
        .otherwise(F.lit("valid"))
    )


def kwh_anomalies(shifts: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Customer-charge energy values profiled by kind, with shares."""
    d = shifts.filter(F.col("donorVMode") == cfg.d_mode_flag)
    counts = d.groupBy(kwh_kind("totalUnitsCharged").alias("kind")).agg(F.count(F.lit(1)).alias("rows"))
    return share_within(counts, "rows", [], name="share_pct").select("kind", "rows", "share_pct")


def soc_anomalies(bookings: DataFrame) -> DataFrame:
    """Battery readings that are not numbers or exceed 100, with the value
    the reports use instead."""
    b = bookings.select("uid", "optBatteryBeforeChrg", "optBatteryAfterChrg").dropDuplicates(["uid"])
    sides = F.array(
        F.struct(F.lit("start").alias("which"), F.col("optBatteryBeforeChrg").alias("raw")),
        F.struct(F.lit("end").alias("which"), F.col("optBatteryAfterChrg").alias("raw")),
    )
    long = b.select("uid", F.inline(sides))
    num = C.to_number("raw")
    return long.filter(F.col("raw").isNotNull() & (num.isNull() | (num > 100))).select(
        "uid", "which", "raw", C.soc_repair("raw").alias("repaired"))


def orphan_activities(shifts: DataFrame, bookings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Customer-charge activities whose booking id matches no booking."""
    d = shifts.filter((F.col("donorVMode") == cfg.d_mode_flag) & F.col("bookingUid").isNotNull())
    uids = bookings.select(F.col("uid").alias("bookingUid"))
    return d.join(uids, "bookingUid", "left_anti").select(
        F.col("exportRow").alias("export_row"), F.col("shiftUid").alias("shift_uid"),
        F.col("bookingUid").alias("booking_uid"), F.col("bookingStatus").alias("booking_status"),
        F.col("driverUid").alias("operator_uid"),
    )


def multi_shift_bookings(shifts: DataFrame) -> DataFrame:
    """Bookings carried by more than one distinct shift."""
    rows = shifts.filter(F.col("bookingUid").isNotNull())
    return rows.groupBy(F.col("bookingUid").alias("booking_uid")).agg(
        F.count_distinct("shiftUid").alias("shifts"), F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("shiftUid")).alias("shift_uids"),
    ).filter(F.col("shifts") > 1)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_ACTIVITIES_SQL = """
SELECT min(exportRow) AS first_export_row, shiftUid AS shift_uid, bookingUid AS booking_uid,
       donorVMode AS donor_v_mode, count(*) AS copies, list_sort(list(exportRow)) AS export_rows
FROM driver_shifts
GROUP BY shiftUid, shiftStartedAt, shiftEndedAt, driverUid, driverFirstName, driverLastName, donorVMode,
         licensePlate, bookingUid, bookingStatus, bookingFromTime, customerUid, totalUnitsCharged,
         calcSelfChargeDuration, selfChargeStationName, selfChargeStart
HAVING count(*) > 1
"""

KWH_ANOMALIES_SQL = """
WITH k AS (
    SELECT CASE WHEN totalUnitsCharged IS NULL THEN 'null'
                WHEN trim(totalUnitsCharged) = '' THEN 'empty'
                WHEN starts_with(trim(totalUnitsCharged), '#') THEN 'error'
                WHEN TRY_CAST(trim(totalUnitsCharged) AS DOUBLE) IS NULL THEN 'non_numeric'
                WHEN TRY_CAST(trim(totalUnitsCharged) AS DOUBLE) < 0 THEN 'negative'
                WHEN TRY_CAST(trim(totalUnitsCharged) AS DOUBLE) = 0 THEN 'zero'
                ELSE 'valid' END AS kind
    FROM driver_shifts WHERE donorVMode = 'FALSE'
)
SELECT kind, count(*) AS rows, round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_pct
FROM k GROUP BY kind
"""

SOC_ANOMALIES_SQL = """
WITH b AS (SELECT DISTINCT uid, optBatteryBeforeChrg, optBatteryAfterChrg FROM bookings),
l AS (SELECT uid, 'start' AS which, optBatteryBeforeChrg AS raw FROM b
      UNION ALL SELECT uid, 'end', optBatteryAfterChrg FROM b)
SELECT uid, which, raw,
       CASE WHEN TRY_CAST(raw AS DOUBLE) IS NULL THEN NULL
            ELSE CAST(left(CAST(CAST(TRY_CAST(raw AS DOUBLE) AS DECIMAL(38, 8)) AS VARCHAR), 2) AS DOUBLE) END AS repaired
FROM l
WHERE raw IS NOT NULL AND (TRY_CAST(raw AS DOUBLE) IS NULL OR TRY_CAST(raw AS DOUBLE) > 100)
"""

ORPHAN_ACTIVITIES_SQL = """
SELECT exportRow AS export_row, shiftUid AS shift_uid, bookingUid AS booking_uid, bookingStatus AS booking_status,
       driverUid AS operator_uid
FROM driver_shifts
WHERE donorVMode = 'FALSE' AND bookingUid IS NOT NULL AND bookingUid NOT IN (SELECT uid FROM bookings)
"""

MULTI_SHIFT_BOOKINGS_SQL = """
SELECT bookingUid AS booking_uid, count(DISTINCT shiftUid) AS shifts, count(*) AS rows,
       list_sort(list(DISTINCT shiftUid)) AS shift_uids
FROM driver_shifts WHERE bookingUid IS NOT NULL
GROUP BY bookingUid HAVING count(DISTINCT shiftUid) > 1
"""
