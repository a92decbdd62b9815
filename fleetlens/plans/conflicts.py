"""What the two booking feeds, the cancellation log and the meters tell about each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import exact_median
from fleetlens.plans import facts
from fleetlens.plans.sqltext import parse_ts_sql


def booking_conflicts(bookings: DataFrame, shifts: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Bookings on which the bookings export and the shift export disagree: one row for each
    conflict, with the export rows of the booking's activities.

    Of a booking's activities only the smallest and largest operator and time are kept: some
    activity differs from the booking exactly if one of these does.
    """
    booked = bookings.select("uid", "canceled", "chargedAt", "driverUid", C.parse_local_ts("fromTime").alias("time")).dropDuplicates(["uid"])
    time = C.parse_local_ts("bookingFromTime")
    acts = shifts.filter((F.col("donorVMode") == cfg.d_mode_flag) & F.col("bookingUid").isNotNull()).groupBy("bookingUid").agg(
        F.count(F.lit(1)).alias("activities"), F.array_sort(F.collect_list("exportRow")).alias("export_rows"),
        F.coalesce(F.bool_or(F.col("bookingStatus") == cfg.completed_status), F.lit(False)).alias("completed"),
        F.min("driverUid").alias("first_operator"), F.max("driverUid").alias("last_operator"),
        F.min(time).alias("first_time"), F.max(time).alias("last_time"))
    served, charged = F.col("activities").isNotNull(), F.col("chargedAt").isNotNull()
    rules = {
        "canceled_completed": F.col("canceled") & F.col("completed"),
        "charged_no_activity": charged & ~served,
        "charged_not_completed": charged & served & ~F.col("completed"),
        "other_operator": (F.col("first_operator") != F.col("driverUid")) | (F.col("last_operator") != F.col("driverUid")),
        "other_time": (F.col("first_time") != F.col("time")) | (F.col("last_time") != F.col("time")),
    }
    conflicts = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return booked.join(acts, F.col("uid") == F.col("bookingUid"), "left").select(
        "uid", F.explode(conflicts).alias("conflict"), F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities"),
        F.coalesce("export_rows", F.array().cast("array<bigint>")).alias("export_rows"))


def cancellations_with_notice(bookings: DataFrame, log: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Canceled bookings with their latest entry in the cancellation log: who canceled, and
    how many minutes before the booked time (negative after it)."""
    canceled = facts.booking_dim(bookings, cfg).filter("canceled and booked_ts is not null")
    at = C.reach_ts("canceledAt", cfg)  # the log's clock is UTC, as that of the charges
    last = log.withColumn("at", at).filter("at is not null").groupBy("bookingUid").agg(F.max(F.struct("at", "cancelId", "canceledBy")).alias("entry"))
    by = F.lower(F.trim("entry.canceledBy"))
    return canceled.join(last, F.col("b_uid") == F.col("bookingUid")).select(
        F.col("b_uid").alias("booking_uid"), F.when(by != "", by).otherwise("unknown").alias("canceled_by"),
        C.minutes_between("entry.at", "booked_ts").alias("notice"), "cancel_penalty")


def cancellation_notice(canceled: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Notice by who canceled: mean, median, how many came late or after the booked time, and
    how many of the late ones carry a penalty. ``canceled``: ``cancellations_with_notice``."""
    late = F.col("notice") < late_minutes
    sizes = canceled.groupBy("canceled_by").agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("notice").alias("mean_min"), F.count_if(late).alias("under_15"),
        F.count_if(F.col("notice") < 0).alias("after_booked"), F.count_if(late & (F.col("cancel_penalty") == 1)).alias("under_15_penalised"))
    middle = exact_median(canceled, ["canceled_by"], "notice", "median_min")
    return sizes.join(middle, "canceled_by").select("canceled_by", "bookings", "mean_min", "median_min", "under_15", "after_booked", "under_15_penalised")


def van_energy_balance(shifts: DataFrame, vehicles: DataFrame, plate_fixes: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Energy that each van took in at self charges and delivered to customers, by month.

    A delivery counts once for each booking and booked time, at its earliest export row; a
    self charge counts once however often it was exported. Copies go before vans are looked
    up, so a copy under another plate can't count for a second van.
    """
    customer = shifts.filter((F.col("donorVMode") == cfg.d_mode_flag) & F.col("bookingUid").isNotNull())
    out = facts.first_per_booking_time(facts.dated_activities(customer, cfg)).select(F.lit(True).alias("delivery"), "raw_plate", F.col("actual_ts").alias("ts"), "kwh")
    own = shifts.filter(F.col("donorVMode") == cfg.v_mode_flag).dropDuplicates([c for c in shifts.columns if c != "exportRow"])
    taken = own.select(F.lit(False).alias("delivery"), F.col("licensePlate").alias("raw_plate"), C.parse_local_ts("selfChargeStart").alias("ts"), C.kwh("totalUnitsCharged").alias("kwh"))
    both = facts.with_plate(out.unionByName(taken.filter(F.year("ts") > cfg.min_year)), "raw_plate", plate_fixes, cfg)
    met = both.join(facts.van_table(vehicles, cfg), F.col("plate") == F.col("license_plate"))
    delivery = F.col("delivery")
    sums = met.groupBy("epod", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count_if(delivery).alias("deliveries"), F.count_if(~delivery).alias("self_charges"),
        F.count_if(~delivery & F.col("kwh").isNull()).alias("unmetered"),
        F.coalesce(F.sum(F.when(delivery, F.col("kwh"))), F.lit(0.0)).alias("kwh_out"),
        F.coalesce(F.sum(F.when(~delivery, F.col("kwh"))), F.lit(0.0)).alias("kwh_in"))
    return sums.withColumn("balance_kwh", F.col("kwh_in") - F.col("kwh_out"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

BOOKING_CONFLICTS_SQL = f"""
WITH b AS (SELECT DISTINCT uid, canceled, chargedAt, driverUid, {parse_ts_sql("fromTime")} AS time FROM bookings),
a AS (SELECT bookingUid, exportRow, driverUid, bookingStatus, {parse_ts_sql("bookingFromTime")} AS time FROM driver_shifts WHERE donorVMode = 'FALSE'),
found AS (
    SELECT uid, 'canceled_completed' AS conflict FROM b WHERE canceled AND uid IN (SELECT bookingUid FROM a WHERE bookingStatus = 'completed')
    UNION ALL SELECT uid, 'charged_no_activity' FROM b WHERE chargedAt IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a WHERE a.bookingUid = b.uid)
    UNION ALL SELECT uid, 'charged_not_completed' FROM b WHERE chargedAt IS NOT NULL AND EXISTS (SELECT 1 FROM a WHERE a.bookingUid = b.uid)
        AND NOT EXISTS (SELECT 1 FROM a WHERE a.bookingUid = b.uid AND bookingStatus = 'completed')
    UNION ALL SELECT uid, 'other_operator' FROM b WHERE EXISTS (SELECT 1 FROM a WHERE a.bookingUid = b.uid AND a.driverUid <> b.driverUid)
    UNION ALL SELECT uid, 'other_time' FROM b WHERE EXISTS (SELECT 1 FROM a WHERE a.bookingUid = b.uid AND a.time <> b.time)
)
SELECT f.uid, f.conflict, count(a.exportRow) AS activities, coalesce(list_sort(list(a.exportRow) FILTER (WHERE a.exportRow IS NOT NULL)), []) AS export_rows
FROM found f LEFT JOIN a ON a.bookingUid = f.uid GROUP BY f.uid, f.conflict
"""

CANCELLATION_NOTICE_SQL = f"""
WITH b AS (
    SELECT DISTINCT uid, {parse_ts_sql("fromTime")} AS booked,
           coalesce(cancelledPenalty, CASE WHEN {parse_ts_sql("optChargeStartTime")} IS NOT NULL THEN 1 ELSE 0 END) AS penalty
    FROM bookings WHERE canceled
), c AS (
    SELECT bookingUid, {parse_ts_sql("canceledAt")} + INTERVAL 330 MINUTE AS log_ts, lower(trim(canceledBy, ' ')) AS who,
           row_number() OVER (PARTITION BY bookingUid ORDER BY {parse_ts_sql("canceledAt")} DESC, cancelId DESC) AS place
    FROM booking_cancellations WHERE {parse_ts_sql("canceledAt")} IS NOT NULL
), n AS (
    SELECT CASE WHEN coalesce(who, '') = '' THEN 'unknown' ELSE who END AS canceled_by, (epoch_us(booked) - epoch_us(log_ts)) / 6e7 AS notice, penalty
    FROM b JOIN c ON c.bookingUid = b.uid AND place = 1 WHERE booked IS NOT NULL
)
SELECT canceled_by, count(*) AS bookings, avg(notice) AS mean_min, median(notice) AS median_min, count(*) FILTER (WHERE notice < 15) AS under_15,
       count(*) FILTER (WHERE notice < 0) AS after_booked, count(*) FILTER (WHERE notice < 15 AND penalty = 1) AS under_15_penalised
FROM n GROUP BY canceled_by
"""

VAN_ENERGY_BALANCE_SQL = f"""
WITH d AS (
    SELECT true AS delivery, licensePlate, totalUnitsCharged AS units, {parse_ts_sql("bookingFromTime")} AS ts FROM driver_shifts
    WHERE donorVMode = 'FALSE' AND bookingStatus = 'completed' AND bookingUid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bookingUid, ts ORDER BY exportRow) = 1
), v AS (
    SELECT false, licensePlate, totalUnitsCharged, {parse_ts_sql("selfChargeStart")}
    FROM (SELECT DISTINCT * EXCLUDE (exportRow) FROM driver_shifts WHERE donorVMode = 'TRUE')
), u AS (
    SELECT delivery, ts, abs(TRY_CAST(units AS DOUBLE)) AS kwh, regexp_replace(upper(licensePlate), '_R$', '') AS norm
    FROM (SELECT * FROM d UNION ALL SELECT * FROM v) WHERE year(ts) > 2021
)
SELECT epod_name AS epod, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, count(*) FILTER (WHERE delivery) AS deliveries,
       count(*) FILTER (WHERE NOT delivery) AS self_charges, count(*) FILTER (WHERE NOT delivery AND kwh IS NULL) AS unmetered,
       coalesce(sum(kwh) FILTER (WHERE delivery), 0) AS kwh_out, coalesce(sum(kwh) FILTER (WHERE NOT delivery), 0) AS kwh_in,
       coalesce(sum(kwh) FILTER (WHERE NOT delivery), 0) - coalesce(sum(kwh) FILTER (WHERE delivery), 0) AS balance_kwh
FROM u LEFT JOIN plate_fixes f ON f.raw_plate = u.norm JOIN vehicles ON license_plate = coalesce(f.fixed_plate, u.norm)
GROUP BY ALL
"""
