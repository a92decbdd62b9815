"""Conformed facts: sessions, self charges, shifts and operator names.

``session_fact`` is the base of every session report: one row per completed
customer charge whose booking, van and city are known. The rules, in order:

1. shift activities with booking status exactly 'completed';
2. whose booking id matches a booking (identical booking re-deliveries count once);
3. with a parseable booked time (``actual_ts``) after the last test year;
4. one row per (booking, booked time): the earliest exported activity wins,
   which collapses re-exported rows and bookings served by two shifts;
5. delivered energy not zero (unknown energy is kept);
6. normalised plate of a known van;
7. customer in one of the served cities.

Plan shape: rules 1, 3 and 4 only need the activity rows, and rule 2 drops
whole (booking, time) groups, so the dedupe runs before the bookings join
as an aggregation that combines map-side (a hot booking or a large group of
copies never reaches a reducer whole). Bookings are collapsed to one row
per uid the same way; the join then meets at most one row per key on each
side, and AQE splits a skewed join partition if one remains. Plate fixes and vans are
dimension tables joined by broadcast after their size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import first_by, require_rows, sized_broadcast
from fleetlens.plans.sqltext import over_sessions, parse_ts_sql, sql_text
from fleetlens.sources.tables import Feeds

SESSION_COLUMNS = [
    "export_row", "booking_uid", "shift_uid", "operator_uid", "customer_uid", "actual_ts", "actual_date",
    "plate", "epod", "city", "customer", "kwh", "booked_ts", "reach_ts", "soc_start_raw", "soc_end_raw",
    "canceled", "cancel_penalty", "subscription", "lat", "lon",
]

_ACTIVITY_COLUMNS = ["shift_uid", "operator_uid", "customer_uid", "raw_plate", "kwh"]


# --------------------------------------------------------------------------- dimensions

def plate_fix_table(plate_fixes: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """(raw_plate, fixed_plate), broadcast when its size allows."""
    fixes = plate_fixes.select("raw_plate", "fixed_plate").dropDuplicates(["raw_plate"])
    return sized_broadcast(fixes, cfg.max_broadcast_rows)


def with_plate(df: DataFrame, raw: str, plate_fixes: DataFrame, cfg: FleetConfig = DEFAULT,
               out: str = "plate", fixed_flag: str | None = None) -> DataFrame:
    """Add the normalised plate: upper case, one trailing '_R' removed, then a
    whole-value correction from the plate fix table."""
    fixes = plate_fix_table(plate_fixes, cfg).withColumnRenamed("raw_plate", "__fix_from")
    norm = df.withColumn("__norm", C.normalise_plate(raw, cfg))
    joined = norm.join(fixes, F.col("__norm") == F.col("__fix_from"), "left")
    if fixed_flag:
        joined = joined.withColumn(fixed_flag, F.col("__fix_from").isNotNull())
    return joined.withColumn(out, F.coalesce("fixed_plate", "__norm")).drop("__norm", "__fix_from", "fixed_plate")


def van_table(vehicles: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """(license_plate, epod), one row per plate, broadcast when small."""
    vans = vehicles.groupBy("license_plate").agg(F.min("epod_name").alias("epod"))
    return sized_broadcast(vans, cfg.max_broadcast_rows)


def _further_columns(cfg: FleetConfig) -> dict[str, tuple[str, Column]]:
    """Booking columns beside the session fact that some reports ask for: raw column and value."""
    return {
        "end_ts": ("optChargeEndTime", C.reach_ts("optChargeEndTime", cfg)),
        "created": ("created", F.col("created").cast("timestamp_ntz")),
    }


def booking_dim(bookings: DataFrame, cfg: FleetConfig = DEFAULT, also: Sequence[str] = ()) -> DataFrame:
    """One row per booking uid with the booking-level session columns and those in ``also``.

    Re-delivered bookings are identical copies; they are collapsed here, by
    an aggregation that combines map-side, so even a uid delivered a
    million times reaches the join as one row and the join can never emit
    all pairs of copies."""
    further = _further_columns(cfg)
    b = bookings.select(
        "uid", "firstName", "lastName", "fromTime", "optChargeStartTime", "optBatteryBeforeChrg",
        "optBatteryAfterChrg", "canceled", "cancelledPenalty", "subscriptionName", "location",
        *[further[c][0] for c in also],
    ).dropDuplicates(["uid"])
    reach = C.reach_ts("optChargeStartTime", cfg)
    return b.select(
        F.col("uid").alias("b_uid"),
        C.city_of_state(F.col("location.state"), cfg).alias("city"),
        F.concat(F.col("firstName"), F.lit(" "), F.col("lastName")).alias("customer"),
        C.parse_local_ts("fromTime").alias("booked_ts"),
        reach.alias("reach_ts"),
        F.col("optBatteryBeforeChrg").alias("soc_start_raw"),
        F.col("optBatteryAfterChrg").alias("soc_end_raw"),
        F.col("canceled"),
        F.coalesce(
            F.col("cancelledPenalty"),
            F.when(F.coalesce(F.col("canceled"), F.lit(False)) & reach.isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        ).cast("int").alias("cancel_penalty"),
        F.col("subscriptionName").alias("subscription"),
        F.col("location.lat").alias("lat"),
        F.col("location.long").alias("lon"),
        *[further[c][1].alias(c) for c in also],
    )


def activities(shifts: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Customer-charge columns of the shift export, typed."""
    return shifts.select(
        F.col("exportRow").alias("export_row"),
        F.col("bookingStatus").alias("booking_status"),
        F.col("bookingUid").alias("booking_uid"),
        F.col("shiftUid").alias("shift_uid"),
        F.col("driverUid").alias("operator_uid"),
        F.col("customerUid").alias("customer_uid"),
        F.col("licensePlate").alias("raw_plate"),
        C.parse_local_ts("bookingFromTime").alias("actual_ts"),
        C.kwh("totalUnitsCharged").alias("kwh"),
    )


def _is_completed(cfg: FleetConfig):
    # A plain comparison (NULL status fails it) so the scan can push it down.
    return F.col("booking_status") == cfg.completed_status


def _is_dated(cfg: FleetConfig):
    return F.col("actual_ts").isNotNull() & (F.year("actual_ts") > cfg.min_year)


# --------------------------------------------------------------------------- session fact

def dated_activities(shifts: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Completed activities with a usable booked time."""
    return activities(shifts, cfg).filter(_is_completed(cfg) & _is_dated(cfg))


def first_per_booking_time(acts: DataFrame) -> DataFrame:
    """One row per (booking, booked time): the earliest exported activity.

    Runs before the bookings join: the aggregate combines map-side, so a
    booking exported many times (or a hot group of copies) is reduced to
    one row per task before any shuffle, and the join that follows sees at
    most one activity per (booking, booked time)."""
    return first_by(acts, ["booking_uid", "actual_ts"], "export_row", ["export_row", *_ACTIVITY_COLUMNS])


def with_bookings(deduped: DataFrame, bookings: DataFrame, cfg: FleetConfig = DEFAULT,
                  city_first: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Join de-duplicated activities with their booking's columns (inner:
    an activity whose booking id matches no booking is dropped). With
    ``city_first`` the city rule is applied to the bookings before the join;
    it removes whole (booking, time) groups, so the result is the same and
    the join input shrinks."""
    dim = booking_dim(bookings, cfg, also)
    return with_booking_columns(deduped, dim.filter(F.col("city").isNotNull()) if city_first else dim)


def with_booking_columns(deduped: DataFrame, dim: DataFrame) -> DataFrame:
    """Activities with the columns of their booking in ``dim`` (see ``booking_dim``)."""
    return deduped.join(dim, deduped["booking_uid"] == dim["b_uid"], "inner").drop("b_uid")


def finish_candidates(deduped: DataFrame, plate_fixes: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Energy rule and plate normalisation after the dedupe."""
    nonzero = deduped.filter(~F.col("kwh").eqNullSafe(0))
    return with_plate(nonzero, "raw_plate", plate_fixes, cfg)


def session_candidates(feeds: Feeds, cfg: FleetConfig = DEFAULT, city_first: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Rows that pass every session rule except the known-van rule, with the
    normalised plate."""
    deduped = first_per_booking_time(dated_activities(feeds.shifts, cfg))
    return finish_candidates(with_bookings(deduped, feeds.bookings, cfg, city_first, also), feeds.plate_fixes, cfg)


def with_vans(cands: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT, also: Sequence[str] = ()) -> DataFrame:
    """Keep candidates whose plate is a known van and shape the fact."""
    vans = van_table(vehicles, cfg)
    facts = cands.join(vans, cands["plate"] == vans["license_plate"], "inner")
    return facts.select(
        F.col("export_row"), "booking_uid", "shift_uid", "operator_uid", "customer_uid", "actual_ts",
        F.to_date("actual_ts").alias("actual_date"), "plate", "epod", "city", "customer", "kwh",
        "booked_ts", "reach_ts", "soc_start_raw", "soc_end_raw", "canceled", "cancel_penalty",
        "subscription", "lat", "lon", *also,
    )


def session_fact(feeds: Feeds, cfg: FleetConfig = DEFAULT, also: Sequence[str] = ()) -> DataFrame:
    """One row per completed, matched charging session (key ``export_row``).
    ``also`` adds booking columns: ``end_ts`` (end of the charge), ``created``."""
    return with_vans(session_candidates(feeds, cfg, also=also), feeds.vehicles, cfg, also)


def checked_feeds(feeds: Feeds) -> Feeds:
    """Fail when a feed the session fact needs is empty."""
    require_rows(feeds.bookings, "bookings")
    require_rows(feeds.shifts, "driver_shifts")
    return feeds


def without_vans(cands: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Candidates whose plate is NULL or no van's plate: the rows the plate data loses."""
    vans = van_table(vehicles, cfg)
    lost = cands.join(vans, cands["plate"] == vans["license_plate"], "left_anti")
    return lost.select(
        "export_row", "booking_uid", "raw_plate", "plate", "city", F.to_date("actual_ts").alias("actual_date"),
    )


def rejects_unknown_vehicle(feeds: Feeds, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Activities that pass every other session rule but have no known van."""
    return without_vans(session_candidates(feeds, cfg), feeds.vehicles, cfg)


def session_funnel(feeds: Feeds, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Rows remaining after each session rule, in rule order.

    A few one-row aggregations over the stages, unioned in long form; no
    stage is materialised on its own.
    """
    acts = activities(feeds.shifts, cfg)
    uids = feeds.bookings.select(F.col("uid").alias("b_uid")).distinct()
    completed = _is_completed(cfg)
    head = acts.agg(F.count(F.lit(1)).alias("r1"), F.count_if(completed).alias("r2"))
    # Only completed rows meet the bookings (a semi join drops NULL ids before
    # the shuffle, so self-charge rows never pile up in one partition).
    matched = acts.filter(completed).join(uids, acts["booking_uid"] == uids["b_uid"], "left_semi")
    mid = matched.agg(F.count(F.lit(1)).alias("r3"), F.count_if(_is_dated(cfg)).alias("r4"))
    cands = session_candidates(feeds, cfg, city_first=False)
    vans = van_table(feeds.vehicles, cfg)
    known = cands.join(vans, cands["plate"] == vans["license_plate"], "left")
    # Survivors of the dedupe before the kWh rule: one per distinct
    # (booking, booked time) among matched, dated rows.
    deduped = matched.filter(_is_dated(cfg)).select("booking_uid", "actual_ts").distinct()
    r5 = deduped.agg(F.count(F.lit(1)).alias("r5"))
    tail = known.agg(
        F.count(F.lit(1)).alias("r6"),
        F.count_if(F.col("epod").isNotNull()).alias("r7"),
        F.count_if(F.col("epod").isNotNull() & F.col("city").isNotNull()).alias("r8"),
    )
    names = ["all", "completed", "with_booking", "dated", "deduplicated", "nonzero_kwh", "known_vehicle", "in_city"]

    def stages(df: DataFrame, numbers: list[int]) -> DataFrame:
        items = [F.struct(F.lit(i).alias("stage_no"), F.lit(names[i - 1]).alias("stage"),
                          F.col(f"r{i}").cast("bigint").alias("rows")) for i in numbers]
        return df.select(F.inline(F.array(*items)))

    counts = (stages(head, [1, 2]).unionByName(stages(mid, [3, 4])).unionByName(stages(r5, [5]))
              .unionByName(stages(tail, [6, 7, 8])))
    previous = counts.select((F.col("stage_no") + 1).alias("stage_no"), F.col("rows").alias("prev_rows"))
    return counts.join(previous, "stage_no", "left").select(
        "stage_no", "stage", "rows",
        F.coalesce(F.col("prev_rows") - F.col("rows"), F.lit(0)).cast("bigint").alias("dropped"),
    )


# --------------------------------------------------------------------------- self charges and shifts

def vmode_fact(shifts: DataFrame, plate_fixes: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One row per van self charge (V-mode activity), re-exports kept."""
    v = shifts.filter(F.col("donorVMode") == cfg.v_mode_flag).select(
        F.col("exportRow").alias("export_row"),
        F.col("shiftUid").alias("shift_uid"),
        F.col("driverUid").alias("operator_uid"),
        F.col("licensePlate").alias("raw_plate"),
        C.parse_local_ts("selfChargeStart").alias("actual_ts"),
        C.to_number("calcSelfChargeDuration").alias("self_charge_min"),
        F.coalesce(F.col("selfChargeStationName"), F.lit("Unknown")).alias("station"),
    ).filter(F.col("actual_ts").isNotNull())
    v = with_plate(v, "raw_plate", plate_fixes, cfg)
    return v.select(
        "export_row", "shift_uid", "operator_uid", "plate", "actual_ts",
        F.to_date("actual_ts").alias("actual_date"), "self_charge_min", "station",
        C.station_type("station", cfg).alias("station_type"),
        F.coalesce(F.col("self_charge_min") >= cfg.real_charge_minutes, F.lit(False)).alias("real_charge"),
    )


def shift_fact(shifts: DataFrame, sessions: DataFrame, vmode: DataFrame) -> DataFrame:
    """One row per shift seen in sessions or self charges: operator of its
    earliest fact row, first session date (else first self-charge date) and
    hours worked from the shift's first exported row."""
    seen = sessions.select("shift_uid", "export_row", "operator_uid", "actual_date", F.lit(0).alias("src")).unionByName(
        vmode.select("shift_uid", "export_row", "operator_uid", "actual_date", F.lit(1).alias("src"))
    )
    per_shift = seen.groupBy("shift_uid").agg(
        F.min(F.struct("export_row", "operator_uid")).getField("operator_uid").alias("operator_uid"),
        F.coalesce(
            F.min(F.when(F.col("src") == 0, F.col("actual_date"))),
            F.min(F.when(F.col("src") == 1, F.col("actual_date"))),
        ).alias("actual_date"),
    )
    first_rows = first_by(
        shifts.select(F.col("shiftUid").alias("shift_uid"), F.col("exportRow").alias("export_row"),
                      "shiftStartedAt", "shiftEndedAt"),
        ["shift_uid"], "export_row", ["shiftStartedAt", "shiftEndedAt"],
    ).select(
        "shift_uid",
        C.hours_between(C.parse_local_ts("shiftStartedAt"), C.parse_local_ts("shiftEndedAt")).alias("shift_hours"),
    )
    return per_shift.join(first_rows, "shift_uid", "left").select("shift_uid", "operator_uid", "actual_date", "shift_hours")


def operator_names(shifts: DataFrame) -> DataFrame:
    """Operator id -> display name as first typed in the export, with the
    number of rows and of distinct name spellings."""
    name = F.concat(F.col("driverFirstName"), F.lit(" "), F.col("driverLastName"))
    return shifts.groupBy(F.col("driverUid").alias("operator_uid")).agg(
        F.min(F.struct(F.col("exportRow"), name.alias("n"))).getField("n").alias("operator"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(name).alias("name_variants"),
    )


def plate_normalise(shifts: DataFrame, plate_fixes: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Every raw plate text of the export with its normalised plate and van."""
    raw = shifts.filter(F.col("licensePlate").isNotNull()).groupBy(F.col("licensePlate").alias("raw_plate")).agg(
        F.count(F.lit(1)).alias("rows"))
    plated = with_plate(raw, "raw_plate", plate_fixes, cfg, fixed_flag="fixed")
    vans = van_table(vehicles, cfg)
    out = plated.join(vans, plated["plate"] == vans["license_plate"], "left")
    return out.select("raw_plate", "plate", "fixed", "epod", "rows")


def plate_fix_audit(plate_fixes: DataFrame, vehicles: DataFrame, shifts: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Each plate-fix entry: identity or not, whether its target is a known
    van, and how many export rows it corrects."""
    fixes = plate_fix_table(plate_fixes, cfg)
    used = shifts.select(C.normalise_plate("licensePlate", cfg).alias("p")).join(
        fixes.select(F.col("raw_plate").alias("p")), "p", "left_semi").groupBy("p").agg(F.count(F.lit(1)).alias("rows_fixed"))
    vans = van_table(vehicles, cfg).select(F.col("license_plate").alias("fixed_plate"), F.lit(True).alias("known"))
    return (
        plate_fixes.select("raw_plate", "fixed_plate")
        .join(vans, "fixed_plate", "left")
        .join(used, F.col("raw_plate") == F.col("p"), "left")
        .select(
            "raw_plate", "fixed_plate",
            (F.col("raw_plate") == F.col("fixed_plate")).alias("identity"),
            F.coalesce(F.col("known"), F.lit(False)).alias("target_known"),
            F.coalesce(F.col("rows_fixed"), F.lit(0)).cast("bigint").alias("rows_fixed"),
        )
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

SESSION_FACT_SQL = over_sessions("SELECT * FROM session_fact")

REJECTS_UNKNOWN_VEHICLE_SQL = sql_text("session_fact").split("session_fact AS (")[0].rstrip().rstrip(",") + """
SELECT p.exportRow AS export_row, p.bookingUid AS booking_uid, p.licensePlate AS raw_plate, p.plate,
       CASE p.state WHEN 'Haryana' THEN 'Gurugram' WHEN 'Uttar Pradesh' THEN 'Noida' WHEN 'Delhi' THEN 'Delhi' END AS city,
       CAST(p.actual_ts AS DATE) AS actual_date
FROM plated p
WHERE p.state IN ('Haryana', 'Uttar Pradesh', 'Delhi')
  AND (p.plate IS NULL OR p.plate NOT IN (SELECT license_plate FROM vehicles))
"""

VMODE_FACT_SQL = f"""
WITH v AS (
    SELECT exportRow AS export_row, shiftUid AS shift_uid, driverUid AS operator_uid,
           regexp_replace(upper(licensePlate), '_R$', '') AS norm_plate,
           {parse_ts_sql("selfChargeStart")} AS actual_ts,
           TRY_CAST(calcSelfChargeDuration AS DOUBLE) AS self_charge_min,
           coalesce(selfChargeStationName, 'Unknown') AS station
    FROM driver_shifts WHERE donorVMode = 'TRUE'
)
SELECT v.export_row, v.shift_uid, v.operator_uid, coalesce(f.fixed_plate, v.norm_plate) AS plate, v.actual_ts,
       CAST(v.actual_ts AS DATE) AS actual_date, v.self_charge_min, v.station,
       CASE WHEN starts_with(v.station, 'WU_') THEN 'Wall Unit' ELSE 'CPO' END AS station_type,
       coalesce(v.self_charge_min >= 15, false) AS real_charge
FROM v LEFT JOIN plate_fixes f ON f.raw_plate = v.norm_plate
WHERE v.actual_ts IS NOT NULL
"""

OPERATOR_NAMES_SQL = """
SELECT driverUid AS operator_uid,
       arg_min(driverFirstName || ' ' || driverLastName, exportRow) AS operator,
       count(*) AS rows,
       count(DISTINCT driverFirstName || ' ' || driverLastName) AS name_variants
FROM driver_shifts GROUP BY driverUid
"""

PLATE_NORMALISE_SQL = """
WITH r AS (
    SELECT licensePlate AS raw_plate, regexp_replace(upper(licensePlate), '_R$', '') AS norm, count(*) AS rows
    FROM driver_shifts WHERE licensePlate IS NOT NULL GROUP BY licensePlate
)
SELECT r.raw_plate, coalesce(f.fixed_plate, r.norm) AS plate, f.raw_plate IS NOT NULL AS fixed,
       v.epod_name AS epod, r.rows
FROM r LEFT JOIN plate_fixes f ON f.raw_plate = r.norm
LEFT JOIN vehicles v ON v.license_plate = coalesce(f.fixed_plate, r.norm)
"""

PLATE_FIX_AUDIT_SQL = """
SELECT f.raw_plate, f.fixed_plate, f.raw_plate = f.fixed_plate AS identity,
       f.fixed_plate IN (SELECT license_plate FROM vehicles) AS target_known,
       (SELECT count(*) FROM driver_shifts s
        WHERE regexp_replace(upper(s.licensePlate), '_R$', '') = f.raw_plate) AS rows_fixed
FROM plate_fixes f
"""

SESSION_FUNNEL_SQL = sql_text("session_fact").split("session_fact AS (")[0].rstrip().rstrip(",") + """
, counts AS (
    SELECT 1 AS stage_no, 'all' AS stage, (SELECT count(*) FROM driver_shifts) AS rows
    UNION ALL SELECT 2, 'completed', (SELECT count(*) FROM acts)
    UNION ALL SELECT 3, 'with_booking', (SELECT count(*) FROM acts a WHERE a.bookingUid IN (SELECT uid FROM bookings))
    UNION ALL SELECT 4, 'dated', (SELECT count(*) FROM joined)
    UNION ALL SELECT 5, 'deduplicated', (SELECT count(*) FROM deduped)
    UNION ALL SELECT 6, 'nonzero_kwh', (SELECT count(*) FROM plated)
    UNION ALL SELECT 7, 'known_vehicle', (SELECT count(*) FROM plated WHERE plate IN (SELECT license_plate FROM vehicles))
    UNION ALL SELECT 8, 'in_city', (SELECT count(*) FROM plated WHERE plate IN (SELECT license_plate FROM vehicles)
                                    AND state IN ('Haryana', 'Uttar Pradesh', 'Delhi'))
)
SELECT stage_no, stage, rows, coalesce(lag(rows) OVER (ORDER BY stage_no) - rows, 0) AS dropped FROM counts
"""
