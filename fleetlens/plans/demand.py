"""Demand and supply: charges that run at once, operators on duty, demand that was lost, and
a forecast of sessions by the hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import first_by
from fleetlens.plans.sqltext import over_sessions, parse_ts_sql


def running_charges(sessions: DataFrame) -> DataFrame:
    """Sessions (with ``end_ts``) whose charge has a start and a later end; it runs from
    ``reach_ts`` up to, but not including, ``end_ts``."""
    return sessions.filter(F.col("end_ts") > F.col("reach_ts"))


def by_day(charges: DataFrame, start: str = "reach_ts", end: str = "end_ts") -> DataFrame:
    """One row for each charge and date that it touches, with ``date`` and the part
    [``from_ts``, ``to_ts``) within that date."""
    last = F.to_date(F.col(end) - F.expr("INTERVAL '0.000001' SECOND"))
    days = charges.withColumn("date", F.explode(F.sequence(F.to_date(start), last)))
    midnight = F.col("date").cast("timestamp_ntz")
    return days.withColumn("from_ts", F.greatest(start, midnight)).withColumn("to_ts", F.least(F.col(end), midnight + F.expr("INTERVAL '1' DAY")))


def vans_needed(charges: DataFrame) -> DataFrame:
    """Per city and date: charges that run, their vans, the most that run at once, since when
    and for how many minutes.

    A sweep over the starts and ends of each day: changes at the same moment are added up
    first, so a charge that starts when another ends doesn't raise the peak, and the running
    count only sorts the distinct moments of one city's day.
    """
    parts = by_day(charges)
    sizes = parts.groupBy("city", "date").agg(F.count(F.lit(1)).alias("charges"), F.count_distinct("epod").alias("vans"))
    change = F.inline(F.array(F.struct(F.col("from_ts").alias("at"), F.lit(1).alias("step")), F.struct(F.col("to_ts").alias("at"), F.lit(-1).alias("step"))))
    moments = parts.select("city", "date", change).groupBy("city", "date", "at").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy("city", "date").orderBy("at")
    levels = moments.select("city", "date", "at", F.sum("step").over(in_order).alias("n"), F.lead("at").over(in_order).alias("next"))
    by_level = levels.groupBy("city", "date", "n").agg(F.min("at").alias("peak_from"), F.sum(C.minutes_between("at", "next")).alias("peak_min"))
    peaks = by_level.groupBy("city", "date").agg(F.max(F.struct("n", "peak_from", "peak_min")).alias("p"))
    return sizes.join(peaks, ["city", "date"]).select("city", "date", "charges", "vans", F.col("p.n").alias("peak"), "p.peak_from", "p.peak_min")


def duty_times(shifts: DataFrame) -> DataFrame:
    """When each operator was on duty: rows (operator_uid, from_ts, to_ts) that don't overlap.
    A shift counts with the times of its first export row, if it ends after it starts."""
    first = first_by(shifts.select("shiftUid", "exportRow", "driverUid", "shiftStartedAt", "shiftEndedAt"), ["shiftUid"], "exportRow",
                     ["driverUid", "shiftStartedAt", "shiftEndedAt"])
    worked = first.select(F.col("driverUid").alias("operator_uid"), C.reach_ts("shiftStartedAt", DEFAULT).alias("from_ts"), C.reach_ts("shiftEndedAt", DEFAULT).alias("to_ts"))
    in_order = Window.partitionBy("operator_uid").orderBy("from_ts", "to_ts")
    reached = F.max("to_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(reached >= F.col("from_ts"), 0).otherwise(1)
    spell = worked.filter("to_ts > from_ts").withColumn("opened", opened).withColumn("spell", F.sum("opened").over(in_order))
    return spell.groupBy("operator_uid", "spell").agg(F.min("from_ts").alias("from_ts"), F.max("to_ts").alias("to_ts")).drop("spell")


def _hours(times: DataFrame, name: str) -> DataFrame:
    """Hours of ``times`` (from_ts, to_ts) that fall into each date and hour."""
    parts = by_day(times, "from_ts", "to_ts").withColumn("midnight", F.col("date").cast("timestamp_ntz"))
    start, end = C.minutes_between("midnight", "from_ts") / 60, C.minutes_between("midnight", "to_ts") / 60
    cut = parts.select("date", start.alias("a"), end.alias("z"))
    hours = cut.withColumn("hour", F.explode(F.sequence(F.floor("a").cast("int"), F.ceil("z").cast("int") - 1)))
    return hours.groupBy("date", "hour").agg(F.sum(F.least("z", F.col("hour") + 1.0) - F.greatest("a", F.col("hour").cast("double"))).alias(name))


def roster_coverage(duty: DataFrame, charges: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per date and hour: hours that operators are on duty, hours that charges run, charges
    begun, and those of them whose operator wasn't on duty. ``duty``: ``duty_times``."""
    # Each charge looks back to its operator's last start of duty: a sorted pass, no range join.
    duties = duty.select("operator_uid", F.col("from_ts").alias("at"), F.lit(0).alias("begins"), "to_ts")
    begun = charges.select("operator_uid", F.col("reach_ts").alias("at"), F.lit(1).alias("begins"), F.lit(None).cast("timestamp_ntz").alias("to_ts"))
    until = F.last("to_ts", ignorenulls=True).over(Window.partitionBy("operator_uid").orderBy("at", "begins").rowsBetween(Window.unboundedPreceding, 0))
    on_duty = F.coalesce(until > F.col("at"), F.lit(False))
    starts = duties.unionByName(begun).withColumn("on_duty", on_duty).filter("begins = 1").groupBy(F.to_date("at").alias("date"), F.hour("at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(~F.col("on_duty")).alias("off_duty"))
    running = charges.select(F.col("reach_ts").alias("from_ts"), F.col("end_ts").alias("to_ts"))
    tables = _hours(duty, "duty_hours").join(_hours(running, "charge_hours"), ["date", "hour"], "full").join(starts, ["date", "hour"], "full")
    return tables.filter(F.year("date") > cfg.min_year).na.fill(0, ["duty_hours", "charge_hours", "starts", "off_duty"])


def lost_demand(bookings: DataFrame, shifts: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per city and booked hour: bookings served, canceled and missed, and how many of the
    unserved ones the same customer made up for within a day.

    A customer's served bookings are reduced to the first and last time of each day. One lies
    within 24 hours exactly if the last of the same day isn't earlier, or the first of the
    next day isn't more than 24 hours later, so a customer with most bookings is no hot group.
    """
    done = shifts.filter(F.col("bookingStatus") == cfg.completed_status).select(F.col("bookingUid").alias("done_uid")).distinct()
    booked = bookings.select(
        "uid", "firstName", "lastName", "canceled", C.parse_local_ts("fromTime").alias("time"),
        F.coalesce(C.city_of_state("location.state", cfg), F.lit("Other")).alias("city"),
    ).dropDuplicates(["uid"]).filter(F.year("time") > cfg.min_year).withColumn("day", F.to_date("time"))
    rated = booked.join(done, F.col("uid") == F.col("done_uid"), "left").withColumn("served", F.col("done_uid").isNotNull())
    served = rated.filter("served and firstName is not null and lastName is not null")
    near = F.inline(F.array(F.struct(F.col("day").alias("on_day"), F.col("time").alias("same_day"), F.lit(None).cast("timestamp_ntz").alias("next_day")),
                            F.struct(F.date_sub("day", 1).alias("on_day"), F.lit(None).cast("timestamp_ntz").alias("same_day"), F.col("time").alias("next_day"))))
    days = served.select(F.col("firstName").alias("f"), F.col("lastName").alias("l"), near).groupBy("f", "l", "on_day").agg(F.max("same_day").alias("last"), F.min("next_day").alias("next"))
    made_up = (F.col("last") >= F.col("time")) | (F.col("next") <= F.col("time") + F.expr("INTERVAL '24' HOUR"))
    all_ = rated.join(days, (F.col("firstName") == F.col("f")) & (F.col("lastName") == F.col("l")) & (F.col("day") == F.col("on_day")), "left")
    canceled = ~F.col("served") & F.coalesce("canceled", F.lit(False))
    counts = all_.groupBy("city", F.hour("time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if("served").alias("served"), F.count_if(canceled).alias("canceled"),
        F.count_if(~F.col("served") & ~canceled).alias("missed"), F.count_if(~F.col("served") & made_up).alias("recovered"))
    lost = counts.withColumn("lost", F.col("canceled") + F.col("missed") - F.col("recovered"))
    return lost.withColumn("lost_pct", 100.0 * F.col("lost") / F.col("bookings"))


#: Past weeks whose mean the forecast may take; the errors that each choice made decide.
WEEKS = (1, 2, 4, 8)
#: Days on which the choice is judged.
JUDGED_DAYS = 28


def demand_forecast(sessions: DataFrame, cfg: FleetConfig = DEFAULT, past_days: int = 28) -> DataFrame:
    """Sessions per city, date and hour for the last ``past_days`` days and the week after the
    last session, with what was expected a week before.

    expected is the mean of the same city, weekday and hour over some past weeks. How many
    weeks is chosen for each date, by the errors that each choice made on the
    ``JUDGED_DAYS`` days known a week before, so a forecast never sees anything later.
    Without past sessions it is 0. Everything after the first count works on a grid of
    some months, however many sessions there are.
    """
    counts = sessions.groupBy("city", F.col("actual_date").alias("date"), F.hour("actual_ts").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    bounds = sessions.agg(F.min("actual_date").alias("first"), F.max("actual_date").alias("last")).filter("last is not null")
    span = past_days - 1 + JUDGED_DAYS + 6 + 7 * max(WEEKS)
    grid = bounds.select("first", "last", F.explode(F.sequence(F.date_sub("last", span), F.date_add("last", 7))).alias("date"))
    grid = grid.withColumn("city", F.explode(F.array(*map(F.lit, cfg.cities)))).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    cells = grid.join(counts, ["city", "date", "hour"], "left").withColumn(
        "actual", F.when(F.col("date") <= F.col("last"), F.coalesce("n", F.lit(0)).cast("bigint")))
    in_order = Window.partitionBy("city", "hour").orderBy("date")

    def week_mean(weeks: int) -> Column:
        """Mean over those of the last weeks that don't lie before the first session."""
        past = [F.when(F.date_sub("date", 7 * w) >= F.col("first"), F.lag("actual", 7 * w).over(in_order)) for w in range(1, weeks + 1)]
        found = F.array_compact(F.array(*past))
        return F.coalesce(F.try_divide(F.aggregate(found, F.lit(0.0), lambda total, n: total + n), F.size(found)), F.lit(0.0))

    tried = cells.select("city", "date", "hour", "last", "actual", *[week_mean(w).alias(f"mean_{w}") for w in WEEKS])
    errors = tried.groupBy("date").agg(*[F.sum((F.col(f"mean_{w}") - F.col("actual")) ** 2).alias(f"error_{w}") for w in WEEKS])
    # One row a day, and no day is missing.
    known = Window.partitionBy(F.lit(0)).orderBy("date").rowsBetween(-JUDGED_DAYS - 6, -7)
    judged = [F.struct(F.coalesce(F.sum(f"error_{w}").over(known), F.lit(0.0)), F.lit(-w).alias("less")) for w in WEEKS]
    choice = errors.select(F.col("date"), (-F.array_min(F.array(*judged))["less"]).alias("weeks"))
    expected = F.coalesce(*[F.when(F.col("weeks") == w, F.col(f"mean_{w}")) for w in WEEKS])
    return tried.join(choice, "date").filter(F.col("date") > F.date_sub("last", past_days)).select(
        "city", "date", "hour", expected.alias("expected"), "actual")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CHARGES_SQL = over_sessions(f""", charges AS (
    SELECT f.*, {parse_ts_sql("b.optChargeEndTime")} + INTERVAL 330 MINUTE AS end_ts
    FROM session_fact f JOIN (SELECT DISTINCT uid, optChargeEndTime FROM bookings) b ON b.uid = f.booking_uid
    WHERE {parse_ts_sql("b.optChargeEndTime")} + INTERVAL 330 MINUTE > f.reach_ts
)
""")

#: The count at a start is that of all charges running then, so the peak is the largest of these.
VANS_NEEDED_SQL = CHARGES_SQL + """, parts AS (
    SELECT city, epod, CAST(d AS DATE) AS date, greatest(reach_ts, d) AS a, least(end_ts, d + INTERVAL 1 DAY) AS z
    FROM charges, unnest(generate_series(date_trunc('day', reach_ts), end_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS u(d)
), cuts AS (
    SELECT city, date, t, lead(t) OVER (PARTITION BY city, date ORDER BY t) AS t2
    FROM (SELECT city, date, a AS t FROM parts UNION SELECT city, date, z FROM parts)
), levels AS (
    SELECT c.city, c.date, c.t, c.t2, count(*) AS n FROM cuts c JOIN parts p ON p.city = c.city AND p.date = c.date AND p.a <= c.t AND p.z > c.t
    GROUP BY ALL
), peaks AS (SELECT city, date, max(n) AS peak FROM levels GROUP BY ALL)
SELECT p.city, p.date, (SELECT count(*) FROM parts q WHERE q.city = p.city AND q.date = p.date) AS charges,
       (SELECT count(DISTINCT epod) FROM parts q WHERE q.city = p.city AND q.date = p.date) AS vans,
       p.peak, min(l.t) AS peak_from, sum(epoch_us(l.t2) - epoch_us(l.t)) / 6e7 AS peak_min
FROM peaks p JOIN levels l ON l.city = p.city AND l.date = p.date AND l.n = p.peak
GROUP BY p.city, p.date, p.peak
"""

ROSTER_COVERAGE_SQL = CHARGES_SQL + f""", first_rows AS (
    SELECT driverUid AS op, {parse_ts_sql("shiftStartedAt")} + INTERVAL 330 MINUTE AS a, {parse_ts_sql("shiftEndedAt")} + INTERVAL 330 MINUTE AS z
    FROM driver_shifts QUALIFY row_number() OVER (PARTITION BY shiftUid ORDER BY exportRow) = 1
), shifts AS (SELECT DISTINCT * FROM first_rows WHERE z > a),
cuts AS (SELECT op, t, lead(t) OVER (PARTITION BY op ORDER BY t) AS t2 FROM (SELECT op, a AS t FROM shifts UNION SELECT op, z FROM shifts)),
duty AS (SELECT op, t AS a, t2 AS z FROM cuts c WHERE t2 IS NOT NULL AND EXISTS (SELECT 1 FROM shifts s WHERE s.op = c.op AND s.a <= c.t AND s.z > c.t)),
spans AS (SELECT a, z, true AS duty FROM duty UNION ALL SELECT reach_ts, end_ts, false FROM charges),
hours AS (
    SELECT h, duty, (epoch_us(least(z, h + INTERVAL 1 HOUR)) - epoch_us(greatest(a, h))) / 3.6e9 AS n
    FROM spans, unnest(generate_series(date_trunc('hour', a), z - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS u(h)
), starts AS (
    SELECT date_trunc('hour', reach_ts) AS h, count(*) AS starts,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shifts s WHERE s.op = c.operator_uid AND s.a <= c.reach_ts AND s.z > c.reach_ts)) AS off_duty
    FROM charges c GROUP BY ALL
), totals AS (SELECT h, coalesce(sum(n) FILTER (WHERE duty), 0) AS duty_hours, coalesce(sum(n) FILTER (WHERE NOT duty), 0) AS charge_hours FROM hours GROUP BY h)
SELECT CAST(h AS DATE) AS date, CAST(hour(h) AS INT) AS hour, duty_hours, charge_hours, coalesce(starts, 0) AS starts, coalesce(off_duty, 0) AS off_duty
FROM totals LEFT JOIN starts USING (h) WHERE year(h) > 2021
"""

LOST_DEMAND_SQL = f"""
WITH b AS (
    SELECT DISTINCT uid, firstName AS f, lastName AS l, canceled, {parse_ts_sql("fromTime")} AS time,
           CASE location.state WHEN 'Haryana' THEN 'Gurugram' WHEN 'Uttar Pradesh' THEN 'Noida' WHEN 'Delhi' THEN 'Delhi' ELSE 'Other' END AS city,
           uid IN (SELECT bookingUid FROM driver_shifts WHERE bookingStatus = 'completed' AND bookingUid IS NOT NULL) AS served
    FROM bookings WHERE year({parse_ts_sql("fromTime")}) > 2021
), r AS (
    SELECT *, NOT served AND EXISTS (SELECT 1 FROM b s WHERE s.served AND s.f = b.f AND s.l = b.l AND s.time BETWEEN b.time AND b.time + INTERVAL 24 HOUR) AS recovered FROM b
), c AS (
    SELECT city, CAST(hour(time) AS INT) AS hour, count(*) AS bookings, count(*) FILTER (WHERE served) AS served,
           count(*) FILTER (WHERE NOT served AND canceled) AS canceled, count(*) FILTER (WHERE NOT served AND canceled IS NOT TRUE) AS missed,
           count(*) FILTER (WHERE recovered) AS recovered
    FROM r GROUP BY ALL
)
SELECT *, canceled + missed - recovered AS lost, 100.0 * (canceled + missed - recovered) / bookings AS lost_pct FROM c
"""
