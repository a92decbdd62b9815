"""Van (EPOD) reports: battery state of charge, energy, utilisation,
punctuality, weekly and monthly activity, and a one-row-per-van scorecard.

Exact medians come from a per-van value histogram (``exact_median``), so a
van with a large share of all sessions never has its readings gathered in
one task; the ``*_approx`` reports use ``percentile_approx`` (a mergeable
sketch) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import best_and_worst, exact_medians, flag_counts, share_within
from fleetlens.plans.facts import VMODE_FACT_SQL, van_table
from fleetlens.plans.filters import SessionFilter
from fleetlens.plans.km import KM_LONG_SQL
from fleetlens.plans.sqltext import T15_SQL, over_sessions


def with_soc(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("soc_start", C.soc_repair("soc_start_raw")).withColumn("soc_end", C.soc_repair("soc_end_raw"))


def _soc_stats(df: DataFrame, key: str) -> DataFrame:
    soc = with_soc(df).select(key, "soc_start", "soc_end")
    aggs = []
    for side, c in (("start", "soc_start"), ("end", "soc_end")):
        aggs += [F.max(c).alias(f"{side}_max"), F.min(c).alias(f"{side}_min"), F.avg(c).alias(f"{side}_mean")]
    stats = soc.groupBy(key).agg(*aggs)
    medians = exact_medians(soc, [key], {"start_median": "soc_start", "end_median": "soc_end"})
    # van and city are never NULL in the session fact, so a plain key join is exact
    out = stats.join(medians, key, "left")
    return out.select(key, "start_max", "start_min", "start_mean", "start_median",
                      "end_max", "end_min", "end_mean", "end_median")


def soc_by_vehicle(sessions: DataFrame) -> DataFrame:
    """Per van: max, min, mean and exact median of repaired start/end SoC."""
    return _soc_stats(sessions, "epod")


def soc_by_city(sessions: DataFrame) -> DataFrame:
    """Per city: the same statistics over all the city's sessions."""
    return _soc_stats(sessions, "city")


def soc_overall(per_van: DataFrame) -> DataFrame:
    """Stats of the per-van stats: largest max, smallest min, mean of van
    means, median of van medians (deliberately not row-level)."""
    rows = []
    for side in ("start", "end"):
        rows.append(per_van.agg(
            F.lit(side).alias("measure"),
            F.max(f"{side}_max").alias("max"), F.min(f"{side}_min").alias("min"),
            F.avg(f"{side}_mean").alias("mean"), F.median(f"{side}_median").alias("median"),
        ))
    return rows[0].unionByName(rows[1])


def soc_median_approx(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate per-van median SoC from a quantile sketch; the returned
    value is an observed reading with rank error at most 1/accuracy of n."""
    s = with_soc(sessions)
    return s.groupBy("epod").agg(
        F.count("soc_start").alias("n_start"),
        F.percentile_approx("soc_start", 0.5, accuracy).alias("start_median_approx"),
        F.count("soc_end").alias("n_end"),
        F.percentile_approx("soc_end", 0.5, accuracy).alias("end_median_approx"),
    )


def kwh_quantiles_approx(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th and 90th percentile of energy per session per van."""
    s = sessions.filter(F.col("kwh").isNotNull())
    q = F.percentile_approx("kwh", [0.5, 0.9], accuracy)
    return s.groupBy("epod").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "epod", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def vehicle_kwh(sessions: DataFrame) -> DataFrame:
    """Mean energy per van (1 place) and the fleet mean of those (2 places)."""
    per_van = sessions.filter(F.col("kwh").isNotNull()).groupBy("epod").agg(
        F.count(F.lit(1)).alias("sessions"), C.round_half_even(F.avg("kwh"), 1).alias("mean_kwh"))
    fleet_mean = per_van.select(F.avg("mean_kwh")).scalar()
    return per_van.withColumn("fleet_mean_kwh", C.round_half_even(fleet_mean, 2))


def _per_day(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("epod").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("actual_date").alias("active_days"),
    ).withColumn("per_day", F.col("sessions") / F.col("active_days"))


def vehicle_utilisation(sessions: DataFrame) -> DataFrame:
    """Sessions, active days and sessions per active day per van, with the
    fleet mean and the share of vans above it."""
    per_van = _per_day(sessions)
    fleet_mean = per_van.select(F.avg("per_day")).scalar()
    v = per_van.withColumn("fleet_per_day", fleet_mean).withColumn("above", F.col("per_day") > F.col("fleet_per_day"))
    share_above = v.select(F.count_if("above") * 100.0 / F.count(F.lit(1))).scalar()
    v = v.withColumn("above_pct", share_above)
    return v.select(
        "epod", "sessions", "active_days", C.round_half_even("per_day", 2).alias("per_day"),
        C.round_half_even("fleet_per_day", 2).alias("fleet_per_day"), "above",
        C.round_half_even("above_pct", 2).alias("above_pct"),
    )


def vehicle_share(sessions: DataFrame) -> DataFrame:
    """Each van's share of all sessions (2 places)."""
    counts = sessions.groupBy("epod").agg(F.count(F.lit(1)).alias("sessions"))
    return share_within(counts, "sessions", [], name="share_pct")


def vehicle_min_max(sessions: DataFrame) -> DataFrame:
    """Van with the most and with the fewest sessions per active day."""
    picked = best_and_worst(_per_day(sessions), "epod", "per_day", ("most", "fewest"))
    return picked.select("role", "epod", C.round_half_even("per_day", 2).alias("per_day"))


def vehicle_punctuality(sessions: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Flag counts and shares per van; a missing flag counts 0, so the SLA is
    never NULL for a van with sessions."""
    t = sessions.withColumn("t15", C.t15_flag("booked_ts", "reach_ts", cfg))
    counts = t.groupBy("epod").agg(*flag_counts("t15", (0, 1, 2)), F.count(F.lit(1)).alias("total"))

    def share(c):
        return F.col(c) * 100.0 / F.col("total")

    return counts.select(
        "epod", "n0", "n1", "n2", "total",
        C.round_half_even(share("n0"), 2).alias("pct0"),
        C.round_half_even(share("n1"), 2).alias("pct1"),
        C.round_half_even(share("n2"), 2).alias("pct2"),
        C.round_half_even(share("n0") + share("n1"), 2).alias("sla_pct"),
    )


def vehicle_weekly(sessions: DataFrame) -> DataFrame:
    """Sessions and mean energy per van and ISO week, ISO years kept apart."""
    return sessions.groupBy(
        "epod", C.iso_year("actual_date").alias("iso_year"), C.iso_week("actual_date").alias("iso_week"),
    ).agg(F.count(F.lit(1)).alias("sessions"), F.avg("kwh").alias("mean_kwh"))


def vehicle_monthly(sessions: DataFrame) -> DataFrame:
    """Sessions and mean energy per van and calendar month."""
    return sessions.groupBy(
        "epod", F.year("actual_date").alias("year"), F.month("actual_date").alias("month"),
    ).agg(F.count(F.lit(1)).alias("sessions"), F.avg("kwh").alias("mean_kwh")).select(
        "epod", "year", "month", C.month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        "sessions", "mean_kwh",
    )


def period_headlines(sessions: DataFrame, flt: SessionFilter) -> DataFrame:
    """Mean energy per session and mean sessions per van over the filter's date range
    (one row, there even without sessions), and for each ISO week and month in it."""
    date = F.col("actual_date")
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start")) for name, start in (
        ("range", F.lit(flt.lo)), ("week", F.date_trunc("week", date)), ("month", F.trunc(date, "month")))])
    per_van = flt.apply(sessions).select("epod", "kwh", F.inline(periods)).groupBy("period", "period_start", "epod").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("kwh").alias("kwh"), F.count("kwh").alias("measured"))
    whole_range = sessions.sparkSession.range(1).select(
        F.lit("range"), F.lit(flt.lo), F.lit(None).cast("string"), F.lit(0).cast("bigint"), F.lit(None).cast("double"), F.lit(0).cast("bigint"))
    totals = per_van.union(whole_range).groupBy("period", "period_start").agg(
        F.sum("sessions").alias("sessions"), F.count("epod").alias("vans"), F.try_divide(F.sum("kwh"), F.sum("measured")).alias("mean_kwh"))
    return totals.select(
        "period", "period_start", "sessions", "vans", C.round_half_even("mean_kwh", 2).alias("mean_kwh"),
        C.round_half_even(F.try_divide("sessions", "vans"), 2).alias("sessions_per_van"))


def vehicle_scorecard(vehicles: DataFrame, sessions: DataFrame, km_long: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One row per van of the van list, with zeros for vans without sessions
    or kilometres."""
    t = sessions.withColumn("t15", C.t15_flag("booked_ts", "reach_ts", cfg))
    per_van = t.groupBy("epod").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("actual_date").alias("active_days"),
        F.avg("kwh").alias("mean_kwh"), F.count_if(F.col("t15").isin(0, 1)).alias("on_time"),
    )
    km = km_long.groupBy(F.col("epod_name").alias("epod")).agg(F.sum("km").alias("km"))
    vans = vehicles.select(F.col("epod_name").alias("epod"))
    out = vans.join(per_van, "epod", "left").join(km, "epod", "left")
    sessions_n = F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint")
    km_total = F.coalesce(F.col("km"), F.lit(0.0))
    return out.select(
        "epod", sessions_n.alias("sessions"),
        F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint").alias("active_days"),
        "mean_kwh",
        F.try_divide(F.col("on_time") * 100.0, F.col("sessions")).alias("sla_pct"),
        km_total.alias("km"),
        F.try_divide(km_total, sessions_n).alias("km_per_session"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

# Repaired state of charge in SQL (see columns.soc_repair).
def _soc_sql(c: str) -> str:
    num = f"TRY_CAST({c} AS DOUBLE)"
    return (f"CASE WHEN {num} > 100 THEN CAST(left(CAST(CAST({num} AS DECIMAL(38, 8)) AS VARCHAR), 2) AS DOUBLE) "
            f"ELSE {num} END")


_SOC = f", s AS (SELECT *, {_soc_sql('soc_start_raw')} AS soc_start, {_soc_sql('soc_end_raw')} AS soc_end FROM session_fact)\n"

_SOC_STATS = """
SELECT {key}, max(soc_start) AS start_max, min(soc_start) AS start_min, avg(soc_start) AS start_mean,
       median(soc_start) AS start_median, max(soc_end) AS end_max, min(soc_end) AS end_min,
       avg(soc_end) AS end_mean, median(soc_end) AS end_median
FROM s GROUP BY {key}
"""

SOC_BY_VEHICLE_SQL = over_sessions(_SOC + _SOC_STATS.format(key="epod"))
SOC_BY_CITY_SQL = over_sessions(_SOC + _SOC_STATS.format(key="city"))

SOC_OVERALL_SQL = over_sessions(_SOC + ", v AS (" + _SOC_STATS.format(key="epod") + """)
SELECT 'start' AS measure, max(start_max) AS max, min(start_min) AS min, avg(start_mean) AS mean,
       median(start_median) AS median FROM v
UNION ALL
SELECT 'end', max(end_max), min(end_min), avg(end_mean), median(end_median) FROM v
""")

VEHICLE_KWH_SQL = over_sessions("""
, v AS (SELECT epod, count(*) AS sessions, round_even(avg(kwh), 1) AS mean_kwh
        FROM session_fact WHERE kwh IS NOT NULL GROUP BY epod)
SELECT epod, sessions, mean_kwh, round_even(avg(mean_kwh) OVER (), 2) AS fleet_mean_kwh FROM v
""")

_PER_DAY = """
, v AS (SELECT epod, count(*) AS sessions, count(DISTINCT actual_date) AS active_days,
               count(*) / count(DISTINCT actual_date) AS per_day
        FROM session_fact GROUP BY epod)
"""

VEHICLE_UTILISATION_SQL = over_sessions(_PER_DAY + """
, f AS (SELECT *, avg(per_day) OVER () AS fleet FROM v)
SELECT epod, sessions, active_days, round_even(per_day, 2) AS per_day, round_even(fleet, 2) AS fleet_per_day,
       per_day > fleet AS above,
       round_even(100.0 * count(*) FILTER (WHERE per_day > fleet) OVER () / count(*) OVER (), 2) AS above_pct
FROM f
""")

VEHICLE_MIN_MAX_SQL = over_sessions(_PER_DAY + """
SELECT 'most' AS role, epod, round_even(per_day, 2) AS per_day FROM (SELECT * FROM v ORDER BY per_day DESC, epod LIMIT 1)
UNION ALL
SELECT 'fewest', epod, round_even(per_day, 2) FROM (SELECT * FROM v ORDER BY per_day ASC, epod LIMIT 1)
""")

VEHICLE_PUNCTUALITY_SQL = over_sessions(f"""
, c AS (SELECT epod, count(*) FILTER (WHERE {T15_SQL} = 0) AS n0, count(*) FILTER (WHERE {T15_SQL} = 1) AS n1,
               count(*) FILTER (WHERE {T15_SQL} = 2) AS n2, count(*) AS total
        FROM session_fact GROUP BY epod)
SELECT epod, n0, n1, n2, total, round_even(100.0 * n0 / total, 2) AS pct0, round_even(100.0 * n1 / total, 2) AS pct1,
       round_even(100.0 * n2 / total, 2) AS pct2, round_even(100.0 * n0 / total + 100.0 * n1 / total, 2) AS sla_pct
FROM c
""")

VEHICLE_WEEKLY_SQL = over_sessions("""
SELECT epod, CAST(isoyear(actual_date) AS INTEGER) AS iso_year, CAST(week(actual_date) AS INTEGER) AS iso_week,
       count(*) AS sessions, avg(kwh) AS mean_kwh
FROM session_fact GROUP BY ALL
""")

VEHICLE_MONTHLY_SQL = over_sessions("""
SELECT epod, CAST(year(actual_date) AS INTEGER) AS year, CAST(month(actual_date) AS INTEGER) AS month,
       monthname(min(actual_date)) AS month_name, count(*) AS sessions, avg(kwh) AS mean_kwh
FROM session_fact GROUP BY epod, year(actual_date), month(actual_date)
""")

VEHICLE_SCORECARD_SQL = over_sessions(f"""
, s AS (SELECT epod, count(*) AS sessions, count(DISTINCT actual_date) AS active_days, avg(kwh) AS mean_kwh,
               count(*) FILTER (WHERE {T15_SQL} IN (0, 1)) AS on_time
        FROM session_fact GROUP BY epod)
, k AS (SELECT epod_name AS epod, sum(km) AS km FROM ({KM_LONG_SQL}) GROUP BY epod_name)
SELECT v.epod_name AS epod, coalesce(s.sessions, 0) AS sessions, coalesce(s.active_days, 0) AS active_days,
       s.mean_kwh, 100.0 * s.on_time / nullif(s.sessions, 0) AS sla_pct, coalesce(k.km, 0.0) AS km,
       coalesce(k.km, 0.0) / nullif(coalesce(s.sessions, 0), 0) AS km_per_session
FROM vehicles v LEFT JOIN s ON s.epod = v.epod_name LEFT JOIN k ON k.epod = v.epod_name
""")


def van_idle_days(sessions: DataFrame, vmode: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per van: first and last day with a customer session or a real self
    charge, active days, and idle days in between (no activity at all), to
    spot vans out of service. Self charges reach their van through the
    normalised plate."""
    vans = van_table(vehicles, cfg).withColumnRenamed("license_plate", "plate")
    charges = vmode.filter("real_charge").join(vans, "plate").select("epod", "actual_date")
    active = sessions.select("epod", "actual_date").unionByName(charges)
    days = active.groupBy("epod").agg(
        F.min("actual_date").alias("first_date"), F.max("actual_date").alias("last_date"),
        F.count_distinct("actual_date").alias("active_days"))
    span = F.datediff("last_date", "first_date") + 1
    return days.select("epod", "first_date", "last_date", "active_days", (span - F.col("active_days")).cast("bigint").alias("idle_days"))


VAN_IDLE_DAYS_SQL = over_sessions(f"""
, vm AS ({VMODE_FACT_SQL})
, a AS (SELECT epod, actual_date FROM session_fact
        UNION ALL SELECT v.epod_name, vm.actual_date FROM vm JOIN vehicles v ON v.license_plate = vm.plate
        WHERE vm.real_charge)
SELECT epod, min(actual_date) AS first_date, max(actual_date) AS last_date, count(DISTINCT actual_date) AS active_days,
       date_diff('day', min(actual_date), max(actual_date)) + 1 - count(DISTINCT actual_date) AS idle_days
FROM a GROUP BY epod
""")


VEHICLE_SHARE_SQL = over_sessions("""
, c AS (SELECT epod, count(*) AS sessions FROM session_fact GROUP BY epod)
SELECT epod, sessions, round_even(100.0 * sessions / sum(sessions) OVER (), 2) AS share_pct FROM c
""")
