"""Punctuality reports: was the van there at least 15 minutes before the
booked time, on time, or late?

All reports aggregate the session fact once, with conditional counts
(``count_if``) instead of pivots, so a flag that never occurs still gives a
zero column. Per-city variants add ``city`` to the grouping keys: one pass,
not a loop over cities. Shares and rankings run on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import best_and_worst, flag_counts, share_within, weekday_calendar, with_all_weekdays
from fleetlens.plans.sqltext import T15_SQL, over_sessions


def with_t15(sessions: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return sessions.withColumn("t15", C.t15_flag("booked_ts", "reach_ts", cfg))


def punctuality_overall(sessions: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One row: counts of early (>= 15 min), on-time and late sessions, shares
    and the on-time SLA (early + on time)."""
    t = with_t15(sessions, cfg)
    counts = t.agg(
        F.count_if(F.col("t15") == 1).alias("before"),
        F.count_if(F.col("t15") == 0).alias("on_time"),
        F.count_if(F.col("t15") == 2).alias("late"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        "before", "on_time", "late", "total",
        C.pct("before", "total").alias("before_pct"),
        C.pct("on_time", "total").alias("on_time_pct"),
        C.pct("late", "total").alias("late_pct"),
        C.pct(F.col("before") + F.col("on_time"), "total").alias("sla_pct"),
    )


def punctuality_by_city(sessions: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """(city, flag) counts with the flag's share of the city's sessions."""
    counts = with_t15(sessions, cfg).groupBy("city", "t15").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, "n", ["city"]).select("city", "t15", "n", "pct")


def city_best_worst(sessions: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """City with the most and with the fewest sessions reached >= 15 min early."""
    early = with_t15(sessions, cfg).filter(F.col("t15") == 1).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return best_and_worst(early, "city", "n").select("role", "city", "n")


def _flag_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*flag_counts("t15", (0, 1, 2)))


def _finish_flags(df: DataFrame) -> DataFrame:
    total = F.col("n0") + F.col("n1") + F.col("n2")
    return (
        df.withColumn("total", total)
        .withColumn("late_pct", C.pct("n2", "total"))
        .withColumn("sla_pct", C.pct(F.col("n0") + F.col("n1"), "total"))
    )


def punctuality_by_weekday(spark: SparkSession, sessions: DataFrame, cfg: FleetConfig = DEFAULT,
                           by_city: bool = False) -> DataFrame:
    """Flag counts per weekday of the session date; all seven weekdays
    appear (per city when ``by_city``), a weekday without sessions with zeros."""
    keys = ["city", "dow"] if by_city else ["dow"]
    t = with_t15(sessions, cfg).withColumn("dow", C.dow("actual_date"))
    counts = _flag_table(t, keys)
    cal = with_all_weekdays(counts.select("city").distinct()) if by_city else weekday_calendar(spark)
    full = cal.join(counts, keys, "left").na.fill(0, subset=["n0", "n1", "n2"])
    out = _finish_flags(full)
    return out.select(*(["city"] if by_city else []), "dow", "day", "n0", "n1", "n2", "total", "late_pct", "sla_pct")


def punctuality_by_hour(sessions: DataFrame, cfg: FleetConfig = DEFAULT, by_city: bool = False) -> DataFrame:
    """Flag counts per booked hour (observed hours only)."""
    keys = ["city", "hour"] if by_city else ["hour"]
    t = with_t15(sessions, cfg).filter(F.col("booked_ts").isNotNull()).withColumn("hour", F.hour("booked_ts"))
    out = _finish_flags(_flag_table(t, keys))
    return out.select(*keys, "n0", "n1", "n2", "total", "late_pct", "sla_pct")


def peak_weekday_hour(spark: SparkSession, sessions: DataFrame, cfg: FleetConfig = DEFAULT,
                      by_city: bool = False) -> DataFrame:
    """Busiest and quietest weekday and booked hour. Ties go to the earlier
    weekday or hour, so the tie key is the number, not the name."""
    keys = ["city"] if by_city else []
    wd = punctuality_by_weekday(spark, sessions, cfg, by_city).select(*keys, "dow", "day", F.col("total").alias("n"))
    hr = punctuality_by_hour(sessions, cfg, by_city).select(*keys, "hour", F.col("total").alias("n"))
    wd_pick = best_and_worst(wd.withColumn("label", F.struct("dow", "day")), "label", "n", ("busiest", "quietest"), keys)
    hr_pick = best_and_worst(hr, "hour", "n", ("busiest", "quietest"), keys)
    return wd_pick.select(*keys, F.lit("weekday").alias("kind"), "role", F.col("label.day").alias("value"), "n").unionByName(
        hr_pick.select(*keys, F.lit("hour").alias("kind"), "role", F.col("hour").cast("string").alias("value"), "n")
    )


def cancellations(sessions: DataFrame, by_city: bool = False) -> DataFrame:
    """Sessions, canceled sessions and canceled sessions with a penalty."""
    keys = ["city"] if by_city else []
    canceled = F.coalesce(F.col("canceled"), F.lit(False))
    return sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(canceled).alias("canceled"),
        F.count_if(canceled & (F.col("cancel_penalty") == 1)).alias("penalised"),
    )


def late_arrival_causes(sessions: DataFrame, bookings: DataFrame, vmode: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Late sessions by what the van did before on that day (a customer's
    charge, a self charge or nothing) and by the time between the end of that
    and the booked time, in steps of 30 minutes: shows whether self charges
    make vans late.

    Each van's day is read once in order of time, so a busy van is split by date."""
    ends = bookings.select(F.col("uid").alias("b_uid"), C.reach_ts("optChargeEndTime", cfg).alias("end")).dropDuplicates(["b_uid"])
    served = sessions.filter(F.col("reach_ts").isNotNull()).join(ends, F.col("booking_uid") == F.col("b_uid"), "left").select(
        "plate", F.col("reach_ts").alias("start"), "end", "booked_ts", F.lit(0).alias("self"), "export_row")
    seconds = F.round(F.col("self_charge_min") * 60).try_cast("decimal(18,6)")
    charged = vmode.filter(F.col("real_charge") & F.col("plate").isNotNull()).select(
        "plate", F.col("actual_ts").alias("start"), (F.col("actual_ts") + F.make_dt_interval(secs=seconds)).alias("end"),
        F.lit(None).cast("timestamp_ntz").alias("booked_ts"), F.lit(1).alias("self"), "export_row")
    midnight = F.to_date("start").cast("timestamp_ntz")
    before = Window.partitionBy("plate", F.to_date("start")).orderBy(
        F.timestamp_diff("MICROSECOND", midnight, F.col("start"))).rangeBetween(Window.unboundedPreceding, -1)
    activity = F.struct("start", "self", "export_row", "end")
    seen = served.unionByName(charged).withColumn("last", F.max(activity).over(before))
    steps = F.floor(F.timestamp_diff("MICROSECOND", F.col("last.end"), F.col("booked_ts")) / F.lit(1.8e9))
    previous = F.when(F.col("last").isNull(), "none").when(F.col("last.self") == 1, "self").otherwise("customer")
    counts = seen.filter((F.col("self") == 0) & F.col("booked_ts").isNotNull()).groupBy(
        previous.alias("previous"), (steps * 30).cast("bigint").alias("gap_from_min")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("booked_ts") < F.col("start")).alias("late"))
    return counts.withColumn("late_pct", F.col("late") * 100.0 / F.col("sessions"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_T = f", t AS (SELECT *, {T15_SQL} AS t15 FROM session_fact)\n"

PUNCTUALITY_OVERALL_SQL = over_sessions(_T + """
, c AS (SELECT count(*) FILTER (WHERE t15 = 1) AS before, count(*) FILTER (WHERE t15 = 0) AS on_time,
               count(*) FILTER (WHERE t15 = 2) AS late, count(*) AS total FROM t)
SELECT before, on_time, late, total,
       round_even(100.0 * before / nullif(total, 0), 2) AS before_pct,
       round_even(100.0 * on_time / nullif(total, 0), 2) AS on_time_pct,
       round_even(100.0 * late / nullif(total, 0), 2) AS late_pct,
       round_even(100.0 * (before + on_time) / nullif(total, 0), 2) AS sla_pct
FROM c
""")

PUNCTUALITY_BY_CITY_SQL = over_sessions(_T + """
, c AS (SELECT city, t15, count(*) AS n FROM t GROUP BY city, t15)
SELECT city, t15, n, round_even(100.0 * n / sum(n) OVER (PARTITION BY city), 2) AS pct FROM c
""")

CITY_BEST_WORST_SQL = over_sessions(_T + """
, c AS (SELECT city, count(*) AS n FROM t WHERE t15 = 1 GROUP BY city)
SELECT 'best' AS role, city, n FROM (SELECT * FROM c ORDER BY n DESC, city LIMIT 1)
UNION ALL
SELECT 'worst', city, n FROM (SELECT * FROM c ORDER BY n ASC, city LIMIT 1)
""")

_WEEKDAY_BODY = """
, days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                                 (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) d(dow, day))
, keys AS (SELECT {key_select} d.dow, d.day FROM days d {key_join})
, c AS (SELECT {key_cols} isodow(actual_date) AS dow, count(*) FILTER (WHERE t15 = 0) AS n0,
               count(*) FILTER (WHERE t15 = 1) AS n1, count(*) FILTER (WHERE t15 = 2) AS n2
        FROM t GROUP BY ALL)
, f AS (SELECT {key_out} k.dow, k.day, coalesce(c.n0, 0) AS n0, coalesce(c.n1, 0) AS n1, coalesce(c.n2, 0) AS n2
        FROM keys k LEFT JOIN c ON c.dow = k.dow {key_on})
SELECT {key_out2} dow, day, n0, n1, n2, n0 + n1 + n2 AS total,
       round_even(100.0 * n2 / nullif(n0 + n1 + n2, 0), 2) AS late_pct,
       round_even(100.0 * (n0 + n1) / nullif(n0 + n1 + n2, 0), 2) AS sla_pct
FROM f
"""

PUNCTUALITY_BY_WEEKDAY_SQL = over_sessions(_T + _WEEKDAY_BODY.format(
    key_select="", key_join="", key_cols="", key_out="", key_on="", key_out2=""))

PUNCTUALITY_BY_WEEKDAY_CITY_SQL = over_sessions(_T + _WEEKDAY_BODY.format(
    key_select="cs.city,", key_join="CROSS JOIN (SELECT DISTINCT city FROM t) cs", key_cols="city,",
    key_out="k.city,", key_on="AND c.city = k.city", key_out2="city,"))

_HOUR_BODY = """
, c AS (SELECT {keys} hour(booked_ts) AS hour, count(*) FILTER (WHERE t15 = 0) AS n0,
               count(*) FILTER (WHERE t15 = 1) AS n1, count(*) FILTER (WHERE t15 = 2) AS n2
        FROM t WHERE booked_ts IS NOT NULL GROUP BY ALL)
SELECT {keys} hour, n0, n1, n2, n0 + n1 + n2 AS total,
       round_even(100.0 * n2 / (n0 + n1 + n2), 2) AS late_pct,
       round_even(100.0 * (n0 + n1) / (n0 + n1 + n2), 2) AS sla_pct
FROM c
"""

PUNCTUALITY_BY_HOUR_SQL = over_sessions(_T + _HOUR_BODY.format(keys=""))
PUNCTUALITY_BY_HOUR_CITY_SQL = over_sessions(_T + _HOUR_BODY.format(keys="city,"))

CANCELLATIONS_SQL = over_sessions("""
SELECT count(*) AS sessions, count(*) FILTER (WHERE canceled) AS canceled,
       count(*) FILTER (WHERE canceled AND cancel_penalty = 1) AS penalised
FROM session_fact
""")

CANCELLATIONS_BY_CITY_SQL = over_sessions("""
SELECT city, count(*) AS sessions, count(*) FILTER (WHERE canceled) AS canceled,
       count(*) FILTER (WHERE canceled AND cancel_penalty = 1) AS penalised
FROM session_fact GROUP BY city
""")


def arrival_lead_distribution(sessions: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """How early or late vans arrive: sessions per city and lead-time bucket
    (booked time minus arrival, in ``bucket_minutes`` steps; negative =
    late), with the bucket's share of the city's timed sessions. Used to tune
    the 15/30-minute punctuality thresholds."""
    lead_s = F.timestamp_diff("SECOND", F.col("reach_ts"), F.col("booked_ts"))
    step = bucket_minutes * 60
    timed = sessions.filter(F.col("booked_ts").isNotNull() & F.col("reach_ts").isNotNull())
    counts = timed.groupBy("city", (F.floor(lead_s / step) * bucket_minutes).cast("int").alias("lead_bucket_min")).agg(
        F.count(F.lit(1)).alias("sessions"))
    return share_within(counts, "sessions", ["city"]).select("city", "lead_bucket_min", "sessions", "pct")


ARRIVAL_LEAD_DISTRIBUTION_SQL = over_sessions("""
, c AS (SELECT city, CAST(floor(date_diff('second', reach_ts, booked_ts) / 300) * 5 AS INTEGER) AS lead_bucket_min,
               count(*) AS sessions
        FROM session_fact WHERE booked_ts IS NOT NULL AND reach_ts IS NOT NULL GROUP BY ALL)
SELECT city, lead_bucket_min, sessions, round_even(100.0 * sessions / sum(sessions) OVER (PARTITION BY city), 2) AS pct
FROM c
""")
