"""Daily operations KPI table and its weekly and monthly roll-ups.

The daily table is built with one two-level aggregation: session rows are
first counted per (date, van) with every conditional count (the partial
aggregate also yields the busiest/quietest van of the day), self charges per
date; the two are unioned and summed per date. No join, and the only
scalar (the earliest date, for week numbers) is a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import best_and_worst, to_long
from fleetlens.plans.facts import VMODE_FACT_SQL
from fleetlens.plans.sqltext import T30_SQL, over_sessions

_METRICS = [
    "d_sessions", "v_sessions", "total", "subscriber", "adhoc", "delay", "t15", "t30", "on_time", "sla_pct",
    "best_epod_n", "worst_epod_n", "day", "night", "dv_ratio", "wall_unit", "cpo",
]
_SUMMED = ["d_sessions", "subscriber", "adhoc", "delay", "t15", "t30", "on_time", "day", "night",
           "v_sessions", "wall_unit", "cpo"]


def daily_metrics(cfg: FleetConfig = DEFAULT) -> list[str]:
    """Metric columns of the daily table, one per served city at the end."""
    return [*_METRICS, *[c.lower() for c in cfg.cities]]


DAILY_METRICS = daily_metrics()


def _session_counts(cfg: FleetConfig) -> list:
    flag = C.t30_flag("booked_ts", "reach_ts", cfg)
    day = C.is_daytime("actual_ts", cfg)
    return [
        F.count(F.lit(1)).alias("d_sessions"),
        F.count_if(F.col("subscription").isNotNull()).alias("subscriber"),
        F.count_if(F.col("subscription").isNull()).alias("adhoc"),
        F.count_if(flag == 2).alias("delay"),
        F.count_if(flag == 1).alias("t15"),
        F.count_if(flag == 3).alias("t30"),
        F.count_if(flag == 0).alias("on_time"),
        F.count_if(day).alias("day"),
        F.count_if(~day).alias("night"),
        *[F.count_if(F.col("city") == c).alias(c.lower()) for c in cfg.cities],
    ]


def daily_kpi(sessions: DataFrame, vmode: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One row per date with sessions or real self charges."""
    summed = [*_SUMMED, *[c.lower() for c in cfg.cities]]
    per_van = sessions.groupBy(F.col("actual_date").alias("date"), "epod").agg(*_session_counts(cfg))
    per_van = per_van.select("date", "epod", *[c for c in summed if c not in ("v_sessions", "wall_unit", "cpo")],
                             F.lit(0).cast("bigint").alias("v_sessions"), F.lit(0).cast("bigint").alias("wall_unit"),
                             F.lit(0).cast("bigint").alias("cpo"))
    real = vmode.filter("real_charge")
    v = real.groupBy(F.col("actual_date").alias("date")).agg(
        F.count(F.lit(1)).alias("v_sessions"),
        F.count_if(F.col("station_type") == "Wall Unit").alias("wall_unit"),
        F.count_if(F.col("station_type") == "CPO").alias("cpo"),
    )
    zeros = [F.lit(0).cast("bigint").alias(c) for c in summed if c not in ("v_sessions", "wall_unit", "cpo")]
    v = v.select("date", F.lit(None).cast("string").alias("epod"), *zeros, "v_sessions", "wall_unit", "cpo")
    both = per_van.unionByName(v)
    daily = both.groupBy("date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in summed],
        F.coalesce(F.max(F.when(F.col("epod").isNotNull(), F.col("d_sessions"))), F.lit(0)).cast("bigint").alias("best_epod_n"),
        F.coalesce(F.min(F.when(F.col("epod").isNotNull(), F.col("d_sessions"))), F.lit(0)).cast("bigint").alias("worst_epod_n"),
    )
    first_date = daily.select(F.min("date")).scalar()
    d = F.col("d_sessions")
    return daily.select(
        "date", "d_sessions", "v_sessions", (d + F.col("v_sessions")).alias("total"), "subscriber", "adhoc",
        "delay", "t15", "t30", "on_time",
        F.when(d == 0, F.lit(0.0)).otherwise(C.round_half_even((d - F.col("delay")) * 100.0 / d, 2)).alias("sla_pct"),
        "best_epod_n", "worst_epod_n", "day", "night",
        F.when(F.col("v_sessions") == 0, d.cast("double")).otherwise(
            C.round_half_even(d / F.col("v_sessions"), 2)).alias("dv_ratio"),
        "wall_unit", "cpo", *[c.lower() for c in cfg.cities],
        (F.floor(F.datediff("date", first_date) / 7) + 1).cast("int").alias("week_no"),
        C.month_name("date").alias("month"),
    )


def _rollup(daily: DataFrame, keys: list) -> DataFrame:
    d, v = F.col("d_sessions"), F.col("v_sessions")
    sums = ["d_sessions", "v_sessions", "total", "delay", "on_time", "t15", "t30"]
    out = daily.groupBy(*keys).agg(
        F.min("date").alias("start"), F.max("date").alias("end"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        C.round_half_even(F.avg("sla_pct"), 2).alias("sla_pct_mean_daily"),
    )
    return out.withColumn("sla_pct", C.round_half_even(F.try_divide((d - F.col("delay")) * 100.0, d), 2)).withColumn(
        "dv_ratio", C.round_half_even(F.try_divide(d.cast("double"), v), 2))


def _period_vans(sessions: DataFrame, keys: list, key_exprs: list) -> DataFrame:
    counts = sessions.groupBy(*key_exprs, "epod").agg(F.count(F.lit(1)).alias("n"))
    picked = best_and_worst(counts, "epod", "n", ("best", "worst"), keys)
    best = picked.filter(F.col("role") == "best").select(*keys, F.col("epod").alias("best_epod"), F.col("n").alias("best_n"))
    worst = picked.filter(F.col("role") == "worst").select(*keys, F.col("epod").alias("worst_epod"), F.col("n").alias("worst_n"))
    return best.join(worst, keys)


def weekly_kpi(daily: DataFrame, sessions: DataFrame, vmode: DataFrame | None = None) -> DataFrame:
    """Daily KPIs summed per week number, both SLA definitions (mean of daily
    SLA, and SLA of the summed counts) and the week's best and worst van."""
    w = _rollup(daily, ["week_no"])
    label = F.concat(F.date_format("start", "dd MMM"), F.lit(" - "), F.date_format("end", "dd MMM"))
    first_date = daily.select(F.min("date")).scalar()
    week_of = (F.floor(F.datediff("actual_date", first_date) / 7) + 1).cast("int").alias("week_no")
    vans = _period_vans(sessions, ["week_no"], [week_of])
    out = w.join(vans, "week_no", "left")
    return out.select(
        "week_no", F.col("start").alias("week_start"), F.col("end").alias("week_end"), label.alias("label"),
        "d_sessions", "v_sessions", "total", "delay", "on_time", "t15", "t30", "sla_pct_mean_daily", "sla_pct",
        "dv_ratio", "best_epod", "best_n", "worst_epod", "worst_n",
    )


def monthly_kpi(daily: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily KPIs summed per calendar month (years apart), with both SLA
    definitions and the month's best and worst van."""
    m = _rollup(daily.withColumn("year", F.year("date")).withColumn("month", F.month("date")), ["year", "month"])
    vans = _period_vans(sessions, ["year", "month"],
                        [F.year("actual_date").alias("year"), F.month("actual_date").alias("month")])
    out = m.join(vans, ["year", "month"], "left")
    return out.select(
        "year", "month", C.month_name("start").alias("month_name"),
        "d_sessions", "v_sessions", "total", "delay", "on_time", "t15", "t30", "sla_pct_mean_daily", "sla_pct",
        "dv_ratio", "best_epod", "best_n", "worst_epod", "worst_n",
    )


def daily_kpi_long(daily: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The daily table as (date, metric, value)."""
    return to_long(daily, ["date"], daily_metrics(cfg))


def city_daily_kpi(sessions: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Daily punctuality and subscriber counts per city."""
    flag = C.t30_flag("booked_ts", "reach_ts", cfg)
    out = sessions.groupBy("city", "actual_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(flag == 2).alias("delay"), F.count_if(flag == 1).alias("t15"),
        F.count_if(flag == 3).alias("t30"), F.count_if(flag == 0).alias("on_time"),
        F.count_if(F.col("subscription").isNotNull()).alias("subscriber"),
        F.count_if(F.col("subscription").isNull()).alias("adhoc"),
    )
    sla = C.round_half_even((F.col("sessions") - F.col("delay")) * 100.0 / F.col("sessions"), 2)
    return out.select("city", "actual_date", "sessions", "delay", "t15", "t30", "on_time", sla.alias("sla_pct"),
                      "subscriber", "adhoc")


def operational_day_sessions(sessions: DataFrame, vmode: DataFrame, cfg: FleetConfig = DEFAULT,
                             day_start_hour: int = 8) -> DataFrame:
    """Sessions and real self charges per operational day (a day that starts
    at ``day_start_hour``), sessions split into day and night."""
    day = C.is_daytime("actual_ts", cfg)
    s = sessions.select(C.operational_day("actual_ts", day_start_hour).alias("op_date"), F.lit(1).alias("d"),
                        F.lit(0).alias("v"), day.cast("int").alias("day"), (~day).cast("int").alias("night"))
    v = vmode.filter("real_charge").select(C.operational_day("actual_ts", day_start_hour).alias("op_date"),
                                           F.lit(0).alias("d"), F.lit(1).alias("v"), F.lit(0).alias("day"),
                                           F.lit(0).alias("night"))
    return s.unionByName(v).groupBy("op_date").agg(
        F.sum("d").cast("bigint").alias("d_sessions"), F.sum("v").cast("bigint").alias("v_sessions"),
        F.sum("day").cast("bigint").alias("day"), F.sum("night").cast("bigint").alias("night"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_DAILY_CTES = f"""
, vm AS ({VMODE_FACT_SQL})
, sd AS (SELECT actual_date AS date, count(*) AS d_sessions,
                count(*) FILTER (WHERE subscription IS NOT NULL) AS subscriber,
                count(*) FILTER (WHERE subscription IS NULL) AS adhoc,
                count(*) FILTER (WHERE {T30_SQL} = 2) AS delay, count(*) FILTER (WHERE {T30_SQL} = 1) AS t15,
                count(*) FILTER (WHERE {T30_SQL} = 3) AS t30, count(*) FILTER (WHERE {T30_SQL} = 0) AS on_time,
                count(*) FILTER (WHERE hour(actual_ts) BETWEEN 8 AND 19) AS day,
                count(*) FILTER (WHERE NOT (hour(actual_ts) BETWEEN 8 AND 19)) AS night,
                count(*) FILTER (WHERE city = 'Gurugram') AS gurugram, count(*) FILTER (WHERE city = 'Noida') AS noida,
                count(*) FILTER (WHERE city = 'Delhi') AS delhi
         FROM session_fact GROUP BY actual_date)
, ev AS (SELECT actual_date AS date, epod, count(*) AS n FROM session_fact GROUP BY ALL)
, ex AS (SELECT date, max(n) AS best_epod_n, min(n) AS worst_epod_n FROM ev GROUP BY date)
, vd AS (SELECT actual_date AS date, count(*) AS v_sessions, count(*) FILTER (WHERE station_type = 'Wall Unit') AS wall_unit,
                count(*) FILTER (WHERE station_type = 'CPO') AS cpo FROM vm WHERE real_charge GROUP BY ALL)
, dates AS (SELECT date FROM sd UNION SELECT date FROM vd)
, daily AS (
    SELECT d.date, coalesce(sd.d_sessions, 0) AS d_sessions, coalesce(vd.v_sessions, 0) AS v_sessions,
           coalesce(sd.d_sessions, 0) + coalesce(vd.v_sessions, 0) AS total,
           coalesce(sd.subscriber, 0) AS subscriber, coalesce(sd.adhoc, 0) AS adhoc, coalesce(sd.delay, 0) AS delay,
           coalesce(sd.t15, 0) AS t15, coalesce(sd.t30, 0) AS t30, coalesce(sd.on_time, 0) AS on_time,
           CASE WHEN coalesce(sd.d_sessions, 0) = 0 THEN 0.0
                ELSE round_even(100.0 * (sd.d_sessions - sd.delay) / sd.d_sessions, 2) END AS sla_pct,
           coalesce(ex.best_epod_n, 0) AS best_epod_n, coalesce(ex.worst_epod_n, 0) AS worst_epod_n,
           coalesce(sd.day, 0) AS day, coalesce(sd.night, 0) AS night,
           CASE WHEN coalesce(vd.v_sessions, 0) = 0 THEN CAST(coalesce(sd.d_sessions, 0) AS DOUBLE)
                ELSE round_even(coalesce(sd.d_sessions, 0) / vd.v_sessions, 2) END AS dv_ratio,
           coalesce(vd.wall_unit, 0) AS wall_unit, coalesce(vd.cpo, 0) AS cpo,
           coalesce(sd.gurugram, 0) AS gurugram, coalesce(sd.noida, 0) AS noida, coalesce(sd.delhi, 0) AS delhi,
           CAST(floor(date_diff('day', (SELECT min(date) FROM dates), d.date) / 7) + 1 AS INTEGER) AS week_no,
           monthname(d.date) AS month
    FROM dates d LEFT JOIN sd ON sd.date = d.date LEFT JOIN ex ON ex.date = d.date LEFT JOIN vd ON vd.date = d.date
)
"""

DAILY_KPI_SQL = over_sessions(_DAILY_CTES + "SELECT * FROM daily")

WEEKLY_KPI_SQL = over_sessions(_DAILY_CTES + """
, dd AS (SELECT * FROM daily)
, sw AS (SELECT s.*, CAST(floor(date_diff('day', (SELECT min(date) FROM daily), s.actual_date) / 7) + 1 AS INTEGER) AS week_no
         FROM session_fact s)
, pv AS (SELECT week_no, epod, count(*) AS n FROM sw GROUP BY ALL)
, bw AS (SELECT week_no, epod AS best_epod, n AS best_n FROM pv
        QUALIFY row_number() OVER (PARTITION BY week_no ORDER BY n DESC, epod) = 1)
, ww AS (SELECT week_no, epod AS worst_epod, n AS worst_n FROM pv
        QUALIFY row_number() OVER (PARTITION BY week_no ORDER BY n ASC, epod) = 1)
, r AS (SELECT week_no, min(date) AS week_start, max(date) AS week_end, sum(d_sessions) AS d_sessions,
               sum(v_sessions) AS v_sessions, sum(total) AS total, sum(delay) AS delay, sum(on_time) AS on_time,
               sum(t15) AS t15, sum(t30) AS t30, round_even(avg(sla_pct), 2) AS sla_pct_mean_daily
        FROM dd GROUP BY week_no)
SELECT r.week_no, week_start, week_end, strftime(week_start, '%d %b') || ' - ' || strftime(week_end, '%d %b') AS label,
       d_sessions, v_sessions, total, delay, on_time, t15, t30, sla_pct_mean_daily,
       round_even(100.0 * (d_sessions - delay) / nullif(d_sessions, 0), 2) AS sla_pct,
       round_even(d_sessions / nullif(v_sessions, 0), 2) AS dv_ratio, best_epod, best_n, worst_epod, worst_n
FROM r LEFT JOIN bw USING (week_no) LEFT JOIN ww USING (week_no)
""")

MONTHLY_KPI_SQL = over_sessions(_DAILY_CTES + """
, dd AS (SELECT * EXCLUDE (month), CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM daily)
, pv AS (SELECT CAST(year(actual_date) AS INTEGER) AS year, CAST(month(actual_date) AS INTEGER) AS month, epod,
                count(*) AS n FROM session_fact GROUP BY ALL)
, bm AS (SELECT year, month, epod AS best_epod, n AS best_n FROM pv
        QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY n DESC, epod) = 1)
, wm AS (SELECT year, month, epod AS worst_epod, n AS worst_n FROM pv
        QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY n ASC, epod) = 1)
, r AS (SELECT year, month, monthname(min(date)) AS month_name, sum(d_sessions) AS d_sessions,
               sum(v_sessions) AS v_sessions, sum(total) AS total, sum(delay) AS delay, sum(on_time) AS on_time,
               sum(t15) AS t15, sum(t30) AS t30, round_even(avg(sla_pct), 2) AS sla_pct_mean_daily
        FROM dd GROUP BY year, month)
SELECT r.year, r.month, month_name, d_sessions, v_sessions, total, delay, on_time, t15, t30, sla_pct_mean_daily,
       round_even(100.0 * (d_sessions - delay) / nullif(d_sessions, 0), 2) AS sla_pct,
       round_even(d_sessions / nullif(v_sessions, 0), 2) AS dv_ratio, best_epod, best_n, worst_epod, worst_n
FROM r LEFT JOIN bm USING (year, month) LEFT JOIN wm USING (year, month)
""")

DAILY_KPI_LONG_SQL = over_sessions(_DAILY_CTES + """
UNPIVOT (SELECT date, """ + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in DAILY_METRICS) + """ FROM daily)
ON """ + ", ".join(DAILY_METRICS) + """ INTO NAME metric VALUE value
""")

CITY_DAILY_KPI_SQL = over_sessions(f"""
, c AS (SELECT city, actual_date, count(*) AS sessions, count(*) FILTER (WHERE {T30_SQL} = 2) AS delay,
               count(*) FILTER (WHERE {T30_SQL} = 1) AS t15, count(*) FILTER (WHERE {T30_SQL} = 3) AS t30,
               count(*) FILTER (WHERE {T30_SQL} = 0) AS on_time,
               count(*) FILTER (WHERE subscription IS NOT NULL) AS subscriber,
               count(*) FILTER (WHERE subscription IS NULL) AS adhoc
        FROM session_fact GROUP BY ALL)
SELECT city, actual_date, sessions, delay, t15, t30, on_time,
       round_even(100.0 * (sessions - delay) / sessions, 2) AS sla_pct, subscriber, adhoc FROM c
""")

OPERATIONAL_DAY_SESSIONS_SQL = over_sessions(f"""
, vm AS ({VMODE_FACT_SQL})
, u AS (SELECT CAST(actual_ts - INTERVAL 8 HOUR AS DATE) AS op_date, 1 AS d, 0 AS v,
               CASE WHEN hour(actual_ts) BETWEEN 8 AND 19 THEN 1 ELSE 0 END AS day,
               CASE WHEN hour(actual_ts) BETWEEN 8 AND 19 THEN 0 ELSE 1 END AS night FROM session_fact
        UNION ALL
        SELECT CAST(actual_ts - INTERVAL 8 HOUR AS DATE), 0, 1, 0, 0 FROM vm WHERE real_charge)
SELECT op_date, sum(d) AS d_sessions, sum(v) AS v_sessions, sum(day) AS day, sum(night) AS night FROM u GROUP BY op_date
""")
