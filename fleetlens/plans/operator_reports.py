"""Operator (driver) reports: sessions per city, working days, combined
customer-charge / self-charge statistics with a Total row, shift hours,
station usage and a per-day activity table.

Operators are keyed by id; the display name comes from ``operator_names``
(first spelling in the export) through a join on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import to_long
from fleetlens.plans.facts import VMODE_FACT_SQL
from fleetlens.plans.sqltext import T15_SQL, over_sessions, parse_ts_sql

STAT_METRICS = [
    "total_sessions", "d_days", "avg_sessions", "delays", "v_sessions", "v_days", "displayed_v",
    "unique_shifts", "shift_hours", "avg_shift_hours",
]


def _named(df: DataFrame, names: DataFrame) -> DataFrame:
    return df.join(names.select("operator_uid", "operator"), "operator_uid", "left")


def operator_city_matrix(sessions: DataFrame, names: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Sessions per operator in each served city, zeros filled."""
    per_city = [F.count_if(F.col("city") == c).alias(c.lower()) for c in cfg.cities]
    m = sessions.groupBy("operator_uid").agg(*per_city)
    total = sum((F.col(c.lower()) for c in cfg.cities), F.lit(0))
    m = m.withColumn("total", total.cast("bigint"))
    return _named(m, names).select("operator_uid", "operator", *[c.lower() for c in cfg.cities], "total")


def operator_days(sessions: DataFrame, names: DataFrame) -> DataFrame:
    """Sessions and distinct working days per operator."""
    d = sessions.groupBy("operator_uid").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("actual_date").alias("working_days"))
    return _named(d, names).select("operator_uid", "operator", "sessions", "working_days")


def operator_avg_by_city(sessions: DataFrame, names: DataFrame) -> DataFrame:
    """Sessions per working day per (city, operator); working days are
    counted over all cities on purpose."""
    per_city = sessions.groupBy("city", "operator_uid").agg(F.count(F.lit(1)).alias("city_sessions"))
    days = sessions.groupBy("operator_uid").agg(F.count_distinct("actual_date").alias("working_days"))
    out = per_city.join(days, "operator_uid", "inner")
    out = out.withColumn("avg_per_day", C.round_half_even(F.col("city_sessions") / F.col("working_days"), 0))
    return _named(out, names).select("city", "operator_uid", "operator", "city_sessions", "working_days", "avg_per_day")


def operator_stats(sessions: DataFrame, vmode: DataFrame, shifts: DataFrame, names: DataFrame,
                   cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per-operator customer-charge and self-charge statistics, zero-filled
    across both modes, with shift hours from distinct shifts."""
    t15 = C.t15_flag("booked_ts", "reach_ts", cfg)
    d = sessions.groupBy("operator_uid").agg(
        F.count(F.lit(1)).alias("total_sessions"), F.count_distinct("actual_date").alias("d_days"),
        F.count_if(t15 == 2).alias("delays"),
    )
    v = vmode.groupBy("operator_uid").agg(
        F.count_if("real_charge").alias("v_sessions"),
        F.count_distinct(F.when(F.col("real_charge"), F.col("actual_date"))).alias("v_days"),
        F.count(F.lit(1)).alias("displayed_v"),
    )
    hours = shifts.groupBy("operator_uid").agg(F.sum("shift_hours").alias("shift_hours"))
    both = d.join(v, "operator_uid", "full").join(hours, "operator_uid", "left")
    counts = ["total_sessions", "d_days", "delays", "v_sessions", "v_days", "displayed_v"]
    both = both.na.fill(0, subset=counts).withColumn("shift_hours", F.coalesce(F.col("shift_hours"), F.lit(0.0)))
    both = both.withColumn("unique_shifts", F.greatest("d_days", "v_days"))
    both = both.withColumn("avg_sessions", F.try_divide(F.col("total_sessions").cast("double"), F.col("d_days")))
    both = both.withColumn("avg_shift_hours", F.try_divide(F.col("shift_hours"), F.col("unique_shifts")))
    return _named(both, names).select("operator_uid", "operator", *STAT_METRICS)


def operator_stats_total(stats: DataFrame) -> DataFrame:
    """The Total row: sums, except the day counts (largest operator value),
    the mean of operator session averages, and hours over summed shifts."""
    return stats.agg(
        F.sum("total_sessions").alias("total_sessions"), F.max("d_days").alias("d_days"),
        F.avg("avg_sessions").alias("avg_sessions"), F.sum("delays").alias("delays"),
        F.sum("v_sessions").alias("v_sessions"), F.max("v_days").alias("v_days"),
        F.sum("displayed_v").alias("displayed_v"), F.sum("unique_shifts").alias("unique_shifts"),
        F.sum("shift_hours").alias("shift_hours"),
    ).withColumn("avg_shift_hours", F.try_divide(F.col("shift_hours"), F.col("unique_shifts"))).select(*STAT_METRICS)


def operator_stats_long(stats: DataFrame, total: DataFrame) -> DataFrame:
    """Operator statistics and the Total row as (operator_uid, metric, value)."""
    rows = stats.select("operator_uid", *STAT_METRICS).unionByName(
        total.select(F.lit("Total").alias("operator_uid"), *STAT_METRICS))
    return to_long(rows, ["operator_uid"], STAT_METRICS)


def shift_hours_by_operator(shifts: DataFrame) -> DataFrame:
    """Shifts and hours per operator and date, plus the operator total."""
    per_day = shifts.groupBy("operator_uid", "actual_date").agg(
        F.count(F.lit(1)).alias("shifts"), F.sum("shift_hours").alias("hours"))
    return per_day.withColumn("total_hours", F.sum("hours").over(Window.partitionBy("operator_uid")))


def station_usage(vmode: DataFrame) -> DataFrame:
    """Self charges per station: all, real (>= 15 min), mean minutes, vans."""
    return vmode.groupBy("station").agg(
        F.min("station_type").alias("station_type"),
        F.count(F.lit(1)).alias("charges"), F.count_if("real_charge").alias("real_charges"),
        F.avg("self_charge_min").alias("mean_min"), F.count_distinct("plate").alias("vans"),
    )


def operator_daily(sessions: DataFrame, vmode: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per operator and day: sessions, late arrivals, real self charges. One
    aggregation over the union of both activity kinds: no join."""
    s = sessions.select(
        "operator_uid", "actual_date", F.lit(1).alias("s"),
        (C.t15_flag("booked_ts", "reach_ts", cfg) == 2).cast("int").alias("late"), F.lit(0).alias("v"))
    v = vmode.filter("real_charge").select(
        "operator_uid", "actual_date", F.lit(0).alias("s"), F.lit(0).alias("late"), F.lit(1).alias("v"))
    return s.unionByName(v).groupBy("operator_uid", "actual_date").agg(
        F.sum("s").cast("bigint").alias("sessions"), F.sum("late").cast("bigint").alias("late"),
        F.sum("v").cast("bigint").alias("v_sessions"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_NAMES = """
, names AS (SELECT driverUid AS operator_uid, arg_min_null(driverFirstName || ' ' || driverLastName, exportRow) AS operator
            FROM driver_shifts GROUP BY driverUid)
"""

OPERATOR_CITY_MATRIX_SQL = over_sessions(_NAMES + """
, m AS (SELECT operator_uid, count(*) FILTER (WHERE city = 'Gurugram') AS gurugram,
               count(*) FILTER (WHERE city = 'Noida') AS noida, count(*) FILTER (WHERE city = 'Delhi') AS delhi
        FROM session_fact GROUP BY operator_uid)
SELECT m.operator_uid, n.operator, gurugram, noida, delhi, gurugram + noida + delhi AS total
FROM m LEFT JOIN names n USING (operator_uid)
""")

OPERATOR_DAYS_SQL = over_sessions(_NAMES + """
, d AS (SELECT operator_uid, count(*) AS sessions, count(DISTINCT actual_date) AS working_days
        FROM session_fact GROUP BY operator_uid)
SELECT d.operator_uid, n.operator, sessions, working_days FROM d LEFT JOIN names n USING (operator_uid)
""")

OPERATOR_AVG_BY_CITY_SQL = over_sessions(_NAMES + """
, c AS (SELECT city, operator_uid, count(*) AS city_sessions FROM session_fact GROUP BY ALL)
, d AS (SELECT operator_uid, count(DISTINCT actual_date) AS working_days FROM session_fact GROUP BY ALL)
SELECT c.city, c.operator_uid, n.operator, c.city_sessions, d.working_days,
       round_even(c.city_sessions / d.working_days, 0) AS avg_per_day
FROM c JOIN d USING (operator_uid) LEFT JOIN names n USING (operator_uid)
""")


def _vmode_sql() -> str:
    return VMODE_FACT_SQL


def _shift_fact_sql() -> str:
    return f"""
, vm AS ({_vmode_sql()})
, seen AS (SELECT shift_uid, export_row, operator_uid, actual_date, 0 AS src FROM session_fact
           UNION ALL SELECT shift_uid, export_row, operator_uid, actual_date, 1 FROM vm)
, first_rows AS (SELECT shiftUid AS shift_uid, arg_min_null(shiftStartedAt, exportRow) AS started,
                        arg_min_null(shiftEndedAt, exportRow) AS ended
                 FROM driver_shifts GROUP BY shiftUid)
, shift_fact AS (
    SELECT s.shift_uid, arg_min(s.operator_uid, s.export_row) AS operator_uid,
           coalesce(min(s.actual_date) FILTER (WHERE s.src = 0), min(s.actual_date) FILTER (WHERE s.src = 1)) AS actual_date,
           any_value(epoch_us({parse_ts_sql('f.ended')}) - epoch_us({parse_ts_sql('f.started')})) / 3.6e9 AS shift_hours
    FROM seen s LEFT JOIN first_rows f ON f.shift_uid = s.shift_uid
    GROUP BY s.shift_uid
)
"""


def _shift_fact_query_sql() -> str:
    return over_sessions(_shift_fact_sql() + "SELECT * FROM shift_fact")


def _operator_stats_sql() -> str:
    return over_sessions(_shift_fact_sql() + _NAMES + f"""
, d AS (SELECT operator_uid, count(*) AS total_sessions, count(DISTINCT actual_date) AS d_days,
               count(*) FILTER (WHERE {T15_SQL} = 2) AS delays FROM session_fact GROUP BY ALL)
, v AS (SELECT operator_uid, count(*) FILTER (WHERE real_charge) AS v_sessions,
               count(DISTINCT actual_date) FILTER (WHERE real_charge) AS v_days, count(*) AS displayed_v
        FROM vm GROUP BY ALL)
, h AS (SELECT operator_uid, sum(shift_hours) AS shift_hours FROM shift_fact GROUP BY ALL)
, ops AS (SELECT operator_uid FROM d UNION SELECT operator_uid FROM v)
, stats AS (
    SELECT o.operator_uid, n.operator, coalesce(d.total_sessions, 0) AS total_sessions, coalesce(d.d_days, 0) AS d_days,
           coalesce(d.total_sessions, 0) / nullif(coalesce(d.d_days, 0), 0) AS avg_sessions,
           coalesce(d.delays, 0) AS delays, coalesce(v.v_sessions, 0) AS v_sessions, coalesce(v.v_days, 0) AS v_days,
           coalesce(v.displayed_v, 0) AS displayed_v,
           greatest(coalesce(d.d_days, 0), coalesce(v.v_days, 0)) AS unique_shifts,
           coalesce(h.shift_hours, 0.0) AS shift_hours,
           coalesce(h.shift_hours, 0.0) / nullif(greatest(coalesce(d.d_days, 0), coalesce(v.v_days, 0)), 0) AS avg_shift_hours
    FROM ops o LEFT JOIN d USING (operator_uid) LEFT JOIN v USING (operator_uid) LEFT JOIN h USING (operator_uid)
    LEFT JOIN names n USING (operator_uid)
)
""")


def _operator_stats_total_sql() -> str:
    return _operator_stats_sql() + """
SELECT sum(total_sessions) AS total_sessions, max(d_days) AS d_days, avg(avg_sessions) AS avg_sessions,
       sum(delays) AS delays, sum(v_sessions) AS v_sessions, max(v_days) AS v_days, sum(displayed_v) AS displayed_v,
       sum(unique_shifts) AS unique_shifts, sum(shift_hours) AS shift_hours,
       sum(shift_hours) / nullif(sum(unique_shifts), 0) AS avg_shift_hours
FROM stats
"""


def _shift_hours_by_operator_sql() -> str:
    return over_sessions(_shift_fact_sql() + """
, p AS (SELECT operator_uid, actual_date, count(*) AS shifts, sum(shift_hours) AS hours FROM shift_fact GROUP BY ALL)
SELECT operator_uid, actual_date, shifts, hours, sum(hours) OVER (PARTITION BY operator_uid) AS total_hours FROM p
""")


def _station_usage_sql() -> str:
    return f"""
WITH vm AS ({_vmode_sql()})
SELECT station, min(station_type) AS station_type, count(*) AS charges, count(*) FILTER (WHERE real_charge) AS real_charges,
       avg(self_charge_min) AS mean_min, count(DISTINCT plate) AS vans
FROM vm GROUP BY station
"""


def _operator_daily_sql() -> str:
    return over_sessions(f"""
, vm AS ({_vmode_sql()})
, u AS (SELECT operator_uid, actual_date, 1 AS s, CASE WHEN {T15_SQL} = 2 THEN 1 ELSE 0 END AS late, 0 AS v FROM session_fact
        UNION ALL SELECT operator_uid, actual_date, 0, 0, 1 FROM vm WHERE real_charge)
SELECT operator_uid, actual_date, sum(s) AS sessions, sum(late) AS late, sum(v) AS v_sessions FROM u GROUP BY ALL
""")


SHIFT_FACT_SQL = _shift_fact_query_sql()
OPERATOR_STATS_SQL = _operator_stats_sql() + "SELECT * FROM stats"
OPERATOR_STATS_TOTAL_SQL = _operator_stats_total_sql()
SHIFT_HOURS_BY_OPERATOR_SQL = _shift_hours_by_operator_sql()
STATION_USAGE_SQL = _station_usage_sql()
OPERATOR_DAILY_SQL = _operator_daily_sql()


def operator_handover_gaps(shifts: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per shift: distinct activity times (booked time of customer charges,
    start of self charges), first and last, and the longest gap between
    consecutive activities in minutes (NULL with fewer than two), to find
    idle time inside shifts. The window is partitioned by shift, so it only
    ever holds one shift's distinct activity times."""
    is_v = F.col("donorVMode") == cfg.v_mode_flag
    ts = F.when(is_v, C.parse_local_ts("selfChargeStart")).otherwise(C.parse_local_ts("bookingFromTime"))
    acts = shifts.select(F.col("shiftUid").alias("shift_uid"), "exportRow", "driverUid", ts.alias("ts")).filter(
        F.col("ts").isNotNull())
    times = acts.select("shift_uid", "ts").distinct()
    prev = F.lag("ts").over(Window.partitionBy("shift_uid").orderBy("ts"))
    gaps = times.withColumn("gap_min", F.timestamp_diff("SECOND", prev, F.col("ts")) / 60.0)
    per_shift = gaps.groupBy("shift_uid").agg(
        F.count(F.lit(1)).alias("activities"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max("gap_min").alias("longest_gap_min"))
    owner = acts.groupBy("shift_uid").agg(
        F.min(F.struct("exportRow", "driverUid")).getField("driverUid").alias("operator_uid"))
    return per_shift.join(owner, "shift_uid").select(
        "shift_uid", "operator_uid", "activities", "first_ts", "last_ts", "longest_gap_min")


OPERATOR_HANDOVER_GAPS_SQL = f"""
WITH a AS (
    SELECT shiftUid AS shift_uid, exportRow, driverUid,
           CASE WHEN donorVMode = 'TRUE' THEN {parse_ts_sql("selfChargeStart")}
                ELSE {parse_ts_sql("bookingFromTime")} END AS ts
    FROM driver_shifts
), t AS (SELECT DISTINCT shift_uid, ts FROM a WHERE ts IS NOT NULL),
g AS (SELECT shift_uid, ts, date_diff('second', lag(ts) OVER (PARTITION BY shift_uid ORDER BY ts), ts) / 60.0 AS gap_min
      FROM t)
SELECT g.shift_uid, o.operator_uid, count(*) AS activities, min(ts) AS first_ts, max(ts) AS last_ts,
       max(gap_min) AS longest_gap_min
FROM g JOIN (SELECT shift_uid, arg_min(driverUid, exportRow) AS operator_uid FROM a WHERE ts IS NOT NULL GROUP BY shift_uid) o
  ON o.shift_uid = g.shift_uid
GROUP BY g.shift_uid, o.operator_uid
"""


def station_wait_profile(vmode: DataFrame) -> DataFrame:
    """Self charges per station and hour of day: charges, real charges and
    mean minutes, to plan wall-unit capacity."""
    return vmode.groupBy("station", F.hour("actual_ts").alias("hour")).agg(
        F.min("station_type").alias("station_type"), F.count(F.lit(1)).alias("charges"),
        F.count_if("real_charge").alias("real_charges"), F.avg("self_charge_min").alias("mean_min"))


STATION_WAIT_PROFILE_SQL = f"""
WITH vm AS ({VMODE_FACT_SQL})
SELECT station, hour(actual_ts) AS hour, min(station_type) AS station_type, count(*) AS charges,
       count(*) FILTER (WHERE real_charge) AS real_charges, avg(self_charge_min) AS mean_min
FROM vm GROUP BY station, hour(actual_ts)
"""
