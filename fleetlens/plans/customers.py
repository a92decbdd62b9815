"""Customer-side reports: subscription mix, energy per plan, map points and
per-customer activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import best_and_worst, share_within, sorted_distinct
from fleetlens.plans.sqltext import T15_SQL, over_sessions


WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _subscribed(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("subscription").isNotNull()).withColumn("type", C.sub_type("subscription"))


def subscription_mix(sessions: DataFrame, by_city: bool = False) -> DataFrame:
    """Share of subscribed sessions per plan type (ad-hoc sessions excluded)."""
    keys = ["city"] if by_city else []
    counts = _subscribed(sessions).groupBy(*keys, "type").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, "n", keys).select(*keys, "type", "n", "pct")


def subscription_by_weekday(sessions: DataFrame) -> DataFrame:
    """(weekday, type) counts with the type's share of the weekday."""
    s = _subscribed(sessions).withColumn("dow", C.dow("actual_date"))
    counts = s.groupBy("dow", "type").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, "n", ["dow"]).select("dow", C.day_name(
        F.date_add(F.lit("2024-01-01").cast("date"), F.col("dow") - 1)).alias("day"), "type", "n", "pct")


def subscription_by_weekday_wide(sessions: DataFrame) -> DataFrame:
    """Plan-type x weekday matrix of session counts, zeros filled. Plans are the
    rows, so there may be any number of them under any name."""
    dow = C.dow("actual_date")
    days = [F.count_if(dow == i).alias(day) for i, day in enumerate(WEEKDAYS, 1)]
    return _subscribed(sessions).groupBy("type").agg(*days).orderBy("type")


def subscription_kwh(sessions: DataFrame, by_city: bool = False) -> DataFrame:
    """Mean energy per session for each plan type (1 place)."""
    keys = ["city"] if by_city else []
    s = _subscribed(sessions).filter(F.col("kwh").isNotNull())
    return s.groupBy(*keys, "type").agg(
        F.count(F.lit(1)).alias("sessions"), C.round_half_even(F.avg("kwh"), 1).alias("mean_kwh"))


def geo_type_extremes(sessions: DataFrame) -> DataFrame:
    """Most and least common plan type (ties to the first type name)."""
    counts = _subscribed(sessions).groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return best_and_worst(counts, "type", "n", ("most", "least")).select("role", "type", "n")


def geo_points(sessions: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One map point per (customer, type, location rounded to 5 places):
    session count plus van, operator and flag of the earliest session there.
    NULLs group together like any other value."""
    s = sessions.select(
        "customer", C.sub_type("subscription").alias("type"),
        C.round_half_even("lat", 5).alias("lat5"), C.round_half_even("lon", 5).alias("lon5"),
        "export_row", "epod", "operator_uid", C.t15_flag("booked_ts", "reach_ts", cfg).alias("t15"),
    )
    keys = ["customer", "type", "lat5", "lon5"]
    first = F.min(F.struct("export_row", "epod", "operator_uid", "t15")).alias("first")
    return s.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"), first).select(
        *keys, "sessions", "first.epod", "first.operator_uid", "first.t15")


def geo_centre(sessions: DataFrame) -> DataFrame:
    """Mean latitude and longitude, for centring a map."""
    return sessions.agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("points"),
    )


def customer_summary(sessions: DataFrame) -> DataFrame:
    """Per customer id: name of the earliest session, sessions, active days,
    first/last date, cancellations, mean energy and cities served."""
    return sessions.groupBy("customer_uid").agg(
        F.min(F.struct("export_row", "customer")).getField("customer").alias("customer"),
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("actual_date").alias("active_days"),
        F.min("actual_date").alias("first_date"), F.max("actual_date").alias("last_date"),
        F.count_if(F.coalesce(F.col("canceled"), F.lit(False))).alias("canceled"),
        F.avg("kwh").alias("mean_kwh"), sorted_distinct("city").alias("cities"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_SUB = ", s AS (SELECT *, replace(subscription, '-', '') AS type FROM session_fact WHERE subscription IS NOT NULL)\n"

SUBSCRIPTION_MIX_SQL = over_sessions(_SUB + """
, c AS (SELECT type, count(*) AS n FROM s GROUP BY type)
SELECT type, n, round_even(100.0 * n / sum(n) OVER (), 2) AS pct FROM c
""")

SUBSCRIPTION_MIX_BY_CITY_SQL = over_sessions(_SUB + """
, c AS (SELECT city, type, count(*) AS n FROM s GROUP BY city, type)
SELECT city, type, n, round_even(100.0 * n / sum(n) OVER (PARTITION BY city), 2) AS pct FROM c
""")

SUBSCRIPTION_BY_WEEKDAY_SQL = over_sessions(_SUB + """
, c AS (SELECT CAST(isodow(actual_date) AS INTEGER) AS dow, dayname(min(actual_date)) AS day, type, count(*) AS n
        FROM s GROUP BY isodow(actual_date), type)
SELECT dow, day, type, n, round_even(100.0 * n / sum(n) OVER (PARTITION BY dow), 2) AS pct FROM c
""")

SUBSCRIPTION_KWH_SQL = over_sessions(_SUB + """
SELECT type, count(*) AS sessions, round_even(avg(kwh), 1) AS mean_kwh FROM s WHERE kwh IS NOT NULL GROUP BY type
""")

SUBSCRIPTION_KWH_BY_CITY_SQL = over_sessions(_SUB + """
SELECT city, type, count(*) AS sessions, round_even(avg(kwh), 1) AS mean_kwh
FROM s WHERE kwh IS NOT NULL GROUP BY city, type
""")

GEO_TYPE_EXTREMES_SQL = over_sessions(_SUB + """
, c AS (SELECT type, count(*) AS n FROM s GROUP BY type)
SELECT 'most' AS role, type, n FROM (SELECT * FROM c ORDER BY n DESC, type LIMIT 1)
UNION ALL
SELECT 'least', type, n FROM (SELECT * FROM c ORDER BY n ASC, type LIMIT 1)
""")

GEO_POINTS_SQL = over_sessions(f"""
, g AS (SELECT customer, replace(subscription, '-', '') AS type, round_even(lat, 5) AS lat5, round_even(lon, 5) AS lon5,
               export_row, epod, operator_uid, {T15_SQL} AS t15 FROM session_fact)
SELECT customer, type, lat5, lon5, count(*) AS sessions, arg_min(epod, export_row) AS epod,
       arg_min(operator_uid, export_row) AS operator_uid, arg_min(t15, export_row) AS t15
FROM g GROUP BY customer, type, lat5, lon5
""")

GEO_CENTRE_SQL = over_sessions("""
SELECT avg(lat) AS lat, avg(lon) AS lon, count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS points
FROM session_fact
""")

CUSTOMER_SUMMARY_SQL = over_sessions("""
SELECT customer_uid, arg_min_null(customer, export_row) AS customer, count(*) AS sessions,
       count(DISTINCT actual_date) AS active_days, min(actual_date) AS first_date, max(actual_date) AS last_date,
       count(*) FILTER (WHERE canceled) AS canceled, avg(kwh) AS mean_kwh, list_sort(list(DISTINCT city)) AS cities
FROM session_fact GROUP BY customer_uid
""")


def customer_retention(sessions: DataFrame) -> DataFrame:
    """Per city and month: customers and subscribers, and how many of them have a
    session (a subscribed one) in the next month in any city. For the last month of
    the data this isn't known, and the columns on returns are NULL."""
    month = F.trunc("actual_date", "month").alias("month")
    subscribed = F.max(F.col("subscription").isNotNull())
    in_city = sessions.filter(F.col("customer_uid").isNotNull()).groupBy("customer_uid", "city", month).agg(subscribed.alias("subscribed"))
    came = in_city.groupBy("customer_uid", F.add_months("month", -1).alias("month")).agg(F.max("subscribed").alias("subscribed_next"))
    counts = in_city.join(came, ["customer_uid", "month"], "left").groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("subscribed_next").alias("returned"),
        F.count_if("subscribed").alias("subscribers"),
        F.count_if(F.col("subscribed") & F.col("subscribed_next")).alias("subscribers_returned"),
    )
    known = F.col("month") < F.max("month").over(Window.partitionBy())

    def pct(part: str, whole: str) -> Column:
        return F.when(known, F.try_divide(F.col(part) * 100.0, F.col(whole))).alias(f"{part}_pct")

    return counts.select(
        "city", F.year("month").alias("year"), F.month("month").alias("month"),
        "customers", F.when(known, F.col("returned")).alias("returned"), pct("returned", "customers"),
        "subscribers", F.when(known, F.col("subscribers_returned")).alias("subscribers_returned"), pct("subscribers_returned", "subscribers"),
    )
