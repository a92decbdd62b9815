"""Booking-level jobs: the source request window and approximate counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def charged_between(bookings: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Bookings (uid, created, chargedAt) charged from ``lo`` 00:00 to the end of ``hi``."""
    if lo > hi:
        raise ValueError(f"empty date range: {lo} > {hi}")
    start = F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    charged = bookings.select("uid", "created", "chargedAt").filter((F.col("chargedAt") >= start) & (F.col("chargedAt") < end))
    return charged.dropDuplicates(["uid"])


def newest_bookings(window: DataFrame, limit: int = 300_000) -> DataFrame:
    """The ``limit`` bookings created last, newest first, ties to the larger uid.

    Counts by day, then by second of the day on which the limit is reached, find the second
    at which to stop. Only the bookings of that second are ranked in one task; the rest is
    sorted by all. ``window`` is read several times, so it should be a stored table.
    """
    second = F.floor(F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("created")) / 1e6)
    newest = [F.col("created").desc(), F.col("uid").desc()]
    rows = window.withColumn("second", second)
    room, inside, newer = limit, F.lit(True), F.lit(False)
    for unit in (F.floor(F.col("second") / 86_400), F.col("second")):
        for r in rows.filter(inside).groupBy(unit.alias("at")).count().orderBy(F.desc("at")).collect():  # at most one row a day or second
            if r["count"] > room:
                newer, inside = newer | (inside & (unit > r["at"])), inside & (unit == r["at"])
                break
            room -= r["count"]
        else:
            return window.orderBy(*newest)
    last = rows.filter(inside).orderBy(*newest).limit(room)
    return rows.filter(newer).unionByName(last).select("uid", "created", "chargedAt").orderBy(*newest)


def distinct_customers_approx(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per (city, year, month) with a
    HyperLogLog++ sketch (relative standard deviation ``rsd``), plus the
    exact session count."""
    s = sessions.filter(F.col("customer_uid").isNotNull())
    return s.groupBy("city", F.year("actual_date").alias("year"), F.month("actual_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("customer_uid", rsd).cast("double").alias("customers_approx"),
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

BOOKINGS_WINDOW_SQL = """
SELECT uid, created, chargedAt FROM (SELECT DISTINCT uid, created, chargedAt FROM bookings)
WHERE chargedAt >= TIMESTAMP '2024-06-01 00:00:00' AND chargedAt < TIMESTAMP '2024-12-31 00:00:00'
ORDER BY created DESC, uid DESC
LIMIT 300000
"""
