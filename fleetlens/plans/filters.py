"""The filter every report offers: a date range and optional choice lists,
and the values those choices come from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.plans.sqltext import over_sessions


@dataclass(frozen=True)
class SessionFilter:
    """Inclusive date range plus optional lists; ``None`` means 'All'. A
    NULL value never matches a list. The date range prunes partitions of a
    fact written partitioned by month."""

    lo: dt.date = dt.date(2024, 6, 1)
    hi: dt.date = dt.date(2024, 12, 31)
    customers: Sequence[str] | None = None
    subscriptions: Sequence[str] | None = None
    epods: Sequence[str] | None = None
    cities: Sequence[str] | None = None

    def in_range(self, df: DataFrame, date: str = "actual_date") -> DataFrame:
        if self.lo > self.hi:
            raise ValueError(f"empty date range: {self.lo} > {self.hi}")
        return df.filter(F.col(date).between(F.lit(self.lo), F.lit(self.hi)))

    def apply(self, sessions: DataFrame) -> DataFrame:
        out = self.in_range(sessions)
        for column, values in (("customer", self.customers), ("subscription", self.subscriptions),
                               ("epod", self.epods), ("city", self.cities)):
            if values is not None:
                out = out.filter(F.col(column).isin(list(values)))
        return out


def filter_options(sessions: DataFrame) -> DataFrame:
    """Date bounds and the sorted distinct choices for each list filter.

    One aggregation reduces the sessions to the distinct values of all lists, with
    their dates; a second one builds the one-row result from these."""
    lists = ("customer", "subscription", "epod", "city")
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in lists])).alias("v")
    values = sessions.select("actual_date", value).groupBy("v.kind", "v.value").agg(
        F.min("actual_date").alias("lo"), F.max("actual_date").alias("hi"))
    return values.agg(
        F.min("lo").alias("min_date"), F.max("hi").alias("max_date"),
        *[F.array_sort(F.collect_list(F.when(F.col("kind") == c, F.col("value")))).alias(name) for c, name in
          zip(lists, ("customers", "subscriptions", "epods", "cities"))],
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

FILTER_OPTIONS_SQL = over_sessions("""
SELECT min(actual_date) AS min_date, max(actual_date) AS max_date,
       coalesce(list_sort(list(DISTINCT customer) FILTER (WHERE customer IS NOT NULL)), []) AS customers,
       coalesce(list_sort(list(DISTINCT subscription) FILTER (WHERE subscription IS NOT NULL)), []) AS subscriptions,
       coalesce(list_sort(list(DISTINCT epod) FILTER (WHERE epod IS NOT NULL)), []) AS epods,
       coalesce(list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)), []) AS cities
FROM session_fact
""")

FILTER_SESSIONS_SQL = over_sessions("""
SELECT export_row, actual_date, customer, subscription, epod, city FROM session_fact
WHERE actual_date BETWEEN DATE '2024-06-01' AND DATE '2024-12-31'
""")
