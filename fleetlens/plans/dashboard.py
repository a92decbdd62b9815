"""All figures of the dashboard for one choice of dates, customers, plans, vans and cities.

The tables behind the figures are built from the raw feeds once. A change of the filter
reads only these, and computes every report over the rows that the filter leaves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.operators.core import first_by, to_long
from fleetlens.plans import customers, daily, facts, fleet, km, operator_reports, punctuality
from fleetlens.plans.filters import SessionFilter
from fleetlens.sources.tables import Feeds


@dataclass(frozen=True)
class DashboardTables:
    """``shifts``: for each shift its first exported row; ``names``: display names of operators."""

    sessions: DataFrame
    self_charges: DataFrame
    shifts: DataFrame
    names: DataFrame
    km: DataFrame

    @classmethod
    def build(cls, feeds: Feeds, km_sheets: DataFrame, keep: Callable[[DataFrame], DataFrame], cfg: FleetConfig = DEFAULT) -> DashboardTables:
        """The tables from the raw feeds. ``keep`` stores each, so that later reads find it computed."""
        return cls(
            sessions=keep(facts.session_fact(feeds, cfg)),
            self_charges=keep(facts.vmode_fact(feeds.shifts, feeds.plate_fixes, cfg)),
            shifts=keep(first_by(feeds.shifts, ["shiftUid"], "exportRow", ["exportRow", "shiftStartedAt", "shiftEndedAt"])),
            names=keep(facts.operator_names(feeds.shifts)),
            km=keep(km.km_long(km_sheets, cfg)),
        )

    def within(self, only: SessionFilter) -> DashboardTables:
        """What the filter leaves. Self charges and kilometres have no customer, plan or city,
        so only the dates hold for them."""
        chosen = {"sessions": only.apply(self.sessions), "self_charges": only.in_range(self.self_charges), "km": only.in_range(self.km, "km_date")}
        return DashboardTables(**{f.name: chosen.get(f.name, getattr(self, f.name)) for f in fields(self)})


def dashboard(tables: DashboardTables, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Rows (report, item, metric, value): every number of ten reports.

    item is the row's key as text, '' for reports of a single row; metric is the column.
    Texts and booleans are left out.
    """
    sessions, charges = tables.sessions, tables.self_charges
    shifts = facts.shift_fact(tables.shifts, sessions, charges)
    reports = {
        "punctuality_overall": (punctuality.punctuality_overall(sessions), None),
        "punctuality_by_weekday": (punctuality.punctuality_by_weekday(sessions.sparkSession, sessions), "dow"),
        "cancellations": (punctuality.cancellations(sessions), None),
        "vehicle_utilisation": (fleet.vehicle_utilisation(sessions), "epod"),
        "vehicle_kwh": (fleet.vehicle_kwh(sessions), "epod"),
        "subscription_mix": (customers.subscription_mix(sessions), "type"),
        "geo_centre": (customers.geo_centre(sessions), None),
        "operator_stats": (operator_reports.operator_stats(sessions, charges, shifts, tables.names, cfg), "operator_uid"),
        "daily_kpi": (daily.daily_kpi(sessions, charges, cfg), "date"),
        "km_by_date": (km.km_by_date(km.km_vehicle_day(tables.km, sessions)), "date"),
    }
    return reduce(DataFrame.unionByName, [_numbers(name, df, key) for name, (df, key) in reports.items()])


def _numbers(report: str, df: DataFrame, key: str | None) -> DataFrame:
    metrics = [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name != key]
    item = F.col(key).cast("string") if key else F.lit("")
    return to_long(df.withColumn("item", item), ["item"], metrics).select(F.lit(report).alias("report"), "item", "metric", "value")
