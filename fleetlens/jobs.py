"""Runnable jobs: one function per report, taking (spark, data_root).

``data_root`` is the folder holding the raw feed tables as
``<name>.parquet``. Each job reads the feeds it needs, builds the facts and
returns the report as a lazy DataFrame. Dimensions are counted and facts that a
job reads more than once are written while it is built. Session reports take a
``Scope``: a published session fact to read, and a filter. Jobs that publish a
table take an output folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.operators.core import EmptySourceError
from fleetlens.plans import bookings as booking_plans
from fleetlens.plans import conflicts, customers, daily, dashboard, demand, facts, filters, fleet, km, operator_reports, places, plates, punctuality, quality, risk
from fleetlens.sinks import read_sessions_between, write_csv, write_table
from fleetlens.sources import api_pages
from fleetlens.sources.booking_store import BookingHistory, BookingStore, booking_versions
from fleetlens.sources.page_refresh import PageRefresh
from fleetlens.sources.tables import Feeds, read_table
from fleetlens.storage import cut_lineage, shared_dir


@dataclass(frozen=True)
class Scope:
    """What a report covers. ``published`` is the folder of a session fact that
    ``session_fact`` wrote: it is read in place of the raw feeds. ``only`` narrows
    the sessions; its date range also holds for self charges, shifts and kilometres."""

    published: str | None = None
    only: filters.SessionFilter | None = None

    def in_range(self, df: DataFrame, date: str = "actual_date") -> DataFrame:
        return self.only.in_range(df, date) if self.only else df

    def without_dates(self) -> Scope:
        """The same choices over all dates with a year of four digits."""
        return replace(self, only=self.only and replace(self.only, lo=dt.date(1000, 1, 1), hi=dt.date.max))


EVERYTHING = Scope()


def _sessions(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    if scope.published is None:
        fact = facts.session_fact(Feeds.load(spark, root))
    elif scope.only is None:
        fact = spark.read.parquet(scope.published).drop("actual_month")
    else:
        fact = read_sessions_between(spark, scope.published, scope.only.lo, scope.only.hi)
    return scope.only.apply(fact) if scope.only else fact


def _shared_sessions(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    """The session fact as a table, for jobs that read it more than once (several
    aggregates, scalar subqueries): the joins and the dedupe then run once, not per
    use. A published fact is such a table already."""
    sessions = _sessions(spark, root, scope)
    return sessions if scope.published else cut_lineage(sessions)


def _vmode(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return scope.in_range(facts.vmode_fact(read_table(spark, root, "driver_shifts"), read_table(spark, root, "plate_fixes")))


def _shifts(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    """Shifts whose own date is in range, also where they go on after its end."""
    wide = scope.without_dates()
    seen = facts.shift_fact(read_table(spark, root, "driver_shifts"), _sessions(spark, root, wide), _vmode(spark, root, wide))
    return scope.in_range(seen)


def _names(spark: SparkSession, root: str) -> DataFrame:
    return facts.operator_names(read_table(spark, root, "driver_shifts"))


def _km_long(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return scope.in_range(km.km_long(read_table(spark, root, "km_sheets")), "km_date")


def _daily(spark: SparkSession, root: str, scope: Scope = EVERYTHING, sessions: DataFrame | None = None) -> DataFrame:
    sessions = sessions if sessions is not None else _shared_sessions(spark, root, scope)
    return daily.daily_kpi(sessions, _vmode(spark, root, scope))


# --------------------------------------------------------------------------- facts

def session_fact(spark: SparkSession, root: str, out_dir: str | None = None, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The session fact. Fails when bookings or the shift export is empty.
    With ``out_dir`` the fact is written as Parquet (partitioned by month)
    together with the unknown-van rejects, and the written table is returned."""
    feeds = facts.checked_feeds(Feeds.load(spark, root))
    if out_dir is None:
        return facts.session_fact(feeds, cfg)
    candidates = cut_lineage(facts.session_candidates(feeds, cfg))
    write_table(facts.without_vans(candidates, feeds.vehicles, cfg), f"{out_dir}/rejects_unknown_vehicle")
    return write_table(facts.with_vans(candidates, feeds.vehicles, cfg), f"{out_dir}/session_fact", partition_by=["actual_month"])


def rejects_unknown_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return facts.rejects_unknown_vehicle(Feeds.load(spark, root))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return facts.session_funnel(Feeds.load(spark, root))


# --------------------------------------------------------------------------- punctuality

def punctuality_overall(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.punctuality_overall(_sessions(spark, root, scope))


def punctuality_by_city(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.punctuality_by_city(_sessions(spark, root, scope))


def city_best_worst(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.city_best_worst(_sessions(spark, root, scope))


def punctuality_by_weekday(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.punctuality_by_weekday(spark, _sessions(spark, root, scope))


def punctuality_by_weekday_city(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.punctuality_by_weekday(spark, _sessions(spark, root, scope), by_city=True)


def punctuality_by_hour(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.punctuality_by_hour(_sessions(spark, root, scope))


def punctuality_by_hour_city(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.punctuality_by_hour(_sessions(spark, root, scope), by_city=True)


def peak_weekday_hour(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.peak_weekday_hour(spark, _shared_sessions(spark, root, scope))


def peak_weekday_hour_city(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.peak_weekday_hour(spark, _shared_sessions(spark, root, scope), by_city=True)


def arrival_lead_distribution(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.arrival_lead_distribution(_sessions(spark, root, scope))


def late_arrival_causes(spark: SparkSession, root: str) -> DataFrame:
    return punctuality.late_arrival_causes(_sessions(spark, root), read_table(spark, root, "bookings"), _vmode(spark, root))


def cancellations(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.cancellations(_sessions(spark, root, scope))


def cancellations_by_city(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return punctuality.cancellations(_sessions(spark, root, scope), by_city=True)


# --------------------------------------------------------------------------- self charges, shifts, operators

def vmode_fact(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return _vmode(spark, root, scope)


def shift_fact(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return _shifts(spark, root, scope)


def operator_names(spark: SparkSession, root: str) -> DataFrame:
    return _names(spark, root)


def operator_city_matrix(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return operator_reports.operator_city_matrix(_sessions(spark, root, scope), _names(spark, root))


def operator_days(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return operator_reports.operator_days(_sessions(spark, root, scope), _names(spark, root))


def operator_avg_by_city(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return operator_reports.operator_avg_by_city(_sessions(spark, root, scope), _names(spark, root))


def _operator_stats(spark: SparkSession, root: str, scope: Scope = EVERYTHING, all_dates: DataFrame | None = None) -> DataFrame:
    wide = scope.without_dates()
    sessions = all_dates if all_dates is not None else _shared_sessions(spark, root, wide)
    vmode = _vmode(spark, root, wide)
    shifts = facts.shift_fact(read_table(spark, root, "driver_shifts"), sessions, vmode)
    return operator_reports.operator_stats(*map(scope.in_range, (sessions, vmode, shifts)), _names(spark, root))


def operator_stats(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return _operator_stats(spark, root, scope)


def operator_stats_total(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return operator_reports.operator_stats_total(_operator_stats(spark, root, scope))


def operator_stats_long(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    stats = _operator_stats(spark, root, scope)
    return operator_reports.operator_stats_long(stats, operator_reports.operator_stats_total(stats))


def shift_hours_by_operator(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return operator_reports.shift_hours_by_operator(_shifts(spark, root, scope))


def station_usage(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return operator_reports.station_usage(_vmode(spark, root, scope))


def operator_handover_gaps(spark: SparkSession, root: str) -> DataFrame:
    return operator_reports.operator_handover_gaps(read_table(spark, root, "driver_shifts"))


def station_wait_profile(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return operator_reports.station_wait_profile(_vmode(spark, root, scope))


def operator_daily(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return operator_reports.operator_daily(_sessions(spark, root, scope), _vmode(spark, root, scope))


# --------------------------------------------------------------------------- vans

def soc_by_vehicle(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.soc_by_vehicle(_shared_sessions(spark, root, scope))


def soc_overall(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.soc_overall(cut_lineage(fleet.soc_by_vehicle(_shared_sessions(spark, root, scope))))


def soc_by_city(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.soc_by_city(_shared_sessions(spark, root, scope))


def soc_median_approx(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.soc_median_approx(_sessions(spark, root, scope))


def kwh_quantiles_approx(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.kwh_quantiles_approx(_sessions(spark, root, scope))


def vehicle_kwh(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.vehicle_kwh(_sessions(spark, root, scope))


def vehicle_utilisation(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.vehicle_utilisation(_sessions(spark, root, scope))


def vehicle_share(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.vehicle_share(_sessions(spark, root, scope))


def vehicle_min_max(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.vehicle_min_max(_sessions(spark, root, scope))


def vehicle_punctuality(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.vehicle_punctuality(_sessions(spark, root, scope))


def vehicle_weekly(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.vehicle_weekly(_sessions(spark, root, scope))


def vehicle_monthly(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.vehicle_monthly(_sessions(spark, root, scope))


def period_headlines(spark: SparkSession, root: str, flt: filters.SessionFilter | None = None, published: str | None = None) -> DataFrame:
    flt = flt or filters.SessionFilter()
    return fleet.period_headlines(_sessions(spark, root, Scope(published, flt)), flt)


def van_idle_days(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.van_idle_days(_sessions(spark, root, scope), _vmode(spark, root, scope), read_table(spark, root, "vehicles"))


def vehicle_scorecard(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return fleet.vehicle_scorecard(read_table(spark, root, "vehicles"), _sessions(spark, root, scope), _km_long(spark, root, scope))


# --------------------------------------------------------------------------- customers, subscriptions, map

def subscription_mix(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.subscription_mix(_sessions(spark, root, scope))


def subscription_mix_by_city(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.subscription_mix(_sessions(spark, root, scope), by_city=True)


def subscription_by_weekday(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.subscription_by_weekday(_sessions(spark, root, scope))


def subscription_by_weekday_wide(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.subscription_by_weekday_wide(_sessions(spark, root, scope))


def subscription_kwh(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.subscription_kwh(_sessions(spark, root, scope))


def subscription_kwh_by_city(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.subscription_kwh(_sessions(spark, root, scope), by_city=True)


def customer_retention(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.customer_retention(_sessions(spark, root, scope))


def geo_points(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.geo_points(_sessions(spark, root, scope))


def geo_centre(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.geo_centre(_sessions(spark, root, scope))


def geo_type_extremes(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.geo_type_extremes(_sessions(spark, root, scope))


def customer_summary(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return customers.customer_summary(_sessions(spark, root, scope))


def distinct_customers_approx(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return booking_plans.distinct_customers_approx(_sessions(spark, root, scope))


# --------------------------------------------------------------------------- daily KPIs

def daily_kpi(spark: SparkSession, root: str, out_dir: str | None = None, scope: Scope = EVERYTHING) -> DataFrame:
    """Daily KPI table; with ``out_dir`` also written as CSV with header."""
    table = _daily(spark, root, scope)
    if out_dir is not None:
        table = cut_lineage(table)
        write_csv(table.orderBy("date"), f"{out_dir}/daily_kpi")
    return table


def weekly_kpi(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    sessions = _shared_sessions(spark, root, scope)
    return daily.weekly_kpi(_daily(spark, root, scope, sessions=sessions), sessions)


def monthly_kpi(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    sessions = _shared_sessions(spark, root, scope)
    return daily.monthly_kpi(_daily(spark, root, scope, sessions=sessions), sessions)


def daily_kpi_long(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return daily.daily_kpi_long(_daily(spark, root, scope))


def city_daily_kpi(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return daily.city_daily_kpi(_sessions(spark, root, scope))


def operational_day_sessions(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return daily.operational_day_sessions(_sessions(spark, root, scope), _vmode(spark, root, scope))


# --------------------------------------------------------------------------- filters

def filter_options(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return filters.filter_options(_shared_sessions(spark, root, scope))


def filter_sessions(spark: SparkSession, root: str, flt: filters.SessionFilter | None = None, published: str | None = None) -> DataFrame:
    chosen = _sessions(spark, root, Scope(published, flt or filters.SessionFilter()))
    return chosen.select("export_row", "actual_date", "customer", "subscription", "epod", "city")


#: The choice that the dashboard opens with.
DASHBOARD_START = filters.SessionFilter(lo=dt.date(2024, 7, 1), hi=dt.date(2024, 9, 30), cities=("Gurugram", "Delhi"))


def dashboard_tables(spark: SparkSession, root: str) -> dashboard.DashboardTables:
    """The tables behind the dashboard, kept in the shared folder for any number of filter changes."""
    return dashboard.DashboardTables.build(Feeds.load(spark, root), read_table(spark, root, "km_sheets"), keep=cut_lineage)


def filtered_dashboard(spark: SparkSession, root: str, only: filters.SessionFilter = DASHBOARD_START,
                       tables: dashboard.DashboardTables | None = None) -> DataFrame:
    """Every number of the dashboard for one filter. With ``tables``, the raw feeds aren't read."""
    return dashboard.dashboard((tables or dashboard_tables(spark, root)).within(only))


# --------------------------------------------------------------------------- demand

def _charges(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(demand.running_charges(facts.session_fact(Feeds.load(spark, root), also=["end_ts"])))


def vans_needed(spark: SparkSession, root: str) -> DataFrame:
    return demand.vans_needed(_charges(spark, root))


def roster_coverage(spark: SparkSession, root: str) -> DataFrame:
    duty = cut_lineage(demand.duty_times(read_table(spark, root, "driver_shifts")))
    return demand.roster_coverage(duty, _charges(spark, root))


def lost_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.lost_demand(read_table(spark, root, "bookings"), read_table(spark, root, "driver_shifts"))


def dispatch_plan(spark: SparkSession, root: str) -> DataFrame:
    return places.dispatch_plan(demand.running_charges(facts.session_fact(Feeds.load(spark, root), also=["end_ts"])))


def van_route_km(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return places.van_route_km(_sessions(spark, root, scope), _km_long(spark, root, scope))


def late_risk(spark: SparkSession, root: str, scope: Scope = EVERYTHING, learned_path: str | None = None) -> DataFrame:
    """Past sessions with their chance to be late. With ``learned_path``, the counts behind the
    chances are written there; ``risk.late_chances`` of that table scores new bookings."""
    sessions = _shared_sessions(spark, root, scope)
    learned = risk.lateness_by_month(sessions)
    learned = cut_lineage(learned) if learned_path is None else write_table(learned, learned_path)
    return risk.late_risk(sessions, risk.late_chances(learned))


def demand_forecast(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return demand.demand_forecast(_shared_sessions(spark, root, scope))


def standby_points(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return places.standby_points(cut_lineage(places.session_places(_sessions(spark, root, scope))))


# --------------------------------------------------------------------------- data quality

def duplicate_activities(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_activities(read_table(spark, root, "driver_shifts"))


def kwh_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.kwh_anomalies(read_table(spark, root, "driver_shifts"))


def soc_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.soc_anomalies(read_table(spark, root, "bookings"))


def orphan_activities(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_activities(read_table(spark, root, "driver_shifts"), read_table(spark, root, "bookings"))


def multi_shift_bookings(spark: SparkSession, root: str) -> DataFrame:
    return quality.multi_shift_bookings(read_table(spark, root, "driver_shifts"))


def booking_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return conflicts.booking_conflicts(read_table(spark, root, "bookings"), read_table(spark, root, "driver_shifts"))


def cancellation_notice(spark: SparkSession, root: str) -> DataFrame:
    canceled = conflicts.cancellations_with_notice(read_table(spark, root, "bookings"), read_table(spark, root, "booking_cancellations"))
    return conflicts.cancellation_notice(cut_lineage(canceled))


def van_energy_balance(spark: SparkSession, root: str) -> DataFrame:
    return conflicts.van_energy_balance(*[read_table(spark, root, name) for name in ("driver_shifts", "vehicles", "plate_fixes")])


def plate_fix_suggestions(spark: SparkSession, root: str) -> DataFrame:
    vehicles = read_table(spark, root, "vehicles")
    by_shift = plates.plates_by_shift(read_table(spark, root, "driver_shifts"), read_table(spark, root, "plate_fixes"), vehicles)
    return plates.plate_fix_suggestions(cut_lineage(by_shift), vehicles)


def plate_normalise(spark: SparkSession, root: str) -> DataFrame:
    return facts.plate_normalise(read_table(spark, root, "driver_shifts"), read_table(spark, root, "plate_fixes"),
                                 read_table(spark, root, "vehicles"))


def plate_fix_audit(spark: SparkSession, root: str) -> DataFrame:
    return facts.plate_fix_audit(read_table(spark, root, "plate_fixes"), read_table(spark, root, "vehicles"),
                                 read_table(spark, root, "driver_shifts"))


def bookings_window(spark: SparkSession, root: str, lo: dt.date = dt.date(2024, 6, 1), hi: dt.date = dt.date(2024, 12, 30),
                    limit: int = 300_000) -> DataFrame:
    window = cut_lineage(booking_plans.charged_between(read_table(spark, root, "bookings"), lo, hi))
    return booking_plans.newest_bookings(window, limit)


# --------------------------------------------------------------------------- kilometres

def km_long(spark: SparkSession, root: str, out_dir: str | None = None, scope: Scope = EVERYTHING) -> DataFrame:
    """Long kilometre fact; with ``out_dir`` written as a Parquet table."""
    table = _km_long(spark, root, scope)
    if out_dir is None:
        return table
    return write_table(table, f"{out_dir}/km_long")


def km_vehicle_day(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return km.km_vehicle_day(_km_long(spark, root, scope), _sessions(spark, root, scope))


def km_by_date(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return km.km_by_date(km.km_vehicle_day(_km_long(spark, root, scope), _sessions(spark, root, scope)))


def km_matrix(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    vd = km.km_vehicle_day(_km_long(spark, root, scope), _shared_sessions(spark, root, scope))
    return km.km_matrix(vd, km.km_by_date(vd))


def km_efficiency(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return km.km_efficiency(_km_long(spark, root, scope), _shared_sessions(spark, root, scope))


def km_sheet_audit(spark: SparkSession, root: str) -> DataFrame:
    return km.km_sheet_audit(read_table(spark, root, "km_sheets"))


# --------------------------------------------------------------------------- API pages

def page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return api_pages.page_quarantine(read_table(spark, root, "api_pages"))


def ingest_booking_pages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed booking records. Fails when no page yields a record; with
    ``out_dir`` writes the records, the page quarantine and the record
    quarantine as tables."""
    pages = read_table(spark, root, "api_pages")
    records = api_pages.booking_records(pages)
    if records.isEmpty():
        raise EmptySourceError("no API page yielded a booking record")
    if out_dir is None:
        return records
    write_table(api_pages.page_quarantine(pages), f"{out_dir}/page_quarantine")
    write_table(api_pages.record_quarantine(pages), f"{out_dir}/record_quarantine")
    return write_table(records, f"{out_dir}/booking_records")


def ingest_shift_pages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    pages = read_table(spark, root, "api_pages")
    records = api_pages.shift_records(pages)
    if out_dir is None:
        return records
    write_table(api_pages.page_quarantine(pages), f"{out_dir}/page_quarantine")
    write_table(api_pages.record_quarantine(pages), f"{out_dir}/record_quarantine")
    return write_table(records, f"{out_dir}/shift_records")


def upsert_bookings(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Current-state bookings from all fetched pages. With ``table_path`` the
    records are merged into the persisted bookings table there (insert new
    uids, replace older records; re-running leaves the content unchanged)
    and the merged table is returned."""
    records = api_pages.booking_records(read_table(spark, root, "api_pages"))
    if table_path is None:
        return api_pages.latest_bookings(records)
    return BookingStore(spark, table_path).merge(records)


def booking_history(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Every state of each booking over all fetched pages, with the time it was valid. With
    ``table_path`` the records are merged into the history stored there."""
    records = api_pages.booking_records(read_table(spark, root, "api_pages"))
    history = booking_versions(records) if table_path is None else BookingHistory(spark, table_path).merge(records)
    return history.drop("seen")


def refresh_from_pages(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Load the fetched pages of both feeds into the tables kept at ``table_path`` (default: the
    lasting tables of this feed folder), and return punctuality per city and day."""
    refresh = PageRefresh(spark, table_path or _lasting_table(spark, root, "page_refresh"))
    refresh.load(read_table(spark, root, "api_pages"))
    return refresh.punctuality(read_table(spark, root, "vehicles"), read_table(spark, root, "plate_fixes"))


# --------------------------------------------------------------------------- exports

def export_reports(spark: SparkSession, root: str, out_dir: str | None = None, scope: Scope = EVERYTHING) -> DataFrame:
    """Write the downloadable report files as CSV with header: weekday x
    subscription matrix, operator statistics with the Total row (operator id
    kept), and the daily, weekly and monthly KPI tables (date / week / month
    keys kept). Returns one row per file: report, path, rows.

    ``out_dir`` defaults to the session setting ``fleetlens.export.dir``,
    else a fresh folder of this run (see ``publish_dir``)."""
    out_dir = out_dir or spark.conf.get("fleetlens.export.dir", None) or publish_dir(spark, "exports")
    all_dates = _shared_sessions(spark, root, scope.without_dates())
    sessions = scope.in_range(all_dates)
    day_table = cut_lineage(daily.daily_kpi(sessions, _vmode(spark, root, scope)))
    stats = cut_lineage(_operator_stats(spark, root, scope, all_dates))
    total = operator_reports.operator_stats_total(stats).select(
        F.lit("Total").alias("operator_uid"), F.lit(None).cast("string").alias("operator"), "*")
    reports = {
        "subscription_by_weekday": customers.subscription_by_weekday_wide(sessions),
        "operator_stats": stats.withColumn("_last", F.lit(0)).unionByName(total.withColumn("_last", F.lit(1)))
        .orderBy("_last", "operator_uid").drop("_last"),
        "daily_kpi": day_table.orderBy("date"),
        "weekly_kpi": daily.weekly_kpi(day_table, sessions).orderBy("week_no"),
        "monthly_kpi": daily.monthly_kpi(day_table, sessions).orderBy("year", "month"),
    }
    manifest = []
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        manifest.append((name, path, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(manifest, "report string, path string, rows bigint")


# --------------------------------------------------------------------------- publishing runs

def output_root(spark: SparkSession) -> str:
    """Where publishing runs write: the folder in the session setting
    ``fleetlens.output.dir`` if given, else one under the shared checkpoint folder,
    else one under the session's warehouse folder."""
    base = spark.conf.get("fleetlens.output.dir", None)
    if not base:
        try:
            base = f"{shared_dir(spark)}/published"
        except RuntimeError:
            base = f"{spark.conf.get('spark.sql.warehouse.dir')}/fleetlens_published"
    return base.rstrip("/")


def publish_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, so a reader of an earlier run's output is never disturbed."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def publish_session_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the session fact (failing on empty feeds), write it partitioned
    by month with the unknown-van rejects beside it, return the table."""
    return session_fact(spark, root, out_dir=publish_dir(spark, "sessions"))


def publish_late_risk(spark: SparkSession, root: str) -> DataFrame:
    """Chances to be late, with what was learned written as a table."""
    return late_risk(spark, root, learned_path=publish_dir(spark, "lateness_by_month"))


def publish_daily_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPI table, also written as a CSV file with header."""
    return daily_kpi(spark, root, out_dir=publish_dir(spark, "daily_kpi"))


def publish_km_long(spark: SparkSession, root: str) -> DataFrame:
    """Long kilometre fact, written as a table and returned from it."""
    return km_long(spark, root, out_dir=publish_dir(spark, "km"))


def publish_booking_records(spark: SparkSession, root: str) -> DataFrame:
    """Ingest booking pages: records, page and record quarantine written."""
    return ingest_booking_pages(spark, root, out_dir=publish_dir(spark, "booking_pages"))


def publish_shift_records(spark: SparkSession, root: str) -> DataFrame:
    """Ingest drivers-shifts pages: records, page and record quarantine written."""
    return ingest_shift_pages(spark, root, out_dir=publish_dir(spark, "shift_pages"))


def publish_bookings_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge all fetched booking records into the persisted bookings table of this
    feed folder. The table stays in one place, so later runs meet the earlier rows."""
    return upsert_bookings(spark, root, table_path=_lasting_table(spark, root, "bookings_by_uid"))


def publish_booking_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge all fetched booking records into the persisted history of this feed folder."""
    return booking_history(spark, root, table_path=_lasting_table(spark, root, "booking_history"))


def _lasting_table(spark: SparkSession, root: str, name: str) -> str:
    return f"{output_root(spark)}/{name}-{hashlib.md5(root.encode()).hexdigest()[:12]}"
