"""Every report against its reference SQL, run by DuckDB on the same tables.

The small copy and the odd copy (nulls, repeated rows, repeated keys) are
both checked; the SQL states each report's rules independently of the Spark
plan."""

import pytest

from compare import assert_frames_match, duck_with_feeds
from conftest import data_root
from fleetlens import jobs
from fleetlens.plans import (bookings, conflicts, customers, daily, demand, facts, filters, fleet, km, operator_reports, places, plates, punctuality,
                             quality)

CASES = {
    "session_fact": (jobs.session_fact, facts.SESSION_FACT_SQL),
    "rejects_unknown_vehicle": (jobs.rejects_unknown_vehicle, facts.REJECTS_UNKNOWN_VEHICLE_SQL),
    "session_funnel": (jobs.session_funnel, facts.SESSION_FUNNEL_SQL),
    "vmode_fact": (jobs.vmode_fact, facts.VMODE_FACT_SQL),
    "shift_fact": (jobs.shift_fact, operator_reports.SHIFT_FACT_SQL),
    "operator_names": (jobs.operator_names, facts.OPERATOR_NAMES_SQL),
    "plate_normalise": (jobs.plate_normalise, facts.PLATE_NORMALISE_SQL),
    "plate_fix_audit": (jobs.plate_fix_audit, facts.PLATE_FIX_AUDIT_SQL),
    "punctuality_overall": (jobs.punctuality_overall, punctuality.PUNCTUALITY_OVERALL_SQL),
    "punctuality_by_city": (jobs.punctuality_by_city, punctuality.PUNCTUALITY_BY_CITY_SQL),
    "city_best_worst": (jobs.city_best_worst, punctuality.CITY_BEST_WORST_SQL),
    "punctuality_by_weekday": (jobs.punctuality_by_weekday, punctuality.PUNCTUALITY_BY_WEEKDAY_SQL),
    "punctuality_by_hour": (jobs.punctuality_by_hour, punctuality.PUNCTUALITY_BY_HOUR_SQL),
    "cancellations": (jobs.cancellations, punctuality.CANCELLATIONS_SQL),
    "punctuality_by_weekday_city": (jobs.punctuality_by_weekday_city, punctuality.PUNCTUALITY_BY_WEEKDAY_CITY_SQL),
    "punctuality_by_hour_city": (jobs.punctuality_by_hour_city, punctuality.PUNCTUALITY_BY_HOUR_CITY_SQL),
    "cancellations_by_city": (jobs.cancellations_by_city, punctuality.CANCELLATIONS_BY_CITY_SQL),
    "soc_by_vehicle": (jobs.soc_by_vehicle, fleet.SOC_BY_VEHICLE_SQL),
    "soc_overall": (jobs.soc_overall, fleet.SOC_OVERALL_SQL),
    "soc_by_city": (jobs.soc_by_city, fleet.SOC_BY_CITY_SQL),
    "vehicle_kwh": (jobs.vehicle_kwh, fleet.VEHICLE_KWH_SQL),
    "vehicle_utilisation": (jobs.vehicle_utilisation, fleet.VEHICLE_UTILISATION_SQL),
    "vehicle_min_max": (jobs.vehicle_min_max, fleet.VEHICLE_MIN_MAX_SQL),
    "vehicle_punctuality": (jobs.vehicle_punctuality, fleet.VEHICLE_PUNCTUALITY_SQL),
    "vehicle_weekly": (jobs.vehicle_weekly, fleet.VEHICLE_WEEKLY_SQL),
    "vehicle_monthly": (jobs.vehicle_monthly, fleet.VEHICLE_MONTHLY_SQL),
    "vehicle_scorecard": (jobs.vehicle_scorecard, fleet.VEHICLE_SCORECARD_SQL),
    "subscription_mix": (jobs.subscription_mix, customers.SUBSCRIPTION_MIX_SQL),
    "subscription_mix_by_city": (jobs.subscription_mix_by_city, customers.SUBSCRIPTION_MIX_BY_CITY_SQL),
    "subscription_by_weekday": (jobs.subscription_by_weekday, customers.SUBSCRIPTION_BY_WEEKDAY_SQL),
    "subscription_kwh": (jobs.subscription_kwh, customers.SUBSCRIPTION_KWH_SQL),
    "subscription_kwh_by_city": (jobs.subscription_kwh_by_city, customers.SUBSCRIPTION_KWH_BY_CITY_SQL),
    "geo_points": (jobs.geo_points, customers.GEO_POINTS_SQL),
    "geo_centre": (jobs.geo_centre, customers.GEO_CENTRE_SQL),
    "geo_type_extremes": (jobs.geo_type_extremes, customers.GEO_TYPE_EXTREMES_SQL),
    "customer_summary": (jobs.customer_summary, customers.CUSTOMER_SUMMARY_SQL),
    "daily_kpi": (jobs.daily_kpi, daily.DAILY_KPI_SQL),
    "weekly_kpi": (jobs.weekly_kpi, daily.WEEKLY_KPI_SQL),
    "monthly_kpi": (jobs.monthly_kpi, daily.MONTHLY_KPI_SQL),
    "daily_kpi_long": (jobs.daily_kpi_long, daily.DAILY_KPI_LONG_SQL),
    "city_daily_kpi": (jobs.city_daily_kpi, daily.CITY_DAILY_KPI_SQL),
    "operational_day_sessions": (jobs.operational_day_sessions, daily.OPERATIONAL_DAY_SESSIONS_SQL),
    "operator_city_matrix": (jobs.operator_city_matrix, operator_reports.OPERATOR_CITY_MATRIX_SQL),
    "operator_days": (jobs.operator_days, operator_reports.OPERATOR_DAYS_SQL),
    "operator_avg_by_city": (jobs.operator_avg_by_city, operator_reports.OPERATOR_AVG_BY_CITY_SQL),
    "operator_stats": (jobs.operator_stats, operator_reports.OPERATOR_STATS_SQL),
    "operator_stats_total": (jobs.operator_stats_total, operator_reports.OPERATOR_STATS_TOTAL_SQL),
    "shift_hours_by_operator": (jobs.shift_hours_by_operator, operator_reports.SHIFT_HOURS_BY_OPERATOR_SQL),
    "station_usage": (jobs.station_usage, operator_reports.STATION_USAGE_SQL),
    "operator_daily": (jobs.operator_daily, operator_reports.OPERATOR_DAILY_SQL),
    "filter_options": (jobs.filter_options, filters.FILTER_OPTIONS_SQL),
    "filter_sessions": (jobs.filter_sessions, filters.FILTER_SESSIONS_SQL),
    "duplicate_activities": (jobs.duplicate_activities, quality.DUPLICATE_ACTIVITIES_SQL),
    "kwh_anomalies": (jobs.kwh_anomalies, quality.KWH_ANOMALIES_SQL),
    "soc_anomalies": (jobs.soc_anomalies, quality.SOC_ANOMALIES_SQL),
    "orphan_activities": (jobs.orphan_activities, quality.ORPHAN_ACTIVITIES_SQL),
    "multi_shift_bookings": (jobs.multi_shift_bookings, quality.MULTI_SHIFT_BOOKINGS_SQL),
    "bookings_window": (jobs.bookings_window, bookings.BOOKINGS_WINDOW_SQL),
    "vans_needed": (jobs.vans_needed, demand.VANS_NEEDED_SQL),
    "plate_fix_suggestions": (jobs.plate_fix_suggestions, plates.PLATE_FIX_SUGGESTIONS_SQL),
    "roster_coverage": (jobs.roster_coverage, demand.ROSTER_COVERAGE_SQL),
    "lost_demand": (jobs.lost_demand, demand.LOST_DEMAND_SQL),
    "van_route_km": (jobs.van_route_km, places.VAN_ROUTE_KM_SQL),
    "booking_conflicts": (jobs.booking_conflicts, conflicts.BOOKING_CONFLICTS_SQL),
    "cancellation_notice": (jobs.cancellation_notice, conflicts.CANCELLATION_NOTICE_SQL),
    "van_energy_balance": (jobs.van_energy_balance, conflicts.VAN_ENERGY_BALANCE_SQL),
    "km_long": (jobs.km_long, km.KM_LONG_SQL),
    "km_vehicle_day": (jobs.km_vehicle_day, km.KM_VEHICLE_DAY_SQL),
    "km_by_date": (jobs.km_by_date, km.KM_BY_DATE_SQL),
    "km_efficiency": (jobs.km_efficiency, km.KM_EFFICIENCY_SQL),
    "km_sheet_audit": (jobs.km_sheet_audit, km.KM_SHEET_AUDIT_SQL),
    "arrival_lead_distribution": (jobs.arrival_lead_distribution, punctuality.ARRIVAL_LEAD_DISTRIBUTION_SQL),
    "van_idle_days": (jobs.van_idle_days, fleet.VAN_IDLE_DAYS_SQL),
    "vehicle_share": (jobs.vehicle_share, fleet.VEHICLE_SHARE_SQL),
    "operator_handover_gaps": (jobs.operator_handover_gaps, operator_reports.OPERATOR_HANDOVER_GAPS_SQL),
    "station_wait_profile": (jobs.station_wait_profile, operator_reports.STATION_WAIT_PROFILE_SQL),
}

_CONNECTIONS = {}


def _duck(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck_with_feeds(data_root(scale))
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    got = job(spark, data_root(scale)).toPandas()
    want = _duck(scale).execute(sql).df()
    assert_frames_match(got, want)
