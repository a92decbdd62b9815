"""The filtered dashboard against each report by itself."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from fleetlens import jobs
from fleetlens.plans.filters import SessionFilter

EVER = SessionFilter(lo=dt.date(1000, 1, 1), hi=dt.date(9999, 12, 31))
#: Key of each report, None for a single row.
REPORTS = {
    jobs.punctuality_overall: None, jobs.punctuality_by_weekday: "dow", jobs.cancellations: None, jobs.vehicle_utilisation: "epod",
    jobs.vehicle_kwh: "epod", jobs.subscription_mix: "type", jobs.geo_centre: None, jobs.operator_stats: "operator_uid",
    jobs.daily_kpi: "date", jobs.km_by_date: "date",
}


@pytest.fixture(scope="module")
def tables(spark):
    return jobs.dashboard_tables(spark, data_root("sf0.001"))


def figures(df):
    return {(r["report"], r["item"], r["metric"]): r["value"] for r in df.collect()}


def numbers(report, df, key):
    out = {}
    for row in df.collect():
        for name, value in row.asDict().items():
            if name != key and (value is None or isinstance(value, (int, float))) and not isinstance(value, bool):
                out[report.__name__, str(row[key]) if key else "", name] = value
    return out


def test_without_a_filter_it_holds_every_report(spark, tables):
    got = figures(jobs.filtered_dashboard(spark, "/no/such/feeds", EVER, tables))
    want = {}
    for report, key in REPORTS.items():
        want |= numbers(report, report(spark, data_root("sf0.001")), key)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) if want[k] is not None else got[k] is None for k in want)


def test_filter_reaches_every_report(spark, tables):
    """With few sessions left, the figures follow from these by hand."""
    only = SessionFilter(lo=dt.date(2024, 7, 1), hi=dt.date(2024, 7, 31), cities=["Delhi"])
    got = figures(jobs.filtered_dashboard(spark, "/no/such/feeds", only, tables))
    rows = tables.sessions.filter((F.col("city") == "Delhi") & (F.date_format("actual_date", "yyyy-MM") == "2024-07")).collect()
    assert rows and got["punctuality_overall", "", "total"] == got["cancellations", "", "sessions"] == len(rows)
    for epod in {r["epod"] for r in rows}:
        mine = [r for r in rows if r["epod"] == epod]
        assert got["vehicle_kwh", epod, "sessions"] == len(mine)
        assert got["vehicle_utilisation", epod, "active_days"] == len({r["actual_date"] for r in mine})
    days = {k[1] for k in got if k[0] in ("daily_kpi", "km_by_date")}
    assert days and all(d.startswith("2024-07-") for d in days)
    assert sum(v for k, v in got.items() if k[0] == "operator_stats" and k[2] == "total_sessions") == len(rows)
    assert not any(k[0] == "daily_kpi" and k[2] == "noida" and v for k, v in got.items())


def test_filter_that_leaves_nothing(spark, tables):
    got = figures(jobs.filtered_dashboard(spark, "/no/such/feeds", SessionFilter(epods=["no such van"], hi=dt.date(2024, 6, 1)), tables))
    assert got["punctuality_overall", "", "total"] == 0
    assert not any(k[0] == "vehicle_kwh" for k in got)
