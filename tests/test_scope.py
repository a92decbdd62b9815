"""Reports over a published session fact and over a part of the sessions."""

import datetime as dt

import pytest
from compare import assert_frames_match
from conftest import data_root
from fleetlens import jobs
from fleetlens.plans.filters import SessionFilter

SUMMER = SessionFilter(lo=dt.date(2024, 7, 10), hi=dt.date(2024, 8, 20))


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("warehouse"))
    jobs.session_fact(spark, data_root("sf0.001"), out_dir=out)
    return f"{out}/session_fact"


@pytest.mark.parametrize("report", [
    jobs.punctuality_by_city, jobs.vehicle_kwh, jobs.subscription_mix, jobs.operator_stats, jobs.daily_kpi, jobs.km_efficiency,
    jobs.shift_hours_by_operator,
], ids=lambda report: report.__name__)
def test_published_fact_gives_the_same_report(spark, published, report):
    root = data_root("sf0.001")
    want = report(spark, root, scope=jobs.Scope(only=SUMMER)).toPandas()
    assert len(want)
    assert_frames_match(report(spark, root, scope=jobs.Scope(published, SUMMER)).toPandas(), want)


def test_published_fact_replaces_the_raw_feeds(spark, published):
    """There are no feeds in the folder given, and only the months asked for are opened."""
    report = jobs.punctuality_by_city(spark, "/no/such/feeds", jobs.Scope(published, SUMMER))
    months = {path.split("actual_month=")[1][:7] for path in jobs._sessions(spark, "", jobs.Scope(published, SUMMER)).select("_metadata.file_path").distinct().toPandas()["file_path"]}
    assert months == {"2024-07", "2024-08"}
    assert "PartitionFilters: [isnotnull(actual_month" in report._jdf.queryExecution().executedPlan().toString()
    assert report.count()


def test_date_range_holds_for_self_charges_and_shifts(spark):
    root, scope = data_root("sf0.001"), jobs.Scope(only=SUMMER)
    for report in (jobs.vmode_fact, jobs.shift_fact):
        dates = [r["actual_date"] for r in report(spark, root, scope=scope).select("actual_date").collect()]
        every = [r["actual_date"] for r in report(spark, root).select("actual_date").collect()]
        assert sorted(dates) == sorted(d for d in every if SUMMER.lo <= d <= SUMMER.hi)
        assert 0 < len(dates) < len(every)
