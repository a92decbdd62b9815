"""Physical plan shape of the session fact: filters reach the Parquet scan,
only needed columns are read, the vans are broadcast and no Python runs."""

from conftest import data_root
from fleetlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_fact_plan(spark):
    plan = _plan(jobs.session_fact(spark, data_root("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "EqualTo(bookingStatus,completed)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # column pruning: the shift scan does not read the self-charge columns
    scan = [line for line in plan.splitlines() if "driver_shifts" in line][0]
    assert "selfChargeStationName" not in scan


def test_reports_stay_in_jvm(spark):
    for job in (jobs.daily_kpi, jobs.operator_stats, jobs.km_vehicle_day, jobs.geo_points):
        plan = _plan(job(spark, data_root("sf0.001")))
        assert "EvalPython" not in plan
