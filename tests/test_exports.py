"""Published outputs: CSV exports keep their key columns and a header; the
session fact table is written partitioned by month and read back equal."""

import calendar
import os

from compare import assert_frames_match
from conftest import data_root
from fleetlens import jobs


def test_export_reports_files(spark, tmp_path):
    out = str(tmp_path / "exports")
    manifest = {r["report"]: r["rows"] for r in jobs.export_reports(spark, data_root("sf0.001"), out).collect()}
    assert set(manifest) == {"subscription_by_weekday", "operator_stats", "daily_kpi", "weekly_kpi", "monthly_kpi"}
    plans = spark.read.option("header", True).option("inferSchema", True).csv(os.path.join(out, "subscription_by_weekday"))
    assert plans.columns == ["type", *calendar.day_name] and plans.count() == manifest["subscription_by_weekday"]
    counted = {r["type"]: sum(r[day] for day in calendar.day_name) for r in plans.collect()}
    assert counted == {r["type"]: r["n"] for r in jobs.subscription_mix(spark, data_root("sf0.001")).collect()}
    daily = spark.read.option("header", True).csv(os.path.join(out, "daily_kpi"))
    assert daily.columns[0] == "date" and daily.count() == manifest["daily_kpi"]
    ops = spark.read.option("header", True).csv(os.path.join(out, "operator_stats"))
    assert ops.columns[:2] == ["operator_uid", "operator"]
    assert ops.filter("operator_uid = 'Total'").count() == 1


def test_session_fact_written_partitioned(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "warehouse")
    written = jobs.session_fact(spark, root, out_dir=out)
    assert any(name.startswith("actual_month=") for name in os.listdir(os.path.join(out, "session_fact")))
    assert os.path.isdir(os.path.join(out, "rejects_unknown_vehicle"))
    assert_frames_match(written.toPandas(), jobs.session_fact(spark, root).toPandas())


def test_published_sessions_prune_months(spark, tmp_path):
    import datetime as dt

    from fleetlens.sinks import read_sessions_between

    root = data_root("sf0.001")
    out = str(tmp_path / "warehouse")
    jobs.session_fact(spark, root, out_dir=out)
    lo, hi = dt.date(2024, 7, 10), dt.date(2024, 8, 20)
    got = read_sessions_between(spark, os.path.join(out, "session_fact"), lo, hi)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(actual_month" in plan
    want = jobs.session_fact(spark, root).filter(f"actual_date BETWEEN '{lo}' AND '{hi}'")
    assert_frames_match(got.select(*want.columns).toPandas(), want.toPandas())
