"""Report behaviours that the reference SQL cannot show on the given tables:
zero-filled weekdays, tie rules, empty inputs, laws between reports, and
approximate reports against brute force."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from feeds import booking, make_feeds, shift
from fleetlens import jobs
from fleetlens.config import FleetConfig
from fleetlens.plans import customers, daily, facts, fleet, punctuality
from fleetlens.plans.filters import SessionFilter, filter_options


@pytest.fixture(scope="module")
def small(spark):
    # Two sessions on a Monday, one on a Wednesday; no other weekday.
    shifts = [
        shift(1, bookingUid="B1", bookingFromTime="2024-06-03 10:00:00"),
        shift(2, bookingUid="B2", bookingFromTime="2024-06-03 11:00:00", licensePlate="AB02C2"),
        shift(3, bookingUid="B3", bookingFromTime="2024-06-05 09:00:00"),
    ]
    b = [booking("B1"),
         booking("B2", fromTime="2024-06-03 11:00:00", optChargeStartTime="2024-06-03T05:15:00.000Z",
                 location={"state": "Delhi", "lat": 28.6, "long": 77.2}, subscriptionName=None),
         booking("B3", fromTime="2024-06-05 09:00:00", optChargeStartTime="2024-06-05T03:15:00.000Z",
                 location={"state": "Uttar Pradesh", "lat": 28.5, "long": 77.4})]
    return facts.session_fact(make_feeds(spark, shifts, b))


def test_all_weekdays_present(spark, small):
    got = {r["dow"]: r for r in punctuality.punctuality_by_weekday(spark, small).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    assert got[1]["total"] == 2 and got[3]["total"] == 1
    assert got[2]["total"] == 0 and got[2]["late_pct"] is None and got[2]["day"] == "Tuesday"


def test_weekday_city_has_seven_rows_per_city(spark, small):
    got = punctuality.punctuality_by_weekday(spark, small, by_city=True).collect()
    assert len(got) == 21


def test_peak_ties_go_to_first(spark, small):
    got = {(r["kind"], r["role"]): (r["value"], r["n"]) for r in punctuality.peak_weekday_hour(spark, small).collect()}
    assert got[("weekday", "busiest")] == ("Monday", 2)
    assert got[("weekday", "quietest")] == ("Tuesday", 0)
    assert got[("hour", "busiest")] == ("9", 1)  # three hours with one session each: smallest hour wins
    assert got[("hour", "quietest")] == ("9", 1)


def test_best_worst_city_tie_and_empty(spark, small):
    early = small.withColumn("reach_ts", F.col("booked_ts") - F.expr("INTERVAL 20 MINUTES"))
    got = {r["role"]: (r["city"], r["n"]) for r in punctuality.city_best_worst(early).collect()}
    assert got == {"best": ("Delhi", 1), "worst": ("Delhi", 1)}
    late = small.withColumn("reach_ts", F.col("booked_ts") + F.expr("INTERVAL 1 MINUTE"))
    assert punctuality.city_best_worst(late).count() == 0


def test_subscription_extremes_tie(small):
    got = {r["role"]: r["type"] for r in customers.geo_type_extremes(small).collect()}
    assert got == {"most": "GoldMonthly", "least": "GoldMonthly"}


def test_weekday_wide_fills_zeros(small):
    got = {r["type"]: r for r in customers.subscription_by_weekday_wide(small).collect()}
    assert got["GoldMonthly"]["Monday"] == 1 and got["GoldMonthly"]["Tuesday"] == 0


def test_weekday_wide_takes_any_plan_names(small):
    names = ["Gold", "gold", "Gold.Plus", "day", "type", "a`b", *map(str, range(1100))]
    plans = small.limit(1).withColumn("subscription", F.explode(F.array(*map(F.lit, names))))
    got = {r["type"]: r["Monday"] for r in customers.subscription_by_weekday_wide(plans).collect()}
    assert got == {n: 1 for n in names}


def test_period_headlines(small):
    """Two vans: one with two sessions in one week, one with a session in the next month."""
    rows = small.limit(1).select("*", F.posexplode(F.array(*[F.struct(F.lit(d).cast("date").alias("d"), F.lit(e).alias("e"), F.lit(k).cast("double").alias("k")) for d, e, k in (
        ("2024-07-29", "A", 10), ("2024-07-31", "A", None), ("2024-08-05", "B", 5.01), ("2024-09-01", "B", 99))])))
    rows = rows.withColumns({"actual_date": F.col("col.d"), "epod": F.col("col.e"), "kwh": F.col("col.k")})
    span = SessionFilter(lo=dt.date(2024, 7, 30), hi=dt.date(2024, 8, 31))
    got = {tuple(r) for r in fleet.period_headlines(rows, span).collect()}
    d = dt.date
    assert got == {
        ("range", d(2024, 7, 30), 2, 2, 5.01, 1.0),
        ("week", d(2024, 7, 29), 1, 1, None, 1.0), ("week", d(2024, 8, 5), 1, 1, 5.01, 1.0),
        ("month", d(2024, 7, 1), 1, 1, None, 1.0), ("month", d(2024, 8, 1), 1, 1, 5.01, 1.0),
    }
    nothing = SessionFilter(lo=d(2020, 1, 1), hi=d(2020, 1, 2))
    assert [tuple(r) for r in fleet.period_headlines(rows, nothing).collect()] == [("range", d(2020, 1, 1), 0, 0, None, None)]


def test_customer_retention(small):
    """x returns with a plan, y without one; z is seen in the last month only."""
    visits = [("x", "Delhi", "2024-12-03", "G"), ("x", "Delhi", "2024-12-09", None), ("x", "Noida", "2025-01-02", "H"),
              ("y", "Delhi", "2024-12-05", "G"), ("y", "Delhi", "2025-01-05", None), ("z", "Delhi", "2025-01-07", None), (None, "Delhi", "2024-12-05", "G")]
    rows = small.sparkSession.createDataFrame(visits, "customer_uid string, city string, actual_date string, subscription string").withColumn("actual_date", F.to_date("actual_date"))
    got = {tuple(r) for r in customers.customer_retention(rows).collect()}
    assert got == {("Delhi", 2024, 12, 2, 2, 100.0, 2, 1, 50.0), ("Noida", 2025, 1, 1, None, None, 1, None, None), ("Delhi", 2025, 1, 2, None, None, 0, None, None)}


def test_empty_session_reports(spark, small):
    none = small.filter(F.lit(False))
    overall = punctuality.punctuality_overall(none).first()
    assert overall["total"] == 0 and overall["sla_pct"] is None
    assert punctuality.cancellations(none).first()["sessions"] == 0
    assert customers.geo_type_extremes(none).count() == 0
    assert fleet.vehicle_min_max(none).count() == 0


def test_filter_options_stay_on_the_executors(spark):
    schema = "actual_date date, customer string, subscription string, epod string, city string"
    rows = [(dt.date(2024, 6, 2), "b", "x", None, None), (dt.date(2024, 6, 1), "a", "x", None, "c"), (dt.date(2024, 6, 3), None, None, None, None)]
    options = filter_options(spark.createDataFrame(rows, schema))
    assert tuple(options.first()) == (dt.date(2024, 6, 1), dt.date(2024, 6, 3), ["a", "b"], ["x"], [], ["c"])
    assert tuple(filter_options(spark.createDataFrame([], schema)).first()) == (None, None, [], [], [], [])
    # A scalar subquery would bring its list to the driver.
    assert "subquery" not in options._jdf.queryExecution().toString().lower()


def test_laws_between_reports(spark):
    root = data_root("sf0.001")
    overall = jobs.punctuality_overall(spark, root).first()
    assert overall["before"] + overall["on_time"] + overall["late"] == overall["total"]
    by_city = jobs.punctuality_by_city(spark, root).groupBy().sum("n").first()[0]
    assert by_city == overall["total"]
    weekly = jobs.weekly_kpi(spark, root).agg(F.sum("d_sessions"), F.sum("v_sessions")).first()
    daily = jobs.daily_kpi(spark, root).agg(F.sum("d_sessions"), F.sum("v_sessions")).first()
    assert tuple(weekly) == tuple(daily)
    funnel = jobs.session_funnel(spark, root).orderBy("stage_no").collect()
    assert funnel[-1]["rows"] == jobs.session_fact(spark, root).count()
    assert all(a["rows"] >= b["rows"] for a, b in zip(funnel, funnel[1:]))


def test_long_forms_pivot_back(spark):
    root = data_root("sf0.001")
    long = jobs.daily_kpi_long(spark, root)
    wide = long.groupBy("date").pivot("metric").agg(F.first("value"))
    daily = jobs.daily_kpi(spark, root)
    joined = daily.join(wide.select("date", F.col("d_sessions").alias("x"), F.col("dv_ratio").alias("y")), "date")
    assert joined.filter((F.col("x") != F.col("d_sessions")) | (F.col("y") != F.col("dv_ratio"))).count() == 0
    assert joined.count() == daily.count()
    stats_long = jobs.operator_stats_long(spark, root)
    assert stats_long.filter(F.col("operator_uid") == "Total").count() == 10


def _rank_ok(values, got, q, tol):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= tol * n + 1 for r in ranks)


def test_approx_quantiles_against_brute_force(spark):
    root = data_root("sf0.01")
    sessions = jobs._sessions(spark, root)
    exact = {r["epod"]: r["ks"] for r in sessions.filter("kwh IS NOT NULL").groupBy("epod")
             .agg(F.collect_list("kwh").alias("ks")).collect()}
    for r in fleet.kwh_quantiles_approx(sessions).collect():
        assert r["n"] == len(exact[r["epod"]])
        assert _rank_ok(exact[r["epod"]], r["p50"], 0.5, 0.01)
        assert _rank_ok(exact[r["epod"]], r["p90"], 0.9, 0.01)


def test_distinct_customers_within_five_percent(spark):
    root = data_root("sf0.01")
    got = jobs.distinct_customers_approx(spark, root)
    sessions = jobs._sessions(spark, root).filter("customer_uid IS NOT NULL")
    exact = sessions.groupBy("city", F.year("actual_date").alias("year"), F.month("actual_date").alias("month")).agg(
        F.count_distinct("customer_uid").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = got.join(exact, ["city", "year", "month"])
    assert j.count() == got.count() == exact.count()
    assert j.filter(F.abs(F.col("customers_approx") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert j.filter(F.col("sessions") != F.col("n")).count() == 0


def test_filter_sessions_lists(spark, small):
    from fleetlens.plans.filters import SessionFilter

    assert SessionFilter(cities=["Delhi"]).apply(small).count() == 1
    assert SessionFilter(subscriptions=["Gold-Monthly"]).apply(small).count() == 2
    assert SessionFilter(lo=dt.date(2024, 6, 4)).apply(small).count() == 1
    with pytest.raises(ValueError):
        SessionFilter(lo=dt.date(2024, 7, 1), hi=dt.date(2024, 6, 1)).apply(small)


def test_late_arrival_causes(spark):
    """One van's day: a customer, a self charge, a late session, and an early one on the next day."""
    at = dict(location={"state": "Delhi", "lat": 28.6, "long": 77.2})
    b = [booking("B1", fromTime="2024-06-03 10:00:00", optChargeStartTime="2024-06-03T04:15:00.000Z", optChargeEndTime="2024-06-03T05:00:00.000Z", **at),
         booking("B2", fromTime="2024-06-03 10:29:00", optChargeStartTime="2024-06-03T05:30:00.000Z", **at),
         booking("B3", fromTime="2024-06-03 13:00:00", optChargeStartTime="2024-06-03T07:45:00.000Z", **at),
         booking("B4", fromTime="2024-06-04 10:00:00", optChargeStartTime="2024-06-04T04:15:00.000Z", **at)]
    s = [shift(i, bookingUid=x["uid"], bookingFromTime=x["fromTime"]) for i, x in enumerate(b)]
    s.append(shift(9, donorVMode="TRUE", bookingStatus=None, selfChargeStart="2024-06-03 12:00:00", calcSelfChargeDuration="30"))
    feeds = make_feeds(spark, s, b)
    got = punctuality.late_arrival_causes(facts.session_fact(feeds), feeds.bookings, facts.vmode_fact(feeds.shifts, feeds.plate_fixes))
    assert {tuple(r) for r in got.collect()} == {("none", None, 2, 0, 0.0), ("customer", -30, 1, 1, 100.0), ("self", 30, 1, 1, 100.0)}


def test_daily_kpi_with_other_cities(spark):
    cfg = FleetConfig(state_to_city=(("Haryana", "Gurugram"), ("Punjab", "Mohali")))
    feeds = make_feeds(spark, [shift(1, bookingUid="B1", bookingFromTime="2024-06-03 10:00:00")],
                       [booking("B1", location={"state": "Punjab", "lat": 30.7, "long": 76.7})])
    table = daily.daily_kpi(facts.session_fact(feeds, cfg), facts.vmode_fact(feeds.shifts, feeds.plate_fixes, cfg), cfg)
    assert [(r["gurugram"], r["mohali"]) for r in table.collect()] == [(0, 1)]
    assert daily.daily_kpi_long(table, cfg).filter("metric = 'mohali' and value = 1").count() == 1
