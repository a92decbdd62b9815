"""Charges that run at once and the hourly forecast, on rows made by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from feeds import booking, make_feeds, shift
from fleetlens import jobs
from fleetlens.plans import demand, facts

CHARGES = "city string, epod string, reach_ts timestamp_ntz, end_ts timestamp_ntz"


def t(day, hour, minute=0, second=0):
    return dt.datetime(2024, 6, day, hour, minute, second)


def test_vans_needed_by_hand(spark):
    rows = [
        ("Delhi", "A", t(3, 10), t(3, 11)),
        ("Delhi", "B", t(3, 11), t(3, 12)),  # starts when the first ends: no second van
        ("Delhi", "A", t(3, 23, 30), t(4, 0, 30)),
        ("Delhi", "B", t(3, 23, 45), t(5, 0)),  # ends at midnight: not on the 5th
        ("Delhi", "B", t(4, 10), t(4, 10, 15, 30)),  # a van's own overlap counts
        ("Noida", "C", t(3, 9), t(3, 10)),
        ("Noida", "C", None, t(3, 10)),
        ("Noida", "C", t(3, 10), t(3, 10)),
    ]
    charges = demand.running_charges(spark.createDataFrame(rows, CHARGES))
    got = {(r["city"], r["date"].day): tuple(r)[2:] for r in demand.vans_needed(charges).collect()}
    assert got == {
        ("Delhi", 3): (4, 2, 2, t(3, 23, 45), 15.0),
        ("Delhi", 4): (3, 2, 2, t(4, 0), 45.5),  # carried over until 00:30, and again from 10:00
        ("Noida", 3): (1, 1, 1, t(3, 9), 60.0),
    }


def test_session_fact_with_the_end_of_the_charge(spark):
    feeds = make_feeds(spark, [shift(1, bookingUid="B1", bookingFromTime="2024-06-03 10:00:00")],
                       [booking("B1", optChargeEndTime="2024-06-03T05:00:00.000Z")])
    fact = facts.session_fact(feeds, also=["end_ts"])
    assert fact.columns == [*facts.SESSION_COLUMNS, "end_ts"]
    assert fact.first()["end_ts"] == t(3, 10, 30)


SESSIONS = "city string, actual_date date, actual_ts timestamp_ntz"


def sessions(spark, *moments):
    return spark.createDataFrame([("Delhi", m.date(), m) for m in moments], SESSIONS)


def forecast(df):
    return {(r["city"], r["date"], r["hour"]): (r["expected"], r["actual"]) for r in demand.demand_forecast(df).collect()}


def test_forecast_covers_the_whole_grid(spark):
    got = forecast(sessions(spark, t(1, 9), t(8, 9), t(8, 9, 30), t(15, 9)))
    first, last = dt.date(2024, 5, 19), dt.date(2024, 6, 22)
    assert {k[1] for k in got} == {first + dt.timedelta(i) for i in range((last - first).days + 1)}
    assert len(got) == 3 * 35 * 24
    assert got["Delhi", dt.date(2024, 6, 8), 9] == (1.0, 2)  # one past week is known, with one session
    assert got["Delhi", dt.date(2024, 6, 15), 9][0] in (2.0, 1.5)  # one or both of the weeks before
    assert got["Delhi", dt.date(2024, 6, 14), 9] == (0.0, 0)
    assert got["Noida", last, 9] == (0.0, None)


def test_forecast_never_sees_the_last_week(spark):
    day = dt.datetime(2024, 3, 1)
    moments = [day + dt.timedelta(days=i, hours=(i * 7 + j) % 24) for i in range(100) for j in range(i % 5)]
    known = [m for m in moments if m < day + dt.timedelta(90)]
    last = max(m.date() for m in known)
    full, part = forecast(sessions(spark, *moments)), forecast(sessions(spark, *known))
    same = [k for k in part if k in full and k[1] <= last + dt.timedelta(7)]
    assert len(same) > 1000 and all(full[k][0] == part[k][0] for k in same)


def test_forecast_of_nothing(spark):
    assert demand.demand_forecast(sessions(spark, t(1, 1)).limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_repeating_last_week(spark, scale):
    got = jobs.demand_forecast(spark, data_root(scale))
    fact = jobs.session_fact(spark, data_root(scale)).groupBy("city", F.date_add("actual_date", 7).alias("date"), F.hour("actual_ts").alias("hour")).count()
    both = got.filter("actual is not null").join(fact, ["city", "date", "hour"], "left").fillna(0, ["count"])
    ours, repeated = both.agg(F.sum((F.col("expected") - F.col("actual")) ** 2), F.sum((F.col("count") - F.col("actual")) ** 2)).first()
    assert ours < 0.8 * repeated
