"""Daily KPIs and operator statistics on hand-built rows: a day with only
self charges, operators with only one kind of activity, and years kept
apart in weekly and monthly groupings."""

import datetime as dt

import pytest

from feeds import booking, make_feeds, shift
from fleetlens.plans import daily, facts, fleet, operator_reports


@pytest.fixture(scope="module")
def world(spark):
    shifts = [
        shift(1, bookingUid="B1", bookingFromTime="2024-06-03 10:00:00", driverUid="D1"),
        shift(2, bookingUid="B2", bookingFromTime="2024-06-03 21:00:00", driverUid="D1", licensePlate="AB02C2"),
        shift(3, bookingUid="B3", bookingFromTime="2023-06-05 10:00:00", driverUid="D1"),
        # D2 only charges vans: a real charge on 4 June, a short one on 5 June
        shift(4, shiftUid="S9", driverUid="D2", donorVMode="TRUE", bookingStatus=None, licensePlate="ab01c1_r",
              selfChargeStart="2024-06-04 09:00:00", calcSelfChargeDuration="15", selfChargeStationName="WU_A",
              shiftStartedAt="2024-06-04T02:00:00.000Z", shiftEndedAt="2024-06-04T06:30:00.000Z"),
        shift(5, shiftUid="S9", driverUid="D2", donorVMode="TRUE", bookingStatus=None,
              selfChargeStart="2024-06-05 09:00:00", calcSelfChargeDuration="14.99", selfChargeStationName=None),
    ]
    bookings = [booking("B1"), booking("B2", fromTime="2024-06-03 21:00:00", optChargeStartTime="2024-06-03T15:31:00.000Z"),
                booking("B3", fromTime="2023-06-05 10:00:00", optChargeStartTime="2023-06-05T04:00:00.000Z")]
    f = make_feeds(spark, shifts, bookings)
    sessions = facts.session_fact(f)
    vmode = facts.vmode_fact(f.shifts, f.plate_fixes)
    return f, sessions, vmode


def test_daily_kpi_with_self_charge_only_day(world):
    _, sessions, vmode = world
    got = {r["date"]: r for r in daily.daily_kpi(sessions, vmode).collect()}
    assert sorted(got) == [dt.date(2023, 6, 5), dt.date(2024, 6, 3), dt.date(2024, 6, 4)]
    v_only = got[dt.date(2024, 6, 4)]
    assert (v_only["d_sessions"], v_only["v_sessions"], v_only["sla_pct"], v_only["dv_ratio"]) == (0, 1, 0.0, 0.0)
    assert (v_only["best_epod_n"], v_only["worst_epod_n"], v_only["wall_unit"]) == (0, 0, 1)
    d = got[dt.date(2024, 6, 3)]
    assert (d["d_sessions"], d["day"], d["night"], d["delay"], d["t30"], d["dv_ratio"]) == (2, 1, 1, 1, 0, 2.0)
    assert (d["best_epod_n"], d["worst_epod_n"]) == (1, 1)
    assert got[dt.date(2023, 6, 5)]["week_no"] == 1 and d["week_no"] == 53  # 364 days later


def test_monthly_keeps_years_apart(world):
    _, sessions, vmode = world
    months = {(r["year"], r["month"]): r for r in daily.monthly_kpi(daily.daily_kpi(sessions, vmode), sessions).collect()}
    assert set(months) == {(2023, 6), (2024, 6)}
    assert months[(2024, 6)]["v_sessions"] == 1 and months[(2024, 6)]["sla_pct"] == 50.0
    weekly = fleet.vehicle_weekly(sessions).collect()
    assert {(r["iso_year"], r["iso_week"]) for r in weekly} == {(2023, 23), (2024, 23)}


def test_operator_stats_zero_fill(world, spark):
    f, sessions, vmode = world
    shifts = facts.shift_fact(f.shifts, sessions, vmode)
    names = facts.operator_names(f.shifts)
    got = {r["operator_uid"]: r for r in operator_reports.operator_stats(sessions, vmode, shifts, names).collect()}
    d1, d2 = got["D1"], got["D2"]
    assert (d1["total_sessions"], d1["d_days"], d1["v_sessions"], d1["displayed_v"], d1["unique_shifts"]) == (3, 2, 0, 0, 2)
    assert (d2["total_sessions"], d2["d_days"], d2["avg_sessions"], d2["v_sessions"], d2["v_days"], d2["displayed_v"]) == \
        (0, 0, None, 1, 1, 2)
    assert d2["shift_hours"] == pytest.approx(4.5) and d2["avg_shift_hours"] == pytest.approx(4.5)
    total = operator_reports.operator_stats_total(operator_reports.operator_stats(sessions, vmode, shifts, names)).first()
    assert (total["total_sessions"], total["d_days"], total["v_days"], total["unique_shifts"]) == (3, 2, 1, 3)
    assert total["avg_sessions"] == pytest.approx(1.5)


def test_station_and_plate_of_self_charges(world):
    _, _, vmode = world
    rows = {r["export_row"]: r for r in vmode.collect()}
    assert rows[4]["plate"] == "AB01C1" and rows[4]["real_charge"] is True
    assert rows[5]["station"] == "Unknown" and rows[5]["station_type"] == "CPO" and rows[5]["real_charge"] is False
