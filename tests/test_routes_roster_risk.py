"""Routes, dispatch, rosters, lost demand, plates and lateness, on rows made by hand or against a plain rule."""

import datetime as dt
import math
import random

import pytest

from feeds import booking, make_feeds, shift
from fleetlens.plans import demand, places, plates, risk
from test_places_and_conflicts import km


def t(day, hour, minute=0):
    return dt.datetime(2024, 6, day, hour, minute)


def test_van_route_km_by_hand(spark):
    a, b = (28.5, 77.2), (28.500009, 77.2)  # a metre apart
    rows = [("V1", 2, t(3, 10), *b), ("V1", 1, t(3, 10), *a), ("V1", 3, t(3, 9), *b), ("V1", 4, None, *a), ("V1", 5, t(3, 11), None, 77.0), ("V2", 6, t(3, 9), *a), ("V2", 7, t(4, 9), *a)]
    sessions = spark.createDataFrame([(e, x, t(3, 0).date() if x != 7 else t(4, 0).date(), r, la, lo) for e, x, r, la, lo in rows],
                                     "epod string, export_row long, actual_date date, reach_ts timestamp_ntz, lat double, lon double")
    sheets = spark.createDataFrame([(1, "V1", t(3, 0).date(), 50.0), (2, "V1", t(3, 0).date(), 0.001), (2, "V1", t(3, 0).date(), 0.0), (1, "V2", t(3, 0).date(), 0.0), (1, None, t(3, 0).date(), 9.0)],
                                   "sheet_id long, epod_name string, km_date date, km double")
    got = {r["epod"]: tuple(r)[2:] for r in places.van_route_km(sessions, sheets).collect()}
    assert got == {"V1": (3, pytest.approx(2 * km(a, b), rel=1e-6), 0.001, True), "V2": (1, 0.0, 0.0, False)}


def plain_plan(charges):
    """One charge at a time, looking at every van."""
    plan, vans = {}, []
    for row, booked, lasts, spot in sorted(charges, key=lambda c: (c[1], c[0])):
        near = []
        for i, (free, at, stops) in enumerate(vans):
            metres = round(km(at, spot) * 1000)
            if free + dt.timedelta(milliseconds=120 * metres) <= booked:
                near.append((metres, i))
        metres, van = min(near) if near else (None, len(vans))
        if van == len(vans):
            vans.append((None, None, 0))
        vans[van] = (booked + lasts, spot, vans[van][2] + 1)
        plan[row] = (van + 1, vans[van][2], metres)
    return plan


def test_dispatch_plan_against_plain_rule(spark):
    rng = random.Random(3)
    charges = [(i, t(3, 8) + dt.timedelta(minutes=15 * rng.randrange(30)), dt.timedelta(minutes=rng.randrange(5, 90)), (28.5 + rng.randrange(4) / 50, 77.2 + rng.randrange(4) / 50)) for i in range(120)]
    rows = [(i, "Delhi", booked, t(4, 1), t(4, 1) + lasts, *spot) for i, booked, lasts, spot in charges]
    rows += [(900, "Noida", t(3, 8), t(3, 8), t(3, 9), 28.5, 77.2), (901, "Noida", None, t(3, 8), t(3, 9), 28.5, 77.2), (902, "Noida", t(3, 9), t(3, 8), t(3, 9), None, 77.2)]
    table = spark.createDataFrame(rows, "export_row long, city string, booked_ts timestamp_ntz, reach_ts timestamp_ntz, end_ts timestamp_ntz, lat double, lon double")
    got = {r["export_row"]: tuple(r)[3:] for r in places.dispatch_plan(table).collect()}
    assert got == plain_plan(charges) | {900: (1, 1, None)}


def test_roster_coverage_by_hand(spark):
    """Shift times are on a clock 5:30 behind."""
    shifts = [shift(2, shiftUid="S1", shiftEndedAt="2024-06-03T23:00:00.000Z"), shift(1, shiftUid="S1", shiftStartedAt="2024-06-03T02:30:00.000Z", shiftEndedAt="2024-06-03T04:00:00.000Z"),
              shift(3, shiftUid="S2", shiftStartedAt="2024-06-03T03:30:00.000Z", shiftEndedAt="2024-06-03T04:30:00.000Z"), shift(4, shiftUid="S3", shiftEndedAt=None)]
    duty = demand.duty_times(make_feeds(spark, shifts, []).shifts)
    assert [tuple(r) for r in duty.collect()] == [("D1", t(3, 8), t(3, 10))]
    charges = spark.createDataFrame([("D1", t(3, 8), t(3, 8, 30)), ("D1", t(3, 10), t(3, 11, 15)), ("D9", t(3, 9), t(3, 9, 15))], "operator_uid string, reach_ts timestamp_ntz, end_ts timestamp_ntz")
    got = {r["hour"]: tuple(r)[2:] for r in demand.roster_coverage(duty, charges).collect()}
    assert got == {8: (1.0, 0.5, 1, 0), 9: (1.0, 0.25, 1, 1), 10: (0.0, 1.0, 1, 1), 11: (0.0, 0.25, 0, 0)}


def test_lost_demand_by_hand(spark):
    def at(uid, time, **more):
        return booking(uid, fromTime=f"2024-06-{time}:00", **more)

    bookings = [at("B1", "03 10:00", canceled=True), at("B2", "04 10:00"), at("B3", "04 10:01"), at("B4", "03 09:59"), at("B5", "03 10:00", firstName=None),
                at("B6", "04 09:00", firstName=None), at("B7", "03 10:30", location=None), at("B7", "03 10:30", location=None)]
    feeds = make_feeds(spark, [shift(1, bookingUid="B2"), shift(2, bookingUid="B6"), shift(3, bookingUid="B3", bookingStatus="completed ")], bookings)
    got = {(r["city"], r["hour"]): tuple(r)[2:] for r in demand.lost_demand(feeds.bookings, feeds.shifts).collect()}
    # B2 makes up for B1 just within a day and for B7, but not for B4; B3 comes after it.
    assert got == {("Gurugram", 10): (4, 1, 1, 2, 1, 2, 50.0), ("Gurugram", 9): (2, 1, 0, 1, 0, 1, 50.0), ("Other", 10): (1, 0, 0, 1, 1, 0, 0.0)}


def test_plate_suggestions_by_hand(spark):
    vans = [("V1", "AB01C1"), ("V2", "AB02C2"), ("V3", "ZZ99ZZ99")]
    shifts = [shift(1, licensePlate="ab01c2"), shift(2, licensePlate="AB01C1"), shift(3, licensePlate="AB02C2"), shift(4, licensePlate="AB02C2"),
              shift(5, licensePlate="AB01C2_R", shiftUid="S2"), shift(6, licensePlate="Z99ZZ99", shiftUid="S3"), shift(7, licensePlate="QQ", shiftUid="S3"), shift(8, licensePlate=None)]
    feeds = make_feeds(spark, shifts, [], vans=vans)
    got = {r["plate"]: tuple(r)[1:] for r in plates.plate_fix_suggestions(plates.plates_by_shift(feeds.shifts, feeds.plate_fixes, feeds.vehicles), feeds.vehicles).collect()}
    assert got == {"AB01C2": (2, 2, "V2", 1, "V1", 1, False), "Z99ZZ99": (1, 1, None, 0, "V3", 1, False), "QQ": (1, 1, None, 0, None, None, False)}


def lateness(spark, months, late_at):
    """Forty sessions an hour and month in each city; ``late_at`` tells how many in ten are late."""
    rows = [(i, dt.date(2024, m, 5), city, dt.datetime(2024, m, 5, h), dt.datetime(2024, m, 5, h, 1 if i % 10 < late_at(city, h, m) else 0))
            for m in months for city in ("Delhi", "Noida") for h in range(24) for i in range(40)]
    return spark.createDataFrame(rows, "export_row long, actual_date date, city string, booked_ts timestamp_ntz, reach_ts timestamp_ntz")


def test_late_risk_learns_from_earlier_months_only(spark):
    def rule(city, hour, month):
        return 9 if month == 9 else 6 if city == "Delhi" and hour < 12 else 1

    sessions = lateness(spark, (6, 7, 8, 9), rule)
    got = risk.late_risk(sessions, risk.late_chances(risk.lateness_by_month(sessions))).toPandas()
    assert len(got) == 3 * 2 * 24 * 40 and got["p_late"].between(0, 1).all()
    past = got[got["actual_date"] < dt.date(2024, 9, 1)]
    plain = (0.6 + 0.1 * 3) / 4
    assert ((past["p_late"] - past["late"]) ** 2).mean() < 0.9 * ((plain - past["late"]) ** 2).mean()
    # September's many late sessions leave its own chances as they are.
    assert got[got["actual_date"] >= dt.date(2024, 9, 1)]["p_late"].mean() == pytest.approx(plain, abs=0.02)


def test_late_risk_without_a_pattern_and_for_bookings_to_come(spark):
    sessions = lateness(spark, (6, 7), lambda city, hour, month: 2)
    chances = risk.late_chances(risk.lateness_by_month(sessions)).toPandas()
    assert {m.month for m in chances["month"]} == {7, 8} and len(chances) == 2 * 2 * 24
    assert all(math.isclose(p, 0.2) for p in chances["p_late"])
