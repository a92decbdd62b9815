"""Session fact rules on hand-built rows, each rule pinned by its own row."""

import datetime as dt

import pytest

from feeds import booking, make_feeds, rows, shift
from fleetlens.operators.core import EmptySourceError
from fleetlens.plans import facts


@pytest.fixture(scope="module")
def feeds(spark):
    shifts = [
        shift(1, bookingUid="B1", bookingFromTime="2024-06-03 10:00:00"),
        # re-export of row 1, later position: collapsed by the dedupe
        shift(2, bookingUid="B1", bookingFromTime="2024-06-03 10:00:00"),
        # same booking served by a second shift at the same time: earlier row wins
        shift(3, shiftUid="S2", bookingUid="B1", bookingFromTime="2024-06-03T10:00:00", licensePlate="AB02C2"),
        shift(4, bookingUid="B2", bookingFromTime="2024-06-03 11:00:00", bookingStatus="completed "),
        shift(5, bookingUid="B3", bookingFromTime="2024-06-03 12:00:00", totalUnitsCharged="0.0"),
        shift(6, bookingUid="B4", bookingFromTime="2024-06-03 13:00:00", totalUnitsCharged="#VALUE!"),
        shift(7, bookingUid="B5", bookingFromTime="2021-06-03 13:00:00"),
        shift(8, bookingUid="B6", bookingFromTime="TBD"),
        shift(9, bookingUid="NOPE", bookingFromTime="2024-06-03 14:00:00"),
        shift(10, bookingUid="B7", bookingFromTime="2024-06-03 15:00:00", licensePlate="xz99zz9"),
        shift(11, bookingUid="B8", bookingFromTime="2024-06-03 16:00:00", licensePlate="ab01ci_r"),
        shift(12, bookingUid="B9", bookingFromTime="2024-06-03 17:00:00"),
        shift(13, bookingUid="B10", bookingFromTime="2024-06-03 18:00:00", licensePlate=None),
        shift(14, bookingUid="B11", bookingFromTime="2024-06-03 19:00:00", totalUnitsCharged="-4"),
        shift(15, donorVMode="TRUE", bookingStatus=None, selfChargeStart="2024-06-03 20:00:00",
              calcSelfChargeDuration="14.99", selfChargeStationName="WU_A"),
    ]
    b = [booking(u) for u in ["B1", "B2", "B3", "B4", "B5", "B6", "B7", "B8", "B10", "B11"]]
    b.append(booking("B1"))  # identical re-delivery
    b.append(booking("B9", location={"state": "Punjab", "lat": 30.0, "long": 75.0}))
    return make_feeds(spark, shifts, b)


def test_session_fact_rows(feeds):
    got = rows(facts.session_fact(feeds), "export_row")
    assert [r["export_row"] for r in got] == [1, 6, 11, 14]
    by_row = {r["export_row"]: r for r in got}
    assert by_row[6]["kwh"] is None  # unknown energy is kept
    assert by_row[11]["plate"] == "AB01C1" and by_row[11]["epod"] == "E-POD 1"  # fixed plate
    assert by_row[14]["kwh"] == 4.0
    first = by_row[1]
    assert first["city"] == "Gurugram" and first["customer"] == "Cara Demo"
    assert first["reach_ts"] == dt.datetime(2024, 6, 3, 9, 45)
    assert first["booked_ts"] == dt.datetime(2024, 6, 3, 10, 0)
    assert first["cancel_penalty"] == 0


def test_rejects_and_funnel_are_consistent(feeds):
    rejects = rows(facts.rejects_unknown_vehicle(feeds), "export_row")
    assert [(r["export_row"], r["plate"]) for r in rejects] == [(10, "XZ99ZZ9"), (13, None)]
    funnel = {r["stage"]: (r["rows"], r["dropped"]) for r in facts.session_funnel(feeds).collect()}
    assert funnel["all"] == (15, 0)
    assert funnel["completed"] == (13, 2)
    assert funnel["with_booking"] == (12, 1)
    assert funnel["dated"] == (10, 2)
    assert funnel["deduplicated"] == (8, 2)
    assert funnel["nonzero_kwh"] == (7, 1)
    assert funnel["known_vehicle"] == (5, 2)
    assert funnel["in_city"] == (4, 1)


def test_cancel_penalty_derivation(spark):
    f = make_feeds(spark, [shift(1, bookingUid="B1", bookingFromTime="2024-06-03 10:00:00"),
                           shift(2, bookingUid="B2", bookingFromTime="2024-06-03 11:00:00"),
                           shift(3, bookingUid="B3", bookingFromTime="2024-06-03 12:00:00")],
                   [booking("B1", canceled=True), booking("B2", canceled=True, optChargeStartTime=None),
                    booking("B3", canceled=True, cancelledPenalty=0)])
    got = {r["export_row"]: r["cancel_penalty"] for r in facts.session_fact(f).collect()}
    assert got == {1: 1, 2: 0, 3: 0}


def test_empty_feed_fails(spark):
    f = make_feeds(spark, [shift(1, bookingUid="B1")], [])
    with pytest.raises(EmptySourceError):
        facts.checked_feeds(f)


def test_vmode_and_shift_facts(spark, feeds):
    vm = rows(facts.vmode_fact(feeds.shifts, feeds.plate_fixes), "export_row")
    assert len(vm) == 1 and vm[0]["real_charge"] is False and vm[0]["station_type"] == "Wall Unit"
    sf = facts.session_fact(feeds)
    sh = {r["shift_uid"]: r for r in facts.shift_fact(feeds.shifts, sf, facts.vmode_fact(feeds.shifts, feeds.plate_fixes)).collect()}
    assert sh["S1"]["shift_hours"] == pytest.approx(10.0)
    assert sh["S1"]["actual_date"] == dt.date(2024, 6, 3)


def test_operator_names_first_spelling(spark):
    f = make_feeds(spark, [shift(2, driverFirstName="ana ", driverLastName="Test"), shift(1), shift(3, driverLastName=None)], [])
    got = facts.operator_names(f.shifts).first()
    assert (got["operator"], got["rows"], got["name_variants"]) == ("Ana Test", 3, 2)
