"""Waiting points, feed conflicts, cancellation notice and the energy balance on rows made by hand."""

import math
import random

import pytest

from feeds import booking, make_feeds, shift
from fleetlens.plans import conflicts, places


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def plain_points(spots, k, rounds):
    lats = [s[0] for s in spots]
    points = [(min(lats) + (i + 0.5) / k * (max(lats) - min(lats)), sum(s[1] for s in spots) / len(spots)) for i in range(k)]
    for step in range(rounds + 1):
        near = [min(range(k), key=lambda i: (km(s, points[i]), i)) for s in spots]
        if step == rounds:
            break
        for i in range(k):
            mine = [s for s, n in zip(spots, near) if n == i]
            if mine:
                points[i] = (sum(s[0] for s in mine) / len(mine), sum(s[1] for s in mine) / len(mine))
    mine = [[km(s, points[i]) for s, n in zip(spots, near) if n == i] for i in range(k)]
    return [(*points[i], len(mine[i]), sum(mine[i]) / len(mine[i]) if mine[i] else None) for i in range(k)]


@pytest.mark.parametrize("k,rounds", [(5, 20), (3, 1), (1, 0)])
def test_standby_points_against_plain_python(spark, k, rounds):
    rng = random.Random(1)
    cities = {"Delhi": [(28.5 + rng.random() / 5, 77 + rng.random() / 5) for _ in range(60)], "Noida": [(28.5, 77.4)] * 3 + [(28.9, 77.4)]}
    rows = [(city, *spot) for city, spots in cities.items() for spot in spots] + [("Delhi", None, 77.0), ("Gurugram", None, None)]
    sessions = spark.createDataFrame(rows, "city string, lat double, lon double")
    got = {(r["city"], r["point_no"]): tuple(r)[2:] for r in places.standby_points(places.session_places(sessions), k, rounds).collect()}
    want = {(city, i): row for city, spots in cities.items() for i, row in enumerate(plain_points(spots, k, rounds), 1)}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][2] == row[2] and got[key][:2] == pytest.approx(row[:2], abs=1e-9)
        assert got[key][3] == (row[3] if row[3] is None else pytest.approx(row[3], abs=1e-6))


def test_booking_conflicts_by_hand(spark):
    import datetime as dt

    charged = dt.datetime(2024, 6, 3, 10)
    bookings = [booking("B1", canceled=True), booking("B1", canceled=True), booking("B2", chargedAt=charged), booking("B3", chargedAt=charged, driverUid=None),
                booking("B4", chargedAt=charged), booking("B5", canceled=None, fromTime="TBD")]
    shifts = [shift(9, bookingUid="B1", bookingFromTime="2024-06-03T10:00:00"), shift(3, bookingUid="B1", driverUid="D2", bookingStatus=None),
              shift(4, bookingUid="B3", driverUid="D7", bookingStatus="completed ", bookingFromTime="2024-06-03 10:00:01"),
              shift(5, bookingUid="B4", donorVMode="TRUE"), shift(6, bookingUid="B5", bookingFromTime="2024-06-03 10:00:00"), shift(7)]
    feeds = make_feeds(spark, shifts, bookings)
    got = sorted(tuple(r) for r in conflicts.booking_conflicts(feeds.bookings, feeds.shifts).collect())
    assert got == [
        ("B1", "canceled_completed", 2, [3, 9]), ("B1", "other_operator", 2, [3, 9]), ("B2", "charged_no_activity", 0, []),
        ("B3", "charged_not_completed", 1, [4]), ("B3", "other_time", 1, [4]), ("B4", "charged_no_activity", 0, []),
    ]


def test_cancellation_notice_by_hand(spark):
    """Booked at 10:00 local time, which is 04:30 on the log's clock."""
    bookings = [booking(u, canceled=True, optChargeStartTime=None, cancelledPenalty=p) for u, p in (("B1", 1), ("B2", None), ("B3", 1), ("B4", 1))]
    feeds = make_feeds(spark, [], [*bookings, bookings[0], booking("B5"), booking("B6", canceled=True, fromTime="TBD")])
    log = [(1, "B1", "2024-06-03T04:15:00.000Z", "Customer "), (2, "B1", "2024-06-03T04:15:01.000Z", "customer"), (3, "B1", "2024-06-03T04:15:01.000Z", "customer"),
           (4, "B2", "2024-06-03T04:00:00.000Z", "CUSTOMER"), (5, "B2", "pending", "system"), (6, "B3", "2024-06-03T04:40:00.000Z", " "), (7, "B4", None, "system"),
           (8, "B5", "2024-06-03T04:00:00.000Z", "system"), (9, "B6", "2024-06-03T04:00:00.000Z", "system")]
    table = spark.createDataFrame(log, "cancelId long, bookingUid string, canceledAt string, canceledBy string")
    got = sorted(tuple(r) for r in conflicts.cancellation_notice(conflicts.cancellations_with_notice(feeds.bookings, table)).collect())
    first = 15 - 1 / 60
    middle = pytest.approx((30 + first) / 2)
    assert got == [("customer", 2, middle, middle, 1, 0, 1), ("unknown", 1, -10.0, -10.0, 1, 1, 1)]


def test_van_energy_balance_by_hand(spark):
    day = "2024-06-03 10:00:00"
    own = dict(donorVMode="TRUE", bookingStatus=None, selfChargeStart="2024-06-30 23:00:00")
    shifts = [
        shift(2, bookingUid="B1", bookingFromTime=day, totalUnitsCharged="-7"), shift(1, bookingUid="B1", bookingFromTime=day, totalUnitsCharged="5", licensePlate="XZ99"),
        shift(3, bookingUid="B2", bookingFromTime=day, totalUnitsCharged="0"), shift(4, bookingUid="B3", bookingFromTime=day, totalUnitsCharged="n/a"),
        shift(5, bookingUid="B3", bookingFromTime="2024-07-01 00:00:00", totalUnitsCharged="3", licensePlate="ab01ci_r"), shift(6, bookingFromTime=day),
        shift(7, **own, totalUnitsCharged="20"), shift(8, **own, totalUnitsCharged="20"), shift(9, **own, totalUnitsCharged=None),
        shift(10, **{**own, "selfChargeStart": "2021-06-30 23:00:00"}), shift(11, **own, licensePlate=None),
    ]
    feeds = make_feeds(spark, shifts, [])
    got = sorted(tuple(r) for r in conflicts.van_energy_balance(feeds.shifts, feeds.vehicles, feeds.plate_fixes).collect())
    # The first export of B1 names no known van, so its delivery belongs to none.
    assert got == [("E-POD 1", 2024, 6, 2, 2, 1, 0.0, 20.0, 20.0), ("E-POD 1", 2024, 7, 1, 0, 0, 3.0, 0.0, -3.0)]
