"""The newest bookings of a window, with the limit inside a day and inside a second."""

import datetime as dt

import pytest

from fleetlens.plans.bookings import charged_between, newest_bookings

SCHEMA = "uid string, created timestamp_ntz, chargedAt timestamp_ntz"


def made_up_bookings():
    start = dt.datetime(2024, 6, 1, 23, 59, 58)
    # Several bookings in most seconds, some within the same microsecond, over midnight.
    return [(f"U{i:03d}", start + dt.timedelta(seconds=i // 6, microseconds=i % 2), start) for i in range(60)]


@pytest.mark.parametrize("limit", [0, 1, 5, 11, 12, 13, 40, 59, 60, 1000])
def test_newest_bookings(spark, limit):
    rows = made_up_bookings()
    got = [tuple(r) for r in newest_bookings(spark.createDataFrame(rows, SCHEMA), limit).collect()]
    assert got == sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)[:limit]


def test_window_bounds_and_copies(spark):
    day = dt.datetime(2024, 6, 1)
    rows = [("A", day, day), ("A", day, day), ("B", day, day + dt.timedelta(days=1, microseconds=-1)), ("C", day, day + dt.timedelta(days=1)), ("D", day, None)]
    bookings = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r["uid"] for r in charged_between(bookings, day.date(), day.date()).collect()) == ["A", "B"]
    with pytest.raises(ValueError):
        charged_between(bookings, dt.date(2024, 6, 2), day.date())
