"""Versions of bookings by hand and against a plain statement of the rule, in any order and split of pages."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.sources.api_pages import latest_bookings
from fleetlens.sources.booking_store import BookingHistory, booking_versions

SCHEMA = "page_id long, record_no int, fetched_at timestamp_ntz, uid string, soc_start double, canceled boolean, state string"
STATE = ("soc_start", "canceled", "state")  # as in SCHEMA


def at(hour):
    return dt.datetime(2024, 6, 1) + dt.timedelta(hours=hour)


def test_versions_by_hand(spark):
    rows = [
        (1, 0, at(1), "U1", 40.0, False, "Delhi"),
        (2, 0, at(2), "U1", 40.0, False, "Delhi"),  # the same again: no new version
        (3, 0, at(3), "U1", 40.0, True, None),
        (4, 1, at(3), "U1", 40.0, True, "delhi"),  # fetched at the same time: the larger page id counts
        (4, 0, at(3), "U1", 1.0, True, "delhi"),
        (5, 0, at(4), "U1", 40.0, False, "Delhi"),  # back to the first state: a new version
        (5, 1, at(4), "u1", None, None, None),
    ]
    got = sorted(booking_versions(spark.createDataFrame(rows, SCHEMA)).drop("seen").collect())
    assert [tuple(r) for r in got] == [
        ("U1", 1, at(1), at(3), [], 40.0, False, "Delhi"),
        ("U1", 2, at(3), at(4), ["canceled", "state"], 40.0, True, "delhi"),
        ("U1", 3, at(4), None, ["canceled", "state"], 40.0, False, "Delhi"),
        ("u1", 1, at(4), None, [], None, None, None),
    ]


def made_up_records(seed=4):
    rng = random.Random(seed)
    return [(i // 3, i % 3, at(rng.randrange(12)), f"U{rng.randrange(6)}", rng.choice([None, 1.0, 2.0]), rng.choice([None, True]), rng.choice("ab")) for i in range(150)]


def plain_versions(records):
    """The rule, read off one booking at a time."""
    found = []
    for uid in {r[3] for r in records}:
        by_time = {r[2]: r[4:] for r in sorted((r for r in records if r[3] == uid), key=lambda r: (r[2], r[0], r[1]))}
        starts = []
        for time, state in by_time.items():
            if not starts or starts[-1][1] != state:
                starts.append((time, state))
        for i, (time, state) in enumerate(starts):
            changed = sorted(c for c, new, old in zip(STATE, state, starts[i - 1][1]) if new != old) if i else []
            until = starts[i + 1][0] if i + 1 < len(starts) else None
            found.append((uid, i + 1, time, until, changed, *state))
    return sorted(found, key=str)


@pytest.mark.parametrize("parts", [1, 4])
def test_stored_history_in_any_order_and_split(spark, tmp_path, parts):
    rows = made_up_records()
    want = plain_versions(rows)
    late_first = sorted(rows, key=lambda r: -r[0])
    history = BookingHistory(spark, str(tmp_path / "history"), parts)
    for part in (late_first[:50], late_first[50:60], late_first[60:], late_first[:50]):
        table = history.merge(spark.createDataFrame(part, SCHEMA))
    assert sorted((tuple(r) for r in table.drop("seen").collect()), key=str) == want
    open_ones = {r["uid"]: tuple(r[c] for c in STATE) for r in table.filter(F.col("valid_to").isNull()).collect()}
    current = latest_bookings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert open_ones == {r["uid"]: tuple(r[c] for c in STATE) for r in current}
