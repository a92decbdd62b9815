"""The session fact against a plain-Python statement of its rules, on
random feed rows with dirty values (all made up for the test)."""

import datetime as dt
import random
import re

import pytest

from feeds import booking, make_feeds, shift
from fleetlens.plans import facts

CITY = {"Haryana": "Gurugram", "Uttar Pradesh": "Noida", "Delhi": "Delhi"}
FIXES = {"AB01CI": "AB01C1", "AB9": "AB02C2"}
VANS = {"AB01C1": "E-POD 1", "AB02C2": "E-POD 2", "AB03C3": "E-POD 3"}
TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{3}Z)?)$")
NUM_RE = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def parse_ts(text):
    if text is None or not TIME_RE.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "").replace("T", " "))
    except ValueError:
        return None


def to_num(text):
    return float(text) if text is not None and NUM_RE.match(text) else None


def plate_of(raw):
    if raw is None:
        return None
    p = raw.upper()
    p = p[:-2] if p.endswith("_R") else p
    return FIXES.get(p, p)


def expected(shifts, bookings):
    by_uid = {b["uid"]: b for b in bookings}
    groups = {}
    for s in shifts:
        ts = parse_ts(s["bookingFromTime"])
        if s["bookingStatus"] != "completed" or s["bookingUid"] not in by_uid or ts is None or ts.year <= 2021:
            continue
        key = (s["bookingUid"], ts)
        if key not in groups or s["exportRow"] < groups[key]["exportRow"]:
            groups[key] = s
    out = {}
    for (uid, ts), s in groups.items():
        kwh = to_num(s["totalUnitsCharged"])
        kwh = abs(kwh) if kwh is not None else None
        if kwh == 0:
            continue
        plate = plate_of(s["licensePlate"])
        b = by_uid[uid]
        city = CITY.get((b["location"] or {}).get("state"))
        if plate not in VANS or city is None:
            continue
        out[s["exportRow"]] = (uid, ts, plate, VANS[plate], city, kwh)
    return out


def random_feeds(seed):
    rnd = random.Random(seed)
    times = ["2024-06-03 10:00:00", "2024-06-03T10:00:00", "2024-06-03T10:00:00.000Z", "2024-06-04 09:30:00",
             "2021-06-03 10:00:00", "2024-06-31 10:00:00", "TBD", "", None]
    plates = ["AB01C1", "ab01c1", "AB01C1_R", "ab01ci_r", "AB9", "AB03C3", "XZ00", None]
    kwhs = ["10", "0", "0.0", "-3", "", "#VALUE!", None, "7.5"]
    states = ["Haryana", "Delhi", "Uttar Pradesh", "Punjab", " Delhi", None]
    statuses = ["completed", "completed", "completed", "completed ", "ongoing", None]
    uids = [f"B{i}" for i in range(12)]
    shifts = [shift(i, bookingUid=rnd.choice(uids + ["NOPE", None]), bookingFromTime=rnd.choice(times),
                    licensePlate=rnd.choice(plates), totalUnitsCharged=rnd.choice(kwhs),
                    bookingStatus=rnd.choice(statuses))
              for i in rnd.sample(range(1000), 80)]
    # copies of some rows, exported again later
    shifts += [dict(s, exportRow=s["exportRow"] + 5000) for s in rnd.sample(shifts, 10)]
    bookings = []
    for u in uids[:10]:
        state = rnd.choice(states)
        b = booking(u, location=None if state is None else {"state": state, "lat": 28.5, "long": 77.1})
        bookings.append(b)
        if rnd.random() < 0.3:
            bookings.append(dict(b))
    return shifts, bookings


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_session_fact_matches_rules(spark, seed):
    shifts, bookings = random_feeds(seed)
    f = make_feeds(spark, shifts, bookings, vans=[(e, p) for p, e in VANS.items()],
                   fixes=[(a, b, "test") for a, b in FIXES.items()])
    got = {r["export_row"]: (r["booking_uid"], r["actual_ts"], r["plate"], r["epod"], r["city"], r["kwh"])
           for r in facts.session_fact(f).collect()}
    assert got == expected(shifts, bookings)
    assert len(got) > 0
