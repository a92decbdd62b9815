"""Punctuality from fetched pages, made up for the tests, in any order and number of refreshes."""

import datetime as dt
import json

import pytest

from fleetlens.operators.core import EmptySourceError
from fleetlens.sources.page_refresh import PageRefresh

PAGES = "page_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string"


def page(page_id, endpoint, *records, status=200):
    return page_id, endpoint, dt.datetime(2024, 6, 1) + dt.timedelta(hours=page_id), status, json.dumps({"data": records})


def booked(uid, start="2024-06-03T04:15:00.000Z", **more):
    return {"uid": uid, "fromTime": "2024-06-03 10:00:00", "optChargeStartTime": start, "location": {"state": "Delhi"}, **more}


def served(uid, **more):
    return {"shiftUid": "S1", "bookingUid": uid, "bookingStatus": "completed", "licensePlate": "ab01ci_r", "totalUnitsCharged": 5, **more}


@pytest.fixture()
def dims(spark):
    vans = spark.createDataFrame([("E-POD 1", "AB01C1")], "epod_name string, license_plate string")
    return vans, spark.createDataFrame([("AB01CI", "AB01C1")], "raw_plate string, fixed_plate string")


MADE_UP = [
    page(1, "bookings", booked("B1"), booked("B2"), booked("B3", location={"state": "Punjab"}), {"no": "uid"}),
    page(2, "drivers-shifts", served("B1"), served("B2", totalUnitsCharged="0"), served("B3"), served("B4"), served(None)),
    page(3, "bookings", booked("B4", start=None), booked("B5", fromTime="2021-06-03 10:00:00"), booked("B6")),
    page(4, "drivers-shifts", served("B5"), served("B6", licensePlate="XZ1"), served("B2", totalUnitsCharged=None), {"no": "shiftUid"}),
    page(5, "bookings", status=500),
    page(6, "bookings", booked("B1", start="2024-06-03T04:31:00.000Z")),  # the van came a minute late after all
]
#: B1 late, B2 just 15 minutes early, B4 without an arrival: on time.
FIGURES = [("Delhi", dt.date(2024, 6, 3), 1, 1, 1, 3, 66.67)]


@pytest.mark.parametrize("loads", [[MADE_UP], [MADE_UP[3:], MADE_UP[:3]], [[p] for p in MADE_UP[::-1] if p[3] == 200] + [MADE_UP]])
def test_order_and_number_of_refreshes_do_not_matter(spark, tmp_path, dims, loads):
    refresh = PageRefresh(spark, str(tmp_path), parts=4)
    for pages in loads:
        refresh.load(spark.createDataFrame(pages, PAGES))
    assert [tuple(r) for r in refresh.punctuality(*dims).collect()] == FIGURES
    assert [(r["page_id"], r["reason"]) for r in refresh.rejected_pages.current().collect()] == [(5, "http_error")]
    assert sorted((r["page_id"], r["reason"]) for r in refresh.rejected_records.current().collect()) == [(1, "missing_uid"), (4, "missing_shiftUid")]


def test_later_page_corrects_a_reported_day(spark, tmp_path, dims):
    refresh = PageRefresh(spark, str(tmp_path), parts=4)
    refresh.load(spark.createDataFrame(MADE_UP[:1], PAGES))
    assert refresh.punctuality(*dims).collect() == []
    refresh.load(spark.createDataFrame(MADE_UP[1:2], PAGES))
    assert [tuple(r)[2:5] for r in refresh.punctuality(*dims).collect()] == [(1, 0, 0)]
    refresh.load(spark.createDataFrame(MADE_UP[5:], PAGES))
    assert [tuple(r)[2:5] for r in refresh.punctuality(*dims).collect()] == [(0, 0, 1)]
    with pytest.raises(EmptySourceError):
        refresh.load(spark.createDataFrame(MADE_UP[4:5], PAGES))
