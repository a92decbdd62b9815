"""Kilometre sheets and API pages on hand-built rows (made up for the tests,
including deliberately broken JSON bodies)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetlens.plans import km
from fleetlens.sources import api_pages

SHEET_SCHEMA = ("sheet_id bigint, sheet_name string, row_no int, name string, number string, "
                "days array<struct<header:string,km:string>>, total string")


def d(header, km_text):
    return {"header": header, "km": km_text}


def sheets(spark):
    return spark.createDataFrame([
        (1, "km_02.csv", 0, "E-POD 1", "AB01C1",
         [d("1/2", "10"), d(" 2/2 ", "-"), d("29/2", "5.5"), d("13/13", "7"), d("3/2", ""), d("4/2", None),
          d("5/2", "abc"), d("1/2", "2.5"), d("31/6", "9")], "100"),
        (1, "km_02.csv", 1, None, None, [d("1/2", "4")], None),
        (1, "km_02.csv", 2, "TOTAL", None, [d("1/2", "14")], None),
        (2, "km_03.csv", 0, "Total ", None, [d("1/3", "-")], None),
    ], SHEET_SCHEMA)


def test_km_long_rules(spark):
    got = {(r["row_no"], r["km_date"]): r["km"] for r in km.km_long(sheets(spark)).filter("sheet_id = 1").collect()}
    assert got == {
        (0, dt.date(2024, 2, 1)): 12.5,  # two cells of one date summed
        (0, dt.date(2024, 2, 2)): 0.0,  # '-' means no trips
        (0, dt.date(2024, 2, 29)): 5.5,  # leap day of the sheet year
        (1, dt.date(2024, 2, 1)): 4.0,  # unnamed rows are kept
    }
    # 'Total ' with a trailing space is not a summary row
    assert km.km_long(sheets(spark)).filter("sheet_id = 2").count() == 1


def test_km_sheet_audit(spark):
    got = {r["sheet_id"]: r.asDict() for r in km.km_sheet_audit(sheets(spark)).collect()}
    one = got[1]
    assert (one["rows"], one["summary_rows"], one["unnamed_rows"]) == (3, 1, 1)
    assert one["bad_headers"] == 2 and one["dash_cells"] == 1 and one["dropped_cells"] == 3
    assert one["has_total_column"] is True and got[2]["has_total_column"] is False


def pages(spark):
    rec = {"uid": "U1", "fromTime": "2024-06-03 10:00:00", "optBatteryBeforeChrg": "45.5", "optBatteryAfterChrg": 90,
           "canceled": "TRUE", "subscriptionName": 7, "location": {"state": "Delhi", "lat": 28.6}, "promoCode": "X"}
    body = json.dumps({"data": [rec, {"firstName": "no uid"}, {"uid": ""}, 5,
                                {"uid": "U2", "canceled": False, "optBatteryBeforeChrg": "n/a"}], "total": 5})
    rows = [
        (1, "bookings", dt.datetime(2024, 6, 3, 12), 200, body),
        (2, "bookings", dt.datetime(2024, 6, 3, 13), 500, '{"message": "upstream"}'),
        (3, "bookings", dt.datetime(2024, 6, 3, 14), 200, body[:40]),
        (4, "bookings", dt.datetime(2024, 6, 3, 15), 200, '{"data": null}'),
        (5, "bookings", dt.datetime(2024, 6, 3, 16), 200, '{"total": 0}'),
        (6, "bookings", dt.datetime(2024, 6, 3, 17), 200, '{"data": []}'),
        (7, "bookings", dt.datetime(2024, 6, 4, 9), 200,
         json.dumps({"data": [{"uid": "U1", "optBatteryBeforeChrg": 50, "canceled": "false"}]})),
        (8, "drivers-shifts", dt.datetime(2024, 6, 4, 9), 200,
         json.dumps({"data": [{"shiftUid": "S1", "donorVMode": "TRUE", "totalUnitsCharged": "-3.5",
                               "calcSelfChargeDuration": 15}]})),
    ]
    return spark.createDataFrame(rows, "page_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string")


def test_page_quarantine_reasons(spark):
    got = {r["page_id"]: r["reason"] for r in api_pages.page_quarantine(pages(spark)).collect()}
    assert got == {2: "http_error", 3: "bad_json", 4: "no_data", 5: "no_data"}


def test_text_after_the_document_is_bad_json(spark):
    """The bodies are broken on purpose."""
    bodies = ['{"data": []}', ' {"data": []}\n', '{"data": []} xyz', '{"data": []}, {}', '{"data": []}] x', "", "null"]
    rows = [(i, "bookings", None, 200, b) for i, b in enumerate(bodies)]
    made = spark.createDataFrame(rows, "page_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string")
    got = {r["page_id"]: r["reason"] for r in api_pages.page_quarantine(made).collect()}
    assert got == {2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "no_data"}


def test_booking_records_typed(spark):
    got = {(r["page_id"], r["record_no"]): r for r in api_pages.booking_records(pages(spark)).collect()}
    assert sorted(got) == [(1, 0), (1, 4), (7, 0)]
    first = got[(1, 0)]
    assert first["soc_start"] == 45.5 and first["soc_end"] == 90.0 and first["canceled"] is True
    assert first["subscription"] is None  # a number where text is expected
    assert first["state"] == "Delhi" and first["lat"] == 28.6 and first["lon"] is None
    assert got[(1, 4)]["soc_start"] is None and got[(1, 4)]["canceled"] is False
    rejected = {(r["page_id"], r["record_no"]): r["reason"] for r in api_pages.record_quarantine(pages(spark)).collect()}
    assert rejected == {(1, 1): "missing_uid", (1, 2): "missing_uid", (1, 3): "not_an_object"}


def test_shift_records_typed(spark):
    r = api_pages.shift_records(pages(spark)).first()
    assert (r["shift_uid"], r["v_mode"], r["kwh"], r["self_charge_min"]) == ("S1", True, -3.5, 15.0)


def test_upsert_latest_wins_in_any_split(spark):
    records = api_pages.booking_records(pages(spark))
    whole = {r["uid"]: (r["page_id"], r["soc_start"]) for r in api_pages.latest_bookings(records).collect()}
    assert whole == {"U1": (7, 50.0), "U2": (1, None)}
    first = api_pages.latest_bookings(records.filter(F.col("page_id") > 5))
    second = api_pages.latest_bookings(first.select(*records.columns).unionByName(records.filter(F.col("page_id") <= 5)))
    assert {r["uid"]: (r["page_id"], r["soc_start"]) for r in second.collect()} == whole


def test_booking_store_merge_is_idempotent_and_split_free(spark, tmp_path):
    from fleetlens.sources.booking_store import BookingStore

    records = api_pages.booking_records(pages(spark))
    store = BookingStore(spark, str(tmp_path / "bookings"))
    store.merge(records.filter(F.col("page_id") > 5))
    store.merge(records.filter(F.col("page_id") <= 5))
    once = {r["uid"]: (r["page_id"], r["record_no"]) for r in store.current().collect()}
    store.merge(records)  # the same records again
    again = {r["uid"]: (r["page_id"], r["record_no"]) for r in store.current().collect()}
    assert once == again == {"U1": (7, 0), "U2": (1, 4)}


def test_repeated_keys_count_once_and_are_parsed_once(spark):
    """The body repeats keys on purpose: the last value counts."""
    body = '{"data": [1], "data": [{"uid": "U0", "uid": "U9", "location": {"lat": 1, "lat": 2}}]}'
    made = spark.createDataFrame([(1, "bookings", None, 200, body)], "page_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string")
    assert api_pages.page_quarantine(made).count() == 0
    assert [(r["uid"], r["lat"]) for r in api_pages.booking_records(made).collect()] == [("U9", 2.0)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) in (None, "false")
    plan = api_pages.page_quarantine(made)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1
