"""Uploaded CSV files (contents made up for the tests)."""

import datetime as dt

from fleetlens.plans import km
from fleetlens.sources.uploads import read_km_sheet_csvs, read_vehicles_csv


def test_vehicle_csv_with_quoted_lists(spark, tmp_path):
    p = tmp_path / "vans.csv"
    p.write_bytes(b'EPOD Name,licensePlate,username\r\nE-POD 1,AB01C1,"ops1,ops2"\r\nE-POD 2,AB02C2,\r\n')
    got = [tuple(r) for r in read_vehicles_csv(spark, str(p)).orderBy("epod_name").collect()]
    assert got == [("E-POD 1", "AB01C1", "ops1,ops2"), ("E-POD 2", "AB02C2", None)]


def test_km_csvs_to_long(spark, tmp_path):
    june = tmp_path / "km_06.csv"
    june.write_text(
        "Name,Number,Year,Make,Model,Fuel Type,Driver Name,Driver Number,1/6, 2/6 ,31/6,Total\n"
        "E-POD 1,AB01C1,2024,M,X,Electric,D,1,10,-,4,14\n"
        "Total,,,,,,,,10,0,4,14\n")
    july = tmp_path / "km_07.csv"
    july.write_text(
        "Name,Number,Year,Make,Model,Fuel Type,Driver Name,Driver Number,1/7,2/7\n"
        "E-POD 2,AB02C2,2024,M,X,Electric,D,2,5.5,\n")
    sheets = read_km_sheet_csvs(spark, [str(june), str(july)])
    assert sheets.count() == 3
    got = {(r["sheet_id"], r["row_no"], r["km_date"]): r["km"] for r in km.km_long(sheets).collect()}
    assert got == {
        (0, 0, dt.date(2024, 6, 1)): 10.0,
        (0, 0, dt.date(2024, 6, 2)): 0.0,
        (1, 0, dt.date(2024, 7, 1)): 5.5,
    }


def test_json_extracts(spark, tmp_path):
    import json

    from fleetlens.sources.uploads import read_bookings_extract, read_shifts_extract

    b = tmp_path / "bookings.json"
    b.write_text(json.dumps({"data": [
        {"uid": "U1", "firstName": "Cara", "optBatteryBeforeChrg": 45, "canceled": True,
         "location": {"state": "Delhi", "lat": 28.6, "long": 77.2}, "created": "2024-06-01T10:00:00.000Z"},
        {"uid": "U2", "optBatteryBeforeChrg": "NA"}]}))
    rows = {r["uid"]: r for r in read_bookings_extract(spark, str(b)).collect()}
    assert rows["U1"]["optBatteryBeforeChrg"] == "45" and rows["U1"]["location"]["state"] == "Delhi"
    assert rows["U1"]["created"] == dt.datetime(2024, 6, 1, 10, 0) and rows["U2"]["canceled"] is None
    empty = tmp_path / "empty.json"
    empty.write_text(json.dumps({"message": "nothing"}))
    assert read_bookings_extract(spark, str(empty)).count() == 0
    s = tmp_path / "shifts.json"
    s.write_text(json.dumps({"data": [{"shiftUid": "S1", "donorVMode": "FALSE"}, {"shiftUid": "S2"}]}))
    got = [(r["shiftUid"], r["exportRow"]) for r in read_shifts_extract(spark, str(s), 100).orderBy("exportRow").collect()]
    assert got == [("S1", 100), ("S2", 101)]


def test_km_sheets_with_other_columns_in_one_read(spark, tmp_path):
    """Columns in another order, quoted cells, short rows and empty lines."""
    (tmp_path / "a b.csv").write_text('3/6,Name, TOTAL \n7,"E-POD 1, old",9\n\n8\n')
    (tmp_path / "c.csv").write_text("Name,Number\nE-POD 2,X\n")
    (tmp_path / "d.csv").write_text("Name,1/6\n")
    rows = read_km_sheet_csvs(spark, str(tmp_path), first_sheet_id=5).orderBy("sheet_id", "row_no").collect()
    got = [(r["sheet_id"], r["sheet_name"], r["row_no"], r["name"], r["number"], [tuple(d) for d in r["days"]], r["total"]) for r in rows]
    assert got == [
        (5, "a b.csv", 0, "E-POD 1, old", None, [("3/6", "7")], "9"),
        (5, "a b.csv", 1, None, None, [("3/6", "8")], None),
        (6, "c.csv", 0, "E-POD 2", "X", [], None),
    ]


def test_json_lines_are_read_by_several_tasks_in_order(spark, tmp_path):
    import json

    from fleetlens.sources.uploads import read_bookings_extract, read_shifts_extract

    path = tmp_path / "shifts.jsonl"
    path.write_text("".join(json.dumps({"shiftUid": f"S{i}", "totalUnitsCharged": i}) + "\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        assert spark.read.json(str(path), schema="shiftUid string").rdd.getNumPartitions() > 5
        got = {r["exportRow"]: (r["shiftUid"], r["totalUnitsCharged"]) for r in read_shifts_extract(spark, str(path), 100, lines=True).collect()}
        assert got == {100 + i: (f"S{i}", str(i)) for i in range(5000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    bookings = tmp_path / "bookings.jsonl"
    bookings.write_text('{"uid": "U1", "created": "2024-06-01 10:00:00"}\n{"uid": "U2"}\n')
    assert {(r["uid"], r["created"]) for r in read_bookings_extract(spark, str(bookings), lines=True).collect()} == {("U1", dt.datetime(2024, 6, 1, 10)), ("U2", None)}
