"""Column functions on edge values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT
from fleetlens.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("text, want", [
    ("2024-06-04 23:00:00", dt.datetime(2024, 6, 4, 23, 0)),
    ("2024-06-04T23:00:00", dt.datetime(2024, 6, 4, 23, 0)),
    ("2024-06-04T17:18:56.120Z", dt.datetime(2024, 6, 4, 17, 18, 56, 120000)),
    ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),  # inside a daylight-saving gap elsewhere
    ("2024-02-29 10:00:00", dt.datetime(2024, 2, 29, 10, 0)),
    ("2023-02-29 10:00:00", None),
    ("2024-06-31 10:00:00", None),
    ("2024-13-01 10:00:00", None),
    ("31/06/2024 25:00", None),
    ("2024-06-04 25:00:00", None),
    ("2024-06-04 23:00:00.000Z", None),
    ("TBD", None),
    ("", None),
    (None, None),
])
def test_parse_local_ts(spark, text, want):
    assert one(spark, C.parse_local_ts("v"), text) == want


@pytest.mark.parametrize("text, want", [
    ("12.43", 12.43), ("-3.5", 3.5), ("0", 0.0), ("0.0", 0.0), ("", None), ("#VALUE!", None), (None, None),
    (" 7 ", 7.0), ("1.5d", None), ("n/a", None),
])
def test_kwh(spark, text, want):
    assert one(spark, C.kwh("v"), text) == want


@pytest.mark.parametrize("text, want", [
    ("45", 45.0), ("45.5", 45.5), ("100", 100.0), ("101", 10.0), ("105.5", 10.0), ("855", 85.0), ("1000", 10.0),
    ("9999", 99.0), ("NA", None), ("n/a", None), ("", None), (None, None),
])
def test_soc_repair(spark, text, want):
    assert one(spark, C.soc_repair("v"), text) == want


@pytest.mark.parametrize("value, places, want", [
    (2.5, 0, 2.0), (3.5, 0, 4.0), (2.675, 2, 2.68), (1.115, 2, 1.12), (0.125, 2, 0.12), (-2.5, 0, -2.0),
    (28.123455, 5, 28.12346), (None, 2, None),
])
def test_round_half_even(spark, value, places, want):
    got = one(spark, C.round_half_even("v", places), value, "v double")
    assert got == (pytest.approx(want) if want is not None else None)


@pytest.mark.parametrize("plate, want", [
    ("AB01C1", "AB01C1"), ("ab01c1", "AB01C1"), ("AB01C1_R", "AB01C1"), ("ab01c1_r", "AB01C1"),
    ("AB01C1_R_R", "AB01C1_R"), ("AB01C1_RX", "AB01C1_RX"), (None, None),
])
def test_normalise_plate(spark, plate, want):
    assert one(spark, C.normalise_plate("v", DEFAULT), plate) == want


@pytest.mark.parametrize("gap_seconds, t15, t30", [
    (30 * 60, 1, 3), (30 * 60 - 1, 1, 1), (15 * 60, 1, 1), (15 * 60 - 1, 0, 0), (0, 0, 0), (-1, 2, 2),
    (None, 0, 0),
])
def test_punctuality_flags(spark, gap_seconds, t15, t30):
    booked = dt.datetime(2024, 6, 3, 10, 0)
    reached = None if gap_seconds is None else booked - dt.timedelta(seconds=gap_seconds)
    df = spark.createDataFrame([(booked, reached)], "b timestamp_ntz, r timestamp_ntz")
    got = df.select(C.t15_flag("b", "r", DEFAULT).alias("a"), C.t30_flag("b", "r", DEFAULT).alias("c")).first()
    assert (got["a"], got["c"]) == (t15, t30)


@pytest.mark.parametrize("ts, day, op_date", [
    (dt.datetime(2024, 6, 3, 7, 59), False, dt.date(2024, 6, 2)),
    (dt.datetime(2024, 6, 3, 8, 0), True, dt.date(2024, 6, 3)),
    (dt.datetime(2024, 6, 3, 19, 59), True, dt.date(2024, 6, 3)),
    (dt.datetime(2024, 6, 3, 20, 0), False, dt.date(2024, 6, 3)),
])
def test_day_band_and_operational_day(spark, ts, day, op_date):
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    got = df.select(C.is_daytime("t", DEFAULT).alias("d"), C.operational_day("t", 8).alias("o")).first()
    assert (got["d"], got["o"]) == (day, op_date)


def test_iso_year_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),), (dt.date(2024, 6, 3),)], "d date")
    got = df.select(C.iso_year("d").alias("y"), C.iso_week("d").alias("w")).collect()
    assert [(r["y"], r["w"]) for r in got] == [(2025, 1), (2020, 53), (2024, 23)]


def test_station_type(spark):
    df = spark.createDataFrame([("WU_DEPOT",), ("wu_depot",), ("City CPO",)], "s string")
    got = [r[0] for r in df.select(C.station_type("s", DEFAULT)).collect()]
    assert got == ["Wall Unit", "CPO", "CPO"]


def test_pct_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(1, 0)], "a bigint, b bigint")
    assert df.select(C.pct("a", "b")).first()[0] is None
    assert df.select(F.lit(1)).first()[0] == 1


def test_plate_text_fixes(spark):
    from fleetlens.config import FleetConfig

    cfg = FleetConfig(plate_text_fixes=(("AB0IC", "AB01C"),))
    assert one(spark, C.normalise_plate("v", cfg), "ab0ic1_r") == "AB01C1"
