"""Hand-built feed rows for unit tests. Names, ids and plates are made up
for the tests; the schemas are those of the real feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.tables import Feeds

SHIFT_COLUMNS = [
    "shiftUid", "shiftStartedAt", "shiftEndedAt", "driverUid", "driverFirstName", "driverLastName", "donorVMode",
    "licensePlate", "bookingUid", "bookingStatus", "bookingFromTime", "customerUid", "totalUnitsCharged",
    "calcSelfChargeDuration", "selfChargeStationName", "selfChargeStart", "exportRow",
]
SHIFT_SCHEMA = ", ".join(f"{c} string" for c in SHIFT_COLUMNS[:-1]) + ", exportRow bigint"

BOOKING_SCHEMA = (
    "uid string, firstName string, lastName string, driverUid string, driverFirstName string, driverLastName string, "
    "fromTime string, optChargeStartTime string, optChargeEndTime string, optBatteryBeforeChrg string, "
    "optBatteryAfterChrg string, canceled boolean, cancelledPenalty int, subscriptionName string, "
    "location struct<state:string,lat:double,long:double>, created timestamp_ntz, chargedAt timestamp_ntz"
)


def shift(export_row: int, **kw) -> dict:
    row = {c: None for c in SHIFT_COLUMNS}
    row.update(shiftUid="S1", shiftStartedAt="2024-06-03T02:00:00.000Z", shiftEndedAt="2024-06-03T12:00:00.000Z",
               driverUid="D1", driverFirstName="Ana", driverLastName="Test", donorVMode="FALSE", licensePlate="AB01C1",
               bookingStatus="completed", customerUid="C1", totalUnitsCharged="10")
    row.update(kw)
    row["exportRow"] = export_row
    return row


def booking(uid: str, **kw) -> dict:
    row = dict(uid=uid, firstName="Cara", lastName="Demo", driverUid="D1", driverFirstName="Ana", driverLastName="Test",
               fromTime="2024-06-03 10:00:00", optChargeStartTime="2024-06-03T04:15:00.000Z", optChargeEndTime=None,
               optBatteryBeforeChrg="40", optBatteryAfterChrg="90", canceled=False, cancelledPenalty=None,
               subscriptionName="Gold-Monthly", location={"state": "Haryana", "lat": 28.4, "long": 77.0},
               created=None, chargedAt=None)
    row.update(kw)
    return row


def make_feeds(spark: SparkSession, shifts: list[dict], bookings: list[dict],
               vans: list[tuple] = (("E-POD 1", "AB01C1"), ("E-POD 2", "AB02C2")),
               fixes: list[tuple] = (("AB01CI", "AB01C1", "letter I for one"),)) -> Feeds:
    s = spark.createDataFrame([tuple(r[c] for c in SHIFT_COLUMNS) for r in shifts], SHIFT_SCHEMA)
    b = spark.createDataFrame([tuple(r.values()) for r in bookings], BOOKING_SCHEMA) if bookings else \
        spark.createDataFrame([], BOOKING_SCHEMA)
    v = spark.createDataFrame([(e, p, None) for e, p in vans], "epod_name string, license_plate string, username string")
    f = spark.createDataFrame(list(fixes), "raw_plate string, fixed_plate string, note string")
    return Feeds(shifts=s, bookings=b, vehicles=v, plate_fixes=f)


def rows(df: DataFrame, order: str | list[str]) -> list[dict]:
    return [r.asDict() for r in df.orderBy(order).collect()]
