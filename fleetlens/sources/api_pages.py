"""Ingest raw pages fetched from the fleet API.

A fetched page is one row ``(page_id, endpoint, fetched_at, http_status,
body)``; the body is JSON text ``{"data": [records], ...}``. Pages are parsed
with ``try_parse_json`` into Spark's VARIANT type, so malformed or truncated
bodies become NULL instead of failing the job, and each record field is read
with an explicit type check: a text field is kept only when the JSON value
is a string, numbers may arrive as JSON numbers or numeric strings.

Rejected pages and records are not dropped silently: ``page_quarantine`` and
``record_quarantine`` list them with a reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import columns as C

BOOKINGS = "bookings"
SHIFTS = "drivers-shifts"

# Follows the body when it is parsed: the parser stops after the first document, so only
# a body that is one whole document leaves this text in its place.
_END = "end of page"

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


@contextmanager
def _repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Within, JSON objects that repeat a key are parsed, and the last value counts."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before is not None else spark.conf.unset(name)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with the parsed body, its record array and a rejection reason
    (NULL for ingestible pages): first of http_error, bad_json, no_data."""
    with _repeated_keys(pages.sparkSession):
        framed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f', "{_END}"]')))
        # As a generated row, the parsed body isn't worked out again for every column that uses it.
        parsed = pages.select("*", F.explode(F.array(framed)).alias("v"))
    parsed = parsed.withColumn("v", F.when(F.try_variant_get("v", "$[1]", "string") == _END, F.col("v")))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("v").isNull(), F.lit("bad_json"))
        .when(F.col("data").isNull(), F.lit("no_data"))
    )
    return parsed.withColumn("data", F.try_variant_get("v", "$[0].data", "array<variant>")).withColumn("reason", reason).drop("v")


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages that cannot be ingested, with the first reason that applies."""
    return parsed_pages(pages).filter(F.col("reason").isNotNull()).select("page_id", "endpoint", "http_status", "reason")


def _records(pages: DataFrame, endpoint: str) -> DataFrame:
    ok = parsed_pages(pages).filter((F.col("endpoint") == endpoint) & F.col("reason").isNull())
    return ok.select("page_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                     F.posexplode("data").alias("record_no", "rec"))


def _type(rec: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(rec, path, "variant"))


def json_text(rec: Column, path: str) -> Column:
    """The field as text when the JSON value is a string, else NULL."""
    return F.when(_type(rec, path) == "STRING", F.try_variant_get(rec, path, "string"))


def json_number(rec: Column, path: str) -> Column:
    """A JSON number, or a string holding a number, as double; else NULL."""
    t = _type(rec, path)
    return F.when(t == "STRING", C.to_number(F.try_variant_get(rec, path, "string"))).when(
        t.rlike(_NUMERIC_TYPE), F.try_variant_get(rec, path, "double"))


def json_bool(rec: Column, path: str) -> Column:
    """JSON true/false, or the strings 'true'/'false' in any case."""
    t = _type(rec, path)
    s = F.lower(F.try_variant_get(rec, path, "string"))
    return F.when(t == "BOOLEAN", F.try_variant_get(rec, path, "boolean")).when(
        (t == "STRING") & s.isin("true", "false"), s == "true")


def _is_object(rec: Column) -> Column:
    return F.coalesce(F.schema_of_variant(rec).startswith("OBJECT"), F.lit(False))


def _has_key(rec: Column, key: str) -> Column:
    k = json_text(rec, f"$.{key}")
    return _is_object(rec) & F.coalesce(k != "", F.lit(False))


def booking_records(pages: DataFrame) -> DataFrame:
    """One typed row per booking record with a non-empty string ``uid``."""
    r = _records(pages, BOOKINGS)
    rec = F.col("rec")
    return r.filter(_has_key(rec, "uid")).select(
        "page_id", F.col("record_no").cast("int").alias("record_no"), "fetched_at",
        json_text(rec, "$.uid").alias("uid"),
        json_text(rec, "$.fromTime").alias("from_time"),
        json_text(rec, "$.optChargeStartTime").alias("charge_start"),
        json_number(rec, "$.optBatteryBeforeChrg").alias("soc_start"),
        json_number(rec, "$.optBatteryAfterChrg").alias("soc_end"),
        json_bool(rec, "$.canceled").alias("canceled"),
        json_text(rec, "$.subscriptionName").alias("subscription"),
        json_text(rec, "$.location.state").alias("state"),
        json_number(rec, "$.location.lat").alias("lat"),
        json_number(rec, "$.location.long").alias("lon"),
        json_text(rec, "$.created").alias("created"),
    )


def shift_records(pages: DataFrame, v_mode_flag: str = "TRUE") -> DataFrame:
    """One typed row per activity record with a non-empty string ``shiftUid``."""
    r = _records(pages, SHIFTS)
    rec = F.col("rec")
    return r.filter(_has_key(rec, "shiftUid")).select(
        "page_id", F.col("record_no").cast("int").alias("record_no"), "fetched_at",
        json_text(rec, "$.shiftUid").alias("shift_uid"),
        json_text(rec, "$.driverUid").alias("driver_uid"),
        F.coalesce(json_text(rec, "$.donorVMode") == v_mode_flag, F.lit(False)).alias("v_mode"),
        json_text(rec, "$.licensePlate").alias("plate"),
        json_text(rec, "$.bookingUid").alias("booking_uid"),
        json_text(rec, "$.bookingStatus").alias("booking_status"),
        json_number(rec, "$.totalUnitsCharged").alias("kwh"),
        json_number(rec, "$.calcSelfChargeDuration").alias("self_charge_min"),
        json_text(rec, "$.selfChargeStationName").alias("station"),
    )


def record_quarantine(pages: DataFrame) -> DataFrame:
    """Records of ingestible pages that lack their id (uid for bookings,
    shiftUid for activities) or are not JSON objects."""
    out = None
    for endpoint, key in ((BOOKINGS, "uid"), (SHIFTS, "shiftUid")):
        r = _records(pages, endpoint).filter(~_has_key(F.col("rec"), key)).select(
            "page_id", F.col("record_no").cast("int").alias("record_no"), F.lit(endpoint).alias("endpoint"),
            F.when(_is_object(F.col("rec")), F.lit(f"missing_{key}")).otherwise(F.lit("not_an_object")).alias("reason"),
        )
        out = r if out is None else out.unionByName(r)
    return out


def latest_records(records: DataFrame, key: str) -> DataFrame:
    """Per ``key`` the record of the latest fetch; ties go to the larger page id, then the
    larger record position. A max over a struct is order-independent, so any split or order
    of the input pages gives the same table."""
    cols = [c for c in records.columns if c not in (key, "fetched_at", "page_id", "record_no")]
    best = F.max(F.struct("fetched_at", "page_id", "record_no", *cols)).alias("r")
    return records.groupBy(key).agg(best).select(key, "r.page_id", "r.record_no", "r.fetched_at", *[f"r.{c}" for c in cols])


def latest_bookings(records: DataFrame) -> DataFrame:
    """Current state per booking uid."""
    return latest_records(records, "uid")
