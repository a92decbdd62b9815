"""Punctuality kept up to date from fetched API pages of both feeds.

Each refresh loads the pages fetched since the last one. Current bookings, the current
activity of each booking, and what was rejected are stored tables, which a refresh merges
its records into; the figures are read off these. A later page that changes a booking or
an activity therefore corrects days reported before, and neither the order in which pages
are loaded nor loading some of them again matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.operators.core import EmptySourceError
from fleetlens.plans import facts, punctuality
from fleetlens.sources import api_pages
from fleetlens.sources.booking_store import BookingStore
from fleetlens.sources.merged_table import MergedTable
from fleetlens.storage import cut_lineage


class PageRefresh:
    def __init__(self, spark: SparkSession, path: str, parts: int = 64):
        self.bookings = BookingStore(spark, f"{path}/bookings", parts)
        self.activities = MergedTable(spark, f"{path}/activities", "booking_uid", lambda rows: api_pages.latest_records(rows, "booking_uid"), parts=parts)
        self.rejected_pages = MergedTable(spark, f"{path}/rejected_pages", "page_id", DataFrame.distinct, parts=8)
        self.rejected_records = MergedTable(spark, f"{path}/rejected_records", "page_id", DataFrame.distinct, parts=8)

    def load(self, pages: DataFrame) -> None:
        """Merge the records of some pages. Fails when neither feed yields one."""
        bookings = cut_lineage(api_pages.booking_records(pages))
        activities = cut_lineage(api_pages.shift_records(pages))
        if bookings.isEmpty() and activities.isEmpty():
            raise EmptySourceError("no API page yielded a record")
        self.rejected_pages.merge(api_pages.page_quarantine(pages))
        self.rejected_records.merge(api_pages.record_quarantine(pages))
        self.bookings.merge(bookings)
        self.activities.merge(activities.filter("booking_uid is not null"))

    def punctuality(self, vehicles: DataFrame, plate_fixes: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
        """Per city and date of the booked time: sessions early, on time and late, and the SLA.
        Before both feeds have had records there are no rows."""
        bookings, activities = self.bookings.current(), self.activities.current()
        if bookings is None or activities is None:
            return vehicles.sparkSession.createDataFrame([], "city string, date date, before bigint, on_time bigint, late bigint, total bigint, sla_pct double")
        return page_punctuality(bookings, activities, vehicles, plate_fixes, cfg)


def page_punctuality(bookings: DataFrame, activities: DataFrame, vehicles: DataFrame, plate_fixes: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Punctuality over current bookings and activities, both with one row a booking."""
    done = activities.filter((F.col("booking_status") == cfg.completed_status) & ~F.col("kwh").eqNullSafe(0)).select("booking_uid", F.col("plate").alias("raw_plate"))
    plated = facts.with_plate(done, "raw_plate", plate_fixes, cfg)
    known = plated.join(facts.van_table(vehicles, cfg), F.col("plate") == F.col("license_plate"), "left_semi")
    booked = bookings.select("uid", C.city_of_state("state", cfg).alias("city"), C.parse_local_ts("from_time").alias("booked_ts"), C.reach_ts("charge_start", cfg).alias("reach_ts"))
    booked = booked.filter(F.col("city").isNotNull() & (F.year("booked_ts") > cfg.min_year))
    sessions = punctuality.with_t15(known.join(booked, F.col("booking_uid") == F.col("uid")), cfg)
    counts = sessions.groupBy("city", F.to_date("booked_ts").alias("date")).agg(
        *[F.count_if(F.col("t15") == flag).alias(name) for name, flag in (("before", 1), ("on_time", 0), ("late", 2))], F.count(F.lit(1)).alias("total"))
    return counts.withColumn("sla_pct", C.pct(F.col("before") + F.col("on_time"), "total"))
