"""Stored tables of bookings, kept up to date from fetched API pages: their current state,
and every state they went through. Both take records in any order and any split, and the
same records again change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.sources.api_pages import latest_bookings
from fleetlens.sources.merged_table import MergedTable

#: Columns of a booking record that say when and where it was fetched.
FETCH = ("fetched_at", "page_id", "record_no")


class BookingStore(MergedTable):
    """One row per uid: the record of the latest fetch."""

    def __init__(self, spark: SparkSession, path: str, parts: int = 64):
        super().__init__(spark, path, "uid", latest_bookings, parts=parts)


class BookingHistory(MergedTable):
    """One row per uid and version (see ``booking_versions``)."""

    def __init__(self, spark: SparkSession, path: str, parts: int = 64):
        super().__init__(spark, path, "uid", booking_versions, fetched_states, parts)


def booking_versions(records: DataFrame) -> DataFrame:
    """The states each booking went through: rows (uid, version, valid_from, valid_to, changed,
    the record's values, seen).

    A record starts a new version when any value differs from the uid's record fetched
    before it; of records fetched at the same time, the one with the larger page id, then
    position counts. changed names the columns that differ from the version before. seen
    lists the fetches that showed the version, which a late page may still come between.
    """
    state = [c for c in records.columns if c not in ("uid", *FETCH)]
    latest = records.groupBy("uid", "fetched_at").agg(F.max(F.struct("page_id", "record_no", *state)).alias("r")).select("uid", "fetched_at", "r.*")
    in_order = Window.partitionBy("uid").orderBy("fetched_at")
    before = latest.withColumn("before", F.lag(F.struct(*state)).over(in_order))
    differs = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(state)]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    marked = before.withColumn("changed", changed)
    starts = F.col("before").isNull() | (F.size("changed") > 0)
    numbered = marked.withColumn("version", F.sum(starts.cast("int")).over(in_order).cast("int"))
    versions = numbered.groupBy("uid", "version").agg(
        F.min(F.struct(F.col("fetched_at").alias("valid_from"), "changed", *state)).alias("first"),
        F.array_sort(F.collect_list(F.struct(*FETCH))).alias("seen"))
    until = F.lead("first.valid_from").over(Window.partitionBy("uid").orderBy("version"))
    return versions.select("uid", "version", "first.valid_from", until.alias("valid_to"), "first.changed", *[f"first.{c}" for c in state], "seen")


def fetched_states(versions: DataFrame) -> DataFrame:
    """The records, one for each fetch, that ``versions`` was made of."""
    fetched = versions.withColumn("fetch", F.explode("seen"))
    return fetched.select("*", "fetch.*").drop("version", "valid_from", "valid_to", "changed", "seen", "fetch")
