"""Session fact maintained incrementally from the shift export.

Shift activities land as files in export order; a Structured Streaming query
reads them and runs each micro-batch through ``foreachBatch``:

1. within the batch, the earliest exported completed, dated activity per
   (booking, booked time) is kept. Keys already claimed by an earlier batch are
   removed with an anti-join against the dedupe ledger, read only for the batch's
   date range; both sides are grouped alike, so the activities stay in place;
2. what is left is joined with its booking. Bookings are reduced to the columns
   that sessions need once for each export, and stored in buckets by their id: a
   small batch opens only a few of them, and a large one reads them in place,
   without shuffling them again;
3. the batch's new keys are written to the ledger, and the rows that pass
   the remaining rules (energy, plate, van, city) to the session table;
4. per-date counts of the new sessions are written as daily deltas.

Every write goes to a folder named by the batch id and overwrites it, so a
batch replayed after a failure produces the same files: with the query's
checkpoint this gives exactly-once output. Nothing depends on how late a row
arrives; the ledger is the dedupe state and the date-range filter bounds what
each batch reads of it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlens.config import DEFAULT, FleetConfig
from fleetlens.functions import columns as C
from fleetlens.plans import facts
from fleetlens.sources.merged_table import BucketedTable
from fleetlens.sources.tables import Feeds
from fleetlens.storage import existing_table, files_mark

#: Parts that bookings are dealt over, at least.
BOOKING_PARTS = 64
DAILY_STREAM_COUNTS = ["d_sessions", "delay", "t15", "t30", "on_time", "subscriber", "adhoc"]


@dataclass(frozen=True)
class SessionStreamPaths:
    """Output layout under one root folder."""

    root: str

    @property
    def sessions(self) -> str:
        return f"{self.root}/sessions"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_deltas"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _daily_counts(sessions: DataFrame, cfg: FleetConfig) -> DataFrame:
    flag = C.t30_flag("booked_ts", "reach_ts", cfg)
    return sessions.groupBy(F.col("actual_date").alias("date")).agg(
        F.count(F.lit(1)).alias("d_sessions"), F.count_if(flag == 2).alias("delay"),
        F.count_if(flag == 1).alias("t15"), F.count_if(flag == 3).alias("t30"),
        F.count_if(flag == 0).alias("on_time"),
        F.count_if(F.col("subscription").isNotNull()).alias("subscriber"),
        F.count_if(F.col("subscription").isNull()).alias("adhoc"),
    )


def prepared_bookings(bookings: DataFrame, paths: SessionStreamPaths, cfg: FleetConfig = DEFAULT) -> BucketedTable:
    """The session columns of an export of bookings, by booking id. They are kept beside the
    output and made anew only when the export's files have changed."""
    mark = files_mark(bookings) or uuid.uuid4().hex
    table = BucketedTable(bookings.sparkSession, f"{paths.root}/bookings-{mark}", "b_uid", parts=BOOKING_PARTS)
    if table.current() is None:  # the only merge, of rows that hold each booking once
        table.merge(facts.booking_dim(bookings, cfg).filter(F.col("city").isNotNull()))
    return table


def process_batch(batch: DataFrame, batch_id: int, static: Feeds, bookings: BucketedTable, paths: SessionStreamPaths,
                  cfg: FleetConfig = DEFAULT) -> None:
    """Apply one micro-batch of shift activities (see module docstring). ``bookings``: see ``prepared_bookings``."""
    spark = batch.sparkSession
    earliest = facts.first_per_booking_time(facts.dated_activities(batch, cfg)).persist()
    fresh = None
    try:
        bounds = earliest.agg(F.min("actual_ts").alias("lo"), F.max("actual_ts").alias("hi")).first()
        unclaimed = earliest
        ledger = existing_table(spark, paths.ledger)
        if bounds["lo"] is not None and ledger is not None:
            claimed = ledger.filter(
                (F.col("batch_id") < batch_id)
                & F.col("actual_date").between(F.lit(bounds["lo"].date()), F.lit(bounds["hi"].date()))
            ).select("booking_uid", "actual_ts")
            unclaimed = earliest.join(claimed, ["booking_uid", "actual_ts"], "left_anti")
        fresh = facts.with_booking_columns(unclaimed, bookings.holding(F.col("booking_uid"), earliest)).persist()
        (fresh.select("booking_uid", "actual_ts", F.to_date("actual_ts").alias("actual_date"))
         .write.mode("overwrite").parquet(f"{paths.ledger}/batch_id={batch_id}"))
        sessions = facts.with_vans(facts.finish_candidates(fresh, static.plate_fixes, cfg), static.vehicles, cfg)
        sessions.write.mode("overwrite").parquet(f"{paths.sessions}/batch_id={batch_id}")
        written = spark.read.parquet(f"{paths.sessions}/batch_id={batch_id}")
        _daily_counts(written, cfg).write.mode("overwrite").parquet(f"{paths.daily}/batch_id={batch_id}")
    finally:
        if fresh is not None:
            fresh.unpersist()
        earliest.unpersist()


def start_session_stream(spark: SparkSession, landing: str, shift_schema: StructType, static: Feeds,
                         out_root: str, cfg: FleetConfig = DEFAULT, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the incremental session fact over files landed in ``landing``.
    Runs with ``availableNow``: processes what has landed, then stops; the
    next start resumes from the checkpoint."""
    paths = SessionStreamPaths(out_root)
    reader = spark.readStream.schema(shift_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    bookings = prepared_bookings(static.bookings, paths, cfg)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, static, bookings, paths, cfg))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def session_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The session fact written so far."""
    return spark.read.parquet(SessionStreamPaths(out_root).sessions).drop("batch_id")


def daily_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Daily counts over all batches written so far, with the SLA."""
    deltas = spark.read.parquet(SessionStreamPaths(out_root).daily)
    d = deltas.groupBy("date").agg(*[F.sum(c).cast("bigint").alias(c) for c in DAILY_STREAM_COUNTS])
    sla = C.round_half_even((F.col("d_sessions") - F.col("delay")) * 100.0 / F.col("d_sessions"), 2)
    return d.select("date", "d_sessions", "delay", "t15", "t30", "on_time", "subscriber", "adhoc", sla.alias("sla_pct"))
