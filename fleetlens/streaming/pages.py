"""Current-state bookings kept up to date from fetched API pages.

Each micro-batch of pages is parsed and validated like the batch ingest;
rejected pages go to a quarantine folder. The batch's booking records are
merged into the bookings table (``BookingStore``): latest fetch wins, ties to
the larger page id, then record position. The merge depends neither on how
pages were split into batches nor on repeats, so a batch replayed after a
failure changes nothing, and it rewrites only the parts of the table that the
batch's bookings fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlens.sources import api_pages
from fleetlens.sources.booking_store import BookingStore


def _store(spark: SparkSession, root: str) -> BookingStore:
    return BookingStore(spark, f"{root}/bookings")


def process_pages(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    api_pages.page_quarantine(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
    _store(spark, root).merge(api_pages.booking_records(batch))


def start_pages_stream(spark: SparkSession, landing: str, page_schema: StructType, out_root: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(page_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(landing)
    return (
        pages.writeStream.foreachBatch(lambda df, bid: process_pages(df, bid, out_root))
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def bookings_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The current-state bookings table."""
    return _store(spark, out_root).current()
