"""All versions of each trip record, kept between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.deliveries import RECORD_COLUMNS, record_versions
from cabflow.sources.workspace import job_location
from cabflow.streaming.deliveries import FEED_FILE_GLOB
from cabflow.streaming.ranged_store import IDS_PER_RANGE, merge_ranges, read_ranges
from cabflow.streaming.trips import read_trip_stream, table_schema

TRIP_VERSION_DDL = (
    "trip_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
    "trip_distance double, fare_amount double, total_amount double"
)


def add_records(versions: DataFrame, batch: DataFrame) -> DataFrame:
    """The versions with the records of a batch of deliveries worked in."""
    columns = ["trip_id", "delivered_at", *RECORD_COLUMNS]
    held = versions.withColumn("delivered_at", F.col("valid_from")).select(*columns)
    return record_versions(held.unionByName(batch.select(*columns)))


def trip_record_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_glob: str = FEED_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Work the deliveries not seen yet into the history and return all of it.

    :func:`cabflow.operators.deliveries.records_as_of` reads the result as it was
    after any delivery. Only ranges of trip ids that a batch touches are rewritten.
    All files of a delivery must be taken in by one batch; a delivery may come again.
    """
    output = (output or job_location(spark, "trip_record_history", source)).rstrip("/")
    schema = table_schema(spark, TRIP_VERSION_DDL)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_ranges(batch, batch_id, f"{output}/versions", schema, add_records, ids_per_range)

    feed = read_trip_stream(spark, source, file_glob, max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", f"{output}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_ranges(spark, f"{output}/versions", schema)
