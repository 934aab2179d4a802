"""A store with one current record per trip, kept up to date by deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.workspace import job_location
from cabflow.streaming.deliveries import FEED_FILE_GLOB
from cabflow.streaming.ranged_store import IDS_PER_RANGE, merge_ranges, read_ranges
from cabflow.streaming.trips import read_trip_stream, table_schema

TRIP_RECORD_DDL = (
    "trip_id bigint, delivered_at timestamp_ntz, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
    "trip_distance double, fare_amount double, total_amount double"
)
_RECORD = [column.split()[0] for column in TRIP_RECORD_DDL.split(", ")][1:]


def newest_records(records: DataFrame) -> DataFrame:
    """One row per ``trip_id``: the record delivered last.

    If a delivery holds several records of a trip, the greatest wins, compared
    column by column with NULL lowest. The result doesn't depend on the order of
    rows, and adding a record once more changes nothing.
    """
    newest = records.groupBy("trip_id").agg(F.max(F.struct(*_RECORD)).alias("record"))
    return newest.select("trip_id", "record.*")


def trip_store_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_glob: str = FEED_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Apply the deliveries not seen yet to the store and return all of it.

    A trip that is new is added, and one already stored gets the newer
    delivery's record. Each batch of files is merged with the stored trips of the
    same ranges of ids, which are written beside the old ones; other ranges stay as
    they are. Readers see the store before or after a batch, and a stopped run is
    simply repeated. Nothing is cleaned or filtered.
    """
    output = (output or job_location(spark, "trip_store_upsert", source)).rstrip("/")
    schema = table_schema(spark, TRIP_RECORD_DDL)

    def merge(held: DataFrame, batch: DataFrame) -> DataFrame:
        return newest_records(held.unionByName(batch.select(held.columns)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_ranges(batch, batch_id, f"{output}/trips", schema, merge, ids_per_range)

    feed = read_trip_stream(spark, source, file_glob, max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", f"{output}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_ranges(spark, f"{output}/trips", schema)


# Equivalent SQL (DuckDB) over a ``trip_feed`` view.
CURRENT_TRIPS_SQL = f"""
SELECT trip_id, {", ".join(_RECORD)} FROM trip_feed
QUALIFY row_number() OVER (
  PARTITION BY trip_id ORDER BY {", ".join(f"{column} DESC NULLS LAST" for column in _RECORD)}) = 1
"""
