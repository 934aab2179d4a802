"""Hourly pickup counts over a feed of deliveries, closed to trips that come too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.parsing import parse_wallclock_timestamp
from cabflow.operators.cleaning import valid_trip
from cabflow.sources.workspace import job_location
from cabflow.streaming.current_values import read_current, store_current
from cabflow.streaming.trips import HOURLY_COUNT_DDL, read_trip_stream, table_schema

FEED_FILE_GLOB = "trip_feed*.parquet"
_LATEST_DDL = "delivered_at timestamp_ntz, latest timestamp_ntz"


def count_on_time(output: str, delay: str):
    """A ``foreachBatch`` function that adds a batch's deliveries to the counts at ``output``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pickup = parse_wallclock_timestamp("tpep_pickup_datetime").alias("pickup")
        trips = batch.where(valid_trip()).select("delivered_at", pickup).where("pickup is not null")
        # A pickup after its own delivery comes from a wrong clock and moves no mark.
        latest = F.max(F.when(F.col("pickup") <= F.col("delivered_at"), F.col("pickup"))).alias("latest")
        seen = read_current(spark, f"{output}/latest", table_schema(spark, _LATEST_DDL), before=batch_id)
        seen = seen.unionByName(trips.groupBy("delivered_at").agg(latest)).groupBy("delivered_at").agg(F.max("latest").alias("latest"))
        store_current(seen, f"{output}/latest", batch_id)

        # One row per delivery: the latest pickup of all deliveries before it.
        earlier = Window.orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
        seen = read_current(spark, f"{output}/latest", table_schema(spark, _LATEST_DDL), before=batch_id + 1)
        marks = seen.select("delivered_at", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("mark"))
        hours = trips.join(marks, "delivered_at").withColumn("hour", F.window("pickup", "1 hour"))
        hours = hours.where("mark is null or hour.end > mark")
        counts = hours.groupBy(F.col("hour.start").alias("window_start")).agg(F.count("*").alias("trips"))
        held = read_current(spark, f"{output}/hours", table_schema(spark, HOURLY_COUNT_DDL), before=batch_id)
        total = held.unionByName(counts).groupBy("window_start").agg(F.sum("trips").alias("trips"))
        store_current(total, f"{output}/hours", batch_id)

    return write


def streaming_late_trip_watermark(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    delay: str = "6 hours",
    file_glob: str = FEED_FILE_GLOB,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Kept trips per pickup hour, without those that came after their hour had closed.

    The mark of a delivery is the latest pickup in all deliveries before it,
    minus ``delay``; an hour that ended at or before the mark takes no more
    trips. Rows with the same ``delivered_at`` are one delivery. Deliveries must
    arrive in order, in any number of files. Processes what has not been seen
    yet, then returns the counts.
    """
    job = f"streaming_late_trip_watermark/{'_'.join(delay.split())}"
    output = (output or job_location(spark, job, source)).rstrip("/")
    feed = read_trip_stream(spark, source, file_glob, max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(count_on_time(output, delay)).option("checkpointLocation", f"{output}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_current(spark, f"{output}/hours", table_schema(spark, HOURLY_COUNT_DDL))
