"""Daily figures that stay right while deliveries arrive, repeat and correct each other.

Each delivery passes the quality gate, its good rows update a store with one current
record per trip, and the figures are drawn from that store. They are kept as sums per
range of trip ids and date: a delivery changes the records of few ranges, so only
their sums are taken again and the rest of the store isn't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.features import duration_seconds
from cabflow.functions.parsing import parse_wallclock_timestamp
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.plans.gate import PUBLISHED, gate_deliveries, read_gated
from cabflow.sources.workspace import job_location, materialize
from cabflow.streaming.current_values import read_current, store_current
from cabflow.streaming.deliveries import FEED_FILE_GLOB
from cabflow.streaming.ranged_store import IDS_PER_RANGE, merge_ranges, range_of_ids
from cabflow.streaming.trip_store import TRIP_RECORD_DDL, newest_records
from cabflow.streaming.trips import read_trip_stream, table_schema

MOST_FAULTY_PERCENT = 10
RANGE_SUMS_DDL = "id_range bigint, pickup_date date, trips bigint, revenue double, fare_sum double, seconds_sum bigint"


def range_sums(records: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """What the figures need of each range of trip ids and pickup date."""
    pickup, dropoff = (parse_wallclock_timestamp(f"tpep_{end}_datetime") for end in ("pickup", "dropoff"))
    timed = records.select(
        range_of_ids(ids_per_range).alias("id_range"), pickup.alias("pickup"), dropoff.alias("dropoff"), "fare_amount", "total_amount"
    )
    return timed.groupBy("id_range", F.col("pickup").cast("date").alias("pickup_date")).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum(duration_seconds("pickup", "dropoff")).alias("seconds_sum"),
    )


def read_daily_figures(spark: SparkSession, output: str) -> DataFrame:
    """The figures published last at ``output``, one row per pickup date."""
    sums = read_current(spark, f"{output}/sums", table_schema(spark, RANGE_SUMS_DDL))
    trips = F.sum("trips")
    return sums.groupBy("pickup_date").agg(
        trips.alias("trips"),
        F.sum("revenue").alias("revenue"),
        (F.sum("fare_sum") / trips).alias("avg_fare"),
        (F.sum("seconds_sum") / (trips * 60)).alias("avg_trip_duration"),
    )


def delivery_to_daily_figures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_glob: str = FEED_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Take in the deliveries not seen yet and return the daily figures after the last.

    Faulty rows, and whole deliveries with more than ``MOST_FAULTY_PERCENT`` of them, go
    to the gate's quarantine under ``output`` with their reasons and change no figure. A
    trip counts once, on the date of its last good record. Figures are published after
    each batch of files and readers see those of a whole batch. A delivery may come
    again, also late; all its files must be taken in by one batch. A stopped run is
    simply repeated.
    """
    output = (output or job_location(spark, "delivery_to_daily_figures", source)).rstrip("/")
    records, sums = table_schema(spark, TRIP_RECORD_DDL), table_schema(spark, RANGE_SUMS_DDL)

    def merge(held: DataFrame, batch: DataFrame) -> DataFrame:
        return newest_records(held.unionByName(batch.select(held.columns)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        verdicts = gate_deliveries(session, batch, f"{output}/gated", MOST_FAULTY_PERCENT)
        accepted = broadcast_if_bounded(verdicts.where("published_rows > 0").select("delivered_at"))
        good = read_gated(session, f"{output}/gated", batch.schema, PUBLISHED).join(accepted, "delivered_at", "left_semi")
        changed = merge_ranges(good, batch_id, f"{output}/trips", records, merge, ids_per_range)
        new = materialize(range_sums(changed, ids_per_range))
        held = read_current(session, f"{output}/sums", sums, before=batch_id)
        others = held.join(new.select("id_range").distinct(), "id_range", "left_anti")
        store_current(others.unionByName(new), f"{output}/sums", batch_id)

    feed = read_trip_stream(spark, source, file_glob, max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", f"{output}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_daily_figures(spark, output)


# Equivalent SQL (DuckDB) over a ``trip_feed`` view, for a limit of 10 percent.
LIVE_FIGURES_SQL = """
WITH timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup,
         CASE WHEN regexp_full_match(tpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dropoff
  FROM trip_feed),
judged AS (
  SELECT *, pickup IS NOT NULL AND dropoff IS NOT NULL AND coalesce(trip_distance > 0 AND fare_amount > 0, false) AS good
  FROM timed),
accepted AS (
  SELECT delivered_at FROM judged GROUP BY 1 HAVING count(*) FILTER (NOT good) * 100 <= count(*) * 10),
current_trips AS (
  SELECT * FROM judged WHERE good AND delivered_at IN (SELECT delivered_at FROM accepted)
  QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY delivered_at DESC, tpep_pickup_datetime DESC, tpep_dropoff_datetime DESC,
             trip_distance DESC, fare_amount DESC, total_amount DESC NULLS LAST) = 1)
SELECT CAST(pickup AS DATE) AS pickup_date, count(*) AS trips, sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare,
       avg(date_diff('second', pickup, dropoff) / 60.0) AS avg_trip_duration
FROM current_trips GROUP BY 1
"""
