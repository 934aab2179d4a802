"""Streaming jobs over trip files as they are delivered.

Trips arrive as Parquet files in one folder; each micro-batch takes the new
files. Weather and zones are fixed tables joined when results are read, so
late trips for an old date simply update that date. Every job checkpoints
its offsets and state under its output location: a stop and restart resumes
where it stopped and counts each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cabflow.operators.cleaning import CLEANED_TRIPS_SQL, clean_trips, clean_weather
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.operators.reports import daily_revenue
from cabflow.operators.summary import SUMMARY_KEYS, finish_summary, trip_partials, weather_by_date
from cabflow.plans.etl import CLEAN_TRIP_COLUMNS
from cabflow.sources.tables import TRIPS, read_weather
from cabflow.sources.workspace import job_location
from cabflow.streaming.current_values import read_current, value_writer

# Files that one batch of the partitioned sink may write for a pickup date.
FILES_PER_DATE = 4

# File names of trip deliveries in a folder shared with other sources.
TRIP_FILE_GLOB = f"{TRIPS}*.parquet"


def read_trip_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Trip records from the files in ``folder`` matching ``file_glob``, as a stream.

    A match may also be a folder of part files, as Spark writes a table.
    Without ``schema`` it is taken once from the files already there
    (footers only), so a folder with no files yet needs one.
    ``max_files_per_trigger`` bounds how many new files one micro-batch takes.
    """
    if schema is None:
        schema = spark.read.parquet(f"{folder}/{file_glob}").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def _location(spark: SparkSession, job: str, source: str, output: str | None) -> str:
    return (output or job_location(spark, job, source)).rstrip("/")


def _weather_dates(spark: SparkSession, source: str) -> DataFrame:
    weather = clean_weather(read_weather(spark, source))
    return broadcast_if_bounded(weather_by_date(weather), bounded_by=weather)


# Rows of each job's current values (see :mod:`cabflow.streaming.current_values`).
SUMMARY_PARTIALS_DDL = (
    "pickup_date date, bus_number int, trips bigint, fare_sum double, fare_n bigint, "
    "tip_sum double, tip_n bigint, amount_sum double, seconds_sum bigint, seconds_n bigint"
)
DAILY_AMOUNT_DDL = "pickup_date date, amount_sum double"
HOURLY_COUNT_DDL = "window_start timestamp_ntz, trips bigint"


def table_schema(spark: SparkSession, ddl: str) -> StructType:
    """The schema that ``ddl`` describes."""
    return spark.createDataFrame([], ddl).schema


def _start(writer: DataStreamWriter, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    """Start ``writer``: every ``processing_time``, or once over what is available now."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def _trips(spark: SparkSession, source: str, file_glob: str, max_files: int | None) -> DataFrame:
    return clean_trips(read_trip_stream(spark, source, file_glob, max_files))


def start_trip_summary(
    spark: SparkSession,
    source: str,
    output: str,
    file_glob: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping per (date, bus) summary partials of the trip stream at ``output``.

    Spark's state store holds additive partials per group, and each batch
    merges the groups it changed into the stored values. With ``processing_time`` (for example
    ``"1 minute"``) the query keeps running; without, it processes what is
    there and stops. Read the current summary with :func:`read_trip_summary`.
    """
    partials = trip_partials(_trips(spark, source, file_glob, max_files_per_trigger), SUMMARY_KEYS)
    log = value_writer(f"{output}/partials", SUMMARY_KEYS)
    writer = partials.writeStream.outputMode("update").foreachBatch(log)
    return _start(writer, f"{output}/_checkpoint", processing_time)


def read_trip_summary(spark: SparkSession, output: str, weather_source: str) -> DataFrame:
    """The current daily summary kept at ``output``, finished against the fixed weather."""
    current = read_current(spark, f"{output}/partials", table_schema(spark, SUMMARY_PARTIALS_DDL))
    return finish_summary(current, _weather_dates(spark, weather_source))


def streaming_trip_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_glob: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    weather_source: str | None = None,
) -> DataFrame:
    """Keep the daily summary per date and bus current as trips stream in.

    Processes every trip file not yet seen, then returns the summary. Late
    trips for an old date update that date; nothing is dropped for being late.
    """
    loc = _location(spark, "streaming_trip_summary", source, output)
    start_trip_summary(spark, source, loc, file_glob, max_files_per_trigger).awaitTermination()
    return read_trip_summary(spark, loc, weather_source or source)


def start_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str,
    file_glob: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the revenue of kept trips per pickup date at ``output``."""
    trips = _trips(spark, source, file_glob, max_files_per_trigger)
    per_date = trips.groupBy("pickup_date").agg(F.sum("total_amount").alias("amount_sum"))
    log = value_writer(f"{output}/per_date", ["pickup_date"])
    writer = per_date.writeStream.outputMode("update").foreachBatch(log)
    return _start(writer, f"{output}/_checkpoint", processing_time)


def read_daily_revenue(spark: SparkSession, output: str, weather_source: str) -> DataFrame:
    """The current daily revenue report kept at ``output``.

    A date with ``k`` weather rows reports ``k`` times its revenue, as the
    summary does.
    """
    current = read_current(spark, f"{output}/per_date", table_schema(spark, DAILY_AMOUNT_DDL))
    w = _weather_dates(spark, weather_source)
    j = current.join(w, current["pickup_date"] == w["date"], "left")
    scaled = j.select(
        "pickup_date",
        (F.col("amount_sum") * F.coalesce(F.col("weather_rows"), F.lit(1))).alias("total_revenue"),
    )
    return daily_revenue(scaled)


def streaming_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_glob: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    weather_source: str | None = None,
) -> DataFrame:
    """Keep the daily revenue report current as trips stream in."""
    loc = _location(spark, "streaming_daily_revenue", source, output)
    start_daily_revenue(spark, source, loc, file_glob, max_files_per_trigger).awaitTermination()
    return read_daily_revenue(spark, loc, weather_source or source)


def _hourly_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.window("pickup_datetime", "1 hour")).agg(F.count(F.lit(1)).alias("trips"))


def start_hourly_pickups(
    spark: SparkSession,
    source: str,
    output: str,
    file_glob: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start counting kept trips per one-hour pickup window at ``output``. Late records always count."""
    trips = _trips(spark, source, file_glob, max_files_per_trigger).where(F.col("pickup_datetime").isNotNull())
    counts = _hourly_counts(trips).select(F.col("window.start").alias("window_start"), "trips")
    log = value_writer(f"{output}/windows", ["window_start"])
    writer = counts.writeStream.outputMode("update").foreachBatch(log)
    return _start(writer, f"{output}/_checkpoint", processing_time)


def read_hourly_pickups(spark: SparkSession, output: str) -> DataFrame:
    """The current kept-trip count per one-hour pickup window kept at ``output``."""
    return read_current(spark, f"{output}/windows", table_schema(spark, HOURLY_COUNT_DDL))


def streaming_hourly_pickups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_glob: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Kept trips per one-hour pickup window as trips stream in; late rows still count."""
    loc = _location(spark, "streaming_hourly_pickups", source, output)
    start_hourly_pickups(spark, source, loc, file_glob, max_files_per_trigger).awaitTermination()
    return read_hourly_pickups(spark, loc)


def start_partitioned_sink(
    spark: SparkSession,
    source: str,
    output: str,
    file_glob: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending cleaned, kept trips to a pickup-date-partitioned store at ``output``.

    Spark's file sink records each batch's files in its metadata log, so a
    restarted query neither loses nor repeats a row, and readers see only
    committed batches. Each batch writes at most ``FILES_PER_DATE`` files for a
    date, so a busy date is still written by several tasks.
    """
    share = F.pmod(F.xxhash64("trip_id"), F.lit(FILES_PER_DATE))
    trips = _trips(spark, source, file_glob, max_files_per_trigger).repartition("pickup_date", share)
    writer = (
        trips.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("pickup_date")
        .option("path", f"{output}/trips")
    )
    return _start(writer, f"{output}/_checkpoint", processing_time)


def read_partitioned_sink(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The cleaned trips committed to the store at ``output``."""
    return spark.read.schema(schema).parquet(f"{output}/trips").select(*CLEAN_TRIP_COLUMNS)


def streaming_partitioned_sink(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_glob: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean trips as they arrive and append kept ones to a date-partitioned store."""
    loc = _location(spark, "streaming_partitioned_sink", source, output)
    start_partitioned_sink(spark, source, loc, file_glob, max_files_per_trigger).awaitTermination()
    schema = _trips(spark, source, file_glob, max_files_per_trigger).schema
    return read_partitioned_sink(spark, loc, schema)


# Equivalent SQL (DuckDB): kept trips per whole wall-clock pickup hour.
HOURLY_PICKUPS_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL})
SELECT date_trunc('hour', pickup_datetime) AS window_start, CAST(count(*) AS BIGINT) AS trips
FROM trips WHERE pickup_datetime IS NOT NULL
GROUP BY 1
"""
