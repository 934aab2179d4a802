"""Cleaning of raw trips and daily weather, and the quarantine of dropped trips.

Trips: timestamps are parsed strictly as wall-clock times; pickup date, hour
and signed duration are derived; passenger count and bus number are keyed
pseudo-random assignments (reproducible per ``trip_id``); only trips with a
positive distance and a positive fare are kept. NULL pickups and negative
durations are kept, so the run metrics can report them.

Weather: month-first dates are parsed strictly; precipitation and snow
measures become doubles with NaN for anything that is not an unsigned
decimal. No weather row is ever dropped.

Both are pure projections and filters: Catalyst pushes the keep-filter into
the Parquet scan, prunes unused columns and fuses everything into one
whole-stage-codegen stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.features import duration_seconds, keyed_bucket
from cabflow.functions.parsing import (
    parse_measure,
    parse_month_first_date,
    parse_wallclock_timestamp,
)
from cabflow.sources.tables import TRIP_COLUMN_TYPES

BUS_SALT, BUS_RANGE = "bus", (100, 200)
PASSENGER_SALT, PASSENGER_RANGE = "pax", (30, 40)

# Trip columns added by cleaning, in output order.
TRIP_FEATURE_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    "pickup_hour",
    "trip_duration_min",
    "bus_number",
]

# Columns of cleaned trips: the raw trip columns, then the derived ones.
CLEAN_TRIP_COLUMNS = list(TRIP_COLUMN_TYPES) + TRIP_FEATURE_COLUMNS

WEATHER_MEASURES = ["precipitation", "snow_fall", "snow_depth"]

CLEAN_WEATHER_COLUMNS = [
    "date",
    "maximum_temperature",
    "minimum_temperature",
    "average_temperature",
    "precipitation",
    "snow_fall",
    "snow_depth",
]

REJECT_COLUMNS = ["trip_id", "tpep_pickup_datetime", "trip_distance", "fare_amount", "total_amount"]


def valid_trip(distance: str = "trip_distance", fare: str = "fare_amount") -> Column:
    """True for trips with a positive distance and fare; NULL counts as invalid."""
    return F.coalesce((F.col(distance) > 0) & (F.col(fare) > 0), F.lit(False))


def with_trip_features(trips: DataFrame, key: str | Column = "trip_id") -> DataFrame:
    """Add parsed times, date, hour, duration and bus; replace passenger count.

    Works on any trip frame with the raw pickup and dropoff text columns; it
    drops no row. ``passenger_count`` keeps its position. ``key`` is what the
    bus and passenger assignments hash: a column name, or for feeds without
    a record id any deterministic expression such as
    ``F.concat_ws("|", *raw_columns)``.
    """
    df = trips.withColumns(
        {
            "passenger_count": keyed_bucket(PASSENGER_SALT, key, *PASSENGER_RANGE),
            "pickup_datetime": parse_wallclock_timestamp("tpep_pickup_datetime"),
            "dropoff_datetime": parse_wallclock_timestamp("tpep_dropoff_datetime"),
        }
    )
    return df.withColumns(
        {
            "pickup_date": F.col("pickup_datetime").cast("date"),
            "pickup_hour": F.hour("pickup_datetime"),
            "trip_duration_min": duration_seconds("pickup_datetime", "dropoff_datetime") / F.lit(60.0),
            "bus_number": keyed_bucket(BUS_SALT, key, *BUS_RANGE),
        }
    )


def clean_trips(trips: DataFrame, key: str | Column = "trip_id") -> DataFrame:
    """Kept trips with their derived features, repeats included.

    The keep-filter is written as a plain conjunction (a NULL comparison
    fails a WHERE clause) so Parquet can skip row groups on min/max stats.
    """
    keep = (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
    return with_trip_features(trips.where(keep), key)


def reject_reason() -> Column:
    """Why cleaning drops a trip: ``distance`` first, else ``fare``."""
    d = F.col("trip_distance")
    return F.when(d.isNull() | (d <= 0), F.lit("distance")).otherwise(F.lit("fare"))


def rejected_trips(trips: DataFrame) -> DataFrame:
    """The raw rows cleaning drops, each with its reason, repeats included."""
    return trips.where(~valid_trip()).select(*REJECT_COLUMNS, reject_reason().alias("reason"))


def clean_weather(weather: DataFrame, invalid_as_null: bool = False) -> DataFrame:
    """Cleaned daily weather; one row per input row, names kept.

    ``invalid_as_null`` turns invalid measures into NULL instead of NaN.
    """
    df = weather.withColumns(
        {
            "date": parse_month_first_date("date"),
            **{m: parse_measure(m, invalid_as_null) for m in WEATHER_MEASURES},
        }
    )
    return df.select(*CLEAN_WEATHER_COLUMNS)


# Equivalent SQL (DuckDB) for the cleaned, kept trips over a raw ``taxi_trips``
# view: same columns, order and values as :func:`clean_trips`.
CLEANED_TRIPS_SQL = """
SELECT trip_id, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(30 + (CAST('0x' || substr(md5('pax:' || CAST(trip_id AS VARCHAR)), 1, 8) AS UBIGINT) % 11)
            AS INTEGER) AS passenger_count,
       trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount,
       pickup_datetime, dropoff_datetime,
       CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE) / 60.0 AS trip_duration_min,
       CAST(100 + (CAST('0x' || substr(md5('bus:' || CAST(trip_id AS VARCHAR)), 1, 8) AS UBIGINT) % 101)
            AS INTEGER) AS bus_number
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(tpep_pickup_datetime,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
         CASE WHEN regexp_full_match(tpep_dropoff_datetime,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dropoff_datetime
  FROM taxi_trips
) AS parsed
WHERE trip_distance > 0 AND fare_amount > 0
"""

# Equivalent SQL (DuckDB) for the cleaned weather over a raw ``weather_daily`` view.
CLEANED_WEATHER_SQL = """
SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date,
       maximum_temperature, minimum_temperature, average_temperature,
       CASE WHEN regexp_full_match(precipitation, '[0-9]+(\\.[0-9]+)?')
            THEN CAST(precipitation AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END AS precipitation,
       CASE WHEN regexp_full_match(snow_fall, '[0-9]+(\\.[0-9]+)?')
            THEN CAST(snow_fall AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END AS snow_fall,
       CASE WHEN regexp_full_match(snow_depth, '[0-9]+(\\.[0-9]+)?')
            THEN CAST(snow_depth AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END AS snow_depth
FROM weather_daily
"""

# Equivalent SQL (DuckDB) for the quarantined trips over a raw ``taxi_trips`` view.
REJECTED_TRIPS_SQL = """
SELECT trip_id, tpep_pickup_datetime, trip_distance, fare_amount, total_amount,
       CASE WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance' ELSE 'fare' END AS reason
FROM taxi_trips
WHERE NOT coalesce(trip_distance > 0 AND fare_amount > 0, false)
"""
