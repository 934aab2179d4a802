"""The daily summary: six measures per pickup date and bus.

Semantics are those of aggregating the trip-level left join of kept trips to
the cleaned weather (a date with ``k`` weather rows counts each of its trips
``k`` times). Instead of materialising that join, trips are first reduced to
additive partials per ``(pickup_date, bus_number)`` and weather to one row per
date (``k`` and the mean precipitation), and the two small results are
joined:

* ``total_trips``  = ``k * n``
* ``avg_fare``     = mean fare (multiplying every row by ``k`` leaves a mean unchanged)
* ``avg_tip``      = mean of non-NULL tips, NULL if none
* ``total_revenue``= ``k * sum(total_amount)``, NULL if all are NULL
* ``avg_precipitation`` = mean of the date's weather precipitations, rounded
  half away from zero to 4 places; NaN if any is NaN; NULL without weather
* ``avg_trip_duration`` = exact mean of non-NULL durations, rounded half away
  from zero to 4 places through whole seconds

The only shuffle over trip-sized data is the grouping, and its map-side
partial aggregation sends at most one row per group per task, so a pickup
date holding a third of all trips costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.features import duration_seconds, rounded_mean_of_seconds_as_minutes
from cabflow.operators.cleaning import CLEANED_TRIPS_SQL, CLEANED_WEATHER_SQL
from cabflow.operators.joins import broadcast_if_bounded

SUMMARY_KEYS = ["pickup_date", "bus_number"]

SUMMARY_COLUMNS = [
    "pickup_date",
    "bus_number",
    "total_trips",
    "avg_fare",
    "avg_tip",
    "total_revenue",
    "avg_precipitation",
    "avg_trip_duration",
]


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


def trip_partials(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Additive per-group partials of kept trips; mergeable across batches."""
    seconds = duration_seconds("pickup_datetime", "dropoff_datetime")
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.count("fare_amount").alias("fare_n"),
        F.sum("tip_amount").alias("tip_sum"),
        F.count("tip_amount").alias("tip_n"),
        F.sum("total_amount").alias("amount_sum"),
        F.sum(seconds).alias("seconds_sum"),
        F.count(seconds).alias("seconds_n"),
    )


def weather_by_date(weather: DataFrame) -> DataFrame:
    """Per cleaned weather date: how many rows it has and their mean precipitation."""
    return (
        weather.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("weather_rows"), F.avg("precipitation").alias("precipitation_mean"))
    )


def finish_summary(partials: DataFrame, weather_dates: DataFrame) -> DataFrame:
    """Turn ``(pickup_date, bus_number)`` partials and per-date weather into the summary."""
    j = partials.join(weather_dates, partials["pickup_date"] == weather_dates["date"], "left")
    k = F.coalesce(F.col("weather_rows"), F.lit(1))
    return j.select(
        "pickup_date",
        "bus_number",
        (F.col("trips") * k).alias("total_trips"),
        _mean(F.col("fare_sum"), F.col("fare_n")).alias("avg_fare"),
        _mean(F.col("tip_sum"), F.col("tip_n")).alias("avg_tip"),
        (F.col("amount_sum") * k).alias("total_revenue"),
        F.round("precipitation_mean", 4).alias("avg_precipitation"),
        rounded_mean_of_seconds_as_minutes(F.col("seconds_sum"), F.col("seconds_n")).alias("avg_trip_duration"),
    )


def daily_summary(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Summary per ``(pickup_date, bus_number)`` of kept trips and cleaned weather."""
    weather_dates = broadcast_if_bounded(weather_by_date(weather), bounded_by=weather)
    return finish_summary(trip_partials(trips, SUMMARY_KEYS), weather_dates)


def joined_row_count(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """One row: how many rows the trip-level weather join has.

    Each kept trip counts once per weather row of its date, and once if its
    date has none or is NULL. Computed from per-date trip counts and per-date
    weather row counts, so the join itself is never materialised.
    """
    per_date = trips.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    dates = broadcast_if_bounded(weather_by_date(weather), bounded_by=weather)
    j = per_date.join(dates, per_date["pickup_date"] == dates["date"], "left")
    k = F.coalesce(F.col("weather_rows"), F.lit(1))
    return j.agg(F.coalesce(F.sum(F.col("trips") * k), F.lit(0)).cast("bigint").alias("joined_rows"))


# Equivalent SQL (DuckDB): the trip-level left join of kept trips to cleaned weather.
TRIPS_WITH_WEATHER_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL}),
     weather AS ({CLEANED_WEATHER_SQL})
SELECT trips.*, weather.date AS weather_date, weather.maximum_temperature,
       weather.minimum_temperature, weather.average_temperature,
       weather.precipitation, weather.snow_fall, weather.snow_depth
FROM trips LEFT JOIN weather ON trips.pickup_date = weather.date
"""

# Equivalent SQL (DuckDB): the summary computed literally, by aggregating the
# trip-level join row by row.
DAILY_SUMMARY_SQL = f"""
WITH joined AS ({TRIPS_WITH_WEATHER_SQL}),
     timed AS (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS dur_s FROM joined)
SELECT pickup_date, bus_number,
       CAST(count(*) AS BIGINT) AS total_trips,
       avg(fare_amount) AS avg_fare,
       avg(tip_amount) AS avg_tip,
       sum(total_amount) AS total_revenue,
       round(avg(precipitation), 4) AS avg_precipitation,
       CASE WHEN count(dur_s) > 0 THEN
         CAST(sign(sum(dur_s)) * ((abs(CAST(sum(dur_s) AS HUGEINT)) * 20000 + 60 * count(dur_s))
                                  // (120 * count(dur_s))) AS DOUBLE) / 10000.0
       END AS avg_trip_duration
FROM timed
GROUP BY pickup_date, bus_number
"""

JOINED_ROW_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS joined_rows FROM ({TRIPS_WITH_WEATHER_SQL}) AS joined
"""
