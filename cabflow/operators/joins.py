"""Joins of the trip fact table to its small dimensions (weather, zones).

A dimension is broadcast only after its row count has been checked against a
bound with a ``limit(bound + 1).count()``, which stops reading as soon as the
bound is passed. Past the bound the join is left to the planner: a shuffle
join whose skewed partitions adaptive execution splits (one pickup date or
zone may hold a large share of all trips).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.cleaning import CLEANED_TRIPS_SQL, CLEANED_WEATHER_SQL

# Rows a dimension may have and still be broadcast. Weather has one row per
# observation day and zones one per zone; both stay far below this.
DIMENSION_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; reads no further than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(
    df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS, bounded_by: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    ``bounded_by`` checks another frame with at least as many rows instead,
    such as the input of an aggregation, which is cheaper than computing it.
    """
    return F.broadcast(df) if has_at_most(bounded_by if bounded_by is not None else df, max_rows) else df


def attach_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Every trip with the cleaned weather of its pickup date.

    A left join on ``pickup_date = date``: trips with no weather row or a
    NULL date stay once with NULL weather; a date with two weather rows gives
    each of its trips two rows. The weather date is renamed ``weather_date``.
    """
    w = weather.where(F.col("date").isNotNull()).withColumnRenamed("date", "weather_date")
    w = broadcast_if_bounded(w)
    return trips.join(w, trips["pickup_date"] == w["weather_date"], "left")


def attach_last_known_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Every trip with the latest rain reading known on its pickup date.

    A reading is the precipitation of a date with exactly one weather row, if it is
    a number. Gaps between readings are filled day by day in the small weather table,
    and dates after the last reading stand for its own, so trips meet it in an
    equality join and are read once. Trips without a date, or before the first
    reading, get NULL.
    """
    of_date = weather.where("date is not null").groupBy("date").agg(F.count("*").alias("rows"), F.max("precipitation").alias("precipitation"))
    readings = of_date.where("rows = 1 and not isnan(precipitation)").select(F.col("date").alias("weather_date"), "precipitation")
    following = F.lead("weather_date").over(Window.orderBy("weather_date"))  # one row a day
    spans = readings.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("weather_date")))
    days = spans.withColumn("day", F.explode(F.sequence("weather_date", "until")))
    last = readings.agg(F.max("weather_date")).first()[0]
    known_on = F.least(F.col("pickup_date"), F.lit(last).cast("date")) if last else F.lit(None).cast("date")
    known_on = F.when(F.col("pickup_date").isNotNull(), known_on)
    age = F.date_diff("pickup_date", "weather_date").alias("age_days")
    return trips.join(broadcast_if_bounded(days), known_on == F.col("day"), "left").select("trip_id", "pickup_date", "weather_date", age, "precipitation")


# Equivalent SQL (DuckDB) over raw ``taxi_trips`` and ``weather_daily`` views.
LAST_KNOWN_WEATHER_SQL = f"""
WITH trips AS (SELECT trip_id, pickup_date FROM ({CLEANED_TRIPS_SQL})),
readings AS (
  SELECT date AS weather_date, any_value(precipitation) AS precipitation FROM ({CLEANED_WEATHER_SQL}) WHERE date IS NOT NULL
  GROUP BY 1 HAVING count(*) = 1 AND NOT isnan(any_value(precipitation)))
SELECT trip_id, pickup_date, weather_date, CAST(pickup_date - weather_date AS INTEGER) AS age_days, precipitation
FROM trips ASOF LEFT JOIN readings ON trips.pickup_date >= readings.weather_date
"""
