"""Data-quality checks of the raw feeds and of cleaning.

All checks are aggregations. Trip-sized inputs are first reduced per pickup
date (or per ``trip_id``) with map-side partial aggregation; only those
partials meet the weather dates, so none of these checks ever moves whole
trip rows across the network except where exact row comparison needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.operators.cleaning import (
    CLEANED_TRIPS_SQL,
    CLEANED_WEATHER_SQL,
    valid_trip,
    with_trip_features,
)
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.sources.workspace import materialize

WEATHER_ISSUES = [
    "invalid_date",
    "duplicate_date",
    "missing_date",
    "invalid_precipitation",
    "invalid_snow_fall",
    "invalid_snow_depth",
]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def trip_quality_metrics(trips_raw: DataFrame, weather: DataFrame) -> DataFrame:
    """One row of run metrics for trip cleaning over the raw trips.

    Trips are reduced to per-date counters in one pass and the weather to
    per-date row counts; the two small per-date tables are stacked and
    grouped by date (which pairs each date's counters with its weather rows
    without a join), then folded into one row.
    """
    t = with_trip_features(trips_raw)
    kept = valid_trip()
    per_date = t.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        _count_if(F.col("pickup_datetime").isNull()).alias("null_pickup"),
        _count_if(F.col("dropoff_datetime").isNull()).alias("null_dropoff"),
        _count_if(kept).alias("kept_rows"),
        _count_if(kept & F.col("pickup_datetime").isNull()).alias("kept_null_pickup"),
        _count_if(kept & F.col("trip_duration_min").isNull()).alias("kept_null_duration"),
        _count_if(kept & (F.col("trip_duration_min") < 0)).alias("kept_negative_duration"),
    )
    days = (
        weather.where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("weather_rows"))
    )
    counters = [c for c in per_date.columns if c != "pickup_date"]
    stacked = per_date.unionByName(days, allowMissingColumns=True)
    paired = stacked.groupBy("pickup_date").agg(
        *[F.sum(c).alias(c) for c in counters], F.max("weather_rows").alias("weather_rows")
    )
    # A NULL pickup date never matches a weather date.
    weather_rows = F.when(F.col("pickup_date").isNotNull(), F.col("weather_rows"))
    return paired.agg(
        _total("raw_rows").alias("raw_rows"),
        _total("null_pickup").alias("null_pickup"),
        _total("null_dropoff").alias("null_dropoff"),
        _total("kept_rows").alias("kept_rows"),
        (_total("raw_rows") - _total("kept_rows")).alias("dropped_rows"),
        _total("kept_null_pickup").alias("kept_null_pickup"),
        _total("kept_null_duration").alias("kept_null_duration"),
        _total("kept_negative_duration").alias("kept_negative_duration"),
        F.coalesce(F.sum(F.when(weather_rows.isNull(), F.col("kept_rows"))), F.lit(0))
        .cast("bigint")
        .alias("kept_without_weather"),
        F.count(F.when(weather_rows > 1, F.lit(1))).cast("bigint").alias("repeated_weather_dates"),
    )


def weather_quality_report(weather: DataFrame) -> DataFrame:
    """One row per weather defect, all six present even when 0."""
    per_date = weather.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.isnan("precipitation")).alias("nan_p"),
        _count_if(F.isnan("snow_fall")).alias("nan_s"),
        _count_if(F.isnan("snow_depth")).alias("nan_d"),
    )
    dated = F.col("date").isNotNull()
    totals = per_date.agg(
        F.sum(F.when(~dated, F.col("rows"))).alias("invalid_date"),
        F.sum(F.when(dated & (F.col("rows") > 1), F.col("rows"))).alias("duplicate_date"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count("date")).alias("missing_date"),
        F.sum("nan_p").alias("invalid_precipitation"),
        F.sum("nan_s").alias("invalid_snow_fall"),
        F.sum("nan_d").alias("invalid_snow_depth"),
    )
    stacked = ", ".join(f"'{i}', CAST(coalesce({i}, 0) AS BIGINT)" for i in WEATHER_ISSUES)
    return totals.selectExpr(f"stack({len(WEATHER_ISSUES)}, {stacked}) AS (issue, row_count)")


def unmatched_trip_dates(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Pickup dates of kept trips with no cleaned weather date, and their trips."""
    per_date = (
        trips.where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    dates = weather.where(F.col("date").isNotNull()).select("date").distinct()
    dates = broadcast_if_bounded(dates, bounded_by=weather)
    return per_date.join(dates, per_date["pickup_date"] == dates["date"], "left_anti")


# Candidate ids a semi-join may broadcast: one long each, about 8 MB.
CANDIDATE_BROADCAST_ROWS = 1_000_000


def duplicate_trip_records(trips_raw: DataFrame, key: str = "trip_id") -> DataFrame:
    """Trip ids delivered more than once, how often, and whether copies agree.

    First pass: per id, the number of rows and the smallest and largest
    64-bit hash of the whole row. Only ``(id, hash)`` pairs are shuffled, and
    partial aggregation folds repeats of a hot id before the shuffle. The
    repeated ids (a small share of all ids) are checkpointed, so this pass
    runs once. Ids whose hashes differ certainly have differing copies. Ids
    whose hashes all agree are confirmed exactly in a second pass over just
    their rows: all copies are equal if and only if the smallest and largest
    whole row (as a struct, NULL equal to NULL) coincide. When the candidate
    ids are few enough they are broadcast, so the second pass filters rows
    where they are read and shuffles only the candidates' rows; otherwise it
    is a shuffle semi-join on the id, whose skewed partitions adaptive
    execution splits.
    """
    cols = [F.col(f"`{c}`") for c in trips_raw.columns]
    hashed = trips_raw.select(F.col(key).alias("_id"), F.xxhash64(*cols).alias("_h"))
    ids = (
        hashed.groupBy("_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
        .where(F.col("copies") > 1)
    )
    ids = materialize(ids)
    candidates = ids.where(F.col("_lo") == F.col("_hi")).select(F.col("_id").alias(key))
    candidates = broadcast_if_bounded(candidates, CANDIDATE_BROADCAST_ROWS)
    row = F.struct(*cols)
    confirmed = (
        trips_raw.join(candidates, key, "left_semi")
        .groupBy(F.col(key).alias("_cid"))
        .agg(F.min(row).eqNullSafe(F.max(row)).alias("_same"))
    )
    j = ids.join(confirmed, ids["_id"] == confirmed["_cid"], "left")
    return j.select(
        F.col("_id").alias(key),
        F.col("copies"),
        ((F.col("_lo") == F.col("_hi")) & F.coalesce(F.col("_same"), F.lit(False))).alias("identical"),
    )


# Equivalent SQL (DuckDB) for the quality checks over raw views.
TRIP_QUALITY_METRICS_SQL = f"""
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(tpep_pickup_datetime,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pu,
         CASE WHEN regexp_full_match(tpep_dropoff_datetime,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dro,
         coalesce(trip_distance > 0 AND fare_amount > 0, false) AS kept
  FROM taxi_trips),
weather AS ({CLEANED_WEATHER_SQL}),
wdates AS (SELECT date, count(*) AS n FROM weather WHERE date IS NOT NULL GROUP BY date)
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE pu IS NULL) AS BIGINT) AS null_pickup,
       CAST(count(*) FILTER (WHERE dro IS NULL) AS BIGINT) AS null_dropoff,
       CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS dropped_rows,
       CAST(count(*) FILTER (WHERE kept AND pu IS NULL) AS BIGINT) AS kept_null_pickup,
       CAST(count(*) FILTER (WHERE kept AND (pu IS NULL OR dro IS NULL)) AS BIGINT) AS kept_null_duration,
       CAST(count(*) FILTER (WHERE kept AND date_diff('second', pu, dro) < 0) AS BIGINT) AS kept_negative_duration,
       CAST(count(*) FILTER (WHERE kept AND (pu IS NULL OR CAST(pu AS DATE) NOT IN
             (SELECT date FROM wdates))) AS BIGINT) AS kept_without_weather,
       (SELECT CAST(count(*) AS BIGINT) FROM wdates WHERE n > 1) AS repeated_weather_dates
FROM parsed
"""

WEATHER_QUALITY_SQL = f"""
WITH weather AS ({CLEANED_WEATHER_SQL}),
     dated AS (SELECT date, count(*) AS n FROM weather WHERE date IS NOT NULL GROUP BY date)
SELECT 'invalid_date' AS issue, CAST(count(*) AS BIGINT) AS row_count FROM weather WHERE date IS NULL
UNION ALL SELECT 'duplicate_date', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM dated
UNION ALL SELECT 'missing_date', CAST(coalesce(date_diff('day', min(date), max(date)) + 1 - count(*), 0) AS BIGINT) FROM dated
UNION ALL SELECT 'invalid_precipitation', CAST(count(*) FILTER (WHERE isnan(precipitation)) AS BIGINT) FROM weather
UNION ALL SELECT 'invalid_snow_fall', CAST(count(*) FILTER (WHERE isnan(snow_fall)) AS BIGINT) FROM weather
UNION ALL SELECT 'invalid_snow_depth', CAST(count(*) FILTER (WHERE isnan(snow_depth)) AS BIGINT) FROM weather
"""

UNMATCHED_TRIP_DATES_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL}),
     weather AS ({CLEANED_WEATHER_SQL})
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trips
FROM trips
WHERE pickup_date IS NOT NULL
  AND pickup_date NOT IN (SELECT date FROM weather WHERE date IS NOT NULL)
GROUP BY pickup_date
"""

DUPLICATE_TRIP_RECORDS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT taxi_trips) = 1 AS identical
FROM taxi_trips
GROUP BY trip_id
HAVING count(*) > 1
"""
