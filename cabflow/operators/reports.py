"""Reports over the daily summary and over kept trips.

Summary reports (daily revenue, weather impact, bus ranking, preview) read
the per-date-and-bus summary, which is small (dates times buses), so their
shuffles are negligible. Trip-level views (per-date weather demand, hourly
profile, zones) aggregate kept trips with map-side partial aggregation before
any join, so only per-group partials ever meet a dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.cleaning import CLEANED_TRIPS_SQL, CLEANED_WEATHER_SQL
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.operators.summary import DAILY_SUMMARY_SQL, SUMMARY_COLUMNS


def daily_revenue(summary: DataFrame) -> DataFrame:
    """Total revenue per pickup date, highest first; NULL date is one row.

    Ties are broken by date so the order is fully determined.
    """
    return (
        summary.groupBy("pickup_date")
        .agg(F.sum("total_revenue").alias("daily_revenue"))
        .orderBy(F.desc_nulls_last("daily_revenue"), F.asc_nulls_last("pickup_date"))
    )


def weather_impact(summary: DataFrame) -> DataFrame:
    """Mean trips per summary row for each rounded daily precipitation.

    NaN values form one group and NULL another. The mean is per active
    date-and-bus row, not per day.
    """
    return summary.groupBy("avg_precipitation").agg(F.avg("total_trips").alias("avg_trips"))


def bus_ranking(summary: DataFrame) -> DataFrame:
    """Total trips per bus, busiest first, ties by bus number."""
    return (
        summary.groupBy("bus_number")
        .agg(F.sum("total_trips").alias("total_trips"))
        .orderBy(F.desc("total_trips"), F.asc("bus_number"))
    )


def preview(summary: DataFrame, n: int = 10, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` summary rows by date (NULL first) then bus.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its
    best ``n`` rows, so no full sort happens. ``columns`` narrows the output.
    """
    ordered = summary.orderBy(F.asc_nulls_first("pickup_date"), F.asc_nulls_first("bus_number"))
    return ordered.select(*(columns or summary.columns)).limit(n)


def daily_weather_demand(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Kept trips and revenue per pickup date beside that day's weather.

    Each trip counts once however many weather rows its date has. The
    weather values are those of the date's single row; if the date has no
    row or more than one, all three are NULL.
    """
    per_date = (
        trips.where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    days = (
        weather.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("weather_rows"),
            F.max("precipitation").alias("p"),
            F.max("snow_fall").alias("s"),
            F.max("snow_depth").alias("d"),
        )
    )
    days = broadcast_if_bounded(days, bounded_by=weather)
    j = per_date.join(days, per_date["pickup_date"] == days["date"], "left")
    single = F.col("weather_rows") == 1
    return j.select(
        "pickup_date",
        "trips",
        "revenue",
        F.when(single, F.col("p")).alias("precipitation"),
        F.when(single, F.col("s")).alias("snow_fall"),
        F.when(single, F.col("d")).alias("snow_depth"),
    )


def daily_kpis(trips: DataFrame) -> DataFrame:
    """Each pickup date's figures beside seven-day totals and the same weekday a week before.

    Seven-day totals cover calendar days, so a day without trips adds nothing.
    The windows run over one row per date.
    """
    per_date = (
        trips.where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("tip_amount").alias("avg_tip"),
            F.avg("trip_duration_min").alias("avg_trip_duration"),
        )
    )
    by_day = Window.orderBy(F.unix_date("pickup_date"))
    week, week_before = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-7, -7)
    return per_date.select(
        "*",
        F.sum("trips").over(week).alias("trips_7_days"),
        F.sum("revenue").over(week).alias("revenue_7_days"),
        F.coalesce(F.sum("trips").over(week_before), F.lit(0)).alias("trips_week_before"),
    )


def snow_impact(daily: DataFrame) -> DataFrame:
    """Days and mean daily trips per distinct snowfall (NaN one group, NULL another)."""
    return daily.groupBy("snow_fall").agg(
        F.count(F.lit(1)).alias("days"), F.avg("trips").alias("avg_daily_trips")
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Kept trips, revenue and unrounded mean duration per pickup date and hour."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy("pickup_date", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg("trip_duration_min").alias("avg_trip_duration"),
        )
    )


def zone_daily_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Kept trips and revenue per pickup date and pickup borough.

    Trips are reduced to partials per (date, pickup zone) first; only those
    meet the zone lookup, then they are summed per borough. Borough text is
    used as stored. Unknown or NULL zones give a NULL borough.
    """
    per_zone = (
        trips.where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date", "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    lookup = broadcast_if_bounded(zones.select("location_id", "borough"))
    j = per_zone.join(lookup, per_zone["pu_location_id"] == lookup["location_id"], "left")
    return j.groupBy("pickup_date", "borough").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    )


def zone_hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Kept trips, revenue and mean duration per pickup borough and hour of day."""
    per_zone = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy("pu_location_id", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("trip_duration_min").alias("minutes"),
            F.count("trip_duration_min").alias("timed"),
        )
    )
    lookup = broadcast_if_bounded(zones.select("location_id", "borough"))
    j = per_zone.join(lookup, per_zone["pu_location_id"] == lookup["location_id"], "left")
    mean = F.try_divide(F.sum("minutes"), F.sum("timed")).alias("avg_trip_duration")
    return j.groupBy("borough", "pickup_hour").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"), mean)


def airfield_trip_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Share of each day's kept trips and revenue that starts in an airfield zone."""
    per_zone = (
        trips.where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date", "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    lookup = broadcast_if_bounded(zones.where(F.col("service_zone") == "Airfield").select("location_id"))
    j = per_zone.join(lookup, per_zone["pu_location_id"] == lookup["location_id"], "left")
    airfield = F.col("location_id").isNotNull()
    days = j.groupBy("pickup_date").agg(
        F.sum("trips").alias("trips"),
        F.sum(F.when(airfield, F.col("trips")).otherwise(0)).alias("airfield_trips"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(airfield, F.col("revenue"))), F.lit(0.0)).alias("airfield_revenue"),
    )
    return days.select(
        "pickup_date",
        "trips",
        "airfield_trips",
        (F.col("airfield_trips") / F.col("trips")).alias("trip_share"),
        F.try_divide("airfield_revenue", "revenue").alias("revenue_share"),
    )


def tip_pattern_report(trips: DataFrame) -> DataFrame:
    """Average fare, average tip and tip rate per payment type and hour of day."""
    tipped_fare = F.sum(F.when(F.col("tip_amount").isNotNull(), F.col("fare_amount")))
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy("payment_type", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("tip_amount").alias("avg_tip"),
            (F.sum("tip_amount") / tipped_fare).alias("tip_rate"),
        )
    )


def temperature_demand_report(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Average daily kept trips per ten-degree band of the day's average temperature.

    The temperature of a day without exactly one weather row, or whose text
    isn't a plain decimal number below a million, is unknown; such days form one
    row with a NULL band.
    """
    per_date = trips.where(F.col("pickup_date").isNotNull()).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    text = F.when(F.count(F.lit(1)) == 1, F.max("average_temperature"))
    days = weather.where(F.col("date").isNotNull()).groupBy("date").agg(text.alias("text"))
    known = F.when(F.col("text").rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), F.col("text").try_cast("double"))
    known = F.when(F.abs(known) < 1e6, known)
    return (
        per_date.join(days, per_date["pickup_date"] == days["date"], "left")
        .groupBy((F.floor(known / 10) * 10).cast("int").alias("band_start"))
        .agg(F.count(F.lit(1)).alias("days"), F.sum("trips").alias("trips"), F.avg("trips").alias("avg_daily_trips"))
    )


# Equivalent SQL (DuckDB) for each report, over raw ``taxi_trips``,
# ``weather_daily`` and ``taxi_zones`` views.
DAILY_REVENUE_SQL = f"""
WITH summary AS ({DAILY_SUMMARY_SQL})
SELECT pickup_date, sum(total_revenue) AS daily_revenue
FROM summary GROUP BY pickup_date
ORDER BY daily_revenue DESC NULLS LAST, pickup_date ASC NULLS LAST
"""

WEATHER_IMPACT_SQL = f"""
WITH summary AS ({DAILY_SUMMARY_SQL})
SELECT avg_precipitation, avg(total_trips) AS avg_trips
FROM summary GROUP BY avg_precipitation
"""

BUS_RANKING_SQL = f"""
WITH summary AS ({DAILY_SUMMARY_SQL})
SELECT bus_number, CAST(sum(total_trips) AS BIGINT) AS total_trips
FROM summary GROUP BY bus_number
ORDER BY total_trips DESC, bus_number ASC
"""

SUMMARY_PREVIEW_SQL = f"""
WITH summary AS ({DAILY_SUMMARY_SQL})
SELECT {", ".join(SUMMARY_COLUMNS)}
FROM summary ORDER BY pickup_date ASC NULLS FIRST, bus_number ASC NULLS FIRST
LIMIT 10
"""

DAILY_WEATHER_DEMAND_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL}),
     weather AS ({CLEANED_WEATHER_SQL}),
     per_date AS (
       SELECT pickup_date, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
       FROM trips WHERE pickup_date IS NOT NULL GROUP BY pickup_date),
     days AS (
       SELECT date, count(*) AS n, max(precipitation) AS p, max(snow_fall) AS s, max(snow_depth) AS d
       FROM weather WHERE date IS NOT NULL GROUP BY date)
SELECT per_date.pickup_date, per_date.trips, per_date.revenue,
       CASE WHEN days.n = 1 THEN days.p END AS precipitation,
       CASE WHEN days.n = 1 THEN days.s END AS snow_fall,
       CASE WHEN days.n = 1 THEN days.d END AS snow_depth
FROM per_date LEFT JOIN days ON per_date.pickup_date = days.date
"""

SNOW_IMPACT_SQL = f"""
WITH daily AS ({DAILY_WEATHER_DEMAND_SQL})
SELECT snow_fall, CAST(count(*) AS BIGINT) AS days, avg(trips) AS avg_daily_trips
FROM daily GROUP BY snow_fall
"""

DAILY_KPI_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL}),
days AS (SELECT pickup_date, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare,
                avg(tip_amount) AS avg_tip, avg(trip_duration_min) AS avg_trip_duration
         FROM trips WHERE pickup_date IS NOT NULL GROUP BY 1)
SELECT days.*, CAST(sum(near.trips) AS BIGINT) AS trips_7_days, sum(near.revenue) AS revenue_7_days,
       CAST(coalesce((SELECT trips FROM days AS old WHERE old.pickup_date = days.pickup_date - 7), 0) AS BIGINT) AS trips_week_before
FROM days JOIN days AS near ON near.pickup_date BETWEEN days.pickup_date - 6 AND days.pickup_date
GROUP BY ALL
"""

HOURLY_DEMAND_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL})
SELECT pickup_date, pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue, avg(trip_duration_min) AS avg_trip_duration
FROM trips WHERE pickup_datetime IS NOT NULL
GROUP BY pickup_date, pickup_hour
"""

ZONE_DAILY_TRIPS_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL})
SELECT trips.pickup_date, taxi_zones.borough, CAST(count(*) AS BIGINT) AS trips,
       sum(trips.total_amount) AS revenue
FROM trips LEFT JOIN taxi_zones ON trips.pu_location_id = taxi_zones.location_id
WHERE trips.pickup_date IS NOT NULL
GROUP BY trips.pickup_date, taxi_zones.borough
"""

ZONE_HOURLY_DEMAND_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL})
SELECT borough, pickup_hour, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue,
       avg(trip_duration_min) AS avg_trip_duration
FROM trips LEFT JOIN taxi_zones ON pu_location_id = location_id
WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

AIRFIELD_TRIP_SHARE_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL}),
marked AS (SELECT pickup_date, total_amount,
                  pu_location_id IN (SELECT location_id FROM taxi_zones WHERE service_zone = 'Airfield') IS TRUE AS airfield
           FROM trips WHERE pickup_date IS NOT NULL)
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trips, CAST(count(*) FILTER (airfield) AS BIGINT) AS airfield_trips,
       count(*) FILTER (airfield) / count(*) AS trip_share,
       coalesce(sum(total_amount) FILTER (airfield), 0) / nullif(sum(total_amount), 0) AS revenue_share
FROM marked GROUP BY 1
"""

TIP_PATTERN_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL})
SELECT payment_type, pickup_hour, CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS avg_fare,
       avg(tip_amount) AS avg_tip, sum(tip_amount) / sum(fare_amount) FILTER (tip_amount IS NOT NULL) AS tip_rate
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

TEMPERATURE_DEMAND_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL}), weather AS ({CLEANED_WEATHER_SQL}),
demand AS (SELECT pickup_date, count(*) AS trips FROM trips WHERE pickup_date IS NOT NULL GROUP BY 1),
days AS (SELECT date, CASE WHEN count(*) = 1 THEN max(average_temperature) END AS text
         FROM weather WHERE date IS NOT NULL GROUP BY 1)
SELECT CAST(floor(CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN CAST(text AS DOUBLE) END / 10) * 10
            AS INTEGER) AS band_start,
       CAST(count(*) AS BIGINT) AS days, CAST(sum(trips) AS BIGINT) AS trips, avg(trips) AS avg_daily_trips
FROM demand LEFT JOIN days ON pickup_date = date GROUP BY 1
"""
