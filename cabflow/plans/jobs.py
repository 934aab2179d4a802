"""Ready-to-run jobs: each takes a Spark session and the base location that
holds the raw sources (``taxi_trips``, ``weather_daily``, ``taxi_zones``) and
returns a DataFrame.

Jobs that publish data write under a folder of the cluster's shared
``spark.checkpoint.dir`` keyed by job and input location, unless an
explicit ``output`` is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import approx, deliveries, flows, models, quality, reports
from cabflow.operators.cleaning import clean_trips, clean_weather, rejected_trips
from cabflow.operators.joins import attach_last_known_weather, attach_weather
from cabflow.operators.summary import daily_summary
from cabflow.operators.summary import joined_row_count as count_joined_rows
from cabflow.plans.etl import (
    publish_cleaned_trips,
    quarantine_rejects,
    run_trip_weather_etl,
)
from cabflow.sources.tables import (
    check_source_schemas,
    ingest_sources,
    read_trips,
    read_weather,
    read_zones,
)
from cabflow.sources.workspace import job_location


def _kept(spark: SparkSession, source: str) -> DataFrame:
    return clean_trips(read_trips(spark, source))


def _weather(spark: SparkSession, source: str) -> DataFrame:
    return clean_weather(read_weather(spark, source))


def trip_cleaning(spark: SparkSession, source: str) -> DataFrame:
    """Kept trips with parsed times, date, hour, duration, passengers and bus."""
    return _kept(spark, source)


def weather_cleaning(spark: SparkSession, source: str) -> DataFrame:
    """Daily weather with parsed dates and measures; no row dropped."""
    return _weather(spark, source)


def trips_with_weather(spark: SparkSession, source: str) -> DataFrame:
    """Every kept trip with the cleaned weather of its pickup date attached."""
    return attach_weather(_kept(spark, source), _weather(spark, source))


def joined_row_count(spark: SparkSession, source: str) -> DataFrame:
    """How many rows attaching weather to kept trips gives."""
    return count_joined_rows(_kept(spark, source), _weather(spark, source))


def trip_weather_transform(spark: SparkSession, source: str) -> DataFrame:
    """The daily summary per pickup date and bus."""
    return daily_summary(_kept(spark, source), _weather(spark, source))


def daily_revenue_report(spark: SparkSession, source: str) -> DataFrame:
    """Total revenue per pickup date, highest first."""
    return reports.daily_revenue(trip_weather_transform(spark, source))


def weather_impact_report(spark: SparkSession, source: str) -> DataFrame:
    """Mean trips per summary row for each rounded daily precipitation."""
    return reports.weather_impact(trip_weather_transform(spark, source))


def bus_ranking_report(spark: SparkSession, source: str) -> DataFrame:
    """Total trips per bus, busiest first."""
    return reports.bus_ranking(trip_weather_transform(spark, source))


def summary_preview(spark: SparkSession, source: str, n: int = 10, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` summary rows by date and bus."""
    return reports.preview(trip_weather_transform(spark, source), n, columns)


def daily_weather_demand(spark: SparkSession, source: str) -> DataFrame:
    """Kept trips and revenue per date beside that day's weather."""
    return reports.daily_weather_demand(_kept(spark, source), _weather(spark, source))


def daily_kpi_table(spark: SparkSession, source: str) -> DataFrame:
    """Daily figures with seven-day totals and the same weekday a week before."""
    return reports.daily_kpis(_kept(spark, source))


def snow_impact_report(spark: SparkSession, source: str) -> DataFrame:
    """Days and mean daily trips per snowfall value."""
    return reports.snow_impact(daily_weather_demand(spark, source))


def hourly_demand_profile(spark: SparkSession, source: str) -> DataFrame:
    """Kept trips, revenue and mean duration per date and hour."""
    return reports.hourly_demand_profile(_kept(spark, source))


def zone_daily_trips(spark: SparkSession, source: str) -> DataFrame:
    """Kept trips and revenue per date and pickup borough."""
    return reports.zone_daily_trips(_kept(spark, source), read_zones(spark, source))


def approx_daily_fare_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup date."""
    return approx.daily_fare_percentiles(_kept(spark, source))


def approx_duration_quantiles_hourly(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile duration per hour of day."""
    return approx.hourly_duration_quantiles(_kept(spark, source))


def approx_distinct_trips_daily(spark: SparkSession, source: str) -> DataFrame:
    """Kept rows and estimated distinct trip ids per pickup date."""
    return approx.daily_distinct_trips(_kept(spark, source))


def zone_hourly_demand(spark: SparkSession, source: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup borough and hour of day."""
    return reports.zone_hourly_demand(_kept(spark, source), read_zones(spark, source))


def airfield_trip_share(spark: SparkSession, source: str) -> DataFrame:
    """Each day's share of trips and revenue that starts in airfield zones."""
    return reports.airfield_trip_share(_kept(spark, source), read_zones(spark, source))


def tip_pattern_report(spark: SparkSession, source: str) -> DataFrame:
    """Fares and tips per payment type and hour of day."""
    return reports.tip_pattern_report(_kept(spark, source))


def temperature_demand_report(spark: SparkSession, source: str) -> DataFrame:
    """Average daily trips per ten-degree band of average temperature."""
    return reports.temperature_demand_report(_kept(spark, source), _weather(spark, source))


def precipitation_demand_fit(spark: SparkSession, source: str) -> DataFrame:
    """Least-squares line of daily trips against precipitation."""
    return models.precipitation_demand_fit(daily_weather_demand(spark, source))


def daily_demand_forecast(spark: SparkSession, source: str, horizon: int = 14, holdout: int = 0) -> DataFrame:
    """Daily trips modelled on calendar and weather, with a forecast of following days."""
    return models.daily_demand_forecast(
        daily_weather_demand(spark, source), _weather(spark, source), horizon=horizon, holdout=holdout
    )


def trip_quality_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Run metrics of trip cleaning."""
    return quality.trip_quality_metrics(read_trips(spark, source), _weather(spark, source))


def weather_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Counts of weather defects that bear on the join and the averages."""
    return quality.weather_quality_report(_weather(spark, source))


def unmatched_trip_dates(spark: SparkSession, source: str) -> DataFrame:
    """Pickup dates with no weather row, and the trips each affects."""
    return quality.unmatched_trip_dates(_kept(spark, source), _weather(spark, source))


def duplicate_trip_records(spark: SparkSession, source: str) -> DataFrame:
    """Trip ids delivered more than once and whether the copies agree."""
    return quality.duplicate_trip_records(read_trips(spark, source))


def source_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Row and column counts of each raw source, read in place."""
    return ingest_sources(spark, source)


def source_schema_check(spark: SparkSession, source: str) -> DataFrame:
    """Whether the raw sources carry the columns and types the job needs."""
    return check_source_schemas(spark, source)


def trip_rejects_quarantine(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the trips cleaning drops, with reasons, to a quarantine location."""
    output = output or job_location(spark, "trip_rejects_quarantine", source)
    return quarantine_rejects(spark, rejected_trips(read_trips(spark, source)), output)


def cleaned_trips_publish(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Publish kept trips partitioned by pickup date and read them back."""
    output = output or job_location(spark, "cleaned_trips_publish", source)
    return publish_cleaned_trips(spark, read_trips(spark, source), output)[0]


def trip_weather_etl(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The whole job: publish the verified, date-partitioned daily summary."""
    output = output or job_location(spark, "trip_weather_etl", source)
    back, _ = run_trip_weather_etl(spark, read_trips(spark, source), read_weather(spark, source), output)
    return back


def trip_last_known_weather(spark: SparkSession, source: str) -> DataFrame:
    """Every kept trip with the latest rain reading known on its day."""
    return attach_last_known_weather(_kept(spark, source), _weather(spark, source))


def zone_trips_under_way(spark: SparkSession, source: str) -> DataFrame:
    """Trips under way per pickup zone, minute by minute."""
    return flows.trips_under_way(_kept(spark, source))


def route_demand_report(spark: SparkSession, source: str) -> DataFrame:
    """Every pair of pickup and dropoff zone with its trips, busiest first."""
    return flows.route_demand(_kept(spark, source))


def revenue_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Trips and revenue by date, borough and payment type with all subtotals."""
    return flows.revenue_subtotals(_kept(spark, source), read_zones(spark, source))


def zone_importance(spark: SparkSession, source: str) -> DataFrame:
    """Zones ranked by the traffic that flows into them."""
    return flows.zone_importance(_kept(spark, source), read_zones(spark, source))


def delivery_overlap_report(spark: SparkSession, source: str) -> DataFrame:
    """Deliveries of the trip feed that bring trips of earlier ones again."""
    return deliveries.delivery_overlap(spark.read.parquet(f"{source}/trip_feed.parquet"))
