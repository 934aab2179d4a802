"""DataFrame operators: cleaning, joins, the daily summary, reports,
data-quality checks, approximate statistics and demand models."""

from cabflow.operators.cleaning import (
    clean_trips,
    clean_weather,
    rejected_trips,
    valid_trip,
    with_trip_features,
)
from cabflow.operators.joins import attach_weather, broadcast_if_bounded
from cabflow.operators.summary import (
    daily_summary,
    finish_summary,
    joined_row_count,
    trip_partials,
    weather_by_date,
)
from cabflow.operators.reports import (
    bus_ranking,
    daily_revenue,
    daily_weather_demand,
    hourly_demand_profile,
    preview,
    snow_impact,
    weather_impact,
    zone_daily_trips,
)
from cabflow.operators.quality import (
    duplicate_trip_records,
    trip_quality_metrics,
    unmatched_trip_dates,
    weather_quality_report,
)
from cabflow.operators.approx import (
    daily_distinct_trips,
    daily_fare_percentiles,
    hourly_duration_quantiles,
)
from cabflow.operators.models import daily_demand_forecast, precipitation_demand_fit

__all__ = [
    "clean_trips",
    "clean_weather",
    "rejected_trips",
    "valid_trip",
    "with_trip_features",
    "attach_weather",
    "broadcast_if_bounded",
    "daily_summary",
    "finish_summary",
    "joined_row_count",
    "trip_partials",
    "weather_by_date",
    "bus_ranking",
    "daily_revenue",
    "daily_weather_demand",
    "hourly_demand_profile",
    "preview",
    "snow_impact",
    "weather_impact",
    "zone_daily_trips",
    "duplicate_trip_records",
    "trip_quality_metrics",
    "unmatched_trip_dates",
    "weather_quality_report",
    "daily_distinct_trips",
    "daily_fare_percentiles",
    "hourly_duration_quantiles",
    "daily_demand_forecast",
    "precipitation_demand_fit",
]
