"""End-to-end plans: the publishing job and ready-to-run jobs over a source location."""

from cabflow.plans.etl import (
    RunMetrics,
    publish_cleaned_trips,
    publish_summary,
    quarantine_rejects,
    read_published,
    refresh_dates,
    run_trip_weather_etl,
    verify_load,
)

__all__ = [
    "RunMetrics",
    "publish_cleaned_trips",
    "publish_summary",
    "quarantine_rejects",
    "read_published",
    "refresh_dates",
    "run_trip_weather_etl",
    "verify_load",
]
