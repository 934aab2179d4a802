"""Sources and sinks: raw trip, weather and zone readers, and the
date-partitioned Parquet store the job publishes to."""

from cabflow.sources.tables import (
    TRIPS,
    WEATHER,
    ZONES,
    TRIP_COLUMN_TYPES,
    WEATHER_TEXT_COLUMNS,
    MissingSourceError,
    SchemaMismatchError,
    source_path,
    read_trips,
    read_weather,
    read_zones,
    read_trips_csv,
    read_weather_csv,
    ingest_sources,
    check_source_schemas,
    require_source_schemas,
)
from cabflow.sources.store import (
    SUMMARY_SCHEMA,
    LoadVerificationError,
    write_partitioned,
    read_partitioned,
    load_counts,
)
from cabflow.sources.workspace import job_location

__all__ = [
    "TRIPS",
    "WEATHER",
    "ZONES",
    "TRIP_COLUMN_TYPES",
    "WEATHER_TEXT_COLUMNS",
    "MissingSourceError",
    "SchemaMismatchError",
    "source_path",
    "read_trips",
    "read_weather",
    "read_zones",
    "read_trips_csv",
    "read_weather_csv",
    "ingest_sources",
    "check_source_schemas",
    "require_source_schemas",
    "SUMMARY_SCHEMA",
    "LoadVerificationError",
    "write_partitioned",
    "read_partitioned",
    "load_counts",
    "job_location",
]
