"""Structured Streaming variants of the job, fed by trip files as they arrive.

Each job comes as ``start_*`` (start the query, continuously or once over
what is there, and get its ``StreamingQuery``), ``read_*`` (the current
result, at any time) and ``streaming_*`` (process what is there, then read).
"""

from cabflow.streaming.deliveries import streaming_late_trip_watermark
from cabflow.streaming.trips import (
    TRIP_FILE_GLOB,
    read_daily_revenue,
    read_hourly_pickups,
    read_partitioned_sink,
    read_trip_stream,
    read_trip_summary,
    start_daily_revenue,
    start_hourly_pickups,
    start_partitioned_sink,
    start_trip_summary,
    streaming_daily_revenue,
    streaming_hourly_pickups,
    streaming_partitioned_sink,
    streaming_trip_summary,
)

__all__ = [
    "TRIP_FILE_GLOB",
    "read_daily_revenue",
    "read_hourly_pickups",
    "read_partitioned_sink",
    "read_trip_stream",
    "read_trip_summary",
    "start_daily_revenue",
    "start_hourly_pickups",
    "start_partitioned_sink",
    "start_trip_summary",
    "streaming_daily_revenue",
    "streaming_hourly_pickups",
    "streaming_late_trip_watermark",
    "streaming_partitioned_sink",
    "streaming_trip_summary",
]
