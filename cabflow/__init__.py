"""cabflow: taxi-trip and daily-weather analytics on Apache Spark.

The library cleans raw trip records and daily weather observations, attaches
each trip to its day's weather, aggregates per pickup date and bus, publishes
date-partitioned Parquet, and serves reports, data-quality checks, approximate
statistics, simple demand models and streaming variants of the same job.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark's own expressions, so Catalyst can push filters and
projections into the scans and keep the work inside whole-stage code
generation. Only sinks and the job entry points trigger Spark actions.
"""

__version__ = "0.2.0"

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
