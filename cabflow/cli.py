"""Command line for the publishing job, for ``spark-submit`` or ``python -m``.

    python -m cabflow.cli etl --trips T --weather W --output O [--format csv]
    python -m cabflow.cli refresh --trips NEW --weather W --output O

``etl`` publishes the verified daily summary at ``O``, replacing what is
there; ``refresh`` loads a new trip delivery, replacing only its dates. Both
print the run metrics as one JSON line and exit non-zero on any failure,
including a read-back that does not match what was written.
"""

from __future__ import annotations

import argparse
import dataclasses
import json
import sys

from pyspark.sql import SparkSession

from cabflow.plans.etl import refresh_dates, run_trip_weather_etl


def _read(spark: SparkSession, path: str, fmt: str, kind: str):
    from cabflow.sources import tables

    if fmt == "csv":
        return tables.read_trips_csv(spark, path) if kind == "trips" else tables.read_weather_csv(spark, path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabflow", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["etl", "refresh"])
    parser.add_argument("--trips", required=True, help="trip records (file or folder)")
    parser.add_argument("--weather", required=True, help="daily weather (file or folder)")
    parser.add_argument("--output", required=True, help="location of the published summary")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the inputs")
    parser.add_argument("--keys", default="", help="columns, comma-separated, that tell trips apart if there is no trip_id")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cabflow-{args.command}").getOrCreate()
    trips = _read(spark, args.trips, args.format, "trips")
    weather = _read(spark, args.weather, args.format, "weather")
    job = run_trip_weather_etl if args.command == "etl" else refresh_dates
    _, metrics = job(spark, trips, weather, args.output, keys=[k for k in args.keys.split(",") if k])
    print(json.dumps(dataclasses.asdict(metrics)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
