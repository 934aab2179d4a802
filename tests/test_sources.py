"""Source readers: CSV as text, ingest in place, schema checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabflow.sources.tables import (
    MissingSourceError,
    check_source_schemas,
    ingest_sources,
    read_trips_csv,
    read_weather_csv,
)
from tests.conftest import duck
from tests.oracle import assert_same_rows


def _write_text(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_trip_csv_keeps_text_and_converts_numbers_by_name(spark, scratch):
    path = f"{scratch}/trips/part.csv"
    _write_text(
        path,
        [
            "trip_id,tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,fare_amount,tip_amount,total_amount,note",
            "1,2016-03-01 10:00:00,2016-03-01 10:10:00,1.5,8.0,,10.3,a",
            "2, 2016-03-01T10:00:00,n/a,abc,-1,1e2,12,b",
        ],
    )
    rows = read_trips_csv(spark, f"{scratch}/trips").collect()
    assert rows[0].trip_id == 1 and rows[0].trip_distance == 1.5 and rows[0].tip_amount is None
    assert rows[1].tpep_pickup_datetime == " 2016-03-01T10:00:00" and rows[1].trip_distance is None
    assert rows[1].tip_amount == 100.0 and rows[1].note == "b"


def test_weather_csv_headers_become_snake_case(spark, scratch):
    path = f"{scratch}/weather/part.csv"
    _write_text(path, ["date,precipitation,snow fall,snow depth", "1-1-2016,T,0.5 , 3"])
    df = read_weather_csv(spark, f"{scratch}/weather")
    assert df.columns == ["date", "precipitation", "snow_fall", "snow_depth"]
    assert tuple(df.first()) == ("1-1-2016", "T", "0.5 ", " 3")


def test_ingest_counts_every_source(spark, odd):
    got = [tuple(r) for r in ingest_sources(spark, odd).collect()]
    con = duck(odd)
    expected = [
        ("trips", con.sql("SELECT count(*) FROM taxi_trips").fetchall()[0][0], 18),
        ("weather", con.sql("SELECT count(*) FROM weather_daily").fetchall()[0][0], 7),
        ("zones", con.sql("SELECT count(*) FROM taxi_zones").fetchall()[0][0], 4),
    ]
    assert_same_rows(got, expected)


def test_missing_source_is_named(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/taxi_trips.parquet").write.parquet(f"{scratch}/taxi_trips.parquet")
    spark.read.parquet(f"{sf001}/weather_daily.parquet").write.parquet(f"{scratch}/weather_daily.parquet")
    with pytest.raises(MissingSourceError, match="taxi_zones"):
        ingest_sources(spark, scratch)


def test_schema_check_flags_missing_and_mistyped_columns(spark, sf001, scratch):
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    trips.withColumn("fare_amount", F.col("fare_amount").cast("string")).drop("tip_amount").write.parquet(
        f"{scratch}/taxi_trips.parquet"
    )
    spark.read.parquet(f"{sf001}/weather_daily.parquet").write.parquet(f"{scratch}/weather_daily.parquet")
    out = {(r.source, r.column_name): (r.found_type, r.ok) for r in check_source_schemas(spark, scratch).collect()}
    assert out[("taxi_trips", "fare_amount")] == ("string", False)
    assert out[("taxi_trips", "tip_amount")] == (None, False)
    assert out[("taxi_trips", "trip_id")] == ("bigint", True)
    assert out[("weather_daily", "snow_fall")] == ("string", True)
    assert len(out) == 11


def test_trip_csv_accepts_published_header_spellings(spark, scratch):
    path = f"{scratch}/trips/part.csv"
    _write_text(
        path,
        [
            "trip_id,VendorID,tpep_pickup_datetime,RatecodeID,PULocationID,DOLocationID,trip_distance,fare_amount",
            "1,2,2016-03-01 10:00:00,1,132,236,3.5,12.0",
        ],
    )
    df = read_trips_csv(spark, f"{scratch}/trips")
    assert df.columns == ["trip_id", "vendor_id", "tpep_pickup_datetime", "ratecode_id", "pu_location_id",
                          "do_location_id", "trip_distance", "fare_amount"]
    assert tuple(df.first()) == (1, 2, "2016-03-01 10:00:00", 1, 132, 236, 3.5, 12.0)


def test_ingest_reads_csv_sources_in_place(spark, odd, scratch):
    base = f"{scratch}/raw"
    opts = dict(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    spark.read.parquet(f"{odd}/taxi_trips.parquet").write.options(**opts).csv(f"{base}/taxi_trips.csv")
    spark.read.parquet(f"{odd}/weather_daily.parquet").withColumnsRenamed({"snow_fall": "snow fall"}).write.options(
        **opts
    ).csv(f"{base}/weather_daily.csv")
    zones = spark.read.parquet(f"{odd}/taxi_zones.parquet")
    zones.write.options(**opts).csv(f"{base}/taxi_zones.csv")
    got = {r.source: (r.row_count, r.column_count) for r in ingest_sources(spark, base, "csv").collect()}
    con = duck(odd)
    assert got == {
        "trips": (con.sql("SELECT count(*) FROM taxi_trips").fetchall()[0][0], 18),
        "weather": (con.sql("SELECT count(*) FROM weather_daily").fetchall()[0][0], 7),
        "zones": (265, 4),
    }
    from cabflow.sources.tables import read_weather, read_zones

    assert "snow_fall" in read_weather(spark, base, "csv").columns
    assert dict(read_zones(spark, base, "csv").dtypes)["location_id"] == "int"
    with pytest.raises(MissingSourceError, match="taxi_trips"):
        ingest_sources(spark, f"{scratch}/nowhere", "csv")
