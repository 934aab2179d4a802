"""Partitioned store, publishing job, verification and refresh."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cabflow.operators.cleaning import clean_trips, clean_weather
from cabflow.operators.summary import daily_summary
from cabflow.plans.etl import (
    LoadVerificationError,
    publish_cleaned_trips,
    publish_summary,
    read_published,
    refresh_dates,
    run_trip_weather_etl,
    verify_load,
)
from cabflow.sources.store import SUMMARY_SCHEMA, load_counts, read_partitioned, write_partitioned
from cabflow.sources.tables import read_trips, read_weather
from tests.oracle import assert_same_rows


def _summary_rows(spark):
    rows = [
        (dt.date(2016, 3, 1), 100, 2, 10.0, None, 20.0, float("nan"), 1.5),
        (dt.date(2016, 3, 2), 101, 1, 11.0, 1.0, None, 0.1, None),
        (None, 102, 3, 12.0, 2.0, 30.0, None, -2.0),
    ]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def test_round_trip_keeps_null_dates_and_nan(spark, scratch):
    path = f"{scratch}/summary"
    df = _summary_rows(spark)
    assert write_partitioned(df, path) == 3
    assert sorted(f for f in os.listdir(path) if not f.startswith(".")) == sorted(
        ["_SUCCESS", "pickup_date=2016-03-01", "pickup_date=2016-03-02", "pickup_date=__HIVE_DEFAULT_PARTITION__"]
    )
    back = read_published(spark, path)
    assert back.schema == SUMMARY_SCHEMA
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])
    counts = load_counts(back).first()
    assert (counts.record_count, counts.partition_count) == (3, 3)


def test_static_replaces_all_dynamic_only_given_dates(spark, scratch):
    path = f"{scratch}/summary"
    df = _summary_rows(spark)
    write_partitioned(df, path)
    one = df.where(F.col("pickup_date") == F.lit("2016-03-01").cast("date")).withColumn("total_trips", F.lit(9).cast("bigint"))
    write_partitioned(one, path, replace="dates")
    back = {r.pickup_date: r.total_trips for r in read_published(spark, path).collect()}
    assert back == {dt.date(2016, 3, 1): 9, dt.date(2016, 3, 2): 1, None: 3}
    write_partitioned(one, path, replace="all")
    assert [r.pickup_date for r in read_published(spark, path).collect()] == [dt.date(2016, 3, 1)]


def test_empty_summary_reads_back_empty_with_schema(spark, scratch):
    path = f"{scratch}/summary"
    back = publish_summary(spark, spark.createDataFrame([], SUMMARY_SCHEMA), path)
    assert back.count() == 0 and back.schema == SUMMARY_SCHEMA
    assert tuple(verify_load(spark, path, 0).first()) == (0, 0, True)


def test_date_range_prunes_partitions(spark, scratch):
    path = f"{scratch}/summary"
    write_partitioned(_summary_rows(spark), path)
    df = read_partitioned(spark, path, first="2016-03-02", last="2016-03-31")
    assert [r.pickup_date for r in df.collect()] == [dt.date(2016, 3, 2)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_reader_refuses_incomplete_location(spark, scratch):
    path = f"{scratch}/summary"
    (
        _summary_rows(spark)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy("pickup_date")
        .parquet(path)
    )
    with pytest.raises(LoadVerificationError):
        read_published(spark, path)


def test_etl_publishes_transform_and_is_idempotent(spark, sf001, scratch):
    path = f"{scratch}/summary"
    trips, weather = read_trips(spark, sf001), read_weather(spark, sf001)
    expected = [tuple(r) for r in daily_summary(clean_trips(trips), clean_weather(weather)).collect()]
    back, metrics = run_trip_weather_etl(spark, trips, weather, path)
    assert_same_rows([tuple(r) for r in back.collect()], expected)
    assert metrics.rows_read == trips.count() and metrics.rows_kept == clean_trips(trips).count()
    assert metrics.rows_written == metrics.rows_read_back == len(expected)
    again, _ = run_trip_weather_etl(spark, trips, weather, path)
    assert_same_rows([tuple(r) for r in again.collect()], expected)


def test_etl_refuses_sources_without_required_columns(spark, sf001, scratch):
    trips = read_trips(spark, sf001).drop("fare_amount")
    with pytest.raises(ValueError, match="fare_amount"):
        run_trip_weather_etl(spark, trips, read_weather(spark, sf001), f"{scratch}/summary")


def test_refresh_replaces_only_delivered_dates(spark, sf001, scratch):
    path = f"{scratch}/summary"
    trips, weather = read_trips(spark, sf001), read_weather(spark, sf001)
    run_trip_weather_etl(spark, trips, weather, path)
    full = {(r.pickup_date, r.bus_number): tuple(r) for r in read_published(spark, path).collect()}
    delivery = trips.where((F.col("trip_id") % 2 == 1) & F.col("tpep_pickup_datetime").startswith("2016-03"))
    part = {(r.pickup_date, r.bus_number): tuple(r)
            for r in daily_summary(clean_trips(delivery), clean_weather(weather)).collect()}
    dates = {k[0] for k in part}
    expected = [v for k, v in full.items() if k[0] not in dates] + list(part.values())
    back, _ = refresh_dates(spark, delivery, weather, path)
    assert_same_rows([tuple(r) for r in back.collect()], expected)
    again, _ = refresh_dates(spark, delivery, weather, path)
    assert_same_rows([tuple(r) for r in again.collect()], expected)


def test_cleaned_trips_publish_round_trip(spark, odd, scratch):
    trips = read_trips(spark, odd)
    back, written = publish_cleaned_trips(spark, trips, f"{scratch}/trips")
    kept = clean_trips(trips)
    assert written == kept.count()
    assert back.columns == kept.columns
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in kept.collect()])
    assert math.isfinite(written)


def test_command_line_publishes_and_prints_metrics(spark, sf001, scratch, capsys):
    from cabflow.cli import main

    out = f"{scratch}/summary"
    assert main(["etl", "--trips", f"{sf001}/taxi_trips.parquet", "--weather", f"{sf001}/weather_daily.parquet",
                 "--output", out]) == 0
    import json

    metrics = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert metrics["rows_written"] == metrics["rows_read_back"] == read_published(spark, out).count()
    assert metrics["rows_read"] == spark.read.parquet(f"{sf001}/taxi_trips.parquet").count()


def test_etl_on_trips_with_no_rows(spark, sf001, scratch):
    trips = read_trips(spark, sf001).where(F.col("trip_id") < 0)
    back, metrics = run_trip_weather_etl(spark, trips, read_weather(spark, sf001), f"{scratch}/summary")
    assert back.count() == 0
    assert (metrics.rows_read, metrics.rows_kept, metrics.rows_written, metrics.partitions_written) == (0, 0, 0, 0)
    _, written = publish_cleaned_trips(spark, trips, f"{scratch}/trips")
    assert written == 0


def test_command_line_publishes_from_csv(spark, odd, scratch, capsys):
    from cabflow.cli import main

    trips, weather = read_trips(spark, odd), read_weather(spark, odd)
    csv = dict(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    trips.write.options(**csv).csv(f"{scratch}/trips_csv")
    weather.withColumnsRenamed({"snow_fall": "snow fall", "snow_depth": "snow depth"}).write.options(**csv).csv(
        f"{scratch}/weather_csv"
    )
    out = f"{scratch}/summary"
    assert main(["etl", "--trips", f"{scratch}/trips_csv", "--weather", f"{scratch}/weather_csv",
                 "--output", out, "--format", "csv"]) == 0
    expected = daily_summary(clean_trips(trips), clean_weather(weather))
    assert_same_rows([tuple(r) for r in read_published(spark, out).collect()], [tuple(r) for r in expected.collect()])


def test_rebalanced_write_splits_a_hot_date(spark, scratch):
    rows = spark.range(0, 300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("2016-03-01"))
        .otherwise(F.date_format(F.date_add(F.lit("2016-01-01").cast("date"), (F.col("id") % 50).cast("int")), "yyyy-MM-dd"))
        .cast("date")
        .alias("pickup_date"),
        F.col("id").alias("trip_id"),
        (F.col("id") * 7 % 1000).cast("double").alias("total_amount"),
    )
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        assert write_partitioned(rows, f"{scratch}/t", spread="rebalance") == 300_000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    hot = [f for f in os.listdir(f"{scratch}/t/pickup_date=2016-03-01") if f.endswith(".parquet")]
    assert len(hot) > 1
    back = spark.read.parquet(f"{scratch}/t")
    assert back.count() == 300_000 and back.where("pickup_date = '2016-03-01'").count() == 100_000


def test_rerun_over_remains_of_a_stopped_write_needs_no_cleanup(spark, sf001, scratch):
    path = f"{scratch}/summary"
    trips, weather = read_trips(spark, sf001), read_weather(spark, sf001)
    expected = [tuple(r) for r in daily_summary(clean_trips(trips), clean_weather(weather)).collect()]
    # What a stopped attempt can leave: some date folders written twice, a date the
    # new result lacks, staged task output, and no completion marker.
    remains = _summary_rows(spark).withColumn("pickup_date", F.lit("1999-12-31").cast("date"))
    for _ in range(2):
        remains.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(
            "pickup_date"
        ).parquet(path)
    remains.write.parquet(f"{path}/_temporary/0/task_00000")
    with pytest.raises(LoadVerificationError):
        read_published(spark, path)
    back, _ = run_trip_weather_etl(spark, trips, weather, path)
    assert_same_rows([tuple(r) for r in back.collect()], expected)
    assert "pickup_date=1999-12-31" not in os.listdir(path) and "_temporary" not in os.listdir(path)


def test_command_line_refresh_replaces_delivered_dates(spark, sf001, scratch, capsys):
    import json

    from cabflow.cli import main

    trips_path, weather_path = f"{sf001}/taxi_trips.parquet", f"{sf001}/weather_daily.parquet"
    out = f"{scratch}/summary"
    assert main(["etl", "--trips", trips_path, "--weather", weather_path, "--output", out]) == 0
    trips = read_trips(spark, sf001)
    delivery = trips.where(F.col("tpep_pickup_datetime").startswith("2016-02"))
    delivery.write.parquet(f"{scratch}/delivery")
    assert main(["refresh", "--trips", f"{scratch}/delivery", "--weather", weather_path, "--output", out]) == 0
    metrics = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert metrics["rows_read"] == delivery.count()
    assert metrics["rows_read_back"] == read_published(spark, out).count()


def test_refresh_publishes_to_a_new_location_and_refuses_an_incomplete_one(spark, sf001, scratch):
    trips, weather = read_trips(spark, sf001), read_weather(spark, sf001)
    delivery = trips.where(F.col("tpep_pickup_datetime").startswith("2016-02"))
    back, _ = refresh_dates(spark, delivery, weather, f"{scratch}/new")
    expected = daily_summary(clean_trips(delivery), clean_weather(weather))
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in expected.collect()])
    (
        _summary_rows(spark)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy("pickup_date")
        .parquet(f"{scratch}/broken")
    )
    with pytest.raises(LoadVerificationError):
        refresh_dates(spark, delivery, weather, f"{scratch}/broken")
