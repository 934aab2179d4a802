"""What stops a publishing job, what it leaves behind, and how a rerun repairs it."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from cabflow import cli
from cabflow.operators.cleaning import rejected_trips
from cabflow.plans import etl
from cabflow.sources.store import LoadVerificationError
from cabflow.sources.tables import SchemaMismatchError
from tests import builders
from tests.oracle import assert_same_rows

DAYS = ["2016-03-01 10:00:00", "2016-03-02 10:00:00", "2016-03-03 10:00:00"]


def _trips(spark, *pickups):
    return builders.trips(spark, *[{"trip_id": i, "tpep_pickup_datetime": p} for i, p in enumerate(pickups)])


@pytest.fixture()
def weather(spark):
    return builders.weather(spark, ("3-1-2016", "0.1", "0", "0"), ("3-2-2016", "0.2", "0", "0"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("column, kind", [("date", "date"), ("precipitation", "double")])
def test_mistyped_weather_stops_every_job(spark, scratch, weather, column, kind):
    _trips(spark, *DAYS).write.parquet(f"{scratch}/trips")
    weather.withColumn(column, F.lit(None).cast(kind)).write.parquet(f"{scratch}/weather")
    trips, wrong = spark.read.parquet(f"{scratch}/trips"), spark.read.parquet(f"{scratch}/weather")
    arguments = ["--trips", f"{scratch}/trips", "--weather", f"{scratch}/weather", "--output", f"{scratch}/out"]
    for job in (
        lambda: etl.run_trip_weather_etl(spark, trips, wrong, f"{scratch}/out"),
        lambda: etl.refresh_dates(spark, trips, wrong, f"{scratch}/out"),
        lambda: cli.main(["etl", *arguments]),
    ):
        with pytest.raises(SchemaMismatchError, match=column):
            job()
    assert not glob.glob(f"{scratch}/out*")


def test_stopped_refresh_is_refused_and_repaired(spark, scratch, weather, monkeypatch):
    out = f"{scratch}/out"
    etl.run_trip_weather_etl(spark, _trips(spark, *DAYS), weather, out)
    delivery = _trips(spark, DAYS[0], DAYS[0], DAYS[1])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(etl, "_verify", stop)
        with pytest.raises(RuntimeError):
            etl.refresh_dates(spark, delivery, weather, out)
    with pytest.raises(LoadVerificationError, match="part-way"):
        etl.read_published(spark, out)
    with pytest.raises(LoadVerificationError, match="part-way"):
        etl.refresh_dates(spark, _trips(spark, DAYS[2]), weather, out)
    repaired, _ = etl.refresh_dates(spark, delivery, weather, out)
    assert {str(r[0]): r[1] for r in repaired.groupBy("pickup_date").agg(F.sum("total_trips")).collect()} == {
        "2016-03-01": 2, "2016-03-02": 1, "2016-03-03": 1,
    }


def test_rows_lost_in_a_write_are_noticed(spark, scratch, weather, monkeypatch):
    read = etl.read_partitioned
    monkeypatch.setattr(etl, "read_partitioned", lambda *a, **k: read(*a, **k).where("pickup_date <> '2016-03-01'"))
    with pytest.raises(LoadVerificationError, match="read back"):
        etl.run_trip_weather_etl(spark, _trips(spark, *DAYS), weather, f"{scratch}/out")


def test_verify_load_reports_a_difference(spark, scratch, weather):
    etl.run_trip_weather_etl(spark, _trips(spark, *DAYS), weather, f"{scratch}/out")
    assert [etl.verify_load(spark, f"{scratch}/out", n).first().matches for n in (3, 4)] == [True, False]


def test_quarantine_holds_rejected_trips_with_reasons(spark, scratch):
    trips = builders.trips(spark, {"trip_id": 1}, {"trip_id": 2, "trip_distance": 0.0}, {"trip_id": 3, "fare_amount": None})
    got = etl.quarantine_rejects(spark, rejected_trips(trips), f"{scratch}/rejects").select("trip_id", "reason")
    assert sorted(_rows(got)) == [(2, "distance"), (3, "fare")]


def test_trips_without_record_ids_give_the_same_rows_each_run(spark, scratch, weather):
    trips, keys = _trips(spark, *DAYS).drop("trip_id"), ["tpep_pickup_datetime", "pu_location_id"]
    first, second = (etl.run_trip_weather_etl(spark, trips, weather, f"{scratch}/{n}", keys)[0] for n in "ab")
    assert first.count() == 3
    assert_same_rows(_rows(first), _rows(second))
    with pytest.raises(SchemaMismatchError, match="trip_id"):
        etl.run_trip_weather_etl(spark, trips, weather, f"{scratch}/c")


def test_cleaned_trips_are_stored_in_few_files(spark, scratch):
    days = [f"2016-03-0{1 + i % 3} 10:00:00" if i % 4 else None for i in range(320)]
    _trips(spark, *days).repartition(32).write.parquet(f"{scratch}/trips")
    back, written = etl.publish_cleaned_trips(spark, spark.read.parquet(f"{scratch}/trips"), f"{scratch}/out")
    assert written == back.count() == 320
    assert len(glob.glob(f"{scratch}/out/*/*.parquet")) <= 8
