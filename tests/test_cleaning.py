"""Trip and weather cleaning, and the quarantine of dropped trips."""

from __future__ import annotations

import math

from cabflow.operators.cleaning import (
    CLEANED_TRIPS_SQL,
    CLEANED_WEATHER_SQL,
    REJECTED_TRIPS_SQL,
    clean_trips,
    clean_weather,
    rejected_trips,
)
from cabflow.sources.tables import read_trips, read_weather
from tests import builders
from tests.conftest import duck
from tests.oracle import assert_same_rows


def test_filter_keeps_null_pickups_and_negative_durations(spark):
    raw = builders.trips(
        spark,
        {"trip_id": 1},
        {"trip_id": 2, "trip_distance": 0.0},
        {"trip_id": 3, "trip_distance": None},
        {"trip_id": 4, "fare_amount": -5.0},
        {"trip_id": 5, "fare_amount": None},
        {"trip_id": 6, "tpep_pickup_datetime": "n/a"},
        {"trip_id": 7, "tpep_dropoff_datetime": "2016-03-01 09:55:00"},
        {"trip_id": 8, "trip_distance": -1.0, "fare_amount": -1.0},
        {"trip_id": 1},
    )
    kept = {r.trip_id: r for r in clean_trips(raw).collect()}
    assert sorted(kept) == [1, 6, 7]
    assert kept[6].pickup_datetime is None and kept[6].pickup_date is None and kept[6].trip_duration_min is None
    assert kept[7].trip_duration_min == -5.0
    assert clean_trips(raw).count() == 4
    reasons = {r.trip_id: r.reason for r in rejected_trips(raw).collect()}
    assert reasons == {2: "distance", 3: "distance", 4: "fare", 5: "fare", 8: "distance"}


def test_passenger_count_replaced_in_place(spark):
    raw = builders.trips(spark, {"trip_id": 7, "passenger_count": 0})
    out = clean_trips(raw)
    assert out.columns.index("passenger_count") == raw.columns.index("passenger_count")
    row = out.first()
    assert 30 <= row.passenger_count <= 40 and row.bus_number == 119


def test_weather_cleaning_keeps_every_row(spark):
    raw = builders.weather(
        spark,
        ("1-1-2016", "0.25", "T", "M"),
        ("01-01-2016", "0", "0", "0"),
        ("2-30-2016", "-0.10", ".5", "1e-2"),
        (None, None, "", "3 "),
    )
    rows = clean_weather(raw).collect()
    assert len(rows) == 4
    assert [r.date for r in rows][2:] == [None, None]
    assert rows[0].precipitation == 0.25 and math.isnan(rows[0].snow_fall) and math.isnan(rows[0].snow_depth)
    assert all(math.isnan(v) for r in rows[2:] for v in (r.precipitation, r.snow_fall, r.snow_depth))


def _compare(spark, folder, df, sql):
    assert_same_rows([tuple(r) for r in df.collect()], duck(folder).sql(sql).fetchall())


def test_cleaned_trips_match_equivalent_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        _compare(spark, folder, clean_trips(read_trips(spark, folder)), CLEANED_TRIPS_SQL)


def test_cleaned_weather_match_equivalent_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        _compare(spark, folder, clean_weather(read_weather(spark, folder)), CLEANED_WEATHER_SQL)


def test_rejects_match_equivalent_sql_and_partition_the_input(spark, odd):
    raw = read_trips(spark, odd)
    _compare(spark, odd, rejected_trips(raw), REJECTED_TRIPS_SQL)
    assert rejected_trips(raw).count() + clean_trips(raw).count() == raw.count()


def test_bucket_key_can_be_an_expression(spark):
    from pyspark.sql import functions as F

    raw = builders.trips(spark, {"trip_id": 7}, {"trip_id": 8})
    by_name = [r.bus_number for r in clean_trips(raw).collect()]
    by_expr = [r.bus_number for r in clean_trips(raw, F.col("trip_id")).collect()]
    assert by_name == by_expr == [119, by_name[1]]
    composite = clean_trips(raw, F.concat_ws("|", "trip_id", "tpep_pickup_datetime")).collect()
    assert all(100 <= r.bus_number <= 200 for r in composite)
