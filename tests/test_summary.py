"""The daily summary: hand-made edge cases and the literal equivalent SQL."""

from __future__ import annotations

import datetime as dt
import math

from cabflow.operators.cleaning import clean_trips, clean_weather
from cabflow.operators.joins import attach_weather
from cabflow.operators.summary import (
    DAILY_SUMMARY_SQL,
    JOINED_ROW_COUNT_SQL,
    TRIPS_WITH_WEATHER_SQL,
    daily_summary,
    joined_row_count,
)
from cabflow.sources.tables import read_trips, read_weather
from tests import builders
from tests.conftest import duck
from tests.oracle import assert_same_rows


def _by_key(df):
    return {(r.pickup_date, r.bus_number): r for r in df.collect()}


def test_measures_on_hand_made_rows(spark):
    raw = builders.trips(
        spark,
        {"trip_id": 7, "tip_amount": 1.0, "total_amount": 10.0},
        {"trip_id": 7, "tip_amount": None, "total_amount": None},
        {"trip_id": 7, "tpep_pickup_datetime": "2016-03-02 10:00:00", "tip_amount": None, "total_amount": None},
        {"trip_id": 7, "tpep_pickup_datetime": "junk"},
    )
    wx = builders.weather(spark, ("3-1-2016", "0.10", "0", "0"), ("03-01-2016", "0.20", "0", "0"), ("3-2-2016", "T", "0", "0"))
    out = _by_key(daily_summary(clean_trips(raw), clean_weather(wx)))
    first = out[(dt.date(2016, 3, 1), 119)]
    assert first.total_trips == 4  # two trips, two weather rows for the date
    assert first.avg_tip == 1.0 and first.total_revenue == 20.0
    assert first.avg_precipitation == 0.15 and first.avg_trip_duration == 10.0
    second = out[(dt.date(2016, 3, 2), 119)]
    assert second.avg_tip is None and second.total_revenue is None and math.isnan(second.avg_precipitation)
    nodate = out[(None, 119)]
    assert nodate.total_trips == 1 and nodate.avg_precipitation is None and nodate.avg_trip_duration is None


def test_duration_rounds_ties_away_from_zero(spark):
    # Eight trips lasting 3 seconds in total: mean 0.00625 minutes.
    rows = [{"trip_id": 7, "tpep_dropoff_datetime": "2016-03-01 10:00:00"} for _ in range(5)]
    rows += [{"trip_id": 7, "tpep_dropoff_datetime": "2016-03-01 10:00:01"} for _ in range(3)]
    out = daily_summary(clean_trips(builders.trips(spark, *rows)), clean_weather(builders.weather(spark)))
    assert out.first().avg_trip_duration == 0.0063


def test_empty_input_gives_empty_summary(spark):
    raw = builders.trips(spark, {"trip_id": 1, "fare_amount": 0.0})
    assert daily_summary(clean_trips(raw), clean_weather(builders.weather(spark))).count() == 0


def test_summary_matches_literal_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        s = daily_summary(clean_trips(read_trips(spark, folder)), clean_weather(read_weather(spark, folder)))
        assert_same_rows([tuple(r) for r in s.collect()], duck(folder).sql(DAILY_SUMMARY_SQL).fetchall())


def test_trips_with_weather_matches_sql_and_law(spark, odd):
    kept = clean_trips(read_trips(spark, odd))
    w = clean_weather(read_weather(spark, odd))
    joined = attach_weather(kept, w)
    assert_same_rows([tuple(r) for r in joined.collect()], duck(odd).sql(TRIPS_WITH_WEATHER_SQL).fetchall())
    s = daily_summary(kept, w)
    n = joined.count()
    assert s.agg({"total_trips": "sum"}).first()[0] == n
    assert joined_row_count(kept, w).first().joined_rows == n
    assert duck(odd).sql(JOINED_ROW_COUNT_SQL).fetchall()[0][0] == n


def test_summary_survives_repartitioning(spark, sf001):
    kept = clean_trips(read_trips(spark, sf001))
    w = clean_weather(read_weather(spark, sf001))
    a = daily_summary(kept, w).collect()
    b = daily_summary(kept.repartition(17), w).collect()
    assert_same_rows([tuple(r) for r in a], [tuple(r) for r in b])


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    from cabflow.operators.cleaning import CLEANED_TRIPS_SQL

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        kept = clean_trips(read_trips(spark, odd))
        s = daily_summary(kept, clean_weather(read_weather(spark, odd)))
        con = duck(odd)
        assert_same_rows([tuple(r) for r in s.collect()], con.sql(DAILY_SUMMARY_SQL).fetchall())
        assert_same_rows([tuple(r) for r in kept.collect()], con.sql(CLEANED_TRIPS_SQL).fetchall())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
