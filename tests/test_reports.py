"""Reports over the summary and over kept trips, against equivalent SQL."""

from __future__ import annotations

import datetime

import pytest

from cabflow.operators import reports
from cabflow.operators.cleaning import clean_trips, clean_weather
from cabflow.operators.summary import daily_summary
from cabflow.sources.tables import read_trips, read_weather, read_zones
from tests.builders import trips
from tests.conftest import duck
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark, odd):
    kept = clean_trips(read_trips(spark, odd))
    weather = clean_weather(read_weather(spark, odd))
    summary = daily_summary(kept, weather).cache()
    return kept, weather, summary, read_zones(spark, odd), duck(odd)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_revenue_order_and_values(inputs):
    kept, weather, summary, zones, con = inputs
    got = _rows(reports.daily_revenue(summary))
    assert_same_rows(got, con.sql(reports.DAILY_REVENUE_SQL).fetchall(), ordered=True)
    total = summary.agg({"total_revenue": "sum"}).first()[0]
    assert abs(sum(r[1] for r in got if r[1] is not None) - total) < 1e-6 * abs(total)


def test_bus_ranking_order_and_law(inputs):
    kept, weather, summary, zones, con = inputs
    got = _rows(reports.bus_ranking(summary))
    assert_same_rows(got, con.sql(reports.BUS_RANKING_SQL).fetchall(), ordered=True)
    assert sum(r[1] for r in got) == summary.agg({"total_trips": "sum"}).first()[0]
    assert all(a[1] >= b[1] for a, b in zip(got, got[1:]))


def test_weather_impact(inputs):
    kept, weather, summary, zones, con = inputs
    assert_same_rows(_rows(reports.weather_impact(summary)), con.sql(reports.WEATHER_IMPACT_SQL).fetchall())


def test_preview_is_ordered_top_rows(inputs):
    kept, weather, summary, zones, con = inputs
    got = _rows(reports.preview(summary))
    assert_same_rows(got, con.sql(reports.SUMMARY_PREVIEW_SQL).fetchall(), ordered=True)
    narrow = reports.preview(summary, 3, ["pickup_date", "total_trips"])
    assert narrow.columns == ["pickup_date", "total_trips"] and narrow.count() == 3


def test_daily_weather_demand_and_snow(inputs):
    kept, weather, summary, zones, con = inputs
    daily = reports.daily_weather_demand(kept, weather)
    assert_same_rows(_rows(daily), con.sql(reports.DAILY_WEATHER_DEMAND_SQL).fetchall())
    assert_same_rows(_rows(reports.snow_impact(daily)), con.sql(reports.SNOW_IMPACT_SQL).fetchall())


def test_hourly_profile(inputs):
    kept, weather, summary, zones, con = inputs
    assert_same_rows(_rows(reports.hourly_demand_profile(kept)), con.sql(reports.HOURLY_DEMAND_SQL).fetchall())


def test_zone_daily_trips(inputs):
    kept, weather, summary, zones, con = inputs
    assert_same_rows(_rows(reports.zone_daily_trips(kept, zones)), con.sql(reports.ZONE_DAILY_TRIPS_SQL).fetchall())


@pytest.mark.parametrize("text, band", [("99999999999", None), ("9" * 400, None), ("-0.5", -10), ("39.9", 30), (" 39", None)])
def test_temperature_bands_of_odd_readings(spark, text, band):
    days = spark.createDataFrame([(datetime.date(2016, 3, 1), text)], "date date, average_temperature string")
    got = reports.temperature_demand_report(clean_trips(trips(spark, dict(trip_id=1))), days).collect()
    assert [tuple(r) for r in got] == [(band, 1, 1, 1.0)]
