"""Data-quality checks against equivalent SQL and hand-made rows."""

from __future__ import annotations

from cabflow.operators import quality
from cabflow.operators.cleaning import clean_trips, clean_weather
from cabflow.sources.tables import read_trips, read_weather
from tests import builders
from tests.conftest import duck
from tests.oracle import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_quality_checks_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        con = duck(folder)
        raw = read_trips(spark, folder)
        w = clean_weather(read_weather(spark, folder))
        metrics = quality.trip_quality_metrics(raw, w)
        assert_same_rows(_rows(metrics), con.sql(quality.TRIP_QUALITY_METRICS_SQL).fetchall())
        m = metrics.first()
        assert m.kept_rows + m.dropped_rows == m.raw_rows
        assert_same_rows(_rows(quality.weather_quality_report(w)), con.sql(quality.WEATHER_QUALITY_SQL).fetchall())
        kept = clean_trips(raw)
        assert_same_rows(
            _rows(quality.unmatched_trip_dates(kept, w)), con.sql(quality.UNMATCHED_TRIP_DATES_SQL).fetchall()
        )
        assert_same_rows(
            _rows(quality.duplicate_trip_records(raw)), con.sql(quality.DUPLICATE_TRIP_RECORDS_SQL).fetchall()
        )


def test_duplicates_compare_whole_rows_with_nulls(spark):
    raw = builders.trips(
        spark,
        {"trip_id": 1, "tip_amount": None},
        {"trip_id": 1, "tip_amount": None},
        {"trip_id": 2, "store_and_fwd_flag": "N"},
        {"trip_id": 2, "store_and_fwd_flag": " N"},
        {"trip_id": 3},
        {"trip_id": 4, "fare_amount": None},
        {"trip_id": 4, "fare_amount": None},
        {"trip_id": 4, "fare_amount": 1.0},
    )
    got = {r.trip_id: (r.copies, r.identical) for r in quality.duplicate_trip_records(raw).collect()}
    assert got == {1: (2, True), 2: (2, False), 4: (3, False)}


def test_weather_report_lists_every_issue_on_empty_input(spark):
    out = quality.weather_quality_report(clean_weather(builders.weather(spark)))
    assert {r.issue: r.row_count for r in out.collect()} == {
        "invalid_date": 0, "duplicate_date": 0, "missing_date": 0,
        "invalid_precipitation": 0, "invalid_snow_fall": 0, "invalid_snow_depth": 0,
    }
