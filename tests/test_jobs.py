"""Each ready-to-run job over the odd tables against its equivalent SQL."""

from __future__ import annotations

import pytest

from cabflow.operators import cleaning, deliveries, flows, joins, models, quality, reports, summary
from cabflow.plans import jobs
from cabflow.sources import tables
from tests.conftest import duck
from tests.oracle import assert_same_rows

CASES = {
    "trip_cleaning": cleaning.CLEANED_TRIPS_SQL,
    "weather_cleaning": cleaning.CLEANED_WEATHER_SQL,
    "trips_with_weather": summary.TRIPS_WITH_WEATHER_SQL,
    "joined_row_count": summary.JOINED_ROW_COUNT_SQL,
    "trip_weather_transform": summary.DAILY_SUMMARY_SQL,
    "daily_revenue_report": reports.DAILY_REVENUE_SQL,
    "weather_impact_report": reports.WEATHER_IMPACT_SQL,
    "bus_ranking_report": reports.BUS_RANKING_SQL,
    "summary_preview": reports.SUMMARY_PREVIEW_SQL,
    "daily_weather_demand": reports.DAILY_WEATHER_DEMAND_SQL,
    "daily_kpi_table": reports.DAILY_KPI_SQL,
    "snow_impact_report": reports.SNOW_IMPACT_SQL,
    "hourly_demand_profile": reports.HOURLY_DEMAND_SQL,
    "zone_daily_trips": reports.ZONE_DAILY_TRIPS_SQL,
    "zone_hourly_demand": reports.ZONE_HOURLY_DEMAND_SQL,
    "airfield_trip_share": reports.AIRFIELD_TRIP_SHARE_SQL,
    "tip_pattern_report": reports.TIP_PATTERN_SQL,
    "temperature_demand_report": reports.TEMPERATURE_DEMAND_SQL,
    "trip_last_known_weather": joins.LAST_KNOWN_WEATHER_SQL,
    "zone_trips_under_way": flows.TRIPS_UNDER_WAY_SQL,
    "route_demand_report": flows.ROUTE_DEMAND_SQL,
    "revenue_subtotals": flows.REVENUE_SUBTOTALS_SQL,
    "delivery_overlap_report": deliveries.DELIVERY_OVERLAP_SQL,
    "precipitation_demand_fit": models.PRECIPITATION_DEMAND_FIT_SQL,
    "trip_quality_metrics": quality.TRIP_QUALITY_METRICS_SQL,
    "weather_quality_report": quality.WEATHER_QUALITY_SQL,
    "unmatched_trip_dates": quality.UNMATCHED_TRIP_DATES_SQL,
    "duplicate_trip_records": quality.DUPLICATE_TRIP_RECORDS_SQL,
    "source_ingest": tables.SOURCE_INGEST_SQL,
    "source_schema_check": tables.SOURCE_SCHEMA_CHECK_SQL,
}

ORDERED = {"daily_revenue_report", "bus_ranking_report", "summary_preview", "route_demand_report"}


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_equivalent_sql(spark, odd, con, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd).collect()]
    rel = 1e-6 if name == "precipitation_demand_fit" else 1e-9
    assert_same_rows(got, con.sql(CASES[name]).fetchall(), rel=rel, ordered=name in ORDERED)
