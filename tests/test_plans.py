"""Physical plans: filters reach the scan, unused columns are pruned, dimensions
are broadcast, and nothing runs in Python."""

from __future__ import annotations

from cabflow.operators import reports
from cabflow.operators.cleaning import clean_trips, clean_weather
from cabflow.operators.summary import daily_summary
from cabflow.sources.tables import read_trips, read_weather, read_zones


def _plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scan_lines(plan: str, table: str) -> list[str]:
    """Lines describing the Parquet scan of ``table`` in a formatted plan."""
    blocks = plan.split("\n\n")
    return [line for b in blocks if "Scan parquet" in b and f"/{table}.parquet" in b for line in b.splitlines()]


def test_summary_plan(spark, sf001):
    df = daily_summary(clean_trips(read_trips(spark, sf001)), clean_weather(read_weather(spark, sf001)))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    trips_scan = " ".join(_scan_lines(plan, "taxi_trips"))
    assert "GreaterThan(trip_distance,0.0)" in trips_scan and "GreaterThan(fare_amount,0.0)" in trips_scan
    assert "vendor_id" not in trips_scan and "ratecode_id" not in trips_scan and "extra" not in trips_scan


def test_hourly_profile_reads_only_needed_columns(spark, sf001):
    df = reports.hourly_demand_profile(clean_trips(read_trips(spark, sf001)))
    scan = " ".join(_scan_lines(_plan(df), "taxi_trips"))
    assert "ReadSchema" in scan
    for unused in ("vendor_id", "payment_type", "tip_amount", "pu_location_id"):
        assert unused not in scan


def test_zone_lookup_is_broadcast_after_partial_aggregation(spark, sf001):
    df = reports.zone_daily_trips(clean_trips(read_trips(spark, sf001)), read_zones(spark, sf001))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.count("HashAggregate") >= 4


def test_summary_aggregates_partially_before_its_shuffle(spark, sf001):
    df = daily_summary(clean_trips(read_trips(spark, sf001)), clean_weather(read_weather(spark, sf001)))
    plan = _plan(df)
    partial = plan.index("partial_count(1)")
    exchange = plan.index("hashpartitioning(pickup_date")
    assert partial < exchange
