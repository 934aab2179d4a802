"""Sketch-based statistics checked against exact brute force within their bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from cabflow.operators import approx
from cabflow.operators.cleaning import clean_trips
from cabflow.sources.tables import read_trips


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    slack = max(1, 0.01 * n)
    target = math.ceil(q * n)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= target + slack and at_or_below >= target - slack


def test_fare_percentiles_within_rank_bounds(spark, sf01, odd):
    for folder in (sf01, odd):
        kept = clean_trips(read_trips(spark, folder))
        fares = defaultdict(list)
        for r in kept.where("pickup_date IS NOT NULL").select("pickup_date", "fare_amount").collect():
            fares[r.pickup_date].append(r.fare_amount)
        out = approx.daily_fare_percentiles(kept).collect()
        assert len(out) == len(fares)
        for r in out:
            assert r.trips == len(fares[r.pickup_date])
            assert _rank_ok(fares[r.pickup_date], r.fare_p50, 0.5)
            assert _rank_ok(fares[r.pickup_date], r.fare_p90, 0.9)


def test_duration_quantiles_within_rank_bounds(spark, sf01):
    kept = clean_trips(read_trips(spark, sf01))
    durations = defaultdict(list)
    for r in kept.where("trip_duration_min IS NOT NULL").select("pickup_hour", "trip_duration_min").collect():
        durations[r.pickup_hour].append(r.trip_duration_min)
    out = approx.hourly_duration_quantiles(kept).collect()
    assert sorted(r.pickup_hour for r in out) == sorted(durations)
    for r in out:
        assert r.trips == len(durations[r.pickup_hour])
        assert _rank_ok(durations[r.pickup_hour], r.duration_p50, 0.5)
        assert _rank_ok(durations[r.pickup_hour], r.duration_p90, 0.9)


def test_distinct_estimates_within_five_percent(spark, sf01, odd):
    for folder in (sf01, odd):
        kept = clean_trips(read_trips(spark, folder))
        ids = defaultdict(list)
        for r in kept.where("pickup_date IS NOT NULL").select("pickup_date", "trip_id").collect():
            ids[r.pickup_date].append(r.trip_id)
        for r in approx.daily_distinct_trips(kept).collect():
            exact = len(set(ids[r.pickup_date]))
            assert r.rows == len(ids[r.pickup_date])
            assert r.distinct_trips <= r.rows
            assert abs(r.distinct_trips - exact) <= 0.05 * exact
            if r.rows == 1:
                assert r.distinct_trips == 1
