"""Zone importance against a dense solution, and trips under way against counting overlaps."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from cabflow.operators.cleaning import clean_trips
from cabflow.operators.flows import trips_under_way, zone_importance
from cabflow.plans import jobs
from tests.builders import ZONE_DDL, trips


def _dense(zones, flows, damping=0.85):
    """Importance by solving the linear system."""
    n, at = len(zones), {z: i for i, z in enumerate(zones)}
    counts = np.zeros((n, n))
    for a, b in flows:
        if a in at and b in at:
            counts[at[b], at[a]] += 1
    out = counts.sum(axis=0)
    share = np.where(out > 0, counts / np.maximum(out, 1), 1 / n)
    return dict(zip(zones, zip(counts.sum(axis=1), np.linalg.solve(np.eye(n) - damping * share, np.full(n, (1 - damping) / n)))))


def test_importance_of_given_zones(spark, odd):
    zones = [r.location_id for r in jobs.read_zones(spark, odd).collect()]
    kept = jobs.trip_cleaning(spark, odd).select("pu_location_id", "do_location_id").collect()
    expected = _dense(zones, map(tuple, kept))
    got = {r.location_id: (r.trips_in, r.importance) for r in jobs.zone_importance(spark, odd).collect()}
    assert got.keys() == expected.keys() and abs(sum(x for _, x in got.values()) - 1) < 1e-9
    assert all(got[z][0] == n and got[z][1] == pytest.approx(x, rel=1e-6) for z, (n, x) in expected.items())


def test_importance_of_slow_rings_and_no_zones(spark):
    # Two zones that only send trips to each other, and one that gets none: importance moves slowly.
    zones = spark.createDataFrame([(i, "b", "z", "s") for i in (1, 2, 3, 4)], ZONE_DDL)
    flows = [(1, 2), (2, 1), (2, 1), (3, 1), (9, 1), (1, None)]
    made = clean_trips(trips(spark, *[dict(trip_id=i, pu_location_id=a, do_location_id=b) for i, (a, b) in enumerate(flows)]))
    got = {r.location_id: r.importance for r in zone_importance(made, zones, damping=0.6).collect()}
    assert got == {z: pytest.approx(x, rel=1e-6) for z, (_, x) in _dense([1, 2, 3, 4], flows, 0.6).items()}
    assert zone_importance(made, zones.limit(0)).count() == 0


def test_trips_under_way_equal_counted_overlaps(spark):
    rng = np.random.default_rng(2)
    start = dt.datetime(2016, 3, 12, 22)
    spans = [(start + dt.timedelta(seconds=int(a)), int(b)) for a, b in zip(rng.integers(0, 90_000, 150), rng.choice([-5, 0, 50, 4000, 200_000], 150))]
    made = [
        dict(trip_id=i, pu_location_id=[1, 2, None][i % 3], tpep_pickup_datetime=str(a), tpep_dropoff_datetime=str(a + dt.timedelta(seconds=n)))
        for i, (a, n) in enumerate(spans)
    ]
    got = trips_under_way(clean_trips(trips(spark, *made, dict(trip_id=-1, tpep_dropoff_datetime=None)))).collect()
    for row in got:
        end = row.minute + dt.timedelta(minutes=1)
        own = [(a, a + dt.timedelta(seconds=n)) for i, (a, n) in enumerate(spans) if n >= 0 and [1, 2, None][i % 3] == row.pu_location_id]
        assert row.started == sum(row.minute <= a < end for a, _ in own) and row.ended == sum(row.minute <= b < end for _, b in own)
        assert row.under_way == sum(a < end <= b for a, b in own) and row.started + row.ended > 0
    assert sum(r.started for r in got) == sum(r.ended for r in got) == sum(n >= 0 for _, n in spans)
