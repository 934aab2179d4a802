"""Deliveries of trips: the store of current records and the quality gate."""

from __future__ import annotations

import datetime
import glob
import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from cabflow.operators.deliveries import RECORD_VERSIONS_SQL, records_as_of
from cabflow.plans.gate import DELIVERY_GATE_SQL, PUBLISHED, QUARANTINE, delivery_quality_gate, gate_deliveries, read_gated
from cabflow.streaming import live_figures
from cabflow.streaming.alarms import OVERDUE_DELIVERY_SQL, overdue_delivery_alarm
from cabflow.streaming.history import trip_record_history
from cabflow.streaming.live_figures import LIVE_FIGURES_SQL, delivery_to_daily_figures
from cabflow.streaming.trip_store import CURRENT_TRIPS_SQL, TRIP_RECORD_DDL, trip_store_upsert
from tests.conftest import duck
from tests.oracle import assert_same_rows

GOOD = ("2016-03-01 10:00:00", "2016-03-01 10:10:00", 1.0, 10.0, 12.0)


def _day(n):
    return datetime.datetime(2016, 3, n)


def _feed(spark, rows):
    """Made-up records of (trip_id, day of delivery, pickup, dropoff, distance, fare, total)."""
    return spark.createDataFrame([(i, _day(day), *rest) for i, day, *rest in rows], TRIP_RECORD_DDL)


def test_store_matches_sql_on_odd_tables(spark, odd, scratch):
    got = trip_store_upsert(spark, odd, scratch)
    assert_same_rows([tuple(r) for r in got.collect()], duck(odd).sql(CURRENT_TRIPS_SQL).fetchall())


def test_store_takes_deliveries_in_any_pieces(spark, scratch):
    source, output = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def deliver(name, *rows):
        _feed(spark, rows).coalesce(1).write.parquet(f"{source}/trip_feed_{name}.parquet")
        return {r.trip_id: (r.delivered_at.day, r.total_amount) for r in trip_store_upsert(spark, source, output).collect()}

    first = [(1, 2, *GOOD), (2, 2, None, *GOOD[1:]), (2, 2, *GOOD[:4], 9.0)]
    assert deliver("a", *first) == {1: (2, 12.0), 2: (2, 9.0)}
    assert deliver("b", (1, 5, *GOOD[:4], None), (3, 5, *GOOD)) == {1: (5, None), 2: (2, 9.0), 3: (5, 12.0)}
    assert deliver("again", *first) == {1: (5, None), 2: (2, 9.0), 3: (5, 12.0)}


def test_gate_matches_sql_on_odd_tables(spark, odd, scratch):
    got = delivery_quality_gate(spark, odd, scratch)
    assert_same_rows([tuple(r) for r in got.collect()], duck(odd).sql(DELIVERY_GATE_SQL).fetchall())


def test_gate_holds_back_whole_deliveries_and_says_why(spark, scratch):
    bad = ("soon", None, -1.0, 10.0, 12.0)
    rows = [(i, 2, *GOOD) for i in range(24)] + [(24, 2, *bad)] + [(i, 3, *GOOD) for i in range(23)] + [(23, 3, *bad)]
    feed, output = _feed(spark, rows), f"{scratch}/gated"
    for _ in range(2):  # a rerun publishes nothing twice
        got = {r.delivered_at.day: (r.faulty_rows, r.accepted, r.published_rows) for r in gate_deliveries(spark, feed, output).collect()}
        assert got == {2: (1, True, 24), 3: (1, False, 0)}
    held = read_gated(spark, output, feed.schema, QUARANTINE).collect()
    assert len(held) == 25
    faults = ["unreadable_pickup", "unreadable_dropoff", "filtered_rows"]
    assert {tuple(r.reasons) for r in held} == {tuple(faults), (*faults, "delivery held back"), ("delivery held back",)}
    # Another delivery leaves the earlier ones alone; a verdict may be turned around.
    gate_deliveries(spark, _feed(spark, [(99, 4, *bad)]), output)
    assert read_gated(spark, output, feed.schema, QUARANTINE).count() == 26
    assert {r.published_rows for r in gate_deliveries(spark, feed, output, most_faulty_percent=0).collect()} == {0}
    assert read_gated(spark, output, feed.schema, QUARANTINE).count() == len(rows) + 1
    assert read_gated(spark, output, feed.schema, PUBLISHED).count() == 0


def test_gate_with_nothing_published(spark, scratch):
    assert gate_deliveries(spark, _feed(spark, []), f"{scratch}/none").count() == 0
    row = gate_deliveries(spark, _feed(spark, [(1, 2, None, *GOOD[1:])]), f"{scratch}/all").first()
    assert (row.accepted, row.published_rows) == (False, 0)


def test_delivery_sent_again_with_faults_is_replaced(spark, scratch):
    good = _feed(spark, [(i, 2, *GOOD) for i in range(30)])
    gate_deliveries(spark, good, f"{scratch}/gated")
    again = _feed(spark, [(i, 2, *GOOD) for i in range(20)] + [(i, 2, None, *GOOD[1:]) for i in range(20, 30)])
    assert gate_deliveries(spark, again, f"{scratch}/gated").first().published_rows == 0
    assert read_gated(spark, f"{scratch}/gated", good.schema, PUBLISHED).count() == 0


def test_small_delivery_leaves_other_files_alone(spark, scratch):
    source, output = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def deliver(name, *rows):
        _feed(spark, rows).coalesce(1).write.parquet(f"{source}/trip_feed_{name}.parquet")
        trip_store_upsert(spark, source, output, ids_per_range=10)
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{output}/trips/rows/*/*/*.parquet")}

    before = deliver("a", *[(i, 2, *GOOD) for i in range(40)])
    after = deliver("b", (7, 3, *GOOD), (41, 3, *GOOD))
    assert len(before) == 4 and before.items() <= after.items() and len(after) == 6
    got = trip_store_upsert(spark, source, output, ids_per_range=10).collect()
    assert {r.trip_id: r.delivered_at.day for r in got} == {i: 3 if i in (7, 41) else 2 for i in (*range(40), 41)}


def test_history_matches_sql_and_the_store_of_each_delivery(spark, odd, scratch):
    history = trip_record_history(spark, odd, scratch, ids_per_range=100)
    con = duck(odd)
    assert_same_rows([tuple(r) for r in history.collect()], con.sql(RECORD_VERSIONS_SQL).fetchall())
    for when in con.sql("SELECT DISTINCT delivered_at FROM trip_feed ORDER BY 1").fetchall()[::5]:
        con.execute(f"CREATE OR REPLACE VIEW so_far AS SELECT * FROM trip_feed WHERE delivered_at <= '{when[0]}'")
        current = con.sql(CURRENT_TRIPS_SQL.replace("FROM trip_feed", "FROM so_far")).fetchall()
        got = records_as_of(history, when[0]).drop("valid_from", "valid_to").collect()
        assert_same_rows([tuple(r) for r in got], [(r[0], *r[2:]) for r in current])


def test_history_takes_deliveries_one_by_one(spark, scratch):
    source, output = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    changed = (*GOOD[:4], None)
    for name, *rows in [("a", (1, 2, *GOOD), (2, 2, *GOOD)), ("b", (1, 4, *changed)), ("c", (1, 6, *GOOD), (2, 6, *GOOD)), ("b2", (1, 4, *changed))]:
        _feed(spark, rows).coalesce(1).write.parquet(f"{source}/trip_feed_{name}.parquet")
        got = trip_record_history(spark, source, output).collect()
    days = {(r.trip_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.total_amount) for r in got}
    assert days == {(1, 2, 4, 12.0), (1, 4, 6, None), (1, 6, None, 12.0), (2, 2, None, 12.0)} and len(got) == 4


def test_overdue_alarms_match_sql_and_are_raised_once(spark, odd, scratch):
    expected = duck(odd).sql(OVERDUE_DELIVERY_SQL).fetchall()
    for _ in range(2):  # a restart raises nothing again
        got = overdue_delivery_alarm(spark, odd, f"{scratch}/odd")
        assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_alarms_over_deliveries_that_come_in_pieces(spark, scratch):
    source, output = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    wait = datetime.timedelta(days=3)

    def deliver(*days):
        for day in days:
            _feed(spark, [(1, day, *GOOD)] * 2).coalesce(1).write.parquet(f"{source}/trip_feed_{day:02}.parquet")
        got = overdue_delivery_alarm(spark, source, output, wait, max_files_per_trigger=1).collect()
        assert all(r.overdue_since - r.last_delivered_at == wait for r in got)
        return sorted((r.last_delivered_at.day, r.deliveries) for r in got)

    assert deliver(1, 4, 8, 9) == [(4, 2), (9, 4)]
    assert deliver(20, 21) == [(4, 2), (9, 4), (21, 6)]


def test_live_figures_match_sql(spark, odd, sf001, scratch):
    for name, folder in (("odd", odd), ("given", sf001)):
        expected = duck(folder).sql(LIVE_FIGURES_SQL).fetchall()
        for _ in range(2):  # a second run finds nothing new
            got = delivery_to_daily_figures(spark, folder, f"{scratch}/{name}", ids_per_range=100)
            assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_live_figures_follow_each_delivery(spark, scratch):
    source, output = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def deliver(name, *rows):
        _feed(spark, rows).coalesce(1).write.parquet(f"{source}/trip_feed_{name}.parquet")
        got = delivery_to_daily_figures(spark, source, output, ids_per_range=10).collect()
        return {r.pickup_date.day: (r.trips, r.revenue, r.avg_fare, r.avg_trip_duration) for r in got}

    first = [(i, 2, *GOOD) for i in range(20)]
    assert deliver("a", *first) == {1: (20, 240.0, 10.0, 10.0)}
    # Trip 3 was on another day; trip 4 comes with a fault and keeps its earlier record.
    moved = (3, 3, "2016-03-02 08:00:00", "2016-03-02 08:30:00", 1.0, 20.0, None)
    later = [moved, (4, 3, None, *GOOD[1:]), *[(i, 3, *GOOD) for i in range(30, 38)]]
    after = {1: (27, 324.0, 10.0, 10.0), 2: (1, None, 20.0, 30.0)}
    assert deliver("b", *later) == after
    # Two faulty rows of ten are too many, and an old delivery sent again changes nothing.
    assert deliver("c", *[(i, 4, None, *GOOD[1:]) for i in (50, 51)], *[(i, 4, *GOOD) for i in range(52, 60)]) == after
    assert deliver("a_again", *first) == after


def test_live_figures_after_a_stopped_run(spark, scratch):
    source, output = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def deliver(name, *rows):
        _feed(spark, rows).coalesce(1).write.parquet(f"{source}/trip_feed_{name}.parquet")

    def figures():
        return {r.pickup_date.day: r.trips for r in delivery_to_daily_figures(spark, source, output, ids_per_range=10).collect()}

    deliver("a", (1, 2, None, *GOOD[1:]))
    assert figures() == {}
    deliver("b", (1, 3, *GOOD), (2, 3, *GOOD), (12, 3, *GOOD))
    assert figures() == {1: 3}
    deliver("c", (2, 4, "2016-03-02 08:00:00", *GOOD[1:]), (3, 4, *GOOD))
    # The trips are stored, but the run stops before it publishes the figures.
    with mock.patch.object(live_figures, "store_current", side_effect=InterruptedError), pytest.raises(StreamingQueryException):
        figures()
    assert {r.pickup_date.day: r.trips for r in live_figures.read_daily_figures(spark, output).collect()} == {1: 3}
    for _ in range(2):
        assert figures() == {1: 3, 2: 1}
