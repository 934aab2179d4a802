"""Parsers, keyed buckets, durations and exact rounding on hand-made values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from cabflow.functions import (
    duration_seconds,
    keyed_bucket,
    parse_measure,
    parse_month_first_date,
    parse_wallclock_timestamp,
    rounded_mean_of_seconds_as_minutes,
)
from cabflow.functions.features import instant_to_wallclock, wallclock_to_instant


def _one_column(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_month_first_dates(spark):
    values = ["3-1-2016", "03-01-2016", "12-31-2016", "2-29-2016"]
    bad = ["13-1-2016", "2016-03-01", "3/1/2016", "2-30-2016", " 3-1-2016", "3-1-2016 ", "3-1-16",
           "20-1-2016", "3-1-2016\n", "", None, "2-29-2015", "4-31-2016"]
    rows = _one_column(spark, values + bad).select(parse_month_first_date("v").alias("d")).collect()
    got = [r.d for r in rows]
    assert got[:4] == [dt.date(2016, 3, 1), dt.date(2016, 3, 1), dt.date(2016, 12, 31), dt.date(2016, 2, 29)]
    assert got[4:] == [None] * len(bad)


def test_measures_nan_or_null(spark):
    values = ["0", "0.25", "0.0001", "12", "007"]
    bad = ["T", "M", "-1", "-0.10", ".5", "1e3", "1e-2", "", " 0", "0 ", "NaN", None, "1.", "0.5\n"]
    df = _one_column(spark, values + bad)
    rows = df.select(parse_measure("v").alias("x"), parse_measure("v", invalid_as_null=True).alias("y")).collect()
    assert [r.x for r in rows[:5]] == [0.0, 0.25, 0.0001, 12.0, 7.0]
    assert all(math.isnan(r.x) for r in rows[5:])
    assert all(r.y is None for r in rows[5:])


def test_wallclock_timestamps(spark):
    good = ["2016-03-01 10:00:00", "2016-03-13 02:30:00", "2016-02-29 23:59:59"]
    bad = ["2016-03-01T10:00:00", "2016-03-01 10:00:00.000", "2016-02-30 10:00:00", "2016-03-01 24:00:00",
           " 2016-03-01 10:00:00", "2016-03-01 10:00:00 ", "03/01/2016 10:00:00", "2016-03-01", "n/a",
           "NULL", "-", "", None, "2016-04-31 10:00:00", "2016-03-01 10:60:00"]
    rows = _one_column(spark, good + bad).select(parse_wallclock_timestamp("v").alias("t")).collect()
    got = [r.t for r in rows]
    assert got[:3] == [dt.datetime(2016, 3, 1, 10), dt.datetime(2016, 3, 13, 2, 30), dt.datetime(2016, 2, 29, 23, 59, 59)]
    assert got[3:] == [None] * len(bad)


def test_keyed_bucket_is_reproducible_and_in_range(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    rows = df.select(keyed_bucket("bus", "k", 100, 200).alias("b")).collect()
    assert {r.b for r in rows} <= set(range(100, 201))
    assert len({r.b for r in rows}) == 101
    seven = spark.createDataFrame([(7,)], "k bigint").select(keyed_bucket("bus", "k", 100, 200).alias("b"))
    assert seven.first().b == 119
    again = df.repartition(13).select("k", keyed_bucket("bus", "k", 100, 200).alias("b"))
    assert sorted(map(tuple, again.collect())) == sorted(zip(range(5000), [r.b for r in rows]))


def test_durations_on_the_wall_clock(spark):
    df = spark.createDataFrame(
        [("2016-03-01 10:00:00", "2016-03-01 10:01:30"), ("2016-03-01 10:01:30", "2016-03-01 10:00:00"),
         ("2016-03-01 10:00:00", None), ("2016-03-13 01:50:00", "2016-03-13 03:10:00")],
        "a string, b string",
    )
    out = df.select(
        (duration_seconds(parse_wallclock_timestamp("a"), parse_wallclock_timestamp("b")) / 60.0).alias("m")
    ).collect()
    assert [r.m for r in out] == [1.5, -1.5, None, 80.0]


def test_rounded_mean_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(3, 8), (-3, 8), (0, 5), (None, 0), (6, 1), (1, 1)], "s bigint, n bigint"
    )
    out = df.select(rounded_mean_of_seconds_as_minutes(F.col("s"), F.col("n")).alias("m")).collect()
    # 3 s over 8 trips is 0.00625 min, a tie at the 4th place.
    assert [r.m for r in out] == [0.0063, -0.0063, 0.0, None, 0.1, 0.0167]


def test_wallclock_instant_round_trip(spark):
    df = _one_column(spark, ["2016-03-13 02:30:00", "2016-11-06 01:30:00", "1970-01-01 00:00:00"])
    t = parse_wallclock_timestamp("v")
    out = df.select(t.alias("t"), instant_to_wallclock(wallclock_to_instant(t)).alias("u")).collect()
    assert all(r.t == r.u for r in out)


def test_durations_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([("2016-03-13 01:50:00", "2016-03-13 03:10:00")], "a string, b string")
    expr = duration_seconds(parse_wallclock_timestamp("a"), parse_wallclock_timestamp("b")) / 60.0
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(expr.alias("m")).first().m == 80.0
            t = parse_wallclock_timestamp("a")
            back = df.select(t.alias("t"), instant_to_wallclock(wallclock_to_instant(t)).alias("u")).first()
            assert back.t == back.u
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
