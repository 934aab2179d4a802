"""Streaming jobs over trip files delivered in pieces, with a restart between deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.operators import reports
from cabflow.operators.cleaning import clean_trips, clean_weather
from cabflow.operators.summary import daily_summary
from cabflow.sources.tables import read_trips, read_weather
from cabflow.streaming import (
    streaming_daily_revenue,
    streaming_hourly_pickups,
    streaming_late_trip_watermark,
    streaming_partitioned_sink,
    streaming_trip_summary,
)
from tests import builders
from tests.oracle import assert_same_rows

GLOB = "part-*.parquet"


def _deliver(trips, folder, parts):
    """Append the trips whose hash bucket is in ``parts`` as new files in ``folder``."""
    bucket = F.pmod(F.xxhash64("trip_id", "tpep_pickup_datetime"), F.lit(4))
    trips.where(bucket.isin(parts)).repartition(2).write.mode("append").parquet(folder)


@pytest.fixture()
def delivered(spark, sf001, scratch):
    trips = read_trips(spark, sf001)
    folder = f"{scratch}/incoming"
    _deliver(trips, folder, [0, 1])
    return trips, folder, scratch


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_summary_stream_resumes_and_equals_batch(spark, sf001, delivered):
    trips, folder, scratch = delivered
    run = dict(output=f"{scratch}/out", file_glob=GLOB, max_files_per_trigger=1, weather_source=sf001)
    first = streaming_trip_summary(spark, folder, **run).count()
    _deliver(trips, folder, [2, 3])
    final = streaming_trip_summary(spark, folder, **run)
    expected = daily_summary(clean_trips(trips), clean_weather(read_weather(spark, sf001)))
    assert 0 < first < expected.count()
    assert_same_rows(_rows(final), _rows(expected))
    rerun = streaming_trip_summary(spark, folder, **run)
    assert_same_rows(_rows(rerun), _rows(expected))


def test_revenue_and_hourly_streams_equal_batch(spark, sf001, delivered):
    trips, folder, scratch = delivered
    kw = dict(file_glob=GLOB, max_files_per_trigger=1)
    streaming_daily_revenue(spark, folder, output=f"{scratch}/rev", weather_source=sf001, **kw).count()
    streaming_hourly_pickups(spark, folder, output=f"{scratch}/hourly", **kw).count()
    _deliver(trips, folder, [2, 3])
    kept = clean_trips(trips)
    summary = daily_summary(kept, clean_weather(read_weather(spark, sf001)))
    revenue = streaming_daily_revenue(spark, folder, output=f"{scratch}/rev", weather_source=sf001, **kw)
    assert_same_rows(_rows(revenue), _rows(reports.daily_revenue(summary)), ordered=True)
    hourly = streaming_hourly_pickups(spark, folder, output=f"{scratch}/hourly", **kw)
    expected = (
        kept.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("w"))
        .count()
    )
    assert_same_rows(_rows(hourly), _rows(expected))


def test_partitioned_sink_is_exactly_once_across_restarts(spark, delivered):
    trips, folder, scratch = delivered
    kw = dict(output=f"{scratch}/sink", file_glob=GLOB, max_files_per_trigger=1)
    streaming_partitioned_sink(spark, folder, **kw).count()
    _deliver(trips, folder, [2, 3])
    streaming_partitioned_sink(spark, folder, **kw)
    back = streaming_partitioned_sink(spark, folder, **kw)
    kept = clean_trips(trips)
    assert back.columns == kept.columns
    assert_same_rows(_rows(back), _rows(kept))


def _feed(spark, folder, delivered, *pickups):
    """One delivery, as one more file of the feed."""
    rows = builders.trips(spark, *[{"trip_id": i, "tpep_pickup_datetime": p} for i, p in enumerate(pickups)])
    rows.withColumn("delivered_at", F.lit(delivered).cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files_at_once", [1, None])
def test_hours_close_behind_the_latest_plausible_pickup(spark, scratch, files_at_once):
    folder = f"{scratch}/incoming"

    def counts():
        got = streaming_late_trip_watermark(
            spark, folder, output=f"{scratch}/wm", file_glob=GLOB, max_files_per_trigger=files_at_once
        )
        return {r.window_start: r.trips for r in got.collect()}

    # The meter that says 2041 has a wrong clock: counted, but it closes no hour.
    _feed(spark, folder, "2016-03-01 22:00:00", "2016-03-01 10:05:00", "2016-03-01 20:05:00", "2041-01-01 00:00:00")
    counts()
    # 13:30 is over six hours behind 20:05, but its hour ends at 14:00, before the mark of 14:05.
    _feed(spark, folder, "2016-03-02 00:00:00", "2016-03-01 23:05:00", "2016-03-01 13:30:00", "2016-03-01 14:01:00")
    _feed(spark, folder, "2016-03-02 02:00:00", "2016-03-01 16:59:00", "2016-03-01 17:00:00")
    expected = {
        dt.datetime(2016, 3, 1, 10): 1,
        dt.datetime(2016, 3, 1, 14): 1,
        dt.datetime(2016, 3, 1, 17): 1,
        dt.datetime(2016, 3, 1, 20): 1,
        dt.datetime(2016, 3, 1, 23): 1,
        dt.datetime(2041, 1, 1, 0): 1,
    }
    assert counts() == expected
    assert counts() == expected  # nothing new


def test_batch_replayed_after_a_crash_is_counted_once(spark, sf001, delivered):
    from cabflow.operators.summary import SUMMARY_KEYS, finish_summary, trip_partials, weather_by_date
    from cabflow.streaming.trips import read_trip_stream
    from cabflow.streaming.current_values import read_current, value_writer

    trips, folder, scratch = delivered
    _deliver(trips, folder, [2, 3])
    log, checkpoint = f"{scratch}/log", f"{scratch}/ck"
    write = value_writer(log, SUMMARY_KEYS)

    def crash_after_second_write(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated loss of the query after its write")  # made up for the test

    def partials():
        return trip_partials(clean_trips(read_trip_stream(spark, folder, GLOB, 1)), SUMMARY_KEYS)

    def run_until_caught_up(writer, ck):
        writer.option("checkpointLocation", ck).trigger(availableNow=True).start().awaitTermination()

    with pytest.raises(Exception):
        run_until_caught_up(partials().writeStream.outputMode("update").foreachBatch(crash_after_second_write), checkpoint)
    run_until_caught_up(partials().writeStream.outputMode("update").foreachBatch(write), checkpoint)

    weather = clean_weather(read_weather(spark, sf001))
    got = finish_summary(read_current(spark, log, partials().schema), weather_by_date(weather))
    assert_same_rows(_rows(got), _rows(daily_summary(clean_trips(trips), weather)))


def test_continuous_summary_picks_up_new_deliveries(spark, sf001, delivered):
    from cabflow.streaming import read_trip_summary, start_trip_summary

    trips, folder, scratch = delivered
    out = f"{scratch}/live"
    query = start_trip_summary(spark, folder, out, GLOB, processing_time="1 second")
    try:
        query.processAllAvailable()
        _deliver(trips, folder, [2, 3])
        query.processAllAvailable()
        got = read_trip_summary(spark, out, sf001)
        expected = daily_summary(clean_trips(trips), clean_weather(read_weather(spark, sf001)))
        assert_same_rows(_rows(got), _rows(expected))
    finally:
        query.stop()


def test_reads_list_as_many_files_after_many_batches(spark, scratch):
    from cabflow.streaming.current_values import read_current, value_writer

    write, listed = value_writer(scratch, ["k"]), []
    for batch in range(12):
        write(spark.createDataFrame([(batch % 4, batch), (None, batch)], "k int, v int"), batch)
        current = read_current(spark, scratch, spark.createDataFrame([], "k int, v int").schema)
        listed.append(len(current.inputFiles()))
    assert {r.k: r.v for r in current.collect()} == {0: 8, 1: 9, 2: 10, 3: 11, None: 11}
    assert max(listed) <= 2


def test_sink_writes_few_files_per_date(spark, scratch):
    import glob

    folder = f"{scratch}/incoming"
    rows = [{"trip_id": i, "tpep_pickup_datetime": f"2016-03-0{1 + i % 3} 10:00:00" if i % 4 else None} for i in range(320)]
    builders.trips(spark, *rows).repartition(32).write.parquet(folder)
    assert streaming_partitioned_sink(spark, folder, output=f"{scratch}/sink", file_glob=GLOB).count() == 320
    for date in glob.glob(f"{scratch}/sink/trips/pickup_date=*"):
        assert len(glob.glob(f"{date}/*.parquet")) <= 4


def test_trips_stored_as_a_folder_of_part_files(spark, sf001, scratch):
    base = f"{scratch}/base"
    trips = read_trips(spark, sf001)
    trips.repartition(3).write.parquet(f"{base}/taxi_trips.parquet")
    spark.read.parquet(f"{sf001}/weather_daily.parquet").write.parquet(f"{base}/weather_daily.parquet")
    got = streaming_hourly_pickups(spark, base, output=f"{scratch}/hourly")
    kept = clean_trips(trips)
    expected = (
        kept.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("w"))
        .count()
    )
    assert_same_rows(_rows(got), _rows(expected))
