"""An alarm for trip deliveries that don't come in time.

A stateful processor remembers the last delivery and sets a timer for the end of the
longest wait. If the timer runs out, Spark calls the processor without new input.
State and timers are checkpointed, so a restart neither loses nor repeats an alarm.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cabflow.functions.features import instant_to_wallclock, wallclock_to_instant
from cabflow.sources.store import location_exists
from cabflow.sources.workspace import job_location
from cabflow.streaming.deliveries import FEED_FILE_GLOB
from cabflow.streaming.trips import read_trip_stream, table_schema

LONGEST_WAIT = datetime.timedelta(days=15)
ALARM_DDL = "last_delivered_at timestamp_ntz, overdue_since timestamp_ntz, deliveries bigint"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OverdueDeliveries(StatefulProcessor):
    """Turns delivery times into one row for each that no other followed within the wait.

    Times are in milliseconds. Deliveries come in order; earlier ones and repeats change nothing.
    """

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "at long, deliveries long, alarmed boolean, read_at long")

    def _alarm(self, at: int, deliveries: int) -> tuple[int, int, int]:
        return at, at + self.wait_ms, deliveries

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        at, deliveries, alarmed, _ = self.last.get() if self.last.exists() else (None, 0, False, 0)
        alarms = []
        for delivered in sorted({int(x) for frame in rows for x in frame["delivered"]}):
            if at is not None and delivered <= at:
                continue
            if at is not None and delivered > at + self.wait_ms and not alarmed:
                alarms.append(self._alarm(at, deliveries))
            at, deliveries, alarmed = delivered, deliveries + 1, False
        self.last.update((at, deliveries, alarmed, now))
        self._set_timer(at + self.wait_ms + 1, alarmed)
        yield pd.DataFrame(alarms, columns=["at", "overdue", "deliveries"])

    def _set_timer(self, when: int, alarmed: bool) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer[0] if isinstance(timer, tuple) else timer)
        if not alarmed:
            self.handle.registerTimer(when)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        at, deliveries, alarmed, read_at = self.last.get()
        if read_at == now:
            # This batch had input, so more deliveries may be waiting: after a pause, say.
            self.handle.registerTimer(now + 1)
        elif not alarmed:
            self.last.update((at, deliveries, True, read_at))
            yield pd.DataFrame([self._alarm(at, deliveries)], columns=["at", "overdue", "deliveries"])

    def close(self) -> None:
        pass


def _distinct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The delivery times of a task, each once, so that few rows meet in the processor."""
    seen: set[int] = set()
    for frame in frames:
        new = set(frame["delivered"].tolist()) - seen
        seen |= new
        yield pd.DataFrame({"feed": 0, "delivered": sorted(new)})


def start_overdue_alarm(
    spark: SparkSession, source: str, output: str, wait: datetime.timedelta = LONGEST_WAIT, file_glob: str = FEED_FILE_GLOB,
    max_files_per_trigger: int | None = None, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start watching the feed at ``source``; alarms go to ``output``, see :func:`read_alarms`.

    Delivery times are compared with the cluster's clock in UTC. Timers are looked at
    every ``processing_time``.
    """
    session = spark.newSession()  # timers need this state store, other queries keep theirs
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    session.conf.set("spark.sql.shuffle.partitions", "1")  # there is one feed
    feed = read_trip_stream(session, source, file_glob, max_files_per_trigger)
    times = feed.select(F.unix_millis(wallclock_to_instant("delivered_at")).alias("delivered"))
    alarms = times.mapInPandas(_distinct, "feed int, delivered long").groupBy("feed").transformWithStateInPandas(
        OverdueDeliveries(int(wait.total_seconds() * 1000)), "at long, overdue long, deliveries long", "Append", "ProcessingTime"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        times = [instant_to_wallclock(F.timestamp_millis(c)).alias(name) for c, name in (("at", "last_delivered_at"), ("overdue", "overdue_since"))]
        rows = batch.select(*times, "deliveries").coalesce(1).persist()
        if not rows.isEmpty():
            rows.write.mode("overwrite").parquet(f"{output}/alarms/batch={batch_id}")
        rows.unpersist()

    writer = alarms.writeStream.foreachBatch(write).option("checkpointLocation", f"{output}/_checkpoint")
    return writer.trigger(processingTime=processing_time).start()


def read_alarms(spark: SparkSession, output: str) -> DataFrame:
    """The alarms raised so far."""
    schema = table_schema(spark, ALARM_DDL)
    if not location_exists(spark, f"{output}/alarms"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output}/alarms").select(schema.names)


def overdue_delivery_alarm(
    spark: SparkSession, source: str, output: str | None = None, wait: datetime.timedelta = LONGEST_WAIT,
    file_glob: str = FEED_FILE_GLOB, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch the feed until its deliveries are read and every timer that is due has run out.

    Returns one row for each delivery after which no other came within ``wait``.
    """
    output = (output or job_location(spark, f"overdue_delivery_alarm/{int(wait.total_seconds())}", source)).rstrip("/")
    last = spark.read.parquet(f"{source}/{file_glob}").agg(F.max("delivered_at")).first()[0]
    query = start_overdue_alarm(spark, source, output, wait, file_glob, max_files_per_trigger, "0 seconds")
    try:
        due = last is not None and last + wait < datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        if not due:
            query.processAllAvailable()
        while due and read_alarms(spark, output).where(F.col("last_delivered_at") == F.lit(last)).isEmpty():
            query.awaitTermination(1)
    finally:
        query.stop()
    return read_alarms(spark, output)


# Equivalent SQL (DuckDB) over a ``trip_feed`` view, for a wait of 15 days.
OVERDUE_DELIVERY_SQL = """
WITH deliveries AS (SELECT DISTINCT delivered_at FROM trip_feed),
placed AS (SELECT delivered_at, row_number() OVER w AS deliveries, lead(delivered_at) OVER w AS next FROM deliveries WINDOW w AS (ORDER BY delivered_at))
SELECT delivered_at AS last_delivered_at, delivered_at + INTERVAL 15 DAY AS overdue_since, deliveries
FROM placed WHERE next IS NULL OR next > delivered_at + INTERVAL 15 DAY
"""
