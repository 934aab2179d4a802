"""The publishing job: raw trips and weather to a verified partitioned summary.

One run reads the trips once. The summary (one row per pickup date and bus,
small whatever the trip volume) is checkpointed to the cluster's shared
checkpoint folder, which cuts its lineage, so a lost executor never forces a
second trip scan and the counts to verify against come from the same rows
that are written. The write replaces the output location (or only the
delivered dates); Spark's commit protocol stages files and writes the
``_SUCCESS`` marker last, and readers here refuse a location without it, so
a half-written result is never taken as complete. A rerun over the same
input leaves the same rows, and a run stopped part-way is repaired by simply
running again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.cleaning import CLEAN_TRIP_COLUMNS, clean_trips, clean_weather, valid_trip
from cabflow.operators.summary import SUMMARY_COLUMNS, daily_summary
from cabflow.sources.store import (
    SUMMARY_SCHEMA,
    LoadVerificationError,
    load_counts,
    location_exists,
    observed_count,
    read_partitioned,
    success_marker_exists,
    write_partitioned,
)
from cabflow.sources.tables import require_source_schemas
from cabflow.sources.workspace import materialize


@dataclass
class RunMetrics:
    """Counts of one publishing run."""

    rows_read: int = 0
    rows_kept: int = 0
    rows_joined: int = 0
    rows_written: int = 0
    partitions_written: int = 0
    rows_read_back: int = 0
    partitions_read_back: int = 0
    extra: dict = field(default_factory=dict)


def _pending(spark: SparkSession, path: str) -> DataFrame:
    """Pickup dates at ``path`` that a refresh has begun to replace but not verified."""
    folder = f"{path.rstrip('/')}_pending"
    if not location_exists(spark, folder):
        return spark.createDataFrame([], "pickup_date date")
    return spark.read.schema("pickup_date date").parquet(folder)


def _set_pending(dates: DataFrame, path: str) -> None:
    dates.select("pickup_date").coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}_pending")


def read_published(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The published summary at ``path``; fails if its write never completed."""
    if not success_marker_exists(spark, path):
        raise LoadVerificationError(f"no completed summary at {path}")
    if _pending(spark, path).count():
        raise LoadVerificationError(f"a refresh of {path} stopped part-way; run it again")
    return read_partitioned(spark, path, SUMMARY_SCHEMA, first=first, last=last).select(*SUMMARY_COLUMNS)


def _counts(df: DataFrame) -> tuple[int, int]:
    row = load_counts(df).first()
    return int(row["record_count"]), int(row["partition_count"])


def _stored_partitions(df: DataFrame) -> int:
    """Distinct partition folders among the files a stored frame reads."""
    return len({f.rsplit("/", 2)[-2] for f in df.inputFiles()})


def _verify(spark: SparkSession, path: str, rows: int, partitions: int, metrics: RunMetrics) -> DataFrame:
    """Read ``path`` back and check its rows and date folders against what was written.

    Rows are counted from Parquet footers; partitions from the folders of the
    files Spark listed, NULL's default folder included.
    """
    back = read_partitioned(spark, path, SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)
    metrics.rows_read_back, metrics.partitions_read_back = back.count(), _stored_partitions(back)
    if (metrics.rows_read_back, metrics.partitions_read_back) != (rows, partitions):
        raise LoadVerificationError(
            f"read back {metrics.rows_read_back} rows in {metrics.partitions_read_back} partitions "
            f"from {path}, expected {rows} rows in {partitions} partitions"
        )
    return back


def _key(keys: Sequence[str]) -> str | Column:
    """What tells a trip apart: ``trip_id``, or the text of the given columns."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else "trip_id"


def _observed_summary(trips_raw: DataFrame, weather_raw: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Observation, Observation]:
    read = Observation("trips_read")
    kept = Observation("trips_kept")
    trips = trips_raw.observe(read, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_trips(trips, _key(keys)).observe(kept, F.count(F.lit(1)).alias("rows"))
    return daily_summary(cleaned, clean_weather(weather_raw)), read, kept


def run_trip_weather_etl(
    spark: SparkSession,
    trips_raw: DataFrame,
    weather_raw: DataFrame,
    output: str,
    keys: Sequence[str] = (),
) -> tuple[DataFrame, RunMetrics]:
    """Publish the daily summary at ``output``, replacing everything there.

    Checks the source schemas first and refuses to run on unusable sources.
    ``keys`` names the columns that tell trips apart where there is no ``trip_id``.
    Returns the summary read back from ``output`` and the run's metrics;
    raises :class:`LoadVerificationError` if the rows or partitions read back
    differ from those written.
    """
    require_source_schemas(trips_raw, weather_raw, keys)
    metrics = RunMetrics()
    summary, read, kept = _observed_summary(trips_raw, weather_raw, keys)
    back = publish_summary(spark, summary, output, metrics)
    metrics.rows_read = observed_count(read, trips_raw.count)
    metrics.rows_kept = observed_count(kept, trips_raw.where(valid_trip()).count)
    return back, metrics


def publish_summary(
    spark: SparkSession,
    summary: DataFrame,
    output: str,
    metrics: RunMetrics | None = None,
) -> DataFrame:
    """Write a daily summary to ``output``, replacing everything there, and verify it.

    The summary is computed once and checkpointed; its row, partition and
    joined-trip counts come from one aggregation of that copy, and the write
    reads the same copy. NULL dates land in the default partition and read
    back as NULL; NaN stays NaN; an empty summary leaves a location that
    reads back as zero rows with the summary's schema. Returns the rows read
    back.
    """
    metrics = metrics if metrics is not None else RunMetrics()
    summary = materialize(summary.select(*SUMMARY_COLUMNS))
    stats = load_counts(summary, extra={"joined": F.coalesce(F.sum("total_trips"), F.lit(0))}).first()
    rows, partitions = int(stats["record_count"]), int(stats["partition_count"])
    metrics.rows_joined = int(stats["joined"])
    metrics.rows_written = write_partitioned(summary, output, replace="all", spread="hash", tasks=partitions)
    metrics.partitions_written = partitions
    if metrics.rows_written != rows:
        raise LoadVerificationError(f"wrote {metrics.rows_written} rows, summary has {rows}")
    if location_exists(spark, f"{output.rstrip('/')}_pending"):
        _set_pending(summary.limit(0), output)  # every date is new, so no refresh is open any more
    return _verify(spark, output, rows, partitions, metrics)


def verify_load(spark: SparkSession, path: str, expected_rows: int) -> DataFrame:
    """Rows and partitions (NULL date counted once) stored at ``path``.

    One row: ``record_count``, ``partition_count`` and ``matches``, true if
    the stored rows equal ``expected_rows``. An empty location gives zeros.
    """
    counts = load_counts(read_published(spark, path))
    return counts.withColumn("matches", F.col("record_count") == F.lit(expected_rows).cast("bigint"))


def refresh_dates(
    spark: SparkSession,
    new_trips_raw: DataFrame,
    weather_raw: DataFrame,
    output: str,
    keys: Sequence[str] = (),
) -> tuple[DataFrame, RunMetrics]:
    """Load a new trip delivery into an existing published summary.

    The delivery is summarised like a full run; each pickup date it has
    (NULL included) replaces that date's whole partition, and every other
    date keeps its earlier rows. The rows read back must equal the kept
    earlier rows plus the delivery's rows. Rerunning the same delivery
    changes nothing. A location that does not exist yet is simply published
    to; one holding an incomplete write is refused. Until the rows are verified
    the location counts as unfinished and can't be read; after a stop, a
    delivery with all the dates that were being replaced repairs it.
    """
    require_source_schemas(new_trips_raw, weather_raw, keys)
    metrics = RunMetrics()
    summary, read, kept = _observed_summary(new_trips_raw, weather_raw, keys)
    delivery = materialize(summary.select(*SUMMARY_COLUMNS))
    rows, delivered_partitions = _counts(delivery)
    dates = delivery.select("pickup_date").distinct()
    # A new location is written whole: equivalent there, and a full write
    # leaves the completion marker that a partition-by-partition one does not.
    replace = "dates" if location_exists(spark, output) else "all"
    if replace == "dates":
        if not success_marker_exists(spark, output):
            raise LoadVerificationError(f"no completed summary at {output}")
        if _pending(spark, output).exceptAll(dates).count():
            raise LoadVerificationError(f"a refresh of {output} stopped part-way; run that delivery again first")
        existing = read_partitioned(spark, output, SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)
        others = existing.join(dates, existing["pickup_date"].eqNullSafe(dates["pickup_date"]), "left_anti")
        kept_rows, kept_partitions = _counts(others)
    else:
        kept_rows, kept_partitions = 0, 0
    _set_pending(dates, output)
    metrics.rows_written = write_partitioned(
        delivery, output, replace=replace, spread="hash", tasks=delivered_partitions
    )
    metrics.partitions_written = delivered_partitions
    metrics.rows_read = observed_count(read, new_trips_raw.count)
    metrics.rows_kept = observed_count(kept, new_trips_raw.where(valid_trip()).count)
    metrics.extra["rows_kept_from_before"] = kept_rows
    _verify(spark, output, kept_rows + rows, kept_partitions + delivered_partitions, metrics)
    _set_pending(dates.limit(0), output)
    return read_published(spark, output), metrics


def publish_cleaned_trips(
    spark: SparkSession, trips_raw: DataFrame, output: str, spread: str = "rebalance"
) -> tuple[DataFrame, int]:
    """Publish kept trips partitioned by pickup date, replacing ``output``.

    ``spread="rebalance"`` (the default) gives each date a few files of even
    size, whatever order trips arrive in; ``"local"`` writes without a shuffle
    and suits input sorted by date. Returns the table read back and the number of rows
    written; fails if the count read back differs.
    """
    written = write_partitioned(clean_trips(trips_raw), output, replace="all", spread=spread)
    if not success_marker_exists(spark, output):
        raise LoadVerificationError(f"no completed write at {output}")
    schema = clean_trips(trips_raw).schema
    back = spark.read.schema(schema).parquet(output).select(*CLEAN_TRIP_COLUMNS)
    got = back.count()
    if got != written:
        raise LoadVerificationError(f"read back {got} cleaned trips from {output}, wrote {written}")
    return back, written


def quarantine_rejects(spark: SparkSession, rejects: DataFrame, output: str) -> DataFrame:
    """Write dropped trips with their reasons to ``output`` and read them back.

    Rejected rows are few and scattered over every input split, so they are
    rebalanced into a handful of reasonably sized files before writing.
    """
    written = Observation("rejects_written")
    out = rejects.hint("rebalance").observe(written, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").parquet(output)
    back = spark.read.schema(rejects.schema).parquet(output)
    n = observed_count(written, rejects.count)
    if back.count() != n:
        raise LoadVerificationError(f"quarantine at {output} does not hold the {n} rows written")
    return back
