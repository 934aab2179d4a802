"""The date-partitioned Parquet store the summary and cleaned trips go to.

Writes use Hive-style folders (``pickup_date=2016-03-01``); a NULL date lands
in Spark's default partition folder and reads back as NULL.

How rows reach the writers is chosen per write (``spread``):

* ``local``: no shuffle. Each task sorts its rows by date and writes one file
  per date it holds. Right for trip feeds, which arrive roughly in pickup
  order, so each input split holds few dates: no trip data crosses the
  network just to be written.
* ``rebalance``: a shuffle on the date that adaptive execution balances: it
  merges small dates into one task and splits a date holding a large share
  of the rows across several, so no hot date becomes one huge task. Right
  for input in no particular order, where ``local`` would scatter every date
  over every task as tiny files.
* ``hash``: one task per date (hash partitioning into a fixed number of
  tasks), giving exactly one file per date in parallel. Only for outputs
  bounded per date, such as the summary (at most one row per bus per date).
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("pickup_date", T.DateType(), True),
        T.StructField("bus_number", T.IntegerType(), True),
        T.StructField("total_trips", T.LongType(), True),
        T.StructField("avg_fare", T.DoubleType(), True),
        T.StructField("avg_tip", T.DoubleType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("avg_precipitation", T.DoubleType(), True),
        T.StructField("avg_trip_duration", T.DoubleType(), True),
    ]
)


class LoadVerificationError(RuntimeError):
    """What was read back differs from what was written."""


def _spread(df: DataFrame, partition_by: str, spread: str, tasks: int | None) -> DataFrame:
    if spread == "local":
        return df
    if spread == "rebalance":
        return df.hint("rebalance", partition_by)
    if spread == "hash":
        limit = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(max(1, min(tasks or limit, limit)), partition_by)
    raise ValueError("spread must be 'local', 'rebalance' or 'hash'")


def observed_count(obs: Observation, fallback: Callable[[], int]) -> int:
    """The ``rows`` count an observation collected, or ``fallback()`` without one.

    An observation reports nothing when the stage that holds it ran no task
    (an input with no files or no row groups left after pruning); the exact
    count is then taken by ``fallback``, which only happens on such inputs.
    """
    try:
        return int(obs.get.get("rows", 0) or 0)
    except Exception:
        return int(fallback())


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: str = "pickup_date",
    replace: str = "all",
    spread: str = "local",
    tasks: int | None = None,
) -> int:
    """Write ``df`` as Parquet partitioned by ``partition_by``; return rows written.

    ``replace="all"`` replaces everything at ``path`` (static overwrite, the
    partitions absent from ``df`` disappear too). ``replace="dates"`` replaces
    only the partitions ``df`` has rows for and keeps all others (dynamic
    overwrite). ``replace="none"`` appends. ``spread`` picks how rows reach
    the writers (see the module notes); with ``"hash"``, ``tasks`` caps the
    number of writing tasks, for instance at the number of dates, so a small
    output does not fan out over every shuffle partition. The row count comes from an
    observation on the write itself, so no extra pass over the data is made.
    """
    modes = {"all": ("overwrite", "static"), "dates": ("overwrite", "dynamic"), "none": ("append", "static")}
    if replace not in modes:
        raise ValueError(f"replace must be one of {sorted(modes)}")
    save_mode, overwrite_mode = modes[replace]
    written = Observation(f"rows_written_{id(df)}")
    out = _spread(df, partition_by, spread, tasks).observe(written, F.count(F.lit(1)).alias("rows"))
    (
        out.write.mode(save_mode)
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(partition_by)
        .parquet(path)
    )
    return observed_count(written, df.count)


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = SUMMARY_SCHEMA,
    date_column: str = "pickup_date",
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Read a partitioned store back, optionally for dates in ``[first, last]``.

    The partition column is recovered from folder names with the type given
    in ``schema``, so an empty store still reads as zero rows with the right
    columns. A date range becomes a partition filter: only folders inside the
    range are listed and read. With a range, NULL dates fall outside it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if first is not None:
        df = df.where(F.col(date_column) >= F.lit(first).cast("date"))
    if last is not None:
        df = df.where(F.col(date_column) <= F.lit(last).cast("date"))
    return df


def load_counts(df: DataFrame, date_column: str = "pickup_date", extra: dict | None = None) -> DataFrame:
    """One row: stored rows and distinct partition values, NULL counted once.

    ``count(DISTINCT ...)`` skips NULL, so a NULL-date partition is added back
    through a flag. Both are 0 for an empty store. ``extra`` adds more
    aggregates, by name, to the same pass.
    """
    c = F.col(date_column)
    more = [e.alias(n) for n, e in (extra or {}).items()]
    return df.agg(
        F.count(F.lit(1)).alias("record_count"),
        (
            F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
        ).cast("bigint").alias("partition_count"),
        *more,
    )


def success_marker_exists(spark: SparkSession, path: str) -> bool:
    """True if a completed Spark write left its ``_SUCCESS`` marker at ``path``.

    Resolving a reader over the marker lists it on the driver and runs no
    job; a missing marker fails that resolution.
    """
    try:
        _ = spark.read.text(f"{path.rstrip('/')}/_SUCCESS").schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise
    return True


def location_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists (as a file or folder); lists it on the driver, runs no job."""
    try:
        _ = spark.read.format("binaryFile").load(path).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise
    return True
