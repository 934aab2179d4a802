"""The current result of a streaming aggregation, kept in three folders in turn.

Results are dates by buses, hours, or one record a trip. Each micro-batch merges its values
with those before it and writes all of them to the folder whose turn it is.
Readers take the newest complete folder, so a read lists the same few files
however long the stream has run. A batch replayed after a failure starts from
the values before it and replaces its own attempt, so it counts once.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.sources.store import success_marker_exists

BATCH_COLUMN = "batch_id"
FOLDERS = 3


def read_current(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete values at ``path``, or those that batch ``before`` started from."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    newest, values = -1, spark.createDataFrame([], schema)
    for turn in range(FOLDERS):
        folder = f"{path}/{turn}"
        if success_marker_exists(spark, folder):
            stored = spark.read.schema(full).parquet(folder)
            batch = stored.agg(F.max(BATCH_COLUMN)).first()[0]
            if batch is not None and newest < batch and (before is None or batch < before):
                newest, values = batch, stored.drop(BATCH_COLUMN)
    return values


def store_current(values: DataFrame, path: str, batch_id: int) -> None:
    """Write all current values as of ``batch_id``."""
    stamped = values.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    stamped.hint("rebalance").write.mode("overwrite").parquet(f"{path}/{batch_id % FOLDERS}")


def value_writer(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for a query in ``update`` mode: new values replace old ones by key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        held = read_current(batch.sparkSession, path, batch.schema, before=batch_id).withColumn("_new", F.lit(False))
        both = held.unionByName(batch.withColumn("_new", F.lit(True)))
        names = [c for c in batch.columns if c not in keys]
        latest = both.groupBy(*keys).agg(F.max_by(F.struct(*names), "_new").alias("_v"))
        store_current(latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in names]).select(batch.columns), path, batch_id)

    return write
