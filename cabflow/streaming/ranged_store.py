"""A stored table of trips in which a batch rewrites only the ranges of ids it touches.

Ids are assigned in order, so a delivery brings the newest ranges and a few late
records of older ones. Each range of ids is a folder with three places that are
written in turn. A small list says which place of each range is current; it is
written last, and readers go by it. So they see a batch as a whole or not at all, and
a batch replayed after a failure replaces its own attempt.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.streaming.current_values import FOLDERS, read_current, store_current

IDS_PER_RANGE = 5_000_000
_PLACES = T.StructType([T.StructField("id_range", T.LongType()), T.StructField("place", T.IntegerType())])


def range_of_ids(ids_per_range: int = IDS_PER_RANGE) -> Column:
    """The range that a row's ``trip_id`` falls into."""
    return F.floor(F.coalesce("trip_id", F.lit(0)) / ids_per_range)


def _read_places(spark: SparkSession, path: str, schema: T.StructType, places: dict[int, int]) -> DataFrame:
    if not places:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/rows/id_range={id_range}/place={place}" for id_range, place in sorted(places.items())]
    return spark.read.schema(schema).parquet(*folders)


def read_ranges(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the store at ``path`` after its last complete batch."""
    return _read_places(spark, path, schema, dict(map(tuple, read_current(spark, f"{path}/places", _PLACES).collect())))


def merge_ranges(
    batch: DataFrame, batch_id: int, path: str, schema: T.StructType, merge: Callable[[DataFrame, DataFrame], DataFrame],
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Replace the ranges that ``batch`` has ids of by ``merge(stored rows, batch)``, and return their rows.

    Both have a ``trip_id``, by which rows are merged: the result for an id may
    depend on that id's rows only.
    """
    spark = batch.sparkSession
    id_range = range_of_ids(ids_per_range)
    places = dict(map(tuple, read_current(spark, f"{path}/places", _PLACES, before=batch_id).collect()))
    touched = [row[0] for row in batch.select(id_range.alias("id_range")).distinct().collect()]
    held = _read_places(spark, path, schema, {r: places[r] for r in touched if r in places})
    new = {r: (places.get(r, -1) + 1) % FOLDERS for r in touched}
    if new:
        moved = F.broadcast(spark.createDataFrame(sorted(new.items()), _PLACES))
        merged = merge(held, batch).withColumn("id_range", id_range).join(moved, "id_range")
        writer = merged.hint("rebalance", "id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("id_range", "place").parquet(f"{path}/rows")
    store_current(spark.createDataFrame(sorted((places | new).items()), _PLACES), f"{path}/places", batch_id)
    return _read_places(spark, path, schema, new)
