"""Bounded samples to learn from, and the documents set aside for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHARES = 64


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is set aside for testing: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def first_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows for each value of ``key``, chosen by a hash of ``doc_id``.

    Each share of the hashes is cut down before the shares of a key meet.
    """
    hashed = rows.withColumn("_hash", F.xxhash64("doc_id"))
    for keys in ([key, F.pmod("_hash", F.lit(_SHARES))], [key]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash", "doc_id"))
        hashed = hashed.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")
    return hashed.drop("_hash")
