"""Ids that keep all their digits in pandas.

A missing value turns a pandas column of integers into floats, which are exact
only up to 2**53. So missing ids are replaced on the way in and put back after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_ID = -(1 << 63)


def fill_ids(rows: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows with ids as 64-bit integers and ``NO_ID`` for missing ones."""
    return rows.withColumn(column, F.coalesce(F.col(column).cast("long"), F.lit(NO_ID)))


def clear_ids(rows: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows with NULL for each ``NO_ID``."""
    return rows.withColumn(column, F.nullif(column, F.lit(NO_ID)))
