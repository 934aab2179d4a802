"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.sources.workspace import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _shorten(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. In ``edges``, a > b."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    down = edges.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return down.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for nodes that aren't roots.

    ``edges`` has the columns ``a`` and ``b``. The two steps alternate until
    every component is a star around its smallest node, which takes about as
    many turns as the logarithm of the longest path. Edges never grow in number,
    and no node's neighbours are gathered in one place. Loops are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = materialize(edges)
    before = None
    while True:
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, edges = after, materialize(_shorten(_to_smallest(edges)))
