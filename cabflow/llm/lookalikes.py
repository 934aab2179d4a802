"""Group documents whose fingerprints are alike.

Fingerprints are sets of spots (see :mod:`cabflow.llm.fingerprints`), compared by
their Jaccard index:

1. Sets are partitioned by size, so that two sets that can be alike are in the same
   or in neighbouring partitions.
2. In an order from the rarest spot to the most frequent, two such sets share a
   spot near the start. Spots that one set alone has come first and lead nowhere,
   so most documents have nothing to be compared by.
3. Sets that share an early spot are compared with one of them, the centre. Those
   alike join its class, so that a group of near copies costs one comparison each.
4. Pairs of different classes that still share an early spot are compared last. A
   pair is dropped unseen if it shares too few early spots to be alike, or if too many
   spots of one set occur in no other.

Spark takes an array for one element when it estimates a table's size, so it would
broadcast sets that don't fit the driver. Joins with spots are therefore merge joins.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.llm.fingerprints import spots
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.sources.workspace import materialize

THRESHOLD = 0.8
TURNS = 2
ROWS_TO_BROADCAST = 2_000_000
ROUNDING = 1e-6  # taken off bounds, so that rounding never loses a pair at the threshold


def _spot_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = [spots(text) for text in frame["text"]]
        copies = [hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in sets]
        yield pd.DataFrame({"id": frame["id"], "copy": copies, "spots": [own.view(np.int32) for own in sets]})


def _distinct_sets(held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row for each distinct set, under the smallest id that has it, and links from the others' ids to it."""
    firsts = materialize(held.groupBy("copy").agg(F.min(F.struct("id", "row")).alias("first")))
    copies = held.join(firsts, "copy").where(F.col("id") > F.col("first.id")).select(F.col("id").alias("a"), F.col("first.id").alias("b"))
    chosen = firsts.groupBy("first.id").agg(F.min("first.row").alias("row")).select("row")
    return held.join(broadcast_if_bounded(chosen, ROWS_TO_BROADCAST), "row", "left_semi").select("id", "spots"), copies


def _rest(size: Column, threshold: float) -> Column:
    """How many spots of a set come after its early ones."""
    return F.ceil(size * threshold - ROUNDING) - 1


def _together(threshold: float) -> Column:
    """How many spots two sets must share for their likeness to reach the threshold."""
    return (F.col("size_a") + F.col("size_b")) * (threshold / (1 + threshold)) - ROUNDING


def _early_spots(sets: DataFrame, threshold: float) -> DataFrame:
    """A row for each early spot that several sets have, in each partition where the set meets others.

    ``most`` is how many spots of the set occur in others at all.
    """
    single = sets.select("id", F.explode("spots").alias("spot"))
    repeated = single.groupBy("spot").agg(F.count("*").alias("n")).where("n > 1")
    ranked = single.join(repeated.hint("merge"), "spot").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "spot"))).alias("ranked"))
    ranked = ranked.join(sets.select("id", F.size("spots").alias("size")), "id")
    early = F.size("ranked") - _rest(F.col("size"), threshold)
    part = F.floor(F.log("size") / (1e-9 - math.log(threshold)))
    early = ranked.where(early > 0).select(
        "id", "size", F.size("ranked").alias("most"), part.alias("own"),
        F.explode(F.slice("ranked", 1, early.cast("int")).getField("spot")).alias("spot"),
    )
    return early.withColumn("part", F.explode(F.array("own", F.col("own") + 1))).withColumn("guest", F.col("part") > F.col("own")).drop("own")


def _alike(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those pairs, given once for each early spot they share, whose likeness reaches the threshold."""
    together = _together(threshold)
    pairs = pairs.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("early"))
    pairs = pairs.where(F.col("early") + F.greatest(_rest(F.col("size_a"), threshold), _rest(F.col("size_b"), threshold)) >= together)
    pairs = pairs.join(sets.select(F.col("id").alias("a"), F.col("spots").alias("spots_a")).hint("merge"), "a")
    pairs = pairs.join(sets.select(F.col("id").alias("b"), F.col("spots").alias("spots_b")).hint("merge"), "b")
    return pairs.where(F.size(F.array_intersect("spots_a", "spots_b")) >= together).select("a", "b")


def _with_centres(early: DataFrame, turn: int, threshold: float) -> DataFrame:
    """Pairs of sets and the centre of each early spot they have. Each turn has other centres."""
    centre = F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), "id", "size", "most", "class", "guest")).alias("centre")
    met = early.join(early.groupBy("part", "spot").agg(centre), ["part", "spot"]).where("class <> centre.class and not (guest and centre.guest)")
    own, other = F.struct("id", "size", "most"), F.struct(*[F.col(f"centre.{c}").alias(c) for c in ("id", "size", "most")])
    pairs = met.select(F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))
    pairs = pairs.select(*[F.col(f"{x}.{c}").alias(f"{c}_{x}") for x in "ab" for c in ("id", "size", "most")])
    return pairs.withColumnsRenamed({"id_a": "a", "id_b": "b"}).where(F.least("most_a", "most_b") >= _together(threshold))


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.select("part", "spot", *[F.col(c).alias(f"{c}_{name}") for c in ("class", "size", "most", "guest")], F.col("id").alias(name))


def _between_classes(early: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets of different classes that may be alike, once for each early spot they share."""
    enough = F.least("most_a", "most_b") >= _together(threshold)
    classes = early.groupBy("part", "spot", "class").agg(F.min("size").alias("size"), F.max("most").alias("most"))
    a, b = (classes.withColumnsRenamed({c: f"{c}_{x}" for c in ("class", "size", "most")}) for x in "ab")
    meeting = a.join(b, ["part", "spot"]).where("class_a < class_b").where(enough).select("part", "spot", "class_a", "class_b")
    pairs = _side(early, "a").join(meeting, ["part", "spot", "class_a"]).join(_side(early, "b"), ["part", "spot", "class_b"])
    return pairs.where("not (guest_a and guest_b)").where(enough)  # two guests meet in their own partition


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of documents with similar fingerprints that each document is in.

    Returns one row per input row: ``doc_id`` and ``class_id``, the smallest id of
    all documents that a chain of fingerprints with a likeness of at least
    ``threshold`` connects it to. The threshold is above 0 and at most 1.

    Documents whose text is NULL or empty, and rows without an id, are alone in
    their class. Rows that share an id are in one class and are compared with others
    by one of their texts, or by copies of any. Texts of any length are read
    whole. Other columns are ignored. An empty table gives an empty result.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    held = ids.where("id is not null and text <> ''").mapInPandas(_spot_sets, "id long, copy binary, spots array<int>")
    sets, links = _distinct_sets(materialize(held.withColumn("row", F.monotonically_increasing_id())))
    early = materialize(_early_spots(sets, threshold))
    classed, found = early.withColumn("class", F.col("id")), None
    for turn in range(TURNS):
        alike = materialize(_alike(_with_centres(classed, turn, threshold), sets, threshold))
        found = alike if found is None else found.unionByName(alike)
        classes = connected_components(found)
        classed = early.join(classes, F.col("id") == F.col("node"), "left").withColumn("class", F.coalesce("root", "id")).drop("node", "root")
    found = found.unionByName(_alike(_between_classes(classed, threshold), sets, threshold))
    classes = connected_components(links.unionByName(found))
    return ids.join(classes, F.col("id") == F.col("node"), "left").select(F.col("id").alias("doc_id"), F.coalesce("root", "id").alias("class_id"))


def similar_document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its class of documents whose fingerprints are alike."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
