"""Near-duplicate documents: a similarity join on the Jaccard index of word 5-grams.

1. Each text gets a MinHash signature. Texts with the same set of 5-grams are
   copies; one of them goes on.
2. Signatures are cut into bands. Texts that share a band are candidates, and
   each is tied to the smallest id in the band only, so that a band of any size
   adds no more edges than it has texts. Components of these edges hold every
   pair that shares a band.
3. Inside a component all pairs are compared, without writing them out. Values
   of two signatures are compared 24 at a time, and a pair is dropped as soon as
   the probability that it reaches the threshold, given the agreement so far,
   is below a tolerance. The rest are verified on their full 5-gram sets.
4. Components of more than 400 texts are mostly variants of one text. A centre is
   made of the 5-grams that most of a sample have, and each text is known by its
   differences from it. Texts close enough to the centre are linked whatever the
   differences are; they are counted, not compared. Only texts further out are
   compared, by the differences they share with others, which is exact as well.

A pair at exactly 0.8 shares no band with probability 2e-6.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.llm.ids import clear_ids, fill_ids
from cabflow.llm.words import mix, shingles, utf8
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.sources.workspace import materialize

THRESHOLD = 0.8
BANDS, ROWS = 44, 6
STEP = 24
TOLERANCE = 1e-6
SMALL = 400
CENTRE_TEXTS = 32
TEXTS_PER_BLOCK = 10_000

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def signature(grams: np.ndarray) -> np.ndarray:
    """The smallest of each of ``BANDS * ROWS`` hashes over a set of at least one 5-gram."""
    smallest = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(grams), 1024):
        hashes = (grams[start : start + 1024, None] * _FACTORS) >> np.uint64(32)
        np.minimum(smallest, hashes.min(axis=0).astype(np.uint32), out=smallest)
    return smallest


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One number for each band: equal where all values of the band are."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


@cache
def least_agreement(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """For 24, 48, ... compared values, how many must agree for a pair to go on.

    With every similarity equally likely beforehand, the probability that it is
    at least t after m of n values agree is that of at most m successes in n + 1
    trials of probability t.
    """
    needed = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def linked(i: int, others: np.ndarray, signatures: np.ndarray, grams: list[np.ndarray], threshold: float) -> np.ndarray:
    """Those of ``others`` whose similarity to text ``i`` is at least the threshold."""
    agree = np.zeros(len(others), np.int64)
    for k, least in enumerate(least_agreement(threshold)):
        part = slice(k * STEP, (k + 1) * STEP)
        agree += (signatures[others, part] == signatures[i, part]).sum(axis=1)
        others, agree = others[agree >= least], agree[agree >= least]
        if not len(others):
            return others
    own, found = grams[i], []
    for j in others:
        at = np.minimum(np.searchsorted(own, grams[j]), len(own) - 1)
        common = int((own[at] == grams[j]).sum())
        if common / (len(own) + len(grams[j]) - common) >= threshold:
            found.append(j)
    return np.array(found, np.int64)


def _signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        copies, bands = [], []
        for text in frame["text"]:
            grams = shingles(text)
            copies.append(np.array([grams.sum(), mix(grams).sum()]).tobytes() if len(grams) else None)
            bands.append(band_keys(signature(grams)) if len(grams) else None)
        yield pd.DataFrame({"doc_id": frame["doc_id"], "copy": copies, "bands": bands})


def _candidates(texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the components of texts that share a band."""
    banded = texts.select("first_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return connected_components(banded.join(shared, "band").select(F.col("first_id").alias("a"), "b"))


def _compare_small(threshold: float):
    """Compare all texts of a component with each other."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        grams = [shingles(text) for text in frame["text"]]
        signatures = np.array([signature(g) for g in grams])
        ids = frame["doc_id"].to_numpy()
        links, root = np.zeros(len(frame), np.int64), np.arange(len(frame))
        for i in range(len(frame)):
            found = linked(i, np.arange(i + 1, len(frame)), signatures, grams, threshold)
            if len(found):
                links[i] += len(found)
                links[found] += 1
                joined = np.isin(root, root[np.append(found, i)])
                root[joined] = root[joined].min()
        return pd.DataFrame({"doc_id": ids, "links": links, "root": ids[root]})

    return compare


def _centre(frame: pd.DataFrame) -> pd.DataFrame:
    """The 5-grams that at least half of some texts have."""
    grams, count = np.unique(np.concatenate([shingles(text) for text in frame["text"]]), return_counts=True)
    return pd.DataFrame({"of": frame["component"].iloc[:1], "centre": [grams[2 * count >= len(frame)].tobytes()]})


def _differences(ratio: Fraction):
    """Each text's differences from its centre, and how far out it is.

    With s grams in a text, u grams of the centre c missing in it, and w differences
    that texts i and j share, they have |c| - u_i - u_j + w grams in common. So their
    Jaccard index is at least p/q exactly if 2 (p + q) w >= out_i + out_j, where
    out = 2 p s + 2 (p + q) u - (p + q) |c|.
    """
    p, both = ratio.numerator, ratio.numerator + ratio.denominator

    def differ(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out, different = [], []
            for text, centre in zip(frame["text"], frame["centre"]):
                own, centre = shingles(text), np.frombuffer(centre, np.uint64)
                unlike = np.setxor1d(own, centre, assume_unique=True)
                missing = (len(unlike) + len(centre) - len(own)) // 2
                out.append(2 * p * len(own) + 2 * both * missing - both * len(centre))
                different.append(unlike.tobytes())
            yield pd.DataFrame({"component": frame["component"], "size": frame["size"], "doc_id": frame["doc_id"], "out": out, "different": different})

    return differ


def _surely_linked(texts: DataFrame) -> DataFrame:
    """Links between texts that are close enough to their centre together, by counting."""
    held = texts.groupBy("component", "out").agg(F.count("*").alias("n"))
    # For each distance, how many texts are no further out than its opposite.
    asked = held.select("component", (-F.col("out")).alias("at"), F.lit(0).alias("n"), F.col("out").alias("asked"))
    marks = held.select("component", F.col("out").alias("at"), "n", F.lit(None).cast("long").alias("asked")).unionByName(asked)
    order = Window.partitionBy("component").orderBy("at", F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    near = marks.withColumn("near", F.sum("n").over(order)).where("asked is not null").select("component", F.col("asked").alias("out"), "near")
    inmost = texts.groupBy("component").agg(F.min(F.struct("out", "doc_id")).alias("inmost"))
    joined = texts.join(broadcast_if_bounded(near), ["component", "out"]).join(broadcast_if_bounded(inmost), "component")
    links = F.col("near") - (F.col("out") <= 0).cast("long")
    root = F.when(links > 0, F.col("inmost.doc_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", links.alias("links"), root.alias("root"))


def _compare_outer(ratio: Fraction):
    """Find the links of texts further out, by the differences they share with a block of texts."""
    unit = 2 * (ratio.numerator + ratio.denominator)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids, place = np.unique(frame["doc_id"].to_numpy(), return_inverse=True)
        outer = frame["outer"].to_numpy()
        out, different = frame["out"].to_numpy(), [np.frombuffer(x, np.uint64) for x in frame["different"]]
        block = np.flatnonzero(~outer)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        owner = np.repeat(np.arange(len(block)), [len(different[k]) for k in block])
        values = np.concatenate([np.zeros(0, np.uint64), *[different[k] for k in block]])
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        for i in np.flatnonzero(outer):
            first, last = np.searchsorted(values, different[i], "left"), np.searchsorted(values, different[i], "right")
            n = last - first
            at = np.repeat(last - np.cumsum(n), n) + np.arange(n.sum())
            together = out[i] + out[block]
            found = (unit * np.bincount(owner[at], minlength=len(block)) >= together) & (together > 0) & (place[block] != place[i])
            if found.any():
                links[place[i]] += int(found.sum())
                links[place[block[found & (out[block] <= 0)]]] += 1  # those further out count for themselves
                joined = np.isin(root, root[np.append(place[block[found]], place[i])])
                root[joined] = root[joined].min()
        return pd.DataFrame({"doc_id": ids, "links": links, "root": ids[root]})

    return compare


def _compare_large(texts: DataFrame, threshold: float) -> DataFrame:
    """Links and roots inside components of any size."""
    ratio = Fraction(str(threshold))
    place = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("doc_id"), "doc_id"))
    sample = texts.select("component", "doc_id").withColumn("place", place).where(F.col("place") <= CENTRE_TEXTS)
    sample = broadcast_if_bounded(sample.select(F.col("doc_id").alias("_id")))
    centres = texts.join(sample, F.col("doc_id") == F.col("_id"), "left_semi").groupBy("component").applyInPandas(_centre, "of long, centre binary")
    placed = texts.join(centres, F.col("component") == F.col("of"))
    schema = "component long, size long, doc_id long, out long, different binary"
    placed = materialize(placed.select("component", "size", "doc_id", "text", "centre").mapInPandas(_differences(ratio), schema))

    blocks = F.ceil(F.col("size") / TEXTS_PER_BLOCK)
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    columns = ["component", "doc_id", "out", "different"]
    outer = dealt.where("out > 0").select(*columns, F.lit(True).alias("outer"), F.col("block").alias("a"), F.col("other").alias("b"))
    inner = dealt.select(*columns, F.lit(False).alias("outer"), F.col("other").alias("a"), F.col("block").alias("b"))
    inner = inner.join(broadcast_if_bounded(outer.select("component", "a").distinct()), ["component", "a"], "left_semi").select(outer.columns)
    found = outer.unionByName(inner).groupBy("component", "a", "b").applyInPandas(_compare_outer(ratio), "doc_id long, links long, root long")
    return _surely_linked(placed).unionByName(found)


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of near-duplicates of each document.

    Returns one row per input row: ``doc_id``; ``class_id``, the smallest id of
    all documents that links connect it to; ``copies``, the number of documents
    with the same 5-grams, itself included; and ``links``, the number of other
    5-gram sets whose Jaccard index with its own is at least ``threshold``.

    A text of one to four words has one gram, all its words. Texts that are NULL
    or without words are never linked. Rows that share an id are compared by one
    of their texts. Texts of any length are compared whole. Other columns are
    ignored. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    signed = materialize(clear_ids(fill_ids(texts).mapInPandas(_signed, "doc_id long, copy binary, bands array<long>")))
    firsts = signed.where("copy is not null and doc_id is not null").groupBy("copy").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    )
    firsts = materialize(firsts)
    found = _candidates(firsts)
    members = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    members = members.join(members.groupBy("root").agg(F.count("*").alias("size")), "root").select("node", F.col("root").alias("component"), "size")
    members = materialize(members)
    gathered = texts.join(members, F.col("doc_id") == F.col("node")).select("component", "size", "doc_id", "text")
    crowded = not members.where(F.col("size") > SMALL).isEmpty()
    gathered = materialize(gathered.dropDuplicates(["doc_id"])) if crowded else gathered
    small = gathered.where(F.col("size") <= SMALL).groupBy("component")
    compared = small.applyInPandas(_compare_small(threshold), "doc_id long, links long, root long")
    if crowded:
        compared = compared.unionByName(_compare_large(gathered.where(F.col("size") > SMALL), threshold))
    compared = materialize(compared)
    classes = connected_components(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    known = (
        firsts.drop("bands")
        .join(classes, F.col("first_id") == F.col("node"), "left")
        .join(links.withColumnRenamed("doc_id", "linked"), F.col("first_id") == F.col("linked"), "left")
        .select("copy", "copies", "links", F.coalesce("root", "first_id").alias("class_id"))
    )
    return signed.join(known, "copy", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of their class, columns unchanged."""
    stays = near_duplicates(documents).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_id"))
    return documents.join(stays, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
