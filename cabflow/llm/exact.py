"""Exact duplicates, found through a minimal perfect hash of known text digests.

A corpus arrives in loads. Each distinct text already held is known by its
SHA-256 digest, the id of the document that stands for it and its number of
copies. These records are dealt into buckets by digest; each bucket holds a
minimal perfect hash, which gives every known digest a slot of its own and
needs a few bits a digest. A slot stores the full digest, so a lookup compares
all 32 bytes and never takes a new text for a known one.

Copies of one text, however many, are counted before anything is dealt to
buckets, so a text that makes up a third of the corpus is one lookup.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.ids import NO_ID, clear_ids
from cabflow.llm.words import mix
from cabflow.sources.workspace import materialize

DIGESTS_PER_BUCKET = 50_000
_GROUP = "digest binary, keep_id long, group_size long"
_INDEX = "bucket long, levels array<binary>, digests binary, keep_ids binary, sizes binary"


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each 256-bit digest falls in the bit array of one level."""
    return (mix(keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays that give ``n`` distinct digests the slots 0 to n-1, and each digest's slot.

    At each level, digests alone at their position set its bit; the others go
    on to the next level. A digest's slot is the number of set bits before its own.
    """
    levels, slots, left, used = [], np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        at = _position(keys[left], len(levels), 2 * len(left))
        alone = np.bincount(at, minlength=2 * len(left)) == 1
        settled = alone[at]
        slots[left[settled]] = used + np.cumsum(alone)[at[settled]] - 1
        levels.append(alone)
        used += int(alone.sum())
        left = left[~settled]
    return levels, slots


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each digest; of one that is not in the index, any slot or -1."""
    slots, left, used = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = _position(keys[left], level, len(bits))
        hit = bits[at]
        slots[left[hit]] = used + np.cumsum(bits)[at[hit]] - 1
        used += int(bits.sum())
        left = left[~hit]
    return slots


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _build_bucket(known: pd.DataFrame) -> pd.DataFrame:
    keys = _keys(known["digest"])
    levels, slots = perfect_hash(keys)
    order = np.argsort(slots)
    return pd.DataFrame(
        {
            "bucket": known["bucket"].iloc[:1],
            "levels": [[np.array(len(bits)).tobytes() + np.packbits(bits).tobytes() for bits in levels]],
            "digests": [keys[order].tobytes()],
            "keep_ids": [known["keep_id"].to_numpy(np.int64)[order].tobytes()],
            "sizes": [known["group_size"].to_numpy(np.int64)[order].tobytes()],
        }
    )


def _merge_bucket(index: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """All groups of a bucket: the known ones with their new copies, then the new ones."""
    new = new[["digest", "keep_id", "group_size"]]
    if index.empty:
        return new
    row = index.iloc[0]
    levels = [
        np.unpackbits(np.frombuffer(x, np.uint8, offset=8), count=int(np.frombuffer(x, np.int64, 1)[0])).astype(bool)
        for x in row["levels"]
    ]
    held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
    keep, size = (np.frombuffer(row[c], np.int64).copy() for c in ("keep_ids", "sizes"))
    keys = _keys(new["digest"])
    slots = find_slots(levels, keys)
    known = (slots >= 0) & (held[slots] == keys).all(axis=1)
    keep[slots[known]] = np.maximum(keep[slots[known]], new["keep_id"].to_numpy(np.int64)[known])
    size[slots[known]] += new["group_size"].to_numpy(np.int64)[known]
    digests = [held[i].tobytes() for i in range(len(held))]
    return pd.concat([pd.DataFrame({"digest": digests, "keep_id": keep, "group_size": size}), new[~known]])


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each whole text; NULL counts as an empty text."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def group_copies(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest ``doc_id``, ``NO_ID`` if no row has one, and the number of rows."""
    keep = F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keep_id")
    return digests.groupBy("digest").agg(keep, F.count("*").alias("group_size"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def build_index(known: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket with its hash, full digests, kept ids and copy counts.

    ``known`` has a row per distinct digest, as ``group_copies`` gives it. The
    index is an ordinary table and can be stored between loads.
    """
    return _bucketed(known, buckets).groupBy("bucket").applyInPandas(_build_bucket, _INDEX)


def merge_load(index: DataFrame, load: DataFrame, buckets: int) -> DataFrame:
    """All distinct digests after a load: groups of the index updated, new groups added."""
    new = _bucketed(load, buckets).groupBy("bucket")
    return index.groupBy("bucket").cogroup(new).applyInPandas(_merge_bucket, _GROUP)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For each document the one that stays of all with the same text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row. Of equal texts the largest
    ``doc_id`` stays. The lower half of the id range is treated as the load
    already held, the rest as new.

    NULL and empty texts are equal. Rows that repeat both id and text count as
    copies and are all marked as kept. Rows without an id are in a group of
    their text and never stay unless no row of it has one; ``keep_id`` is NULL
    then. Texts of any length are compared whole. Other columns are ignored. An empty table gives an empty result.
    """
    digests = materialize(text_digests(documents))
    rows, low, high = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    buckets = rows // DIGESTS_PER_BUCKET + 1
    held = F.coalesce(F.col("doc_id") <= ((low or 0) + (high or 0)) // 2, F.lit(True))
    index = build_index(group_copies(digests.where(held)), buckets)
    groups = merge_load(index, group_copies(digests.where(~held)), buckets)
    return clear_ids(
        digests.join(groups, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        ),
        "keep_id",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, one row for each distinct text, columns unchanged."""
    stays = exact_duplicates(documents).where("kept").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("text_sha256").alias("_digest")
    )
    keyed = documents.withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_digest": F.sha2(F.coalesce("text", F.lit("")), 256)}
    )
    return keyed.join(stays.distinct(), ["_id", "_digest"]).dropDuplicates(["_id", "_digest"]).select(documents.columns)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the id that stays of all documents with its text."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
