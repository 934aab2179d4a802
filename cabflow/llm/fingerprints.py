"""Fingerprint documents by their spots: common words and what follows them.

Prose is full of words such as "the", while menus and lists have few of them.
Each common word is an anchor, and its spot is the anchor with the next two
words that aren't common. Longer stretches without common words, which may be
all of a text in another language, are cut after words picked by their hash, and
each piece is a spot too, so every such word counts. The set of a text's spots
is its fingerprint: a changed word alters only the spots it belongs to. Two
fingerprints are compared by the Jaccard index of their sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.ids import clear_ids, fill_ids
from cabflow.llm.words import mix, word_hashes
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.sources.workspace import materialize

PIECE_WORDS = 4  # on average
ROWS_PER_RANGE = 5_000
MOST_QUANTILES = 500

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
    a an and are as at be by for from has he in is it not of on or that the this to was were which with
    als auf aus das dem den der des die ein eine er es für im ist mit nicht sich sie und von werden zu
    au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sa se sur un une
    al como con de del el en es esta la las lo los más no para por que se su un una y
""".split()

# Letters in lower case, punctuation as spaces; bytes beyond ASCII stay.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256)
)
_COMMON = np.unique(word_hashes(" ".join(COMMON_WORDS).encode()))


def _pieces(content: np.ndarray, left: np.ndarray) -> np.ndarray:
    """One hash for each piece of the words at the places ``left``, which no anchor reaches."""
    if not len(left):
        return np.zeros(0, np.uint64)
    words = content[left]
    ends = words[:-1] % np.uint64(PIECE_WORDS) == 0
    first = np.flatnonzero(np.append(True, (np.diff(left) > 1) | ends))
    place = np.arange(len(left)) - np.repeat(first, np.diff(np.append(first, len(left))))
    return np.add.reduceat(mix(words + mix(place.astype(np.uint64) + np.uint64(1))), first)


def spots(text: str) -> np.ndarray:
    """The sorted distinct spots of a text, as 32-bit hashes.

    The start of the text counts as an anchor, so only a text without words has
    none. Where a text has no more than common words, its spots are those words.
    """
    words = word_hashes(text.encode("utf-8", "replace").translate(_FOLD))
    if not len(words):
        # Texts of nothing but punctuation are told apart by what they are.
        return np.array([int.from_bytes(hashlib.sha256(text.encode("utf-8", "replace")).digest()[:4])] if text else [], np.uint32)
    at = np.minimum(np.searchsorted(_COMMON, words), len(_COMMON) - 1)
    common = _COMMON[at] == words
    content = words[~common]
    if not len(content):
        return np.unique((mix(words) >> np.uint64(32)).astype(np.uint32))
    anchors = np.flatnonzero(common)
    following = np.append(0, (anchors - np.arange(len(anchors))))  # content words before each anchor
    anchor = np.append(np.uint64(0), words[anchors])
    anchor, following = anchor[following < len(content)], following[following < len(content)]
    left = np.ones(len(content) + 1, bool)
    left[following] = left[following + 1] = False
    pieces = _pieces(content, np.flatnonzero(left[:-1]))
    content = np.append(content, np.uint64(0))
    chain = mix(mix(anchor + np.uint64(1)) + content[following]) + content[following + 1]
    return np.unique((mix(np.append(chain, pieces)) >> np.uint64(32)).astype(np.uint32))


def fingerprint(text_spots: np.ndarray) -> str:
    """Eight hexadecimal digits for each spot, in order."""
    return text_spots.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard index of two sets of spots; 1 for two empty sets."""
    if len(a) == len(b) and (a == b).all():
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in partitions where each row's successor by id follows it.

    Ids are cut into ranges, first at some of their quantiles, then evenly in
    between, so that a range has about ``ROWS_PER_RANGE`` rows in a table of any
    size. The first row of a range also ends the range before it, and the first
    row of all ends the last; such rows have a ``guest`` of 1.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows, first, last = texts.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    ranges = rows // ROWS_PER_RANGE + 1
    coarse = min(MOST_QUANTILES, ranges)
    cuts = texts.agg(F.percentile_approx("doc_id", [i / coarse for i in range(1, coarse)] or [0.0], 10 * MOST_QUANTILES)).first()[0]
    bounds = [first or 0, *sorted(set(cuts or []) - {first}), (last or 0) + 1] if coarse > 1 else [first or 0, (last or 0) + 1]
    low, high = (F.array(*map(F.lit, x)).cast("array<double>") for x in (bounds[:-1], bounds[1:]))
    passed = F.size(F.filter(F.array(*map(F.lit, bounds[:-1])).cast("array<long>"), lambda cut: cut <= F.col("doc_id")))
    inside = F.greatest(passed, F.lit(1))
    fine = -(-ranges // coarse)
    share = (F.col("doc_id") - F.element_at(low, inside)) / (F.element_at(high, inside) - F.element_at(low, inside))
    own = (inside - 1) * fine + F.least(F.floor(share * fine), F.lit(fine - 1))
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(own).cast("long")
    ranged = texts.withColumn("own", own)

    firsts = ranged.groupBy("own").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("own")  # one row for each range
    before = F.coalesce(F.lag("own").over(order), F.max("own").over(Window.partitionBy()))
    firsts = broadcast_if_bounded(materialize(firsts.select("first", before.alias("before"))))
    here = F.struct(F.col("own").alias("range"), F.lit(0).alias("guest"))
    as_end = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(1).alias("guest")))
    placed = ranged.join(firsts, F.col("doc_id").eqNullSafe(F.col("first")), "left")
    placed = placed.withColumn("place", F.explode(F.array_compact(F.array(here, as_end)))).select("doc_id", "text", "place.*")
    return placed.repartition(ranges, "range").sortWithinPartitions("range", "guest", "doc_id")


def edit(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited copy, and compare.

    The edited copy ends with the start of the next document by id; after the
    last comes the first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``,
    one row per input row. NULL counts as an empty text, whose fingerprint is
    empty. Texts of any length are read whole. Rows that share an id follow each
    other in any order. Other columns are ignored. An empty table gives an empty
    result.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            rows = []
            for doc_id, text, range_, guest in frame.itertuples(index=False, name=None):
                own = spots(text)
                if held and held[3] == range_:
                    edited = edit(held[1], text)
                    edited_spots = spots(edited)
                    rows.append(
                        (
                            held[0], len(held[1]), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(held[2]),
                            fingerprint(edited_spots), likeness(held[2], edited_spots), likeness(held[2], own),
                        )
                    )
                held = None if guest else (doc_id, text, own, range_)
            yield pd.DataFrame(rows, columns=columns)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    columns = [field.split()[0] for field in schema.split(", ")]
    return clear_ids(fill_ids(with_next(documents)).mapInPandas(compare, schema))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and the next document."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
