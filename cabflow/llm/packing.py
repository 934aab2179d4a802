"""Pack tokenised documents into training sequences of a fixed length.

Only the lengths of the pieces decide where they go. Pieces are dealt at random
into groups of about 100,000, and each group is packed by itself: best fit,
longest piece first, then local search. The search takes the emptiest sequence
and moves its pieces into others, alone or in exchange for shorter ones, one for
one or two for one. Each step makes a fuller sequence fuller still, and once the
emptiest has nothing left there is one sequence fewer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.ids import clear_ids, fill_ids
from cabflow.sources.workspace import materialize

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 100_000
BATCH_CHARS = 2_000_000
END_OF_DOCUMENT = np.array([0], "<u4").tobytes()
# How byte-level BPE splits a text before it merges bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Vocabulary files write visible Latin-1 characters as they are and number the other bytes from 256.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class ByteTokenizer:
    """The byte-level BPE tokenizer of a file, run by the faster of two libraries.

    The vocabulary, its order and the special tokens come from the file. Texts
    with millions of spaces in a row exceed the faster library's stack and are
    left to the other; both give the same ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {x.content: i for i, x in self.tokenizer.get_added_tokens_decoder().items()}
        ranks = {
            bytes(map(_BYTE_OF.__getitem__, token)): i for token, i in self.tokenizer.get_vocab().items() if token not in special
        }
        self.encoding = Encoding(path, pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


@cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return ByteTokenizer(path)


def batches_of_chars(texts: list[str], most: int = BATCH_CHARS) -> Iterator[slice]:
    """Consecutive slices of about ``most`` characters, of one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, apart: str | None = None) -> DataFrame:
    """The token ids of each document, cut into pieces of at most ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). Id 0 ends every
    document; NULL and empty texts have nothing else. Of a longer document only
    the first piece may be shorter than ``length``. The string column ``apart``, if
    given, follows ``doc_id``.
    """

    kept = [apart] if apart else []

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenize = byte_tokenizer(tokenizer_path)
        for frame in frames:
            texts = frame["text"].tolist()
            for part in batches_of_chars(texts):
                rows = []
                documents = frame[["doc_id", *kept]].iloc[part].itertuples(index=False, name=None)
                for document, ids in zip(documents, map(tokenize, texts[part])):
                    ids += END_OF_DOCUMENT
                    n = len(ids) // 4
                    starts = [0, *range(n % length or length, n, length)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                        rows.append((*document, k, a, b - a, ids[4 * a : 4 * b]))
                yield pd.DataFrame(rows, columns=["doc_id", *kept, "piece", "start", "length", "ids"])

    texts = fill_ids(documents.select("doc_id", *kept, F.coalesce("text", F.lit("")).alias("text")))
    schema = ", ".join(["doc_id long", *(f"`{c}` string" for c in kept), "piece int, start long, length long, ids binary"])
    return clear_ids(texts.mapInPandas(cut, schema))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length, longest first, each in the fullest bin with room for it."""
    bins = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some bin has room r left
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i] = chosen
        by_room[room - n].append(chosen)
        rooms |= 1 << (room - n)
    return bins


def _exchange(lengths: np.ndarray, bins: np.ndarray, room: np.ndarray, emptiest: int) -> bool:
    """One step that takes tokens out of the emptiest bin; False if there is none."""
    own = np.flatnonzero(bins == emptiest)
    for i in own[np.argsort(-lengths[own])]:
        fits = np.flatnonzero(room >= lengths[i])
        if len(fits):
            bins[i] = fits[np.argmin(room[fits])]
            return True
    other = np.flatnonzero((room[bins] > 0) & (bins != emptiest))
    limit = lengths[other] + room[bins[other]]
    tried = set()
    for given in [*((i,) for i in own), *combinations(own.tolist(), 2)]:
        size = int(lengths[list(given)].sum())
        if size not in tried:
            tried.add(size)
            useful = other[(lengths[other] < size) & (limit >= size)]
            if len(useful):
                taken = useful[np.argmin(lengths[useful])]
                bins[list(given)], bins[taken] = bins[taken], emptiest
                return True
    return False


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty one bin after another until no step helps or no fewer bins could do."""
    bins = bins.copy()
    least = -(-int(lengths.sum()) // capacity)
    while True:
        load = np.bincount(bins, lengths).astype(np.int64)
        open_bins = np.flatnonzero(load)
        if len(open_bins) <= least:
            return bins
        emptiest = open_bins[np.argmin(load[open_bins])]
        room = np.where(load > 0, capacity - load, 0)
        room[emptiest] = 0
        if not _exchange(lengths, bins, room, emptiest):
            return bins


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, apart: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``length``.

    The pieces of a sequence follow each other from offset 0 without gaps. They have
    the same value in the column ``apart``, if it is given; NULL counts as a value.
    Repeated rows are separate pieces. An empty table gives an empty result.
    """
    pieces = materialize(pieces)
    groups = pieces.count() // PIECES_PER_GROUP + 1

    def pack_group(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", ignore_index=True)
        lengths = frame["length"].to_numpy()
        kinds = pd.factorize(frame[apart], use_na_sentinel=False)[0] if apart else np.zeros(len(frame), np.int64)
        bins, used = np.empty(len(frame), np.int64), 0
        for kind in range(kinds.max() + 1):
            own = np.flatnonzero(kinds == kind)
            bins[own] = used + local_search(lengths[own], best_fit(lengths[own], length), length)
            used = bins[own].max() + 1
        frame["bin"] = bins
        frame["sequence_id"] = frame["bin"] * groups + frame["part"]
        frame["offset"] = frame.groupby("bin")["length"].cumsum() - frame["length"]
        return frame[columns]

    columns = [*pieces.columns, "sequence_id", "offset"]
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    dealt = pieces.withColumn("row", F.monotonically_increasing_id())
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(pack_group, schema)


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, apart: str | None = None) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids.

    Documents that differ in the string column ``apart``, if it is given, don't share
    a sequence.
    """
    pieces = token_pieces(documents, tokenizer_path, length, apart).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return clear_ids(pack(fill_ids(pieces), length, apart))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces in sequences of 2,048 tokens.

    The tokenizer file ``byte_bpe_50k.json`` is taken from ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
