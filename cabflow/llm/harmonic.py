"""Pack tokenised documents into training sequences by harmonic classes.

A document of a length between 1/(k+1) and 1/k of a sequence is in class k, and
k documents of a class always fit one sequence. So a sequence of class k takes
exactly k documents, and no search for a place is needed. What these leave free
is filled with the shortest documents, cut where a sequence is full.

Each task packs the documents it reads, a few million characters at a time, and
needs nothing from other tasks. The tokens that don't fill a sequence go on to
the next lot. At the end of a task they become a few sequences whose lengths are
powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.ids import clear_ids, fill_ids
from cabflow.llm.packing import batches_of_chars, byte_tokenizer

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = np.array([1], "<u4").tobytes()
SEQUENCES_PER_TASK = 1 << 40  # more than any task fills; keeps their numbers apart


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << i for i in range(n.bit_length() - 1, -1, -1) if n >> i & 1]


def fill_sequences(lengths: np.ndarray, capacity: int, last: bool) -> np.ndarray:
    """Rows of document, start, length, sequence and offset for documents of these lengths.

    Sequences are numbered from 0 and full. What fills none is in no row, unless
    this is the ``last`` call: then it forms sequences of powers of two.
    """
    whole, rest = np.divmod(lengths, capacity)
    document = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)
    rows = [np.stack([document, nth * capacity, np.full_like(nth, capacity), np.arange(len(document)), np.zeros_like(nth)], axis=1)]

    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    size = rest[order]
    per_sequence = capacity // size
    starts_class = np.append(True, np.diff(per_sequence) != 0)[: len(size)]
    in_class = np.arange(len(size)) - np.flatnonzero(starts_class)[np.cumsum(starts_class) - 1]
    sequence = np.cumsum(in_class % per_sequence == 0) - 1
    full = int(size.sum()) // capacity
    n = int(np.searchsorted(sequence, full))  # the others fill up the sequences of these
    opened = np.searchsorted(sequence[:n], np.arange(full))
    before = np.cumsum(size) - size
    first = whole[order] * capacity
    offset = before[:n] - before[opened][sequence[:n]] if full else before[:0]
    rows.append(np.stack([order[:n], first[:n], size[:n], len(document) + sequence[:n], offset], axis=1))

    load = np.bincount(sequence[:n], size[:n], full).astype(np.int64)
    left = int(size.sum()) - full * capacity
    taken = np.concatenate([capacity - load, powers_of_two(left) if last else []]).astype(np.int64)
    load = np.concatenate([load, np.zeros(len(taken) - full, np.int64)])
    ends, sequence_ends = np.cumsum(size[n:]), np.cumsum(taken)
    cuts = np.unique(np.concatenate([[0], ends, sequence_ends]))
    cuts = cuts[cuts <= taken.sum()].astype(np.int64)
    at, long = cuts[:-1], np.diff(cuts)
    own, into = np.searchsorted(ends, at, "right"), np.searchsorted(sequence_ends, at, "right")
    start = first[n:][own] + at - (ends - size[n:])[own]
    rows.append(np.stack([order[n:][own], start, long, len(document) + into, load[into] + at - (sequence_ends - taken)[into]], axis=1))
    return np.concatenate(rows).astype(np.int64)


def pack_harmonic(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The place of every piece of every document in sequences of at most ``length`` tokens.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset``. Id 1 ends every
    document; NULL and empty texts have nothing else. Every sequence is full or
    has a power of two as its length.

    Texts of any length are cut into as many pieces as they take. Repeated rows
    are separate documents, and rows without an id are packed too. Other columns
    are ignored. An empty table gives an empty result.
    """
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenize = byte_tokenizer(tokenizer_path)
        used = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        held: list[tuple[int, bytes, int]] = []  # document, its ids, and how many of them are placed

        def place(last: bool) -> pd.DataFrame:
            nonlocal held, used
            placed = np.array([done for *_, done in held], np.int64)
            total = np.array([len(ids) // 4 for _, ids, _ in held], np.int64)
            pieces = fill_sequences(total - placed, length, last)
            rows = []
            for i, start, n, sequence, offset in pieces.tolist():
                doc_id, ids, done = held[i]
                start += done
                crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + n)])
                rows.append((doc_id, start, n, crc, len(ids) // 4, used + sequence, offset))
            used += int(pieces[:, 3].max(initial=-1)) + 1
            np.add.at(placed, pieces[:, 0], pieces[:, 2])
            held = [(doc_id, ids, int(done)) for (doc_id, ids, _), done, n in zip(held, placed, total) if done < n]
            return pd.DataFrame(rows, columns=columns)

        for frame in frames:
            texts = frame["text"].tolist()
            for part in batches_of_chars(texts):
                held += [(doc_id, tokenize(text) + END_OF_DOCUMENT, 0) for doc_id, text in zip(frame["doc_id"].iloc[part], texts[part])]
                yield place(last=False)
        yield place(last=True)

    texts = fill_ids(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return clear_ids(texts.mapInPandas(pack, ", ".join(f"{column} long" for column in columns)))


def harmonic_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces in sequences of 2,048 tokens without padding.

    The tokenizer file ``byte_bpe_50k.json`` is taken from ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_harmonic(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
