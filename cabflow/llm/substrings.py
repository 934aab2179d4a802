"""Remove passages that occur earlier in the corpus, word by word.

A passage is a repeat if it has 20 words or more that occur in the same order
at an earlier place. Repeats are the deep inner nodes of a suffix tree over all
words, and only nodes 20 words deep matter. The tree is cut there, split by
prefixes over the cluster, and walked from the top:

1. Of the 8-word sequences in each window of 20 words, the one with the smallest
   hash is the window's anchor. Equal windows have equal anchors, and neighbours
   mostly share theirs, so anchors are a small part of all positions. An anchor
   that occurs once ends its branch; most of the corpus is done with that.
2. Windows under repeated anchors are grouped by anchor and full content. Each
   group is a node 20 words deep, and Spark reduces it to its first document
   before any shuffle, so a passage that a third of all documents share is no burden.
3. Each document drops the words of those windows that aren't first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.ids import NO_ID, clear_ids, fill_ids
from cabflow.llm.words import utf8, window_hashes, word_hashes
from cabflow.sources.workspace import materialize

WINDOW = 20
PREFIX = 8


def anchored_windows(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of 20 words its hash, its anchor's place and its anchor's hash."""
    words = word_hashes(text)
    windows = window_hashes(words, WINDOW)
    if not len(windows):
        return windows, np.zeros(0, np.int64), windows
    prefixes = window_hashes(words, PREFIX)
    smallest = np.lib.stride_tricks.sliding_window_view(prefixes, WINDOW - PREFIX + 1).argmin(axis=1)
    at = smallest + np.arange(len(windows))
    return windows, at, prefixes[at]


def _anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame = frame[frame["doc_id"] != NO_ID]
        places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for text in frame["text"]:
            _, at, prefix = anchored_windows(text)
            new = np.append(True, at[1:] != at[:-1])[: len(at)]
            places.append(at[new])
            hashes.append(prefix[new])
        doc_ids = np.repeat(frame["doc_id"].to_numpy(), [len(x) for x in places[1:]])
        yield pd.DataFrame({"prefix": np.concatenate(hashes).view(np.int64), "doc_id": doc_ids, "at": np.concatenate(places).astype(np.int32)})


def _under(at: np.ndarray, anchors: np.ndarray | None) -> np.ndarray:
    """The windows whose anchor is one of the given places."""
    return np.flatnonzero(np.isin(at, anchors)) if anchors is not None else np.zeros(0, np.int64)


def _windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame = frame[frame["anchors"].notna()]
        rows = []
        for doc_id, text, anchors in zip(frame["doc_id"], frame["text"], frame["anchors"]):
            windows, at, prefix = anchored_windows(text)
            start = _under(at, anchors)
            window, first = np.unique(windows[start], return_index=True)
            rows.append(pd.DataFrame({"prefix": prefix[start][first].view(np.int64), "window": window.view(np.int64), "doc_id": doc_id}))
        if rows:
            yield pd.concat(rows)


def _repeats(text: bytes, anchors: np.ndarray, firsts: np.ndarray | None) -> np.ndarray:
    """Starts of the windows that start earlier too. ``firsts`` are those that no earlier document has."""
    windows, at, _ = anchored_windows(text)
    start = _under(at, anchors)
    window, first = np.unique(windows[start], return_index=True)
    new = np.isin(window.view(np.int64), firsts) if firsts is not None else np.zeros(len(window), bool)
    return np.delete(start, first[new])


def _remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        total, removed, kept = [], [], []
        for text, anchors, firsts in zip(frame["text"], frame["anchors"], frame["firsts"]):
            words = text.split()
            gone = 0
            if anchors is not None:
                start = _repeats(text, anchors, firsts)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + WINDOW, -1)
                stays = np.cumsum(change)[:-1] == 0
                gone = len(words) - int(stays.sum())
                words = [word for word, stay in zip(words, stays) if stay] if gone else words
            total.append(len(words) + gone)
            removed.append(gone)
            kept.append(b" ".join(words).decode())
        yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": total, "n_removed": removed, "kept": kept})


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Each document without the words of windows that start earlier in the corpus too.

    Earlier means at a smaller ``doc_id``, or before in the same document.
    Windows are judged on the whole input. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the words left, joined by single spaces.

    NULL and empty texts have no words. Texts of fewer than 20 words stay as
    they are. Rows that share an id aren't earlier than each other, so each keeps
    what no smaller id has. Rows without an id stay whole, and nothing is removed
    for their sake. Other columns are ignored. An empty table gives an empty result.
    """
    texts = fill_ids(documents.select("doc_id", utf8(F.col("text")).alias("text")))
    anchors = texts.mapInPandas(_anchors, "prefix long, doc_id long, at int")
    repeated = anchors.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix")
    marks = anchors.join(repeated, "prefix").groupBy("doc_id").agg(F.collect_list("at").alias("anchors"))
    # Both uses read one shuffle of the texts.
    marked = texts.join(materialize(marks), "doc_id", "left")
    windows = marked.mapInPandas(_windows, "prefix long, window long, doc_id long")
    holders = windows.groupBy("prefix", "window").agg(F.min("doc_id").alias("doc_id"))
    firsts = holders.groupBy("doc_id").agg(F.collect_list("window").alias("firsts"))
    kept = marked.join(firsts, "doc_id", "left").mapInPandas(_remove, "doc_id long, n_words long, n_removed long, kept string")
    return clear_ids(kept)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document are repeats, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
