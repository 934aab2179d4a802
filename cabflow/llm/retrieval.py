"""Rank documents for text queries, term at a time, with few accumulators.

1. Documents are read once. Of each lot of documents, the terms that queries ask
   for are kept as posting lists: which documents of the lot hold a term, and how
   often. Lengths and document counts are added up over the whole corpus.
2. Each lot then ranks its documents for each query, rarest term first. A
   document gets an accumulator when one of its terms comes up. Once all terms
   still to come can't lift a new document to the k-th best partial score, no more
   accumulators are made, and those there are go on to their exact scores.
3. A task keeps the best documents of its lots so far, whose scores spare later
   lots most accumulators. The best of all tasks are merged at the end.

Terms are runs of letters A-Z, digits and characters beyond ASCII, with A-Z in
lower case, and are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.ids import clear_ids, fill_ids
from cabflow.llm.words import utf8, word_hashes
from cabflow.sources.workspace import materialize

MOST_RANKED = 10
QUERIES_AT_ONCE = 5_000
SHARES = 64

# Letters in lower case, other ASCII characters but digits as spaces; bytes beyond ASCII stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


class Query(NamedTuple):
    item_id: int
    terms: np.ndarray  # places in the vocabulary, rarest first
    weights: np.ndarray  # of each term, times its occurrences in the query


class Postings(NamedTuple):
    doc_ids: np.ndarray
    start: np.ndarray  # by term: where its documents start
    documents: np.ndarray  # places in doc_ids, grouped by term
    gains: np.ndarray  # what a weight of 1 adds to the document's score
    most: np.ndarray  # by term: the greatest gain


def terms(text: bytes) -> np.ndarray:
    """A hash for each term of a text, in text order."""
    return word_hashes(text.translate(_FOLD))


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def collect_postings(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row per lot of documents: its size, and its posting lists for the vocabulary.

    ``held`` has the vocabulary's terms that the lot holds and ``holding`` how
    many documents each. ``documents`` and ``counts`` belong to the terms in turn.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for frame in frames:
            lengths, found, counts = [], [], []
            for text in frame["text"]:
                own = terms(text)
                at = np.searchsorted(known, own)
                at[at == len(known)] = 0
                place, count = np.unique(at[known[at] == own] if len(known) else at[:0], return_counts=True)
                lengths.append(len(own))
                found.append(place)
                counts.append(count)
            if not lengths:
                continue
            document = np.repeat(np.arange(len(found), dtype=np.uint32), [len(x) for x in found])
            place = np.concatenate(found)
            order = np.argsort(place, kind="stable")
            held, holding = np.unique(place, return_counts=True)
            lengths = np.array(lengths, np.int64)
            yield pd.DataFrame(
                {
                    "n_documents": [int((lengths > 0).sum())],
                    "n_terms": [int(lengths.sum())],
                    "doc_ids": [frame["doc_id"].to_numpy(np.int64).tobytes()],
                    "lengths": [lengths.tobytes()],
                    "held": [held.astype(np.int32)],
                    "holding": [holding.astype(np.int64)],
                    "documents": [document[order].tobytes()],
                    "counts": [np.concatenate(counts)[order].astype(np.uint32).tobytes()],
                }
            )

    schema = (
        "n_documents long, n_terms long, doc_ids binary, lengths binary, held array<int>, holding array<long>, "
        "documents binary, counts binary"
    )
    return texts.mapInPandas(collect, schema)


def read_postings(row, documents: int, total: int, size: int) -> Postings:
    """The posting lists of a lot, given the corpus's documents and terms and the vocabulary's size."""
    lengths = np.frombuffer(row.lengths, np.int64)
    document = np.frombuffer(row.documents, np.uint32).astype(np.int64)
    count = np.frombuffer(row.counts, np.uint32).astype(np.int64)
    norm = 100 - 75 + 75 * lengths * documents // max(total, 1)
    gains = 1_000_000_000 * count // (1000 * count + 8 * norm[document])
    start = np.zeros(size + 1, np.int64)
    start[np.asarray(row.held, np.int64) + 1] = row.holding
    most = np.zeros(size, np.int64)
    start = np.cumsum(start)
    if len(gains):
        most[row.held] = np.maximum.reduceat(gains, start[row.held])
    return Postings(np.frombuffer(row.doc_ids, np.int64), start, document, gains, most)


def rank_lot(query: Query, lot: Postings, most: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The best documents of a lot for a query and their scores, all above 0.

    ``least`` is a score that ``most`` documents elsewhere have reached. Documents
    below it may be missing.
    """
    score = np.zeros(len(lot.doc_ids), np.int64)
    present = lot.most[query.terms] > 0
    chosen, weights = query.terms[present], query.weights[present]
    # What all terms from each one on can add to a document.
    bounds = np.append(np.cumsum((weights * lot.most[chosen])[::-1])[::-1], 0)
    live, creating = np.zeros(0, np.int64), True
    for i, (term, weight) in enumerate(zip(chosen, weights)):
        if creating and i:
            partial = score[score > 0]
            reached = np.partition(partial, -most)[-most] if len(partial) >= most else 0
            # An equal score may still win by its id.
            if bounds[i] < max(reached, least):
                creating, live = False, score > 0
        own = slice(lot.start[term], lot.start[term + 1])
        document, gain = lot.documents[own], lot.gains[own]
        if not creating:
            document, gain = document[live[document]], gain[live[document]]
        score[document] += weight * gain
    found = np.flatnonzero(score >= max(least, 1))
    best = found[np.lexsort((lot.doc_ids[found], -score[found]))[:most]]
    return lot.doc_ids[best], score[best]


def _rank_all(postings: DataFrame, queries: list[Query], documents: int, total: int, size: int, most: int) -> DataFrame:
    """The best documents of each task for each query."""
    shared = postings.sparkSession.sparkContext.broadcast(queries)

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        best = [(none, none) for _ in shared.value]
        for frame in frames:
            for row in frame.itertuples(index=False):
                lot = read_postings(row, documents, total, size)
                for i, query in enumerate(shared.value):
                    doc_ids, scores = best[i]
                    found = rank_lot(query, lot, most, int(scores[-1]) if len(scores) == most else 0)
                    doc_ids, scores = np.append(doc_ids, found[0]), np.append(scores, found[1])
                    order = np.lexsort((doc_ids, -scores))[:most]
                    best[i] = doc_ids[order], scores[order]
        for query, (doc_ids, scores) in zip(shared.value, best):
            yield pd.DataFrame({"item_id": query.item_id, "doc_id": doc_ids, "score": scores})

    return postings.mapInPandas(rank, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, most: int = MOST_RANKED) -> DataFrame:
    """The ``most`` best documents for the text of each item.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Documents
    without any term of the item aren't ranked, nor are those whose terms are so
    common that they have no weight. Equal scores are ordered by ``doc_id``.

    Texts are read whole. NULL and empty texts have no terms, in documents and
    items alike. Repeated rows are separate documents, so each takes a rank. Rows
    without an id come first among equal scores. Items that share an id are one
    query with the terms of all. Other columns are ignored. Empty tables
    give an empty result. Items are taken ``QUERIES_AT_ONCE`` at a time.
    """
    texts = fill_ids(documents.select("doc_id", utf8(F.col("text")).alias("text")))
    asked = fill_ids(items.select("item_id", utf8(F.col("text")).alias("text")), "item_id")
    lots = asked.select("item_id").distinct().count() // QUERIES_AT_ONCE + 1
    ranked = [_rank_lot_of_items(texts, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(lots)) == i), most) for i in range(lots)]
    result = ranked[0]
    for part in ranked[1:]:
        result = result.unionByName(part)
    return clear_ids(clear_ids(result), "item_id")


def _rank_lot_of_items(texts: DataFrame, items: DataFrame, most: int) -> DataFrame:
    asked: dict[int, list[np.ndarray]] = {}
    for item_id, text in items.collect():
        asked.setdefault(item_id, []).append(terms(bytes(text)))
    joined = {item_id: np.concatenate(parts) for item_id, parts in sorted(asked.items())}
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *joined.values()]))

    postings = materialize(collect_postings(texts, vocabulary))
    corpus, total = postings.agg(F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    pairs = postings.select(F.explode(F.arrays_zip("held", "holding")).alias("x")).groupBy("x.held").agg(F.sum("x.holding"))
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in pairs.collect():  # one row for each term of the queries at most
        holding[term] = count

    queries = []
    for item_id, own in joined.items():
        place, repeats = np.unique(np.searchsorted(vocabulary, own), return_counts=True)
        order = np.argsort(holding[place], kind="stable")
        weights = np.array([term_weight(corpus, int(n)) for n in holding[place]], np.int64) * repeats
        queries.append(Query(item_id, place[order], weights[order]))

    best = _rank_all(postings, queries, corpus, total, len(vocabulary), most).withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    for keys in (["item_id", "share"], ["item_id"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", place).where(F.col("rank") <= most)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(*(spark.read.parquet(f"{sf_dir}/{table}.parquet") for table in ("documents", "benchmark")))
