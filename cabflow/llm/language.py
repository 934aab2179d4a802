"""Identify a text's language by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes deep, holds how
often each byte followed each context in sample texts. A text's code length
under a language is the number of bits that arithmetic coding would need with
these counts: a byte seen after the longest known context costs its share there;
another costs an escape, then its price after the next shorter context. The
language that codes a text in the fewest bits is the prediction.

Counts are frozen after training, so a byte's price depends only on the context
node and the byte. All prices go into one table, and scoring a text is a lookup
for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.ids import clear_ids, fill_ids
from cabflow.llm.samples import first_by_hash, held_out
from cabflow.llm.words import utf8

TEXTS_PER_LANGUAGE = 300
MOST_LANGUAGES = 200
LEAST_CONTEXT = 3
TELLING_CHARS = 200
CHUNK = 1 << 20
UNDETERMINED = "und"
HAS_LETTER = r"text RLIKE r'\p{L}'"


class ContextTrees(NamedTuple):
    languages: list[str]
    symbol: np.ndarray  # small number of each byte; 0: never seen in training
    node: np.ndarray  # deepest known context node for three symbols
    bits: np.ndarray  # price by node and symbol, one column per language


def _symbols(text: bytes, symbol: np.ndarray) -> np.ndarray:
    """The text's symbols after three of number 0, so that each byte has a context."""
    return np.concatenate([np.zeros(3, np.int64), symbol[np.frombuffer(text, np.uint8)]])


def train_trees(texts: dict[str, list[bytes]]) -> ContextTrees:
    """Count contexts in the texts of each language and price every byte after each."""
    languages = sorted(texts)
    seen = np.unique(np.frombuffer(b"".join(x for own in texts.values() for x in own), np.uint8))
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    codes, weights = [], []
    for language in languages:
        grams = [np.zeros(0, np.int64)]
        for text in texts[language]:
            s = _symbols(text, symbol)
            grams.append(((s[:-3] * size + s[1:-2]) * size + s[2:-1]) * size + s[3:])
        code, count = np.unique(np.concatenate(grams), return_counts=True)
        codes.append(code)
        weights.append(count)
    node = np.zeros(size**3, np.int32)
    bits = np.full((1, size, len(languages)), 8.0, np.float32)  # before any count: one of 256 bytes
    for depth in range(4):
        contexts = [code // size % size**depth for code in codes]
        total = sum(np.bincount(c, w, size**depth) for c, w in zip(contexts, weights)) if codes else np.zeros(1)
        known = np.flatnonzero(total >= LEAST_CONTEXT) if depth else np.zeros(1, np.int64)
        place = np.full(size**depth, -1)
        place[known] = np.arange(len(known))
        # A node's parent is the node of its context without the first byte.
        parent = node[known % size ** max(depth - 1, 0)] if depth else np.zeros(1, np.int64)
        own = np.zeros((len(known), size, len(languages)), np.float32)
        for k, (context, code, weight) in enumerate(zip(contexts, codes, weights)):
            held = place[context] >= 0
            np.add.at(own[:, :, k], (place[context[held]], code[held] % size), weight[held])
        distinct, sum_ = (own > 0).sum(axis=1, keepdims=True), own.sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(sum_ > 0, -np.log2(distinct / (sum_ + distinct)), 0)
            price = np.where(own > 0, -np.log2(own / (sum_ + distinct)), escape + bits[parent])
        if depth == 0:
            bits = price.astype(np.float32)
        else:
            node_of = np.arange(size**3).reshape(-1, size**depth)
            node.reshape(node_of.shape)[:, known] = len(bits) + np.arange(len(known))
            bits = np.concatenate([bits, price.astype(np.float32)])
    return ContextTrees(languages, symbol, node, bits.reshape(-1, max(1, len(languages))))


def code_lengths(trees: ContextTrees, text: bytes) -> np.ndarray:
    """Bits that the whole text takes under each language."""
    size = round(len(trees.node) ** (1 / 3))
    s = _symbols(text, trees.symbol)
    total = np.zeros(len(trees.languages))
    for start in range(0, len(text), CHUNK):
        part = s[start : start + CHUNK + 3]
        node = trees.node[(part[:-3] * size + part[1:-2]) * size + part[2:-1]].astype(np.int64)
        total += trees.bits[node * size + part[3:]].sum(axis=0, dtype=np.float64)
    return total


def predict(trees: ContextTrees, text: bytes) -> tuple[str, float]:
    """The language that codes a text in the fewest bits, and its probability."""
    bits = code_lengths(trees, text)
    return trees.languages[int(bits.argmin())], float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())


def sample_texts(documents: DataFrame, usable: Column, most: int = TEXTS_PER_LANGUAGE) -> dict[str, list[bytes]]:
    """At most ``most`` texts of each language among the usable rows, chosen by a hash of the id.

    Only the ``MOST_LANGUAGES`` most frequent values of ``lang`` are learned.
    """
    labelled = documents.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    labelled = labelled.where(F.col("lang").isin([row.lang for row in frequent.collect()]))
    chosen = F.broadcast(first_by_hash(labelled, "lang", most).select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")))
    texts: dict[str, list[bytes]] = {}
    for lang, text in documents.join(chosen, F.col("doc_id") == F.col("_id")).select("_lang", utf8(F.col("text"))).collect():
        texts.setdefault(lang, []).append(bytes(text))
    return texts


def identify(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each document, judged on its whole text.

    The score is the probability of the language if all were equally likely
    before. Texts that are NULL or have no letter are ``und`` with score 0, as
    are all texts if the trees know no language. Rows are judged one by one, so
    repeated rows get equal answers. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = shared.value
        for frame in frames:
            found = [(UNDETERMINED, 0.0) if text is None or not trees.languages else predict(trees, text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    text = F.expr(f"CASE WHEN {HAS_LETTER} THEN CAST(text AS BINARY) END").alias("text")
    return clear_ids(fill_ids(documents.select("doc_id", text)).mapInPandas(score, "doc_id long, lang_pred string, score double"))


def learn_languages(documents: DataFrame) -> ContextTrees:
    """Trees for every language named in ``lang``, from documents that aren't held out."""
    return train_trees(sample_texts(documents, ~held_out(F.col("doc_id"), 3, 1)))


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose text has a language, with that language in ``lang``.

    The text decides, whatever ``lang`` said before. Two kinds of documents keep the
    language they came with: those of fewer than ``TELLING_CHARS`` characters, which
    say too little, and those in a language that wasn't learned. Texts that are NULL or
    have no letter are dropped. If no document names a language to learn, none can
    be judged and all stay. An empty table gives an empty result.
    """
    trees = learn_languages(documents)
    if not trees.languages:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def predicted(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else predict(shared.value, text)[0] for text in texts], dtype=object)

    telling = F.col("lang").isNull() | (F.col("lang").isin(trees.languages) & (F.length("text") >= TELLING_CHARS))
    found = predicted(F.when(telling, F.col("text").cast("binary")))
    return documents.where(HAS_LETTER).withColumn("lang", F.coalesce(found, "lang"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    predicted = identify(documents, learn_languages(documents))
    return predicted.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "lang_pred", "score")
