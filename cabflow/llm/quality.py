"""Score text quality with a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over the bytes of each chunk, each filter's strongest answer in the chunk
is kept, and the answers, averaged over chunks, are combined into a probability.
A filter can answer to a pattern of junk or to one of ordinary prose, so a chunk
that repeats one word stands out by the answers it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.ids import clear_ids, fill_ids
from cabflow.llm.samples import held_out
from cabflow.llm.words import utf8

LABELLED_TEXTS = 1500
ACCEPTED = 0.3
WIDTH, DEPTH, FILTERS = 5, 8, 24
CHUNK, STEP = 512, 384
CHUNKS_AT_ONCE = 256
EPOCHS, BATCH, RATE = 6, 16, 0.01


class Network(NamedTuple):
    embedding: np.ndarray  # a vector for each byte
    filters: np.ndarray  # by place in the window, embedding and filter
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def chunk_starts(n: int) -> range:
    """Starts of chunks that overlap and together cover ``n`` bytes."""
    return range(0, max(1, n - (CHUNK - STEP)), STEP)


def _strongest(text: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk and filter the strongest answer and the byte where its window starts.

    ``tables`` holds what each byte adds at each place of a filter's window.
    """
    text = np.concatenate([text, np.zeros(max(0, WIDTH - len(text)), np.uint8)])
    values, places = [], []
    starts = chunk_starts(len(text))
    for first in range(0, len(starts), CHUNKS_AT_ONCE):
        group = starts[first : first + CHUNKS_AT_ONCE]
        part = text[group[0] : group[-1] + CHUNK]
        windows = len(part) - WIDTH + 1
        answers = tables[0][part[:windows]]
        for k in range(1, WIDTH):
            answers += tables[k][part[k : k + windows]]
        for start in group:
            own = answers[start - group[0] : start - group[0] + CHUNK - WIDTH + 1]
            at = own.argmax(axis=0)
            values.append(own[at, np.arange(own.shape[1])])
            places.append(at + start)
    return np.array(values), np.array(places)


def _tables(net: Network) -> np.ndarray:
    return np.einsum("be,kef->kbf", net.embedding, net.filters).astype(np.float32)


def score_text(net: Network, tables: np.ndarray, text: bytes) -> float:
    """Probability that the text is good."""
    values, _ = _strongest(np.frombuffer(text, np.uint8), tables)
    pooled = np.maximum(values + net.shift, 0).mean(axis=0)
    return float(1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias[0], -30, 30))))


def train(texts: list[bytes], labels: list[int], seed: int = 7) -> Network:
    """Fit the network by gradient descent; only strongest answers pass gradients on."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.5, (256, DEPTH)), rng.normal(0, 0.5, (WIDTH, DEPTH, FILTERS)),
        np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS), np.zeros(1),
    )
    mean, square, step = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // BATCH)) if len(order) else []:
            tables, on_tables = _tables(net), np.zeros((WIDTH, 256, FILTERS))
            grads = [np.zeros_like(p) for p in net]
            for i in batch:
                text = np.frombuffer(texts[i].ljust(WIDTH, b"\0"), np.uint8)
                values, places = _strongest(text, tables)
                active = np.maximum(values + net.shift, 0)
                pooled = active.mean(axis=0)
                error = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias[0], -30, 30))) - labels[i]
                on_values = np.where(active > 0, error * net.weights / len(values), 0)
                grads[2] += on_values.sum(axis=0)
                grads[3] += error * pooled
                grads[4] += error
                columns = np.broadcast_to(np.arange(FILTERS), places.shape)
                for k in range(WIDTH):
                    np.add.at(on_tables[k], (text[places + k], columns), on_values)
            grads[0] += np.einsum("kbf,kef->be", on_tables, net.filters)
            grads[1] += np.einsum("be,kbf->kef", net.embedding, on_tables)
            step += 1
            for p, g, m, s in zip(net, grads, mean, square):
                g /= len(batch)
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> Network:
    """Train on at most ``most`` labelled texts that aren't held out, chosen by a hash of the id.

    Without any, every text scores 0.5.
    """
    usable = labels.where(~held_out(F.col("doc_id"), 5, 0) & F.col("quality").isNotNull())
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = F.broadcast(chosen.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label")))
    rows = documents.join(chosen, F.col("doc_id") == F.col("_id")).select("doc_id", utf8(F.col("text")), "_label").collect()
    rows.sort(key=lambda row: row[0])
    net = train([bytes(row[1]) for row in rows], [int(row[2]) for row in rows])
    return net if rows else net._replace(weights=np.zeros(FILTERS))


def score_documents(documents: DataFrame, net: Network) -> DataFrame:
    """``doc_id`` and ``score`` of each whole text; NULL counts as an empty text.

    Texts of any length are read whole. Rows are scored one by one, so repeated
    rows get equal scores. Other columns are ignored. An empty table gives an
    empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = _tables(shared.value)
        for frame in frames:
            scores = [score_text(shared.value, tables, text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores})

    texts = fill_ids(documents.select("doc_id", utf8(F.col("text")).alias("text")))
    return clear_ids(texts.mapInPandas(score, "doc_id long, score double"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document and whether it is accepted."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    net = learn_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(documents, net).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
