"""Turn a table of documents into packed training sequences.

Documents without a language go first, then exact copies, then near copies; the
rest is mixed to the sources' target weights and packed. The language found in the
first stage decides which documents may share a sequence in the last. Each stage takes the
documents that the stage before it kept. All stages but the last return the
columns of the documents, so a caller can store and reread their output.

NULL texts go in the first stage; texts of any length are taken whole. Repeated rows
are copies, of which one stays. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabflow.llm.exact import drop_exact_duplicates
from cabflow.llm.language import keep_identified
from cabflow.llm.mixing import take_mix
from cabflow.llm.near import drop_near_duplicates
from cabflow.llm.packing import pack_documents
from cabflow.sources.workspace import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is missing or has no letter, and name the language of the others by their text."""
    return keep_identified(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each piece of a document its place in a sequence of 2,048 tokens, all in one language."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), apart="lang")


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each checkpointed before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
