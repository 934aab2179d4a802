"""The corpus pipeline, stage by stage, over made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = {
    "en": "the house of every old town has a door and that is why people with keys were here".split(),
    "de": "das alte haus in der stadt hat eine tür und darum sind die leute mit schlüsseln nicht hier".split(),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    rows = []
    for i in range(120):
        lang = ["en", "de"][i % 2]
        text = " ".join(rng.choice(WORDS[lang]) for _ in range(60)) + f" {i}"
        rows.append((i, text, None if i % 10 == 9 else lang, ["web", "books"][i % 3 == 0], len(text)))
    rows += [(200 + i, rows[i][1], "en", "web", 1) for i in range(10)]
    rows += [(300 + i, rows[i][1] + " more", "en", "web", 1) for i in range(10)]
    rows += [(400, None, "en", "web", 0), (401, "12 34 !", "en", "web", 7), (402, "", None, None, 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == given.columns
        kept[name] = docs = spark.createDataFrame(docs.collect(), given.schema)
    ids = {name: sorted(r.doc_id for r in frame.collect()) for name, frame in kept.items()}
    assert ids["language_id"] == [*range(120), *range(200, 210), *range(300, 310)]
    # Every tenth document had no language; the scores say which one it is.
    found = {r.doc_id: r.lang for r in kept["language_id"].collect() if r.doc_id < 120}
    assert found == {i: ["en", "de"][i % 2] for i in range(120)}
    assert ids["exact_dedup"] == [*range(10, 120), *range(200, 210), *range(300, 310)]
    assert ids["near_dedup"] == [*range(10, 120), *range(200, 210)]
    assert set(ids["source_mix"]) <= set(ids["near_dedup"]) and len(ids["source_mix"]) > len(ids["near_dedup"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert sorted(r.doc_id for r in packed if r.piece == 0) == ids["source_mix"]


def test_run_gives_the_last_stage(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} <= {*range(10, 120), *range(200, 210)} and packed.count() > 120


def test_sequences_hold_one_language(spark, folder):
    """Documents 201 to 209 with odd ids are German, though their ``lang`` says English."""
    languages = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        languages.setdefault(r.sequence_id, set()).add((r.lang, ["en", "de"][r.doc_id % 2]))
    assert set(map(frozenset, languages.values())) == {frozenset([("en", "en")]), frozenset([("de", "de")])}
