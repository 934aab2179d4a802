"""Classes of similar fingerprints against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from cabflow.llm import fingerprints, lookalikes


def _classes(rows, threshold):
    """The classes by their definition, over (id, text) pairs with distinct ids."""
    sets = {i: fingerprints.spots(text or "") for i, text in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and len(sets[a]) and len(sets[b]) and root[a] != root[b] and fingerprints.likeness(sets[a], sets[b]) >= threshold:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.fixture(scope="module")
def rows(spark, sf001):
    """Given texts, edited ones at every distance, and a large group around one text."""
    rng = random.Random(5)
    given = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect() if r.text][:100]
    texts = [*given, None, "", "...", "the", "the of and", "zebra", "zebra"]
    for share in (0.02, 0.05, 0.1, 0.2, 0.3, 0.5):
        texts += [" ".join(w if rng.random() > share else f"w{rng.random()}" for w in text.split()) for text in given[:15]]
    texts += given[:5]
    centre = given[20].split()
    for _ in range(60):
        changed = centre.copy()
        for i in rng.sample(range(len(centre)), max(1, len(centre) // rng.choice([15, 25, 60]))):
            changed[i] = f"v{rng.random()}"
        texts.append(" ".join(changed))
    ids = rng.sample(range(-1000, 10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_classes_equal_comparing_all_pairs(spark, rows, threshold):
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, class_id string").repartition(4)
    got = lookalikes.similar_documents(table, threshold).collect()
    expected = _classes(rows, threshold)
    assert len(got) == len(rows) and dict(map(tuple, got)) == expected
    assert len(set(expected.values())) < len(expected) - 5


def test_shared_and_missing_ids_and_empty_tables(spark):
    text = "the cat sat on the mat and a dog ran to the old house by the river"
    table = spark.createDataFrame([(None, text), (None, text), (7, text), (7, text), (7, "of other words"), (9, "of other words"), (3, text)], "doc_id long, text string")
    got = sorted(map(tuple, lookalikes.similar_documents(table).collect()), key=str)
    assert got == sorted([(None, None)] * 2 + [(7, 3)] * 3 + [(9, 3), (3, 3)], key=str)
    assert lookalikes.similar_documents(table.limit(0)).count() == 0


def test_spots_are_not_broadcast(spark, scratch):
    """Texts of made-up words, two of each, whose spots take more than a broadcast may."""
    words = "transform(sequence(1, 4000), i -> pmod(hash(id div 2, i), 1000))"
    spark.range(600).selectExpr("id AS doc_id", f"concat_ws(' ', {words}, id) AS text").write.parquet(f"{scratch}/texts")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "32m")
    try:
        got = lookalikes.similar_documents(spark.read.parquet(f"{scratch}/texts")).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted(map(tuple, got)) == [(i, i - i % 2) for i in range(600)]
