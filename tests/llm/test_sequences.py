"""Harmonic packing, ranked retrieval and conversation prefixes against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cabflow.llm import harmonic, prefixes, retrieval

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TURN_DDL = "conv_id long, turn long, role string, text string, depth string"


@pytest.mark.parametrize("last", [False, True])
@pytest.mark.parametrize("seed", range(6))
def test_sequences_are_full_and_cover_every_token(seed, last):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, [3, 40, 70, 200, 1000, 64][seed], [0, 1, 30, 500, 40, 64][seed])
    rows = harmonic.fill_sequences(lengths, 64, last)
    placed = [set() for _ in lengths]
    fill = Counter()
    for document, start, n, sequence, offset in sorted(rows.tolist(), key=lambda r: (r[3], r[4])):
        assert n > 0 and fill[sequence] == offset
        fill[sequence] += n
        assert placed[document].isdisjoint(range(start, start + n))
        placed[document] |= set(range(start, start + n))
    assert all(own == set(range(len(own))) for own in placed)
    left = int(lengths.sum()) - sum(map(len, placed))
    assert left == (0 if last else lengths.sum() % 64) and sorted(fill) == list(range(len(fill)))
    assert all(n == 64 or (last and n.bit_count() == 1) for n in fill.values())


def test_harmonic_pieces_hold_the_tokenizers_ids(spark, sf001, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("cabflow.llm.packing.batches_of_chars.__defaults__", (20_000,))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    odd = spark.createDataFrame([(None, "x"), (7, None), (7, ""), ((1 << 60) + 1, "long " * 9000)], "doc_id long, text string")
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").repartition(3)
    for documents, length in ((table, 256), (odd.withColumn("length", odd.text), 2048)):
        placed = harmonic.pack_harmonic(documents, TOKENIZER, length).collect()
        expected = Counter()
        for doc_id, text in documents.select("doc_id", "text").collect():
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
            own = [r for r in placed if r.doc_id == doc_id and r.doc_tokens == len(ids)]
            assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
            expected[doc_id] += len(ids)
        fill, total = {}, Counter()
        for r in sorted(placed, key=lambda r: r.offset):
            assert fill.get(r.sequence_id, 0) == r.offset
            fill[r.sequence_id] = r.offset + r.length
            total[r.doc_id] += r.length
        assert total == expected and all(n == length or n.bit_count() == 1 for n in fill.values())
    assert harmonic.pack_harmonic(odd.limit(0), TOKENIZER).count() == 0


def _ranking(documents, items, most=10):
    """The scores as they are defined, over (id, text) pairs."""
    words = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for _, t in documents]
    holding = Counter(term for own in words for term in set(own))
    n, total = sum(map(bool, words)), sum(map(len, words))
    found = set()
    for item_id, text in items:
        asked = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        scores = []
        for (doc_id, _), own in zip(documents, words):
            count = Counter(own)
            m = 100 - 75 + 75 * len(own) * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                for t in asked if count[t]
            )
            scores.append((-score, doc_id))
        found |= {(item_id, k + 1, d, -s) for k, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:most])}
    return found


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    """Given texts and odd ones, in several lots."""
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    odd = [None, "", "...", "ÉTÉ été Été", "The-the_THE 42", "the " * 5000, "zebra", "zebra", "zebra horse"]
    return rows + [(100_000 + i, text) for i, text in enumerate(odd)]


def test_ranking_equals_scoring_everything(spark, sf001, corpus, monkeypatch):
    monkeypatch.setattr(retrieval, "QUERIES_AT_ONCE", 15)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    items += [(900, None), (901, "zebra horse zebra"), (902, "Été 42 the"), (903, "unknown")]
    documents = spark.createDataFrame(corpus, "doc_id long, text string").repartition(4)
    got = retrieval.rank_documents(documents.withColumn("rank", documents.text), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == _ranking(corpus, items)
    assert retrieval.rank_documents(documents, spark.createDataFrame(items[:3], "item_id long, text string").limit(0)).count() == 0
    assert retrieval.rank_documents(documents.limit(0), spark.createDataFrame(items[:3], "item_id long, text string")).count() == 0


def test_accumulators_stop_without_losing_a_document():
    rng = np.random.default_rng(1)
    for _ in range(50):
        most = int(rng.integers(1, 6))
        lists = [np.sort(rng.choice(60, rng.integers(1, 60), replace=False)) for _ in range(8)]
        gains = [rng.integers(1, 9, len(x)) for x in lists]
        start = np.cumsum([0, *map(len, lists)])
        lot = retrieval.Postings(np.arange(60) * 3, start, np.concatenate(lists), np.concatenate(gains), np.array([g.max() for g in gains]))
        order = np.argsort([len(x) for x in lists], kind="stable")
        query = retrieval.Query(1, order, rng.integers(0, 50, 8))
        score = np.zeros(60, np.int64)
        for term, weight in zip(query.terms, query.weights):
            score[lists[term]] += weight * gains[term]
        expected = [(3 * i, int(score[i])) for i in np.lexsort((np.arange(60), -score))[:most] if score[i]]
        assert list(zip(*map(np.ndarray.tolist, retrieval.rank_lot(query, lot, most)))) == expected


def _prefix_rows(turns):
    """All nodes by their definition, over (conv_id, turn, role, text) rows."""
    own = {}
    for conv_id, turn, role, text in turns:
        own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(r, t) for _, _, r, t in sorted(rows)] for c, rows in own.items()}
    rebuilt = {}
    for c, rows in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(own.get(c - c % 20, [])[:h] + rows[h:])
    members = {(): set(rebuilt)} if rebuilt else {}
    for c, path in rebuilt.items():
        for d in range(1, len(path) + 1):
            members.setdefault(path[:d], set()).add(c)
    result = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        parents = {x[:-1] for x in below if x}
        ends = ",".join(map(str, sorted(c for c in convs if len(rebuilt[c]) == len(node))))
        result.append(
            (
                min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below),
                sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return result


@pytest.mark.parametrize("most", [1, 3, 20_000])
def test_prefixes_equal_their_definition(spark, most, monkeypatch):
    monkeypatch.setattr(prefixes, "ENDS_PER_PART", 3)
    # Made-up chat turns: few texts, so that many conversations share their start.
    rng = random.Random(2)
    turns = [
        (c, t, rng.choice(["user", "user", None]), rng.choice(["hi", "hi there", "so  so", "", None]))
        for c in range(3, 90) for t in rng.sample([None, 0, 1, 2, 3, 4, 5], rng.randint(1, 6))
    ]
    turns += [(c, t, "user", "same old words") for c in range(100, 140) for t in range(3)]
    turns += [(200, 0, "a", "b"), (200, 0, "a", "a"), (200, 0, "a", "a"), (-1, 0, "x", "y"), (1 << 60, 0, "x", "y")]
    turns += [(201, i, "user", f"turn {i}") for i in range(300)]
    rng.shuffle(turns)
    frame = spark.createDataFrame([(*t, "clash") for t in [*turns, (None, 1, "a", "b")]], TURN_DDL).repartition(4)
    got = [tuple(r) for r in prefixes.prefix_trie(frame, most).collect()]
    assert sorted(got, key=str) == sorted(_prefix_rows(turns), key=str)


def test_conversations_without_turns_and_empty_tables(spark):
    # Conversation 1 takes its first turns from conversation 0, which doesn't exist.
    turns = [(1, 0, "user", "made-up")]
    frame = spark.createDataFrame([(*t, "") for t in turns], TURN_DDL)
    assert [tuple(r) for r in prefixes.prefix_trie(frame).collect()] == _prefix_rows(turns)
    assert prefixes.prefix_trie(frame.limit(0)).count() == 0


def test_trie_paths_lead_back_to_the_root():
    rng = np.random.default_rng(4)
    lengths = rng.integers(0, 7, 400)
    codes = np.where(rng.random(lengths.sum()) < 0.5, rng.integers(0, 4, lengths.sum()), rng.integers(0, 900, lengths.sum()))
    trie, levels = prefixes.pack_trie(codes, lengths)
    at, nodes = 0, {}
    for path, n in enumerate(lengths):
        state, own = 0, tuple(codes[at : at + n])
        for depth in range(n):
            child = trie.base[state] + codes[at + depth]
            assert trie.check[child] == state and levels[depth + 1][path] == child
            assert nodes.setdefault(child, own[: depth + 1]) == own[: depth + 1]
            state = child
        at += n
