"""Duplicates, repeated passages and source mixing against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import pytest

from cabflow.llm import near
from cabflow.llm.components import connected_components
from cabflow.llm.exact import drop_exact_duplicates, exact_duplicates
from cabflow.llm.mixing import document_sizes, mix_sources, take_mix
from cabflow.llm.near import drop_near_duplicates, least_agreement, near_duplicates
from cabflow.llm.substrings import remove_repeats

DDL = "doc_id long, text string, source string, digest string, copies int, block long"


def _words(rng, n):
    return [rng.choice("abcdefgh") * rng.randint(1, 9) + str(rng.randint(0, 99)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain ones, copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    base = [_words(rng, rng.randint(30, 120)) for _ in range(30)]
    out = [" ".join(x) for x in base]
    out += [out[0]] * 5 + [out[1]]
    for i in range(12):
        changed = list(base[i % 4])
        changed[rng.randrange(len(changed))] = "changed"
        out.append("\t".join(changed))
    out += [" ".join(_words(rng, 10) + base[7][3:28] + _words(rng, 5)) for _ in range(4)]
    return [*out, None, "", "", " \n ", "one", "one", "a a a a a a a " * 9, "long " * 30_000, "ünï 語 😀"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(3 * i - 7, t, [None, "s1", "s2", "s3"][i % 4], "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DDL).repartition(5)


def test_exact_duplicates(documents, texts):
    got = {r.doc_id: r for r in exact_duplicates(documents).collect()}
    plain = [t or "" for t in texts]
    assert len(got) == len(texts)
    for i, text in enumerate(plain):
        same = [3 * j - 7 for j, t in enumerate(plain) if t == text]
        row = got[3 * i - 7]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert drop_exact_duplicates(documents.unionByName(documents)).count() == len(set(plain))


def _grams(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("small, block", [(400, 400), (1, 400), (1, 3)])
def test_near_duplicates_have_every_link(documents, texts, monkeypatch, small, block):
    monkeypatch.setattr(near, "SMALL", small)
    monkeypatch.setattr(near, "TEXTS_PER_BLOCK", block)
    sets = [_grams(t) for t in texts]
    group = list(range(len(texts)))
    links = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if a and b and len(a & b) / len(a | b) >= 0.8:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
                links[i] |= {frozenset(b)} - {frozenset(a)}
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates(documents).collect()}
    assert got == {3 * i - 7: (3 * group[i] - 7, len(links[i])) for i in range(len(texts))}
    assert drop_near_duplicates(documents).count() == len(set(group))


def test_links_in_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(near, "SMALL", 50)
    monkeypatch.setattr(near, "TEXTS_PER_BLOCK", 70)
    # Made-up variants of one text with 0 to 12 words changed, some in the same places.
    rng = random.Random(8)
    base, rows = _words(rng, 150), []
    for i in range(200):
        words = list(base)
        for k in rng.sample(range(150), rng.randint(0, 4)) + rng.choice([[], list(range(20, 28))]):
            words[k] = f"new{k}-{rng.randint(0, 1)}"
        rows.append((i, " ".join(words)))
    sets = [_grams(text) for _, text in rows]
    links = [len({frozenset(b) for b in sets if len(a & b) / len(a | b) >= 0.8} - {frozenset(a)}) for a in sets]
    got = {r.doc_id: r.links for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(links)) and 50 < max(links) < 199


def test_pruning_keeps_pairs_that_may_still_reach_the_threshold():
    needed = least_agreement(0.8)
    assert list(needed) == sorted(needed) and all(0 < m < 0.8 * 24 * (k + 1) for k, m in enumerate(needed))


def test_components_of_paths_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(102, 101), (101, 103), (103, 102), (200, 200)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(102, 101), (103, 101)}


def test_repeated_passages_go_word_by_word(documents, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[3 * i - 7] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(documents).collect()} == expected


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 90)) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix_sources(sizes).collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    total, targets = sum(r[2] for r in rows), {}
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sum(s for _, x, s in rows if x == source)}
        targets[source] = own[0].target
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2
        assert own[0].target <= 2 * own[0].source_size and max(r.copies for r in own) <= 2
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6
    assert sorted(got, key=lambda r: r.doc_id) == sorted(mix_sources(sizes.repartition(7)).collect(), key=lambda r: r.doc_id)


def _targets(sizes, weights=(5, 2, 1), share=1.5):
    """Targets by handing out what is left until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in full else level * weight[s] for s in order}
        full |= over


def test_given_sources_end_near_their_targets(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    got = mix_sources(document_sizes(documents)).collect()
    sizes = {}
    for row in got:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
    for source, target in _targets(sizes).items():
        own = [r for r in got if r.source == source]
        taken = sum(r.copies * r.size for r in own)
        assert own[0].target == pytest.approx(target) and 0 <= min(r.copies for r in own) <= max(r.copies for r in own) <= 2
        assert abs(taken - target) <= 0.01 * target


def test_empty_tables_and_missing_ids(spark, documents):
    empty = documents.limit(0)
    for operator in (exact_duplicates, drop_exact_duplicates, near_duplicates, drop_near_duplicates, remove_repeats, take_mix):
        assert operator(empty).count() == 0
    odd = spark.createDataFrame([(None, "x", None, "d", 1, 1), (1, "x", "s", "d", 1, 1), (1, "x", "s", "d", 1, 1)], DDL)
    assert exact_duplicates(odd).where("kept").select("doc_id").distinct().count() == 1
    assert near_duplicates(odd).count() == 3 and take_mix(odd).columns == odd.columns
    # A row with an id stays before one without, also if all ids are negative.
    negative = spark.createDataFrame([(-10, "a"), (None, "b"), (-3, "b"), (-2, "c"), (None, "d")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(negative).collect()}
    assert got == {(-10, -10, True), (None, -3, False), (-3, -3, True), (-2, -2, True), (None, None, True)}
    assert {r.text for r in drop_exact_duplicates(negative).collect()} == set("abcd")


def test_repeated_passages_with_shared_and_missing_ids(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(25)) for x in "ab")
    rows = [(None, a), (None, a), (1 << 60, a), ((1 << 60) + 1, a), (5, b), (5, b), (5, b + " " + b), (6, b)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    removed = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got)
    assert removed == [(0, 25, 0), (0, 25, 0), (5, 25, 0), (5, 25, 0), (5, 50, 25), (6, 25, 25), (1 << 60, 25, 0), ((1 << 60) + 1, 25, 25)]
