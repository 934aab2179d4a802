"""Language, quality, fingerprints, packing, URL rules and page text on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import fingerprints, language, near, packing, pages, quality, urls

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD_TEXTS = ["a  b", "a   b", " a b", "a\n b", "a \nb", "\t \nx y", "", "  ", "x  ", "hi <|endoftext|> there", "a　 　b c", "ünï 語 😀", None]


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def _odd(spark):
    rows = [(i, t, None, 9.0, "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, `range` string")


def test_language_of_held_out_texts(spark, documents):
    trees = language.learn_languages(documents)
    truth = {r.doc_id: r.lang for r in documents.where(language.held_out(documents.doc_id, 3, 1)).collect()}
    got = {r.doc_id: r.lang_pred for r in language.identify(documents, trees).collect()}
    assert np.mean([got[i] == lang for i, lang in truth.items() if lang]) > 0.95
    odd = {r.doc_id: r.lang_pred for r in language.identify(_odd(spark), trees).collect()}
    assert [i for i, lang in odd.items() if lang == "und"] == [6, 7, 12]
    assert language.keep_identified(documents.limit(0)).count() == 0


def test_missing_languages_are_filled_in(spark, documents):
    known = documents.where("lang is not null and length(text) > 200").limit(150).cache()
    rest = documents.select(documents.columns).where("lang is not null and length(text) > 200").subtract(known).limit(40).cache()
    truth = {r.doc_id: r.lang for r in rest.collect()}
    odd = spark.createDataFrame([(-1, None, None, "s", 0), (-2, "12 !", None, "s", 4), (-3, "3.", "en", "s", 2)], documents.schema)
    columns = [F.lit(None).cast("string").alias(c) if c == "lang" else c for c in documents.columns]
    got = language.keep_identified(known.unionByName(rest.select(*columns)).unionByName(odd))
    assert got.columns == documents.columns and got.count() == 150 + len(truth)
    found = {r.doc_id: r.lang for r in got.collect()}
    assert len(set(truth.values())) > 1 and np.mean([found[i] == lang for i, lang in truth.items()]) > 0.9


def test_prices_of_a_context_are_a_code():
    trees = language.train_trees({"x": [b"abracadabra " * 20], "y": [b"hocus pocus " * 20]})
    lengths = language.code_lengths(trees, b"abracadabra")
    assert lengths[0] < 11 < lengths[1]
    assert math.isclose(language.code_lengths(trees, b"\xff")[0], language.code_lengths(trees, b"\xfe")[0])


def test_quality_of_held_out_texts(spark, sf01):
    documents, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    net = quality.learn_quality(documents, labels)
    scores = quality.score_documents(documents, net).join(labels, "doc_id").where(quality.held_out(labels.doc_id, 5, 0)).collect()
    good, bad = ([r.score for r in scores if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_documents(_odd(spark), net).collect())
    assert {r.score for r in quality.score_documents(_odd(spark), quality.learn_quality(documents, labels.limit(0))).collect()} == {0.5}


@pytest.mark.parametrize("n", [0, 1, 512, 513, 900, 5000])
def test_chunks_cover_every_byte(n):
    covered = {i for s in quality.chunk_starts(n) for i in range(s, s + quality.CHUNK)}
    assert set(range(n)) <= covered


def test_fingerprints_across_ranges(spark, documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 30)
    for table in (documents, _odd(spark)):
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        ids = sorted(texts)
        got = {r.doc_id: r for r in fingerprints.compare_with_edits(table).collect()}
        assert sorted(got) == ids
        for i, j in zip(ids, ids[1:] + ids[:1]):
            half = len(texts[i]) // 2
            edited = texts[i][: len(texts[i]) - half] + texts[j][:half]
            a, b = (set(fingerprints.spots(t).tolist()) for t in (texts[i], edited))
            assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert got[i].fingerprint == "".join(f"{x:08x}" for x in sorted(a))
            assert math.isclose(got[i].near_edited, len(a & b) / len(a | b) if a | b else 1)
    assert fingerprints.compare_with_edits(documents.limit(0)).count() == 0


def test_every_word_of_a_text_without_common_words_counts():
    words = [f"slovo{i}" for i in range(200)]
    whole = fingerprints.spots(" ".join(words))
    for i in range(len(words)):
        changed = fingerprints.spots(" ".join([*words[:i], "jinak", *words[i + 1 :]]))
        assert 0.85 < fingerprints.likeness(whole, changed) < 1
    inside = "the end " + " ".join(words) + " of the story"
    assert fingerprints.likeness(fingerprints.spots(inside), fingerprints.spots(inside.replace("slovo99 ", "jinak "))) < 1


def test_pieces_hold_the_tokenizers_ids(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    for table in (documents.select("doc_id", "text"), _odd(spark)):
        placed = packing.pack_documents(table, TOKENIZER, 512).collect()
        pieces = {(r.doc_id, r.piece): r for r in placed}
        for doc_id, text in table.select("doc_id", "text").collect():
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
            own = [pieces[key] for key in sorted(k for k in pieces if k[0] == doc_id)]
            assert sum(r.length for r in own) == len(ids) and all(r.length == 512 for r in own[1:])
            assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
        sequences = {}
        for r in sorted(placed, key=lambda r: r.offset):
            assert sequences.get(r.sequence_id, 0) == r.offset
            sequences[r.sequence_id] = r.offset + r.length
        assert max(sequences.values()) <= 512 and len(sequences) <= 1.01 * sum(sequences.values()) / 512 + 1


def test_very_long_runs_have_the_tokenizers_ids():
    from tokenizers import Tokenizer

    tokenizer, tokenize = Tokenizer.from_file(TOKENIZER), packing.byte_tokenizer(TOKENIZER)
    for text in (" " * 2_000_000 + "x", "ab" * 100_000, "".join(map(chr, range(0x3000)))):
        assert tokenize(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_local_search_empties_a_bin():
    lengths = np.array([6, 4, 6, 3, 5, 5, 1])
    bins = packing.local_search(lengths, np.array([0, 1, 1, 0, 2, 3, 3]), 10)
    assert len(set(bins)) == 3 and np.bincount(bins, lengths).max() <= 10


def test_url_rules(spark):
    rules = spark.createDataFrame([("block", "b.c/x"), ("allow", "a.b.c/x/y"), ("block", "c/"), ("block", None)], "verdict string, rule string")
    cases = {
        "http://A.B.c/x/y?q": ("a.b.c", "/x/y", "a.b.c/x/y", "allow"),
        "http://z.b.c/xy#f": ("z.b.c", "/xy", "b.c/x", "block"),
        "http://bb.c/x": ("bb.c", "/x", "c/", "block"),
        "http://b.c": ("b.c", "", None, "allow"),
        "b.c/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "clash") for u in [*cases, "b.c/x"]], "url string, digest string")
    got = urls.judge_urls(rows, rules).collect()
    assert len(got) == 7 and all(cases[r.url] == (r.host, r.path, r.rule, r.verdict) for r in got)
    assert urls.judge_urls(rows, rules.limit(0)).where("verdict = 'block'").count() == 0
    assert urls.judge_urls(rows.limit(0), rules).count() == 0


def test_url_verdicts_equal_trying_every_rule(spark):
    rng = np.random.default_rng(5)
    hosts = [".".join(rng.choice(["a", "b", "com"], rng.integers(1, 5))) for _ in range(40)]
    paths = ["".join(rng.choice(["/", "x", "y"], rng.integers(0, 5))) for _ in range(40)]
    rules = {hosts[i] + "/" + paths[i].lstrip("/"): ["allow", "block"][i % 2] for i in range(12)}
    table = [(f"http://{h}{'/' + p.lstrip('/') if p else ''}?q", "old", 1, "kept") for h in hosts for p in paths[:10]]
    table.append(("http://" + "a." * 20_000 + "com/x", "old", 1, "kept"))
    got = urls.judge_urls(
        spark.createDataFrame(table, "url string, host string, rule int, n string"),
        spark.createDataFrame([(v, r) for r, v in rules.items()], "verdict string, rule string"), "none",
    )
    assert got.columns == ["url", "n", "host", "path", "rule", "verdict"] and got.count() == len(table)
    for row in got.collect():
        host, _, path = row.url.removeprefix("http://").removesuffix("?q").partition("/")
        path = "/" + path if _ else ""
        fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        best = max(fits, key=lambda r: (len(r), rules[r], r), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best, rules.get(best, "none"))


def test_main_text_of_pages(spark):
    # Made-up pages: unnamed boilerplate around unique text, without an article element.
    shell = '<title>t</title><div>Buy our great new phone today</div><p>%s &amp;&nbsp;more<br>words<div class="comments">me first</div>'
    rows = [(i, "http://h/%d" % i, shell % ("w" * (i + 1)), "clash") for i in range(8)]
    rows += [(8, None, None, "c"), (9, "http://h/x", "", "c"), (10, "x", "<article><h1>A</h1><p>b <b>c<script>d</script></article>e", "c")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in pages.main_text(frame).collect()}
    assert got == {**{i: "w" * (i + 1) + " & more words" for i in range(8)}, 8: "", 9: "", 10: "A\nb c\ne"}


def _texts(spark, htmls):
    """Main texts of pages of one host, in order."""
    rows = [(i, f"http://h/{i}", html) for i, html in enumerate(htmls)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [got[i] for i in range(len(htmls))]


def test_pages_differ_by_their_articles(spark):
    # Made-up pages whose only text outside the article is the same everywhere.
    shell = "<div>Buy our great new phone today</div><article><p>story %d</article>"
    assert _texts(spark, [shell % i for i in range(8)]) == [f"story {i}" for i in range(8)]


def test_notices_of_a_section_go_on_hosts_of_any_size(spark, monkeypatch):
    # Made-up pages: four of forty have a notice.
    monkeypatch.setattr(pages, "PAGES_PER_GROUP", 2)
    htmls = [f"<p>story {i}</p>" + "<div>Our shop is closed on Monday</div>" * (i % 10 == 0) for i in range(40)]
    assert _texts(spark, htmls) == [f"story {i}" for i in range(40)]


def test_articles_keep_what_their_host_repeats(spark):
    # Made-up pages: every article has the same two sentences, and some are the same as a whole.
    same = " ".join(f"word{k}" for k in range(30))
    htmls = [f"<div>{same}</div><article><p>story {i % 7}</p><p>{same}</p></article>" for i in range(9)]
    assert _texts(spark, htmls) == [f"story {i % 7}\n{same}" for i in range(9)]


@pytest.mark.parametrize("size", [20, 200, 2000])
def test_hosts_of_any_size_lose_the_same(spark, size):
    # Made-up pages without an article: a menu, a stock phrase in prose, and a notice on three pages.
    menu = "".join(f"<p>{x}</p>" for x in ("Home", "About us", "Shop", "Contact"))
    prose = "story %d says that at the end of the day all was quiet in town %d"
    htmls = [f"<div>{menu}</div><p>{prose % (i, i)}</p>" + "<div>We are closed this Monday</div>" * (i % (size // 3 + 1) == 0) for i in range(size)]
    assert _texts(spark, htmls) == [prose % (i, i) for i in range(size)]


def _own_text(pages_blocks):
    """The text of each page by definition, over lists of (words, whether in an article)."""
    holders = {}
    spans = []
    for i, blocks in enumerate(pages_blocks):
        words = [w for own, main in blocks if not main for w in own]
        ends = list(np.cumsum([len(own) for own, main in blocks if not main], dtype=int))
        own = [(k, k + 20) for k in range(len(words) - 19)]
        own += [(a, next(e for e in ends if e - a >= 5)) for a in [0, *ends[:-1]] if ends and ends[-1] - a >= 5]
        kinds = [0] * max(0, len(words) - 19) + [1] * (len(own) - max(0, len(words) - 19))
        spans.append([(kind, a, b, tuple(words[a:b])) for kind, (a, b) in zip(kinds, own)])
        for kind, _, _, passage in spans[-1]:
            holders.setdefault((kind, passage), set()).add(str(blocks))
    texts = []
    for blocks, own in zip(pages_blocks, spans):
        gone = {k for kind, a, b, passage in own if len(holders[kind, passage]) >= 3 for k in range(a, b)}
        at, kept = 0, []
        for words, main in blocks:
            kept.append(" ".join(w for k, w in enumerate(words, at) if main or k not in gone))
            at += 0 if main else len(words)
        texts.append("\n".join(t for t in kept if t))
    return texts


@pytest.mark.parametrize("group", [3, 500])
def test_repeated_passages_equal_their_definition(spark, monkeypatch, group):
    monkeypatch.setattr(pages, "PAGES_PER_GROUP", group)
    rng = np.random.default_rng(3)
    stock = [[f"s{i}-{k}" for k in range(n)] for i, n in enumerate([1, 2, 3, 6, 19, 20, 25, 40])]
    made = []
    for i in range(60):
        blocks = []
        for _ in range(rng.integers(1, 7)):
            words = list(stock[rng.integers(8)])
            if rng.random() < 0.4:
                words = [f"own{i}", *words, "end"]
            blocks.append((words, bool(rng.random() < 0.2)))
        made.append(blocks)
    htmls = ["".join(f"<article>{' '.join(w)}</article>" if main else f"<p>{' '.join(w)}</p>" for w, main in blocks) for blocks in made]
    assert _texts(spark, htmls) == _own_text(made)


@pytest.mark.parametrize("name", ["comments", "comments-area", "comment-list", "disqus_thread", "cookie-banner", "share-buttons", "site-footer", "comment-17"])
def test_names_of_asides(name):
    assert pages.is_aside(name) and pages.page_blocks(f'<p>story</p><div class="x {name}">other</div>') == [("story", False)]


@pytest.mark.parametrize("name", ["no-comments", "has-sidebar", "content-sidebar", "ad-free", "share-price", "related-work", "address", "main", "list-item", "-", "17"])
def test_names_of_content(name):
    assert not pages.is_aside(name)


def test_given_articles_keep_every_word(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/pages.parquet")
    blocks = {r.page_id: pages.page_blocks(r.html) for r in rows.collect()}
    got = {r.page_id: r.text for r in pages.main_text(rows).collect()}
    assert got == {i: "\n".join(text for text, _ in own) for i, own in blocks.items()}


@pytest.mark.parametrize(
    "html",
    [
        '<body class="single has-sidebar"><article>story</article>',
        '<body class="sidebar"><article>story</article><div class="comments"><article>me first</article></div>',
        '<article>story</article><article class="comment">me first</article>',
        '<div class="content no-comments"><p>story</div>',
        '<div class="menu"><main>story</main></div><div id="Menu">home</div>',
        '<form><nav>home</nav><article>story</article></form>',
        '<p>story<span class="ad">buy</span></p><footer>bye</footer>',
    ],
)
def test_layout_classes_keep_the_article(html):
    assert pages.page_blocks(html) == [("story", "<article" in html or "<main" in html)]


def test_large_ids_keep_their_digits_beside_missing_ones(spark):
    ids = {None, 5, (1 << 60) + 1}
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").coalesce(1)
    results = [
        language.identify(rows, language.train_trees({"x": [b"text " * 9]})),
        quality.score_documents(rows, quality.train([], [])),
        packing.pack_documents(rows, TOKENIZER),
        fingerprints.compare_with_edits(rows),
        near.near_duplicates(rows),
        pages.main_text(rows.selectExpr("doc_id AS page_id", "'http://h/' AS url", "text AS html")),
    ]
    assert [{r[0] for r in result.collect()} for result in results] == [ids] * 6
