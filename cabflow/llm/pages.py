"""Extract the main text of web pages.

Markup says what much of a page is: scripts, menus, forms, or an element whose
class is "sidebar" or "comment-list". Of the rest, all text of an article stays. What
lies outside it, or all text of a page without an article element, is decided by
repetition: a passage that several different pages of a host share is boilerplate
and goes, and what is a page's own stays. A passage counts if it has 20 words, or
5 that are whole blocks, such as a menu or a notice. So stock phrases in prose stay.

The pages of a host are dealt into groups of about 500. Each group joins the words of
its pages to one stream and sorts it as a suffix array, in which equal passages are
neighbours. How many pages have a passage is then added up over all groups of the
host, so a host's size doesn't change what is found.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.ids import clear_ids, fill_ids
from cabflow.llm.urls import host_and_path
from cabflow.llm.words import range_hashes, window_hashes, word_hashes
from cabflow.sources.workspace import materialize

PAGES_PER_GROUP = 500
LEAST_PAGES = 3
RUN_WORDS = 5  # in whole blocks
LONG_WORDS = 20  # anywhere

MAIN = {"article", "main"}
SKIPPED = {
    "script", "style", "noscript", "template", "head", "title", "button", "select", "textarea", "iframe", "svg",
    "object", "canvas", "audio", "video",
}
# Not part of the text either, unless the page's article is inside.
ASIDE = {"nav", "aside", "footer", "form", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "label",
}
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}
# Classes, ids and roles that mark an element as not part of the text, in the same way.
SKIPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
# What such names are combined with, as in "comment-list"; "no-comments" and "share-price" say something else.
PLACE_NAMES = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "column", "container", "form", "global", "inner", "item",
    "items", "left", "links", "list", "main", "message", "outer", "overlay", "page", "panel", "posts", "primary", "region", "right",
    "secondary", "section", "site", "slot", "thread", "top", "unit", "widget", "wrap", "wrapper",
}


def is_aside(name: str) -> bool:
    """Whether a class, id or role marks an element as not part of the text."""
    parts = [part for part in re.split("[-_]+", name) if part and not part.isdigit()]
    return not SKIPPED_NAMES.isdisjoint(parts) and SKIPPED_NAMES.union(PLACE_NAMES).issuperset(parts)


class BlockParser(HTMLParser):
    """Collects the blocks of a page as (pieces of text, whether inside an article).

    Each piece comes with the elements around it that don't look like part of
    the text. Only the end of the page shows which of them hold its article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[list[tuple[str, tuple[int, ...]]], bool]] = []
        self.open: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # tag, skipped here, main here, asides around
        self.words: list[tuple[str, tuple[int, ...]]] = []
        self.asides = 0
        self.around_article: tuple[int, ...] | None = None

    def _state(self) -> tuple[bool, bool, tuple[int, ...]]:
        return self.open[-1][1:] if self.open else (False, False, ())

    def end_block(self) -> None:
        if self.words:
            self.blocks.append((self.words, self._state()[1]))
        self.words = []

    def texts(self) -> list[tuple[str, bool]]:
        """The blocks without asides. Those around the least enclosed article are none."""
        kept = set(self.around_article or ())
        joined = [(" ".join("".join(t for t, around in words if kept.issuperset(around)).split()), main) for words, main in self.blocks]
        return [(text, main) for text, main in joined if text]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append((" ", ()))
        elif tag not in INLINE:
            self.end_block()
            if tag in CLOSED_BY_NEXT or tag not in VOID:
                self._close_before(tag)
        if tag in VOID:
            return
        skipped, main, around = self._state()
        skipped = skipped or tag in SKIPPED
        names = {n for key, value in attrs if key in ("class", "id", "role") for n in (value or "").lower().split()}
        page_head = tag == "header" or "header" in names
        if tag not in ("html", "body") and (tag in ASIDE or any(map(is_aside, names)) or (page_head and not main)):
            self.asides += 1
            around = (*around, self.asides)
        if tag in MAIN and not skipped and (self.around_article is None or len(around) < len(self.around_article)):
            self.around_article = around
        self.open.append((tag, skipped, main or tag in MAIN, around))

    def _close_before(self, tag: str) -> None:
        """Close an element that the start of a block ends without an end tag."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == "p" or (name == tag and tag in CLOSED_BY_NEXT):
                del self.open[i:]
                return
            if name not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.words.append((data, self._state()[2]))


def page_blocks(html: str | None) -> list[tuple[str, bool]]:
    """Blocks of text in page order, without what the markup rules out."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.texts()


def pack(blocks: list[tuple[str, bool]]) -> bytes:
    """A page's blocks as compressed bytes, equal for equal pages."""
    return zlib.compress("\n".join(f"{main:d}{text}" for text, main in blocks).encode("utf-8", "replace"), 1)


def unpack(page: bytes) -> list[tuple[str, bool]]:
    """The blocks that ``pack`` was given."""
    lines = zlib.decompress(page).decode().split("\n")
    return [(line[1:], line[0] == "1") for line in lines if line]


class LooseText(NamedTuple):
    """What a page has outside its article, as one stream of words."""

    words: np.ndarray
    start: np.ndarray  # of each run of whole blocks with at least RUN_WORDS words
    end: np.ndarray


def loose_text(blocks: list[tuple[str, bool]]) -> LooseText:
    """The words outside the article; all words if the page has no article."""
    own = [word_hashes(text.encode()) for text, main in blocks if not main]
    words = np.concatenate([np.zeros(0, np.uint64), *own])
    ends = np.cumsum([len(x) for x in own], dtype=np.int64)
    starts = ends - [len(x) for x in own]
    last = np.searchsorted(ends, starts + RUN_WORDS)
    return LooseText(words, starts[last < len(ends)], ends[last[last < len(ends)]])


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a stream in the order of their first ``depth`` words, and which equal the one before.

    Ranks by 1, 2, 4, ... words are made from pairs of the ranks before.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    known, order = 1, np.argsort(rank, kind="stable")
    while known < depth:
        step = min(known, depth - known)
        following = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
        order = np.lexsort((following, rank))
        new = (np.diff(rank[order]) != 0) | (np.diff(following[order]) != 0)
        rank[order] = np.cumsum(np.append(True, new)[: len(order)])
        known += step
    return order, np.append(False, np.diff(rank[order]) == 0)[: len(order)]


def passages(page: LooseText) -> np.ndarray:
    """A hash for each place where a long passage or a run of whole blocks starts."""
    return np.append(window_hashes(page.words, LONG_WORDS), range_hashes(page.words, page.start, page.end) + np.uint64(1))


def own_text(blocks: list[tuple[str, bool]], shared: np.ndarray) -> str:
    """The text of a page without the ``shared`` passages outside its article."""
    page = loose_text(blocks)
    found = np.isin(passages(page), shared)
    if found.any():
        n = len(found) - len(page.start)
        change = np.zeros(len(page.words) + 1, np.int64)
        np.add.at(change, np.append(np.arange(n), page.start)[found], 1)
        np.add.at(change, np.append(np.arange(n) + LONG_WORDS, page.end)[found], -1)
        stays = iter(np.cumsum(change)[:-1] == 0)
        blocks = [(text if main else " ".join(w for w, stay in zip(text.split(" "), stays) if stay), main) for text, main in blocks]
    return "\n".join(text for text, _ in blocks if text)


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks of each page, with a digest if there is text outside an article."""
    for frame in frames:
        blocks = [page_blocks(html) for html in frame["html"]]
        packed = [pack(b) for b in blocks]
        digests = [None if all(main for _, main in b) else hashlib.sha256(p).digest() for b, p in zip(blocks, packed)]
        yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "host": frame["host"], "digest": digests, "page": packed})


def _articles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = ["\n".join(text for text, _ in unpack(page)) for page in frame["page"]]
        yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})


def group_passages(frame: pd.DataFrame) -> pd.DataFrame:
    """The passages of a group's pages and how many pages have each.

    Long passages are neighbours in the suffix array of all pages' words. A word of its
    own ends each page, so no passage runs from one page into the next.
    """
    pages = [loose_text(unpack(page)) for page in frame["page"]]
    gaps = np.arange(len(pages), dtype=np.uint64)[:, None]  # hashes of words are never that small
    stream = np.concatenate([x for page, gap in zip(pages, gaps) for x in (page.words, gap)])
    page_of = np.repeat(np.arange(len(pages)), [len(page.words) + 1 for page in pages])
    order, same = suffix_array(stream, LONG_WORDS)
    ends = np.cumsum([len(page.words) + 1 for page in pages])
    inside = order + LONG_WORDS < ends[page_of[order]]
    order, same = order[inside], same[inside]
    group = np.cumsum(~same)
    pairs = np.unique(np.stack([group, page_of[order]]), axis=1)[0]
    first = order[np.flatnonzero(np.append(True, np.diff(group) != 0))[: len(np.unique(group))]]
    long = range_hashes(stream, first, first + LONG_WORDS)
    blocks, held = np.unique(np.concatenate([np.unique(passages(page)[-len(page.start) :]) for page in pages if len(page.start)] or [stream[:0]]), return_counts=True)
    hashes, counts = np.append(long, blocks), np.append(np.unique(pairs, return_counts=True)[1], held)
    host, part = frame.loc[0, ["host", "part"]]
    return pd.DataFrame({"host": host, "part": part, "passage": hashes.view(np.int64), "pages": counts})


def _group_texts(pages: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
    """The text of each page of a group, without the passages that its host's pages share."""
    known = np.sort(shared["passage"].to_numpy(np.int64).view(np.uint64))
    texts = [own_text(unpack(page), known) for page in pages["page"]]
    return pd.DataFrame({"host": pages["host"], "digest": pages["digest"], "text": texts})


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page, one row per input row.

    White space inside a block becomes one space, and blocks are joined by line
    breaks. A NULL or empty page has an empty text. Pages of any length are read
    whole. Pages with a NULL URL form one host. Pages with the same blocks count as
    one where different pages are counted. Other columns are ignored. An empty
    table gives an empty result.
    """
    pages = fill_ids(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")), "page_id")
    pages = pages.withColumn("host", host_and_path(F.col("url"))[0])
    parsed = materialize(pages.mapInPandas(_parse, "page_id long, url string, host string, digest binary, page binary"))
    articles = parsed.where("digest is null").mapInPandas(_articles, "page_id long, url string, text string")

    different = materialize(parsed.where("digest is not null").groupBy("host", "digest").agg(F.first("page").alias("page")))
    groups = different.groupBy("host").agg(F.ceil(F.count("*") / PAGES_PER_GROUP).alias("groups"))
    dealt = different.join(groups, "host").withColumn("part", F.pmod(F.xxhash64("digest"), F.col("groups"))).drop("groups")
    found = dealt.groupBy("host", "part").applyInPandas(group_passages, "host string, part long, passage long, pages long")
    found = materialize(found)
    shared = found.groupBy("host", "passage").agg(F.sum("pages").alias("n")).where(F.col("n") >= LEAST_PAGES).select("host", "passage")
    own = found.join(shared, ["host", "passage"]).select("host", "part", "passage")
    texts = dealt.groupBy("host", "part").cogroup(own.groupBy("host", "part")).applyInPandas(_group_texts, "host string, digest binary, text string")
    others = parsed.where("digest is not null").drop("page").join(texts, ["host", "digest"]).select("page_id", "url", "text")
    return clear_ids(articles.unionByName(others), "page_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
