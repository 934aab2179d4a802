"""A trie of conversation prefixes: what conversations share, and what caching it saves.

Conversations that start with the same turns share the nodes of these turns. Equal
conversations are merged first, so a conversation that a third of all rows repeat is
one path. The others are split into shards by their first turn, or by their first
2, 4, 8, ... turns where too many share fewer. So every node from that depth on lies in one
shard, whatever the skew.

Each shard numbers its distinct turns and packs its trie into two arrays: the child of
node s for turn t is at BASE[s] + t, and is s's own if CHECK there is s. All
conversations walk the arrays at once, one turn at a time, and CHECK leads back up to
add subtrees to their parents. Nodes above the shards' depth are in several shards;
their parts are merged by Spark afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.ids import NO_ID
from cabflow.llm.words import word_count
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.sources.workspace import materialize

GROUP = 20  # conversations that share the start of the first of them
PATHS_PER_SHARD = 20_000
RECORD = np.dtype([("turn", "S16"), ("words", ">i8")])  # one turn: digest and number of words
ENDS_PER_PART = 10_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
FREE = -1
WINDOW = 512  # places looked at together
MOST_TRIED = 1 << 20


class DoubleArray(NamedTuple):
    base: np.ndarray
    check: np.ndarray


class TrieBuilder:
    """Grows a double array by one level of nodes after another."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.full = 1  # no place before this one is free

    def _grow(self, n: int) -> None:
        self.base = np.append(self.base, np.zeros(n, np.int64))
        self.check = np.append(self.check, np.full(n, FREE))

    def add_fan(self, parent: int, codes: np.ndarray) -> None:
        """Place the children of a node at the first places that are all free."""
        shift = codes - codes[0]
        if len(self.check) <= self.full + shift[-1]:
            self._grow(int(shift[-1]) + WINDOW)
        start = self.full
        while True:
            if start + WINDOW + shift[-1] > len(self.check):
                self._grow(len(self.check) + int(shift[-1]) + WINDOW)
            free = start + np.flatnonzero(self.check[start : start + WINDOW] == FREE)
            if not len(free) and start == self.full:
                self.full += WINDOW
            for place in np.array_split(free, -(-len(free) * len(codes) // MOST_TRIED) or 1):
                fits = (self.check[place[:, None] + shift] == FREE).all(axis=1)
                if fits.any():
                    first = int(place[fits.argmax()])
                    self.base[parent] = first - codes[0]
                    self.check[first + shift] = parent
                    return
            start += WINDOW

    def add_single(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Place nodes that are their parents' only children, each at any free place."""
        free = np.flatnonzero(self.check == FREE)
        if len(free) < len(parents):
            free = np.append(free, len(self.check) + np.arange(len(parents)))
            self._grow(len(parents))
        places = free[: len(parents)]
        self.base[parents] = places - codes
        self.check[places] = parents


def pack_trie(codes: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, list[np.ndarray]]:
    """The double array of some paths, and the node of each path at each depth (-1: it has ended).

    ``codes`` holds the numbers of all turns, path after path. Node 0 is the root.
    """
    starts = np.cumsum(lengths) - lengths
    trie = TrieBuilder()
    levels = [np.zeros(len(lengths), np.int64)]
    for depth in range(int(lengths.max(initial=0))):
        going = np.flatnonzero(lengths > depth)
        code, at = codes[starts[going] + depth], levels[-1][going]
        order = np.lexsort((code, at))
        parent, child = at[order], code[order]
        new = np.append(True, (np.diff(parent) != 0) | (np.diff(child) != 0))
        parent, child = parent[new], child[new]
        first = np.flatnonzero(np.append(True, np.diff(parent) != 0))
        end = np.append(first[1:], len(parent))
        for a, b in zip(first[end - first > 1].tolist(), end[end - first > 1].tolist()):
            trie.add_fan(int(parent[a]), child[a:b])
        single = first[end - first == 1]
        trie.add_single(parent[single], child[single])
        nodes = np.full(len(lengths), -1)
        nodes[going] = trie.base[at] + code
        levels.append(nodes)
    return DoubleArray(trie.base, trie.check), levels


def _record(role: Column, text: Column) -> Column:
    """A turn as hexadecimal digits: 16 bytes of digest and its number of words."""
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(content, 256), 1, 32), F.lpad(F.hex(word_count(text)), 16, "0"))


def rebuilt_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the records of its turns, with the start taken from its group's first.

    Of conversation c, the first h turns are those of conversation c - c % 20, where h is the
    CRC-32 of c as decimal text modulo 4. Turns are ordered by ``turn``, NULL first, then
    by role and text.
    """
    plain = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = plain.select("conv_id", F.row_number().over(order).alias("place"), _record(F.col("role"), F.col("text")).alias("record"))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("place", "record"))), lambda x: x["record"])
    whole = materialize(placed.groupBy("conv_id").agg(ordered.alias("records")))
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(GROUP))
    heads = whole.where(first == F.col("conv_id")).select(F.col("conv_id").alias("group"), F.slice("records", 1, 3).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    start = F.slice(F.coalesce("head", F.array().cast("array<string>")), F.lit(1), taken)
    rest = F.slice("records", taken + 1, F.size("records"))
    joined = whole.join(heads, first == F.col("group"), "left")
    return joined.select("conv_id", F.unhex(F.array_join(F.concat(start, rest), "")).alias("path"))


def _parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of rows with the same path, as one row each with the ids as text."""
    for frame in frames:
        new = (frame["path"] != frame["path"].shift()).to_numpy()
        cuts = np.flatnonzero(new | (np.arange(len(frame)) % ENDS_PER_PART == 0))
        ids = frame["conv_id"].tolist()
        rows = [(frame["path"].iat[a], ids[a], b - a, ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
        yield pd.DataFrame(rows, columns=["path", "conv_id", "n_convs", "ids"])


def _join_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path from its parts in order, of which only the digest so far is held."""
    columns = ["path", "conv_id", "n_convs", "ends"]
    path, conv_id, count, digest = None, 0, 0, None
    for frame in frames:
        rows = []
        for own, first, n, ids in frame[["path", "conv_id", "n_convs", "ids"]].itertuples(index=False, name=None):
            if digest is None or own != path:
                if digest is not None:
                    rows.append((path, conv_id, count, digest.hexdigest()))
                path, conv_id, count, digest = own, first, 0, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
            count += n
        yield pd.DataFrame(rows, columns=columns)
    if digest is not None:
        yield pd.DataFrame([(path, conv_id, count, digest.hexdigest())], columns=columns)


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """Each distinct ``path`` with its smallest ``conv_id``, ``n_convs`` and a digest of all its ids, ``ends``.

    Rows are sorted by path and id over all tasks, so a path that many
    conversations have is spread out, and only its shortened parts meet.
    """
    parts = conversations.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = parts.mapInPandas(_parts, "path binary, conv_id long, n_convs long, ids string")
    ordered = parts.repartition("path").sortWithinPartitions("path", "conv_id")
    return ordered.mapInPandas(_join_parts, "path binary, conv_id long, n_convs long, ends string")


def _start(path: str | Column, depth: int | Column) -> Column:
    """The first ``depth`` turns of a path."""
    return F.substring(path, F.lit(1), F.lit(depth) * RECORD.itemsize)


def with_shards(paths: DataFrame, most: int) -> DataFrame:
    """Add ``cut``, the depth from which a path's nodes are in its ``shard`` alone."""
    shards = paths.count() // most + 1
    done, left, cut = [], paths, 1
    while True:
        crowded = left.groupBy(_start("path", cut).alias("start")).agg(F.count("*").alias("n")).where(F.col("n") > most).select("start")
        crowded = materialize(crowded)
        shard = F.pmod(F.xxhash64(_start("path", cut)), F.lit(shards)).alias("shard")
        if crowded.isEmpty():
            done.append(left.select(*paths.columns, F.lit(cut).alias("cut"), shard))
            break
        crowded = broadcast_if_bounded(crowded)
        same = _start("path", cut) == F.col("start")
        done.append(left.join(crowded, same, "left_anti").select(*paths.columns, F.lit(cut).alias("cut"), shard))
        left, cut = left.join(crowded, same, "left_semi"), 2 * cut
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, words long, above array<binary>"
)


def shard_nodes(frame: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a shard's trie.

    Nodes above a path's ``cut`` are only this shard's part of them: subtrees
    count what lies below the cut. They, and the nodes at the cut, list digests of the
    prefixes ``above`` them, their own included if they are above the cut.
    """
    frame = frame.sort_values("path", ignore_index=True)
    turns = np.frombuffer(b"".join(frame["path"]), RECORD)
    lengths = np.array([len(path) for path in frame["path"]]) // RECORD.itemsize
    starts = np.cumsum(lengths) - lengths
    codes = np.unique(turns["turn"], return_inverse=True)[1].astype(np.int64)
    trie, levels = pack_trie(codes, lengths)
    size = len(trie.check)
    count, lowest, words, cut = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64)
    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    depth_of, some_path = np.full(size, -1), np.zeros(size, np.int64)
    ids, members, cuts = (frame[c].to_numpy(np.int64) for c in ("conv_id", "n_convs", "cut"))
    for depth, nodes in enumerate(levels):
        going = np.flatnonzero(nodes >= 0)
        at = nodes[going]
        np.add.at(count, at, members[going])
        np.minimum.at(lowest, at, ids[going])
        depth_of[at], some_path[at] = depth, going
        np.maximum.at(cut, at, cuts[going])
        if depth:
            words[at] = turns["words"][starts[going] + depth - 1]
    ends = np.full(size, NO_ENDS, object)
    ends[np.array(levels)[lengths, np.arange(len(frame))]] = frame["ends"]

    own = depth_of >= cut  # nodes that no other shard has
    by_depth = [np.unique(nodes[nodes >= 0]) for nodes in levels]
    for nodes in by_depth[:0:-1]:
        whole = nodes[own[nodes]]
        leaves[whole] += children[whole] == 0
        saved[whole] += (count[whole] - 1) * words[whole]
        np.add.at(children, trie.check[whole], 1)
        for total in (leaves, saved):
            np.add.at(total, trie.check[nodes], total[nodes] * own[nodes])

    used = np.concatenate(by_depth)
    parent = np.where(own[trie.check[used]], lowest[trie.check[used]], NO_ID)
    paths = frame["path"]
    above = [None] * len(used)
    for i in np.flatnonzero(depth_of[used] <= cut[used]):
        node = used[i]
        deepest = depth_of[node] - int(own[node])
        path = paths[some_path[node]]
        above[i] = [hashlib.sha256(path[: d * RECORD.itemsize]).digest()[:16] for d in range(deepest + 1)]
    return pd.DataFrame(
        {
            "conv_id": lowest[used], "depth": depth_of[used], "parent_conv_id": parent, "n_convs": count[used], "n_children": children[used],
            "n_leaves": leaves[used], "saved_tokens": saved[used], "ends": ends[used], "words": words[used], "above": above,
        }
    )


def merge_shared(nodes: DataFrame) -> DataFrame:
    """The nodes above the shards' depth, merged from their parts, with their digest as ``key``."""
    key = F.element_at("above", -1)
    merged = nodes.groupBy(key.alias("key")).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("above").alias("above"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends") != NO_ENDS, F.col("ends"))), F.lit(NO_ENDS)).alias("ends"),
    )
    merged = materialize(merged)
    parents = merged.where("depth > 0").groupBy(F.element_at("above", -2).alias("key")).agg(F.count("*").alias("more"))
    merged = merged.join(parents, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = merged.select(
        F.explode("above").alias("key"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("save"),
        F.col("n_leaves").alias("l"), F.col("saved_tokens").alias("s"),
    )
    totals = own.groupBy("key").agg((F.sum("leaf") + F.sum("l")).alias("n_leaves"), (F.sum("save") + F.sum("s")).alias("saved_tokens"))
    return materialize(merged.drop("n_leaves", "saved_tokens", "more").join(totals, "key"))


def prefix_trie(turns: DataFrame, most: int = PATHS_PER_SHARD) -> DataFrame:
    """One row for each distinct start of a rebuilt conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; see
    :func:`rebuilt_conversations` for how conversations are put together.
    Returns ``conv_id``, the smallest that starts so; ``depth``, the number of
    turns; ``parent_conv_id``, that of the start one turn shorter; ``n_convs``, how many
    start so; ``n_children`` and ``n_leaves``, the starts one turn longer and the
    longest ones under it, itself included; ``saved_tokens``, the words that need not be read again if
    each start under it is read once; and ``ends_sha256``, a digest of the ids of
    conversations that are no longer.

    NULL roles and texts are empty ones. Repeated rows are turns of their own.
    Negative ids belong to the group that starts below them. Rows without a
    ``conv_id`` are ignored, as are other columns. The records of one
    conversation's turns, 24 bytes each, must fit a task; texts may be of any
    length. An empty table gives an empty result.
    """
    paths = materialize(distinct_paths(rebuilt_conversations(turns)))
    nodes = materialize(with_shards(paths, most).groupBy("shard").applyInPandas(shard_nodes, _NODE))
    # A node above the cut lists itself last, so its list is one longer than its depth.
    shared = F.col("above").isNotNull() & (F.size("above") > F.col("depth"))
    merged = merge_shared(nodes.where(shared))
    parents = broadcast_if_bounded(merged.select("key", F.col("conv_id").alias("upper")))
    columns = [c for c in merged.columns if c != "key"]
    upper = merged.withColumn("parent_key", F.try_element_at("above", F.lit(-2))).select(*columns, "parent_key")
    tops = nodes.where("above is not null").where(~shared).withColumn("parent_key", F.element_at("above", -1))
    linked = upper.unionByName(tops.select(*columns, "parent_key")).join(parents, F.col("parent_key") == F.col("key"), "left")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")]
    inner = nodes.where("above is null").select(*names)
    return linked.withColumn("parent_conv_id", F.col("upper")).select(*names).unionByName(inner)


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct start of the conversations, with what they share."""
    return prefix_trie(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
