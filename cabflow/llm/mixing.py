"""Mix sources to target weights by pivotal rounding.

A source's target share gives each of its documents an expected number of
copies. The whole part is taken as it is. The fraction is a probability, and
these are rounded in pairs: words move at random from one document of a pair to
the other until one of them is a full copy or none, and the other goes on to
the next pair. No words are gained or lost on the way, so a source ends within
one document of its target, while each document keeps its own probability. That
document may be a long one, so a few others of the source are turned around to settle
the difference, longest first.

Documents are rounded in blocks of about 64. Each block leaves one document
undecided; those are rounded in blocks again, and so on up a tree, so a source
of any size is spread over many tasks. All of it is Spark expressions, and
random draws come from hashes of ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.words import word_count
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.sources.workspace import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0
BLOCK = 64
SETTLING = 1_000  # documents of a source that may be turned around
SOURCES_TO_BROADCAST = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source with its ``source_size``, ``documents`` and ``target``.

    Sources in code point order, NULL last, take ``weights`` in turn. Their
    targets add up to ``share`` of all sizes; none exceeds ``MOST_COPIES`` times
    its source's size, and what it can't take goes to the others by weight.
    The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    most = F.col("source_size") * MOST_COPIES
    # With sources sorted by most / weight, those at their limit come first.
    # "level" is what a weight of 1 gets if exactly the earlier sources are at theirs.
    filling = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    first = F.when(F.col("level") * F.col("weight") <= most, F.struct("place", "level"))
    return (
        sources.withColumn("weight", weight.cast("double"))
        .withColumns({"place": F.row_number().over(filling), "level": left / F.sum("weight").over(rest)})
        .withColumn("level", F.min(first).over(everything)["level"])
        .withColumn("target", F.least(most, F.coalesce(F.col("level") * F.col("weight"), most)))
        .select("source", "source_size", "documents", "target")
    )


def _draw(level: int, *of: Column) -> Column:
    """A number from 0 to 1 that depends only on the level and the given columns."""
    return (F.pmod(F.xxhash64(F.lit(level), *of), F.lit(1 << 52)) / float(1 << 52)).alias("draw")


def _pair(state: Column, item: Column) -> Column:
    """Move words between the undecided document and the next until one is decided."""
    a, b = state["open"], item
    to_a = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    to_b = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    moved = F.when(b["draw"] * (to_a + to_b) < to_b, to_a).otherwise(-to_b)
    part_a = F.greatest(F.lit(0.0), F.least(F.lit(1.0), a["part"] + moved / a["size"]))
    part_b = F.greatest(F.lit(0.0), F.least(F.lit(1.0), b["part"] - moved / b["size"]))
    # The side whose room or mass was the smaller one is now at 0 or 1.
    a_decided = F.when(moved > 0, (1 - a["part"]) * a["size"] <= b["part"] * b["size"]).otherwise(
        a["part"] * a["size"] <= (1 - b["part"]) * b["size"]
    )
    decided = F.when(a_decided, a.withField("part", F.round(part_a))).otherwise(b.withField("part", F.round(part_b)))
    left_open = F.when(a_decided, b.withField("part", part_b)).otherwise(a.withField("part", part_a))
    return F.struct(left_open.alias("open"), F.concat(state["done"], F.array(decided)).alias("done"))


def _round_blocks(items: DataFrame, level: int) -> DataFrame:
    """For each block, its decided documents and the one left open."""
    # Largest first, so that the document left open at the end tends to be a short one.
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("rank"), "draw", "doc_id", "size", "part", "whole")))
    blocks = items.withColumn("draw", _draw(level, F.col("doc_id"), F.col("size"))).groupBy("source", "blocks", "block").agg(ordered.alias("items"))
    start = F.struct(F.col("items")[0].alias("open"), F.slice("items", 1, 0).alias("done"))
    folded = F.aggregate(F.slice("items", 2, F.size("items")), start, _pair).alias("folded")
    return materialize(blocks.select("source", "blocks", "block", folded).select("source", "blocks", "block", "folded.*"))


def _settle(rounded: DataFrame, targets: DataFrame) -> DataFrame:
    """Turn documents around where that brings their source nearer to its target.

    About ``SETTLING`` documents of each source are tried, chosen by a hash of the id.
    """
    copies = F.col("whole") + F.col("part")
    taken = rounded.groupBy(F.col("source").alias("of")).agg(F.sum(copies * F.col("size")).alias("taken"))
    left = targets.join(taken, F.col("of").eqNullSafe(F.col("source"))).select("of", (F.col("target") - F.col("taken")).alias("left"), "documents")
    left = broadcast_if_bounded(materialize(left), SOURCES_TO_BROADCAST)
    known = rounded.join(left, F.col("of").eqNullSafe(F.col("source")))
    tried = F.col("open") & (F.pmod(F.xxhash64("doc_id", F.lit("settle")), F.ceil(F.col("documents") / SETTLING)) == 0)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("rank"), "doc_id", "size", "whole", "part")))

    def turn(state: Column, item: Column) -> Column:
        change = F.when(item["part"] > 0, item["size"]).otherwise(-item["size"])
        better = F.abs(state["left"] + change) < F.abs(state["left"])
        turned = F.when(better, item.withField("part", 1 - item["part"])).otherwise(item)
        return F.struct((state["left"] + F.when(better, change).otherwise(0.0)).alias("left"), F.concat(state["done"], F.array(turned)).alias("done"))

    sources = known.where(tried).groupBy("source").agg(ordered.alias("items"), F.first("left").alias("left"))
    start = F.struct("left", F.slice("items", 1, 0).alias("done"))
    settled = sources.select("source", F.explode(F.aggregate("items", start, turn)["done"]).alias("x"))
    columns = ["source", "doc_id", "size", "whole", "part"]
    return known.where(~tried).select(*columns).unionByName(settled.select("source", "x.doc_id", "x.size", "x.whole", "x.part"))


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. Returns these with
    ``source_size``, ``target`` and ``copies`` (0 to 2), one row per input row.
    Documents of size 0 get the whole part of their expected copies. A source with
    short documents ends nearer to its target than the shortest of them is long.
    NULL sources form one source; repeated rows are separate documents. Texts of any
    length are taken whole or not. An empty table gives an empty result.
    """
    sizes = materialize(sizes.select("doc_id", "source", F.col("size").cast("long").alias("size")))
    targets = materialize(source_targets(sizes, weights, share))
    largest, sources = targets.agg(F.coalesce(F.max("documents"), F.lit(0)), F.count("*")).first()
    if sources <= SOURCES_TO_BROADCAST:
        targets = F.broadcast(targets)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("documents") / BLOCK)
    items = sizes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc_id", "source", F.col("size").cast("double").alias("size"), F.floor(expected).alias("whole"),
        (expected - F.floor(expected)).alias("part"), blocks.alias("blocks"),
        F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block"),
    )
    whole = (F.col("part") <= 0) | (F.col("size") <= 0)
    decided = [items.where(whole).select("source", "doc_id", "size", "whole", F.lit(0.0).alias("part"), F.lit(False).alias("open"))]
    items, level, most = items.where(~whole), 1, -(-largest // BLOCK)
    while True:
        rounded = _round_blocks(items, level)
        done = rounded.select("source", F.explode("done").alias("x"))
        decided.append(done.select("source", "x.doc_id", "x.size", "x.whole", "x.part", F.lit(True).alias("open")))
        left = rounded.select("source", "blocks", "block", "open.*")
        if most <= 1:
            break
        most, level = -(-most // BLOCK), level + 1
        items = left.select(
            "doc_id", "source", "size", "whole", "part",
            F.ceil(F.col("blocks") / BLOCK).alias("blocks"), F.floor(F.col("block") / BLOCK).alias("block"),
        )
    decided.append(left.select("source", "doc_id", "size", "whole", F.round("part").alias("part"), F.lit(True).alias("open")))
    result = decided[0]
    for part in decided[1:]:
        result = result.unionByName(part)
    result = _settle(result, targets)
    totals = targets.select(F.col("source").alias("of"), "source_size", "target")
    return result.join(totals, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc_id", "source", F.col("size").cast("long").alias("size"), "source_size", "target",
        (F.col("whole") + F.col("part")).cast("int").alias("copies"),
    )


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words; NULL texts have none."""
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def take_mix(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, columns unchanged.

    Rows that share a ``doc_id`` are taken equally often.
    """
    copies = mix_sources(document_sizes(documents)).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = documents.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(documents.columns)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes of it."""
    mixed = mix_sources(document_sizes(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
