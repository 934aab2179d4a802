"""Approximate statistics of kept trips: quantiles and distinct counts.

Both use mergeable Apache DataSketches sketches that Spark exposes as column
values: KLL for quantiles, HLL for distinct counts. Every task builds one
small sketch per group and only sketches are shuffled, so a group holding a
third of all trips costs no more memory per task than any other.

Sketches are also merged in a two-level tree. A first aggregation
keys each group's sketches by the group and a bucket of the task that built
them; a second merges the at most ``TREE_BUCKETS`` results per group. No
reducer has to fold in one sketch from every map task that saw a hot group.
KLL compaction is randomised, so quantiles of very large groups may differ
slightly between runs, always within the sketch's rank error; groups smaller
than the sketch are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# KLL sketch size: a rank error of about 0.1% of the group's row count.
QUANTILE_K = 2000

# Task buckets of the first merge level.
TREE_BUCKETS = 256

# log2 of the number of HLL registers: 2^14 gives about 0.8% relative
# standard error on large groups.
DISTINCT_LG_K = 14


def _quantiles(df: DataFrame, key: str, value: str, prefix: str, k: int) -> DataFrame:
    first = (
        df.withColumn("_bucket", F.spark_partition_id() % F.lit(TREE_BUCKETS))
        .groupBy(key, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double(F.col(value).cast("double"), k).alias("_s"))
    )
    merged = first.groupBy(key).agg(F.sum("_n").alias("trips"), F.kll_merge_agg_double("_s", k).alias("_s"))
    q = F.kll_sketch_get_quantile_double("_s", F.array(F.lit(0.5), F.lit(0.9)))
    return merged.select(
        key,
        F.col("trips").cast("bigint").alias("trips"),
        q[0].alias(f"{prefix}_p50"),
        q[1].alias(f"{prefix}_p90"),
    )


def daily_fare_percentiles(trips: DataFrame, k: int = QUANTILE_K) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup date."""
    dated = trips.where(F.col("pickup_date").isNotNull())
    return _quantiles(dated, "pickup_date", "fare_amount", "fare", k)


def hourly_duration_quantiles(trips: DataFrame, k: int = QUANTILE_K) -> DataFrame:
    """Approximate median and 90th percentile duration per hour of day, all dates together."""
    timed = trips.where(F.col("trip_duration_min").isNotNull())
    return _quantiles(timed, "pickup_hour", "trip_duration_min", "duration", k)


def daily_distinct_trips(trips: DataFrame, lg_k: int = DISTINCT_LG_K, key: str = "trip_id") -> DataFrame:
    """Kept rows and an estimate of distinct trip ids per pickup date.

    Sketches are merged in the same two-level tree as the quantiles. The
    estimate is capped by the exact row count, so it never exceeds it and a
    date with one trip reports exactly 1.
    """
    first = (
        trips.where(F.col("pickup_date").isNotNull())
        .withColumn("_bucket", F.spark_partition_id() % F.lit(TREE_BUCKETS))
        .groupBy("pickup_date", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg(key, lg_k).alias("_s"))
    )
    merged = first.groupBy("pickup_date").agg(F.sum("_n").alias("rows"), F.hll_union_agg("_s").alias("_s"))
    estimate = F.hll_sketch_estimate("_s")
    return merged.select(
        "pickup_date",
        F.col("rows").cast("bigint").alias("rows"),
        F.least(estimate, F.col("rows")).cast("bigint").alias("distinct_trips"),
    )
