"""A quality gate for trip deliveries: publish good rows, or hold a delivery back.

Every row of a feed is stored as published or as quarantined. Each delivery has one
folder with both, sorted by state, and a write replaces the folder as a whole. So no
row is in both states or in neither, also when a delivery comes again with other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.parsing import parse_wallclock_timestamp
from cabflow.operators.cleaning import valid_trip
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.sources.store import LoadVerificationError
from cabflow.sources.workspace import job_location, materialize

MOST_FAULTY_PERCENT = 4
PUBLISHED, QUARANTINE = "published", "quarantine"
HELD_BACK = "delivery held back"


def row_faults() -> dict[str, Column]:
    """What can be wrong with a delivered row; several faults may apply."""
    return {
        "unreadable_pickup": parse_wallclock_timestamp("tpep_pickup_datetime").isNull(),
        "unreadable_dropoff": parse_wallclock_timestamp("tpep_dropoff_datetime").isNull(),
        "filtered_rows": ~valid_trip(),
    }


def judge_deliveries(feed: DataFrame, most_faulty_percent: int = MOST_FAULTY_PERCENT) -> DataFrame:
    """One row per delivery: its rows, its faults, and whether it is accepted."""
    faults = row_faults()
    faulty = F.greatest(*faults.values())
    counted = feed.groupBy("delivered_at").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(fault).alias(name) for name, fault in faults.items()],
        F.count_if(faulty).alias("faulty_rows"),
    )
    return counted.withColumn("accepted", F.col("faulty_rows") * 100 <= F.col("row_count") * most_faulty_percent)


def read_gated(spark: SparkSession, output: str, schema: T.StructType, state: str) -> DataFrame:
    """The published or the quarantined rows at ``output``; the latter say why in ``reasons``."""
    full = T.StructType([*schema.fields, T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("state", T.StringType())])
    rows = spark.read.schema(full).parquet(output).where(F.col("state") == state).drop("state")
    return rows.drop("reasons") if state == PUBLISHED else rows


def gate_deliveries(
    spark: SparkSession, feed: DataFrame, output: str, most_faulty_percent: int = MOST_FAULTY_PERCENT
) -> DataFrame:
    """Publish the good rows of accepted deliveries and quarantine all other rows.

    A delivery is all rows with the same ``delivered_at``. It is accepted if at
    most ``most_faulty_percent`` of its rows are faulty. Deliveries that the feed
    holds replace what an earlier run wrote of them; others stay. Returns the
    verdict on each delivery with ``published_rows``, counted in the published
    table; a changed feed or limit may turn an earlier verdict around. Raises
    :class:`LoadVerificationError` if what is stored of a delivery isn't exactly
    its rows.
    """
    verdicts = materialize(judge_deliveries(feed, most_faulty_percent))
    accepted = broadcast_if_bounded(verdicts.select(F.col("delivered_at").alias("_delivery"), "accepted"))
    reasons = F.array_compact(
        F.array(*[F.when(fault, F.lit(name)) for name, fault in row_faults().items()], F.when(~F.col("accepted"), F.lit(HELD_BACK)))
    )
    gated = feed.join(accepted, F.col("delivered_at") == F.col("_delivery")).withColumn("reasons", reasons)
    gated = gated.withColumn("state", F.when(F.size("reasons") == 0, PUBLISHED).otherwise(QUARANTINE))
    (
        gated.select(*feed.columns, "reasons", "state")
        .hint("rebalance", "delivered_at")
        .sortWithinPartitions("delivered_at", "state")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivered_at")
        .parquet(output)
    )
    stored = [
        read_gated(spark, output, feed.schema, state).groupBy("delivered_at").agg(F.count("*").alias(f"{state}_rows"))
        for state in (PUBLISHED, QUARANTINE)
    ]
    result = verdicts
    for counts in stored:
        result = result.join(counts, "delivered_at", "left")
    result = materialize(result.fillna(0, [f"{PUBLISHED}_rows", f"{QUARANTINE}_rows"]))
    if result.where(f"{PUBLISHED}_rows + {QUARANTINE}_rows != row_count").count():
        raise LoadVerificationError(f"{output} does not hold exactly the rows of each delivery")
    return result.select(*verdicts.columns, f"{PUBLISHED}_rows")


def delivery_quality_gate(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Gate every delivery of the trip feed at ``source``."""
    output = output or job_location(spark, "delivery_quality_gate", source)
    return gate_deliveries(spark, spark.read.parquet(f"{source}/trip_feed.parquet"), output)


# Equivalent SQL (DuckDB) over a ``trip_feed`` view, for a limit of 4 percent.
DELIVERY_GATE_SQL = """
WITH marked AS (
  SELECT delivered_at,
         NOT coalesce(regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS pickup,
         NOT coalesce(regexp_full_match(tpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS dropoff,
         NOT coalesce(trip_distance > 0 AND fare_amount > 0, false) AS filtered
  FROM trip_feed),
counted AS (
  SELECT delivered_at, count(*) AS row_count, count(*) FILTER (pickup) AS unreadable_pickup,
         count(*) FILTER (dropoff) AS unreadable_dropoff, count(*) FILTER (filtered) AS filtered_rows,
         count(*) FILTER (pickup OR dropoff OR filtered) AS faulty_rows
  FROM marked GROUP BY 1)
SELECT *, faulty_rows * 100 <= row_count * 4 AS accepted,
       CASE WHEN faulty_rows * 100 <= row_count * 4 THEN row_count - faulty_rows ELSE 0 END AS published_rows
FROM counted
"""
