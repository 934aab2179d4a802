"""What deliveries of trip records have in common, and how records change between them.

A delivery is all rows with the same ``delivered_at``. If it holds several records of a
trip, the greatest counts, compared column by column with NULL lowest. So the order of
rows doesn't matter, and records are compared per trip and delivery, however often a
delivery repeats them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.joins import broadcast_if_bounded

RECORD_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount", "total_amount"]


def delivered_records(feed: DataFrame) -> DataFrame:
    """One ``record`` for each trip and delivery."""
    return feed.groupBy("trip_id", "delivered_at").agg(F.max(F.struct(*RECORD_COLUMNS)).alias("record"))


def delivery_overlap(feed: DataFrame) -> DataFrame:
    """Pairs of deliveries that hold the same trips, and how many of these changed.

    ``shared_share`` is the part of the later delivery's trips that the earlier one
    had. Only trips with two deliveries or more are paired; each is a list no longer
    than the number of deliveries.
    """
    records = delivered_records(feed)
    held = F.sort_array(F.collect_list(F.struct("delivered_at", "record"))).alias("held")
    repeated = records.groupBy("trip_id").agg(held).where(F.size("held") > 1)
    pairs = F.expr(
        "flatten(transform(held, (x, i) -> transform(slice(held, i + 2, size(held)), "
        "y -> struct(x.delivered_at AS earlier_delivery, y.delivered_at AS later_delivery, NOT (x.record <=> y.record) AS changed))))"
    )
    shared = repeated.select(F.explode(pairs).alias("p")).groupBy("p.earlier_delivery", "p.later_delivery").agg(
        F.count("*").alias("shared_trips"), F.count_if("p.changed").alias("changed_trips")
    )
    sizes = broadcast_if_bounded(records.groupBy("delivered_at").agg(F.count("*").alias("trips")))
    return shared.join(sizes, F.col("later_delivery") == F.col("delivered_at")).select(
        "earlier_delivery", "later_delivery", "shared_trips", (F.col("shared_trips") / F.col("trips")).alias("shared_share"), "changed_trips"
    )


def record_versions(feed: DataFrame) -> DataFrame:
    """Each trip's records with the time from the delivery that brought them to the next change.

    A record sent again unchanged makes no version. ``valid_to`` is NULL for the
    current one. Versions may be fed in again as records delivered at ``valid_from``.
    """
    in_order = Window.partitionBy("trip_id").orderBy("delivered_at")
    changes = delivered_records(feed).withColumns({"old": F.lag("record").over(in_order), "place": F.row_number().over(in_order)})
    changes = changes.where((F.col("place") == 1) | ~F.col("record").eqNullSafe(F.col("old")))
    valid_to = F.lead("delivered_at").over(in_order).alias("valid_to")
    return changes.select("trip_id", F.col("delivered_at").alias("valid_from"), valid_to, "record.*")


def records_as_of(versions: DataFrame, when: datetime.datetime) -> DataFrame:
    """The versions that were valid once the delivery of ``when`` had come."""
    at = F.lit(when).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


_GREATEST_FIRST = ", ".join(f"{column} DESC NULLS LAST" for column in RECORD_COLUMNS)
_RECORDS_SQL = f"""
SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY trip_id, delivered_at ORDER BY {_GREATEST_FIRST}) = 1
"""
_CHANGED = " OR ".join(f"a.{column} IS DISTINCT FROM b.{column}" for column in RECORD_COLUMNS)

# Equivalent SQL (DuckDB) over a ``trip_feed`` view.
DELIVERY_OVERLAP_SQL = f"""
WITH records AS ({_RECORDS_SQL}), sizes AS (SELECT delivered_at, count(*) AS trips FROM records GROUP BY 1)
SELECT a.delivered_at AS earlier_delivery, b.delivered_at AS later_delivery, count(*) AS shared_trips,
       count(*) / any_value(trips) AS shared_share, count(*) FILTER ({_CHANGED}) AS changed_trips
FROM records AS a JOIN records AS b ON a.trip_id = b.trip_id AND a.delivered_at < b.delivered_at
JOIN sizes ON sizes.delivered_at = b.delivered_at GROUP BY 1, 2
"""

RECORD_VERSIONS_SQL = f"""
WITH records AS ({_RECORDS_SQL}),
placed AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY delivered_at) AS place FROM records),
changes AS (
  SELECT a.* FROM placed AS a LEFT JOIN placed AS b ON a.trip_id = b.trip_id AND a.place = b.place + 1
  WHERE a.place = 1 OR {_CHANGED})
SELECT trip_id, delivered_at AS valid_from, lead(delivered_at) OVER (PARTITION BY trip_id ORDER BY delivered_at) AS valid_to,
       {", ".join(RECORD_COLUMNS)} FROM changes
"""
