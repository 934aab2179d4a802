"""Where trips go and how busy zones are: trips under way, routes, subtotals, importance.

All of them first reduce kept trips to counts per zone or pair of zones, so what is
joined, sorted or iterated over grows with the number of zones and minutes, not of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.cleaning import CLEANED_TRIPS_SQL
from cabflow.operators.joins import broadcast_if_bounded
from cabflow.sources.workspace import materialize

DAMPING = 0.85
TOLERANCE = 1e-7
STEPS_AT_ONCE = 4


def _minute(time: Column) -> Column:
    """The start of a wall-clock minute; no time zone is involved."""
    return time - F.make_dt_interval(secs=F.second(time))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """For each zone and minute with a start or an end, how many trips go on after it.

    A trip is two events, so no trip is expanded into its minutes. Events are added
    up per zone and minute, and running sums go from day to day first and through
    the minutes of each day after that, so no task sorts all of a zone's history.
    Trips that lack a time or end before they start are left out.
    """
    timed = trips.where("pickup_datetime is not null and dropoff_datetime >= pickup_datetime")
    events = F.array(
        F.struct(_minute(F.col("pickup_datetime")).alias("minute"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(_minute(F.col("dropoff_datetime")).alias("minute"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    minutes = (
        timed.select("pu_location_id", F.explode(events).alias("e"))
        .groupBy("pu_location_id", "e.minute")
        .agg(F.sum("e.started").alias("started"), F.sum("e.ended").alias("ended"))
        .withColumn("day", F.col("minute").cast("date"))
    )
    change = F.sum(F.col("started") - F.col("ended"))
    earlier_days = Window.partitionBy("pu_location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("pu_location_id", "day").agg(change.alias("change"))
    days = days.select(F.col("pu_location_id").alias("zone"), F.col("day").alias("of"), F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("before"))
    within = Window.partitionBy("pu_location_id", "day").orderBy("minute")
    joined = minutes.withColumn("change", change.over(within)).join(days, F.col("pu_location_id").eqNullSafe(F.col("zone")) & (F.col("day") == F.col("of")))
    return joined.select("pu_location_id", "minute", "started", "ended", (F.col("before") + F.col("change")).alias("under_way"))


def route_demand(trips: DataFrame) -> DataFrame:
    """Trips, revenue, distance and duration of every pair of pickup and dropoff zone, busiest first."""
    routes = trips.groupBy("pu_location_id", "do_location_id").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"), F.avg("trip_duration_min").alias("avg_trip_duration"),
    )
    # One row for each pair of zones.
    share = (F.col("trips") / F.sum("trips").over(Window.partitionBy())).alias("trip_share")
    columns = ["pu_location_id", "do_location_id", "trips", share, "revenue", "avg_distance", "avg_trip_duration"]
    return routes.select(*columns).orderBy(F.desc("trips"), F.asc_nulls_last("pu_location_id"), F.asc_nulls_last("do_location_id"))


def revenue_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue by date, borough and payment type, with the totals over each of them.

    ``all_dates``, ``all_boroughs`` and ``all_payment_types`` say what a row sums
    over; a NULL beside ``false`` is a missing value. Trips are read and counted
    once, and the subtotals are made from these counts.
    """
    counted = trips.groupBy("pickup_date", "pu_location_id", "payment_type").agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    lookup = broadcast_if_bounded(zones.select("location_id", "borough"))
    keys = {"pickup_date": "all_dates", "borough": "all_boroughs", "payment_type": "all_payment_types"}
    return (
        counted.join(lookup, F.col("pu_location_id") == F.col("location_id"), "left")
        .cube(*keys)
        .agg(*[(F.grouping(key) == 1).alias(name) for key, name in keys.items()], F.sum("n").alias("trips"), F.sum("amount").alias("revenue"))
    )


def zone_importance(trips: DataFrame, zones: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Zones by the traffic that flows into them, where trips from important zones count for more.

    A zone passes ``damping`` of its importance on along its trips, and all zones
    share the rest, as well as what zones without trips would pass on. This is
    repeated until no value can be further than ``TOLERANCE`` of it from the
    solution. The flows are at most one row for each pair of zones; each few steps
    are checkpointed, so that plans stay short. Without zones the result is empty.
    """
    known = materialize(zones.select("location_id"))
    count = known.count()
    flows = trips.groupBy(F.col("pu_location_id").alias("source"), F.col("do_location_id").alias("target")).agg(F.count("*").alias("n"))
    for end in ("source", "target"):
        flows = flows.join(broadcast_if_bounded(known.select(F.col("location_id").alias(end))), end, "left_semi")
    flows = flows.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("source")))
    flows = materialize(flows)
    everything = Window.partitionBy()
    ranks = known.withColumn("importance", F.lit(1.0 / max(count, 1)))
    while count:
        before = ranks
        for _ in range(STEPS_AT_ONCE):
            passed = flows.join(ranks, F.col("source") == F.col("location_id")).groupBy("target").agg(F.sum(F.col("importance") * F.col("share")).alias("passed"))
            got = known.join(passed, F.col("location_id") == F.col("target"), "left").select("location_id", F.coalesce("passed", F.lit(0.0)).alias("passed"))
            kept_back = (1 - F.sum("passed").over(everything)) / count
            ranks = got.select("location_id", ((1 - damping) / count + damping * (F.col("passed") + kept_back)).alias("importance"))
        ranks = materialize(ranks)
        # Added up, not joined: Spark's size estimates of joined results would grow with every turn.
        both = ranks.unionByName(before.select("location_id", (-F.col("importance")).alias("importance")))
        moved = both.groupBy("location_id").agg(F.sum("importance").alias("by")).agg(F.sum(F.abs("by"))).first()[0]
        # All values together are at most this far from the solution, and none is below (1 - damping) / count.
        shrinks = damping**STEPS_AT_ONCE
        if moved * shrinks / (1 - shrinks) <= TOLERANCE * (1 - damping) / count:
            break
    arrivals = flows.groupBy("target").agg(F.sum("n").alias("trips_in"))
    joined = ranks.join(arrivals, F.col("location_id") == F.col("target"), "left")
    return joined.select("location_id", F.coalesce("trips_in", F.lit(0)).alias("trips_in"), "importance")


# Equivalent SQL (DuckDB) over raw ``taxi_trips`` and ``taxi_zones`` views.
TRIPS_UNDER_WAY_SQL = f"""
WITH timed AS (SELECT * FROM ({CLEANED_TRIPS_SQL}) WHERE dropoff_datetime >= pickup_datetime),
events AS (
  SELECT pu_location_id, date_trunc('minute', pickup_datetime) AS minute, 1 AS started, 0 AS ended FROM timed
  UNION ALL SELECT pu_location_id, date_trunc('minute', dropoff_datetime), 0, 1 FROM timed),
minutes AS (SELECT pu_location_id, minute, CAST(sum(started) AS BIGINT) AS started, CAST(sum(ended) AS BIGINT) AS ended FROM events GROUP BY 1, 2)
SELECT *, CAST(sum(started - ended) OVER (PARTITION BY pu_location_id ORDER BY minute) AS BIGINT) AS under_way FROM minutes
"""

ROUTE_DEMAND_SQL = f"""
WITH trips AS ({CLEANED_TRIPS_SQL})
SELECT pu_location_id, do_location_id, count(*) AS trips, count(*) / (SELECT count(*) FROM trips) AS trip_share,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance, avg(trip_duration_min) AS avg_trip_duration
FROM trips GROUP BY 1, 2 ORDER BY trips DESC, pu_location_id ASC NULLS LAST, do_location_id ASC NULLS LAST
"""

REVENUE_SUBTOTALS_SQL = f"""
SELECT pickup_date, borough, payment_type, grouping(pickup_date) = 1 AS all_dates, grouping(borough) = 1 AS all_boroughs,
       grouping(payment_type) = 1 AS all_payment_types, count(*) AS trips, sum(total_amount) AS revenue
FROM ({CLEANED_TRIPS_SQL}) LEFT JOIN taxi_zones ON pu_location_id = location_id
GROUP BY CUBE (pickup_date, borough, payment_type)
"""
