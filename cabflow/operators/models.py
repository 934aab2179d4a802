"""Weather-demand models over the per-date demand table.

The heavy part, reducing trips to one row per date, is the distributed
aggregation of :func:`cabflow.operators.reports.daily_weather_demand`. The
models then train on that per-date table: the line fit is a single
aggregation (Spark's ``regr_*`` functions), the forecast uses MLlib's
``LinearRegression``, whose normal-equation solver also aggregates across
partitions. The forecast checkpoints the per-date table first, so its
several passes never re-read the trips.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.operators.reports import DAILY_WEATHER_DEMAND_SQL
from cabflow.sources.workspace import materialize


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def precipitation_demand_fit(daily: DataFrame) -> DataFrame:
    """Least-squares line of daily trips against daily precipitation.

    One row: the number of dates used (precipitation neither NULL nor NaN),
    intercept, slope and R squared. With fewer than two distinct
    precipitation values the slope and R squared are NULL and the intercept
    is the mean of trips.
    """
    used = daily.where(_valid("precipitation")).select(
        F.col("precipitation").alias("x"), F.col("trips").cast("double").alias("y")
    )
    return used.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r_squared"),
    )


PRECIPITATION_DEMAND_FIT_SQL = f"""
WITH daily AS ({DAILY_WEATHER_DEMAND_SQL}),
     used AS (SELECT precipitation AS x, CAST(trips AS DOUBLE) AS y FROM daily
              WHERE precipitation IS NOT NULL AND NOT isnan(precipitation))
SELECT CAST(count(*) AS BIGINT) AS n_days,
       coalesce(regr_intercept(y, x), avg(y)) AS intercept,
       regr_slope(y, x) AS slope,
       regr_r2(y, x) AS r_squared
FROM used
"""

WEATHER_FEATURES = ["precipitation", "snow_fall", "snow_depth"]
FORECAST_FEATURES = [f"dow_{d}" for d in range(2, 8)] + ["day_index"] + WEATHER_FEATURES


def demand_features(days: DataFrame, origin: str) -> DataFrame:
    """Calendar and weather features of each date.

    Day-of-week indicators (Sunday is the baseline), a linear trend in days
    since ``origin``, and the three weather measures.
    """
    dow = F.dayofweek("pickup_date")
    return days.withColumns(
        {
            **{f"dow_{d}": (dow == d).cast("double") for d in range(2, 8)},
            "day_index": F.datediff("pickup_date", F.lit(origin).cast("date")).cast("double"),
        }
    )


def daily_demand_forecast(
    daily: DataFrame,
    weather: DataFrame,
    horizon: int = 14,
    holdout: int = 0,
    reg_param: float = 0.0,
) -> DataFrame:
    """Fit daily trips on calendar and weather, and forecast following days.

    Training dates are those with trips and a single valid weather row. The
    last ``holdout`` of them are withheld from training (for measuring
    accuracy). Forecast dates are the next ``horizon`` weather days after
    the last training date, with or without trips, so future days are
    forecast from their calendar and their observed weather.

    Returns one row per training, held-out and forecast date: the date, its
    actual trips (NULL where unknown), the model's trips, and a role of
    ``train``, ``holdout`` or ``forecast``.
    """
    # One row per date: small whatever the trip volume. Checkpointing it to
    # the shared checkpoint folder means the trip table is scanned once,
    # not once for every pass the model fit and scoring make.
    known = materialize(
        daily.where(_valid("precipitation") & _valid("snow_fall") & _valid("snow_depth")).select(
            "pickup_date", F.col("trips").cast("double").alias("trips"), *WEATHER_FEATURES
        )
    )
    ordered = known.select("pickup_date").orderBy(F.desc("pickup_date"))
    held = ordered.limit(holdout) if holdout > 0 else ordered.limit(0)
    train = known.join(held, "pickup_date", "left_anti")
    bounds = train.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        raise ValueError("no dates with both trips and valid weather to train on")
    origin, last_train = str(bounds["lo"]), str(bounds["hi"])

    dated = weather.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(c) for c in WEATHER_FEATURES]
    )
    future_days = (
        dated.where(
            (F.col("_rows") == 1)
            & (F.col("date") > F.lit(last_train).cast("date"))
            & _valid("precipitation")
            & _valid("snow_fall")
            & _valid("snow_depth")
        )
        .select(F.col("date").alias("pickup_date"), *WEATHER_FEATURES)
        .join(held, "pickup_date", "left_anti")
        .orderBy("pickup_date")
        .limit(horizon)
    )
    scoring = (
        held.join(known, "pickup_date")
        .withColumn("role", F.lit("holdout"))
        .unionByName(
            future_days.join(known.select("pickup_date", "trips"), "pickup_date", "left").withColumn(
                "role", F.lit("forecast")
            )
        )
        .unionByName(train.withColumn("role", F.lit("train")))
    )

    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    model = LinearRegression(
        featuresCol="features", labelCol="trips", regParam=reg_param, solver="normal"
    ).fit(assembler.transform(demand_features(train, origin)))
    scored = model.transform(assembler.transform(demand_features(scoring, origin)))
    return scored.select(
        "pickup_date",
        F.col("trips").cast("bigint").alias("trips"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_trips"),
        "role",
    )
