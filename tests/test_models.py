"""Line fit against NumPy least squares; forecast against a held-out period."""

from __future__ import annotations

import numpy as np

from cabflow.operators import models, reports
from cabflow.operators.cleaning import clean_trips, clean_weather
from cabflow.sources.tables import read_trips, read_weather
from tests.conftest import duck
from tests.oracle import assert_same_rows


def _daily(spark, folder):
    return reports.daily_weather_demand(
        clean_trips(read_trips(spark, folder)), clean_weather(read_weather(spark, folder))
    )


def test_line_fit_matches_least_squares(spark, sf01):
    daily = _daily(spark, sf01)
    pts = [
        (r.precipitation, float(r.trips))
        for r in daily.collect()
        if r.precipitation is not None and not np.isnan(r.precipitation)
    ]
    x, y = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    r2 = 1 - (resid**2).sum() / ((y - y.mean()) ** 2).sum()
    got = models.precipitation_demand_fit(daily).first()
    assert got.n_days == len(pts)
    assert np.isclose(got.slope, slope) and np.isclose(got.intercept, intercept) and np.isclose(got.r_squared, r2)
    assert_same_rows([tuple(got)], duck(sf01).sql(models.PRECIPITATION_DEMAND_FIT_SQL).fetchall(), rel=1e-6)


def test_line_fit_with_one_distinct_x(spark):
    daily = spark.createDataFrame([(1.0, 10), (1.0, 20), (float("nan"), 99)], "precipitation double, trips bigint")
    got = models.precipitation_demand_fit(daily).first()
    assert got.n_days == 2 and got.slope is None and got.r_squared is None and got.intercept == 15.0


def test_forecast_beats_mean_on_held_out_days(spark, sf01):
    daily = _daily(spark, sf01)
    weather = clean_weather(read_weather(spark, sf01))
    out = models.daily_demand_forecast(daily, weather, horizon=7, holdout=28).collect()
    held = [r for r in out if r.role == "holdout"]
    train = [r for r in out if r.role == "train"]
    future = [r for r in out if r.role == "forecast"]
    assert len(held) == 28 and len(future) == 7
    assert max(r.pickup_date for r in train) < min(r.pickup_date for r in held)
    assert all(r.trips is None or r.pickup_date > max(h.pickup_date for h in held) for r in future)
    mean = np.mean([r.trips for r in train])
    model_err = np.mean([abs(r.forecast_trips - r.trips) for r in held])
    mean_err = np.mean([abs(mean - r.trips) for r in held])
    assert model_err < mean_err
