"""Small hand-made raw tables with the source schemas."""

from __future__ import annotations

from cabflow.sources.tables import TRIP_COLUMN_TYPES, WEATHER_TEXT_COLUMNS

TRIP_DDL = ", ".join(f"{c} {t}" for c, t in TRIP_COLUMN_TYPES.items())
WEATHER_DDL = ", ".join(f"{c} string" for c in WEATHER_TEXT_COLUMNS)
ZONE_DDL = "location_id int, borough string, zone string, service_zone string"

TRIP_DEFAULTS = dict(
    vendor_id=1,
    tpep_pickup_datetime="2016-03-01 10:00:00",
    tpep_dropoff_datetime="2016-03-01 10:10:00",
    passenger_count=1,
    trip_distance=1.0,
    ratecode_id=1,
    store_and_fwd_flag="N",
    pu_location_id=1,
    do_location_id=2,
    payment_type=1,
    fare_amount=10.0,
    extra=0.5,
    mta_tax=0.5,
    tip_amount=1.0,
    tolls_amount=0.0,
    improvement_surcharge=0.3,
    total_amount=12.3,
)


def trips(spark, *rows: dict):
    """Raw trips; each row gives ``trip_id`` and any columns that differ from the defaults."""
    data = []
    for r in rows:
        full = {**TRIP_DEFAULTS, **r}
        data.append(tuple(full.get(c) if c != "trip_id" else r["trip_id"] for c in TRIP_COLUMN_TYPES))
    return spark.createDataFrame(data, TRIP_DDL)


def weather(spark, *rows: tuple):
    """Raw weather rows of (date, precipitation, snow_fall, snow_depth) text."""
    data = [(d, "40", "30", "35.0", p, s, sd) for d, p, s, sd in rows]
    return spark.createDataFrame(data, WEATHER_DDL)
