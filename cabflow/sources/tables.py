"""Readers for the three raw sources: trips, daily weather and zones.

Sources live under one base location with fixed names (``taxi_trips``,
``weather_daily``, ``taxi_zones``), as Parquet files or directories, or as CSV
files with a header. The readers never infer types from the data: text
columns stay text so the strict parsers in :mod:`cabflow.functions` always
see the file's own characters, and CSV numbers are converted by column name
with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIPS = "taxi_trips"
WEATHER = "weather_daily"
ZONES = "taxi_zones"

# Raw trip columns and the Spark SQL type each one is read as.
TRIP_COLUMN_TYPES: dict[str, str] = {
    "trip_id": "bigint",
    "vendor_id": "int",
    "tpep_pickup_datetime": "string",
    "tpep_dropoff_datetime": "string",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecode_id": "int",
    "store_and_fwd_flag": "string",
    "pu_location_id": "int",
    "do_location_id": "int",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}

# Weather columns, all kept as text until cleaning.
WEATHER_TEXT_COLUMNS = [
    "date",
    "maximum_temperature",
    "minimum_temperature",
    "average_temperature",
    "precipitation",
    "snow_fall",
    "snow_depth",
]

ZONE_COLUMN_TYPES: dict[str, str] = {
    "location_id": "int",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

# Columns the summary job needs, with the type it needs them in.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    TRIPS: {
        "trip_id": "bigint",
        "tpep_pickup_datetime": "string",
        "tpep_dropoff_datetime": "string",
        "trip_distance": "double",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
    },
    WEATHER: {
        "date": "string",
        "precipitation": "string",
        "snow_fall": "string",
        "snow_depth": "string",
    },
}


class MissingSourceError(FileNotFoundError):
    """A named source is absent from the base location."""


class SchemaMismatchError(ValueError):
    """A source lacks a required column or carries it with the wrong type."""


def source_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of source ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def _read_parquet_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = source_path(base, name)
    try:
        df = spark.read.parquet(path)
        _ = df.schema  # resolve now, so a missing source fails here by name
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingSourceError(f"source '{name}' not found at {path}") from exc
        raise


def read_trips(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Raw trip records from ``base``, columns as delivered (CSV: numbers by name)."""
    if fmt == "csv":
        return _checked(read_trips_csv, spark, base, TRIPS)
    return _read_parquet_source(spark, base, TRIPS)


def read_weather(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Raw daily weather from ``base``, columns as stored (CSV: all text)."""
    if fmt == "csv":
        return _checked(read_weather_csv, spark, base, WEATHER)
    return _read_parquet_source(spark, base, WEATHER)


def read_zones(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """The zone lookup from ``base`` (CSV: location ids converted to int)."""
    if fmt == "csv":
        raw = _checked(lambda s, p: _csv_reader(s, None, False).csv(p), spark, base, ZONES)
        return raw.select(
            [
                (F.col(f"`{c}`").try_cast("int") if _snake(c) == "location_id" else F.col(f"`{c}`")).alias(_snake(c))
                for c in raw.columns
            ]
        )
    return _read_parquet_source(spark, base, ZONES)


def _checked(reader, spark: SparkSession, base: str, name: str) -> DataFrame:
    path = source_path(base, name, "csv")
    try:
        df = reader(spark, path)
        _ = df.schema
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingSourceError(f"source '{name}' not found at {path}") from exc
        raise


# Header spellings used by published taxi trip files, and the column each means.
TRIP_HEADER_ALIASES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}


def _snake(name: str) -> str:
    return "_".join(name.strip().lower().split())


def _csv_reader(spark: SparkSession, null_value: str | None, multiline: bool):
    # Values are kept exactly as written: no whitespace trimming. Quoted
    # values spanning lines need ``multiline``, which makes each file one
    # unsplittable task, so it is off unless asked for.
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader


def read_trips_csv(
    spark: SparkSession, path: str, null_value: str | None = None, multiline: bool = False
) -> DataFrame:
    """Trip records from CSV with a header; numbers converted by column name.

    Every column is read as text first (no inference pass over the data),
    then the known numeric columns are converted with ``try_cast`` so a bad
    value becomes NULL instead of failing the scan. Unknown columns stay text.
    ``null_value`` names the text that stands for NULL, if not an empty field;
    ``multiline`` allows quoted values that span lines.
    """
    raw = _csv_reader(spark, null_value, multiline).csv(path)
    cols = []
    for c in raw.columns:
        name = TRIP_HEADER_ALIASES.get(_snake(c), _snake(c))
        target = TRIP_COLUMN_TYPES.get(name, "string")
        col = F.col(f"`{c}`")
        cols.append((col if target == "string" else col.try_cast(target)).alias(name))
    return raw.select(cols)


def read_weather_csv(
    spark: SparkSession, path: str, null_value: str | None = None, multiline: bool = False
) -> DataFrame:
    """Daily weather from CSV with a header, all text, names in snake_case.

    Headers such as ``snow fall`` become ``snow_fall``.
    """
    raw = _csv_reader(spark, null_value, multiline).csv(path)
    return raw.select([F.col(f"`{c}`").alias(_snake(c)) for c in raw.columns])


def ingest_sources(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """What each source under ``base`` holds: one row per source.

    The sources (``fmt`` ``parquet`` or ``csv``) are read in place from any
    Hadoop-compatible location; nothing is copied to local disk. A missing
    source fails with its name. Row counts are plain ``count(*)``
    aggregates, which Parquet answers from footers.
    """
    frames = {
        "trips": read_trips(spark, base, fmt),
        "weather": read_weather(spark, base, fmt),
        "zones": read_zones(spark, base, fmt),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("source"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for label, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("found_type", T.StringType(), True),
        T.StructField("ok", T.BooleanType(), False),
    ]
)


def _found_types(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def schema_findings(schemas: dict[str, T.StructType]) -> list[tuple[str, str, str | None, bool]]:
    """(source, column, found type, ok) for every required column."""
    rows = []
    for source, required in REQUIRED_COLUMNS.items():
        found = _found_types(schemas[source])
        for name, wanted in required.items():
            got = found.get(name)
            rows.append((source, name, got, got == wanted))
    return rows


def check_source_schemas(spark: SparkSession, base: str) -> DataFrame:
    """One row per required column of the raw trip and weather sources.

    Only the sources' schemas are consulted (file footers), no data is read.
    Names are matched exactly, case included.
    """
    trips = _read_parquet_source(spark, base, TRIPS)
    weather = _read_parquet_source(spark, base, WEATHER)
    rows = schema_findings({TRIPS: trips.schema, WEATHER: weather.schema})
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def require_source_schemas(trips: DataFrame, weather: DataFrame, keys: Sequence[str] = ()) -> None:
    """Raise :class:`SchemaMismatchError` unless both sources are usable.

    With ``keys``, trips need those columns, of any type, in place of ``trip_id``.
    """
    bad = [r for r in schema_findings({TRIPS: trips.schema, WEATHER: weather.schema}) if not r[3]]
    if keys:
        bad = [r for r in bad if r[:2] != (TRIPS, "trip_id")]
        bad += [(TRIPS, key, None, False) for key in keys if key not in trips.columns]
    if bad:
        detail = ", ".join(f"{s}.{c} is {t or 'missing'}" for s, c, t, _ in bad)
        raise SchemaMismatchError(f"sources do not fit the job: {detail}")


# Equivalent SQL (DuckDB) over views named after the sources.
SOURCE_INGEST_SQL = """
SELECT 'trips' AS source, (SELECT CAST(count(*) AS BIGINT) FROM taxi_trips) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'taxi_trips')
         AS column_count
UNION ALL
SELECT 'weather', (SELECT CAST(count(*) AS BIGINT) FROM weather_daily),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'weather_daily')
UNION ALL
SELECT 'zones', (SELECT CAST(count(*) AS BIGINT) FROM taxi_zones),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'taxi_zones')
"""

SOURCE_SCHEMA_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, '{name}' AS column_name,
       (SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                              WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                              ELSE lower(data_type) END
        FROM information_schema.columns
        WHERE table_name = '{source}' AND column_name = '{name}') AS found_type,
       coalesce((SELECT CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                                       WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                                       ELSE lower(data_type) END
                 FROM information_schema.columns
                 WHERE table_name = '{source}' AND column_name = '{name}') = '{wanted}', false) AS ok"""
    for source, required in REQUIRED_COLUMNS.items()
    for name, wanted in required.items()
)
