"""Column-level building blocks: parsers, keyed hashing and exact rounding."""

from cabflow.functions.parsing import (
    parse_month_first_date,
    parse_measure,
    parse_wallclock_timestamp,
)
from cabflow.functions.features import (
    keyed_bucket,
    duration_seconds,
    rounded_mean_of_seconds_as_minutes,
)

__all__ = [
    "parse_month_first_date",
    "parse_measure",
    "parse_wallclock_timestamp",
    "keyed_bucket",
    "duration_seconds",
    "rounded_mean_of_seconds_as_minutes",
]
