"""Strict text parsers for the raw trip and weather feeds.

Each parser first checks the exact shape of the text with a regular
expression and only then lets Spark's ``try_`` conversions validate the
calendar (month lengths, leap years, hour 0 to 23). Anything else becomes
NULL (dates, timestamps) or NaN (weather measures), never an exception, so
one malformed record cannot abort a job whatever the ANSI setting is.

All patterns end with ``\\z`` rather than ``$``: Java's ``$`` also matches
before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only the shape; which months and days exist is left to the conversion.
MONTH_FIRST_DATE_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
MONTH_FIRST_DATE_FORMAT = "M-d-yyyy"

# One or more ASCII digits, optionally a point and one or more digits.
MEASURE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# yyyy-MM-dd HH:mm:ss and nothing around it.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month_first_date(
    c: Column | str,
    pattern: str = MONTH_FIRST_DATE_PATTERN,
    fmt: str = MONTH_FIRST_DATE_FORMAT,
) -> Column:
    """Month-first text such as ``3-1-2016`` or ``03-01-2016`` as a DATE.

    Day-first, ISO, slashed, padded and impossible dates (``2-30-2016``)
    give NULL. ``pattern`` and ``fmt`` let a caller accept another layout.
    """
    c = _col(c)
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def parse_measure(c: Column | str, invalid_as_null: bool = False) -> Column:
    """Unsigned decimal text as a DOUBLE; anything else as NaN.

    Trace marks (``T``), missing marks (``M``), negatives, ``.5``, exponent
    forms, empty or padded text and NULL are all invalid. With
    ``invalid_as_null`` they become NULL instead of NaN.
    """
    c = _col(c)
    invalid = F.lit(None).cast("double") if invalid_as_null else F.lit(float("nan"))
    return F.when(c.rlike(MEASURE_PATTERN), c.try_cast("double")).otherwise(invalid)


def parse_wallclock_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a TIMESTAMP_NTZ wall-clock time.

    The value is never shifted through a time zone, so the hour skipped by a
    spring clock change stays a valid reading. A ``T`` separator, fractions,
    padding, impossible dates and ``24:00:00`` give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))
