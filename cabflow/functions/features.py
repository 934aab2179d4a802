"""Derived trip features: keyed pseudo-random buckets, durations, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_bucket(salt: str, key: Column | str, low: int, high: int) -> Column:
    """A reproducible integer in ``[low, high]`` derived from ``key``.

    The first 8 hex digits of ``md5(salt + ":" + key)``, read as an unsigned
    number, taken modulo the width of the range. The same key always lands in
    the same bucket whatever the partitioning, unlike ``rand()``, and the
    expression is deterministic, so filters can still be pushed below it.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("int")


def wallclock_seconds(c: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ reading, zone-free.

    Built from the calendar date and the clock fields, so no session time
    zone ever enters: on a spring-forward day, 01:50 to 03:10 is 80 minutes
    of wall clock whatever ``spark.sql.session.timeZone`` says.
    """
    c = _col(c)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * F.lit(86400) + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60) + F.second(c)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end`` on the wall clock."""
    return wallclock_seconds(end) - wallclock_seconds(start)


def rounded_mean_of_seconds_as_minutes(total_seconds: Column, n: Column, places: int = 4) -> Column:
    """Exact mean of durations in minutes, rounded half away from zero.

    ``total_seconds`` is the sum of whole-second durations and ``n`` how many
    there are. The mean ``total_seconds / (60 n)`` is rounded with exact
    integer division on decimals (``div``), so ties round the same way on
    every engine instead of depending on binary floating point. NULL when
    ``n`` is 0 or NULL.
    """
    scale = 10**places
    s = total_seconds.cast("decimal(38,0)")
    count = n.cast("decimal(38,0)")
    numerator = F.abs(s) * F.lit(2 * scale) + F.lit(60) * count
    denominator = F.lit(120) * count
    quotient = F.when(count > 0, F.call_function("div", numerator, denominator))
    signed = F.when(s < 0, -quotient).otherwise(quotient)
    return signed.cast("double") / F.lit(float(scale))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wallclock_to_instant(c: Column | str) -> Column:
    """A TIMESTAMP_NTZ wall-clock reading as a TIMESTAMP, read as if in UTC.

    The mapping involves no time zone, so it keeps order and differences
    exactly (the hour a spring clock change skips stays distinct). Streaming
    watermarks need such an instant-typed event time.
    """
    return F.timestamp_seconds(wallclock_seconds(c))


def instant_to_wallclock(c: Column | str) -> Column:
    """Inverse of :func:`wallclock_to_instant`."""
    return F.timestamp_add("SECOND", F.unix_seconds(_col(c)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
