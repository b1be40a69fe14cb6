"""UTC time buckets computed from epoch values.

Every bucket here is derived from ``unix_seconds``/``unix_micros``, so the
result does not depend on the session time zone, and all of them stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def ts_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(ts) -> Column:
    """Seconds since the epoch, floored (drops the milliseconds)."""
    return F.unix_seconds(ts_col(ts))


def trunc_second(ts) -> Column:
    return F.timestamp_seconds(whole_seconds(ts))


def trunc_minute(ts) -> Column:
    s = whole_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(60)))


def utc_date(ts) -> Column:
    """Calendar day of the instant in UTC."""
    s = whole_seconds(ts)
    return F.date_from_unix_date(F.floor(s / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    return F.floor(F.pmod(whole_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def year_month(ts) -> Column:
    """``year * 100 + month`` of the UTC date, the event table's partition key."""
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def seconds_between(start, end) -> Column:
    """Whole seconds of ``end`` minus whole seconds of ``start``.

    0.900 to 1.100 gives 1, as when both sides are truncated to the second.
    """
    return (whole_seconds(end) - whole_seconds(start)).cast("long")


def utc_day_range(ts, start: str, end: str) -> Column:
    """``start <= UTC date of ts <= end`` (ISO dates), as instant bounds.

    Written as a comparison with two constant instants, so Parquet statistics
    and partition pruning can use it, unlike a filter on the derived date.
    """
    lo = F.timestamp_seconds(F.unix_date(F.to_date(F.lit(start))).cast("long") * F.lit(SECONDS_PER_DAY))
    hi = F.timestamp_seconds(F.unix_date(F.date_add(F.to_date(F.lit(end)), 1)).cast("long") * F.lit(SECONDS_PER_DAY))
    col = ts_col(ts)
    return (col >= lo) & (col < hi)
