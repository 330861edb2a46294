"""Time expressions that do not depend on the session time zone.

Timestamps are instants; every bucket here is aligned to the Unix epoch, i.e. to
UTC, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from start to end, truncated toward zero, as BIGINT."""
    return trunc_div(micros(end) - micros(start), MICROS)


def trunc_div(numerator: Column, denominator: int) -> Column:
    """Integer division truncating toward zero (the remainder keeps the sign)."""
    return ((numerator - numerator % F.lit(denominator)) / F.lit(denominator)).cast("bigint")


def floor_to(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of the given width holding ts."""
    size = seconds * MICROS
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(size)).cast("bigint") * F.lit(size))


def bucket_index(ts: str | Column, seconds: int) -> Column:
    """Index of the epoch-aligned bucket holding ts."""
    return F.floor(micros(ts) / F.lit(seconds * MICROS)).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of ts in UTC."""
    return F.date_from_unix_date(bucket_index(ts, 86400).cast("int"))
