"""Time expressions: epoch seconds, wall time at a fixed offset, UTC text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EPOCH_SECONDS = 9_000_000_000_000


def as_date(value) -> _dt.date | None:
    """Parameter helper: accept a date, a datetime or ``YYYY-MM-DD`` text."""
    if value is None or isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.datetime):
        return value.date()
    return _dt.date.fromisoformat(str(value))


def midnight_utc(value) -> _dt.datetime | None:
    """00:00 UTC of a date parameter, as an aware datetime."""
    d = as_date(value)
    if d is None:
        return None
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def first_of_month(value) -> _dt.date:
    d = as_date(value)
    return d.replace(day=1)


def from_epoch(seconds: Column) -> Column:
    """Instant from epoch seconds; null for a null, and for seconds that no microsecond timestamp can hold."""
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def wall_time(ts: Column, offset_seconds: Column) -> Column:
    """Wall-clock time of an instant at a fixed UTC offset, as ``timestamp_ntz``.

    Keeps microseconds; the session time zone must be UTC.
    """
    shifted = F.timestamp_micros(F.unix_micros(ts) + offset_seconds.cast("bigint") * F.lit(1_000_000))
    return shifted.cast("timestamp_ntz")


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.f+Z``: the fraction of a second without trailing zeros,
    but at least one digit (``...:10.12Z``, a whole second ``...:00.0Z``)."""
    micros = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(ts.isNotNull(), F.concat(F.regexp_replace(micros, "0{1,5}$", ""), F.lit("Z")))
