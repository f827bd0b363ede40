"""Helpers for UTC timestamps and fixed 24-hour days, independent of the session time zone."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

Instant = str | date | datetime

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)


def parse_instant(value: Instant | None) -> datetime:
    """Parse an ISO string, date or datetime into a UTC datetime. Naive values are assumed to be UTC."""
    text = value.isoformat() if isinstance(value, date) else value
    try:
        parsed = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        raise ValueError(
            f"expected a timestamp such as '2020-12-12' or '2020-12-12 06:30', got {value!r}"
        ) from None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_timeshift(value: int | str) -> timedelta:
    """Parse a whole number of days from an integer or a string."""
    if not re.fullmatch(r"[+-]?[0-9]+", str(value)):
        raise ValueError(f"expected a timeshift in whole days, got {value!r}")
    return int(value) * DAY


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def from_micros(count: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Useful because Spark collects timestamps as naive local times."""
    return EPOCH + timedelta(microseconds=count)


def time_span(df: DataFrame, time_column: str) -> tuple[datetime, datetime] | None:
    """Return a column's min and max timestamps, usable as literal scan bounds, or ``None`` if it has no values."""
    min_micros, max_micros = df.select(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    ).first()
    return (
        None
        if min_micros is None
        else (from_micros(min_micros), from_micros(max_micros))
    )


def every_n_days(first: Instant, step_days: int, count: int) -> list[datetime]:
    """Return ``count`` timestamps spaced ``step_days`` apart, starting at ``first``."""
    if step_days < 1 or count < 1:
        raise ValueError(
            f"step and count must be positive, got {step_days} and {count}"
        )
    start = parse_instant(first)
    return [start + i * step_days * DAY for i in range(count)]


def every_month(first: Instant, count: int) -> list[datetime]:
    """Return ``count`` timestamps on the same day of consecutive months, starting at ``first``."""
    start = parse_instant(first)
    offsets = (divmod(start.month - 1 + i, 12) for i in range(count))
    return [
        start.replace(year=start.year + years, month=month + 1)
        for years, month in offsets
    ]


def floor_div(dividend: Column, divisor: int) -> Column:
    """Apply exact integer floor division, so that timestamps before 1970 are bucketed consistently."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of the given width that contains ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by a fixed duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def day_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to midnight UTC."""
    return timestamp_micros(time_bucket(timestamp, DAY) * to_micros(DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))
