"""Trailing windows ("the last 30 days") for features written in Python or in SQL.

Both bounds are exclusive: an event exactly at the snapshot, or exactly one window length before it, is excluded.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, when

from traitmill.functions.instants import shift

_UNITS = {"h": timedelta(hours=1), "d": timedelta(days=1), "w": timedelta(weeks=1)}
_WINDOW_PATTERN = re.compile(r"([1-9][0-9]*) ?(h|hours?|d|days?|w|weeks?)?")
_MASKED_SQL_TYPES = ("string", "long", "double", "boolean")


@dataclass(frozen=True, order=True)
class TrailingWindow:
    """A time window that ends at a snapshot. ``label`` identifies it in feature names."""

    length: timedelta
    label: str = field(compare=False)

    @classmethod
    def of(cls, window: WindowLike) -> TrailingWindow:
        """Parse a window such as ``30``, ``"30d"``, ``"30 days"``, ``"12h"`` or ``"2 weeks"``."""
        if isinstance(window, cls):
            return window
        match = _WINDOW_PATTERN.fullmatch(str(window))
        if not match:
            raise ValueError(
                f"expected a window such as '14d' or '30 days', got {window!r}"
            )
        count, unit = int(match[1]), (match[2] or "d")[0]
        return cls(count * _UNITS[unit], f"{count}{unit}")

    def holds(self, time_column: str, snapshot: Column | datetime) -> Column:
        """Check whether ``time_column`` falls within the window; null for a null timestamp.

        With a literal snapshot, both bounds are constant-folded and pushed down to the Parquet scan.
        """
        end = lit(snapshot)
        return (col(time_column) > shift(end, -self.length)) & (col(time_column) < end)

    def mask(
        self, value: Column, time_column: str, snapshot: Column | datetime
    ) -> Column:
        """Return ``value`` inside the window and null outside it. Works with any data type and aggregate function."""
        return when(self.holds(time_column, snapshot), value)


WindowLike = TrailingWindow | str | int


def register_window_functions(spark: SparkSession) -> None:
    """Register the window predicate and one mask per data type as temporary SQL functions.

    Call them as ``is_time_window(snapshot, event_time, '30 days')`` and
    ``time_windowed_double(value, snapshot, event_time, '30 days')``, or its ``_string``, ``_long`` and
    ``_boolean`` variants. Spark inlines SQL functions, so they add no overhead over handwritten expressions.
    """
    if spark.catalog.functionExists(f"time_windowed_{_MASKED_SQL_TYPES[-1]}"):
        return
    parameters = "snapshot TIMESTAMP, event_time TIMESTAMP, span INTERVAL"
    # Measure the interval with TIMESTAMP_NTZ so that a day is 24 hours in every session time zone.
    span_micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', TIMESTAMP_NTZ '1970-01-01' + span)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION is_time_window({parameters}) RETURNS BOOLEAN "
        f"RETURN unix_micros(snapshot) - unix_micros(event_time) BETWEEN 1 AND {span_micros} - 1"
    )
    for sql_type in _MASKED_SQL_TYPES:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION time_windowed_{sql_type}(value {sql_type}, {parameters}) "
            f"RETURNS {sql_type} RETURN if(is_time_window(snapshot, event_time, span), value, NULL)"
        )
