"""Sessionize events and merge overlapping ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_micros

from traitmill.functions.instants import to_micros, time_bucket


def merge_ranges(
    ranges: DataFrame, by: Sequence[str], max_gap: int, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's ranges (``first`` to ``last``) that overlap or are at most ``max_gap`` apart.

    The ``sums`` columns are summed per merged range. Each group is sorted in a single task, so callers should
    pre-aggregate events into time buckets. Group size is then bounded by the time span rather than the event count.
    """
    window = Window.partitionBy(*by).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_range = coalesce(col("first") - prev_max_end > max_gap, lit(True))
    numbered_df = ranges.withColumn("_opens", is_new_range.cast("int")).withColumn(
        "_stretch", F.sum("_opens").over(window)
    )
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    merged_df = numbered_df.groupBy(*by, "_stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *sum_exprs
    )
    return merged_df.drop("_stretch")


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session: ``keys``, ``first`` and ``last`` time in microseconds, and the named ``counts``.

    A session ends at an inactivity gap longer than ``max_gap``. A time bucket of that width cannot contain such a gap,
    so each bucket is first aggregated map-side to one row. This leaves few rows to sort, even for hot keys.
    """
    event_micros = unix_micros(time_col)
    count_exprs = [
        count_if(condition).alias(name) for name, condition in counts.items()
    ]
    valid_events = events.dropna(subset=[*keys, time_col])
    buckets = valid_events.groupBy(
        *keys, time_bucket(time_col, max_gap).alias("_bucket")
    ).agg(
        F.min(event_micros).alias("first"),
        F.max(event_micros).alias("last"),
        *count_exprs,
    )
    return merge_ranges(buckets, keys, to_micros(max_gap), sums=list(counts))
