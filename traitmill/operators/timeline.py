"""Per-key as-of aggregation that scales linearly with row count and keeps partitions balanced.

Joining probes (the key and timestamp pairs to look up) to earlier events costs a cross product per key. Instead, both
are unioned into one sorted timeline, where a running aggregate gives each probe the result over the preceding events.
As-of joins and trailing sums are both built on this.

The timeline is range-partitioned by key and time into equal-sized ranges. Boundaries may fall inside a hot key or
between rows with the same timestamp. A range that starts partway through a key begins with a carry-over row holding
the aggregate of that key's events in all earlier ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
)

from traitmill.operators.reshape import search_sorted, union_by_name
from traitmill.sources.scratch import Scratch

TIME_COLUMN = "_at"
MIN_RANGE_ROWS_SETTING = "spark.traitmill.minRangeRows"
DEFAULT_MIN_RANGE_ROWS = 20_000

_SAMPLES_PER_RANGE, _MOST_SAMPLES = 500, 1_000_000
_RANGE_COLUMN = "_range"
# Breaks ties between rows with the same timestamp: events get negative values, so they sort before probes.
_TIE_BREAK_COLUMN = "_turn"

AggregateFn = Callable[[str], Column]


def aggregate_events_asof(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    agg_fn: AggregateFn,
    *,
    since_first_probe: bool = False,
    scratch: Scratch | None = None,
) -> DataFrame:
    """For each probe, aggregate its key's events at or before its timestamp. The result is null if there are none.

    Both DataFrames must have ``key`` and ``TIME_COLUMN``, a timestamp in microseconds. All other columns of ``events``
    are aggregated. ``agg_fn`` must ignore nulls and be able to merge its partial results, like ``F.sum`` or ``F.max``.

    Events are scanned once and filtered to those needed by a probe. Set ``since_first_probe`` only if events before
    a key's first probe can also be dropped, such as when only differences between totals are used. The timeline is
    materialized in ``scratch``, by default in a directory that persists after the call.
    """
    spark = probes.sparkSession
    value_cols = [name for name in events.columns if name not in (key, TIME_COLUMN)]
    non_null_events = events.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in value_cols)
    )
    filtered = _filter_to_probe_spans(non_null_events, probes, key, since_first_probe)
    row_id = monotonically_increasing_id()
    timeline = union_by_name(
        [
            probes.withColumn(_TIE_BREAK_COLUMN, row_id),
            filtered.withColumn(_TIE_BREAK_COLUMN, -1 - row_id),
        ]
    )
    timeline = (scratch or Scratch(spark)).materialize(timeline)

    num_rows = timeline.count()
    min_range_rows = int(
        spark.conf.get(MIN_RANGE_ROWS_SETTING, str(DEFAULT_MIN_RANGE_ROWS))
    )
    num_ranges = max(
        min(
            num_rows // max(min_range_rows, 1),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
        1,
    )
    agg_exprs = {name: agg_fn(name) for name in value_cols}
    partitioned = _partition_by_range(
        timeline, key, agg_exprs, num_ranges, num_rows
    ).repartitionById(num_ranges, col(_RANGE_COLUMN))

    running_window = (
        Window.partitionBy(key, _RANGE_COLUMN)
        .orderBy(TIME_COLUMN, _TIE_BREAK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_aggs = partitioned.withColumns(
        {name: expr.over(running_window) for name, expr in agg_exprs.items()}
    )
    return running_aggs.filter(col(_TIE_BREAK_COLUMN) >= 0).drop(
        _TIE_BREAK_COLUMN, _RANGE_COLUMN
    )


def _filter_to_probe_spans(
    events: DataFrame, probes: DataFrame, key: str, since_first_probe: bool
) -> DataFrame:
    """Filter events to the keys in ``probes``, up to each key's last probe.

    Spark broadcasts the spans if they are small enough. Otherwise the second join key forces a separate shuffle,
    which adaptive query execution needs to split a hot key.
    """
    spans = probes.groupBy(col(key).alias("_key")).agg(
        F.min(TIME_COLUMN).alias("_first"), F.max(TIME_COLUMN).alias("_last")
    )
    cast_key = col("_key").try_cast(events.schema[key].dataType)
    same_key = (col(key) == col("_key")) & (F.hash(key) == F.hash(cast_key))
    in_span = F.expr(
        f"{TIME_COLUMN} BETWEEN _first AND _last"
        if since_first_probe
        else f"{TIME_COLUMN} <= _last"
    )
    return events.join(spans, same_key & in_span, "left_semi")


def _partition_by_range(
    timeline: DataFrame,
    key: str,
    agg_exprs: Mapping[str, Column],
    num_ranges: int,
    num_rows: int,
) -> DataFrame:
    """Assign each row a range id and add carry-over rows, which have a null timestamp so they sort first."""
    if num_ranges == 1:
        return timeline.withColumn(_RANGE_COLUMN, lit(0))
    sort_key = struct(key, TIME_COLUMN, _TIE_BREAK_COLUMN)
    sample = timeline.sample(
        min(num_ranges * _SAMPLES_PER_RANGE, _MOST_SAMPLES, num_rows) / num_rows, seed=0
    )
    bounds_df = sample.select(
        sort_array(collect_list(sort_key)).alias("places")
    ).selectExpr(
        f"transform(sequence(1L, {num_ranges - 1}), n -> get(places, int(n * size(places) div {num_ranges}))) AS cuts"
    )
    bounds = from_json(
        lit(bounds_df.select(to_json("cuts")).first()[0]),
        bounds_df.schema["cuts"].dataType,
    )
    with_range_id = timeline.withColumn(
        _RANGE_COLUMN, search_sorted(bounds, num_ranges - 1, sort_key)
    )

    is_boundary_key = col(key) == get(bounds, col(_RANGE_COLUMN))[key]
    range_aggs = (
        with_range_id.filter(is_boundary_key)
        .groupBy(key, _RANGE_COLUMN)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    running_window = Window.partitionBy(key).orderBy(_RANGE_COLUMN)
    carry_over = range_aggs.withColumns(
        {name: expr.over(running_window) for name, expr in agg_exprs.items()}
    )
    return union_by_name(
        [with_range_id, carry_over.withColumn(_RANGE_COLUMN, col(_RANGE_COLUMN) + 1)]
    )
