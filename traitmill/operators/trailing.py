"""Trailing-window aggregations of events, as of each snapshot in a spine.

Sums and counts avoid a pairwise join between events and snapshots. The strategy depends on the spine:

* One shared snapshot: a time-bounded scan and a single aggregation by id.
* Multiple shared snapshots: events are pre-aggregated between window boundaries, giving a bounded number of subtotals
  per id. These are collected into one row, from which each snapshot's sums are computed without further grouping.
* Per-entity snapshots: a window's sum is the difference between two running totals along the timeline.

Other aggregates need the raw events; ``events_in_window`` pairs each snapshot with only the events in its window.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    lit,
    struct,
    unix_micros,
)

from traitmill.functions.instants import to_micros, time_bucket
from traitmill.functions.money import CENTS, to_cents
from traitmill.functions.text import quote_identifier
from traitmill.functions.windows import TrailingWindow, WindowLike
from traitmill.operators.reshape import search_sorted, with_columns_no_pushdown
from traitmill.operators.spine import SNAPSHOT_COLUMN, Spine, explode_snapshots
from traitmill.operators.timeline import TIME_COLUMN, aggregate_events_asof
from traitmill.sources.scratch import Scratch
from traitmill.sources.small_tables import literal_array

WINDOW_PLACEHOLDER = "{time_window}"

# Fractional values are split into integer components: multiples of _HIGH, units and millionths. Their running totals
# are exact and much cheaper than decimals. Values too large to split are summed separately as floating point.
_HIGH, _VAST = f"{2**30}D", f"{2**62}D"


@dataclass(frozen=True)
class Measure:
    """A per-event value to sum. ``{time_window}`` in its name is replaced by each window's label.

    Values must be finite. With per-entity snapshots, fractional values are rounded to six decimal places.
    """

    name: str
    value: Column
    divisor: float | None = None

    @classmethod
    def count(cls, name: str, condition: Column) -> Measure:
        """Create a measure that counts the events matching ``condition``."""
        return cls(name, condition.cast("long"))

    @classmethod
    def money(cls, name: str, amount: Column) -> Measure:
        """Create a measure that sums monetary amounts exactly."""
        return cls(name, to_cents(amount), CENTS)

    def feature_name(self, window: TrailingWindow) -> str:
        """Return this measure's output column name for ``window``."""
        return self.name.replace(WINDOW_PLACEHOLDER, window.label)


def trailing_sums(
    spine: Spine,
    events: DataFrame,
    time_col: str,
    measures: Sequence[Measure],
    windows: Iterable[WindowLike],
    *,
    keep_gaps: bool = True,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Sum each measure over each window, returning id, ``snapshot_ts`` and one column per measure and window.

    With ``keep_gaps``, a snapshot has a row if its entity has any event at or before it, and a sum is null if the
    window has no non-null values. Pass ``False`` if gaps will be filled with 0 anyway; old events and events with only
    zero or null values are then filtered at the scan, and a zero sum may appear as 0, null or a missing row.

    The result may contain ids that are not in the spine; joining it to the spine removes them. Pass ``scratch`` to
    hold the intermediate table if it should be cleaned up afterwards.
    """
    windows = [TrailingWindow.of(window) for window in windows]
    measures_by_slot = {
        f"_value_{index}": measure for index, measure in enumerate(measures)
    }
    events = spine.in_reach(
        events, time_col, None if keep_gaps else max(windows).length
    )
    with_measures = with_columns_no_pushdown(
        events, {slot: measure.value for slot, measure in measures_by_slot.items()}
    )
    projected = with_measures.select(
        spine.id_column, unix_micros(time_col).alias(TIME_COLUMN), *measures_by_slot
    )
    if spine.shared_snapshots and not keep_gaps:
        projected = projected.filter(
            " OR ".join(f"{slot} != 0" for slot in measures_by_slot)
        )
    if len(spine.shared_snapshots) > 1:
        subtotals = _preaggregate_events(
            spine, projected, list(measures_by_slot), windows
        )
        agg_input = _collect_recent_subtotals(
            spine, subtotals, list(measures_by_slot), windows, keep_gaps
        )
        types = dict(
            subtotals.select(
                [F.sum(slot).alias(slot) for slot in measures_by_slot]
            ).dtypes
        )
        build_sum_sql = partial(_sum_recent_sql, types=types)
    elif spine.shared_snapshots:
        agg_input, build_sum_sql = (
            _get_events_with_age(spine, projected, windows, keep_gaps),
            _sum_by_age_sql,
        )
    else:
        fractional = {
            name for name, dtype in projected.dtypes if dtype in ("double", "float")
        }
        agg_input = _running_totals_at_bounds(
            spine,
            projected,
            list(measures_by_slot),
            windows,
            keep_gaps,
            fractional,
            scratch,
        )
        build_sum_sql = partial(
            _window_delta_sql, keep_gaps=keep_gaps, fractional=fractional
        )

    sum_exprs = [
        F.expr(
            f"{build_sum_sql(slot, window)}{_divisor_sql(measure)} AS {quote_identifier(measure.feature_name(window))}"
        )
        for slot, measure in measures_by_slot.items()
        for window in windows
    ]
    if len(spine.shared_snapshots) > 1:
        return agg_input.select(*spine.keys, *sum_exprs)
    if not spine.shared_snapshots:
        return agg_input.groupBy(*spine.keys).agg(*sum_exprs)
    # Group by id only, so the result is already partitioned for the join to the spine.
    sums_by_id = agg_input.groupBy(spine.id_column).agg(*sum_exprs)
    snapshot = explode_snapshots(spine.shared_snapshots).alias(SNAPSHOT_COLUMN)
    return sums_by_id.select(
        spine.id_column, snapshot, *map(quote_identifier, sums_by_id.columns[1:])
    )


def trailing_aggregates(
    events: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    snapshot: datetime,
    windows: Iterable[WindowLike],
    build_aggs: Callable[[TrailingWindow, Column], Iterable[Column]],
) -> DataFrame:
    """Compute arbitrary aggregates over several windows before one snapshot, in one bounded scan and one shuffle.

    ``build_aggs`` is called with each window and its in-window predicate, and returns named aggregate columns.
    Groups with no events in the longest window are omitted.
    """
    windows = [TrailingWindow.of(window) for window in windows]
    agg_exprs = [
        expr
        for window in windows
        for expr in build_aggs(window, window.holds(time_col, snapshot))
    ]
    return (
        events.filter(max(windows).holds(time_col, snapshot))
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def events_in_window(
    spine: Spine, events: DataFrame, time_col: str, window: WindowLike
) -> DataFrame:
    """Pair each event with every ``snapshot_ts`` of its entity whose window contains the event.

    Group the result by ``spine.keys`` to compute any point-in-time aggregate. Events are joined only to snapshots in
    the same or the next window-sized time bucket. Shared snapshots need no join, so the result may then contain ids
    that are not in the spine. For sums and counts ``trailing_sums`` is cheaper, as it never duplicates events.
    """
    window = TrailingWindow.of(window)
    recent_events = spine.in_reach(events, time_col, window.length)
    if spine.shared_snapshots:
        paired = recent_events.withColumn(
            SNAPSHOT_COLUMN, explode_snapshots(spine.shared_snapshots)
        )
    else:
        snapshot_bucket = time_bucket(SNAPSHOT_COLUMN, window.length)
        snapshots = spine.rows.withColumn(
            "_bucket", explode(array(snapshot_bucket - 1, snapshot_bucket))
        )
        bucketed = recent_events.withColumn(
            "_bucket", time_bucket(time_col, window.length)
        )
        paired = bucketed.join(snapshots, [spine.id_column, "_bucket"]).drop("_bucket")
    return paired.filter(window.holds(time_col, col(SNAPSHOT_COLUMN)))


def one_row_per_window(
    wide_df: DataFrame,
    keys: Sequence[str],
    window_days: Sequence[int],
    measure_names: Sequence[str],
) -> DataFrame:
    """Unpivot the ``<name>_<days>d`` columns into one row per ``window_days`` value, with one column per measure."""
    stack_args = ", ".join(
        f"{days}, {', '.join(f'{name}_{days}d' for name in measure_names)}"
        for days in window_days
    )
    return wide_df.selectExpr(
        *keys,
        f"stack({len(window_days)}, {stack_args}) AS (window_days, {', '.join(measure_names)})",
    )


def _divisor_sql(measure: Measure) -> str:
    return f" / {measure.divisor}D" if measure.divisor else ""


def _get_events_with_age(
    spine: Spine, events: DataFrame, windows: Sequence[TrailingWindow], keep_gaps: bool
) -> DataFrame:
    """Return the events needed for the single shared snapshot, with their ``_age`` relative to it."""
    snapshots = spine.shared_snapshots
    max_window_micros = to_micros(max(windows).length)
    with_age = events.withColumn(SNAPSHOT_COLUMN, explode_snapshots(snapshots))
    with_age = with_age.withColumn(
        "_age", unix_micros(SNAPSHOT_COLUMN) - col(TIME_COLUMN)
    )
    return with_age.filter(
        "_age >= 0" if keep_gaps else f"_age > 0 AND _age < {max_window_micros}"
    )


def _preaggregate_events(
    spine: Spine,
    events: DataFrame,
    slots: Sequence[str],
    windows: Sequence[TrailingWindow],
) -> DataFrame:
    """Sum events per id into time buckets delimited by the window boundaries.

    Events on a boundary keep their timestamp, those between two boundaries are assigned to one microsecond after the
    lower one, and those before the earliest boundary are clamped to it.
    """
    lengths = [0, *(to_micros(window.length) for window in windows)]
    bounds = {
        to_micros(snapshot) - length
        for snapshot in spine.shared_snapshots
        for length in lengths
    }
    bucket_starts = sorted(bounds | {bound + 1 for bound in bounds})
    starts_array = literal_array(bucket_starts, "bigint")
    bucket = element_at(
        starts_array,
        greatest(
            search_sorted(starts_array, len(bucket_starts), col(TIME_COLUMN)), lit(1)
        ),
    ).alias(TIME_COLUMN)
    return events.groupBy(spine.id_column, bucket).agg(
        *[F.sum(slot).alias(slot) for slot in slots]
    )


def _collect_recent_subtotals(
    spine: Spine,
    subtotals: DataFrame,
    slots: Sequence[str],
    windows: Sequence[TrailingWindow],
    keep_gaps: bool,
) -> DataFrame:
    """Return one row per id and shared snapshot, with the subtotals in its longest window as the array ``_recent``.

    Each id has few subtotals, so ``collect_list`` is safe. Snapshots are exploded after the aggregation, so no task
    has to buffer the exploded rows.
    """
    histories = subtotals.groupBy(spine.id_column).agg(
        F.min(TIME_COLUMN).alias("_first"),
        collect_list(struct(TIME_COLUMN, *slots)).alias("_history"),
    )
    exploded = histories.withColumn(
        SNAPSHOT_COLUMN, explode_snapshots(spine.shared_snapshots)
    )
    exploded = exploded.withColumn("_now", unix_micros(SNAPSHOT_COLUMN))
    in_window = f"_part -> _part.{TIME_COLUMN} < _now AND _part.{TIME_COLUMN} > _now - {to_micros(max(windows).length)}"
    filtered = exploded.filter(
        "_first <= _now" if keep_gaps else f"exists(_history, {in_window})"
    )
    return filtered.selectExpr(
        quote_identifier(spine.id_column),
        SNAPSHOT_COLUMN,
        "_now",
        f"filter(_history, {in_window}) AS _recent",
    )


def _sum_recent_sql(slot: str, window: TrailingWindow, types: Mapping[str, str]) -> str:
    condition = f"_part.{TIME_COLUMN} > _now - {to_micros(window.length)} AND _part.{slot} IS NOT NULL"
    updated_sum = f"CAST(coalesce(_sum + _part.{slot}, _part.{slot}) AS {types[slot]})"
    return f"aggregate(_recent, CAST(NULL AS {types[slot]}), (_sum, _part) -> if({condition}, {updated_sum}, _sum))"


def _sum_by_age_sql(slot: str, window: TrailingWindow) -> str:
    return f"sum(if(_age > 0 AND _age < {to_micros(window.length)}, {slot}, NULL))"


def _running_totals_at_bounds(
    spine: Spine,
    events: DataFrame,
    slots: Sequence[str],
    windows: Sequence[TrailingWindow],
    keep_gaps: bool,
    fractional: Collection[str],
    scratch: Scratch | None,
) -> DataFrame:
    """Compute running totals at each window boundary; ``_age`` is its offset before the snapshot, in microseconds.

    Age 1 is the upper bound of every window, which excludes events at the snapshot timestamp. Age 0 is only used to
    check whether the entity has any events yet. Totals are exact, so events outside a window cannot affect its sum.
    """
    ages = [
        1,
        *{to_micros(window.length) for window in windows},
        *([0] if keep_gaps else []),
    ]
    value_exprs = [
        f"bigint({slot} IS NOT NULL) AS {slot}_count" for slot in slots if keep_gaps
    ]
    for slot in slots:
        units = slot
        if slot in fractional:
            is_overflow = f"abs({slot}) >= {_VAST}"
            in_range_value = f"if({is_overflow}, 0D, {slot})"
            units = f"bigint({in_range_value}) % bigint({_HIGH})"
            value_exprs += [
                f"nullif(bigint({in_range_value} / {_HIGH}), 0) AS {slot}_high",
                f"nullif(bigint(rint(({in_range_value} - bigint({in_range_value})) * 1e6)), 0) AS {slot}_millionths",
                f"if({is_overflow}, {slot}, NULL) AS {slot}_vast",
                f"if({is_overflow}, 1L, NULL) AS {slot}_vast_count",
            ]
        value_exprs.append(
            f"{units} AS {slot}" if keep_gaps else f"nullif({units}, 0) AS {slot}"
        )
    bounds = spine.rows.selectExpr(
        "*", f"explode(array({', '.join(f'{age}L' for age in ages)})) AS _age"
    )
    probes = bounds.withColumn(TIME_COLUMN, unix_micros(SNAPSHOT_COLUMN) - col("_age"))
    event_values = events.selectExpr(spine.id_column, TIME_COLUMN, *value_exprs)
    totals = aggregate_events_asof(
        probes,
        event_values,
        spine.id_column,
        F.sum,
        since_first_probe=not keep_gaps,
        scratch=scratch,
    )
    return totals.filter(f"{slots[0]}_count IS NOT NULL") if keep_gaps else totals


def _window_delta_sql(
    slot: str, window: TrailingWindow, keep_gaps: bool, fractional: Collection[str]
) -> str:
    def delta_sql(total_col: str) -> str:
        return f"sum(CASE _age WHEN 1 THEN {total_col} WHEN {to_micros(window.length)} THEN -{total_col} END)"

    window_sum = delta_sql(slot)
    if slot in fractional:
        high, units, millionths = (
            f"coalesce({delta_sql(slot + suffix)}, 0)"
            for suffix in ("_high", "", "_millionths")
        )
        overflow_sum = (
            f"if({delta_sql(f'{slot}_vast_count')} > 0, {delta_sql(f'{slot}_vast')}, 0)"
        )
        window_sum = (
            f"({high} * {_HIGH} + {units} + {millionths} / 1e6 + {overflow_sum})"
        )
    return (
        f"if({delta_sql(f'{slot}_count')} > 0, {window_sum}, NULL)"
        if keep_gaps
        else window_sum
    )
