"""The spine: the entities and snapshot timestamps that features are computed for."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from traitmill.functions.instants import (
    Instant,
    parse_instant,
    parse_timeshift,
    shift,
    time_span,
)
from traitmill.functions.text import quote_identifier
from traitmill.operators.skew import join_skewed

NO_TARGET = "no target"
SNAPSHOT_COLUMN = "snapshot_ts"


@dataclass(frozen=True)
class Spine:
    """Distinct, non-null pairs of entity id and ``snapshot_ts``.

    When all entities share the same snapshots, ``shared_snapshots`` lists them in order and ``shared_ids`` holds the
    entity ids. Operators then push down constant time bounds and aggregate events without joining to the spine.
    """

    rows: DataFrame
    id_column: str
    shared_snapshots: tuple[datetime, ...] = ()
    shared_ids: DataFrame | None = None

    @classmethod
    def at(cls, entities: DataFrame, id_column: str, *snapshots: Instant) -> Spine:
        """Build a spine with every entity at each of the given snapshots."""
        timestamps = tuple(sorted({parse_instant(snapshot) for snapshot in snapshots}))
        if not timestamps:
            raise ValueError("a spine needs at least one snapshot")
        ids = entities.select(id_column).filter(col(id_column).isNotNull()).distinct()
        return cls(
            ids.withColumn(SNAPSHOT_COLUMN, explode_snapshots(timestamps)),
            id_column,
            timestamps,
            ids,
        )

    @classmethod
    def of_events(cls, events: DataFrame, id_column: str, time_col: str) -> Spine:
        """Build a spine from each entity's event timestamps, dropping events with a null id or timestamp."""
        pairs = events.select(id_column, col(time_col).alias(SNAPSHOT_COLUMN))
        return cls(
            pairs.filter(
                col(id_column).isNotNull() & col(SNAPSHOT_COLUMN).isNotNull()
            ).distinct(),
            id_column,
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a feature row."""
        return [self.id_column, SNAPSHOT_COLUMN]

    @cached_property
    def span(self) -> tuple[datetime, datetime] | None:
        """The earliest and latest snapshots, or ``None`` if the spine is empty."""
        if self.shared_snapshots:
            return self.shared_snapshots[0], self.shared_snapshots[-1]
        return time_span(self.rows, SNAPSHOT_COLUMN)

    def in_reach(
        self, events: DataFrame, time_col: str, lookback: timedelta | None = None
    ) -> DataFrame:
        """Filter to events with a non-null id in the spine's time range, extended back by ``lookback``.

        Without ``lookback`` there is no lower bound. The bounds are constants, which allows predicate pushdown.
        """
        if self.span is None:
            return events.limit(0)
        earliest, latest = self.span
        events = events.filter(isnotnull(self.id_column) & (col(time_col) <= latest))
        return (
            events
            if lookback is None
            else events.filter(col(time_col) > shift(lit(earliest), -lookback))
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the spine's keys. If it has no snapshot column, repeat each row for its id's snapshots."""
        if SNAPSHOT_COLUMN not in df.columns:
            return join_skewed(self.rows, df, self.id_column, "inner")
        if self.shared_ids is None:
            return df.join(self.rows, self.keys, "left_semi")
        filtered = df.filter(col(SNAPSHOT_COLUMN).isin(*self.shared_snapshots))
        # With several rows per id, a shuffle hash join on the ids uses less memory than a sort-merge join.
        ids = (
            self.shared_ids.hint("shuffle_hash")
            if len(self.shared_snapshots) > 1
            else self.shared_ids
        )
        return filtered.join(ids, self.id_column, "left_semi")

    def attach(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Left join each of ``dfs`` to the spine, leaving nulls where there is no match."""
        if len(self.shared_snapshots) > 1:
            return self._attach_by_id(dfs)
        joined = self.rows
        for df in dfs:
            if SNAPSHOT_COLUMN in df.columns:
                joined = joined.join(df, self.keys, "left")
            elif self.shared_snapshots:
                joined = joined.join(df, self.id_column, "left")
            else:
                joined = join_skewed(joined, df, self.id_column)
        return joined

    def _attach_by_id(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Collect each id's values into a map keyed by shared snapshot, join on id, then explode the snapshots.

        Inputs are usually already partitioned by id, so this avoids shuffling the many (id, snapshot) pairs.
        """
        joined = self.shared_ids
        lookups = {}
        output_cols = []
        for index, df in enumerate(dfs):
            value_cols = [
                quote_identifier(name) for name in df.columns if name not in self.keys
            ]
            if SNAPSHOT_COLUMN in df.columns:
                map_col = f"_by_snapshot_{index}"
                entries = collect_list(struct(SNAPSHOT_COLUMN, struct(*value_cols)))
                filtered = df.filter(col(SNAPSHOT_COLUMN).isin(*self.shared_snapshots))
                df = filtered.groupBy(self.id_column).agg(
                    map_from_entries(entries).alias(map_col)
                )
                lookups[map_col], value_cols = try_element_at(
                    map_col, col(SNAPSHOT_COLUMN)
                ), [f"{map_col}.*"]
            joined = joined.join(df, self.id_column, "left")
            output_cols += value_cols
        exploded = joined.withColumn(
            SNAPSHOT_COLUMN, explode_snapshots(self.shared_snapshots)
        )
        return exploded.withColumns(lookups).select(*self.keys, *output_cols)


def explode_snapshots(snapshots: tuple[datetime, ...]) -> Column:
    """Return a column that yields one row per snapshot. A single snapshot is a literal, which joins need not hash."""
    return lit(snapshots[0]) if len(snapshots) == 1 else explode(lit(list(snapshots)))


def build_spine(
    entities: DataFrame,
    targets: DataFrame | None,
    id_column: str,
    *,
    target: str = NO_TARGET,
    timestamp: Instant | None = None,
    timeshift: int | str = 0,
) -> Spine:
    """Build the spine for one target.

    For ``"no target"`` it contains every entity at ``timestamp`` minus ``timeshift`` days. Rows of ``targets`` (id,
    ``target_name``, ``target_ts``) whose name matches ``target`` exactly are included at their own ``target_ts``,
    even if the id is not in ``entities``; ``timestamp`` and ``timeshift`` do not apply to them.
    """
    offset = parse_timeshift(timeshift)
    snapshot = (
        parse_instant(timestamp) - offset
        if target == NO_TARGET or timestamp is not None
        else None
    )
    if targets is None:
        if target != NO_TARGET:
            raise ValueError(f"target {target!r} needs a table of stored targets")
        return Spine.at(entities, id_column, snapshot)
    candidates = targets.filter(col("target_name") == target).select(
        id_column, "target_ts"
    )
    if target == NO_TARGET:
        candidates = candidates.unionByName(
            entities.select(id_column, lit(snapshot).alias("target_ts"))
        )
    return Spine.of_events(candidates, id_column, "target_ts")
