"""Daily history of "had an event in the last N days" segments, without generating one row per member and day.

Each event makes its entity a member for a range of midnight snapshots. All metrics are derived from these ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    unix_micros,
)

from traitmill.functions.instants import (
    DAY,
    EPOCH,
    Instant,
    floor_div,
    to_micros,
    parse_instant,
)
from traitmill.operators.sessions import merge_ranges

# 2^14 HyperLogLog registers give a standard error of 0.8 percent; low cardinalities are counted almost exactly.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class RecentEventSegments:
    """Segments of entities with an event in the ``window_days`` before a snapshot (both bounds exclusive).

    ``events`` has ``segment``, the id column and the time column. Snapshots are the UTC midnights from ``first`` to
    ``last``. Events before ``first`` still count if they fall within a snapshot's lookback window.
    """

    events: DataFrame
    segments: Sequence[str]
    id_column: str
    time: str
    window_days: int
    first: Instant
    last: Instant

    def spells(self, among: DataFrame) -> DataFrame:
        """Return contiguous membership intervals for the distinct ids in ``among``, clipped to the snapshot range."""
        first_day, last_day = self._days
        return self._stays(first_day, last_day, among).selectExpr(
            "segment",
            self.id_column,
            "date_from_unix_date(first) AS first_date",
            "date_from_unix_date(last) AS last_date",
            "last - first + 1 AS days_in_segment",
            f"last = {last_day} AS is_current",
        )

    def sizes(self, among: DataFrame) -> DataFrame:
        """Return the ``members``, ``entered`` and ``exited`` counts per day and segment for the ids in ``among``."""
        first_day, last_day = self._days
        transitions_df = self._stays(first_day - 1, last_day, among).selectExpr(
            "segment",
            "stack(2, first, 1L, 0L, last + 1, 0L, 1L) AS (day, entered, exited)",
        )
        zero_fill_df = self._calendar(first_day, last_day).selectExpr(
            "segment", "day", "0L AS entered", "0L AS exited"
        )
        daily_df = (
            transitions_df.unionByName(zero_fill_df)
            .groupBy("segment", "day")
            .agg(F.sum("entered").alias("entered"), F.sum("exited").alias("exited"))
        )
        member_count = F.sum(col("entered") - col("exited")).over(
            Window.partitionBy("segment").orderBy("day")
        )
        in_range_df = daily_df.withColumn("members", member_count).filter(
            col("day").between(first_day, last_day)
        )
        snapshot_date = date_from_unix_date("day").alias("snapshot_date")
        return in_range_df.select(
            snapshot_date, "segment", "members", "entered", "exited"
        )

    def estimated_sizes(self) -> DataFrame:
        """Estimate the ``members`` count per day and segment, shuffling HyperLogLog sketches instead of events."""
        first_day, last_day = self._days
        sketches_df = (
            self._ranges(first_day, last_day)
            .groupBy("segment", "first", "last")
            .agg(hll_sketch_agg(self.id_column, _SKETCH_BITS).alias("sketch"))
        )
        daily_df = (
            sketches_df.withColumn("day", explode(sequence("first", "last")))
            .groupBy("segment", "day")
            .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("members"))
        )
        return (
            self._calendar(first_day, last_day)
            .join(daily_df, ["segment", "day"], "left")
            .selectExpr(
                "date_from_unix_date(day) AS snapshot_date",
                "segment",
                "coalesce(members, 0) AS members",
            )
        )

    @property
    def _days(self) -> tuple[int, int]:
        return (parse_instant(self.first) - EPOCH).days, (
            parse_instant(self.last) - EPOCH
        ).days

    def _calendar(self, first_day: int, last_day: int) -> DataFrame:
        segment_expr = explode(lit(list(self.segments)).cast("array<string>")).alias(
            "segment"
        )
        days_df = self.events.sparkSession.range(
            first_day, last_day + 1, numPartitions=1
        )
        return days_df.select(col("id").cast("int").alias("day"), segment_expr)

    def _ranges(self, first_day: int, last_day: int) -> DataFrame:
        """Return the ``first`` and ``last`` day whose window contains each event, clipped to the given range."""
        event_time = col(self.time)
        event_micros = unix_micros(self.time)
        in_range = (event_time > EPOCH + (first_day - self.window_days) * DAY) & (
            event_time < EPOCH + last_day * DAY
        )
        ranges_df = self.events.filter(
            in_range & col(self.id_column).isNotNull()
        ).select(
            "segment",
            self.id_column,
            greatest(floor_div(event_micros, to_micros(DAY)) + 1, lit(first_day))
            .cast("int")
            .alias("first"),
            least(
                floor_div(event_micros - 1, to_micros(DAY)) + self.window_days,
                lit(last_day),
            )
            .cast("int")
            .alias("last"),
        )
        return ranges_df.filter("first <= last")

    def _stays(self, first_day: int, last_day: int, among: DataFrame) -> DataFrame:
        # An id has at most two distinct ranges per day and segment. The join and the merge reuse one shuffle by id.
        ranges_df = (
            self._ranges(first_day, last_day)
            .distinct()
            .repartition(self.id_column)
            .join(among, self.id_column)
        )
        return merge_ranges(ranges_df, [self.id_column, "segment"], max_gap=1)
