"""Deduplicate the feed to the first on-time arrival per customer and UTC day."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from traitmill.concurrency import run_concurrently
from traitmill.functions.instants import day_start, to_micros, utc_date
from traitmill.operators.reshape import union_by_name
from traitmill.streaming.feed import (
    ARRIVAL_ORDER,
    MAX_DELAY,
    VISIT_DAY,
    is_valid_visit,
    visit_day,
    with_arrival_order,
)
from traitmill.streaming.job import (
    MICRO_BATCH,
    MicroBatchJob,
    StreamJob,
    append_batch,
    read_batch,
    format_batch_partition,
)
from traitmill.workspace import Workspace

_DEDUP_KEYS = ["customer_id", VISIT_DAY]
_SMALL_BATCH_MAX_ROWS = 500_000


@dataclass(frozen=True)
class DeduplicatedBatch:
    """A micro-batch's input ``rows``, with ``cutoff_ts`` and ``is_late`` added, and those ``kept`` by deduplication."""

    rows: DataFrame
    kept: DataFrame


@dataclass(frozen=True)
class _WatermarkState:
    """Event-time progress after a micro-batch, and the days still open to new rows.

    Times are in microseconds. ``batch_no`` is the latest feed batch, which may continue in the next micro-batch;
    ``newest_time`` includes its rows and ``newest_time_before`` does not.
    """

    micro_batch: int = -1
    batch_no: int | None = None
    newest_time_before: int | None = None
    newest_time: int | None = None
    open_days: tuple[str, ...] = ()

    def newest_before(self, batch_no: Column) -> Column:
        """Return the maximum event time that previous micro-batches saw in feed batches before ``batch_no``."""
        is_same_batch = batch_no == lit(self.batch_no)
        return (
            when(is_same_batch, self.newest_time_before)
            .otherwise(self.newest_time)
            .cast("long")
        )


class FirstArrivalFilter:
    """Keeps the first on-time arrival per customer and day.

    A row is late if it is at least ``max_delay`` older than the maximum event time in any earlier feed batch. Unlike
    Spark's built-in watermark, this one has microsecond precision and is independent of trigger boundaries.

    The state table holds the kept rows, partitioned by day and micro-batch. Each micro-batch looks up its keys in the
    open days it covers and appends only new keys. Days entirely behind the watermark are evicted from the state.
    """

    def __init__(self, job: StreamJob, max_delay: timedelta = MAX_DELAY):
        self.seen = job.tables.table("seen_days")
        self._notes = job.checkpoint / "first_arrivals"
        self._max_delay = to_micros(max_delay)

    def apply(self, batch: DataFrame, batch_id: int) -> DeduplicatedBatch:
        """Flag late rows, deduplicate the micro-batch and update the state."""
        batch, previous_state = with_arrival_order(
            batch, batch_id
        ), self._progress_before(batch_id)
        feed_batches = self._feed_batches(batch, previous_state)
        summary = self._summary(feed_batches)
        if summary.batches > 1:
            # Safe to broadcast: one row per feed append, bounded by the number of files listed for this micro-batch.
            visits = batch.join(
                broadcast(feed_batches.select("batch_no", "cutoff_ts")), "batch_no"
            )
        else:
            visits = batch.withColumn(
                "cutoff_ts", timestamp_micros(lit(summary.cutoff).cast("long"))
            )
        visits = visits.withColumn(
            "is_late", expr("coalesce(visit_timestamp <= cutoff_ts, false)")
        )

        closed_days = {
            day
            for day in (*previous_state.open_days, *summary.days)
            if day < (summary.first_open_day or "")
        }
        affected_days = set(summary.days) - closed_days
        payload_columns = [
            name
            for name in batch.columns
            if name not in (*ARRIVAL_ORDER, "customer_id")
        ]
        visit_struct = struct(*ARRIVAL_ORDER, *payload_columns).alias("visit")
        candidates = visits.filter(is_valid_visit() & ~col("is_late")).select(
            "customer_id", visit_day(), visit_struct
        )
        if lookup_days := affected_days & set(previous_state.open_days):
            candidates = union_by_name(
                [
                    candidates,
                    self._seen_before(batch_id, lookup_days, candidates, summary.rows),
                ]
            )

        # Keys already in the state have a row with a null visit, which excludes them from the new arrivals.
        customer_days = candidates.groupBy(_DEDUP_KEYS).agg(
            F.min("visit").alias("visit"), count_if(isnull("visit")).alias("seen")
        )
        new_arrivals = (
            customer_days.filter("seen = 0")
            .select(*_DEDUP_KEYS, "visit.*")
            .withColumn("window_start", day_start("visit_timestamp"))
        )
        append_batch(self.seen, new_arrivals, batch_id, partition_by=[VISIT_DAY])

        self.seen.forget_partitions(
            VISIT_DAY, closed_days & set(previous_state.open_days)
        )
        open_days = tuple(
            sorted(set(previous_state.open_days) - closed_days | affected_days)
        )
        state_updates = summary.last.asDict() if summary.last else {}
        new_state = replace(
            previous_state, micro_batch=batch_id, open_days=open_days, **state_updates
        )
        # Alternate between two state files so that a retried micro-batch can still read the previous batch's state.
        self._notes.write_note(f"{batch_id % 2}.json", asdict(new_state))
        return DeduplicatedBatch(
            visits, read_batch(self.seen, batch_id).drop(VISIT_DAY)
        )

    def _seen_before(
        self, batch_id: int, days: set[str], candidates: DataFrame, batch_size: int
    ) -> DataFrame:
        """Return the keys kept by earlier micro-batches on ``days``, limited to ``candidates`` for a small batch."""
        partition_filter = col(VISIT_DAY).isin(days) & (
            col(MICRO_BATCH) < format_batch_partition(batch_id)
        )
        seen_keys = self.seen.read().filter(partition_filter).select(_DEDUP_KEYS)
        return (
            seen_keys.join(
                broadcast(candidates.select(_DEDUP_KEYS)), _DEDUP_KEYS, "semi"
            )
            if batch_size <= _SMALL_BATCH_MAX_ROWS
            else seen_keys
        )

    def _feed_batches(
        self, batch: DataFrame, previous_state: _WatermarkState
    ) -> DataFrame:
        """Return one row per feed batch in this micro-batch, with its days, watermark cutoff and event-time progress."""
        batch_stats = batch.groupBy("batch_no").agg(
            count("*").alias("rows"),
            unix_micros(F.max("visit_timestamp")).alias("newest_time"),
            collect_set(visit_day()).alias("days"),
        )
        batch_window = Window.partitionBy(isnull("batch_no")).orderBy("batch_no")
        preceding_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
        previous_max_time = greatest(
            F.max("newest_time").over(preceding_window),
            previous_state.newest_before(col("batch_no")),
        )
        return (
            batch_stats.coalesce(1)
            .withColumn("newest_time_before", previous_max_time)
            .withColumns(
                {
                    "newest_time": greatest(
                        "newest_time",
                        "newest_time_before",
                        lit(previous_state.newest_time),
                    ),
                    "cutoff_ts": timestamp_micros(
                        col("newest_time_before") - self._max_delay
                    ),
                }
            )
        )

    @staticmethod
    def _summary(feed_batches: DataFrame) -> Row:
        first_cutoff = min_by("cutoff_ts", "batch_no")
        return feed_batches.agg(
            count("*").alias("batches"),
            F.sum("rows").alias("rows"),
            unix_micros(first_cutoff).alias("cutoff"),
            utc_date(first_cutoff).cast("string").alias("first_open_day"),
            array_distinct(flatten(collect_set("days"))).alias("days"),
            F.max(struct("batch_no", "newest_time_before", "newest_time")).alias(
                "last"
            ),
        ).first()

    def _progress_before(self, batch_id: int) -> _WatermarkState:
        saved_states = [
            _WatermarkState(**state_dict)
            for slot in range(2)
            if (state_dict := self._notes.read_note(f"{slot}.json"))
        ]
        earlier_states = [
            state for state in saved_states if state.micro_batch < batch_id
        ]
        return max(
            earlier_states,
            key=lambda state: state.micro_batch,
            default=_WatermarkState(),
        )


class FirstArrivals(MicroBatchJob):
    """Appends the first on-time arrival per customer and day to the ``kept`` table."""

    def __init__(
        self,
        workspace: Workspace,
        name: str = "first_arrivals",
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(workspace, name)
        self.filter = FirstArrivalFilter(self, max_delay)
        self.kept = self.tables.table("kept")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        append_batch(self.kept, self.filter.apply(batch, batch_id).kept, batch_id)

    def result(self) -> DataFrame:
        return self.kept.read().drop(MICRO_BATCH)


class LateRowAudit(MicroBatchJob):
    """Counts input, invalid, late, duplicate and kept rows per feed batch, and saves the late rows."""

    _COUNTS = ("input_rows", "unusable_rows", "late_rows", "kept_rows")

    def __init__(
        self,
        workspace: Workspace,
        name: str = "late_rows",
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(workspace, name)
        self.filter = FirstArrivalFilter(self, max_delay)
        self.late = self.tables.table("late")
        self.counts = self.tables.table("counts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dedup_result = self.filter.apply(batch, batch_id)
        is_late = is_valid_visit() & col("is_late")
        row_flags = dedup_result.rows.select(
            "batch_no",
            "cutoff_ts",
            lit(1).alias("input_rows"),
            (~is_valid_visit()).cast("int").alias("unusable_rows"),
            is_late.cast("int").alias("late_rows"),
        )
        counts = self._per_batch(
            union_by_name(
                [row_flags, dedup_result.kept.selectExpr("batch_no", "1 AS kept_rows")]
            )
        )
        run_concurrently(
            batch.sparkSession,
            partial(
                append_batch,
                self.late,
                dedup_result.rows.filter(is_late).drop("is_late"),
                batch_id,
            ),
            partial(append_batch, self.counts, counts, batch_id),
        )

    def result(self) -> DataFrame:
        return self._per_batch(self.counts.read()).selectExpr(
            "* EXCEPT (kept_rows)",
            "input_rows - unusable_rows - late_rows - kept_rows AS repeat_rows",
            "kept_rows",
        )

    def _per_batch(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            expr(f"coalesce(sum({name}), 0) AS {name}") for name in self._COUNTS
        ]
        return df.groupBy("batch_no").agg(
            F.max("cutoff_ts").alias("cutoff_ts"), *sum_exprs
        )
