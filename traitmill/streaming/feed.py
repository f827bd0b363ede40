"""Helpers for the append-only page view feed and for replaying a recorded feed through a job.

Each append to the feed has a ``batch_no``, and arrival order is defined by ``batch_no``, then ``arrival_id``. Except for
those using Spark's built-in watermark, jobs rely on these columns, so results are independent of trigger boundaries.
"""

from __future__ import annotations

from collections import deque
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, unix_micros

from traitmill.functions.instants import to_micros, utc_date
from traitmill.sources.warehouse import Table
from traitmill.streaming.job import StreamJob

ARRIVAL_ORDER = ("batch_no", "arrival_id")
CUSTOMER_DAY_KEYS = ["customer_id", "window_start"]
VISIT_DAY = "visit_day"
MAX_DELAY = timedelta(hours=24)


def is_valid_visit() -> Column:
    """Return a predicate for rows with a non-null customer ID and timestamp, which every feature requires."""
    return isnotnull("customer_id") & isnotnull("visit_timestamp")


def visit_day() -> Column:
    """Return the visit's UTC date as a string partition column."""
    return utc_date("visit_timestamp").cast("string").alias(VISIT_DAY)


def get_visit_days(visits: DataFrame) -> list[str]:
    """Collect the distinct visit days in a micro-batch, for partition pruning."""
    return [day for (day,) in visits.select(visit_day()).distinct().collect()]


def with_arrival_order(batch: DataFrame, batch_id: int) -> DataFrame:
    """Add missing arrival order columns: ``batch_no`` from the micro-batch ID and ``arrival_id`` from the event time."""
    defaults = {"batch_no": lit(batch_id), "arrival_id": unix_micros("visit_timestamp")}
    return batch.select(
        "*",
        *[
            value.alias(name)
            for name, value in defaults.items()
            if name not in batch.columns
        ],
    )


def with_watermark(visits: DataFrame, max_delay: timedelta) -> DataFrame:
    """Filter to valid visits and apply Spark's watermark. It starts at the Unix epoch, so pre-1970 events are late."""
    return visits.filter(is_valid_visit()).withWatermark(
        "visit_timestamp", f"{to_micros(max_delay)} microseconds"
    )


class FeedReplay:
    """Appends a recorded feed, unchanged and in order, to a table that jobs read as a stream.

    Use it to backfill a job's results from the archive, or to test a new model on historical traffic.
    """

    def __init__(self, recorded_feed: DataFrame, table: Table):
        self._recording = recorded_feed
        self._table = table
        self._remaining = deque(
            sorted(
                number
                for (number,) in recorded_feed.select("batch_no").distinct().collect()
            )
        )

    def append_until(self, batch_no: int) -> None:
        """Append all pending batches up to and including ``batch_no`` in a single write."""
        pending_batches = [
            self._remaining.popleft()
            for number in list(self._remaining)
            if number <= batch_no
        ]
        pending_df = (
            self._recording.filter(
                col("batch_no").between(pending_batches[0], pending_batches[-1])
            )
            if pending_batches
            else self._recording.limit(0)
        )
        self._table.append(pending_df)

    def stream(self) -> DataFrame:
        """Read the target table as a stream."""
        return self._table.read_stream()

    def play(self, job: StreamJob, until: int | None = None) -> None:
        """Replay one batch per trigger, through ``until`` or to the end, restarting the job between batches.

        If there are no batches to replay, run one empty trigger so that the job's tables are still created.
        """
        pending_batches = [
            number for number in self._remaining if until is None or number <= until
        ]
        for batch_no in pending_batches or [until or 0]:
            self.append_until(batch_no)
            job.catch_up(self.stream())
