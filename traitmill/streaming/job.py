"""Base classes for starting, stopping and resuming streaming jobs, and helpers for exactly-once writes."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from traitmill.functions.instants import parse_instant
from traitmill.sources.small_tables import literal_frame
from traitmill.sources.warehouse import Table
from traitmill.workspace import Workspace

MICRO_BATCH = "micro_batch"

_POLL_SECONDS = 5
_STARTED_AT_END_FILE = "started_at_end.json"

logger = logging.getLogger(__name__)


class StreamJob(ABC):
    """A named streaming job with its own tables and checkpoint. Reusing a name resumes from that checkpoint."""

    def __init__(self, workspace: Workspace, name: str):
        self.workspace = workspace
        self.tables = workspace.warehouse.namespace(f"stream_{name}")
        self.checkpoint = workspace.warehouse.root / "checkpoints" / name

    @abstractmethod
    def start(self, visits: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job's queries on a visit stream with a Spark trigger, such as ``processingTime="5 minutes"``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def catch_up(self, visits: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.run(visits, availableNow=True)

    def run(self, visits: DataFrame, **trigger: Any) -> None:
        """Start the job and block until it terminates. If one query fails, the others are stopped too."""
        queries = active_queries = self.start(visits, **trigger)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                for query in queries:
                    self.watch(query)
        finally:
            for query in queries:
                query.stop()

    def watch(self, query: StreamingQuery) -> None:
        """Monitor a query. ``run`` calls this hook for each query every few seconds and after it terminates."""
        logger.debug("stream job %s: %s", self.tables.name, query.status["message"])

    def writer(
        self, rows: DataFrame, trigger: dict[str, Any], query_name: str = "main"
    ) -> DataStreamWriter:
        """Return a stream writer for one of the job's queries, checkpointed in the warehouse."""
        writer = rows.writeStream.option(
            "checkpointLocation", (self.checkpoint / query_name).path
        )
        return writer.trigger(**trigger) if trigger else writer

    def append_to(
        self, table: Table, rows: DataFrame, trigger: dict[str, Any]
    ) -> StreamingQuery:
        """Start appending a stream to a table. Spark's file sink logs each micro-batch, so writes are exactly-once."""
        table.create_if_absent(rows.schema)
        return self.writer(rows, trigger, table.name).toTable(
            table.full_name, "parquet"
        )


class WatermarkedJob(StreamJob):
    """A job that uses Spark's watermark: the maximum event time of all earlier triggers minus ``max_delay``.

    Lateness therefore depends on trigger frequency: fewer triggers drop fewer rows. While ``run`` blocks, it records
    each trigger's ``watermark`` and the ``dropped_rows`` count reported by Spark in the ``dropped`` table.
    """

    def __init__(self, workspace: Workspace, name: str, max_delay: timedelta):
        super().__init__(workspace, name)
        self.dropped = self.tables.table("dropped")
        self.max_delay = max_delay
        self._recorded = -1

    def watch(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId > self._recorded:
                dropped_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                row = parse_instant(progress.eventTime["watermark"]), dropped_count
                metrics_df = literal_frame(
                    self.workspace.spark,
                    [row],
                    "watermark timestamp, dropped_rows bigint",
                )
                append_batch(self.dropped, metrics_df, progress.batchId)
                self._recorded = progress.batchId


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with batch operators and persists its state in tables.

    Unlike Spark's streaming deduplication, batch aggregates pick a row deterministically and pre-aggregate hot keys
    before the shuffle. After a failure Spark replays the same rows and batch ID, so ``process`` must be idempotent.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def start(self, visits: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        return [self.writer(visits, trigger).foreachBatch(self.process).start()]

    def skip_to_end(self, visits: DataFrame) -> None:
        """Advance a new job to the source's latest offset without reading the existing data.

        A job that has already run or skipped keeps its offset, so no data is lost on restart.
        """
        if not (
            self.checkpoint.read_note(_STARTED_AT_END_FILE)
            or (self.checkpoint / "main/commits").names()
        ):
            self.writer(visits, {"availableNow": True}).foreachBatch(
                lambda *_: None
            ).start().awaitTermination()
            self.checkpoint.write_note(_STARTED_AT_END_FILE, True)


def format_batch_partition(batch_id: int) -> str:
    """Return a micro-batch's partition value, zero-padded so that lexicographic order matches batch order."""
    return f"{batch_id:010d}"


def append_batch(
    table: Table, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch's output to its own partition, which is overwritten on retry."""
    table.replace_partitions(
        rows.withColumn(MICRO_BATCH, lit(format_batch_partition(batch_id))),
        *partition_by,
        MICRO_BATCH,
    )


def read_batch(table: Table, batch_id: int) -> DataFrame:
    """Read one micro-batch's rows. Spark knows their size and broadcasts them if they are small enough."""
    return (
        table.read()
        .filter(col(MICRO_BATCH) == format_batch_partition(batch_id))
        .drop(MICRO_BATCH)
    )


def find_previously_appended(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    partition_filter: Column | None = None,
) -> DataFrame:
    """Return records from earlier micro-batches whose keys appear in ``rows``. ``partition_filter`` prunes the scan.

    The keys of a small micro-batch are broadcast, so the table is scanned but only matching rows are shuffled.
    """
    prior_df = table.read().filter(col(MICRO_BATCH) < format_batch_partition(batch_id))
    return (
        prior_df if partition_filter is None else prior_df.filter(partition_filter)
    ).join(rows.select(*keys), list(keys), "left_semi")


def exclude_previously_appended(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    partition_filter: Column | None = None,
) -> DataFrame:
    """Return the records in ``rows`` whose keys were not appended by an earlier micro-batch."""
    if not table.exists():
        return rows
    return rows.join(
        find_previously_appended(table, rows, keys, batch_id, partition_filter),
        list(keys),
        "left_anti",
    )
