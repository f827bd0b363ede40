"""Helpers for running NumPy functions on bounded-size Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import traitmill
from traitmill.llm.arrays import run_bounds
from traitmill.llm.worker_memory import enter_step, release_unused
from traitmill.sources.scratch import new_scratch_folder

SLICE_BYTES = 1 << 20
_SPILL_THRESHOLD_BYTES = 16 << 20
_NUM_STRIPES = 512
_ARCHIVE_NAME = "traitmill-code.zip"

Columns = Sequence[np.ndarray | pa.Array | list]
"""The columns of an output batch, in schema order."""


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        return
    package_dir = Path(traitmill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    target = new_scratch_folder(spark, "code") / _ARCHIVE_NAME
    stream = target.file_system.create(target.hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(target.uri)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition with ``mapInArrow``, converting the columns it yields to record batches."""
    distribute_library(rows.sparkSession)
    pa_schema = arrow_schema(schema)
    step_id = uuid.uuid4().hex

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        enter_step(step_id)
        for columns in work(
            _buffer_batches(batch for batch in batches if batch.num_rows)
        ):
            yield pa.record_batch(list(columns), schema=pa_schema)
        release_unused()

    return rows.mapInArrow(process_partition, schema)


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all input batches before yielding any, spilling large inputs to a temporary file.

    A worker that writes output while Spark is still sending input can fill the socket buffers in both directions. A
    dropped packet at that point can cause a deadlock.
    """
    if (batch := next(batches, None)) is None:
        return
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with tempfile.SpooledTemporaryFile(_SPILL_THRESHOLD_BYTES) as buffer:
        with pa.ipc.new_stream(buffer, batch.schema, options=options) as writer:
            writer.write_batch(batch)
            for batch in batches:
                writer.write_batch(batch)
        buffer.seek(0)
        yield from pa.ipc.open_stream(
            buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to each group of ``rows``, which must already be partitioned by the integer column ``key``.

    Each group must fit in memory.
    """

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(run_bounds(batch[key].to_numpy())):
                yield batch.slice(start, end - start)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(split_by_key(batches), lambda run: run[key][0].as_py()):
            yield from (
                batch.columns
                for batch in work(pa.Table.from_batches(group)).to_batches()
            )

    return map_partitions(rows.sortWithinPartitions(key), process_groups, schema)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to batches of whole rows, each holding about ``size`` bytes in the ``sized_by`` column."""
    return map_partitions(
        rows, lambda batches: map(work, split_batches(batches, sized_by, size)), schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice exceeds ``size`` bytes of ``sized_by`` by less than one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[sized_by]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_bounds(end_offsets // size)):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches. Each group must fit in memory."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = run_bounds(*(batch[key].to_numpy() for key in keys))[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def aggregate_counts(
    rows: DataFrame,
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
    size: int,
    sized_by: str = "text",
) -> np.ndarray:
    """Aggregate all rows into an array of ``size`` counts. ``update_counts`` adds a batch to an array in place.

    Each task computes partial counts, which are split into stripes and summed in a second stage, so the driver
    collects a single array regardless of the number of tasks.
    """
    stripe_width = -(-size // _NUM_STRIPES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = np.zeros((_NUM_STRIPES, stripe_width), np.int64)
        for batch in split_batches(batches, sized_by):
            update_counts(partial_counts.reshape(-1)[:size], batch)
        nonzero_stripes = np.flatnonzero(partial_counts.any(axis=1))
        yield nonzero_stripes, [
            partial_counts[stripe].tobytes() for stripe in nonzero_stripes
        ]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, counts in zip(
                batch["stripe"].to_pylist(), batch["counts"], strict=True
            ):
                sums[stripe] = sums.get(stripe, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        yield list(sums), [counts.tobytes() for counts in sums.values()]

    schema = "stripe int, counts binary"
    totals = np.zeros((_NUM_STRIPES, stripe_width), np.int64)
    for row in map_partitions(
        map_partitions(rows, count_partition, schema).repartition("stripe"),
        merge,
        schema,
    ).collect():
        totals[row.stripe] = np.frombuffer(row.counts, np.int64)
    return totals.reshape(-1)[:size]
