"""A lossless prefilter for duplicate substrings: extracts chunks that cover every window shared between documents.

A window is a fixed-length substring. Each window has an anchor, a shorter substring selected only by the window's
content (the mod-minimizer of Groot Koerkamp and Pibiri, 2024). Equal windows have equal anchors, so a window can only
be shared if its anchor is. Adjacent windows usually have the same anchor: at a window length of 50, about one position
in fourteen is shuffled. Anchors are packed many to a row, both when shuffled to their hash bucket and when shuffled
back to their source text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from traitmill.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    flatten,
    sliding_integers,
    list_column,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
    stable_argsort,
)
from traitmill.llm.tables import ScratchSpace, get_shuffle_partitions
from traitmill.llm.tasks import Columns, arrow_schema, map_groups, map_slices

PART_WINDOWS = 1 << 20
"""Maximum number of windows per input row."""

_TEXT_BYTES_PER_BUCKET = 24 << 20
_PART_KEYS = ["doc_id", "start"]
_CHUNK_SCHEMA = "doc_id long, start long, bytes binary, sketch long, first_doc long, is_first boolean"
_ENTRY_DTYPE = np.dtype(
    [("anchor", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("run", "<i4")]
)
_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("run", "<i4")])
# Anchors above this count are treated as shared even within a single document, so periodic text cannot skew a bucket.
_ASSUME_SHARED_THRESHOLD = 1024

# A run of windows with the same anchor is bit-packed as its first window's offset, a split flag, and its window count.
_FIRST_SHIFT = 8
_CUT_MARK = 0x80
_COUNT_MASK = 0x7F
_ANCHORS_PER_CUT = 3
# Set above a run's offset bits before the shuffle if its anchor is already known to be shared within its batch.
_SHARED_FLAG = 1 << 30

# Strides per window; an anchor covers all but one of them. Short anchors produce fewer entries. Long anchors rarely
# match by chance, whereas chance matches between short anchors increase with corpus size.
_SHORT_ANCHORS, _LONG_ANCHORS = 2, 6
# Windows per anchor selection batch, sized to fit in the CPU cache and keep positions within 16 bits.
_WINDOW_BATCH_SIZE = 1 << 15


def shared_stretches(
    parts_df: DataFrame, window_size: int, scratch: ScratchSpace, cut: bool = False
) -> DataFrame:
    """Return chunks of ``parts_df`` that cover every ``window_size``-byte window occurring in multiple documents.

    Input and output both have ``doc_id``, ``start`` and ``bytes`` columns, and each window belongs to at most one row.
    If ``cut`` is set, chunks are also split at content-defined boundaries, so duplicate passages produce identical
    short chunks. Otherwise, longer anchors are used to trim the chunks more tightly to the shared windows.
    Chunks with overlapping content tend to have the same ``sketch``. Among identical chunks in a batch, ``first_doc``
    is the lowest document ID, and exactly one of that document's rows has ``is_first`` set.
    """
    runs_df = scratch.materialize(
        _find_shared_runs(
            parts_df, window_size, _SHORT_ANCHORS if cut else _LONG_ANCHORS
        )
    )

    def extract_chunks(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten(batch["bytes"])
        runs = batch["runs"].flatten().to_numpy()
        row_idx = owners(lengths_to_offsets(batch["runs"].value_lengths().to_numpy()))
        starts = runs >> _FIRST_SHIFT
        ends = starts + (runs & _COUNT_MASK)
        is_boundary = np.ones(len(runs) + 1, bool)
        is_boundary[1:-1] = (
            (row_idx[1:] != row_idx[:-1])
            | (starts[1:] > ends[:-1])
            | (cut & (runs[1:] & _CUT_MARK > 0))
        )
        row_idx, starts, ends = (
            row_idx[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
        )
        sizes = ends - starts + window_size - 1
        content = data[concat_ranges(offsets[row_idx] + starts, sizes)]
        bounds = lengths_to_offsets(sizes)
        hash_bounds = np.column_stack([bounds[:-1], bounds[1:] - 7]).ravel()
        sketch = np.minimum.reduceat(
            sliding_integers(content, "<u8") * GOLDEN_GAMMA, hash_bounds
        )[::2].astype(np.int64)
        doc_ids, part_starts = (batch[name].to_numpy()[row_idx] for name in _PART_KEYS)
        chunks = binary_column(content, bounds)
        return (
            doc_ids,
            part_starts + starts,
            chunks,
            sketch,
            *_find_first_occurrences(chunks, doc_ids),
        )

    return map_slices(
        parts_df.join(runs_df, _PART_KEYS), extract_chunks, _CHUNK_SCHEMA, "bytes"
    )


def _find_first_occurrences(
    chunks: pa.Array, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each chunk, the lowest document ID with the same content and whether it is the first occurrence."""
    content_ids = chunks.dictionary_encode().indices.to_numpy()
    order = stable_argsort(content_ids, doc_ids)
    first_idx = order[run_bounds(content_ids[order])[:-1]][content_ids]
    return doc_ids[first_idx], first_idx == np.arange(len(first_idx))


def find_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    num_strides: int = _SHORT_ANCHORS,
) -> tuple[np.ndarray, ...]:
    """Return the text index, start offset, window count and anchor hash of each run of windows with the same anchor."""
    stride = min((window_size - 7) // num_strides, _COUNT_MASK)
    ngrams = sliding_integers(data, "<u8")
    anchors = _find_anchor_positions(ngrams, stride, num_strides * stride)

    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[run_bounds(anchors)] = is_boundary[offsets] = is_boundary[
        window_ends
    ] = True
    bounds = np.flatnonzero(is_boundary)
    text_idx = np.repeat(
        np.arange(len(window_ends)), np.diff(np.searchsorted(bounds, offsets))
    )
    is_valid = bounds[:-1] < window_ends[text_idx]
    text_idx = text_idx[is_valid]
    starts = bounds[:-1][is_valid]
    counts = np.diff(bounds)[is_valid]
    anchor_starts = anchors[starts].astype(np.int64)
    hashes = np.zeros(len(starts), np.uint64)
    last_offset = (num_strides - 1) * stride
    for offset in (*range(0, last_offset, 8), last_offset):
        hashes = mix64(hashes + ngrams[anchor_starts + offset])
    return text_idx, starts - offsets[text_idx], counts, hashes


def _find_anchor_positions(ngrams: np.ndarray, stride: int, span: int) -> np.ndarray:
    """Return the mod-minimizer position for each window of ``span`` consecutive ``ngrams``.

    The anchor's offset within its window is that of the leftmost minimum hash, modulo ``stride``.
    """
    anchors = np.empty(max(len(ngrams) - span + 1, 0), np.uint32)
    positions = np.arange(_WINDOW_BATCH_SIZE + span - 1, dtype=np.uint32)
    for start in range(0, len(anchors), _WINDOW_BATCH_SIZE):
        hashes = (ngrams[start : start + len(positions)] * GOLDEN_GAMMA >> 48).astype(
            np.uint32
        )
        minima = hashes << 16 | positions[: len(hashes)]
        covered = 1
        while covered < span:
            step = min(covered, span - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        argmin = minima & 0xFFFF
        anchors[start : start + len(argmin)] = (
            start + argmin - (argmin - positions[: len(argmin)]) // stride * stride
        )
    return anchors


def _find_shared_runs(
    parts_df: DataFrame, window_size: int, num_strides: int
) -> DataFrame:
    """Return each part's sorted ``runs`` whose anchor may occur in another document, omitting parts with none."""
    num_partitions = get_shuffle_partitions(parts_df.sparkSession)
    total_bytes = parts_df.agg(F.sum(length("bytes"))).first()[0] or 0
    min_buckets = 1 + total_bytes // _TEXT_BYTES_PER_BUCKET
    num_tasks = min(
        num_partitions,
        max(min_buckets, parts_df.sparkSession.sparkContext.defaultParallelism),
    )
    num_buckets = num_tasks * -(-min_buckets // num_tasks)
    runs_schema = "doc_id long, start long, runs array<int>"
    bucket_schema = "bucket int, entries binary"
    runs_pa_schema = arrow_schema(runs_schema)
    bucket_pa_schema = arrow_schema(bucket_schema)

    def bucket_anchors(batch: pa.RecordBatch) -> Columns:
        text_idx, starts, counts, hashes = find_anchor_runs(
            *flatten(batch["bytes"]), window_size, num_strides
        )
        flags = _CUT_MARK * (
            (hashes % _ANCHORS_PER_CUT == 0)
            & (counts >= min(window_size // 6, _COUNT_MASK))
        )
        doc_ids, part_starts = (batch[name].to_numpy()[text_idx] for name in _PART_KEYS)
        entries = np.rec.fromarrays(
            [hashes, doc_ids, part_starts, starts << _FIRST_SHIFT | flags | counts],
            _ENTRY_DTYPE,
        )

        # If an anchor is already shared within this batch, send only one entry to its hash bucket, however frequent
        # it is. That entry is flagged as shared to account for the other documents. The remaining entries are salted
        # per batch to avoid skew.
        order, bounds, is_shared = _group_by_anchor(hashes, entries)
        entries["run"][order[is_shared]] |= _SHARED_FLAG
        is_shared[bounds[:-1]] = False
        hashes[order[is_shared]] ^= mix64(
            (doc_ids[:1] + part_starts[:1]).view(np.uint64)
        )
        return _pack_buckets(entries, hashes >> 8, num_buckets)

    def filter_shared_runs(bucket: pa.Table) -> pa.Table:
        entries = _unpack_bucket(bucket, _ENTRY_DTYPE)
        # 40 hash bits are enough to distinguish anchors within a bucket: a collision only causes a false positive.
        order, _, is_shared = _group_by_anchor(entries["anchor"] >> 24, entries)
        shared = entries.take(np.sort(order[is_shared]))[list(_RUN_DTYPE.names)].astype(
            _RUN_DTYPE
        )
        part_hashes = mix64((shared["doc_id"] + shared["start"]).view(np.uint64))
        return pa.table(
            _pack_buckets(shared, part_hashes, num_buckets), schema=bucket_pa_schema
        )

    def collect_runs(bucket: pa.Table) -> pa.Table:
        shared = _unpack_bucket(bucket, _RUN_DTYPE)
        shared = shared.take(
            stable_argsort(
                shared["doc_id"], shared["start"], shared["run"] & ~_SHARED_FLAG
            )
        )
        bounds = run_bounds(shared["doc_id"], shared["start"])
        keys = (shared[name][bounds[:-1]] for name in _PART_KEYS)
        return pa.table(
            [*keys, list_column(shared["run"] & ~_SHARED_FLAG, bounds)],
            schema=runs_pa_schema,
        )

    def map_buckets(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], output_schema: str
    ) -> DataFrame:
        return map_groups(
            df.repartitionById(num_tasks, col("bucket")), "bucket", func, output_schema
        )

    # An entry's bucket depends on its batch, so a retried task must read its rows in the same order.
    bucketed_df = map_slices(
        parts_df.sortWithinPartitions(*_PART_KEYS),
        bucket_anchors,
        bucket_schema,
        "bytes",
    )
    return map_buckets(
        map_buckets(bucketed_df, filter_shared_runs, bucket_schema),
        collect_runs,
        runs_schema,
    )


def _pack_buckets(entries: np.ndarray, hashes: np.ndarray, num_buckets: int) -> Columns:
    """Partition ``entries`` by ``hashes`` and pack them into one row per non-empty bucket."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    return [
        bucket_ids[order[bounds[:-1]]].astype(np.int32),
        binary_column(entries.take(order), bounds),
    ]


def _unpack_bucket(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.concatenate(
        [flatten(chunk)[0] for chunk in bucket["entries"].chunks]
    ).view(dtype)


def _group_by_anchor(
    anchors: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group entries by anchor and return the sort order, group boundaries, and a shared-entry mask in sorted order."""
    order = stable_argsort(anchors)
    bounds = run_bounds(anchors[order])
    doc_ids = entries["doc_id"][order]
    group_ids = owners(bounds)
    is_shared = np.diff(bounds) > _ASSUME_SHARED_THRESHOLD
    is_shared[
        group_ids[
            (doc_ids != doc_ids[bounds[group_ids]])
            | (entries["run"] >= _SHARED_FLAG)[order]
        ]
    ] = True
    return order, bounds, is_shared[group_ids]
