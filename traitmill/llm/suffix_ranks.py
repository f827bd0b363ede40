"""Suffix ranking up to a given depth, using distributed prefix doubling with discarding.

A suffix's initial rank is its first eight bytes. Each pass pairs the rank at every position with the rank at a growing
offset, sorts all pairs across the cluster and reranks them, doubling the prefix length that the ranks represent. A
suffix is discarded once no other document shares its rank, and iteration stops early if no suffixes remain.

Positions are stored in blocks, one per row. Pairs are sorted with a sample sort: Spark range-partitions each block's
pairs using sampled splitters, a task sorts each range, and the new ranks are shuffled back. Each block deduplicates
its pairs before the shuffle, so even a pair that makes up a third of the corpus causes no skew. A block sends one row
of packed records to each range. These rows shrink as the number of blocks and ranges grows, so they are always
processed in bulk.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from traitmill.llm.arrays import (
    binary_column,
    compress_columns,
    decompress_columns,
    flatten,
    sliding_integers,
    find_true_runs,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
    stable_argsort,
)
from traitmill.llm.tables import ScratchSpace, get_shuffle_partitions
from traitmill.llm.tasks import (
    Columns,
    arrow_schema,
    map_groups,
    map_partitions,
    map_slices,
)

MIN_DEPTH = 16

_INITIAL_DEPTH = 8
_BLOCK_SCHEMA = "stretches binary, states binary, pairs long, sample binary"
_MESSAGE_SCHEMA = "block long, range int, records binary"
_RANK_REQUEST_DTYPE = np.dtype(
    [("left", ">u8"), ("right", ">u8"), ("first_doc", "<i8"), ("shared", "?")]
)
_PAIRS_PER_RANGE = 1_000_000
_SAMPLE_STEP, _MOST_SAMPLES = 2_003, 1 << 22


@dataclass(frozen=True)
class SuffixBlock:
    """A group of text chunks, with a state for the suffix at each byte position.

    The initial state is the byte value. After a pass, the state is twice the suffix's rank, plus 1 if a document with
    a lower ID has the same rank. Discarded suffixes have state 0.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    states: np.ndarray

    @classmethod
    def read(cls, row: Mapping[str, bytes]) -> SuffixBlock:
        """Deserialize a block from a table row."""
        return cls(
            *decompress_columns(row["stretches"], 3),
            *decompress_columns(row["states"], 1),
        )

    def as_row(self, depth: int, offset: int) -> Columns:
        """Serialize the block to a table row, with the count and a sample of the pairs to sort in the next pass."""
        _, left, right = self.pairs(depth, offset)
        sample = _encode_sort_keys(
            left[::_SAMPLE_STEP], right[::_SAMPLE_STEP]
        ).tobytes()
        chunk_metadata = compress_columns(self.doc_ids, self.starts, self.sizes)
        return [chunk_metadata], [compress_columns(self.states)], [len(left)], [sample]

    def pairs(
        self, depth: int, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active positions, their ranks at ``depth``, and the ranks ``offset`` bytes ahead."""
        positions = concat_ranges(
            lengths_to_offsets(self.sizes)[:-1],
            np.maximum(self.sizes - depth - offset + 1, 0),
        )
        if depth == _INITIAL_DEPTH:
            ranks = sliding_integers(self.states.astype(np.uint8), ">u8").astype(
                np.uint64
            )
        else:
            ranks = self.states.view(np.uint64) >> 1
            positions = positions[
                (ranks[positions] > 0) & (ranks[positions + offset] > 0)
            ]
        return positions, ranks[positions], ranks[positions + offset]

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document ID, start and end of each run of suffixes whose ranks occur in a lower-ID document."""
        offsets = lengths_to_offsets(self.sizes)
        run_starts, run_ends = find_true_runs(self.states & 1 == 1, offsets)
        chunk_idx = np.searchsorted(offsets, run_starts, side="right") - 1
        shift = self.starts[chunk_idx] - offsets[chunk_idx]
        return self.doc_ids[chunk_idx], run_starts + shift, run_ends + shift


def rank_suffixes(
    chunks_df: DataFrame, max_depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Rank suffixes by their first ``max_depth`` bytes and return serialized ``SuffixBlock`` rows.

    Equal prefixes get equal ranks. ``chunks_df`` has ``doc_id``, ``start`` and ``bytes`` columns, and suffixes end at
    their chunk's boundary. Adjacent rows go into the same block, so clustering similar rows reduces shuffle volume.
    """
    depth, offset = _INITIAL_DEPTH, _INITIAL_DEPTH

    def build_initial_block(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten(batch["bytes"])
        block = SuffixBlock(
            batch["doc_id"].to_numpy(),
            batch["start"].to_numpy(),
            np.diff(offsets),
            data,
        )
        return block.as_row(_INITIAL_DEPTH, _INITIAL_DEPTH)

    initial_df = map_slices(
        chunks_df, build_initial_block, _BLOCK_SCHEMA, "bytes", size=1 << 19
    )
    blocks_df = scratch.materialize(
        initial_df.withColumn("block", monotonically_increasing_id())
    )
    while offset:
        num_pairs = blocks_df.agg(F.sum("pairs")).first()[0]
        if not num_pairs:
            return blocks_df.limit(0)
        next_offset = min(depth + offset, max_depth - depth - offset)
        blocks_df = scratch.materialize(
            _rerank(
                blocks_df,
                _compute_range_bounds(blocks_df, num_pairs),
                depth,
                offset,
                next_offset,
            )
        )
        depth, offset = depth + offset, next_offset
    return blocks_df


def find_repeated_positions(blocks_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each run of positions whose ranks occur in a lower-ID document."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (SuffixBlock.read(row).repeats() for row in _iter_rows(batches))

    return map_partitions(
        blocks_df.select("stretches", "states"),
        extract_runs,
        "doc_id long, start long, end long",
    )


class _SortedPairs:
    """Sorted distinct rank pairs, each with its lowest document ID (``first_doc``) and a cross-document ``shared`` flag."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        doc_ids: np.ndarray,
        shared: np.ndarray | bool = False,
    ):
        order = stable_argsort(left, right)
        left, right = left[order], right[order]
        bounds = run_bounds(left, right)
        self.left = left[bounds[:-1]]
        self.right = right[bounds[:-1]]
        self.places = np.empty_like(order)
        self.places[order] = owners(bounds)
        self.first_doc = np.full(len(self.left), np.iinfo(np.int64).max)
        np.minimum.at(self.first_doc, self.places, doc_ids)
        self.is_later = doc_ids > self.first_doc[self.places]
        self.shared = np.zeros(len(self.left), bool)
        self.shared[self.places[self.is_later | shared]] = True


def _rerank(
    blocks_df: DataFrame,
    splitters: np.ndarray,
    depth: int,
    offset: int,
    next_offset: int,
) -> DataFrame:
    """Run one prefix doubling pass, extending the ranks from ``depth`` to ``depth + offset``."""
    spark = blocks_df.sparkSession
    schema = f"{_BLOCK_SCHEMA}, block long"
    block_pa_schema = arrow_schema(schema)
    message_pa_schema = arrow_schema(_MESSAGE_SCHEMA)
    splitters_bc = spark.sparkContext.broadcast(splitters)

    def sort_block(block: SuffixBlock) -> tuple[np.ndarray, _SortedPairs]:
        positions, left, right = block.pairs(depth, offset)
        return positions, _SortedPairs(
            left, right, np.repeat(block.doc_ids, block.sizes)[positions]
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _iter_rows(batches):
            _, pairs = sort_block(SuffixBlock.read(row))
            keys = _encode_sort_keys(pairs.left, pairs.right)
            bounds = np.concatenate(
                [[0], np.searchsorted(keys, splitters_bc.value), [len(keys)]]
            )
            ranges = np.flatnonzero(np.diff(bounds))
            records = np.rec.fromarrays(
                [pairs.left, pairs.right, pairs.first_doc, pairs.shared],
                _RANK_REQUEST_DTYPE,
            )
            yield np.full(len(ranges), row["block"]), ranges, binary_column(
                records, np.append(bounds[ranges], len(keys))
            )

    def assign_ranks(requests: pa.Table) -> pa.Table:
        records, bounds = _unpack_records(requests, _RANK_REQUEST_DTYPE)
        left, right, doc_ids, shared = (
            records[name] for name in _RANK_REQUEST_DTYPE.names
        )
        merged = _SortedPairs(
            left.astype(np.uint64), right.astype(np.uint64), doc_ids.copy(), shared
        )
        ranks = (requests["range"][0].as_py() + 1) << 32 | merged.places
        states = (ranks << 1 | merged.is_later) * merged.shared[merged.places]
        return pa.table(
            [requests["block"], requests["range"], binary_column(states, bounds)],
            schema=message_pa_schema,
        )

    def update_block(rows: pa.Table) -> pa.Table:
        # The block row has a null range, so it sorts after its rank responses.
        rows = rows.sort_by("range")
        responses, block_row = rows[:-1], rows[-1:]
        block = SuffixBlock.read(block_row.to_pylist()[0])
        positions, pairs = sort_block(block)
        pair_states, _ = _unpack_records(responses, np.int64)
        states = np.zeros(len(block.states), np.int64)
        states[positions] = pair_states[pairs.places] | pairs.is_later
        row = replace(block, states=states).as_row(depth + offset, next_offset)
        return pa.table([*row, block_row["block"]], schema=block_pa_schema)

    active_df = blocks_df.filter("pairs > 0").select("block", "stretches", "states")
    num_tasks = min(len(splitters) + 1, get_shuffle_partitions(spark))
    requests_df = map_partitions(
        active_df, build_requests, _MESSAGE_SCHEMA
    ).repartitionById(num_tasks, col("range"))
    combined_df = active_df.unionByName(
        map_groups(requests_df, "range", assign_ranks, _MESSAGE_SCHEMA),
        allowMissingColumns=True,
    )
    return map_groups(combined_df.repartition("block"), "block", update_block, schema)


def _compute_range_bounds(blocks_df: DataFrame, num_pairs: int) -> np.ndarray:
    """Return sorted splitters that divide the pairs into roughly equal ranges. They affect balance, not sort order."""
    fraction = min(_MOST_SAMPLES * _SAMPLE_STEP / num_pairs, 1.0)
    samples = blocks_df.select("sample").sample(fraction, seed=0).collect()
    sorted_keys = np.sort(np.frombuffer(b"".join(row.sample for row in samples), "S16"))
    num_ranges = max(
        blocks_df.sparkSession.sparkContext.defaultParallelism,
        num_pairs // _PAIRS_PER_RANGE,
    )
    return np.unique(
        sorted_keys[np.arange(1, num_ranges) * len(sorted_keys) // num_ranges]
    )


def _encode_sort_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode rank pairs as order-preserving 16-byte keys."""
    return np.column_stack([left, right]).astype(">u8").view("S16").ravel()


def _unpack_records(
    messages: pa.Table, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all messages and the offset of each message."""
    return flatten(messages["records"].cast(pa.large_binary()).combine_chunks(), dtype)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
