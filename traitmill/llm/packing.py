"""Pack tokenized documents into training sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing plan is computed
from the histogram of chunk lengths, which has at most ``capacity`` entries regardless of corpus size. Spark then ranks
the chunks of each length and joins them to the slots planned for that length. These steps use only the lengths; token
ids are shuffled once, at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sequence,
    struct,
    transform,
    unhex,
    when,
)

from traitmill.llm.tables import stored
from traitmill.llm.tokens import TOKEN_ID_DTYPE
from traitmill.operators.ranking import with_rows_before
from traitmill.sources.small_tables import literal_frame

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long, filled long"


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences, each with chunks of the given ``lengths`` totalling ``filled`` tokens."""

    filled: int
    lengths: tuple[int, ...]
    packs: int


def split_into_chunks(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each document from ``tokens.tokenize`` into chunks of ``capacity`` tokens; the last may be shorter.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``ids`` and ``doc_tokens``.
    """
    starts = sequence(lit(0), col("n_tokens") - 1, lit(capacity))
    return (
        tokenized.filter("n_tokens > 0")
        .select("doc_id", "n_tokens", "ids", explode(starts).alias("start"))
        .selectExpr(
            "doc_id",
            "start",
            f"least(n_tokens - start, {capacity}) AS length",
            f"substring(ids, int(start * {TOKEN_ID_DTYPE.itemsize}) + 1, {capacity * TOKEN_ID_DTYPE.itemsize}) AS ids",
            "n_tokens AS doc_tokens",
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk to a sequence, adding ``sequence_id``, ``offset`` and the sequence's total ``sequence_tokens``.

    Requires ``doc_id``, ``start`` and ``length``. Other columns pass through unless they collide with the three added
    columns. Sequences are numbered from 0 and filled without gaps. Chunks of equal length are assigned in ``doc_id``
    and ``start`` order, so the result does not depend on partitioning. Empty chunks are dropped, a chunk longer than
    ``capacity`` raises ``ValueError``, and empty input returns no rows.
    """
    spark = chunks.sparkSession
    non_empty = chunks.drop("sequence_id", "offset", "sequence_tokens").filter(
        "length > 0"
    )
    row_id = monotonically_increasing_id().alias("number")
    indexed = stored(
        non_empty.select(
            "doc_id", "start", "length", row_id, struct("*").alias("piece")
        )
    )
    histogram = indexed.groupBy(least("length", lit(capacity + 1))).count()
    patterns = plan_patterns(dict(histogram.collect()), capacity)

    # Safe to broadcast: each length adds at most two patterns, so the slot count is bounded by the capacity alone.
    slots = broadcast(literal_frame(spark, _generate_slots(patterns), _SLOT_SCHEMA))
    assignments = (
        with_rows_before(
            indexed.drop("piece"), order=["doc_id", "start", "number"], by=["length"]
        )
        .join(slots, "length")
        .filter("first_rank <= rows_before AND rows_before < end_rank")
        .selectExpr(
            "number",
            "first_sequence + (rows_before - first_rank) div copies AS sequence_id",
            "first_offset + (rows_before - first_rank) % copies * length AS offset",
            "filled AS sequence_tokens",
        )
    )
    return indexed.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset", "sequence_tokens"
    )


def padded_length(n_tokens: Column, capacity: int) -> Column:
    """Return the sequence length after padding: ``n_tokens`` if it is a power of two, otherwise ``capacity``."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with ``n_tokens``, padded ``ids`` and ordered ``pieces``."""
    fields = struct("offset", "length", "doc_id", "start", "ids")
    is_full = col("length") == capacity
    # A full chunk is its own sequence. Aggregate and materialize the rest first to free their shuffle files on disk.
    full_chunks = packed.filter(is_full).select("sequence_id", "length", array(fields))
    sorted_chunks = array_sort(collect_list(fields)).alias("pieces")
    grouped = (
        packed.filter(~is_full)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks)
    )
    sequences = stored(grouped).union(full_chunks)
    pad_length = (padded_length(col("n_tokens"), capacity) - col("n_tokens")).cast(
        "int"
    )
    padding = unhex(
        repeat(
            lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little").hex()), pad_length
        )
    )
    token_ids = aggregate("pieces", lit(b""), lambda acc, chunk: concat(acc, chunk.ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(token_ids, padding).alias("ids"),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign chunk lengths, longest first, to the shortest existing packs, opening new packs when none has room."""
    if max(histogram, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity} tokens")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].filled + length <= capacity:
                shortest = heapq.heappop(patterns)
                num_packs = min(shortest.packs, remaining)
                if num_packs < shortest.packs:
                    heapq.heappush(
                        patterns, shortest._replace(packs=shortest.packs - num_packs)
                    )
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        shortest.filled + length, (*shortest.lengths, length), num_packs
                    ),
                )
                remaining -= num_packs
            else:
                # A new pack is the only one with room until it is full, so fill it with as many chunks as fit.
                chunks_per_pack = min(capacity // length, remaining)
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        length * chunks_per_pack,
                        (length,) * chunks_per_pack,
                        remaining // chunks_per_pack,
                    ),
                )
                remaining %= chunks_per_pack
    return sorted(patterns, reverse=True)


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per pattern and chunk length, with the range of chunk ranks assigned to it."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            chunks_per_pack = len(list(run))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + chunks_per_pack * pattern.packs
            yield length, first_rank, next_rank[
                length
            ], chunks_per_pack, sequence_id, offset, pattern.filled
            offset += chunks_per_pack * length
        sequence_id += pattern.packs
