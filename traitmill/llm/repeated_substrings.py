"""Remove long substrings that already occur in an earlier document, using the ranks of a distributed suffix array.

Prefix doubling shuffles every suffix in every pass, so the input is first reduced in two ways that do not affect the
result. Chunks of text that cannot contain a repeat are filtered out. Identical chunks are deduplicated and ranked only
for their first document, since the duplicates would tie in every pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, shiftleft, when, xxhash64

from traitmill.llm.arrays import (
    binary_column,
    flatten,
    list_column,
    find_true_runs,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from traitmill.llm.shared_stretches import PART_WINDOWS, shared_stretches
from traitmill.llm.suffix_ranks import MIN_DEPTH, rank_suffixes, find_repeated_positions
from traitmill.llm.tables import ScratchSpace, documents, stored
from traitmill.llm.tasks import Columns, map_slices

_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (UTF-8 byte offsets, end exclusive)
    and the ``kept`` bytes, which may contain partial multi-byte characters. Matches are found in the original input
    and never cross document boundaries. Substrings that repeat only within one document are kept. Null text is treated
    as empty; see ``tables.documents`` for how other malformed rows are handled. Empty input returns no rows.
    """
    if not MIN_DEPTH <= min_bytes <= PART_WINDOWS:
        raise ValueError(f"min_bytes must be from {MIN_DEPTH} to {PART_WINDOWS}")
    texts = documents(docs).select("doc_id", col("text").cast("binary").alias("bytes"))
    with ScratchSpace(docs.sparkSession) as scratch:
        spans = _repeated_spans(texts, min_bytes, scratch)
        packed_spans = collect_list(shiftleft("start", 32) + col("end"))
        spans_by_doc = stored(spans.groupBy("doc_id").agg(packed_spans.alias("spans")))
    return map_slices(
        texts.join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
        "bytes",
    )


def _repeated_spans(
    texts: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return possibly overlapping spans (``doc_id``, ``start``, ``end``) that cover exactly the bytes to remove."""
    with ScratchSpace(texts.sparkSession) as dedup_scratch:
        chunks = scratch.materialize(
            _deduplicate_chunks(texts, min_bytes, dedup_scratch)
        )
    duplicates = chunks.filter("bytes IS NULL").drop("bytes")
    originals = chunks.filter("bytes IS NOT NULL").drop("end")
    trimmed = shared_stretches(originals, min_bytes, scratch).select(
        "doc_id", "start", "bytes", "sketch"
    )
    sorted_by_sketch = scratch.materialize(trimmed).orderBy("sketch", "doc_id")
    repeated_positions = find_repeated_positions(
        rank_suffixes(sorted_by_sketch.drop("sketch"), min_bytes, scratch)
    )
    return duplicates.unionByName(
        repeated_positions.withColumn("end", col("end") + min_bytes - 1)
    )


def _deduplicate_chunks(
    texts: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return chunks that may contain a repeat. ``bytes`` is null only if a smaller ``doc_id`` has the same chunk."""
    parts = (
        texts.filter(length("bytes") >= min_bytes)
        .selectExpr(
            "doc_id",
            "bytes",
            f"explode(sequence(0L, length(bytes) - {min_bytes}, {PART_WINDOWS})) AS start",
        )
        .selectExpr(
            "doc_id",
            "start",
            f"substring(bytes, int(start) + 1, {PART_WINDOWS + min_bytes - 1}) AS bytes",
        )
    )
    # Avoid skew: only one copy per slice is keyed by content, so even the most common chunk has a small window partition.
    partition_key = when(col("is_first"), xxhash64("bytes")).otherwise(
        xxhash64("doc_id", "start")
    )
    chunks = shared_stretches(parts, min_bytes, scratch, cut=True).withColumn(
        "meeting", partition_key
    )
    return chunks.withColumn(
        "owner", F.min("first_doc").over(Window.partitionBy("meeting", "bytes"))
    ).selectExpr(
        "doc_id",
        "start",
        "start + length(bytes) AS end",
        "if(doc_id = owner, bytes, NULL) AS bytes",
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten(batch["bytes"])
    packed_spans = batch["spans"].flatten().to_numpy()
    doc_starts = np.repeat(
        offsets[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_spans(
        doc_starts + (packed_spans >> 32), doc_starts + (packed_spans & 0xFFFFFFFF)
    )
    is_removed = np.zeros(len(data), bool)
    is_removed[concat_ranges(starts, ends - starts)] = True

    starts, ends = find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = list_column(
        pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        ),
        span_offsets,
    )
    kept_bytes = binary_column(data[~is_removed], offsets - cumulative_removed)
    return (
        batch["doc_id"],
        np.diff(offsets),
        np.diff(cumulative_removed),
        spans,
        kept_bytes,
    )
