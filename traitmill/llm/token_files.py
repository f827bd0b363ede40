"""Huffman-encoded storage for token IDs, sorted by document and supporting random access.

A token store is a directory containing:

- ``shards/``: Parquet files whose names and rows are ordered by ``doc_id``. Each row holds one document: ``doc_id``,
  ``shard``, ``shard_offset`` (its token offset within the shard), ``n_tokens``, ``checkpoints`` and the encoded
  ``payload``.
- ``manifest.json``: the code length of each token ID, the block size, and the token count of each shard. It is
  written last, so a store without it is incomplete.

Parquet is only the container format: it lets Spark commit the files safely on any file system and push down filters
on ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, percentile_approx

from traitmill.llm.arrays import binary_column, flatten, list_column, lengths_to_offsets
from traitmill.llm.huffman import HuffmanCode, code_lengths
from traitmill.llm.tables import WRITE_SETTINGS, ScratchSpace
from traitmill.llm.tasks import Columns, map_partitions, map_slices, split_batches
from traitmill.llm.tokens import TOKEN_ID_DTYPE
from traitmill.session import override_settings
from traitmill.sources.folders import Folder

_MANIFEST_FILE = "manifest.json"
_ENCODED_SCHEMA = (
    "doc_id long, shard int, n_tokens long, checkpoints array<long>, payload binary"
)


def write_token_files(
    tokenized_df: DataFrame,
    path: str,
    max_code_bits: int = 18,
    block_tokens: int = 128,
    shard_tokens: int = 1 << 24,
) -> None:
    """Write the output of ``tokens.tokenize`` to a new token store at ``path``. Fails if the store already exists.

    All shards share one Huffman code built from global token frequencies and hold ``shard_tokens`` tokens on average.
    Rows with a null ``doc_id`` are skipped, null ``ids`` are treated as an empty document, and empty input produces
    an empty store.
    """
    spark = tokenized_df.sparkSession
    store = Folder(spark, path)
    sized_df = tokenized_df.filter("doc_id IS NOT NULL").select(
        "doc_id", "ids", length("ids").alias("size")
    )
    with ScratchSpace(spark) as scratch:
        df = scratch.materialize(sized_df)
        lengths = code_lengths(_count_token_ids(df), max_code_bits)
        bounds = _compute_shard_bounds(df, shard_tokens)
        metadata_bc = spark.sparkContext.broadcast(
            (HuffmanCode(lengths, block_tokens), bounds)
        )

        def encode(batch: pa.RecordBatch) -> Columns:
            code, shard_bounds = metadata_bc.value
            ids, offsets = flatten(batch["ids"], TOKEN_ID_DTYPE)
            payload, byte_offsets, checkpoints, block_offsets = code.encode(
                ids, offsets
            )
            shard_ids = np.searchsorted(shard_bounds, batch["doc_id"].to_numpy())
            encoded_cols = list_column(checkpoints, block_offsets), binary_column(
                payload, byte_offsets
            )
            return batch["doc_id"], shard_ids, np.diff(offsets), *encoded_cols

        shard_window = (
            Window.partitionBy("shard")
            .orderBy("doc_id")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        encoded_df = map_slices(df, encode, _ENCODED_SCHEMA, "ids").repartitionById(
            len(bounds) + 1, col("shard")
        )
        shards_df = encoded_df.withColumn(
            "shard_offset", F.sum("n_tokens").over(shard_window) - col("n_tokens")
        )
        with override_settings(spark, WRITE_SETTINGS):
            shards_df.sortWithinPartitions("shard", "doc_id").write.parquet(
                (store / "shards").path
            )

    tokens_by_shard = dict(
        _read_shards(store).groupBy("shard").sum("n_tokens").collect()
    )
    shard_sizes = [tokens_by_shard.get(shard, 0) for shard in range(len(bounds) + 1)]
    store.write_note(
        _MANIFEST_FILE,
        {
            "code_lengths": lengths.tolist(),
            "block_tokens": block_tokens,
            "shard_tokens": shard_sizes,
        },
    )


def read_token_files(
    spark: SparkSession, path: str, where: Column | str = "true"
) -> DataFrame:
    """Read and decode a token store, returning ``doc_id``, ``start``, ``n_tokens``, ``coded_bytes`` and ``ids``.

    ``start`` is the document's global token offset. ``where`` is a predicate on ``doc_id`` that is pushed down to the
    scan, so only matching documents are decoded.
    """
    store = Folder(spark, path)
    manifest = store.read_note(_MANIFEST_FILE)
    if manifest is None:
        raise FileNotFoundError(f"{path} holds no complete token store")
    stored_code = HuffmanCode(manifest["code_lengths"], manifest["block_tokens"])
    metadata_bc = spark.sparkContext.broadcast(
        (stored_code, lengths_to_offsets(np.array(manifest["shard_tokens"])))
    )

    def decode(batch: pa.RecordBatch) -> Columns:
        code, shard_starts = metadata_bc.value
        n_tokens = batch["n_tokens"].to_numpy()
        payload, byte_offsets = flatten(batch["payload"])
        ids = code.decode(
            payload, byte_offsets, batch["checkpoints"].flatten().to_numpy(), n_tokens
        )
        start = (
            shard_starts[batch["shard"].to_numpy()] + batch["shard_offset"].to_numpy()
        )
        return (
            batch["doc_id"],
            start,
            n_tokens,
            np.diff(byte_offsets),
            binary_column(ids, lengths_to_offsets(n_tokens)),
        )

    schema = "doc_id long, start long, n_tokens long, coded_bytes long, ids binary"
    return map_slices(_read_shards(store).filter(where), decode, schema, "payload")


def _read_shards(store: Folder) -> DataFrame:
    return store.spark.read.schema(f"{_ENCODED_SCHEMA}, shard_offset long").parquet(
        (store / "shards").path
    )


def _count_token_ids(df: DataFrame) -> np.ndarray:
    """Count each token ID across all documents. Partial and final aggregates have at most one row per ID."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            counts = np.bincount(
                flatten(batch["ids"], TOKEN_ID_DTYPE)[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts_df = map_partitions(
        df.select("ids"), count_partition, "id long, n long"
    )
    ids, totals = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("id").sum("n").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = totals
    return counts


def _compute_shard_bounds(df: DataFrame, shard_tokens: int) -> np.ndarray:
    """Return the inclusive ``doc_id`` upper bound of every shard except the last."""
    num_shards = -(
        -(df.agg(F.sum("size")).first()[0] or 0)
        // (shard_tokens * TOKEN_ID_DTYPE.itemsize)
    )
    if num_shards <= 1:
        return np.zeros(0, np.int64)
    percentiles = expr(
        f"array({', '.join(f'{shard / num_shards!r}D' for shard in range(1, num_shards))})"
    )
    bounds = df.agg(
        percentile_approx("doc_id", percentiles, max(10_000, 4 * num_shards))
    ).first()[0]
    return np.unique(np.array(bounds, np.int64))
