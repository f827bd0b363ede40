"""Helpers for ragged arrays (flat NumPy values plus row offsets), including span and n-gram hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 64


def flatten(
    column: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column. Null rows are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. Inverse of ``flatten``."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an array column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_column(matrix: np.ndarray) -> pa.Array:
    """Build an array column from the rows of a matrix."""
    return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the number of elements."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return the indices of a stable sort by integer keys, with the first key as the primary sort key.

    NumPy's ``sort`` is several times faster than ``argsort``, so the keys' significant bits are packed into 64-bit
    words along with the element index. The words are then sorted least significant first, as in an LSD radix sort.
    """
    indices = np.arange(len(keys[0]))
    if len(indices) < 2:
        return indices
    index_bits = (len(indices) - 1).bit_length()
    words = []
    used_bits = 64
    for key in reversed(keys):
        remainder = key.astype(np.uint64) - key.min().astype(np.uint64)
        remaining_bits = int(remainder.max()).bit_length()
        while remaining_bits:
            if used_bits == 64:
                words = [*words, np.zeros(len(indices), np.uint64)]
                used_bits = index_bits
            chunk_bits = min(remaining_bits, 64 - used_bits)
            words[-1] |= remainder << used_bits
            remainder >>= chunk_bits
            remaining_bits = remaining_bits - chunk_bits
            used_bits = used_bits + chunk_bits
    order = indices
    for word in words:
        packed = word[order] | indices.view(np.uint64)
        packed.sort()
        order = order[packed.view(np.int64) & (1 << index_bits) - 1]
    return order


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def find_true_runs(
    mask: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, splitting before each index in ``breaks``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[breaks] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span."""
    chunks = sliding_integers(data, "<u8")
    lengths = ends - starts
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        + (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row offsets of all ``size``-word n-grams. A shorter non-empty row yields one n-gram."""
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    hashes = np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[i : i + len(hashes)]
    counts = np.maximum(lengths + padding - size + 1, 0)
    return mix64(
        hashes[concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)]
    ), lengths_to_offsets(counts)


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns into one blob, byte-shuffling them for a better compression ratio."""
    matrix = np.stack(columns, dtype=np.int64, casting="unsafe")
    return zstandard.compress(
        matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1).tobytes(), 1
    )


def decompress_columns(compressed: bytes, count: int) -> np.ndarray:
    """Decompress ``count`` columns from a ``compress_columns`` blob into the rows of an int64 matrix."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        count, 8, -1
    )
    return np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view(np.int64)[
        :, :, 0
    ]
