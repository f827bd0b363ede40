"""Vectorised canonical, length-limited Huffman coding of token ids for batches of documents."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from traitmill.llm.arrays import (
    sliding_integers,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)

MAX_CODE_LENGTH = 24
"""A code plus its bit offset within a byte must fit in the decoder's 32-bit read window."""

_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the optimal code length for each id, capped at ``max_length`` bits. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in {max_length} bits (1 to {MAX_CODE_LENGTH} are supported)"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    leaf_masks, packages = [], leaves[:0]
    for _ in range(max_length):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths, with codes ordered by length, then by id.

    Each document is written most significant bit first and zero-padded to a byte boundary. Its checkpoints
    are the bit offsets of every ``block_tokens``-th id, and decoding can start at any checkpoint.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = np.asarray(lengths, np.int64)
        self.block_tokens = block_tokens
        self._width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        self._entries = 1 << (self._width - self.lengths[self._ids])

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._entries)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the next ``_width`` bits to a packed token id and code length."""
        return np.repeat(
            (self._ids << _LENGTH_BITS | self.lengths[self._ids]).astype(np.uint32),
            self._entries,
        )

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode documents and return the payload, byte offsets, checkpoints and checkpoint offsets."""
        n_tokens = np.diff(offsets)
        bit_offsets = lengths_to_offsets(self.lengths.take(ids))
        doc_start_bits = bit_offsets[offsets[:-1]]
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) >> 3)
        positions = bit_offsets[:-1] + np.repeat(
            byte_offsets[:-1] * 8 - doc_start_bits, n_tokens
        )

        # Codes that start in the same 32-bit word are summed in 64 bits; the lower half spills into the next word.
        word_indices = positions >> 5
        run_starts = run_bounds(word_indices)[:-1]
        packed_codes = np.add.reduceat(
            self._codes.take(ids) >> (positions & 31).view(np.uint64), run_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[run_starts]] = packed_codes >> 32
        words[word_indices[run_starts] + 1] |= packed_codes.astype(np.uint32)

        n_blocks = -(-n_tokens // self.block_tokens)
        block_starts = (
            np.repeat(offsets[:-1], n_blocks)
            + concat_ranges(0, n_blocks) * self.block_tokens
        )
        checkpoints = bit_offsets[block_starts] - np.repeat(doc_start_bits, n_blocks)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
            lengths_to_offsets(n_blocks),
        )

    def decode(
        self,
        payload: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        n_tokens: np.ndarray,
    ) -> np.ndarray:
        """Decode whole documents and return their concatenated token ids."""
        n_blocks = -(-n_tokens // self.block_tokens)
        sizes = np.minimum(
            np.repeat(n_tokens, n_blocks)
            - concat_ranges(0, n_blocks) * self.block_tokens,
            self.block_tokens,
        )
        return self.decode_blocks(
            payload, checkpoints + np.repeat(byte_offsets[:-1] * 8, n_blocks), sizes
        )

    def decode_blocks(
        self, payload: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode arbitrary blocks in lockstep, with one table lookup per token, and return the concatenated ids."""
        byte_windows = sliding_integers(payload, ">u4").astype(np.uint32)
        positions = bit_offsets.astype(np.int64)
        entries = np.empty((sizes.max(initial=0), len(sizes)), np.uint32)
        for step_entries in entries:
            window = byte_windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            self._table.take(
                window >> (32 - self._width), mode="clip", out=step_entries
            )
            positions += step_entries & ((1 << _LENGTH_BITS) - 1)
        return entries.T[np.arange(len(entries)) < sizes[:, None]] >> _LENGTH_BITS
