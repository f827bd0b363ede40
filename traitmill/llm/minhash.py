"""Word shingles and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from traitmill.llm.arrays import (
    GOLDEN_GAMMA,
    flatten,
    hash_ngrams,
    hash_spans,
    find_true_runs,
    mix64,
    lengths_to_offsets,
    run_bounds,
)

_SCREENING_MISS_RATE = 1e-8


@dataclass(frozen=True)
class MinHasher:
    """Near-duplicate detector that matches texts whose shingle sets have Jaccard similarity >= ``percent`` / 100.

    With the defaults, LSH banding and signature screening have a combined false negative rate of about 2e-8 for
    pairs exactly at the threshold. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 4
    bits: int = 2

    def __post_init__(self) -> None:
        if 64 % self.bits or self.minima * self.bits % 64:
            raise ValueError(
                "the retained bits of all minima must fill whole 64-bit words"
            )

    @property
    def minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Lowercases A-Z and splits on ASCII whitespace."""
        data, offsets = flatten(pc.ascii_lower(texts))
        starts, ends = find_true_runs(
            (data != ord(" ")) & ((data - ord("\t")) > 4), offsets
        )
        word_hashes = hash_spans(data, starts, ends)
        shingles, bounds = hash_ngrams(
            word_hashes, np.searchsorted(starts, offsets), self.shingle_words
        )
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in pairwise(bounds.tolist())
        )
        return [hashes[run_bounds(hashes)[:-1]] for hashes in sorted_shingles]

    def sketch(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's packed b-bit signature and its LSH band keys, which use the full MinHash values."""
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        minhashes = np.zeros((self.minima, len(sets)), np.uint64)
        permuted = np.empty_like(values)
        for minhash_row, multiplier in zip(
            minhashes, seeds.astype(np.uint32) | 1, strict=True
        ):
            minhash_row[sizes > 0] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )

        # Multiplicative hashing permutes shingles well, but low bits stay correlated across hash functions until mixed.
        minhashes = mix64(minhashes.T + seeds)
        low_bits = (minhashes & ((1 << self.bits) - 1)).reshape(
            len(sets), -1, 64 // self.bits
        )
        signatures = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        return signatures.view(np.int64), minhashes.reshape(
            len(sets), self.bands, self.rows
        ).sum(axis=2).view(np.int64)

    def estimate(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from signatures, correcting for random collisions in the low bits."""
        lsb_mask = np.uint64(sum(1 << bit for bit in range(0, 64, self.bits)))
        n_mismatches = np.zeros((len(signatures), len(signatures)), np.int32)
        for word in signatures.view(np.uint64).T:
            diff_bits = word[:, None] ^ word
            for step in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> (1 << step)
            n_mismatches += np.bitwise_count(diff_bits & lsb_mask)
        return self._corrected(self.minima - n_mismatches)

    @cached_property
    def lowest_estimate(self) -> float:
        """Screening threshold from the binomial tail. Pairs with a lower estimate are almost certainly not similar."""
        p_collision, total = 2.0**-self.bits, self.minima
        p_match = p_collision + (1 - p_collision) * self.percent / 100
        cdf = accumulate(
            math.comb(total, n) * p_match**n * (1 - p_match) ** (total - n)
            for n in range(total + 1)
        )
        return self._corrected(
            next(n for n, p_tail in enumerate(cdf) if p_tail > _SCREENING_MISS_RATE)
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return n_common > 0 and 100 * n_common >= self.percent * (
            len(left) + len(right) - n_common
        )

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        p_collision = 2.0**-self.bits
        return (n_matches / self.minima - p_collision) / (1 - p_collision)
