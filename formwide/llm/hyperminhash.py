"""HyperMinHash sketches (Yu and Weber, 2017) of shingle sets. These helpers run on executors.

A sketch partitions a set's hashes into buckets and stores each bucket's minimum in a compact floating-point form:
the number of leading zeros and the bits after the leading one. This takes 16 bits instead of 64.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formwide.llm.words import (
    TokenizedTexts,
    mix64,
    counts_to_offsets,
    unfold,
    window_hashes,
)

N_REGISTERS = 200
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

# Probability that LSH banding, or the Jaccard estimate, misses a pair exactly at the threshold. Drops fast above it.
MAX_FALSE_NEGATIVE_RATE = 2e-7

_EMPTY_BUCKET = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle ``hashes`` of each text in a batch, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ``width``-word shingles, lowercasing A to Z. Shorter texts yield one shingle, or none without words."""
        words = TokenizedTexts.of(texts, fold_case=True)
        n_words = words.counts()
        # Zero-pad each text so that a short text still fills one shingle.
        offsets = counts_to_offsets(n_words + width)
        padded = np.zeros(offsets[-1], np.uint64)
        text_idx, position = unfold(n_words)
        padded[offsets[text_idx] + position] = words.hashes()
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        text_idx, position = unfold(n_shingles)
        hashes = window_hashes(padded, offsets[text_idx] + position, width)
        for start, end in itertools.pairwise(counts_to_offsets(n_shingles).tolist()):
            hashes[start:end].sort()
        is_first_occurrence = (position == 0) | (hashes != np.roll(hashes, 1))
        return cls(
            hashes[is_first_occurrence],
            np.bincount(text_idx[is_first_occurrence], minlength=len(texts)),
        )

    def take(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(set_idx, hashes)`` for the selected sets, where ``set_idx`` indexes into ``chosen``."""
        set_idx, position = unfold(self.sizes[chosen])
        return (
            set_idx,
            self.hashes[counts_to_offsets(self.sizes)[chosen][set_idx] + position],
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set as two 64-bit columns."""
        offsets = counts_to_offsets(self.sizes)
        prefix_sums = (
            np.append(np.uint64(0), np.cumsum(terms))
            for terms in (self.hashes, mix64(self.hashes))
        )
        return np.column_stack(
            [np.diff(prefix_sum[offsets]) for prefix_sum in prefix_sums]
        )


def compute_sketches(shingle_sets: ShingleSets) -> np.ndarray:
    """Compute one row of registers per set.

    Small sets leave buckets empty, so they are rehashed with new hash functions, twice as many each round. A bucket
    keeps the minimum from the first round that fills it, so every register is a true MinHash.
    """
    minima = np.full((len(shingle_sets.sizes), N_REGISTERS), _EMPTY_BUCKET)
    unfilled = np.flatnonzero(shingle_sets.sizes)
    n_hash_functions = 1
    while len(unfilled):
        set_idx, hashes = shingle_sets.take(unfilled)
        round_minima = np.full((len(unfilled), N_REGISTERS), _EMPTY_BUCKET)
        for salt in mix64(
            np.arange(n_hash_functions, 2 * n_hash_functions, dtype=np.uint64)
        ):
            values = mix64(hashes ^ salt)
            buckets = (values % np.uint64(N_REGISTERS)).view(np.int64)
            np.minimum.at(round_minima.ravel(), set_idx * N_REGISTERS + buckets, values)
        minima[unfilled] = np.where(
            minima[unfilled] == _EMPTY_BUCKET, round_minima, minima[unfilled]
        )
        unfilled = unfilled[(minima[unfilled] == _EMPTY_BUCKET).any(axis=1)]
        n_hash_functions = 2 * n_hash_functions
    fractions, bit_lengths = np.frexp(np.maximum(minima >> 11, 1).astype(float))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return ((53 - bit_lengths) << MANTISSA_BITS | mantissas).astype(REGISTER_DTYPE)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity between one sketch and several others.

    The estimate is the fraction of matching registers, corrected for collisions caused by rounding. The minima of
    sets of a and b hashes are approximately exponentially distributed, and a register has an average relative width
    of 1 / (2 ln 2) / 2**MANTISSA_BITS. Distinct minima thus collide with probability ab / (a + b)**2 times that width.
    """
    collision_rate = (
        size
        * other_sizes
        / (size + other_sizes) ** 2
        / (2 * math.log(2) * 2**MANTISSA_BITS)
    )
    match_rate = np.count_nonzero(other_registers == registers, axis=1) / N_REGISTERS
    return (match_rate - collision_rate) / (1 - collision_rate)


def choose_band_width(threshold: float) -> int:
    """Return the most registers per LSH band that keep misses at the threshold within ``MAX_FALSE_NEGATIVE_RATE``."""
    widths = range(1, N_REGISTERS + 1)
    return max(
        (
            n
            for n in widths
            if (1 - threshold**n) ** (N_REGISTERS // n) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def estimate_lower_bound(threshold: float) -> float:
    """Return the Jaccard estimate cutoff that keeps misses at the threshold within ``MAX_FALSE_NEGATIVE_RATE``."""
    match_counts = range(N_REGISTERS + 1)
    binomial_pmf = (
        math.comb(N_REGISTERS, n) * threshold**n * (1 - threshold) ** (N_REGISTERS - n)
        for n in match_counts
    )
    return (
        sum(
            tail <= MAX_FALSE_NEGATIVE_RATE
            for tail in itertools.accumulate(binomial_pmf)
        )
        - 0.5
    ) / N_REGISTERS
