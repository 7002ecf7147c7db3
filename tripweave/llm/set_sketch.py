"""Shingle sets and their SetSketches (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each element generates an ascending sequence of exponentially spaced points, each assigned to a register. A register
stores the truncated logarithm of its minimum point in one byte. The sketch of a union is the element-wise maximum of
the sketches, and the register collision probability of two sets is at least their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    run_start_mask,
    dictionary_encode_words,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    hash_strings,
)

# With this base and rate, one-byte registers support cardinalities from one to a billion.
_BASE, _RATE = 2 ** (1 / 6), 20.0
_SEARCH_STEPS = 18


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text with no words yields none.
    """
    vocabulary, words = dictionary_encode_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    text_starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(words.values) + shingle_size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, words.sizes)] = hash_strings(vocabulary)[
        words.values
    ]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64 + padded[
            offset : offset + len(hashes)
        ]

    counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    shingles = Ragged(
        hashes[concat_ranges(text_starts, counts)], sizes_to_offsets(counts)
    )
    for row in range(len(texts)):
        shingles.row(row).sort()
    is_distinct = run_start_mask(shingles.values)
    is_distinct[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_distinct)


@dataclass(frozen=True)
class SetSketcher:
    """Builds sketches of `bands` * `band_size` registers for locality-sensitive hashing (LSH).

    Sets with similarity s share no band with probability at most (1 - s^band_size)^bands: 5e-9 at s = 0.8 by default.
    """

    bands: int = 48
    band_size: int = 5

    def sketch(self, sets: Ragged) -> np.ndarray:
        """Compute the registers for each set. An empty set has all-zero registers."""
        n_sets = len(sets.sizes)
        n_registers = self.bands * self.band_size
        minima = np.full((n_sets, n_registers), np.inf)
        elements = sets.values
        set_ids = np.repeat(np.arange(n_sets), sets.sizes)
        last_points, n_draws = np.zeros(len(elements)), 0
        while len(elements):
            draw_indices = np.arange(
                n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64
            )
            bits = mix64(elements + GOLDEN_RATIO_64 * draw_indices[:, None])
            gaps = np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40) / (
                -_RATE * n_registers
            )
            points = last_points + np.cumsum(gaps, axis=0)
            register_ids = ((bits & 0xFFFFFF) * n_registers >> 24).view(np.int64)
            np.minimum.at(
                minima.ravel(),
                (set_ids * n_registers + register_ids).ravel(),
                points.ravel(),
            )
            # Drop elements whose last point exceeds all minima of their set, as they can no longer update a register.
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_draws += len(draw_indices)
        return np.clip(np.floor(1 - np.log(minima) / math.log(_BASE)), 0, 255).astype(
            np.uint8
        )

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Hash each band's registers into an LSH key, with one row per band and one column per sketch."""
        keys = np.zeros((self.bands, len(registers)), np.uint64)
        for offset in range(self.band_size):
            keys = keys * GOLDEN_RATIO_64 + registers[:, offset :: self.band_size].T
        return keys


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sets, given their register differences and cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._greater = np.count_nonzero(left > right, axis=1)
        self._less = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._greater - self._less
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return each pair's log-likelihood at the given similarity."""

        def compute_p_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            probability = -np.log1p(
                (other_share * similarity - share) * (1 - 1 / _BASE)
            ) / math.log(_BASE)
            return np.maximum(probability, 1e-12)

        p_greater = compute_p_greater(self._left_share, 1 - self._left_share)
        p_less = compute_p_greater(1 - self._left_share, self._left_share)
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + self._equal * np.log1p(-p_greater - p_less)
        )

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity, using ternary search on the concave log-likelihood."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(_SEARCH_STEPS):
            third = (high - low) / 3
            is_increasing = self.log_at(low + third) < self.log_at(high - third)
            low = low + third * is_increasing
            high = high - third * ~is_increasing
        return (low + high) / 2
