"""Shingle sets, LSH band keys and b-bit MinHash signatures.

The estimator follows Li and König, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillscope.llm.batches import to_binary_array, offsets, concat_ranges
from tillscope.llm.words import GOLDEN_GAMMA, WordBatch, mix64


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes, where set `s` is `hashes[bounds[s]:bounds[s + 1]]`."""

    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, width: int, text_indices: np.ndarray) -> ShingleSets:
        """Build sets for the texts at `text_indices`. A text under `width` words is one shingle."""
        starts = words.bounds[text_indices]
        lengths = words.counts[text_indices]
        shingle_counts = np.maximum(lengths - width + 1, 1)
        bounds = offsets(shingle_counts)
        padded = np.concatenate(
            [words.sequence_hashes(width), np.zeros(width, np.uint64)]
        )
        hashes = padded[concat_ranges(starts, shingle_counts)]
        for length in np.unique(lengths[lengths < width]):
            length_mask = lengths == length
            hashes[bounds[:-1][length_mask]] = words.sequence_hashes(length)[
                starts[length_mask]
            ]

        hashes = hashes.view(np.int64)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_distinct = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        is_distinct[bounds[:-1]] = True
        distinct_indices = np.flatnonzero(is_distinct)
        return cls(np.searchsorted(distinct_indices, bounds), hashes[distinct_indices])

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        unsigned_hashes = self.hashes.view(np.uint64)
        sums = [
            np.add.reduceat(values, self.bounds[:-1])
            for values in (unsigned_hashes, mix64(unsigned_hashes))
        ]
        return to_binary_array(
            16 * np.arange(len(self.bounds)), np.stack(sums, axis=1).ravel()
        )

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of set `probe` with each set in `candidates`."""
        probe_hashes = self.hashes[self.bounds[probe] : self.bounds[probe + 1]]
        candidate_hashes = self.hashes[
            concat_ranges(self.bounds[candidates], self.sizes[candidates])
        ]
        is_shared = (
            probe_hashes.take(
                np.searchsorted(probe_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        return np.add.reduceat(
            is_shared, offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


@dataclass(frozen=True)
class MinHash:
    """LSH scheme for finding `width`-word shingle sets with Jaccard similarity >= `threshold`.

    The bands and the signature filter are each tuned to a false-negative rate of at most `miss`
    for pairs exactly at the threshold; the rate falls steeply for more similar pairs.
    Signatures keep the lowest `bits` of each of the `permutations` minima.
    """

    threshold: float = 0.8
    width: int = 5
    permutations: int = 128
    bits: int = 2
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "signatures of 1, 2, 4 or 8 bits a minimum must fill 64-bit words"
            )
        if (
            not 0 < self.threshold <= 1
            or (1 - self.threshold) ** self.permutations > self.miss
        ):
            raise ValueError(
                f"{self.permutations} permutations cannot serve {self.threshold}"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective (bands, rows per band) with a false-negative rate of at most `miss`."""
        return next(
            (bands, rows)
            for rows in range(self.permutations, 0, -1)
            for bands in range(1, self.permutations // rows + 1)
            if (1 - self.threshold**rows) ** bands <= self.miss
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """The estimate cutoff that rejects a pair at the threshold with probability <= `miss`."""
        n = self.permutations
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        pmf = [
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n)
        ]
        return (np.searchsorted(np.cumsum(pmf), self.miss) / n - collision_prob) / (
            1 - collision_prob
        )

    def minima(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return the minimum hash per set and permutation, rehashed so that every bit is usable."""
        multipliers = mix64(
            (np.arange(self.permutations, dtype=np.uint64) + self.seed + 1)
            * GOLDEN_GAMMA
        )
        low_bits = shingle_sets.hashes.astype(np.uint32)
        permuted = np.empty_like(low_bits)
        min_hashes = np.empty((self.permutations, len(shingle_sets.sizes)), np.uint32)
        for row, multiplier in zip(
            min_hashes, multipliers.astype(np.uint32) | 1, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(low_bits, multiplier, out=permuted),
                shingle_sets.bounds[:-1],
                out=row,
            )
        return mix64(np.ascontiguousarray(min_hashes.T) + multipliers)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one key per set and band. Sets that share any key form a candidate pair."""
        bands, rows = self.banding
        return (
            minima[:, : bands * rows]
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's minima into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = minima & np.uint64(2**self.bits - 1)
        fields = (
            low_bits.reshape(len(minima), self.permutations // len(shifts), len(shifts))
            << shifts
        )
        return np.bitwise_or.reduce(fields, axis=2).view(np.int64)

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions."""
        diff_bits = (other_signatures ^ signature).view(np.uint64)
        for exponent in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(2**exponent)
        field_lsb_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        num_matches = self.permutations - np.bitwise_count(
            diff_bits & field_lsb_mask
        ).sum(axis=-1)
        collision_prob = 0.5**self.bits
        return (num_matches / self.permutations - collision_prob) / (1 - collision_prob)

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether `intersection / union` meets the threshold, using integer arithmetic."""
        numerator, denominator = self.ratio
        return denominator * intersection >= numerator * union
