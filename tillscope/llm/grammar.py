"""Re-Pair compression of the token ids of one shard.

Frequent symbol pairs are iteratively replaced with new symbols. Each pass replaces many pairs at
once; when two overlap, the more frequent takes priority, as it would in sequential replacement.
Pairs never cross document boundaries, and each rule stores its expanded length, so any document or
range of ids can be decoded independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillscope.llm.batches import offsets, concat_ranges, find_run_offsets
from tillscope.llm.words import GOLDEN_GAMMA

# Storing a rule costs as much as four symbols, so it only saves space from its fifth use.
MIN_PAIR_COUNT = 5
# Stop once a pass contributes no more than this fraction of the total savings so far.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and the compressed symbol sequence of one shard.

    Symbol `s` is the terminal `alphabet[s]` if in range, else the pair `rules[s - len(alphabet)]`.
    `rule_lengths` holds the number of ids each rule expands to. Document `d` is the slice of
    `sequence` from `symbol_bounds[d]` to `symbol_bounds[d + 1]`.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray
    symbol_bounds: np.ndarray

    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )

    def document_bounds(self) -> np.ndarray:
        """Return each document's start offset in the decoded shard, plus the final end offset."""
        return offsets(self._lengths()[self.sequence])[self.symbol_bounds]

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)`, expanding only the symbols that overlap the range."""
        lengths = self._lengths()
        num_terminals = len(self.alphabet)
        bounds = offsets(lengths[self.sequence])
        first = np.searchsorted(bounds, start, "right") - 1
        end = np.searchsorted(bounds, stop)
        # Write each symbol at its first id's offset, then expand in place down to terminals.
        symbols = np.zeros(bounds[end] - bounds[first], self.sequence.dtype)
        positions = bounds[first:end] - bounds[first]
        symbols[positions] = self.sequence[first:end]
        positions = positions[self.sequence[first:end] >= num_terminals]
        left_symbols, right_symbols = self.rules.T.copy()
        while len(positions):
            rule_ids = symbols[positions].astype(np.intp) - num_terminals
            left = left_symbols[rule_ids]
            right = right_symbols[rule_ids]
            right_positions = positions + lengths[left]
            symbols[positions], symbols[right_positions] = left, right
            positions = np.concatenate(
                [
                    positions[left >= num_terminals],
                    right_positions[right >= num_terminals],
                ]
            )
        return self.alphabet[symbols[start - bounds[first] : stop - bounds[first]]]


def _find_dominant_pair_positions(
    buckets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the positions of frequent pairs that outrank both overlapping neighbours."""
    counts = np.bincount(buckets)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    bucket_ranks = np.zeros(len(counts), np.int32)
    # Break ties by bucket; otherwise a repeated passage would only shrink from one end.
    bucket_ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = np.arange(
        1, len(frequent) + 1
    )

    padded = np.zeros(len(buckets) + 2, np.int32)
    pair_ranks = bucket_ranks.take(buckets, mode="clip", out=padded[1:-1])
    padded[bounds] = 0
    # In a run of identical symbols the pair overlaps itself, so skip every second occurrence.
    repeats = np.flatnonzero((pair_ranks == padded[:-2]) & (pair_ranks > 0))
    run_lengths = np.diff(find_run_offsets(repeats - np.arange(len(repeats))))
    pair_ranks[
        repeats[concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0]
    ] = 0
    return np.flatnonzero((pair_ranks > padded[:-2]) & (pair_ranks > padded[2:]))


def _select_best_pairs(
    sequence: np.ndarray, bounds: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return up to `max_pairs` pairs worth replacing, their positions, and the pair index at each.

    Pairs are counted in hash buckets, which is several times faster than sorting them. Only one
    pair per bucket is replaced, so a hash collision can delay a rule but never corrupt it.
    """
    hash_bits = max(len(sequence).bit_length() - 2, 12)
    itemsize = sequence.itemsize
    pair_keys = np.ndarray(
        len(sequence) - 1, f"u{2 * itemsize}", sequence, strides=(itemsize,)
    ).copy()
    buckets = pair_keys * GOLDEN_GAMMA
    buckets >>= np.uint64(64 - hash_bits)
    positions = _find_dominant_pair_positions(buckets.view(np.int64), bounds)

    buckets = buckets.view(np.int64)[positions]
    pair_keys = pair_keys[positions]
    bucket_keys = np.zeros(2**hash_bits, pair_keys.dtype)
    bucket_keys[buckets] = pair_keys
    key_matches = bucket_keys[buckets] == pair_keys
    counts = np.bincount(buckets[key_matches])
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    top_buckets = frequent[np.argsort(-counts[frequent], kind="stable")[:max_pairs]]
    bucket_to_pair = np.full(2**hash_bits, -1, np.int32)
    bucket_to_pair[top_buckets] = np.arange(len(top_buckets))
    pair_indices = bucket_to_pair[buckets]
    selected = key_matches & (pair_indices >= 0)
    return (
        bucket_keys[top_buckets].view(sequence.dtype).reshape(-1, 2),
        positions[selected],
        pair_indices[selected],
    )


def compress(ids: np.ndarray, bounds: np.ndarray) -> Grammar:
    """Build a grammar from the non-negative `ids` of one or more documents split at `bounds`."""
    present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(present)
    dtype = np.uint16 if len(alphabet) < 2**16 else np.uint32
    sequence = (np.cumsum(present) - 1).astype(dtype).take(ids)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(alphabet), np.int64)

    while num_free_symbols := np.iinfo(dtype).max - len(lengths):
        # Reserve half the free symbols for the new pairs that this pass creates.
        pairs, positions, pair_indices = _select_best_pairs(
            sequence, bounds, (num_free_symbols + 1) // 2
        )
        sequence[positions] = len(lengths) + pair_indices
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence[np.flatnonzero(keep_mask)]
        bounds = bounds - positions.searchsorted(bounds)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if len(positions) <= MIN_GAIN * (len(ids) - len(sequence)):
            break
    return Grammar(
        alphabet.astype(np.int32), rules, lengths[len(alphabet) :], sequence, bounds
    )
