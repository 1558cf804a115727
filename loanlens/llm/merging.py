"""Vectorized byte-pair encoding (BPE) merges over ragged arrays of symbol sequences."""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from loanlens.llm.ragged import lengths_to_offsets

NO_MERGE = 2**30

# Each vectorized round scans a whole sequence to apply one merge, so longer sequences use a heap
# to select the next pair instead. Both paths apply the same merges in the same order.
MAX_VECTORIZED_LENGTH = 256

_PLACE_BITS = 32


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of symbols into a single 64-bit key."""
    return (left.astype(np.int64) << 32) | right


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of the rank and resulting symbol of every mergeable pair.

    ``ranks`` and ``results`` end with a sentinel entry for pairs that cannot be merged.
    """

    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: Mapping[tuple[int, int], tuple[int, int]]) -> "MergeTable":
        """Build the table from ``{(left, right): (rank, result)}``."""
        pairs = np.array(list(merges), np.int64).reshape(-1, 2)
        ranks, results = np.array([*merges.values(), (NO_MERGE, 0)], np.int64).T
        return cls(
            pd.Index(pair_keys(*pairs.T)), ranks.copy(), results.astype(np.int32)
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or -1 (the sentinel) if it cannot be merged."""
        return self.pairs.get_indexer(pair_keys(left, right)).astype(np.int32)

    def surviving(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the symbols left in each non-empty sequence after all merges are applied."""
        lengths = np.diff(offsets)
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        counts = np.empty_like(lengths)
        counts[is_short] = self._merge_in_rounds(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for row in np.flatnonzero(~is_short):
            counts[row] = self._merge_from_heap(
                symbols[offsets[row] : offsets[row + 1]].tolist()
            )
        return counts

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Repeatedly merge each sequence's lowest-ranked pair, choosing the leftmost on ties."""
        counts = lengths.copy()
        rows = np.arange(len(lengths))
        offsets = lengths_to_offsets(lengths)
        entries = self.find(symbols, np.roll(symbols, -1))
        entries[offsets[1:] - 1] = -1
        while len(rows):
            priorities = (self.ranks[entries] << _PLACE_BITS) | np.arange(len(symbols))
            best = np.minimum.reduceat(priorities, offsets[:-1])
            can_merge = (best >> _PLACE_BITS) < NO_MERGE
            positions = best[can_merge] & (2**_PLACE_BITS - 1)
            symbols[positions] = self.results[entries[positions]]

            keep_mask = np.repeat(can_merge, counts[rows])
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            entries = entries[keep_mask]
            rows = rows[can_merge]
            counts[rows] -= 1
            local_positions = positions - offsets[:-1][can_merge]
            offsets = lengths_to_offsets(counts[rows])

            positions = offsets[:-1] + local_positions
            entries[positions] = -1
            changed = np.concatenate(
                [
                    positions[local_positions > 0] - 1,
                    positions[positions + 1 < offsets[1:]],
                ]
            )
            entries[changed] = self.find(symbols[changed], symbols[changed + 1])
        return counts

    def _merge_from_heap(self, symbols: list[int | None]) -> int:
        end = remaining = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < end:
                key = (symbols[left] << 32) | symbols[right]
                if key in self.pairs:
                    entry = self.pairs.get_loc(key)
                    candidate = (
                        int(self.ranks[entry]),
                        left,
                        right,
                        symbols[left],
                        symbols[right],
                        entry,
                    )
                    heapq.heappush(heap, candidate)

        for position in range(end):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, *pair, entry = heapq.heappop(heap)
            if [symbols[left], symbols[right]] == pair:
                symbols[left], symbols[right] = int(self.results[entry]), None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                remaining -= 1
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return remaining
