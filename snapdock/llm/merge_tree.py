"""Apply byte-pair encoding (BPE) merges in rank order, using a segment tree over each word's adjacent pairs.

Each leaf packs the rank of the pair starting at its position into the high bits and the position into the low bits.
Internal nodes store the minimum of their children, so the root is the leftmost pair with the lowest rank. A merge
updates three leaves and propagates each update to the root, so a word of n symbols takes O(n log n) at any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from snapdock.llm.texts import lengths_to_bounds, ranges

_PADDING_ID = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_MERGE = np.iinfo(np.int64).max

# Approximate word count at which vectorized merging becomes faster than the scalar loop.
_MIN_VECTORIZED_WORDS = 16


class MergeTable:
    """Lookup table of ``(left, right, merged)`` token ids in rank order. Duplicate pairs use the last entry."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.rank_of = {
            left << _POSITION_BITS | right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self.merged = np.array([merged for _, _, merged in merges], np.int64)
        self._pairs, self._ranks = np.array(
            [*sorted(self.rank_of.items()), (_NO_MERGE, 0)]
        ).T.copy()

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = left << _POSITION_BITS | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs,
            self._ranks[indices] << _POSITION_BITS | positions,
            _NO_MERGE,
        )


def merge_words(
    symbols: np.ndarray, bounds: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word's ``symbols`` until no mergeable pair remains. Return the tokens and the new word bounds."""
    merged = symbols.astype(np.int64)
    lengths = np.diff(bounds)
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        words = np.flatnonzero(heights == height)
        source_idx, slots = (
            ranges(starts, lengths[words])
            for starts in (bounds[words], np.arange(len(words)) << height)
        )
        padded = np.full(len(words) << height, _PADDING_ID)
        padded[slots] = merged[source_idx]
        _MergeForest(padded, height, table).merge_all()
        merged[source_idx] = padded[slots]
    is_token = merged != _PADDING_ID
    return merged[is_token], lengths_to_bounds(is_token)[bounds]


class _MergeForest:
    """Contiguous segment trees for words padded to ``2 ** height`` slots. Each word ends in at least one padding slot.

    ``levels[0]`` holds the leaves and ``levels[-1]`` the roots. A merged token overwrites its left symbol's slot.
    """

    def __init__(self, symbols: np.ndarray, height: int, table: MergeTable):
        slots = np.arange(len(symbols), dtype=np.int32)
        self.symbols, self.table = symbols, table
        self.following = np.roll(slots, -1)
        self.preceding = np.roll(slots, 1)
        pair_starts = np.flatnonzero(
            (symbols[:-1] != _PADDING_ID) & (symbols[1:] != _PADDING_ID)
        )
        self.levels = [np.full(len(symbols), _NO_MERGE)]
        self.levels[0][pair_starts] = table.leaves(
            symbols[pair_starts], symbols[pair_starts + 1], pair_starts
        )
        for _ in range(height):
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))

    def merge_all(self) -> None:
        roots = self.levels[-1]
        words = np.arange(len(roots))
        while len(words := words[roots[words] != _NO_MERGE]) >= _MIN_VECTORIZED_WORDS:
            self._merge_once(roots[words])
        for word in words.tolist():
            self._finish(word)

    def _merge_once(self, roots: np.ndarray) -> None:
        """Apply the next merge to multiple words in one vectorized step."""
        symbols, following = self.symbols, self.following
        left = roots & _POSITION_MASK
        right = following[left]
        symbols[left], symbols[right] = (
            self.table.merged[roots >> _POSITION_BITS],
            _PADDING_ID,
        )
        following[left] = following[right]
        self.preceding[following[left]] = left
        pair_starts = np.concatenate([self.preceding[left], left])
        self.levels[0][pair_starts] = self.table.leaves(
            symbols[pair_starts], symbols[following[pair_starts]], pair_starts
        )
        self.levels[0][right] = _NO_MERGE
        nodes = np.concatenate([pair_starts, right])
        for child_level, parent_level in pairwise(self.levels):
            minima = np.minimum(child_level[nodes], child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = minima

    def _finish(self, word: int) -> None:
        """Apply all remaining merges to one word using scalar operations."""
        arrays = (self.symbols, self.following, self.preceding, self.table.merged)
        symbols, following, preceding, merged = map(memoryview, arrays)
        levels = list(map(memoryview, self.levels))
        rank_of = self.table.rank_of
        level_pairs = list(pairwise(levels))
        while (root := levels[-1][word]) != _NO_MERGE:
            left = root & _POSITION_MASK
            right = following[left]
            symbols[left], symbols[right] = merged[root >> _POSITION_BITS], _PADDING_ID
            following[left] = following[right]
            preceding[following[left]] = left
            for node in (preceding[left], left, right):
                rank = rank_of.get(
                    symbols[node] << _POSITION_BITS | symbols[following[node]]
                )
                levels[0][node] = minimum = (
                    _NO_MERGE if rank is None else rank << _POSITION_BITS | node
                )
                for child_level, parent_level in level_pairs:
                    minimum = min(minimum, child_level[node ^ 1])
                    node = node >> 1
                    if parent_level[node] == minimum:
                        break
                    parent_level[node] = minimum
