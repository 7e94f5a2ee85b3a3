"""A word-level FM-index for batched phrase search over one shard of texts.

Reference: Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet tree uses the
level-wise layout of Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

SAMPLE_RATE = 16

_ONE = np.uint64(1)


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position, least significant first.

    Each level stably partitions zeros before ones, so the sequence is stably sorted after the last level. Mapping a
    position through all levels for a symbol gives the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = symbols.take(
                np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])
            )

    def sorted_position(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to sorted order using the given symbol, defaulting to the symbol at that position."""
        for level, vector in enumerate(self._levels):
            bits = vector.get(positions) if symbols is None else symbols >> level & 1
            n_ones = vector.rank(positions)
            positions = np.where(bits, vector.n_zeros + n_ones, positions - n_ones)
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. Symbols must be dense and the last one unique."""
    n = len(symbols)
    ranks = symbols.astype(np.int64)
    suffix_array = np.arange(n)
    tied = np.arange(n)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * n + ranks.take(suffixes + prefix_length, mode="clip")
        by_key = np.argsort(keys)
        keys, suffixes = keys[by_key], suffixes[by_key]
        is_first = np.ones(len(keys) + 1, bool)
        is_first[1:-1] = keys[1:] != keys[:-1]
        suffix_array[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_first[:-1]
        )
        tied = tied.take(np.flatnonzero(~(is_first[:-1] & is_first[1:])))
        prefix_length = 2 * prefix_length
    return suffix_array


class FMIndex:
    """The Burrows-Wheeler transform of ``symbols`` in a wavelet tree, with a sampled suffix array (default 1 in 16)."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._length = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[start : start + length]``. The symbol -1 never matches.

        Returns each phrase's first suffix array row and its number of occurrences.
        """
        intervals = np.zeros((2, len(starts)), np.int64)
        intervals[1] = self._length
        active, step = np.arange(len(starts)), 0
        while len(
            active := active[
                (lengths[active] > step) & (intervals[0, active] < intervals[1, active])
            ]
        ):
            step += 1
            next_symbols = symbols[starts[active] + lengths[active] - step]
            intervals[:, active] = self._transform.sorted_position(
                intervals[:, active], next_symbols
            ) * (next_symbols >= 0)
        return intervals[0], intervals[1] - intervals[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_position(rows[~is_sampled])
            n_steps = n_steps + 1
        return positions
