"""Indirect sort of the words in a text buffer, using pointers instead of copying or hashing the words.

Implements multikey quicksort (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings", 1997). Each
slice of pointers is partitioned three ways on the key at its current depth. The lower and higher parts are partitioned
again at that depth, and the equal part at the next. Keys are eight bytes, and each step is vectorized across all
unsorted slices.
"""

from __future__ import annotations

import numpy as np

from snapdock.llm.texts import lengths_to_bounds, ranges

_KEY_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 8 * (_KEY_BYTES - n)) for n in range(_KEY_BYTES + 1)], np.uint64
)
_LOOKAHEAD_KEYS = 1 << 16


class _SortKeys:
    """Reads eight bytes at any offset as an order-preserving integer key, zero-padded past the end of the word."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
        self._at = np.ndarray(len(data) + 1, ">u8", padded, strides=1)

    def __call__(self, cursors: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            self._at[np.minimum(cursors, ends)]
            & _PREFIX_MASKS[np.clip(ends - cursors, 0, _KEY_BYTES)]
        )


def sort_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the words ``data[start:end]`` bytewise, and the bounds of each run of equal words.

    The sort is stable. Words must not contain zero bytes.
    """
    key_at = _SortKeys(data)
    cursors = starts.copy()
    rng = np.random.default_rng(0)
    order = np.empty(len(starts), np.int32)
    is_run_start = np.zeros(len(starts) + 1, bool)
    # Unsorted slices are stored contiguously in ``pointers``. ``offsets`` holds each slice's position in the output.
    pointers, keys = np.arange(len(starts), dtype=np.int32), key_at(cursors, ends)
    sizes = np.array([len(starts)])
    offsets = np.array([0])
    while len(pointers):
        slice_starts = lengths_to_bounds(sizes)[:-1]
        pivots = np.sort(
            keys[slice_starts + rng.integers(0, sizes, (3, len(sizes)))], axis=0
        )[1]
        word_pivots = pivots.repeat(sizes)
        lower, equal, higher = (
            np.flatnonzero(op(keys, word_pivots))
            for op in (np.less, np.equal, np.greater)
        )
        n_lower, n_equal = (
            np.diff(np.searchsorted(part, slice_starts), append=len(part))
            for part in (lower, equal)
        )

        # An equal part is fully sorted if its words end within this key or it contains only one word.
        needs_next_key = (pivots.astype(np.uint8) != 0) & (n_equal > 1)
        is_tied = needs_next_key.repeat(n_equal)
        equal_offsets = offsets + n_lower
        order[ranges(equal_offsets[~needs_next_key], n_equal[~needs_next_key])] = (
            pointers[equal[~is_tied]]
        )
        is_run_start[equal_offsets[~needs_next_key]] = True

        tied = pointers[equal[is_tied]]
        cursors[tied] += _KEY_BYTES
        if len(tied) == len(pointers):
            cursors[tied] += _KEY_BYTES * _count_common_prefix_keys(
                key_at, cursors[tied], ends[tied], sizes
            )
        pointers = np.concatenate([pointers[lower], pointers[higher], tied])
        keys = np.concatenate(
            [keys[lower], keys[higher], key_at(cursors[tied], ends[tied])]
        )
        offsets = np.concatenate(
            [offsets, equal_offsets + n_equal, equal_offsets[needs_next_key]]
        )
        sizes = np.concatenate(
            [n_lower, sizes - n_lower - n_equal, n_equal[needs_next_key]]
        )
        offsets = offsets[sizes > 0]
        sizes = sizes[sizes > 0]
    is_run_start[-1] = True
    return order, np.flatnonzero(is_run_start)


def _count_common_prefix_keys(
    key_at: _SortKeys, cursors: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Count the upcoming full keys that each word shares with its entire slice.

    Skipping this common prefix avoids one iteration per key on very long words.
    """
    lookahead = _KEY_BYTES * np.arange(
        1 + min(_LOOKAHEAD_KEYS // len(cursors), (ends - cursors).max() // _KEY_BYTES)
    )
    keys = key_at(cursors[:, None] + lookahead, ends[:, None])
    slice_starts = lengths_to_bounds(sizes)[:-1]
    is_shared = (keys == keys[slice_starts.repeat(sizes)]) & (
        keys.astype(np.uint8) != 0
    )
    return np.minimum.reduceat(
        np.logical_and.accumulate(is_shared, axis=1).sum(axis=1), slice_starts
    ).repeat(sizes)
