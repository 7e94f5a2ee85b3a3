"""Line similarity on character shingles: MinHash LSH generates candidates, exact Jaccard similarity verifies them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapdock.llm.texts import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    shards,
    to_utf8_buffers,
)

_EMPTY_BIN = np.iinfo(np.uint32).max
# Hashing is fastest when a shard's arrays fit in the CPU cache.
_SKETCH_BATCH_BYTES = 1 << 16
_MAX_MATRIX_CELLS = 1 << 22


def _to_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all lines, and the line bounds."""
    code_points = np.frombuffer(
        to_utf8_buffers(lines)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_bounds(pc.utf8_length(lines).to_numpy())


def compute_signatures(lines: pa.Array, shingle_size: int, n_hashes: int) -> np.ndarray:
    """Compute one MinHash signature per line. Each line must contain at least one shingle.

    One-permutation hashing assigns the shingles to ``n_hashes`` bins, so the cost per character is independent of the
    number of bins. Each empty bin copies the first non-empty bin in its own random probe order (Shrivastava, "Optimal
    Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    minima = np.concatenate(
        [
            _compute_bin_minima(lines[rows], shingle_size, n_hashes)
            for rows in shards(lines, _SKETCH_BATCH_BYTES)
        ]
    )
    signatures = minima.copy()
    empty_idx = np.flatnonzero(minima == _EMPTY_BIN)
    for probe_bins in (
        np.random.default_rng(0).random((n_hashes, n_hashes)).argsort(axis=0)
    ):
        bin_ids = empty_idx % n_hashes
        signatures[empty_idx] = fill_values = minima[
            empty_idx - bin_ids + probe_bins[bin_ids]
        ]
        empty_idx = empty_idx[fill_values == _EMPTY_BIN]
    return signatures.reshape(-1, n_hashes)


def _compute_bin_minima(
    lines: pa.Array, shingle_size: int, n_hashes: int
) -> np.ndarray:
    code_points, bounds = _to_code_points(lines)
    padded = np.concatenate([code_points, np.zeros(shingle_size, np.uint32)])
    hashes = np.zeros(len(code_points), np.uint32)
    for position in range(shingle_size):
        hashes += padded[position : position + len(code_points)]
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
    hashes *= np.uint32(0x85EBCA6B)
    flat_bin_ids = np.repeat(np.arange(len(lines)) * n_hashes, np.diff(bounds)) + (
        (hashes >> 16) * n_hashes >> 16
    )
    hashes >>= 1
    hashes[_invalid_shingle_starts(bounds, shingle_size)] = _EMPTY_BIN
    minima = np.full(len(lines) * n_hashes, _EMPTY_BIN, np.uint32)
    np.minimum.at(minima, flat_bin_ids, hashes)
    return minima


def compute_band_keys(
    lines: pa.Array, shingle_size: int, n_bands: int, band_hashes: int
) -> np.ndarray:
    """Compute one 64-bit LSH key per line and band. Lines share a key if their signatures match on the whole band."""
    bands = compute_signatures(lines, shingle_size, n_bands * band_hashes).reshape(
        len(lines), band_hashes, n_bands
    )
    keys = np.tile(
        np.arange(n_bands, dtype=np.uint64) << np.uint64(32), (len(lines), 1)
    )
    for row in range(band_hashes):
        keys += bands[:, row]
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def find_similar_pairs(
    lines: pa.Array, group_bounds: np.ndarray, shingle_size: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs within a group whose exact Jaccard similarity is at least ``threshold``."""
    group_ids = bounds_to_segment_ids(group_bounds)
    shingle_ids, line_ids, set_sizes = _find_shared_shingles(
        lines, group_ids, shingle_size
    )
    # A line can only match if enough of its shingles occur in other lines of its group.
    is_candidate = np.bincount(line_ids, minlength=len(lines)) / set_sizes >= threshold
    shingle_bounds = np.searchsorted(
        group_ids[line_ids], np.arange(len(group_bounds))
    ).tolist()
    for group in np.flatnonzero(np.bincount(group_ids, is_candidate) >= 2).tolist():
        start = group_bounds[group]
        group_slice = slice(shingle_bounds[group], shingle_bounds[group + 1])
        group_set_sizes = set_sizes[start : group_bounds[group + 1]]
        intersections = _count_intersections(
            shingle_ids[group_slice] - shingle_ids[group_slice.start],
            line_ids[group_slice] - start,
            len(group_set_sizes),
        )
        left, right = np.nonzero(
            intersections / (group_set_sizes[:, None] + group_set_sizes - intersections)
            >= threshold
        )
        yield left + start, right + start


def _find_shared_shingles(
    lines: pa.Array, group_ids: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted ids of shingles shared within a group, the matching line ids, and each line's set size."""
    code_points, bounds = _to_code_points(lines)
    line_bits = len(lines).bit_length()
    code_space = 1 << (63 - 2 * line_bits)
    # Encode shingles as integers with one digit per character of the observed alphabet, so codes cannot collide.
    digits = np.append(
        np.cumsum(np.bincount(code_points) > 0).take(code_points),
        np.zeros(shingle_size, int),
    )
    shingle_codes = np.zeros(len(code_points), np.int64)
    limit = 1
    base = int(digits.max()) + 1
    for position in range(shingle_size):
        shingle_codes *= base
        shingle_codes += digits[position : position + len(code_points)]
        if (limit := limit * base) > code_space:
            shingle_codes = np.unique(shingle_codes, return_inverse=True)[1]
            limit = len(code_points)
    keys = (shingle_codes << line_bits) + np.repeat(
        (group_ids * code_space << line_bits) + np.arange(len(lines)), np.diff(bounds)
    )
    keys[_invalid_shingle_starts(bounds, shingle_size)] = -1
    keys.sort()
    keys = keys.take(np.flatnonzero(np.diff(keys, prepend=-1)))
    line_ids = keys & ((1 << line_bits) - 1)
    is_run_start = np.diff(keys >> line_bits, prepend=-1, append=-1) != 0
    shared_idx = np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))
    return (
        np.cumsum(is_run_start.take(shared_idx)),
        line_ids.take(shared_idx),
        np.bincount(line_ids),
    )


def _count_intersections(
    shingle_ids: np.ndarray, line_ids: np.ndarray, n_lines: int
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, multiplying incidence matrices in blocks to bound memory."""
    intersections = np.zeros((n_lines, n_lines))
    step = _MAX_MATRIX_CELLS // n_lines
    n_columns = int(shingle_ids[-1]) + 1
    for start in range(0, n_columns, step):
        block = slice(*shingle_ids.searchsorted([start, start + step]))
        incidence = np.zeros((n_lines, min(step, n_columns - start)), np.float32)
        incidence[line_ids[block], shingle_ids[block] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _invalid_shingle_starts(bounds: np.ndarray, shingle_size: int) -> np.ndarray:
    return (bounds[1:, None] - np.arange(1, shingle_size)).ravel()
