"""Exact nearest-neighbour search over a small set of entries, using fixed pivots to prune most distance computations.

By the triangle inequality, ``|d(point, pivot) - d(entry, pivot)|`` is a lower bound on ``d(point, entry)``. Entries are
evaluated in order of that bound until it exceeds the best distance found. Reference: Micó, Oncina and Vidal, "A new
version of the nearest-neighbour approximating and eliminating search algorithm (AESA)" (1994).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pivot distances are stored in single precision, so each lower bound is relaxed by this fraction of those distances.
_ROUNDING_TOLERANCE = 2.0**-20


class NearestNeighbors(NamedTuple):
    """Per-point results: the nearest entry, the squared distance to it and the number of distances evaluated."""

    entries: np.ndarray
    errors: np.ndarray
    n_evaluated: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return exact squared Euclidean distances between integer points along the last axis."""
    differences = a - b
    return np.einsum("...i,...i->...", differences, differences)


def choose_pivots(candidates: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal for tight bounds. Pivots repeat if there are too few candidates."""
    pivots = []
    min_distances = squared_distances(candidates, candidates[0])
    for i in range(n_pivots):
        pivots.append(candidates[min_distances.argmax()])
        distances = squared_distances(candidates, pivots[-1])
        min_distances = np.minimum(min_distances, distances) if i else distances
    return np.array(pivots)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances(points[:, None], pivots)).astype(np.float32)


def find_nearest(
    points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> NearestNeighbors:
    """Find each point's nearest entry, given its ``pivot_distances`` in ``to_pivots``. Ties go to the lower index."""
    entries_to_pivots = pivot_distances(entries, pivots)
    lower_bounds = np.zeros((len(points), len(entries)), np.float32)
    for pivot in range(len(pivots)):
        np.maximum(
            lower_bounds,
            np.abs(to_pivots[:, pivot, None] - entries_to_pivots[:, pivot]),
            out=lower_bounds,
        )
    tolerance = _ROUNDING_TOLERANCE * (
        to_pivots.max(axis=1).astype(np.float64) + entries_to_pivots.max()
    )

    nearest = np.zeros(len(points), np.int64)
    min_sq_dists = np.full(len(points), np.iinfo(np.int64).max)
    n_evaluated = np.zeros(len(points), np.int64)
    active = np.arange(len(points))
    for candidates in lower_bounds.argsort(axis=1).T:
        # The comparison is inclusive because an entry whose bound equals the best distance can still win the tie-break.
        radius = np.sqrt(min_sq_dists[active]) + tolerance[active]
        active = active[lower_bounds[active, candidates[active]] <= radius]
        if not len(active):
            break
        entry_ids = candidates[active]
        sq_dists = squared_distances(points[active], entries[entry_ids])
        is_better = (sq_dists < min_sq_dists[active]) | (
            (sq_dists == min_sq_dists[active]) & (entry_ids < nearest[active])
        )
        nearest[active[is_better]], min_sq_dists[active[is_better]] = (
            entry_ids[is_better],
            sq_dists[is_better],
        )
        n_evaluated[active] += 1
    return NearestNeighbors(nearest, min_sq_dists, n_evaluated)
