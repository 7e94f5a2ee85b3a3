"""Exact Hamming-distance search over 64-bit codes using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, such that the thresholds sum to
``max_distance - m + 1``. Two codes within ``max_distance`` are then within the threshold on at least one partition.
Any such allocation is exact, so each code uses its cheapest one: it skips partitions where its bit pattern is
frequent and probes a larger radius in others. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.llm.components import EDGE_SCHEMA, SpanningForest
from snapdock.llm.texts import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    batch_segments,
    ranges,
)
from snapdock.llm.tiles import compare_in_tiles

BITS = 64
BLOCK_ROWS = 2048
# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 100

_SKETCH_BITS = 16
_MAX_BATCH_ROWS = 1 << 19


def find_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` between codes within Hamming distance ``max_distance``.

    Transitively redundant edges are omitted, which preserves the connected components. ``n_partitions`` is the number
    of bit partitions and defaults to the cheapest for the input size; it affects performance, not the result.
    ``codes`` must hold distinct longs in ``id``. It is scanned several times and should be materialized.
    """
    n_codes = codes.count()
    n_partitions = n_partitions or min(
        range(2, 9), key=lambda m: _estimate_uniform_cost(m, n_codes, max_distance)
    )
    cooccurrence = _sum_counts(
        codes, lambda batch: (bits := _bits(batch).astype(float)).T @ bits, (BITS, BITS)
    )
    partitions = group_correlated_bits(cooccurrence, n_codes, n_partitions)
    estimator = CandidateEstimator.fit(codes, partitions, n_codes, max_distance)

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy().view(np.uint64)
            for bits, thresholds in zip(
                partitions, allocate_thresholds(estimator.costs(ids), max_distance)
            ):
                yield from _generate_bucket_members(ids, bits, thresholds)

    members = codes.mapInArrow(
        assign_buckets, "bucket long, id long, is_probe boolean, is_entry boolean"
    )
    return compare_in_tiles(
        members,
        lambda rows, bounds: _verify(rows, bounds, max_distance),
        EDGE_SCHEMA,
        block_rows,
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, n_codes: int, n_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into evenly sized partitions.

    ``cooccurrence[i, j]`` counts the codes in which both bits are set. Concentrating the skew in a few partitions
    lets the threshold allocation avoid it.
    """
    frequencies = cooccurrence / max(n_codes, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(min=1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev)) * (1 - np.eye(BITS))
    remaining, partitions = list(range(BITS)), []
    for i in range(n_partitions):
        chosen = []
        for _ in range((BITS + i) // n_partitions):
            chosen.append(
                remaining.pop(
                    int(
                        correlation[np.ix_(remaining, chosen or remaining)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(chosen)
    return partitions


@dataclass(frozen=True)
class CandidateEstimator:
    """Estimates the number of candidates within each distance of a code, per bit partition.

    Each partition is split into pieces of at most 16 bits, for which the exact distance distribution of every value
    is precomputed. The pieces are assumed to be independent.
    """

    n_codes: int
    pieces: list[list[np.ndarray]]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls,
        codes: DataFrame,
        partitions: list[list[int]],
        n_codes: int,
        max_distance: int,
    ) -> CandidateEstimator:
        pieces = [
            np.array_split(bits, math.ceil(len(bits) / _SKETCH_BITS))
            for bits in partitions
        ]
        all_pieces = list(itertools.chain(*pieces))
        n_bins = 1 << _SKETCH_BITS

        def compute_histograms(ids: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    np.bincount(_extract_partition_key(ids, piece), minlength=n_bins)
                    for piece in all_pieces
                ]
            )

        frequencies = iter(
            _sum_counts(codes, compute_histograms, (len(all_pieces), n_bins))
            / max(n_codes, 1)
        )
        distributions = [
            [
                _compute_distance_distribution(
                    next(frequencies), len(piece), max_distance
                )
                for piece in partition
            ]
            for partition in pieces
        ]
        return cls(n_codes, pieces, distributions)

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the combined probe and verification cost, indexed by ``[partition, threshold + 1, code]``."""
        costs = []
        for pieces, tables in zip(self.pieces, self.shares):
            pmf, *other_pmfs = (
                table[:, _extract_partition_key(codes, piece)]
                for piece, table in zip(pieces, tables)
            )
            distances = range(len(pmf))
            for other_pmf in other_pmfs:
                pmf = np.stack(
                    [(pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0) for d in distances]
                )
            n_probes = np.array(
                [[float(math.comb(sum(map(len, pieces)), d))] for d in distances]
            )
            cumulative_costs = np.cumsum(
                PROBE_COST * n_probes + self.n_codes * pmf, axis=0
            )
            costs.append(np.vstack([np.zeros(len(codes)), cumulative_costs]))
        return np.stack(costs)


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Find the minimum-cost thresholds, indexed by ``[partition, code]``, by dynamic programming over partitions."""
    budget = max_distance + 1
    code_indices = np.arange(costs.shape[2])
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: spent + 1] + min_costs[spent::-1]
            for spent in range(budget + 1)
        ]
        min_costs = np.stack([option.min(axis=0) for option in options])
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
    remaining = np.full(len(code_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, code_indices])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _estimate_uniform_cost(n_partitions: int, n_codes: int, max_distance: int) -> float:
    """Estimate the cost per code, assuming all bits are independent and unbiased."""
    width = BITS // n_partitions
    n_radii = [(max_distance + 1 + i) // n_partitions for i in range(n_partitions)]
    n_probes = sum(math.comb(width, radius) for n in n_radii for radius in range(n))
    return n_probes * (PROBE_COST + n_codes / 2**width) + n_radii.count(0) * PROBE_COST


def _sum_counts(
    codes: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of codes and sum the resulting arrays, which must have the given ``shape``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["id"].to_numpy().view(np.uint64)) for batch in batches),
            np.zeros(shape),
        ).ravel()
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    sums = (
        codes.mapInArrow(count_partition, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _extract_partition_key(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return _bits(codes)[:, bits] @ (1 << np.arange(len(bits)))


def _compute_distance_distribution(
    frequencies: np.ndarray, n_bits: int, max_distance: int
) -> np.ndarray:
    """Return the fraction of codes at each exact Hamming distance from each value, indexed by ``[distance, value]``."""
    values = np.arange(1 << n_bits)
    table = np.zeros((max_distance + 1, len(values)), np.float32)
    table[0] = frequencies[: len(values)]
    for bit in range(n_bits):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _generate_bucket_members(
    codes: np.ndarray, bits: list[int], thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each code as an entry in its own bucket and as a probe for every bucket within its threshold."""
    bucket_keys = codes & np.uint64(sum(1 << bit for bit in bits))

    def build_batch(
        buckets: np.ndarray, ids: np.ndarray, is_probe: np.ndarray, is_entry: bool
    ) -> pa.RecordBatch:
        flags = {"is_probe": is_probe, "is_entry": np.full(len(ids), is_entry)}
        return pa.record_batch(
            {"bucket": buckets.view(np.int64), "id": ids.view(np.int64), **flags}
        )

    yield build_batch(bucket_keys, codes, thresholds >= 0, True)
    for radius in range(1, int(thresholds.max(initial=0)) + 1):
        masks = np.array(
            [
                sum(1 << bit for bit in flip)
                for flip in itertools.combinations(bits, radius)
            ],
            np.uint64,
        )
        probe_indices = np.flatnonzero(thresholds >= radius)
        for chunk in np.array_split(
            probe_indices, 1 + len(probe_indices) * len(masks) // _MAX_BATCH_ROWS
        ):
            buckets = (bucket_keys[chunk, None] ^ masks).ravel()
            yield build_batch(
                buckets,
                codes[chunk].repeat(len(masks)),
                np.ones(len(buckets), bool),
                False,
            )


def _verify(
    rows: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    ids = rows["id"].to_numpy()
    probes, entries = (
        np.flatnonzero(rows[flag].to_numpy(zero_copy_only=False))
        for flag in ("is_probe", "is_entry")
    )
    entry_bounds = np.searchsorted(entries, bounds)
    tile_ids = bounds_to_segment_ids(bounds)[probes]
    first_entry = entry_bounds[tile_ids]
    n_entries = np.diff(entry_bounds)[tile_ids]
    forest = SpanningForest(ids)
    for chunk in batch_segments(lengths_to_bounds(n_entries), _MAX_BATCH_ROWS):
        left = probes[chunk].repeat(n_entries[chunk])
        right = entries[ranges(first_entry[chunk], n_entries[chunk])]
        distances = np.bitwise_count((ids[left] ^ ids[right]).view(np.uint64))
        is_match = (distances > 0) & (distances <= max_distance)
        forest.add(left[is_match], right[is_match])
    yield forest.links()
