"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is its nearest pivots, ordered by distance. Each vector is added to the inverted lists of its first
few pivots, and two vectors in a list form a candidate pair if their signatures share enough pivots. Candidates are then
verified with exact cosine similarity. Reference:
Tellez, Chávez and Navarro, "Succinct Nearest Neighbor Search" (2013).

Many models produce anisotropic embeddings. Pivot distances are therefore computed relative to the sample centroid, and
the number of lists is tuned on the sample, because the threshold is less selective when all vectors are similar.

The number of pivots is capped, so the lists grow with the table. Oversized lists are split by a second pivot, which
affects the cost but not the set of candidate pairs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.llm.components import (
    SpanningForest,
    connected_components,
    assign_component_ids,
)
from snapdock.llm.texts import lengths_to_bounds, ranges
from snapdock.llm.tiles import compare_in_tiles, split_probes_and_entries
from snapdock.operators.joins import broadcast_if_small, salted_left_join
from snapdock.storage import materialize

_IS_VALID_EMBEDDING = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
# A bucket ID packs three digits in this base: vector dimension, second pivot (1-based, 0 for none) and first pivot.
_PIVOT_BASE = 1 << 20
# Approximate fixed overhead of processing one list, measured in rows.
_LIST_COST = 16
_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class PivotSearchConfig:
    """Pivot search settings. Two vectors match if their cosine similarity is at least ``threshold``.

    The number of sampled pivots is ``pivots_per_root`` times the square root of the vector count, capped at
    ``max_pivots``. A signature has ``description_length`` pivots, a vector is indexed under the first ``n_lists``, and
    candidate pairs must share ``min_shared``. The signature length and list count are increased until ``n_probes``
    additional sampled vectors reach the target ``recall`` for neighbours at the threshold; recall is higher for closer
    neighbours. Each task compares tiles of ``block_rows`` by ``block_rows`` vectors.
    """

    threshold: float = 0.9
    pivots_per_root: float = 8.0
    max_pivots: int = 16_384
    description_length: int = 20
    n_lists: int = 8
    min_shared: int = 4
    recall: float = 0.96
    n_probes: int = 1000
    block_rows: int = 1024


class PivotIndex(NamedTuple):
    """Index for vectors of one dimension: ``pivots`` as unit directions from ``centre``, plus the tuned config."""

    centre: np.ndarray
    pivots: np.ndarray
    search: PivotSearchConfig

    def describe(self, unit_vectors: np.ndarray, length: int) -> np.ndarray:
        """Return the signature of each unit vector: its nearest pivots, nearest first."""
        length = min(length, len(self.pivots))
        signatures = []
        for batch in np.array_split(
            unit_vectors,
            1 + len(unit_vectors) * len(self.pivots) // _MAX_BATCH_ELEMENTS,
        ):
            distances = (self.centre - batch).astype(np.float32) @ self.pivots.T
            nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
            by_distance = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            signatures.append(np.take_along_axis(nearest, by_distance, axis=1))
        return np.vstack(signatures)


def find_duplicate_embeddings(
    vectors_df: DataFrame, config: PivotSearchConfig = PivotSearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors_df`` (``vec_id``, ``embedding``).

    ``n_links`` is the number of other rows that match directly, ``component_id`` is the smallest ``vec_id`` in the
    connected component, and ``kept`` flags the row with that ID. Cosine similarity is computed in double precision, and
    pairs below the threshold never match. Null, empty and zero vectors, and those with null or non-finite elements,
    match nothing. Vectors of different dimensions never match each other. Repeated rows are treated like any other
    duplicates, a null ``vec_id`` never identifies a component, other columns are ignored, and empty input returns no rows.
    """
    cleaned_df = vectors_df.select(
        "vec_id",
        F.when(F.expr(_IS_VALID_EMBEDDING), F.col("embedding")).alias("vector"),
    )
    by_vector = cleaned_df.filter("vector IS NOT NULL").groupBy("vector")
    copy_counts_df = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    distinct_df = materialize(
        copy_counts_df.withColumn("id", F.monotonically_increasing_id())
    )

    indexes = fit_indexes(distinct_df, config)
    n_lists = F.lit(config.n_lists)
    for dim, index in indexes.items():
        n_lists = F.when(F.size("vector") == dim, index.search.n_lists).otherwise(
            n_lists
        )
    signatures_df = materialize(
        distinct_df.withColumn("pivots", _find_nearest_pivots(indexes))
    )
    postings_df = build_inverted_lists(
        signatures_df.withColumn("pivot", F.explode(F.slice("pivots", 1, n_lists))),
        config,
    )
    members_df = postings_df.selectExpr(
        "bucket",
        "id",
        "n_copies",
        "vector",
        "pivots",
        "true AS is_probe",
        "true AS is_entry",
    )
    search_fn = partial(
        _search_tiles,
        searches=defaultdict(lambda: config, {n: i.search for n, i in indexes.items()}),
    )
    matches_df = materialize(
        compare_in_tiles(
            members_df, search_fn, "a long, b long, n long", config.block_rows
        )
    )

    components_df = assign_component_ids(
        distinct_df, connected_components(matches_df.filter("b IS NOT NULL"))
    )
    link_counts_df = (
        matches_df.filter("b IS NULL")
        .groupBy(F.col("a").alias("id"))
        .agg(F.sum("n").alias("n_linked"))
    )
    results_df = distinct_df.join(components_df, "id").join(
        link_counts_df, "id", "left"
    )
    lookup_df = results_df.selectExpr(
        "xxhash64(vector) AS hash",
        "vector AS same",
        "n_copies",
        "n_linked",
        "component_id",
    )
    hashed_df = cleaned_df.withColumn(
        "hash", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))
    )
    return (
        salted_left_join(hashed_df, lookup_df, "hash", spread_by="vec_id")
        .filter("vector <=> same")
        .selectExpr(
            "vec_id",
            "coalesce(n_copies - 1, 0) + coalesce(n_linked, 0) AS n_links",
            "bigint(coalesce(component_id, vec_id)) AS component_id",
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def build_inverted_lists(
    postings_df: DataFrame, config: PivotSearchConfig
) -> DataFrame:
    """Assign each posting (``vector``, ``pivots``, ``pivot``) a ``bucket``, or one per sublist if its list is split.

    Candidate pairs share ``min_shared`` pivots, so their lowest shared pivot, excluding the list's own, is followed by
    the remaining shared pivots in both sorted signatures. Indexing a vector under every pivot that could be that lowest
    one therefore loses no pairs. A list is split only if that reduces the total rows in its tiles, which is not the
    case for a cluster of near-duplicates.
    """
    bucketed_df = postings_df.withColumn(
        "bucket", F.expr(f"size(vector) * {_PIVOT_BASE**2} + pivot")
    )
    oversized_df = materialize(
        bucketed_df.groupBy("bucket").count().filter(F.col("count") > config.block_rows)
    )
    if config.min_shared < 2 or oversized_df.isEmpty():
        return bucketed_df

    def cost_sql(n_rows: str) -> str:
        return f"{_LIST_COST} + double({n_rows}) * (2 * ceil({n_rows} / {config.block_rows}) - 1)"

    n_secondary_sql = f"greatest(size(pivots) - {config.min_shared}, 0) + 1"
    secondary_sql = (
        f"slice(array_sort(array_remove(pivots, pivot)), 1, {n_secondary_sql})"
    )
    sublists_df = bucketed_df.join(
        broadcast_if_small(oversized_df), "bucket"
    ).withColumn("second", F.explode(F.expr(secondary_sql)))
    sizes_df = sublists_df.groupBy("bucket", "count", "second").agg(
        F.count("*").alias("n")
    )
    split_flags_df = sizes_df.groupBy("bucket", "count").agg(
        F.expr(f"sum({cost_sql('n')}) < {cost_sql('count')} AS is_split")
    )
    split_df = broadcast_if_small(
        materialize(split_flags_df.filter("is_split").drop("count"))
    )
    buckets_sql = f"if(is_split, transform({secondary_sql}, second -> bucket + (second + 1L) * {_PIVOT_BASE}), array(bucket))"
    return (
        bucketed_df.join(split_df, "bucket", "left")
        .withColumn("bucket", F.explode(F.expr(buckets_sql)))
        .drop("is_split")
    )


def fit_indexes(
    distinct_df: DataFrame, config: PivotSearchConfig
) -> dict[int, PivotIndex]:
    """Fit one index for each vector dimension found in a bounded sample."""
    n_pivots = min(
        config.max_pivots,
        math.ceil(config.pivots_per_root * math.sqrt(distinct_df.count())),
    )
    sample = (
        distinct_df.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(n_pivots + config.n_probes)
        .toArrow()
    )
    return {
        unit_vectors.shape[1]: fit_index(
            unit_vectors, math.ceil(n_pivots * len(unit_vectors) / len(sample)), config
        )
        for _, unit_vectors in _group_by_dimension(sample["vector"].combine_chunks())
    }


def fit_index(
    unit_vectors: np.ndarray, n_pivots: int, config: PivotSearchConfig
) -> PivotIndex:
    """Select pivots from the first ``n_pivots`` unit vectors and tune the config on the last ``n_probes``.

    Pivots are deduplicated so that a large cluster of near-duplicates is not spread across many of them. If the target
    recall would need more comparisons than brute force, fall back to an exact search over a single list.
    """
    pivots = np.empty(unit_vectors[:n_pivots].shape, np.float32)
    n_kept = 0
    for candidate in unit_vectors[:n_pivots].astype(np.float32):
        if not n_kept or (pivots[:n_kept] @ candidate).max() < config.threshold:
            pivots[n_kept], n_kept = candidate, n_kept + 1
    centre = pivots[:n_kept].mean(axis=0)
    index = PivotIndex(centre, _normalize_rows(pivots[:n_kept] - centre), config)
    probes = unit_vectors[-config.n_probes :]
    max_lists = math.isqrt(n_kept)
    pivots_per_list = config.description_length / config.n_lists
    probe_sigs, neighbor_sigs = (
        index.describe(side, math.ceil(max_lists * pivots_per_list))
        for side in (probes, _synthesize_neighbors(probes, index))
    )
    ranks = np.full((len(probes), n_kept), probe_sigs.shape[1], np.int16)
    np.put_along_axis(ranks, neighbor_sigs, np.arange(neighbor_sigs.shape[1]), axis=1)
    # For each pivot of a probe, take the larger of its ranks in the two signatures.
    max_ranks = np.maximum(
        np.take_along_axis(ranks, probe_sigs, axis=1), np.arange(probe_sigs.shape[1])
    )
    for n_lists in range(config.n_lists, max_lists + 1):
        length = math.ceil(n_lists * pivots_per_list)
        is_found = (max_ranks < n_lists).any(axis=1) & (
            (max_ranks < length).sum(axis=1) >= config.min_shared
        )
        if is_found.mean() >= config.recall:
            return index._replace(
                search=replace(config, n_lists=n_lists, description_length=length)
            )
    return index._replace(pivots=index.pivots[:1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)


def _synthesize_neighbors(unit_vectors: np.ndarray, index: PivotIndex) -> np.ndarray:
    """Generate neighbours at the threshold by rotating each vector about the centroid towards another sampled vector."""
    radii = np.linalg.norm(unit_vectors - index.centre, axis=1, keepdims=True).clip(
        min=1e-12
    )
    directions = (unit_vectors - index.centre) / radii
    targets = np.roll(directions, 1, axis=0)
    orthogonal = _normalize_rows(
        targets - (targets * directions).sum(axis=1, keepdims=True) * directions
    )
    cosines = np.clip(1 - (1 - index.search.threshold) / radii**2, -1, 1)
    return index.centre + radii * (
        cosines * directions + np.sqrt(1 - cosines**2) * orthogonal
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when the elements are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _to_unit_vectors(vectors.take(rows))


def _find_nearest_pivots(indexes: dict[int, PivotIndex]) -> Column:
    """Return each ``vector``'s nearest pivots, nearest first. Vectors of an unsampled dimension share one list."""
    width = max(
        (index.search.description_length for index in indexes.values()), default=1
    )

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        padded = np.zeros((len(vectors), width), np.int32)
        lengths = np.ones(len(vectors), int)
        for rows, unit_vectors in _group_by_dimension(vectors):
            if index := indexes.get(unit_vectors.shape[1]):
                signatures = index.describe(
                    unit_vectors, index.search.description_length
                )
                padded[rows, : signatures.shape[1]], lengths[rows] = (
                    signatures,
                    signatures.shape[1],
                )
        values = padded.ravel()[ranges(np.arange(len(vectors)) * width, lengths)]
        return pa.ListArray.from_arrays(
            lengths_to_bounds(lengths).astype(np.int32), values
        )

    return F.arrow_udf(compute_signatures, "array<int>")("vector")


def _search_tiles(
    rows: pa.RecordBatch, bounds: np.ndarray, searches: dict[int, PivotSearchConfig]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges ``(a, b)`` for the matches, then per-vector match counts ``(a, null, n)``."""
    ids = rows["id"].to_numpy()
    n_copies = rows["n_copies"].to_numpy()
    forest = SpanningForest(ids)
    n_linked = np.zeros(len(rows), np.int64)
    for probes, entries in split_probes_and_entries(rows, bounds):
        dim, list_id = divmod(rows["bucket"][probes[0]].as_py(), _PIVOT_BASE**2)
        config = searches[dim]
        is_candidate = _build_candidate_mask(
            *(_to_matrix(rows["pivots"].take(side)) for side in (probes, entries)),
            list_id,
            config,
        )
        left, right = np.nonzero(is_candidate & (ids[probes, None] < ids[entries]))
        if not len(left):
            continue
        probe_vectors, entry_vectors = (
            _to_unit_vectors(rows["vector"].take(side)) for side in (probes, entries)
        )
        batch_size = max(1, _MAX_BATCH_ELEMENTS // entry_vectors.shape[1])
        for start in range(0, len(left), batch_size):
            left_batch = left[start : start + batch_size]
            right_batch = right[start : start + batch_size]
            is_match = (
                np.einsum(
                    "ij,ij->i", probe_vectors[left_batch], entry_vectors[right_batch]
                )
                >= config.threshold
            )
            a = probes[left_batch[is_match]]
            b = entries[right_batch[is_match]]
            forest.add(a, b)
            np.add.at(
                n_linked, np.concatenate([a, b]), n_copies[np.concatenate([b, a])]
            )
    edges = forest.links()
    matched_rows = np.flatnonzero(n_linked)
    yield edges.append_column("n", pa.nulls(len(edges), pa.int64()))
    yield pa.record_batch(
        {
            "a": ids[matched_rows],
            "b": pa.nulls(len(matched_rows), pa.int64()),
            "n": n_linked[matched_rows],
        }
    )


def _build_candidate_mask(
    probes: np.ndarray, entries: np.ndarray, list_id: int, config: PivotSearchConfig
) -> np.ndarray:
    """Return a ``[probe, entry]`` mask of pairs that share enough pivots and whose first common list is this one.

    The second condition assigns each pair to exactly one list, so no match is counted twice. The same rule applies to
    the sublists of a split list.
    """
    second_pivot, pivot = divmod(list_id, _PIVOT_BASE)
    pivots, local_ids = np.unique(np.vstack([probes, entries]), return_inverse=True)
    probes, entries = np.split(local_ids.reshape(-1, probes.shape[1]), [len(probes)])

    def count_shared(length: int, pivot_mask: np.ndarray) -> np.ndarray:
        membership = np.zeros((len(pivots), len(entries)), np.uint8)
        membership[entries[:, :length], np.arange(len(entries))[:, None]] = pivot_mask[
            entries[:, :length]
        ]
        return sum(membership[column] for column in probes.T[:length])

    is_candidate = count_shared(probes.shape[1], np.ones(len(pivots), bool)) >= min(
        config.min_shared, probes.shape[1]
    )
    if second_pivot:
        is_candidate &= (
            count_shared(
                probes.shape[1], (pivots < second_pivot - 1) & (pivots != pivot)
            )
            == 0
        )
    return is_candidate & (count_shared(config.n_lists, pivots < pivot) == 0)
