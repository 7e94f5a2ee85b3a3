"""Distributed union-find: connected components of an edge list ``(a long, b long)``."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.operators.joins import salted_left_join
from snapdock.storage import materialize

EDGE_SCHEMA = "a long, b long"
EDGES_PER_BLOCK = 500_000


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node from ``0`` to ``n_nodes - 1``."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents


class SpanningForest:
    """Accumulates edges between a task's rows, keeping only as many as are needed to preserve connectivity."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids = ids
        self._left = [np.empty(0, int)]
        self._right = [np.empty(0, int)]
        self._n_links = 0

    def add(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        self._left.append(left_rows)
        self._right.append(right_rows)
        self._n_links += len(left_rows)
        if self._n_links > EDGES_PER_BLOCK:
            self._prune()

    def links(self) -> pa.RecordBatch:
        self._prune()
        return pa.record_batch(
            {"a": self._ids[self._left[0]], "b": self._ids[self._right[0]]}
        )

    def _prune(self) -> None:
        roots = find_roots(
            len(self._ids), np.concatenate(self._left), np.concatenate(self._right)
        )
        children = np.flatnonzero(self._ids != self._ids[roots])
        self._left, self._right, self._n_links = [children], [roots[children]], 0


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(id, component)`` for every id in ``edges``, where ``component`` is the smallest reachable id.

    Edges are undirected and may contain duplicates. Each task runs union-find on a block of about ``edges_per_block``
    edges. When a node appears in several blocks, its roots are connected, and the contracted graph is solved
    recursively. Roots are chosen in a new pseudo-random order at each level, so the number of levels is logarithmic in
    the graph size regardless of topology. Every level is materialized in the shared folder.
    """
    return _compute_components(edges.select("a", "b"), edges_per_block, level=0)


def assign_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for ``nodes`` (``id``, ``first_id``), using each component's minimum ``first_id``.

    Intended for nodes that represent a group of exact duplicates. An isolated node forms its own component.
    """
    nodes = nodes.select("id", "first_id")
    connected = materialize(nodes.join(components, "id"))
    min_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids = salted_left_join(
        connected, min_ids, "component", spread_by="id"
    ).select("id", "component_id")
    return nodes.join(component_ids, "id", "left").selectExpr(
        "id", "coalesce(component_id, first_id) AS component_id"
    )


def _compute_components(
    edges: DataFrame, edges_per_block: int, level: int
) -> DataFrame:
    edges = materialize(edges)
    n_blocks = math.ceil(edges.count() / edges_per_block)
    if n_blocks <= 1:
        single_block = edges.selectExpr(
            "a", "b", "a AS a_rank", "b AS b_rank"
        ).coalesce(1)
        return materialize(_union_find_by_block(single_block, edges_per_block))

    ranked = edges.selectExpr(
        "a", "b", f"xxhash64(a, {level}) AS a_rank", f"xxhash64(b, {level}) AS b_rank"
    )
    # Partition edges by their higher-ranked endpoint so its root is found locally. Salt hub nodes to avoid skew.
    keyed_edges = ranked.selectExpr("*", "greatest(a_rank, b_rank) AS meeting")
    hubs = materialize(
        keyed_edges.groupBy("meeting").count().filter(f"count > {edges_per_block}")
    )
    salt = F.expr(f"pmod(xxhash64(a, b), ceil(coalesce(count, 1) / {edges_per_block}))")
    blocks = keyed_edges.join(hubs, "meeting", "left").repartition(
        n_blocks, F.col("meeting"), salt
    )
    local_roots = materialize(
        _union_find_by_block(blocks.select(*ranked.columns), 2 * edges_per_block)
    )

    min_rank_root = F.expr(f"min_by(component, xxhash64(component, {level})) AS root")
    roots = materialize(local_roots.groupBy("id").agg(min_rank_root))
    root_edges = (
        local_roots.join(roots, "id")
        .filter("component != root")
        .selectExpr("component AS a", "root AS b")
    )
    root_labels = _compute_components(
        root_edges.distinct(), edges_per_block, level + 1
    ).withColumnRenamed("id", "root")
    labelled = materialize(
        salted_left_join(roots, root_labels, "root", spread_by="id").selectExpr(
            "id", "coalesce(component, root) AS label"
        )
    )
    min_ids = labelled.groupBy("label").agg(F.min("id").alias("component"))
    return materialize(
        salted_left_join(labelled, min_ids, "label", spread_by="id").select(
            "id", "component"
        )
    )


def _union_find_by_block(ranked: DataFrame, edges_per_block: int) -> DataFrame:
    """Run union-find per block, mapping each node to its local root: the lowest-ranked node connected to it."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, n_edges = [], 0
        for batch in batches:
            block.append(batch)
            n_edges += len(batch)
            if n_edges > edges_per_block:
                yield _union_find(pa.concat_batches(block))
                block, n_edges = [], 0
        if block:
            yield _union_find(pa.concat_batches(block))

    return ranked.mapInArrow(process_partition, "id long, component long")


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    # Hashing a single long is a bijection, so equal ranks imply equal nodes.
    ranks = np.concatenate([edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()])
    _, first_indices, endpoints = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])[
        first_indices
    ]
    roots = find_roots(len(nodes), endpoints[: len(edges)], endpoints[len(edges) :])
    return pa.record_batch({"id": nodes, "component": nodes[roots]})
