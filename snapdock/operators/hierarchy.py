"""Resolve root nodes in parent-child hierarchies of any depth."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapdock.operators.joins import salted_left_join
from snapdock.storage import materialize

# ``top_id`` is the highest ancestor reached so far, ``depth`` is the distance to it, and ``next_id`` is its parent.
_TRAVERSAL_SCHEMA = "id bigint, top_id bigint, next_id bigint, depth bigint"
_PARENT_EXPRS = ("id AS next_id", "struct(top_id, next_id, depth, status) AS above")
_POINTER_JUMP_EXPRS = (
    "id",
    "coalesce(above.top_id, top_id) AS top_id",
    "above.next_id AS next_id",
    "depth + coalesce(above.depth + 1, 0) AS depth",
    "if(above IS NULL, 'broken', above.status) AS status",
)


def resolve_roots(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return each node's ``status``, its highest ancestor ``top_id``, and its ``depth`` below that ancestor.

    The status is ``rooted`` if the chain ends at a node with no parent, ``broken`` if it ends at a dangling parent
    reference, and ``ring`` if it leads into a cycle. Ids must be unique integers.

    Uses pointer jumping, so the number of iterations is logarithmic in the depth. Each iteration resolves at least the
    highest unresolved node of every acyclic chain, so once an iteration makes no progress, all remaining nodes lead
    into cycles.
    """
    edges = nodes.selectExpr(
        f"bigint({id_column}) AS id", f"bigint({parent_column}) AS next_id"
    )
    local_ancestors = edges.orderBy("id").mapInArrow(
        _resolve_ancestors_in_batches, _TRAVERSAL_SCHEMA
    )
    state = materialize(
        local_ancestors.selectExpr("*", "if(next_id IS NULL, 'rooted', null) AS status")
    )
    resolved = state.filter("status IS NOT NULL")
    n_previous = None
    while (
        n_unresolved := (unresolved := state.filter("status IS NULL")).count()
    ) not in (0, n_previous):
        parents = resolved.union(unresolved).selectExpr(*_PARENT_EXPRS)
        state = materialize(
            salted_left_join(unresolved, parents, "next_id", spread_by="id").selectExpr(
                *_POINTER_JUMP_EXPRS
            )
        )
        resolved = resolved.union(state.filter("status IS NOT NULL"))
        n_previous = n_unresolved
    cycles = unresolved.selectExpr(
        f"id AS {id_column}", "'ring' AS status", "null AS top_id", "null AS depth"
    )
    return resolved.selectExpr(
        f"id AS {id_column}", "status", "top_id", "int(depth) AS depth"
    ).union(cycles)


def _resolve_ancestors_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find each node's highest ancestor within its id-sorted batch. Related nodes tend to have nearby ids."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        parents = batch.column("next_id")
        parent_ids = parents.fill_null(0).to_numpy()
        parent_idx = np.searchsorted(ids, parent_ids).clip(max=len(ids) - 1)
        parent_in_batch = (ids[parent_idx] == parent_ids) & parents.is_valid().to_numpy(
            zero_copy_only=False
        )
        top_idx = np.where(parent_in_batch, parent_idx, np.arange(len(ids)))
        depth = parent_in_batch.astype(np.int64)
        for _ in range(len(ids).bit_length()):
            top_idx, depth = top_idx[top_idx], depth + depth[top_idx]
        yield pa.record_batch(
            {
                "id": ids,
                "top_id": ids[top_idx],
                "next_id": parents.take(top_idx),
                "depth": depth,
            }
        )
