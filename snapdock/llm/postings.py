"""Find the keys shared by multiple lines when the vast majority of keys are unique.

A *posting* is a (key, line hash) pair. Postings are packed many to a row and shuffled to *cells*, which are sorted in
memory. A cell ID has one digit per *level*, and each level is a shuffle that sets one more digit to match the key.
This keeps fan-out and fan-in low regardless of the number of cells, so packed rows stay well filled.

Each sender routes only the first few postings of a key by that key, which is enough to detect that it is shared. The
remaining *overflow* postings are salted with their line hash. The number of postings a cell receives per key is
therefore bounded independently of the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from snapdock.llm.texts import to_utf8_buffers
from snapdock.llm.tiles import map_tiles
from snapdock.operators.joins import broadcast_if_small
from snapdock.storage import materialize

POSTINGS_PER_KEY = 16

_POSTING_DTYPE = np.dtype([("key", "<i8"), ("hash", "<i8")])
_PACKED_SCHEMA = "bucket long, tile long, postings binary"

# Consumes a task's batches and yields bounded chunks of distinct postings as (keys, hashes).
PostingGenerator = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class RoutingPlan:
    """A multi-level shuffle plan that routes postings to ``radix ** n_levels`` cells."""

    radix: int
    n_levels: int

    @classmethod
    def to(cls, n_cells: int, fan_out: int) -> RoutingPlan:
        """Build the plan with the fewest levels that covers ``n_cells`` with at most ``fan_out`` cells per sender."""
        if fan_out < 2:
            raise ValueError("a sender must be allowed at least two cells")
        n_levels = next(n for n in count(1) if fan_out**n >= n_cells)
        return cls(
            next(radix for radix in count(1) if radix**n_levels >= n_cells), n_levels
        )

    def entrance(self, partition_id: int) -> int:
        """Return the source cell for an input partition."""
        return partition_id * self.radix % self.radix**self.n_levels

    def deal(
        self, keys: np.ndarray, hashes: np.ndarray, source_cell: int, level: int
    ) -> pa.RecordBatch:
        """Pack key-sorted postings into one row per target cell (``bucket``) and ``tile``, which is 1 for overflow."""
        is_overflow = np.zeros(len(keys), bool)
        is_overflow[POSTINGS_PER_KEY:] = (
            keys[POSTINGS_PER_KEY:] == keys[:-POSTINGS_PER_KEY]
        )
        targets = (
            np.where(is_overflow, hashes ^ keys, keys // self.radix**level)
            % self.radix
            * 2
            + is_overflow
        )
        order = np.argsort(
            targets.astype(np.min_scalar_type(2 * self.radix)), kind="stable"
        )
        postings = np.empty(len(keys), _POSTING_DTYPE)
        postings["key"], postings["hash"], targets = (
            keys[order],
            hashes[order],
            targets[order],
        )

        starts = np.flatnonzero(np.diff(targets, prepend=-1))
        offsets = (np.append(starts, len(targets)) * _POSTING_DTYPE.itemsize).astype(
            np.int32
        )
        packed = pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(postings)],
        )
        digits = targets[starts] // 2
        stride = self.radix**level
        cells = source_cell + (digits - source_cell // stride % self.radix) * stride
        return pa.record_batch(
            {"bucket": cells, "tile": targets[starts] % 2, "postings": packed}
        )


def find_shared_key_members(
    rows: DataFrame, generate_postings: PostingGenerator, routes: RoutingPlan
) -> DataFrame:
    """Return ``(bucket, hash)`` for each hash from ``generate_postings`` that shares a key with another hash.

    A bucket's ID is its smallest hash, so hashes that share many keys usually collapse into a single bucket.
    """

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_cell = routes.entrance(TaskContext.get().partitionId())
        for keys, hashes in generate_postings(batches):
            yield routes.deal(
                *_sort_and_deduplicate(keys, hashes), source_cell, level=0
            )

    packed = rows.mapInArrow(emit_postings, _PACKED_SCHEMA)
    for level in range(1, routes.n_levels):
        packed = map_tiles(
            packed, partial(relay, routes=routes, level=level), _PACKED_SCHEMA
        )
    postings = materialize(
        map_tiles(packed, _emit_shared_key_members, "bucket long, hash long, key long")
    )
    members = postings.filter("bucket IS NOT NULL")
    hot_keys = broadcast_if_small(
        members.filter("key IS NOT NULL").select("key", "bucket")
    )
    overflow = (
        postings.filter("bucket IS NULL").select("key", "hash").join(hot_keys, "key")
    )
    return (
        members.select("bucket", "hash")
        .union(overflow.select("bucket", "hash"))
        .distinct()
    )


def relay(
    rows: pa.RecordBatch, bounds: np.ndarray, routes: RoutingPlan, level: int
) -> Iterator[pa.RecordBatch]:
    """Route each cell's postings to the next level. Overflow postings are already balanced and keep their cell."""
    for start, stop in zip(bounds, bounds[1:]):
        if rows["tile"][start].as_py():
            yield rows[start:stop]
        else:
            yield routes.deal(
                *_sort_and_deduplicate(*unpack_postings(rows[start:stop])),
                rows["bucket"][start].as_py(),
                level,
            )


def unpack_postings(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    postings = to_utf8_buffers(rows["postings"])[0].view(_POSTING_DTYPE)
    return postings["key"].copy(), postings["hash"].copy()


def _sort_and_deduplicate(
    keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct postings sorted by key and then hash, so the result is independent of input order."""
    order = np.argsort(keys)
    keys, hashes = keys[order], hashes[order]
    shared = _find_duplicate_key_indices(keys)
    hashes[shared] = hashes[shared[np.lexsort([hashes[shared], keys[shared]])]]
    duplicates = shared[1:][
        (np.diff(keys[shared]) == 0) & (np.diff(hashes[shared]) == 0)
    ]
    return (
        (np.delete(keys, duplicates), np.delete(hashes, duplicates))
        if len(duplicates)
        else (keys, hashes)
    )


def _find_duplicate_key_indices(sorted_keys: np.ndarray) -> np.ndarray:
    is_duplicate = sorted_keys[1:] == sorted_keys[:-1]
    return np.flatnonzero(
        np.append(is_duplicate, False) | np.append(False, is_duplicate)
    )


def _emit_shared_key_members(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit the members of each shared key, and overflow postings with a null ``bucket``.

    If a key may have overflow postings, its smallest member carries the ``key`` so they can be joined back.
    """
    for start, stop in zip(bounds, bounds[1:]):
        keys, hashes = unpack_postings(rows[start:stop])
        if rows["tile"][start].as_py():
            yield pa.record_batch(
                {"bucket": pa.nulls(len(keys), pa.int64()), "hash": hashes, "key": keys}
            )
            continue
        keys, hashes = _sort_and_deduplicate(keys, hashes)
        shared = _find_duplicate_key_indices(keys)
        keys, hashes = keys[shared], hashes[shared]
        _, group_starts, sizes = np.unique(keys, return_index=True, return_counts=True)
        has_join_key = np.zeros(len(keys), bool)
        has_join_key[group_starts] = sizes >= POSTINGS_PER_KEY
        join_keys = pa.array(keys, mask=~has_join_key)
        yield pa.record_batch(
            {
                "bucket": hashes[group_starts].repeat(sizes),
                "hash": hashes,
                "key": join_keys,
            }
        )
