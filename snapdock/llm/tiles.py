"""Pairwise comparison of the rows in each bucket, using tiles of bounded size.

A similarity search assigns rows to buckets and compares each *probe* in a bucket with each of its *entries*. A row may
be both. A bucket too large for one task is split into probe blocks and entry blocks, and each pair of blocks forms a
tile. Every probe-entry pair is therefore compared in exactly one tile, and pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.storage import materialize

# Receives a batch of complete, contiguous tiles and the row offsets that delimit them.
TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]

_TILE_IDS_SQL = """
    CASE WHEN height IS NULL THEN array(0L) ELSE array_union(
        if(is_probe, sequence(pmod(place, height) * width, pmod(place, height) * width + width - 1), array()),
        if(is_entry, sequence(pmod(place, width), height * width - 1, width), array())
    ) END
"""


def find_skewed_buckets(
    members: DataFrame, block_rows: int, weight: str = "1"
) -> DataFrame:
    """Return the buckets that need multiple tiles, with their probe (``height``) and entry (``width``) block counts."""
    block_counts = members.groupBy("bucket").agg(
        F.expr(f"ceil(sum(if(is_probe, {weight}, 0)) / {block_rows}) AS height"),
        F.expr(f"ceil(sum(if(is_entry, {weight}, 0)) / {block_rows}) AS width"),
    )
    skewed = block_counts.filter("height > 1 OR width > 1")
    return materialize(
        skewed.selectExpr(
            "bucket", "greatest(height, 1) AS height", "greatest(width, 1) AS width"
        )
    )


def compare_in_tiles(
    members: DataFrame,
    tile_fn: TileFunction,
    schema: str,
    block_rows: int,
    weight: str = "1",
) -> DataFrame:
    """Split ``members`` into tiles and apply ``tile_fn`` to them.

    ``members`` must have the long columns ``bucket`` and ``id``, the flags ``is_probe`` and ``is_entry``, and any
    columns ``tile_fn`` needs. A block holds about ``block_rows`` rows, each weighted by the SQL expression ``weight``.
    ``members`` is scanned twice and should be cheap to compute.
    """
    with_grid = members.join(
        find_skewed_buckets(members, block_rows, weight), "bucket", "left"
    )
    salted = with_grid.withColumn("place", F.xxhash64("id", "bucket"))
    tiled = salted.withColumn("tile", F.explode(F.expr(_TILE_IDS_SQL))).withColumns(
        {
            "is_probe": F.expr(
                "is_probe AND (height IS NULL OR tile DIV width = pmod(place, height))"
            ),
            "is_entry": F.expr(
                "is_entry AND (height IS NULL OR tile % width = pmod(place, width))"
            ),
        }
    )
    return map_tiles(tiled.drop("height", "width", "place"), tile_fn, schema)


def map_tiles(df: DataFrame, tile_fn: TileFunction, schema: str) -> DataFrame:
    """Apply ``tile_fn`` to rows grouped by ``bucket`` and ``tile``, many groups per call. Group size must be bounded."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            bounds = _find_tile_bounds(rows)
            if len(bounds) > 2:
                yield from tile_fn(rows[: bounds[-2]], bounds[:-1])
            pending = [rows[bounds[-2] :]]
        for rows in pending:
            yield from tile_fn(rows, _find_tile_bounds(rows))

    return (
        df.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(process_partition, schema)
    )


def _find_tile_bounds(rows: pa.RecordBatch) -> np.ndarray:
    buckets = rows["bucket"].to_numpy()
    tiles = rows["tile"].to_numpy()
    split_points = (
        np.flatnonzero((buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1])) + 1
    )
    return np.concatenate([[0], split_points, [len(rows)]])


def split_probes_and_entries(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe and entry row indices for each tile that has both."""
    probes, entries = (
        np.flatnonzero(rows[flag].to_numpy(zero_copy_only=False))
        for flag in ("is_probe", "is_entry")
    )
    probe_bounds = np.searchsorted(probes, bounds)
    entry_bounds = np.searchsorted(entries, bounds)
    for tile in np.flatnonzero(
        (np.diff(probe_bounds) > 0) & (np.diff(entry_bounds) > 0)
    ):
        yield probes[probe_bounds[tile] : probe_bounds[tile + 1]], entries[
            entry_bounds[tile] : entry_bounds[tile + 1]
        ]
