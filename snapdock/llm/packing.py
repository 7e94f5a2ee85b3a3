"""Best-fit packing of documents into training sequences, without splitting any document that fits in one sequence.

Method: Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.llm.texts import lengths_to_bounds, bounds_to_segment_ids, shards
from snapdock.llm.tokens import TOKEN_DTYPE, broadcast_encoder
from snapdock.storage import materialize

CHUNKS_PER_SHARD = 200_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only documents longer than ``capacity`` are split, and the partial chunk comes
    first. Null text is treated as empty and yields one chunk containing the EOS token. Duplicate rows are chunked
    independently, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, eos_id)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in shards(batch["text"]):
                yield _build_chunk_batch(
                    batch["doc_id"][rows],
                    *encoder().encode(batch["text"][rows]),
                    capacity,
                )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_chunk_bounds = lengths_to_bounds(-(-np.diff(bounds) // capacity))
    doc_idx = bounds_to_segment_ids(doc_chunk_bounds)
    n_remaining_chunks = doc_chunk_bounds[doc_idx + 1] - np.arange(len(doc_idx)) - 1
    split_points = np.concatenate(
        [[0], bounds[doc_idx + 1] - n_remaining_chunks * capacity]
    )
    offsets = pa.py_buffer((split_points * TOKEN_DTYPE.itemsize).astype(np.int32))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": (np.arange(len(doc_idx)) - doc_chunk_bounds[doc_idx]).astype(
                np.int32
            ),
            "start": split_points[:-1] - bounds[doc_idx],
            "length": np.diff(split_points),
            "ids": pa.Array.from_buffers(
                pa.binary(), len(doc_idx), [None, offsets, pa.py_buffer(token_ids)]
            ),
        }
    )


class OpenBins:
    """Bins with free space, indexed by a segment tree over their remaining capacities.

    Leaf ``r`` is set when some bin has exactly ``r`` remaining. An internal node is set when any leaf below it is.
    """

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._tree = [False] * (2 * self._n_leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins.setdefault(remaining, []).append(bin_id)
        node = self._n_leaves + remaining
        while node and not self._tree[node]:
            self._tree[node] = True
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or ``None`` if none fits."""
        tree, node = self._tree, self._n_leaves + length
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._n_leaves:
            node = 2 * node + (not tree[2 * node])
        remaining = node - self._n_leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            tree[node] = False
            while node > 1 and not tree[node ^ 1]:
                node >>= 1
                tree[node] = False
        return bin_id, remaining


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in input order. Return each item's bin id (the index of the bin's first item) and offset in it."""
    open_bins = OpenBins(capacity)
    bins = []
    offsets = []
    for item_idx, length in enumerate(lengths):
        bin_id, remaining = open_bins.take_tightest(length) or (item_idx, capacity)
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
    return bins, offsets


def pack_chunks(
    chunks: DataFrame, capacity: int, chunks_per_shard: int = CHUNKS_PER_SHARD
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    Chunks need a ``doc_id``, a ``piece`` index and a ``length`` from 1 to ``capacity``; any other length raises an
    error. Other columns pass through, and existing ``sequence_id`` and ``offset`` columns are replaced.

    A full-length chunk forms its own sequence. The rest are hash-partitioned by ``doc_id`` and ``piece`` into shards of
    about ``chunks_per_shard``, and each shard is packed best-fit decreasing with ties broken by ``doc_id``. Which
    chunks share a sequence is therefore independent of the input partitioning. Only identifiers and lengths are sent
    to the packing tasks, and empty input returns no rows.
    """
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    checked_length = valid_length.otherwise(
        F.raise_error(f"a piece must be 1 to {capacity} tokens long")
    ).cast("long")
    validated = chunks.drop("sequence_id", "offset").withColumn(
        "length", checked_length
    )
    materialized = materialize(
        validated.withColumn("sequence_id", F.monotonically_increasing_id())
    )
    full_chunks = materialized.filter(f"length = {capacity}").withColumn(
        "offset", F.lit(0).cast("long")
    )
    partial_chunks = materialized.filter(f"length < {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = pack_best_fit(shard["length"].to_pylist(), capacity)
        row_ids = shard["sequence_id"]
        return pa.table(
            {
                "own": row_ids,
                "sequence_id": row_ids.take(bins),
                "offset": pa.array(offsets, pa.int64()),
            }
        )

    n_shards = max(1, math.ceil(partial_chunks.count() / chunks_per_shard))
    shard_id = F.pmod(F.xxhash64("doc_id", "piece"), n_shards).alias("shard")
    by_shard = partial_chunks.select(
        "sequence_id", "doc_id", "piece", "length", shard_id
    ).groupBy("shard")
    assignments = by_shard.applyInArrow(
        pack_shard, "own long, sequence_id long, offset long"
    ).alias("places")
    joined = partial_chunks.alias("short").join(
        assignments, F.col("short.sequence_id") == F.col("places.own")
    )
    packed = joined.select("short.*", "places.sequence_id", "places.offset").drop(
        F.col("short.sequence_id")
    )
    return full_chunks.unionByName(packed)


def assemble_sequences(packed: DataFrame, capacity: int) -> DataFrame:
    """Build one row per sequence for a data loader, from the output of ``tokenize_and_chunk`` then ``pack_chunks``.

    ``ids`` holds ``n_tokens`` token ids without padding. ``doc_ids``, ``pieces`` and ``lengths`` describe the chunks in
    order, as needed to build an attention mask. Full-length chunks skip the shuffle.
    """
    chunk = F.struct("offset", "doc_id", "piece", "length", "ids")
    full_chunks = packed.filter(f"length = {capacity}").select(
        "sequence_id", F.array(chunk).alias("parts")
    )
    grouped_chunks = (
        packed.filter(f"length < {capacity}")
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(chunk)))
    )
    return full_chunks.union(grouped_chunks).selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.piece AS pieces",
        "parts.length AS lengths",
        "aggregate(parts.length, 0L, (total, length) -> total + length) AS n_tokens",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )
