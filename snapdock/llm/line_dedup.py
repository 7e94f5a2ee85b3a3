"""Fuzzy line deduplication: keep only the first line in the corpus from each group of near-duplicates.

Lines are trimmed and compared as sets of character shingles. MinHash LSH generates candidates, exact Jaccard
similarity verifies them, and union-find groups the verified pairs into connected components.

The corpus is scanned three times: to sketch its lines, to fetch the candidates' text, and to remove the duplicates.
Exact duplicates are identified by a 128-bit digest, stored in the long columns ``hash`` and ``check``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from snapdock.functions.sql import let
from snapdock.llm.components import EDGE_SCHEMA, SpanningForest, connected_components
from snapdock.llm.minhash import compute_band_keys, find_similar_pairs
from snapdock.llm.postings import RoutingPlan, find_shared_key_members
from snapdock.llm.texts import batch_segments, shards, to_utf8_buffers
from snapdock.llm.tiles import compare_in_tiles, map_tiles
from snapdock.operators.bloom import BloomFilter
from snapdock.operators.joins import (
    broadcast_if_small,
    build_id_prefilter,
    prevent_broadcast,
)
from snapdock.storage import materialize

_PADDING = " \t\r"
_SKETCH_BATCH_BYTES = 1 << 22
_VERIFY_BATCH_BYTES = 1 << 15
_LINE_SCHEMA = (
    "doc_id long, text_hash long, line_no int, hash long, check long, line string"
)


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Lines match when their sets of ``shingle``-character shingles have a Jaccard similarity >= ``threshold``.

    With 20 bands of 6 hashes, a pair becomes a candidate with probability 0.998 at similarity 0.8, and 0.9999997 at
    0.9. ``block_lines`` limits how many lines a task compares at once. A task sorts the band keys of one cell at a
    time, with ``cells_per_partition`` cells per input partition. Each task routes keys to at most ``fan_out`` cells,
    and additional shuffles reach the rest. These three settings only tune performance and never change the result.
    """

    threshold: float = 0.8
    shingle: int = 5
    n_bands: int = 20
    band_hashes: int = 6
    block_lines: int = 512
    cells_per_partition: int = 16
    fan_out: int = 4096


def dedup_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text`` and add their count as ``n_lines_removed``.

    Each component keeps the line with the lowest ``doc_id``, then the lowest line number. Blank lines are always
    kept, null text stays null, and a text with all its lines removed becomes empty. Lines shorter than a shingle only
    match exact duplicates. Rows with the same ``doc_id`` and text are treated as one document and get the same result.
    Rows with a null ``doc_id`` are excluded from matching. Texts and lines are never truncated. Other columns pass
    through, and empty input returns no rows.
    """
    duplicates = materialize(find_duplicate_lines(docs, config))
    duplicates_by_doc = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_list("line_no").alias("repeats")
    )
    # Nest the input columns in a struct to avoid name collisions.
    rows = docs.drop("n_lines_removed").selectExpr(
        "doc_id", "xxhash64(string(text)) AS text_hash", "struct(*) AS row"
    )
    joined = rows.join(
        broadcast_if_small(duplicates_by_doc, duplicates.count()),
        ["doc_id", "text_hash"],
        "left",
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), repeats), line_no -> lines[line_no])"
    # With a plain alias, a downstream filter would re-split the text for every line.
    deduped_text_sql = let(
        "lines", r"split(row.text, '\n')", rf"array_join({retained_lines_sql}, '\n')"
    )
    row = F.col("row").withField(
        "text", F.expr(f"if(repeats IS NULL, row.text, {deduped_text_sql})")
    )
    n_removed = F.expr(
        "coalesce(array_size(array_distinct(repeats)), 0) AS n_lines_removed"
    )
    return joined.select(row.alias("row"), n_removed).select("row.*", "n_lines_removed")


def find_duplicate_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and zero-based ``line_no`` for all but the first line of each component."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(string(text)) AS text_hash",
        "make_valid_utf8(string(text)) AS text",
    )
    members = materialize(_find_lsh_candidates(texts, config))
    lines = materialize(_extract_lines_with_candidate_text(texts, members))

    candidate_texts = lines.filter("line IS NOT NULL").select("hash", "check", "line")
    weights = candidate_texts.groupBy("hash", "check").agg(
        F.expr("max(1 + octet_length(line) DIV 2048) AS weight")
    )
    candidates = materialize(weights.withColumn("id", F.monotonically_increasing_id()))
    components = _cluster_candidates(
        members.join(candidates, "hash"), candidate_texts, config
    )
    clustered = materialize(
        candidates.join(components, "id").select("hash", "check", "component")
    )
    keyed_lines = lines.join(
        broadcast_if_small(clustered), ["hash", "check"], "left"
    ).selectExpr(
        "coalesce(component, hash) AS hash",
        "if(component IS NULL, check, 0) AS check",
        "struct(doc_id, line_no, text_hash) AS place",
    )
    groups = keyed_lines.groupBy("hash", "check").agg(
        F.min("place").alias("first"), F.count("*").alias("n_lines")
    )
    # Materialize so Spark can broadcast this side, or else split the skewed partition of a heavily duplicated line.
    first_occurrences = materialize(groups.filter("n_lines > 1").drop("n_lines"))
    return (
        keyed_lines.join(broadcast_if_small(first_occurrences), ["hash", "check"])
        .filter("place != first")
        .select("place.*")
    )


def _split_non_blank_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, line number and trimmed text of each non-blank line."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim(split.flatten(), _PADDING)
    bounds = split.offsets.to_numpy()
    non_blank = np.flatnonzero(pc.binary_length(lines).to_numpy())
    rows = np.searchsorted(bounds, non_blank, "right") - 1
    return (
        rows,
        (non_blank - bounds[rows]).astype(np.int32),
        lines if len(non_blank) == len(lines) else lines.take(non_blank),
    )


def _hash_lines(lines: pa.Array) -> np.ndarray:
    """Return a ``(2, n_lines)`` array with each line's ``hash`` and ``check``."""
    digests = map(
        xxh3_128_digest, lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()


def _extract_lines_with_candidate_text(
    texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return all lines with position and digest. A Bloom filter sized for ``members`` nulls nearly all other text."""
    lines = texts.mapInArrow(_explode_lines, _LINE_SCHEMA)
    bloom_filter = BloomFilter.of(members, "hash", members.count())
    return bloom_filter.blanked(lines, "hash", "line") if bloom_filter else lines


def _explode_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in shards(batch["text"]):
            rows, line_numbers, lines = _split_non_blank_lines(batch["text"][shard])
            doc_keys = batch[shard].select(["doc_id", "text_hash"]).take(rows).columns
            names = ["doc_id", "text_hash", "line_no", "hash", "check", "line"]
            yield pa.record_batch(
                [*doc_keys, line_numbers, *_hash_lines(lines), lines], names
            )


def _find_lsh_candidates(texts: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return ``(bucket, hash)`` for lines that share a band key. Each distinct line is sketched once per task."""

    def emit_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        seen_hashes = np.empty(0, np.int64)
        for batch in batches:
            for shard in shards(batch["text"], _SKETCH_BATCH_BYTES):
                lines = _split_non_blank_lines(batch["text"][shard])[2]
                hashes, first_idx = np.unique(_hash_lines(lines)[0], return_index=True)
                is_new = ~np.isin(hashes, seen_hashes, assume_unique=True)
                is_new &= pc.utf8_length(lines).to_numpy()[first_idx] >= config.shingle
                if is_new.any():
                    seen_hashes = np.concatenate([seen_hashes, hashes[is_new]])
                    lines = lines.take(first_idx[is_new])
                    keys = compute_band_keys(
                        lines, config.shingle, config.n_bands, config.band_hashes
                    )
                    yield keys.ravel(), hashes[is_new].repeat(config.n_bands)

    n_cells = config.cells_per_partition * max(texts.rdd.getNumPartitions(), 1)
    return find_shared_key_members(
        texts.select("text"), emit_postings, RoutingPlan.to(n_cells, config.fan_out)
    )


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return ``(id, component)`` for candidates with at least one verified match.

    Oversized buckets are split into random blocks and compared within each block, which is enough to connect a large
    cluster of near-duplicates. Only lines still outside their bucket's largest component are then compared with the
    rest of the bucket.
    """
    weighted_members = materialize(members)
    sizes = weighted_members.groupBy("bucket").agg(
        F.ceil(F.sum("weight") / config.block_lines).alias("n_blocks")
    )
    oversized_buckets = materialize(sizes.filter("n_blocks > 1"))

    def verify(rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield _verify_candidate_pairs(rows, bounds, config)

    tile = F.expr("pmod(xxhash64(id, bucket), coalesce(n_blocks, 1)) AS tile")
    blocks = weighted_members.join(oversized_buckets, "bucket", "left").select(
        "bucket", "id", "hash", "check", tile
    )
    components = connected_components(
        map_tiles(_join_line_text(blocks, texts), verify, EDGE_SCHEMA)
    )
    if oversized_buckets.isEmpty():
        return components
    unresolved = materialize(
        _find_unresolved_bucket_members(
            weighted_members.join(oversized_buckets, "bucket", "left_semi"), components
        )
    )
    unresolved_lines = materialize(
        _join_line_text(unresolved, build_id_prefilter(unresolved, "hash")(texts))
    )
    extra_edges = compare_in_tiles(
        unresolved_lines, verify, EDGE_SCHEMA, config.block_lines, "weight"
    )
    return connected_components(components.toDF("a", "b").union(extra_edges))


def _join_line_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace the digest columns of ``members`` with ``line``. Text deduplication and the join share one shuffle."""
    join_keys = ["hash", "check"]
    return members.join(
        prevent_broadcast(texts.dropDuplicates(join_keys)), join_keys
    ).drop(*join_keys)


def _find_unresolved_bucket_members(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components, flagging those outside the largest as probes."""
    labelled = members.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    sizes = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    largest = sizes.agg(
        F.expr("max(struct(count, component)).component AS largest"),
        F.count("*").alias("n"),
    )
    unresolved = labelled.join(materialize(largest.filter("n > 1")), "bucket")
    role_flags = ("component != largest AS is_probe", "true AS is_entry")
    return unresolved.selectExpr("bucket", "id", "hash", "check", "weight", *role_flags)


def _verify_candidate_pairs(
    rows: pa.RecordBatch, bounds: np.ndarray, config: LineSimilarityConfig
) -> pa.RecordBatch:
    forest = SpanningForest(rows["id"].to_numpy())
    for tiles in batch_segments(
        to_utf8_buffers(rows["line"])[1][bounds], _VERIFY_BATCH_BYTES
    ):
        tile_bounds = bounds[tiles.start : tiles.stop + 1]
        lines = rows["line"][tile_bounds[0] : tile_bounds[-1]]
        for left, right in find_similar_pairs(
            lines, tile_bounds - tile_bounds[0], config.shingle, config.threshold
        ):
            forest.add(left + tile_bounds[0], right + tile_bounds[0])
    return forest.links()
