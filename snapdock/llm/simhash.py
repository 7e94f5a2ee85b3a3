"""SimHash near-duplicate detection: documents match when their 64-bit fingerprints differ in only a few bits."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapdock.llm.components import connected_components, assign_component_ids
from snapdock.llm.pigeonhole import BLOCK_ROWS, find_hamming_edges
from snapdock.llm.texts import (
    WHITESPACE_BYTES,
    TokenizedTexts,
    lengths_to_bounds,
    bounds_to_segment_ids,
    ranges,
    make_text_udf,
)
from snapdock.operators.joins import salted_left_join
from snapdock.storage import materialize

SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. Every shingle, including duplicates, is joined with spaces
    and hashed with XXH64, and a bit is set if it is set in more than half of the hashes. A text shorter than
    ``shingle_words`` words forms a single shingle. The fingerprint is zero if the text is null or has no words.
    """
    return make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "long",
        shard_bytes=1 << 19,
    )(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_partitions: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest ``doc_id``) for each row.

    Fingerprints match within Hamming distance ``max_distance``, and the search is exact. Texts without words are
    matched like any other. Rows with a duplicate ``doc_id`` are evaluated independently, a null ``doc_id`` is never
    chosen as a component ID, other columns are ignored, and empty input returns no rows. Very long texts are hashed
    in full, using about 25 times their size in memory. See ``find_hamming_edges`` for ``n_partitions`` and
    ``block_rows``.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("id"))
    )
    distinct = materialize(
        fingerprints.groupBy("id").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_hamming_edges(
            distinct.select("id"), max_distance, n_partitions, block_rows
        )
    )
    component_ids = assign_component_ids(distinct, components)
    return salted_left_join(
        fingerprints, component_ids, "id", spread_by="doc_id"
    ).selectExpr("doc_id", "id AS fingerprint", "component_id")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(texts, WHITESPACE_BYTES)
    n_words = np.diff(words.bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    text_ids = bounds_to_segment_ids(lengths_to_bounds(n_shingles))
    starts = ranges(words.bounds[:-1], n_shingles)
    ends = words.bounds[1:][text_ids]
    values = words.values.cast(pa.large_binary())
    parts = [
        values.take(pa.array(starts + offset, mask=starts + offset >= ends))
        for offset in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *parts, pa.scalar(b" ", pa.large_binary()), null_handling="skip"
    )
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), itertools.repeat(SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)

    # Per-text byte histograms take eight passes, whereas counting individual bits would take 64.
    bin_starts = text_ids * 256
    n_bins = len(texts) * 256
    votes = [
        np.bincount(bin_starts + byte, minlength=n_bins).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hash_bytes.T
    ]
    is_set = 2 * np.hstack(votes) > n_shingles[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())
