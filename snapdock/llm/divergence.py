"""Source divergence audit: compare term distributions across a language's sources and find their distinctive terms.

A *term* is a run of ASCII letters and non-ASCII characters, with A-Z lower-cased, and a *group* is a (``lang``,
``source``) pair. A language's vocabulary is the V terms that meet a minimum document frequency. In a group or language
with N occurrences of vocabulary terms, a term that occurs ``count`` times has the scaled, smoothed probability

    p = 1 + floor(SCALE * (count + 2) / (N + 2 V))

Divergence is measured by the triangular discrimination, ``floor((p - q)² / (p + q))``. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdock.llm.pointer_sort import sort_words
from snapdock.llm.texts import (
    SHARD_BYTES,
    TokenizedTexts,
    dictionary_encode,
    bounds_to_segment_ids,
    shards,
    to_utf8_buffers,
)
from snapdock.operators.joins import broadcast_if_small
from snapdock.storage import materialize

SCALE = 1_000_000_000
SMOOTHING = 2

_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class AuditConfig:
    """Audit settings: the minimum document frequency per language (``min_documents``) and top ``n_terms`` per group.

    The other fields only affect task size: each task compares two blocks of about ``block_sources`` sources, over
    enough terms to fill a matrix of about ``tile_cells`` probabilities.
    """

    min_documents: int = 10
    n_terms: int = 10
    block_sources: int = 128
    tile_cells: int = 1 << 19


def count_terms(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Count occurrences (``count``) and documents (``n_documents``) per ``lang``, ``source`` and ``term``.

    Each shard sorts pointers to its words. The sort is stable, so equal words stay in document and group order, and
    both counts can be derived from the sorted runs. Texts are never shuffled.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_shard_terms(batch[rows])
            for batch in batches
            for rows in shards(batch["text"], shard_bytes)
        )

    # Sort each partition by group so that a shard spans few groups and emits few rows per term.
    sorted_docs = _select_as_non_null_strings(
        docs, *_GROUP_COLUMNS, "text"
    ).sortWithinPartitions(*_GROUP_COLUMNS)
    counts = sorted_docs.mapInArrow(
        count_partition,
        "lang string, source string, term string, count long, n_documents long",
    )
    return counts.groupBy(*_GROUP_COLUMNS, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "n_documents"))
    )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Compare the groups in ``docs``, returning ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Where ``part`` is ``pair``, the items are all other sources in the language, and the value is the divergence summed
    over the vocabulary. Where it is ``term``, the items are the group's observed terms that are most overrepresented
    relative to its language. Ranks start at 1 per group and part, ordered by value descending, then bytewise by item.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. Groups without terms are still compared, and
    all pairs in a language with an empty vocabulary have the value 0. Texts are read in full, duplicate rows count as
    separate documents, other columns are ignored, and empty input produces no rows.
    """
    term_window = Window.partitionBy("lang", "term")
    lang_totals = {
        "lang_count": F.sum("count").over(term_window),
        "n_documents": F.sum("n_documents").over(term_window),
    }
    counts = count_terms(docs).withColumns(lang_totals)
    vocab_counts = materialize(
        counts.filter(F.col("n_documents") >= config.min_documents).drop("n_documents")
    )
    groups = materialize(_compute_group_stats(docs, vocab_counts, config))
    probs = vocab_counts.join(broadcast_if_small(groups), _GROUP_COLUMNS).withColumn(
        "p", F.expr(_probability_sql("count", "total"))
    )

    overrepresented = probs.withColumn(
        "q", F.expr(_probability_sql("lang_count", "lang_total"))
    ).filter("p > q")
    terms = overrepresented.selectExpr(
        *_GROUP_COLUMNS,
        "'term' AS part",
        "term AS item",
        "(p - q) * (p - q) DIV (p + q) AS value",
    )
    pairs = _compute_pairwise_divergence(probs, groups).selectExpr(
        *_GROUP_COLUMNS, "'pair' AS part", "item", "value"
    )
    # Filtering on the rank lets Spark keep only each group's top terms before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return (
        terms.withColumn("rank", rank)
        .filter(F.col("rank") <= config.n_terms)
        .union(pairs.withColumn("rank", rank))
    )


def _select_as_non_null_strings(docs: DataFrame, *names: str) -> DataFrame:
    return docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in names)
    )


def _count_shard_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.of(docs["text"], _NON_LETTER_BYTES)
    data, bounds = to_utf8_buffers(words.values)
    order, run_bounds = sort_words(data, bounds[:-1], bounds[1:])
    langs, sources = (dictionary_encode(docs[name])[0] for name in _GROUP_COLUMNS)
    group_ids = np.cumsum(
        (np.diff(langs, prepend=0) != 0) | (np.diff(sources, prepend=0) != 0)
    )

    doc_indices = bounds_to_segment_ids(words.bounds)[order]
    is_doc_start, is_group_start = (
        np.diff(ids, prepend=-1) != 0 for ids in (doc_indices, group_ids[doc_indices])
    )
    is_doc_start[run_bounds[:-1]] = is_group_start[run_bounds[:-1]] = True
    group_starts = np.flatnonzero(is_group_start)
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_indices[group_starts])
                for name in _GROUP_COLUMNS
            },
            "term": words.values.take(order[group_starts]).cast(pa.string()),
            "count": np.diff(group_starts, append=len(order)),
            "n_documents": np.add.reduceat(is_doc_start, group_starts, dtype=np.int64),
        }
    )


def _probability_sql(count: str, total: str) -> str:
    """Build the SQL expression for p, using decimals to avoid 64-bit overflow for counts above about nine billion."""
    numerator = f"({count} + {SMOOTHING})"
    denominator = f"({total} + {SMOOTHING} * n_kept)"
    return f"""1 + CASE WHEN n_kept = 0 THEN 0 WHEN {numerator} < {2**63 // SCALE} THEN {SCALE}L * {numerator} DIV {denominator}
        ELSE {SCALE} * cast({numerator} AS decimal(20, 0)) DIV {denominator} END"""


def _compute_group_stats(
    docs: DataFrame, vocab_counts: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute each group's ``total`` and its language's ``lang_total``, vocabulary size (``n_kept``) and tile grid."""
    zero_counts = _select_as_non_null_strings(docs, *_GROUP_COLUMNS).withColumn(
        "count", F.lit(0)
    )
    totals = (
        vocab_counts.select(*_GROUP_COLUMNS, "count")
        .union(zero_counts)
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"))
    )
    lang_stats = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    vocab_sizes = vocab_counts.groupBy("lang").agg(
        F.count_distinct("term").alias("n_kept")
    )
    n_cells_sql = f"n_kept * least(n_sources, {2 * config.block_sources})"
    grid = {
        "n_blocks": F.expr(f"ceil(n_sources / {config.block_sources})"),
        "n_buckets": F.expr(f"greatest(1, ceil({n_cells_sql} / {config.tile_cells}))"),
    }
    return (
        totals.join(lang_stats, "lang")
        .join(vocab_sizes, "lang", "left")
        .fillna(0, "n_kept")
        .withColumns(grid)
    )


def _compute_pairwise_divergence(probs: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the divergence of every source pair in a language, without generating a row per pair and term.

    Each tile covers two blocks of sources and one bucket of terms. Besides the observed probabilities, it receives one
    null-term row per source with that source's default probability for unseen terms.
    """
    common_columns = [*_GROUP_COLUMNS, "n_kept", "n_blocks"]
    observed = probs.selectExpr(
        *common_columns, "term", "p", "pmod(xxhash64(term), n_buckets) AS bucket"
    )
    defaults = groups.selectExpr(
        *common_columns,
        "null",
        _probability_sql("0", "total"),
        "explode(sequence(0, n_buckets - 1))",
    )
    block_exprs = [
        "pmod(xxhash64(source), n_blocks) AS block",
        "explode(sequence(0, n_blocks - 1)) AS other",
    ]
    tile_keys = ["least(block, other) AS low", "greatest(block, other) AS high"]
    tiled = (
        observed.union(defaults)
        .selectExpr("*", *block_exprs)
        .selectExpr("*", *tile_keys)
        .drop("n_blocks", "other")
    )
    tiles = tiled.groupBy("lang", "low", "high", "bucket")
    partial_sums = tiles.applyInArrow(
        _compute_tile_divergence, "lang string, source string, item string, value long"
    )
    return partial_sums.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_tile_divergence(tile: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise divergences.

    Bucket 0 adds a baseline that treats every term as unseen in both sources. Each bucket corrects it for its own terms.
    """
    defaults = tile.filter(tile["term"].is_null())
    observed = tile.filter(tile["term"].is_valid()).combine_chunks()
    metadata = defaults.slice(0, 1).to_pylist()[0]
    sources = defaults["source"]
    default_probs = defaults["p"].to_numpy()
    term_ids, vocabulary = dictionary_encode(observed["term"].combine_chunks())
    cells = term_ids, pc.index_in(observed["source"], sources).to_numpy()
    probs = np.tile(default_probs, (len(vocabulary), 1))
    is_observed = np.zeros((len(vocabulary), len(sources)), bool)
    probs[cells], is_observed[cells] = observed["p"].to_numpy(), True

    baseline = _chi_square_terms(default_probs[:, None], default_probs)
    corrections = np.zeros_like(baseline)
    for source in range(len(sources)):
        source_terms = np.flatnonzero(is_observed[:, source])
        deltas = (
            _chi_square_terms(probs[source_terms, source, None], probs[source_terms])
            - baseline[source]
        )
        # Attribute terms observed in both sources to the lower-indexed one to avoid double counting.
        deltas[:, :source][is_observed[source_terms, :source]] = 0
        corrections[source] = deltas.sum(axis=0)
    divergences = (
        corrections
        + corrections.T
        + baseline * (metadata["n_kept"] if metadata["bucket"] == 0 else 0)
    )

    pairing_keys = (
        np.arange(len(sources))
        if metadata["low"] == metadata["high"]
        else defaults["block"].to_numpy()
    )
    left, right = np.nonzero(pairing_keys[:, None] != pairing_keys)
    columns = [
        defaults["lang"].take(left),
        sources.take(left),
        sources.take(right),
        divergences[left, right],
    ]
    return pa.table(columns, ["lang", "source", "item", "value"])
