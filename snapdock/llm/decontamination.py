"""Benchmark decontamination: find and remove passages of training documents that overlap with test items.

Each task builds an FM-index per document shard and queries it with blocks of benchmark items, whose n-gram windows
are cached per task. Documents are never shuffled, and neither dataset has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.llm.fm_index import FMIndex
from snapdock.llm.texts import (
    NON_ALPHANUMERIC_BYTES,
    SHARD_BYTES,
    TokenizedTexts,
    dictionary_encode,
    lengths_to_bounds,
    bounds_to_segment_ids,
    ranges,
    make_text_udf,
    to_utf8_buffers,
)
from snapdock.storage import Folder, create_scratch_folder

CONTAMINATION_SCHEMA = "struct<n_words: long, n_hit: long, item_ids: array<string>, spans: array<struct<start: long, end: long>>>"


@dataclass(frozen=True)
class OverlapConfig:
    """N-gram overlap settings. A *window* is ``window_words`` consecutive words of an item, or an entire shorter item.

    A document is contaminated if window matches cover at least ``1 / one_in`` of its words. Documents are indexed
    ``shard_bytes`` at a time and searched for ``block_items`` items at a time. Each task caches the windows for the
    first ``held_words`` words of the benchmark and rereads the rest for every shard.
    """

    window_words: int = 13
    one_in: int = 20
    shard_bytes: int = SHARD_BYTES
    block_items: int = 2_000
    held_words: int = 2_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Annotate ``docs`` with the overlap between each full ``text`` and ``benchmark`` (``item_id``, ``text``).

    Adds or overwrites ``n_words``, ``n_hit`` (words covered by a match), ``item_ids`` (distinct matching items, sorted
    as strings), ``spans`` (merged matches as zero-based, end-exclusive character offsets) and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A null text has no words,
    and an item without words has no windows. An item with a null id still matches but is omitted from ``item_ids``.
    Rows are evaluated independently, so duplicates get the same result and empty input gives empty output. A text
    larger than a shard is indexed in full, using about twenty times its size in memory.
    """
    items_folder = create_scratch_folder(docs.sparkSession) / "items"
    benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).write.parquet(items_folder.location)
    blocks = BenchmarkBlocks(items_folder, config)
    search_udf = make_text_udf(
        lambda texts: _search_shard(texts, blocks),
        CONTAMINATION_SCHEMA,
        config.shard_bytes,
    )
    annotated = docs.withColumn("contaminated", search_udf(F.col("text")))
    result = F.col("contaminated")
    return annotated.withColumns(
        {
            "n_words": result.n_words,
            "n_hit": result.n_hit,
            "item_ids": F.sort_array(result.item_ids),
            "spans": result.spans,
            "contaminated": (result.n_hit > 0)
            & (config.one_in * result.n_hit >= result.n_words),
        }
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` reported by ``find_contamination`` from ``text``. A null text stays null."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(clean_segments, ""))


class BenchmarkWindows(NamedTuple):
    """A dictionary-encoded item block (``numbers``, ``vocabulary``) with each window's item index, start and length."""

    item_ids: list[str | None]
    numbers: np.ndarray
    vocabulary: pa.Array
    item_of: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch, window_words: int) -> BenchmarkWindows:
        words = TokenizedTexts.of(items["text"], NON_ALPHANUMERIC_BYTES)
        n_words = np.diff(words.bounds)
        n_windows = np.where(n_words > 0, np.maximum(n_words - window_words + 1, 1), 0)
        item_indices = bounds_to_segment_ids(lengths_to_bounds(n_windows))
        starts = ranges(words.bounds[:-1], n_windows)
        lengths = np.minimum(n_words, window_words)[item_indices]
        return cls(
            items["item_id"].to_pylist(),
            *dictionary_encode(words.values),
            item_indices,
            starts,
            lengths,
        )


class BenchmarkBlocks:
    """Blocks of windows for the benchmark items in a folder, iterated once per shard. Each task has its own copy."""

    def __init__(self, items_folder: Folder, config: OverlapConfig):
        self._items, self._overlap = items_folder, config
        self._files = sorted(
            name for name in items_folder.sizes() if name.endswith(".parquet")
        )
        self._held: list[BenchmarkWindows] = []
        self._room = config.held_words
        self._holds_all = False

    def __iter__(self) -> Iterator[BenchmarkWindows]:
        yield from self._held
        if self._holds_all:
            return
        for items in islice(self._read(), len(self._held), None):
            block = BenchmarkWindows.of(items, self._overlap.window_words)
            self._room -= len(block.numbers) + len(items)
            if self._room >= 0:
                self._held.append(block)
            yield block
        self._holds_all = self._room >= 0

    def _read(self) -> Iterator[pa.RecordBatch]:
        for name in self._files:
            with self._items.open(name) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    self._overlap.block_items, use_threads=False
                )


def _search_shard(texts: pa.Array, blocks: BenchmarkBlocks) -> pa.StructArray:
    words = TokenizedTexts.of(texts, NON_ALPHANUMERIC_BYTES)
    word_ids, vocabulary = dictionary_encode(words.values)
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    index = FMIndex(
        np.insert(word_ids, words.bounds[1:], len(vocabulary) + np.arange(len(texts)))
    )
    text_starts = words.bounds + np.arange(len(words.bounds))

    coverage_deltas = np.zeros(len(word_ids) + 1, np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for block in blocks:
        for matched_item_ids, length, positions in _find_window_matches(
            index, vocabulary, block
        ):
            text_indices = np.searchsorted(text_starts, positions, "right") - 1
            coverage_deltas[positions - text_indices] += 1
            coverage_deltas[positions - text_indices + length] -= 1
            for text_index in set(text_indices.tolist()):
                item_ids[text_index].update(matched_item_ids)

    hits = np.flatnonzero(np.cumsum(coverage_deltas))
    columns = {
        "n_words": np.diff(words.bounds),
        "n_hit": np.diff(np.searchsorted(hits, words.bounds)),
        "item_ids": pa.array(
            [list(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "spans": _build_match_spans(texts, words, hits),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_window_matches(
    index: FMIndex, vocabulary: pa.Array, block: BenchmarkWindows
) -> Iterator[tuple[set, int, np.ndarray]]:
    """Yield the item ids, length and start positions in the index for each distinct matching window."""
    symbols = (
        pc.index_in(block.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[block.numbers]
    )
    first_rows, counts = index.search(symbols, block.starts, block.lengths)

    matched = np.flatnonzero(counts)
    items_by_ngram = {}
    for item_index, *ngram_key in zip(
        *(
            arr[matched].tolist()
            for arr in (block.item_of, first_rows, counts, block.lengths)
        )
    ):
        items_by_ngram.setdefault(tuple(ngram_key), set()).add(
            block.item_ids[item_index]
        )
    # Distinct n-grams of equal length occupy disjoint index rows, so each word is located at most once per length.
    first_rows, counts, lengths = (
        np.array(list(items_by_ngram), np.int64).reshape(-1, 3).T
    )
    positions = np.split(index.locate(ranges(first_rows, counts)), np.cumsum(counts))
    yield from zip(items_by_ngram.values(), lengths, positions)


def _build_match_spans(
    texts: pa.Array, words: TokenizedTexts, hits: np.ndarray
) -> pa.ListArray:
    """Merge consecutive matched words into character spans for each text."""
    text_indices = np.searchsorted(words.bounds, hits, "right") - 1
    is_start = np.ones(len(hits) + 1, bool)
    is_start[1:-1] = (np.diff(hits) > 1) | (np.diff(text_indices) > 0)
    data, text_bounds = to_utf8_buffers(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_indices = text_indices[is_start[:-1]]
    byte_offsets = np.stack(
        [
            text_bounds[text_indices],
            words.starts[hits[is_start[:-1]]],
            words.ends[hits[is_start[1:]]],
        ]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    spans = pa.record_batch(
        {"start": starts - text_starts, "end": ends - text_starts}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32), spans
    )
