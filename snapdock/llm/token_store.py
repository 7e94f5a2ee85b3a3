"""Store token ids in Parquet list columns, with a layout optimized for selective reads and column pruning.

A store is a folder of shards in ascending ``doc_id`` order, with one row per document:

=========== ===================================================================================
doc_id      delta-encoded and declared as the sort column
shard       shard index
offset      the document's token offset within its shard, delta-encoded
n_tokens    the document's token count
token_ids   list of ints, dictionary-encoded by default or optionally delta-encoded
=========== ===================================================================================

Row groups are sized by token count and every column has a page index, so a filter on ``doc_id`` skips files,
row groups and pages. ``_manifest.json`` is written last and lists each shard with its global token offset.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.llm.texts import shards
from snapdock.llm.tokens import Encoder, broadcast_encoder
from snapdock.storage import (
    Folder,
    releasing_shuffles,
    resolve_folder,
    generate_unique_name,
)

MANIFEST = "_manifest.json"

_ROW_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
_TOKEN_COLUMN = "token_ids.list.element"
_SHARD_SUMMARY_SCHEMA = "shard int, file string, n_documents long, n_tokens long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout options. Set ``encoding`` to ``dictionary`` for natural text or ``delta`` for runs of nearby ids.

    A row group ends with the document that brings its token count to at least ``row_group_tokens``. A page holds at
    most ``page_documents`` documents and approximately ``page_bytes`` bytes.
    """

    encoding: str = "dictionary"
    row_group_tokens: int = 4_000_000
    page_documents: int = 256
    page_bytes: int = 256 << 10

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def writer(self, file: pa.NativeFile, schema: pa.Schema) -> pq.ParquetWriter:
        dictionary_columns = [_TOKEN_COLUMN] if self.encoding == "dictionary" else []
        delta_columns = {
            "doc_id",
            "shard",
            "offset",
            "n_tokens",
            _TOKEN_COLUMN,
        }.difference(dictionary_columns)
        return pq.ParquetWriter(
            file,
            schema,
            compression="zstd",
            use_dictionary=dictionary_columns,
            column_encoding=dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
            data_page_size=self.page_bytes,
            max_rows_per_page=self.page_documents,
            write_page_index=True,
            write_page_checksum=True,
            sorting_columns=[pq.SortingColumn(0, nulls_first=True)],
        )


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each row's ``text`` without truncation, append ``end_id``, and write a token store to ``location``.

    Null text is treated as empty and produces only ``end_id``. Rows with duplicate ``doc_id`` values are all written,
    ordered by text hash, and null ids sort first. Other columns are ignored. Empty input produces no shards.

    Sorting happens before tokenization because texts are smaller than their token ids. Each task attempt writes its
    own file, and only files from successful attempts are listed in the manifest. Any existing manifest is overwritten.
    """
    spark = docs.sparkSession
    folder = resolve_folder(spark, location).make()
    get_encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    sorted_df = texts_df.orderBy("doc_id", F.xxhash64("text"))
    summaries_df = sorted_df.mapInArrow(
        lambda batches: _write_shard(batches, folder, get_encoder, layout),
        _SHARD_SUMMARY_SCHEMA,
    )
    with releasing_shuffles(spark):
        shard_summaries = [
            summary.asDict() for summary in sorted(summaries_df.collect())
        ]
    start_offsets = itertools.accumulate(
        (shard["n_tokens"] for shard in shard_summaries), initial=0
    )
    manifest_entries = [
        {**shard, "start": start}
        for shard, start in zip(shard_summaries, start_offsets)
    ]
    folder.write_json(
        MANIFEST,
        {"end_id": end_id, "encoding": layout.encoding, "shards": manifest_entries},
    )


def read_token_store(spark: SparkSession, location: str) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the page index, and ``token_ids`` is only read if the query uses it.
    """
    folder = resolve_folder(spark, location)
    manifest_entries = json.loads(folder.read_bytes(MANIFEST))["shards"]
    if not manifest_entries:
        return spark.createDataFrame(
            [], "doc_id long, start long, n_tokens long, token_ids array<int>"
        )
    tokens_df = spark.read.schema(_ROW_SCHEMA).parquet(
        *((folder / shard["file"]).location for shard in manifest_entries)
    )
    offsets_df = spark.createDataFrame(
        pa.Table.from_pylist(manifest_entries).select(["shard", "start"])
    )
    return tokens_df.join(offsets_df, "shard").selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "token_ids"
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    folder: Folder,
    get_encoder: Callable[[], Encoder],
    layout: StorageLayout,
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    row_groups = _row_groups(
        _encode_batches(batches, get_encoder, shard), layout.row_group_tokens
    )
    if (first_group := next(row_groups, None)) is None:
        return
    file_name = f"shard-{shard:06}-{generate_unique_name()}.parquet"
    n_documents = 0
    n_tokens = 0
    with folder.create(file_name) as file, layout.writer(
        file, first_group.schema
    ) as writer:
        for row_group in itertools.chain([first_group], row_groups):
            writer.write_table(row_group, row_group_size=len(row_group))
            n_documents += len(row_group)
            n_tokens += int(row_group["n_tokens"].to_numpy().sum())
    summary = {"shard": pa.array([shard], pa.int32()), "file": [file_name]}
    yield pa.record_batch(
        {**summary, "n_documents": [n_documents], "n_tokens": [n_tokens]}
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], get_encoder: Callable[[], Encoder], shard: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        for row_slice in shards(batch["text"]):
            ids, bounds = get_encoder().encode(batch["text"][row_slice])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": pa.repeat(pa.scalar(shard, pa.int32()), len(bounds) - 1),
                    "offset": offset + bounds[:-1],
                    "n_tokens": bounds[1:] - bounds[:-1],
                    "token_ids": pa.ListArray.from_arrays(
                        bounds.astype("int32"), ids.view("int32")
                    ),
                }
            )
            offset += len(ids)


def _row_groups(
    encoded: Iterable[pa.RecordBatch], row_group_tokens: int
) -> Iterator[pa.Table]:
    buffer, group_start = [], 0
    for batch in encoded:
        end_offsets = batch["offset"].to_numpy() + batch["n_tokens"].to_numpy()
        while (
            last_row := int(end_offsets.searchsorted(group_start + row_group_tokens))
        ) < len(batch):
            yield pa.Table.from_batches([*buffer, batch[: last_row + 1]])
            buffer = []
            group_start = end_offsets[last_row]
            batch = batch[last_row + 1 :]
            end_offsets = end_offsets[last_row + 1 :]
        if len(batch):
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
