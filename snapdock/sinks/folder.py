"""Publish DataFrames to a snapshot folder, which the ``snapshot`` data source reads like a remote group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.documents import DEFAULT_INGESTION_TYPE
from snapdock.functions.sql import quoted
from snapdock.functions.types import resolve_column, spark_type, type_name
from snapdock.operators.batches import map_batches
from snapdock.sources.transport import (
    SUCCESS_MARKER,
    PART_BOUNDS_FILE,
    generations,
    table_folder,
)
from snapdock.storage import Folder, resolve_folder, generate_unique_name

DEFAULT_PART_BYTES = 128 << 20


class GroupPublisher:
    """Writes the table listing, schema and metadata documents, and snapshots of one group.

    Rows are coalesced into batches of at least ``batch_bytes``. Larger batches suit wide tables, because a
    column-pruned scan makes one storage request per column and batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        part_bytes: int = DEFAULT_PART_BYTES,
        compression: str | None = "zstd",
        batch_bytes: int = 0,
    ):
        self._root = resolve_folder(spark, location)
        self._part_bytes = part_bytes
        self._compression = compression
        self._batch_bytes = batch_bytes

    @property
    def options(self) -> dict[str, str]:
        """The connection options for reading the group."""
        return {"base_url": quote(self._root.location, safe="/:@")}

    def publish_listing(self, tables: Iterable[str]) -> None:
        entries = [
            {"table": table, "ingestion_type": DEFAULT_INGESTION_TYPE}
            for table in tables
        ]
        self._root.write_json("tables.json", {"tables": entries})

    def publish(
        self,
        table: str,
        df: DataFrame,
        primary_keys: Sequence[str] = (),
        required: Sequence[str] = (),
        types: Mapping[str, str] | None = None,
        cluster_by: str | None = None,
    ) -> int:
        """Publish ``df`` as the table's latest snapshot and return its generation. ``types`` overrides declared types.

        Each generation has its own schema and key, and only becomes visible once its success marker is written as the
        final step. Earlier generations are never modified.

        With ``cluster_by``, rows are sorted by that column, so that a ``range_scan`` on it opens only a few part files.
        """
        declared = {
            field.name: type_name(field.dataType) for field in df.schema
        } | dict(types or {})
        if cluster_by is not None:
            df = _cluster_by_column(df, cluster_by, declared[cluster_by])
        columns = [
            {"name": name, "type": declared[name], "nullable": name not in required}
            for name in declared
        ]
        properties = dict(
            primary_keys=list(primary_keys),
            ingestion_type=DEFAULT_INGESTION_TYPE,
            supports_deletes=False,
        )
        parent = table_folder(self._root, table)
        # Creating the schema document reserves the generation number, so concurrent publishers never share one.
        generation = max(generations(parent), default=0) + 1
        while not (parent / str(generation)).create_json(
            "schema.json", {"table": table, "columns": columns}
        ):
            generation += 1
        folder = parent / str(generation)
        folder.write_json("metadata.json", {"table": table, **properties})
        parts = _write_parts(
            df,
            folder,
            self._part_bytes,
            self._compression,
            self._batch_bytes,
            cluster_by,
        )
        if cluster_by is not None:
            _write_bounds(parts, folder)
        marker = {
            "parts": dict(zip(parts["name"].to_pylist(), parts["size"].to_pylist())),
            "clustered_by": cluster_by,
        }
        folder.write_json(
            SUCCESS_MARKER, marker | {"published_at": datetime.now(UTC).isoformat()}
        )
        return generation


def _cluster_by_column(df: DataFrame, column: str, declared_type: str) -> DataFrame:
    """Range-partition and sort by ``column``. A row hash breaks ties to spread hot values across tasks."""
    if spark_type(resolve_column(column, declared_type)) != df.schema[column].dataType:
        raise ValueError(
            f"column {column!r} is read back as another type, whose order may differ"
        )
    tie_breaker = F.xxhash64(F.to_json(F.struct(*map(quoted, df.columns))))
    return df.repartitionByRange(quoted(column), tie_breaker).sortWithinPartitions(
        quoted(column)
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first in batches:
        yield (
            first
            if first.nbytes >= batch_bytes
            else _fill_batch(first, batches, batch_bytes)
        )


def _fill_batch(
    first: pa.RecordBatch, remaining: Iterator[pa.RecordBatch], batch_bytes: int
) -> pa.RecordBatch:
    """Concatenate batches until they reach ``batch_bytes``, duplicating only one column in memory at a time."""
    columns, n_bytes = [[] for _ in first.schema], 0
    for batch in chain([first], remaining):
        # The columns of an incoming batch share one allocation. Copy them so that they can be freed individually.
        for chunks, values in zip(columns, batch.columns):
            chunks.append(pa.concat_arrays([values]))
        if (n_bytes := n_bytes + batch.nbytes) >= batch_bytes:
            break
    for index in range(len(columns)):
        columns[index] = pa.concat_arrays(columns[index])
        pa.default_memory_pool().release_unused()
    return pa.record_batch(columns, schema=first.schema)


def _write_parts(
    df: DataFrame,
    folder: Folder,
    part_bytes: int,
    compression: str | None,
    batch_bytes: int,
    sorted_by: str | None,
) -> pa.Table:
    """Write Arrow stream files from every task and return metadata only for the task attempts that Spark accepted.

    Each row has the file's ``name`` and ``size``, plus the non-null ``low`` and ``high`` of ``sorted_by`` if it is set.
    """
    schema = "name string, size bigint"
    if sorted_by is not None:
        schema += ", low {0}, high {0}".format(
            df.schema[sorted_by].dataType.simpleString()
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = _coalesce_batches(batches, batch_bytes)
        options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
        for batch in batches:
            name = f"part-{generate_unique_name()}.arrows"
            batch_bounds = []
            with folder.create(name) as file:
                with pa.ipc.new_stream(file, batch.schema, options=options) as writer:
                    while batch is not None:
                        writer.write_batch(batch)
                        if sorted_by is not None:
                            batch_bounds.append(
                                _first_and_last_non_null(batch[sorted_by])
                            )
                        # Release the written batch before buffering the next one.
                        del batch
                        batch = (
                            next(batches, None) if file.tell() < part_bytes else None
                        )
                size = file.tell()
            part = {"name": [name], "size": [size]}
            if batch_bounds:
                bounds = _first_and_last_non_null(pa.concat_arrays(batch_bounds))
                part |= {"low": bounds[:1], "high": bounds[1:]}
            yield pa.record_batch(part)

    return map_batches(df, write_partition, schema).toArrow()


def _write_bounds(parts: pa.Table, folder: Folder) -> None:
    """Write the bounds of each part to a Parquet file without column statistics.

    Arrow's statistics exclude NaN, which Spark treats as the largest value, so they are unsafe for predicate pushdown.
    """
    numbered = parts.append_column("ordinal", pa.array(range(len(parts)), pa.int64()))
    with folder.create(PART_BOUNDS_FILE) as file:
        pq.write_table(numbered, file, write_statistics=False)


def _first_and_last_non_null(values: pa.Array) -> pa.Array:
    """Return the first and last non-null values, or two nulls if there are none."""
    non_null = values.drop_null()
    return (
        non_null.take([0, len(non_null) - 1])
        if len(non_null)
        else pa.nulls(2, values.type)
    )
