"""Snapshots stored as one typed Parquet file each, written and read inside tasks.

A file is only committed once a warehouse table references it, so orphan files from failed tasks are never read. A large
response body is written as a folder with one part file per segment. Each part is named after its segment and created
atomically, so task retries cannot duplicate or corrupt it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from snapdock.functions.types import resolve_column, is_supported_type, to_spark_schema
from snapdock.operators.fetches import with_bodies
from snapdock.operators.payloads import (
    BODY_ID,
    SEGMENT,
    Measure,
    convert_columns,
    iter_chunk_groups,
)
from snapdock.operators.segments import measure_reads
from snapdock.sources.conform import arrow_type, count_nulls, payload_type
from snapdock.sources.ipc import VALID_VERDICTS, Payload
from snapdock.sources.ipc_index import Segment
from snapdock.sources.render import fit
from snapdock.storage import Folder, open_file, generate_unique_name

_COLUMNS_ARROW_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "type": pa.string(), "nullable": pa.bool_()})
)
_COUNTS_TYPE = pa.list_(pa.int64())
_FILE_TYPE = pa.struct(
    {
        "location": pa.string(),
        "columns": _COLUMNS_ARROW_TYPE,
        "null_counts": _COUNTS_TYPE,
        "misfit_counts": _COUNTS_TYPE,
    }
)
_STATS_TYPE = pa.struct({"n_rows": pa.int64(), "null_counts": _COUNTS_TYPE})

COLUMNS_TYPE = from_arrow_type(_COLUMNS_ARROW_TYPE)


def write_files(fetches: DataFrame, reads: DataFrame, folder: Folder) -> DataFrame:
    """Write the payloads of ``fetches`` and return the fetches with each payload's verdict and ``file`` metadata.

    ``fetches`` is a materialized table with ``fetch_id`` and ``columns``.
    """
    return measure_reads(
        reads,
        typed_files(folder / generate_unique_name()),
        choose=partial(with_bodies, fetches),
    )


def typed_files(landing: Folder) -> Measure:
    """Build the ``file`` measure, which writes each valid payload to Parquet and records its ``location``.

    Payloads use their declared ``columns``, falling back to their own schema. Values that fail to cast become null.
    ``misfit_counts`` counts these failures per column, and ``null_counts`` counts all nulls.
    """

    def write_payloads(batch: pa.RecordBatch, payloads: list[Payload]) -> pa.Array:
        declared = batch.column("columns").to_pylist()
        schemas = [
            columns or _infer_payload_columns(payload)
            for columns, payload in zip(declared, payloads)
        ]
        (folder, names), files = _resolve_output_paths(landing, batch), []
        create_file = (
            folder.create_once if SEGMENT in batch.schema.names else folder.create
        )
        for index, chunks in groupby(
            _iter_conformed_chunks(payloads, schemas), lambda item: item[0]
        ):
            if schemas[index] and payloads[index].verdict in VALID_VERDICTS:
                with create_file(names[index]) as file:
                    counts = _write(file, schemas[index], chunks)
                files.append(
                    ((folder / names[index]).location, schemas[index], *counts)
                )
            else:
                files.append((None, schemas[index], [], []))
        return pa.array(files, _FILE_TYPE)

    def merge_part_metadata(parts: list[dict]) -> dict:
        location = parts[0]["location"]
        count_fields = ("null_counts", "misfit_counts")
        totals = {
            name: list(map(sum, zip(*(part[name] for part in parts))))
            for name in count_fields
        }
        return (
            parts[0] | totals | {"location": location and location.rpartition("/")[0]}
        )

    return Measure(
        "file",
        from_arrow_type(_FILE_TYPE).simpleString(),
        write_payloads,
        merge_part_metadata,
    )


def file_schema(file: Row) -> StructType:
    return to_spark_schema(
        resolve_column(column["name"], column["type"]) for column in file["columns"]
    )


def read_file(spark: SparkSession, file: Row) -> DataFrame:
    """Read a snapshot file using the ``location`` and ``columns`` in ``file``."""
    if file["location"] is None:
        return spark.range(0).drop("id")
    return spark.read.schema(file_schema(file)).parquet(file["location"])


def with_file_stats(files: DataFrame) -> DataFrame:
    """Add ``n_rows`` and ``null_counts`` for the file at each ``location`` by fully scanning each of its parts."""

    def list_parts(location: str) -> list[str]:
        if location.endswith(".parquet"):
            return [location]
        return [
            f"{location}/{name}"
            for name in Folder.at(location).sizes()
            if name.endswith(".parquet")
        ]

    def list_parts_batch(locations: pa.Array) -> pa.Array:
        return pa.array(map(list_parts, locations.to_pylist()), pa.list_(pa.string()))

    def compute_stats(file_location: str) -> tuple[int, list[int]]:
        with open_file(file_location) as file, pq.ParquetFile(file) as parquet:
            n_rows, null_counts = 0, np.zeros(len(parquet.schema), np.int64)
            for batch in parquet.iter_batches(use_threads=False):
                n_rows, null_counts = n_rows + len(batch), null_counts + [
                    values.null_count for values in batch.columns
                ]
        return n_rows, null_counts.tolist()

    def compute_stats_batch(locations: pa.Array) -> pa.Array:
        return pa.array(map(compute_stats, locations.to_pylist()), _STATS_TYPE)

    parts = files.withColumn(
        "part", F.explode(F.arrow_udf(list_parts_batch, "array<string>")("location"))
    )
    # The rows are small, but each triggers a full part file scan, so repartition regardless of their size.
    repartitioned = parts.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "part"
    )
    stats = repartitioned.withColumn(
        "part",
        F.arrow_udf(
            compute_stats_batch, from_arrow_type(_STATS_TYPE)
        ).asNondeterministic()("part"),
    )
    merge_sql = "(total, own) -> zip_with(total, own, (a, b) -> coalesce(a, 0) + b)"
    null_counts = f"aggregate(collect_list(part.null_counts), cast(array() AS array<bigint>), {merge_sql}) AS null_counts"
    return stats.groupBy(*files.columns).agg(
        F.sum("part.n_rows").alias("n_rows"), F.expr(null_counts)
    )


def _resolve_output_paths(
    landing: Folder, batch: pa.RecordBatch
) -> tuple[Folder, list[str]]:
    """Create the output folder and return it with a file name for each payload in ``batch``.

    A segment always arrives in a single-row batch, and its file is named after the segment.
    """
    if SEGMENT not in batch.schema.names:
        return (landing / generate_unique_name()).make(), [
            f"{index}.parquet" for index in range(len(batch))
        ]
    (row,) = batch.select([BODY_ID, SEGMENT]).to_pylist()
    return (landing / f"body-{row[BODY_ID]}").make(), [
        f"{Segment.from_row(row[SEGMENT]).name}.parquet"
    ]


def _infer_payload_columns(payload: Payload) -> list[dict]:
    types = {
        name: resolve_column(name, payload_type(dtype)).type
        for name, dtype in zip(payload.names, payload.types)
    }
    return [
        dict(
            name=name,
            type=dtype if is_supported_type(dtype) else "string",
            nullable=True,
        )
        for name, dtype in types.items()
    ]


def _iter_conformed_chunks(
    payloads: list[Payload], schemas: list[list[dict]]
) -> Iterator[tuple[int, Payload, list[pa.Array]]]:
    """Yield ``(payload index, chunk, arrays)`` for each chunk, with the arrays cast to that payload's target schema."""
    for indices, chunks in iter_chunk_groups(payloads):
        casts = (
            (chunk, c["name"], c["type"])
            for index, chunk in zip(indices, chunks)
            for c in schemas[index]
        )
        arrays = iter(convert_columns(casts, fit))
        yield from (
            (index, chunk, [next(arrays) for _ in schemas[index]])
            for index, chunk in zip(indices, chunks)
        )


def _write(
    file: pa.NativeFile, columns: list[dict], chunks: Iterable[tuple]
) -> tuple[list[int], list[int]]:
    """Write the conformed chunks to Parquet and return the null and cast failure counts per column."""
    schema = pa.schema(
        {column["name"]: arrow_type(column["type"]) for column in columns}
    )
    null_counts, source_null_counts = np.zeros((2, len(columns)), np.int64)
    with pq.ParquetWriter(file, schema, store_schema=False) as writer:
        for _, chunk, arrays in chunks:
            writer.write_table(pa.table(arrays, schema=schema))
            null_counts += [array.null_count for array in arrays]
            source_null_counts += [
                count_nulls(chunk.column(column)) for column in schema.names
            ]
    return null_counts.tolist(), (null_counts - source_null_counts).tolist()
