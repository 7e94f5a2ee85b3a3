"""Validate and profile the Arrow payloads in a binary column, producing one output row per payload.

Each payload is decoded in the task that scans it, and only the requested measures are returned. Payloads are often
tiny, so their columns are converted in bulk, with one Arrow call per type instead of one per payload. Large payloads
may be stored in files instead of inline; the results are the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdock.functions.types import INTEGER_TYPES
from snapdock.operators.batches import map_batches
from snapdock.sources.conform import conform, count_nulls, payload_type, plain
from snapdock.sources.ipc import VALID_VERDICTS, Payload, StoredPayload
from snapdock.sources.ipc_index import Segment, SegmentFile, read_segment
from snapdock.storage import open_file

# A task flushes its decoded payloads once it has buffered this many values or bytes.
MAX_PENDING_VALUES = 1_000_000
MAX_PENDING_BYTES = 4 << 20
PIECE_VALUES = 200_000

# A crawl writes each large body to a file and stores the path in this column instead.
BODY_LOCATION = "body_location"

# On a segment row, SEGMENT describes the segment and BODY_ID links it to the other segments of the same file.
# SEGMENT_FINDINGS holds the results of all segments once they are aggregated back to one row per file.
SEGMENT = "_segment"
BODY_ID = "_body_id"
SEGMENT_FINDINGS = "_segment_findings"

# Larger segments, such as the rest of a file after a corrupt header, are streamed batch by batch.
MAX_HELD_BYTES = 64 << 20


class Measure(NamedTuple):
    """A column that :func:`measure_payloads` adds, computed from a batch of input rows and their decoded payloads.

    The optional ``merge`` combines per-segment values into the value for the full payload, so the measure can be
    computed in parallel. It must not depend on segment order.
    """

    name: str
    ddl: str
    compute: Callable[[pa.RecordBatch, list[Payload]], pa.Array]
    merge: Callable[[list], Any] | None = None


def body_columns(reads: DataFrame) -> list[str]:
    return [name for name in ("body", BODY_LOCATION) if name in reads.columns]


def with_body_sizes(reads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and add each read's body size as ``n_bytes``, without decoding the body."""

    def get_file_size(location: str) -> int:
        with open_file(location) as file:
            return file.size()

    def get_file_sizes(locations: pa.Array) -> pa.Array:
        return pa.array(map(get_file_size, locations.to_pylist()), pa.int64())

    is_inline = F.col(BODY_LOCATION).isNull()
    inline = reads.filter(is_inline).select(
        *columns, F.expr("bigint(coalesce(length(body), 0)) AS n_bytes")
    )
    return inline.union(
        reads.filter(~is_inline).select(
            *columns, F.arrow_udf(get_file_sizes, "bigint")(BODY_LOCATION)
        )
    )


def stored_payload(
    location: str, segment: dict | None = None, findings: list[dict] | None = None
) -> Payload:
    """Open a file-backed payload or one of its segments. Pass the ``findings`` of all segments to skip revalidation."""
    if segment is None:
        return StoredPayload(partial(open_file, location), findings)
    return _read_segment_payload(location, Segment.from_row(segment))


def _read_segment_payload(location: str, segment: Segment) -> Payload:
    @contextmanager
    def open_segment() -> Iterator[SegmentFile]:
        with open_file(location) as body_file:
            yield SegmentFile(body_file, segment)

    if sum(stop - start for start, stop in segment.ranges) > MAX_HELD_BYTES:
        payload = StoredPayload(open_segment)
    else:
        with open_file(location) as file:
            payload = Payload(read_segment(file, segment))
    if segment.continues_batch:
        payload.n_batches = 0
    return payload.placed_at(segment.first_row)


def _iter_body_buffers(column: pa.Array) -> Iterator[pa.Buffer | None]:
    """Yield a zero-copy buffer slice per body, or None if it is empty. Extracting the value would copy it twice."""
    bodies = column.cast(pa.large_binary())
    _, offsets, data = bodies.buffers()
    starts = pa.Array.from_buffers(
        pa.int64(), len(bodies), [None, offsets], offset=bodies.offset
    )
    for start, size in zip(starts.to_pylist(), pc.binary_length(bodies).to_pylist()):
        yield data.slice(start, size) if size else None


def decoded_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, list[Payload]]]:
    """Yield input rows with their decoded payloads, in batches small enough to fit in memory."""
    for batch in batches:
        start = 0
        n_values = 0
        n_bytes = 0
        payloads = []
        bodies = _iter_body_buffers(batch[column])
        locations, segments, findings = (
            (
                batch[name].to_pylist()
                if name in batch.schema.names
                else [None] * len(batch)
            )
            for name in (BODY_LOCATION, SEGMENT, SEGMENT_FINDINGS)
        )
        for end, (body, location, segment, body_findings) in enumerate(
            zip(bodies, locations, segments, findings), 1
        ):
            payload = (
                Payload(body)
                if location is None
                else stored_payload(location, segment, body_findings)
            )
            payloads.append(payload)
            n_values += payload.length * len(payload.names)
            n_bytes += payload.held_bytes
            if (
                n_values >= MAX_PENDING_VALUES
                or n_bytes >= MAX_PENDING_BYTES
                or segment
                or end == batch.num_rows
            ):
                yield batch.slice(start, end - start), payloads
                start, n_values, n_bytes, payloads = end, 0, 0, []


def iter_chunk_groups(
    payloads: list[Payload],
) -> Iterator[tuple[list[int], list[Payload]]]:
    """Yield payload chunks in groups of bounded size, along with the index of each chunk's payload."""
    payload_indices, chunks, n_values = [], [], 0
    for payload_index, payload in enumerate(payloads):
        for chunk in payload.pieces(PIECE_VALUES):
            payload_indices.append(payload_index)
            chunks.append(chunk)
            n_values += chunk.length * max(1, len(chunk.names))
            if n_values >= PIECE_VALUES:
                yield payload_indices, chunks
                payload_indices, chunks, n_values = [], [], 0
    if chunks:
        yield payload_indices, chunks


def convert_columns(
    column_specs: Iterable[tuple[Payload, str, Hashable]],
    convert: Callable[[pa.Array, Hashable], pa.Array],
) -> list[pa.Array]:
    """Apply ``convert(values, option)`` to each ``(payload, column name, option)``. Missing columns are all null."""
    columns_by_type, n_columns = defaultdict(list), 0
    for payload, name, option in column_specs:
        column = payload.column(name)
        columns_by_type[column.type, option].append((n_columns, column))
        n_columns += 1
    converted = [None] * n_columns
    for (_, option), group in columns_by_type.items():
        values = convert(plain(*(column for _, column in group)), option)
        offset = 0
        for position, column in group:
            converted[position] = values.slice(offset, len(column))
            offset += len(column)
    return converted


def to_list_array(lengths: Iterable[int], values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]), values)


def _build_column_structs(
    payloads: list[Payload], **extra_fields: pa.Array
) -> pa.ListArray:
    names = pa.array(
        [name for payload in payloads for name in payload.names], pa.string()
    )
    types = pa.array(
        [
            payload_type(arrow_type)
            for payload in payloads
            for arrow_type in payload.types
        ],
        pa.string(),
    )
    columns = pa.StructArray.from_arrays(
        [names, types, *extra_fields.values()], ["name", "type", *extra_fields]
    )
    return to_list_array((len(payload.names) for payload in payloads), columns)


def column_names() -> Measure:
    """Build the ``payload_names`` measure: the column names of each payload."""

    def compute(_: pa.RecordBatch, payloads: list[Payload]) -> pa.Array:
        return pa.array([payload.names for payload in payloads], pa.list_(pa.string()))

    return Measure("payload_names", "array<string>", compute)


def column_summaries() -> Measure:
    """Build the ``payload_columns`` measure: the name, type and null count of each payload column."""

    def get_null_counts(chunk: Payload) -> list[int]:
        return [count_nulls(chunk.column(name)) for name in chunk.names]

    def compute(_: pa.RecordBatch, payloads: list[Payload]) -> pa.Array:
        null_counts = [
            sum(counts)
            for p in payloads
            for counts in zip(*map(get_null_counts, p.pieces(PIECE_VALUES)))
        ]
        return _build_column_structs(
            payloads, n_nulls=pa.array(null_counts, pa.int64())
        )

    def merge(segments: list[list[dict]]) -> list[dict]:
        return [
            summaries[0] | {"n_nulls": sum(s["n_nulls"] for s in summaries)}
            for summaries in zip(*segments)
        ]

    return Measure(
        "payload_columns",
        "array<struct<name: string, type: string, n_nulls: bigint>>",
        compute,
        merge,
    )


def integers_out_of_range(columns: str) -> Measure:
    """Build the ``n_out_of_range`` measure: the number of integers that overflow their declared type in ``columns``."""

    def count_overflows(payload: Payload, field: dict) -> int:
        if field["type"] not in INTEGER_TYPES:
            return 0
        values = plain(payload.column(field["name"]))
        if (
            not pa.types.is_integer(values.type)
            or payload_type(values.type) == field["type"]
        ):
            return 0
        return conform(values, field["type"]).null_count - values.null_count

    def compute(batch: pa.RecordBatch, payloads: list[Payload]) -> pa.Array:
        counts = [
            sum(
                count_overflows(chunk, field)
                for chunk in payload.pieces(PIECE_VALUES)
                for field in schema
            )
            for payload, schema in zip(payloads, batch.column(columns).to_pylist())
        ]
        return pa.array(counts, pa.int64())

    return Measure("n_out_of_range", "bigint", compute, sum)


def rejected_bodies() -> Measure:
    """Build the ``rejected`` measure: the ``body`` or file location of each failed read.

    The value is null for good reads, so their bodies never leave the task.
    """

    def compute(batch: pa.RecordBatch, payloads: list[Payload]) -> pa.Array:
        is_valid = pa.array([payload.verdict in VALID_VERDICTS for payload in payloads])
        is_good = pc.and_(
            is_valid, pc.less(batch.column("http_status"), 400).fill_null(False)
        )
        locations = (
            batch[BODY_LOCATION]
            if BODY_LOCATION in batch.schema.names
            else pa.nulls(len(batch), pa.string())
        )
        bodies = pa.StructArray.from_arrays(
            [batch["body"], locations], ["body", BODY_LOCATION]
        )
        return bodies.take(
            pa.array(
                np.arange(len(is_good)), mask=is_good.to_numpy(zero_copy_only=False)
            )
        )

    return Measure(
        "rejected", f"struct<body: binary, {BODY_LOCATION}: string>", compute
    )


def measure_payloads(
    df: DataFrame, *measures: Measure, keep_body: bool = False
) -> DataFrame:
    """Decode the payload in ``body`` and add its ``verdict``, ``n_batches``, ``n_rows`` and any extra measures.

    Every input column passes through Python, so select the ones you need first.
    """
    passthrough_fields = [
        field for field in df.schema if keep_body or field.name not in body_columns(df)
    ]
    passthrough_columns = [field.name for field in passthrough_fields]
    added_fields = [
        "verdict string",
        "n_batches bigint",
        "n_rows bigint",
        *(f"{m.name} {m.ddl}" for m in measures),
    ]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(", ".join(added_fields))]
    )
    output_columns = schema.names

    def compute_measures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, payloads in decoded_batches(batches, "body"):
            arrays = [
                *batch.select(passthrough_columns).columns,
                pa.array([payload.verdict for payload in payloads], pa.string()),
                pa.array([payload.n_batches for payload in payloads], pa.int64()),
                pa.array([payload.n_rows for payload in payloads], pa.int64()),
                *(measure.compute(batch, payloads) for measure in measures),
            ]
            yield pa.record_batch(arrays, names=output_columns)

    return map_batches(df, compute_measures, schema)


def is_valid_payload() -> Column:
    """Check whether the payload is a complete snapshot. An empty body counts as a snapshot with no rows."""
    return F.col("verdict").isin(*VALID_VERDICTS)
