"""Decode Arrow payloads in a binary column into typed rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from snapdock.functions.types import (
    ColumnDeclarations,
    DeclaredColumn,
    resolve_columns,
    spark_type,
)
from snapdock.operators.payloads import BODY_LOCATION, to_list_array, convert_columns
from snapdock.operators.segments import map_payload_chunks, get_row_positions
from snapdock.sources.conform import arrow_type, conform
from snapdock.sources.connection import SourceError
from snapdock.sources.ipc import VALID_VERDICTS, Payload
from snapdock.sources.render import to_readable_text


def decode_arrow(
    df: DataFrame,
    payload_column: str,
    columns: ColumnDeclarations,
    *,
    strict: bool = True,
    row_number: str | None = None,
    declared: str | None = None,
    misfits: str | None = None,
    segment_bytes: int | None = None,
) -> DataFrame:
    """Decode ``payload_column`` into rows with the other input columns followed by the typed ``columns``.

    Payload columns are matched by exact name. Missing columns are null, and columns of unknown type accept any value
    as a string. Null or empty payloads produce no rows. If a row has a ``body_location``, its payload is read from that
    file, which can be any size: multiple tasks decode it, producing the same rows and row numbers.

    Args:
        strict: Fail on an incomplete or corrupt payload, a type mismatch, an out-of-range value, or a null in a
            required column. If false, invalid payloads produce no rows and invalid values become null.
        row_number: Output column for the row's position within its payload.
        declared: Input column with each payload's own declared schema. Values must then also conform to that schema,
            and columns it does not declare are null.
        misfits: Output column listing the columns whose value failed conversion in that row.
        segment_bytes: Approximate number of bytes of a file decoded per task. Defaults to 16 MB.
    """
    columns = resolve_columns(columns)
    passthrough = [
        field
        for field in df.schema
        if field.name not in (payload_column, declared, BODY_LOCATION)
    ]
    schema = StructType(
        [
            *passthrough,
            *(StructField(target.name, spark_type(target)) for target in columns),
        ]
    )
    if row_number:
        schema.add(row_number, LongType())
    if misfits:
        schema.add(misfits, ArrayType(StringType()))
    passthrough_names = [field.name for field in passthrough]
    output_names = schema.names

    def decode(
        batch: pa.RecordBatch, chunks: list[Payload]
    ) -> Iterator[pa.RecordBatch]:
        schemas = batch.column(declared).to_pylist() if declared else None
        values, failure_masks = zip(
            *(_decode_column(chunks, target, schemas) for target in columns)
        )
        if strict:
            _validate_decoded_columns(chunks, columns, values, failure_masks)
        source_indices, row_numbers = get_row_positions(chunks)
        arrays = [
            *(batch.column(name).take(source_indices) for name in passthrough_names),
            *values,
        ]
        if row_number:
            arrays.append(row_numbers)
        if misfits:
            failed = np.column_stack(
                [mask.to_numpy(zero_copy_only=False) for mask in failure_masks]
            )
            arrays.append(
                to_list_array(
                    failed.sum(axis=1),
                    pa.array([c.name for c in columns]).take(failed.nonzero()[1]),
                )
            )
        yield pa.record_batch(arrays, names=output_names)

    return map_payload_chunks(
        df,
        decode,
        schema,
        payload_column,
        sound_only=not strict,
        segment_bytes=segment_bytes,
    )


def _decode_column(
    payloads: list[Payload], target: DeclaredColumn, schemas: list[list[dict]] | None
) -> list[pa.Array]:
    """Decode one column across all payloads, returning its values and a mask of failed conversions."""

    def convert(values: pa.Array, declared_type: str | None) -> pa.StructArray:
        if declared_type is None:
            values = decoded = pa.nulls(len(values), arrow_type(target.type))
        elif target.is_fallback:
            decoded = to_readable_text(values)
        else:
            decoded = conform(conform(values, declared_type), target.type)
        return pa.StructArray.from_arrays(
            [decoded, pc.and_(values.is_valid(), decoded.is_null())], ["value", "lost"]
        )

    if schemas is None:
        types = [target.type] * len(payloads)
    else:
        types = [
            next((c["type"] for c in schema if c["name"] == target.name), None)
            for schema in schemas
        ]
    column_specs = (
        (payload, target.name, declared_type)
        for payload, declared_type in zip(payloads, types)
    )
    return pa.concat_arrays(convert_columns(column_specs, convert)).flatten()


def _validate_decoded_columns(
    payloads: list[Payload],
    columns: list[DeclaredColumn],
    values: Iterable[pa.Array],
    failure_masks: Iterable[pa.Array],
) -> None:
    for payload in payloads:
        if payload.verdict not in VALID_VERDICTS:
            raise SourceError(f"a payload is {payload.verdict}")
    for target, decoded, failed in zip(columns, values, failure_masks):
        if failed.true_count:
            raise SourceError(
                f"column {target.name!r} has values that are no {target.type}"
            )
        if decoded.null_count and not target.nullable:
            raise SourceError(
                f"column {target.name!r} is required, but is missing or has nulls"
            )
