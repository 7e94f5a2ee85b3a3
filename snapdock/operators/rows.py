"""Serialize payload rows and values of any schema to strings that Spark can group and compare.

Payloads are processed in chunks of bounded size, so a large payload is never materialized as a single value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from snapdock.operators.payloads import (
    Measure,
    to_list_array,
    body_columns,
    convert_columns,
    iter_chunk_groups,
)
from snapdock.operators.segments import map_payload_chunks, get_row_positions
from snapdock.sources.conform import payload_type
from snapdock.sources.ipc import VALID_VERDICTS, Payload
from snapdock.sources.render import comparable_text, to_canonical_text, to_readable_text


def _concat_strings(arrays: Sequence[pa.Array]) -> pa.Array:
    return pa.concat_arrays(arrays) if arrays else pa.array([], pa.string())


def _after(reads: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    return StructType(
        [*(reads.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    )


def _count_values_per_list(
    lists: pa.ListArray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the list index, value and count of each distinct value per list. Every list gets an entry for null."""
    list_indices = np.append(pc.list_parent_indices(lists), np.arange(len(lists)))
    data = {
        "list": list_indices,
        "text": _concat_strings([lists.flatten(), pa.nulls(len(lists), pa.string())]),
    }
    counts = (
        pa.table(data)
        .group_by(["list", "text"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    n_added_nulls = counts["text"].is_null().to_numpy()
    return (
        counts["list"].to_numpy(),
        counts["text"].combine_chunks(),
        counts["count_all"].to_numpy() - n_added_nulls,
    )


def row_texts(name: str, columns: str | None = None, is_key: bool = False) -> Measure:
    """Build a measure that serializes each payload row so that equivalent rows produce the same string.

    ``columns`` names an input column listing the payload columns to include; the default is all of them, sorted by
    name. With ``is_key``, a row with a null in any of those columns serializes to null.
    """

    def serialize_values(values: pa.Array, _: None) -> pa.Array:
        return (
            comparable_text(values)
            if is_key
            else comparable_text(values).fill_null("null")
        )

    def compute(batch: pa.RecordBatch, payloads: list[Payload]) -> pa.Array:
        selected = (
            batch.column(columns).to_pylist()
            if columns
            else [sorted(payload.names) for payload in payloads]
        )
        column_specs = (
            (payload, column, None)
            for payload, names in zip(payloads, selected)
            for column in names
        )
        serialized_columns = iter(convert_columns(column_specs, serialize_values))
        separator = pa.scalar(",")
        serialized_rows = []
        for payload, names in zip(payloads, selected):
            payload_columns = list(islice(serialized_columns, len(names))) or [
                pa.repeat("", payload.length)
            ]
            serialized_rows.append(
                pc.binary_join_element_wise(*payload_columns, separator)
            )
        return to_list_array(
            map(len, serialized_rows), _concat_strings(serialized_rows)
        )

    return Measure(name, "array<string>", compute)


def row_values(name: str, columns: str) -> Measure:
    """Build a measure that renders each payload row as an array of human-readable strings.

    ``columns`` names an input column listing the payload columns to include, in output order.
    """

    def compute(batch: pa.RecordBatch, payloads: list[Payload]) -> pa.Array:
        selected = batch.column(columns).to_pylist()
        column_specs = (
            (payload, column, None)
            for payload, names in zip(payloads, selected)
            for column in names
        )
        cells = _concat_strings(
            convert_columns(column_specs, lambda values, _: to_readable_text(values))
        )
        lengths, widths = np.array(
            [[payload.length, len(names)] for payload, names in zip(payloads, selected)]
        ).T
        starts = np.cumsum(lengths * widths) - lengths * widths
        row_major = [
            start + np.arange(n * k).reshape(k, n).T.ravel()
            for start, n, k in zip(starts, lengths, widths)
        ]
        return to_list_array(
            lengths,
            to_list_array(
                widths.repeat(lengths), cells.take(np.concatenate(row_major))
            ),
        )

    return Measure(name, "array<array<string>>", compute)


def content_digests(sketch_size: int = 0) -> Measure:
    """Build the ``content`` measure: an order-independent ``digest`` and a bottom-k ``sketch`` of a payload's rows.

    The digest is the sum of the rows' SHA-256 hashes. The sketch holds the ``sketch_size`` smallest distinct hashes,
    truncated to 64 bits.
    """

    def compute(batch: pa.RecordBatch, payloads: list[Payload]) -> pa.Array:
        sums = np.zeros((len(payloads), 4), np.int64)
        sketches = [np.zeros(0, np.int64)] * len(payloads)
        for payload_indices, chunks in iter_chunk_groups(payloads):
            texts = row_texts("").compute(batch, chunks)
            digests = [
                hashlib.sha256(text).digest()
                for text in texts.flatten().cast(pa.binary()).to_pylist()
            ]
            hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 4)
            for payload_index, chunk_hashes in zip(
                payload_indices, np.split(hashes, texts.offsets.to_numpy()[1:-1])
            ):
                sums[payload_index] += chunk_hashes.sum(axis=0)
                if sketch_size:
                    sketches[payload_index] = np.union1d(
                        sketches[payload_index], chunk_hashes[:, 0]
                    )[:sketch_size]
        fields = pa.array([total.tobytes() for total in sums], pa.binary()), pa.array(
            sketches, pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(fields, ["digest", "sketch"])

    def merge(segments: list[dict]) -> dict:
        digest = sum(
            np.frombuffer(segment["digest"], np.int64) for segment in segments
        ).tobytes()
        return {
            "digest": digest,
            "sketch": sorted({h for segment in segments for h in segment["sketch"]})[
                :sketch_size
            ],
        }

    return Measure(
        "content", "struct<digest: binary, sketch: array<bigint>>", compute, merge
    )


def explode_payload_rows(
    reads: DataFrame, columns: Sequence[str], *measures: Measure
) -> DataFrame:
    """Return one row per payload row, with the read's ``columns``, its ``row_no`` and its element of each measure."""
    schema = _after(reads, columns, "row_no bigint")
    passthrough = list(columns)
    for measure in measures:
        schema.add(measure.name, DataType.fromDDL(measure.ddl).elementType)
    names = schema.names

    def explode_chunks(
        batch: pa.RecordBatch, chunks: list[Payload]
    ) -> Iterator[pa.RecordBatch]:
        chunk_ids, row_numbers = get_row_positions(chunks)
        values = (measure.compute(batch, chunks).flatten() for measure in measures)
        yield pa.record_batch(
            [*batch.select(passthrough).take(chunk_ids).columns, row_numbers, *values],
            names=names,
        )

    return map_payload_chunks(reads, explode_chunks, schema)


def value_counts(
    reads: DataFrame,
    columns: Sequence[str],
    only: str | None = None,
    type_of: Callable[[pa.DataType], str | None] = payload_type,
) -> DataFrame:
    """Count values per payload column, returning the read's ``columns`` plus ``name``, ``type``, ``value`` and ``n``.

    Values are canonical strings. Counts are per chunk, so the same value may appear in several rows. Every column has
    a row for null, even if its count is zero. ``only`` names an input column listing the payload columns to count.
    ``type_of`` maps Arrow types to type names; columns for which it returns None are skipped.
    """
    schema = _after(reads, columns, "name string, type string, value string, n bigint")
    passthrough = list(columns)
    names = schema.names

    def count_values(
        batch: pa.RecordBatch, chunks: list[Payload]
    ) -> Iterator[pa.RecordBatch]:
        selected = list(map(set, batch.column(only).to_pylist())) if only else None
        chunk_columns = [
            (chunk_id, chunk, name, type_name)
            for chunk_id, chunk in enumerate(chunks)
            for name, arrow_type in zip(chunk.names, chunk.types)
            if (selected is None or name in selected[chunk_id])
            and (type_name := type_of(arrow_type))
        ]
        if chunk_columns:
            chunk_ids, source_chunks, column_names, types = map(
                list, zip(*chunk_columns)
            )
            texts = convert_columns(
                zip(source_chunks, column_names, repeat(None)),
                lambda values, _: to_canonical_text(values),
            )
            column_ids, values, counts = _count_values_per_list(
                to_list_array(map(len, texts), _concat_strings(texts))
            )
            metadata = pa.record_batch(
                [
                    *batch.select(passthrough).take(chunk_ids).columns,
                    column_names,
                    types,
                ],
                names[:-2],
            )
            yield pa.record_batch(
                [*metadata.take(column_ids).columns, values, counts], names
            )

    return map_payload_chunks(reads, count_values, schema)


def count_key_violations(
    reads: DataFrame, columns: Sequence[str], key_columns: str = "key_columns"
) -> DataFrame:
    """Count rows and null or duplicate ``key_columns`` values for each valid payload, identified by ``columns``.

    Keys are pre-aggregated per chunk and then summed by Spark. If a payload fits in a single chunk, its unique keys
    are counted locally and are not shuffled.
    """
    schema = _after(reads, columns, "key string, n bigint, n_settled bigint")
    passthrough = list(columns)
    names = schema.names

    def count_keys(
        batch: pa.RecordBatch, chunks: list[Payload]
    ) -> Iterator[pa.RecordBatch]:
        chunk_ids, keys, counts = _count_values_per_list(
            row_texts("", key_columns, is_key=True).compute(batch, chunks)
        )
        is_valid, is_partial = np.array(
            [(c.verdict in VALID_VERDICTS, c.is_part) for c in chunks]
        )[chunk_ids].T
        is_null = keys.is_null().to_numpy(zero_copy_only=False)
        is_known_unique = (counts == 1) & ~is_null & ~is_partial
        n_known_unique = (
            np.bincount(chunk_ids[is_known_unique], minlength=len(chunks))[chunk_ids]
            * is_null
        )
        to_emit = np.flatnonzero(is_valid & ~is_known_unique)
        read_columns = batch.select(passthrough).take(chunk_ids[to_emit]).columns
        yield pa.record_batch(
            [
                *read_columns,
                keys.take(to_emit),
                counts[to_emit],
                n_known_unique[to_emit],
            ],
            names,
        )

    chunk_counts = map_payload_chunks(
        reads.select(*columns, key_columns, *body_columns(reads)), count_keys, schema
    )
    key_counts = chunk_counts.groupBy(*columns, "key").agg(
        F.sum("n").alias("n"), F.sum("n_settled").alias("n_settled")
    )
    return key_counts.groupBy(*columns).agg(
        F.expr("sum(n + n_settled) AS n_rows"),
        F.expr("sum(if(key IS NULL, n, 0)) AS n_null_key_rows"),
        F.expr("count_if(key IS NOT NULL AND n > 1) AS n_duplicate_keys"),
        F.expr("sum(if(key IS NOT NULL AND n > 1, n, 0)) AS n_duplicate_rows"),
    )
