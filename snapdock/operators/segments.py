"""Split large payloads into segments for parallel processing.

A file-backed body is indexed and split into segments, each of which can be decoded as an independent payload. Only the
segments' byte ranges, and later their results, are shuffled. Inline bodies are small and are processed in the task
that scans them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type

from snapdock.operators.batches import rename_by_position, map_batches
from snapdock.operators.joins import prevent_broadcast
from snapdock.operators.payloads import (
    BODY_ID,
    BODY_LOCATION,
    SEGMENT,
    SEGMENT_FINDINGS,
    Measure,
    decoded_batches,
    measure_payloads,
    iter_chunk_groups,
    stored_payload,
)
from snapdock.sources.ipc import VALID_VERDICTS, WHOLE, Payload
from snapdock.sources.ipc_index import segments
from snapdock.storage import materialize, open_file

SEGMENT_BYTES = 16 << 20
TASK_BYTES = 64 << 20
MAX_TASKS = 20_000

# Past this limit, segments grow in size instead of number, which bounds the results collected per body.
MAX_SEGMENTS = 4096

_LONGS = pa.list_(pa.int64())
_SEGMENT_TYPE = pa.struct(
    {
        "ranges": pa.list_(_LONGS),
        "first_row": pa.int64(),
        "is_last": pa.bool_(),
        "batch_slice": _LONGS,
    }
)

# Called with a batch holding the input row of each payload chunk, and the chunks themselves.
ChunkFunction = Callable[[pa.RecordBatch, list[Payload]], Iterable[pa.RecordBatch]]


def split_bodies(
    reads: DataFrame, sound_only: bool = True, segment_bytes: int | None = None
) -> DataFrame:
    """Expand each file-backed read into one row per segment and repartition those rows across the cluster.

    With ``sound_only``, all segments are validated first, and a body with any invalid segment is dropped entirely.
    """
    if not _has_body_files(reads):
        return reads
    index_df = _build_segment_index(
        reads.where(F.col(BODY_LOCATION).isNotNull()), segment_bytes or SEGMENT_BYTES
    )
    n_tasks = _estimate_task_count(index_df)
    if sound_only:
        index_df = _filter_valid_bodies(index_df.repartition(n_tasks))
    inline = reads.where(F.col(BODY_LOCATION).isNull()).select(
        "*", F.lit(None).alias(SEGMENT)
    )
    return inline.union(index_df.repartition(n_tasks))


def measure_reads(
    reads: DataFrame,
    *measures: Measure,
    keep_body: bool = False,
    choose: Callable[[DataFrame], DataFrame] = lambda reads: reads,
) -> DataFrame:
    """Run :func:`measure_payloads` on ``choose(reads)``, distributing each file-backed body across tasks.

    Segments are validated and mergeable measures are computed in a single parallel pass. The remaining measures then
    run on the validated body and read only the data they need.
    """
    if not _has_body_files(reads):
        return measure_payloads(choose(reads), *measures, keep_body=keep_body)
    is_inline = F.col(BODY_LOCATION).isNull()
    inline = measure_payloads(
        choose(reads.where(is_inline)), *measures, keep_body=keep_body
    )
    bodies = choose(reads.where(~is_inline)).withColumn(
        BODY_ID, F.monotonically_increasing_id()
    )
    index_df = _build_segment_index(bodies, SEGMENT_BYTES)
    mergeable = [measure for measure in measures if measure.merge]
    n_tasks = _estimate_task_count(index_df)

    segment_result = F.struct(
        "verdict", "n_batches", "n_rows", *(measure.name for measure in mergeable)
    )
    measured = measure_payloads(index_df.repartition(n_tasks), *mergeable).repartition(
        n_tasks, BODY_ID
    )
    results_by_body = measured.groupBy(BODY_ID).agg(
        F.collect_list(segment_result).alias(SEGMENT_FINDINGS)
    )
    validated = (
        index_df.where(f"{SEGMENT}.is_last")
        .drop(SEGMENT)
        .join(prevent_broadcast(results_by_body), BODY_ID)
    )
    merged = measure_payloads(
        validated.drop(BODY_ID),
        *map(_merge_segment_measure, measures),
        keep_body=keep_body,
    )
    return inline.union(merged.drop(SEGMENT_FINDINGS))


def map_payload_chunks(
    reads: DataFrame,
    func: ChunkFunction,
    schema: StructType,
    column: str = "body",
    sound_only: bool = True,
    segment_bytes: int | None = None,
) -> DataFrame:
    """Apply ``func`` to all payloads in bounded groups of chunks. An invalid payload is passed as an empty chunk."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, payloads in decoded_batches(batches, column):
            # Null out the body to avoid copying it for every chunk. Keeping the column preserves the row count.
            metadata = batch.set_column(
                batch.schema.get_field_index(column), column, pa.nulls(len(batch))
            )
            for payload_indices, chunks in iter_chunk_groups(payloads):
                yield from func(metadata.take(payload_indices), chunks)

    return map_batches(
        split_bodies(reads, sound_only, segment_bytes), process_batches, schema
    )


def get_row_positions(chunks: list[Payload]) -> tuple[np.ndarray, np.ndarray]:
    """For each row of the concatenated chunks, return its chunk index and its row number in the full payload."""
    lengths, first_rows = np.array(
        [(chunk.length, chunk.first_row) for chunk in chunks]
    ).T
    chunk_ids = np.arange(len(chunks)).repeat(lengths)
    return (
        chunk_ids,
        np.arange(len(chunk_ids))
        + (first_rows - lengths.cumsum() + lengths)[chunk_ids],
    )


def _has_body_files(reads: DataFrame) -> bool:
    may_have_files = not reads.isStreaming and BODY_LOCATION in reads.columns
    return (
        may_have_files and not reads.where(F.col(BODY_LOCATION).isNotNull()).isEmpty()
    )


def _merge_segment_measure(measure: Measure) -> Measure:
    """Adapt a mergeable measure to combine its per-segment results.

    The measure is recomputed for an invalid payload, which has no rows even if some of its segments are valid.
    """

    def compute(batch: pa.RecordBatch, payloads: list[Payload]) -> pa.Array:
        segment_results = batch[SEGMENT_FINDINGS]
        values = []
        for row_index, payload in enumerate(payloads):
            if payload.verdict == WHOLE:
                values.append(
                    measure.merge(
                        segment_results[row_index]
                        .values.field(measure.name)
                        .to_pylist()
                    )
                )
            else:
                values += measure.compute(
                    batch.slice(row_index, 1), [payload]
                ).to_pylist()
        return pa.array(
            values, segment_results.type.value_type.field(measure.name).type
        )

    return measure._replace(compute=compute) if measure.merge else measure


def _build_segment_index(reads: DataFrame, segment_bytes: int) -> DataFrame:
    """Build and materialize an index with one row per segment."""

    def index_bodies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, location in enumerate(batch[BODY_LOCATION].to_pylist()):
                with open_file(location) as file:
                    file_segments = segments(
                        file, max(segment_bytes, -(-file.size() // MAX_SEGMENTS))
                    )
                    segment_structs = pa.array(
                        [segment._asdict() for segment in file_segments], _SEGMENT_TYPE
                    )
                yield batch.take([row_index] * len(segment_structs)).append_column(
                    SEGMENT, segment_structs
                )

    schema = StructType(
        [*reads.schema, StructField(SEGMENT, from_arrow_type(_SEGMENT_TYPE))]
    )
    # Parquet writes reject column names that differ only in case, so store the columns under positional names.
    return materialize(
        rename_by_position(map_batches(reads, index_bodies, schema))
    ).toDF(*schema.names)


def _estimate_task_count(index_df: DataFrame) -> int:
    """Estimate the task count from the bytes the index references. Spark would only consider the index's own size."""
    slice_size_expr = f"if({SEGMENT}.batch_slice IS NULL, 0L, {SEGMENT_BYTES}L)"
    size_expr = f"aggregate({SEGMENT}.ranges, {slice_size_expr}, (total, range) -> total + range[1] - range[0])"
    n_segments, n_bytes = index_df.selectExpr(
        "greatest(count(*), 1)", f"coalesce(sum({size_expr}), 0)"
    ).first()
    return min(
        n_segments,
        MAX_TASKS,
        max(
            n_bytes // TASK_BYTES, index_df.sparkSession.sparkContext.defaultParallelism
        ),
    )


def _filter_valid_bodies(index_df: DataFrame) -> DataFrame:
    def validate(locations: pa.Array, segment_structs: pa.Array) -> pa.Array:
        payloads = map(
            stored_payload, locations.to_pylist(), segment_structs.to_pylist()
        )
        return pa.array(
            [payload.verdict in VALID_VERDICTS for payload in payloads], pa.bool_()
        )

    segment_validity = index_df.select(
        "*", F.arrow_udf(validate, "boolean")(BODY_LOCATION, SEGMENT).alias("_is_sound")
    )
    body_validity = segment_validity.withColumn(
        "_is_sound", F.min("_is_sound").over(Window.partitionBy(BODY_LOCATION))
    )
    return body_validity.where("_is_sound").drop("_is_sound")
