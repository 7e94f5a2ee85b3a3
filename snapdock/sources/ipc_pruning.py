"""Column pruning for Arrow stream files: fetch only the bytes of the projected columns.

A record batch header lists its buffers in column order. A decoder given a projection never accesses the buffers of
the other columns, so they do not need to be fetched from storage.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa

from snapdock.sources.ipc import DECODING_ERRORS, ArrowStream, get_projected_indices
from snapdock.sources.ipc_index import (
    GapFinder,
    Segment,
    SegmentFile,
    whole_file_segment,
)
from snapdock.sources.ipc_messages import RECORD_BATCH, Message, schema_of

# Reading through a smaller gap is cheaper than issuing another storage request.
MIN_GAP_BYTES = 1 << 16

# Passing a batch to Spark keeps several copies in memory, so large batches are read in slices of about this size.
READ_SLICE_BYTES = 4 << 20

# The buffer count of these types depends on the batch or on the format version.
_UNPRUNABLE_TYPES = (
    pa.types.is_union,
    pa.types.is_run_end_encoded,
    pa.types.is_string_view,
    pa.types.is_binary_view,
)


def open_pruned_stream(
    file: pa.NativeFile, columns: Collection[str], segment: Segment | None = None
) -> ArrowStream:
    """Open a file or segment, reading only ``columns``. Data that cannot be pruned by column is read in full."""
    gap_finder = _build_gap_finder(file, columns)
    return ArrowStream(
        SegmentFile(
            file,
            segment or whole_file_segment(file),
            gap_finder,
            columns,
            READ_SLICE_BYTES,
        ),
        columns,
    )


def _build_gap_finder(
    file: pa.NativeFile, columns: Collection[str]
) -> GapFinder | None:
    try:
        schema = schema_of(file)
        column_mask = np.isin(
            np.arange(len(schema)), get_projected_indices(schema, columns)
        )
        if column_mask.all():
            return None
        buffer_mask = column_mask.repeat(
            [_count_buffers(field.type) for field in schema]
        )
    except DECODING_ERRORS:
        return None

    def find_gaps(message: Message) -> Iterator[tuple[int, int]]:
        if message.kind == RECORD_BATCH and len(buffers := message.buffers()) == len(
            buffer_mask
        ):
            yield from _iter_unused_ranges(message, buffers[buffer_mask].tolist())

    return find_gaps


def _count_buffers(arrow_type: pa.DataType) -> int:
    if isinstance(arrow_type, pa.BaseExtensionType):
        return _count_buffers(arrow_type.storage_type)
    if any(is_type(arrow_type) for is_type in _UNPRUNABLE_TYPES):
        raise ValueError(f"the schema does not say how many buffers {arrow_type} has")
    n_own_buffers = 0 if pa.types.is_null(arrow_type) else arrow_type.num_buffers
    return n_own_buffers + sum(
        _count_buffers(arrow_type.field(i).type) for i in range(arrow_type.num_fields)
    )


def _iter_unused_ranges(
    batch: Message, required_buffers: list[list[int]]
) -> Iterator[tuple[int, int]]:
    """Yield the byte ranges of a batch body that contain no required buffer and span at least ``MIN_GAP_BYTES``."""
    spans = sorted(
        (batch.body_start + offset, length)
        for offset, length in required_buffers
        if length > 0
    )
    position = batch.body_start
    for start, length in [*spans, (batch.stop, 0)]:
        if (gap_stop := min(start, batch.stop)) - position >= MIN_GAP_BYTES:
            yield position, gap_stop
        position = max(position, start + length)
