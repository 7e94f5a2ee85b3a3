"""Slice a row range out of a large record batch, reading only the bytes of those rows.

A source that stores a table contiguously sends it as a single batch, regardless of size. In an uncompressed batch, a
row's values can be located from its index or from two offsets. Each slice is serialized as a separate batch that uses
the stream's schema and dictionaries, so Arrow decodes and validates it like any other.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from snapdock.sources.ipc import DECODING_ERRORS, get_projected_indices
from snapdock.sources.ipc_messages import ALIGNMENT, Message, iter_messages, schema_of

# Each slice costs one storage request per buffer, so smaller slices are not worth the overhead.
MIN_SLICE_BYTES = 1 << 16

_BITS_PER_CHUNK = 1 << 24
_INT32_OFFSET_TYPES = (
    pa.types.is_string,
    pa.types.is_binary,
    pa.types.is_list,
    pa.types.is_map,
)
_INT64_OFFSET_TYPES = (
    pa.types.is_large_string,
    pa.types.is_large_binary,
    pa.types.is_large_list,
)


class BatchSlice(NamedTuple):
    """Row range ``[first, stop)`` of the batch whose message starts at byte offset ``position``."""

    position: int
    first: int
    stop: int


def plan_slices(
    file: pa.NativeFile, batch: Message, slice_bytes: int
) -> list[BatchSlice]:
    """Split a batch into equal row ranges that average about ``slice_bytes``.

    Returns no slices if the batch is at most twice that size, is compressed, has an inconsistent header, or has union,
    view or run-end encoded columns, whose row ranges do not map to contiguous byte ranges.
    """
    n_slices = min(
        -((batch.body_start - batch.stop) // max(slice_bytes, MIN_SLICE_BYTES)),
        batch.n_rows,
    )
    if n_slices <= 2 or not _can_slice(file, batch):
        return []
    bounds = (batch.n_rows * n // n_slices for n in range(n_slices + 1))
    return [BatchSlice(batch.start, first, stop) for first, stop in pairwise(bounds)]


def plan_read_slices(
    file: pa.NativeFile, batch: Message, slice_bytes: int
) -> list[BatchSlice]:
    """Plan the slices for reading a batch within one task. Wide batches get larger slices to avoid tiny requests."""
    return plan_slices(
        file, batch, max(slice_bytes, MIN_SLICE_BYTES * len(batch.buffers()))
    )


def split_at_boundaries(
    batch_slice: BatchSlice, other_slices: Iterable[BatchSlice]
) -> list[BatchSlice]:
    """Split ``batch_slice`` wherever one of ``other_slices`` from the same batch starts."""
    boundaries = (
        other.first
        for other in other_slices
        if batch_slice.first < other.first < batch_slice.stop
    )
    return [
        BatchSlice(batch_slice.position, first, stop)
        for first, stop in pairwise([batch_slice.first, *boundaries, batch_slice.stop])
    ]


def read_slices(
    file: pa.NativeFile,
    batch: Message,
    slices: Iterable[BatchSlice],
    columns: Collection[str] | None = None,
) -> Iterator[bytes]:
    """Yield each slice as a record batch message. Raises ValueError on corrupt rows.

    If ``columns`` is given, the other columns are not fetched and must not be decoded.
    """
    projection = get_projected_indices(schema := schema_of(file), columns)
    for batch_slice in slices:
        slicer = _BatchSlicer(file, batch, recounts_nulls=batch_slice.first == 0)
        for index, arrow_type in enumerate(schema.types):
            slicer.take(
                arrow_type,
                *(
                    (0, 0)
                    if projection and index not in projection
                    else (batch_slice.first, batch_slice.stop)
                ),
            )
        yield batch.refilled(
            batch_slice.stop - batch_slice.first, slicer.nodes, slicer.buffers
        )


def read_slice(file: pa.NativeFile, batch_slice: BatchSlice) -> bytes:
    """Read a slice as a stream's last batch. If it is corrupt, return a header without a body so that decoding fails."""
    batch = next(iter_messages(file, batch_slice.position))
    try:
        return next(read_slices(file, batch, [batch_slice]))
    except ValueError:
        return file.read_at(batch.body_start - batch.start, batch.start)


def _can_slice(file: pa.NativeFile, batch: Message) -> bool:
    """Check whether a batch can be sliced by taking an empty slice, which does not read the body."""
    slicer, (offsets, lengths) = _BatchSlicer(file, batch), batch.buffers().T
    in_bounds = (
        (offsets >= 0)
        & (lengths >= 0)
        & (lengths <= batch.stop - batch.body_start - offsets)
    )
    try:
        get_projected_indices(schema := schema_of(file), None)
        if batch.is_compressed() or any(
            slicer.take(arrow_type, 0, 0) != batch.n_rows for arrow_type in schema.types
        ):
            return False
    except (*DECODING_ERRORS, IndexError, struct.error):
        return False
    counts_match = (len(slicer.nodes), len(slicer.buffers)) == (
        len(batch.nodes()),
        len(offsets),
    )
    return counts_match and bool(
        in_bounds.all()
        and (offsets % ALIGNMENT == 0).all()
        and batch.nodes().min() >= 0
    )


class _BatchSlicer:
    """Traverses the arrays of a batch in storage order and collects the ``nodes`` and ``buffers`` of a slice.

    No slice sees all of an array's nulls, so one slice sets ``recounts_nulls`` to validate the header's null count
    against the full validity bitmap.
    """

    def __init__(
        self, file: pa.NativeFile, batch: Message, recounts_nulls: bool = False
    ):
        self.nodes: list[tuple[int, int]] = []
        self.buffers: list[bytes] = []
        self._file = file
        self._body_start = batch.body_start
        self._recounts_nulls = recounts_nulls
        self._given_nodes = batch.nodes().tolist()
        self._given_buffers = batch.buffers().tolist()

    def take(self, arrow_type: pa.DataType, first: int, stop: int) -> int:
        """Append values ``[first, stop)`` of the next array, including child values. Return the array's full length."""
        if isinstance(arrow_type, pa.BaseExtensionType):
            return self.take(arrow_type.storage_type, first, stop)
        length, n_nulls = self._given_nodes[len(self.nodes)]
        if not 0 <= first <= stop <= length:
            raise ValueError("the values lie outside their array")
        if pa.types.is_null(arrow_type):
            self.nodes.append((stop - first, stop - first))
        else:
            self._take_validity(length, n_nulls if first < stop else 0, first, stop)
            self._take_values(arrow_type, first, stop)
        return length

    def _take_validity(self, length: int, n_nulls: int, first: int, stop: int) -> None:
        if n_nulls and self._recounts_nulls:
            chunks = (
                pairwise([*range(0, length, _BITS_PER_CHUNK), length])
                if self._has_bits(length)
                else ()
            )
            if (
                sum(np.count_nonzero(self._bits(*chunk)) for chunk in chunks)
                != length - n_nulls
            ):
                raise ValueError("the nulls are not those that the header counts")
        is_valid = self._bits(first, stop if n_nulls else first)
        self.nodes.append((stop - first, len(is_valid) - np.count_nonzero(is_valid)))
        self.buffers.append(np.packbits(is_valid, bitorder="little").tobytes())

    def _take_values(self, arrow_type: pa.DataType, first: int, stop: int) -> None:
        if pa.types.is_boolean(arrow_type):
            self.buffers.append(
                np.packbits(self._bits(first, stop), bitorder="little").tobytes()
            )
        elif pa.types.is_struct(arrow_type):
            for field in arrow_type:
                self.take(field.type, first, stop)
        elif pa.types.is_fixed_size_list(arrow_type):
            self.take(
                arrow_type.value_type,
                first * arrow_type.list_size,
                stop * arrow_type.list_size,
            )
        elif any(is_type(arrow_type) for is_type in _INT32_OFFSET_TYPES):
            self._take_by_offsets(arrow_type, 4, first, stop)
        elif any(is_type(arrow_type) for is_type in _INT64_OFFSET_TYPES):
            self._take_by_offsets(arrow_type, 8, first, stop)
        else:
            # For dictionary types this is the index width. Types without a fixed width raise ValueError.
            width = arrow_type.bit_width // 8
            self.buffers.append(self._bytes(first * width, stop * width))

    def _take_by_offsets(
        self, arrow_type: pa.DataType, width: int, first: int, stop: int
    ) -> None:
        offset_bytes = (
            self._bytes(first * width, (stop + 1) * width)
            if first < stop
            else bytes(width)
        )
        offsets = np.frombuffer(offset_bytes, f"<i{width}")
        self.buffers.append((offsets - offsets[0]).tobytes())
        if arrow_type.num_fields:
            self.take(arrow_type.field(0).type, int(offsets[0]), int(offsets[-1]))
        else:
            self.buffers.append(self._bytes(int(offsets[0]), int(offsets[-1])))

    def _has_bits(self, n_bits: int) -> bool:
        return n_bits <= 8 * self._given_buffers[len(self.buffers)][1]

    def _bits(self, first: int, stop: int) -> np.ndarray:
        bitmap = self._bytes(first // 8, -(-stop // 8)) if first < stop else b""
        return np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")[
            first % 8 :
        ][: stop - first]

    def _bytes(self, start: int, stop: int) -> bytes:
        """Read a byte range from the next unprocessed source buffer."""
        offset, length = self._given_buffers[len(self.buffers)]
        if not 0 <= start <= stop <= length:
            raise ValueError("the bytes lie outside their buffer")
        return (
            self._file.read_at(stop - start, self._body_start + offset + start)
            if start < stop
            else b""
        )
