"""Split an Arrow IPC stream into independently decodable segments using only its message headers.

Indexing does not validate the stream. Unparseable bytes stay in the last segment, where the decoder reports the same
error it would for the full stream.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from snapdock.sources.ipc import END_MARKER
from snapdock.sources.ipc_messages import RECORD_BATCH, Message, iter_messages
from snapdock.sources.ipc_slicing import (
    BatchSlice,
    split_at_boundaries,
    plan_read_slices,
    read_slice,
    read_slices,
    plan_slices,
)

# Returns the ordered byte ranges within a message that can be skipped.
GapFinder = Callable[[Message], Iterable[tuple[int, int]]]


class Segment(NamedTuple):
    """Consecutive batches of a stream. The ``(start, stop)`` byte ranges include the schema and active dictionaries.

    If ``batch_slice`` is set, it replaces the whole batches and the ranges cover only the schema and dictionaries.
    """

    ranges: list[tuple[int, int]]
    first_row: int
    is_last: bool
    batch_slice: BatchSlice | None = None

    @classmethod
    def from_row(cls, row: dict) -> Segment:
        return cls(
            **row
            | {"batch_slice": row["batch_slice"] and BatchSlice(*row["batch_slice"])}
        )

    @property
    def name(self) -> str:
        """Unique ID within the stream: the end offset or, for a slice, the batch offset and first row in that batch."""
        if self.batch_slice:
            return f"{self.batch_slice.position:016d}_{self.batch_slice.first:012d}"
        return f"{self.ranges[-1][1]:016d}"

    @property
    def continues_batch(self) -> bool:
        """Whether this segment continues a batch that started in an earlier segment."""
        return self.batch_slice is not None and self.batch_slice.first > 0


class SegmentFile:
    """File-like view that exposes one segment of an open file as a standalone stream.

    Ranges returned by ``gap_finder`` are zero-filled without I/O, and batch slices only have values for ``columns``.
    If ``chunk_bytes`` is set, large batches are sliced into batches of about that size where possible.
    """

    def __init__(
        self,
        file: pa.NativeFile,
        segment: Segment,
        gap_finder: GapFinder | None = None,
        columns: Collection[str] | None = None,
        chunk_bytes: int | None = None,
    ):
        self._segment = segment
        self._later = _iter_segment_readers(
            file, segment, gap_finder, columns, chunk_bytes
        )
        self._part = next(self._later)

    def size(self) -> int:
        return sum(stop - start for start, stop in self._segment.ranges)

    def read(self, size: int) -> bytes:
        while self._part is not None:
            if data := self._part.read(size):
                return data
            self._part = next(self._later, None)
        return b""


def _iter_segment_readers(
    file: pa.NativeFile,
    segment: Segment,
    gap_finder: GapFinder | None,
    columns: Collection[str] | None,
    chunk_bytes: int | None,
) -> Iterator[pa.NativeFile]:
    for start, stop in segment.ranges:
        position = start
        may_need_slicing = chunk_bytes and stop - start > 2 * chunk_bytes
        for message in (
            iter_messages(file, start, stop) if gap_finder or may_need_slicing else ()
        ):
            if may_need_slicing and (
                slices := plan_read_slices(file, message, chunk_bytes)
            ):
                yield file.get_stream(position, message.start - position)
                yield from map(
                    pa.BufferReader, read_slices(file, message, slices, columns)
                )
                position = message.stop
            elif gap_finder:
                for gap_start, gap_stop in gap_finder(message):
                    yield file.get_stream(position, gap_start - position)
                    yield pa.BufferReader(bytes(gap_stop - gap_start))
                    position = gap_stop
        yield file.get_stream(position, stop - position)
    if batch_slice := segment.batch_slice:
        batch = next(iter_messages(file, batch_slice.position))
        slices = split_at_boundaries(
            batch_slice,
            plan_read_slices(file, batch, chunk_bytes) if chunk_bytes else (),
        )
        yield from map(pa.BufferReader, read_slices(file, batch, slices, columns))
    if not segment.is_last:
        yield pa.BufferReader(END_MARKER)


def whole_file_segment(file: pa.NativeFile) -> Segment:
    return Segment([(0, file.size())], 0, True)


def segments(file: pa.NativeFile, segment_bytes: int) -> Iterator[Segment]:
    """Split the stream into one or more segments, each ending with the batch that brings it to ``segment_bytes``.

    A batch over twice that size is split across dedicated segments if it can be sliced.
    """
    active_messages: dict[int | None, list[Message]] = {}
    preamble, start, first_row, n_rows, can_split = [], 0, 0, 0, False
    for message in iter_messages(file):
        slices = plan_slices(file, message, segment_bytes)
        if slices or (can_split and message.start - start >= segment_bytes):
            segment_ranges = _merge_ranges([*preamble, (start, message.start)])
            preamble = _merge_ranges(
                sorted(
                    (msg.start, msg.stop)
                    for msgs in active_messages.values()
                    for msg in msgs
                )
            )
            # Skip a segment if the next segment's preamble already covers all of its messages.
            if start < message.start and not any(
                low <= start and message.start <= high for low, high in preamble
            ):
                yield Segment(segment_ranges, first_row, False)
            start, first_row = message.start, n_rows
        n_rows = n_rows + message.n_rows
        can_split = message.kind == RECORD_BATCH
        if slices:
            yield from (
                Segment(preamble, first_row + batch_slice.first, False, batch_slice)
                for batch_slice in slices
            )
            start, first_row = message.stop, n_rows
        # A delta extends its dictionary; any other message with the same ID replaces it.
        if message.is_delta:
            active_messages.setdefault(message.dictionary_id, []).append(message)
        elif message.kind != RECORD_BATCH:
            active_messages[message.dictionary_id] = [message]
    yield Segment(_merge_ranges([*preamble, (start, file.size())]), first_row, True)


def read_segment(file: pa.NativeFile, segment: Segment) -> bytes:
    slice_data = read_slice(file, segment.batch_slice) if segment.batch_slice else b""
    end_marker = b"" if segment.is_last else END_MARKER
    return b"".join(
        [
            *(file.read_at(stop - start, start) for start, stop in segment.ranges),
            slice_data,
            end_marker,
        ]
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in ranges:
        if start < stop or not merged:
            merged.append(
                (merged.pop()[0] if merged and merged[-1][1] == start else start, stop)
            )
    return merged
