"""Arrow IPC stream readers with truncation detection.

A stream truncated at a batch boundary decodes without error, so it can only be detected by its missing end marker.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import BinaryIO

import pyarrow as pa

EMPTY = "empty"
WHOLE = "whole"
UNTERMINATED = "unterminated"
CORRUPT = "corrupt"
VALID_VERDICTS = (EMPTY, WHOLE)

END_MARKER = b"\xff\xff\xff\xff\0\0\0\0"
DECODING_ERRORS = (pa.ArrowException, OSError, ValueError)

# Maximum bytes per read, since a corrupt stream can declare an arbitrary message length.
_READ_SIZE = 1 << 24

# Arrow object overhead per column of a schema or batch. For tiny payloads it exceeds the size of the data.
_COLUMN_OVERHEAD_BYTES = 512

# Payloads that use more memory than this are not copied, and their batches are released after validation.
MAX_KEPT_BYTES = 4 << 20

# Byte alignment that Arrow kernels expect at the start of a stream.
_ALIGNMENT = 8

# Maximum decimal precision by bit width, and the types that pyarrow cannot represent as arrays.
_MAX_DIGITS = {32: 9, 64: 18, 128: 38, 256: 76}
_UNREADABLE_TYPES = ("month_interval", "day_time_interval")

# Payloads often share a schema, so a task validates each schema once and caches up to this many layouts.
_MAX_LAYOUTS = 4096
_layout_cache: dict[bytes, dict[str, tuple[int, pa.DataType]]] = {}


def _layout(fields: Iterable[pa.Field]) -> dict[str, tuple[int, pa.DataType]]:
    """Map each field name to its position and type, keeping the last occurrence of a duplicate name.

    A corrupt schema can pass Arrow's validation with names or types that cause errors or crashes when values are
    accessed. These raise ValueError here.
    """
    layout = {}
    for position, field in enumerate(fields):
        layout[field.name] = position, field.type
        arrow_type = (
            field.type.value_type if pa.types.is_dictionary(field.type) else field.type
        )
        invalid_scale = (
            pa.types.is_decimal(arrow_type)
            and abs(arrow_type.scale) > _MAX_DIGITS[arrow_type.bit_width]
        )
        if invalid_scale or str(arrow_type) in _UNREADABLE_TYPES:
            raise ValueError(f"values of type {arrow_type} cannot be read")
        _layout(map(arrow_type.field, range(arrow_type.num_fields)))
    return layout


def get_projected_indices(
    schema: pa.Schema, columns: Collection[str] | None
) -> list[int]:
    """Return the field indices to decode. Arrow treats ``[]`` as all fields, so use ``[0]`` if no column matches."""
    layout = _layout(schema)
    if columns is None or not layout:
        return []
    return sorted({layout[name][0] for name in columns if name in layout}) or [0]


class ArrowStream:
    """Incrementally decodes record batches from a byte stream.

    If ``columns`` is given, all other columns skip decompression, decoding and validation.
    """

    closed = False

    def __init__(self, source: BinaryIO, columns: Collection[str] | None = None):
        self.schema = pa.schema([])
        self._source, self._wanted = source, columns
        self._started = self._ran_dry = False
        self._head: list[bytes] | None = []
        self._replayed = io.BytesIO()

    def read(self, size: int) -> bytes:
        """Read up to ``size`` bytes. Called by the Arrow reader, which never reads past an end marker."""
        chunks = []
        while size > 0:
            chunk = self._replayed.read(size) or self._source.read(
                min(size, _READ_SIZE)
            )
            if not chunk:
                self._ran_dry = True
                break
            self._started = True
            chunks.append(chunk)
            size -= len(chunk)
        if self._head is not None:
            self._head += chunks
        return b"".join(chunks)

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        try:
            self.schema = pa.ipc.RecordBatchStreamReader(
                pa.PythonFile(self, mode="r")
            ).schema
        except pa.ArrowInvalid:
            if self._started:
                raise
            return
        # Columns are projected by index when a reader is opened, so replay the schema bytes into a second reader.
        self._replayed, self._head = io.BytesIO(b"".join(self._head)), None
        options = pa.ipc.IpcReadOptions(
            included_fields=get_projected_indices(self.schema, self._wanted)
        )
        for batch in pa.ipc.RecordBatchStreamReader(
            pa.PythonFile(self, mode="r"), options=options
        ):
            batch.validate(full=True)
            yield batch

    @property
    def is_unterminated(self) -> bool:
        """Whether the stream was non-empty but had no end marker. Only valid after all batches are consumed."""
        return self._started and self._ran_dry


class Payload:
    """An in-memory response body, decoded in place. Decoding errors are reported in ``verdict``, never raised.

    Only a complete stream has ``names`` and a nonzero ``length``. For duplicate names, the last column is used. If
    ``is_part`` is set, this is a slice of a larger payload starting at row offset ``first_row``.

    ``held_bytes`` estimates the memory used by all batches: the body, its decoded buffers and Arrow object overhead.
    Above ``MAX_KEPT_BYTES``, only the body is retained, and it is decoded again batch by batch when rows are read.
    """

    first_row, is_part, held_bytes = 0, False, 0

    def __init__(self, body: bytes | pa.Buffer | None):
        self.verdict = EMPTY
        self.n_batches = 0
        self.n_rows = 0
        self.length = 0
        self.n_bytes = len(body or b"")
        self._layout = {}
        self._batches = []
        self._body = None
        try:
            if body:
                # Small bodies cache their batches, so decode from an aligned copy that pins no parent buffer.
                self._decode(body if self.n_bytes > MAX_KEPT_BYTES else bytes(body))
        except DECODING_ERRORS:
            self.verdict = CORRUPT
            self.n_batches = None
            self.n_rows = None
        self.names = list(self._layout)

    def _decode(self, body: bytes | pa.Buffer) -> None:
        source = pa.BufferReader(body)
        reader = pa.ipc.RecordBatchStreamReader(source)
        batches = []
        decoded_bytes = 0
        memory_bytes = 0
        end_of_batches = source.tell()
        if (schema_bytes := bytes(body[:end_of_batches])) not in _layout_cache:
            if len(_layout_cache) >= _MAX_LAYOUTS:
                _layout_cache.clear()
            _layout_cache[schema_bytes] = _layout(reader.schema)
        for batch in reader:
            batch.validate(full=True)
            self.n_batches, self.n_rows = self.n_batches + 1, self.n_rows + len(batch)
            decoded_bytes += batch.get_total_buffer_size()
            n_columns = batch.num_columns * (self.n_batches + 1)
            memory_bytes = (
                max(self.n_bytes, decoded_bytes) + n_columns * _COLUMN_OVERHEAD_BYTES
            )
            batches.append(batch)
            if memory_bytes > MAX_KEPT_BYTES:
                batches.clear()
            end_of_batches = source.tell()
        self.verdict = (
            WHOLE
            if _contains_end_marker(body[end_of_batches : source.tell()])
            else UNTERMINATED
        )
        if self.verdict == WHOLE:
            self._layout, self._batches, self.length = (
                _layout_cache[schema_bytes],
                batches,
                self.n_rows,
            )
            self.held_bytes, self._body = memory_bytes, (
                pa.py_buffer(body) if memory_bytes > MAX_KEPT_BYTES else None
            )

    def column(self, name: str) -> pa.Array | pa.ChunkedArray:
        """Return the column as received, or an all-null array if it is missing."""
        if name not in self._layout:
            return pa.nulls(self.length)
        position, arrow_type = self._layout[name]
        if len(self._batches) == 1:
            return self._batches[0].column(position)
        return pa.chunked_array(
            [batch.column(position) for batch in self._all_batches()], arrow_type
        )

    @property
    def types(self) -> list[pa.DataType]:
        """The Arrow type of each column in ``names``."""
        return [arrow_type for _, arrow_type in self._layout.values()]

    def pieces(self, max_values: int) -> Iterator[Payload]:
        """Yield the rows in order as one or more in-memory payloads of up to roughly ``max_values`` values each."""
        max_rows = max(1, max_values // max(1, len(self.names)))
        if not self.length or (self._batches and self.length <= max_rows):
            yield self
            return
        first_row = self.first_row
        for batch in self._all_batches():
            for start in range(0, len(batch), max_rows):
                yield self._piece(batch.slice(start, max_rows)).placed_at(
                    first_row + start
                )
            first_row += len(batch)

    def placed_at(self, first_row: int) -> Payload:
        self.first_row, self.is_part = first_row, True
        return self

    def _piece(self, batch: pa.RecordBatch) -> Payload:
        chunk = Payload(None)
        chunk.verdict, chunk.names, chunk._layout = WHOLE, self.names, self._layout
        chunk._batches, chunk.length = [batch], len(batch)
        return chunk

    def _all_batches(self) -> Iterator[pa.RecordBatch]:
        if self._body is None:
            return iter(self._batches)
        source = pa.BufferReader(self._body)
        if self._body.address % _ALIGNMENT:
            # A buffered stream copies one message at a time into aligned memory.
            source = pa.BufferedInputStream(source, 1 << 16)
        return iter(pa.ipc.RecordBatchStreamReader(source))


class StoredPayload(Payload):
    """A file-backed response body of any size. It is validated batch by batch and re-read when rows are needed.

    If ``segment_results`` has every segment's ``verdict``, ``n_batches`` and ``n_rows``, only the schema is read.
    """

    def __init__(
        self,
        open_file: Callable[[], AbstractContextManager],
        segment_results: list[dict] | None = None,
    ):
        super().__init__(None)
        self._open_file = open_file
        with open_file() as file:
            self.n_bytes = file.size()
            schema = (
                self._add_up(file, segment_results)
                if segment_results
                else self._verify(file)
            )
        if self.verdict == CORRUPT:
            self.n_batches = self.n_rows = None
        elif self.verdict == WHOLE:
            self._layout, self.length = _layout(schema), self.n_rows
            self.names = list(self._layout)

    def _verify(self, file: BinaryIO) -> pa.Schema:
        stream = ArrowStream(file)
        try:
            for batch in stream:
                self.n_batches, self.n_rows = self.n_batches + 1, self.n_rows + len(
                    batch
                )
            self.verdict = (
                UNTERMINATED
                if stream.is_unterminated
                else WHOLE if self.n_bytes else EMPTY
            )
        except DECODING_ERRORS:
            self.verdict = CORRUPT
        return stream.schema

    def _add_up(self, file: pa.NativeFile, results: list[dict]) -> pa.Schema | None:
        self.verdict = max(
            (result["verdict"] for result in results),
            key=[EMPTY, WHOLE, UNTERMINATED, CORRUPT].index,
        )
        self.n_batches, self.n_rows = (
            sum(result[name] or 0 for result in results)
            for name in ("n_batches", "n_rows")
        )
        return pa.ipc.open_stream(file).schema if self.verdict == WHOLE else None

    def column(self, name: str) -> pa.Array | pa.ChunkedArray:
        """Load the entire column into memory. Use ``pieces`` to keep memory bounded."""
        if name not in self._layout:
            return pa.nulls(self.length)
        return pa.chunked_array(
            [batch.column(0) for batch in self._all_batches([name])],
            self._layout[name][1],
        )

    def _all_batches(
        self, columns: Collection[str] | None = None
    ) -> Iterator[pa.RecordBatch]:
        with self._open_file() as file:
            yield from ArrowStream(file, columns)


def _contains_end_marker(tail: bytes | pa.Buffer) -> bool:
    """Check for an end marker after the last batch, skipping dictionary messages, which may end in the same bytes."""
    if tail == END_MARKER:
        return True
    source, end_of_messages = pa.BufferReader(tail), 0
    for _ in pa.ipc.MessageReader.open_stream(source):
        end_of_messages = source.tell()
    return end_of_messages < len(tail)
