"""Locate the messages in an Arrow IPC stream and parse their headers.

A stream has no index, but each message header stores its body length, so the stream can be scanned from header to
header without reading any bodies.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from snapdock.sources.ipc import END_MARKER

# From Arrow's Message.fbs: the header types, the vtable slots of the fields used here, and the buffer alignment.
SCHEMA, DICTIONARY, RECORD_BATCH = 1, 2, 3
_KIND, _HEADER, _BODY_LENGTH = 1, 2, 3
_N_ROWS = 0
_NODES = 1
_BUFFERS = 2
_COMPRESSION = 3
_DICTIONARY_ID, _IS_DELTA = 0, 2
ALIGNMENT = 8

_CONTINUATION = END_MARKER[:4]
_TYPICAL_HEADER_BYTES = 1 << 12


class Message(NamedTuple):
    kind: int
    start: int
    stop: int
    body_start: int
    envelope: _FlatTable
    n_rows: int = 0
    dictionary_id: int | None = None
    is_delta: bool = False

    def nodes(self) -> np.ndarray:
        """Return the length and null count of each array in a record batch, including nested arrays."""
        return self._pairs(_NODES)

    def buffers(self) -> np.ndarray:
        """Return the body offset and length of each buffer in a record batch."""
        return self._pairs(_BUFFERS)

    def is_compressed(self) -> bool:
        return self.envelope.table(_HEADER).position(_COMPRESSION) is not None

    def refilled(
        self, n_rows: int, nodes: Sequence[tuple[int, int]], buffers: Sequence[bytes]
    ) -> bytes:
        """Serialize a record batch with the given nodes and buffers, using this message's header as a template."""
        lengths = np.array([len(buffer) for buffer in buffers])
        paddings = -lengths % ALIGNMENT
        ends = np.cumsum(lengths + paddings)
        header = self.envelope.table(_HEADER)
        patches = {
            self.envelope.position(_BODY_LENGTH): ends[-1:],
            header.position(_N_ROWS): [n_rows],
            header.items(_NODES): nodes,
            header.items(_BUFFERS): np.column_stack(
                [ends - lengths - paddings, lengths]
            ),
        }
        header_bytes = bytearray(header.data)
        for position, values in patches.items():
            np.frombuffer(header_bytes, "<i8", np.size(values), position)[:] = np.ravel(
                values
            )
        return b"".join(
            [
                header_bytes,
                *(
                    part
                    for buffer, n in zip(buffers, paddings.tolist())
                    for part in (buffer, bytes(n))
                ),
            ]
        )

    def _pairs(self, slot: int) -> np.ndarray:
        """Read a vector of int64 pairs from the header, or return an empty array if it is corrupt."""
        try:
            return self.envelope.table(_HEADER).pairs(slot)
        except (struct.error, ValueError):
            return np.empty((0, 2), np.int64)


def schema_of(file: pa.NativeFile) -> pa.Schema:
    return pa.ipc.open_stream(file.get_stream(0, file.size())).schema


def iter_messages(
    file: pa.NativeFile, start: int = 0, stop: int | None = None
) -> Iterator[Message]:
    """Yield messages in order until the end-of-stream marker, the end of the range or the first corrupt message."""
    position = start
    size = file.size() if stop is None else stop
    while position < size:
        try:
            message = _read_message_at(file, position, size)
        except (struct.error, ValueError):
            return
        if message.kind not in ((DICTIONARY, RECORD_BATCH) if position else (SCHEMA,)):
            return
        yield message
        position = message.stop


def _read_message_at(file: pa.NativeFile, start: int, size: int) -> Message:
    head = file.read_at(min(_TYPICAL_HEADER_BYTES, size - start), start)
    # Streams written before Arrow 0.15 have no continuation marker before the header length.
    prefix_size = 8 if head.startswith(_CONTINUATION) else 4
    length = prefix_size + struct.unpack_from("<i", head, prefix_size - 4)[0]
    if not prefix_size < length <= size - start:
        raise ValueError("no message")
    envelope = _FlatTable.pointed_at(
        head[:length] if length <= len(head) else file.read_at(length, start),
        prefix_size,
    )
    kind = envelope.number(_KIND, "<B")
    header = envelope.table(_HEADER)
    body_start = start + length
    if (
        not body_start
        <= (stop := body_start + envelope.number(_BODY_LENGTH, "<q"))
        <= size
    ):
        raise ValueError("the body is cut off")
    common_fields = kind, start, stop, body_start, envelope
    if kind == DICTIONARY:
        return Message(
            *common_fields,
            0,
            header.number(_DICTIONARY_ID, "<q"),
            bool(header.number(_IS_DELTA, "<B")),
        )
    return Message(
        *common_fields, header.number(_N_ROWS, "<q") if kind == RECORD_BATCH else 0
    )


class _FlatTable(NamedTuple):
    """Minimal FlatBuffers table reader, needed because pyarrow cannot read a header without also reading its body."""

    data: bytes
    start: int

    @classmethod
    def pointed_at(cls, data: bytes, pointer: int) -> _FlatTable:
        return cls(data, pointer + struct.unpack_from("<I", data, pointer)[0])

    def position(self, slot: int) -> int | None:
        """Return the byte position of a field, or None if it is absent."""
        vtable = self.start - struct.unpack_from("<i", self.data, self.start)[0]
        entry = 4 + 2 * slot
        in_vtable = entry < struct.unpack_from("<H", self.data, vtable)[0]
        offset = (
            struct.unpack_from("<H", self.data, vtable + entry)[0] if in_vtable else 0
        )
        return self.start + offset if offset else None

    def number(self, slot: int, fmt: str) -> int:
        position = self.position(slot)
        return struct.unpack_from(fmt, self.data, position)[0] if position else 0

    def table(self, slot: int) -> _FlatTable:
        return self.pointed_at(self.data, self.position(slot) or self.start)

    def items(self, slot: int) -> int:
        """Return the byte position of a vector's first element, just after its length prefix."""
        return self.table(slot).start + 4

    def pairs(self, slot: int) -> np.ndarray:
        """Read a vector of structs with two int64 fields."""
        (length,) = struct.unpack_from("<I", self.data, self.table(slot).start)
        return np.frombuffer(self.data, "<i8", 2 * length, self.items(slot)).reshape(
            -1, 2
        )
