"""Tests for byte-level column pruning when reading Arrow files. Corrupt streams are synthetic."""

import io
import uuid
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from snapdock.sources import ipc_pruning
from snapdock.sources.ipc import DECODING_ERRORS, ArrowStream
from snapdock.sources.ipc_index import segments
from snapdock.sources.ipc_pruning import open_pruned_stream
from tests.helpers import to_arrow_stream

PRUNABLE_ARRAYS = {
    "nothing": pa.nulls(3),
    "flag": pa.array([True, None, False]),
    "text": pa.array(["é", None, "longer than twelve bytes"]),
    "word": pa.array(["a", "b", None]).dictionary_encode(),
    "price": pa.array([Decimal("1.5"), None, Decimal("-2.5")]),
    "id": pa.array([uuid.UUID(int=n).bytes for n in (1, 2, 3)], pa.uuid()),
    "boxes": pa.array([[{"w": 1, "tags": ["x"]}], None, [{"w": None, "tags": []}]]),
    "pair": pa.array([[1, 2], [3, 4], None], pa.list_(pa.int16(), 2)),
    "map": pa.array([[("k", 1)], [], None], pa.map_(pa.large_string(), pa.int8())),
    "last": pa.array([1.5, 2.5, None]),
}
UNPRUNABLE_ARRAYS = {
    "view": pa.array(["longer than twelve bytes", None, "a"], pa.string_view()),
    "either": pa.UnionArray.from_sparse(
        pa.array([0, 1, 0], pa.int8()),
        [PRUNABLE_ARRAYS["flag"], PRUNABLE_ARRAYS["text"]],
    ),
}


class CountingFile(io.BytesIO):
    n_read = 0

    def read(self, size=-1):
        chunk = super().read(size)
        self.n_read += len(chunk)
        return chunk


def outcome(stream):
    try:
        return [
            row for batch in stream for row in batch.to_pylist()
        ], stream.is_unterminated
    except DECODING_ERRORS:
        return "corrupt"


@pytest.mark.parametrize("compression", [None, "zstd"])
@pytest.mark.parametrize(
    "columns",
    [PRUNABLE_ARRAYS, UNPRUNABLE_ARRAYS | PRUNABLE_ARRAYS],
    ids=["counted", "uncounted"],
)
def test_pruned_read_preserves_selected_columns_for_all_types(
    monkeypatch, columns, compression
):
    monkeypatch.setattr(ipc_pruning, "MIN_GAP_BYTES", 1)
    table = pa.table(columns)
    file = pa.BufferReader(
        to_arrow_stream(table, batch_rows=2, compression=compression)
    )
    for selected in [*([name] for name in columns), ["text", "map"]]:
        rows = [
            row
            for segment in segments(file, 1)
            for row in outcome(open_pruned_stream(file, selected, segment))[0]
        ]
        assert rows == table.select(selected).to_pylist()
    assert len(outcome(open_pruned_stream(file, ["absent"]))[0]) == 3


def test_pruned_read_of_wide_table_has_low_io_overhead():
    n_rows = 30_000
    mixed_columns = {
        name: values.take(np.arange(n_rows) % 3)
        for name, values in PRUNABLE_ARRAYS.items()
    }
    table = pa.table(
        mixed_columns | {f"c{n}": np.arange(n_rows) + n for n in range(90)}
    )
    body = to_arrow_stream(table, batch_rows=10_000)
    file = CountingFile(body)
    pruned_table = pa.Table.from_batches(
        list(open_pruned_stream(pa.PythonFile(file, "r"), ["c10", "c70"]))
    )
    assert (
        pruned_table == table.select(["c10", "c70"])
        and file.n_read < 1.2 * pruned_table.nbytes < len(body) / 40
    )


def test_pruned_read_matches_full_read_on_truncated_or_corrupt_streams(monkeypatch):
    monkeypatch.setattr(ipc_pruning, "MIN_GAP_BYTES", 1)
    body = to_arrow_stream(
        {name: PRUNABLE_ARRAYS[name] for name in ("word", "text", "last")}, batch_rows=2
    )
    for offset in range(len(body)):
        for corrupt_body in (
            body[:offset],
            *(body[:offset] + byte + body[offset + 1 :] for byte in (b"\0", b"\xff")),
        ):
            expected = outcome(ArrowStream(io.BytesIO(corrupt_body), ["text"]))
            assert (
                outcome(open_pruned_stream(pa.BufferReader(corrupt_body), ["text"]))
                == expected
            ), offset
