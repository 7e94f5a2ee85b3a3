"""Tests that a Python task's peak memory does not grow with its partition size. All payloads are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapdock.operators import payloads
from snapdock.operators.batches import map_batches
from snapdock.plans.ingestion.groups import resume_worklist
from snapdock.sources import ipc
from snapdock.storage import generate_unique_name
from tests.helpers import to_arrow_stream, assert_same_rows

MAX_BYTES_PER_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_wide_payload(n_rows):
    return to_arrow_stream(
        {f"c{n}": pa.array(range(n_rows), pa.int8()) for n in range(40)}
    )


@pytest.mark.parametrize(
    "body, n_bodies, most_at_once",
    [
        pytest.param(build_wide_payload(1), 2000, 150, id="tiny"),
        pytest.param(
            to_arrow_stream({"text": ["x" * (1 << 20)]}, compression="zstd"),
            40,
            5,
            id="packed",
        ),
    ],
)
def test_single_row_payloads_are_decoded_in_bounded_batches(
    body, n_bodies, most_at_once
):
    input_batch = pa.record_batch({"id": range(n_bodies), "body": [body] * n_bodies})
    ids = []
    for rows, decoded in payloads.decoded_batches([input_batch], "body"):
        assert [payload.n_rows for payload in decoded] == [1] * len(rows) and len(
            rows
        ) <= most_at_once
        ids += rows["id"].to_pylist()
    assert ids == list(range(n_bodies))


@pytest.mark.parametrize("chosen, most_rows", [(None, 9), ("20m", 21)])
def test_arrow_batch_size_is_small_unless_configured(
    spark, settings, chosen, most_rows
):
    settings(MAX_BYTES_PER_BATCH_CONF, chosen or "1m")
    if chosen is None:
        spark.conf.unset(MAX_BYTES_PER_BATCH_CONF)
    df = spark.range(40, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 1 << 20, "x").alias("body")
    )
    sizes_df = map_batches(
        df,
        lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
        "n bigint",
    )
    total_rows, max_batch_rows = sizes_df.agg(F.sum("n"), F.max("n")).first()
    assert total_rows == 40 and most_rows - 2 <= max_batch_rows <= most_rows


def test_worklist_validates_long_log_in_bounded_batches(
    spark, recorder, tmp_path, monkeypatch
):
    (metrics_dir := tmp_path / "seen").mkdir()

    def decode_and_record_sizes(batches, column, decode=payloads.decoded_batches):
        for rows, decoded in decode(batches, column):
            (metrics_dir / generate_unique_name()).write_text(str(len(decoded)))
            yield rows, decoded

    monkeypatch.setattr(payloads, "decoded_batches", decode_and_record_sizes)
    body = build_wide_payload(1)
    data_dir = recorder.run(
        0, {f"T{n}": body for n in range(1200)} | {"Cut": body[:-8]}
    )
    assert_same_rows(resume_worklist(spark, data_dir), [(1, "Cut", 1, "failed", None)])
    batch_sizes = [int(file.read_text()) for file in metrics_dir.iterdir()]
    assert sum(batch_sizes) == 1201 and max(batch_sizes) <= 150


def track_memory_usage(batches):
    """Yield each decoded batch with its memory usage in bytes: Python's peak so far plus net Arrow allocations."""
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for rows, decoded in batches:
            yield rows, decoded, tracemalloc.get_traced_memory()[
                1
            ] + pa.total_allocated_bytes() - baseline_bytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "batch_rows, compression", [(None, None), (10_000, None), (10_000, "zstd")]
)
def test_large_payload_is_not_copied_or_kept_decompressed(batch_rows, compression):
    values = np.arange(3_000_000) // 100
    input_batch = pa.record_batch(
        {"body": [b"odd", to_arrow_stream({"n": values}, batch_rows, compression)]}
    )
    [(_, (_, large_payload), bytes_used)] = track_memory_usage(
        payloads.decoded_batches([input_batch], "body")
    )
    assert (large_payload.verdict, large_payload.n_rows) == (
        "whole",
        len(values),
    ) and bytes_used < 1 << 20
    columns = [
        chunk.column("n") for chunk in large_payload.pieces(payloads.PIECE_VALUES)
    ]
    assert all(column.buffers()[1].address % 8 == 0 for column in columns)
    assert np.array_equal(np.concatenate(columns), values)


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()], ids=str)
def test_zero_copy_payloads_match_copied_payloads(monkeypatch, kind):
    def summarize_payload(payload):
        columns = [payload.column(name).to_pylist() for name in payload.names]
        return (
            payload.verdict,
            payload.n_bytes,
            payload.n_batches,
            payload.n_rows,
            payload.names,
            columns,
        )

    words = pa.array(["é", None, "b"]).dictionary_encode()
    body = to_arrow_stream(
        {"word": words, "box": [{"w": [1]}, None, {"w": []}]}, batch_rows=2
    )
    truncated = [body[:length] for length in range(len(body) + 1)]
    corrupted = [
        body[:position] + b"\x7f" + body[position + 1 :] + b"!"
        for position in range(len(body))
    ]
    bodies = [None, *truncated, *corrupted]
    expected = [summarize_payload(ipc.Payload(body)) for body in bodies]
    assert {status for status, *_ in expected} == {
        "empty",
        "whole",
        "unterminated",
        "corrupt",
    }

    monkeypatch.setattr(ipc, "MAX_KEPT_BYTES", 0)
    input_batch = pa.record_batch({"body": pa.array([b"left out", *bodies], kind)})
    batches = payloads.decoded_batches([input_batch[:0], input_batch[1:]], "body")
    assert [
        summarize_payload(payload) for _, decoded in batches for payload in decoded
    ] == expected


def test_worklist_validates_large_payloads_without_copying(
    spark, recorder, tmp_path, monkeypatch
):
    (metrics_dir := tmp_path / "seen").mkdir()

    def decode_and_record_memory(batches, column, decode=payloads.decoded_batches):
        for batch in batches:
            for rows, decoded, bytes_used in track_memory_usage(
                decode([batch], column)
            ):
                (metrics_dir / generate_unique_name()).write_text(str(bytes_used))
                yield rows, decoded

    monkeypatch.setattr(payloads, "decoded_batches", decode_and_record_memory)
    body = to_arrow_stream(
        {"Id": np.arange(2_000_000), "Note": pa.repeat("x", 2_000_000)},
        batch_rows=10_000,
    )
    head, _, tail = body.rpartition(b"xxxx")
    recorder.run(0, {"Cut": body})
    data_dir = recorder.run(
        1, {"Whole": body, "Cut": body[:-8], "Flawed": head + b"\xffxxx" + tail}
    )
    assert_same_rows(
        resume_worklist(spark, data_dir),
        [(1, "Cut", 3, "failed", 2), (1, "Flawed", 3, "failed", None)],
    )
    assert max(int(file.read_text()) for file in metrics_dir.iterdir()) < len(body) // 4
