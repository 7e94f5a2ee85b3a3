"""Test file-backed payloads: indexing, segmentation and result parity with inline payloads.

The corrupt streams are synthetic test data.
"""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from snapdock.operators import payloads, segments
from snapdock.operators.decode import decode_arrow
from snapdock.operators.reads import inspect_reads, get_latest_snapshots
from snapdock.operators.rows import (
    content_digests,
    count_key_violations,
    explode_payload_rows,
    row_texts,
    row_values,
    value_counts,
)
from snapdock.plans.ingestion import groups, merging, tables, time_travel
from snapdock.plans.monitoring import health
from snapdock.plans.payloads import checks, comparisons, scans
from snapdock.sinks.files import typed_files
from snapdock.sinks.targets import Targets
from snapdock.sources import ipc_index, ipc_slicing
from snapdock.sources.ipc import ArrowStream, Payload, StoredPayload
from snapdock.sources.ipc_index import SegmentFile, read_segment
from snapdock.sources.ipc_messages import (
    DICTIONARY,
    RECORD_BATCH,
    SCHEMA,
    iter_messages,
)
from snapdock.sources.tables import read_table
from snapdock.streaming import responses
from tests import brute_force, odd_tables
from tests.helpers import to_arrow_stream, assert_same_rows, read_table_rows


def build_changing_dictionary_stream(n_batches=12, **options):
    """Build an Arrow IPC stream with a growing dictionary, one replaced every third batch, and one nested in lists."""
    sink, batches = pa.BufferOutputStream(), []
    for n in range(n_batches):
        growing = pa.DictionaryArray.from_arrays(
            [n, 0, None], [f"word {i}" for i in range(n + 1)]
        )
        replaced = pa.DictionaryArray.from_arrays(
            [0, 1, 0], [f"{n // 3}a", f"{n // 3}b"]
        )
        nested = pa.ListArray.from_arrays([0, 1, 1, 3], replaced)
        columns = dict(
            n=range(3 * n, 3 * n + 3), growing=growing, replaced=replaced, inside=nested
        )
        batches.append(pa.record_batch(columns))
    with pa.ipc.new_stream(
        sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def summarize_payload(payload):
    return {
        name: getattr(payload, name)
        for name in ("verdict", "n_batches", "n_rows", "names")
    }


def summarize_segmented_payload(body):
    file = pa.BufferReader(body)
    summaries = [
        summarize_payload(Payload(read_segment(file, segment)))
        for segment in ipc_index.segments(file, 1)
    ]
    return summarize_payload(StoredPayload(lambda: pa.BufferReader(body), summaries))


def in_file(spark, folder, **bodies):
    for name, body in bodies.items():
        (folder / name).write_bytes(body)
    rows = [(name, None, str(folder / name)) for name in bodies]
    return spark.createDataFrame(
        rows, "name string, body binary, body_location string"
    ).coalesce(1)


@pytest.mark.parametrize("segment_bytes", [1, 1500, 1 << 20])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"emit_dictionary_deltas": True},
        {"compression": "zstd"},
        {"use_legacy_format": True},
    ],
    ids=str,
)
def test_segments_decode_independently_and_match_full_stream(options, segment_bytes):
    body = build_changing_dictionary_stream(**options)
    rows = []
    file = pa.BufferReader(body)
    file_segments = list(ipc_index.segments(file, segment_bytes))
    for segment in file_segments:
        assert segment.first_row == len(rows)
        segment_rows = [
            row
            for batch in ArrowStream(SegmentFile(file, segment))
            for row in batch.to_pylist()
        ]
        assert (
            segment_rows
            == pa.ipc.open_stream(read_segment(file, segment)).read_all().to_pylist()
        )
        rows += segment_rows
    assert rows == pa.ipc.open_stream(body).read_all().to_pylist()
    assert len(file_segments) == {1: 12, 1 << 20: 1}.get(
        segment_bytes, len(file_segments)
    )


def test_index_matches_arrow_reader_without_reading_message_bodies():
    class ByteCountingReader(pa.BufferReader):
        n_read = 0

        def read_at(self, size, offset):
            self.n_read += size
            return super().read_at(size, offset)

    columns = {f"c{n}": pa.array(range(8000)) for n in range(200)} | {
        "word": pa.array(["a"] * 8000).dictionary_encode()
    }
    body = to_arrow_stream(columns, batch_rows=3000)
    file = ByteCountingReader(body)
    message_kinds = {
        "schema": SCHEMA,
        "dictionary": DICTIONARY,
        "record batch": RECORD_BATCH,
    }
    expected = [
        (message_kinds[m.type], m.serialize().size)
        for m in pa.ipc.MessageReader.open_stream(body)
    ]
    messages = list(iter_messages(file))
    assert [(m.kind, m.stop - m.start) for m in messages] == expected
    assert [m.n_rows for m in messages] == [
        0,
        0,
        3000,
        3000,
        2000,
    ] and file.n_read < len(body) / 100


def test_segmented_validation_matches_full_stream_for_any_truncation_or_corrupt_byte():
    body = to_arrow_stream(
        {
            "n": [1, 2, 2**32 - 1],
            "word": pa.array(["é", "b", None]).dictionary_encode(),
        },
        batch_rows=1,
    )
    for offset in range(1, len(body)):
        for corrupted in (
            body[:offset],
            *(body[:offset] + byte + body[offset + 1 :] for byte in (b"\0", b"\xff")),
        ):
            assert summarize_segmented_payload(corrupted) == summarize_payload(
                Payload(corrupted)
            ), offset


@pytest.mark.parametrize("strict", [True, False])
def test_parallel_file_decoding_preserves_rows_and_row_numbers(spark, tmp_path, strict):
    body = build_changing_dictionary_stream(60, emit_dictionary_deltas=True)
    columns = [("n", "long"), ("growing", "string")]
    inline_df = spark.createDataFrame([("a", body)], "name string, body binary")
    expected_df = decode_arrow(inline_df, "body", columns, row_number="row_no")
    file_df = in_file(spark, tmp_path, a=body)
    decoded_df = decode_arrow(
        file_df,
        "body",
        columns,
        strict=strict,
        row_number="row_no",
        segment_bytes=len(body) // 6,
    )
    assert decoded_df.columns == expected_df.columns
    actual = decoded_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), expected_df)
    assert len(actual["task"].unique()) == spark.sparkContext.defaultParallelism


def test_corrupt_segment_invalidates_entire_file(spark, tmp_path):
    body = to_arrow_stream({"word": [f"word {n}" for n in range(40)]}, batch_rows=10)
    file_df = in_file(
        spark,
        tmp_path,
        sound=body,
        cut=body[:-8],
        spoilt=body.replace(b"word 15", b"word \xff\xff"),
    )
    decoded_df = decode_arrow(
        file_df, "body", [("word", "string")], strict=False, segment_bytes=400
    )
    assert_same_rows(decoded_df.groupBy("name").count(), [("sound", 40)])
    for name, message in (("cut", "unterminated"), ("spoilt", "corrupt")):
        with pytest.raises(PythonException, match=message):
            decode_arrow(
                file_df.filter(F.col("name") == name),
                "body",
                [("word", "string")],
                segment_bytes=400,
            ).collect()


@pytest.mark.parametrize("max_held_bytes", [0, 1 << 20])
def test_streamed_and_buffered_segments_yield_same_rows(
    tmp_path, monkeypatch, max_held_bytes
):
    monkeypatch.setattr(payloads, "MAX_HELD_BYTES", max_held_bytes)
    (tmp_path / "body").write_bytes(body := build_changing_dictionary_stream())
    file_segments = ipc_index.segments(pa.BufferReader(body), 3000)
    chunks = [
        c
        for seg in file_segments
        for c in payloads.stored_payload(str(tmp_path / "body"), seg._asdict()).pieces(
            8
        )
    ]
    rows = [
        row
        for chunk in chunks
        for row in enumerate(chunk.column("n").to_pylist(), chunk.first_row)
    ]
    assert rows == [(n, n) for n in range(36)]


def test_single_file_is_validated_and_measured_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "SEGMENT_BYTES", 1)
    body = to_arrow_stream(
        {"word": [f"word {n}" if n % 4 else None for n in range(80)]}, batch_rows=10
    )
    bodies = dict(
        sound=body,
        cut=body[:-8],
        spoilt=body.replace(b"word 15", b"word \xff\xff"),
        empty=b"",
    )
    measures = payloads.column_names(), payloads.column_summaries(), content_digests(5)
    partition_ids_measure = payloads.Measure(
        "tasks",
        "array<bigint>",
        lambda rows, _: pa.array([[TaskContext.get().partitionId()]] * len(rows)),
        lambda partials: sorted({partition_id for (partition_id,) in partials}),
    )
    actual = segments.measure_reads(
        in_file(spark, tmp_path, **bodies), *measures, partition_ids_measure
    ).toArrow()
    inline_df = spark.createDataFrame(list(bodies.items()), "name string, body binary")
    assert_same_rows(
        actual.drop_columns("tasks"), payloads.measure_payloads(inline_df, *measures)
    )
    assert {row["name"]: row["tasks"] for row in actual.to_pylist()}["sound"] == [
        0,
        1,
        2,
        3,
    ]


def test_payload_is_written_as_part_files_without_duplicates_on_task_retry(
    spark, tmp_path, warehouse, monkeypatch
):
    def flaky_typed_files(folder):
        measure = typed_files(folder)

        def write_then_fail_once(rows, parts):
            files = measure.compute(rows, parts)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            return files

        return measure._replace(compute=write_then_fail_once)

    def ingest_payload(fetch_id, body):
        read_exprs = (
            f"{fetch_id}L fetch_id",
            "1L connection_id",
            "'T' table_name",
            f"timestamp({fetch_id}) requested_at",
        )
        reads = in_file(spark, tmp_path, **{f"body{fetch_id}": body}).selectExpr(
            *read_exprs, "body", "body_location"
        )
        schema_expr = (
            "array(struct('n' AS name, 'byte' AS type, true AS nullable)) AS columns"
        )
        targets.land(reads.selectExpr(*read_exprs, schema_expr), reads)

    monkeypatch.setattr(segments, "SEGMENT_BYTES", 1)
    monkeypatch.setattr("snapdock.sinks.files.typed_files", flaky_typed_files)
    targets = Targets(warehouse)
    ingest_payload(1, to_arrow_stream({"n": list(range(200))}, batch_rows=25))
    ingest_payload(2, to_arrow_stream({"n": [7] * 200}, batch_rows=25)[:-8])
    (current_target,) = targets.held().collect()
    assert (
        current_target.fetch_id,
        current_target.n_rows,
        current_target.n_misfits,
    ) == (1, 200, 72)
    assert len(list(Path(current_target.location.removeprefix("file:")).iterdir())) == 8
    expected = [(n if n < 128 else None,) for n in range(200)]
    assert_same_rows(targets.read(1, "T"), expected)
    assert_same_rows(spark.table(targets.register(1, "T")), expected)


@pytest.fixture(scope="module")
def filed_dir(odd_dir, tmp_path_factory):
    """The edge-case response tables, with most successful read bodies stored in files instead of inline."""
    data_dir = tmp_path_factory.mktemp("filed")
    log = {
        name: read_table_rows(odd_dir, name)
        for name in odd_tables.SCHEMAS
        if name.endswith("_responses")
    }
    for read in log["read_responses"]:
        if (read["http_status"] or 400) < 400 and random.Random(
            read["fetch_id"]
        ).random() < 0.8:
            body_path = data_dir / f"{read['fetch_id']}.body"
            body_path.write_bytes(read["body"] or b"")
            read.update(body=None, body_location=str(body_path))
    return odd_tables.write(data_dir, log)


@pytest.fixture
def small_portions(monkeypatch):
    monkeypatch.setattr(segments, "SEGMENT_BYTES", 1)
    monkeypatch.setattr(segments, "MAX_TASKS", 3)
    monkeypatch.setattr(payloads, "PIECE_VALUES", 20)


def test_operator_results_match_for_inline_and_file_backed_payloads(
    spark, odd_dir, filed_dir, request
):
    def run_operators(data_dir):
        schema_cols = {"names": F.lit(["Id", "LineNo"]), "key_columns": F.lit(["Id"])}
        schema_cols["columns"] = F.expr("array(struct('Id' AS name, 'byte' AS type))")
        reads = (
            read_table(spark, data_dir, "read_responses")
            .dropDuplicates(["fetch_id"])
            .withColumns(schema_cols)
        )
        measures = (
            payloads.column_summaries(),
            payloads.integers_out_of_range("columns"),
            content_digests(3),
        )
        result_dfs = [
            inspect_reads(
                reads,
                ["fetch_id", "columns"],
                payloads.column_names(),
                row_texts("r"),
                *measures,
            ),
            payloads.with_body_sizes(reads, ["fetch_id"]),
            explode_payload_rows(
                reads, ["fetch_id"], row_texts("text"), row_values("cells", "names")
            ),
            value_counts(reads, ["fetch_id"])
            .groupBy("fetch_id", "name", "type", "value")
            .sum("n"),
            count_key_violations(reads, ["fetch_id"]),
            payloads.measure_payloads(
                get_latest_snapshots(reads).select("fetch_id", "body", "body_location")
            ),
        ]
        return [df.toArrow() for df in result_dfs]

    inline_results = run_operators(odd_dir)
    request.getfixturevalue("small_portions")
    for actual, expected in zip(run_operators(filed_dir), inline_results):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job",
    [
        scans.decode_arrow,
        scans.snapshot_scan_all_types,
        checks.payload_integrity,
        checks.check_declared_keys,
        checks.payload_schema_mismatch,
        checks.column_profile,
        comparisons.group_change_counts,
        groups.ingest_group_checked,
        tables.ingest_table,
        merging.merge_group,
        time_travel.snapshot_time_travel,
        health.transfer_volume,
        responses.stream_group_ingest,
        responses.stream_snapshot_archive,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_brute_force_with_file_backed_payloads(
    spark, odd_dir, filed_dir, small_portions, job
):
    assert_same_rows(
        job(spark, filed_dir),
        list(getattr(brute_force, job.__name__)(brute_force.load(odd_dir))),
    )


@pytest.mark.parametrize(
    "job",
    [
        scans.decode_arrow,
        checks.payload_integrity,
        checks.check_declared_keys,
        groups.ingest_group_checked,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_brute_force_with_sliced_batches(
    spark, odd_dir, filed_dir, small_portions, monkeypatch, job
):
    monkeypatch.setattr(ipc_slicing, "MIN_SLICE_BYTES", 64)
    assert_same_rows(
        job(spark, filed_dir),
        list(getattr(brute_force, job.__name__)(brute_force.load(odd_dir))),
    )


def test_duplicate_keys_are_detected_across_chunks_of_large_payload(spark):
    ids = [*range(450_000), 0, 0, 449_999, None]
    body = to_arrow_stream({"Id": ids})
    reads = spark.createDataFrame(
        [(1, ["Id"], body)], "id int, key_columns array<string>, body binary"
    )
    assert_same_rows(count_key_violations(reads, ["id"]), [(1, len(ids), 1, 2, 5)])
