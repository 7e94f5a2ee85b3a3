"""Test ingestion job output, including reruns, failures and late-arriving snapshots.

All tokens and corrupt payloads are synthetic test data.
"""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapdock.operators import joins, payloads
from snapdock.operators.reads import get_latest_snapshots
from snapdock.plans.catalog import discovery
from snapdock.plans.ingestion import groups, merging, tables
from snapdock.plans.monitoring import health
from snapdock.plans.payloads import checks, comparisons, scans
from snapdock.sinks.merged import MergedTargets
from snapdock.sinks.targets import Targets
from snapdock.sources import crawler
from snapdock.sources.ipc import Payload
from snapdock.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.helpers import (
    to_arrow_stream,
    assert_same_rows,
    frozen,
    collect_rows,
    read_table_rows,
)
from tests.recorder import ResponseRecorder
from tests.stub_service import BASE_URL, TOKEN


def ids(warehouse, table_name):
    return sorted(row.Id for row in Targets(warehouse).read(1, table_name).collect())


@pytest.mark.parametrize(
    "job",
    [groups.refresh_group, groups.ingest_group_checked],
    ids=lambda job: job.__name__,
)
def test_targets_contain_payload_cast_to_declared_schema(
    spark, odd_dir, warehouse, job
):
    log = brute_force.load(odd_dir)
    reads = {read.id: read for read in log.read}
    job(spark, odd_dir, warehouse)
    current_targets = Targets(warehouse).held().collect()
    assert (
        len({target.target for target in current_targets}) == len(current_targets) > 5
    )
    for target in current_targets:
        read, declared_columns = (
            reads[target.fetch_id],
            log.schema_of[target.fetch_id].columns,
        )
        target_table = pq.read_table(target.location.removeprefix("file:"))
        columns = [
            (field.name, brute_force.arrow_type_name(field.type))
            for field in target_table.schema
        ]
        assert columns == [(column.name, column.type) for column in declared_columns]
        assert target.primary_keys == log.metadata_of[read.id].primary_keys
        for column in declared_columns:
            source_values, actual = (
                brute_force.column(read, column.name),
                target_table[column.name].to_pylist(),
            )
            if column.type == "string":
                assert [value is None for value in actual] == [
                    value is None for value in source_values
                ]
            else:
                assert frozen(actual) == frozen(
                    [
                        brute_force.try_cast(value, column.type)
                        for value in source_values
                    ]
                )


def test_run_overwrites_only_successfully_ingested_tables(spark, recorder, warehouse):
    groups.ingest_group(
        spark,
        recorder.run(1, {"T": [1, 1], "t": [2], "gone": [3], "emptied": [4]}),
        warehouse,
    )
    data_dir = recorder.run(
        2, {"T": [5], "t": to_arrow_stream({"Id": [6]})[:-8], "emptied": b""}
    )
    report = groups.ingest_group(spark, data_dir, warehouse)
    assert_same_rows(
        report.select("table_name", "failed_step", "n_rows"),
        [("T", None, 1), ("t", "read", None), ("emptied", None, 0)],
    )
    assert [ids(warehouse, table) for table in ("T", "t", "gone", "emptied")] == [
        [5],
        [2],
        [3],
        [],
    ]
    assert spark.table(Targets(warehouse).register(1, "emptied")).dtypes == [
        ("Id", "int")
    ]

    before_rerun = collect_rows(Targets(warehouse).held())
    groups.ingest_group(spark, data_dir, warehouse)
    assert_same_rows(Targets(warehouse).held(), before_rerun)
    superseded_paths = [
        row.location for row in Targets(warehouse).superseded().collect()
    ]
    assert_same_rows(spark.read.parquet(*superseded_paths), [(1,), (1,), (4,)])


def test_late_arriving_snapshot_does_not_overwrite_newer_data(
    spark, recorder, warehouse, tmp_path
):
    groups.refresh_group(spark, recorder.run(5, {"t": [5]}), warehouse)
    groups.refresh_group(
        spark, ResponseRecorder(tmp_path / "late").run(1, {"t": [1]}), warehouse
    )
    assert ids(warehouse, "t") == [5]


def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, odd_dir, monkeypatch, settings
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    log = brute_force.load(odd_dir)
    assert_same_rows(
        groups.ingest_group(spark, odd_dir).drop("error"),
        list(brute_force.ingest_group(log)),
    )
    assert_same_rows(
        tables.ingest_table(spark, odd_dir), list(brute_force.ingest_table(log))
    )


def test_error_messages_are_descriptive_and_redact_tokens(spark, odd_dir):
    report = groups.ingest_group(spark, odd_dir).collect()
    errors = [row.error for row in report if row.status == "failed"]
    assert all(errors) and not any(
        row.error for row in report if row.status == "landed"
    )
    assert any(
        "404" in error and "token" in error and "URL" in error for error in errors
    )
    assert any("[token]" in error for error in errors) and not any(
        "made-up-token" in error for error in errors
    )


def test_rejected_snapshot_is_quarantined_once_and_target_is_unchanged(
    spark, recorder, warehouse
):
    groups.ingest_group_checked(spark, recorder.run(1, {"t": [1]}), warehouse)
    invalid_body = to_arrow_stream({"Id": [2, 2, None, 2**40]})
    data_dir = recorder.run(2, {"t": invalid_body})
    for _ in range(2):
        groups.ingest_group_checked(spark, data_dir, warehouse)
    (rejected,) = warehouse.table("refused_snapshots").read().collect()
    assert (len(rejected.reasons), rejected.body, ids(warehouse, "t")) == (
        3,
        invalid_body,
        [1],
    )


def test_ingest_table_preserves_rows_on_failed_read_and_reports_cast_failures(
    spark, recorder, warehouse, tmp_path
):
    tables.ingest_table(spark, recorder.run(5, {"Customers": [1, 2**40]}), warehouse)
    assert_same_rows(
        warehouse.table("customers_misfits").read().select("column_name", "n_values"),
        [("Id", 1)],
    )
    for folder, day, status in [("failed", 6, 500), ("older", 1, 200)]:
        ingested_df = tables.ingest_table(
            spark,
            ResponseRecorder(tmp_path / folder).run(
                day, {"Customers": [7]}, status=status
            ),
            warehouse,
        )
        assert_same_rows(ingested_df.select("id"), [(1,), (None,)])
    assert (
        tables.ingest_table(
            spark, recorder.run(7, {"Customers": b""}), warehouse
        ).count()
        == 0
    )
    assert tables.ingest_table(spark, str(tmp_path / "older"), warehouse).count() == 0


def test_archive_preserves_raw_bodies_and_expiration_is_idempotent(
    spark, odd_dir, warehouse
):
    source_files = {
        file: file.read_bytes()
        for file in Path(odd_dir).glob("read_responses.parquet/*")
    }
    retained = (
        tables.expire_snapshots(spark, odd_dir, warehouse)
        .filter("action IN ('current', 'previous')")
        .collect()
    )
    bodies = {
        row["fetch_id"]: row["body"]
        for row in read_table_rows(odd_dir, "read_responses")
    }
    archive_df = warehouse.table("read_archive").read()
    assert_same_rows(
        archive_df.select("fetch_id", "body"),
        [(row.fetch_id, bodies[row.fetch_id]) for row in retained],
    )
    assert_same_rows(tables.expire_reads(archive_df, warehouse), retained)
    assert source_files == {file: file.read_bytes() for file in source_files}


def test_invalid_responses_are_reported_without_duplicates_on_rerun(
    spark, odd_dir, warehouse
):
    log = brute_force.load(odd_dir)
    undecodable = [read for read in log.read if read.answered and not read.good]
    cases = [
        (
            discovery.catalog_tables,
            "failed_listing_requests",
            "request_id",
            [r for r in log.listing if not r.good],
        ),
        (
            discovery.catalog_columns,
            "failed_schema_requests",
            "request_id",
            [r for r in log.schema if not r.good],
        ),
        (
            discovery.catalog_metadata,
            "failed_metadata_requests",
            "request_id",
            [r for r in log.metadata if not r.good],
        ),
        (checks.payload_integrity, "quarantined_payloads", "fetch_id", undecodable),
        (
            scans.decode_arrow,
            "undecodable_payloads",
            "fetch_id",
            [r for r in undecodable if r.table_name == "InvoiceLines"],
        ),
    ]
    for job, table, id_column, expected in cases:
        for _ in range(2):
            job(spark, odd_dir, warehouse)
        assert_same_rows(
            warehouse.table(table).read().select(id_column),
            [(response.id,) for response in expected],
        )
    assert_same_rows(
        warehouse.table("quarantined_payloads").read().select("body"),
        [(read.body,) for read in undecodable],
    )
    health.request_errors(spark, odd_dir, warehouse)
    assert_same_rows(
        health.request_errors(spark, odd_dir, warehouse),
        list(brute_force.request_errors(log)),
    )


def test_discovery_overwrites_catalog_and_warns_on_unknown_types(
    spark, recorder, warehouse, caplog
):
    discovery.discover_catalog(spark, recorder.run(1, {"old": [1]}), warehouse)
    assert "unknown types" not in caplog.text
    discovery.discover_catalog(
        spark,
        recorder.run(2, {"new": [1]}, [{"name": "Id", "type": "geography"}]),
        warehouse,
    )
    assert collect_rows(
        warehouse.table("catalog").read().select("table_name", "unknown_types")
    ) == [("new", ("geography",))]
    assert "geography" in caplog.text


def test_live_ingestion_requests_each_endpoint_once_and_does_not_persist_tokens(
    spark, service, warehouse, tmp_path
):
    connections = [
        dict(connection_id=1, base_url=f"{BASE_URL}//", token=TOKEN, verify_ssl="off"),
        dict(connection_id=2, base_url=BASE_URL, token="made-up-revoked-token"),
        dict(connection_id=3, base_url=BASE_URL, token=""),
        dict(connection_id=4, base_url="///", token=TOKEN),
        dict(connection_id=5, base_url="https://[no-address", token=TOKEN),
    ]
    data_dir = odd_tables.write(
        tmp_path / "connections", {"source_connections": connections}
    )
    service.serve_listing("fin/Rates", "fin/Rates", "down", "error", "..")
    for name in ("fin/Rates", "down", "error"):
        service.serve_table(
            name, [("Id", "long")], to_arrow_stream({"Id": pa.array([1, 2], pa.int8())})
        )
    service.serve("tables/down/metadata", b"", status=None)
    service.serve("tables/error/read", f"no luck for {TOKEN}".encode(), status=500)

    report = groups.ingest_group_live(spark, data_dir, warehouse, service.session)
    expected = [
        (1, "fin/Rates", None),
        (1, "down", "metadata"),
        (1, "error", "read"),
        (1, "..", "schema"),
    ]
    expected += [
        (2, None, "listing"),
        (3, None, "options"),
        (4, None, "listing"),
        (5, None, "listing"),
    ]
    assert_same_rows(
        report.select("connection_id", "table_name", "failed_step"), expected
    )
    assert ids(warehouse, "fin/Rates") == [1, 2]
    authorized = [
        request
        for request in service.requests()
        if request["Authorization"] == f"Bearer {TOKEN}"
    ]
    assert (
        set(Counter(request["url"] for request in authorized).values()) == {1}
        and len(authorized) == 1 + 3 + 2 + 3
    )
    assert all(
        request["verify"] is False and request["timeout"] == [30, 600]
        for request in authorized
    )
    assert not any(TOKEN in str(table.read().collect()) for table in warehouse.tables())

    service.serve("tables/fin%2FRates/read", to_arrow_stream({"Id": [3]}))
    groups.ingest_group_live(spark, data_dir, warehouse, service.session)
    assert ids(warehouse, "fin/Rates") == [3]


def test_payload_over_inline_limit_is_fully_ingested_from_file(
    spark, service, warehouse, recorder, monkeypatch
):
    monkeypatch.setattr(crawler, "INLINE_BODY_BYTES", 2000)
    large_body = to_arrow_stream({"Id": [*range(50_000), 2**40]}, batch_rows=700)
    bodies = {
        "small": to_arrow_stream({"Id": [1]}),
        "large": large_body,
        "cut": large_body[:-8],
        "page": b"<html>" * 1000,
    }
    service.serve_listing(*bodies)
    for name, payload in bodies.items():
        service.serve_table(name, [("Id", "integer")], payload)
    report = groups.ingest_group_live(
        spark, str(recorder.folder), warehouse, service.session
    )
    expected = [
        ("small", None, 1),
        ("large", None, 50_001),
        ("cut", "read", None),
        ("page", "read", None),
    ]
    assert_same_rows(report.select("table_name", "failed_step", "n_rows"), expected)
    assert_same_rows(
        Targets(warehouse).read(1, "large"), [(n,) for n in (*range(50_000), None)]
    )
    assert (
        Targets(warehouse).held().filter("table_name = 'large'").first().n_misfits == 1
    )
    assert (
        warehouse.table("crawled_tables").read().filter("length(body) > 2000").isEmpty()
    )


def test_older_payloads_are_decoded_only_when_latest_is_invalid(
    spark, recorder, monkeypatch
):
    recorder.run(1, {"sound": b"superseded", "cut": [1], "lost": b"<html>"})
    data_dir = recorder.run(
        2, {"sound": [2], "cut": to_arrow_stream({"Id": [3]})[:-8], "lost": b"<html>"}
    )

    class AssertingPayload(Payload):
        def __init__(self, body):
            assert body != b"superseded"
            super().__init__(body)

    monkeypatch.setattr(payloads, "Payload", AssertingPayload)
    latest_df = get_latest_snapshots(
        read_table(spark, data_dir, "read_responses")
    ).select("table_name", "body")
    assert_same_rows(
        latest_df,
        [
            ("sound", to_arrow_stream({"Id": [2]})),
            ("cut", to_arrow_stream({"Id": [1]})),
        ],
    )


def test_large_payload_is_compared_in_chunks(spark, recorder):
    n_rows = 300_000
    recorder.run(
        1, {"t": to_arrow_stream({"Id": range(n_rows), "V": ["same"] * n_rows})}
    )
    next_snapshot = {
        "Id": [*range(1, n_rows + 1), 5],
        "V": [*["same"] * n_rows, "last of its key"],
    }
    data_dir = recorder.run(2, {"t": to_arrow_stream(next_snapshot, batch_rows=70_000)})
    counts = comparisons.group_change_counts(spark, data_dir).first()
    assert (
        counts.n_inserted,
        counts.n_updated,
        counts.n_deleted,
        counts.n_unchanged,
    ) == (1, 1, 1, n_rows - 2)


def test_merge_evolves_target_schema_and_soft_deletes_rows(spark, recorder, warehouse):
    def make_column(name, declared_type):
        return {"name": name, "type": declared_type}

    def run_merge(day, values, *columns):
        data_dir = recorder.run(
            day, {"t": to_arrow_stream(values), f"day {day}": []}, columns
        )
        report = (
            merging.merge_group(spark, data_dir, warehouse)
            .filter("table_name = 't'")
            .first()
        )
        return report[3:], MergedTargets(warehouse).read(1, "t")

    first_snapshot = {
        "Id": pa.array([1, 2, None, 2], pa.int8()),
        "Old": [b"a", b"b", b"c", b"\xff"],
    }
    report, df = run_merge(
        1, first_snapshot, make_column("Id", "byte"), make_column("Old", "binary")
    )
    assert report == ("merged", 2, 0, ["Id", "Old"])
    assert_same_rows(df, [(1, b"a", False), (2, b"\xff", False)])
    initial_files = set(warehouse.table("merged_targets").read().inputFiles())

    second_snapshot = {"At": [odd_tables.START, None], "Id": [2, 2**40]}
    report, df = run_merge(
        2, second_snapshot, make_column("At", "timestamp"), make_column("Id", "long")
    )
    assert report == ("merged", 2, 1, ["Id", "Old", "At"])
    assert df.dtypes == [
        ("Id", "bigint"),
        ("Old", "binary"),
        ("At", "timestamp"),
        ("_deleted", "boolean"),
    ]
    assert_same_rows(
        df,
        [
            (1, b"a", None, True),
            (2, b"\xff", odd_tables.START, False),
            (2**40, None, None, False),
        ],
    )
    assert initial_files <= set(warehouse.table("merged_targets").read().inputFiles())

    assert run_merge(3, {"Id": [1]}, make_column("Id", "long"))[0] == (
        "merged",
        1,
        2,
        ["Id", "Old", "At"],
    )
    report, df = run_merge(4, {"N": [7, 7]}, make_column("N", "short"))
    assert report == ("replaced", 2, 0, ["N"]) and collect_rows(df) == [(7, False)] * 2
    assert [
        row["values"] for row in warehouse.table("unkeyed_rows").read().collect()
    ] == [{"Id": None, "Old": "63"}]
