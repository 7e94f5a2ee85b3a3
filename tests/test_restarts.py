"""Tests that stateful batch and streaming jobs reach the same final state across incremental runs and crashes."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from snapdock.plans.ingestion import merging
from snapdock.plans.snapshots import history, landing
from snapdock.sinks.targets import Targets
from snapdock.sinks.warehouse import Table
from snapdock.streaming import responses, snapshots
from tests import brute_force, odd_tables
from tests.helpers import (
    assert_same_rows,
    remove_last_checkpoint_commit,
    run_sql,
    read_job_sql,
    read_table_rows,
)

SNAPSHOT_TABLES = [
    "snapshot_log",
    "account_snapshots",
    "posting_snapshots",
    "stock_snapshots",
]
RESPONSE_STREAMS = [
    responses.stream_group_ingest,
    responses.stream_snapshot_archive,
    responses.stream_read_errors,
    responses.stream_schema_versions,
]
SNAPSHOT_STREAMS = [
    snapshots.stream_snapshot_refresh,
    snapshots.stream_snapshot_changes,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def compute_expected_rows(job, data_dir):
    if hasattr(brute_force, job.__name__):
        return list(getattr(brute_force, job.__name__)(brute_force.load(data_dir)))
    return run_sql(read_job_sql(job), data_dir)


def split_snapshots_by_period(data_dir):
    """Yield the snapshot tables split into four periods. The first period has no complete snapshot."""
    ids = sorted(
        row["snapshot_id"] for row in read_table_rows(data_dir, "snapshot_log")
    )
    for period_ids in (ids[:1], ids[1:2], ids[2:9], ids[9:]):
        yield {
            t: [
                row
                for row in read_table_rows(data_dir, t)
                if row["snapshot_id"] in period_ids
            ]
            for t in SNAPSHOT_TABLES
        }


def versions(warehouse):
    return {table.name: table.versions() for table in warehouse.tables()}


def remove_superseded_versions(warehouse):
    for table in warehouse.tables():
        for location in table.superseded(keep=1):
            shutil.rmtree(location.removeprefix("file:"))


@parametrize_jobs([history.upsert_snapshots, history.account_history])
def test_snapshots_are_applied_incrementally(spark, odd_dir, warehouse, tmp_path, job):
    log = []
    for i, period_tables in enumerate(split_snapshots_by_period(odd_dir)):
        log += period_tables["snapshot_log"]
        data_dir = odd_tables.write(
            tmp_path / str(i), period_tables | {"snapshot_log": log}
        )
        job(spark, data_dir, warehouse)
    versions_before = versions(warehouse)
    assert_same_rows(
        job(spark, data_dir, warehouse), compute_expected_rows(job, odd_dir)
    )
    assert versions(warehouse) == versions_before


@parametrize_jobs(
    [
        history.upsert_snapshots,
        landing.refresh_table,
        landing.land_with_quarantine,
        merging.merge_group,
    ]
)
def test_rerun_recovers_from_crash_between_commits(
    spark, odd_dir, warehouse, monkeypatch, job
):
    original_commit, commit_calls = Table._commit, []

    def fail_on_second_commit(table, *args):
        commit_calls.append(table.name)
        if len(commit_calls) == 2:
            raise InterruptedError("made-up crash")
        return original_commit(table, *args)

    monkeypatch.setattr(Table, "_commit", fail_on_second_commit)
    with pytest.raises(InterruptedError):
        job(spark, odd_dir, warehouse)
    assert_same_rows(
        job(spark, odd_dir, warehouse), compute_expected_rows(job, odd_dir)
    )


@parametrize_jobs(RESPONSE_STREAMS)
def test_stream_handles_out_of_order_responses_and_batch_replay(
    spark, odd_dir, warehouse, tmp_path, job
):
    logs = {
        table: read_table_rows(odd_dir, table)
        for table in ("schema_responses", "read_responses")
    }
    for i in range(3):
        # Each batch also includes duplicate responses sampled from the entire log.
        batch_tables = {
            table: rows[i::3] + random.Random(i).sample(rows, 20)
            for table, rows in logs.items()
        }
        data_dir = odd_tables.write(tmp_path / "tables", batch_tables)
        job(spark, data_dir, warehouse)
        if i == 1:
            remove_last_checkpoint_commit(warehouse)
    assert_same_rows(
        job(spark, data_dir, warehouse), compute_expected_rows(job, odd_dir)
    )
    assert not list(tmp_path.glob("warehouse/checkpoints/*/state"))


def test_stream_ingests_and_quarantines_exactly_once_after_mid_batch_crash(
    spark, odd_dir, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Targets, "land", lambda *_: 1 / 0)
        responses.stream_group_ingest(spark, odd_dir, warehouse)
    responses.stream_group_ingest(spark, odd_dir, warehouse)
    log = brute_force.load(odd_dir)
    quarantined_df = (
        warehouse.table("quarantined_reads").read().select("fetch_id", "body")
    )
    assert_same_rows(
        quarantined_df, [(read.id, read.body) for read in log.read if not read.good]
    )
    for read in brute_force.current(log, "InvoiceLines")[:4]:
        target_df = Targets(warehouse).read(*read.source)
        assert (target_df.columns, target_df.count()) == (
            list(read.values),
            read.n_rows,
        )


def test_stream_reads_single_file_table(spark, odd_dir, tmp_path):
    (file,) = Path(odd_dir).glob("read_responses.parquet/*")
    shutil.copy(file, tmp_path / "read_responses.parquet")
    job = responses.stream_read_errors
    assert_same_rows(job(spark, str(tmp_path)), compute_expected_rows(job, odd_dir))


def test_snapshot_streams_reconcile_late_arriving_rows(spark, warehouse, tmp_path):
    def ingest_batch(snapshot_id, account_ids, logged):
        rows = [
            dict(row_id=snapshot_id * 10 + i, snapshot_id=snapshot_id, account_id=i)
            for i in account_ids
        ]
        log = (
            [dict(snapshot_id=snapshot_id, taken_at=odd_tables.START, complete=True)]
            if logged
            else []
        )
        data_dir = odd_tables.write(
            tmp_path / "tables", {"account_snapshots": rows, "snapshot_log": log}
        )
        return [job(spark, data_dir, warehouse) for job in SNAPSHOT_STREAMS]

    ingest_batch(1, [1], logged=True)
    target_df, _ = ingest_batch(1, [2], logged=False)
    assert_same_rows(target_df.select("account_id"), [(1,), (2,)])
    _, changes_df = ingest_batch(2, [1, 2], logged=True)
    assert_same_rows(
        changes_df.select("snapshot_id", "account_id", "change"),
        [(1, 1, "insert"), (2, 2, "insert")],
    )
    assert_same_rows(
        warehouse.table("late_account_rows").read().select("snapshot_id", "account_id"),
        [(1, 2)],
    )


def test_snapshots_can_be_rebuilt_from_baseline_and_change_feed(
    spark, odd_dir, warehouse, tmp_path
):
    log = read_table_rows(odd_dir, "snapshot_log")
    postings = read_table_rows(odd_dir, "posting_snapshots")
    complete_ids = sorted(row["snapshot_id"] for row in log if row["complete"])
    history.snapshot_changes(spark, odd_dir, warehouse)
    baseline = [row for row in postings if row["snapshot_id"] == complete_ids[0]]
    baseline_dir = odd_tables.write(
        tmp_path / "kept", {"snapshot_log": log, "posting_snapshots": baseline}
    )
    for as_of in (complete_ids[0] - 1, *complete_ids[::3]):
        as_of_log = [row for row in log if row["snapshot_id"] <= as_of]
        as_of_dir = odd_tables.write(
            tmp_path / str(as_of),
            {"snapshot_log": as_of_log, "posting_snapshots": postings},
        )
        rebuilt_df = history.rebuild_snapshot(spark, baseline_dir, warehouse, as_of)
        assert_same_rows(
            rebuilt_df, compute_expected_rows(history.rebuild_snapshot, as_of_dir)
        )


def test_fetches_are_merged_incrementally(spark, odd_dir, warehouse, tmp_path):
    reads = sorted(
        read_table_rows(odd_dir, "read_responses"),
        key=lambda read: (read["requested_at"], read["fetch_id"]),
    )
    documents = {
        table: read_table_rows(odd_dir, table)
        for table in ("schema_responses", "metadata_responses")
    }
    for i in range(3):
        batch_reads = reads[i * len(reads) // 3 : (i + 1) * len(reads) // 3]
        tables = documents | {"listing_responses": [], "read_responses": batch_reads}
        data_dir = odd_tables.write(tmp_path / str(i), tables)
        merging.merge_group(spark, data_dir, warehouse)
    versions_before = versions(warehouse)
    assert_same_rows(
        merging.merge_group(spark, odd_dir, warehouse),
        compute_expected_rows(merging.merge_group, odd_dir),
    )
    assert versions(warehouse) == versions_before


@pytest.mark.parametrize(
    "job, name",
    [
        (history.upsert_snapshots, "merged_postings"),
        (history.account_history, "account_history"),
    ],
)
def test_applying_snapshot_writes_only_changed_rows(
    spark, warehouse, tmp_path, job, name
):
    def apply_snapshot_and_list_files(snapshot_id, keys):
        base_rows = [
            dict(row_id=snapshot_id * 1000 + key, snapshot_id=snapshot_id)
            for key in keys
        ]
        tables = {
            "snapshot_log": [
                dict(snapshot_id=snapshot_id, taken_at=odd_tables.START, complete=True)
            ],
            "posting_snapshots": [
                dict(row, document_id=key, line_no=1)
                for row, key in zip(base_rows, keys)
            ],
            "account_snapshots": [
                dict(row, account_id=key) for row, key in zip(base_rows, keys)
            ],
        }
        assert (
            job(spark, odd_tables.write(tmp_path / "tables", tables), warehouse).count()
            == max(keys) + 1
        )
        return {
            file
            for file in warehouse.table(name).read().inputFiles()
            if "_replaced_keys" not in file
        }

    files_before = apply_snapshot_and_list_files(1, range(100))
    files_after = apply_snapshot_and_list_files(2, range(1, 101))
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 2
    )
