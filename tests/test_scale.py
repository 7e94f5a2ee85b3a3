"""Tests for behavior that only matters on a cluster: task failures, key skew, and scans and shuffles in query plans."""

import math
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from snapdock.__main__ import jobs
from snapdock.operators import joins
from snapdock.operators.sequences import with_previous
from snapdock.plans.ingestion import groups
from snapdock.plans.payloads import scans
from snapdock.plans.snapshots import history
from snapdock.sinks import targets
from snapdock.sinks.files import typed_files
from snapdock.sinks.folder import GroupPublisher
from snapdock.sources.datasource import snapshot_scan
from tests import brute_force, odd_tables
from tests.helpers import assert_same_rows, run_sql, read_job_sql, read_table_rows
from tests.test_buckets import nodes

# Read-only jobs, whose work is fully visible in the query plan of the returned DataFrame.
LAZY_JOBS = {
    name: job
    for name, job in jobs().items()
    if "warehouse" not in job.__code__.co_varnames
}


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name):
        result_df = LAZY_JOBS[name](spark, odd_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_files_from_failed_ingestion_task_are_ignored(
    spark, odd_dir, warehouse, monkeypatch
):
    def make_flaky_writer(folder, make_writer=typed_files):
        write = make_writer(folder).compute

        def write_then_fail_once(rows, payloads):
            files = write(rows, payloads)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            return files

        return make_writer(folder)._replace(compute=write_then_fail_once)

    monkeypatch.setattr("snapdock.sinks.files.typed_files", make_flaky_writer)
    groups.refresh_group(spark, odd_dir, warehouse)
    targets_df = targets.Targets(warehouse).held()
    expected = brute_force.newest(brute_force.load(odd_dir).successes)
    assert_same_rows(
        targets_df.select("fetch_id", "n_rows"),
        [(read.id, read.n_rows) for read in expected.values()],
    )
    written_files = list(Path(warehouse.folder.path, "target_files").rglob("*.parquet"))
    assert (
        len(written_files)
        == 2 * len(expected)
        == 2 * targets_df.select("location").distinct().count()
    )


def test_files_from_failed_publish_task_are_ignored(spark, tmp_path):
    def fail_once_on_last_batch(batches):
        for i, batch in enumerate(batches):
            if i == 4 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            yield batch

    publisher = GroupPublisher(spark, str(tmp_path), part_bytes=1)
    publisher.publish(
        "t",
        spark.range(0, 100_000, numPartitions=2).mapInArrow(
            fail_once_on_last_batch, "id bigint"
        ),
    )
    totals = (
        snapshot_scan(spark, publisher.options, "t")
        .agg(F.count("*"), F.count_distinct("id"))
        .first()
    )
    assert tuple(totals) == (100_000, 100_000)


@pytest.mark.parametrize(
    "limit, is_shuffled", [(joins.MAX_BROADCAST_IDS, False), (0, True)]
)
def test_decoding_large_log_shuffles_only_above_broadcast_limit(
    spark, odd_dir, tmp_path, settings, monkeypatch, capsys, limit, is_shuffled
):
    reads = read_table_rows(odd_dir, "read_responses")
    for part in range(3):
        data_dir = odd_tables.write(
            tmp_path, {"read_responses": reads[part::3] + reads[:40]}
        )
    settings("spark.sql.files.maxPartitionBytes", "1k")
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    decoded_df = scans.decode_arrow(spark, data_dir)
    decoded_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled
    assert_same_rows(
        decoded_df, list(brute_force.decode_arrow(brute_force.load(odd_dir)))
    )


def test_with_previous_distributes_hot_key_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    time_offset = F.lit(timedelta(seconds=1)) * F.col("id") * 20
    reads_df = spark.range(40_000).select(
        F.lit("hot").alias("key"),
        F.col("id").alias("fetch_id"),
        (F.lit(odd_tables.START) + time_offset).alias("requested_at"),
    )
    lagged_df = with_previous(reads_df, ["key"], ["fetch_id"])
    assert lagged_df.filter(
        "NOT previous.fetch_id <=> nullif(fetch_id, 0) - 1"
    ).isEmpty()
    partition_counts_df = lagged_df.groupBy(F.spark_partition_id()).agg(
        F.count("previous").alias("n")
    )
    assert partition_counts_df.agg(F.max("n")).first()[0] < 40_000 / 4


def write_ledger(output_dir, account_ids, posting_account_ids):
    """Write three weekly account snapshots, plus postings spread over the surrounding 50 days."""
    log = [
        dict(
            snapshot_id=n, taken_at=odd_tables.START + timedelta(weeks=n), complete=True
        )
        for n in range(3)
    ]
    accounts = [
        dict(
            row_id=n,
            snapshot_id=n // len(account_ids),
            account_id=account_id,
            name=f"name {n}",
        )
        for n, account_id in enumerate(account_ids * 3)
    ]
    postings = [
        dict(
            row_id=n,
            snapshot_id=2,
            account_id=account_id,
            posted_on=odd_tables.START.date() + timedelta(n % 50 - 25),
        )
        for n, account_id in enumerate(posting_account_ids)
    ]
    return odd_tables.write(
        output_dir,
        {
            "snapshot_log": log,
            "account_snapshots": accounts,
            "posting_snapshots": postings,
        },
    )


def count_shuffled_records(executed_df):
    plan_nodes = nodes(executed_df._jdf.queryExecution().executedPlan())
    exchanges = [node for node, _ in plan_nodes if node.nodeName() == "Exchange"]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def test_as_of_join_shuffles_each_row_once(spark, tmp_path, settings):
    settings("spark.sql.adaptive.enabled", "false")
    data_dir = write_ledger(tmp_path, list(range(100)), list(range(101)) * 10)
    joined_df = history.point_in_time_join(spark, data_dir)
    assert_same_rows(
        joined_df.collect(), run_sql(read_job_sql(history.point_in_time_join), data_dir)
    )
    assert count_shuffled_records(joined_df) == 300 + 1010


@pytest.mark.parametrize(
    "hot_id, n_repeats, n_postings",
    [(7, 0, 60_000), (7, 9000, 0), (7, 9000, 60_000), (None, 9000, 60_000)],
)
def test_as_of_join_salts_and_deduplicates_hot_account(
    spark, tmp_path, settings, hot_id, n_repeats, n_postings
):
    settings("spark.sql.adaptive.enabled", "false")
    data_dir = write_ledger(
        tmp_path,
        [*range(200), *[hot_id] * n_repeats],
        [*range(200), *[hot_id] * n_postings],
    )
    joined_df = history.point_in_time_join(spark, data_dir)
    assert_same_rows(
        joined_df.collect(), run_sql(read_job_sql(history.point_in_time_join), data_dir)
    )
    n_salts = (
        math.ceil((n_postings + 1 + 3 * (n_repeats + 1)) / history.ROWS_PER_SALT)
        if hot_id
        else 0
    )
    assert count_shuffled_records(joined_df) == 200 + n_postings + 3 * (200 + n_salts)
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max("name"))
        .collect()
    )
    assert max(row.n for row in partition_counts) < (n_postings + 200) / 3


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_avoid_cartesian_joins_and_row_at_a_time_python(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ExistingRDD",
        plan_of(name),
    )


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("snapshot_scan_all_types", "EqualTo(table_name,DeviceReadings)", "logged_at"),
        ("approx_hot_keys", "EqualTo(snapshot_id,", "memo"),
        ("restated_months", "GreaterThanOrEqual(snapshot_id,", "memo"),
        ("point_in_time_join", "EqualTo(snapshot_id,", "notes"),
        ("approx_read_latency", "LessThan(http_status,400)", "run_id"),
        ("check_not_null", "LessThan(http_status,400)", "elapsed_ms"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert any(
        pushed in line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert not any(
        unread in line for line in plan.splitlines() if line.startswith("ReadSchema")
    )


@pytest.mark.parametrize(
    "name",
    [
        "check_not_null",
        "check_declared_keys",
        "key_declaration_audit",
        "snapshot_scan_join",
    ],
)
def test_decoded_responses_are_not_broadcast(plan_of, name):
    # Semi-joins are exempt because they broadcast only IDs, which are counted beforehand.
    assert not re.search(r"Broadcast\w+Join (?!LeftSemi)[A-Z]", plan_of(name))


@pytest.mark.parametrize("name", ["schema_drift", "catalog_changes", "delete_feed"])
def test_json_document_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1
