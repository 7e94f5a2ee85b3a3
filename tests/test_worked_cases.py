"""Tests for snapshot jobs on small inputs with hand-computed results, and on large logs and tables."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapdock.operators.keys import find_minimal_keys
from snapdock.operators.snapshots import SnapshotLog, changes
from snapdock.plans.snapshots import history, landing, reconciliation
from snapdock.streaming import snapshots
from tests import odd_tables
from tests.helpers import assert_same_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def snapshot_timestamp(snapshot_id):
    """Return the timestamp of snapshot n: 23:30 UTC on day n, where day 1 is 2025-02-01."""
    return datetime(2025, 2, 1, 23, 30, tzinfo=timezone.utc) + timedelta(
        days=snapshot_id - 1
    )


def with_row_ids(column_names, rows):
    return [
        dict(zip(column_names.split(), row), row_id=row_id)
        for row_id, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    """Write sample tables where snapshots 10, 12 and 14 are complete, 11 was interrupted and 15 is in progress."""
    accounts = [
        (10, 1, "first read"),
        (10, 1, "Ann"),
        (10, 2, "Bo"),
        (10, None, "no key"),
        (11, 1, "unfinished"),
        (12, 1, "ann"),
        (14, 1, "ann"),
        (14, 2, "Bo"),
        (14, 3, None),
        (15, 9, "unfinished"),
    ]
    postings = [
        (10, 1, 1, 1, JANUARY, Decimal(5)),
        (10, 2, 1, 2, FEBRUARY, Decimal(7)),
        (10, 3, 1, 2, None, Decimal(1)),
        (11, 1, 1, 1, JANUARY, Decimal(99)),
        (12, 1, 1, 1, JANUARY, Decimal(6)),
        (12, 3, 1, 2, None, Decimal(1)),
        (12, None, 1, 3, None, Decimal(2)),
        (14, 1, 1, 1, JANUARY, Decimal(6)),
        (14, 2, 1, 2, date(2025, 2, 13), Decimal(7)),
        (14, 4, 1, 1, date(2025, 2, 12), None),
        (14, 4, 1, 8, date(2025, 2, 20), None),
    ]
    stock = [
        (10, "A", 1),
        (10, "A", 1),
        (10, "B", 4),
        (11, "C", 9),
        (12, "A", 1),
        (12, "B", 4),
    ]
    tables = {
        "snapshot_log": [
            dict(snapshot_id=n, taken_at=snapshot_timestamp(n), complete=n % 2 == 0)
            for n in (10, 11, 12, 14, 15)
        ],
        "account_snapshots": with_row_ids("snapshot_id account_id name", accounts),
        "posting_snapshots": with_row_ids(
            "snapshot_id document_id line_no account_id posted_on amount", postings
        ),
        "stock_snapshots": [
            dict(snapshot_id=n, site_code=site, quantity=quantity)
            for n, site, quantity in stock
        ],
    }
    return odd_tables.write(tmp_path_factory.mktemp("worked"), tables)


CASES = [
    (
        history.upsert_snapshots,
        "document_id account_id first_snapshot_id last_snapshot_id deleted_in",
        [
            (1, 1, 10, 14, None),
            (2, 2, 10, 14, None),
            (3, 2, 10, 12, 14),
            (4, 8, 14, 14, None),
        ],
    ),
    (
        history.snapshot_changes,
        "snapshot_id document_id change amount old_amount",
        [
            (12, 1, "update", 6, 5),
            (12, 2, "delete", 7, 7),
            (14, 2, "insert", 7, None),
            (14, 3, "delete", 1, 1),
            (14, 4, "insert", None, None),
        ],
    ),
    (
        history.account_history,
        "account_id version name valid_from valid_to",
        [
            (1, 1, "Ann", snapshot_timestamp(10), snapshot_timestamp(12)),
            (1, 2, "ann", snapshot_timestamp(12), None),
            (2, 1, "Bo", snapshot_timestamp(10), snapshot_timestamp(12)),
            (2, 2, "Bo", snapshot_timestamp(14), None),
            (3, 1, None, snapshot_timestamp(14), None),
        ],
    ),
    (
        snapshots.stream_snapshot_changes,
        "snapshot_id account_id change name",
        [
            (10, 1, "insert", "Ann"),
            (10, 2, "insert", "Bo"),
            (12, 1, "update", "ann"),
            (12, 2, "delete", None),
            (14, 2, "insert", "Bo"),
            (14, 3, "insert", None),
        ],
    ),
    (
        history.point_in_time_join,
        "row_id basis account_snapshot_id name",
        [
            (7, "earliest", 10, "Ann"),
            (8, "as_of", 10, "Bo"),
            (9, "as_of", 12, "ann"),
            (10, "none", None, None),
        ],
    ),
    (
        history.keyless_snapshot_diff,
        "snapshot_id site_code n_before n_after",
        [(12, "A", 2, 1), (14, "A", 1, 0), (14, "B", 1, 0)],
    ),
    (
        history.restated_months,
        "snapshot_id posted_month amount_before amount_after",
        [(12, JANUARY, 5, 6)],
    ),
    (
        reconciliation.orphan_postings,
        "snapshot_id account_id n_rows last_seen_id next_seen_id",
        [(12, 2, 1, 10, 14), (12, 3, 1, None, 14), (14, 8, 1, None, None)],
    ),
    (
        landing.refresh_table,
        "snapshot_id outcome held_snapshot_id n_rows total_quantity",
        [
            (10, "replaced", 10, 3, 6),
            (11, "kept", 10, 3, 6),
            (12, "replaced", 12, 2, 5),
            (14, "replaced", 14, 0, 0),
            (15, "kept", 14, 0, 0),
        ],
    ),
    (landing.land_snapshot, "row_id", [(7,), (8,), (9,), (10,)]),
]


@pytest.mark.parametrize(
    "job, columns, expected", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_job_matches_hand_computed_result(spark, worked_dir, job, columns, expected):
    assert_same_rows(job(spark, worked_dir).select(*columns.split()), expected)


def test_null_and_duplicate_keys_are_reported_with_variant_counts(spark, tmp_path):
    valid_rows = [(1, 1, 1, "open", "a"), (2, 1, 1, "open", "a")]
    invalid_rows = [
        (None, 1, 1, "open", "a"),
        (1, 2, 1, "open", "a"),
        (1, 2, 1, "open", "A"),
        (1, 2, 1, "open", "a "),
        (1, 2, 1, "open", "a"),
        (1, 3, 1, None, "a"),
        (1, 3, 1, "a", None),
        (1, 3, 1, None, None),
        (1, 3, 1, None, ""),
        (1, None, 4, None, None),
        (1, 4, None, None, None),
        (1, None, None, None, None),
        (1, None, None, None, None),
    ]
    postings = with_row_ids(
        "snapshot_id document_id line_no stage memo", valid_rows + invalid_rows
    )
    data_dir = odd_tables.write(tmp_path, {"posting_snapshots": postings[:2]})
    assert reconciliation.check_primary_key(spark, data_dir).isEmpty()
    # Duplicate the second posting in another file, with the same row_id.
    odd_tables.write(tmp_path, {"posting_snapshots": postings[1:]})
    expected = [
        (2, 1, 1, "duplicate", 2, 1),
        (1, 2, 1, "duplicate", 4, 3),
        (1, 3, 1, "duplicate", 4, 4),
        (None, 1, 1, "null_key", 1, 1),
        (1, None, 4, "null_key", 1, 1),
        (1, 4, None, "null_key", 1, 1),
        (1, None, None, "null_key", 2, 1),
    ]
    assert_same_rows(reconciliation.check_primary_key(spark, data_dir), expected)


@pytest.mark.parametrize("n_snapshots", [0, 1, 2, 11, 12, 13, 23])
def test_consecutive_snapshots_are_diffed_exactly_once(spark, n_snapshots):
    log = SnapshotLog(
        spark.range(n_snapshots).selectExpr(
            "id AS snapshot_id", "timestamp_seconds(id) AS taken_at"
        )
    )
    df = spark.range(30).selectExpr(
        "id AS row_id", "id AS snapshot_id", "1 AS key", "id AS value"
    )
    updates = [(n, n - 1, n) for n in range(1, n_snapshots)]
    for include_initial, expected in (
        (False, updates),
        (True, [(0, None, 0), *updates][:n_snapshots]),
    ):
        changes_df = changes(df, ["key"], ["value"], log, include_initial)
        assert_same_rows(
            changes_df.select("snapshot_id", "before.value", "after.value"), expected
        )


def test_diff_query_plan_stays_small_for_long_snapshot_log(spark):
    n_snapshots = 120_000
    log = SnapshotLog(
        spark.range(n_snapshots).selectExpr(
            "id * 2 AS snapshot_id", "timestamp_seconds(id) AS taken_at"
        )
    )
    exprs = ("id AS row_id", "id AS snapshot_id", "1 AS key", "id DIV 2000 AS value")
    df = spark.range(2 * n_snapshots).selectExpr(*exprs)
    changes_df = changes(df, ["key"], ["value"], log)
    assert_same_rows(
        changes_df.select("snapshot_id"),
        [(n,) for n in range(2000, 2 * n_snapshots, 2000)],
    )
    assert len(changes_df._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    assert log.current_rows(df).first().row_id == 2 * n_snapshots - 2


def test_point_in_time_join_handles_hot_key_with_thousands_of_snapshots(
    spark, tmp_path
):
    n = 3000
    accounts = [
        (snapshot_id, 1, f"name {snapshot_id}") for snapshot_id in range(1, n + 1)
    ]
    postings = [(n, 1, FEBRUARY + timedelta(days=i % n)) for i in range(10 * n)]
    tables = {
        "snapshot_log": [
            dict(snapshot_id=row[0], taken_at=snapshot_timestamp(row[0]), complete=True)
            for row in accounts
        ],
        "account_snapshots": with_row_ids("snapshot_id account_id name", accounts),
        "posting_snapshots": with_row_ids("snapshot_id account_id posted_on", postings),
    }
    joined_df = history.point_in_time_join(spark, odd_tables.write(tmp_path, tables))
    assert_same_rows(
        joined_df.select("row_id", "name"),
        [(i, f"name {i % n + 1}") for i in range(10 * n)],
    )
    assert (
        "collect_list" not in joined_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize("n_copies", [1, 2500])
def test_point_in_time_join_handles_edge_cases_and_duplicate_postings(
    spark, tmp_path, n_copies
):
    # Snapshot 3 was taken before snapshot 2, snapshot 4 is incomplete, and snapshot 5 is logged twice.
    log = [(1, 10), (2, 14), (3, 12), (4, 15), (5, 20), (5, 20)]
    accounts = with_row_ids(
        "snapshot_id account_id name",
        [
            (1, 1, "read first"),
            (1, 1, None),
            (2, 1, "second"),
            (3, 1, "third"),
            (4, 1, "unfinished"),
            (2, 2, "lowest id"),
            (3, 2, "oldest"),
            (4, 3, "unfinished"),
            (1, None, "no key"),
            (5, 4, "b"),
        ],
    )
    cases = [
        (1, 9, "earliest", 1, None),
        (1, 10, "as_of", 1, None),
        (1, 12, "as_of", 3, "third"),
        (1, 28, "as_of", 3, "third"),
        (1, None, "earliest", 1, None),
        (2, 11, "earliest", 2, "lowest id"),
        (3, 28, "none", None, None),
        (None, 28, "none", None, None),
        (None, None, "none", None, None),
        (4, 19, "earliest", 5, "b"),
        (4, 20, "as_of", 5, "b"),
    ]
    postings = [
        (5, account_id, day and FEBRUARY.replace(day=day))
        for account_id, day, *_ in cases
    ]
    tables = {
        "snapshot_log": [
            dict(snapshot_id=n, taken_at=snapshot_timestamp(day), complete=n != 4)
            for n, day in log
        ],
        "account_snapshots": [*accounts, accounts[-1] | {"name": "a"}],
        "posting_snapshots": with_row_ids("snapshot_id account_id posted_on", postings)
        * n_copies,
    }
    joined_df = history.point_in_time_join(spark, odd_tables.write(tmp_path, tables))
    expected = [(row_id, *case[2:]) for row_id, case in enumerate(cases)]
    assert_same_rows(
        joined_df.select("row_id", "basis", "account_snapshot_id", "name"),
        expected * n_copies,
    )


def test_find_minimal_keys_supports_more_than_64_columns(spark):
    columns = {f"c{n}": F.lit(0) for n in range(70)} | {
        "c3": F.expr("id % 5"),
        "c69": F.expr("id DIV 5"),
    }
    df = spark.range(25).withColumns({**columns, "c66": F.col("id"), "scope": F.lit(1)})
    assert find_minimal_keys(df, list(columns), within="scope") == [
        ["c3", "c69"],
        ["c66"],
    ]
