"""Snapshot reconciliation checks: primary keys, referential integrity and control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdock.operators import declarations
from snapdock.operators.hierarchy import resolve_roots
from snapdock.operators.snapshots import SnapshotLog, get_latest_rows
from snapdock.sources.tables import ACCOUNT_KEY, POSTING_KEY, POSTING_VALUES, read_table

# The key columns and the column to sum for each table.
CONTROL_COLUMNS = {
    "account_snapshots": (ACCOUNT_KEY, "balance"),
    "posting_snapshots": (POSTING_KEY, "amount"),
    "stock_snapshots": ([], "quantity"),
}


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate posting keys per snapshot, and whether their rows are identical or conflicting.

    Keys are counted first to avoid shuffling the value columns of valid rows.
    """
    postings = read_table(spark, data_dir, "posting_snapshots")
    key = ["snapshot_id", *POSTING_KEY]
    return declarations.check_primary_key(
        declarations.find_key_violation_candidates(postings, key), key, POSTING_VALUES
    )


def orphan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts referenced by postings but missing from that snapshot, and the nearest snapshots containing them.

    A group's tables are read sequentially, so orphans can occur even when the source itself is consistent.
    """
    log = SnapshotLog.stored(spark, data_dir)
    key = ["snapshot_id", "account_id"]
    postings = read_table(spark, data_dir, "posting_snapshots").selectExpr(
        *key, "amount", "true AS is_posting"
    )
    accounts = read_table(spark, data_dir, "account_snapshots").selectExpr(
        *key, "null", "false"
    )
    grouped = (
        log.rows(postings.union(accounts))
        .filter("account_id IS NOT NULL")
        .groupBy(*key)
    )
    totals = grouped.agg(
        F.count_if("is_posting").alias("n_rows"),
        F.sum("amount").cast("decimal(38,4)").alias("total_amount"),
        F.expr("max(if(is_posting, null, snapshot_id)) AS seen_in"),
    )
    account_window = Window.partitionBy("account_id")
    nearest_snapshot_ids = {
        "last_seen_id": F.max("seen_in").over(account_window.orderBy("snapshot_id")),
        "next_seen_id": F.min("seen_in").over(
            account_window.orderBy(F.desc("snapshot_id"))
        ),
    }
    return (
        totals.withColumns(nearest_snapshot_ids)
        .filter("seen_in IS NULL")
        .drop("seen_in")
    )


def snapshot_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct key count and exact control total per logged snapshot and table.

    Includes the change in row count and control total since the previous complete snapshot.
    """
    log = read_table(spark, data_dir, "snapshot_log")
    all_totals = None
    for table, (key, sum_column) in CONTROL_COLUMNS.items():
        totals = (
            read_table(spark, data_dir, table)
            .groupBy("snapshot_id")
            .agg(
                F.count("*").alias("n_rows"),
                (F.count_distinct(*key) if key else F.lit(None)).alias("n_keys"),
                F.sum(sum_column).alias("total"),
            )
        )
        table_totals = log.join(totals, "snapshot_id", "left").selectExpr(
            "snapshot_id",
            f"'{table}' AS table_name",
            "complete",
            "coalesce(n_rows, 0) AS n_rows",
            f"bigint({'coalesce(n_keys, 0)' if key else 'null'}) AS n_keys",
            "cast(coalesce(total, 0) AS decimal(36,4)) AS control_total",
        )
        all_totals = (
            table_totals if all_totals is None else all_totals.union(table_totals)
        )
    window = (
        Window.partitionBy("table_name")
        .orderBy("snapshot_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = F.last(
        F.expr("if(complete, struct(n_rows, control_total), null)"), ignorenulls=True
    ).over(window)
    return all_totals.withColumn("before", previous).selectExpr(
        "snapshot_id",
        "table_name",
        "complete",
        "n_rows",
        "n_keys",
        "cast(control_total AS decimal(38,4)) AS control_total",
        "n_rows - before.n_rows AS row_change",
        "cast(control_total - before.control_total AS decimal(38,4)) AS total_change",
    )


def account_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of every current account, flagging missing ancestors (``broken``) and cycles (``ring``)."""
    accounts = SnapshotLog.stored(spark, data_dir).current_rows(
        read_table(spark, data_dir, "account_snapshots")
    )
    return resolve_roots(
        get_latest_rows(accounts, ACCOUNT_KEY, ["parent_id"]), "account_id", "parent_id"
    )
