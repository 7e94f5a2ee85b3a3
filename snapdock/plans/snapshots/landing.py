"""Load the current snapshot, the latest one marked complete in the log, into warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.operators.snapshots import (
    SnapshotLog,
    get_latest_rows,
    filter_by_snapshot_ids,
)
from snapdock.sinks.warehouse import Table, Warehouse
from snapdock.sources.tables import (
    ACCOUNT_KEY,
    ACCOUNT_REQUIRED,
    POSTING_KEY,
    POSTING_VALUES,
    read_table,
)
from snapdock.storage import materialize


def land_sequentially(rows: DataFrame, log: SnapshotLog, target: Table) -> Table:
    """Overwrite ``target`` with each snapshot in ``log`` in order, starting after the last one loaded.

    The snapshot id is committed together with the data, so an interrupted run resumes from the next snapshot.
    """
    for snapshot_id in log.after(target.properties().get("snapshot_id")).ids():
        target.replace(
            filter_by_snapshot_ids(rows, [snapshot_id]), snapshot_id=snapshot_id
        )
    if not target.exists():
        target.replace(filter_by_snapshot_ids(rows, []))
    return target


def land_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the catalog table ``postings`` with the current snapshot, and return its contents.

    The previous snapshot is loaded first if it is missing, so there is always a version to roll back to.
    """
    log = SnapshotLog.stored(spark, data_dir)
    postings = read_table(spark, data_dir, "posting_snapshots")
    target = (warehouse or Warehouse.fresh(spark)).table("postings")
    return spark.table(land_sequentially(postings, log.newest(2), target).register())


def landed_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the current snapshot's keyed postings into a bucketed table, and return the resulting changes.

    ``keyed_postings`` holds the last row read for each key, and SQL joins on the key do not shuffle it. The previous
    snapshot is loaded first if it is missing. Delete records contain the key's last known values.
    """
    log = SnapshotLog.stored(spark, data_dir)
    postings = read_table(spark, data_dir, "posting_snapshots")
    target = (
        (warehouse or Warehouse.fresh(spark))
        .table("keyed_postings")
        .bucketed_by(POSTING_KEY)
    )
    pending_ids = list(
        log.newest(2).after(target.properties().get("snapshot_id")).ids()
    )
    # The diff needs two versions, so pad with empty ones if there are too few snapshots.
    for snapshot_id in [None] * (
        2 - len(target.versions()) - len(pending_ids)
    ) + pending_ids:
        latest_rows = get_latest_rows(
            filter_by_snapshot_ids(postings, [snapshot_id]), POSTING_KEY, POSTING_VALUES
        )
        target.replace(latest_rows, snapshot_id=snapshot_id)
    target.register()
    return target.changes(since=target.versions()[-2])


def refresh_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the ``stock`` table one snapshot at a time, and report its state after each logged attempt.

    A complete snapshot overwrites the table, even if it is empty. An incomplete one leaves the table unchanged.
    Metrics are computed once per version from the written data and stored in ``stock_figures``.
    """
    log = SnapshotLog.stored(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    target = land_sequentially(
        read_table(spark, data_dir, "stock_snapshots"), log, warehouse.table("stock")
    )
    metrics = warehouse.table("stock_figures")
    if new_versions := [
        version
        for version in target.versions()
        if version > metrics.properties().get("measured", 0)
    ]:
        written_rows = reduce(DataFrame.union, map(target.read, new_versions))
        totals = written_rows.groupBy(
            F.col("snapshot_id").alias("held_snapshot_id")
        ).agg(F.count("*").alias("n_rows"), F.sum("quantity").alias("total_quantity"))
        metrics.append(totals, measured=new_versions[-1])
    attempts = read_table(spark, data_dir, "snapshot_log").select(
        "snapshot_id",
        F.when(F.col("complete"), "replaced").otherwise("kept").alias("outcome"),
        F.expr(
            "max(if(complete, snapshot_id, null)) OVER (ORDER BY snapshot_id) AS held_snapshot_id"
        ),
    )
    report = attempts.join(metrics.read(), "held_snapshot_id", "left").fillna(
        0, ["n_rows", "total_quantity"]
    )
    return report.select(*attempts.columns, "n_rows", "total_quantity")


def with_dispositions(
    rows: DataFrame, key_columns: list[str], required: list[str]
) -> DataFrame:
    """Add ``null_columns`` and a ``disposition`` to each row: ``landed``, or the first rejection reason that applies.

    The last row per key is joined on the unique ``row_id``, so heavily duplicated keys do not cause skew.
    """
    keyed_rows = rows.dropna(subset=key_columns)
    last_rows = keyed_rows.groupBy(*key_columns).agg(F.max("row_id").alias("row_id"))
    superseded = materialize(
        keyed_rows.select("row_id").join(last_rows, "row_id", "left_anti")
    )
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in [*key_columns, *required]))
    )
    disposition = (
        F.when(F.arrays_overlap("null_columns", F.lit(key_columns)), "null_key")
        .when(F.col("_superseded"), "superseded")
        .when(F.size("null_columns") > 0, "null_required")
        .otherwise("landed")
    )
    return (
        rows.join(superseded.withColumn("_superseded", F.lit(True)), "row_id", "left")
        .withColumn("null_columns", null_columns)
        .select(*rows.columns, disposition.alias("disposition"), "null_columns")
    )


def land_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the current accounts that satisfy the key and not-null constraints into ``valid_accounts``.

    Rejected rows are written with all their columns to ``quarantined_accounts``. Returns each row's disposition.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    accounts = SnapshotLog.stored(spark, data_dir).current_rows(
        read_table(spark, data_dir, "account_snapshots")
    )
    rows = with_dispositions(accounts, ACCOUNT_KEY, ACCOUNT_REQUIRED)
    is_valid = F.col("disposition") == "landed"
    quarantine_table = warehouse.table("quarantined_accounts").replace(
        rows.filter(~is_valid)
    )
    valid_table = warehouse.table("valid_accounts").replace(
        rows.filter(is_valid).select(*accounts.columns)
    )
    rejections = quarantine_table.read().select(
        "row_id", "account_id", "disposition", "null_columns"
    )
    return rejections.union(
        valid_table.read().selectExpr("row_id", "account_id", "'landed'", "array()")
    )


def landed_segment_turnover(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the current ``accounts`` and ``postings``, then aggregate postings by segment, month and currency.

    Postings are pre-aggregated per account, so hot accounts do not skew the join.
    """
    log, warehouse = SnapshotLog.stored(spark, data_dir), warehouse or Warehouse.fresh(
        spark
    )

    def load_current_snapshot(source: str, target_name: str) -> DataFrame:
        target = land_sequentially(
            read_table(spark, data_dir, source),
            log.newest(1),
            warehouse.table(target_name),
        )
        return spark.table(target.register())

    segments = get_latest_rows(
        load_current_snapshot("account_snapshots", "accounts"), ACCOUNT_KEY, ["segment"]
    )
    postings = load_current_snapshot("posting_snapshots", "postings")
    return (
        get_latest_rows(
            postings, POSTING_KEY, ["account_id", "posted_on", "amount", "currency"]
        )
        .groupBy(
            "account_id",
            F.trunc("posted_on", "month").alias("posted_month"),
            "currency",
        )
        .agg(F.count("*").alias("n_postings"), F.sum("amount").alias("amount"))
        .join(segments, "account_id", "left")
        .groupBy("segment", "posted_month", "currency")
        .agg(
            F.sum("n_postings").alias("n_postings"),
            F.count("account_id").alias("n_accounts"),
            F.sum("amount").cast("decimal(38,4)").alias("total_amount"),
        )
    )
