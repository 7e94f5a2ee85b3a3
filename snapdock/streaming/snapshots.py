"""Streaming jobs over full snapshots, each a complete point-in-time copy of the source.

Files from different snapshots may arrive interleaved and out of order, so rows are held in a staging table until the
log marks their snapshot complete. The producer must log a snapshot after writing its last file. The log is read before
the files are listed, so every snapshot marked complete is fully ingested by the end of the run, including empty
snapshots, which have no files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.operators.snapshots import SnapshotLog, changes, filter_by_snapshot_ids
from snapdock.sinks.warehouse import Table, Warehouse
from snapdock.sources.tables import ACCOUNT_KEY, ACCOUNT_VALUES, read_table_stream
from snapdock.streaming.common import run_foreach_batch

logger = logging.getLogger(__name__)


def _ingest_to_inbox(
    stream_df: DataFrame,
    min_snapshot_id: int | None,
    target: Table,
    on_batch: Callable[[DataFrame], None] | None = None,
) -> Table:
    """Write the stream's new rows to the target's staging table exactly once, tagged with their ``batch_id``.

    Snapshots before ``min_snapshot_id`` are pruned, so the staging table does not grow with the source's history.
    ``on_batch`` is called with each unfiltered batch before it is written, and again if the batch is replayed.
    """
    staging_table = target.warehouse.table(f"{target.name}_inbox")
    retention_filter = (
        F.lit(True)
        if min_snapshot_id is None
        else F.col("snapshot_id") >= min_snapshot_id
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = staging_table.properties()
        new_state = {"batch_id": batch_id, "oldest_needed": min_snapshot_id}
        if state.get("batch_id") == batch_id:
            return
        if on_batch:
            on_batch(batch_df)
        incoming_df = batch_df.filter(retention_filter).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        if state and state["oldest_needed"] != min_snapshot_id:
            staging_table.replace(
                staging_table.read().filter(retention_filter).union(incoming_df),
                **new_state,
            )
        else:
            staging_table.append(incoming_df, **new_state)

    run_foreach_batch(
        staging_table,
        stream_df if on_batch else stream_df.filter(retention_filter),
        stage_batch,
    )
    return staging_table


def stream_snapshot_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the catalog table ``current_accounts`` from the latest complete snapshot, and return its contents.

    If more rows arrive for that snapshot after it was loaded, it is reloaded to include them.
    """
    log = SnapshotLog.stored(spark, data_dir)
    target = (warehouse or Warehouse.fresh(spark)).table("current_accounts")
    loaded_id = target.properties().get("snapshot_id")
    latest_id = log.since(loaded_id).last_id
    staging_table = _ingest_to_inbox(
        read_table_stream(spark, data_dir, "account_snapshots"), latest_id, target
    )
    snapshot_df = filter_by_snapshot_ids(staging_table.read(), [latest_id]).drop(
        "batch_id"
    )
    state = {"snapshot_id": latest_id, "n_rows": snapshot_df.count()}
    if target.properties() != state:
        target.replace(snapshot_df, **state)
    return spark.table(target.register())


def stream_snapshot_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each new complete snapshot's inserts, updates and deletes to ``account_changes``, and return that feed.

    The diff baseline is the last snapshot as published to consumers. Its rows stay in the staging table, and the change
    feed commits the snapshot and batch IDs together with the changes. Late-arriving rows are excluded from the
    baseline, so the next snapshot's changes reconcile them. They indicate that the producer logged a snapshot too
    early, and are reported in ``late_account_rows``.
    """
    log = SnapshotLog.stored(spark, data_dir)
    feed = (warehouse or Warehouse.fresh(spark)).table("account_changes")
    state = feed.properties()
    applied_id = state.get("snapshot_id")

    def report_late_rows(batch_df: DataFrame) -> None:
        if (
            applied_id is not None
            and not (late_df := log.until(applied_id).rows(batch_df)).isEmpty()
        ):
            logger.warning(
                "rows arrived for snapshots up to %s, whose changes have been emitted already",
                applied_id,
            )
            feed.warehouse.table("late_account_rows").add_missing(late_df, ["row_id"])

    staging_table = _ingest_to_inbox(
        read_table_stream(spark, data_dir, "account_snapshots"),
        applied_id,
        feed,
        report_late_rows,
    )
    if (pending_snapshots := log.after(applied_id)) or not state:
        staged_df = staging_table.read()
        if applied_id is not None:
            staged_df = staged_df.filter(
                (F.col("snapshot_id") != applied_id)
                | (F.col("batch_id") <= state["batch_id"])
            )
        changes_df = changes(
            staged_df,
            ACCOUNT_KEY,
            ACCOUNT_VALUES,
            log.since(applied_id),
            from_nothing=applied_id is None,
        )
        feed.append(
            changes_df.select("snapshot_id", *ACCOUNT_KEY, "change", "after.*"),
            snapshot_id=pending_snapshots.last_id,
            batch_id=staging_table.properties()["batch_id"],
        )
    return feed.read()
