"""Snapshot-based change data capture. The source has no change feed, so changes are derived by diffing full reads.

Jobs that maintain a table are incremental: they commit the last applied snapshot id together with the data, read
only later snapshots, and are a no-op if there are none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdock.functions.sql import long_array
from snapdock.functions.time import utc_day
from snapdock.operators.declarations import has_null
from snapdock.operators.joins import find_frequent_keys
from snapdock.operators.snapshots import (
    SnapshotLog,
    apply_changes,
    changes,
    pair_consecutive_snapshots,
    extend_history,
    get_latest_rows,
    merge_snapshots,
    compute_multiset_changes,
    filter_by_snapshot_ids,
    compute_transitions,
)
from snapdock.sinks.warehouse import Table, Warehouse
from snapdock.sources.tables import (
    ACCOUNT_KEY,
    ACCOUNT_VALUES,
    POSTING_KEY,
    POSTING_VALUES,
    STOCK_VALUES,
    read_table,
)

# Target rows per salt for a hot account. Salted groups of this size distribute evenly and keep window buffers small.
ROWS_PER_SALT = 500


def get_backlog(table: Table, log: SnapshotLog) -> tuple[int | None, SnapshotLog]:
    """Return the id of the last snapshot applied to ``table`` and the complete snapshots after it."""
    last_applied_id = table.properties().get("snapshot_id")
    return last_applied_id, log.after(last_applied_id)


def upsert_snapshots(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert new snapshots into ``merged_postings``, soft-deleting keys that no longer appear.

    Rows with a null key column cannot be merged and go to ``unkeyed_postings``. Only changed rows are written,
    and the table is bucketed by its key to avoid shuffling existing rows.
    """
    log = SnapshotLog.stored(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    postings = read_table(spark, data_dir, "posting_snapshots")
    unkeyed = warehouse.table("unkeyed_postings")
    merged = warehouse.table("merged_postings").bucketed_by(POSTING_KEY)
    _, pending = get_backlog(unkeyed, log)
    if pending:
        unkeyed.append(
            pending.rows(postings).filter(has_null(POSTING_KEY)),
            snapshot_id=pending.last_id,
        )
    last_applied_id, pending = get_backlog(merged, log)
    if pending or not merged.exists():
        existing = merged.read() if merged.exists() else None
        rows = merge_snapshots(
            existing,
            last_applied_id,
            postings,
            POSTING_KEY,
            POSTING_VALUES,
            log,
            merged.buckets(),
        )
        merged.update(rows, POSTING_KEY, snapshot_id=pending.last_id)
    last_seen = F.coalesce(
        "last_snapshot_id", F.lit(merged.properties()["snapshot_id"])
    )
    return merged.read().withColumn("last_snapshot_id", last_seen)


def snapshot_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the inserts, updates and deletes of each new snapshot to ``posting_changes``, and return that table.

    The first snapshot is the baseline. Delete records contain the key's last known values.
    """
    log = SnapshotLog.stored(spark, data_dir)
    feed = (warehouse or Warehouse.fresh(spark)).table("posting_changes")
    last_applied_id, pending = get_backlog(feed, log)
    if pending or not feed.exists():
        postings = read_table(spark, data_dir, "posting_snapshots")
        new_changes = changes(
            postings, POSTING_KEY, POSTING_VALUES, log.since(last_applied_id)
        )
        rows = new_changes.withColumn(
            "latest", F.coalesce("after", "before")
        ).selectExpr(
            "snapshot_id",
            *POSTING_KEY,
            "change",
            "latest.*",
            "before.amount AS old_amount",
        )
        feed.append(rows, snapshot_id=pending.last_id)
    return feed.read()


def rebuild_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Rebuild the keyed postings of the current or ``as_of`` snapshot by replaying changes onto the first snapshot.

    Intermediate full snapshots can be deleted once their changes are recorded in ``posting_changes``.
    """
    feed = snapshot_changes(spark, data_dir, warehouse)
    log = SnapshotLog.stored(spark, data_dir).until(as_of)
    baseline = filter_by_snapshot_ids(
        read_table(spark, data_dir, "posting_snapshots"), [log.first_id]
    )
    return apply_changes(
        baseline, log.after(log.first_id).in_range(feed), POSTING_KEY, POSTING_VALUES
    )


def account_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the SCD Type 2 table ``account_history``, which has one row per account version with its validity period.

    A version is closed when a value changes or the account is missing from a snapshot. Only new and newly closed
    versions are written.
    """
    log = SnapshotLog.stored(spark, data_dir)
    history = (warehouse or Warehouse.fresh(spark)).table("account_history")
    last_applied_id, pending = get_backlog(history, log)
    if pending or not history.exists():
        existing = history.read() if history.exists() else None
        accounts = read_table(spark, data_dir, "account_snapshots")
        versions = extend_history(
            existing, last_applied_id, accounts, ACCOUNT_KEY, ACCOUNT_VALUES, log
        )
        history.update(versions, [*ACCOUNT_KEY, "version"], snapshot_id=pending.last_id)
    return history.read()


def keyless_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows whose occurrence count differs from the previous snapshot.

    Without a key, an update appears as a delete and an insert.
    """
    log = SnapshotLog.stored(spark, data_dir)
    return compute_multiset_changes(
        read_table(spark, data_dir, "stock_snapshots"), STOCK_VALUES, log
    )


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values filled, cleared or changed since the previous snapshot, per snapshot and account column."""
    log = SnapshotLog.stored(spark, data_dir)
    transitions = compute_transitions(
        read_table(spark, data_dir, "account_snapshots"),
        ACCOUNT_KEY,
        ACCOUNT_VALUES,
        log,
    )
    count_exprs = ", ".join(
        f"""struct(count_if(before.{name} IS NULL AND after.{name} IS NOT NULL) AS n_filled,
            count_if(before.{name} IS NOT NULL AND after.{name} IS NULL) AS n_cleared,
            count_if(before.{name} != after.{name}) AS n_changed)"""
        for name in ACCOUNT_VALUES
    )
    counts = (
        transitions.filter("before IS NOT NULL AND after IS NOT NULL")
        .groupBy("snapshot_id")
        .agg(
            F.count("*").alias("n_compared"), F.expr(f"array({count_exprs}) AS columns")
        )
    )
    return (
        log.after(log.first_id)
        .complete.join(counts, "snapshot_id", "left")
        .select(
            "snapshot_id",
            "n_compared",
            "columns",
            F.posexplode(F.lit(ACCOUNT_VALUES)).alias("i", "column_name"),
        )
        .withColumn("counts", F.expr("columns[i]"))
        .select("snapshot_id", "column_name", "n_compared", "counts.*")
        .fillna(0)
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each current posting with its account's name and segment as of the posting date.

    A posting that predates its account's first snapshot falls back to the ``earliest`` values.

    The as-of join takes one shuffle: postings and account snapshots are unioned and sorted by date per account, and
    each posting takes the latest account values up to its date. Hot accounts are salted to avoid skew.
    """
    log = SnapshotLog.stored(spark, data_dir)
    join_keys = ["account_id", "posted_on"]
    accounts = log.in_range(read_table(spark, data_dir, "account_snapshots")).filter(
        "account_id IS NOT NULL"
    )
    history = accounts.join(log.complete, "snapshot_id").select(
        "account_id",
        utc_day("taken_at").alias("posted_on"),
        "snapshot_id",
        "row_id",
        "name",
        "segment",
    )
    postings = log.current_rows(
        read_table(spark, data_dir, "posting_snapshots")
    ).select("row_id", *join_keys)
    salted_key = ["account_id", "salt"]
    # Repartition and sort first; otherwise the window's shuffle and sort would also include the two structs below.
    rows = (
        _salted_union(postings, history, len(log))
        .repartition(*salted_key)
        .sortWithinPartitions(*salted_key, "posted_on")
    )
    as_of_window = Window.partitionBy(*salted_key).orderBy("posted_on")
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_account = F.col("snapshot_id").isNotNull()
    latest = F.when(is_account, F.struct("snapshot_id", "row_id", "name", "segment"))
    earliest = F.when(
        is_account,
        F.struct(
            (-F.col("snapshot_id")).alias("earliness"), "row_id", "name", "segment"
        ),
    )
    enriched = rows.withColumns(
        {
            "known": F.max(latest).over(as_of_window),
            "first": F.max(earliest).over(full_window),
        }
    )
    return enriched.filter(~is_account).selectExpr(
        "row_id",
        *join_keys,
        "CASE WHEN known IS NOT NULL THEN 'as_of' WHEN first IS NOT NULL THEN 'earliest' ELSE 'none' END AS basis",
        "coalesce(known.snapshot_id, -first.earliness) AS account_snapshot_id",
        "if(known IS NULL, first.name, known.name) AS name",
        "if(known IS NULL, first.segment, known.segment) AS segment",
    )


def _salted_union(
    postings: DataFrame, history: DataFrame, n_snapshots: int
) -> DataFrame:
    """Union postings and account rows, adding a ``salt`` that distributes postings with hot or null account ids.

    A hot account's history is deduplicated to the last row per snapshot, then replicated to each of its salts.
    """
    # Use fewer salts for a long log, so that replicated rows stay at about a tenth of the account's rows.
    rows_per_salt = max(ROWS_PER_SALT, 10 * n_snapshots)
    hot_keys = find_frequent_keys(
        postings.select("account_id").union(history.select("account_id")),
        "account_id",
        rows_per_salt,
    )
    is_hot = F.expr(
        f"account_id IN ({', '.join(f'{key}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )
    n_rows = F.expr(
        f"map_from_arrays({long_array(hot_keys)}, {long_array(hot_keys.values())})[account_id]"
    )
    n_salts = F.ceil(n_rows / rows_per_salt)

    group_keys = ["account_id", "posted_on", "snapshot_id"]
    deduped = (
        history.filter(is_hot)
        .groupBy(*group_keys)
        .agg(F.max(F.struct("row_id", "name", "segment")).alias("last"))
    )
    replicated = deduped.select(
        *group_keys,
        "last.*",
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"),
    )
    accounts = (
        history.filter(~is_hot).withColumn("salt", F.lit(0)).unionByName(replicated)
    )
    salt = F.when(is_hot, F.pmod(F.xxhash64("row_id"), n_salts)).when(
        F.isnull("account_id"), F.col("row_id")
    )
    return postings.withColumn("salt", salt.otherwise(0)).unionByName(
        accounts, allowMissingColumns=True
    )


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that had already ended at one snapshot and whose row count or total changed in the next."""
    log = SnapshotLog.stored(spark, data_dir)
    postings = log.rows(read_table(spark, data_dir, "posting_snapshots"))
    totals = (
        get_latest_rows(
            postings, ["snapshot_id", *POSTING_KEY], ["posted_on", "amount", "currency"]
        )
        .filter("posted_on IS NOT NULL")
        .groupBy(
            "snapshot_id",
            F.trunc("posted_on", "month").alias("posted_month"),
            "currency",
        )
        .agg(
            F.expr(
                "struct(count(*) AS n_rows, cast(coalesce(sum(amount), 0) AS decimal(38,4)) AS amount) AS total"
            )
        )
    )
    zero_total = F.expr("struct(0L AS n_rows, cast(0 AS decimal(38,4)) AS amount)")
    transitions = pair_consecutive_snapshots(
        totals,
        ["posted_month", "currency"],
        log,
        lambda in_snapshot: F.coalesce(
            F.max(F.when(in_snapshot, F.col("total"))), zero_total
        ),
    )
    return (
        transitions.join(log.calendar(), "snapshot_id")
        .filter("before != after")
        .filter(F.col("posted_month") < F.trunc(utc_day("previous_taken_at"), "month"))
        .selectExpr(
            "snapshot_id",
            "posted_month",
            "currency",
            "before.n_rows AS rows_before",
            "after.n_rows AS rows_after",
            "before.amount AS amount_before",
            "after.amount AS amount_after",
        )
    )
