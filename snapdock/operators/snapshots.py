"""Operators to select a table's complete snapshots and compute the changes between consecutive ones.

Snapshot rows have a ``snapshot_id`` and, in keyed tables, a ``row_id`` that increases in read order. The source
is read live, so a snapshot may contain duplicate keys; the row with the highest ``row_id`` is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from snapdock.operators.declarations import has_null
from snapdock.sinks.buckets import Buckets
from snapdock.sources.tables import read_table

# Maximum number of snapshots pivoted in one aggregation group. A longer backlog uses several groups per key.
SNAPSHOTS_PER_PASS = 12


class SnapshotLog:
    """The complete snapshots of a table group, or a range of them.

    Backed by a DataFrame of ``snapshot_id`` and ``taken_at``, so the log can be any length. Only the first and last
    ids are collected, to build a literal filter that is pushed down to the Parquet scan.
    """

    def __init__(self, complete: DataFrame):
        self.complete = complete

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> SnapshotLog:
        return cls(
            read_table(spark, data_dir, "snapshot_log")
            .filter("complete")
            .select("snapshot_id", "taken_at")
        )

    @cached_property
    def _extent(self) -> Row:
        agg_exprs = (
            "min(snapshot_id) AS first",
            "max(snapshot_id) AS last",
            "count(*) AS n",
        )
        return self.complete.selectExpr(*agg_exprs).first()

    def __len__(self) -> int:
        return self._extent.n

    @property
    def first_id(self) -> int | None:
        return self._extent.first

    @property
    def last_id(self) -> int | None:
        return self._extent.last

    def ids(self) -> Iterator[int]:
        """Iterate over snapshot ids in ascending order, for jobs that must process one snapshot at a time."""
        return (
            row.snapshot_id
            for row in self.complete.orderBy("snapshot_id").toLocalIterator()
        )

    def after(self, snapshot_id: int | None) -> SnapshotLog:
        return (
            self
            if snapshot_id is None
            else SnapshotLog(self.complete.filter(f"snapshot_id > {snapshot_id}L"))
        )

    def since(self, snapshot_id: int | None) -> SnapshotLog:
        """Return the log from ``snapshot_id`` onward, including that snapshot even if it is no longer in the log."""
        if snapshot_id is None:
            return self
        start_df = self.complete.filter(f"snapshot_id = {snapshot_id}L").selectExpr(
            f"{snapshot_id}L", "max(taken_at)"
        )
        return SnapshotLog(self.after(snapshot_id).complete.union(start_df))

    def until(self, snapshot_id: int | None) -> SnapshotLog:
        return (
            self
            if snapshot_id is None
            else SnapshotLog(self.complete.filter(f"snapshot_id <= {snapshot_id}L"))
        )

    def newest(self, n: int) -> SnapshotLog:
        return SnapshotLog(self.complete.orderBy(F.desc("snapshot_id")).limit(n))

    def calendar(self) -> DataFrame:
        """Return each snapshot with its 0-based ``position``, ``next_id`` and ``previous_taken_at``."""
        window = Window.orderBy("snapshot_id")
        window_columns = {
            "position": F.row_number().over(window) - 1,
            "next_id": F.lead("snapshot_id").over(window),
            "previous_taken_at": F.lag("taken_at").over(window),
        }
        return self.complete.withColumns(window_columns)

    def in_range(self, df: DataFrame) -> DataFrame:
        """Filter rows to the log's snapshot id range, including any incomplete snapshots within it."""
        return df.filter(
            f"snapshot_id BETWEEN {self.first_id}L AND {self.last_id}L"
            if self
            else "false"
        )

    def rows(self, df: DataFrame) -> DataFrame:
        return (
            self.in_range(df)
            .join(self.complete, "snapshot_id", "left_semi")
            .select(*df.columns)
        )

    def current_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of the latest complete snapshot, or an empty DataFrame if there is none."""
        return filter_by_snapshot_ids(df, [self.last_id])


def filter_by_snapshot_ids(
    df: DataFrame, snapshot_ids: Iterable[int | None]
) -> DataFrame:
    ids_sql = ", ".join(
        f"{snapshot_id}L" for snapshot_id in snapshot_ids if snapshot_id is not None
    )
    return df.filter(f"snapshot_id IN ({ids_sql})" if ids_sql else "false")


def get_latest_rows(
    df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return ``values`` from the last row read for each ``key``, excluding rows with a null key column."""
    latest = (
        df.filter(~has_null(key))
        .groupBy(*key)
        .agg(F.max_by(F.struct(*values), "row_id").alias("latest"))
    )
    return latest.select(*key, "latest.*")


def pair_consecutive_snapshots(
    df: DataFrame,
    keys: Sequence[str],
    log: SnapshotLog,
    agg_func: Callable[[Column], Column],
    from_nothing: bool = False,
) -> DataFrame:
    """Pair each key's aggregate in a snapshot (``after``) with its aggregate in the previous one (``before``).

    ``agg_func`` aggregates the rows matching the condition it is given. Snapshots are pivoted into columns, so there
    is one shuffle, duplicate keys are combined map-side, and the plan does not grow with the log. The first snapshot
    has no output rows unless ``from_nothing`` is set, which compares it with an empty snapshot.
    """
    n_pairs = len(log) + from_nothing - 1
    stride = min(max(n_pairs, 1), SNAPSHOTS_PER_PASS - 1)
    positions = log.calendar().selectExpr(
        "snapshot_id", f"position + {int(from_nothing)} AS _position"
    )
    # Passes overlap: the last snapshot of one pass is also the first of the next.
    pass_ids = f"array_distinct(array(_position DIV {stride}, greatest(_position - 1, 0) DIV {stride}))"
    slots = positions.withColumn("_pass", F.explode(F.expr(pass_ids))).filter(
        f"_pass * {stride} < {n_pairs}"
    )
    slots = slots.selectExpr(
        "snapshot_id", "_pass", f"_position - _pass * {stride} AS _slot"
    )

    agg_exprs = [
        agg_func(F.expr(f"_slot = {slot}")).alias(f"_{slot}")
        for slot in range(stride + 1)
    ]
    pivoted = (
        log.in_range(df)
        .join(slots, "snapshot_id")
        .groupBy(*keys, "_pass")
        .agg(*agg_exprs)
    )
    pair_exprs = (
        f"struct(_pass * {stride} + {slot} AS _position, _{slot - 1} AS before, _{slot} AS after)"
        for slot in range(1, stride + 1)
    )
    pairs = pivoted.select(*keys, F.expr(f"inline(array({', '.join(pair_exprs)}))"))
    return pairs.join(positions, "_position").select(
        *keys, "snapshot_id", "before", "after"
    )


def compute_transitions(
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    log: SnapshotLog,
    from_nothing: bool = False,
) -> DataFrame:
    """Return each key's ``values`` in consecutive snapshots as ``before`` and ``after``, null where it is absent."""

    def get_latest_values(in_snapshot: Column) -> Column:
        return F.max_by("_values", F.when(in_snapshot, F.col("row_id")))

    keyed = df.filter(~has_null(key)).select(
        *key, "snapshot_id", "row_id", F.struct(*values).alias("_values")
    )
    return pair_consecutive_snapshots(keyed, key, log, get_latest_values, from_nothing)


def changes(
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    log: SnapshotLog,
    from_nothing: bool = False,
) -> DataFrame:
    """Derive the ``insert``, ``update`` and ``delete`` change feed, which a snapshot source does not provide."""
    change = F.expr(
        "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
    )
    return (
        compute_transitions(df, key, values, log, from_nothing)
        .filter("NOT before <=> after")
        .withColumn("change", change)
    )


def apply_changes(
    baseline: DataFrame,
    change_feed: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Apply the later changes in ``change_feed`` to a ``baseline`` snapshot and return the resulting keyed rows."""
    base = baseline.selectExpr(
        "snapshot_id", "row_id", *key, *values, "false AS deleted"
    ).filter(~has_null(key))
    updates = change_feed.selectExpr(
        "snapshot_id", "0L AS row_id", *key, *values, "change = 'delete' AS deleted"
    )
    last = F.max_by(
        F.struct("deleted", *values), F.struct("snapshot_id", "row_id")
    ).alias("last")
    return (
        base.union(updates)
        .groupBy(*key)
        .agg(last)
        .filter("NOT last.deleted")
        .select(*key, "last.*")
        .drop("deleted")
    )


def compute_multiset_changes(
    df: DataFrame, values: Sequence[str], log: SnapshotLog
) -> DataFrame:
    """Return the rows of a keyless table whose occurrence count differs from the previous snapshot."""
    counts = pair_consecutive_snapshots(df, values, log, F.count_if).filter(
        "before != after"
    )
    return counts.select(
        "snapshot_id",
        *values,
        F.col("before").alias("n_before"),
        F.col("after").alias("n_after"),
    )


def merge_snapshots(
    target: DataFrame | None,
    applied_id: int | None,
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    log: SnapshotLog,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Return the rows to upsert when merging the snapshots after ``applied_id`` into the keyed table ``target``.

    Deletes are soft: a key keeps its last values, and ``deleted_in`` is the first complete snapshot that no longer
    contains it. Until then ``last_snapshot_id`` is null, so unchanged rows need not be rewritten. If the table is
    bucketed by key (``buckets``), only the new snapshots are shuffled.
    """
    keyed = log.after(applied_id).rows(df).filter(~has_null(key))
    updates = keyed.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.struct("snapshot_id", "row_id")).alias("latest"),
        F.min("snapshot_id").alias("first_snapshot_id"),
        F.max("snapshot_id").alias("seen_in"),
    )
    pending = log.since(applied_id)
    if target is not None:
        stored = F.struct(
            F.struct(*values).alias("latest"), "first_snapshot_id", "deleted_in"
        ).alias("stored")
        joined = target.select(*key, stored).join(
            buckets.align(updates) if buckets else updates, list(key), "full"
        )
        was_active = F.expr("stored IS NOT NULL AND stored.deleted_in IS NULL")
        is_unchanged = F.expr("latest <=> stored.latest") & F.col("seen_in").eqNullSafe(
            pending.last_id
        )
        updates = joined.filter(
            F.when(was_active, ~is_unchanged).otherwise(F.col("seen_in").isNotNull())
        ).select(
            *key,
            F.coalesce("latest", "stored.latest").alias("latest"),
            F.coalesce("stored.first_snapshot_id", "first_snapshot_id").alias(
                "first_snapshot_id"
            ),
            F.coalesce("seen_in", F.lit(applied_id)).alias("seen_in"),
        )
    next_ids = pending.calendar().selectExpr(
        "snapshot_id AS seen_in", "next_id AS deleted_in"
    )
    deletion_exprs = (
        "if(deleted_in IS NULL, null, seen_in) AS last_snapshot_id",
        "deleted_in",
    )
    return updates.join(next_ids, "seen_in", "left").selectExpr(
        *key, "latest.*", "first_snapshot_id", *deletion_exprs
    )


def extend_history(
    history: DataFrame | None,
    applied_id: int | None,
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    log: SnapshotLog,
) -> DataFrame:
    """Return the SCD Type 2 versions added or closed by the complete snapshots after ``applied_id``.

    The last applied snapshot is reconstructed from the open versions, so no older snapshot rows are read.
    """
    pending = log.since(applied_id)
    df = (
        log.after(applied_id)
        .in_range(df)
        .select(*key, *values, "snapshot_id", "row_id")
    )
    if history is not None and applied_id is not None:
        snapshot_columns = [
            F.lit(applied_id).cast("bigint").alias("snapshot_id"),
            F.lit(0).alias("row_id"),
        ]
        df = df.unionByName(
            history.filter("valid_to IS NULL").select(*key, *values, *snapshot_columns)
        )
    # A key has at most one change per snapshot, so each window partition is bounded by the number of snapshots.
    key_window = Window.partitionBy(*key).orderBy("snapshot_id")
    versions = (
        changes(df, key, values, pending, from_nothing=True)
        .join(
            pending.complete.withColumnRenamed("taken_at", "valid_from"), "snapshot_id"
        )
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(key_window),
                "version": F.count("after").over(key_window),
            }
        )
        .filter("after IS NOT NULL")
    )
    columns = [*key, F.col("version").cast("int"), "valid_from", "valid_to", "after.*"]
    if history is None:
        return versions.select(*columns)
    history_stats = history.groupBy(*key).agg(
        F.count("valid_to").alias("n_closed"),
        F.expr("max(if(valid_to IS NULL, valid_from, null)) AS open_since"),
    )
    changed = versions.filter(
        ~F.col("snapshot_id").eqNullSafe(F.lit(applied_id))
        | F.col("valid_to").isNotNull()
    )
    renumbered = changed.join(history_stats, list(key), "left").withColumns(
        {
            "version": F.expr("version + coalesce(n_closed, 0)"),
            "valid_from": F.expr(
                "if(version = 1, coalesce(open_since, valid_from), valid_from)"
            ),
        }
    )
    return renumbered.select(*columns)
