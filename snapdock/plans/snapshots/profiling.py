"""Table profiling to help choose a load strategy: cardinality, hot keys, snapshot overlap and candidate keys.

Estimates use mergeable sketches, so each takes a single pass and shuffles a few kilobytes per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.sql import row_hash
from snapdock.operators.keys import find_minimal_keys
from snapdock.operators.snapshots import SnapshotLog
from snapdock.sources.tables import (
    POSTING_KEY,
    POSTING_VALUES,
    STOCK_VALUES,
    read_table,
    ensure_min_partitions,
)

POSTING_COLUMNS = [*POSTING_KEY, *POSTING_VALUES]
HOT_KEY_COLUMNS = ["document_id", "account_id", "posted_on", "currency"]

# Sketches of 2 ** 14 entries have a standard error below 1%.
SKETCH_LG_K = 14

# With this many counters, the count error is below 0.05% of all rows. A threshold midway between 0.5% and 1%
# therefore reports every value above 1% and none below 0.5%, and all of them fit in the top 200.
HOT_KEY_COUNTERS = 10_000
HOT_KEY_MIN_SHARE = 0.0075
MAX_HOT_KEYS_REPORTED = 200


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per snapshot and posting column."""

    def column_stats_sql(name: str) -> str:
        # Hash first so that one sketch type handles every data type, and empty strings, which it would otherwise skip.
        sketch = (
            f"hll_sketch_agg(if({name} IS NULL, null, xxhash64({name})), {SKETCH_LG_K})"
        )
        return f"""struct('{name}' AS column_name, count(*) AS n_rows, count_if({name} IS NULL) AS n_nulls,
            hll_sketch_estimate({sketch}) AS approx_distinct)"""

    return (
        read_table(spark, data_dir, "posting_snapshots")
        .groupBy("snapshot_id")
        .agg(
            F.expr(
                f"array({', '.join(map(column_stats_sql, POSTING_COLUMNS))}) AS columns"
            )
        )
        .selectExpr("snapshot_id", "inline(columns)")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column values that occur in more than about 1% of the current postings and would skew a shuffle."""
    postings = SnapshotLog.stored(spark, data_dir).current_rows(
        read_table(spark, data_dir, "posting_snapshots")
    )
    top_k_exprs = (
        f"""transform(approx_top_k({name}, {MAX_HOT_KEYS_REPORTED}, {HOT_KEY_COUNTERS}),
            top -> struct('{name}' AS column_name, string(top.item) AS value_text, top.count AS approx_rows))"""
        for name in HOT_KEY_COLUMNS
    )
    return (
        postings.selectExpr(
            f"concat({', '.join(top_k_exprs)}) AS frequent", "count(*) AS n_rows"
        )
        .selectExpr("inline(frequent)", "n_rows")
        .filter(
            f"value_text IS NOT NULL AND approx_rows > {HOT_KEY_MIN_SHARE} * n_rows"
        )
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of the distinct posting rows for every pair of complete snapshots.

    Each snapshot is aggregated once into a theta sketch, and only the sketches are joined.
    """
    log = SnapshotLog.stored(spark, data_dir)
    sketches = (
        log.rows(read_table(spark, data_dir, "posting_snapshots"))
        .groupBy("snapshot_id")
        .agg(
            F.expr(
                f"theta_sketch_agg({row_hash(POSTING_COLUMNS)}, {SKETCH_LG_K}) AS sketch"
            )
        )
    )
    later_ids = "collect_list(snapshot_id) OVER (ORDER BY snapshot_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    pairs = log.complete.selectExpr(
        "snapshot_id AS earlier_id", f"{later_ids} AS later_ids"
    ).selectExpr("earlier_id", "explode(later_ids) AS later_id")
    # Compute the union as the intersection plus the symmetric difference, so that identical sets score exactly 1.
    n_common = "theta_sketch_estimate(theta_intersection(a, b))"
    n_diff = "theta_sketch_estimate(theta_difference(a, b)) + theta_sketch_estimate(theta_difference(b, a))"
    overlap = f"""CASE WHEN a IS NULL AND b IS NULL THEN 1D WHEN a IS NULL OR b IS NULL THEN 0D
        ELSE {n_common} / ({n_common} + {n_diff}) END AS overlap"""
    return (
        pairs.join(sketches.toDF("earlier_id", "a"), "earlier_id", "left")
        .join(sketches.toDF("later_id", "b"), "later_id", "left")
        .selectExpr("earlier_id", "later_id", overlap)
    )


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that uniquely identify the distinct stock rows in every complete snapshot.

    The table declares no primary key. Any of these keys would allow its snapshots to be merged instead of overwritten.
    """
    stock = SnapshotLog.stored(spark, data_dir).rows(
        read_table(spark, data_dir, "stock_snapshots")
    )
    key_exprs = [
        f"""struct('{",".join(key)}' AS key_columns, {len(key)} AS n_columns,
            count_if({" OR ".join(f"{name} IS NULL" for name in key)}) > 0 AS has_nulls)"""
        for key in find_minimal_keys(
            ensure_min_partitions(stock), STOCK_VALUES, within="snapshot_id"
        )
    ]
    return stock.selectExpr(f"array({', '.join(key_exprs)}) AS keys").selectExpr(
        "inline(keys)"
    )
