"""Join helpers that handle key skew and decide whether to broadcast based on row counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.operators.bloom import BloomFilter
from snapdock.storage import materialize

MAX_BROADCAST_IDS = 2_000_000
MAX_HOT_KEYS = 2_000


def build_id_prefilter(
    included_df: DataFrame, id_column: str, n_ids: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that drops ids not in ``included_df`` at the scan, before bodies are parsed or shuffled.

    If there are too many ids to broadcast, a Bloom filter is used, which allows false positives. If there are too many
    for that as well, no rows are dropped. The caller must therefore still join on the id. Unless its row count is
    given as ``n_ids``, ``included_df`` is counted first and should be materialized.
    """
    ids = included_df.select(id_column)
    n_ids = ids.count() if n_ids is None else n_ids
    if n_ids <= MAX_BROADCAST_IDS:
        return lambda df: df.join(F.broadcast(ids), id_column, "left_semi")
    bloom = BloomFilter.of(ids, id_column, n_ids)
    return lambda df: bloom.passing(df, id_column) if bloom else df


def broadcast_if_small(stored: DataFrame, n_values: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table of ids if it is small enough. Otherwise joins with it shuffle.

    ``n_values`` overrides the row count, for tables where each row holds a list.
    """
    return (
        F.broadcast(stored)
        if (stored.count() if n_values is None else n_values) <= MAX_BROADCAST_IDS
        else stored
    )


def broadcast_with_size_bound(ids: DataFrame, max_rows: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, for ids that are expensive to compute.

    The ids are materialized only if the upper bound ``max_rows`` exceeds the broadcast limit.
    """
    return (
        F.broadcast(ids)
        if max_rows <= MAX_BROADCAST_IDS
        else broadcast_if_small(materialize(ids))
    )


def exclude_ids(df: DataFrame, excluded_df: DataFrame, id_column: str) -> DataFrame:
    """Anti-join ``df`` with the materialized ``excluded_df``, shuffling only if that is too large to broadcast."""
    ids = broadcast_if_small(excluded_df.select(id_column))
    return df.join(ids, df[id_column] == ids[id_column], "left_anti")


def deduplicate_by_file_position(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a Parquet scan by id when its rows are too large to shuffle, such as rows with payloads.

    Only ids and file positions are shuffled to pick one row per duplicate id, and the rest are filtered out at the
    scan. If there are too many duplicate ids to broadcast, a Bloom filter selects the rows to shuffle.
    """
    positioned_df = df.withColumn(
        "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    id_counts = positioned_df.groupBy(id_column).agg(
        F.min("_place").alias("_kept"), F.count("*").alias("n_copies")
    )
    duplicates = materialize(id_counts.filter("n_copies > 1").drop("n_copies"))
    if (n_duplicates := duplicates.count()) > MAX_BROADCAST_IDS:
        if bloom := BloomFilter.of(duplicates, id_column, n_duplicates):
            return bloom.stopped(df, id_column).union(
                bloom.passing(df, id_column).dropDuplicates([id_column])
            )
        return df.dropDuplicates([id_column])
    deduped_df = positioned_df.join(F.broadcast(duplicates), id_column, "left").filter(
        "_kept IS NULL OR _place = _kept"
    )
    return deduped_df.select(*df.columns)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast data that is small on disk but large once decompressed.

    The sort-merge join adds no cost if an aggregation has already partitioned the data by the join key.
    """
    return df.hint("merge")


def find_hot_keys(df: DataFrame, key: str, n_partitions: int) -> list[int]:
    """Return the values of an integer column that would each fill more than half a shuffle partition."""
    limit = min(2 * n_partitions, MAX_HOT_KEYS)
    top_keys, n_rows = df.selectExpr(
        f"approx_top_k({key}, {limit}, {10 * limit})", "count(*)"
    ).first()
    return [
        value
        for value, count in top_keys
        if value is not None and count * 2 * n_partitions > n_rows
    ]


def find_frequent_keys(df: DataFrame, key: str, min_rows: int) -> dict[int, int]:
    """Return estimated counts for an integer column's most frequent values that have more than ``min_rows`` rows."""
    top_keys = df.selectExpr(
        f"approx_top_k({key}, {MAX_HOT_KEYS}, {5 * MAX_HOT_KEYS})"
    ).first()[0]
    return {
        value: count
        for value, count in top_keys
        if value is not None and count > min_rows
    }


def salted_left_join(
    df: DataFrame, dim_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on an integer ``key``, salting hot and null keys across all partitions.

    Dimension rows are replicated only for hot keys. ``spread_by`` names a column that distinguishes the rows. The salt
    is a hash of that column, so a retried task sends each row to the same partition.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = find_hot_keys(df, key, n_partitions)
    is_hot = (
        f"{key} IN ({', '.join(f'{value}L' for value in hot_keys)})"
        if hot_keys
        else "false"
    )
    salt = f"if({key} IS NULL OR {is_hot}, pmod(xxhash64({spread_by}), {n_partitions}), 0) AS _salt"
    replicated_df = dim_df.selectExpr(
        "*", f"explode(sequence(0L, if({is_hot}, {n_partitions - 1}, 0))) AS _salt"
    )
    return (
        df.selectExpr("*", salt)
        .join(replicated_df, [key, "_salt"], "left")
        .drop("_salt")
    )
