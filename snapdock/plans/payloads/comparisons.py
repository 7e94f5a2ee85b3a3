"""Compare consecutive payloads of tables with any schema. Values are compared logically, regardless of encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.time import MICROS_PER_DAY
from snapdock.operators.fetches import with_bodies
from snapdock.operators.joins import prevent_broadcast
from snapdock.operators.payloads import column_names
from snapdock.operators.reads import good_reads, inspect_reads
from snapdock.operators.responses import (
    READ_COLUMNS,
    SOURCE_TABLE,
    answered,
    get_declared_keys,
    deduplicate_responses,
)
from snapdock.operators.rows import content_digests, explode_payload_rows, row_texts
from snapdock.operators.sequences import with_previous
from snapdock.sources.tables import scan_payloads, read_table, ensure_min_partitions
from snapdock.storage import materialize

# Estimates from a few reads are unreliable, so cap the factor by which an interval can grow or shrink at once.
MAX_INTERVAL_MULTIPLIER = 4


def _compare_with_previous(reads: DataFrame) -> DataFrame:
    """Return each valid read that has a ``previous`` read, with its ``n_bytes`` and an ``unchanged`` flag.

    Each payload's column names and rows are hashed during the scan, so only digests are shuffled.
    """
    valid_reads = inspect_reads(
        reads.filter(answered()), READ_COLUMNS, column_names(), content_digests()
    ).filter("good")
    hash_input = "concat(to_json(sort_array(payload_names)), hex(content.digest))"
    digests = valid_reads.selectExpr(
        *READ_COLUMNS,
        "n_bytes",
        f"if(n_rows = 0, '', sha2({hash_input}, 256)) AS digest",
    )
    return (
        with_previous(
            deduplicate_responses(digests),
            SOURCE_TABLE,
            ["fetch_id", "requested_at", "digest"],
        )
        .filter("previous IS NOT NULL")
        .withColumn("unchanged", F.expr("digest = previous.digest"))
    )


def unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid read has the same rows as the previous one, in which case its load can be skipped."""
    comparisons = _compare_with_previous(read_table(spark, data_dir, "read_responses"))
    return comparisons.selectExpr(
        "fetch_id", *SOURCE_TABLE, "previous.fetch_id AS previous_fetch_id", "unchanged"
    )


def refresh_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's estimated change rate, cost of unchanged reads and suggested refresh interval.

    Multiple changes between two reads are observed as one, so the raw fraction of changed reads understates the rate.
    The estimator corrects this bias (Cho and Garcia-Molina, "Estimating Frequency of Change", 2003).
    ``suggested_days`` is the interval at which half of the reads would detect a change, clamped to within a factor of
    ``MAX_INTERVAL_MULTIPLIER`` of the current interval.
    """
    elapsed_days = f"(unix_micros(requested_at) - unix_micros(previous.requested_at)) / {MICROS_PER_DAY}"
    table_stats = (
        _compare_with_previous(read_table(spark, data_dir, "read_responses"))
        .groupBy(*SOURCE_TABLE)
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if("unchanged").alias("n_unchanged"),
            F.expr("sum(if(unchanged, n_bytes, 0)) AS unchanged_bytes"),
            F.expr(f"avg({elapsed_days}) AS interval_days"),
        )
    )
    changes_per_interval = "ln((n_compared + 0.5D) / (n_unchanged + 0.5D))"
    multiplier = f"greatest(least(try_divide(ln(2), {changes_per_interval}), {MAX_INTERVAL_MULTIPLIER}), 1 / {MAX_INTERVAL_MULTIPLIER})"
    return table_stats.selectExpr(
        "*",
        f"try_divide({changes_per_interval}, interval_days) AS changes_per_day",
        f"interval_days * {multiplier} AS suggested_days",
    )


def group_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated, deleted and unchanged keys between consecutive valid reads of each keyed table.

    Both payloads use the key declared by the later fetch. Only columns present in both are compared, using their
    full values.
    """
    reads = ensure_min_partitions(scan_payloads(spark, data_dir), "fetch_id")
    keys = get_declared_keys(read_table(spark, data_dir, "metadata_responses"))
    snapshots = deduplicate_responses(good_reads(reads, READ_COLUMNS, column_names()))
    pairs = materialize(
        with_previous(snapshots, SOURCE_TABLE, ["fetch_id", "payload_names"])
        .filter("previous IS NOT NULL")
        .join(prevent_broadcast(keys), "fetch_id")
        .selectExpr(
            "fetch_id",
            *SOURCE_TABLE,
            "previous.fetch_id AS previous_fetch_id",
            "key_columns",
            "sort_array(array_except(array_intersect(payload_names, previous.payload_names), key_columns)) AS compared",
        )
    )
    spec_columns = ["key_columns", "compared"]
    # A read is the later side of one pair and the earlier side of the next, and can usually be decoded once for both.
    reads_to_decode = (
        pairs.selectExpr(
            "fetch_id AS pair",
            "explode(array(previous_fetch_id, fetch_id)) AS fetch_id",
            *spec_columns,
        )
        .groupBy("fetch_id", *spec_columns)
        .agg(F.collect_list("pair").alias("pairs"))
    )
    serializers = [
        row_texts("key", "key_columns", is_key=True),
        row_texts("content", "compared"),
    ]
    rows = (
        explode_payload_rows(
            with_bodies(reads_to_decode, reads), ["fetch_id", "pairs"], *serializers
        )
        .filter("key IS NOT NULL")
        .selectExpr("fetch_id", "explode(pairs) AS pair", "row_no", "key", "content")
    )
    conditions = {
        "n_inserted": "before IS NULL",
        "n_updated": "before != after",
        "n_deleted": "after IS NULL",
        "n_unchanged": "before = after",
    }
    counts = (
        rows.groupBy("pair", "key")
        .agg(
            F.expr("max_by(content, if(fetch_id = pair, null, row_no)) AS before"),
            F.expr("max_by(content, if(fetch_id = pair, row_no, null)) AS after"),
        )
        .groupBy(F.col("pair").alias("fetch_id"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return (
        pairs.drop(*spec_columns)
        .join(prevent_broadcast(counts), "fetch_id", "left")
        .fillna(0, list(conditions))
    )
