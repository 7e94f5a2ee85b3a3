"""Data quality checks for payload integrity and conformance to the source's declared schema and constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.sql import array_median
from snapdock.operators.declarations import payload_null_count
from snapdock.operators.joins import prevent_broadcast
from snapdock.operators.payloads import body_columns, column_summaries, rejected_bodies
from snapdock.operators.reads import (
    good_reads,
    inspect_reads,
    get_latest_candidate_reads,
)
from snapdock.operators.responses import (
    READ_COLUMNS,
    SOURCE_TABLE,
    answered,
    get_declared_keys,
    deduplicate_responses,
    get_usable_schemas,
)
from snapdock.operators.rows import count_key_violations, value_counts
from snapdock.operators.segments import measure_reads
from snapdock.operators.sequences import with_history
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources.ipc import WHOLE
from snapdock.sources.tables import scan_payloads, read_table, ensure_min_partitions
from snapdock.storage import materialize

BASELINE_VOLUME_READS = 5


def _load_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = get_usable_schemas(read_table(spark, data_dir, "schema_responses"))
    return prevent_broadcast(
        deduplicate_responses(schemas.select("fetch_id", "columns"))
    )


def payload_integrity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify each answered read as ``empty``, ``whole``, ``unterminated`` or ``corrupt``.

    An unterminated stream decodes without error and would load as a truncated snapshot, so it is written to
    ``quarantined_payloads`` along with the corrupt ones.
    """
    reads = read_table(spark, data_dir, "read_responses").filter(answered())
    read_statuses = materialize(
        deduplicate_responses(
            inspect_reads(reads, ["fetch_id", *SOURCE_TABLE], rejected_bodies())
        )
    )
    report_columns = [
        "fetch_id",
        *SOURCE_TABLE,
        "verdict",
        "n_bytes",
        "n_batches",
        "n_rows",
    ]
    rejected = read_statuses.filter("NOT good").select(*report_columns, "rejected.*")
    (warehouse or Warehouse.fresh(spark)).table("quarantined_payloads").add_missing(
        rejected, ["fetch_id"]
    )
    return read_statuses.select(*report_columns)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each snapshot's non-nullable columns, using Arrow's null counts to avoid exploding rows."""
    reads = good_reads(
        read_table(spark, data_dir, "read_responses"),
        ["fetch_id", *SOURCE_TABLE],
        column_summaries(),
    )
    return (
        deduplicate_responses(reads)
        .join(_load_declared_columns(spark, data_dir), "fetch_id")
        .withColumn(
            "column_name", F.expr("explode(filter(columns, c -> NOT c.nullable).name)")
        )
        .select(
            "fetch_id",
            "column_name",
            *SOURCE_TABLE,
            "n_rows",
            payload_null_count(F.col("column_name")).alias("n_nulls"),
        )
    )


def check_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys in each fetched snapshot, using the key declared in its metadata."""
    keys = get_declared_keys(read_table(spark, data_dir, "metadata_responses"))
    reads = deduplicate_responses(
        ensure_min_partitions(scan_payloads(spark, data_dir), "fetch_id").filter(
            answered()
        )
    )
    return count_key_violations(
        reads.join(prevent_broadcast(keys), "fetch_id"), ["fetch_id", *SOURCE_TABLE]
    )


def payload_schema_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payload columns that are ``missing``, ``extra`` or of a different ``type`` than in the declared schema."""
    reads = read_table(spark, data_dir, "read_responses").filter(answered())
    metrics = measure_reads(
        reads.select("fetch_id", *body_columns(reads)), column_summaries()
    )
    complete_payloads = metrics.filter(F.col("verdict") == WHOLE)
    type_pairs = """explode(map_zip_with(
        map_from_arrays(columns.name, columns.type), map_from_arrays(payload_columns.name, payload_columns.type),
        (name, declared, sent) -> struct(declared AS declared_type, sent AS payload_type))) AS (column_name, c)"""
    mismatch_kind = """CASE WHEN c.payload_type IS NULL THEN 'missing'
        WHEN c.declared_type IS NULL THEN 'extra' ELSE 'type' END"""
    return (
        deduplicate_responses(complete_payloads.select("fetch_id", "payload_columns"))
        .join(_load_declared_columns(spark, data_dir), "fetch_id")
        .selectExpr("fetch_id", type_pairs)
        .filter("NOT c.declared_type <=> c.payload_type")
        .selectExpr("fetch_id", "column_name", f"{mismatch_kind} AS problem", "c.*")
    )


def volume_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots that are ``emptied`` or ``shrunk`` below half the median row count of the prior five valid reads.

    A response body lost in transit looks just like an empty table, so it can only be detected from the table's history.
    """
    reads = deduplicate_responses(
        good_reads(read_table(spark, data_dir, "read_responses"), READ_COLUMNS)
    )
    verdict = """CASE WHEN usual_rows IS NULL THEN 'first' WHEN n_rows = 0 AND usual_rows > 0 THEN 'emptied'
        WHEN n_rows < usual_rows / 2 THEN 'shrunk' ELSE 'ok' END AS verdict"""
    return (
        with_history(reads, SOURCE_TABLE, F.col("n_rows"), BASELINE_VOLUME_READS)
        .withColumn("usual_rows", F.expr(array_median("history")))
        .selectExpr("fetch_id", *SOURCE_TABLE, "n_rows", "usual_rows", verdict)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and max length of every column in each source table's latest snapshot."""
    snapshots = get_latest_candidate_reads(scan_payloads(spark, data_dir))
    # Binary values are hex-encoded, with two digits per byte.
    length = "CASE type WHEN 'string' THEN length(value) WHEN 'binary' THEN length(value) DIV 2 END"
    return (
        value_counts(snapshots, SOURCE_TABLE)
        .groupBy(*SOURCE_TABLE, F.col("name").alias("column_name"))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_nulls"),
            F.expr("count(DISTINCT value) AS n_distinct"),
            F.expr(f"bigint(max({length})) AS max_length"),
        )
    )
