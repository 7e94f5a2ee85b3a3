"""Query snapshots in place, as Arrow payloads in the read log or at the source, without loading them into tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.sql import quoted
from snapdock.operators import decode
from snapdock.operators.joins import prevent_broadcast
from snapdock.operators.payloads import body_columns
from snapdock.operators.reads import inspect_reads, get_latest_candidate_reads
from snapdock.operators.responses import answered
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources.datasource import snapshot_scan
from snapdock.sources.tables import load_distinct_reads, scan_payloads

# Maps each output column to its payload column and that column's declared type.
INVOICE_LINE_COLUMNS = {
    "invoice_id": ("InvoiceId", "long"),
    "line_no": ("LineNo", "short"),
    "customer_id": ("CustomerId", "integer"),
    "quantity": ("Quantity", "integer"),
    "amount": ("Amount", "decimal(19,4)"),
    "issued_on": ("IssuedOn", "date"),
    "note": ("Note", "string"),
}
DEVICE_READING_COLUMNS = {
    "reading_id": ("ReadingId", "long"),
    "valid": ("Valid", "boolean"),
    "channel": ("Channel", "byte"),
    "strength": ("Strength", "short"),
    "pulses": ("Pulses", "integer"),
    "ratio": ("Ratio", "float"),
    "reading": ("Reading", "double"),
    "cost": ("Cost", "decimal(38,18)"),
    "read_on": ("ReadOn", "date"),
    "read_at": ("ReadAt", "timestamp"),
    "digest": ("Digest", "binary"),
    "remark": ("Remark", "string"),
}
ARTICLE_COLUMNS = {
    "sku": ("Sku", "varchar"),
    "weight": ("Weight", "int"),
    "stock": ("Stock", "bigint"),
    "price": ("Price", "decimal(10)"),
    "fragile": ("Fragile", "bit"),
    "listed_on": ("ListedOn", "sqldate"),
    "shape": ("Shape", "geometry"),
    "tags": ("Tags", "array<string>"),
    "box": ("Box", "struct<w:int,h:int>"),
}


def decode_typed_rows(
    reads: DataFrame,
    columns: Mapping[str, tuple[str, str]],
    row_number: str | None = None,
    segment_bytes: int | None = None,
) -> DataFrame:
    """Decode each read's ``body`` into rows with the read's other columns followed by the output ``columns``."""
    metadata_columns = [
        *reads.drop(*body_columns(reads)).columns,
        *([row_number] if row_number else []),
    ]
    rows = decode.decode_arrow(
        reads,
        "body",
        columns.values(),
        strict=False,
        row_number=row_number,
        segment_bytes=segment_bytes,
    )
    return rows.select(
        *metadata_columns,
        *(F.col(quoted(source)).alias(name) for name, (source, _) in columns.items()),
    )


def scan_latest(
    reads: DataFrame,
    table_name: str,
    columns: Mapping[str, tuple[str, str]],
    row_number: str | None = None,
) -> DataFrame:
    """Return typed rows from each connection's latest valid read of a table."""
    snapshots = get_latest_candidate_reads(reads, table_name)
    return decode_typed_rows(
        snapshots.select("connection_id", *body_columns(reads)), columns, row_number
    )


def decode_arrow(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Decode all stored invoice line payloads into typed rows, each with its fetch id and position in the payload.

    Payloads that are truncated or in an unrecognized format yield no rows and are reported in ``undecodable_payloads``.
    """
    reads = load_distinct_reads(
        spark, data_dir, (F.col("table_name") == "InvoiceLines") & answered()
    )
    undecodable = inspect_reads(reads, ["fetch_id", "connection_id"]).filter("NOT good")
    report = undecodable.select("fetch_id", "connection_id", "verdict", "n_bytes")
    (warehouse or Warehouse.fresh(spark)).table("undecodable_payloads").replace(report)
    rows = decode_typed_rows(
        reads.select("fetch_id", "connection_id", *body_columns(reads)),
        INVOICE_LINE_COLUMNS,
        "row_no",
    )
    return rows.select("fetch_id", "row_no", "connection_id", *INVOICE_LINE_COLUMNS)


def snapshot_scan_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's current device readings. This table covers all twelve source types."""
    return scan_latest(
        scan_payloads(spark, data_dir), "DeviceReadings", DEVICE_READING_COLUMNS
    )


def snapshot_scan_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's current articles. The declared types are unknown, so all values fall back to strings."""
    return scan_latest(scan_payloads(spark, data_dir), "Articles", ARTICLE_COLUMNS)


def snapshot_scan_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoiced amounts per connection and customer, and flag customers found in that connection's customer table.

    Both sides are pre-aggregated to one row per customer, so high-volume or duplicate customers cannot skew or fan out
    the join.
    """
    reads = scan_payloads(spark, data_dir)
    join_keys = ["connection_id", "customer_id"]
    line_columns = {
        "customer_id": ("CustomerId", "long"),
        "invoice_id": ("InvoiceId", "long"),
        "amount": ("Amount", "decimal(38,4)"),
    }
    invoice_totals = (
        scan_latest(reads, "InvoiceLines", line_columns)
        .filter("customer_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("invoice_id").alias("n_invoices"),
            F.sum("amount").alias("total_amount"),
        )
    )
    customers = (
        scan_latest(
            reads,
            "Customers",
            {"customer_id": ("Id", "long"), "name": ("Name", "string")},
            "row_no",
        )
        .groupBy(*join_keys)
        .agg(
            F.max_by("name", "row_no").alias("customer_name"),
            F.lit(True).alias("known"),
        )
    )
    return invoice_totals.join(
        prevent_broadcast(customers), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "known IS NOT NULL AS known",
        "customer_name",
        "n_lines",
        "n_invoices",
        "total_amount",
    )


def balance_by_segment(
    spark: SparkSession, options: Mapping[str, Any], table: str = "customer"
) -> DataFrame:
    """Count customers and sum their balances per market segment, reading directly from a group's customer snapshot."""
    return (
        snapshot_scan(spark, options, table, select=["c_mktsegment", "c_acctbal"])
        .groupBy("c_mktsegment")
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("c_acctbal").cast("decimal(38,4)").alias("total_balance"),
        )
    )
