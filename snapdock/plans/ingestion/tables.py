"""Ingest one table from every connection into a single target, and apply retention to the payload archive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdock.functions.names import sanitize_table_name
from snapdock.functions.sql import quoted
from snapdock.operators.decode import decode_arrow
from snapdock.operators.fetches import with_bodies
from snapdock.operators.joins import build_id_prefilter, prevent_broadcast
from snapdock.operators.reads import good_reads, inspect_reads
from snapdock.operators.responses import (
    READ_COLUMNS,
    SOURCE_TABLE,
    filter_newer_responses,
    newest,
    deduplicate_responses,
    request_order,
    get_usable_schemas,
)
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources.tables import read_table
from snapdock.storage import materialize

# Maps each target column to its source column and data type.
CUSTOMER_COLUMNS = {
    "id": ("Id", "long"),
    "name": ("Name", "string"),
    "balance": ("Balance", "decimal(19,4)"),
    "created_at": ("CreatedAt", "timestamp"),
    "active": ("Active", "boolean"),
    "location": ("Location", "string"),
    "segment": ("Segment", "string"),
}


def ingest_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table_name: str = "Customers",
    columns: Mapping[str, tuple[str, str]] = CUSTOMER_COLUMNS,
) -> DataFrame:
    """Load each connection's latest valid snapshot of one table into a shared target, and return the target.

    A value is loaded only if its fetch's schema declares the column and the value conforms to that declaration.
    Nonconforming values are counted in ``<target>_misfits``. ``<target>_fetches`` tracks the fetch loaded for each
    connection; connections without a newer valid fetch keep their rows and are not rewritten.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    name = sanitize_table_name(table_name)
    target, ledger, mismatch_table = (
        warehouse.table(name + suffix) for suffix in ("", "_fetches", "_misfits")
    )
    reads = read_table(spark, data_dir, "read_responses").filter(
        F.col("table_name") == table_name
    )
    schemas = build_id_prefilter(reads, "fetch_id")(
        read_table(spark, data_dir, "schema_responses")
    )
    usable_schemas = deduplicate_responses(
        get_usable_schemas(schemas).select("fetch_id", "columns")
    )
    lineage_columns = ["connection_id", "fetch_id", "requested_at"]
    pending = newest(
        deduplicate_responses(good_reads(reads, lineage_columns)).join(
            prevent_broadcast(usable_schemas), "fetch_id"
        ),
        ["connection_id"],
    )
    pending = materialize(
        filter_newer_responses(pending, ledger.read(), ["connection_id"])
        if ledger.exists()
        else pending
    )

    payloads = with_bodies(pending, reads)
    decoded = decode_arrow(
        payloads,
        "body",
        columns.values(),
        strict=False,
        declared="columns",
        misfits="_misfits",
    )
    renamed_columns = (
        F.col(quoted(source)).alias(output) for output, (source, _) in columns.items()
    )
    rows = decoded.select("connection_id", "fetch_id", *renamed_columns, "_misfits")
    target.update(rows, ["connection_id"], gone=pending)
    # Write the ledger after the target. If a run fails before this, the retry reloads the same rows.
    ledger.update(pending.select(*lineage_columns), ["connection_id"])
    mismatches = target.read().selectExpr(
        "connection_id", "fetch_id", "explode(_misfits) AS column_name"
    )
    mismatch_table.replace(
        mismatches.groupBy(*mismatches.columns).agg(F.count("*").alias("n_values"))
    )
    return target.read().drop("_misfits")


def expire_reads(reads: DataFrame, warehouse: Warehouse, keep: int = 2) -> DataFrame:
    """Copy each source table's latest ``keep`` valid reads to ``read_archive`` and return each read's retention action.

    Reads older than the ``current`` one are retained because active readers may still need them. Failed reads do not
    count toward ``keep``, so a table's last valid snapshot never expires.
    """
    if keep < 1:
        raise ValueError("at least the current snapshot must be kept")
    read_statuses = inspect_reads(reads, READ_COLUMNS)
    read_statuses = materialize(
        deduplicate_responses(read_statuses.select(*READ_COLUMNS, "n_bytes", "good"))
    )
    # Filtering on the rank lets Spark keep only each table's top rows before the shuffle.
    rank = (
        F.row_number()
        .over(Window.partitionBy(*SOURCE_TABLE).orderBy(request_order().desc()))
        .alias("rank")
    )
    retained = materialize(
        read_statuses.filter("good")
        .select("fetch_id", rank)
        .filter(F.col("rank") <= keep)
    )
    archive = deduplicate_responses(
        build_id_prefilter(retained, "fetch_id")(reads)
    ).join(retained, "fetch_id", "left_semi")
    warehouse.table("read_archive").replace(archive)
    action = """CASE WHEN NOT good THEN 'discarded' WHEN rank = 1 THEN 'current'
        WHEN rank > 1 THEN 'previous' ELSE 'expired' END AS action"""
    return read_statuses.join(retained, "fetch_id", "left").selectExpr(
        "fetch_id", *SOURCE_TABLE, action, "n_bytes"
    )


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    keep: int = 2,
) -> DataFrame:
    """Write an archive of the read log containing only the retained snapshots. The log itself is not modified."""
    return expire_reads(
        read_table(spark, data_dir, "read_responses"),
        warehouse or Warehouse.fresh(spark),
        keep,
    )
