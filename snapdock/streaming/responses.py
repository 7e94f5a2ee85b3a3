"""Streaming jobs over the response log. Responses may be days late, out of order or duplicated; none are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdock.functions.time import utc_hour
from snapdock.operators.decode import decode_arrow
from snapdock.operators.payloads import body_columns, rejected_bodies
from snapdock.operators.reads import inspect_reads
from snapdock.operators.responses import (
    READ_COLUMNS,
    RESOLVED_COLUMNS,
    SOURCE_TABLE,
    answered,
    failure_kind,
    newest,
    deduplicate_responses,
    get_usable_schemas,
)
from snapdock.sinks.targets import Targets
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources.connection import REFUSED_STATUS
from snapdock.sources.tables import ensure_min_partitions, read_table_stream
from snapdock.storage import materialize
from snapdock.streaming.common import (
    run_foreach_batch,
    first_deliveries,
    build_range_filter,
)

ARCHIVED_CUSTOMER_COLUMNS = [
    ("Id", "long"),
    ("Name", "string"),
    ("Balance", "decimal(38,4)"),
    ("CreatedAt", "timestamp"),
    ("Active", "boolean"),
    ("Location", "geography"),
    ("Segment", "string"),
]


def stream_group_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each incoming read into its target table unless the target is newer, and return a summary of the targets.

    Failed or invalid reads are written to ``quarantined_reads``. Both writes are idempotent on batch replay.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    targets = Targets(warehouse)
    quarantine = warehouse.table("quarantined_reads")

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = ensure_min_partitions(batch_df, "fetch_id")
        inspected_df = materialize(
            inspect_reads(batch_df, READ_COLUMNS, rejected_bodies())
        )
        error_columns = ["http_status", failure_kind().alias("kind"), "rejected.*"]
        quarantine.add_missing(
            deduplicate_responses(
                inspected_df.filter("NOT good").select(*READ_COLUMNS, *error_columns)
            ),
            ["fetch_id"],
        )
        targets.land(
            newest(inspected_df.filter("good").select(*READ_COLUMNS), SOURCE_TABLE),
            batch_df,
        )

    run_foreach_batch(
        targets.manifest,
        read_table_stream(spark, data_dir, "read_responses"),
        ingest_batch,
    )
    return targets.held().selectExpr(
        *SOURCE_TABLE,
        "fetch_id AS held_fetch_id",
        "requested_at AS held_at",
        "n_rows",
        "size(columns) AS n_columns",
    )


def stream_snapshot_archive(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive the rows of every valid ``Customers`` read exactly once, and return aggregates for each snapshot."""
    warehouse = warehouse or Warehouse.fresh(spark)
    reads_df = (
        read_table_stream(spark, data_dir, "read_responses")
        .filter("table_name = 'Customers'")
        .filter(answered())
    )
    lineage_columns = ["fetch_id", "connection_id", "requested_at"]
    archive = warehouse.table("customer_archive")

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        if archive.properties().get("batch_id") != batch_id:
            unseen_df = first_deliveries(batch_df, batch_id, archive)
            archive.append(
                decode_arrow(
                    unseen_df, "body", ARCHIVED_CUSTOMER_COLUMNS, strict=False
                ),
                batch_id=batch_id,
            )

    run_foreach_batch(
        archive,
        reads_df.select(*lineage_columns, *body_columns(reads_df)),
        archive_batch,
    )
    return (
        archive.read()
        .groupBy(*lineage_columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("Id").alias("n_ids"),
            F.sum("Balance").alias("total_balance"),
        )
    )


def stream_read_errors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain ``read_errors_by_hour``: counts of reads, errors by type and affected connections per UTC request hour.

    Each read is recorded once in ``read_outcomes``, and the hours affected by a batch are recomputed from that table.
    Duplicates and replays therefore have no effect, however late they arrive, and the stream stays stateless.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    hourly_table = warehouse.table("read_errors_by_hour")
    outcomes_table = warehouse.table("read_outcomes")
    reads_df = read_table_stream(spark, data_dir, "read_responses").select(
        "fetch_id",
        "connection_id",
        utc_hour("requested_at").alias("hour_start"),
        "http_status",
        "elapsed_ms",
    )
    agg_exprs = [
        F.expr("count(*) AS n_reads"),
        F.expr("count_if(http_status IS NULL) AS n_no_response"),
        F.expr(f"count_if(http_status = {REFUSED_STATUS}) AS n_404"),
        F.expr(
            f"count_if(http_status >= 400 AND http_status != {REFUSED_STATUS}) AS n_http_errors"
        ),
        F.count_distinct(F.when(~answered(), F.col("connection_id"))).alias(
            "n_connections_hit"
        ),
        F.expr("max(elapsed_ms) AS max_elapsed_ms"),
    ]

    def upsert_hourly_metrics(batch_df: DataFrame, _: int) -> None:
        hour_filter = build_range_filter(batch_df, "hour_start")
        unseen_df = deduplicate_responses(batch_df)
        if outcomes_table.exists():
            unseen_df = unseen_df.join(
                outcomes_table.read().filter(hour_filter), "fetch_id", "left_anti"
            )
        affected_df = (
            outcomes_table.append(unseen_df)
            .compact()
            .read()
            .filter(hour_filter)
            .join(batch_df, "hour_start", "left_semi")
        )
        hourly_table.update(
            affected_df.groupBy("hour_start").agg(*agg_exprs), ["hour_start"]
        )

    run_foreach_batch(hourly_table, reads_df, upsert_hourly_metrics)
    return hourly_table.read()


def stream_schema_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain ``schema_versions``: the distinct usable schemas of each source table, with their columns.

    A late response can make any version the earliest, so versions are numbered when the registry is read.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    registry = warehouse.table("schema_versions")
    version_key = [*SOURCE_TABLE, "columns"]
    responses_df = read_table_stream(spark, data_dir, "schema_responses").filter(
        answered()
    )

    def register_schemas(batch_df: DataFrame, batch_id: int) -> None:
        if registry.properties().get("batch_id") == batch_id:
            return
        schemas_df = get_usable_schemas(first_deliveries(batch_df, batch_id, registry))
        first_last_exprs = (
            f"struct(requested_at, fetch_id) AS {name}" for name in ("first", "last")
        )
        updates_df = schemas_df.selectExpr(
            *SOURCE_TABLE, RESOLVED_COLUMNS, *first_last_exprs, "1L AS n_responses"
        )
        grouped = (
            updates_df.unionByName(registry.read()) if registry.exists() else updates_df
        ).groupBy(*version_key)
        agg_exprs = [
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_responses").alias("n_responses"),
        ]
        registry.replace(grouped.agg(*agg_exprs), batch_id=batch_id)

    run_foreach_batch(registry, responses_df, register_schemas)
    table_window = Window.partitionBy(*SOURCE_TABLE)
    return registry.read().select(
        *SOURCE_TABLE,
        F.row_number().over(table_window.orderBy("first")).alias("version"),
        F.col("first.fetch_id").alias("first_fetch_id"),
        F.col("first.requested_at").alias("first_seen"),
        F.col("last.requested_at").alias("last_seen"),
        "n_responses",
        F.size("columns").alias("n_columns"),
        (F.col("last") == F.max("last").over(table_window)).alias("is_current"),
    )
