"""Discover each group's tables, columns and keys, as reported by the service."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.names import UNREQUESTABLE_NAMES, target_name
from snapdock.operators.joins import prevent_broadcast
from snapdock.operators.responses import (
    SOURCE_TABLE,
    select_failures,
    get_latest_listings,
    get_latest_metadata,
    get_latest_schemas,
    deduplicate_responses,
    parse_listings,
    parse_metadata,
    parse_schemas,
    with_failure,
)
from snapdock.operators.sequences import with_previous
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources import datasource
from snapdock.sources.tables import read_table
from snapdock.storage import materialize

logger = logging.getLogger(__name__)

MAX_TYPES_IN_WARNING = 10


def _quarantine_failed_responses(
    parsed: DataFrame, endpoint: str, warehouse: Warehouse
) -> DataFrame:
    """Write failed responses to ``failed_<endpoint>_requests`` and return the rest, parsing each response only once."""
    responses = materialize(
        deduplicate_responses(
            with_failure(parsed), "run_id" if endpoint == "listing" else "fetch_id"
        )
    )
    warehouse.table(f"failed_{endpoint}_requests").replace(
        select_failures(responses, endpoint)
    )
    return responses.filter("good")


def catalog_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each listing's tables and their ordinals. Failed listings are quarantined, not treated as empty groups."""
    listings = parse_listings(read_table(spark, data_dir, "listing_responses")).drop(
        "names"
    )
    return (
        _quarantine_failed_responses(
            listings, "listing", warehouse or Warehouse.fresh(spark)
        )
        .selectExpr("run_id", "connection_id", "posexplode(tables) AS (ordinal, entry)")
        .select("run_id", "ordinal", "connection_id", "entry.*")
    )


def catalog_columns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the columns of every schema document with their resolved types. Failed responses are quarantined."""
    schemas = parse_schemas(read_table(spark, data_dir, "schema_responses")).drop(
        "usable"
    )
    return (
        _quarantine_failed_responses(
            schemas, "schema", warehouse or Warehouse.fresh(spark)
        )
        .selectExpr("fetch_id", *SOURCE_TABLE, "posexplode(columns) AS (ordinal, c)")
        .selectExpr(
            "fetch_id",
            "ordinal",
            *SOURCE_TABLE,
            "c.name AS column_name",
            "c.declared_type",
            "c.type AS spark_type",
            "c.is_fallback",
            "c.nullable",
        )
    )


def catalog_metadata(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the primary key and ingestion properties of every metadata document. Failed responses are quarantined.

    ``cursor_fields`` is always empty, because every read is a full snapshot.
    """
    metadata = parse_metadata(read_table(spark, data_dir, "metadata_responses")).drop(
        "key_columns"
    )
    empty_cursor_fields = "cast(array() AS array<string>) AS cursor_fields"
    return _quarantine_failed_responses(
        metadata, "metadata", warehouse or Warehouse.fresh(spark)
    ).selectExpr(
        "fetch_id",
        *SOURCE_TABLE,
        "primary_keys",
        empty_cursor_fields,
        "ingestion_type",
        "supports_deletes",
    )


def delete_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's declared delete support and the row count of its delete feed, which is always zero."""
    metadata = parse_metadata(read_table(spark, data_dir, "metadata_responses"))
    support = metadata.groupBy(*SOURCE_TABLE).agg(
        F.expr(
            "max_by(supports_deletes, if(good, struct(requested_at, fetch_id), null)) AS claims_deletes"
        )
    )
    deletes = (
        datasource.delete_feed(spark, "connection_id bigint, table_name string")
        .groupBy(*SOURCE_TABLE)
        .count()
    )
    return support.join(deletes, SOURCE_TABLE, "left").selectExpr(
        *support.columns, "coalesce(count, 0L) AS n_deletes"
    )


def discover_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest valid schema and metadata of every currently listed table to the ``catalog`` table.

    The stored table also includes each table's ``unknown_types``, and the most common ones are logged as a warning.
    """
    listings = get_latest_listings(read_table(spark, data_dir, "listing_responses"))
    schemas = get_latest_schemas(
        read_table(spark, data_dir, "schema_responses"), usable=False
    )
    metadata = get_latest_metadata(read_table(spark, data_dir, "metadata_responses"))
    entries = (
        listings.selectExpr("connection_id", "explode(names) AS table_name")
        .join(prevent_broadcast(schemas), SOURCE_TABLE, "left")
        .join(prevent_broadcast(metadata), SOURCE_TABLE, "left")
        .selectExpr(
            *SOURCE_TABLE,
            "columns.name AS column_names",
            "columns.type AS column_types",
            "filter(columns, c -> NOT c.nullable).name AS required_columns",
            "primary_keys",
            "ingestion_type",
            "supports_deletes",
            "array_distinct(array_compact(filter(columns, c -> c.is_fallback).declared_type)) AS unknown_types",
        )
    )
    catalog = (
        (warehouse or Warehouse.fresh(spark)).table("catalog").replace(entries).read()
    )
    unknown_type_counts = (
        catalog.selectExpr("explode(unknown_types) AS name").groupBy("name").count()
    )
    if most_common := unknown_type_counts.orderBy(F.desc("count"), "name").take(
        MAX_TYPES_IN_WARNING
    ):
        logger.warning(
            "unknown types are read as string; the commonest, with their tables: %s",
            dict(most_common),
        )
    return catalog.drop("unknown_types")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables added or removed between a group's consecutive valid listings. Failed listings are ignored."""
    listings = parse_listings(read_table(spark, data_dir, "listing_responses")).filter(
        "good"
    )
    listings = deduplicate_responses(
        listings.select("run_id", "connection_id", "requested_at", "names"), "run_id"
    )
    changes_expr = """inline(concat(
        transform(array_except(names, earlier), name -> struct(name AS table_name, 'added' AS change)),
        transform(array_except(earlier, names), name -> struct(name AS table_name, 'removed' AS change))))"""
    return (
        with_previous(listings, ["connection_id"], ["names"], "run_id")
        .withColumn("earlier", F.expr("coalesce(previous.names, array())"))
        .selectExpr(
            "run_id", "connection_id", "requested_at AS changed_at", changes_expr
        )
        .select("run_id", "table_name", "connection_id", "change", "changed_at")
    )


def target_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed table's catalog name and status: ``ok``, ``invalid``, or ``collision`` within its group."""
    listings = get_latest_listings(read_table(spark, data_dir, "listing_responses"))
    names = listings.selectExpr("connection_id", "explode(names) AS table_name")
    names_by_target = names.groupBy(
        "connection_id", target_name("table_name").alias("target_name")
    ).agg(F.collect_list("table_name").alias("names"))
    status = (
        F.when(F.col("table_name").isin(*UNREQUESTABLE_NAMES), "invalid")
        .when(F.col("n_sharing") > 1, "collision")
        .otherwise("ok")
    )
    return names_by_target.selectExpr(
        "connection_id",
        "explode(names) AS table_name",
        "target_name",
        "size(names) AS n_sharing",
    ).withColumn("status", status)


def key_declaration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source tables are mergeable: those with a key whose columns all exist and are non-nullable."""
    schemas = get_latest_schemas(
        read_table(spark, data_dir, "schema_responses"), usable=True
    )
    metadata = get_latest_metadata(read_table(spark, data_dir, "metadata_responses"))
    audit = schemas.join(prevent_broadcast(metadata), SOURCE_TABLE).selectExpr(
        *SOURCE_TABLE,
        "size(key_columns) AS n_key_columns",
        "array_except(key_columns, columns.name) AS unknown_columns",
        "array_intersect(key_columns, filter(columns, c -> c.nullable).name) AS nullable_columns",
    )
    is_mergeable = (
        "n_key_columns > 0 AND size(unknown_columns) = 0 AND size(nullable_columns) = 0"
    )
    return audit.withColumn("mergeable", F.expr(is_mergeable))
