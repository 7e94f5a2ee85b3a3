"""Compare declared schemas over time for each source table, and across connections for each table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions import sql
from snapdock.functions.types import common_type_sql
from snapdock.operators.responses import (
    SOURCE_TABLE,
    get_latest_schemas,
    deduplicate_responses,
    get_usable_schemas,
)
from snapdock.operators.sequences import with_previous
from snapdock.sources.tables import read_table


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column changes (``added``, ``dropped``, ``type``, ``nullability``) between consecutive usable schemas."""
    column_map = """map_from_arrays(columns.name,
        transform(columns, c -> struct(c.type AS type, if(c.nullable, 'nullable', 'required') AS need)))"""
    schemas = deduplicate_responses(
        get_usable_schemas(read_table(spark, data_dir, "schema_responses"))
    )
    pairs = with_previous(
        schemas.withColumn("columns", F.expr(column_map)),
        SOURCE_TABLE,
        ["fetch_id", "columns"],
    )
    id_columns = ["fetch_id", *SOURCE_TABLE, "previous.fetch_id AS previous_fetch_id"]
    changed_columns_expr = """explode(map_filter(
        map_zip_with(previous.columns, columns, (name, old, new) -> struct(old AS old, new AS new)),
        (name, c) -> NOT c.old <=> c.new)) AS (column_name, c)"""
    change_details_expr = """stack(2,
        CASE WHEN c.old IS NULL THEN 'added' WHEN c.new IS NULL THEN 'dropped'
             WHEN c.old.type != c.new.type THEN 'type' END, c.old.type, c.new.type,
        if(c.old.need != c.new.need, 'nullability', null), c.old.need, c.new.need) AS (change, old_value, new_value)"""
    return (
        pairs.selectExpr(*id_columns, changed_columns_expr)
        .selectExpr("*", change_details_expr)
        .filter("change IS NOT NULL")
        .select(
            "fetch_id",
            "column_name",
            "change",
            *SOURCE_TABLE,
            "previous_fetch_id",
            "old_value",
            "new_value",
        )
    )


def unified_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the schemas from all connections into one per table name, widening types where that is lossless.

    A column is non-nullable only if every connection with that table declares it as non-nullable.
    """
    schemas = get_latest_schemas(
        read_table(spark, data_dir, "schema_responses"), usable=True
    )
    # Add a sentinel row with a null column name per schema, so the same aggregation also counts the sources.
    declarations = schemas.selectExpr(
        "table_name", "inline(array_append(columns, null))"
    )
    column_stats = declarations.groupBy(
        "table_name", F.col("name").alias("column_name")
    ).agg(
        F.count("*").alias("n_declaring"),
        F.bool_or("nullable").alias("any_nullable"),
        F.collect_set("type").alias("types"),
    )
    source_counts = column_stats.filter("column_name IS NULL").selectExpr(
        "table_name", "n_declaring AS n_sources"
    )

    common_type = common_type_sql("types")
    return (
        column_stats.filter("column_name IS NOT NULL")
        .join(source_counts, "table_name")
        .selectExpr(
            "table_name",
            "column_name",
            "n_sources",
            "n_declaring",
            "size(types) AS n_types",
            f"{common_type} AS common_type",
            "any_nullable OR n_declaring < n_sources AS nullable",
        )
    )


def type_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns, tables and connections currently using each unknown type that falls back to string."""
    schemas = get_latest_schemas(
        read_table(spark, data_dir, "schema_responses"), usable=False
    )
    normalized_type = F.expr(
        f"coalesce(lower({sql.trim_whitespace('declared_type')}), '') AS declared_type"
    )
    return (
        schemas.selectExpr(*SOURCE_TABLE, "inline(filter(columns, c -> c.is_fallback))")
        .groupBy(normalized_type, *SOURCE_TABLE)
        .agg(F.count("*").alias("n_columns"))
        .groupBy("declared_type")
        .agg(
            F.sum("n_columns").alias("n_columns"),
            F.count("*").alias("n_tables"),
            F.count_distinct("connection_id").alias("n_connections"),
        )
    )
