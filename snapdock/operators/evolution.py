"""Schema evolution for source tables: columns are never dropped, and types are widened as needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.functions.types import common_type_sql
from snapdock.operators.responses import READ_COLUMNS, SOURCE_TABLE


def evolve_schemas(
    fetches: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Merge each source table's declared ``columns`` into an ``evolved`` schema, ordered by first appearance.

    Each column has its ``name``, the common ``type`` of all its declared ``types``, and its ``first`` occurrence.
    Pass ``previous_df`` to extend an earlier result. Fetch order and duplicate fetches do not affect the output.
    """
    exploded_df = fetches.selectExpr(
        *READ_COLUMNS, "posexplode(columns) AS (position, column)"
    )
    first_seen = "struct(requested_at, fetch_id, position) AS first"
    declared_df = exploded_df.selectExpr(
        *SOURCE_TABLE, "column.name", first_seen, "column.type"
    )
    if previous_df is not None:
        existing_df = previous_df.selectExpr(*SOURCE_TABLE, "inline(evolved)")
        declared_df = declared_df.union(
            existing_df.selectExpr(*SOURCE_TABLE, "name", "first", "explode(types)")
        )
    merged_df = declared_df.groupBy(*SOURCE_TABLE, "name").agg(
        F.min("first").alias("first"),
        F.sort_array(F.collect_set("type")).alias("types"),
    )
    widened_df = merged_df.withColumn("type", F.expr(common_type_sql("types")))
    sorted_columns = F.expr(
        "sort_array(collect_list(struct(first, name, type, types))) AS evolved"
    )
    return widened_df.groupBy(*SOURCE_TABLE).agg(sorted_columns)
