"""Retain every snapshot to support point-in-time queries on any source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdock.operators.fetches import ResponseLog
from snapdock.operators.responses import READ_COLUMNS, SOURCE_TABLE
from snapdock.sinks.files import with_file_stats
from snapdock.sinks.generations import Generations, assign_generations
from snapdock.sinks.warehouse import Warehouse


def snapshot_time_travel(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish every successful fetch as a generation of its source table, and report on all generations.

    Each generation uses its own schema; values that are missing from the payload or do not fit the type become null.
    Row and null counts are read from the published files. Use :class:`Generations` to read any generation.
    """
    store = Generations(warehouse or Warehouse.fresh(spark))
    store.publish(ResponseLog.stored(spark, data_dir))
    schema_exprs = (
        "columns.name AS column_names",
        "columns.type AS column_types",
        "key_columns",
    )
    published = store.published().selectExpr(*READ_COLUMNS, *schema_exprs, "location")
    return assign_generations(with_file_stats(published)).select(
        *SOURCE_TABLE,
        "generation",
        "fetch_id",
        "valid_from",
        "valid_to",
        "column_names",
        "column_types",
        "key_columns",
        "n_rows",
        "null_counts",
    )
