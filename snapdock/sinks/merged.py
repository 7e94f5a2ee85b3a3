"""Targets that are upserted by key rather than overwritten, for any number of source tables with any schemas.

All targets share one table, so a merge is one Spark job and one commit. Each target has a header row with its key,
schema and current fetch, plus one row per key with a soft-delete flag. Values are stored losslessly as strings and
cast on read, so columns can be added or widened without rewriting or rounding any value.

Each row stores the ``versions`` of its key that are still visible, oldest first. A version holds one fetch's values and
that fetch's position in request order (``place``). A row has multiple versions only if a later schema dropped a column.
``place`` is null for the current fetch, so a row that is resent unchanged needs no rewrite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.functions.types import resolve_column, spark_type
from snapdock.operators.responses import SOURCE_TABLE, is_source_table
from snapdock.sinks.warehouse import Warehouse

DELETED = "_deleted"

# Sentinel key for a target's header row. It cannot collide with the encoded key of a data row.
_HEADER_KEY = "#"

# Later values overwrite earlier ones, and a column dropped by a later schema keeps its last value.
_MERGE_VERSIONS_SQL = """aggregate(versions, cast(map() AS map<string, string>), (merged, version) -> map_concat(
    map_filter(merged, (name, value) -> NOT array_contains(version.names, name)),
    map_from_arrays(version.names, version.cells)))"""


class MergedTargets:
    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("merged_targets")

    def headers(self) -> DataFrame:
        """Return each target's current fetch, sorted ``key_columns`` (none if it is overwritten) and ``columns``."""
        return (
            self.table.read()
            .filter(F.col("key") == _HEADER_KEY)
            .select(*SOURCE_TABLE, "header.*")
        )

    def rows(self) -> DataFrame:
        """Return the data rows of all targets: ``key``, ``versions``, ``values`` by column name, and ``deleted``."""
        return (
            self.table.read()
            .filter(F.col("key") != _HEADER_KEY)
            .drop("header")
            .withColumn("values", F.expr(_MERGE_VERSIONS_SQL))
        )

    def commit(self, headers: DataFrame, changes: DataFrame) -> None:
        """Atomically upsert ``headers`` and ``changes``. Rows without ``versions`` are deleted."""
        header_struct = F.struct(
            *(name for name in headers.columns if name not in SOURCE_TABLE)
        ).alias("header")
        header_rows = headers.select(
            *SOURCE_TABLE, F.lit(_HEADER_KEY).alias("key"), header_struct
        )
        upserts = changes.filter("size(versions) > 0").unionByName(
            header_rows, allowMissingColumns=True
        )
        self.table.update(
            upserts.sortWithinPartitions(*SOURCE_TABLE),
            [*SOURCE_TABLE, "key"],
            gone=changes,
        )

    def read(self, connection_id: int, table_name: str) -> DataFrame:
        """Read a target with its widened column types. ``_deleted`` flags keys that are no longer in the source."""
        is_target = is_source_table(connection_id, table_name)
        header = self.headers().filter(is_target).select("columns").first()
        if header is None:
            raise LookupError(
                f"table {table_name!r} of connection {connection_id} has never been merged"
            )
        columns = (
            _cast_from_text(F.col("values")[name], dtype).alias(name)
            for name, dtype in header["columns"]
        )
        return (
            self.rows()
            .filter(is_target)
            .select(*columns, F.col("deleted").alias(DELETED))
        )


def _cast_from_text(text: Column, resolved_type: str) -> Column:
    return (
        F.unhex(text)
        if resolved_type == "binary"
        else text.try_cast(spark_type(resolve_column("", resolved_type)))
    )
