"""Targets with schema evolution: each holds its source table's latest snapshot with every column seen so far.

Rows are stored in a Parquet file with their original schema. A row in ``evolving_targets`` records both that file and
the evolved schema, so the two are updated atomically. Types are widened on read, so a late-arriving older schema
requires no rewrite and no value is ever converted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.operators.declarations import apply_schema
from snapdock.operators.evolution import evolve_schemas
from snapdock.operators.joins import prevent_broadcast
from snapdock.operators.responses import (
    READ_COLUMNS,
    SOURCE_TABLE,
    is_source_table,
    filter_newer_responses,
    newest,
)
from snapdock.sinks.files import read_file, write_files
from snapdock.sinks.warehouse import Warehouse
from snapdock.storage import materialize


class EvolvingTargets:
    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.manifest = warehouse.table("evolving_targets")

    def apply(self, fetches: DataFrame, reads: DataFrame) -> None:
        """Idempotently apply ``fetches``, a materialized table of valid reads with their declared ``columns``.

        Every fetch contributes to its target's schema, but a payload is only written if newer than the current one.
        """
        pending = newest(fetches.select(*READ_COLUMNS, "columns"), SOURCE_TABLE)
        current = None
        if self.manifest.exists():
            current = self.manifest.read().join(fetches, SOURCE_TABLE, "left_semi")
            pending = filter_newer_responses(pending, current, SOURCE_TABLE)
        written = write_files(
            materialize(pending), reads, self._warehouse.folder / "evolving_files"
        )
        entries = written.select(*READ_COLUMNS, "n_rows", "file")
        if current is not None:
            entries = newest(entries.unionByName(current.drop("evolved")), SOURCE_TABLE)
        self.manifest.update(
            entries.join(
                prevent_broadcast(evolve_schemas(fetches, current)), SOURCE_TABLE
            ),
            SOURCE_TABLE,
        )

    def columns(self) -> DataFrame:
        """Return the type and the row, null and cast failure counts of each target column.

        ``declared`` indicates whether the target's current fetch declares the column.
        """
        exploded = self.manifest.read().selectExpr("*", "inline(evolved)")
        indexed = exploded.withColumn(
            "position", F.expr("int(array_position(file.columns.name, name) - 1)")
        )
        return indexed.selectExpr(
            *SOURCE_TABLE,
            "name AS column_name",
            "type AS column_type",
            "position >= 0 AS declared",
            "fetch_id AS held_fetch_id",
            "n_rows",
            "coalesce(get(file.null_counts, position), n_rows) AS n_nulls",
            "coalesce(get(file.misfit_counts, position), 0) AS n_misfits",
        )

    def read(self, connection_id: int, table_name: str) -> DataFrame:
        """Read a target with its evolved schema. Columns that the current fetch does not declare are null."""
        target = self.manifest.read().filter(is_source_table(connection_id, table_name))
        if (
            entry := target.select("file", "evolved.name", "evolved.type").first()
        ) is None:
            raise LookupError(
                f"table {table_name!r} of connection {connection_id} has never been landed"
            )
        return apply_schema(
            read_file(self._warehouse.spark, entry.file), zip(entry.name, entry.type)
        )
