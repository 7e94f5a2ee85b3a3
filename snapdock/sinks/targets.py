"""One target per source table, for workloads with too many tables to run a Spark job for each.

A single job loads all targets: each task writes its snapshots as typed Parquet files. A file becomes a target's
contents once the ``targets`` manifest references it, and the manifest is replaced atomically. Readers therefore never
see a partially written snapshot, and orphan files from failed tasks are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from snapdock.functions.names import target_name
from snapdock.operators.payloads import is_valid_payload
from snapdock.operators.responses import (
    READ_COLUMNS,
    SOURCE_TABLE,
    is_source_table,
    filter_newer_responses,
    newest,
)
from snapdock.sinks.files import COLUMNS_TYPE, file_schema, read_file, write_files
from snapdock.sinks.warehouse import Warehouse

_DECLARATION_TYPES = {
    "columns": COLUMNS_TYPE,
    "primary_keys": "array<string>",
    "ingestion_type": "string",
}


class Targets:
    """The source tables loaded into a warehouse. Each target is identified by its connection and exact table name."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.manifest = warehouse.table("targets")

    def held(self) -> DataFrame:
        """Return one row per target with its current fetch, primary key, columns, file and cast failure count."""
        return self.manifest.read()

    def land(self, snapshots: DataFrame, reads: DataFrame) -> None:
        """Overwrite each source table's target with its snapshot, unless it already has the same or a newer one.

        ``snapshots`` should be materialized and have one row per source table, with ``fetch_id`` and ``requested_at``.
        It may also declare ``columns``, ``primary_keys`` and ``ingestion_type``; without ``columns``, the schema is
        inferred from the payload. Payloads are looked up in ``reads``.
        """
        defaults = {
            name: F.lit(None).cast(ddl)
            for name, ddl in _DECLARATION_TYPES.items()
            if name not in snapshots.columns
        }
        pending = snapshots.withColumns(defaults).select(
            *READ_COLUMNS, *_DECLARATION_TYPES
        )
        current = self.held() if self.manifest.exists() else None
        if current is not None:
            pending = filter_newer_responses(pending, current, SOURCE_TABLE)
        written = write_files(
            pending, reads, self._warehouse.folder / "target_files"
        ).filter(is_valid_payload())
        # Sanitized names can collide (e.g. "Rates" and "rates"), so append a hash of the connection and exact name.
        catalog_name = F.format_string(
            "%s_%016x", target_name("table_name"), F.xxhash64(*SOURCE_TABLE)
        )
        entries = written.select(
            *SOURCE_TABLE,
            catalog_name.alias("target"),
            "fetch_id",
            "requested_at",
            "n_rows",
            "primary_keys",
            "ingestion_type",
            "file.location",
            "file.columns",
            F.expr(
                "aggregate(file.misfit_counts, 0L, (total, n) -> total + n) AS n_misfits"
            ),
        )
        self.manifest.replace(
            entries
            if current is None
            else newest(current.unionByName(entries), SOURCE_TABLE)
        )

    def read(self, connection_id: int, table_name: str) -> DataFrame:
        """Read a target with its declared columns and resolved types."""
        return read_file(self._warehouse.spark, self._target(connection_id, table_name))

    def register(self, connection_id: int, table_name: str) -> str:
        """Register a target's current snapshot in the catalog and return the name to query it by."""
        target = self._target(connection_id, table_name)
        if target.location is None:
            raise LookupError(
                f"table {table_name!r} of connection {connection_id} has no columns"
            )
        return self._warehouse.expose(
            target.target, file_schema(target), [target.location]
        )

    def superseded(self, keep: int = 2) -> DataFrame:
        """Return the ``location`` of each file not referenced by the last ``keep`` manifest versions, for cleanup."""
        versions = filter(self.manifest.is_intact, self.manifest.versions())
        files = [
            self.manifest.read(version).select("location").dropna()
            for version in versions
        ]
        return reduce(DataFrame.union, files).subtract(
            reduce(DataFrame.union, files[-max(keep, 1) :])
        )

    def _target(self, connection_id: int, table_name: str) -> Row:
        is_target = is_source_table(connection_id, table_name)
        target = (
            self.held()
            .filter(is_target)
            .select("target", "location", "columns")
            .first()
        )
        if target is None:
            raise LookupError(
                f"table {table_name!r} of connection {connection_id} has never been landed"
            )
        return target
