"""Snapshot history: every valid snapshot of a source table is retained as a generation with its own schema and key.

A generation consists of a typed Parquet file and a row in the ``generations`` table that records the file, its columns
and its key. The table is append-only and each append is atomic, so an interrupted publish is invisible to readers and
published data is never rewritten.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from snapdock.operators.fetches import ResponseLog, get_declared_fetches
from snapdock.operators.payloads import is_valid_payload
from snapdock.operators.responses import READ_COLUMNS, SOURCE_TABLE, is_source_table
from snapdock.operators.sequences import with_position
from snapdock.sinks.files import read_file, write_files
from snapdock.sinks.warehouse import Warehouse
from snapdock.storage import materialize


class Generations:
    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.manifest = warehouse.table("generations")

    def publish(self, log: ResponseLog) -> None:
        """Append the log's successful fetches that are not yet published, without decoding any payload twice.

        Invalid payloads do not become generations, but are recorded in the manifest so that reruns skip them.
        """
        processed = self.manifest.read() if self.manifest.exists() else None
        pending = materialize(get_declared_fetches(log, processed))
        if processed is None or not pending.isEmpty():
            written = write_files(
                pending, log.reads, self._warehouse.folder / "generation_files"
            )
            self.manifest.append(
                written.select(
                    *READ_COLUMNS, "key_columns", "verdict", "n_rows", "file.*"
                )
            )

    def published(self) -> DataFrame:
        """Return one manifest row per generation.

        Each has the fetch, ``columns``, ``key_columns``, file, row count, and per-column null and cast failure counts.
        """
        return self.manifest.read().filter(is_valid_payload()).drop("verdict")

    def history(self) -> DataFrame:
        return assign_generations(self.published())

    def describe(
        self,
        connection_id: int,
        table_name: str,
        generation: int | None = None,
        as_of: datetime | None = None,
    ) -> Row:
        """Return the :meth:`history` row for ``generation``, for the generation valid at ``as_of`` (UTC if naive),
        or by default for the latest generation."""
        history = assign_generations(
            self.published().filter(is_source_table(connection_id, table_name))
        )
        if generation is not None:
            history = history.filter(F.col("generation") == generation)
        if as_of is not None:
            history = history.filter(
                F.col("valid_from")
                <= (as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC))
            )
        if (entry := history.orderBy(F.desc("generation")).first()) is None:
            raise LookupError(
                f"table {table_name!r} of connection {connection_id} has no such generation"
            )
        return entry

    def read(
        self,
        connection_id: int,
        table_name: str,
        generation: int | None = None,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Read the generation selected by :meth:`describe`, using that generation's schema."""
        return read_file(
            self._warehouse.spark,
            self.describe(connection_id, table_name, generation, as_of),
        )


def assign_generations(published: DataFrame) -> DataFrame:
    """Add ``generation`` (1-based, in request order), ``valid_from`` and ``valid_to`` (the next generation's start).

    These are computed on read because a late-arriving fetch can fall between existing generations.
    """
    renames = {
        "position": "generation",
        "requested_at": "valid_from",
        "next_requested_at": "valid_to",
    }
    numbered = with_position(published, SOURCE_TABLE).withColumn(
        "position", F.col("position").cast("int")
    )
    return numbered.withColumnsRenamed(renames)
