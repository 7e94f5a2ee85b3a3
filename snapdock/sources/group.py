"""Access to a table group's catalog documents and validated record batches for the ``snapshot`` data source.

Spark plans a Python data source outside the JVM, so individual documents are parsed here. The parsing rules match
:mod:`snapdock.functions.documents`, which parses documents in bulk.
"""

from __future__ import annotations

import copy
import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa

from snapdock.functions.documents import DEFAULT_INGESTION_TYPE
from snapdock.functions.types import DeclaredColumn, resolve_column
from snapdock.sources.conform import plain
from snapdock.sources.connection import Connection, SourceError, flag
from snapdock.sources.ipc import DECODING_ERRORS, ArrowStream
from snapdock.sources.ipc_index import Segment, segments
from snapdock.sources.ipc_pruning import open_pruned_stream
from snapdock.sources.render import fit
from snapdock.sources.transport import (
    HttpTransport,
    SessionFactory,
    FolderTransport,
    open_transport,
)

logger = logging.getLogger(__name__)

DEFAULT_REFRESH_INTERVAL = 3600.0


def _str_or_none(value: Any) -> str | None:
    return value if isinstance(value, str) else None


def _has_string_field(entry: Any, field_name: str) -> bool:
    return isinstance(entry, dict) and isinstance(entry.get(field_name), str)


def _parse_datetime(value: datetime | str) -> datetime:
    """Parse a datetime or ISO 8601 string, treating naive values as UTC."""
    parsed = datetime.fromisoformat(str(value))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


class TableGroup:
    """Client for a table group. Holds only options, so it can be serialized to tasks. Responses are never cached.

    Folder sources use each table's latest generation, unless the ``generation`` or ``as_of`` option selects another.
    """

    def __init__(
        self, options: Mapping[str, Any], new_session: SessionFactory | None = None
    ):
        self.connection = Connection.from_options(options)
        self.relax_nullability = flag(options.get("relax_nullability"), default=False)
        self.refresh_interval = float(
            options.get("refresh_interval", DEFAULT_REFRESH_INTERVAL)
        )
        self._new_session = new_session
        self._open_transport: HttpTransport | FolderTransport | None = None
        self._generation = (
            None if options.get("generation") is None else int(options["generation"])
        )
        self._as_of = (
            None if options.get("as_of") is None else _parse_datetime(options["as_of"])
        )
        if (
            self._generation is not None or self._as_of
        ) and not self.connection.is_folder:
            raise ValueError(
                "a service keeps no earlier snapshots, so 'generation' and 'as_of' need a folder"
            )

    def at(self, generation: int) -> TableGroup:
        """Return a copy pinned to ``generation``, so documents and rows stay consistent during a concurrent publish."""
        group = copy.copy(self)
        group._generation = generation
        return group

    @contextmanager
    def connected(self) -> Iterator[TableGroup]:
        """Yield a copy that reuses one open connection, for tasks that make many calls."""
        with self._transport() as transport:
            group = copy.copy(self)
            group._open_transport = transport
            yield group

    def tables(self) -> list[tuple[str, str | None]]:
        """Return each table's name and ingestion type in listing order, skipping entries without a table name."""
        entries = self._document("tables").get("tables", [])
        if not isinstance(entries, list):
            raise SourceError("the listing holds no list under 'tables'")
        valid_entries = [
            entry for entry in entries if _has_string_field(entry, "table")
        ]
        return [
            (entry["table"], _str_or_none(entry.get("ingestion_type")))
            for entry in valid_entries
        ]

    def table_names(self) -> list[str]:
        return list(dict.fromkeys(name for name, _ in self.tables()))

    def columns(self, table: str) -> list[DeclaredColumn]:
        entries = self._document("schema", table).get("columns", [])
        if not isinstance(entries, list) or not all(
            _has_string_field(entry, "name") for entry in entries
        ):
            raise SourceError(
                f"the schema of table {table!r} is not a list of named columns"
            )
        columns = [
            resolve_column(
                e["name"], _str_or_none(e.get("type")), bool(e.get("nullable", True))
            )
            for e in entries
        ]
        unknown_types = {
            c.name: c.declared_type
            for c in columns
            if c.is_fallback and c.declared_type is not None
        }
        if unknown_types:
            logger.warning(
                "table %r has columns of unknown type, which are read as string: %s",
                table,
                unknown_types,
            )
        return columns

    def metadata(self, table: str) -> dict[str, Any]:
        """Return primary keys and ingestion properties. Every read is a full load, so there are no cursor fields.

        A missing ``primary_keys`` field means no primary key. A null or malformed one returns None to distinguish it.
        """
        document = self._document("metadata", table)
        keys = document.get("primary_keys", [])
        has_valid_keys = isinstance(keys, list) and all(
            isinstance(name, str) for name in keys
        )
        return dict(
            primary_keys=keys if has_valid_keys else None,
            cursor_fields=[],
            ingestion_type=_str_or_none(
                document.get("ingestion_type", DEFAULT_INGESTION_TYPE)
            ),
            supports_deletes=bool(document.get("supports_deletes")),
        )

    def generation(self, table: str) -> int:
        if (pinned_generation := self._chosen_generation(table)) is not None:
            return pinned_generation
        with self._transport() as transport:
            return transport.generation(table)

    def history(self, table: str) -> Iterator[tuple[int, datetime]]:
        with self._transport() as transport:
            yield from transport.history(table)

    def parts(self, table: str, generation: int) -> dict[str, int]:
        with self._transport() as transport:
            return transport.parts(table, generation)

    def part_bounds(self, table: str, column: str) -> str | None:
        """Return the path of the per-part bounds file (``ordinal``, ``low``, ``high``), if clustered by ``column``."""
        if not self.connection.is_folder:
            return None
        with self._transport() as transport:
            return transport.part_bounds(table, self.generation(table), column)

    def segments(
        self, table: str, generation: int, part: str, segment_bytes: int
    ) -> list[Segment]:
        """Split a folder's part file into segments that separate tasks can read."""
        with self._transport() as transport, transport.open(
            table, generation, part
        ) as file:
            return list(segments(file, segment_bytes))

    def batches(
        self,
        table: str,
        generation: int,
        part: str,
        columns: list[DeclaredColumn],
        segment: Segment | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the record batches of a snapshot part or segment, keeping one in memory at a time.

        Only ``columns`` are decoded. For folder sources, only their bytes are fetched.
        """
        names = [column.name for column in columns]
        with self._transport() as transport, transport.open(
            table, generation, part
        ) as source:
            stream = (
                open_pruned_stream(source, names, segment)
                if self.connection.is_folder
                else ArrowStream(source, names)
            )
            try:
                for batch in stream:
                    yield self._conformed(table, batch, columns)
            except DECODING_ERRORS as error:
                raise SourceError(
                    f"{part} of table {table!r} is cut off or is no Arrow stream: {error}"
                ) from None
        if stream.is_unterminated and self.connection.require_end_marker:
            raise SourceError(
                f"{part} of table {table!r} is cut off: it ends without the end-of-stream marker"
            )

    def _conformed(
        self, table: str, batch: pa.RecordBatch, columns: list[DeclaredColumn]
    ) -> pa.RecordBatch:
        source_columns = dict(zip(batch.schema.names, batch.columns))
        arrays = []
        for column in columns:
            values = (
                plain(source_columns[column.name])
                if column.name in source_columns
                else pa.nulls(batch.num_rows)
            )
            cast_values = fit(values, column.type)
            if cast_values.null_count > values.null_count:
                raise SourceError(
                    f"column {column.name!r} of table {table!r} has values that are no {column.type}"
                )
            if cast_values.null_count and not (
                column.nullable or self.relax_nullability
            ):
                raise SourceError(
                    f"column {column.name!r} of table {table!r} is required, but is missing or has nulls"
                )
            arrays.append(cast_values)
        return pa.record_batch(arrays, names=[column.name for column in columns])

    def _chosen_generation(self, table: str) -> int | None:
        if self._generation is not None or self._as_of is None:
            return self._generation
        for generation, published_at in self.history(table):
            if published_at <= self._as_of:
                return generation
        raise SourceError(
            f"table {table!r} had no snapshot yet at {self._as_of.isoformat()}"
        )

    def _transport(self) -> AbstractContextManager[HttpTransport | FolderTransport]:
        if self._open_transport is not None:
            return nullcontext(self._open_transport)
        return closing(open_transport(self.connection, self._new_session))

    def _document(self, endpoint: str, table: str | None = None) -> dict[str, Any]:
        with self._transport() as transport:
            body = transport.document(
                endpoint,
                table,
                None if table is None else self._chosen_generation(table),
            )
        try:
            document = json.loads(body)
        except ValueError:
            document = None
        if not isinstance(document, dict):
            raise SourceError(
                f"the {endpoint} document{f' of table {table!r}' if table else ''} is no JSON object"
            )
        return document
