"""The ``snapshot`` data source: reads a table group's catalog and tables as batch or streaming DataFrames.

The ``relation`` option selects what to read: ``rows`` of one ``table`` (the default), ``snapshots`` (the same rows plus
a ``_snapshot_id`` column, for streaming), or the group's ``tables``, ``columns``, ``metadata`` or ``generations``.
``select`` is a JSON list of the columns to read, since Spark does not push column pruning down to Python sources;
:mod:`snapdock.sources.projection` derives that list from a query.
"""

from __future__ import annotations

import hashlib
import json
import time
import weakref
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from snapdock.functions.types import (
    ColumnDeclarations,
    DeclaredColumn,
    resolve_columns,
    to_spark_schema,
)
from snapdock.sources.connection import SchemaChanged, SourceError
from snapdock.sources.group import TableGroup
from snapdock.sources.ipc_index import Segment
from snapdock.sources.transport import SessionFactory

FORMAT = "snapshot"
SNAPSHOT_ID = "_snapshot_id"

MAX_PARTITION_BYTES = 128 << 20
MIN_PARTITION_BYTES = 1 << 20
TABLES_PER_PARTITION = 16

CATALOG_SCHEMAS = {
    "tables": "ordinal int, table_name string, ingestion_type string",
    "columns": (
        "table_name string, ordinal int, column_name string, declared_type string, spark_type string, "
        "nullable boolean, is_fallback boolean"
    ),
    "metadata": (
        "table_name string, primary_keys array<string>, cursor_fields array<string>, ingestion_type string, "
        "supports_deletes boolean"
    ),
    "generations": (
        "table_name string, generation bigint, published_at timestamp, column_names array<string>, "
        "column_types array<string>, primary_keys array<string>, n_bytes bigint"
    ),
}

# Internal options that pass the resolved schema's fingerprint and generation from the source to its readers.
_FINGERPRINT = "schema_fingerprint"
_FIRST_GENERATION = "first_generation"

# Option that limits a scan to a contiguous range of a generation's parts in listing order, as JSON: [first, stop].
PART_RANGE = "part_range"

_session_factories: weakref.WeakKeyDictionary[SparkSession, SessionFactory | None] = (
    weakref.WeakKeyDictionary()
)


@dataclass
class _ScanPartition(InputPartition):
    """Input partition for one task: whole parts of a generation, or segments of them."""

    generation: int
    parts: list[tuple[str, Segment | None]]


class _TableScan:
    """Partition planning and read logic shared by the batch and streaming readers.

    ``fingerprint`` is set when the schema was resolved from the source, and is used to detect later schema changes.
    """

    def __init__(
        self, group: TableGroup, options: Mapping[str, str], schema: StructType
    ):
        self.group = group
        self.table = options["table"]
        self.parallelism = int(options.get("parallelism", 1))
        self.tagged = options.get("relation") == "snapshots"
        self.columns = resolve_columns(schema[:-1] if self.tagged else schema)
        self.selected = _parse_names_option(options, "select")
        self.fingerprint = options.get(_FINGERPRINT)
        self.first_generation = options.get(_FIRST_GENERATION)
        self.part_range = slice(*json.loads(options.get(PART_RANGE, "[null]")))

    def fingerprint_at(self, generation: int) -> str:
        group = self.group.at(generation)
        return _fingerprint(
            _scan_schema(group, self.table, group.columns(self.table), self.selected)
        )

    def require_own(self, fingerprint: str) -> None:
        if self.fingerprint not in (None, fingerprint):
            raise SchemaChanged(
                f"table {self.table!r} now declares other columns; load it again to read it"
            )

    def split(self, generation: int) -> list[_ScanPartition]:
        """Bin-pack small parts into partitions, and split parts over twice the target size into segments."""
        part_sizes = dict(
            list(self.group.parts(self.table, generation).items())[self.part_range]
        )
        target_bytes = min(
            MAX_PARTITION_BYTES,
            max(MIN_PARTITION_BYTES, sum(part_sizes.values()) // self.parallelism),
        )
        packed_partitions = []
        segment_partitions = []
        current_bytes = 0
        for name, size in sorted(part_sizes.items()):
            if size > 2 * target_bytes:
                segments = self.group.segments(
                    self.table, generation, name, target_bytes
                )
                segment_partitions += (
                    _ScanPartition(generation, [(name, segment)])
                    for segment in segments
                )
                continue
            if not packed_partitions or current_bytes + size > target_bytes:
                packed_partitions.append(_ScanPartition(generation, []))
                current_bytes = 0
            packed_partitions[-1].parts.append((name, None))
            current_bytes += size
        return segment_partitions + packed_partitions or [
            _ScanPartition(generation, [])
        ]

    def read(self, partition: _ScanPartition) -> Iterator[pa.RecordBatch]:
        with self.group.connected() as group:
            for name, segment in partition.parts:
                for batch in group.batches(
                    self.table, partition.generation, name, self.columns, segment
                ):
                    if self.tagged:
                        batch = batch.append_column(
                            SNAPSHOT_ID, pa.repeat(partition.generation, batch.num_rows)
                        )
                    yield batch


class _TableReader(_TableScan, DataSourceReader):
    def partitions(self) -> list[_ScanPartition]:
        generation = self.group.generation(self.table)
        if self.fingerprint and self.group.connection.is_folder:
            self.require_own(self.fingerprint_at(generation))
        return self.split(generation)


class _TableStreamReader(_TableScan, DataSourceStreamReader):
    """Streaming reader that emits the full latest snapshot in each micro-batch. Skipped generations are never read.

    A service is always read when the stream starts, and then once per ``refresh_interval``.

    An offset holds a generation and its schema fingerprint. A running stream cannot change schema, so it raises
    SchemaChanged before advancing to an offset with a different one. A new stream can resume from its checkpoint.
    """

    _latest: dict | None = None
    _asked_at = 0.0

    def initialOffset(self) -> dict:
        return {"generation": None, "schema": None}

    def latestOffset(self) -> dict:
        is_due = (
            self.group.connection.is_folder
            or time.monotonic() - self._asked_at >= self.group.refresh_interval
        )
        if self._latest is None or is_due:
            generation, self._asked_at = (
                self.group.generation(self.table),
                time.monotonic(),
            )
            if self._latest is None or generation != self._latest["generation"]:
                self.require_own(
                    fingerprint := self.fingerprint and self.fingerprint_at(generation)
                )
                self._latest = {"generation": generation, "schema": fingerprint}
        return self._latest

    def partitions(self, start: dict, end: dict) -> list[_ScanPartition]:
        # When replaying a previous run's uncommitted batch with a different schema, read this run's first snapshot.
        schema_differs = (
            self.first_generation is not None and end.get("schema") != self.fingerprint
        )
        return self.split(
            int(self.first_generation) if schema_differs else end["generation"]
        )


class _CatalogReader(DataSourceReader):
    def __init__(self, group: TableGroup, relation: str, tables: list[str] | None):
        self.group = group
        self.relation = relation
        self.tables = tables

    def partitions(self) -> list[InputPartition]:
        if self.relation == "tables":
            return [InputPartition([])]
        names = self.group.table_names() if self.tables is None else self.tables
        starts = range(0, max(len(names), 1), TABLES_PER_PARTITION)
        return [
            InputPartition(names[start : start + TABLES_PER_PARTITION])
            for start in starts
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        with self.group.connected() as group:
            if self.relation == "tables":
                yield from (
                    (ordinal, *entry) for ordinal, entry in enumerate(group.tables())
                )
            elif self.relation == "metadata":
                yield from (
                    (table, *group.metadata(table).values())
                    for table in partition.value
                )
            elif self.relation == "generations":
                yield from (
                    row
                    for table in partition.value
                    for row in _iter_generation_rows(group, table)
                )
            else:
                for table in partition.value:
                    for ordinal, c in enumerate(group.columns(table)):
                        yield table, ordinal, c.name, c.declared_type, c.type, c.nullable, c.is_fallback


def _iter_generation_rows(group: TableGroup, table: str) -> Iterator[tuple]:
    for generation, published_at in group.history(table):
        pinned_group = group.at(generation)
        columns, n_bytes = pinned_group.columns(table), sum(
            group.parts(table, generation).values()
        )
        schema_info = (
            [c.name for c in columns],
            [c.type for c in columns],
            pinned_group.metadata(table)["primary_keys"],
        )
        yield table, generation, published_at, *schema_info, n_bytes


def _parse_names_option(options: Mapping[str, str], option: str) -> list[str] | None:
    return json.loads(options.get(option, "null"))


def _serialize_names(names: Iterable[str] | None) -> str | None:
    return None if names is None else json.dumps(list(names))


def _fingerprint(schema: StructType) -> str:
    return hashlib.sha256(schema.json().encode()).hexdigest()[:32]


def _scan_schema(
    group: TableGroup,
    table: str,
    columns: list[DeclaredColumn],
    selected: Sequence[str] | None,
) -> StructType:
    if selected is not None:
        columns_by_name = {column.name: column for column in columns}
        if unknown_columns := [
            name for name in selected if name not in columns_by_name
        ]:
            raise SourceError(
                f"table {table!r} declares none of the columns {unknown_columns}"
            )
        columns = [columns_by_name[name] for name in selected]
    if not columns or len({column.name.lower() for column in columns}) < len(columns):
        raise SourceError(f"table {table!r} declares no columns, or one name twice")
    schema = to_spark_schema(columns)
    return schema.toNullable() if group.relax_nullability else schema


class SnapshotSource(DataSource):
    new_session: SessionFactory | None = None

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType | str:
        group, relation = self._group(), self._relation()
        if relation in CATALOG_SCHEMAS:
            return CATALOG_SCHEMAS[relation]
        table = self.options["table"]
        generation = group.generation(table)
        schema = _scan_schema(
            group,
            table,
            group.at(generation).columns(table),
            _parse_names_option(self.options, "select"),
        )
        self.options.update(
            {_FINGERPRINT: _fingerprint(schema), _FIRST_GENERATION: str(generation)}
        )
        return (
            schema.add(SNAPSHOT_ID, LongType(), False)
            if relation == "snapshots"
            else schema
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        if (relation := self._relation()) in CATALOG_SCHEMAS:
            return _CatalogReader(
                self._group(), relation, _parse_names_option(self.options, "tables")
            )
        return _TableReader(self._group(), self.options, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        if self._relation() in CATALOG_SCHEMAS:
            raise ValueError("only the rows of a table can be read as a stream")
        return _TableStreamReader(self._group(), self.options, schema)

    def _group(self) -> TableGroup:
        return TableGroup(self.options, type(self).new_session)

    def _relation(self) -> str:
        relation = self.options.get("relation", "rows")
        if relation not in (*CATALOG_SCHEMAS, "rows", "snapshots"):
            raise ValueError(f"unknown relation {relation!r}")
        if relation not in CATALOG_SCHEMAS and "table" not in self.options:
            raise ValueError("reading rows needs the option 'table'")
        return relation


def register(spark: SparkSession, new_session: SessionFactory | None = None) -> None:
    """Register ``format("snapshot")``. ``new_session`` creates the HTTP sessions, e.g. to add proxies or retries."""
    spark.dataSource.register(
        type("SnapshotSource", (SnapshotSource,), {"new_session": new_session})
    )
    _session_factories[spark] = new_session


def open_group(spark: SparkSession, options: Mapping[str, Any]) -> TableGroup:
    """Create a TableGroup for this Spark session. Invalid options raise a plain ValueError before any request."""
    if spark not in _session_factories:
        register(spark)
    return TableGroup(options, _session_factories[spark])


def _merge_options(
    spark: SparkSession, options: Mapping[str, Any], **overrides: Any
) -> dict[str, Any]:
    verify_ssl = open_group(spark, options).connection.verify_ssl
    merged = {
        "parallelism": spark.sparkContext.defaultParallelism,
        **options,
        "verify_ssl": verify_ssl,
        **overrides,
    }
    return {name: value for name, value in merged.items() if value is not None}


def _load(
    spark: SparkSession, options: Mapping[str, Any], **overrides: Any
) -> DataFrame:
    return (
        spark.read.options(**_merge_options(spark, options, **overrides))
        .format(FORMAT)
        .load()
    )


def table_schema(
    spark: SparkSession, options: Mapping[str, Any], table: str
) -> StructType:
    """Return the table's current declared schema. It is never inferred from the data."""
    return to_spark_schema(open_group(spark, options).columns(table))


def snapshot_scan(
    spark: SparkSession,
    options: Mapping[str, Any],
    table: str,
    columns: ColumnDeclarations | None = None,
    select: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table using its declared schema or the given ``columns``. Every query triggers a new full scan.

    ``select`` lists the columns to read; the others are not decoded. If a folder's declared schema changes,
    queries fail with SchemaChanged instead of returning new rows with the old schema.
    """
    group = open_group(spark, options)
    schema = _scan_schema(
        group,
        table,
        group.columns(table) if columns is None else resolve_columns(columns),
        select,
    )
    schema_options = (
        {_FINGERPRINT: _fingerprint(schema), "select": _serialize_names(select)}
        if columns is None
        else {}
    )
    reader = spark.read.format(FORMAT).schema(schema)
    return reader.options(
        **_merge_options(spark, options, relation="rows", table=table, **schema_options)
    ).load()


def snapshot_stream(
    spark: SparkSession,
    options: Mapping[str, Any],
    table: str,
    select: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table as a stream in which each micro-batch is a full snapshot, tagged with ``_snapshot_id``.

    The stream fails with SchemaChanged if the source changes the schema of the columns being read.
    """
    reader_options = _merge_options(
        spark,
        options,
        relation="snapshots",
        table=table,
        select=_serialize_names(select),
    )
    return spark.readStream.options(**reader_options).format(FORMAT).load()


def catalog_tables(spark: SparkSession, options: Mapping[str, Any]) -> DataFrame:
    """Return the group's tables in listing order."""
    return _load(spark, options, relation="tables")


def catalog_columns(
    spark: SparkSession, options: Mapping[str, Any], tables: Iterable[str] | None = None
) -> DataFrame:
    """Return the declared columns of ``tables`` (default: all tables)."""
    return _load(spark, options, relation="columns", tables=_serialize_names(tables))


def catalog_metadata(
    spark: SparkSession, options: Mapping[str, Any], tables: Iterable[str] | None = None
) -> DataFrame:
    """Return the primary keys and ingestion properties of ``tables`` (default: all tables)."""
    return _load(spark, options, relation="metadata", tables=_serialize_names(tables))


def catalog_generations(
    spark: SparkSession, options: Mapping[str, Any], tables: Iterable[str] | None = None
) -> DataFrame:
    """Return each completed generation of a folder's ``tables`` (default: all), with its columns and primary key."""
    return _load(
        spark, options, relation="generations", tables=_serialize_names(tables)
    )


def delete_feed(
    spark: SparkSession, schema: StructType | str, offset: Any = None
) -> DataFrame:
    """Return an empty delete feed for any offset, without a request, since the source only serves full snapshots."""
    return spark.createDataFrame([], schema).limit(0)
