"""Versioned Parquet tables with atomic overwrites, appends and upserts.

Overwriting a Parquet folder empties it first, so a failed write loses the table. Here every write goes to a new
folder (a part) and becomes visible only when a small version file references it. That file also stores the writer's
progress, so data and progress stay consistent after an interruption. A table supports one writer at a time, and
versions are never deleted.

Upserts are merge-on-read: they write only the changed rows, along with the keys they replace. Readers exclude those
keys from older parts with an anti join, which needs no shuffle if the table is bucketed by those keys.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdock.functions.names import sanitize_table_name
from snapdock.functions.sql import literal, quoted
from snapdock.sinks.buckets import VERSION, Buckets
from snapdock.storage import (
    Folder,
    materialize,
    create_shared_folder,
    resolve_folder,
    generate_unique_name,
)

logger = logging.getLogger(__name__)

# Rewrite the table after this many upserts to bound the merge-on-read cost.
MAX_UPDATES = 16

# Number of parts merged in each compaction step.
COMPACTED_PARTS = 16

_REPLACED_KEYS = "_replaced_keys/keys"


class Warehouse:
    """A folder of tables, and the catalog database in which they can be queried by name."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folder = resolve_folder(spark, location)
        self.database = database or f"snapdock_{_digest(self.folder.location)}"

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder, for jobs with no configured destination."""
        warehouse = cls(spark, create_shared_folder(spark, "warehouse").location)
        logger.info("no warehouse given, writing to %s", warehouse.folder.location)
        return warehouse

    def table(self, name: str) -> Table:
        if name != sanitize_table_name(name):
            raise ValueError(
                f"{name!r} is not a legal table name; try {sanitize_table_name(name)!r}"
            )
        return Table(self, name)

    def tables(self) -> list[Table]:
        tables = (
            Table(self, name) for name in sorted((self.folder / "tables").sizes())
        )
        return [table for table in tables if table.exists()]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return (self.folder / "checkpoints" / stream_name).location

    def expose(
        self,
        name: str,
        schema: StructType,
        locations: Sequence[str],
        buckets: Buckets | None = None,
    ) -> str:
        """Atomically create or update a catalog view over Parquet data and return its qualified name.

        Using a view over external tables allows the schema to change along with the data.
        """
        spark, selects = self.spark, []
        table_ddl = f"({schema.toNullable().toDDL()}) USING parquet {buckets.clause() if buckets else ''}"
        for location in locations:
            backing_table = self.backing_name(name, location)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {backing_table} {table_ddl} LOCATION {literal(location)}"
            )
            selects.append(f"SELECT * FROM {backing_table}")
        view = f"{self._created(self.database)}.{quoted(name)}"
        command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
        spark.sql(f"{command} VIEW {view} AS {' UNION ALL '.join(selects)}")
        return view

    def backing_name(self, name: str, location: str) -> str:
        """Return the qualified name for the external table at ``location``."""
        return f"{self._created(f'{self.database}_data')}.{quoted(f'{name}_{_digest(location)}')}"

    def _created(self, database: str) -> str:
        location = (self.folder / "databases" / database).make().location
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(location)}"
        )
        return quoted(database)


class Table:
    """A versioned warehouse table. Methods use the latest version unless another is specified."""

    def __init__(self, warehouse: Warehouse, name: str, layout: Buckets | None = None):
        self.warehouse = warehouse
        self.name = name
        self._layout = layout
        self._folder = warehouse.folder / "tables" / name
        self._log = self._folder / "versions"

    def bucketed_by(self, keys: Sequence[str], n_buckets: int | None = None) -> Table:
        """Return a table handle that buckets by ``keys`` on full rewrites. Appends and upserts keep the stored layout.

        Defaults to one bucket per shuffle partition.
        """
        n_buckets = n_buckets or int(
            self.warehouse.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return Table(self.warehouse, self.name, Buckets(list(keys), n_buckets))

    def buckets(self, version: int | None = None) -> Buckets | None:
        """Return the bucket spec of the stored data, or None if it is not bucketed."""
        return _get_bucket_spec(self._entry(version))

    def versions(self) -> list[int]:
        return sorted(
            int(name.removesuffix(".json"))
            for name in self._log.sizes()
            if name.endswith(".json")
        )

    def is_intact(self, version: int) -> bool:
        """Return False if storage cleanup has removed any part of this version."""
        return all(self._folder.has(part) for part in self._entry(version)["parts"])

    def exists(self) -> bool:
        return bool(self.versions())

    def properties(self, version: int | None = None) -> dict[str, Any]:
        """Return the properties committed with a version, or an empty dict before the first write."""
        return self._entry(version)["properties"]

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version of the table. Later writes do not affect the returned DataFrame."""
        entry = self._entry(version)
        if not entry["parts"]:
            raise LookupError(f"table {self.name} has never been written")
        schema = StructType.fromJson(entry["schema"])
        buckets = _get_bucket_spec(entry)
        updates = entry.get("updates")
        if not (buckets or updates):
            locations = ((self._folder / part).location for part in entry["parts"])
            return self.warehouse.spark.read.schema(schema).parquet(*locations)
        df = self._scan(entry["parts"], schema, buckets)
        if updates:
            keys = [quoted(name) for name in entry["keys"]]
            replaced_df = self._scan(
                [f"{part}/{_REPLACED_KEYS}" for part in updates],
                df.select(*keys).schema,
                buckets,
            )
            is_replaced = [
                replaced_df[VERSION] > df[VERSION],
                *(df[key] == replaced_df[key] for key in keys),
            ]
            df = df.join(replaced_df, is_replaced, "left_anti")
        return df.drop(VERSION)

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return the row-level changes from version ``since`` to ``until`` (default: latest).

        Each row has the key, the ``change`` type and the latest values. The table must be bucketed by a unique key,
        so that versions can be compared bucket by bucket without a shuffle.
        """
        if (buckets := self.buckets(until)) is None:
            raise ValueError(
                f"table {self.name} is not bucketed, so it has no key to compare by"
            )
        keys = list(buckets.keys)
        after_df = self.read(until)
        values = F.struct(
            *(quoted(name) for name in after_df.columns if name not in keys)
        )
        before_df = self.read(since).select(*map(quoted, keys), values.alias("_before"))
        joined_df = before_df.join(
            after_df.select(*map(quoted, keys), values.alias("_after")), keys, "full"
        )
        change = "CASE WHEN _before IS NULL THEN 'insert' WHEN _after IS NULL THEN 'delete' ELSE 'update' END AS change"
        changed_df = joined_df.filter("NOT _before <=> _after").withColumn(
            "_latest", F.coalesce("_after", "_before")
        )
        return changed_df.selectExpr(*map(quoted, keys), change, "_latest.*")

    def replace(self, df: DataFrame, **properties: Any) -> Table:
        """Atomically overwrite the table with ``df``. A failed write leaves the table unchanged."""
        base_entry = {
            "version": self._entry(None)["version"],
            "parts": [],
            "buckets": self._layout,
        }
        return self._commit(df, base_entry, properties)

    def append(self, df: DataFrame, **properties: Any) -> Table:
        """Append ``df`` without rewriting existing data."""
        return self._commit(df, self._entry(None), properties)

    def update(
        self,
        df: DataFrame,
        keys: Sequence[str],
        gone: DataFrame | None = None,
        **properties: Any,
    ) -> Table:
        """Upsert ``df``, replacing all rows with matching ``keys`` without modifying existing files.

        Rows whose keys are in ``gone`` are deleted. Keys must be non-null and use the same columns on every call.
        """
        base_entry, keys = self._entry(None), list(keys)
        if not base_entry["parts"]:
            return self.replace(df, **properties)
        if len(base_entry.get("updates", ())) < MAX_UPDATES:
            return self._commit(
                df, {**base_entry, "keys": keys}, properties, _Update(keys, gone)
            )
        df = materialize(df)
        unchanged_df = self.read().join(
            _Update(keys, gone).replaced_by(df), keys, "left_anti"
        )
        return self._fold(df.unionByName(unchanged_df), properties)

    def compact(self) -> Table:
        """Merge the latest parts of an append-only table once enough of them span a similar number of appends.

        Calling this after every append keeps both the part count and write amplification logarithmic.
        """
        entry = self._entry(None)
        boundaries = [0, *map(_parse_part_version, entry["parts"])][
            -COMPACTED_PARTS - 1 :
        ]
        spans = [end - start for start, end in pairwise(boundaries)]
        if (
            entry.get("updates")
            or len(spans) < COMPACTED_PARTS
            or spans[0] > 2 * spans[-1]
        ):
            return self
        retained_parts = entry["parts"][:-COMPACTED_PARTS]
        parts_to_merge = entry["parts"][-COMPACTED_PARTS:]
        df = self._scan(
            parts_to_merge,
            StructType.fromJson(entry["schema"]),
            _get_bucket_spec(entry),
        ).drop(VERSION)
        return self._commit(
            df, {**entry, "parts": retained_parts}, entry["properties"]
        ).compact()

    def add_missing(self, df: DataFrame, keys: Sequence[str]) -> Table:
        """Append only rows whose keys are not already in the table, so reruns are idempotent."""
        if self.exists():
            df = df.join(self.read().select(*keys), list(keys), "left_anti").select(
                *df.columns
            )
        return self.append(df)

    def register(self) -> str:
        """Register the latest version in the catalog and return its qualified name."""
        if self._entry(None).get("updates"):
            # The catalog view reads the files directly, so merge pending upserts first.
            self._fold(self.read(), self.properties())
        entry = self._entry(None)
        locations = [(self._folder / part).location for part in entry["parts"]]
        return self.warehouse.expose(
            self.name,
            StructType.fromJson(entry["schema"]),
            locations,
            _get_bucket_spec(entry),
        )

    def superseded(self, keep: int = 2) -> list[str]:
        """List the folders not referenced by the latest ``keep`` versions, for external storage cleanup."""
        entries = [self._entry(version) for version in self.versions()]
        retained_parts = {
            part for entry in entries[-max(keep, 1) :] for part in entry["parts"]
        }
        all_parts = {part for entry in entries for part in entry["parts"]}
        return sorted(
            (self._folder / part).location
            for part in all_parts - retained_parts
            if self._folder.has(part)
        )

    def _entry(self, version: int | None) -> dict[str, Any]:
        version = version or max(self.versions(), default=0)
        if not version:
            return {"version": 0, "parts": [], "properties": {}}
        return json.loads(self._log.read_bytes(f"{version:010d}.json"))

    def _fold(self, df: DataFrame, properties: dict[str, Any]) -> Table:
        """Rewrite the whole table, preserving its bucketing."""
        Table(self.warehouse, self.name, self._layout or self.buckets()).replace(
            df, **properties
        )
        return self

    def _scan(
        self, parts: Sequence[str], schema: StructType, buckets: Buckets | None
    ) -> DataFrame:
        """Read the given parts, tagging each row with the ``_version`` that wrote it."""
        spark = self.warehouse.spark
        locations = [(self._folder / part).location for part in parts]
        if buckets is None:
            df = spark.read.schema(schema).parquet(*locations)
            return df.withColumn(VERSION, _row_version_column(df))
        name = self.warehouse.backing_name(f"{self.name}_since", locations[0])
        return buckets.scan(
            spark, name, schema, dict(zip(map(_parse_part_version, parts), locations))
        )

    def _write(self, df: DataFrame, folder: Folder, buckets: Buckets | None) -> None:
        if buckets is None:
            df.write.parquet(folder.location)
        else:
            buckets.write(
                df,
                folder.location,
                self.warehouse.backing_name(self.name, folder.location),
            )

    def _commit(
        self,
        df: DataFrame,
        base_entry: dict[str, Any],
        properties: dict[str, Any],
        update: _Update | None = None,
    ) -> Table:
        version = base_entry["version"] + 1
        part = f"v{version}_{generate_unique_name()}"
        folder = self._folder / part
        buckets = _get_bucket_spec(base_entry)
        self._write(df, folder, buckets)
        entry = {
            **base_entry,
            "version": version,
            "parts": [*base_entry["parts"], part],
            "schema": df.schema.jsonValue(),
        }
        if update:
            written_df = df.sparkSession.read.schema(df.schema).parquet(folder.location)
            self._write(
                update.replaced_by(written_df), folder / _REPLACED_KEYS, buckets
            )
            entry["updates"] = [*base_entry.get("updates", ()), part]
        if not self._log.create_json(
            f"{version:010d}.json", {**entry, "properties": properties}
        ):
            raise RuntimeError(
                f"another job wrote to table {self.name} meanwhile; this write was not applied"
            )
        return self


class _Update(NamedTuple):
    keys: list[str]
    gone: DataFrame | None

    def replaced_by(self, df: DataFrame) -> DataFrame:
        keys_df = df.select(*map(quoted, self.keys))
        return (
            keys_df
            if self.gone is None
            else keys_df.union(self.gone.select(*map(quoted, self.keys)))
        ).distinct()


def _get_bucket_spec(entry: dict[str, Any]) -> Buckets | None:
    return Buckets(*entry["buckets"]) if entry.get("buckets") else None


def _parse_part_version(part: str) -> int:
    return int(part[1 : part.index("_")])


def _row_version_column(df: DataFrame) -> Column:
    """Extract the version that wrote each row from its file path."""
    return F.regexp_extract(
        df.metadataColumn("_metadata").file_path, r".*/v(\d+)_[0-9a-f]+/", 1
    ).cast("bigint")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
