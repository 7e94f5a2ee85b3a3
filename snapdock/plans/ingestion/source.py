"""Ingest a group of large tables from a service or snapshot folder into catalog tables that SQL can query by name.

Each table is streamed through the ``snapshot`` data source, so it may be far larger than any executor's memory.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.names import sanitize_table_name
from snapdock.functions.sql import quoted
from snapdock.sinks.warehouse import Table, Warehouse
from snapdock.sources.connection import SourceError
from snapdock.sources.datasource import open_group, snapshot_scan

logger = logging.getLogger(__name__)

DEFAULT_CONCURRENCY = 8

_REPORT_SCHEMA = (
    "table_name string, target string, n_rows bigint, status string, error string"
)
_METRICS_SCHEMA = "table_name string, n_columns int, n_fallback_columns int, n_rows bigint, n_null_values bigint"


class Outcome(NamedTuple):
    table_name: str
    target: str
    n_rows: int | None
    status: str
    error: str | None
    n_columns: int | None = None
    n_fallback_columns: int | None = None
    n_null_values: int | None = None


class IngestionError(RuntimeError):
    """Raised when some tables in a group fail. The rest are still loaded; ``outcomes`` has each table's result."""

    def __init__(self, outcomes: list[Outcome]):
        failed = (outcome for outcome in outcomes if outcome.status == "failed")
        super().__init__(
            "; ".join(
                f"table {outcome.table_name!r} failed: {outcome.error}"
                for outcome in failed
            )
        )
        self.outcomes = outcomes


def land_snapshot(rows: DataFrame, target: Table, **properties: Any) -> int:
    """Overwrite ``target`` with ``rows``, register it in the catalog and return the row count.

    Pass ``target.bucketed_by(keys)`` to avoid shuffling the table in later joins and merges on those keys.
    """
    return _land_with_metrics(rows, target, properties)["n_rows"]


def _land_with_metrics(
    rows: DataFrame, target: Table, properties: Mapping[str, Any]
) -> dict[str, int]:
    """Overwrite ``target`` and return ``n_rows`` and ``n_values`` (non-null values), observed during the write."""
    observation = Observation()
    n_values_sql = " + ".join(f"count({quoted(name)})" for name in rows.columns)
    observed = rows.observe(
        observation,
        F.count("*").alias("n_rows"),
        F.expr(n_values_sql).alias("n_values"),
    )
    target.replace(observed, **properties).register()
    return observation.get


def ingest_source(
    spark: SparkSession,
    options: Mapping[str, Any],
    warehouse: Warehouse,
    targets: Mapping[str, str] | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
    raise_on_failure: bool = True,
    n_buckets: int | None = None,
) -> DataFrame:
    """Discover the group's tables, load each in a separate Spark job and return a per-table report.

    Every table is attempted, and a failed table keeps its previous contents. Tables that map to the same target name
    fail unless ``targets`` assigns them distinct names. If ``n_buckets`` is set, tables that declare a key are
    bucketed by it. At most ``concurrency`` requests are sent to a service at once.
    """
    outcomes = _land_group(
        spark, options, warehouse, targets or {}, concurrency, n_buckets
    )
    if raise_on_failure:
        _raise_if_failed(outcomes)
    return spark.createDataFrame([outcome[:5] for outcome in outcomes], _REPORT_SCHEMA)


def _land_group(
    spark: SparkSession,
    options: Mapping[str, Any],
    warehouse: Warehouse,
    targets: Mapping[str, str],
    concurrency: int,
    n_buckets: int | None = None,
) -> list[Outcome]:
    group = open_group(spark, options)
    target_names = {
        table: targets.get(table, sanitize_table_name(table))
        for table in group.table_names()
    }
    target_counts = Counter(target_names.values())

    def land_table(table: str) -> Outcome:
        target = warehouse.table(target_names[table])
        if (
            target_counts[target.name] > 1
            or target.properties().get("source_table", table) != table
        ):
            raise SourceError(f"another table also maps to the target {target.name}")
        # Pin the generation so the schema, key and rows stay consistent if a new one is published during the read.
        table_options = (
            {**options, "generation": group.generation(table)}
            if group.connection.is_folder
            else options
        )
        source = open_group(spark, table_options)
        columns = source.columns(table)
        metadata = source.metadata(table)
        key_columns = list(dict.fromkeys(metadata["primary_keys"] or ()))
        if (
            n_buckets
            and key_columns
            and set(key_columns) <= {column.name for column in columns}
        ):
            target = target.bucketed_by(key_columns, n_buckets)
        fallback_columns = [column.name for column in columns if column.is_fallback]
        required_columns = [column.name for column in columns if not column.nullable]
        properties = dict(
            source_table=table,
            fallback_columns=fallback_columns,
            required_columns=required_columns,
        )
        counts = _land_with_metrics(
            snapshot_scan(spark, table_options, table, columns),
            target,
            properties | metadata,
        )
        n_nulls = counts["n_rows"] * len(columns) - counts["n_values"]
        return Outcome(
            table,
            target.name,
            counts["n_rows"],
            "landed",
            None,
            len(columns),
            len(fallback_columns),
            n_nulls,
        )

    def try_land_table(table: str) -> Outcome:
        try:
            return land_table(table)
        except (SourceError, ValueError, PySparkException, Py4JJavaError) as error:
            reason = group.connection.hide_token(_extract_error_message(error))
            logger.warning("table %r was not landed: %s", table, reason)
            return Outcome(table, target_names[table], None, "failed", reason)

    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(try_land_table), table)
            for table in target_names
        ]
        return [future.result() for future in futures]


def _raise_if_failed(outcomes: list[Outcome]) -> None:
    if any(outcome.status == "failed" for outcome in outcomes):
        raise IngestionError(outcomes)


def ingest_and_measure(
    spark: SparkSession, options: Mapping[str, Any], warehouse: Warehouse
) -> DataFrame:
    """Ingest the group and return each table's column, row and null counts, collected during the write."""
    outcomes = _land_group(spark, options, warehouse, {}, DEFAULT_CONCURRENCY)
    _raise_if_failed(outcomes)
    metrics = [
        (o.table_name, o.n_columns, o.n_fallback_columns, o.n_rows, o.n_null_values)
        for o in outcomes
    ]
    return spark.createDataFrame(metrics, _METRICS_SCHEMA)


def _extract_error_message(error: Exception) -> str:
    """Extract the ``SourceError`` message from a task's stack trace, falling back to the error's first line."""
    lines = str(error).strip().splitlines() or [type(error).__name__]
    prefix = f"{SourceError.__name__}: "
    return next(
        (line.split(prefix, 1)[1] for line in lines if prefix in line), lines[0]
    )
