"""Combine a table's schema, metadata and read responses into a single row.

The three are unioned and aggregated instead of joined, so a single shuffle also deduplicates them on the map side.
Payloads are excluded from the shuffle. They are validated during the scan and reloaded only for the selected reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.operators.joins import build_id_prefilter, prevent_broadcast
from snapdock.operators.payloads import body_columns
from snapdock.operators.reads import inspect_reads
from snapdock.operators.responses import (
    READ_COLUMNS,
    RESOLVED_COLUMNS,
    SOURCE_TABLE,
    answered,
    error_text,
    newest,
    deduplicate_responses,
    parse_metadata,
    parse_schemas,
)
from snapdock.sources.tables import append_rows, next_id, read_table

STEPS = ("schema", "metadata", "read")

# True if a fetch can be landed: its schema, metadata and read responses are all valid.
SUCCEEDED = "coalesce(schema.ok AND metadata.ok AND read.ok, false)"

# The columns needed to land a successful fetch.
SNAPSHOT_COLUMNS = (
    "read.requested_at",
    "read.fetch_id",
    "read.n_rows",
    "schema.columns",
    "metadata.primary_keys",
    "metadata.ingestion_type",
)


class ResponseLog(NamedTuple):
    """Responses from the four endpoints, one row per request."""

    listings: DataFrame
    schemas: DataFrame
    metadata: DataFrame
    reads: DataFrame

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> ResponseLog:
        return cls(
            *(
                read_table(spark, data_dir, f"{endpoint}_responses")
                for endpoint in ("listing", *STEPS)
            )
        )

    def append_to(self, data_dir: str) -> None:
        """Append a crawl to the log in ``data_dir``, offsetting its ids past all existing ones.

        Concurrent writers are not supported. Endpoints are written in request order, so a partial write looks like an
        interrupted run.
        """
        spark = self.reads.sparkSession
        table_names = [f"{endpoint}_responses" for endpoint in ("listing", *STEPS)]
        offsets = {
            column: next_id(spark, data_dir, table_names, column)
            for column in ("run_id", "fetch_id")
        }
        for table_name, responses in zip(table_names, self):
            ids = {
                column: F.col(column) + offset
                for column, offset in offsets.items()
                if column in responses.columns
            }
            append_rows(
                responses.withColumns({**ids, "logged_at": F.current_timestamp()}),
                data_dir,
                table_name,
            )

    def of_runs(self, runs: DataFrame) -> ResponseLog:
        """Prefilter the log to ``runs``, a materialized table with a ``run_id`` column.

        Some responses from other runs may remain.
        """
        return ResponseLog(
            self.listings, *map(build_id_prefilter(runs, "run_id"), self[1:])
        )


def summarize_steps(
    log: ResponseLog, declarations: bool = True, errors: bool = False
) -> DataFrame:
    """Return one row per response, summarized as a struct in the ``schema``, ``metadata`` or ``read`` column.

    Each struct starts with the request ordering fields, so the maximum is the latest, followed by an ``ok`` flag.
    ``declarations`` adds the declared schema and metadata, and ``errors`` adds the HTTP status and error text.
    """
    summaries = summarize_schema_step(
        log.schemas, declarations, errors
    ), summarize_metadata_step(log.metadata, declarations, errors)
    return _union_steps(*summaries, summarize_read_step(log.reads, errors))


def summarize_schema_step(
    responses: DataFrame, declarations: bool = True, errors: bool = False
) -> DataFrame:
    parsed = parse_schemas(responses.withColumn("error_text", error_text()))
    return _summarize_step(
        parsed, "schema", "usable", [RESOLVED_COLUMNS] if declarations else [], errors
    )


def summarize_metadata_step(
    responses: DataFrame, declarations: bool = True, errors: bool = False
) -> DataFrame:
    parsed = parse_metadata(responses.withColumn("error_text", error_text()))
    return _summarize_step(
        parsed,
        "metadata",
        "good",
        ["primary_keys", "ingestion_type"] if declarations else [],
        errors,
    )


def summarize_read_step(responses: DataFrame, errors: bool = False) -> DataFrame:
    columns = [*READ_COLUMNS, "run_id", *(["error_text"] if errors else [])]
    inspected = inspect_reads(responses.withColumn("error_text", error_text()), columns)
    return _summarize_step(inspected, "read", "good", [*SOURCE_TABLE, "n_rows"], errors)


def _summarize_step(
    responses: DataFrame,
    step: str,
    ok_sql: str,
    details: list[str],
    errors: bool = False,
) -> DataFrame:
    fields = [
        "requested_at",
        "fetch_id",
        f"{ok_sql} AS ok",
        *details,
        *(["http_status", "error_text"] if errors else []),
    ]
    return responses.selectExpr(
        "fetch_id", "run_id", "table_name", f"struct({', '.join(fields)}) AS {step}"
    )


def _union_steps(*summaries: DataFrame) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )


def pivot_latest_steps(responses: DataFrame, *keys: str) -> DataFrame:
    """Pivot :func:`summarize_steps` output to the latest response per key and step. Missing steps are null."""
    return responses.groupBy(*keys).agg(
        *(F.max(step).alias(step) for step in STEPS if step in responses.columns)
    )


def get_declared_fetches(
    log: ResponseLog, processed_df: DataFrame | None = None
) -> DataFrame:
    """Return the answered reads that have a valid schema and metadata, with their ``columns`` and ``key_columns``.

    Payloads are not inspected. Fetches whose id is in ``processed_df`` are excluded.
    """
    reads = _summarize_step(log.reads.filter(answered()), "read", "true", SOURCE_TABLE)
    fetches = pivot_latest_steps(
        _union_steps(
            summarize_schema_step(log.schemas),
            summarize_metadata_step(log.metadata),
            reads,
        ),
        "fetch_id",
    )
    key_columns = (
        "coalesce(array_distinct(metadata.primary_keys), array()) AS key_columns"
    )
    read_columns = (f"read.{name}" for name in READ_COLUMNS[1:])
    declared_df = fetches.filter(SUCCEEDED).selectExpr(
        "fetch_id", *read_columns, "schema.columns", key_columns
    )
    return (
        declared_df
        if processed_df is None
        else declared_df.join(processed_df, "fetch_id", "left_anti")
    )


def get_latest_successful_fetches(
    responses: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Return the latest successful fetch for each source table, given :func:`summarize_steps` output."""
    fetches = pivot_latest_steps(responses, "fetch_id").filter(SUCCEEDED)
    return newest(
        fetches.select("read.connection_id", "read.table_name", *columns), SOURCE_TABLE
    )


def with_bodies(chosen: DataFrame, reads: DataFrame) -> DataFrame:
    """Join each read's ``body`` onto ``chosen``, a materialized table with a ``fetch_id`` column."""
    bodies = build_id_prefilter(chosen, "fetch_id")(
        reads.select("fetch_id", *body_columns(reads))
    )
    return chosen.join(prevent_broadcast(deduplicate_responses(bodies)), "fetch_id")
