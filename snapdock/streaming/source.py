"""Keep a target in sync with a table from a service or snapshot folder, including across schema changes.

A Spark streaming query has a fixed schema, so the source stops it before the first snapshot with a different schema,
and this module restarts it from the same checkpoint. The target's schema and data are updated in a single write.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from threading import Event
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from snapdock.sinks.warehouse import Table
from snapdock.sources.connection import SchemaChanged
from snapdock.sources.datasource import snapshot_stream
from snapdock.streaming.common import run_foreach_batch, running

logger = logging.getLogger(__name__)

# Maximum consecutive schema-change restarts with no snapshot written before the job fails.
MAX_RESTARTS_WITHOUT_PROGRESS = 5


def refresh_from_source(
    spark: SparkSession, options: Mapping[str, Any], table: str, target: Table
) -> DataFrame:
    """Overwrite ``target`` with the source table's latest snapshot, and return the target's contents.

    A service is read on every call, and a folder only if it has a new generation. Service reads are not repeatable, so
    a replayed batch may contain newer rows, but it is always a complete snapshot.
    """

    def run_query() -> None:
        run_foreach_batch(
            target,
            snapshot_stream(spark, options, table),
            lambda batch_df, _: target.replace(batch_df),
        )

    _restart_on_schema_change(run_query, target)
    return spark.table(target.register())


def follow_source(
    spark: SparkSession,
    options: Mapping[str, Any],
    table: str,
    target: Table,
    stop: Event | None = None,
    poll_seconds: float = 10.0,
) -> None:
    """Overwrite ``target`` with each new snapshot of a table and register it in the catalog, until ``stop`` is set.

    The source is polled every ``poll_seconds``; a service is read once per ``refresh_interval``. Any failure other
    than a schema change is raised, and the next call resumes from the checkpoint.
    """
    stop = stop or Event()

    def write_snapshot(snapshot_df: DataFrame, _: int) -> None:
        target.replace(snapshot_df).register()

    def run_query() -> None:
        writer = snapshot_stream(spark, options, table).writeStream.foreachBatch(
            write_snapshot
        )
        polling_writer = writer.trigger(
            processingTime=f"{round(1000 * poll_seconds)} milliseconds"
        )
        with running(polling_writer, target.warehouse, target.name) as query:
            while not stop.is_set() and not query.awaitTermination(
                min(poll_seconds, 1.0)
            ):
                continue

    _restart_on_schema_change(run_query, target)


def _restart_on_schema_change(run_query: Callable[[], None], target: Table) -> None:
    stalled_restarts = 0
    while True:
        versions_before = target.versions()
        try:
            return run_query()
        except StreamingQueryException as error:
            # The original exception type is lost across the process boundary, so match on the error message.
            stalled_restarts = (
                stalled_restarts + 1 if target.versions() == versions_before else 0
            )
            if (
                f"{SchemaChanged.__name__}: " not in str(error)
                or stalled_restarts > MAX_RESTARTS_WITHOUT_PROGRESS
            ):
                raise
            logger.warning(
                "the source of %s has changed its schema; the stream starts again",
                target.name,
            )
