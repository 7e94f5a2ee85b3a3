"""Helpers for running streaming queries and deduplicating responses across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snapdock.operators.responses import deduplicate_responses
from snapdock.session import apply_required_settings
from snapdock.sinks.warehouse import Table, Warehouse


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> None:
    """Process everything that has arrived since the stream ``name`` last ran on this warehouse."""
    with running(writer.trigger(availableNow=True), warehouse, name) as query:
        query.awaitTermination()


@contextmanager
def running(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> Iterator[StreamingQuery]:
    """Start the stream ``name`` from its checkpoint in the warehouse, yield the query and stop it on exit."""
    apply_required_settings(warehouse.spark)
    query = writer.option("checkpointLocation", warehouse.checkpoint(name)).start()
    try:
        yield query
    finally:
        query.stop()


def run_foreach_batch(
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], Any],
    mode: str = "append",
) -> None:
    """Call ``write_batch`` with each new micro-batch and its ID to write ``table``. A crash may cause a batch replay.

    If no data has ever arrived, it is called with an empty batch and ID -1 so the table is created with its schema.
    """
    run_available_now(
        stream_df.writeStream.outputMode(mode).foreachBatch(write_batch),
        table.warehouse,
        table.name,
    )
    if not table.exists():
        write_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), -1)


def first_deliveries(batch_df: DataFrame, batch_id: int, target: Table) -> DataFrame:
    """Return the deduplicated responses not seen in earlier batches for ``target``. Replays return the same rows.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the streaming state. Seen IDs are stored in a
    table instead, which keeps the stream stateless. Each batch scans only its own ID range in that table.
    """
    seen_table = target.warehouse.table(f"{target.name}_seen")
    responses_df = deduplicate_responses(
        filter_unseen_fetches(batch_df, batch_id, seen_table)
    )
    note(responses_df, batch_id, seen_table)
    return responses_df


def filter_unseen_fetches(
    batch_df: DataFrame, batch_id: int, seen_table: Table
) -> DataFrame:
    """Return the rows whose ``fetch_id`` has not been recorded in ``seen_table`` by another batch."""
    if not seen_table.exists():
        return batch_df
    seen_df = seen_table.read().filter(
        build_range_filter(batch_df, "fetch_id") & (F.col("batch_id") != batch_id)
    )
    return batch_df.join(seen_df, "fetch_id", "left_anti")


def note(responses_df: DataFrame, batch_id: int, seen_table: Table) -> None:
    if seen_table.properties().get("batch_id") != batch_id:
        seen_table.append(
            responses_df.selectExpr("fetch_id", f"{batch_id}L AS batch_id"),
            batch_id=batch_id,
        ).compact()


def build_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a literal range predicate from the batch's min and max of ``column``, so scans can skip older files."""
    bounds = batch_df.agg(F.min(column), F.max(column)).toArrow()
    return F.col(column).between(*(bound[0].as_py() for bound in bounds.columns))
