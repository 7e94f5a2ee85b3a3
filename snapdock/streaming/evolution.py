"""Refresh target tables from the schema and read response streams, with schema evolution.

A fetch's schema and read responses arrive separately, in either order and with unbounded delay. A watermark cannot
bound that stream-stream join, so the first response is buffered in ``waiting_fetches``. Once both have arrived or one
has failed, the fetch is recorded in ``settled_fetches``, which prevents later duplicates from being buffered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.operators.fetches import (
    summarize_read_step,
    summarize_schema_step,
    pivot_latest_steps,
    with_bodies,
)
from snapdock.operators.payloads import body_columns
from snapdock.operators.responses import READ_COLUMNS
from snapdock.sinks.evolving import EvolvingTargets
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources.tables import ensure_min_partitions, read_table_stream
from snapdock.storage import materialize
from snapdock.streaming.common import run_foreach_batch, filter_unseen_fetches, note

_IS_OUTCOME_KNOWN = "(schema.ok AND read.ok) IS NOT NULL"


def stream_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh each target to its latest snapshot, merging all its schema versions, and return the column metadata.

    A fetch is applied once both a usable schema and a valid read have arrived. New columns are added, dropped columns
    are kept as nulls, and types are widened. Duplicates, arrival order, batching and restarts do not affect the result.
    Read targets with :class:`EvolvingTargets`. ``misfit_values`` reports values that did not fit their declared types.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    targets = EvolvingTargets(warehouse)
    pending_table = warehouse.table("waiting_fetches")
    settled_table = warehouse.table("settled_fetches")
    schemas_df = read_table_stream(spark, data_dir, "schema_responses", files_per_batch)
    reads_df = read_table_stream(spark, data_dir, "read_responses", files_per_batch)
    tagged_schemas_df = schemas_df.withColumnRenamed("body", "document").withColumn(
        "is_schema", F.lit(True)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pending_table.properties().get("batch_id") == batch_id:
            return
        batch_df = ensure_min_partitions(batch_df, "fetch_id")
        batch_reads_df = batch_df.filter("is_schema IS NULL")
        steps_df = summarize_schema_step(
            batch_df.filter("is_schema").withColumn("body", F.col("document"))
        )
        steps_df = steps_df.unionByName(
            summarize_read_step(batch_reads_df), allowMissingColumns=True
        )
        bodies_df = batch_reads_df.select("fetch_id", *body_columns(reads_df))
        matched_df = (
            pending_table.read().join(batch_df, "fetch_id", "left_semi")
            if pending_table.exists()
            else None
        )
        if matched_df is not None:
            steps_df = steps_df.unionByName(
                matched_df.select("fetch_id", "schema", "read"),
                allowMissingColumns=True,
            )
            bodies_df = bodies_df.union(matched_df.select(*bodies_df.columns))
        fetches_df = filter_unseen_fetches(
            materialize(pivot_latest_steps(steps_df, "fetch_id")),
            batch_id,
            settled_table,
        )

        valid_df = fetches_df.filter("schema.ok AND read.ok")
        targets.apply(
            valid_df.select(
                *(f"read.{name}" for name in READ_COLUMNS), "schema.columns"
            ),
            bodies_df,
        )
        note(fetches_df.filter(_IS_OUTCOME_KNOWN), batch_id, settled_table)
        unmatched_df = fetches_df.filter(f"NOT {_IS_OUTCOME_KNOWN}")
        pending_df = with_bodies(unmatched_df.filter("read.ok"), bodies_df).unionByName(
            unmatched_df.filter("schema.ok"), True
        )
        # This write must come last because it commits the batch. The preceding steps are idempotent on replay.
        pending_table.update(
            pending_df, ["fetch_id"], gone=matched_df, batch_id=batch_id
        )

    run_foreach_batch(
        pending_table,
        reads_df.unionByName(tagged_schemas_df, allowMissingColumns=True),
        process_batch,
    )
    warehouse.table("misfit_values").replace(targets.columns().filter("n_misfits > 0"))
    return targets.columns().drop("n_misfits")
