"""Upsert every source table into its target on its declared key, with no per-table configuration.

A fetch is *keyed* if it declares a key whose columns all exist in its schema. Consecutive fetches with the same key
form a *key period* (``in_stretch`` flags the latest) and are merged. A key change or an unkeyed fetch resets the
target, so only a table's latest key period matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.operators.evolution import evolve_schemas
from snapdock.operators.fetches import ResponseLog, get_declared_fetches, with_bodies
from snapdock.operators.joins import (
    broadcast_if_small,
    build_id_prefilter,
    prevent_broadcast,
)
from snapdock.operators.reads import inspect_reads
from snapdock.operators.responses import (
    READ_COLUMNS,
    SOURCE_TABLE,
    newest,
    deduplicate_responses,
    request_order,
)
from snapdock.operators.rows import explode_payload_rows, row_texts, row_values
from snapdock.sinks.merged import MergedTargets
from snapdock.sinks.warehouse import Table, Warehouse
from snapdock.storage import materialize

_USABLE_KEY_SQL = "if(size(array_except(key_columns, columns.name)) = 0, sort_array(key_columns), array())"

# Row versions to retain. A version is dropped once the latest overwrites all its columns, as it can't be visible again.
_RETAINED_VERSIONS_SQL = """transform(
    filter(versions, (version, i) -> version.in_stretch
        AND (i = size(versions) - 1 OR size(array_except(version.names, element_at(versions, -1).names)) > 0)),
    kept -> struct(if(kept.is_last, null, kept.place) AS place, kept.names AS names, kept.cells AS cells)) versions"""
_DIGEST_SQL = "unhex(sha2(to_json(versions), 256))"


def merge_group(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge successful, unprocessed fetches into their target tables and return a report covering all targets.

    Keyed rows are upserted, restoring previously deleted keys. For duplicate keys in a payload, the last row is used.
    Keys missing from the latest fetch are soft-deleted, and rows with a null key column go to ``unkeyed_rows``.
    Unkeyed tables are overwritten without deduplication. Columns are added and widened, but never dropped.

    ``merged_fetches`` tracks processed payloads so that none is read again. Stored values record their source fetch,
    so a late-arriving fetch gives the same result as if it had arrived in order. Only changed keys are written.
    Use :class:`MergedTargets` to read the result.
    """
    log = ResponseLog.stored(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    targets = MergedTargets(warehouse)
    ledger = warehouse.table("merged_fetches")
    new_fetches = materialize(_get_new_fetches(log, ledger))
    if not ledger.exists() or not new_fetches.isEmpty():
        fetches = materialize(_flag_latest_key_period(new_fetches, ledger))
        incoming_rows = materialize(
            _read_incoming_rows(fetches.filter("is_new"), log.reads)
        )
        rejected = incoming_rows.filter("key IS NULL").withColumn(
            "values", F.map_from_arrays("names", "cells")
        )
        warehouse.table("unkeyed_rows").add_missing(
            rejected.select(*READ_COLUMNS, "row_no", "values"), ["fetch_id"]
        )
        period_fetches = fetches.filter("in_stretch")
        keyed_rows = incoming_rows.filter("key IS NOT NULL")
        updates = keyed_rows.withColumns(
            {"place": request_order(), "stored": F.expr("binary(null)")}
        )
        if targets.table.exists():
            changed = materialize(
                _compute_changed_rows(
                    updates.unionByName(
                        _read_stored_versions(targets, period_fetches), True
                    )
                )
            )
        else:
            changed = _compute_changed_rows(updates)
        targets.commit(_build_header_rows(period_fetches), changed)
        # Write the ledger last. If a run fails before this, the retry merges the same fetches idempotently.
        ledger.append(new_fetches).compact()

    counts = (
        targets.rows()
        .groupBy(*SOURCE_TABLE)
        .agg(
            F.expr("count_if(NOT deleted) AS n_live"),
            F.expr("count_if(deleted) AS n_deleted"),
        )
    )
    report = (
        targets.headers()
        .join(counts, SOURCE_TABLE, "left")
        .fillna(0, ["n_live", "n_deleted"])
    )
    mode = "if(size(key_columns) > 0, 'merged', 'replaced') AS mode"
    return report.selectExpr(
        *SOURCE_TABLE,
        "fetch_id",
        mode,
        "n_live",
        "n_deleted",
        "columns.name AS column_names",
    )


def _get_new_fetches(log: ResponseLog, ledger: Table) -> DataFrame:
    """Return fetches not yet in the ledger, with their ``columns``, usable ``key_columns`` and ``good`` flag."""
    pending = materialize(
        get_declared_fetches(log, ledger.read() if ledger.exists() else None)
    )
    read_statuses = deduplicate_responses(
        inspect_reads(
            build_id_prefilter(pending, "fetch_id")(log.reads), ["fetch_id"]
        ).select("fetch_id", "good")
    )
    return pending.withColumn("key_columns", F.expr(_USABLE_KEY_SQL)).join(
        prevent_broadcast(read_statuses), "fetch_id"
    )


def _flag_latest_key_period(new_fetches: DataFrame, ledger: Table) -> DataFrame:
    """Return all successful fetches of tables with a new one, flagged ``is_new``, ``in_stretch`` and ``is_last``."""
    fetches = new_fetches.filter("good").withColumn("is_new", F.lit(True))
    if ledger.exists():
        processed_fetches = (
            ledger.read().filter("good").join(fetches, SOURCE_TABLE, "left_semi")
        )
        fetches = fetches.unionByName(
            processed_fetches.withColumn("is_new", F.lit(False))
        )
    fetches = fetches.withColumn("place", request_order())
    # The latest key period starts after the last fetch with a different key, so only each key's last fetch is needed.
    latest_by_key = fetches.groupBy(*SOURCE_TABLE, "key_columns").agg(
        F.max("place").alias("place")
    )
    period_ends = latest_by_key.groupBy(*SOURCE_TABLE).agg(
        F.sort_array(F.collect_list("place"), asc=False).alias("ends")
    )
    flags = {
        "is_last": F.expr("place = ends[0]"),
        "in_stretch": F.expr(
            "if(size(key_columns) > 0, coalesce(place > get(ends, 1), true), place = ends[0])"
        ),
    }
    return (
        fetches.join(period_ends, SOURCE_TABLE).withColumns(flags).drop("ends", "place")
    )


def _read_incoming_rows(fetches: DataFrame, reads: DataFrame) -> DataFrame:
    """Read the latest key period's rows, plus earlier null-key rows. Unkeyed fetches use the row number as ``key``."""
    to_read = fetches.filter("in_stretch OR size(key_columns) > 0").withColumn(
        "names", F.col("columns.name")
    )
    passthrough_columns = [*READ_COLUMNS, "in_stretch", "is_last", "names"]
    row_fields = [
        row_texts("key", "key_columns", is_key=True),
        row_values("cells", "names"),
    ]
    rows = explode_payload_rows(
        with_bodies(to_read.drop("columns"), reads), passthrough_columns, *row_fields
    ).filter("in_stretch OR key IS NULL")
    return rows.withColumn("key", F.expr("if(key = '', string(row_no), key)"))


def _read_stored_versions(
    targets: MergedTargets, period_fetches: DataFrame
) -> DataFrame:
    """Read the existing row versions of the affected tables, with a hash of each existing row in ``stored``.

    A fetch with a different key, even a late-arriving one, excludes all earlier versions from the key period.
    """
    period_bounds = period_fetches.groupBy(*SOURCE_TABLE).agg(
        F.min(request_order()), F.max(request_order())
    )
    last_merged = targets.headers().select(*SOURCE_TABLE, request_order())
    # Materialize the bounds so they can be broadcast or, failing that, Spark can split a very large target's partition.
    bounds = materialize(
        period_bounds.join(last_merged, SOURCE_TABLE).toDF(
            *SOURCE_TABLE, "first", "last", "held"
        )
    )
    existing_rows = (
        targets.rows()
        .join(broadcast_if_small(bounds), SOURCE_TABLE)
        .withColumn("stored", F.expr(_DIGEST_SQL))
    )
    versions = existing_rows.select("*", F.inline("versions")).withColumn(
        "place", F.coalesce("place", "held")
    )
    flags = "place >= first AS in_stretch", "place = last AS is_last"
    return versions.selectExpr(
        *SOURCE_TABLE, "key", "stored", "place", "names", "cells", *flags
    )


def _compute_changed_rows(candidates: DataFrame) -> DataFrame:
    """Return new and changed rows.

    Aggregates by column layout first, so each key collects one version per layout rather than one per fetch.
    """
    group_columns = [*SOURCE_TABLE, "key"]
    stored_digest = F.max("stored").alias("stored")
    version = F.struct("place", "row_no", "in_stretch", "is_last", "names", "cells")
    by_layout = candidates.groupBy(*group_columns, "names").agg(
        F.max(version).alias("version"), stored_digest
    )
    versions = by_layout.groupBy(*group_columns).agg(
        F.sort_array(F.collect_list("version")).alias("versions"), stored_digest
    )
    changed = versions.selectExpr(
        *group_columns, "stored", _RETAINED_VERSIONS_SQL
    ).filter(f"stored IS NULL OR stored != {_DIGEST_SQL}")
    return changed.selectExpr(
        *group_columns,
        "versions",
        "try_element_at(versions, -1).place IS NOT NULL AS deleted",
    )


def _build_header_rows(period_fetches: DataFrame) -> DataFrame:
    columns_sql = "transform(evolved, column -> struct(column.name AS name, column.type AS type)) AS columns"
    latest_fetches = newest(
        period_fetches.select(*READ_COLUMNS, "key_columns"), SOURCE_TABLE
    )
    return latest_fetches.join(
        evolve_schemas(period_fetches).selectExpr(*SOURCE_TABLE, columns_sql),
        SOURCE_TABLE,
    )
