"""Ingest the table groups of many connections at once, from a response log or from the live services."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.operators.declarations import payload_null_count
from snapdock.operators.fetches import (
    SNAPSHOT_COLUMNS,
    STEPS,
    SUCCEEDED,
    ResponseLog,
    get_latest_successful_fetches,
    pivot_latest_steps,
    summarize_steps,
    with_bodies,
)
from snapdock.operators.joins import prevent_broadcast
from snapdock.operators.payloads import column_summaries, integers_out_of_range
from snapdock.operators.responses import (
    SOURCE_TABLE,
    error_text,
    newest,
    get_latest_listings,
    parse_listings,
)
from snapdock.operators.rows import count_key_violations
from snapdock.operators.segments import measure_reads
from snapdock.operators.sequences import count_outcomes
from snapdock.sinks.targets import Targets
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources.connection import (
    ERROR_DETAIL_LENGTH,
    REDACTED_TOKEN,
    MAX_REQUESTS_PER_HOST,
    REFUSED_HINT,
    REFUSED_STATUS,
    has_required_options,
)
from snapdock.sources.crawler import crawl
from snapdock.sources.tables import read_table
from snapdock.sources.transport import SessionFactory
from snapdock.storage import materialize

# A run may request a table more than once. The latest response per step is used, whichever fetch it belongs to.
_RUN_TABLE_KEY = ["run_id", "table_name"]

_INVALID_BODY_MESSAGES = {
    "listing": "the body is no JSON object with a list of tables",
    "schema": "the body is malformed, or has no columns, a name twice or an impossible decimal",
    "metadata": "the body is no JSON object",
    "read": "the body is cut off or is no Arrow stream",
}


def _failure_message(step: str) -> Column:
    """Build the error message for the response in the struct column ``step``, redacting the connection's ``token``."""
    detail = f"left(replace({step}.error_text, token, '{REDACTED_TOKEN}'), {ERROR_DETAIL_LENGTH})"
    return F.expr(f"""concat('{step}: ', CASE
            WHEN {step} IS NULL THEN 'no request was made'
            WHEN {step}.http_status IS NULL THEN coalesce(nullif({detail}, ''), 'no response came')
            WHEN {step}.http_status = {REFUSED_STATUS} THEN 'HTTP {REFUSED_STATUS}: {REFUSED_HINT}'
            WHEN {step}.http_status >= 400 THEN concat('HTTP ', {step}.http_status, ': ', {detail})
            ELSE '{_INVALID_BODY_MESSAGES[step]}' END)""")


def _get_latest_runs(connections: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the run id and table names of each connection's latest listing, or the step at which it failed."""
    listings = listings.select(
        "connection_id", "run_id", "requested_at", "http_status", "body"
    )
    latest = parse_listings(newest(listings, ["connection_id"], "run_id"))
    listing = F.struct("good", "http_status", error_text().alias("error_text")).alias(
        "listing"
    )
    runs = connections.join(
        latest.select("connection_id", "run_id", "names", listing),
        "connection_id",
        "left",
    )
    misconfigured = ~has_required_options()
    listing_failed = ~F.col("listing.good").eqNullSafe(True)
    return runs.select(
        "connection_id",
        "run_id",
        "names",
        F.when(misconfigured, "options")
        .when(listing_failed, "listing")
        .alias("failed_step"),
        F.when(misconfigured, "options: base_url and token are both needed")
        .when(listing_failed, _failure_message("listing"))
        .alias("error"),
    )


def ingest_responses(
    connections: DataFrame, log: ResponseLog, warehouse: Warehouse
) -> DataFrame:
    """Load every table from each connection's latest run and write per-table results to ``ingest_report``.

    A table is loaded if its schema is usable and its metadata and read responses are valid. A failed table keeps its
    previous contents and does not block others. A connection with invalid options or a failed or missing listing
    produces one failed row.
    """
    runs = materialize(_get_latest_runs(connections, log.listings))
    valid_runs = runs.filter("failed_step IS NULL")
    latest_steps = pivot_latest_steps(
        summarize_steps(log.of_runs(valid_runs), errors=True), *_RUN_TABLE_KEY
    )
    step_failed = {step: ~F.col(f"{step}.ok").eqNullSafe(True) for step in STEPS}
    tables = materialize(
        valid_runs.join(connections.select("connection_id", "token"), "connection_id")
        .selectExpr("connection_id", "token", "run_id", "explode(names) AS table_name")
        .join(prevent_broadcast(latest_steps), _RUN_TABLE_KEY, "left")
        .select(
            *SOURCE_TABLE,
            *SNAPSHOT_COLUMNS,
            F.coalesce(
                *(F.when(cond, step) for step, cond in step_failed.items())
            ).alias("failed_step"),
            F.coalesce(
                *(
                    F.when(cond, _failure_message(step))
                    for step, cond in step_failed.items()
                )
            ).alias("error"),
        )
    )
    Targets(warehouse).land(tables.filter("failed_step IS NULL"), log.reads)
    report = tables.unionByName(
        runs.filter("failed_step IS NOT NULL"), allowMissingColumns=True
    ).selectExpr(
        *SOURCE_TABLE,
        "if(failed_step IS NULL, 'landed', 'failed') AS status",
        "failed_step",
        "if(failed_step IS NULL, n_rows, null) AS n_rows",
        "error",
    )
    return warehouse.table("ingest_report").replace(report).read()


def ingest_group(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Discover and ingest each connection's table group from its logged responses, and return a per-table report."""
    connections = read_table(spark, data_dir, "source_connections")
    return ingest_responses(
        connections,
        ResponseLog.stored(spark, data_dir),
        warehouse or Warehouse.fresh(spark),
    )


def ingest_group_live(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    new_session: SessionFactory | None = None,
    max_per_host: int = MAX_REQUESTS_PER_HOST,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Discover and ingest each connection's table group directly from its service, and return a per-table report.

    ``options`` are applied to every connection, for example ``max_attempts`` or ``api_path``.
    """
    connections = read_table(spark, data_dir, "source_connections")
    warehouse = warehouse or Warehouse.fresh(spark)
    log = crawl(
        connections,
        warehouse,
        new_session=new_session,
        max_per_host=max_per_host,
        options=options,
    )
    return ingest_responses(connections, log, warehouse)


def refresh_group(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh each target from its source table's latest successful fetch, and count successes and failures.

    Each successful fetch is a full overwrite, so only the latest one is written.
    """
    log = ResponseLog.stored(spark, data_dir)
    snapshot = (
        f"if({SUCCEEDED}, struct({', '.join(SNAPSHOT_COLUMNS)}), null) AS snapshot"
    )
    fetches = (
        pivot_latest_steps(summarize_steps(log), "fetch_id")
        .filter("read IS NOT NULL")
        .selectExpr(
            "fetch_id",
            "read.connection_id",
            "read.table_name",
            "read.requested_at",
            snapshot,
        )
    )
    tables = materialize(
        count_outcomes(
            fetches, SOURCE_TABLE, F.isnotnull("snapshot"), held=F.col("snapshot")
        )
    )
    latest_snapshots = tables.filter("held IS NOT NULL").select(*SOURCE_TABLE, "held.*")
    Targets(warehouse or Warehouse.fresh(spark)).land(latest_snapshots, log.reads)
    return tables.selectExpr(
        *SOURCE_TABLE,
        "held.fetch_id AS held_fetch_id",
        "held.requested_at AS held_at",
        "held.n_rows",
        "n_succeeded",
        "n_failed",
        "n_failed_since",
    )


def resume_worklist(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the unfinished tables from each connection's latest run with a valid listing to the ``worklist`` table.

    A partial read cannot be resumed, so each row requires a full refetch. ``held_fetch_id`` is the snapshot
    that the target falls back on in the meantime.
    """
    log = ResponseLog.stored(spark, data_dir)
    responses = materialize(summarize_steps(log, declarations=False))
    tables = get_latest_listings(log.listings).selectExpr(
        "connection_id", "run_id", "explode(names) AS table_name"
    )
    state = """CASE
        WHEN NOT schema.ok OR NOT metadata.ok OR NOT read.ok THEN 'failed'
        WHEN schema IS NULL AND metadata IS NULL AND read IS NULL THEN 'not_started'
        ELSE 'interrupted' END AS state"""
    latest_snapshots = get_latest_successful_fetches(
        responses, ["read.requested_at", "read.fetch_id"]
    )
    worklist = (
        tables.join(
            prevent_broadcast(pivot_latest_steps(responses, *_RUN_TABLE_KEY)),
            _RUN_TABLE_KEY,
            "left",
        )
        .filter(f"NOT {SUCCEEDED}")
        .join(prevent_broadcast(latest_snapshots), SOURCE_TABLE, "left")
        .selectExpr(*SOURCE_TABLE, "run_id", state, "fetch_id AS held_fetch_id")
    )
    return (
        (warehouse or Warehouse.fresh(spark)).table("worklist").replace(worklist).read()
    )


def ingest_group_checked(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each source table's latest snapshot only if it passes primary key, not-null and integer range checks.

    A rejected table keeps its previous contents. Its payload is quarantined in ``refused_snapshots`` with ``reasons``.
    """
    log = ResponseLog.stored(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    candidates = materialize(
        with_bodies(
            materialize(get_latest_successful_fetches(summarize_steps(log))), log.reads
        ).drop("n_rows")
    )
    profiled = measure_reads(
        candidates, column_summaries(), integers_out_of_range("columns")
    )
    keyed = candidates.withColumn(
        "key_columns", F.array_distinct("primary_keys")
    ).filter("size(key_columns) > 0")
    key_violations = count_key_violations(keyed, ["fetch_id"]).drop("n_rows")
    required = F.expr("filter(columns, c -> NOT c.nullable).name")
    violation_counts = {
        "n_required_nulls": F.aggregate(
            required,
            F.lit(0).cast("bigint"),
            lambda acc, name: acc + payload_null_count(name),
        ),
        "n_bad_key_rows": F.expr("coalesce(n_null_key_rows + n_duplicate_rows, 0)"),
    }
    reasons = """array_compact(array(
        if(n_required_nulls > 0, 'nulls in required columns', null),
        if(n_bad_key_rows > 0, 'null or repeated keys', null),
        if(n_out_of_range > 0, 'integers out of range', null)))"""
    metrics = profiled.join(
        prevent_broadcast(key_violations), "fetch_id", "left"
    ).withColumns(violation_counts)
    checked = materialize(metrics.withColumn("reasons", F.expr(reasons)))
    report_columns = [
        *SOURCE_TABLE,
        "fetch_id",
        "n_rows",
        *violation_counts,
        "n_out_of_range",
    ]
    rejected = checked.filter("size(reasons) > 0").select(
        *report_columns, "requested_at", "reasons"
    )
    warehouse.table("refused_snapshots").add_missing(
        with_bodies(rejected, candidates), ["fetch_id"]
    )
    Targets(warehouse).land(checked.filter("size(reasons) = 0"), candidates)
    return checked.selectExpr(
        *report_columns, "if(size(reasons) = 0, 'landed', 'refused') AS status"
    )
