"""Reports on request failures, connection health, outages and the cost of full reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.time import MICROS_PER_SECOND, utc_day
from snapdock.operators.fetches import STEPS, SUCCEEDED, ResponseLog, summarize_steps
from snapdock.operators.payloads import rejected_bodies, with_body_sizes
from snapdock.operators.reads import inspect_reads
from snapdock.operators.responses import (
    READ_COLUMNS,
    SOURCE_TABLE,
    answered,
    select_failures,
    deduplicate_responses,
    parse_listings,
    parse_metadata,
    parse_schemas,
    with_failure,
)
from snapdock.operators.sequences import find_failure_streaks, count_outcomes
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources.connection import (
    REFUSED_STATUS,
    has_required_options,
    trimmed_base_url,
    verifies_tls,
)
from snapdock.sources.tables import read_table
from snapdock.storage import materialize

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def request_errors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append unrecorded failed requests from all four endpoints to ``request_errors``, and return that table.

    ``kind`` is ``no_response``, ``token_or_url``, ``http_error`` (with the start of the error page) or ``bad_body``.
    """
    log = ResponseLog.stored(spark, data_dir)
    reads = inspect_reads(log.reads, READ_COLUMNS, rejected_bodies()).withColumn(
        "body", F.col("rejected.body")
    )
    responses = {
        "listing": parse_listings(log.listings),
        "schema": parse_schemas(log.schemas),
        "metadata": parse_metadata(log.metadata),
        "read": reads,
    }
    errors = reduce(
        DataFrame.union,
        (
            select_failures(with_failure(df), endpoint)
            for endpoint, df in responses.items()
        ),
    )
    table = (warehouse or Warehouse.fresh(spark)).table("request_errors")
    return table.add_missing(errors.distinct(), ["endpoint", "request_id"]).read()


def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's state, based on its options and listing responses.

    Tokens are checked for presence but never exposed. The service rejects a token with a 404, so trailing consecutive
    404s suggest an expired or revoked token.
    """
    listings = parse_listings(read_table(spark, data_dir, "listing_responses"))
    history = count_outcomes(
        listings.select(
            "run_id", "connection_id", "requested_at", "http_status", "good"
        ).distinct(),
        ["connection_id"],
        succeeded=~F.col("http_status").eqNullSafe(REFUSED_STATUS),
        id_column="run_id",
        last_good_at=F.expr("if(good, requested_at, null)"),
        newest=F.struct("requested_at", "run_id", "good"),
    )
    connections = read_table(spark, data_dir, "source_connections").select(
        "connection_id",
        trimmed_base_url().alias("base_url"),
        verifies_tls().alias("verifies_tls"),
        has_required_options().alias("configured"),
    )
    state = """CASE WHEN NOT configured THEN 'misconfigured' WHEN newest IS NULL THEN 'never_ran'
        WHEN n_failed_since > 0 THEN 'token_suspect' WHEN NOT newest.good THEN 'failing' ELSE 'ok' END AS state"""
    return connections.join(history, "connection_id", "left").selectExpr(
        "connection_id",
        "base_url",
        "verifies_tls",
        "last_good_at",
        "coalesce(n_failed_since, 0) AS n_trailing_404",
        state,
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run, with counts of listed tables, successfully fetched tables and requests.

    ``status`` is ``complete``, ``partial`` or ``unlisted``. A group's tables are read sequentially from a live source,
    so ``read_span_seconds`` gives the time between the earliest and latest snapshots.
    """
    log = ResponseLog.stored(spark, data_dir)
    fetch_key = ["run_id", "table_name"]
    listings = parse_listings(log.listings).select(
        "run_id", "connection_id", "requested_at", "good", "names"
    )
    listings = materialize(deduplicate_responses(listings, "run_id"))
    fetches = (
        summarize_steps(log, declarations=False)
        .distinct()
        .groupBy(*fetch_key)
        .agg(
            *(F.max(step).alias(step) for step in STEPS),
            F.count("*").alias("n_requests"),
            F.expr(
                "count_if(NOT coalesce(schema.ok, metadata.ok, read.ok)) AS n_failed"
            ),
        )
    )
    read_at = "if(read.ok, unix_micros(read.requested_at), null)"
    runs = (
        fetches.join(
            listings.selectExpr(
                "run_id", "explode(names) AS table_name", "true AS listed"
            ),
            fetch_key,
            "full",
        )
        .groupBy("run_id")
        .agg(
            F.count("listed").alias("n_listed"),
            F.expr(f"count_if(listed AND {SUCCEEDED}) AS n_done"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_failed").alias("n_failed"),
            F.expr(
                f"(max({read_at}) - min({read_at})) DIV {MICROS_PER_SECOND} AS read_span_seconds"
            ),
        )
    )
    return (
        listings.join(runs, "run_id", "left")
        .fillna(0, ["n_listed", "n_done", "n_requests", "n_failed"])
        .selectExpr(
            "run_id",
            "connection_id",
            "requested_at AS started_at",
            "CASE WHEN NOT good THEN 'unlisted' WHEN n_done < n_listed THEN 'partial' ELSE 'complete' END AS status",
            "n_listed",
            "n_done",
            "n_requests + 1 AS n_requests",
            "n_failed + if(good, 0, 1) AS n_failed_requests",
            "read_span_seconds",
        )
    )


def table_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive failed reads per source table, with the target's staleness at recovery."""
    reads = inspect_reads(read_table(spark, data_dir, "read_responses"), READ_COLUMNS)
    reads = reads.select(*READ_COLUMNS, "good").distinct()
    stale_micros = "unix_micros(next_success.requested_at) - unix_micros(last_success.requested_at)"
    return find_failure_streaks(reads, SOURCE_TABLE, F.col("good")).selectExpr(
        "first_failure.fetch_id AS first_fetch_id",
        *SOURCE_TABLE,
        "first_failure.requested_at AS started_at",
        "n_failed",
        "last_success.requested_at AS last_good_at",
        "next_success.requested_at AS recovered_at",
        f"({stale_micros}) DIV {MICROS_PER_SECOND} AS stale_seconds",
    )


def transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reads, bytes, rows and elapsed time of full refreshes by connection and UTC day."""
    reads = inspect_reads(
        read_table(spark, data_dir, "read_responses"), [*READ_COLUMNS, "elapsed_ms"]
    )
    agg_exprs = [
        "count(*) AS n_reads",
        "count_if(good) AS n_good",
        "count(DISTINCT table_name) AS n_tables",
        "sum(n_bytes) AS total_bytes",
        "sum(if(good, 0, n_bytes)) AS wasted_bytes",
        "max(n_bytes) AS max_bytes",
        "sum(if(good, n_rows, 0)) AS total_rows",
        "sum(elapsed_ms) AS total_ms",
    ]
    return (
        reads.select(*READ_COLUMNS, "elapsed_ms", "good", "n_bytes", "n_rows")
        .distinct()
        .groupBy("connection_id", utc_day("requested_at").alias("request_day"))
        .agg(*map(F.expr, agg_exprs))
    )


def approx_read_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate read latency and payload size percentiles per table name, for sizing timeouts and worker memory."""
    reads = read_table(spark, data_dir, "read_responses").filter(answered())
    sizes = with_body_sizes(reads, ["fetch_id", "table_name", "elapsed_ms"])
    summaries = (
        sizes.distinct()
        .groupBy("table_name")
        .agg(
            F.count("*").alias("n_reads"),
            F.max("elapsed_ms").alias("max_ms"),
            F.percentile_approx(
                "elapsed_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
            ).alias("ms"),
            F.percentile_approx("n_bytes", 0.95, PERCENTILE_ACCURACY).alias(
                "p95_bytes"
            ),
        )
    )
    return summaries.selectExpr(
        "table_name",
        "n_reads",
        "max_ms",
        "ms[0] AS p50_ms",
        "ms[1] AS p95_ms",
        "ms[2] AS p99_ms",
        "p95_bytes",
    )
