"""Validate the reads in a response log and select the latest complete snapshot of each source table."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.operators.joins import broadcast_with_size_bound, build_id_prefilter
from snapdock.operators.payloads import Measure, body_columns, is_valid_payload
from snapdock.operators.responses import READ_COLUMNS, SOURCE_TABLE, answered, newest
from snapdock.operators.segments import measure_reads


def inspect_reads(
    reads: DataFrame,
    columns: Sequence[str],
    *measures: Measure,
    keep_body: bool = False,
) -> DataFrame:
    """Return ``columns`` for every read, plus ``http_status``, ``n_bytes``, payload measures and the ``good`` flag."""
    body_sizes = Measure(
        "n_bytes",
        "bigint",
        lambda _, payloads: pa.array([p.n_bytes for p in payloads], pa.int64()),
    )
    selected = reads.select(*columns, "http_status", *body_columns(reads))
    measured = measure_reads(selected, body_sizes, *measures, keep_body=keep_body)
    return measured.withColumn("good", answered() & is_valid_payload())


def good_reads(
    reads: DataFrame,
    columns: Sequence[str],
    *measures: Measure,
    keep_body: bool = False,
) -> DataFrame:
    """Return ``columns``, ``n_rows`` and any extra measures for the reads that contain a complete snapshot."""
    successful = reads.filter(answered()).select(*columns, *body_columns(reads))
    measured = measure_reads(successful, *measures, keep_body=keep_body)
    return measured.filter(is_valid_payload()).drop("verdict", "n_batches")


def get_latest_candidate_reads(
    reads: DataFrame, table_name: str | None = None, among: DataFrame | None = None
) -> DataFrame:
    """Return each source table's latest successful read and, if its payload is invalid, the latest valid read too.

    Bodies are included. Invalid payloads have no rows, so decoding the result yields exactly the rows of the latest
    snapshots. The latest reads are selected by ID, and no body is materialized. Older reads are decoded only for tables
    whose latest payload is invalid. ``table_name`` and ``among``, a DataFrame of ``fetch_id`` values, filter the reads
    that are considered.
    """

    def filter_eligible(df: DataFrame) -> DataFrame:
        return df if among is None else df.join(among, "fetch_id", "left_semi")

    reads, columns = reads.filter(answered()), [*READ_COLUMNS, *body_columns(reads)]
    if table_name is not None:
        reads = reads.filter(F.col("table_name") == table_name)
    n_tables = reads.select(*SOURCE_TABLE).distinct().count()
    prefilter = build_id_prefilter(
        newest(filter_eligible(reads.select(*READ_COLUMNS)), SOURCE_TABLE),
        "fetch_id",
        n_tables,
    )
    latest = newest(filter_eligible(prefilter(reads.select(*columns))), SOURCE_TABLE)
    failed_tables = (
        measure_reads(latest).filter(~is_valid_payload()).select(*SOURCE_TABLE)
    )
    fallback = filter_eligible(
        reads.join(
            broadcast_with_size_bound(failed_tables, n_tables),
            SOURCE_TABLE,
            "left_semi",
        )
    )
    return latest.union(
        newest(
            good_reads(fallback, READ_COLUMNS, keep_body=True).select(*columns),
            SOURCE_TABLE,
        )
    )


def get_latest_snapshots(reads: DataFrame, table_name: str | None = None) -> DataFrame:
    """Return the latest valid read and its body for each source table, optionally filtered by ``table_name``."""
    return measure_reads(
        get_latest_candidate_reads(reads, table_name), keep_body=True
    ).filter(is_valid_payload())
