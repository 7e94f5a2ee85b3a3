"""Measure concurrent reads per source host, for choosing and verifying a concurrency limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.operators.joins import salted_left_join
from snapdock.operators.sequences import count_open_intervals
from snapdock.sources.connection import MAX_REQUESTS_PER_HOST, host_name
from snapdock.sources.tables import read_table
from snapdock.storage import materialize


def host_load(
    spark: SparkSession, data_dir: str, limit: int = MAX_REQUESTS_PER_HOST
) -> DataFrame:
    """Return each host's read and connection counts, peak concurrency and its timestamp, and busy time in microseconds.

    A read is active over ``[requested_at, requested_at + elapsed_ms)``, whether or not it failed. ``over_limit_us`` is
    the time with more than ``limit`` active reads. Reads with an unknown host are grouped under null.
    """
    hosts = read_table(spark, data_dir, "source_connections").select(
        "connection_id", host_name().alias("host")
    )
    timed_reads = read_table(spark, data_dir, "read_responses").filter("elapsed_ms > 0")
    interval_exprs = (
        "unix_micros(requested_at) AS start",
        "unix_micros(requested_at) + 1000L * elapsed_ms AS stop",
    )
    intervals = materialize(
        timed_reads.selectExpr("fetch_id", "connection_id", *interval_exprs).distinct()
    )
    reads = salted_left_join(intervals, hosts, "connection_id", spread_by="fetch_id")

    volume = reads.groupBy("host").agg(
        F.count("*").alias("n_reads"),
        F.count_distinct("connection_id").alias("n_connections"),
    )
    concurrency = (
        count_open_intervals(reads, ["host"])
        .groupBy(F.col("host").alias("loaded"))
        .agg(
            F.max("n_open").alias("peak_reads"),
            F.expr(
                "timestamp_micros(min_by(start, struct(-n_open, start))) AS peak_at"
            ),
            F.expr("sum(stop - start) AS busy_us"),
            F.expr(f"sum(if(n_open > {int(limit)}, stop - start, 0)) AS over_limit_us"),
        )
    )
    return volume.join(concurrency, F.expr("host <=> loaded")).drop("loaded")
