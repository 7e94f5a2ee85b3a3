"""Spark session setup with settings tuned for this library. Every job also runs on a user-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect results, so they are also applied to a user-provided session when a job first needs them.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key. Spark has no expression-level option for this.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    # Capturing the call site of each expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each row of the read log holds an entire payload, so Parquet batches and row groups use low row counts.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.hadoop.parquet.page.size.row.check.min": "8",
    # Python workers keep several copies of each Arrow batch in memory.
    _BATCH_BYTES_SETTING: str(8 << 20),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("snapdock").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB unless already configured. The default is 64 MB, and each task holds several copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SETTINGS[_BATCH_BYTES_SETTING])
