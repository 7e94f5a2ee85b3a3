"""Input tables for the jobs, each stored as a Parquet file or folder and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapdock.operators.joins import deduplicate_by_file_position
from snapdock.storage import resolve_folder

_FETCH_FIELDS = (
    "fetch_id bigint, run_id bigint, connection_id bigint, table_name string"
)
_TIMESTAMP_FIELDS = "requested_at timestamp, logged_at timestamp"
_METER_COLUMNS = "is_valid channel strength pulses total_pulses ratio reading cost read_on read_at digest remark location".split()

SCHEMAS = {
    # The source connections and their request logs.
    "source_connections": (
        "connection_id bigint, connection_name string, base_url string, token string, verify_ssl string"
    ),
    "listing_responses": f"run_id bigint, connection_id bigint, {_TIMESTAMP_FIELDS}, http_status int, body string",
    "schema_responses": f"{_FETCH_FIELDS}, {_TIMESTAMP_FIELDS}, http_status int, body string",
    "metadata_responses": f"{_FETCH_FIELDS}, {_TIMESTAMP_FIELDS}, http_status int, body string",
    "read_responses": f"{_FETCH_FIELDS}, {_TIMESTAMP_FIELDS}, elapsed_ms int, http_status int, body binary, body_location string",
    # The decoded snapshots of one large table group.
    "snapshot_log": "snapshot_id bigint, taken_at timestamp, complete boolean",
    "account_snapshots": (
        "row_id bigint, snapshot_id bigint, account_id bigint, name string, segment string, parent_id bigint, "
        "balance decimal(19,4), created_at timestamp, active boolean, location string, notes string"
    ),
    "posting_snapshots": (
        "row_id bigint, snapshot_id bigint, document_id bigint, line_no int, account_id bigint, posted_on date, "
        "amount decimal(19,4), currency string, stage string, memo string"
    ),
    "stock_snapshots": (
        "snapshot_id bigint, site_code string, bin_code string, shelf_no smallint, article_code string, "
        "lot_code string, quantity int, counted_on date"
    ),
    "meter_texts": "row_id bigint, "
    + ", ".join(f"{name} string" for name in _METER_COLUMNS),
}

# Repartition keys for tables that are expensive to parse. Spark splits files by size, which ignores parsing cost.
_HEAVY_TABLE_KEYS = {
    "listing_responses": "run_id",
    "schema_responses": "fetch_id",
    "metadata_responses": "fetch_id",
    "read_responses": "fetch_id",
    "meter_texts": "row_id",
}

ACCOUNT_KEY = ["account_id"]
ACCOUNT_VALUES = [
    "name",
    "segment",
    "parent_id",
    "balance",
    "created_at",
    "active",
    "location",
    "notes",
]
ACCOUNT_REQUIRED = ["name", "created_at", "active"]
POSTING_KEY = ["document_id", "line_no"]
POSTING_VALUES = ["account_id", "posted_on", "amount", "currency", "stage", "memo"]
STOCK_VALUES = [
    "site_code",
    "bin_code",
    "shelf_no",
    "article_code",
    "lot_code",
    "quantity",
    "counted_on",
]


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Ensure ``df`` has at least one partition per core. Large tables already do and are not shuffled.

    Small tables are repartitioned by ``keys``, so deduplicating or joining on those keys needs no second shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores, *keys)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = _scan(spark, data_dir, name)
    return (
        ensure_min_partitions(df, _HEAVY_TABLE_KEYS[name])
        if name in _HEAVY_TABLE_KEYS
        else df
    )


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the read responses for decoding. Drops ``body_location`` if it is all null, so jobs can skip file lookups."""
    df = _scan(spark, data_dir, "read_responses")
    return (
        df.drop("body_location")
        if df.filter("body_location IS NOT NULL").isEmpty()
        else df
    )


def load_distinct_reads(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    """Load the read responses matching ``condition``, deduplicated by ``fetch_id`` without shuffling their bodies."""
    return deduplicate_by_file_position(
        scan_payloads(spark, data_dir).filter(condition), "fetch_id"
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream. By default, each micro-batch includes all new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob pattern, which lets a file stream read a single file as well as a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def append_rows(df: DataFrame, data_dir: str, name: str) -> None:
    df.select(*StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
        f"{data_dir}/{name}.parquet", mode="append"
    )


def next_id(
    spark: SparkSession, data_dir: str, names: list[str], id_column: str
) -> int:
    """Return the maximum id across the named tables plus one, or 0 if there are no ids. Missing tables are skipped."""
    paths = [
        f"{data_dir}/{name}.parquet"
        for name in names
        if resolve_folder(spark, data_dir).has(f"{name}.parquet")
    ]
    ids_df = spark.read.schema(f"{id_column} bigint").parquet(*paths)
    return ids_df.selectExpr(f"coalesce(max({id_column}) + 1, 0)").first()[0]
