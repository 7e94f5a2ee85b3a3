"""Deduplicate logged responses, select the latest, parse their bodies and classify failures.

A response is successful (``answered``) if its HTTP status is below 400, and ``good`` if its body is also valid.
Responses are ordered by request time, then by ID. Duplicate and superseded responses are dropped by map-side
aggregation, so a table or response that dominates the log does not cause data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.functions import documents
from snapdock.session import apply_required_settings
from snapdock.sources.connection import ERROR_DETAIL_LENGTH, REFUSED_STATUS

SOURCE_TABLE = ["connection_id", "table_name"]

# Columns that identify a read and order it within its source table.
READ_COLUMNS = ["fetch_id", *SOURCE_TABLE, "requested_at"]

# The parsed ``columns`` of a schema, without the raw declared type strings.
RESOLVED_COLUMNS = "transform(columns, c -> struct(c.name AS name, c.type AS type, c.nullable AS nullable)) AS columns"


def answered() -> Column:
    return F.expr("http_status IS NOT NULL AND http_status < 400")


def is_source_table(connection_id: int, table_name: str) -> Column:
    return (F.col("connection_id") == connection_id) & (
        F.col("table_name") == table_name
    )


def request_order(id_column: str = "fetch_id") -> Column:
    return F.struct("requested_at", id_column)


def deduplicate_responses(
    responses: DataFrame, id_column: str = "fetch_id"
) -> DataFrame:
    """Deduplicate responses by ``id_column``."""
    return responses.dropDuplicates([id_column])


def newest(
    responses: DataFrame, keys: Sequence[str], id_column: str = "fetch_id"
) -> DataFrame:
    """Return the latest response per key. Select the columns you need first, since all of them are shuffled."""
    value_columns = [name for name in responses.columns if name not in keys]
    latest = responses.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), request_order(id_column)).alias("newest")
    )
    return latest.select(*keys, "newest.*")


def filter_newer_responses(
    responses: DataFrame, existing: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep responses that are newer than the ``existing`` row for their key, or whose key is not in ``existing``."""
    joined = responses.join(
        existing.select(*keys, request_order().alias("_held")), keys, "left"
    )
    return joined.filter(
        F.col("_held").isNull() | (request_order() > F.col("_held"))
    ).drop("_held")


def _with_parsed_document(
    responses: DataFrame, output_column: str, parsed: Column
) -> DataFrame:
    apply_required_settings(responses.sparkSession)
    # Use a generator to block predicate pushdown. Filters pushed below a plain projection would parse the body again.
    document = F.explode(F.array(F.when(answered(), parsed))).alias(output_column)
    return responses.select("*", document).withColumn(
        "good", F.col(output_column).isNotNull()
    )


def parse_listings(responses: DataFrame) -> DataFrame:
    """Parse table listings, adding ``good``, the ``tables`` in listed order and their distinct ``names``."""
    listings = _with_parsed_document(
        responses, "tables", documents.parse_table_list("body")
    )
    return listings.withColumn("names", F.array_distinct("tables.table_name"))


def parse_schemas(responses: DataFrame) -> DataFrame:
    """Parse schemas, adding ``good``, the declared ``columns`` and a ``usable`` flag for valid table schemas."""
    schemas = _with_parsed_document(
        responses, "columns", documents.parse_declared_columns("body")
    )
    return schemas.withColumn("usable", documents.is_valid_schema("columns"))


def parse_metadata(responses: DataFrame) -> DataFrame:
    """Parse table metadata, adding ``good``, the three declared properties and ``key_columns``.

    ``key_columns`` holds the distinct primary key column names, or an empty array if there are none.
    """
    metadata = _with_parsed_document(
        responses, "properties", documents.parse_table_metadata("body")
    )
    key_columns = F.expr(
        "coalesce(array_distinct(properties.primary_keys), array()) AS key_columns"
    )
    return metadata.select(*responses.columns, "good", "properties.*", key_columns)


def get_usable_schemas(responses: DataFrame) -> DataFrame:
    return parse_schemas(responses).filter("usable").select(*READ_COLUMNS, "columns")


def get_declared_keys(responses: DataFrame) -> DataFrame:
    """Return the ``key_columns`` of each fetch whose metadata is valid and declares a primary key."""
    return deduplicate_responses(
        parse_metadata(responses)
        .filter("size(key_columns) > 0")
        .select("fetch_id", "key_columns")
    )


def _get_latest_matching(
    responses: DataFrame,
    keys: list[str],
    id_column: str,
    parse: Callable,
    condition: str,
    columns: list[str],
) -> DataFrame:
    # Sources repeat the same body across runs. Only its latest occurrence matters, so deduplicate before parsing.
    order_columns = ["requested_at", id_column]
    successful = responses.filter(answered()).select(
        *keys, *order_columns, "http_status", "body"
    )
    parsed = parse(newest(successful, [*keys, "body"], id_column))
    return newest(
        parsed.filter(condition).select(*keys, *order_columns, *columns),
        keys,
        id_column,
    )


def get_latest_listings(responses: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``names`` of each connection's latest valid listing (its group's current tables)."""
    return _get_latest_matching(
        responses, ["connection_id"], "run_id", parse_listings, "good", ["names"]
    )


def get_latest_schemas(responses: DataFrame, usable: bool) -> DataFrame:
    """Return the ``columns`` of each source table's latest parseable schema, or its latest usable one if ``usable``."""
    condition = "usable" if usable else "good"
    return _get_latest_matching(
        responses, SOURCE_TABLE, "fetch_id", parse_schemas, condition, ["columns"]
    )


def get_latest_metadata(responses: DataFrame) -> DataFrame:
    """Return the properties from each source table's latest valid metadata."""
    properties = ["primary_keys", "key_columns", "ingestion_type", "supports_deletes"]
    return _get_latest_matching(
        responses, SOURCE_TABLE, "fetch_id", parse_metadata, "good", properties
    )


def failure_kind() -> Column:
    """Classify a failed response. The service returns the same status for a rejected token and an incorrect URL."""
    return F.expr(
        f"""CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status = {REFUSED_STATUS} THEN 'token_or_url'
            WHEN http_status >= 400 THEN 'http_error' ELSE 'bad_body' END"""
    )


def error_text() -> Column:
    """Return the HTTP error body, or the logged error if there was no response, as valid UTF-8."""
    return F.expr(
        "if(http_status < 400, null, make_valid_utf8(coalesce(string(body), '')))"
    )


def with_failure(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the failure ``kind`` and ``detail``. Both are null for ``good`` responses."""
    kind = F.when(~F.col("good"), failure_kind())
    detail = F.when(
        failure_kind() == "http_error",
        F.substring(error_text(), 1, ERROR_DETAIL_LENGTH),
    )
    return responses.withColumns({"kind": kind, "detail": detail}).drop("body")


def select_failures(responses: DataFrame, endpoint: str) -> DataFrame:
    """Build the error table rows for one endpoint from the output of :func:`with_failure`."""
    request_exprs = (
        ["fetch_id", "table_name"]
        if "fetch_id" in responses.columns
        else ["run_id", "string(null)"]
    )
    return responses.filter("NOT good").selectExpr(
        f"'{endpoint}' AS endpoint",
        f"{request_exprs[0]} AS request_id",
        "connection_id",
        f"{request_exprs[1]} AS table_name",
        "requested_at",
        "http_status",
        "kind",
        "detail",
    )
