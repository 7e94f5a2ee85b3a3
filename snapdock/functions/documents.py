"""Parse table listing, schema and metadata JSON documents in the JVM.

Documents are parsed as variants because a fixed struct cannot distinguish a missing field from null, or the string
"false" from the boolean false. Each function takes a column name and returns null for malformed JSON, so it is never
mistaken for an empty group or a table with no columns.
For duplicate keys, the last value is used under the settings required by :mod:`snapdock.session`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdock.functions import sql
from snapdock.functions.types import resolve_type_sql, is_supported_type_sql

DEFAULT_INGESTION_TYPE = "snapshot"

# JSON values treated as false, as serialized by Spark.
_FALSY_JSON_VALUES = ("false", "null", "0", "0.0", "-0.0", '""', "[]", "{}")


def _object_array_type(*field_names: str) -> str:
    """Return the DDL type for an array of objects. Missing fields are SQL null; JSON nulls are variant null."""
    return f"array<struct<{', '.join(f'{sql.quoted(name)}: variant' for name in field_names)}>>"


def _variant_to_string(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), null)"


def _variant_to_boolean(value: str, default: bool) -> str:
    return f"""CASE WHEN {value} IS NULL THEN {default}
        WHEN schema_of_variant({value}) = 'BOOLEAN' THEN boolean({value})
        ELSE to_json({value}) NOT IN ({sql.literals(_FALSY_JSON_VALUES)}) END"""


def _variant_to_array(value: str, array_type: str) -> str:
    """Build SQL to cast a variant field to an array: empty if the field is missing, null if it is not an array."""
    return (
        f"if({value} IS NULL, array(), try_variant_get({value}, '$', '{array_type}'))"
    )


def _parse_json_object(
    json_col: str, field_names: list[str], result_sql: str
) -> Column:
    """Evaluate ``result_sql`` if the column contains exactly one JSON object; otherwise return null.

    ``result_sql`` can reference each of ``field_names`` as ``document.<name>``. Spark stops parsing after the first
    value, so the JSON is wrapped in an array to detect trailing content.
    """
    wrapped_sql = f"""try_parse_json(concat('[', {json_col}, ',{{"_end":1}}]'))"""
    items_sql = f"try_variant_get({wrapped_sql}, '$', '{_object_array_type(*field_names, '_end')}')"
    object_sql = (
        "if(size(items) = 2 AND get(items, 1)._end IS NOT NULL, get(items, 0), null)"
    )
    return F.expr(
        sql.let(
            "document",
            sql.let("items", items_sql, object_sql),
            f"if(document IS NULL, null, {result_sql})",
        )
    )


def parse_table_list(json_col: str) -> Column:
    """Parse a listing into ``array<struct<table_name, ingestion_type>>``, in order, skipping unnamed entries."""
    tables_sql = f"""transform({_variant_to_array("document.tables", _object_array_type("table", "ingestion_type"))}, entry -> struct(
        {_variant_to_string("entry.`table`")} AS table_name, {_variant_to_string("entry.ingestion_type")} AS ingestion_type))"""
    return _parse_json_object(
        json_col,
        ["tables"],
        f"filter({tables_sql}, entry -> entry.table_name IS NOT NULL)",
    )


def parse_declared_columns(json_col: str) -> Column:
    """Parse a schema document into ``array<struct<name, declared_type, type, is_fallback, nullable>>``.

    Returns null if any column has no name.
    """
    column_sql = f"""struct({_variant_to_string("entry.name")} AS name, declared AS declared_type, coalesce(known, 'string') AS type,
        known IS NULL AS is_fallback, {_variant_to_boolean("entry.nullable", default=True)} AS nullable)"""
    column_sql = sql.let(
        "declared",
        _variant_to_string("entry.type"),
        sql.let("known", resolve_type_sql("declared"), column_sql),
    )
    columns_sql = f"transform({_variant_to_array('document.columns', _object_array_type('name', 'type', 'nullable'))}, entry -> {column_sql})"
    validated_sql = "if(forall(found, entry -> entry.name IS NOT NULL), found, null)"
    return _parse_json_object(
        json_col, ["columns"], sql.let("found", columns_sql, validated_sql)
    )


def is_valid_schema(schema_col: str) -> Column:
    """Check that a schema has at least one column, no duplicate names and no unsupported decimal types."""
    distinct_names_sql = (
        f"array_distinct(transform({schema_col}, c -> {sql.ascii_lower('c.name')}))"
    )
    all_supported_sql = f"forall({schema_col}, c -> {is_supported_type_sql('c.type')})"
    return F.expr(
        f"coalesce(size({schema_col}) > 0 AND size({distinct_names_sql}) = size({schema_col}) AND {all_supported_sql}, false)"
    )


def parse_table_metadata(json_col: str) -> Column:
    """Parse table metadata into ``struct<primary_keys, ingestion_type, supports_deletes>``, applying defaults."""
    primary_keys_sql = f"transform({_variant_to_array('document.primary_keys', 'array<variant>')}, name -> {_variant_to_string('name')})"
    metadata_sql = f"""struct(
        {sql.let("names", primary_keys_sql, "if(forall(names, name -> name IS NOT NULL), names, null)")} AS primary_keys,
        if(document.ingestion_type IS NULL, '{DEFAULT_INGESTION_TYPE}', {_variant_to_string("document.ingestion_type")})
            AS ingestion_type,
        {_variant_to_boolean("document.supports_deletes", default=False)} AS supports_deletes)"""
    return _parse_json_object(
        json_col, ["primary_keys", "ingestion_type", "supports_deletes"], metadata_sql
    )
