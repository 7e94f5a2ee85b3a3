"""Strict conversions between strings and source data types.

Spark's built-in casts are lenient: they accept ``2025-1`` as a date, ``1d`` as a double and ``y`` as true. Here a
string must fully match the target type's format before it is cast; anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from snapdock.functions import sql

_BOOLEAN = r"(?i)true|false|1|0"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]++)?"
_FLOAT = rf"{_DECIMAL}(?:[eE]{_INTEGER})?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = rf"{_DATE}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]++)?"
_HEX = r"[0-9a-fA-F]++"
_FULL_MATCH_TEMPLATE = r"\A(?:{})\z"


def _if_matches_sql(text: str, pattern: str, result_sql: str) -> str:
    return f"if({text} RLIKE {sql.literal(_FULL_MATCH_TEMPLATE.format(pattern))}, {result_sql}, null)"


def parse_text_sql(text: str, data_type: DataType) -> str:
    """Build SQL to parse ``text`` as ``data_type``, yielding null for invalid input.

    Leading and trailing spaces are ignored for non-string types. Timestamps are interpreted as UTC.
    """
    if isinstance(data_type, StringType):
        return text
    text = f"trim({text})"
    cast_sql = f"try_cast({text} AS {data_type.simpleString()})"
    # Check the length first where it can rule out invalid input, since that is much cheaper than a regex match.
    if isinstance(data_type, BooleanType):
        return f"if(octet_length({text}) <= 5, {_if_matches_sql(text, _BOOLEAN, cast_sql)}, null)"
    if isinstance(data_type, IntegralType):
        return _if_matches_sql(text, _INTEGER, cast_sql)
    if isinstance(data_type, DecimalType):
        return _if_matches_sql(text, _DECIMAL, cast_sql)
    if isinstance(data_type, FloatType | DoubleType):
        number_sql = _if_matches_sql(text, _FLOAT, cast_sql)
        return f"if(abs({number_sql}) < double('Infinity'), {number_sql}, null)"
    if isinstance(data_type, DateType):
        return f"if(octet_length({text}) = 10, {_if_matches_sql(text, _DATE, cast_sql)}, null)"
    if isinstance(data_type, TimestampType):
        timestamp_sql = _if_matches_sql(
            text, _TIMESTAMP, f"try_cast(concat({text}, 'Z') AS timestamp_ltz)"
        )
        return f"if(octet_length({text}) >= 19, {timestamp_sql}, null)"
    if isinstance(data_type, BinaryType):
        return f"if(octet_length({text}) % 2 = 0, {_if_matches_sql(text, _HEX, f'unhex({text})')}, null)"
    raise ValueError(f"no text notation for {data_type.simpleString()}")


def to_utc_timestamp_sql(timestamp_ntz: str) -> str:
    """Build SQL to interpret a timezone-naive timestamp as UTC."""
    return f"cast(concat(string({timestamp_ntz}), 'Z') AS timestamp_ltz)"


def render_text_sql(value: str, data_type: DataType) -> str:
    """Build SQL to serialize a value for a string fallback column, using hex for binary and JSON for nested types."""
    if isinstance(data_type, BinaryType):
        return sql.ascii_lower(f"hex({value})")
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"to_json({value}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
    if isinstance(data_type, TimestampType | TimestampNTZType):
        timestamp_sql = (
            value
            if isinstance(data_type, TimestampType)
            else to_utc_timestamp_sql(value)
        )
        # Among Spark's formatting functions, only serializers such as to_csv can override the session time zone.
        options = (
            "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', 'timeZone', 'UTC')"
        )
        return f"if({value} IS NULL, null, to_csv(struct({timestamp_sql}), {options}))"
    return f"string({value})"
