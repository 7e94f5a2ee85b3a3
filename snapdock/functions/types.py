"""Map source types to Spark types: eleven primitives, ``decimal(p,s)``, and a string fallback for everything else.

Source type names are not Spark DDL. ``int``, ``bigint`` and ``decimal(10)`` are unrecognized and fall back to string.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from snapdock.functions import sql

# Primitive type names recognized in a schema document.
PRIMITIVE_TYPES = {
    "boolean": BooleanType(),
    "byte": ByteType(),
    "short": ShortType(),
    "integer": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "binary": BinaryType(),
    "string": StringType(),
}
INTEGER_TYPES = ("byte", "short", "integer", "long")
MAX_PRECISION = 38

_OPTIONAL_WHITESPACE = f"[{sql.WHITESPACE}]*+"
# Captures a number without its leading zeros. The atomic group prevents backtracking on long runs of zeros.
_NUMBER = "(?>0*([0-9]++))"
_DECIMAL = rf"decimal{_OPTIONAL_WHITESPACE}\({_OPTIONAL_WHITESPACE}{_NUMBER}{_OPTIONAL_WHITESPACE},{_OPTIONAL_WHITESPACE}{_NUMBER}{_OPTIONAL_WHITESPACE}\)"


class DeclaredColumn(NamedTuple):
    """A source table column. ``type`` is the resolved type; ``declared_type`` is the source's raw type name."""

    name: str
    declared_type: str | None
    type: str
    is_fallback: bool
    nullable: bool


ColumnDeclarations = Iterable[tuple] | StructType


def resolve_column(
    name: str, declared_type: str | None, nullable: bool = True
) -> DeclaredColumn:
    """Resolve a column declaration, ignoring case and surrounding whitespace in the type name."""
    normalized_type = (declared_type or "").strip(sql.WHITESPACE).lower()
    if decimal_match := re.fullmatch(_DECIMAL, normalized_type):
        return DeclaredColumn(
            name,
            declared_type,
            decimal_match.expand(r"decimal(\1,\2)"),
            False,
            nullable,
        )
    is_primitive = normalized_type in PRIMITIVE_TYPES
    return DeclaredColumn(
        name,
        declared_type,
        normalized_type if is_primitive else "string",
        not is_primitive,
        nullable,
    )


def resolve_columns(columns: ColumnDeclarations) -> list[DeclaredColumn]:
    """Resolve ``(name, type)`` or ``(name, type, nullable)`` tuples, or the fields of a Spark schema.

    A Spark schema does not record which string columns were fallbacks, so all of them are marked as fallbacks.
    """
    if isinstance(columns, StructType):
        resolved = (
            resolve_column(field.name, type_name(field.dataType), field.nullable)
            for field in columns
        )
        return [
            column._replace(is_fallback=column.type == "string") for column in resolved
        ]
    return [
        column if isinstance(column, DeclaredColumn) else resolve_column(*column)
        for column in columns
    ]


def parse_precision_and_scale(resolved_type: str) -> tuple[int, int] | None:
    decimal_match = re.fullmatch(_DECIMAL, resolved_type)
    return decimal_match and (int(decimal_match[1]), int(decimal_match[2]))


def is_supported_type(resolved_type: str) -> bool:
    """Return False for decimal types whose precision or scale Spark does not support."""
    precision, scale = parse_precision_and_scale(resolved_type) or (1, 0)
    return 1 <= precision <= MAX_PRECISION and scale <= precision


def spark_type(column: DeclaredColumn) -> DataType:
    if not is_supported_type(column.type):
        raise ValueError(
            f"column {column.name!r} is declared {column.type}, which Spark cannot hold"
        )
    return PRIMITIVE_TYPES.get(column.type) or DecimalType(
        *parse_precision_and_scale(column.type)
    )


def to_spark_schema(columns: Iterable[DeclaredColumn]) -> StructType:
    return StructType(
        [
            StructField(column.name, spark_type(column), column.nullable)
            for column in columns
        ]
    )


def type_name(data_type: DataType) -> str:
    """Return the source type name for a Spark type. Types with no source equivalent keep their Spark name."""
    if isinstance(data_type, TimestampNTZType):
        return "timestamp"
    return next(
        (name for name, primitive in PRIMITIVE_TYPES.items() if primitive == data_type),
        data_type.simpleString(),
    )


def resolve_type_sql(declared_type: str) -> str:
    """Build SQL to resolve a declared type, yielding null if the column falls back to string."""
    primitive_names = sql.literals(PRIMITIVE_TYPES)
    decimal_pattern = sql.literal(rf"\A{_DECIMAL}\z")
    case_sql = f"""CASE WHEN spelling IN ({primitive_names}) THEN spelling
        WHEN spelling RLIKE {decimal_pattern} THEN regexp_replace(spelling, {decimal_pattern}, 'decimal($1,$2)') END"""
    normalized_sql = sql.let(
        "spelling", sql.ascii_lower(sql.trim_whitespace(declared_type)), case_sql
    )
    return (
        f"if({declared_type} IN ({primitive_names}), {declared_type}, {normalized_sql})"
    )


def precision_sql(decimal_type: str) -> str:
    """Build SQL for the precision of a resolved ``decimal(p,s)``; null for other types or on 32-bit overflow."""
    return f"try_cast(substring_index(substring_index({decimal_type}, '(', -1), ',', 1) AS int)"


def scale_sql(decimal_type: str) -> str:
    return f"try_cast(substring_index(substring_index({decimal_type}, ',', -1), ')', 1) AS int)"


def is_supported_type_sql(resolved_type: str) -> str:
    """Build the SQL equivalent of :func:`is_supported_type`."""
    precision = precision_sql(resolved_type)
    scale = scale_sql(resolved_type)
    in_range_sql = f"{precision} >= 1 AND {precision} <= {MAX_PRECISION} AND {scale} <= {precision}"
    return f"(NOT startswith({resolved_type}, 'decimal') OR coalesce({in_range_sql}, false))"


def common_type_sql(types: str) -> str:
    """Build SQL for the narrowest common type of an array of distinct resolved types, falling back to string."""
    integer_types = f"array({sql.literals(INTEGER_TYPES)})"
    scale = f"array_max(transform({types}, t -> {scale_sql('t')}))"
    precision = f"{scale} + array_max(transform({types}, t -> {precision_sql('t')} - {scale_sql('t')}))"
    return f"""CASE WHEN size({types}) = 1 THEN {types}[0]
        WHEN size(array_except({types}, {integer_types})) = 0 THEN element_at(array_intersect({integer_types}, {types}), -1)
        WHEN sort_array({types}) = array('double', 'float') THEN 'double'
        WHEN forall({types}, t -> startswith(t, 'decimal')) AND {precision} <= {MAX_PRECISION}
            THEN concat('decimal(', {precision}, ',', {scale}, ')')
        ELSE 'string' END"""
