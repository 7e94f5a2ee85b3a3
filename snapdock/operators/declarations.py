"""Enforce and validate a source's declared schema: column order, types, not-null constraints and the primary key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from snapdock.functions.sql import literal, quoted, row_hash
from snapdock.functions.text import (
    parse_text_sql,
    render_text_sql,
    to_utc_timestamp_sql,
)
from snapdock.functions.types import ColumnDeclarations, resolve_columns, spark_type
from snapdock.operators.batches import rename_by_position
from snapdock.operators.bloom import BloomFilter
from snapdock.storage import materialize

# The Bloom filter of invalid keys is broadcast, so it is sized for at most this many keys (16 MB). Additional keys are
# still inserted and only raise the false positive rate.
KEY_FILTER_CAPACITY = 8_000_000


def _alias_source_columns(
    df: DataFrame,
) -> tuple[DataFrame, dict[str, tuple[str, DataType]]]:
    """Give the columns safe aliases and map each original name to its SQL and type. Unknown names map to null."""
    aliased_df = rename_by_position(df)
    source_columns = {
        field.name: (alias, field.dataType)
        for alias, field in zip(aliased_df.columns, df.schema)
    }
    return aliased_df, defaultdict(lambda: ("null", NullType()), source_columns)


def _build_cast_sql(value: str, source: DataType, target: DataType) -> str:
    if source == target:
        return value
    if isinstance(source, StringType):
        return parse_text_sql(value, target)
    if isinstance(target, StringType):
        return render_text_sql(value, source)
    if isinstance(source, TimestampNTZType) and isinstance(target, TimestampType):
        return to_utc_timestamp_sql(value)
    if not (isinstance(source, NumericType) and isinstance(target, NumericType)):
        return f"cast(null AS {target.simpleString()})"
    cast_sql = f"try_cast({value} AS {target.simpleString()})"
    if isinstance(target, IntegralType):
        return f"if({cast_sql} = {value}, {cast_sql}, null)"
    if isinstance(target, FloatType):
        return f"if(abs({cast_sql}) < double('Infinity') OR {cast_sql} = {value}, {cast_sql}, null)"
    return cast_sql


def apply_schema(
    df: DataFrame, columns: ColumnDeclarations, rejected: str | None = None
) -> DataFrame:
    """Reorder and cast ``df`` to match ``columns``: a Spark schema or ``(name, type[, nullable])`` tuples.

    Strings are parsed strictly, unknown types fall back to string, and values that cannot be cast become null. Extra
    columns are dropped. Missing columns are filled with nulls, or raise an error if required. ``rejected`` names an
    output column that counts the failed casts in each row, excluding blank strings.
    """
    columns = resolve_columns(columns)
    aliased_df, source_columns = _alias_source_columns(df)
    if missing := [
        column.name
        for column in columns
        if not column.nullable and column.name not in source_columns
    ]:
        raise ValueError(f"required columns are missing: {missing}")
    cast_exprs = []
    output_exprs = []
    failure_exprs = ["0"]
    for position, column in enumerate(columns):
        value, source_type = source_columns[column.name]
        cast_exprs.append(
            f"{_build_cast_sql(value, source_type, spark_type(column))} AS typed_{position}"
        )
        output_exprs.append(f"typed_{position} AS {quoted(column.name)}")
        has_value = (
            f"trim({value}) != ''"
            if isinstance(source_type, StringType)
            else f"{value} IS NOT NULL"
        )
        failure_exprs.append(f"if(typed_{position} IS NULL AND {has_value}, 1, 0)")
    if rejected:
        output_exprs.append(f"{' + '.join(failure_exprs)} AS {quoted(rejected)}")
    return aliased_df.selectExpr("*", *cast_exprs).selectExpr(*output_exprs)


def check_not_null(df: DataFrame, columns: ColumnDeclarations) -> DataFrame:
    """Return ``n_nulls`` for each required ``column_name`` in one pass. Missing columns count as all null."""
    aliased_df, source_columns = _alias_source_columns(df)
    required = [
        column.name for column in resolve_columns(columns) if not column.nullable
    ]
    counts = ", ".join(
        f"struct({literal(name)}, count_if({source_columns[name][0]} IS NULL))"
        for name in required
    )
    report = f"cast(array({counts}) AS array<struct<column_name: string, n_nulls: bigint>>) AS report"
    return aliased_df.agg(F.expr(report), F.count("*")).select(F.inline("report"))


def has_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false")


def check_primary_key(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``problem`` and ``n_rows``.

    The result is empty if ``keys`` is empty. With ``value_columns``, ``n_variants`` counts the distinct rows per key,
    so 1 means exact duplicates.
    """
    keys = list(dict.fromkeys(keys))
    key_columns = [quoted(name) for name in keys]
    if value_columns:
        variants = df.groupBy(*key_columns, *map(quoted, value_columns)).agg(
            F.count("*").alias("_copies")
        )
        groups = variants.groupBy(*key_columns).agg(
            F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants")
        )
    else:
        groups = df.groupBy(*key_columns).agg(F.count("*").alias("n_rows"))
    violation = F.when(has_null(keys), "null_key").when(
        F.lit(bool(keys)) & (F.col("n_rows") > 1), "duplicate"
    )
    count_columns = groups.columns[len(keys) :]
    return groups.select(
        *key_columns, violation.alias("problem"), *count_columns
    ).filter("problem IS NOT NULL")


def find_key_violation_candidates(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key is duplicated or contains a null, plus some false positives. Only keys are shuffled.

    ``stored`` is read twice, so it must not be a live scan. Keys are hashed, so they must not be collated strings.
    """
    key_hash = F.expr(row_hash([quoted(name) for name in keys])).alias("_key_hash")
    invalid_keys = materialize(check_primary_key(stored, keys).select(key_hash))
    bloom = BloomFilter.of(
        invalid_keys, "_key_hash", min(invalid_keys.count(), KEY_FILTER_CAPACITY)
    )
    return (
        bloom.passing(stored.select("*", key_hash), "_key_hash").drop("_key_hash")
        if bloom
        else stored
    )


def payload_null_count(column_name: Column) -> Column:
    """Return a column's null count from ``payload_columns``, or ``n_rows`` if the payload lacks the column."""
    matches = F.filter("payload_columns", lambda column: column["name"] == column_name)
    return F.coalesce(F.get(matches, 0)["n_nulls"], "n_rows")
