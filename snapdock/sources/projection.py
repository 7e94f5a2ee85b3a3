"""Automatic column pruning for queries on a table group.

Spark does not push projections down to Python data sources, although its optimizer knows which columns a query needs.
The query is therefore first planned, without being executed, against placeholder tables in which each column is a
uniquely tagged expression. The tags that remain in the optimized plan identify the columns to read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from string import Formatter
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from snapdock.functions.sql import quoted
from snapdock.sources.datasource import snapshot_scan, table_schema
from snapdock.storage import generate_unique_name

# A query receives a function that loads a table of the group by name.
Query = Callable[[Callable[[str], DataFrame]], DataFrame]

# Large enough that the optimizer cannot simplify the plan based on the row count.
_PLACEHOLDER_ROW_COUNT = 1 << 40
_NO_ACTIONS_MESSAGE = "a query on a group may build a DataFrame, but must not run one"


def query_group(
    spark: SparkSession, options: Mapping[str, Any], query: str | Query
) -> DataFrame:
    """Build ``query`` on scans that decode only the columns it uses, including those in subqueries.

    ``query`` is either SQL with table names in braces, or a function that loads tables through its argument. The
    function is called twice and must build the same DataFrame both times without running an action. Otherwise the query
    fails instead of returning nulls for a pruned column. Data errors in pruned columns are not detected.
    """
    build_query = partial(_from_sql, spark, query) if isinstance(query, str) else query
    schema_of = cache(partial(table_schema, spark, options))
    required_columns = find_required_columns(spark, build_query, schema_of)

    @cache
    def scan_table(table: str) -> DataFrame:
        schema = schema_of(table)
        names = required_columns.get(table) or _pick_cheapest_column(schema)
        columns = (
            (
                F.col(quoted(field.name))
                if field.name in names
                else _pruned_column_placeholder(field)
            )
            for field in schema
        )
        return snapshot_scan(spark, options, table, select=names).select(*columns)

    return build_query(scan_table)


def find_required_columns(
    spark: SparkSession, query: Query, schema_of: Callable[[str], StructType]
) -> dict[str, list[str]]:
    """Return the columns that ``query`` depends on for each table it loads, in schema order."""
    prefix = f"tag{generate_unique_name()}"
    table_ids = {}

    def build_placeholder(table: str) -> DataFrame:
        tag = f"$.{prefix}_{table_ids.setdefault(table, len(table_ids))}"
        action_guard = F.raise_error(
            F.concat(F.lit(f"{_NO_ACTIONS_MESSAGE}; row "), "id")
        ).isNull()
        df = (
            spark.range(_PLACEHOLDER_ROW_COUNT, numPartitions=1)
            .filter(action_guard)
            .selectExpr("string(id) AS text")
        )
        # The optimizer cannot infer the result of get_json_object, or whether it is null.
        tagged_columns = (
            F.get_json_object("text", f"{tag}_{n}").cast(f.dataType)
            for n, f in enumerate(schema_of(table))
        )
        return df.select(
            *(
                column.alias(name)
                for column, name in zip(tagged_columns, schema_of(table).names)
            )
        )

    plan = query(build_placeholder)._jdf.queryExecution().optimizedPlan().toJSON()
    used_tags = {
        (int(table), int(column))
        for table, column in re.findall(rf"{prefix}_(\d+)_(\d+)", plan)
    }
    return {
        table: [
            name
            for position, name in enumerate(schema_of(table).names)
            if (table_id, position) in used_tags
        ]
        for table, table_id in table_ids.items()
    }


def _from_sql(
    spark: SparkSession, text: str, table: Callable[[str], DataFrame]
) -> DataFrame:
    """Build a DataFrame from SQL with table names in braces. Literal braces must be doubled.

    Table names are replaced with numbered placeholders, since Spark would parse a dot in a name as attribute access.
    """
    fragments, tables = [], {}
    for literal, name, _, _ in Formatter().parse(text):
        fragments.append(literal.replace("{", "{{").replace("}", "}}"))
        if name is not None:
            fragments.append(f"{{table{len(tables)}}}")
            tables[f"table{len(tables)}"] = table(name)
    return (
        spark.sql("".join(fragments), **tables) if tables else spark.sql(text.format())
    )


def _pick_cheapest_column(schema: StructType) -> Sequence[str]:
    """Pick one column, preferably fixed-width, since even a query that only counts rows has to read one."""
    is_variable_width = {
        field.name: isinstance(field.dataType, StringType | BinaryType)
        for field in schema
    }
    return sorted(is_variable_width, key=is_variable_width.get)[:1]


def _pruned_column_placeholder(field: StructField) -> Column:
    message = f"column {field.name!r} was not read, since the query did not use it when it was planned"
    return F.raise_error(message).cast(field.dataType).alias(field.name)
