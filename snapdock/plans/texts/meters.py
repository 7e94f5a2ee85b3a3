"""Type inference and casting for meter readings that were loaded with every column as a string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.sql import quoted
from snapdock.functions.text import parse_text_sql
from snapdock.functions.types import PRIMITIVE_TYPES, ColumnDeclarations
from snapdock.operators import declarations
from snapdock.sources.tables import read_table

METER_COLUMNS = [
    ("row_id", "long"),
    ("is_valid", "boolean"),
    ("channel", "byte"),
    ("strength", "short"),
    ("pulses", "integer"),
    ("total_pulses", "long"),
    ("ratio", "float"),
    ("reading", "double"),
    ("cost", "decimal(19,4)"),
    ("read_on", "date"),
    ("read_at", "timestamp"),
    ("digest", "binary"),
    ("remark", "string"),
    ("location", "geography"),
]

# Candidate types, narrowest first, and the percentage of values that must parse for a type to be suggested.
SUGGESTED_TYPES = ("boolean", "integer", "long", "double", "date", "timestamp")
MIN_TYPE_MATCH_PERCENT = 90


def apply_schema(
    spark: SparkSession, data_dir: str, columns: ColumnDeclarations = METER_COLUMNS
) -> DataFrame:
    """Cast the readings to their declared types. Unparsable values become null and are counted in ``n_rejected``."""
    return declarations.apply_schema(
        read_table(spark, data_dir, "meter_texts"), columns, rejected="n_rejected"
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-blank values that parse as each type, and suggest the first to meet the threshold."""
    unpivoted = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "text"
    )
    predicates = {
        name: f"{parse_text_sql('text', PRIMITIVE_TYPES[name])} IS NOT NULL"
        for name in SUGGESTED_TYPES
    }
    # Parse integers once and reuse the result for all three numeric type checks.
    unpivoted = unpivoted.withColumn(
        "whole", F.expr(parse_text_sql("text", PRIMITIVE_TYPES["long"]))
    )
    predicates["integer"] = "try_cast(whole AS int) IS NOT NULL"
    predicates["long"] = "whole IS NOT NULL"
    predicates["double"] = f"whole IS NOT NULL OR {predicates['double']}"
    counts = unpivoted.groupBy("column_name").agg(
        F.expr("count_if(trim(text) != '') AS n_values"),
        *(
            F.expr(f"count_if({predicate}) AS n_{name}")
            for name, predicate in predicates.items()
        ),
    )
    # Return a row for every column, even if the table is empty.
    names = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    when_clauses = " ".join(
        f"WHEN n_{name} * 100 >= n_values * {MIN_TYPE_MATCH_PERCENT} THEN '{name}'"
        for name in SUGGESTED_TYPES
    )
    suggested_type = f"CASE WHEN n_values = 0 THEN 'string' {when_clauses} ELSE 'string' END AS suggested_type"
    return (
        names.join(counts, "column_name", "left")
        .fillna(0)
        .selectExpr("*", suggested_type)
    )


def text_type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a data type for every string column of the readings."""
    readings = read_table(spark, data_dir, "meter_texts")
    return infer_column_types(
        readings, [name for name, type_name in readings.dtypes if type_name == "string"]
    )
