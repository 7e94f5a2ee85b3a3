"""Range scans on a single column that use min/max statistics to skip snapshot parts outside the range."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.sql import quoted
from snapdock.sources.datasource import PART_RANGE, open_group, snapshot_scan


def range_scan(
    spark: SparkSession,
    options: Mapping[str, Any],
    table: str,
    column: str,
    low: Any = None,
    high: Any = None,
    select: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows of ``table`` where ``column`` is non-null and between ``low`` and ``high``, inclusive.

    Both bounds are optional and are cast to the column's type. If the generation was published with ``cluster_by`` on
    that column, only the parts that overlap the range are read. Otherwise a full scan produces the same result. Folder
    scans are pinned to the generation resolved at call time.
    """
    group = open_group(spark, options)
    if group.connection.is_folder:
        options = {**options, "generation": group.generation(table)}
        group = group.at(options["generation"])
    column_types = {field.name: field.type for field in group.columns(table)}
    if column not in column_types:
        raise ValueError(f"table {table!r} declares no column {column!r}")

    def overlaps(min_value: Column, max_value: Column) -> Column:
        lower, upper = (
            F.lit(bound).cast(column_types[column]) for bound in (low, high)
        )
        return (max_value >= (min_value if low is None else lower)) & (
            min_value <= (max_value if high is None else upper)
        )

    if bounds_path := group.part_bounds(table, column):
        parts_df = spark.read.parquet(bounds_path).filter(
            overlaps(F.col("low"), F.col("high"))
        )
        part_range = parts_df.selectExpr(
            "coalesce(min(ordinal), 0)", "coalesce(max(ordinal) + 1, 0)"
        ).first()
        options = {**options, PART_RANGE: json.dumps(part_range)}
    df = snapshot_scan(
        spark, options, table, select=select and list(dict.fromkeys([*select, column]))
    )
    return df.filter(overlaps(*[F.col(quoted(column))] * 2)).select(
        *map(quoted, select or df.columns)
    )
