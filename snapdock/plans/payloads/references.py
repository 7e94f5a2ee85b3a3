"""Infer candidate foreign keys, since the source declares primary keys but no relationships.

To avoid pairwise column joins, each value is grouped with the key columns that contain it, and values with the same
set of key columns are counted together (Kruse, Papenbrock and Naumann, "Scaling Out the Discovery of Inclusion
Dependencies", 2015). The many tables with ids starting at 1 thus produce one row per column and value, rather than one
per column pair and value.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdock.operators.joins import prevent_broadcast
from snapdock.operators.reads import get_latest_candidate_reads
from snapdock.operators.responses import (
    SOURCE_TABLE,
    deduplicate_responses,
    parse_metadata,
)
from snapdock.operators.rows import value_counts
from snapdock.sources.conform import payload_type
from snapdock.sources.tables import scan_payloads, read_table
from snapdock.storage import materialize

MIN_MATCH_RATIO = 0.5

_COLUMN_KEY = [*SOURCE_TABLE, "column_name"]
_PARENT_KEY = ["parent_table", "parent_column"]


def discover_references(
    spark: SparkSession, data_dir: str, least_share: float = MIN_MATCH_RATIO
) -> DataFrame:
    """Find columns with at least ``least_share`` of their distinct values in a single-column key of the same group.

    Uses each source table's latest fetch with valid metadata and a valid read. See :func:`infer_foreign_keys`.
    """
    metadata = parse_metadata(read_table(spark, data_dir, "metadata_responses"))
    keys = materialize(
        deduplicate_responses(metadata.filter("good").select("fetch_id", "key_columns"))
    )
    snapshots = get_latest_candidate_reads(scan_payloads(spark, data_dir), among=keys)
    return infer_foreign_keys(
        snapshots.join(prevent_broadcast(keys), "fetch_id"), least_share
    )


def infer_foreign_keys(
    snapshots: DataFrame, least_share: float = MIN_MATCH_RATIO
) -> DataFrame:
    """Match the integer and text columns of ``snapshots`` to candidate parent keys.

    ``snapshots`` has one valid read per table, with its ``key_columns``. A parent is another column of the same
    connection that forms a single-column key. ``n_values``, ``n_parent_values`` and ``n_matched`` count distinct
    non-null values, and ``n_orphan_rows`` counts rows whose value is missing from the parent. Integers are compared
    numerically and text exactly; the two never match each other. Results may include coincidental matches.
    """
    values = value_counts(
        snapshots, [*SOURCE_TABLE, "key_columns"], type_of=_key_type_family
    ).filter("value IS NOT NULL")
    is_parent = F.expr("key_columns = array(name) AS is_parent")
    counts = values.groupBy(
        *SOURCE_TABLE, F.col("name").alias("column_name"), is_parent, "type", "value"
    ).sum("n")
    set_counts = materialize(
        _aggregate_by_parent_set(counts.withColumnRenamed("sum(n)", "n"))
    )

    totals = set_counts.groupBy(*_COLUMN_KEY).agg(
        F.sum("n_values").alias("n_values"), F.sum("n_rows").alias("n_rows")
    )
    parents = totals.drop("n_rows").toDF(
        "connection_id", *_PARENT_KEY, "n_parent_values"
    )
    pairs = set_counts.selectExpr("*", f"inline(parents) AS ({', '.join(_PARENT_KEY)})")
    matches = (
        pairs.filter("parent_table != table_name OR parent_column != column_name")
        .groupBy(*_COLUMN_KEY, *_PARENT_KEY)
        .agg(
            F.sum("n_values").alias("n_matched"),
            F.sum("n_rows").alias("n_matched_rows"),
        )
    )
    candidates = matches.join(totals, _COLUMN_KEY).filter(
        F.col("n_matched") >= least_share * F.col("n_values")
    )
    metrics = (
        "n_values",
        "n_parent_values",
        "n_matched",
        "n_rows - n_matched_rows AS n_orphan_rows",
    )
    return candidates.join(parents, ["connection_id", *_PARENT_KEY]).selectExpr(
        *_COLUMN_KEY, *_PARENT_KEY, *metrics
    )


def _key_type_family(arrow: pa.DataType) -> str | None:
    if isinstance(arrow, pa.DictionaryType | pa.RunEndEncodedType):
        return _key_type_family(arrow.value_type)
    return (
        "integer"
        if pa.types.is_integer(arrow)
        else "text" if payload_type(arrow) == "string" else None
    )


def _aggregate_by_parent_set(counts: DataFrame) -> DataFrame:
    """Compute each column's ``n_values`` and ``n_rows``, grouped by the exact set of ``parents`` containing the value.

    Each value's group has one row per column containing it, so its size is bounded by the catalog, not by data volume.
    """
    inverted_index = counts.groupBy("connection_id", "type", "value").agg(
        F.expr("collect_list(struct(table_name, column_name, n)) AS holders"),
        F.expr(
            "sort_array(collect_list(if(is_parent, struct(table_name, column_name), null))) AS parents"
        ),
    )
    hashed = inverted_index.withColumn(
        "digest", F.expr("if(size(parents) = 0, '', sha2(to_json(parents), 256))")
    )
    # The digest identifies the parent set, so only one exploded row per value needs to keep the full array.
    exploded = hashed.selectExpr(
        "*", "posexplode(holders) AS (position, holder)"
    ).selectExpr(
        "connection_id",
        "digest",
        "holder.*",
        "if(position = 0 AND digest != '', parents, null) AS parents",
    )
    totals = exploded.groupBy(*_COLUMN_KEY, "digest").agg(
        F.count("*").alias("n_values"),
        F.sum("n").alias("n_rows"),
        F.collect_set("parents").alias("parents"),
    )
    return totals.withColumn(
        "parents",
        F.max(F.get("parents", 0)).over(Window.partitionBy("connection_id", "digest")),
    )
