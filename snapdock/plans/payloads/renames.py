"""Distinguish column renames from drops and additions, to preserve column history across schema changes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.sql import ascii_lower
from snapdock.operators.fetches import with_bodies
from snapdock.operators.joins import prevent_broadcast
from snapdock.operators.payloads import body_columns
from snapdock.operators.reads import good_reads
from snapdock.operators.responses import (
    READ_COLUMNS,
    SOURCE_TABLE,
    deduplicate_responses,
    get_usable_schemas,
)
from snapdock.operators.rows import value_counts
from snapdock.operators.sequences import with_previous
from snapdock.sources.tables import read_table
from snapdock.storage import materialize

MIN_RENAME_SCORE = 0.5

_MATCH_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("change", "old_name", "new_name")]
    + [(name, pa.float64()) for name in ("name_similarity", "value_overlap", "score")]
)
_RESULT_SCHEMA = """fetch_id bigint, connection_id bigint, table_name string, previous_fetch_id bigint, change string,
    old_name string, new_name string, name_similarity double, value_overlap double, score double"""


def _find_changed_columns(schemas: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the columns dropped and added between consecutive valid fetches, with the fetch that contains them."""
    columns_expr = "transform(columns, (c, i) -> struct(c.name AS name, c.type AS type, i AS position)) AS columns"
    declarations = deduplicate_responses(
        get_usable_schemas(schemas).selectExpr("fetch_id", columns_expr)
    )
    fetches = deduplicate_responses(good_reads(reads, READ_COLUMNS)).join(
        prevent_broadcast(declarations), "fetch_id"
    )
    diff_expr = """stack(2,
        false, previous.fetch_id, filter(previous.columns, c -> NOT array_contains(columns.name, c.name)),
        true, fetch_id, filter(columns, c -> NOT array_contains(previous.columns.name, c.name))
        ) AS (is_new, seen_in, changed)"""
    return (
        with_previous(fetches, SOURCE_TABLE, ["fetch_id", "columns"])
        .filter("previous IS NOT NULL")
        .selectExpr(
            "fetch_id AS pair",
            *SOURCE_TABLE,
            "previous.fetch_id AS previous_fetch_id",
            diff_expr,
        )
        .filter("size(changed) > 0")
        .withColumnRenamed("seen_in", "fetch_id")
    )


def _count_features_by_column_set(changes: DataFrame, reads: DataFrame) -> DataFrame:
    """Count features per fetch pair, grouped by the exact sets of ``old`` and ``new`` columns that have them.

    A feature is either a distinct value of a column (``kind`` is 'value') or a character bigram of its name ('name').
    """
    bodies = with_bodies(changes, reads).selectExpr(
        "pair", "is_new", "changed.name AS names", *body_columns(reads)
    )
    values = value_counts(bodies, ["pair", "is_new"], only="names").filter(
        "value IS NOT NULL"
    )
    normalized_names = changes.selectExpr(
        "pair", "is_new", "explode(changed.name) AS name"
    ).withColumn("spelling", F.expr(ascii_lower("translate(name, ' _.-', '')")))
    bigrams = "transform(sequence(1, length(spelling) + 1), i -> substring(concat(' ', spelling, ' '), i, 2))"
    features = values.selectExpr(
        "pair", "is_new", "name", "'value' AS kind", "value AS clue"
    ).union(
        normalized_names.selectExpr(
            "pair", "is_new", "name", "'name' AS kind", f"explode({bigrams}) AS clue"
        )
    )
    column_sets = features.groupBy("pair", "kind", "clue").agg(
        F.expr("sort_array(collect_set(if(is_new, null, name))) AS old"),
        F.expr("sort_array(collect_set(if(is_new, name, null))) AS new"),
    )
    return column_sets.groupBy("pair", "kind", "old", "new").count()


def _count_shared_features(
    holders: list[dict], kind: str, old: list[dict], new: list[dict]
) -> tuple[np.ndarray, ...]:
    """Return the old-by-new matrix of shared feature counts, and the feature totals of the old and new columns."""
    old_index, new_index = (
        {column["name"]: i for i, column in enumerate(side)} for side in (old, new)
    )
    shared = np.zeros((len(old), len(new)))
    n_old = np.zeros(len(old))
    n_new = np.zeros(len(new))
    for group in holders:
        if group["kind"] == kind:
            rows = [old_index[name] for name in group["old"]]
            columns = [new_index[name] for name in group["new"]]
            shared[np.ix_(rows, columns)] += group["count"]
            n_old[rows] += group["count"]
            n_new[columns] += group["count"]
    return shared, n_old[:, None], n_new[None, :]


def _find_mutual_best_matches(
    old: list[dict], new: list[dict], holders: list[dict]
) -> list[tuple]:
    """Return mutual best matches of old and new columns as ``_MATCH_SCHEMA`` rows. Ties go to the first column."""
    shared_bigrams, old_bigrams, new_bigrams = _count_shared_features(
        holders, "name", old, new
    )
    shared_values, old_values, new_values = _count_shared_features(
        holders, "value", old, new
    )
    same_type, same_position = (
        np.array([column[field] for column in old])[:, None]
        == np.array([column[field] for column in new])
        for field in ("type", "position")
    )
    name_sim = 2 * shared_bigrams / (old_bigrams + new_bigrams)
    n_values = np.minimum(old_values, new_values)
    overlap = shared_values / np.maximum(n_values, 1)
    # Give value overlap more weight at higher cardinality, since any two boolean columns overlap by chance.
    weight = 0.6 * (1 - 0.5 ** (n_values / 2))
    score = weight * overlap + (1 - weight) * (
        0.5 * name_sim + 0.25 * same_type + 0.25 * same_position
    )
    best_old = score.argmax(axis=0)
    return [
        (
            "renamed",
            old[i]["name"],
            new[j]["name"],
            name_sim[i, j],
            overlap[i, j] if n_values[i, j] else None,
            score[i, j],
        )
        for i, j in enumerate(score.argmax(axis=1))
        if best_old[j] == i and score[i, j] >= MIN_RENAME_SCORE
    ]


def _classify_column_changes(sides: pa.Table, holders: pa.Table) -> pa.Table:
    columns_by_side = dict(
        zip(sides["is_new"].to_pylist(), sides["changed"].to_pylist())
    )
    old = columns_by_side.get(False, [])
    new = columns_by_side.get(True, [])
    changes = (
        _find_mutual_best_matches(old, new, holders.to_pylist()) if old and new else []
    )
    renamed_from = {rename[1] for rename in changes}
    renamed_to = {rename[2] for rename in changes}
    changes += [
        ("dropped", column["name"], None)
        for column in old
        if column["name"] not in renamed_from
    ]
    changes += [
        ("added", None, column["name"])
        for column in new
        if column["name"] not in renamed_to
    ]
    matches = pa.Table.from_pylist(
        [dict(zip(_MATCH_SCHEMA.names, change)) for change in changes], _MATCH_SCHEMA
    )
    keys = sides.select(["pair", *SOURCE_TABLE, "previous_fetch_id"]).take(
        [0] * len(changes)
    )
    return pa.table(
        [*keys.columns, *matches.columns],
        ["fetch_id", *keys.column_names[1:], *_MATCH_SCHEMA.names],
    )


def match_renames(schemas: DataFrame, reads: DataFrame) -> DataFrame:
    """Classify columns present in only one of two consecutive valid fetches as ``renamed``, ``dropped`` or ``added``.

    The ``score`` of a dropped and an added column combines value overlap with name, type and position similarity.
    The pair is a rename if it is a mutual best match and scores at least ``MIN_RENAME_SCORE``. If either column has
    no values, ``value_overlap`` is null and a matching type and position are enough to reach the threshold.

    Values are aggregated into counts per set of columns containing them. Each schema change is then scored as a
    matrix of its changed columns, which avoids generating a row per column pair.
    """
    changes = materialize(_find_changed_columns(schemas, reads))
    counts = materialize(_count_features_by_column_set(changes, reads))
    return (
        changes.groupBy("pair")
        .cogroup(counts.groupBy("pair"))
        .applyInArrow(_classify_column_changes, _RESULT_SCHEMA)
    )


def column_rename_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed columns in every source table using name, type, position and value overlap."""
    return match_renames(
        read_table(spark, data_dir, "schema_responses"),
        read_table(spark, data_dir, "read_responses"),
    )
