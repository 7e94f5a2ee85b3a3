"""Tests that compare vector codes with brute-force product quantization."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapdock.llm import queries
from snapdock.llm.laesa import choose_pivots, find_nearest, pivot_distances
from snapdock.llm.vector_codes import (
    QuantizerConfig,
    compress_vectors,
    with_label_errors,
)
from tests.helpers import assert_same_rows
from tests.llm.helpers import stored, table

VECTORS_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)
NAN, INF = float("nan"), float("inf")


def brute_force_product_quantization(
    rows, n_subvectors=16, n_centroids=64, n_iterations=2
):
    """Return ``(vec_id, code, error, label_error)`` for each row, along with the codebooks."""
    points = [[math.floor(256 * x) for x in vector] for _, vector, _ in rows]
    seed_indices = sorted(
        range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, points[i])
    )[:n_centroids]
    subvectors = np.array(points).reshape(len(rows), n_subvectors, -1).swapaxes(0, 1)
    codebooks = subvectors[:, seed_indices].copy()
    for iteration in range(n_iterations + 1):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        assignments = distances.argmin(axis=2)
        for subspace, cluster in (
            np.ndindex(codebooks.shape[:2]) if iteration < n_iterations else ()
        ):
            if len(members := subvectors[subspace, assignments[subspace] == cluster]):
                codebooks[subspace, cluster] = members.sum(axis=0) // len(members)
    errors = distances.min(axis=2).sum(axis=0).tolist()
    error_by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] += error
    codes = (bytes(code) for code in assignments.T.tolist())
    return [
        (row[0], code, error, error_by_label[row[2]])
        for row, code, error in zip(rows, codes, errors)
    ], codebooks


@pytest.mark.parametrize("spread, offset", [(2, 0), (60, 0), (10**8, 0), (3, 10**8)])
@pytest.mark.parametrize("width", [1, 4])
def test_pruning_preserves_nearest_centroid_and_tie_breaking(spread, offset, width):
    rng = np.random.default_rng(spread)
    points, centroids = (
        offset + rng.integers(-spread, spread, (n, width)) for n in (3000, 64)
    )
    pivots = choose_pivots(centroids - offset, 4)
    nearest = find_nearest(points, pivot_distances(points, pivots), centroids, pivots)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest.entries == distances.argmin(axis=1)).all() and (
        nearest.errors == distances.min(axis=1)
    ).all()


def test_sample_matches_brute_force_with_fewer_distance_computations(spark, sample_dir):
    rows = [tuple(row.values()) for row in stored(sample_dir, "embeddings")]
    rows = [
        row
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    expected, codebooks = brute_force_product_quantization(rows)
    digest = hashlib.sha256(
        ",".join(str(int(x)) for x in codebooks.flat).encode()
    ).hexdigest()
    result_df = queries.vector_codes(spark, sample_dir)
    assert_same_rows(
        result_df.drop("n_evaluated"),
        [(i, code.hex(), *errors, digest) for i, code, *errors in expected],
    )
    assert result_df.agg(F.avg("n_evaluated")).first()[0] < 0.1 * 16 * 64


@pytest.mark.parametrize("n_rows", [3, 200])
def test_encodes_edge_case_rows_and_drops_invalid_vectors(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    rows = [
        (50 - n, (rng.integers(-3, 3, 6) / 300).tolist(), [None, 1, 1, 2][n % 4])
        for n in range(n_rows)
    ]
    rows += [
        rows[0],
        (None, [0.0] * 6, None),
        (900, [-1e-30, 1e5, -1e5, 0.5, -0.5, 1.0], 7),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        [1.0] * 3,
        *([x, *[1.0] * 5] for x in (None, NAN, INF, -INF, 1e300, 1e7)),
    ]
    vectors_df = table(
        spark, rows + [(-1000, vector, 1) for vector in invalid_vectors], VECTORS_SCHEMA
    )
    name_collision_df = vectors_df.withColumns(
        {name: F.lit("x") for name in ("code", "point", "others", "row", "hash", "a.b")}
    )
    compressed = compress_vectors(
        name_collision_df, QuantizerConfig(n_parts=3, n_entries=8, n_rounds=3)
    )
    expected, codebooks = brute_force_product_quantization(rows, 3, 8, 3)
    result_df = with_label_errors(compressed.codes)
    assert_same_rows(
        result_df.select("vec_id", "code", "error", "label_error"), expected
    )
    assert (compressed.codebooks == codebooks).all() and result_df.filter(
        "point != 'x' OR `a.b` != 'x'"
    ).isEmpty()


def test_reconstruction_error_matches_reported_error(spark):
    vectors = np.random.default_rng(0).normal(0, 0.1, (300, 8))
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    compressed = compress_vectors(
        table(spark, rows, VECTORS_SCHEMA), QuantizerConfig(n_parts=4)
    )
    for row in compressed.codes.withColumn(
        "restored", compressed.restored(F.col("code"))
    ).collect():
        assert (
            (
                np.floor(256 * vectors[row.vec_id])
                - np.floor(256 * np.array(row.restored))
            )
            ** 2
        ).sum() == row.error


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [], 1)]])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    compressed = compress_vectors(table(spark, rows, VECTORS_SCHEMA))
    assert (
        with_label_errors(compressed.codes).collect() == []
        and compressed.codebooks.size == 0
    )
