"""Tests that reloaded models behave like the fitted models on new rows. All hostnames are synthetic."""

import numpy as np

from snapdock.llm.model_store import (
    load_codebooks,
    load_url_model,
    save_codebooks,
    save_url_model,
)
from snapdock.llm.url_filter import classify_urls, train_segmenter, train_url_model
from snapdock.llm.url_topics import build_seed_examples, get_seed_words
from snapdock.llm.vector_codes import QuantizerConfig, apply_codebooks, compress_vectors
from tests.helpers import assert_same_rows
from tests.llm.helpers import documents, table
from tests.llm.test_vector_codes import NAN, VECTORS_SCHEMA


def test_url_model_round_trips(spark, tmp_path):
    model = train_url_model(
        build_seed_examples(spark),
        train_segmenter(documents(spark, ["lucky star"]), get_seed_words()),
    )
    save_url_model(spark, model, str(tmp_path))
    assert (loaded := load_url_model(spark, str(tmp_path))) == model
    urls_df = spark.createDataFrame(
        [("http://luckycasino.test/poker",), ("http://luckystar.test/",)], "url string"
    )
    assert [row.verdict for row in classify_urls(urls_df, loaded).collect()] == [
        "block",
        "allow",
    ]


def test_saved_codebooks_assign_new_vectors_to_nearest_centroids(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(300, 8))
    rows = [(n, point.tolist(), n % 3) for n, point in enumerate(points)]
    fitted = compress_vectors(
        table(spark, rows[:100], VECTORS_SCHEMA),
        QuantizerConfig(n_parts=4, n_entries=16, scale=10),
    )
    save_codebooks(spark, fitted.codebooks, fitted.scale, str(tmp_path))
    invalid_rows = [
        (-1, vector, 0)
        for vector in (None, [], [NAN] * 8, [None] * 8, *[[1.0] * 12] * 400)
    ]
    codes_df = apply_codebooks(
        table(spark, [*rows, *invalid_rows], VECTORS_SCHEMA),
        *load_codebooks(spark, str(tmp_path)),
    ).codes

    distances = (
        (np.floor(10 * points).reshape(300, 4, 1, 2) - fitted.codebooks) ** 2
    ).sum(axis=3)
    expected = zip(
        range(300),
        map(bytes, distances.argmin(axis=2).tolist()),
        distances.min(axis=2).sum(axis=1),
    )
    assert_same_rows(codes_df.select("vec_id", "code", "error"), list(expected))
    assert_same_rows(
        codes_df.filter("vec_id < 100").drop("n_evaluated"),
        fitted.codes.drop("n_evaluated"),
    )


def test_codebooks_fitted_on_empty_input_produce_no_codes(spark, tmp_path):
    fitted = compress_vectors(table(spark, [], VECTORS_SCHEMA))
    save_codebooks(spark, fitted.codebooks, fitted.scale, str(tmp_path))
    vectors_df = table(spark, [(1, [0.5] * 16, 0), (2, [], 0)], VECTORS_SCHEMA)
    assert (
        apply_codebooks(
            vectors_df, *load_codebooks(spark, str(tmp_path))
        ).codes.collect()
        == []
    )
