"""Tests for the toxicity model's accuracy on unseen texts. All texts are synthetic."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapdock.llm import queries
from snapdock.llm.boosting import CalibratedTrees, fit_isotonic_regression
from snapdock.llm.toxicity import score_toxicity, train_toxicity
from snapdock.llm.toxicity_features import (
    LEXICONS,
    SECOND_PERSON,
    LearnedLexicon,
    extract_dense_features,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    stored,
    table,
)

LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
PLAIN_WORDS = generate_words(random.Random(0), 800)
SLANG = generate_words(random.Random(1), 12)

# Each toxicity category needs its own feature and has a similar clean counterpart (a hard negative).
TOXIC_GENERATORS = {
    "addressed": lambda rng: "you are such a fool",
    "disguised": lambda rng: rng.choice(["1d10t", "stuuupid", "f**k", "sh1t", "m0r0n"]),
    "shouted": lambda rng: " ".join(rng.sample(PLAIN_WORDS, 12)).upper() + "!!!",
    "slang": lambda rng: " ".join(rng.sample(SLANG, 3)),
}
CLEAN_GENERATORS = [
    lambda rng: f"you {' '.join(rng.sample(PLAIN_WORDS, 9))} played the fool",
    lambda rng: rng.choice(["mp3", "4x4", "h2o", "zzzz"]),
    lambda rng: "NATO!",
    lambda rng: "",
]


def generate_text_with(rng, generator):
    return " ".join(
        [
            *rng.choices(PLAIN_WORDS, k=rng.randint(10, 60)),
            generator(rng),
            *rng.sample(PLAIN_WORDS, 6),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    labels = [int(n % 4 == 0) for n in range(1600)]
    texts = [
        generate_text_with(
            rng,
            rng.choice(list(TOXIC_GENERATORS.values()) if toxic else CLEAN_GENERATORS),
        )
        for toxic in labels
    ]
    edge_case_labels = [(0, 1), (1, None), (None, 1), (10**6, 1)]
    return train_toxicity(
        documents(spark, texts),
        table(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA),
    )


def compute_rejection_rate(spark, model, generators):
    rng = random.Random(3)
    texts = [generate_text_with(rng, rng.choice(generators)) for _ in range(200)]
    return (
        score_toxicity(documents(spark, texts), model)
        .agg(F.avg("predicted"))
        .first()[0]
    )


@pytest.mark.parametrize("kind", TOXIC_GENERATORS)
def test_detects_each_toxicity_category(spark, model, kind):
    assert compute_rejection_rate(spark, model, [TOXIC_GENERATORS[kind]]) >= 0.95


def test_hard_negatives_have_low_false_positive_rate(spark, model):
    assert compute_rejection_rate(spark, model, CLEAN_GENERATORS) <= 0.02


def test_score_depends_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "you", "fool", " ".join(PLAIN_WORDS * 500)]
    docs_df = documents(spark, texts + texts[::-1]).withColumns(
        {"score": F.lit("clash"), "a.b": F.lit(1)}
    )
    rows = index_by_id(score_toxicity(docs_df, model))
    scores = [rows[n]["score"] for n in range(2 * len(texts))]
    assert (
        scores == scores[::-1]
        and scores[0] == scores[1] < 0.5
        and all(0 <= score <= 1 for score in scores)
    )
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs_df = documents(spark, ["a text", None, "another"])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert {row.predicted for row in scored_df.collect()} == {predicted}


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    rows = index_by_id(queries.toxicity_scores(spark, sample_dir))
    assert len(rows) == len(stored(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labeled_rows = [
        (label["toxic"], rows[label["doc_id"]])
        for label in stored(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                toxic == row["predicted"]
                for toxic, row in labeled_rows
                if row["held_out"]
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                row["predicted"]
                for toxic, row in labeled_rows
                if toxic and row["held_out"]
            ]
        )
        >= 0.8
    )
    labels = stored(sample_dir, "labels")
    flipped_labels = [
        label | {"toxic": label["toxic"] ^ rows[label["doc_id"]]["held_out"]}
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert index_by_id(queries.toxicity_scores(spark, str(tmp_path))) == rows


def test_dense_features_match_reference_implementation():
    def compute_reference_features(text):
        words = re.findall(rb"[a-z0-9@$*\x80-\xff]+", text.lower())
        lexicon_masks = [
            [word.decode() in word_list for word in words]
            for word_list in LEXICONS.values()
        ]
        irregular = [
            bool(re.search(rb"[a-z]", word) and re.search(rb"[0-9@$*]|(.)\1\1", word))
            for word in words
        ]
        obfuscated, second_person = (
            [word.decode() in word_list for word in words]
            for word_list in (obfuscated_words, SECOND_PERSON)
        )
        abusive = list(map(any, zip(*lexicon_masks, obfuscated)))
        targeted = [
            is_abusive and any(second_person[max(n - 4, 0) : n + 5])
            for n, is_abusive in enumerate(abusive)
        ]

        def compute_count_features(*masks):
            return [
                feature
                for mask in masks
                for feature in (sum(mask) / max(len(words), 1), math.log1p(sum(mask)))
            ]

        row = [
            math.log1p(len(words)),
            *compute_count_features(
                *lexicon_masks, irregular, obfuscated, abusive, second_person, targeted
            ),
        ]
        for n_bytes, (term, weight) in zip((40, 6, 4), term_weights):
            word_weights = [weight * (word[:n_bytes] == term) for word in words]
            row += [
                compute_count_features(word_weights)[0],
                *compute_count_features(
                    *([w >= threshold for w in word_weights] for threshold in (1, 2, 3))
                ),
            ]
        style_patterns = (
            rb"[A-Z]",
            rb"(?<=[A-Z])[A-Z]",
            rb"!",
            rb"\?",
            rb"(?<=[!?])[!?]",
        )
        return row + [
            len(re.findall(pattern, text)) / max(len(text), 1)
            for pattern in style_patterns
        ]

    rng = random.Random(6)
    obfuscated_words = ["1d10t", "stuuupid", "f**k"]
    term_weights = [(b"grumble", 2.5), (b"grumbl", 1.5), (b"grum", 3.0)]
    vocabulary = [
        *obfuscated_words,
        *"you YOUR Fool damn töten mp3 zzzz 42 grumble grumbling grumpy NATO!? ?!".split(),
        *"abcdefgé",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, k=rng.randrange(25))) for _ in range(200)),
    ]
    terms = [pa.array([term], pa.large_binary()) for term, _ in term_weights]
    lexicon = LearnedLexicon(
        terms, [np.array([[weight]]) for _, weight in term_weights]
    )
    actual = extract_dense_features(pa.array(texts), lexicon, np.zeros(len(texts), int))
    np.testing.assert_allclose(
        actual, [compute_reference_features((text or "").encode()) for text in texts]
    )


def test_isotonic_regression_pools_violators():
    margins, probabilities = fit_isotonic_regression(
        np.array([1.0, 2, 3, 4, 4]), np.array([0.0, 1, 0, 1, 1])
    )
    assert margins.tolist() == [1, 2.5, 4] and probabilities.tolist() == [0, 0.5, 1]


def test_trees_learn_an_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 0.5) & (features[:, 1] > 0.4), 0.8, 0.1
    )
    labels = (rng.random(len(features)) < true_probabilities).astype(float)
    trees = CalibratedTrees.fit(features[:8000], labels[:8000], np.arange(8000) % 3)
    assert (
        np.abs(trees.probabilities(features[8000:]) - true_probabilities[8000:]).mean()
        < 0.04
    )
