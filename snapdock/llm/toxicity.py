"""Toxicity scoring with calibrated gradient-boosted trees over dense, full-text features.

In addition to fixed lists of abusive words, the model learns a lexicon from the labels. Training features use
out-of-fold lexicon weights to prevent target leakage, so the trees do not overestimate how predictive the lexicon is
on unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.llm.boosting import CalibratedTrees
from snapdock.llm.texts import (
    dictionary_encode,
    bounds_to_segment_ids,
    shards,
    make_text_udf,
)
from snapdock.llm.toxicity_features import (
    TERM_PREFIX_BYTES,
    LearnedLexicon,
    extract_dense_features,
    extract_terms,
    tokenize,
)
from snapdock.storage import materialize

MAX_EXAMPLES = 30_000
MAX_TERMS = 50_000
N_FOLDS = 5

# Additive smoothing: each term starts with this many pseudo-observations at the average toxicity rate.
_PRIOR_PSEUDO_COUNT = 2.0
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(N_FOLDS)
]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: LearnedLexicon
    trees: CalibratedTrees

    def score(self, text: Column) -> Column:
        """Return the toxicity probability, which depends only on the text. Null text is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = extract_dense_features(
                texts, self.lexicon, np.full(len(texts), N_FOLDS)
            )
            return pa.array(self.trees.probabilities(features))

        return make_text_udf(score_batch, "double")(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1), sampled by hash.

    Null labels and labels with no matching document are skipped. Identical texts are deduplicated into one example,
    which is toxic if any of its labels is. The learned lexicon keeps the ``max_terms`` most predictive terms. If there
    are no examples, or no toxic ones, all scores are close to 0.
    """
    valid_labels_df = labels.filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    ).selectExpr("doc_id", "int(toxic) AS toxic")
    sample_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    labeled_df = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text").join(
        F.broadcast(sample_df), "doc_id"
    )
    deduplicated_df = labeled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples_df = materialize(
        deduplicated_df.withColumn("fold", F.pmod(F.xxhash64("text"), N_FOLDS))
    )
    lexicon = _learn_lexicon(examples_df, max_terms)

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in shards(batch["text"]):
                folds = batch["fold"][row_slice].to_numpy()
                features = extract_dense_features(
                    batch["text"][row_slice], lexicon, folds
                )
                matrix = np.column_stack([batch["toxic"][row_slice], folds, features])
                yield pa.record_batch(
                    {"row": pa.array(list(matrix), pa.list_(pa.float64()))}
                )

    training_rows = (
        examples_df.mapInArrow(featurize_batches, "row array<double>")
        .toArrow()["row"]
        .combine_chunks()
    )
    n_features = extract_dense_features(
        pa.array([""]), lexicon, np.zeros(1, int)
    ).shape[1]
    matrix = training_rows.flatten().to_numpy().reshape(-1, 2 + n_features)
    # Sort the rows so that training is deterministic regardless of partitioning.
    matrix = matrix[np.lexsort(matrix.T)]
    return ToxicityModel(
        lexicon, CalibratedTrees.fit(matrix[:, 2:], matrix[:, 0], matrix[:, 1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) columns of ``docs``.

    Rows are scored independently, without a shuffle. Null and empty texts are also scored, and long texts are not
    truncated. Empty input produces an empty DataFrame.
    """
    scored_df = docs.withColumn("score", model.score(F.col("text")))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _learn_lexicon(examples: DataFrame, max_terms: int) -> LearnedLexicon:
    """Learn term weights. Version ``f`` holds out fold ``f``, and version ``N_FOLDS`` uses all examples."""
    n_texts = np.zeros((2, N_FOLDS))
    for toxic, fold, count in examples.groupBy("toxic", "fold").count().collect():
        n_texts[toxic, fold] = count
    toxic_rate = (n_texts[1].sum() + 0.5) / (n_texts.sum() + 1)

    counts_df = examples.mapInArrow(
        _count_terms,
        f"kind long, term binary, {', '.join(f'{n} long' for n in _COUNT_COLUMNS)}",
    )
    totals_df = counts_df.groupBy("kind", "term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    n_toxic = F.expr(" + ".join(_COUNT_COLUMNS[N_FOLDS:]))
    n_total = F.expr(" + ".join(_COUNT_COLUMNS))
    term_score = (n_toxic - toxic_rate * n_total) / F.sqrt(
        n_total + _PRIOR_PSEUDO_COUNT
    )
    top_terms_df = (
        totals_df.filter((n_toxic >= 2) & (term_score > 0))
        .orderBy(term_score.desc(), "kind", "term")
        .limit(max_terms)
    )
    top_terms = top_terms_df.toArrow()

    fold_counts = np.stack(
        [top_terms[name].to_numpy() for name in _COUNT_COLUMNS], axis=1
    ).reshape(-1, 2, N_FOLDS)
    total_counts = fold_counts.sum(axis=2, keepdims=True)
    clean, toxic = np.concatenate(
        [total_counts - fold_counts, total_counts], axis=2
    ).transpose(1, 0, 2)
    log_odds = np.log(
        (toxic / toxic_rate + _PRIOR_PSEUDO_COUNT)
        / (clean / (1 - toxic_rate) + _PRIOR_PSEUDO_COUNT)
    )
    weights = np.where(toxic >= 2, log_odds.clip(min=0), 0).astype(np.float32)
    terms = top_terms["term"].combine_chunks().cast(pa.large_binary())
    indices_by_kind = [
        np.flatnonzero(top_terms["kind"].to_numpy() == kind)
        for kind in range(len(TERM_PREFIX_BYTES))
    ]
    return LearnedLexicon(
        [terms.take(indices) for indices in indices_by_kind],
        [weights[indices] for indices in indices_by_kind],
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by class and fold, pre-aggregated per batch slice."""
    for batch in batches:
        for row_slice in shards(batch["text"]):
            bounds, word_ids, vocabulary = tokenize(batch["text"][row_slice])
            group_ids = (
                batch["toxic"][row_slice].to_numpy() * N_FOLDS
                + batch["fold"][row_slice].to_numpy()
            )
            for kind, vocabulary_terms in enumerate(extract_terms(vocabulary)):
                word_to_term, terms = dictionary_encode(vocabulary_terms)
                pair_keys = np.sort(
                    word_to_term[word_ids].astype(np.int64) * len(group_ids)
                    + bounds_to_segment_ids(bounds)
                )
                term_ids, text_ids = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(group_ids)
                )
                counts = np.bincount(
                    group_ids[text_ids] * len(terms) + term_ids,
                    minlength=len(_COUNT_COLUMNS) * len(terms),
                )
                columns = dict(
                    zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), len(terms)))
                )
                yield pa.record_batch(
                    {
                        "kind": np.full(len(terms), kind),
                        "term": terms.cast(pa.binary()),
                        **columns,
                    }
                )
