"""Licence detection: a paragraph classifier predicts licence families, and template matching confirms each one.

The scan uses only built-in DataFrame functions. The model is embedded in the query plan as a literal whose size depends
on the training examples rather than the corpus, so paragraphs are classified without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.llm.licence_model import UNKNOWN, LicenceModel
from snapdock.llm.licence_templates import STOP_WORDS

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# A paragraph ends at a blank line, a line that ends a sentence, or a line too long to have been wrapped.
PARAGRAPH_END = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?<=[^\n]{200}\n))"

_WORDS_SQL = r"array_remove(split(replace(lower(paragraph), 'licence', 'license'), '[^\\p{L}\\p{N}]+'), '')"
_EVIDENCE_STRENGTH_SQL = (
    "array_position(array('statement', 'notice', 'title'), evidence)"
)


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per paragraph and ``family`` with a predicted ``probability`` of at least ``min_probability``.

    A prediction is ``confirmed`` if it has ``evidence``: the paragraph is the licence's ``title``, matches one of its
    ``notice`` sentences with a word-bigram ``similarity`` of at least ``min_similarity``, or contains a non-negated
    ``statement`` granting the licence. Titles and statements have similarity 1. ``unknown`` is returned only for the
    title of an unrecognised licence. Wrapped lines form one paragraph, and ``paragraph_no`` is zero-based. If a
    paragraph grants two families and one name contains the other, it is possible that only the longer is detected.
    """
    weights = _nested_literal(model.weights, "map<string, array<double>>")
    scores = F.aggregate(
        "grams",
        F.lit(model.bias),
        lambda acc, g: F.zip_with(acc, weights[g], lambda a, b: a + b),
    )
    scored = _find_candidate_paragraphs(docs, model).select(
        "*", F.posexplode(scores).alias("position", "score")
    )
    with_probability = scored.withColumn(
        "probability", 1 / (1 + F.exp(-F.col("score")))
    )
    predictions = with_probability.filter(F.col("probability") >= min_probability)

    text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    masked_text = F.regexp_replace(text, model.denial, " not ")
    templates = [model.templates[c] for c in model.classes]
    notices = F.get(
        _nested_literal([t.notices for t in templates], "array<array<array<string>>>"),
        "position",
    )
    overlaps = F.transform(
        notices,
        lambda bigrams: F.size(F.array_intersect(bigrams, "grams")) / F.size(bigrams),
    )
    with_evidence = predictions.withColumn(
        "similarity", F.coalesce(F.array_max(overlaps), F.lit(0.0))
    ).withColumn(
        "evidence",
        F.when(_matches_class_pattern(text, (t.title for t in templates)), "title")
        .when(F.col("similarity") >= min_similarity, "notice")
        .when(
            _matches_class_pattern(masked_text, (t.statement for t in templates)),
            "statement",
        ),
    )
    family = F.get(F.lit(model.classes), "position").alias("family")
    similarity = F.expr(
        "if(evidence IN ('title', 'statement'), 1D, similarity) AS similarity"
    )
    results = with_evidence.select(
        "doc_id", "paragraph_no", family, "probability", similarity, "evidence"
    )
    return results.withColumn("confirmed", F.isnotnull("evidence")).filter(
        f"confirmed OR family != '{UNKNOWN}'"
    )


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each ``doc_id`` with its sorted confirmed ``families`` and an ``n_unconfirmed`` count for review.

    ``family``, ``probability``, ``similarity`` and ``paragraph_no`` describe the strongest evidence, ranked by type
    (title, notice, statement), then earliest paragraph, then highest probability, then family name. Statements after a
    title are ignored because they are the licence text's own references to other licences.

    With no evidence (e.g. null or empty text), ``family`` is ``unknown`` and the other three are null. Texts are never
    truncated. Rows with the same ``doc_id``, including null, are treated as one document. Other columns are ignored,
    and empty input returns no rows.
    """
    paragraphs = classify_paragraphs(docs, model).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    match_sql = f"struct(-{_EVIDENCE_STRENGTH_SQL} AS weakness, paragraph_no, -probability AS doubt, family, similarity, evidence)"
    summary = paragraphs.groupBy("doc_id").agg(
        F.expr(
            f"sort_array(collect_set(if(confirmed AND family != '{UNKNOWN}', {match_sql}, null))) AS found"
        ),
        F.expr("min(if(evidence = 'title', paragraph_no, null)) AS title_no"),
        F.expr(
            f"bigint(size(collect_set(if(NOT confirmed, {match_sql}, null)))) AS n_unconfirmed"
        ),
    )
    valid_matches_sql = "filter(found, f -> f.evidence != 'statement' OR title_no IS NULL OR f.paragraph_no < title_no)"
    return (
        summary.withColumn("found", F.expr(valid_matches_sql))
        .withColumn("best", F.get("found", 0))
        .selectExpr(
            "doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS family",
            "round(-best.doubt, 9) AS probability",
            "best.similarity",
            "best.paragraph_no",
            "sort_array(array_distinct(found.family)) AS families",
            "n_unconfirmed",
        )
    )


def _find_candidate_paragraphs(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return paragraphs that contain a cue, with their ``words`` and distinct in-vocabulary n-grams (``grams``)."""
    cue_words = {word for cue in model.cues for word in cue.split()} - STOP_WORDS
    exploded = F.posexplode(F.split(F.col("text").cast("string"), PARAGRAPH_END)).alias(
        "paragraph_no", "paragraph"
    )
    # Exploding a single-element array evaluates it once. With a plain alias, each filter would re-evaluate it.
    tokenized = docs.select("doc_id", exploded).selectExpr(
        "doc_id", "paragraph_no", f"explode(array({_WORDS_SQL})) AS words"
    )
    prefiltered = tokenized.filter(
        F.expr(f"exists(words, word -> {_is_in_sql('word', cue_words)})")
    )
    bigrams_sql = "zip_with(words, slice(words, 2, size(words)), (first, second) -> concat(first, ' ', second))"
    ngrams_sql = f"array_distinct(filter(concat(words, {bigrams_sql}), gram -> {_is_in_sql('gram', model.weights)}))"
    with_ngrams = prefiltered.selectExpr("*", f"explode(array({ngrams_sql})) AS grams")
    return with_ngrams.filter(
        F.expr(f"exists(grams, gram -> {_is_in_sql('gram', model.cues)})")
    )


def _matches_class_pattern(text: Column, patterns: Iterable[str]) -> Column:
    """Check ``text`` against the pattern of the class at ``position``. Patterns are literals, so they compile once."""
    return F.coalesce(
        *(
            F.when(F.col("position") == i, text.rlike(pattern))
            for i, pattern in enumerate(patterns)
        )
    )


def _is_in_sql(name: str, ngrams: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate. N-grams contain only letters, digits and spaces, so they need no escaping."""
    return f"{name} IN ({', '.join(repr(ngram) for ngram in sorted(ngrams))})"


def _nested_literal(value: Any, ddl: str) -> Column:
    """Embed a nested value in the query plan as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), ddl)
