"""Train the licence classifier: sparse logistic regression on word unigrams and bigrams, with one output per class.

Classification is multi-label. A paragraph that declares no known family is labelled ``unknown``, including paragraphs
that declare other licences, only mention a licence or negate a grant.
"""

from __future__ import annotations

import random
import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from snapdock.llm import licence_templates as wordings
from snapdock.llm.licence_templates import FAMILIES, STOP_WORDS, LicenceFamily
from snapdock.llm.texts import lengths_to_bounds, bounds_to_segment_ids

UNKNOWN = "unknown"

_N_STEPS, _STEP_SIZE, _L2 = 80, 0.8, 2e-5

# A paragraph and its licence family labels.
Example = tuple[str, Collection[str]]


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def extract_bigrams(words: Sequence[str]) -> set[str]:
    """Return the word bigrams, excluding those made of two stop words."""
    return {
        f"{first} {second}"
        for first, second in zip(words, words[1:])
        if not {first, second} <= STOP_WORDS
    }


def extract_features(words: Sequence[str]) -> set[str]:
    return {*map(" ".join, zip(words, words[1:])), *(set(words) - STOP_WORDS)}


class LicencePatterns(NamedTuple):
    """Patterns that confirm a class, matched against a paragraph's tokens with a space on both sides of each.

    ``title`` matches the title of the licence text, and ``statement`` matches a grant or a marker phrase. ``notices``
    holds the bigrams of each notice sentence.
    """

    title: str
    statement: str
    notices: list[list[str]]


@dataclass(frozen=True)
class LicenceModel:
    """A linear model whose calibrated log-odds per class are ``bias`` plus the ``weights`` of the n-grams present.

    A template can only match paragraphs that contain one of the ``cues``. The ``denial`` regex matches negated grants.
    """

    classes: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, LicencePatterns]
    cues: set[str]
    denial: str


def train_licence_model(
    families: Mapping[str, LicenceFamily] = FAMILIES,
    labelled: Sequence[Example] = (),
    examples_per_family: int = 200,
) -> LicenceModel:
    """Train on synthetic paragraphs generated from templates, plus any ``labelled`` examples provided.

    To calibrate the probabilities, a model trained on three quarters of the templates is scored on paragraphs generated
    from the rest. One scale and offset is fitted for ``unknown``, and another is shared by all families.
    """
    classes = [UNKNOWN, *families]
    rng = random.Random(0)
    train, holdout = (
        [
            *_generate_examples(
                families, examples_per_family // divisor, is_held_out, rng
            ),
            *_select_split(labelled, is_held_out),
        ]
        for is_held_out, divisor in ((False, 1), (True, 3))
    )
    features = [sorted(extract_features(tokenize(text))) for text, _ in train + holdout]
    vocabulary = {
        ngram: column for column, ngram in enumerate(sorted(set().union(*features)), 1)
    }
    rows = [[0, *map(vocabulary.get, ngrams)] for ngrams in features]
    labels = np.array(
        [
            [name in (declared or [UNKNOWN]) for name in classes]
            for _, declared in train + holdout
        ]
    )

    weight_bounds = _compute_weight_bounds(families, labelled, list(vocabulary))
    train_weights = _fit_weights(
        rows[: len(train)], labels[: len(train)], weight_bounds
    )
    scores = np.array([train_weights[row].sum(axis=0) for row in rows[len(train) :]])
    weights = _fit_weights(rows, labels, weight_bounds).astype(float)
    for outputs in (slice(0, 1), slice(1, None)):
        scale, offset = _fit_calibration(
            scores[:, outputs], labels[len(train) :, outputs]
        )
        weights[:, outputs] *= scale
        weights[0, outputs] += offset
    bias, *ngram_weights = weights.round(3).tolist()
    negation = rf" {_build_phrase_pattern(wordings.NEGATIONS)}(?: \S+){{0,2}}? {_build_phrase_pattern(wordings.GRANT_PHRASES)} "
    return LicenceModel(
        classes,
        bias,
        dict(zip(vocabulary, ngram_weights)),
        _build_licence_patterns(families),
        _extract_cues(families),
        negation,
    )


def _select_split(items: Sequence, is_held_out: bool) -> list:
    return [
        item
        for position, item in enumerate(items)
        if (position % 4 == 3) == is_held_out
    ]


def _generate_examples(
    families: Mapping[str, LicenceFamily],
    n_per_family: int,
    is_held_out: bool,
    rng: random.Random,
) -> Iterator[Example]:
    """Yield positive examples (one or two declared families plus distractors) and negatives (distractors only)."""
    template_groups = (
        wordings.STATEMENT_TEMPLATES,
        wordings.MENTION_TEMPLATES,
        wordings.HARD_NEGATIVES,
    )
    statements, mentions, hard_negatives = (
        _select_split(group, is_held_out) for group in template_groups
    )
    named_families = [name for name, family in families.items() if family.names]

    def sample_name(names: Sequence[str]) -> str:
        return f"{rng.choice(names)} {rng.choice(wordings.VERSIONS)}"

    def sample_excerpt(notice: str) -> str:
        words = notice.split()
        start = rng.randrange(len(words) // 3 + 1)
        return " ".join(
            words[
                start : start + rng.randint(max(len(words) // 3, 6), max(len(words), 6))
            ]
        )

    def sample_distractors(*counts: int) -> Iterator[str]:
        for _ in range(rng.choice(counts)):
            mention = rng.choice(mentions).format(
                sample_name(families[rng.choice(named_families)].names)
            )
            other_licence = rng.choice(statements).format(
                sample_name(wordings.OTHER_LICENCE_NAMES)
            )
            yield rng.choices(
                [rng.choice(hard_negatives), mention, other_licence], [3, 1, 1]
            )[0]

    for name, family in families.items():
        for _ in range(n_per_family):
            text, labels = rng.choice(
                [*family.marks, *map(sample_excerpt, family.notices)] or [""]
            ), [name]
            if family.names and (not text or rng.random() < 0.7):
                # Oversample adjacent families, which are related and therefore the hardest to distinguish.
                second_family = rng.choice(
                    rng.choice(
                        [
                            named_families,
                            named_families[max(named_families.index(name) - 3, 0) :][
                                :3
                            ],
                        ]
                    )
                )
                labels = (
                    rng.sample([name, second_family], 2)
                    if rng.random() < 0.3
                    else labels
                )
                text = rng.choice(statements).format(
                    " or the ".join(
                        sample_name(families[label].names) for label in labels
                    )
                )
            yield ". ".join([text, *sample_distractors(0, 1, 1, 2)]), labels
    for _ in range(4 * n_per_family):
        yield ". ".join(sample_distractors(1, 1, 2)), ()


def _compute_weight_bounds(
    families: Mapping[str, LicenceFamily],
    labelled: Sequence[Example],
    ngrams: list[str],
) -> np.ndarray:
    """Return per-family lower and upper bounds for the bias and each n-gram weight.

    Only n-grams from a family's own texts may have positive weights, and only those from similar names (such as
    "CC BY-SA" for "CC BY") may have negative weights. Other n-grams contribute only to ``unknown``, because they would
    otherwise accumulate in long paragraphs and cause false positives or false negatives.
    """
    names = [tokenize(name) for family in families.values() for name in family.names]
    weight_bounds = []
    for name, family in families.items():
        texts = [
            *chain(*family),
            *(text for text, labels in labelled if name in labels),
        ]
        positive = set().union(*(extract_features(tokenize(text)) for text in texts))
        name_bigrams = set().union(
            *(extract_bigrams(tokenize(text)) for text in family.names)
        )
        negative = (
            set().union(
                *(
                    extract_features(words)
                    for words in names
                    if name_bigrams & extract_bigrams(words)
                )
            )
            - positive
        )
        weight_bounds.append(
            [
                (-np.inf, np.inf),
                *(
                    (-np.inf if g in negative else 0, np.inf if g in positive else 0)
                    for g in ngrams
                ),
            ]
        )
    return np.array(weight_bounds, np.float32).transpose(2, 0, 1)


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


def _fit_weights(
    rows: list[list[int]], labels: np.ndarray, weight_bounds: np.ndarray
) -> np.ndarray:
    """Fit weights with Adam on sparse rows of column indices, clipping the family weights to ``weight_bounds``."""
    columns = np.concatenate(rows)
    row_bounds = lengths_to_bounds(np.array(list(map(len, rows))))
    by_column = np.argsort(columns, kind="stable")
    (used_columns, column_starts), row_ids = (
        np.unique(columns[by_column], return_index=True),
        bounds_to_segment_ids(row_bounds)[by_column],
    )
    weights, first_moment, second_moment = np.zeros(
        (3, labels.shape[1], weight_bounds.shape[2]), np.float32
    )
    for step in range(1, _N_STEPS + 1):
        errors = (
            _sigmoid(
                np.add.reduceat(weights.take(columns, axis=1), row_bounds[:-1], axis=1)
            )
            - labels.T
        )
        gradient = _L2 * weights
        gradient[:, used_columns] += np.add.reduceat(
            errors.take(row_ids, axis=1), column_starts, axis=1
        ) / len(rows)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights -= (
            _STEP_SIZE
            * (1 - step / _N_STEPS) ** 0.5
            * first_moment
            / (np.sqrt(second_moment) + 1e-5)
        )
        np.clip(weights[1:], *weight_bounds, out=weights[1:])
    return weights.T


def _fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    def log_loss(params: tuple[float, float]) -> float:
        return np.logaddexp(
            0, np.where(labels, -1, 1) * (params[0] * scores + params[1])
        ).mean()

    return min(
        (
            (scale, offset)
            for scale in np.geomspace(0.2, 2, 16)
            for offset in np.linspace(-3, 3, 13)
        ),
        key=log_loss,
    )


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the tokenized phrases. Tokens are alphanumeric, so they need no escaping."""
    return f"(?:{'|'.join(' '.join(tokenize(phrase)) for phrase in phrases) or '(?!)'})"


def _build_licence_patterns(
    families: Mapping[str, LicenceFamily],
) -> dict[str, LicencePatterns]:
    number = r"v?[0-9]+"
    fillers = rf"(?:(?:{_build_phrase_pattern(wordings.FILLER_WORDS)}|[0-9]+) ){{0,8}}"
    title_suffix = (
        rf"(?:(?:{number}|{_build_phrase_pattern(wordings.TITLE_WORDS)}) ){{0,14}}$"
    )
    # A grant may offer a choice: "under the A License, version 2, or the B License".
    any_name = _build_phrase_pattern(
        name for family in families.values() for name in family.names
    )
    alternative = rf"{any_name} (?:(?:license|version|or later|{number}) ){{0,5}}(?:or |and )?{fillers}"
    grant = rf" {_build_phrase_pattern(wordings.GRANT_PHRASES)} {fillers}(?:{alternative}){{0,3}}"
    patterns = {
        UNKNOWN: LicencePatterns(
            rf"^ (?:(?!under )\S+ ){{1,6}}license version {title_suffix}",
            _build_phrase_pattern([]),
            [],
        )
    }
    for name, family in families.items():
        phrases = [tokenize(phrase) for phrase in family.names + family.marks]
        other_phrases = (
            phrase
            for other in families.values()
            if other is not family
            for phrase in other.names + other.marks
        )
        prefix_guard = f"(?!{_build_phrase_pattern(p for p in other_phrases if any(tokenize(p)[: len(prefix)] == prefix for prefix in phrases))} )"
        name_pattern = f"{prefix_guard}{_build_phrase_pattern(family.names)} "
        statement = f"{grant}{name_pattern}|^ (?:the )?{name_pattern}{title_suffix}| {prefix_guard}{_build_phrase_pattern(family.marks)} "
        notices = [
            sorted(extract_bigrams(tokenize(notice))) for notice in family.notices
        ]
        patterns[name] = LicencePatterns(
            f"^ (?:the )?{name_pattern}version {title_suffix}", statement, notices
        )
    return patterns


def _extract_cues(families: Mapping[str, LicenceFamily]) -> set[str]:
    phrases = (
        tokenize(phrase)
        for family in families.values()
        for field in family
        for phrase in field
    )
    return {"license version"}.union(
        *(extract_bigrams(words) or words for words in phrases)
    )
