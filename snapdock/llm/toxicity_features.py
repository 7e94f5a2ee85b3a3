"""Dense text features for the toxicity model: lexicon densities, second-person proximity, style and obfuscation."""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapdock.llm.texts import (
    NON_ALPHANUMERIC_BYTES,
    TokenizedTexts,
    dictionary_encode,
    bounds_to_segment_ids,
    from_utf8_buffers,
    to_utf8_buffers,
)

# Common abusive words in English, German, French and Spanish, by category.
LEXICONS = {
    "insults": """
        idiot idiots idiotic moron morons imbecile stupid dumb loser losers pathetic worthless useless disgusting
        scum scumbag trash garbage clown fool jerk creep freak ugly pig liar coward vermin filthy cretin
        dummkopf trottel depp abschaum vollidiot versager crétin abruti débile ordure imbécile minable
        idiota estúpido imbécil tonto basura escoria payaso
    """.split(),
    "profanity": """
        fuck fucking fucker shit shitty bullshit bitch bastard asshole ass crap damn dick prick piss whore slut
        scheiße scheisse arschloch wichser merde putain connard salope mierda puta cabrón gilipollas pendejo
    """.split(),
    "threats": """
        kill murder die stab shoot strangle choke punch hurt hate destroy
        töten umbringen hasse tuer crève déteste matar muere odio
    """.split(),
}
SECOND_PERSON = "you your yours yourself youre u ur dich dir dein deine euch tu toi vous votre tú usted eres".split()
CONTEXT_WINDOW_WORDS = 4

# The learned lexicon stores whole words plus their 6- and 4-byte prefixes, which generalize to unseen inflections.
TERM_PREFIX_BYTES = (40, 6, 4)
STRENGTHS = (1.0, 2.0, 3.0)

# Map leetspeak characters back to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_SEPARATORS = NON_ALPHANUMERIC_BYTES.translate(None, b"@$*")
_ABUSIVE_WORDS = list(itertools.chain(*LEXICONS.values()))
_NORMALIZED_ABUSIVE_WORDS = {
    re.sub(rb"(.)\1+", rb"\1", word.encode()) for word in _ABUSIVE_WORDS
}


@dataclass(frozen=True)
class LearnedLexicon:
    """Terms and their toxicity log-odds for each prefix length. Weights are indexed by ``[term, version]``."""

    terms: list[pa.Array]
    weights: list[np.ndarray]


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words and return the text offsets, the word ids and the vocabulary as bytes."""
    words = TokenizedTexts.of(texts, _SEPARATORS)
    return words.bounds, *dictionary_encode(words.values.cast(pa.large_binary()))


def extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    return [pc.binary_slice(vocabulary, 0, n_bytes) for n_bytes in TERM_PREFIX_BYTES]


def extract_dense_features(
    texts: pa.Array, lexicon: LearnedLexicon, versions: np.ndarray
) -> np.ndarray:
    """Return one feature row per text, using that text's lexicon version. Null or empty texts produce all zeros."""
    bounds, word_ids, vocabulary = tokenize(texts)
    text_ids = bounds_to_segment_ids(bounds)
    n_words = np.diff(bounds)
    columns = [np.log1p(n_words)]

    def add_count_features(positions: np.ndarray) -> None:
        counts = np.bincount(text_ids[positions], minlength=len(texts))
        columns.extend([counts / np.maximum(n_words, 1), np.log1p(counts)])

    def find_positions(vocabulary_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocabulary_mask[word_ids])

    category_masks = [_is_in(vocabulary, words) for words in LEXICONS.values()]
    is_obfuscated, is_obfuscated_abuse = _detect_obfuscation(vocabulary)
    abusive_positions = find_positions(
        np.any(category_masks, axis=0) | is_obfuscated_abuse
    )
    second_person_positions = find_positions(_is_in(vocabulary, SECOND_PERSON))
    for positions in (
        *map(find_positions, [*category_masks, is_obfuscated, is_obfuscated_abuse]),
        abusive_positions,
        second_person_positions,
    ):
        add_count_features(positions)
    window_starts = np.maximum(
        abusive_positions - CONTEXT_WINDOW_WORDS, bounds[text_ids[abusive_positions]]
    )
    window_ends = np.minimum(
        abusive_positions + CONTEXT_WINDOW_WORDS + 1,
        bounds[text_ids[abusive_positions] + 1],
    )
    add_count_features(
        abusive_positions[
            np.searchsorted(second_person_positions, window_ends)
            > np.searchsorted(second_person_positions, window_starts)
        ]
    )

    for vocabulary_terms, lexicon_terms, weights in zip(
        extract_terms(vocabulary), lexicon.terms, lexicon.weights
    ):
        word_to_term = (
            pc.index_in(vocabulary_terms, lexicon_terms).fill_null(-1).to_numpy()
        )
        positions = find_positions(word_to_term >= 0)
        matched_weights = weights[
            word_to_term[word_ids[positions]], versions[text_ids[positions]]
        ]
        columns.append(
            np.bincount(text_ids[positions], matched_weights, len(texts))
            / np.maximum(n_words, 1)
        )
        for threshold in STRENGTHS:
            add_count_features(positions[matched_weights >= threshold])
    return np.column_stack([*columns, *_extract_style_features(texts)])


def _is_in(vocabulary: pa.Array, words: list[str]) -> np.ndarray:
    return pc.is_in(
        vocabulary, pa.array([word.encode() for word in words], vocabulary.type)
    ).to_numpy(False)


def _detect_obfuscation(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for obfuscated words (leetspeak, asterisks or repeated letters) and for the abusive subset."""
    data, bounds = to_utf8_buffers(vocabulary)
    is_letter = data - np.uint8(ord("a")) < 26
    is_suspicious_byte = ~is_letter & (data < 128)
    byte_to_word = bounds_to_segment_ids(bounds)
    is_suspicious_byte[2:] |= (
        (data[2:] == data[1:-1])
        & (data[2:] == data[:-2])
        & (byte_to_word[2:] == byte_to_word[:-2])
    )
    is_obfuscated = np.zeros(len(vocabulary), bool)
    is_obfuscated[byte_to_word[is_suspicious_byte]] = True
    is_obfuscated &= np.bincount(byte_to_word, is_letter, len(vocabulary)) > 0
    candidate_ids = np.flatnonzero(is_obfuscated)
    normalized_words = (
        from_utf8_buffers(data.tobytes().translate(_LEETSPEAK_TABLE), bounds)
        .cast(pa.large_binary())
        .take(candidate_ids)
    )
    is_abusive = np.zeros(len(vocabulary), bool)
    is_abusive[candidate_ids] = [
        _is_abusive_word(word) for word in normalized_words.to_pylist()
    ]
    return is_obfuscated, is_abusive


def _is_abusive_word(word: bytes) -> bool:
    if b"*" in word[1:-1] and word[0] != ord("*") and len(word) <= 12:
        pattern = re.compile(word.replace(b"*", b"."))
        return any(
            pattern.fullmatch(abusive_word.encode()) for abusive_word in _ABUSIVE_WORDS
        )
    return re.sub(rb"(.)\1+", rb"\1", word.strip(b"*")) in _NORMALIZED_ABUSIVE_WORDS


def _extract_style_features(texts: pa.Array) -> list[np.ndarray]:
    """Return per-byte rates of uppercase letters, consecutive uppercase, ``!``, ``?`` and consecutive ``!``/``?``."""
    data, bounds = to_utf8_buffers(texts)

    def compute_rate(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, bounds)) / np.maximum(
            np.diff(bounds), 1
        )

    def find_consecutive(positions: np.ndarray) -> np.ndarray:
        consecutive = positions[1:][np.diff(positions) == 1]
        return consecutive[~np.isin(consecutive, bounds)]

    uppercase = np.flatnonzero(data - np.uint8(ord("A")) < 26)
    exclamations = np.flatnonzero(data == ord("!"))
    questions = np.flatnonzero(data == ord("?"))
    punctuation = np.union1d(exclamations, questions)
    return [
        compute_rate(positions)
        for positions in (
            uppercase,
            find_consecutive(uppercase),
            exclamations,
            questions,
            find_consecutive(punctuation),
        )
    ]
