"""Fast tokenization of full texts using a word cache. Token ids match the ``tokenizers`` library exactly."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from snapdock.llm.texts import (
    dictionary_encode,
    lengths_to_bounds,
    from_utf8_buffers,
    to_utf8_buffers,
)

TOKEN_DTYPE = np.dtype("<u4")
CACHED_WORDS = 600_000

_WORDS_PER_CALL = 256
_MAX_CACHED_LENGTH = 40
_BYTE_LEVEL_SPACE = "Ġ"
_PROBE_TEXT = "It's  a probe,\n\n with 1,234.5 words... Größe\t(é).  世界 ,end. "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Tokenize texts and append ``end_id`` to each. Null text is treated as empty and produces only ``end_id``.

    Texts are split at the tokenizer's pre-tokenization boundaries, and each distinct word is encoded once and
    cached. If splitting changes the token ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        # Depending on the vocabulary, the word boundary marker is on either the last or the first token of a word.
        self._end_mark = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_marked[list(vocabulary.values())] = [
            (
                token.endswith(self._end_mark)
                if self._end_mark
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
            for token in vocabulary
        ]
        self._known: dict[str, bytes] = {}
        self._by_word = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == [
            *expected_ids,
            end_id,
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, text_bounds = to_utf8_buffers(texts)
        is_boundary = (
            find_token_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        word_ids, words = dictionary_encode(from_utf8_buffers(data, split_offsets))
        encoded_words = pa.array(
            self._ids_of(words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        id_bytes, word_bounds = to_utf8_buffers(encoded_words.take(word_ids))
        bounds = (
            word_bounds[np.searchsorted(split_offsets, text_bounds)]
            // TOKEN_DTYPE.itemsize
        )
        return np.insert(
            id_bytes.view(TOKEN_DTYPE), bounds[1:], self._end_id
        ), bounds + np.arange(len(bounds))

    def _ids_of(self, words: list[str]) -> list[bytes]:
        encoded_words = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(encoded_words) if ids is None]
        cache_misses = [words[index] for index in miss_indices]
        new_entries = {}
        alpha_words = [
            word for word in cache_misses if word[0] == " " and word[1:].isalpha()
        ]
        for batch in itertools.batched(alpha_words, _WORDS_PER_CALL):
            new_entries.update(zip(batch, self._encode_plain(batch)))
        for batch in itertools.batched(
            [word for word in cache_misses if word not in new_entries], _WORDS_PER_CALL
        ):
            new_entries.update(zip(batch, self._encode_each(batch)))
        for index, word in zip(miss_indices, cache_misses):
            encoded_words[index] = new_entries[word]
        self._remember(new_entries)
        return encoded_words

    def _remember(self, new_entries: dict[str, bytes]) -> None:
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(
            min(len(self._known), len(self._known) + len(new_entries) - CACHED_WORDS)
        ):
            self._known.popitem()
        self._known.update(new_entries)
        for word in [word for word in new_entries if len(word) > _MAX_CACHED_LENGTH]:
            del self._known[word]

    def _encode_plain(self, words: Sequence[str]) -> list[bytes]:
        """Encode space-prefixed alphabetic words as one string for speed, then split on word boundary markers."""
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                ["".join(words)], add_special_tokens=False
            )[0].ids,
            TOKEN_DTYPE,
        )
        marker_indices = np.flatnonzero(self._is_marked[ids])
        if len(marker_indices) != len(words):
            return self._encode_each(words)
        return _split_token_bytes(
            ids,
            (
                np.append(0, marker_indices + 1)
                if self._end_mark
                else np.append(marker_indices, len(ids))
            ),
        )

    def _encode_each(self, words: Sequence[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )
        return _split_token_bytes(
            np.array(encoding.ids, TOKEN_DTYPE), lengths_to_bounds(token_counts)
        )


def _split_token_bytes(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    data = ids.tobytes()
    byte_offsets = (bounds * TOKEN_DTYPE.itemsize).tolist()
    return [data[start:stop] for start, stop in itertools.pairwise(byte_offsets)]


def find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries: a space or newline after non-whitespace, or a comma or period
    after an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    is_boundary[1:-1] |= ((current == ord(",")) | (current == ord("."))) & after_letter
    # Avoid splitting after non-ASCII whitespace, which always starts with one of these UTF-8 lead bytes.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    return is_boundary


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return an encoder getter for tasks. Only the driver needs the file.

    The encoder is cached in the broadcast value, so each worker builds it once and reuses its word cache across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], end_id
            )
        return broadcast_state.value["encoder"]

    return get_encoder
