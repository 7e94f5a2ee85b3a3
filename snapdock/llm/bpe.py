"""BPE encoding and decoding of full texts, matching the output of the ``tokenizers`` library.

``tokenizer_file`` may also be a rank file, in which case the output matches ``tiktoken``.

Merging is implemented in :mod:`snapdock.llm.merge_tree` and decoding in this module. Only normalisation and
pre-tokenization are delegated to the tokenizer's own components, since they depend on the library's Unicode tables.
No shuffle is needed, and each task processes one bounded shard of texts at a time.

All functions treat null as an empty text or list, process each row independently and in full, return an empty
DataFrame for empty input, and overwrite existing columns that share a name with an output column.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapdock.llm.merge_tree import MergeTable, merge_words
from snapdock.llm.texts import (
    dictionary_encode,
    lengths_to_bounds,
    from_utf8_buffers,
    make_text_udf,
    to_utf8_buffers,
)
from snapdock.llm.tokens import find_token_boundaries
from snapdock.llm.vocabularies import bytes_to_unicode, read_tokenizer_json

# Limits for the per-worker token id cache: number of text segments, and characters per segment.
CACHED_STRETCHES = 500_000
_MAX_CACHED_LENGTH = 32

_UNKNOWN_ID = -1
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "byte_fallback")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_PROBE_TEXT = "It's  a probe,\n\n with 1,234.5 words... Größe\t(é).  世界 ,end.\nLast "


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without adding tokens, truncating or padding."""
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_file)
    encode_udf = make_text_udf(lambda texts: get_codec().encode(texts), "array<int>")
    return docs.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(F.col("text").cast("string")))
    )


def decode_ids(
    encoded: DataFrame, tokenizer_file: str, skip_special_tokens: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column. Null and unknown ids are skipped."""
    get_codec = _broadcast_codec(encoded.sparkSession, tokenizer_file)

    def decode(token_ids: pa.Array) -> pa.Array:
        return get_codec().decode(token_ids, skip_special_tokens)

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode, "string").asNondeterministic()("token_ids")
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in a single pass, to show how each text will appear to a model."""
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, get_codec().decode(token_ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_text_udf(
        encode_and_decode, "struct<token_ids: array<int>, decoded: string>"
    )
    result = docs.withColumn(
        "token_ids", round_trip_udf(F.make_valid_utf8(F.col("text").cast("string")))
    )
    return result.withColumns(
        {name: F.col("token_ids")[name] for name in ("token_ids", "decoded")}
    )


class BpeCodec:
    """Encodes and decodes Arrow arrays using a tokenizer definition.

    Texts are split into segments at guaranteed token boundaries, and each distinct segment is encoded once. Splitting
    is disabled if it changes how a probe text is pre-tokenized. Out-of-vocabulary characters map to the unknown token,
    or are dropped if the tokenizer has none.
    """

    def __init__(self, definition: str):
        config = _validate_tokenizer_config(json.loads(definition))
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        model = config["model"]
        self._is_byte_level = config["decoder"] is not None
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._inner_ids, self._final_ids = (
            _build_char_id_table(vocabulary, suffix) for suffix in ("", word_suffix)
        )
        self._whole_words = vocabulary if model.get("ignore_merges") else {}
        self._unknown_id = (
            vocabulary[model["unk_token"]] if model.get("unk_token") else None
        )
        self._fuses_unknown = model.get("fuse_unk")

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._spellings = _spellings(vocabulary | self._added, self._is_byte_level)
        self._special_ids = [
            token["id"] for token in config["added_tokens"] if token["special"]
        ]

        self._known: dict[str, bytes] = {}
        self._may_cut, probe = True, _PROBE_TEXT + " ".join(self._added)
        segments = self._stretches(pa.array([probe]))[0].to_pylist()
        self._may_cut = [
            word for segment in segments for word in self._words(segment)
        ] == list(self._words(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, bounds = self._stretches(texts)
        indices, distinct = dictionary_encode(segments)
        distinct = distinct.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, distinct))
        cache_misses = [
            segment for segment, ids in zip(distinct, encodings) if ids is None
        ]
        new_encodings = dict(zip(cache_misses, self._merged(cache_misses)))
        encodings = [
            new_encodings[segment] if ids is None else ids
            for segment, ids in zip(distinct, encodings)
        ]
        # Frequent segments tend to appear early, so nothing is evicted once the cache is full.
        cacheable = (
            item for item in new_encodings.items() if len(item[0]) <= _MAX_CACHED_LENGTH
        )
        self._known.update(islice(cacheable, CACHED_STRETCHES - len(self._known)))
        id_bytes, segment_bounds = to_utf8_buffers(
            pa.array(encodings, pa.large_binary()).take(indices)
        )
        return pa.ListArray.from_arrays(
            (segment_bounds[bounds] // 4).astype(np.int32), id_bytes.view(np.int32)
        )

    def decode(
        self, token_ids: pa.Array, skip_special_tokens: bool = False
    ) -> pa.Array:
        """Decode ids to text, joining tokens with spaces if no decoder is defined. Invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(_UNKNOWN_ID).to_numpy()
        is_skipped = (ids < 0) | (ids >= len(self._spellings))
        if skip_special_tokens:
            is_skipped |= np.isin(ids, self._special_ids)
        pieces = self._spellings.take(pa.array(ids, mask=is_skipped))
        bounds = lengths_to_bounds(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        if pieces.null_count:
            bounds = lengths_to_bounds(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[bounds]
            pieces = pieces.drop_null()
        tokens = pa.ListArray.from_arrays(bounds.astype(np.int32), pieces)
        joined = pc.binary_join(tokens, b"" if self._is_byte_level else b" ")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of segments, and return it with each text's offsets into that array."""
        data, text_bounds = to_utf8_buffers(texts)
        is_boundary = (
            find_token_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        return from_utf8_buffers(data, segment_bounds), np.searchsorted(
            segment_bounds, text_bounds
        )

    def _words(self, segment: str) -> Iterator[str | int]:
        """Normalise and pre-tokenize a segment, yielding words as strings and added tokens as ids."""
        for position, part in enumerate(self._added_pattern.split(segment)):
            if position % 2:
                yield self._added[part]
            elif part := (
                self._normalizer.normalize_str(part) if self._normalizer else part
            ):
                yield from (
                    (word for word, _ in self._splitter.pre_tokenize_str(part))
                    if self._splitter
                    else [part]
                )

    def _merged(self, segments: list[str]) -> list[bytes]:
        """Apply BPE merges and return each segment's token ids as packed 32-bit integers."""
        pretokenized = [list(self._words(segment)) for segment in segments]
        words = [word for segment_words in pretokenized for word in segment_words]
        if self._whole_words:
            words = list(map(self._whole_words.get, words, words))
        resolved_ids = {
            position: word
            for position, word in enumerate(words)
            if isinstance(word, int)
        }
        for position in resolved_ids:
            words[position] = " "
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        bounds = lengths_to_bounds(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_ids.take(code_points, mode="clip")
        last_positions = bounds[1:] - 1
        symbols[last_positions] = self._final_ids.take(
            code_points[last_positions], mode="clip"
        )
        symbols[last_positions[list(resolved_ids)]] = list(resolved_ids.values())
        if self._unknown_id is not None:
            self._mark_unknown(symbols, bounds)
        is_known = symbols != _UNKNOWN_ID
        ids, bounds = merge_words(
            symbols[is_known], lengths_to_bounds(is_known)[bounds], self._merges
        )
        offsets = (
            4
            * bounds[
                lengths_to_bounds(
                    np.fromiter(map(len, pretokenized), np.int64, len(pretokenized))
                )
            ]
        ).tolist()
        data = ids.astype(np.int32).tobytes()
        return [data[start:stop] for start, stop in zip(offsets, offsets[1:])]

    def _mark_unknown(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        """Map unknown characters to the unknown token. With ``fuse_unk``, map only the first of each run in a word."""
        needs_unk_token = symbols == _UNKNOWN_ID
        if self._fuses_unknown:
            follows_unknown = np.roll(needs_unk_token, 1)
            follows_unknown[bounds[:-1]] = False
            needs_unk_token &= ~follows_unknown
        symbols[needs_unk_token] = self._unknown_id


def _validate_tokenizer_config(config: dict) -> dict:
    """Return ``config``, or raise ValueError for unsupported features that would silently produce wrong output."""
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in config["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"this tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
    return config


def _build_char_id_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``. The last entry covers all higher code points."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, _UNKNOWN_ID)
    table[list(char_ids)] = list(char_ids.values())
    return table


def _spellings(vocabulary: dict[str, int], is_byte_level: bool) -> pa.Array:
    """Build a lookup table from token id to decoded bytes, with null for unused ids."""
    char_to_byte = {character: byte for byte, character in bytes_to_unicode().items()}
    token_bytes = [None] * (max(vocabulary.values(), default=0) + 1)
    for token, token_id in vocabulary.items():
        is_byte_encoded = is_byte_level and char_to_byte.keys() >= set(token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(token_bytes, pa.binary())


def _broadcast_codec(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], BpeCodec]:
    """Return a getter that builds the codec once per worker from a broadcast. Only the driver needs the file."""
    definition = read_tokenizer_json(tokenizer_file)
    _validate_tokenizer_config(json.loads(definition))
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_codec() -> BpeCodec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = BpeCodec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec
