"""Task-level text utilities: size-bounded sharding and array-based tokenization without per-word Python objects."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHARD_BYTES = 1 << 21

WHITESPACE_BYTES = string.whitespace.encode()
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        if len(texts)
        else np.zeros(1, int)
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffers(
    data: np.ndarray | bytes, bounds: np.ndarray
) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets. This is the zero-copy inverse of ``to_utf8_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the segments delimited by ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def batch_segments(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group consecutive segments into batches of at most ``max_size`` elements. A larger segment gets its own batch."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def shards(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[slice]:
    """Return row slices of ``texts`` sized to limit a task's working memory. Individual texts are never split."""
    return batch_segments(to_utf8_buffers(texts)[1], shard_bytes)


def make_text_udf(
    shard_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    shard_bytes: int = SHARD_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``shard_fn`` to each shard of texts. Other columns stay in the JVM."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shard_fn(texts[rows]) for rows in shards(texts, shard_bytes)]
        )

    # Mark as nondeterministic, or Spark evaluates the UDF once for a filter on its result and again for the projection.
    udf = F.arrow_udf(process_batch, return_type).asNondeterministic()
    return lambda texts: udf(texts.cast("string"))


def dictionary_encode(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the vocabulary index of each word, along with the vocabulary."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class TokenizedTexts:
    """A shard of texts tokenized into words, with A-Z lowercased.

    Text ``i`` contains the words ``values[bounds[i]:bounds[i + 1]]``. ``starts`` and ``ends`` are byte offsets into
    the buffer that ``to_utf8_buffers`` returns for the shard.
    """

    values: pa.LargeStringArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> TokenizedTexts:
        """Split ``texts`` on ``separators``, which must be ASCII characters and include the space."""
        data, text_bounds = to_utf8_buffers(texts)
        translation_table = (
            bytes(range(256))
            .lower()
            .translate(bytes.maketrans(separators, b" " * len(separators)))
        )
        normalized = data.tobytes().translate(translation_table)
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = in_word[1:] & in_word[:-1]
        is_mid_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~is_mid_word[:-1])
        ends = np.flatnonzero(in_word & ~is_mid_word[1:]) + 1
        values = from_utf8_buffers(
            normalized.translate(None, b" "), lengths_to_bounds(ends - starts)
        )
        return cls(values, np.searchsorted(starts, text_bounds), starts, ends)
