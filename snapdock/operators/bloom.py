"""A Bloom filter for sets of integer ids too large to broadcast, built and probed with column expressions.

All bits for an id fall in one 64-bit word, so building is a ``bit_or`` per word and a probe is one lookup (Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The words are materialized as a table of
pages whose size is fixed up front.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.storage import materialize

# The false positive rate is about 1 in 250 at 16 bits per id, and 1 in 6 at 4 bits per id.
BITS_PER_ID = 16
MIN_BITS_PER_ID = 4
MAX_FILTER_BYTES = 256 << 20

_PAGE_WORDS = 256


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``n_words`` words stored in ``pages``. Each id sets ``n_hashes`` bits in one word."""

    pages: DataFrame
    n_words: int
    n_hashes: int

    @classmethod
    def of(cls, ids: DataFrame, id_column: str, n_ids: int) -> BloomFilter | None:
        """Build a filter sized for ``n_ids``, or return None if the size cap would cause too many false positives."""
        page_bytes = 8 * _PAGE_WORDS
        n_words = _PAGE_WORDS * min(
            n_ids * BITS_PER_ID // (8 * page_bytes) + 1, MAX_FILTER_BYTES // page_bytes
        )
        bits_per_id = min(BITS_PER_ID, 64 * n_words / max(n_ids, 1))
        if bits_per_id < MIN_BITS_PER_ID:
            return None
        n_hashes = round(1.6 * math.sqrt(bits_per_id))
        word_index, mask = _place(F.col(id_column), n_words, n_hashes)
        zero_words = ids.sparkSession.range(n_words).selectExpr(
            "id AS word", "0L AS bits"
        )
        words = (
            zero_words.union(ids.select(word_index, mask))
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        sorted_words = F.expr(
            "sort_array(collect_list(struct(word, bits))).bits AS _words"
        )
        pages = words.groupBy(F.expr(f"word DIV {_PAGE_WORDS} AS _page")).agg(
            sorted_words
        )
        return cls(materialize(pages), n_words, n_hashes)

    def passing(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose id matches the filter, including false positives, without a shuffle."""
        return self._probe(df, id_column, "left_semi")

    def stopped(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose id is definitely not in the filter: the complement of :meth:`passing`."""
        return self._probe(df, id_column, "left_anti")

    def blanked(self, df: DataFrame, id_column: str, payload_column: str) -> DataFrame:
        """Return all rows, with ``payload_column`` set to null in those the filter rejects (see :meth:`stopped`)."""
        masked = F.when(F.col("_page").isNotNull(), F.col(payload_column))
        return (
            self._probe(df, id_column, "left")
            .withColumn(payload_column, masked)
            .drop("_page", "_words")
        )

    def _probe(self, df: DataFrame, id_column: str, how: str) -> DataFrame:
        word_index, mask = _place(F.col(id_column), self.n_words, self.n_hashes)
        is_set = (
            F.get("_words", (word_index % _PAGE_WORDS).cast("int")).bitwiseAND(mask)
            == mask
        )
        return df.join(
            F.broadcast(self.pages),
            (F.floor(word_index / _PAGE_WORDS) == F.col("_page")) & is_set,
            how,
        )


def _place(id_column: Column, n_words: int, n_hashes: int) -> tuple[Column, Column]:
    """Return the word index and bitmask for an id. ``shiftleft`` uses only the low six bits of the shift amount."""
    id_value = id_column.cast("bigint")
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, F.hash(F.lit(seed), id_value))
        for seed in range(n_hashes)
    )
    return F.pmod(F.xxhash64(id_value), n_words), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
