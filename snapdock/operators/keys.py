"""Exact discovery of a table's minimal unique column combinations, without grouping by every combination.

If two distinct rows match on a set of columns (an agree set), no subset of those columns can be a key. One pass samples
agree sets from similar rows without shuffling the table. The remaining minimal candidates are then validated against
the full table, and any that fail are extended and validated in turn (Papenbrock and Naumann, "A Hybrid Approach for
Efficient Unique Column Combination Discovery", 2017). Column sets are represented as arbitrary-width bitmasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.functions.sql import quoted
from snapdock.sources.render import to_canonical_text

# Sampling only reduces validation work, so it is safe to collect just the largest agree sets.
MAX_AGREE_SETS = 10_000


def find_minimal_keys(
    df: DataFrame, columns: Sequence[str], within: str
) -> list[list[str]]:
    """Return the minimal subsets of ``columns`` that uniquely identify the distinct rows of each ``within`` group."""
    n_columns = len(columns)
    df = df.select(quoted(within), *map(quoted, columns)).toDF(
        "scope", *(f"c{i}" for i in range(n_columns))
    )
    candidates = _refine_candidates(
        {1 << i for i in range(n_columns)}, _sample_agree_sets(df), n_columns
    )
    confirmed: set[int] = set()
    while unchecked := candidates - confirmed:
        candidates = _refine_candidates(
            candidates, _find_non_unique_candidates(df, unchecked), n_columns
        )
        confirmed |= unchecked & candidates
    return sorted(
        [name for i, name in enumerate(columns) if key >> i & 1] for key in candidates
    )


def _refine_candidates(
    candidates: set[int], agree_sets: Iterable[int], n_columns: int
) -> set[int]:
    """Replace each candidate contained in an agree set with its minimal supersets that are not."""
    for agree_set in sorted(agree_sets, key=int.bit_count, reverse=True):
        non_unique = {key for key in candidates if key & agree_set == key}
        remaining = candidates - non_unique
        extended = {
            key | 1 << i
            for key in non_unique
            for i in range(n_columns)
            if not agree_set >> i & 1
        }
        candidates = remaining | {
            key
            for key in extended
            if not any(key & other == other for other in remaining)
        }
    return candidates


def _sample_agree_sets(df: DataFrame) -> list[int]:
    """Sample agree sets by sorting each batch once per column and comparing adjacent rows."""
    n_columns = len(df.columns) - 1

    def compare_adjacent_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        agree_sets = set()
        for batch in batches:
            encoded = (
                pc.dictionary_encode(to_canonical_text(column), null_encoding="encode")
                for column in batch.columns
            )
            scope, *codes = (column.indices.to_numpy() for column in encoded)
            for sort_index in range(n_columns):
                order = np.lexsort(
                    [*codes[sort_index + 1 :], *codes[: sort_index + 1], scope]
                )
                matches = np.diff(np.column_stack(codes)[order], axis=0) == 0
                partial_matches = matches[
                    (np.diff(scope[order]) == 0) & ~matches.all(axis=1)
                ]
                masks = np.packbits(partial_matches, axis=1, bitorder="little")
                agree_sets.update(np.unique(masks.view(f"V{masks.shape[1]}")).tolist())
        sizes = pa.array(
            [int.from_bytes(mask).bit_count() for mask in agree_sets], pa.int64()
        )
        yield pa.record_batch(
            {"mask": pa.array(list(agree_sets), pa.binary()), "size": sizes}
        )

    agree_sets_df = df.mapInArrow(
        compare_adjacent_rows, "mask binary, size bigint"
    ).distinct()
    return [
        int.from_bytes(row.mask, "little")
        for row in agree_sets_df.orderBy(F.desc("size")).take(MAX_AGREE_SETS)
    ]


def _find_non_unique_candidates(df: DataFrame, candidates: set[int]) -> list[int]:
    """Group the full table by each candidate key and return the candidates on which distinct rows collide."""
    names = df.columns[1:]
    sorted_keys = sorted(candidates)
    column_masks = F.lit(
        [[bool(key >> i & 1) for i in range(len(names))] for key in sorted_keys]
    )
    masked_columns = [
        f"if(members[{i}], {name}, null) AS {name}" for i, name in enumerate(names)
    ]
    grouped_df = (
        df.select(
            "*",
            F.struct(*names).alias("content"),
            F.posexplode(column_masks).alias("candidate", "members"),
        )
        .selectExpr("candidate", "scope", *masked_columns, "content")
        .groupBy("candidate", "scope", *names)
        .agg(F.expr("min(content) != max(content) AS differ"))
    )
    return [
        sorted_keys[row.candidate]
        for row in grouped_df.filter("differ").select("candidate").distinct().collect()
    ]
