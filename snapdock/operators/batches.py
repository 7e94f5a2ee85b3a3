"""Apply Python functions to the Arrow batches of a DataFrame with arbitrary column names."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from snapdock.session import limit_batch_bytes

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to ``_0``, ``_1`` and so on.

    Unlike source column names, Spark's are case-insensitive and treat dots as field access.
    """
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` over batches of bounded size. On its own it fails on a name such as ``Rate.Value``."""
    limit_batch_bytes(df.sparkSession)
    names = df.columns
    if all(name.isidentifier() for name in names) and len(
        {name.lower() for name in names}
    ) == len(names):
        return df.mapInArrow(func, schema)
    return rename_by_position(df).mapInArrow(
        lambda batches: func(b.rename_columns(names) for b in batches), schema
    )
