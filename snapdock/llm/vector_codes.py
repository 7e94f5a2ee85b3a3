"""Vector compression using product quantisation with exact integer arithmetic and one byte per subvector.

Each subspace has a codebook, trained on all vectors with Lloyd's algorithm. Distances from each subvector to a few
fixed pivots are materialized once and prune most codewords in every iteration (:mod:`snapdock.llm.laesa`). Vectors are
never shuffled: in each iteration, a task emits one table of partial sums the size of the codebooks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.llm.laesa import (
    NearestNeighbors,
    choose_pivots,
    find_nearest,
    pivot_distances,
)
from snapdock.llm.texts import to_utf8_buffers
from snapdock.operators.joins import salted_left_join
from snapdock.storage import materialize

MAX_ENTRIES = 256


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantisation settings.

    Each component ``x`` is quantised to ``floor(scale * x)``, and each vector is split into ``n_parts`` contiguous
    subvectors of equal length. Codebooks are initialised from the ``n_entries`` vectors with the smallest ids and
    refined for ``n_rounds`` iterations. ``n_pivots`` only affects how many distances are evaluated, never the result.
    """

    n_parts: int = 16
    n_entries: int = 64
    n_rounds: int = 2
    scale: int = 256
    n_pivots: int = 5

    def __post_init__(self) -> None:
        if (
            not 1 <= self.n_entries <= MAX_ENTRIES
            or min(self.n_parts, self.n_pivots) < 1
        ):
            raise ValueError(
                f"a quantizer needs a part, a pivot and from 1 to {MAX_ENTRIES} entries"
            )


class CompressedVectors(NamedTuple):
    """``codes`` has one row per vector. ``codebooks`` is an integer array indexed by subspace, codeword, component."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def restored(self, code: Column) -> Column:
        """Reconstruct a vector from its ``code``, using the midpoint of each component's quantisation interval."""
        centroids = (self.codebooks + 0.5) / self.scale

        def restore(codes: pa.Array) -> pa.Array:
            codeword_indices = to_utf8_buffers(codes)[0].reshape(
                len(codes), len(centroids)
            )
            return _to_list_array(
                centroids[np.arange(len(centroids)), codeword_indices]
            )

        return F.arrow_udf(restore, "array<double>")(code)


def compress_vectors(
    vectors: DataFrame, config: QuantizerConfig = QuantizerConfig()
) -> CompressedVectors:
    """Train codebooks on ``vectors`` (``vec_id``, ``embedding``) and replace each embedding with a ``code``.

    A code holds the index of each subvector's nearest codeword by squared distance, with ties going to the lower index.
    ``error`` is the sum of those distances, and ``n_evaluated`` is the number of distances computed in the final
    search. Each iteration sets a codeword to the floored mean of its subvectors; unused codewords are unchanged.

    Vectors that are null or contain a null or non-finite component are dropped. So are vectors whose dimension is not
    the most common multiple of ``n_parts`` (the smaller on a tie), and vectors large enough for the error to overflow
    64 bits, which by default means a norm above 1.4 million. With fewer than ``n_entries`` vectors the codebooks are
    smaller, and empty input returns no rows. Duplicate rows each count, a null ``vec_id`` sorts last, and other columns
    are passed through unless an output column has the same name.
    """
    quantized_df = _to_integer_vectors(vectors, config)
    seeds = (
        quantized_df.orderBy(F.col("vec_id").asc_nulls_last(), "point")
        .select("point")
        .limit(config.n_entries)
    )
    codebooks = _split_subvectors(
        seeds.toArrow()["point"].combine_chunks(), config.n_parts
    ).astype(np.int64)
    pivots = [
        choose_pivots(codebook, config.n_pivots)
        for codebook in codebooks
        if len(codebook)
    ]
    points_df = materialize(_with_pivot_distances(quantized_df, pivots))
    for _ in range(config.n_rounds if pivots else 0):
        codebooks = _refine_codebooks(points_df, codebooks, pivots)
    return CompressedVectors(
        materialize(_assign_codes(points_df, codebooks, pivots)),
        codebooks,
        config.scale,
    )


def apply_codebooks(
    vectors: DataFrame, codebooks: np.ndarray, scale: int = QuantizerConfig.scale
) -> CompressedVectors:
    """Encode ``vectors`` with pretrained codebooks, so the new codes are compatible with existing ones.

    Runs in a single pass with no shuffle or materialization. Rows are handled as in :func:`compress_vectors`, except
    that the codebooks determine the required dimension. Empty codebooks return no rows.
    """
    n_parts, _, subvector_dim = codebooks.shape
    config = QuantizerConfig(n_parts, scale=scale)
    pivots = [
        choose_pivots(codebook, config.n_pivots)
        for codebook in codebooks
        if len(codebook)
    ]
    points = _to_integer_vectors(vectors, config, n_parts * subvector_dim)
    return CompressedVectors(
        _assign_codes(_with_pivot_distances(points, pivots), codebooks, pivots),
        codebooks,
        scale,
    )


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the total ``error`` per label, or null on 64-bit overflow. Null labels form one group."""
    totals = materialize(
        codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    keyed_df = codes.select(
        F.struct("*").alias("row"), "vec_id", F.xxhash64("label").alias("hash")
    )
    joined_df = salted_left_join(
        keyed_df,
        totals.withColumn("hash", F.xxhash64("label")),
        "hash",
        spread_by="vec_id",
    )
    row = F.col("row").withField("label_error", F.col("label_error")).alias("row")
    return joined_df.filter("row.label <=> label").select(row).select("row.*")


def _to_integer_vectors(
    vectors: DataFrame, config: QuantizerConfig, dim: int | None = None
) -> DataFrame:
    """Quantise valid vectors of dimension ``dim`` (default: the most common) to an integer ``point`` column.

    All input columns except the embedding are packed into the ``others`` struct.
    """
    vectors = vectors.select(
        "vec_id", "embedding", F.struct(vectors.drop("embedding")["*"]).alias("others")
    )
    # No codeword's norm exceeds the largest vector norm, so the error is at most 2 (n_parts + 1) times its square.
    max_squared_norm = 2.0**61 / (config.n_parts + 1)
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({config.scale}D * x) + 1, 2))"
    valid_df = vectors.filter(
        f"{squared_norm} <= {max_squared_norm}D AND size(embedding) % {config.n_parts} = 0"
    )
    sized_df = valid_df.withColumn("length", F.size("embedding")).filter("length > 0")
    if dim is None and (
        most_common := sized_df.groupBy("length")
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    ):
        dim = most_common.length
    point = F.expr(f"transform(embedding, x -> int(floor({config.scale}D * x)))")
    return sized_df.filter(F.col("length") == F.lit(dim)).withColumn("point", point)


def _with_pivot_distances(df: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    def compute_distances(points: pa.Array) -> pa.Array:
        return _to_list_array(
            np.stack(
                list(
                    map(pivot_distances, _split_subvectors(points, len(pivots)), pivots)
                ),
                axis=1,
            )
        )

    return df.select(
        "others",
        "point",
        F.arrow_udf(compute_distances, "array<float>")("point").alias("to_pivots"),
    )


def _assign_codes(
    points_df: DataFrame, codebooks: np.ndarray, pivots: list[np.ndarray]
) -> DataFrame:
    encoded_df = points_df.select(
        "others", _encode_vectors(codebooks, pivots).alias("found")
    )
    row = F.col("others")
    for name in ("code", "error", "n_evaluated"):
        row = row.withField(name, F.col("found")[name])
    return encoded_df.select(row.alias("row")).select("row.*")


def _split_subvectors(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """Reshape equal-length lists into an array indexed by ``[subspace, row, component]``."""
    values = vectors.flatten().to_numpy()
    return values.reshape(
        len(vectors), n_parts, len(values) // (n_parts * len(vectors) or 1)
    ).swapaxes(0, 1)


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows[:1].size, rows.ravel()
    )


def _find_nearest_codewords(
    points: pa.Array,
    distances: pa.Array,
    codebooks: np.ndarray,
    pivots: list[np.ndarray],
) -> NearestNeighbors:
    """Find the nearest codeword for each subvector. Each result field is an array indexed by subspace and row."""
    nearest = map(
        find_nearest,
        _split_subvectors(points, len(pivots)),
        _split_subvectors(distances, len(pivots)),
        codebooks,
        pivots,
    )
    return NearestNeighbors(*map(np.stack, zip(*nearest)))


def _refine_codebooks(
    points_df: DataFrame, codebooks: np.ndarray, pivots: list[np.ndarray]
) -> np.ndarray:
    """Run one Lloyd iteration. Each codeword's accumulator holds its component sums, then its subvector count."""
    n_parts, n_entries, subvector_dim = codebooks.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, subvector_dim + 1), np.int64)
        for batch in batches:
            indices = (
                np.arange(n_parts)[:, None],
                _find_nearest_codewords(*batch.columns, codebooks, pivots).entries,
            )
            np.add.at(
                sums,
                indices,
                np.insert(
                    _split_subvectors(batch["point"], n_parts), subvector_dim, 1, axis=2
                ),
            )
        nonzero_cells = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_cells, "total": sums.ravel()[nonzero_cells]}
        )

    partial_sums = points_df.select("point", "to_pivots").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((n_parts, n_entries, subvector_dim + 1), np.int64)
    sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    counts = sums[..., subvector_dim:]
    return np.where(
        counts > 0, sums[..., :subvector_dim] // np.maximum(counts, 1), codebooks
    )


def _encode_vectors(codebooks: np.ndarray, pivots: list[np.ndarray]) -> Column:
    def encode(points: pa.Array, distances: pa.Array) -> pa.Array:
        nearest = _find_nearest_codewords(points, distances, codebooks, pivots)
        code_bytes = pa.py_buffer(nearest.entries.T.astype(np.uint8).tobytes())
        codes = pa.Array.from_buffers(
            pa.binary(len(codebooks)), len(points), [None, code_bytes]
        ).cast(pa.binary())
        metrics = {
            "error": nearest.errors.sum(axis=0),
            "n_evaluated": nearest.n_evaluated.sum(axis=0),
        }
        return pa.record_batch({"code": codes, **metrics}).to_struct_array()

    encode_udf = F.arrow_udf(
        encode, "struct<code: binary, error: long, n_evaluated: long>"
    ).asNondeterministic()
    return encode_udf("point", "to_pivots")
