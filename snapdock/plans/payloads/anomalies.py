"""Detect anomalies against each source table's baseline, to catch a bad snapshot before it overwrites a valid one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.sql import array_median, let
from snapdock.operators.payloads import column_summaries
from snapdock.operators.reads import good_reads
from snapdock.operators.responses import (
    READ_COLUMNS,
    SOURCE_TABLE,
    deduplicate_responses,
)
from snapdock.operators.rows import content_digests
from snapdock.operators.sequences import with_history
from snapdock.sources.tables import read_table

HISTORY_READS = 8
SKETCH_SIZE = 128
ALARM_SCORE = 4.0

# Variation allowed even for tables with a stable history, in log row count, null rate and change rate respectively.
_ROW_COUNT_TOLERANCE = 0.12
_NULL_RATE_TOLERANCE = 0.05
_CHANGE_RATE_TOLERANCE = 0.1

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _z_score(value: str, history: str, tolerance: float, n_rows: str = "n_rows") -> str:
    """Build SQL for the robust z-score of ``value`` against ``history``, allowing for noise in small tables."""
    sigma = f"{_MAD_TO_SIGMA}D * {array_median('transform(past, earlier -> abs(earlier - usual))')}"
    score = f"({value} - usual) / hypot({sigma}, hypot({tolerance}D, 0.5D / sqrt({n_rows} + 1)))"
    return let("past", history, let("usual", array_median("past"), score))


def _compute_features(reads: DataFrame) -> DataFrame:
    """Compute ``n_rows``, per-column null rates (``nulls``) and the row ``change_rate`` for each valid read.

    The change rate is estimated from bottom-k sketches of row hashes, against those of the previous two reads that
    have the same columns. The smaller distance is used, so recovering from one bad snapshot does not trigger an alert.
    """
    metrics = good_reads(
        reads, READ_COLUMNS, column_summaries(), content_digests(SKETCH_SIZE)
    ).selectExpr(
        *READ_COLUMNS,
        "n_rows",
        "transform(payload_columns, c -> struct(c.name AS name, try_divide(c.n_nulls, n_rows) AS share)) AS nulls",
        "xxhash64(sort_array(payload_columns.name)) AS layout",
        "content.sketch",
    )
    sample = f"slice(sort_array(array_union(sketch, h.sketch)), 1, {SKETCH_SIZE})"
    intersection_size = (
        "size(array_intersect(sample, array_intersect(sketch, h.sketch)))"
    )
    jaccard_distance = let("sample", sample, f"1 - {intersection_size} / size(sample)")
    comparable_reads = (
        "filter(history, h -> h.layout = layout AND h.n_rows > 0 AND n_rows > 0)"
    )
    return with_history(
        deduplicate_responses(metrics),
        SOURCE_TABLE,
        F.struct("n_rows", "layout", "sketch"),
        2,
    ).selectExpr(
        *READ_COLUMNS,
        "n_rows",
        "map_from_entries(nulls) AS nulls",
        f"array_min(transform({comparable_reads}, h -> {jaccard_distance})) AS change_rate",
    )


def score_snapshots(reads: DataFrame, threshold: float = ALARM_SCORE) -> DataFrame:
    """Score each valid read against its table's recent history. Later reads never affect the score.

    The row count, per-column null rates and change rate each get a robust z-score based on the historical median and
    median absolute deviation, so one bad snapshot does not skew the baseline. ``score`` is the maximum z-score.
    ``verdict`` is ``new``, ``normal`` or ``anomalous``, and ``reason`` names the metric that triggered the alert.
    """
    volume_score = _z_score(
        "log1p(n_rows)",
        "transform(sizes, n -> log1p(n))",
        _ROW_COUNT_TOLERANCE,
        "usual_rows",
    )
    change_score = _z_score(
        "change_rate", "history.change_rate", _CHANGE_RATE_TOLERANCE
    )
    # A column missing from a payload would load as nulls, so treat it as all null in current and historical reads.
    null_rate = "coalesce(try_element_at({0}nulls, name), if({0}n_rows > 0, 1D, null))"
    null_score = _z_score(
        null_rate.format(""),
        f"transform(history, h -> {null_rate.format('h.')})",
        _NULL_RATE_TOLERANCE,
    )
    column_names = "array_union(map_keys(nulls), coalesce(map_keys(try_element_at(history, -1).nulls), array()))"
    max_score = f"""array_max(concat(
        array(struct(abs({volume_score}) AS score, 'row count' AS reason),
              struct({change_score} AS score, 'change rate' AS reason)),
        transform({column_names}, name -> struct({null_score} AS score, concat('nulls in ', name) AS reason))))"""
    is_anomalous = f"worst.score > {threshold}"
    return (
        with_history(
            _compute_features(reads),
            SOURCE_TABLE,
            F.struct("n_rows", "nulls", "change_rate"),
            HISTORY_READS,
        )
        # An empty snapshot may be a lost response body, so exclude it from the baseline for non-empty snapshots.
        .withColumn("sizes", F.expr("filter(history.n_rows, n -> n > 0 OR n_rows = 0)"))
        .withColumn("usual_rows", F.expr(array_median("sizes")))
        .withColumn("worst", F.expr(max_score))
        .selectExpr(
            "fetch_id",
            *SOURCE_TABLE,
            "n_rows",
            "usual_rows",
            "change_rate",
            f"{array_median('history.change_rate')} AS usual_change_rate",
            "worst.score",
            f"if({is_anomalous}, worst.reason, null) AS reason",
            f"CASE WHEN usual_rows IS NULL THEN 'new' WHEN {is_anomalous} THEN 'anomalous' ELSE 'normal' END AS verdict",
        )
    )


def snapshot_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged snapshot against its source table's baseline row count, null rates and change rate."""
    return score_snapshots(read_table(spark, data_dir, "read_responses"))
