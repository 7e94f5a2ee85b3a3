"""Operators that process each key's responses in order, without putting all of a key's responses in one task.

Each works in two passes to avoid skew. The first partitions by key and clock hour. The second merges results across
hours and needs only the few rows at each hour boundary, so its largest partition is bounded by the number of hours
rather than by request volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdock.functions.time import MICROS_PER_HOUR, utc_hour
from snapdock.operators.responses import request_order


def _with_hour(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_hour", utc_hour("requested_at"))


def with_history(
    responses: DataFrame,
    keys: Sequence[str],
    value: Column,
    depth: int,
    id_column: str = "fetch_id",
) -> DataFrame:
    """Add ``history``: ``value`` for up to ``depth`` preceding responses, oldest first. ``value`` must not be null."""
    order = ["requested_at", id_column]
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(*order)
    hourly = _with_hour(responses).withColumns(
        {
            "history": F.collect_list(value).over(hour_window.rowsBetween(-depth, -1)),
            "_closes": F.lead("_hour", depth).over(hour_window).isNull(),
        }
    )
    # The first rows of an hour have a partial history. The missing values are all in rows at an hour's start or end.
    is_partial = F.size("history") < depth
    merge_window = Window.partitionBy(
        *keys, F.when(~(is_partial | F.col("_closes")), F.col("_hour"))
    ).orderBy(*order)
    merged = F.collect_list(value).over(merge_window.rowsBetween(-depth, -1))
    return hourly.withColumn(
        "history", F.when(is_partial, merged).otherwise(F.col("history"))
    ).drop("_hour", "_closes")


def with_previous(
    responses: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    id_column: str = "fetch_id",
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding response, or null for a key's first response."""
    history_df = with_history(responses, keys, F.struct(*columns), 1, id_column)
    return history_df.withColumn("previous", F.get("history", 0)).drop("history")


def with_position(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each response's 1-based ``position`` within its key, and ``next_requested_at`` (null for the last)."""
    hourly = _with_hour(responses)
    key_window = Window.partitionBy(*keys).orderBy("_hour")
    hour_stats = hourly.groupBy(*keys, "_hour").agg(
        F.count("*").alias("_before"), F.min("requested_at").alias("_next")
    )
    offsets = hour_stats.withColumns(
        {
            "_before": F.sum("_before").over(key_window) - F.col("_before"),
            "_next": F.lead("_next").over(key_window),
        }
    )
    hour_window = Window.partitionBy(*keys, "_hour").orderBy("requested_at", "fetch_id")
    position_columns = {
        "position": F.col("_before") + F.row_number().over(hour_window),
        "next_requested_at": F.coalesce(
            F.lead("requested_at").over(hour_window), "_next"
        ),
    }
    return (
        hourly.join(offsets, [*keys, "_hour"])
        .withColumns(position_columns)
        .drop("_hour", "_before", "_next")
    )


def count_open_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's periods (``start`` to ``stop``) with at least one open interval, and the count ``n_open``.

    Intervals are half-open, in microseconds, with ``start`` < ``stop``. They are split at hour boundaries, so every
    hour begins and ends with a count of zero and no cross-hour merge is needed.
    """
    first_hour = f"start - pmod(start, {MICROS_PER_HOUR})"
    hourly = intervals.withColumn(
        "_hour", F.expr(f"explode(sequence({first_hour}, stop - 1, {MICROS_PER_HOUR}))")
    )
    events = f"stack(2, greatest(start, _hour), 1, least(stop, _hour + {MICROS_PER_HOUR}), -1) AS (start, _step)"
    deltas = (
        hourly.selectExpr(*keys, "_hour", events)
        .groupBy(*keys, "_hour", "start")
        .agg(F.sum("_step").alias("_step"))
    )
    hour_window = Window.partitionBy(*keys, "_hour").orderBy("start")
    period_columns = [
        F.lead("start").over(hour_window).alias("stop"),
        F.sum("_step").over(hour_window).alias("n_open"),
    ]
    return deltas.select(*keys, "start", *period_columns).filter("n_open > 0")


def find_failure_streaks(
    responses: DataFrame, keys: Sequence[str], succeeded: Column
) -> DataFrame:
    """Return one row per streak of consecutive failures: ``n_failed`` and three ``(requested_at, fetch_id)`` structs.

    ``first_failure`` starts the streak. ``last_success`` precedes it and ``next_success`` follows it, or are null.
    """
    order = request_order()
    by_hour = Window.partitionBy(*keys, "_hour")
    # Within an hour, a segment is a success plus the failures that follow it, or the hour's leading failures.
    segments = (
        _with_hour(responses)
        .withColumn(
            "last_success",
            F.max(F.when(succeeded, order)).over(
                by_hour.orderBy("requested_at", "fetch_id")
            ),
        )
        .groupBy(*keys, "_hour", "last_success")
        .agg(
            F.min(F.when(~succeeded, order)).alias("first_failure"),
            F.count_if(~succeeded).alias("n_failed"),
        )
    )
    window = by_hour.orderBy("last_success")
    # Segments with a success on both sides are final and stay partitioned by hour. The rest share a partition per key.
    is_interior = (
        F.lag("last_success").over(window).isNotNull()
        & F.lead("last_success").over(window).isNotNull()
    )
    segments = segments.withColumns(
        {
            "next_success": F.lead("last_success").over(window),
            "_lane": F.when(is_interior, F.col("_hour")),
        }
    )
    merge_window = Window.partitionBy(*keys, "_lane")
    next_success = F.lead("last_success").over(merge_window.orderBy("last_success"))
    streaks = (
        segments.withColumn(
            "last_success",
            F.max("last_success").over(merge_window.orderBy("_hour", "last_success")),
        )
        .groupBy(*keys, "_lane", "last_success")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.min("next_success").alias("next_success"),
            F.sum("n_failed").alias("n_failed"),
        )
        .withColumn("next_success", F.coalesce("next_success", next_success))
    )
    return streaks.filter("n_failed > 0").drop("_lane")


def count_outcomes(
    responses: DataFrame,
    keys: Sequence[str],
    succeeded: Column,
    id_column: str = "fetch_id",
    **max_columns: Column,
) -> DataFrame:
    """Return per-key ``n_succeeded``, ``n_failed``, ``n_failed_since`` the last success and ``max_columns`` maxima."""
    order = request_order(id_column)
    hourly = (
        _with_hour(responses)
        .withColumn(
            "_last",
            F.max(F.when(succeeded, order)).over(Window.partitionBy(*keys, "_hour")),
        )
        .groupBy(*keys, "_hour")
        .agg(
            F.count_if(succeeded).alias("n_succeeded"),
            F.count_if(~succeeded).alias("n_failed"),
            F.count_if(F.col("_last").isNull() | (order > F.col("_last"))).alias(
                "_tail"
            ),
            *(F.max(value).alias(name) for name, value in max_columns.items()),
        )
    )
    last_success_hour = F.max(F.expr("if(n_succeeded > 0, _hour, null)")).over(
        Window.partitionBy(*keys)
    )
    return (
        hourly.withColumn("_since", last_success_hour)
        .groupBy(*keys)
        .agg(
            F.sum("n_succeeded").alias("n_succeeded"),
            F.sum("n_failed").alias("n_failed"),
            F.expr("sum(if(_hour < _since, 0, _tail))").alias("n_failed_since"),
            *(F.max(name).alias(name) for name in max_columns),
        )
    )
