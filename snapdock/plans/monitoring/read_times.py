"""Predict the duration of each source table's next full read, to schedule runs and anticipate timeouts.

The model is additive in log duration: a per-table baseline plus an hour-of-day effect. Tables with few reads are
smoothed toward their connection's mean, and connections with few tables toward the global mean, so the model also
handles unseen tables and connections.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdock.functions.time import utc_hour_of_day
from snapdock.operators.joins import salted_left_join
from snapdock.operators.responses import SOURCE_TABLE, answered
from snapdock.sources.tables import read_table
from snapdock.storage import materialize

TRAINING_END = datetime(2025, 2, 17, tzinfo=timezone.utc)

# Prior weights for smoothing, as pseudo-counts of reads (hour and table priors) or tables (connection prior).
_HOUR_PRIOR = 10.0
_TABLE_PRIOR = 0.5
_CONNECTION_PRIOR = 0.5


def _source_id_column() -> Column:
    return F.xxhash64(*SOURCE_TABLE).alias("source_id")


class ReadTimeModel(NamedTuple):
    overall: float
    hour_effects: list[float]
    tables: DataFrame

    @classmethod
    def fit(cls, reads: DataFrame) -> ReadTimeModel:
        """Fit the model on reads with ``requested_at`` and ``elapsed_ms``, pre-aggregating by table and hour."""
        table_hour_stats = materialize(
            reads.groupBy(
                "connection_id",
                _source_id_column(),
                utc_hour_of_day("requested_at").alias("hour"),
            ).agg(F.count("*").alias("n"), F.sum(F.log1p("elapsed_ms")).alias("total"))
        )
        # Each window partition has at most 24 rows. An hour's effect is its reads' deviation from their table means.
        table_window = Window.partitionBy("source_id")
        hour_stats = (
            table_hour_stats.withColumn(
                "mean",
                F.sum("total").over(table_window) / F.sum("n").over(table_window),
            )
            .groupBy("hour")
            .agg(
                *map(
                    F.expr,
                    [
                        "sum(n) AS n",
                        "sum(total) AS total",
                        "sum(total - n * mean) AS excess",
                    ],
                )
            )
            .collect()
        )
        global_mean = sum(row.total for row in hour_stats) / max(
            sum(row.n for row in hour_stats), 1
        )
        effects = {row.hour: row.excess / (row.n + _HOUR_PRIOR) for row in hour_stats}
        hour_effects = [effects.get(hour, 0.0) for hour in range(24)]
        table_stats = table_hour_stats.groupBy("connection_id", "source_id").agg(
            F.sum("n").alias("n_reads"),
            F.sum(
                F.col("total") - F.col("n") * F.lit(hour_effects)[F.col("hour")]
            ).alias("table_total"),
        )
        return cls(global_mean, hour_effects, table_stats)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``predicted_ms``, using only each request's connection, table and timestamp."""
        smoothed_sum = (
            F.sum(F.col("table_total") / F.col("n_reads"))
            + _CONNECTION_PRIOR * self.overall
        )
        connection_mean = (smoothed_sum / (F.count("*") + _CONNECTION_PRIOR)).alias(
            "level"
        )
        connections = self.tables.groupBy("connection_id").agg(connection_mean)
        enriched = salted_left_join(
            requests.select("*", _source_id_column()),
            connections,
            "connection_id",
            spread_by="fetch_id",
        )
        enriched = salted_left_join(
            enriched,
            self.tables.drop("connection_id"),
            "source_id",
            spread_by="fetch_id",
        )
        enriched = enriched.fillna(
            {"level": self.overall, "n_reads": 0, "table_total": 0.0}
        )
        baseline = F.expr(
            f"(table_total + {_TABLE_PRIOR} * level) / (n_reads + {_TABLE_PRIOR})"
        )
        predicted = F.greatest(
            F.expm1(
                baseline + F.lit(self.hour_effects)[utc_hour_of_day("requested_at")]
            ),
            F.lit(0.0),
        )
        return enriched.select(*requests.columns, predicted.alias("predicted_ms"))


def read_time_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on answered reads before ``training_end`` and return predicted and actual durations for later reads."""
    reads = (
        read_table(spark, data_dir, "read_responses")
        .filter(answered())
        .filter("elapsed_ms >= 0")
    )
    reads = reads.select("fetch_id", *SOURCE_TABLE, "elapsed_ms", "requested_at")
    is_training = F.col("requested_at") < F.lit(training_end)
    model = ReadTimeModel.fit(reads.filter(is_training).distinct())
    return model.predict(reads.filter(~is_training).distinct()).drop("requested_at")
