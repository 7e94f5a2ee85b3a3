"""Parquet folders bucketed and sorted by a key, so that joins and merges on that key do not shuffle their rows.

Spark only tracks bucketing in its catalog, so each folder is registered on demand as an external table.
Multiple folders are read as partitions of a single table, whose scan preserves their shared bucketing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdock.functions.sql import literal, quoted

VERSION = "_version"


class Buckets(NamedTuple):
    keys: Sequence[str]
    n_buckets: int

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so that it is the only side shuffled in a join on the keys.

        This adds no shuffle after an aggregation by the keys if the bucket count equals the shuffle partition count.
        """
        return df.repartition(self.n_buckets, *map(quoted, self.keys))

    def clause(self) -> str:
        keys = ", ".join(map(quoted, self.keys))
        return f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.n_buckets} BUCKETS"

    def write(self, df: DataFrame, location: str, name: str) -> None:
        # Unlike a repartition, a rebalance lets several tasks write a bucket that is skewed by a hot or null key.
        rebalanced = df.hint(
            "rebalance", self.n_buckets, *(F.col(quoted(key)) for key in self.keys)
        )
        writer = (
            rebalanced.write.format("parquet")
            .bucketBy(self.n_buckets, *self.keys)
            .sortBy(*self.keys)
        )
        writer.option("path", location).saveAsTable(name)

    def scan(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        locations: Mapping[int, str],
    ) -> DataFrame:
        """Read the folders in a single bucketed scan, with ``_version`` set to each folder's key in ``locations``."""
        layout = f"PARTITIONED BY ({VERSION}) {self.clause()} LOCATION {literal(locations[min(locations)])}"
        columns = f"{schema.toNullable().toDDL()}, {VERSION} bigint"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {layout}"
        )
        partitions = (
            f"PARTITION ({VERSION} = {n}) LOCATION {literal(location)}"
            for n, location in locations.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
        return spark.table(name).filter(F.col(VERSION).isin(*locations))
