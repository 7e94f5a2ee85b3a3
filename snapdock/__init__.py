"""Snapshot ingestion on Spark: discover table groups, then scan, validate and land their Arrow payloads."""

import sys

from pyspark import cloudpickle

from snapdock.operators.declarations import (
    apply_schema,
    check_not_null,
    check_primary_key,
)
from snapdock.operators.decode import decode_arrow
from snapdock.plans.ingestion.source import IngestionError, ingest_source, land_snapshot
from snapdock.session import build_session
from snapdock.sinks.evolving import EvolvingTargets
from snapdock.sinks.folder import GroupPublisher
from snapdock.sinks.generations import Generations
from snapdock.sinks.merged import MergedTargets
from snapdock.sinks.targets import Targets
from snapdock.sinks.warehouse import Table, Warehouse
from snapdock.sources.connection import SchemaChanged, SourceError
from snapdock.sources.crawler import crawl
from snapdock.sources.datasource import (
    catalog_columns,
    catalog_generations,
    catalog_metadata,
    catalog_tables,
    delete_feed,
    register,
    snapshot_scan,
    snapshot_stream,
    table_schema,
)
from snapdock.sources.projection import query_group
from snapdock.sources.ranges import range_scan
from snapdock.streaming.source import follow_source, refresh_from_source
from snapdock.version import __version__

__all__ = [
    "EvolvingTargets",
    "Generations",
    "GroupPublisher",
    "IngestionError",
    "MergedTargets",
    "SchemaChanged",
    "SourceError",
    "Table",
    "Targets",
    "Warehouse",
    "__version__",
    "apply_schema",
    "build_session",
    "catalog_columns",
    "catalog_generations",
    "catalog_metadata",
    "catalog_tables",
    "check_not_null",
    "check_primary_key",
    "crawl",
    "decode_arrow",
    "delete_feed",
    "follow_source",
    "ingest_source",
    "land_snapshot",
    "query_group",
    "range_scan",
    "refresh_from_source",
    "register",
    "snapshot_scan",
    "snapshot_stream",
    "table_schema",
]

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
