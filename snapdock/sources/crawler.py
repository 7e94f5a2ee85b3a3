"""Fetch table groups for many connections in parallel, distributing requests across the cluster.

Live reads are not repeatable, so every raw response, including failures, is persisted before processing. The stored
responses use the response log schema and are processed by the same jobs. Large bodies are streamed to files in the
warehouse and logged by location, so tables can be of any size.

Each task makes one request at a time, and each host's tables are hashed into a fixed number of slots, each handled by
a single task. This limits concurrent requests per host without locking across executors.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from typing import Any

import pyarrow as pa
import requests
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snapdock.operators.fetches import ResponseLog
from snapdock.operators.payloads import BODY_LOCATION
from snapdock.operators.responses import parse_listings
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources.connection import (
    MAX_REQUESTS_PER_HOST,
    Connection,
    SourceError,
    has_required_options,
    host_name,
)
from snapdock.sources.ipc import END_MARKER
from snapdock.sources.transport import HttpTransport, SessionFactory
from snapdock.storage import Folder, open_file, generate_unique_name

_RESPONSE_SCHEMA = pa.schema(
    [
        ("endpoint", pa.string()),
        ("fetch_id", pa.int64()),
        ("run_id", pa.int64()),
        ("connection_id", pa.int64()),
        ("table_name", pa.string()),
        ("requested_at", pa.timestamp("us", "UTC")),
        ("elapsed_ms", pa.int32()),
        ("n_attempts", pa.int32()),
        ("http_status", pa.int32()),
        ("body", pa.binary()),
        (BODY_LOCATION, pa.string()),
    ]
)
_MAX_PENDING_BYTES = 32 << 20

# Size limit for buffering a body in memory. Larger bodies spill to a file, except error bodies, which are truncated.
INLINE_BODY_BYTES = 16 << 20


def _read_response(
    response: requests.Response, spill_folder: Folder, name: str, suffix: bytes
) -> dict[str, Any]:
    """Return the HTTP status and the body or its file location. Append ``suffix`` to non-empty successful bodies."""
    buffer = bytearray()
    chunks = response.iter_content(min(1 << 20, INLINE_BODY_BYTES))
    for chunk in chunks:
        buffer += chunk
        if len(buffer) > INLINE_BODY_BYTES:
            break
    result = {"http_status": response.status_code}
    if response.status_code >= 400 or not buffer:
        return result | {"body": bytes(buffer)}
    if len(buffer) <= INLINE_BODY_BYTES:
        return result | {"body": bytes(buffer + suffix)}
    with spill_folder.make().create(name) as file:
        for chunk in itertools.chain([buffer], chunks, [suffix]):
            file.write(chunk)
    return result | {BODY_LOCATION: (spill_folder / name).location}


def _is_truncated_stream(result: dict[str, Any]) -> bool:
    """Return whether the body starts as an Arrow stream but lacks the end-of-stream marker."""
    with (
        open_file(result[BODY_LOCATION])
        if BODY_LOCATION in result
        else pa.BufferReader(result["body"])
    ) as body:
        tail = body.read_at(len(END_MARKER), max(body.size() - len(END_MARKER), 0))
        return body.read_at(4, 0) == END_MARKER[:4] and tail != END_MARKER


def _request_endpoint(
    transport: HttpTransport, endpoint: str, table: str | None, spill_folder: Folder
) -> dict[str, Any]:
    """Request an endpoint and return its status and body, or a null status and the error if there is no response.

    A service that fails mid-stream has already sent its status and may still close the response cleanly. Truncated
    payloads are therefore retried like connection errors. The final attempt's payload is kept as received.
    """
    # Append the end-of-stream marker if the service is not required to send it. A duplicate marker is harmless.
    suffix = (
        END_MARKER
        if endpoint == "read" and not transport.connection.require_end_marker
        else b""
    )
    # Each retry overwrites the previous attempt's file.
    name = f"{generate_unique_name()}.body"

    def handle_response(response: requests.Response) -> dict[str, Any]:
        result = _read_response(response, spill_folder, name, suffix)
        if (
            transport.n_attempts < transport.connection.max_attempts
            and response.ok
            and _is_truncated_stream(result)
        ):
            raise requests.ConnectionError("the payload breaks off")
        return result

    try:
        with transport.request(endpoint, table, handle_response) as result:
            if result["http_status"] >= 400:
                result["body"] = transport.connection.hide_token(
                    result["body"].decode(errors="replace")
                ).encode()
            return result
    except SourceError as error:
        return {"http_status": None, "body": str(error).encode()}


def _responses(
    target: dict[str, Any],
    endpoints: list[str],
    spill_folder: Folder,
    new_session: SessionFactory | None,
) -> Iterator[dict]:
    """Request ``endpoints`` in order and yield a record for each, stopping after the first failure."""
    connection = Connection.from_options(target)
    identifiers = {
        name: target.get(name)
        for name in ("fetch_id", "run_id", "connection_id", "table_name")
    }
    with closing(HttpTransport(connection, new_session)) as transport:
        for endpoint in endpoints:
            start_ns = time.time_ns()
            result = _request_endpoint(
                transport, endpoint, target["table_name"], spill_folder
            )
            timing = dict(
                requested_at=start_ns // 1000,
                elapsed_ms=(time.time_ns() - start_ns) // 10**6,
            )
            yield dict(
                identifiers,
                endpoint=endpoint,
                n_attempts=transport.n_attempts,
                **result,
                **timing,
            )
            if result["http_status"] is None or result["http_status"] >= 400:
                return


def _fetch_responses(
    targets_df: DataFrame,
    endpoints: list[str],
    spill_folder: Folder,
    new_session: SessionFactory | None,
) -> DataFrame:
    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for target in (row for batch in batches for row in batch.to_pylist()):
            for response in _responses(target, endpoints, spill_folder, new_session):
                pending.append(response)
                pending_bytes += len(response.get("body", b""))
            if pending_bytes >= _MAX_PENDING_BYTES:
                yield pa.RecordBatch.from_pylist(pending, _RESPONSE_SCHEMA)
                pending, pending_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, _RESPONSE_SCHEMA)

    # Generate IDs in the same task that writes the responses, so task retries cannot create duplicates.
    with_ids_df = targets_df.withColumn("fetch_id", F.monotonically_increasing_id())
    return with_ids_df.mapInArrow(fetch_partition, from_arrow_schema(_RESPONSE_SCHEMA))


def crawl(
    connections: DataFrame,
    warehouse: Warehouse,
    parallelism: int | None = None,
    new_session: SessionFactory | None = None,
    max_per_host: int = MAX_REQUESTS_PER_HOST,
    options: Mapping[str, Any] | None = None,
) -> ResponseLog:
    """List tables for each connection that has the required options, then fetch their schemas, metadata and rows.

    ``connections`` has a ``connection_id`` and one column per connection option; ``options`` apply to all connections.
    Concurrent requests are limited to ``parallelism`` overall and ``max_per_host`` per host, provided that speculative
    execution is disabled. For retried requests, only the last attempt is logged, along with ``n_attempts``.

    A crawl produces one run per connection. Use :meth:`ResponseLog.append_to` to add it to an existing log.
    """
    if max_per_host < 1:
        raise ValueError("a host must be allowed at least one request")
    host_slot = F.pmod(F.xxhash64("connection_id", "table_name"), max_per_host)
    parallelism = (
        parallelism or connections.sparkSession.sparkContext.defaultParallelism
    )
    option_columns = {name: F.lit(value) for name, value in (options or {}).items()}
    connections = connections.withColumns(option_columns).where(has_required_options())
    spill_folder = warehouse.folder / "crawled_bodies" / generate_unique_name()

    def fetch_and_store(
        name: str, targets_df: DataFrame, endpoints: list[str]
    ) -> DataFrame:
        responses_df = _fetch_responses(
            targets_df.repartition(parallelism, host_name(), host_slot),
            endpoints,
            spill_folder,
            new_session,
        )
        return warehouse.table(name).replace(responses_df).read()

    def select_documents(responses_df: DataFrame, endpoint: str) -> DataFrame:
        return responses_df.where(F.col("endpoint") == endpoint).withColumn(
            "body", F.col("body").cast("string")
        )

    listing_targets_df = connections.withColumn(
        "table_name", F.lit(None).cast("string")
    )
    listings_df = select_documents(
        fetch_and_store("crawled_listings", listing_targets_df, ["tables"]), "tables"
    )
    listings_df = listings_df.withColumn("run_id", F.col("fetch_id")).drop(
        "fetch_id", "table_name"
    )
    groups_df = (
        parse_listings(listings_df)
        .select("connection_id", "run_id", "names")
        .join(connections, "connection_id")
    )
    tables_df = groups_df.withColumn("table_name", F.explode("names")).drop("names")
    fetched_df = fetch_and_store(
        "crawled_tables", tables_df, ["schema", "metadata", "read"]
    )
    reads_df = fetched_df.where("endpoint = 'read'")
    return ResponseLog(
        listings_df,
        select_documents(fetched_df, "schema"),
        select_documents(fetched_df, "metadata"),
        reads_df,
    )
