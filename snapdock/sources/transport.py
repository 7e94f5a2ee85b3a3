"""Transports that read the documents and payloads of a table group from a remote service or a snapshot folder.

A service exposes ``GET <base_url><api_path>/tables`` and ``.../tables/<name>/schema``, ``/metadata`` and ``/read``.
A folder stores each snapshot as a numbered generation containing the same documents plus Arrow stream files::

    tables.json
    tables/<name>/<generation>/schema.json
    tables/<name>/<generation>/metadata.json
    tables/<name>/<generation>/part-*.arrows
    tables/<name>/<generation>/_SUCCESS

The success marker atomically commits a generation's documents and rows. A generation without its own documents falls
back to those in ``tables/<name>``. A clustered generation stores each part's min/max values for the clustering column
in ``bounds.parquet``.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from email.utils import mktime_tz, parsedate_tz
from fnmatch import fnmatchcase
from typing import Any, BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import requests
import urllib3

from snapdock.functions.names import UNREQUESTABLE_NAMES
from snapdock.sources.connection import (
    DOCUMENT_MEDIA_TYPE,
    ERROR_DETAIL_LENGTH,
    MAX_RETRY_DELAY,
    RETRYABLE_STATUSES,
    PAYLOAD_MEDIA_TYPE,
    REFUSED_HINT,
    REFUSED_STATUS,
    Connection,
    SourceError,
)
from snapdock.storage import Folder
from snapdock.version import __version__

SUCCESS_MARKER = "_SUCCESS"
PART_PATTERN = "part-*.arrows"
PART_BOUNDS_FILE = "bounds.parquet"

SessionFactory = Callable[[], requests.Session]

_TRANSIENT_ERRORS = (
    requests.ConnectionError,
    requests.Timeout,
    requests.exceptions.ChunkedEncodingError,
)


def encode_path_segment(table: str) -> str:
    """Percent-encode a table name as a single URL or file path segment."""
    if table in UNREQUESTABLE_NAMES:
        raise SourceError(f"a table called {table!r} cannot be requested")
    return quote(table, safe="")


def retry_pause(attempt: int, backoff: float, retry_after: str | None = None) -> float:
    """Return the retry delay in seconds: exponential backoff with jitter, honoring Retry-After up to the maximum delay."""
    header_value = (retry_after or "").strip()
    retry_at = parsedate_tz(retry_after)
    min_delay = (
        mktime_tz(retry_at) - time.time()
        if retry_at
        else float(header_value) if header_value.isdecimal() else 0.0
    )
    return min(
        MAX_RETRY_DELAY,
        max(min_delay, backoff * 2 ** min(attempt - 1, 30) * random.uniform(0.5, 1)),
    )


class HttpTransport:
    """Reads a table group over HTTP. Reads are live: each returns a new single-part snapshot."""

    def __init__(
        self, connection: Connection, new_session: SessionFactory | None = None
    ):
        self.connection, self.n_attempts = connection, 0
        self._session = (new_session or requests.Session)()

    def close(self) -> None:
        self._session.close()

    @contextmanager
    def request(
        self,
        endpoint: str,
        table: str | None,
        handle_response: Callable[[requests.Response], Any],
    ) -> Iterator[Any]:
        """Send a streaming request and yield the result of ``handle_response``.

        Transient failures are retried, up to ``max_attempts`` requests in total, as long as ``handle_response`` has not
        returned. Network failures, including those while reading the body, raise SourceError.
        """
        connection = self.connection
        route = (
            ["tables"]
            if table is None
            else ["tables", encode_path_segment(table), endpoint]
        )
        url = "/".join(
            filter(None, [connection.base_url, connection.api_path.strip("/"), *route])
        )
        headers = {
            "Accept": PAYLOAD_MEDIA_TYPE if endpoint == "read" else DOCUMENT_MEDIA_TYPE,
            "User-Agent": f"snapdock/{__version__}",
        }
        # Pass these per request so that a .netrc file or a CA bundle environment variable cannot override them.
        request_kwargs = dict(
            headers=headers,
            auth=self._authorize,
            verify=connection.verify_ssl,
            stream=True,
        )
        timeout = (connection.connect_timeout, connection.read_timeout)
        try:
            with ExitStack() as stack:
                yield self._retried(
                    lambda: self._session.get(url, timeout=timeout, **request_kwargs),
                    handle_response,
                    stack,
                )
        except (
            requests.RequestException,
            urllib3.exceptions.HTTPError,
            UnicodeError,
        ) as error:
            raise SourceError(
                connection.hide_token(f"no complete response from {url}: {error}")
            ) from None

    def document(
        self, endpoint: str, table: str | None = None, generation: int | None = None
    ) -> bytes:
        with self.request(
            endpoint, table, lambda response: self._answered(response).content
        ) as body:
            return body

    def history(self, table: str) -> Iterator[tuple[int, datetime]]:
        raise SourceError("a service keeps no earlier snapshots")

    def generation(self, table: str) -> int:
        """Return the current time in epoch microseconds as the generation, since a service is not versioned."""
        return time.time_ns() // 1000

    def parts(self, table: str, generation: int) -> dict[str, int]:
        return {"read": 0}

    @contextmanager
    def open(self, table: str, generation: int, part: str) -> Iterator[BinaryIO]:
        with self.request(
            "read", table, lambda response: self._answered(response).raw
        ) as body:
            body.decode_content = True
            yield body

    def _retried(
        self,
        send: Callable[[], requests.Response],
        handle_response: Callable,
        stack: ExitStack,
    ) -> Any:
        for attempt in range(1, self.connection.max_attempts + 1):
            self.n_attempts, is_last, retry_after = (
                attempt,
                attempt == self.connection.max_attempts,
                None,
            )
            try:
                response = stack.enter_context(send())
                if is_last or response.status_code not in RETRYABLE_STATUSES:
                    return handle_response(response)
                retry_after = response.headers.get("Retry-After")
            except _TRANSIENT_ERRORS as error:
                if is_last or isinstance(error, requests.exceptions.SSLError):
                    raise
            stack.close()
            time.sleep(retry_pause(attempt, self.connection.retry_backoff, retry_after))

    def _authorize(self, request: requests.PreparedRequest) -> requests.PreparedRequest:
        token = self.connection.token
        if not (token.isascii() and token.isprintable()):
            raise SourceError("the token holds characters that a header cannot carry")
        request.headers["Authorization"] = f"Bearer {token}"
        return request

    def _answered(self, response: requests.Response) -> requests.Response:
        status = response.status_code
        redact = self.connection.hide_token
        if status < 400:
            return response
        detail = (
            REFUSED_HINT
            if status == REFUSED_STATUS
            else redact(response.text)[:ERROR_DETAIL_LENGTH]
        )
        raise SourceError(f"HTTP {status} from {redact(response.url)}: {detail}")


class FolderTransport:
    """Reads a table group from a folder. Snapshots have multiple parts and are visible only once committed."""

    def __init__(self, connection: Connection):
        self._root = Folder.at(unquote(connection.base_url))

    def close(self) -> None:
        """No-op: there are no resources to release."""

    def document(
        self, endpoint: str, table: str | None = None, generation: int | None = None
    ) -> bytes:
        """Read the table listing, or a table's document from the given generation (the latest by default)."""
        name, folder = f"{endpoint}.json", self._root
        if table is not None:
            folder = table_folder(self._root, table)
            generation = (
                next(self._newest_first(table), None)
                if generation is None
                else generation
            )
            if generation is not None and (
                generation_folder := self._finished(table, generation)
            ).has(name):
                folder = generation_folder
        try:
            return folder.read_bytes(name)
        except OSError as error:
            raise SourceError(
                f"cannot read {name} in {folder.location}: {error}"
            ) from None

    def generation(self, table: str) -> int:
        for generation in self._newest_first(table):
            return generation
        raise SourceError(
            f"table {table!r} has no finished snapshot in {table_folder(self._root, table).location}"
        )

    def history(self, table: str) -> Iterator[tuple[int, datetime]]:
        """Yield committed generations, newest first, with the publish time from the marker's contents or its mtime."""
        for generation in self._newest_first(table):
            folder = table_folder(self._root, table) / str(generation)
            if published_at := json.loads(
                folder.read_bytes(SUCCESS_MARKER) or "{}"
            ).get("published_at"):
                yield generation, datetime.fromisoformat(published_at)
            else:
                yield generation, folder.files.get_file_info(
                    (folder / SUCCESS_MARKER).path
                ).mtime

    def parts(self, table: str, generation: int) -> dict[str, int]:
        """Return part file sizes by name. If the marker has a manifest, orphan files from failed tasks are excluded."""
        folder = self._finished(table, generation)
        sizes = {
            name: size
            for name, size in folder.sizes().items()
            if fnmatchcase(name, PART_PATTERN)
        }
        marker = folder.read_bytes(SUCCESS_MARKER)
        expected_sizes = json.loads(marker)["parts"] if marker else sizes
        for name, size in expected_sizes.items():
            if sizes.get(name) != size:
                raise SourceError(
                    f"part {name} of table {table!r} is missing, cut off or changed"
                )
        return expected_sizes

    def part_bounds(self, table: str, generation: int, column: str) -> str | None:
        folder = self._finished(table, generation)
        is_clustered = (
            json.loads(folder.read_bytes(SUCCESS_MARKER) or "{}").get("clustered_by")
            == column
        )
        return (folder / PART_BOUNDS_FILE).location if is_clustered else None

    def open(self, table: str, generation: int, part: str) -> pa.NativeFile:
        return (table_folder(self._root, table) / str(generation)).open(part)

    def _finished(self, table: str, generation: int) -> Folder:
        folder = table_folder(self._root, table) / str(generation)
        if not folder.has(SUCCESS_MARKER):
            raise SourceError(
                f"table {table!r} has no finished generation {generation}"
            )
        return folder

    def _newest_first(self, table: str) -> Iterator[int]:
        folder = table_folder(self._root, table)
        return (
            n
            for n in sorted(generations(folder), reverse=True)
            if (folder / str(n)).has(SUCCESS_MARKER)
        )


def table_folder(root: Folder, table: str) -> Folder:
    return root / "tables" / encode_path_segment(table)


def generations(folder: Folder) -> list[int]:
    return [int(name) for name in folder.sizes() if name.isascii() and name.isdigit()]


def open_transport(
    connection: Connection, new_session: SessionFactory | None = None
) -> HttpTransport | FolderTransport:
    return (
        FolderTransport(connection)
        if connection.is_folder
        else HttpTransport(connection, new_session)
    )
