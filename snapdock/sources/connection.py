"""Connection options and service protocol constants."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdock.functions import sql

# Service protocol: timeouts in seconds, response media types, the HTTP status returned for a rejected token,
# and the maximum length of an error body to report.
CONNECT_TIMEOUT = 30.0
READ_TIMEOUT = 600.0
DOCUMENT_MEDIA_TYPE = "application/json"
PAYLOAD_MEDIA_TYPE = "application/vnd.apache.arrow.stream"
REFUSED_STATUS = 404
ERROR_DETAIL_LENGTH = 500

# Strings parsed as false in boolean options. Any other string is true.
FALSE_VALUES = ("false", "0", "no", "off", "")

# HTTP statuses for transient failures: request timeout, too many requests, and server errors.
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
RETRY_BACKOFF = 1.0
MAX_RETRY_DELAY = 120.0
MAX_REQUESTS_PER_HOST = 2

DEFAULT_API_PATH = "/api"
REFUSED_HINT = "check that the token is valid and that the URL and api_path are right; a refused token shows as 404"
REDACTED_TOKEN = "[token]"


class SourceError(RuntimeError):
    """The source was unreachable, rejected a request, or returned an unusable response."""


class SchemaChanged(SourceError):
    """The source schema has changed since the DataFrame or stream was created."""


def flag(value: Any, default: bool) -> bool:
    """Parse a boolean option, usually given as a string. Return ``default`` if the value is None."""
    if isinstance(value, str):
        value = value.strip(sql.WHITESPACE).lower() not in FALSE_VALUES
    return default if value is None else bool(value)


@dataclass(frozen=True)
class Connection:
    """Settings for one table group: a service for ``http(s)://`` URLs, or a snapshot folder for any other scheme."""

    base_url: str
    token: str = field(default="", repr=False)
    verify_ssl: bool = True
    api_path: str = DEFAULT_API_PATH
    connect_timeout: float = CONNECT_TIMEOUT
    read_timeout: float = READ_TIMEOUT
    max_attempts: int = 1
    retry_backoff: float = RETRY_BACKOFF
    require_end_marker: bool = True

    @classmethod
    def from_options(cls, options: Mapping[str, Any] | None) -> Connection:
        """Parse and validate options without making any requests. Unknown options are ignored."""
        options = {
            name: value for name, value in (options or {}).items() if value is not None
        }
        connection = cls(
            base_url=options.get("base_url", "").rstrip("/"),
            token=options.get("token", ""),
            verify_ssl=flag(options.get("verify_ssl"), default=True),
            api_path=options.get("api_path", DEFAULT_API_PATH),
            connect_timeout=float(options.get("connect_timeout", CONNECT_TIMEOUT)),
            read_timeout=float(options.get("read_timeout", READ_TIMEOUT)),
            max_attempts=max(1, int(options.get("max_attempts", 1))),
            retry_backoff=float(options.get("retry_backoff", RETRY_BACKOFF)),
            require_end_marker=flag(options.get("require_end_marker"), default=True),
        )
        required = ["base_url"] if connection.is_folder else ["base_url", "token"]
        if missing := [name for name in required if not options.get(name)]:
            raise ValueError(
                f"the connection needs a value for {' and '.join(missing)}"
            )
        return connection

    @property
    def is_folder(self) -> bool:
        scheme, separator, _ = self.base_url.lower().partition(":/")
        return bool(separator) and scheme not in ("http", "https")

    def hide_token(self, text: str) -> str:
        return text.replace(self.token, REDACTED_TOKEN) if self.token else text


def has_required_options() -> Column:
    """Return a predicate for connection rows with a non-empty ``base_url`` and ``token``."""
    return F.expr("coalesce(base_url != '' AND token != '', false)")


def trimmed_base_url() -> Column:
    return F.rtrim("base_url", F.lit("/"))


def host_name() -> Column:
    """Extract the ASCII-lowercased host from ``base_url``, without the port. Null if there is no host."""
    return F.nullif(
        F.expr(sql.ascii_lower("regexp_extract(base_url, '://([^/:]*)', 1)")), F.lit("")
    )


def verifies_tls() -> Column:
    """Parse the ``verify_ssl`` column as a boolean, defaulting to true."""
    normalized = sql.ascii_lower(sql.trim_whitespace("verify_ssl"))
    return F.expr(f"coalesce({normalized} NOT IN ({sql.literals(FALSE_VALUES)}), true)")
