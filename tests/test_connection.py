"""Tests for connection options, requests and error handling. These run without Spark, against a stub service.

The tokens and malformed responses are synthetic test data.
"""

import gzip
import traceback

import pyarrow as pa
import pytest

from snapdock.functions.types import resolve_columns
from snapdock.sources.connection import Connection, SourceError
from snapdock.sources.group import TableGroup
from tests.helpers import to_arrow_stream
from tests.stub_service import BASE_URL, OPTIONS, TOKEN

PAIR_COLUMNS = [("a", "long"), ("b", "long")]


def read(service, payload, columns=PAIR_COLUMNS, status=200, headers=None, **options):
    service.serve("tables/t/read", payload, status, headers)
    batches = TableGroup(OPTIONS | options, service.session).batches(
        "t", 0, "read", resolve_columns(columns)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(
    "options, missing",
    [
        (None, "base_url and token"),
        ({"token": TOKEN}, "base_url"),
        ({"base_url": "", "token": TOKEN}, "base_url"),
        ({"base_url": BASE_URL}, "token"),
        ({"base_url": BASE_URL, "token": ""}, "token"),
    ],
)
def test_service_requires_url_and_token(options, missing):
    with pytest.raises(ValueError, match=f"for {missing}$"):
        Connection.from_options(options)


def test_folder_requires_no_token_and_ignores_unknown_options():
    connection = Connection.from_options(
        {"base_url": "file:///data/group//", "colour": "red"}
    )
    assert connection.base_url == "file:///data/group"


@pytest.mark.parametrize("value", [True, None, 1, "true", "Yes", "n", "f", "anything"])
def test_tls_is_verified_unless_disabled(value):
    assert Connection.from_options(OPTIONS | {"verify_ssl": value}).verify_ssl is True


@pytest.mark.parametrize(
    "value", [False, 0, "false", " FALSE\t", "0", "no", "Off", "", " "]
)
def test_tls_verification_can_be_disabled(value):
    assert Connection.from_options(OPTIONS | {"verify_ssl": value}).verify_ssl is False


def test_requests_use_configured_token_tls_verification_and_timeouts(
    service, monkeypatch
):
    monkeypatch.setenv("REQUESTS_CA_BUNDLE", __file__)
    service.serve_listing("t")
    TableGroup({"base_url": f"{BASE_URL}///", "token": TOKEN}, service.session).tables()
    read(service, b"", verify_ssl="no", connect_timeout="2", read_timeout="5")
    list_req, read_req = service.requests()
    assert list_req["url"] == f"{BASE_URL}/api/tables"
    assert list_req["Authorization"] == read_req["Authorization"] == f"Bearer {TOKEN}"
    assert (list_req["Accept"], list_req["timeout"], list_req["verify"]) == (
        "application/json",
        [30, 600],
        True,
    )
    assert read_req["Accept"] == "application/vnd.apache.arrow.stream"
    assert (read_req["timeout"], read_req["verify"]) == ([2, 5], False)


@pytest.mark.parametrize(
    "api_path, route", [("/api/v2/", "/api/v2/tables"), ("", "/tables")]
)
def test_api_path_is_configurable(service, api_path, route):
    with pytest.raises(SourceError):
        TableGroup(OPTIONS | {"api_path": api_path}, service.session).tables()
    assert service.requests()[0]["url"] == BASE_URL + route


def test_connected_group_reuses_session(service):
    service.serve_listing("t")
    sessions = []
    with TableGroup(
        OPTIONS, lambda: sessions.append(service.session()) or sessions[-1]
    ).connected() as group:
        assert group.tables() == group.tables()
    assert (len(sessions), len(service.requests())) == (1, 2)


def test_cross_host_redirect_strips_authorization_header(service):
    service.serve("tables", b"", 302, {"Location": "https://elsewhere.example/tables"})
    with pytest.raises(SourceError, match="404"):
        TableGroup(OPTIONS, service.session).tables()
    assert ["Authorization" in request for request in service.requests()] == [
        True,
        False,
    ]


def test_table_name_is_url_encoded_as_single_path_segment(service):
    service.serve("tables/a%2Fb%20100%25%3F%C3%A4/metadata", {})
    assert (
        TableGroup(OPTIONS, service.session).metadata("a/b 100%?ä")["primary_keys"]
        == []
    )


@pytest.mark.parametrize("name", ["", ".", ".."])
def test_empty_and_dot_segment_table_names_are_rejected(service, name):
    with pytest.raises(SourceError, match="cannot be requested"):
        TableGroup(OPTIONS, service.session).columns(name)
    assert not service.requests()


def test_404_raises_with_token_hint_instead_of_returning_empty_table(service):
    with pytest.raises(SourceError, match="404.*token.*URL.*api_path"):
        read(service, to_arrow_stream({"a": [1]}), token="made-up-wrong-token")


def test_other_http_errors_include_status_and_truncated_body(service):
    with pytest.raises(SourceError, match=r"HTTP 503 .*: x{500}$"):
        read(service, b"x" * 900, status=503)


@pytest.mark.parametrize(
    "status, token", [(500, TOKEN), (None, TOKEN), (200, TOKEN + "\n")]
)
def test_errors_do_not_leak_token(service, status, token):
    with pytest.raises(SourceError) as exc_info:
        read(service, f"{'x' * 490}{TOKEN}".encode(), status=status, token=token)
    output = "".join(traceback.format_exception(exc_info.value)) + repr(
        Connection.from_options(OPTIONS)
    )
    assert TOKEN[:9] not in output


def test_listing_preserves_order_and_duplicates_and_drops_unnamed_entries(service):
    service.serve(
        "tables",
        {
            "tables": [
                {"table": "b"},
                {"name": "x"},
                {"table": "a", "ingestion_type": "s"},
                {"table": "b"},
            ]
        },
    )
    group = TableGroup(OPTIONS, service.session)
    assert group.tables() == [("b", None), ("a", "s"), ("b", None)]
    assert group.table_names() == ["b", "a"]
    service.serve("tables", {})
    assert group.tables() == []


@pytest.mark.parametrize(
    "body", [b"<html>", b"", [], {"tables": None}, {"tables": {"n": 1}}]
)
def test_malformed_listing_raises(service, body):
    service.serve("tables", body)
    with pytest.raises(SourceError):
        TableGroup(OPTIONS, service.session).tables()


def test_unnamed_column_raises_with_table_name(service):
    service.serve("tables/t/schema", {"columns": [{"type": "long"}]})
    with pytest.raises(SourceError, match="'t'"):
        TableGroup(OPTIONS, service.session).columns("t")


def test_unknown_and_missing_types_default_to_string_with_warning_for_unknown(
    service, caplog
):
    service.serve_table("t", [("a", "geography"), ("b", None)], b"")
    assert [
        column.type for column in TableGroup(OPTIONS, service.session).columns("t")
    ] == ["string", "string"]
    assert "{'a': 'geography'}" in caplog.text


def test_metadata_applies_defaults_and_ignores_cursor_fields(service):
    group = TableGroup(OPTIONS, service.session)
    service.serve("tables/t/metadata", {"primary_keys": None, "cursor_fields": ["x"]})
    assert list(group.metadata("t").values()) == [None, [], "snapshot", False]
    service.serve(
        "tables/t/metadata",
        {"primary_keys": ["a"], "ingestion_type": "cdc", "supports_deletes": "false"},
    )
    assert list(group.metadata("t").values()) == [["a"], [], "cdc", True]


def test_read_matches_columns_by_name_drops_extra_and_null_fills_missing(service):
    payload = to_arrow_stream(
        {"b": [2, 2], "extra": [0, 0], "a": pa.array([1, 1], pa.int8())}, batch_rows=1
    )
    assert read(service, payload, [*PAIR_COLUMNS, ("c", "date")]) == [(1, 2, None)] * 2


@pytest.mark.parametrize(
    "payload", [b"", to_arrow_stream({"a": pa.array([], pa.int64())})]
)
def test_empty_body_or_stream_returns_no_rows(service, payload):
    assert read(service, payload) == []


def test_gzip_response_is_decompressed(service):
    assert read(
        service,
        gzip.compress(to_arrow_stream({"a": [1]})),
        headers={"Content-Encoding": "gzip"},
    ) == [(1, None)]


@pytest.mark.parametrize("values", [[2**31], ["1"], [1.5]])
def test_read_fails_on_overflow_or_type_mismatch(service, values):
    with pytest.raises(SourceError, match="column 'a'"):
        read(service, to_arrow_stream({"a": values}), [("a", "integer")])


@pytest.mark.parametrize(
    "payload", [{"a": pa.array([None], pa.int64())}, {"other": [1]}]
)
def test_not_null_is_enforced_unless_nullability_is_relaxed(service, payload):
    with pytest.raises(SourceError, match="'a'.*required"):
        read(service, to_arrow_stream(payload), [("a", "long", False)])
    assert read(
        service,
        to_arrow_stream(payload),
        [("a", "long", False)],
        relax_nullability="true",
    ) == [(None,)]


def test_read_fails_on_truncated_stream(service):
    payload = to_arrow_stream({"a": [1, 2], "b": [3, 2**32 - 1]}, batch_rows=1)
    for length in range(1, len(payload), 4):
        with pytest.raises(SourceError, match="cut off"):
            read(service, payload[: len(payload) - length - 3 or 1])
    assert len(read(service, payload[:-8], require_end_marker="false")) == 2


def test_read_fails_when_connection_drops_mid_response(service):
    payload = to_arrow_stream({"a": [1]})
    with pytest.raises(SourceError, match="no complete response"):
        read(service, payload[:-20], headers={"Content-Length": str(len(payload))})
