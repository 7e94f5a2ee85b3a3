"""Tests for per-host concurrency limits and request retries. Failures and tokens are synthetic."""

import time
from email.utils import formatdate
from itertools import accumulate
from pathlib import Path

import pytest

from snapdock.plans.ingestion import groups, time_travel
from snapdock.sinks.targets import Targets
from snapdock.sources import crawler, transport
from snapdock.sources.connection import MAX_RETRY_DELAY, SourceError
from snapdock.sources.group import TableGroup
from snapdock.sources.transport import retry_pause
from tests import odd_tables
from tests.helpers import to_arrow_stream, assert_same_rows
from tests.stub_service import BASE_URL, OPTIONS, TOKEN

PAYLOAD = to_arrow_stream({"Id": range(400)})


@pytest.fixture
def data_dir(tmp_path):
    connections = [dict(connection_id=1, base_url=BASE_URL, token=TOKEN)]
    return odd_tables.write(tmp_path / "tables", {"source_connections": connections})


@pytest.fixture
def pauses(monkeypatch):
    delays = []
    monkeypatch.setattr(
        transport, "retry_pause", lambda *args: delays.append(retry_pause(*args)) or 0
    )
    return delays


def test_retry_delay_uses_capped_exponential_backoff_and_honors_retry_after():
    assert all(2**n / 2 <= retry_pause(n + 1, 1.0) <= 2**n for n in range(6))
    assert retry_pause(5000, 1.0) == retry_pause(1, 1.0, "86400") == MAX_RETRY_DELAY
    assert retry_pause(1, 1.0, " 7 ") == 7 and retry_pause(1, 1.0, "soon") <= 1
    assert 28 < retry_pause(1, 1.0, formatdate(time.time() + 30, usegmt=True)) <= 30


def test_transient_errors_are_retried_only_when_configured(service, pauses):
    service.serve_listing("t")
    service.fail_first("tables", 503)
    with pytest.raises(SourceError, match="503"):
        TableGroup(OPTIONS, service.session).tables()
    service.fail_first("tables", None)
    service.fail_first("tables", 429, headers={"Retry-After": "9"})
    assert TableGroup(
        OPTIONS | {"max_attempts": "3"}, service.session
    ).table_names() == ["t"]
    assert len(service.requests()) == 4 and pauses[0] <= 1 and pauses[1] == 9


@pytest.mark.parametrize(
    "status, n_requests", [(500, 3), (None, 3), (404, 1), (400, 1)]
)
def test_retries_stop_at_max_attempts_or_on_non_retryable_error(
    service, pauses, status, n_requests
):
    service.serve("tables", TOKEN.encode(), status)
    with pytest.raises(SourceError) as exc_info:
        TableGroup(OPTIONS | {"max_attempts": 3}, service.session).tables()
    assert len(service.requests()) == len(
        pauses
    ) + 1 == n_requests and TOKEN not in str(exc_info.value)


def test_ingestion_recovers_from_transient_failure_at_each_step(
    spark, service, warehouse, data_dir, monkeypatch
):
    monkeypatch.setattr(crawler, "INLINE_BODY_BYTES", 1000)
    service.serve_listing("t", "down")
    for name in ("t", "down"):
        service.serve_table(name, [("Id", "long")], PAYLOAD)
    service.serve("tables/down/read", b"", 502)
    service.fail_first("tables", None)
    service.fail_first("tables/t/schema", 503)
    service.fail_first(
        "tables/t/read", 200, PAYLOAD[:-100], {"Content-Length": str(len(PAYLOAD))}
    )
    options = {"max_attempts": 2, "retry_backoff": 0.01}
    report_df = groups.ingest_group_live(
        spark, data_dir, warehouse, service.session, options=options
    )
    assert_same_rows(
        report_df.select("table_name", "failed_step", "n_rows"),
        [("t", None, 400), ("down", "read", None)],
    )
    assert Targets(warehouse).read(1, "t").count() == 400
    attempts_df = (
        warehouse.table("crawled_tables")
        .read()
        .filter("table_name = 't'")
        .select("endpoint", "n_attempts")
    )
    assert_same_rows(attempts_df, [("schema", 2), ("metadata", 1), ("read", 2)])


def test_payload_without_end_marker_is_retried(
    spark, service, warehouse, data_dir, monkeypatch
):
    monkeypatch.setattr(crawler, "INLINE_BODY_BYTES", 1000)
    bodies = {
        "small": to_arrow_stream({"Id": [1]}),
        "large": PAYLOAD,
        "empty": b"",
        "always": PAYLOAD[:-8],
    }
    service.serve_listing(*bodies)
    for name, body in bodies.items():
        service.serve_table(name, [("Id", "long")], body)
    for name in ("small", "large"):
        service.fail_first(f"tables/{name}/read", 200, bodies[name][:-8])
    options = {"max_attempts": 3, "retry_backoff": 0}
    report_df = groups.ingest_group_live(
        spark, data_dir, warehouse, service.session, options=options
    )
    assert_same_rows(
        report_df.select("table_name", "n_rows"), list(zip(bodies, [1, 400, 0, None]))
    )
    attempts_df = (
        warehouse.table("crawled_tables")
        .read()
        .filter("endpoint = 'read'")
        .select("table_name", "n_attempts")
    )
    assert_same_rows(attempts_df, list(zip(bodies, [2, 2, 1, 3])))
    assert len(list(Path(warehouse.folder.path).glob("crawled_bodies/*/*"))) == 2


def test_end_marker_requirement_can_be_disabled(
    spark, service, warehouse, data_dir, monkeypatch
):
    monkeypatch.setattr(crawler, "INLINE_BODY_BYTES", 1000)
    small_body = to_arrow_stream({"Id": [1]})
    bodies = {
        "small": small_body[:-8],
        "large": PAYLOAD[:-8],
        "marked": small_body,
        "empty": b"",
        "cut": PAYLOAD[:-16],
    }
    service.serve_listing(*bodies)
    for name, body in bodies.items():
        service.serve_table(name, [("Id", "long")], body)
    options = {"require_end_marker": False}
    report_df = groups.ingest_group_live(
        spark, data_dir, warehouse, service.session, options=options
    )
    assert_same_rows(
        report_df.select("table_name", "n_rows"),
        list(zip(bodies, [1, 400, 1, 0, None])),
    )


@pytest.mark.parametrize("limit", [1, 3])
def test_crawl_respects_per_host_concurrency_limit(spark, service, warehouse, limit):
    names = [f"t{n}" for n in range(5)]
    service.serve_listing(*names)
    for name in names:
        service.serve_table(name, [("Id", "long")], PAYLOAD)
    service.delay = 0.04
    rows = [(n, BASE_URL + "/" * n, TOKEN) for n in range(6)]
    connections_df = spark.createDataFrame(
        rows, "connection_id long, base_url string, token string"
    )
    log = crawler.crawl(
        connections_df, warehouse, 8, service.session, max_per_host=limit
    )
    assert log.reads.filter("http_status = 200").count() == 30
    events = sorted(
        event
        for r in service.requests()
        for event in ((r["began"], 1), (r["ended"], -1))
    )
    assert min(limit, 2) <= max(accumulate(delta for _, delta in events)) <= limit


def test_crawls_append_to_log_readable_by_downstream_jobs(
    spark, service, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(crawler, "INLINE_BODY_BYTES", 1000)
    connections_df = spark.createDataFrame(
        [(-7, BASE_URL, TOKEN)], "connection_id long, base_url string, token string"
    )
    service.serve_listing("t")
    for body in (to_arrow_stream({"Id": [1]}), PAYLOAD):
        service.serve_table("t", [("Id", "long")], body)
        crawler.crawl(connections_df, warehouse, new_session=service.session).append_to(
            str(tmp_path / "log")
        )
    published_df = time_travel.snapshot_time_travel(spark, str(tmp_path / "log"))
    assert_same_rows(
        published_df.select("connection_id", "generation", "n_rows"),
        [(-7, 1, 1), (-7, 2, 400)],
    )
