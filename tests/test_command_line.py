from functools import partial

import pytest

from snapdock import __main__ as command_line
from snapdock.sinks.warehouse import Warehouse
from tests import odd_tables
from tests.helpers import to_arrow_stream, read_table_rows
from tests.stub_service import BASE_URL, TOKEN


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    command_line.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert {"ingest_group", "stream_read_errors"} <= {line.split()[0] for line in lines}
    assert "read_table" not in command_line.jobs() and all(
        len(line.split()) > 4 for line in lines
    )


def test_run_writes_warehouse_tables_and_output(spark, odd_dir, tmp_path):
    warehouse_dir = str(tmp_path / "kept")
    output_dir = str(tmp_path / "result")
    command_line.main(
        [
            "run",
            "land_snapshot",
            "--tables",
            odd_dir,
            "--warehouse",
            warehouse_dir,
            "--output",
            output_dir,
        ]
    )
    assert (
        spark.read.parquet(output_dir).count()
        == Warehouse(spark, warehouse_dir).table("postings").read().count()
        > 0
    )


def test_ingest_reads_token_from_environment(
    spark, connected, tmp_path, monkeypatch, capsys
):
    connected.serve_listing("t")
    connected.serve_table("t", [("n", "long")], to_arrow_stream({"n": [1, 2]}))
    monkeypatch.setenv(command_line.TOKEN_ENV_VAR, TOKEN)
    args = [
        "--warehouse",
        str(tmp_path / "kept"),
        "--database",
        "from_command_line",
        "--option",
        "read_timeout=7",
    ]
    command_line.main(["ingest", BASE_URL, *args])
    assert (
        spark.table("from_command_line.t").count() == 2
        and TOKEN not in capsys.readouterr().out
    )
    assert {request["timeout"][1] for request in connected.requests()} == {7}


def test_crawl_appends_responses_to_log_in_tables_directory(
    service, tmp_path, monkeypatch
):
    service.serve_listing("t")
    service.serve_table("t", [("n", "long")], to_arrow_stream({"n": [1]}))
    service.fail_first("tables/t/read", 503)
    monkeypatch.setattr(
        command_line, "crawl", partial(command_line.crawl, new_session=service.session)
    )
    connections = [dict(connection_id=1, base_url=BASE_URL, token=TOKEN)]
    tables_dir = odd_tables.write(
        tmp_path / "tables", {"source_connections": connections}
    )
    options = ["--option", "max_attempts=2", "--option", "retry_backoff=0"]
    command_line.main(
        [
            "crawl",
            "--tables",
            tables_dir,
            "--warehouse",
            str(tmp_path / "kept"),
            *options,
        ]
    )
    assert [row["body"] for row in read_table_rows(tables_dir, "read_responses")] == [
        to_arrow_stream({"n": [1]})
    ]


def test_follow_sanitizes_target_table_name(tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(command_line, "follow_source", lambda *args: calls.append(args))
    command_line.main(
        [
            "follow",
            "file:///group",
            "fin/Rates",
            "--warehouse",
            str(tmp_path),
            "--database",
            "finance",
        ]
    )
    ((_, options, table, target),) = calls
    assert (options["base_url"], table, target.name) == (
        "file:///group",
        "fin/Rates",
        "fin_rates",
    )


def test_service_query_prunes_unused_columns(spark, connected, tmp_path, monkeypatch):
    # The second column deliberately overflows its declared type, so decoding it would fail the query.
    connected.serve_table(
        "t",
        [("n", "long"), ("tiny", "byte")],
        to_arrow_stream({"n": [1, 2], "tiny": [999, 999]}),
    )
    monkeypatch.setenv(command_line.TOKEN_ENV_VAR, TOKEN)
    command_line.main(
        [
            "query",
            BASE_URL,
            "SELECT sum(n) AS total FROM {t}",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().total == 3
