"""Tests for the ``snapshot`` data source against a service and snapshot folders. Corrupt files are synthetic."""

import json
import random
import time
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdock.operators.declarations import check_not_null
from snapdock.operators.responses import parse_listings, parse_metadata, parse_schemas
from snapdock.plans.ingestion.source import (
    IngestionError,
    ingest_and_measure,
    ingest_source,
)
from snapdock.plans.payloads.scans import balance_by_segment
from snapdock.sinks.folder import GroupPublisher
from snapdock.sources import datasource
from snapdock.sources.connection import SourceError
from snapdock.sources.group import TableGroup
from snapdock.streaming.source import refresh_from_source
from tests.helpers import to_arrow_stream, assert_same_rows, collect_rows
from tests.stub_service import BASE_URL, OPTIONS, TOKEN

NUMBER_COLUMNS = [("n", "integer")]

# Each entry is (declared type, Spark SQL type, boundary values).
ALL_TYPES = [
    ("boolean", "boolean", pa.array([True, False, None])),
    ("byte", "tinyint", pa.array([-128, 127, None], pa.int8())),
    ("short", "smallint", pa.array([-(2**15), 2**15 - 1, None], pa.int16())),
    (" Integer\t", "int", pa.array([-(2**31), 2**31 - 1, None], pa.int32())),
    ("LONG", "bigint", pa.array([-(2**63), 2**63 - 1, None])),
    ("float", "float", pa.array([float("nan"), float("-inf"), None], pa.float32())),
    ("double", "double", pa.array([5e-324, float("inf"), None])),
    (
        "decimal( 38 , 18 )",
        "decimal(38,18)",
        pa.array([Decimal("9" * 20 + "." + "9" * 18), Decimal("-1e-18"), None]),
    ),
    ("date", "date", pa.array([date.min, date.max, None])),
    (
        "timestamp",
        "timestamp",
        pa.array(
            [datetime(1, 1, 2, tzinfo=timezone.utc), datetime.now(timezone.utc), None]
        ),
    ),
    ("binary", "binary", pa.array([b"", b"\0\xff", None])),
    ("string", "string", pa.array(["", "𝒶\0", None])),
    ("geography", "string", pa.array(["POINT(1 2)", "", None])),
]


def numbers(*values):
    return to_arrow_stream({"n": pa.array(values, pa.int32())})


@pytest.fixture
def folder(spark, tmp_path):
    return GroupPublisher(spark, str(tmp_path / "a group 100%"), part_bytes=1)


def list_part_files(tmp_path):
    return sorted(Path(tmp_path).rglob("part-*.arrows"))


def test_scan_returns_declared_types_and_source_values(spark, connected):
    table = pa.table({f"c.`{i}`": values for i, (_, _, values) in enumerate(ALL_TYPES)})
    columns = [
        (name, declared_type)
        for name, (declared_type, _, _) in zip(table.schema.names, ALL_TYPES)
    ]
    connected.serve_table(
        "all/types",
        columns,
        to_arrow_stream(table.select(table.schema.names[::-1]), batch_rows=2),
    )
    scan_df = datasource.snapshot_scan(spark, OPTIONS, "all/types")
    assert scan_df.dtypes == [
        (name, spark_type)
        for name, (_, spark_type, _) in zip(table.schema.names, ALL_TYPES)
    ]
    assert_same_rows(scan_df, table)


def test_scan_is_lazy_and_rereads_source_for_each_query(spark, connected):
    connected.serve_table("t", [("n", "integer", False)], numbers(1, 1))
    scan_df = datasource.snapshot_scan(spark, OPTIONS, "t")
    assert [request["url"] for request in connected.requests()] == [
        f"{BASE_URL}/api/tables/t/schema"
    ]
    assert not scan_df.schema["n"].nullable
    assert collect_rows(scan_df.select("n")) == [(1,), (1,)]
    connected.serve("tables/t/read", b"")
    assert scan_df.count() == 0


def test_source_supports_sql_and_query_plans_do_not_leak_token(
    spark, connected, capsys
):
    connected.serve_table("t", NUMBER_COLUMNS, numbers(1, 2))
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW t USING snapshot OPTIONS (base_url '{BASE_URL}', token '{TOKEN}', table 't')"
    )
    total_df = spark.sql("SELECT sum(n) FROM t")
    assert collect_rows(total_df) == [(3,)]
    for df in (total_df, datasource.snapshot_scan(spark, OPTIONS, "t")):
        df.explain("extended")
        df.explain("formatted")
    assert TOKEN not in capsys.readouterr().out


def test_catalog_relations(spark, connected):
    names = [f"t{i}" for i in range(20)]
    connected.serve_listing(*names, "t0")
    for name in names:
        connected.serve_table(
            name,
            [("Id", "INTEGER", None), ("x", "int", "false")],
            b"",
            primary_keys=["Id"],
        )
    assert_same_rows(
        datasource.catalog_tables(spark, OPTIONS),
        [(i, n, "snapshot") for i, n in enumerate([*names, "t0"])],
    )
    assert_same_rows(
        datasource.catalog_metadata(spark, OPTIONS),
        [(n, ["Id"], [], "snapshot", False) for n in names],
    )
    assert_same_rows(
        datasource.catalog_columns(spark, OPTIONS, ["t7"]),
        [
            ("t7", 0, "Id", "INTEGER", "integer", False, False),
            ("t7", 1, "x", "int", "string", True, True),
        ],
    )
    assert datasource.catalog_columns(spark, OPTIONS, []).count() == 0


def test_authentication_error_propagates_from_task(spark, connected):
    with pytest.raises(PySparkException, match="404.*token"):
        datasource.catalog_tables(spark, OPTIONS).collect()


@pytest.mark.parametrize(
    "columns, message",
    [
        ([], "no columns"),
        ([("a", "long"), ("A", "long")], "twice"),
        ([("a", "decimal(50,2)")], "'a'"),
    ],
)
def test_invalid_schema_fails_before_read(spark, connected, columns, message):
    connected.serve_table("t", columns, b"")
    with pytest.raises((SourceError, ValueError), match=message):
        datasource.snapshot_scan(spark, OPTIONS, "t")


def test_relaxed_nullability_allows_counting_not_null_violations(spark, connected):
    columns = [("n", "integer", False)]
    connected.serve_table("t", columns, numbers(1, None, None))
    scan_df = datasource.snapshot_scan(
        spark, OPTIONS | {"relax_nullability": True}, "t"
    )
    assert collect_rows(check_not_null(scan_df, columns)) == [("n", 2)]


def test_delete_feed_is_empty_with_given_schema_and_makes_no_requests(spark, connected):
    feed_df = datasource.delete_feed(
        spark, "id int, name string", offset={"any": "thing"}
    )
    assert (feed_df.dtypes, feed_df.count(), connected.requests()) == (
        [("id", "int"), ("name", "string")],
        0,
        [],
    )


def test_published_table_round_trips_across_multiple_files_and_partitions(
    spark, folder, tmp_path
):
    df = spark.range(0, 2_000_000, numPartitions=2).selectExpr(
        "id % 1000 AS `a.b`", "if(id % 7 = 0, null, id) AS n"
    )
    GroupPublisher(
        spark, str(tmp_path / "a group 100%"), 1 << 20, compression=None
    ).publish("x/y", df)
    scan_df = datasource.snapshot_scan(spark, folder.options, "x/y")
    assert (
        len(list_part_files(tmp_path)) > 20
        and scan_df.select(F.spark_partition_id()).distinct().count() > 1
    )
    assert scan_df.count() == 2_000_000 and scan_df.exceptAll(df).isEmpty()


def test_scan_reads_only_listed_parts_of_latest_committed_generation(
    spark, folder, tmp_path
):
    for n_rows in (1, 2):
        folder.publish("t", spark.range(n_rows).coalesce(1))
    first_part, second_part = list_part_files(tmp_path)
    second_part.with_name("part-of-a-lost-task.arrows").write_bytes(
        second_part.read_bytes()
    )
    (second_part.parent.parent / "3").mkdir()
    (second_part.parent.parent / "3" / first_part.name).write_bytes(
        first_part.read_bytes()
    )
    assert datasource.snapshot_scan(spark, folder.options, "t").count() == 2
    second_part.with_name("_SUCCESS").write_bytes(b"")
    assert datasource.snapshot_scan(spark, folder.options, "t").count() == 4


@pytest.mark.parametrize("marker_lists_parts", [True, False])
def test_truncated_file_fails_ingestion_and_preserves_target_table(
    spark, folder, tmp_path, warehouse, marker_lists_parts
):
    folder.publish("t", spark.range(5).coalesce(1))
    folder.publish_listing(["t"])
    ingest_source(spark, folder.options, warehouse)
    (part,) = list_part_files(tmp_path)
    part.write_bytes(part.read_bytes()[:-8])
    if not marker_lists_parts:
        part.with_name("_SUCCESS").write_bytes(b"")
    with pytest.raises(IngestionError, match="cut off"):
        ingest_source(spark, folder.options, warehouse)
    assert spark.table(f"{warehouse.database}.t").count() == 5


def test_folder_ingestion_matches_source_and_is_idempotent(spark, folder, warehouse):
    source_df = spark.sql(
        "SELECT timestamp_ntz'2025-03-09 02:30:00' AS at, array(0.5F, null) AS v UNION ALL SELECT null, null"
    )
    folder.publish("Full", source_df, primary_keys=["at"])
    folder.publish("empty", source_df.limit(0))
    folder.publish_listing(["Full", "empty"])
    for _ in range(2):
        assert_same_rows(
            ingest_and_measure(spark, folder.options, warehouse),
            [("Full", 2, 1, 2, 2), ("empty", 2, 1, 0, 0)],
        )
        expected = [
            (datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc), "[0.5,null]"),
            (None, None),
        ]
        assert_same_rows(spark.table(f"{warehouse.database}.full"), expected)
    assert warehouse.table("full").properties()["primary_keys"] == ["at"]


def test_ingestion_isolates_table_failures_and_rejects_target_collisions(
    spark, connected, warehouse
):
    connected.serve_listing("good", "good", "broken", "Rates", "rates", "..")
    for name in ("good", "broken", "Rates", "rates"):
        connected.serve_table(name, NUMBER_COLUMNS, numbers(1, 2))
    connected.serve("tables/broken/read", f"no luck for {TOKEN}".encode(), 500)
    report = {
        row.table_name: row
        for row in ingest_source(
            spark, OPTIONS, warehouse, raise_on_failure=False
        ).collect()
    }
    row_counts = {name: row.n_rows for name, row in report.items()}
    assert row_counts == {
        "good": 2,
        "broken": None,
        "Rates": None,
        "rates": None,
        "..": None,
    }
    assert (
        report["broken"].error.startswith("HTTP 500")
        and TOKEN not in report["broken"].error
    )
    assert [table.name for table in warehouse.tables()] == ["good"]

    connected.serve_listing("Rates", "rates")
    ingest_source(spark, OPTIONS, warehouse, targets={"Rates": "other_rates"})
    connected.serve_listing("Rates")
    with pytest.raises(IngestionError, match="another table"):
        ingest_source(spark, OPTIONS, warehouse)


def test_balance_by_segment_aggregates_scan_directly(spark, folder):
    rows = [
        ("a", Decimal("999999999999999.9999")),
        ("a", Decimal("0.0001")),
        ("A", None),
        (None, Decimal(-1)),
    ]
    folder.publish(
        "customer",
        spark.createDataFrame(rows, "c_mktsegment string, c_acctbal decimal(19,4)"),
    )
    assert_same_rows(
        balance_by_segment(spark, folder.options),
        [("a", 2, 10**15), ("A", 1, None), (None, 1, -1)],
    )


def test_folder_stream_loads_latest_snapshot_across_restarts(spark, folder, warehouse):
    target = warehouse.table("t")
    folder.publish("t", spark.range(2))
    assert_same_rows(
        refresh_from_source(spark, folder.options, "t", target), [(0, 1), (1, 1)]
    )
    refresh_from_source(spark, folder.options, "t", target)
    assert target.versions() == [1]
    folder.publish("t", spark.range(5, 9))
    folder.publish("t", spark.range(7, 8))
    assert_same_rows(refresh_from_source(spark, folder.options, "t", target), [(7, 3)])
    folder.publish("t", spark.range(0))
    assert refresh_from_source(spark, folder.options, "t", target).count() == 0


def test_each_service_refresh_is_full_load_with_increasing_snapshot_id(
    spark, connected, warehouse
):
    snapshot_ids = []
    for interval, values in [(3600, [1]), (3600, [2]), (1e12, [3, 3])]:
        connected.serve_table("t", NUMBER_COLUMNS, numbers(*values))
        rows = refresh_from_source(
            spark, OPTIONS | {"refresh_interval": interval}, "t", warehouse.table("t")
        ).collect()
        assert [row.n for row in rows] == values
        snapshot_ids.append(rows[0]._snapshot_id)
    assert snapshot_ids == sorted(set(snapshot_ids))


@pytest.mark.parametrize("interval, n_reads", [(3600, 1), (0, 3)])
def test_running_stream_reads_service_once_per_refresh_interval(
    service, interval, n_reads
):
    options = OPTIONS | {"table": "t", "refresh_interval": interval}
    reader = datasource._TableStreamReader(
        TableGroup(options, service.session), options, StructType()
    )
    generations = set()
    for _ in range(3):
        generations.add(reader.latestOffset()["generation"])
        time.sleep(0.001)
    assert len(generations) == n_reads


def test_data_source_and_bulk_parser_agree_on_primary_keys(spark, connected):
    documents = [
        {},
        *(
            {"primary_keys": keys}
            for keys in (None, [], ["a", "a"], "a", ["a", 1], [None], {"a": 1})
        ),
    ]
    for index, document in enumerate(documents):
        connected.serve(f"tables/{index}/metadata", document)
    catalog_df = datasource.catalog_metadata(
        spark, OPTIONS, map(str, range(len(documents)))
    )
    responses = [
        (str(index), 200, json.dumps(document))
        for index, document in enumerate(documents)
    ]
    parsed_df = parse_metadata(
        spark.createDataFrame(
            responses, "table_name string, http_status int, body string"
        )
    )
    expected = list(
        zip(map(str, range(8)), [[], None, [], ["a", "a"], None, None, None, None])
    )
    for actual_df in (catalog_df, parsed_df):
        assert_same_rows(actual_df.select("table_name", "primary_keys"), expected)


def test_data_source_and_bulk_parser_use_last_value_of_duplicate_json_keys(
    spark, service
):
    rng = random.Random(3)

    def make_object(**choices):
        pairs = [
            (name, rng.choice(values))
            for name, values in choices.items()
            for _ in range(rng.randint(1, 3))
        ]
        # A JSON key containing a Unicode escape is equivalent to its unescaped form.
        encoded = [
            (rng.choice([name, f"\\u{ord(name[0]):04x}{name[1:]}"]), value)
            for name, value in pairs
        ]
        return (
            "{"
            + ", ".join(
                f'"{name}": {value}'
                for name, value in rng.sample(encoded, len(encoded))
            )
            + "}"
        )

    def make_body():
        texts = ['"a"', '"long"', '"b"', '"date"', "7"]
        flags = ["true", "false", "null", "{}", '{"k": 1, "k": 0}']
        entry = dict(
            table=texts, name=texts, type=texts, ingestion_type=texts, nullable=flags
        )
        arrays = [
            f"[{make_object(**entry)}, {make_object(**entry)}]",
            f"[{make_object(**entry)}]",
            "null",
        ]
        keys = ['["a"]', '["b", "a"]', "null"]
        nested = [make_object(k=flags)]
        return make_object(
            tables=arrays,
            columns=arrays,
            primary_keys=keys,
            supports_deletes=flags,
            x=nested,
        )

    def try_read(read_fn):
        try:
            return read_fn()
        except SourceError:
            return None

    group = TableGroup(OPTIONS, service.session)
    bodies = [make_body() for _ in range(60)]
    expected = ([], [], [])
    for body in bodies:
        for path in ("tables", "tables/t/schema", "tables/t/metadata"):
            service.serve(path, body.encode())
        expected[0].append((body, try_read(group.tables)))
        expected[1].append((body, try_read(lambda: group.columns("t"))))
        expected[2].append(
            (
                body,
                *(
                    group.metadata("t")[name]
                    for name in ("primary_keys", "supports_deletes")
                ),
            )
        )
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    responses_df = strict_session.createDataFrame(
        [(200, body) for body in bodies], "http_status int, body string"
    )
    assert_same_rows(parse_listings(responses_df).select("body", "tables"), expected[0])
    assert_same_rows(parse_schemas(responses_df).select("body", "columns"), expected[1])
    assert_same_rows(
        parse_metadata(responses_df).select("body", "primary_keys", "supports_deletes"),
        expected[2],
    )
    assert all(sum(bool(row[1]) for row in rows) > 15 for rows in expected)
