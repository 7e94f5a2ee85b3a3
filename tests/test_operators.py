"""Tests for the DataFrame operators, using rows built in the tests. Corrupt response bodies are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations, groupby

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdock.functions import documents
from snapdock.functions.names import sanitize_table_name, target_name
from snapdock.functions.types import (
    resolve_column,
    is_supported_type,
    resolve_type_sql,
    is_supported_type_sql,
)
from snapdock.operators import bloom, joins, payloads, sequences
from snapdock.operators.declarations import (
    apply_schema,
    check_not_null,
    check_primary_key,
)
from snapdock.operators.decode import decode_arrow
from snapdock.operators.hierarchy import resolve_roots
from snapdock.operators.keys import find_minimal_keys
from snapdock.operators.reads import inspect_reads
from snapdock.operators.responses import error_text
from snapdock.operators.rows import row_texts, value_counts
from snapdock.sources.conform import plain
from snapdock.sources.render import to_readable_text
from tests import odd_tables
from tests.helpers import to_arrow_stream, assert_same_rows, collect_rows

MAX_RECORDS_PER_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(
    "spelling",
    [
        None,
        "",
        "int",
        "bigint",
        "timestamp_ntz",
        "decimal",
        "decimal(10)",
        "array<long>",
    ],
)
def test_unrecognized_spark_type_names_fall_back_to_string(spelling):
    column = resolve_column("c", spelling)
    assert (column.type, column.is_fallback) == ("string", True)


def test_python_and_spark_resolve_types_and_table_names_identically(spark):
    texts = [
        text for text in odd_tables.EDGE_CASE_TYPES if isinstance(text, str)
    ] + odd_tables.TABLE_NAMES
    texts += [
        "decimal(0,0)",
        "decimal(38,38)",
        "decimal(2,3)",
        f"decimal(1,{10**12})",
        "decimal(1,0)x",
        "İ",
        "\x1cbyte\x85",
    ]
    texts += ["decimal(" + "0" * 200_000, f"decimal({'0' * 200_000}7,00)"]
    type_sql = resolve_type_sql("text")
    actual_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(
        F.expr(type_sql),
        F.expr(is_supported_type_sql(f"coalesce({type_sql}, 'string')")),
        target_name("text"),
    )
    columns = [resolve_column("c", text) for text in texts]
    expected = [
        (
            None if c.is_fallback else c.type,
            is_supported_type(c.type),
            sanitize_table_name(c.declared_type),
        )
        for c in columns
    ]
    assert collect_rows(actual_df) == expected


def test_parse_table_list_requires_exactly_one_json_object(spark):
    invalid = [
        "",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        "1",
        "{'tables': []}",
        '{"tables": [],}',
    ]
    valid = [
        "{}",
        " {}\n",
        '{"_end": 1}',
        json.dumps({"x": [[{"tables": 1}]], "tables": []}),
    ]
    bodies_df = spark.createDataFrame(
        [(body,) for body in invalid + valid], "body string"
    )
    assert collect_rows(bodies_df.select(documents.parse_table_list("body"))) == [
        (None,)
    ] * len(invalid) + [((),)] * len(valid)


def test_error_text_replaces_invalid_utf8(spark):
    rng = random.Random(1)
    pages = [
        bytes(
            rng.choices(b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5", k=6)
        )
        for _ in range(5000)
    ]
    responses_df = spark.createDataFrame(
        [(500, page) for page in pages], "http_status int, body binary"
    )
    assert collect_rows(responses_df.select(error_text())) == [
        (page.decode(errors="replace"),) for page in pages
    ]


def test_apply_schema_reorders_casts_and_counts_rejected_values(spark):
    df = spark.sql(
        "SELECT 1 AS extra, 300 AS `a.b`, 2.5D AS A, 2.0 AS a, 1e300 AS big, true AS flag, ' ' AS blank"
    )
    columns = [
        ("blank", "long"),
        ("a", "byte"),
        ("A", "byte"),
        ("a.b", "byte"),
        ("big", "float"),
        ("flag", "date"),
        ("new", "x"),
    ]
    typed_df = apply_schema(df, columns, rejected="lost")
    assert typed_df.columns == [*(name for name, _ in columns), "lost"]
    assert collect_rows(typed_df) == [(None, 2, None, None, None, None, None, 4)]
    with pytest.raises(ValueError, match="new"):
        apply_schema(df, [("new", "long", False)])


def test_timestamp_ntz_is_treated_as_utc_regardless_of_session_timezone(spark):
    df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00.000001' AS at")
    assert collect_rows(apply_schema(df, [("at", "timestamp")])) == [
        (datetime(2025, 3, 9, 2, 30, 0, 1, timezone.utc),)
    ]


def test_spark_and_arrow_render_string_fallback_identically(spark):
    values = """-5, true, 1.50, cast(1e-18 AS decimal(38,18)), date'0001-02-03', X'FF00', 0.25D, array('"é', null),
        timestamp'2025-03-09 05:30:00Z', timestamp_ntz'2025-03-09 02:30:00',
        named_struct('w', try_cast('1' AS int), 'h', int(null))"""
    df = spark.sql(f"SELECT {values}").toDF(*"abcdefghijk")
    df = df.union(df.selectExpr(*(f"null AS {name}" for name in df.columns)))
    arrow_table = pa.table(
        [to_readable_text(plain(column)) for column in df.toArrow().columns], df.columns
    )
    assert_same_rows(
        apply_schema(df, [(name, "unknown") for name in df.columns]), arrow_table
    )


def test_check_not_null_counts_required_columns_only(spark):
    df = spark.createDataFrame(
        [(None, None, ""), (1.0, None, "")], "`a.b` double, optional int, text string"
    )
    columns = [
        ("a.b", "double", False),
        ("optional", "integer"),
        ("text", "string", False),
        ("absent", "long", False),
    ]
    assert_same_rows(
        check_not_null(df, columns), [("a.b", 1), ("text", 0), ("absent", 2)]
    )
    assert_same_rows(check_not_null(df.limit(0), columns[:1]), [("a.b", 0)])
    assert check_not_null(df, columns[1:2]).count() == 0


def test_check_primary_key_reports_null_and_duplicate_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "A"), (None, "a")], "`k.1` int, k2 string"
    )
    assert_same_rows(
        check_primary_key(df, ["k.1", "k2", "k2"]),
        [(1, "a", "duplicate", 2), (None, "a", "null_key", 1)],
    )
    assert check_primary_key(df, []).count() == 0


def test_payload_decoding_is_independent_of_batch_size(spark, monkeypatch):
    bodies = [
        to_arrow_stream({"n": list(range(size)), "word": [str(size)] * size}, 2)
        for size in range(1, 9)
    ]
    bodies = [*bodies, None, b"", b"<html>", bodies[4][:-8], *bodies]
    reads_df = spark.createDataFrame(
        [(i, 200, body) for i, body in enumerate(bodies)],
        "id int, http_status int, body binary",
    )

    def collect_results():
        measures = (
            payloads.rejected_bodies(),
            payloads.column_summaries(),
            row_texts("rows"),
        )
        columns = [("word", "string"), ("n", "byte")]
        decoded_df = decode_arrow(
            reads_df.coalesce(1), "body", columns, strict=False, row_number="row_no"
        )
        inspected_df = inspect_reads(
            reads_df.coalesce(1), ["id"], *measures, keep_body=True
        )
        counts_df = (
            value_counts(reads_df.coalesce(1), ["id"])
            .groupBy("id", "name", "type", "value")
            .sum("n")
        )
        return (
            collect_rows(inspected_df),
            collect_rows(decoded_df),
            Counter(collect_rows(counts_df)),
        )

    baseline = collect_results()
    monkeypatch.setattr(payloads, "MAX_PENDING_VALUES", 20)
    assert collect_results() == baseline
    assert len(baseline[1]) == 72 and all(n == row_no for *_, n, row_no in baseline[1])


def test_decode_arrow_decodes_binary_files_with_spark_schema(spark, tmp_path):
    (tmp_path / "a.arrows").write_bytes(
        to_arrow_stream({"tags": [["x"], None], "Rate.Value": [1, 2]})
    )
    (tmp_path / "empty.arrows").write_bytes(b"")
    files_df = (
        spark.read.format("binaryFile")
        .load(str(tmp_path))
        .selectExpr("'a' AS `file.name`", "content")
    )
    decoded_df = decode_arrow(
        files_df,
        "content",
        StructType.fromDDL("`Rate.Value` double not null, tags string, absent date"),
    )
    assert decoded_df.columns == ["file.name", "Rate.Value", "tags", "absent"]
    assert_same_rows(decoded_df, [("a", 1.0, '["x"]', None), ("a", 2.0, None, None)])


@pytest.mark.parametrize(
    "body, message",
    [
        (to_arrow_stream({"n": [1]})[:-8], "unterminated"),
        (to_arrow_stream({"n": [300]}), "no byte"),
        (to_arrow_stream({"other": [1]}), "required"),
    ],
    ids=["cut off", "overflow", "missing"],
)
def test_strict_decoding_raises_on_invalid_payload(spark, body, message):
    with pytest.raises(PythonException, match=message):
        decode_arrow(
            spark.createDataFrame([(body,)], "body binary"),
            "body",
            [("n", "byte", False)],
        ).collect()


@pytest.fixture(scope="module")
def requests(spark):
    """Generate requests for two keys, with high-volume hours, single-request hours and long failure streaks."""
    rng = random.Random(7)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    minutes = [
        rng.choice([rng.randrange(200), rng.randrange(9000)]) for _ in range(900)
    ]
    rows = [
        (
            rng.choice("aab"),
            start + timedelta(minutes=m),
            i,
            rng.random() < m // 100 % 3 / 2.5,
        )
        for i, m in enumerate(minutes)
    ]
    return spark.createDataFrame(
        rows, "key string, requested_at timestamp, fetch_id long, ok boolean"
    ), {key: list(group) for key, group in groupby(sorted(rows), lambda row: row[0])}


@pytest.mark.parametrize("depth", [1, 5])
def test_with_history_matches_single_window_per_key(requests, depth):
    df, rows_by_key = requests
    expected = [
        (row[2], [r[2] for r in rows[max(0, i - depth) : i]])
        for rows in rows_by_key.values()
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        sequences.with_history(df, ["key"], F.col("fetch_id"), depth).select(
            "fetch_id", "history"
        ),
        expected,
    )


def test_failure_streaks_are_merged_across_hour_boundaries(requests):
    df, rows_by_key = requests
    expected = []
    for rows in rows_by_key.values():
        runs = [
            [[None] * 4],
            *(list(run) for _, run in groupby(rows, lambda row: row[3])),
            [[None] * 4],
        ]
        expected += [
            (before[-1][2], run[0][2], len(run), after[0][2])
            for before, run, after in zip(runs, runs[1:], runs[2:])
            if not run[0][3]
        ]
    streaks_df = sequences.find_failure_streaks(df, ["key"], F.col("ok"))
    assert_same_rows(
        streaks_df.select(
            "last_success.fetch_id",
            "first_failure.fetch_id",
            "n_failed",
            "next_success.fetch_id",
        ),
        expected,
    )


def test_count_outcomes_reports_failures_since_last_success(requests):
    df, rows_by_key = requests
    for cutoff_minutes in (130, 290, 9000):
        cutoff = datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(
            minutes=cutoff_minutes
        )
        outcomes = {
            key: [row[3] for row in rows if row[1] < cutoff]
            for key, rows in rows_by_key.items()
        }
        expected = [
            (key, sum(ok_flags), ok_flags.count(False), ok_flags[::-1].index(True))
            for key, ok_flags in outcomes.items()
        ]
        assert_same_rows(
            sequences.count_outcomes(
                df.filter(F.col("requested_at") < cutoff), ["key"], F.col("ok")
            ),
            expected,
        )


def test_salted_left_join_distributes_hot_and_null_keys_and_preserves_rows(
    spark, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN null ELSE id END AS key"
    )
    dimension_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_left_join(fact_df, dimension_df, "key", spread_by="id")
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", "left"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 30_000 / 4
    )


def test_id_prefilter_falls_back_above_broadcast_limit(spark, monkeypatch):
    df = spark.range(10)
    assert joins.build_id_prefilter(spark.range(3), "id")(df).count() == 3
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 2)
    assert joins.build_id_prefilter(spark.range(3), "id")(df).count() == 3
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 0)
    assert joins.build_id_prefilter(spark.range(3), "id")(df) is df


@pytest.mark.parametrize("batch_size", [3, 10_000])
def test_resolve_roots_handles_deep_chains_missing_parents_and_cycles(
    spark, settings, batch_size
):
    settings(MAX_RECORDS_PER_BATCH_CONF, batch_size)
    ids = random.Random(3).sample(range(-500, 500), 800)
    rooted = ids[:300]
    orphaned = ids[300:500]
    cycle = ids[500:700]
    cycle_descendants = ids[700:799]
    edges = [
        *zip(rooted, [None, *rooted]),
        *zip(orphaned, [9999, *orphaned]),
        *zip(cycle, [cycle[-1], *cycle]),
    ]
    edges += [
        *zip(cycle_descendants, [cycle[0], *cycle_descendants]),
        (ids[799], ids[799]),
    ]
    expected = [(node, "rooted", rooted[0], depth) for depth, node in enumerate(rooted)]
    expected += [
        (node, "broken", orphaned[0], depth) for depth, node in enumerate(orphaned)
    ]
    expected += [(node, "ring", None, None) for node in ids[500:]]
    assert_same_rows(
        resolve_roots(spark.createDataFrame(edges, "node long, up long"), "node", "up"),
        expected,
    )


@pytest.mark.parametrize("batch_size", [1, 10_000])
def test_find_minimal_keys_is_exact_regardless_of_batch_size(
    spark, settings, batch_size
):
    settings(MAX_RECORDS_PER_BATCH_CONF, batch_size)
    rng = random.Random(5)
    rows = {
        (
            rng.randrange(2),
            *(rng.choice([None, *range(size)]) for size in (1, 3, 9, 30, 60)),
        )
        for _ in range(70)
    }
    column_sets = [
        set(columns)
        for size in range(1, 6)
        for columns in combinations(range(1, 6), size)
    ]
    unique_keys = [
        key
        for key in column_sets
        if len({(row[0], *(row[i] for i in key)) for row in rows}) == len(rows)
    ]
    expected = sorted(
        [f"c{i}" for i in sorted(key)]
        for key in unique_keys
        if not any(other < key for other in unique_keys)
    )
    df = spark.createDataFrame(
        [*rows, *rows], "s int, c1 int, c2 int, c3 int, c4 int, c5 int"
    )
    assert find_minimal_keys(df, df.columns[1:], within="s") == expected


def test_value_counts_processes_large_payload_in_chunks(spark):
    n_rows = 250_000
    table = pa.table(
        {
            "code": [None if row % 5 == 0 else f"c{row % 3}" for row in range(n_rows)],
            "n": range(n_rows),
        }
    )
    bodies = [
        (1, to_arrow_stream(table)),
        (2, to_arrow_stream(table[:0])),
        (3, b"made-up corrupt body"),
        (4, None),
    ]
    reads_df = spark.createDataFrame(bodies, "fetch_id long, body binary").withColumn(
        "names", F.array(F.lit("code"))
    )
    counts_df = value_counts(reads_df, ["fetch_id"], only="names")
    assert counts_df.agg(F.max("n")).first()[0] < n_rows / 5
    expected = [
        (1, "code", value, n) for value, n in Counter(table["code"].to_pylist()).items()
    ]
    assert_same_rows(
        counts_df.groupBy("fetch_id", "name", "value").sum("n"),
        [*expected, (2, "code", None, 0)],
    )
