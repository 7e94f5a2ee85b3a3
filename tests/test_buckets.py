"""Tests that bucketing and Bloom filters preserve results without shuffling stored rows or unneeded bodies."""

import re

import pytest
from pyspark.sql import functions as F

from snapdock.operators import bloom, declarations, joins
from snapdock.operators.bloom import BloomFilter
from snapdock.operators.fetches import with_bodies
from snapdock.plans.ingestion.source import ingest_source
from snapdock.plans.snapshots import history, reconciliation
from snapdock.sinks.folder import GroupPublisher
from snapdock.sinks.warehouse import Table, Warehouse
from snapdock.storage import materialize
from tests import odd_tables
from tests.helpers import assert_same_rows, run_sql, read_job_sql, read_table_rows


@pytest.fixture
def plain_plans(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def nodes(plan, ancestors=()):
    """Yield each node of a physical plan with its ancestors, nearest first."""
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    yield plan, ancestors
    for index in range(plan.children().size()):
        yield from nodes(plan.children().apply(index), (plan, *ancestors))


def test_bucketing_is_preserved_across_updates_and_sessions(
    spark, warehouse, monkeypatch, plain_plans
):
    def make_df(start, stop, value):
        return spark.range(start, stop).selectExpr(
            "id AS `a key`", f"'{value}' AS value"
        )

    monkeypatch.setattr("snapdock.sinks.warehouse.MAX_UPDATES", 2)
    table = (
        warehouse.table("t")
        .bucketed_by(["a key"], 3)
        .update(make_df(0, 50, "a"), ["a key"])
    )
    initial_df = table.read()
    table.update(make_df(40, 60, "b"), ["a key"], gone=make_df(0, 5, "")).append(
        make_df(60, 62, "c")
    )
    for value in "de":
        table = Warehouse(spark, warehouse.folder.location, f"elsewhere_{value}").table(
            "t"
        )
        stored_df = table.update(make_df(55, 61, value), ["a key"]).read()
        assert "Exchange" not in get_executed_plan(stored_df.groupBy("a key").count())
        unchanged_df = (
            make_df(5, 40, "a").union(make_df(40, 55, "b")).union(make_df(61, 62, "c"))
        )
        assert_same_rows(stored_df, unchanged_df.union(make_df(55, 61, value)))
    assert table.buckets() == (["a key"], 3) and table.superseded(keep=1)
    assert_same_rows(initial_df, make_df(0, 50, "a"))


@pytest.mark.parametrize("n_partitions", [8, 13])
def test_incremental_upsert_does_not_shuffle_target_table(
    spark, odd_dir, warehouse, tmp_path, monkeypatch, settings, n_partitions
):
    log = read_table_rows(odd_dir, "snapshot_log")
    postings = read_table_rows(odd_dir, "posting_snapshots")
    log.sort(key=lambda row: row["snapshot_id"])
    update, update_dfs = Table.update, []
    monkeypatch.setattr(
        Table,
        "update",
        lambda *args, **kwargs: update_dfs.append(args[1]) or update(*args, **kwargs),
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_logged in (3, 5, len(log)):
        tables = {"snapshot_log": log[:n_logged], "posting_snapshots": postings}
        data_dir = odd_tables.write(tmp_path / str(n_logged), tables)
        merged_df = history.upsert_snapshots(spark, data_dir, warehouse)
        settings("spark.sql.shuffle.partitions", n_partitions)
    assert_same_rows(
        merged_df, run_sql(read_job_sql(history.upsert_snapshots), odd_dir)
    )
    for update_df, n_target_scans in zip(update_dfs[1:], (1, 2)):
        plan_nodes = nodes(update_df._jdf.queryExecution().executedPlan())
        paths = [
            ancestors
            for scan, ancestors in plan_nodes
            if "merged_postings" in scan.nodeName()
        ]
        assert len(paths) == n_target_scans
        for path in paths:
            steps = (node.simpleString(9) for node in path)
            assert "FullOuter" in next(
                step for step in steps if re.search("Exchange|FullOuter", step)
            )


def test_tables_bucketed_by_primary_key_join_in_sql_without_shuffle(
    spark, warehouse, tmp_path, plain_plans
):
    publisher = GroupPublisher(spark, str(tmp_path / "group"))
    keys = {
        "a": ["Item.Id"],
        "b": ["Item.Id", "Item.Id"],
        "unkeyed": [],
        "miskeyed": ["absent"],
    }
    for name, key in keys.items():
        publisher.publish(
            name,
            spark.range(100).selectExpr("nullif(id, 7) AS `Item.Id`", "1 AS n"),
            primary_keys=key,
        )
    publisher.publish_listing(keys)
    assert [
        row.n_rows
        for row in ingest_source(
            spark, publisher.options, warehouse, n_buckets=4
        ).collect()
    ] == [100] * 4
    joined_df = spark.sql(
        f"SELECT * FROM {warehouse.database}.a JOIN {warehouse.database}.b USING (`Item.Id`)"
    )
    assert "Exchange" not in get_executed_plan(joined_df) and joined_df.count() == 99
    assert [bool(warehouse.table(name).buckets()) for name in keys] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "max_bytes, most_passing", [(bloom.MAX_FILTER_BYTES, 0.006), (1 << 15, 0.12)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_bytes, most_passing
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", max_bytes)
    ids_df = spark.range(-250_000, 250_000, 10).selectExpr("int(id) AS id")
    df = spark.range(-250_000, 250_000)
    bloom_filter = BloomFilter.of(ids_df, "id", 50_000)
    n_members, n_passing = (
        bloom_filter.passing(df, "id")
        .selectExpr("count_if(id % 10 = 0)", "count(*)")
        .first()
    )
    assert n_members == 50_000 and n_passing - n_members < most_passing * 450_000
    assert bloom_filter.stopped(df, "id").count() == 500_000 - n_passing
    masked_df = bloom_filter.blanked(
        df.withColumn("body", F.lit("heavy")), "id", "body"
    )
    assert masked_df.columns == ["id", "body"]
    assert tuple(masked_df.selectExpr("count(*)", "count(body)").first()) == (
        500_000,
        n_passing,
    )
    assert (
        bloom_filter.pages.agg(F.sum(F.size("_words"))).first()[0]
        == bloom_filter.n_words
        <= max_bytes / 8
    )


def test_unneeded_bodies_are_filtered_before_shuffle_above_broadcast_limit(
    spark, monkeypatch, plain_plans
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 10)
    reads_df = materialize(
        spark.range(100_000).selectExpr("id AS fetch_id", "binary(string(id)) AS body")
    )
    selected_df = with_bodies(
        materialize(spark.range(0, 100_000, 20).toDF("fetch_id")), reads_df
    )
    assert sorted(int(row.body) for row in selected_df.collect()) == list(
        range(0, 100_000, 20)
    )
    plan_nodes = nodes(selected_df._jdf.queryExecution().executedPlan())
    exchanges = [node for node, _ in plan_nodes if node.nodeName() == "Exchange"]
    assert (
        5000
        <= max(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )
        < 5000 + 950
    )


def test_primary_key_check_filters_valid_postings_before_shuffle(
    spark, tmp_path, plain_plans
):
    postings = [
        dict(row_id=n, snapshot_id=1, document_id=n % 19_900, line_no=1, memo=str(n))
        for n in range(20_000)
    ]
    report_df = reconciliation.check_primary_key(
        spark, odd_tables.write(tmp_path, {"posting_snapshots": postings})
    )
    assert_same_rows(
        report_df.collect(), [(1, n, 1, "duplicate", 2, 2) for n in range(100)]
    )
    plan_nodes = nodes(report_df._jdf.queryExecution().executedPlan())
    exchanges = [node for node, _ in plan_nodes if node.nodeName() == "Exchange"]
    assert (
        200
        <= max(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )
        < 200 + 198
    )


def test_key_violation_filter_is_bounded_and_has_no_false_negatives(
    spark, monkeypatch, plain_plans
):
    monkeypatch.setattr(declarations, "KEY_FILTER_CAPACITY", 100)
    for n_dups in (100, 5000):
        df = spark.range(10_000 + n_dups).selectExpr("id % 10000 AS `a.key`")
        candidates_df = declarations.find_key_violation_candidates(df, ["a.key"])
        assert_same_rows(
            [row for row in candidates_df.collect() if row[0] < n_dups],
            [(n,) for n in range(n_dups)] * 2,
        )
        plan_nodes = nodes(candidates_df._jdf.queryExecution().executedPlan())
        broadcasts = [
            node for node, _ in plan_nodes if node.nodeName() == "BroadcastExchange"
        ]
        assert [
            node.metrics().apply("numOutputRows").value() for node in broadcasts
        ] == [1]
