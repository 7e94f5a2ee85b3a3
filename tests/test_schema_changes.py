"""Tests for schema evolution jobs, including late-arriving fetches and out-of-order schema and read responses."""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from snapdock.plans.ingestion.merging import merge_group
from snapdock.plans.ingestion.time_travel import snapshot_time_travel
from snapdock.sinks.evolving import EvolvingTargets
from snapdock.sinks.generations import Generations
from snapdock.sinks.merged import MergedTargets
from snapdock.sinks.warehouse import Table, Warehouse
from snapdock.storage import Folder
from snapdock.streaming.evolution import stream_schema_evolution
from tests import brute_force, odd_tables
from tests.helpers import (
    to_arrow_stream,
    assert_same_rows,
    remove_last_checkpoint_commit,
    collect_rows,
    read_table_rows,
)


def fetch(recorder, day, **columns):
    """Record a fetch of table ``t``. Each column is passed as a ``(declared_type, *values)`` tuple."""
    schema = [
        {"name": name, "type": declared_type}
        for name, (declared_type, *_) in columns.items()
    ]
    return recorder.run(
        day,
        {
            "t": to_arrow_stream(
                {name: values for name, (_, *values) in columns.items()}
            )
        },
        schema,
    )


def day(offset):
    return odd_tables.START + timedelta(days=offset)


def test_generations_keep_their_own_schemas_and_files(
    spark, recorder, warehouse, monkeypatch
):
    def get_mtimes():
        folder = Path(warehouse.folder.path, "generation_files")
        return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}

    store = Generations(warehouse)
    snapshot_time_travel(
        spark,
        fetch(recorder, 1, Id=("byte", 1, 300), Old=("string", "x", "y")),
        warehouse,
    )
    initial_mtimes = get_mtimes()
    data_dir = fetch(recorder, 5, Id=("long", 300), New=("boolean", True))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_json", lambda *_: 1 / 0)
        snapshot_time_travel(spark, data_dir, warehouse)
    assert collect_rows(store.read(1, "t")) == [(1, "x"), (None, "y")]

    snapshot_time_travel(spark, data_dir, warehouse)
    recorder.run(4, {"t": b"made-up corrupt body"})
    snapshot_time_travel(spark, fetch(recorder, 3, Id=("date", 7)), warehouse)
    mtimes = get_mtimes()
    versions = store.manifest.versions()
    report_df = snapshot_time_travel(spark, data_dir, warehouse)
    report_df = report_df.select("generation", "valid_from", "valid_to", "null_counts")
    assert_same_rows(
        report_df,
        [
            (1, day(1), day(3), [1, 0]),
            (2, day(3), day(5), [1]),
            (3, day(5), None, [0, 0]),
        ],
    )
    assert (
        initial_mtimes.items() <= get_mtimes().items() == mtimes.items()
        and store.manifest.versions() == versions
    )

    assert store.read(1, "t", generation=2).dtypes == [("Id", "date")]
    assert store.read(1, "t", as_of=day(3) - timedelta.resolution).dtypes == [
        ("Id", "tinyint"),
        ("Old", "string"),
    ]
    assert collect_rows(store.read(1, "t", as_of=day(5).replace(tzinfo=None))) == [
        (300, True)
    ]
    with pytest.raises(LookupError):
        store.read(1, "t", as_of=day(0))


def test_schema_evolution_adds_retains_and_widens_columns(spark, recorder, warehouse):
    targets = EvolvingTargets(warehouse)
    initial_cols = dict(
        Id=("byte", 1, 300), Price=("decimal(3,1)", 1.5, None), Rate=("float", 0.5, 2.0)
    )
    initial_cols["On"] = ("boolean", True, False)
    stream_schema_evolution(spark, fetch(recorder, 5, **initial_cols), warehouse)
    location = targets.manifest.read().first().file.location
    late_cols = dict(
        Id=("long", 9),
        Gone=("date", None),
        Price=("decimal(3,3)", 0),
        Rate=("double", 0),
        On=("long", 1),
    )
    stream_schema_evolution(spark, fetch(recorder, 1, **late_cols), warehouse)
    target_df = targets.read(1, "t")
    assert target_df.dtypes == list(
        zip(late_cols, ["bigint", "date", "decimal(5,3)", "double", "string"])
    )
    assert collect_rows(target_df) == [
        (1, None, Decimal("1.5"), 0.5, "true"),
        (None, None, None, 2.0, "false"),
    ]
    assert targets.manifest.read().first().file.location == location
    assert collect_rows(
        warehouse.table("misfit_values").read().select("column_name", "n_misfits")
    ) == [("Id", 1)]


def test_stream_pairs_out_of_order_responses_across_restarts(
    spark, odd_dir, warehouse, tmp_path, monkeypatch
):
    def fail_on_last_commit(table, *args):
        return (
            1 / 0 if table.name == "waiting_fetches" else original_commit(table, *args)
        )

    def write_batch(part):
        batch = {
            table: rows[part::3] + random.Random(part).sample(rows, 20)
            for table, rows in logs.items()
        }
        return odd_tables.write(tmp_path / "tables", batch)

    logs = {
        table: read_table_rows(odd_dir, table)
        for table in ("schema_responses", "read_responses")
    }
    original_commit = Table._commit
    write_batch(0)
    stream_schema_evolution(spark, write_batch(1), warehouse, files_per_batch=1)
    assert len(warehouse.table("waiting_fetches").versions()) == 2
    remove_last_checkpoint_commit(warehouse)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_commit", fail_on_last_commit)
        stream_schema_evolution(spark, write_batch(2), warehouse)
    log = brute_force.load(odd_dir)
    result_df = stream_schema_evolution(spark, str(tmp_path / "tables"), warehouse)
    assert_same_rows(result_df, list(brute_force.stream_schema_evolution(log)))
    schema_ids, read_ids = (
        {response.id for response in responses} for responses in (log.schema, log.read)
    )
    unmatched_ids = (log.schema_of.keys() - read_ids) | (
        {read.id for read in log.good_reads} - schema_ids
    )
    assert_same_rows(
        warehouse.table("waiting_fetches").read().select("fetch_id"),
        [(n,) for n in unmatched_ids],
    )


def test_late_fetch_is_merged_in_event_time_order(spark, recorder, warehouse):
    def merge_and_read(data_dir):
        merge_group(spark, data_dir, warehouse)
        return MergedTargets(warehouse).read(1, "t")

    fetch(recorder, 1, Id=("long", 1, 3), V=("string", "first", "first"))
    merge_and_read(fetch(recorder, 4, Id=("long", 3), V=("string", "newest")))
    df = merge_and_read(
        fetch(
            recorder,
            3,
            Id=("long", 2, 3),
            V=("string", "late", "late"),
            W=("long", 7, 8),
        )
    )
    assert_same_rows(
        df, [(1, "first", None, True), (2, "late", 7, True), (3, "newest", 8, False)]
    )
    df = merge_and_read(fetch(recorder, 2, Unkeyed=("long", 0)))
    assert_same_rows(df, [(2, "late", 7, True), (3, "newest", 8, False)])


def test_out_of_order_incremental_merges_match_single_run(
    spark, odd_dir, warehouse, tmp_path, monkeypatch
):
    def fail_on_merge_log_append(table, df):
        return 1 / 0 if table.name == "merged_fetches" else original_append(table, df)

    responses = {
        table: read_table_rows(odd_dir, table)
        for table in ("schema_responses", "metadata_responses")
    }
    reads = read_table_rows(odd_dir, "read_responses")
    original_append = Table.append
    for part in range(2):
        tables = responses | {"listing_responses": [], "read_responses": reads[part::2]}
        data_dir = odd_tables.write(tmp_path / str(part), tables)
        if part:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(Table, "append", fail_on_merge_log_append)
                merge_group(spark, data_dir, warehouse)
        report_df = merge_group(spark, data_dir, warehouse)
    assert_same_rows(
        report_df, list(brute_force.merge_group(brute_force.load(odd_dir)))
    )
    merge_group(spark, odd_dir, single_run_warehouse := Warehouse.fresh(spark))
    exprs = "connection_id", "table_name", "key", "deleted", "explode(values)"
    assert_same_rows(
        *(
            MergedTargets(wh).rows().selectExpr(*exprs)
            for wh in (warehouse, single_run_warehouse)
        )
    )


def test_merge_writes_only_changed_keys(spark, recorder, warehouse):
    def merge_and_list_files(day_offset, ids, values):
        merge_group(
            spark,
            fetch(recorder, day_offset, Id=("long", *ids), V=("long", *values)),
            warehouse,
        )
        return {
            file
            for file in warehouse.table("merged_targets").read().inputFiles()
            if "_replaced_keys" not in file
        }

    before = merge_and_list_files(1, range(100), [0] * 100)
    after = merge_and_list_files(2, range(1, 101), [1] + [0] * 99)
    written_df = (
        spark.read.parquet(*after - before)
        .filter("header IS NULL")
        .select("key", "deleted")
    )
    assert_same_rows(written_df, [("0", True), ("1", False), ("100", False)])
