"""Tests for atomic warehouse table writes and the shared storage folder."""

import tempfile
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from snapdock import storage
from snapdock.sinks.warehouse import Warehouse
from tests.helpers import assert_same_rows, collect_rows


def create_failing_df(spark):
    return spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('made-up failure'), id) AS id"
    )


def test_replace_is_atomic_and_isolated_from_existing_readers(spark, warehouse):
    table = warehouse.table("t").replace(spark.range(3), snapshot_id=1)
    name, original_df = table.register(), table.read()
    table.replace(spark.sql("SELECT 'x' AS `new column`"), snapshot_id=2).register()
    assert collect_rows(spark.sql(f"SELECT `new column` FROM {name}")) == [("x",)]
    assert original_df.count() == table.read(version=1).count() == 3
    assert table.properties() == {"snapshot_id": 2}


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("t").replace(spark.range(3), snapshot_id=1)
    name = table.register()
    with pytest.raises(PySparkException, match="made-up failure"):
        getattr(table, write)(create_failing_df(spark), snapshot_id=2)
    assert (spark.table(name).count(), table.read().count(), table.properties()) == (
        3,
        3,
        {"snapshot_id": 1},
    )


def test_replace_with_empty_df_preserves_schema(spark, warehouse):
    df = spark.sql("SELECT 1 AS n, 'x' AS text")
    empty_df = spark.table(
        warehouse.table("t").replace(df).replace(df.limit(0)).register()
    )
    assert (empty_df.dtypes, empty_df.count()) == (df.dtypes, 0)


def test_new_session_discovers_tables_from_warehouse_folder(spark, warehouse):
    warehouse.table("t").append(spark.range(2)).append(spark.range(1))
    (table,) = Warehouse(
        spark.newSession(), warehouse.folder.location, "another_name"
    ).tables()
    assert_same_rows(spark.table(table.register()), [(0,), (1,), (0,)])


def test_add_missing_adds_each_key_once(spark, warehouse):
    table = (
        warehouse.table("t")
        .add_missing(spark.range(3), ["id"])
        .add_missing(spark.range(2, 5), ["id"])
    )
    assert_same_rows(table.read(), spark.range(5))


def test_conflicting_concurrent_write_is_rejected(spark, warehouse):
    table = warehouse.table("t")

    class ConflictingDataFrame:
        schema = spark.range(1).schema
        write = SimpleNamespace(parquet=lambda _: table.replace(spark.range(2)))

    with pytest.raises(RuntimeError, match="another job"):
        table.replace(ConflictingDataFrame())
    assert table.read().count() == 2


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    table = (
        warehouse.table("t")
        .replace(spark.range(1))
        .replace(spark.range(2))
        .append(spark.range(3))
    )
    (folder,) = table.superseded(keep=1)
    assert spark.read.parquet(folder).count() == 1 and table.superseded(keep=3) == []


@pytest.mark.parametrize("name", ["../escape", "Upper", ""])
def test_invalid_table_name_is_rejected(warehouse, name):
    with pytest.raises(ValueError, match="legal"):
        warehouse.table(name)


def test_scratch_and_default_output_use_shared_folder(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(shared_folder) in file
        for file in storage.materialize(spark.range(3)).inputFiles()
    )
    assert str(shared_folder) in Warehouse.fresh(spark).folder.location


def test_cluster_session_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_shared_folder_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda folder: checkpoint_dirs.append(f"file:{folder}"),
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert storage.get_shared_folder(session) == storage.get_shared_folder(session)
    assert len(checkpoint_dirs) == 2 and str(tmp_path) in checkpoint_dirs[1]


def test_update_does_not_rewrite_existing_files_until_compaction(
    spark, warehouse, monkeypatch
):
    def create_df(*rows):
        return spark.createDataFrame(rows, "`a.key` long, value string")

    monkeypatch.setattr("snapdock.sinks.warehouse.MAX_UPDATES", 2)
    table = warehouse.table("t").update(
        create_df((1, "a"), (1, "b"), (2, "c"), (3, "d")), ["a.key"]
    )
    initial_files = set(table.read().inputFiles())
    table.update(create_df((1, "e")), ["a.key"], gone=create_df((2, None))).append(
        create_df((2, "f"))
    )
    table.update(create_df((1, "g"), (4, "h")), ["a.key"])
    assert sorted(map(tuple, table.read().collect())) == [
        (1, "g"),
        (2, "f"),
        (3, "d"),
        (4, "h"),
    ]
    assert sorted(map(tuple, table.read(2).collect())) == [(1, "e"), (3, "d")]
    assert initial_files <= set(table.read().inputFiles()) and not table.superseded(
        keep=1
    )

    table.update(create_df((3, "i")), ["a.key"], gone=create_df((4, None)))
    assert not initial_files & set(table.read().inputFiles())
    table.update(create_df((2, "j")), ["a.key"])
    assert sorted(map(tuple, spark.table(table.register()).collect())) == [
        (1, "g"),
        (2, "j"),
        (3, "i"),
    ]


def test_overlapping_actions_restore_shuffle_cleanup_config(spark, settings):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    settings(conf_key, "false")
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(storage.releasing_shuffles(spark))
        first.close()
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"


def test_compaction_limits_part_count_and_preserves_rows_and_properties(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("snapdock.sinks.warehouse.COMPACTED_PARTS", 3)
    table, part_counts = warehouse.table("t"), []
    for n in range(10):
        table.append(spark.range(n, n + 1, numPartitions=1), batch_id=n).compact()
        part_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2] and table.properties() == {
        "batch_id": 9
    }
    assert_same_rows(table.read(), spark.range(10))
