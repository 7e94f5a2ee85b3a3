"""Tests that range scans match an equivalent filter and open only the part files that overlap the range."""

import json
from datetime import date

import pyarrow as pa
import pytest

import snapdock
from tests.helpers import to_arrow_stream, assert_same_rows
from tests.stub_service import OPTIONS


@pytest.fixture
def group(spark, tmp_path, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    return snapdock.GroupPublisher(spark, str(tmp_path), part_bytes=1)


def test_range_scan_matches_filter_with_nulls_nan_and_skew(spark, group):
    value_sql = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 = 0 THEN null WHEN id % 11 = 0 THEN double('NaN') ELSE id / 9 END"
    df = spark.range(400).selectExpr("id", f"{value_sql} AS `Rate.Value`")
    group.publish("T", df, cluster_by="Rate.Value")
    for low, high, condition in [
        (7, 7, "= 7"),
        (50, None, ">= 50"),
        (None, 2.5, "<= 2.5"),
        (-9, -1, "< 0"),
    ]:
        actual_df = snapdock.range_scan(
            spark, group.options, "T", "Rate.Value", low, high, select=["id"]
        )
        assert_same_rows(actual_df, df.filter(f"`Rate.Value` {condition}").select("id"))


def test_range_scan_skips_part_files_outside_range(spark, group, tmp_path):
    df = spark.range(360).selectExpr("date_add('2025-01-01', int(id * 7 % 360)) AS day")
    group.publish("T", df, cluster_by="day")
    parts_dir = tmp_path / "tables" / "T" / "1"
    n_corrupted = 0
    for name, size in json.loads((parts_dir / "_SUCCESS").read_text())["parts"].items():
        if all(
            day.month != 3
            for day in pa.ipc.open_stream((parts_dir / name).read_bytes())
            .read_all()[0]
            .to_pylist()
        ):
            # Corrupt the part file so that the scan fails if it reads it.
            (parts_dir / name).write_bytes(b"\1" * size)
            n_corrupted += 1
    march_df = snapdock.range_scan(
        spark, group.options, "T", "day", date(2025, 3, 1), "2025-03-31"
    )
    group.publish("T", df.limit(0), cluster_by="day")
    assert march_df.count() == 31 and n_corrupted >= 15
    assert snapdock.range_scan(spark, group.options, "T", "day").count() == 0


def test_range_scan_on_service_falls_back_to_filtered_full_scan(spark, connected):
    connected.serve_table("T", [("n", "long")], to_arrow_stream({"n": [3, None, 1, 2]}))
    assert_same_rows(snapdock.range_scan(spark, OPTIONS, "T", "n", low=2), [(2,), (3,)])


def test_cluster_by_rejects_column_read_back_as_different_type(spark, group):
    with pytest.raises(ValueError, match="another type"):
        group.publish("T", spark.range(3), types={"id": "bigint"}, cluster_by="id")
