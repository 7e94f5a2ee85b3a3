"""Test approximations against exact results and evaluate models on held-out data."""

import json
import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pyarrow as pa
import pytest

from snapdock.plans.monitoring import health, read_times
from snapdock.plans.payloads import anomalies, comparisons, renames
from snapdock.plans.snapshots import profiling
from tests import brute_force, odd_tables
from tests.helpers import (
    to_arrow_stream,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir", "large_dir"]
)


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """High-cardinality data that forces every sketch to approximate. Snapshots 3 and 4 match; 5 and 6 are empty."""
    rng = random.Random(2)

    def make_posting(n):
        account_id = 1 if n % 3 == 0 else 2 if n % 97 == 0 else 3 if n % 211 == 0 else n
        return dict(
            document_id=n,
            line_no=n % 7 or None,
            account_id=account_id,
            posted_on=date.fromordinal(700_000 + n % 90),
        )

    ids_by_snapshot = {
        1: range(60_000),
        2: range(20_000, 90_000),
        3: range(80_000),
        4: range(79_999, -1, -1),
        7: range(50_000),
    }
    postings = [
        dict(make_posting(n), snapshot_id=i, row_id=i * 10**6 + n)
        for i, ids in ids_by_snapshot.items()
        for n in ids
    ]
    reads = [
        dict(
            fetch_id=i,
            table_name="t",
            http_status=200,
            elapsed_ms=int(rng.lognormvariate(7, 2)),
            body=b"x" * (i % 300),
        )
        for i in range(60_000)
    ]
    snapshot_log = [
        dict(snapshot_id=i, taken_at=odd_tables.START, complete=True)
        for i in range(1, 8)
    ]
    data_dir = tmp_path_factory.mktemp("large")
    for part in range(3):
        odd_tables.write(
            data_dir,
            {"posting_snapshots": postings[part::3], "read_responses": reads[part::3]},
        )
    return odd_tables.write(data_dir, {"snapshot_log": snapshot_log})


def postings_by_snapshot(data_dir):
    complete_ids = sorted(
        row["snapshot_id"]
        for row in read_table_rows(data_dir, "snapshot_log")
        if row["complete"]
    )
    return complete_ids, brute_force.group_by_key(
        read_table_rows(data_dir, "posting_snapshots"), lambda row: row["snapshot_id"]
    )


@parametrize_datasets
def test_approx_cardinality_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, postings = postings_by_snapshot(data_dir)
    estimates = collect_rows(profiling.approx_column_cardinality(spark, data_dir))
    assert len(estimates) == 8 * len(postings)
    for snapshot_id, name, n_rows, n_nulls, estimate in estimates:
        values = [row[name] for row in postings[snapshot_id]]
        exact = len(set(values) - {None})
        assert (n_rows, n_nulls) == (len(values), values.count(None))
        assert abs(estimate - exact) <= 0.05 * exact


@parametrize_datasets
def test_approx_hot_keys_includes_all_frequent_keys_and_no_rare_keys(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    complete_ids, postings = postings_by_snapshot(data_dir)
    rows = postings[complete_ids[-1]] if complete_ids else []
    exact = Counter(
        (name, str(row[name]))
        for row in rows
        for name in profiling.HOT_KEY_COLUMNS
        if row[name] is not None
    )
    hot_keys = {
        (name, value): counts
        for name, value, *counts in collect_rows(
            profiling.approx_hot_keys(spark, data_dir)
        )
    }
    assert {key for key, n in exact.items() if n > 0.01 * len(rows)} <= hot_keys.keys()
    for key, (estimate, n_rows) in hot_keys.items():
        assert (
            n_rows == len(rows)
            and exact[key] >= 0.005 * n_rows
            and abs(estimate - exact[key]) <= 0.005 * n_rows
        )


@parametrize_datasets
def test_approx_overlap_is_within_tolerance_and_exact_for_equal_or_empty_snapshots(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    complete_ids, postings = postings_by_snapshot(data_dir)
    row_sets = {
        i: {
            tuple(row[name] for name in profiling.POSTING_COLUMNS)
            for row in postings[i]
        }
        for i in complete_ids
    }
    overlaps = sorted(collect_rows(profiling.approx_snapshot_overlap(spark, data_dir)))
    assert [pair[:2] for pair in overlaps] == list(combinations(complete_ids, 2))
    for earlier_id, later_id, overlap in overlaps:
        a, b = row_sets[earlier_id], row_sets[later_id]
        exact = len(a & b) / len(a | b) if a or b else 1
        assert abs(overlap - exact) <= (0 if exact in (0, 1) else 0.03)


@parametrize_datasets
def test_approx_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    reads = {
        row["fetch_id"]: row
        for row in read_table_rows(data_dir, "read_responses")
        if (row["http_status"] or 400) < 400
    }
    reads_by_table = brute_force.group_by_key(
        reads.values(), lambda row: row["table_name"]
    )
    latency_stats = health.approx_read_latency(spark, data_dir).collect()
    assert len(latency_stats) == len(reads_by_table)
    for row in latency_stats:
        times = [read["elapsed_ms"] for read in reads_by_table[row.table_name]]
        sizes = [len(read["body"] or b"") for read in reads_by_table[row.table_name]]
        assert (row.n_reads, row.max_ms) == (len(times), max(times))
        for p, value, values in [
            (0.5, row.p50_ms, times),
            (0.95, row.p95_ms, times),
            (0.99, row.p99_ms, times),
            (0.95, row.p95_bytes, sizes),
        ]:
            assert value in values
            assert sum(v < value for v in values) <= (p + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (p - 0.01) * len(values)


def test_read_time_model_beats_median_baseline_on_holdout(spark, sample_dir):
    reads = [
        read
        for read in brute_force.load(sample_dir).read
        if read.answered and read.elapsed_ms >= 0
    ]
    median = statistics.median(
        read.elapsed_ms for read in reads if read.requested_at < read_times.TRAINING_END
    )
    scored = read_times.read_time_model(spark, sample_dir).collect()
    assert sorted(row.fetch_id for row in scored) == sorted(
        r.id for r in reads if r.requested_at >= read_times.TRAINING_END
    )

    def mean_abs_log_error(predict):
        return statistics.mean(
            abs(math.log1p(predict(row)) - math.log1p(row.elapsed_ms)) for row in scored
        )

    assert mean_abs_log_error(lambda row: row.predicted_ms) <= 0.6 * mean_abs_log_error(
        lambda row: median
    )


@pytest.mark.parametrize("has_past", [True, False])
def test_read_time_model_avoids_data_leakage_and_handles_unseen_tables(
    spark, odd_dir, tmp_path, has_past
):
    train = [
        row
        for row in read_table_rows(odd_dir, "read_responses")
        if row["requested_at"] < read_times.TRAINING_END
    ]
    predictions = []
    for elapsed_ms in (1, 10**6):
        base_read = dict(
            requested_at=read_times.TRAINING_END, http_status=200, elapsed_ms=elapsed_ms
        )
        sources = [(0, "Customers"), (0, "unseen"), (-1, "unseen")]
        holdout = [
            dict(base_read, fetch_id=-i, connection_id=c, table_name=name)
            for i, (c, name) in enumerate(sources)
        ]
        data_dir = odd_tables.write(
            tmp_path / str(elapsed_ms), {"read_responses": holdout + train * has_past}
        )
        predictions.append(
            sorted(
                collect_rows(
                    read_times.read_time_model(spark, data_dir).select(
                        "fetch_id", "predicted_ms"
                    )
                )
            )
        )
    assert [value for _, value in predictions[0]] == pytest.approx(
        [value for _, value in predictions[1]]
    )
    assert len(predictions[0]) == 3 and all(
        0 <= value < 1000 for _, value in predictions[0]
    )


def fetch(table, day):
    requested_at = odd_tables.START + timedelta(days=day)
    return dict(
        fetch_id=table * 100 + day,
        connection_id=1,
        table_name=str(table),
        requested_at=requested_at,
        http_status=200,
    )


def test_refresh_intervals_estimate_change_rate_from_daily_reads(spark, tmp_path):
    rng = random.Random(6)
    rates = [0, 0.1, 0.5, 1.5]
    reads = []
    for table, rate in enumerate(rates):
        version = 0
        for day in range(1000):
            version += rng.random() > math.exp(-rate)
            reads.append(
                dict(
                    fetch(table, day),
                    fetch_id=len(reads),
                    body=to_arrow_stream({"version": [version]}),
                )
            )
    actual = comparisons.refresh_intervals(
        spark, odd_tables.write(tmp_path, {"read_responses": reads})
    )
    actual = actual.orderBy("table_name").collect()
    assert [row.changes_per_day for row in actual] == pytest.approx(rates, rel=0.2)
    assert [row.suggested_days for row in actual] == pytest.approx(
        [4, 4, math.log(2) / 0.5, math.log(2) / 1.5], rel=0.2
    )


def test_refresh_intervals_count_unchanged_reads(spark, data_dir):
    log = brute_force.load(data_dir)
    sizes = {read.id: read.n_bytes for read in log.read}
    expected = []
    for source, pairs in brute_force.group_by_key(
        brute_force.unchanged_snapshots(log), lambda pair: pair[1:3]
    ).items():
        unchanged_sizes = [sizes[pair[0]] for pair in pairs if pair[-1]]
        expected.append(
            (*source, len(pairs), len(unchanged_sizes), sum(unchanged_sizes))
        )
    intervals_df = comparisons.refresh_intervals(spark, data_dir)
    assert_same_rows(intervals_df.select(*intervals_df.columns[:5]), expected)


def test_anomaly_model_flags_only_injected_anomalies(spark, tmp_path):
    rng, reads, injected = random.Random(4), [], {}
    for table in range(60):
        # Vary the size, null rate and change rate by table so that no fixed threshold can isolate the anomalies.
        size, null_rate, churn = (
            rng.choice([60, 300, 1500]),
            rng.choice([0, 0.2, 0.5]),
            rng.choice([0.01, 0.1, 0.15]),
        )
        values = [None] * size
        for day in range(9):
            values = [
                rng.random() if not day or rng.random() < churn else value
                for value in values
            ]
            values += [rng.random() for _ in range(rng.randrange(size // 20))]
            columns = {
                "id": list(range(len(values))),
                "value": [None if v < null_rate else v for v in values],
            }
            if day == 6 and table % 2:
                injected[table * 100 + day] = reason = [
                    "row count",
                    "nulls in value",
                    "change rate",
                ][table // 2 % 3]
                columns = {
                    "row count": {
                        name: column[: size // 5] for name, column in columns.items()
                    },
                    "nulls in value": columns
                    | {"value": pa.nulls(len(values), pa.float64())},
                    "change rate": columns | {"id": [-i for i in columns["id"]]},
                }[reason]
            reads.append(dict(fetch(table, day), body=to_arrow_stream(columns)))
    data_dir = odd_tables.write(tmp_path, {"read_responses": reads + reads[:9]})
    scored = anomalies.snapshot_anomaly_model(spark, data_dir).collect()
    flagged = {row.fetch_id: row.reason for row in scored if row.verdict == "anomalous"}
    assert (
        len(scored) == len(reads) and sum(row.verdict == "new" for row in scored) == 60
    )
    assert flagged.keys() == injected.keys()
    assert sum(
        flagged[fetch_id] == reason for fetch_id, reason in injected.items()
    ) >= 0.8 * len(injected)


def test_anomaly_model_flags_dropped_columns_but_not_new_or_transient_columns_or_initial_load(
    spark, tmp_path
):
    ids = list(range(50))
    snapshots = [{"id": ids[:0]}, {"id": ids}, {"id": ids}, {"id": ids, "stray": ids}]
    snapshots += [{"id": ids, "new": ids}] * 3 + [{"new": ids}]
    reads = [
        dict(fetch(0, day), body=to_arrow_stream(columns))
        for day, columns in enumerate(snapshots)
    ]
    scored_df = anomalies.snapshot_anomaly_model(
        spark, odd_tables.write(tmp_path, {"read_responses": reads})
    )
    assert collect_rows(
        scored_df.filter("verdict = 'anomalous'").select("fetch_id", "reason")
    ) == [(7, "nulls in id")]


def test_anomaly_model_classifies_every_valid_edge_case_read(spark, odd_dir):
    scored = anomalies.snapshot_anomaly_model(spark, odd_dir).collect()
    assert sorted(row.fetch_id for row in scored) == sorted(
        read.id for read in brute_force.load(odd_dir).good_reads
    )
    assert all(row.verdict == "new" or math.isfinite(row.score) for row in scored)


def test_rename_matching_distinguishes_renames_from_drops_and_additions(
    spark, tmp_path
):
    ids = list(range(30))
    words = [f"w{i}" for i in range(30)]
    alt_words = [f"x{i}" for i in range(30)]
    flags = [i % 2 == 0 for i in ids]
    empty_column = pa.array([], pa.string())
    cases = [
        (
            {"Id": ids, "Note": words},
            {"Comment": words[::-1], "Id": ids},
            [("renamed", "Note", "Comment")],
        ),
        (
            {"Zip": ids},
            {"ZipCode": list(map(str, ids))},
            [("renamed", "Zip", "ZipCode")],
        ),
        ({"Note": words}, {"Comment": empty_column}, [("renamed", "Note", "Comment")]),
        (
            {"Note": ids},
            {"Comment": empty_column},
            [("dropped", "Note", None), ("added", None, "Comment")],
        ),
        (
            {"Label": empty_column},
            {"label": empty_column},
            [("renamed", "Label", "label")],
        ),
        ({"Active": flags}, {"IsActive": flags}, [("renamed", "Active", "IsActive")]),
        (
            {"a": words, "b": alt_words},
            {"c": alt_words, "d": words},
            [("renamed", "a", "d"), ("renamed", "b", "c")],
        ),
        (
            {"City": words},
            {"Town": words, "Other": words[:9] + alt_words[9:]},
            [("renamed", "City", "Town"), ("added", None, "Other")],
        ),
        (
            {"Place": words},
            {"Segment": alt_words},
            [("dropped", "Place", None), ("added", None, "Segment")],
        ),
        (
            {"Paid": flags, "Id": ids},
            {"Id": ids, "Member": flags},
            [("dropped", "Paid", None), ("added", None, "Member")],
        ),
        ({"Id": ids}, {"Id": ids}, []),
        (
            {
                f"old{n}": ["common", *(f"{n}-{word}" for word in words)]
                for n in range(300)
            },
            {
                f"new{n}": ["common", *(f"{299 - n}-{word}" for word in words)]
                for n in range(300)
            },
            [("renamed", f"old{n}", f"new{299 - n}") for n in range(300)],
        ),
    ]
    log = {"schema_responses": [], "read_responses": []}
    for table, (*snapshots, _) in enumerate(cases):
        for day, snapshot in enumerate(map(pa.table, snapshots)):
            declared_columns = [
                {"name": field.name, "type": brute_force.arrow_type_name(field.type)}
                for field in snapshot.schema
            ]
            log["schema_responses"] += [
                dict(fetch(table, day), body=json.dumps({"columns": declared_columns}))
            ] * 2
            log["read_responses"] += [
                dict(fetch(table, day), body=to_arrow_stream(snapshot))
            ] * 2
    changes_df = renames.column_rename_matching(spark, odd_tables.write(tmp_path, log))
    expected = [
        (str(table), *change)
        for table, (*_, changes) in enumerate(cases)
        for change in changes
    ]
    assert_same_rows(
        changes_df.select("table_name", "change", "old_name", "new_name"), expected
    )


def test_rename_matching_reports_each_removed_or_added_column_once(spark, data_dir):
    log = brute_force.load(data_dir)
    removed, added = [], []
    for old, new in brute_force.consecutive_pairs(
        [read for read in log.good_reads if read.id in log.schema_of]
    ):
        old_names, new_names = (
            log.schema_of[read.id].by_name.keys() for read in (old, new)
        )
        removed += [(new.id, name) for name in old_names - new_names]
        added += [(new.id, name) for name in new_names - old_names]
    changes = renames.column_rename_matching(spark, data_dir).collect()
    assert_same_rows(
        [(row.fetch_id, row.old_name) for row in changes if row.change != "added"],
        removed,
    )
    assert_same_rows(
        [(row.fetch_id, row.new_name) for row in changes if row.change != "dropped"],
        added,
    )
