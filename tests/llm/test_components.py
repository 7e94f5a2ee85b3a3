"""Tests for distributed connected components and tiled comparison of skewed buckets."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from snapdock.llm.components import connected_components
from snapdock.llm.tiles import compare_in_tiles, split_probes_and_entries
from tests.llm.helpers import index_by_id, find_connected_components, table

EDGES_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


@pytest.mark.parametrize("block_links", [10_000, 150])
def test_path_star_and_random_graphs_match_reference_union_find(spark, block_links):
    rng = random.Random(0)
    path_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(2**63 - 1, -n) for n in range(1, 400)]
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges = [
        *path_edges,
        *star_edges,
        *random_edges,
        *random_edges[:20],
        (5000, 5000),
        (-(2**63), 7000),
    ]
    actual = index_by_id(
        connected_components(table(spark, edges, EDGES_SCHEMA), block_links), "id"
    )
    assert {
        node: row["component"] for node, row in actual.items()
    } == find_connected_components(itertools.chain(*edges), edges)


def test_empty_graph_has_no_components(spark):
    assert connected_components(table(spark, [], EDGES_SCHEMA)).collect() == []


def test_compares_each_probe_entry_pair_once_in_bounded_tiles(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    schema = pa.schema(
        [
            ("bucket", pa.int64()),
            ("id", pa.int64()),
            ("is_probe", pa.bool_()),
            ("is_entry", pa.bool_()),
        ]
    )
    members = [
        (0 if n < 150 else n // 4, n, n % 3 != 0, n % 5 != 0) for n in range(200)
    ]

    def generate_pairs(batch, bounds):
        ids = batch["id"].to_numpy()
        for probes, entries in split_probes_and_entries(batch, bounds):
            left, right = zip(*itertools.product(ids[probes], ids[entries]))
            yield pa.record_batch(
                {
                    "a": left,
                    "b": right,
                    "size": [len(probes) + len(entries)] * len(left),
                }
            )

    actual = compare_in_tiles(
        table(spark, members, schema), generate_pairs, "a long, b long, size long", 10
    ).collect()
    expected = [
        (a[1], b[1]) for a in members for b in members if a[0] == b[0] and a[2] and b[3]
    ]
    assert Counter((row.a, row.b) for row in actual) == Counter(expected)
    assert max(row.size for row in actual) <= 45
