"""Tests that posting routing finds all shared keys and bounds cell size regardless of key skew or corpus size."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from snapdock.llm.postings import (
    POSTINGS_PER_KEY,
    RoutingPlan,
    relay,
    find_shared_key_members,
    unpack_postings,
)


@pytest.mark.parametrize(
    "n_cells, expected",
    [
        (1, (1, 1)),
        (4096, (4096, 1)),
        (4097, (65, 2)),
        (16_000_000, (4000, 2)),
        (10**9, (1000, 3)),
    ],
)
def test_routing_plan_uses_fewest_levels_to_cover_all_cells(n_cells, expected):
    assert RoutingPlan.to(n_cells, 4096) == RoutingPlan(*expected)


@pytest.mark.parametrize(
    "routes",
    [RoutingPlan(1, 1), RoutingPlan(64, 1), RoutingPlan(8, 2), RoutingPlan(3, 4)],
    ids=str,
)
def test_finds_all_shared_key_members_for_any_level_count(spark, routes):
    key_expr = "CASE WHEN id % 3 = 0 THEN -7 WHEN id % 3 = 1 THEN xxhash64(id % 1500) ELSE xxhash64(id) END AS key"
    postings_df = spark.range(0, 9000, 1, 6).selectExpr(
        key_expr, "xxhash64(id % 6000, 1) AS hash"
    )

    def extract_postings(batches):
        return (
            (batch["key"].to_numpy(), batch["hash"].to_numpy()) for batch in batches
        )

    hashes_by_key = defaultdict(set)
    for row in postings_df.collect():
        hashes_by_key[row.key].add(row.hash)
    expected = {
        (min(hashes), member)
        for hashes in hashes_by_key.values()
        if len(hashes) > 1
        for member in hashes
    }
    assert sorted(
        map(
            tuple,
            find_shared_key_members(postings_df, extract_postings, routes).collect(),
        )
    ) == sorted(expected)


@pytest.mark.parametrize("n_partitions", [64, 512])
def test_rows_stay_densely_packed_and_hot_key_stays_bounded_as_corpus_grows(
    n_partitions,
):
    routes = RoutingPlan.to(n_partitions, 8)
    rng = np.random.default_rng(0)
    hot_key = 5

    def generate_routed_batch(partition):
        keys, hashes = rng.integers(-(2**62), 2**62, (2, 600))
        keys[:200] = hot_key
        return routes.deal(np.sort(keys), hashes, routes.entrance(partition), 0)

    batches = list(map(generate_routed_batch, range(n_partitions)))
    for level in range(1, routes.n_levels + 1):
        rows = pa.concat_batches(batches).sort_by(
            [("bucket", "ascending"), ("tile", "ascending")]
        )
        tile_ids = 2 * rows["bucket"].to_numpy() + rows["tile"].to_numpy()
        bounds = np.flatnonzero(np.diff(tile_ids, prepend=-1, append=-1))
        lookup_keys = [
            unpack_postings(rows[a:b])[0]
            for a, b in zip(bounds, bounds[1:])
            if tile_ids[a] % 2 == 0
        ]
        assert len(unpack_postings(rows)[0]) == 600 * n_partitions
        assert (
            max((keys == hot_key).sum() for keys in lookup_keys)
            <= routes.radix * POSTINGS_PER_KEY
        )
        assert (
            sum(map(len, lookup_keys)) / (tile_ids % 2 == 0).sum() >= 400 / routes.radix
        )
        batches = list(relay(rows, bounds, routes, level))
