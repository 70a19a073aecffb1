from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reloadable.llm.common.components import connected_components
from reloadable.llm.common.tiles import connect_in_tiles, link_in_tiles
from reloadable.storage import CheckpointScope
from tests.llm.support import reference_connected_components


def compute_components(
    spark, positions: list[int], items_per_cell: int
) -> tuple[dict, int]:
    """Return each node's connected component and the number of pairs compared.

    All items share one blocking key and are linked if their positions differ by at most 1.
    """
    n_pairs = spark.sparkContext.accumulator(0)

    def compare(tile, left, right):
        n_pairs.add(len(left) * len(right))
        tile_positions = tile["place"].to_numpy()
        return np.abs(tile_positions[left, None] - tile_positions[right]) <= 1

    rows = [(node, 1, position) for node, position in enumerate(positions)]
    with CheckpointScope() as checkpoints:
        items = checkpoints.pin(
            spark.createDataFrame(rows, "node LONG, copies LONG, place LONG")
        )
        edges = connect_in_tiles(
            items, F.lit([7]), F.lit(1), compare, checkpoints, items_per_cell
        )
        components = dict(connected_components(edges, checkpoints).collect())
    return {
        node: components.get(node, node) for node in range(len(positions))
    }, n_pairs.value


def test_large_group_needs_few_comparisons_per_item(spark):
    components, n_pairs = compute_components(spark, [0] * 20_000, items_per_cell=100)
    assert set(components.values()) == {0}
    assert n_pairs <= 16 * 20_000


def test_components_match_reference_for_dense_clusters_and_outliers(spark):
    # Two clusters connect only through boundary nodes, a chain is attached to the third, and the
    # remaining nodes are disconnected from all three.
    positions = (
        [0] * 150
        + [3] * 150
        + [1, 2]
        + [20] * 100
        + list(range(21, 30))
        + [50, 51, 60, 70]
    )
    nodes = range(len(positions))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if abs(positions[a] - positions[b]) <= 1
    ]
    components, _ = compute_components(spark, positions, items_per_cell=20)
    assert components == reference_connected_components(nodes, edges)


@pytest.mark.parametrize("in_tiles", [connect_in_tiles, link_in_tiles])
def test_items_outside_large_group_are_compared_only_on_shared_keys(spark, in_tiles):
    n_tile_rows = spark.sparkContext.accumulator(0)

    def compare(tile, left, right):
        n_tile_rows.add(tile.num_rows)
        key_sets = [set(item_keys) for item_keys in tile["keys"].to_pylist()]
        return np.array(
            [[bool(key_sets[a] & key_sets[b]) for b in right] for a in left]
        )

    # 300 items share one key. Each of 50 outside pairs shares another key with one of those items.
    keys = [[-n] for n in range(1, 51)] + [[-n, n] for n in range(1, 51)]
    keys += [[0, n] for n in range(1, 301)]
    rows = [(node, 1, item_keys) for node, item_keys in enumerate(keys)]
    with CheckpointScope() as checkpoints:
        items = checkpoints.pin(
            spark.createDataFrame(rows, "node LONG, copies LONG, keys ARRAY<LONG>")
        )
        edges = in_tiles(items, F.col("keys"), F.lit(1), compare, checkpoints, 1_000)
        components = dict(
            connected_components(edges.select("node", "root"), checkpoints).collect()
        )
        if in_tiles is link_in_tiles:
            degrees = dict(edges.groupBy("node").sum("n_links").collect())
            assert degrees == dict(
                enumerate([1] * 50 + [2] * 50 + [300] * 50 + [299] * 250)
            )
    assert components == dict.fromkeys(range(1, 400), 0)
    assert n_tile_rows.value <= 2 * len(rows)
