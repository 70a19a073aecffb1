"""Pairwise comparison of items that share a blocking key, without materializing a row per pair.

Items are partitioned into cells of bounded load, so that items sharing keys are mostly co-located.
A tile is either a single cell or the items of two cells that have a key present in both, so any two
items with a common key are compared in exactly one tile. A task processes one tile and returns only
a spanning forest and a link count per item. A large cluster of near-duplicates is split into many
cells, which spreads its work across tasks. Counting its links requires every tile, whereas finding
its connected components requires only a few.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reloadable.llm.common.components import connected_components
from reloadable.llm.common.tasks import Columns, map_groups, repartition_by_keys
from reloadable.operators.joins import lookup_join
from reloadable.storage import CheckpointScope

CELL_LOAD = 2**19
_MAX_ITEMS_PER_CELL = 2**10
# Up to this many cells, comparing all of a region's tiles is cheaper than an initial anchor pass.
_SKEWED_REGION_CELLS = 8
_NUM_ANCHORS = 16

# Takes a tile's items and its left and right row indices; returns a left-by-right boolean matrix.
CompareFn = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def link_in_tiles(
    items: DataFrame,
    keys: Column,
    load: Column,
    compare: CompareFn,
    scratch: CheckpointScope,
    cell_load: int,
) -> DataFrame:
    """Compare the items in each tile and return one row per tile and linked item.

    ``items`` is a materialized DataFrame with an integer ``node``, the number of ``copies`` it
    represents, and any columns ``compare`` needs. ``keys`` is an array of blocking keys, and
    ``load`` is an item's size in the same unit as ``cell_load``. The result has ``node``, ``root``
    (the minimum node reachable within the tile) and ``n_links`` (the total ``copies`` of its
    neighbours in that tile).
    """
    cells = scratch.pin(
        _assign_cells(_assign_regions(items, keys, load / cell_load, scratch))
    )
    return scratch.pin(_compare_tiles(items, _assign_tiles(cells), compare))


def connect_in_tiles(
    items: DataFrame,
    keys: Column,
    load: Column,
    compare: CompareFn,
    scratch: CheckpointScope,
    cell_load: int,
) -> DataFrame:
    """Return (``node``, ``root``) edges with exactly the same components as :func:`link_in_tiles`.

    Items in a skewed region are first compared with a few anchor items. Any resulting component
    larger than a cell is labelled in the ``clan`` column, and further comparisons within it are
    skipped because they cannot change the components. The cost of a large near-duplicate cluster is
    therefore linear in its size, while all other items are still fully compared against it.
    """
    cells = scratch.pin(
        _assign_cells(_assign_regions(items, keys, load / cell_load, scratch))
    )
    skewed_cells = cells.where(F.col("n_cells") > _SKEWED_REGION_CELLS)

    def compute_edges(assignments: DataFrame) -> DataFrame:
        return scratch.pin(
            _compare_tiles(items, assignments, compare).select("node", "root")
        )

    if skewed_cells.isEmpty():
        return compute_edges(_assign_tiles(cells))
    components = connected_components(
        compute_edges(_assign_anchor_tiles(skewed_cells)), scratch
    )
    cells = scratch.pin(_assign_cells(_isolate_large_components(cells, components)))
    return compute_edges(_assign_cross_component_tiles(cells)).union(components)


def _assign_regions(
    items: DataFrame, keys: Column, load: Column, scratch: CheckpointScope
) -> DataFrame:
    """Assign a ``region`` and a ``share`` of cell capacity to each item with a shared key.

    An item's region is the representative of its representative.
    """
    node_keys = items.select("node", load.alias("load"), F.explode(keys).alias("key"))
    representatives = scratch.pin(_assign_representatives(node_keys))
    regions = lookup_join(
        representatives,
        representatives.selectExpr("node AS home", "home AS region"),
        ["home"],
        "inner",
    )
    # Decimal sums are order-independent, so a retried task produces the same cell assignment.
    share = F.greatest("load", F.lit(1 / _MAX_ITEMS_PER_CELL)).cast("decimal(18,6)")
    return regions.select("node", "keys", share.alias("share"), "region")


def _assign_representatives(node_keys: DataFrame) -> DataFrame:
    """Return the items that have shared ``keys``, each with its representative as ``home``.

    The representative is the minimum node with the item's most frequent key. This co-locates items
    with a hot key regardless of their rarer keys. If they were scattered, each additional region
    would have to be compared against all of them.
    """
    key_stats = node_keys.groupBy("key").agg(
        F.min("node").alias("home"), F.count("*").alias("n_holders")
    )
    representative = F.expr("min(struct(-n_holders, home)).home")
    return (
        lookup_join(node_keys, key_stats.where("n_holders > 1"), ["key"], "inner")
        .groupBy("node")
        .agg(representative, F.max("load"), F.collect_list("key"))
        .toDF("node", "home", "load", "keys")
    )


def _assign_cells(regions: DataFrame) -> DataFrame:
    """Hash-partition each region into ``n_cells`` cells and assign each item its ``cell``."""
    cell_counts = regions.groupBy("region").agg(
        F.expr("int(ceil(sum(share))) AS n_cells")
    )
    cell = F.expr("xxhash64(region, pmod(hash(node), n_cells))")
    return lookup_join(regions, cell_counts, ["region"], "inner").withColumn(
        "cell", cell
    )


def _isolate_large_components(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Move each component larger than a cell to its own region and record its ID in ``clan``."""
    members = cells.join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    large_components = (
        members.groupBy("component").agg(F.sum("share").alias("size")).where("size > 1")
    )
    labels = large_components.selectExpr("component", "component AS clan")
    return lookup_join(members, labels, ["component"]).selectExpr(
        "node",
        "keys",
        "share",
        "clan",
        "IF(clan IS NULL, region, xxhash64(clan)) AS region",
    )


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Pair each ``node`` and its ``cell`` with every ``partner`` cell containing one of its keys.

    This includes the node's own cell. When a rare key links a large cell to an outside item, only
    the items with that key are assigned to the extra tile.
    """
    cell_keys = _group_nodes_by_cell_key(cells, "cell")
    return _deduplicate_assignments(
        cell_keys.join(cell_keys.selectExpr("key", "cell AS partner"), "key")
    )


def _assign_cross_component_tiles(cells: DataFrame) -> DataFrame:
    """Assign tiles like :func:`_assign_tiles`, never enumerating those within a large component."""
    cell_keys = _group_nodes_by_cell_key(cells, "cell", "clan")
    partners = cell_keys.selectExpr("key", "clan AS other", "cell AS partner")
    key_components = partners.select("key", "other").distinct()
    cross_component = cell_keys.join(key_components, "key").where(
        "(clan = other) IS NOT TRUE"
    )
    return _deduplicate_assignments(
        lookup_join(cross_component, partners, ["key", "other"], "inner")
    )


def _group_nodes_by_cell_key(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Collect the ``nodes`` for each cell and ``key``."""
    node_keys = cells.select("node", *group_cols, F.explode("keys").alias("key"))
    return node_keys.groupBy(*group_cols, "key").agg(
        F.collect_list("node").alias("nodes")
    )


def _deduplicate_assignments(cell_pairs: DataFrame) -> DataFrame:
    """Deduplicate tile assignments. Group size is bounded by the keys of one cell's items."""
    nodes = F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes")
    tile_sides = cell_pairs.groupBy("cell", "partner").agg(nodes)
    return tile_sides.select(F.explode("nodes").alias("node"), "cell", "partner")


def _assign_anchor_tiles(cells: DataFrame) -> DataFrame:
    """Pair each cell with a few anchors: items in its region that have many shared keys.

    Anchors are also compared with each other, so a cluster spanning regions forms one component.
    """
    anchors = cells.groupBy(
        "region", F.pmod(F.xxhash64("node"), F.lit(_NUM_ANCHORS))
    ).agg(F.expr("max_by(node, struct(size(keys), node)) AS node"))
    cell_anchors = cells.select("region", "cell").distinct().join(anchors, "region")
    # The bitwise complement of a cell ID identifies the anchor side of its tile.
    cell_members = cells.selectExpr("node", "cell", "~cell AS partner")
    anchor_cells = cells.join(anchors, "node", "left_semi").withColumn(
        "cell", F.xxhash64("region")
    )
    # Anchors from the same region are already compared in the cell-to-anchor tiles.
    cross_region = _assign_tiles(anchor_cells).where("cell != partner")
    return cell_members.union(cell_anchors.selectExpr("node", "~cell", "cell")).union(
        cross_region
    )


def _compare_tiles(
    items: DataFrame, assignments: DataFrame, compare: CompareFn
) -> DataFrame:
    tiled_items = items.join(assignments, "node").withColumns(
        {"low": F.least("cell", "partner"), "high": F.greatest("cell", "partner")}
    )
    tile_keys = ["low", "high"]
    schema = "node BIGINT, root BIGINT, n_links BIGINT"
    return map_groups(
        repartition_by_keys(tiled_items, tile_keys),
        tile_keys,
        partial(_link_tile_nodes, compare),
        schema,
    )


def _link_tile_nodes(compare: CompareFn, tile: pa.Table) -> Columns:
    nodes, copies, cell, low, high = (
        tile[name].to_numpy() for name in ("node", "copies", "cell", "low", "high")
    )
    left = np.flatnonzero(cell == low)
    right = np.flatnonzero(cell == high)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[left[:, None], right] = compare(tile, left, right) & (
        nodes[left, None] != nodes[right]
    )
    adjacency |= adjacency.T
    has_links = adjacency.any(axis=1)
    return {
        "node": nodes[has_links],
        "root": _find_roots(nodes, adjacency)[has_links],
        "n_links": np.einsum("ij,j", adjacency, copies)[has_links],
    }


def _find_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in nodes.argsort():
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
