"""Exact, distributed Euclidean minimum spanning tree (MST) of 2D points.

The MST edges in ascending order are the merges of single-linkage clustering. The tree is built in
three steps, none of which compares all pairs or loads all points into one task:

1. Duplicate points are connected at height 0 and collapsed into a single site.
2. A local MST is built for each tile and each pair of neighbouring tiles. An edge of the global
   MST is also in the MST of any subset containing both its endpoints, so the local trees contain
   the global tree, and their total edge count only slightly exceeds the number of sites.
3. Each region of sites accepts the edges known to be in the MST and contracts them. The remaining
   edges depend on the region boundaries and are deferred to larger regions.

Ties are broken by endpoint ids, which makes the tree unique.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.clustering.agglomeration import distance_matrix
from loanlens.clustering.tiles import (
    BRANCHING,
    TILE_POINTS,
    find_neighbouring_tiles,
    assign_tiles,
)
from loanlens.operators.blocks import as_matrix
from loanlens.operators.joins import join_lookup
from loanlens.runtime import checkpoint, get_parallelism

TILES_PER_REGION = 256

# An edge's endpoints are the points id_a < id_b, which belong to the contracted vertices a and b.
_EDGE_COLUMNS = ("group", "height", "id_a", "id_b", "a", "b")
_EDGES_SCHEMA = (
    "group bigint, height double, id_a bigint, id_b bigint, a bigint, b bigint"
)
_EDGE_SORT_KEYS = [(name, "ascending") for name in ("height", "id_a", "id_b")]


class UnionFind(dict):
    """Union-find over arbitrary integers. Each component's root is its smallest member."""

    def find(self, member: int) -> int:
        """Return the root of the component containing ``member``."""
        while (parent := self.get(member, member)) != member:
            self[member] = member = self.get(parent, parent)
        return member

    def join(self, first: int, second: int) -> bool:
        """Merge the components of two members. Return False if they were already connected."""
        low, high = sorted((self.find(first), self.find(second)))
        self[high] = low
        return low != high


def deduplicate_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct positions (sites) per ``group`` and zero-height edges to their duplicates.

    A site's ``id`` is the smallest point id at that position, and its ``weight`` is the point count.
    """
    sites = checkpoint(
        points.groupBy("group", "x", "y").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )
    duplicate_sites = sites.filter("weight > 1").selectExpr(
        "group", "x", "y", "id AS id_a"
    )
    edges = join_lookup(points, duplicate_sites, ["group", "x", "y"]).filter(
        "id != id_a"
    )
    return sites, edges.selectExpr("group", "0D AS height", "id_a", "id AS id_b")


def compute_mst_edges(
    points: DataFrame, points_per_tile: int = TILE_POINTS
) -> DataFrame:
    """Return MST edges (``height``, ``id_a``, ``id_b``) for each ``group`` of (``id``, ``x``, ``y``)."""
    sites, zero_edges = deduplicate_points(points)
    candidates = compute_local_mst_edges(sites, points_per_tile)
    return zero_edges.unionByName(
        select_mst_edges(candidates, sites.count(), points_per_tile)
    )


def select_mst_edges(
    edges: DataFrame, n_sites: int, points_per_tile: int = TILE_POINTS
) -> DataFrame:
    """Select the global MST edges from the output of :func:`compute_local_mst_edges`."""
    accepted_dfs = []
    region_size = TILES_PER_REGION * points_per_tile
    while region_size < n_sites:
        classified_edges = checkpoint(_run_regional_kruskal(edges, region_size))
        accepted_dfs.append(classified_edges.filter("certain"))
        # Each region relabels its own endpoint of a boundary edge, and labels never increase.
        edges = (
            classified_edges.filter("NOT certain")
            .groupBy("group", "height", "id_a", "id_b")
            .agg(F.min("a").alias("a"), F.min("b").alias("b"))
        )
        region_size *= BRANCHING
    accepted_dfs.append(checkpoint(_run_regional_kruskal(edges, region_size)))
    return reduce(DataFrame.union, accepted_dfs).select(
        "group", "height", "id_a", "id_b"
    )


def find_nearest_neighbours(
    points: DataFrame, points_per_tile: int = TILE_POINTS
) -> DataFrame:
    """Find each point's nearest neighbour within its ``group``, breaking ties by smallest id.

    A point's shortest edge is always in a local MST, so the global MST is not needed.
    """
    sites, zero_edges = deduplicate_points(points)
    return (
        zero_edges.unionByName(
            compute_local_mst_edges(sites, points_per_tile).drop("a", "b")
        )
        .selectExpr(
            "group", "height", "stack(2, id_a, id_b, id_b, id_a) AS (id, neighbour_id)"
        )
        .groupBy("group", "id")
        .agg(F.expr("min((height, neighbour_id)).neighbour_id AS neighbour_id"))
    )


def compute_local_mst_edges(
    sites: DataFrame, points_per_tile: int = TILE_POINTS, keep_ties: bool = False
) -> DataFrame:
    """Compute the MST edges of distinct sites within each tile and each pair of neighbouring tiles.

    With ``keep_ties``, also include every edge that a different tie-breaking order could select.
    """
    tiled = assign_tiles(sites, points_per_tile)
    tile_sites = tiled.select("group", "tile", "vertex", "id", "x", "y")
    replicated_sites = join_lookup(
        tile_sites, find_neighbouring_tiles(tiled), ["group", "tile"]
    )
    task_keys = ("group", "first_tile", "last_tile")
    return (
        replicated_sites.unionByName(tile_sites.withColumn("partner", F.col("tile")))
        .selectExpr(
            "*", "least(tile, partner) first_tile", "greatest(tile, partner) last_tile"
        )
        .repartition(get_parallelism(tiled.sparkSession), *task_keys)
        .groupBy(*task_keys)
        .applyInArrow(
            lambda key, table: _build_local_mst(key, table, keep_ties), _EDGES_SCHEMA
        )
    )


def _build_local_mst(key: tuple, sites: pa.Table, keep_ties: bool) -> pa.Table:
    """Build the MST of a tile or a pair of tiles. For a pair, return only the cross-tile edges."""
    sites = sites.sort_by("id")
    ids, tiles, vertices = (sites[name].to_numpy() for name in ("id", "tile", "vertex"))
    distances = distance_matrix(as_matrix(sites.select(["x", "y"])))
    edges = _build_dense_mst(distances.copy())
    if keep_ties:
        edges = _with_tied_edges(edges, distances)
    low, high = (
        edges if key[1] == key[2] else edges[tiles[edges[:, 0]] != tiles[edges[:, 1]]]
    ).T
    group = np.full(len(low), key[0].as_py())
    columns = (
        group,
        distances[low, high],
        ids[low],
        ids[high],
        vertices[low],
        vertices[high],
    )
    return pa.table(dict(zip(_EDGE_COLUMNS, columns)))


def _with_tied_edges(mst_edges: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return all edges no longer than the longest edge on the MST path between their endpoints."""
    labels = np.arange(len(distances))
    bottlenecks = np.zeros_like(distances)
    for a, b in mst_edges[np.argsort(distances[*mst_edges.T])]:
        left = np.flatnonzero(labels == labels[a])
        right = np.flatnonzero(labels == labels[b])
        bottlenecks[left[:, None], right], labels[right] = distances[a, b], labels[a]
    return np.argwhere(np.triu(distances == bottlenecks + bottlenecks.T, 1))


def _build_dense_mst(distances: np.ndarray) -> np.ndarray:
    """Run Boruvka's algorithm: add each component's shortest outgoing edge until all are connected."""
    sites = labels = np.arange(len(distances))
    components, edges = UnionFind(), []
    while len(edges) < len(sites) - 1:
        np.putmask(distances, labels[:, None] == labels, np.inf)
        nearest = distances.argmin(axis=1)
        low = np.minimum(sites, nearest)
        high = np.maximum(sites, nearest)
        order = np.lexsort((high, low, distances[sites, nearest]))
        shortest = order[np.unique(labels[order], return_index=True)[1]]
        for edge in zip(low[shortest].tolist(), high[shortest].tolist()):
            if components.join(*edge):
                edges.append(edge)
        labels = np.array([components.find(label) for label in labels.tolist()])
    return np.array(edges, dtype=int).reshape(-1, 2)


def _run_regional_kruskal(edges: DataFrame, region_size: int) -> DataFrame:
    """Run Kruskal's algorithm per region on all edges with an endpoint in that region.

    An edge is marked ``certain`` if it is a component's shortest outgoing edge. This cannot be
    determined locally once a cross-region edge has reached the component, so edges between two
    such boundary components are deferred.
    """

    def classify_edges(key: tuple, table: pa.Table) -> pa.Table:
        table = table.select(_EDGE_COLUMNS).sort_by(_EDGE_SORT_KEYS)
        region = key[0].as_py()
        endpoints = np.column_stack([table["a"], table["b"]])
        in_region = endpoints // region_size == region
        contracted = UnionFind()
        connected = UnionFind()
        boundary_roots = set()
        keep_mask = np.ones(len(endpoints), bool)
        is_certain = np.zeros(len(endpoints), bool)
        for i, ((a, b), (has_a, has_b)) in enumerate(
            zip(endpoints.tolist(), in_region.tolist())
        ):
            if not (has_a and has_b):
                boundary_roots.add(contracted.find(a if has_a else b))
            elif not connected.join(a, b):
                keep_mask[i] = False
            elif (
                not (roots := {contracted.find(a), contracted.find(b)})
                <= boundary_roots
            ):
                is_certain[i] = contracted.join(a, b)
                if roots & boundary_roots:
                    boundary_roots.add(min(roots))
        endpoints[in_region] = [
            contracted.find(vertex) for vertex in endpoints[in_region].tolist()
        ]
        columns = dict(
            zip(_EDGE_COLUMNS, table.columns), a=endpoints[:, 0], b=endpoints[:, 1]
        )
        return pa.table({**columns, "certain": is_certain}).filter(keep_mask)

    regions = f"array_distinct(array(a DIV {region_size}, b DIV {region_size}))"
    return (
        edges.withColumn("region", F.expr(f"explode({regions})"))
        .groupBy("region")
        .applyInArrow(classify_edges, f"{_EDGES_SCHEMA}, certain boolean")
    )
