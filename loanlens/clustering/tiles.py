"""Spatial partitioning of 2D points into balanced tiles, and neighbour search between tiles.

Points are sorted along a Hilbert curve and partitioned into tiles with a fixed number of points,
so dense and sparse regions cost the same. Consecutive tiles are grouped into a bounding-box tree,
which is traversed top-down to refine candidate box pairs. A pair is pruned if some point (a
witness) is closer to both boxes than they are to each other, since no minimum spanning tree edge
can then connect them. This leaves a few neighbours per tile, regardless of the point distribution.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.blocks import as_matrix
from loanlens.operators.joins import join_group_stats
from loanlens.operators.ordering import with_row_number
from loanlens.runtime import create_local_df, materialize

TILE_POINTS = 256
BRANCHING = 16

_PARTNERS_PER_TASK = 32
_CURVE_BITS = 31
_PAIRS_SCHEMA = "group bigint, node bigint, partner bigint"

# A bounding box is stored as its four extreme points, which also serve as witnesses for pruning.
_EXTREME_POINT_AGGS = {
    "west": "min_by(west, west.x)",
    "east": "max_by(east, east.x)",
    "south": "min_by(south, south.y)",
    "north": "max_by(north, north.y)",
}


def assign_tiles(sites: DataFrame, points_per_tile: int = TILE_POINTS) -> DataFrame:
    """Add ``vertex`` (row number in Hilbert order) and the per-group ``tile`` and ``n_tiles``."""
    x_low, y_low, extent = sites.selectExpr(
        "min(x)", "min(y)", "greatest(max(x) - min(x), max(y) - min(y))"
    ).first()
    scale = (2**_CURVE_BITS - 1) / extent if extent else 0.0

    @F.pandas_udf("bigint")
    def hilbert_index_udf(x: pd.Series, y: pd.Series) -> pd.Series:
        grid_x, grid_y = (
            (coords.to_numpy() - low) * scale
            for coords, low in ((x, x_low), (y, y_low))
        )
        return pd.Series(
            _hilbert_index(grid_x.astype(np.int64), grid_y.astype(np.int64))
        )

    indexed_sites = sites.withColumn("curve", hilbert_index_udf("x", "y"))
    numbered = with_row_number(indexed_sites, ["group", "curve", "x", "y"], "vertex")
    return assign_blocks(numbered, "vertex", points_per_tile, "tile").drop("curve")


def assign_blocks(
    df: DataFrame, row_number_col: str, block_size: int, block_col: str
) -> DataFrame:
    """Split each ``group`` of consecutively numbered rows into blocks, counted in ``n_<block_col>s``."""
    group_stats = df.groupBy("group").agg(
        F.expr(f"min({row_number_col}) AS _first"),
        F.expr(f"(count(*) - 1) DIV {block_size} + 1 AS n_{block_col}s"),
    )
    block_id = F.expr(f"({row_number_col} - _first) DIV {block_size}")
    return (
        join_group_stats(df, group_stats, ["group"])
        .withColumn(block_col, block_id)
        .drop("_first")
    )


def find_neighbouring_tiles(tiled: DataFrame) -> DataFrame:
    """Return ordered pairs (``group``, ``tile``, ``partner``) of distinct neighbouring tiles."""
    points = tiled.selectExpr(
        "*", "tile AS node", *(f"(x, y) AS {side}" for side in _EXTREME_POINT_AGGS)
    )
    levels = [materialize(_compute_bounding_boxes(points, 1))]
    max_tiles = levels[0].agg(F.max("n_tiles")).first()[0] or 0
    while BRANCHING ** len(levels) < max_tiles:
        levels.append(materialize(_compute_bounding_boxes(levels[-1], BRANCHING)))

    pairs = create_local_df(tiled.sparkSession, [], _PAIRS_SCHEMA)
    for level in reversed(range(len(levels) if max_tiles > 1 else 0)):
        pairs = materialize(
            _refine_box_pairs(
                pairs, levels[level].where(f"n_tiles > {BRANCHING**level}")
            )
        )
    return pairs.withColumnRenamed("node", "tile")


def _compute_bounding_boxes(children: DataFrame, nodes_per_box: int) -> DataFrame:
    """Compute one bounding box for every ``nodes_per_box`` consecutive nodes."""
    return children.groupBy(
        "group", "n_tiles", F.expr(f"node DIV {nodes_per_box} AS node")
    ).agg(
        *(
            F.expr(agg_expr).alias(side)
            for side, agg_expr in _EXTREME_POINT_AGGS.items()
        )
    )


def _refine_box_pairs(parent_pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return pairs of ``boxes`` with the same or neighbouring parents that neither side prunes."""
    children = boxes.withColumn("parent", F.expr(f"node DIV {BRANCHING}"))
    partner_rank = F.row_number().over(
        Window.partitionBy("group", "node").orderBy("partner")
    )
    partner_assignments = parent_pairs.select(
        "group",
        F.col("node").alias("host"),
        F.floor(partner_rank / _PARTNERS_PER_TASK).alias("share"),
        F.col("partner").alias("parent"),
    )
    host_assignments = (
        children.selectExpr("group", "parent AS host", "0L AS share")
        .union(partner_assignments.drop("parent"))
        .distinct()
        .withColumn("parent", F.col("host"))
    )
    return (
        partner_assignments.unionByName(host_assignments)
        .join(children, ["group", "parent"])
        .groupBy("group", "host", "share")
        .applyInArrow(_find_close_pairs, _PAIRS_SCHEMA)
        .groupBy("group", F.expr("sort_array(array(node, partner)) AS ends"))
        .agg(F.count_distinct("node").alias("sides"))
        .where("sides = 2")
        .selectExpr(
            "group", "stack(2, ends[0], ends[1], ends[1], ends[0]) AS (node, partner)"
        )
    )


def _find_close_pairs(key: tuple, boxes: pa.Table) -> pa.Table:
    """Pair each child of the ``host`` node with the task's other boxes, unless pruned by a witness."""
    group, host, _ = (part.as_py() for part in key)
    nodes = boxes["node"].to_numpy()
    extremes = as_matrix(boxes.select(list(_EXTREME_POINT_AGGS)).flatten())
    witness_x = extremes[0::2].ravel()
    witness_y = extremes[1::2].ravel()
    (x_low, x_high), (y_low, y_high) = extremes[0:4:2], extremes[5::2]
    corner_x = np.array([x_low, x_low, x_high, x_high])[:, :, None]
    corner_y = np.array([y_low, y_high, y_low, y_high])[:, :, None]
    # Both distance arrays are indexed by (corner, source box, target box or witness).
    box_distances = np.hypot(
        corner_x - np.clip(corner_x, x_low, x_high),
        corner_y - np.clip(corner_y, y_low, y_high),
    )
    witness_distances = np.hypot(corner_x - witness_x, corner_y - witness_y) * (
        1 + 1e-9
    )
    pairs = []
    for source in np.flatnonzero(nodes // BRANCHING == host):
        closer_to_source = (
            witness_distances[:, source, None, :] < box_distances[:, source, :, None]
        ).all(axis=0)
        closer_to_target = (witness_distances < box_distances[:, :, source, None]).all(
            axis=0
        )
        is_neighbour = ~(closer_to_source & closer_to_target).any(axis=1) & (
            nodes != nodes[source]
        )
        pairs += [(group, nodes[source], partner) for partner in nodes[is_neighbour]]
    columns = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
    return pa.table(dict(zip(("group", "node", "partner"), columns)))


def _hilbert_index(grid_x: np.ndarray, grid_y: np.ndarray) -> np.ndarray:
    index = np.zeros_like(grid_x)
    for bit in reversed(range(_CURVE_BITS)):
        x_bit = grid_x >> bit & 1
        y_bit = grid_y >> bit & 1
        index = 4 * index + (3 * x_bit ^ y_bit)
        # In the two lower quadrants, the curve is reflected across the diagonal or anti-diagonal.
        grid_x, grid_y = np.where(y_bit, grid_x, grid_y ^ -x_bit), np.where(
            y_bit, grid_y, grid_x ^ -x_bit
        )
    return index
