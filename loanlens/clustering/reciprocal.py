"""Exact complete and average linkage for groups too large for one task.

Under these linkages, reciprocal nearest neighbours always merge, regardless of other merges
(Sumengen et al., 2021). Each round merges all such pairs. Each block then continues merging
locally while its pairs are closer than any cluster outside it, so even a chain of sequentially
dependent merges advances by one block every two rounds. Rounds repeat until the remaining clusters
fit in a single task.

Clusters are sorted along a space-filling curve and partitioned into blocks with a fixed number of
points. Each task aggregates two blocks into cluster distances without emitting point pairs. A
round compares only nearby blocks, found by traversing a bounding-box tree. The final merges depend
on all pairwise distances between cluster members. Complete linkage only needs the convex hull
vertices for this, but average linkage requires quadratic computation.
"""

import logging
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.clustering.agglomeration import AVERAGE_BITS, agglomerate, comparable
from loanlens.clustering.tiles import BRANCHING, assign_tiles, assign_blocks
from loanlens.functions.basis import round_to_significant_bits
from loanlens.operators.joins import join_lookup
from loanlens.operators.ordering import with_row_number
from loanlens.runtime import checkpoint, compact, materialize, get_parallelism

logger = logging.getLogger(__name__)

_PARTIALS_SCHEMA = (
    "group bigint, id_a bigint, id_b bigint, amount double, pairs double, local boolean"
)
_EDGES_SCHEMA = "group bigint, height double, id_a bigint, id_b bigint"
_MERGE_ROUND_SCHEMA = f"{_EDGES_SCHEMA}, vertex bigint, x double, y double, weight bigint, cluster bigint, needed boolean"
_SITE_COLUMNS = ("group", "vertex", "x", "y", "weight")
_TASK_KEYS = ("group", "first_block", "last_block")
_BOUNDING_BOX_AGGS = (
    "min(x_low) x_low",
    "max(x_high) x_high",
    "min(y_low) y_low",
    "max(y_high) y_high",
)


def compute_reciprocal_edges(
    sites: DataFrame, linkage: str, block_size: int
) -> DataFrame:
    """Return the merges for each ``group`` of distinct weighted sites as edges between cluster ids."""
    members = assign_tiles(sites).selectExpr(*_SITE_COLUMNS, "id AS cluster")
    edge_dfs = []
    for round_number in count(1):
        clusters = materialize(_summarize_clusters(members))
        small_group_flags = materialize(
            clusters.groupBy("group").agg(F.expr(f"count(*) <= {block_size} AS few"))
        )
        members_with_stats = join_lookup(members, clusters, ["group", "cluster"])
        numbered = with_row_number(
            members_with_stats, ["group", "anchor", "vertex"], "place"
        )
        blocks = join_lookup(
            assign_blocks(numbered, "place", block_size, "block"),
            small_group_flags,
            ["group"],
        )

        n_small_groups, n_large_groups = (
            compact(small_group_flags)
            .selectExpr("count_if(few)", "count_if(NOT few)")
            .first()
        )
        if n_small_groups or not n_large_groups:
            distances = _compute_cluster_distances(
                blocks.where("few"), linkage, keep_all=True
            )
            remaining = join_lookup(clusters, small_group_flags, ["group"]).where("few")
            edge_dfs.append(_merge_remaining_clusters(remaining, distances, linkage))
        if not n_large_groups:
            # Deduplicate: a reciprocal pair within a block may also have been merged locally.
            return reduce(DataFrame.unionByName, edge_dfs).dropDuplicates(
                ["group", "id_b"]
            )
        logger.info(
            "%s linkage, sweep %d: %d groups", linkage, round_number, n_large_groups
        )
        merges, members = _run_merge_round(blocks.where("NOT few"), linkage)
        edge_dfs.append(merges)


def _run_merge_round(blocks: DataFrame, linkage: str) -> tuple[DataFrame, DataFrame]:
    """Return the merges confirmed in this round and the sites with updated cluster labels."""
    height = (
        round_to_significant_bits("height", AVERAGE_BITS)
        if linkage == "average"
        else F.col("height")
    )
    nearest = checkpoint(
        _compute_cluster_distances(blocks, linkage, keep_all=False)
        .withColumn("height", height)
        .withColumn("cluster", F.expr("explode(array(id_a, id_b))"))
        .groupBy("group", "cluster")
        .agg(
            F.expr("min((height, id_a, id_b)) AS edge"),
            F.expr("min(IF(local, NULL, height)) AS outside"),
        )
    )
    reciprocal_pairs = (
        nearest.groupBy("group", "edge")
        .count()
        .where("count = 2")
        .select("group", "edge.*")
    )
    block_results = checkpoint(
        join_lookup(blocks, nearest.drop("edge"), ["group", "cluster"])
        .repartition(get_parallelism(blocks.sparkSession), "group", "block")
        .groupBy("group", "block")
        .applyInArrow(
            lambda block: _merge_within_block(block.sort_by("place"), linkage),
            _MERGE_ROUND_SCHEMA,
        )
    )
    label_updates = reciprocal_pairs.selectExpr(
        "group", "id_b AS cluster", "id_a AS merged_into"
    )
    updated_members = join_lookup(
        block_results.where("needed"), label_updates, ["group", "cluster"], "left"
    )
    return (
        block_results.where("height IS NOT NULL")
        .select(*reciprocal_pairs.columns)
        .union(reciprocal_pairs),
        updated_members.selectExpr(
            *_SITE_COLUMNS, "coalesce(merged_into, cluster) AS cluster"
        ),
    )


def _summarize_clusters(members: DataFrame) -> DataFrame:
    """Compute each cluster's size, first position on the Hilbert curve and bounding box."""
    return members.groupBy("group", "cluster").agg(
        F.sum("weight").alias("size"),
        F.count("*").alias("sites"),
        F.min("vertex").alias("anchor"),
        *(F.min(axis).alias(f"{axis}_low") for axis in "xy"),
        *(F.max(axis).alias(f"{axis}_high") for axis in "xy"),
    )


def _find_candidate_block_pairs(blocks: DataFrame, keep_all: bool) -> DataFrame:
    """Return block pairs that may contain a cluster's nearest neighbour, or all if ``keep_all``.

    A block's bounding box fully contains its clusters. If the block has multiple clusters, the box
    diagonal is an upper bound on each one's nearest-neighbour distance.
    """
    diagonal = "hypot(max(x_high) - min(x_low), max(y_high) - min(y_low)) * (1 + 1e-9)"
    search_radius = f"IF({not keep_all} AND min(cluster) < max(cluster), {diagonal}, double('inf')) reach"
    leaves = blocks.groupBy("group", F.col("block").alias("node")).agg(
        *map(F.expr, (*_BOUNDING_BOX_AGGS, search_radius))
    )
    levels = [compact(materialize(leaves))]
    last_block = levels[0].agg(F.max("node")).first()[0] or 0
    while BRANCHING ** (len(levels) - 1) <= last_block:
        parents = levels[-1].groupBy("group", F.expr(f"node DIV {BRANCHING} AS node"))
        levels.append(
            parents.agg(*map(F.expr, (*_BOUNDING_BOX_AGGS, "max(reach) reach")))
        )

    gaps = (
        f"greatest(a.{axis}_low - b.{axis}_high, b.{axis}_low - a.{axis}_high, 0)"
        for axis in "xy"
    )
    within_radius = (
        f"a.node <= b.node AND hypot({', '.join(gaps)}) <= greatest(a.reach, b.reach)"
    )
    pairs = levels.pop().select("group", "node", "node").toDF(*_TASK_KEYS)
    for boxes in reversed(levels):
        children = boxes.selectExpr("group", f"node DIV {BRANCHING}", "struct(*)")
        pairs = (
            pairs.join(
                children.toDF("group", "first_block", "a"), ["group", "first_block"]
            )
            .join(children.toDF("group", "last_block", "b"), ["group", "last_block"])
            .where(within_radius)
            .select("group", "a.node", "b.node")
            .toDF(*_TASK_KEYS)
        )
    return pairs


def _compute_cluster_distances(
    blocks: DataFrame, linkage: str, keep_all: bool
) -> DataFrame:
    """Compute linkage distances covering each cluster's nearest neighbour, or all if ``keep_all``."""

    def compare_blocks(key: tuple, table: pa.Table) -> pa.Table:
        group, *block_ids = (part.as_py() for part in key)
        table = table.sort_by("place")
        rows, columns = (
            table.filter(table["block"].to_numpy() == block_id)
            for block_id in block_ids
        )
        partials = _compute_partial_distances(rows, columns, linkage, keep_all)
        return pa.table({"group": np.full(len(partials["id_a"]), group), **partials})

    task_blocks = _find_candidate_block_pairs(blocks, keep_all).withColumn(
        "block", F.expr("explode(array_distinct(array(first_block, last_block)))")
    )
    points = blocks.select(
        *_SITE_COLUMNS, "block", "place", "cluster", "anchor", "sites"
    )
    height = "max(amount)" if linkage == "complete" else "sum(amount) / sum(pairs)"
    return (
        join_lookup(points, task_blocks, ["group", "block"])
        .repartition(get_parallelism(blocks.sparkSession), *_TASK_KEYS)
        .groupBy(*_TASK_KEYS)
        .applyInArrow(compare_blocks, _PARTIALS_SCHEMA)
        .groupBy("group", "id_a", "id_b")
        .agg(F.expr(f"{height} AS height"), F.expr("every(local) AS local"))
    )


def _find_cluster_runs(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's start offset and whether it is fully contained in the block."""
    _, starts, lengths = np.unique(
        block["anchor"], return_index=True, return_counts=True
    )
    return starts, lengths == block["sites"].to_numpy()[starts]


def _aggregate_pair_distances(
    rows: pa.Table, columns: pa.Table, linkage: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the max or weighted sum of distances, and its divisor, per cluster pair of two blocks."""
    (row_starts, _), (column_starts, _) = _find_cluster_runs(rows), _find_cluster_runs(
        columns
    )

    def apply_pairwise(name: str, operation: np.ufunc) -> np.ndarray:
        return operation.outer(
            rows[name].to_numpy().astype(float), columns[name].to_numpy()
        )

    def reduce_by_cluster_pair(values: np.ndarray, operation: np.ufunc) -> np.ndarray:
        return operation.reduceat(
            operation.reduceat(values, column_starts, 1), row_starts, 0
        )

    distances = np.sqrt(
        apply_pairwise("x", np.subtract) ** 2 + apply_pairwise("y", np.subtract) ** 2
    )
    if linkage == "complete":
        max_distances = reduce_by_cluster_pair(distances, np.maximum)
        return max_distances, np.ones_like(max_distances)
    weights = apply_pairwise("weight", np.multiply)
    return reduce_by_cluster_pair(distances * weights, np.add), reduce_by_cluster_pair(
        weights, np.add
    )


def _compute_partial_distances(
    rows: pa.Table, columns: pa.Table, linkage: str, keep_all: bool
) -> dict:
    """Compute partial aggregates of the cluster distances for two blocks sorted in curve order."""
    (row_starts, row_contained), (column_starts, column_contained) = _find_cluster_runs(
        rows
    ), _find_cluster_runs(columns)
    row_clusters = rows.take(row_starts)
    column_clusters = columns.take(column_starts)
    distance_aggs, divisors = _aggregate_pair_distances(rows, columns, linkage)

    # Keep all partial aggregates for clusters that span blocks. Distances between fully contained
    # clusters are already final, so only the nearest pairs are needed.
    keep_mask = np.less.outer(
        row_clusters["anchor"].to_numpy(), column_clusters["anchor"].to_numpy()
    )
    is_final = keep_mask & np.outer(row_contained, column_contained)
    if not keep_all:
        heights = np.where(
            is_final, comparable(distance_aggs / divisors, linkage), np.inf
        )
        keep_mask &= (
            ~is_final
            | (heights == heights.min(axis=0))
            | (heights == heights.min(1)[:, None])
        )
    i, j = np.nonzero(keep_mask)
    a = row_clusters["cluster"].take(i)
    b = column_clusters["cluster"].take(j)
    endpoints = {"id_a": np.minimum(a, b), "id_b": np.maximum(a, b)}
    is_local = is_final[i, j] & (rows["block"][0] == columns["block"][0])
    return {
        **endpoints,
        "amount": distance_aggs[i, j],
        "pairs": divisors[i, j],
        "local": is_local,
    }


def _merge_within_block(block: pa.Table, linkage: str) -> pa.Table:
    """Apply a block's safe merges to its sites, recording each on the absorbed cluster's first site."""
    (starts, is_contained), labels = (
        _find_cluster_runs(block),
        block["cluster"].to_numpy(),
    )
    order = np.flatnonzero(is_contained)[np.argsort(labels[starts[is_contained]])]
    first_sites = starts[order]
    distances = np.divide(*_aggregate_pair_distances(block, block, linkage))
    # This block's diagonal is a lower bound on the distance to any block it was not compared with.
    x = block["x"].to_numpy()
    y = block["y"].to_numpy()
    external_distances = np.fmin(
        block["outside"].to_numpy()[first_sites], np.hypot(np.ptp(x), np.ptp(y))
    )
    sizes = block["size"].to_numpy()[first_sites]
    merges = agglomerate(
        distances[np.ix_(order, order)], sizes, linkage, external_distances
    )

    new_labels = labels.copy()
    id_a = labels.copy()
    height = np.full(len(block), np.nan)
    id_a[first_sites[merges.right]] = labels[first_sites[merges.left]]
    height[first_sites[merges.right]] = merges.height
    for site in first_sites[merges.right]:
        new_labels[new_labels == labels[site]] = id_a[site]
    is_needed = (
        _find_hull_vertices(new_labels, x, y)
        if linkage == "complete"
        else np.ones(len(block), bool)
    )
    columns = {name: block[name] for name in _SITE_COLUMNS} | {
        "cluster": new_labels,
        "needed": is_needed,
    }
    edges = {"height": pa.array(height, from_pandas=True), "id_a": id_a, "id_b": labels}
    return pa.table(columns | edges)


def _find_hull_vertices(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a mask of each cluster's convex hull vertices, using Andrew's monotone chain."""
    is_hull_vertex = np.zeros(len(x), bool)
    order = np.lexsort((y, x, labels))
    points = (x + 1j * y).tolist()

    def is_left_turn(a: int, b: int, c: int) -> bool:
        return ((points[b] - points[a]).conjugate() * (points[c] - points[a])).imag > 0

    for sites in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        for scan_order in (sites, sites[::-1]):
            chain: list[int] = []
            for site in scan_order.tolist():
                while len(chain) > 1 and not is_left_turn(*chain[-2:], site):
                    chain.pop()
                chain.append(site)
            is_hull_vertex[chain] = True
    return is_hull_vertex


def _merge_remaining_clusters(
    clusters: DataFrame, distances: DataFrame, linkage: str
) -> DataFrame:
    """Agglomerate each group's remaining clusters, whose count is at most the block size."""

    def agglomerate_group(
        key: tuple, members: pa.Table, pair_distances: pa.Table
    ) -> pa.Table:
        members = members.sort_by("cluster")
        labels = members["cluster"].to_numpy()
        a, b = (
            np.searchsorted(labels, pair_distances[id_col].to_numpy())
            for id_col in ("id_a", "id_b")
        )
        matrix = np.zeros((len(labels), len(labels)))
        matrix[a, b] = matrix[b, a] = pair_distances["height"].to_numpy()
        merges = agglomerate(matrix, members["size"].to_numpy(), linkage)
        return pa.table(
            {"group": np.full(len(labels) - 1, key[0].as_py()), "height": merges.height}
            | {"id_a": labels[merges.left], "id_b": labels[merges.right]}
        )

    grouped_distances = distances.withColumnRenamed("group", "owner").groupBy("owner")
    return checkpoint(
        clusters.groupBy("group")
        .cogroup(grouped_distances)
        .applyInArrow(agglomerate_group, _EDGES_SCHEMA)
    )
