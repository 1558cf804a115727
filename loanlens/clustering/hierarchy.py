"""Hierarchical clustering of points (``id``, ``x``, ``y``), per ``group`` or over all points.

Groups of up to :data:`MAX_TASK_POINTS` points are clustered in parallel, each within one task.
Larger groups use distributed algorithms that produce the same merges: a minimum spanning tree for
single linkage, and rounds of reciprocal nearest-neighbour merges for complete and average linkage.

Each cluster is labelled with its smallest point id. Ties go to the pair with the smallest labels.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.clustering.agglomeration import (
    LINKAGES,
    Merges,
    agglomerate,
    distance_matrix,
)
from loanlens.clustering.reciprocal import compute_reciprocal_edges
from loanlens.clustering.spanning_tree import (
    UnionFind,
    deduplicate_points,
    compute_local_mst_edges,
    select_mst_edges,
)
from loanlens.operators.blocks import as_matrix
from loanlens.operators.joins import join_group_stats, join_lookup, salted_join
from loanlens.operators.ordering import with_row_number
from loanlens.runtime import checkpoint, materialize, get_parallelism, run_concurrently

MAX_TASK_POINTS = 3072

# Ratio of a task's merge capacity to its point capacity. Merges need no distance matrix.
MERGES_PER_TASK_POINT = 256

_MERGES_SCHEMA = (
    "group bigint, linkage string, step bigint, left_id bigint, right_id bigint, height double, "
    "n_members bigint"
)
_LABELS_SCHEMA = (
    "group bigint, linkage string, id bigint, cluster_id bigint, n_members bigint"
)


def compute_merge_history(
    points: DataFrame,
    linkages: Sequence[str] = LINKAGES,
    task_points: int = MAX_TASK_POINTS,
) -> DataFrame:
    """Return the merged cluster ids, distance and size for each group, linkage and ``step``."""

    def build_columns(ids: np.ndarray, merges: Merges) -> dict[str, np.ndarray]:
        return {
            "step": np.arange(1, len(ids)),
            "left_id": ids[merges.left],
            "right_id": ids[merges.right],
            "height": merges.height,
            "n_members": merges.size,
        }

    small_groups, large_groups = _split_by_size(points, task_points)
    history = _cluster_small_groups(
        small_groups, linkages, build_columns, _MERGES_SCHEMA
    )
    if large_groups is not None:
        for merges in _replay_merges(
            _compute_large_group_edges(large_groups, linkages, task_points),
            task_points,
            keep=1,
        ):
            history = history.unionByName(merges.drop("final_id"))
    return history


def assign_cluster_labels(
    points: DataFrame,
    n_clusters: int,
    linkages: Sequence[str] = LINKAGES,
    task_points: int = MAX_TASK_POINTS,
) -> DataFrame:
    """Cut the hierarchy at ``n_clusters`` and return the cluster id and size per point and linkage."""

    def build_columns(ids: np.ndarray, merges: Merges) -> dict[str, np.ndarray]:
        roots = merges.cut(n_clusters)
        return {
            "id": ids,
            "cluster_id": ids[roots],
            "n_members": np.bincount(roots)[roots],
        }

    small_groups, large_groups = _split_by_size(points, task_points)
    labels = _cluster_small_groups(
        small_groups, linkages, build_columns, _LABELS_SCHEMA
    )
    if large_groups is None:
        return labels
    members = large_groups.select(
        "group", F.explode(F.lit(list(linkages))).alias("linkage"), "id"
    )
    members = members.selectExpr("*", "id AS cluster_id", "1L AS n_members")
    for merges in _replay_merges(
        _compute_large_group_edges(large_groups, linkages, task_points),
        task_points,
        n_clusters,
    ):
        members = checkpoint(
            _update_cluster_labels(members, merges, "cluster_id", "n_members")
        )
    return labels.unionByName(members)


def _split_by_size(
    points: DataFrame, max_points: int
) -> tuple[DataFrame, DataFrame | None]:
    large_group_keys = materialize(
        points.groupBy("group").count().where(f"count > {max_points}").select("group")
    )
    if large_group_keys.isEmpty():
        return points, None
    return tuple(
        join_lookup(points, large_group_keys, ["group"], how)
        for how in ("left_anti", "left_semi")
    )


def _cluster_small_groups(
    points: DataFrame, linkages: Sequence[str], build_columns, schema: str
) -> DataFrame:
    def cluster_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group["id"].to_numpy()
        distances = distance_matrix(as_matrix(group.select(["x", "y"])))
        tables = []
        for linkage in linkages:
            table = pa.table(
                build_columns(ids, agglomerate(distances, np.ones(len(ids)), linkage))
            )
            table = table.append_column("group", pa.repeat(key[0], table.num_rows))
            tables.append(
                table.append_column("linkage", pa.repeat(linkage, table.num_rows))
            )
        return pa.concat_tables(tables)

    repartitioned = points.repartition(get_parallelism(points.sparkSession), "group")
    return repartitioned.groupBy("group").applyInArrow(cluster_group, schema)


def _compute_large_group_edges(
    points: DataFrame, linkages: Sequence[str], task_points: int
) -> DataFrame:
    """Return edges between members of the merged clusters, with their ``step``, for each linkage.

    Each merge normally has one edge. The order of tied single-linkage merges depends on every edge
    of that length, so all of those edges are returned instead, at the step of the first tied merge.
    """
    sites, zero_edges = deduplicate_points(points)

    def compute_linkage_edges(linkage: str) -> DataFrame:
        if linkage != "single":
            edges = compute_reciprocal_edges(sites, linkage, max(task_points // 3, 2))
            return _add_merge_steps(zero_edges.unionByName(edges)).withColumn(
                "linkage", F.lit(linkage)
            )
        points_per_tile = max(task_points // 12, 1)
        tie_keys = ["group", "height"]
        candidates = checkpoint(
            compute_local_mst_edges(sites, points_per_tile, keep_ties=True)
        )
        edges = _add_merge_steps(
            zero_edges.unionByName(
                select_mst_edges(candidates, sites.count(), points_per_tile)
            )
        )
        ties = materialize(
            edges.where("height > 0")
            .groupBy(*tie_keys, "n_steps")
            .agg(F.min("step").alias("step"), F.count("*").alias("tied"))
            .where("tied > 1")
        )
        tied_edges = join_lookup(candidates, ties, tie_keys).select(*edges.columns)
        untied_edges = join_lookup(edges, ties, tie_keys, "left_anti")
        return untied_edges.unionByName(tied_edges).withColumn(
            "linkage", F.lit(linkage)
        )

    tasks = (
        lambda linkage=linkage: compute_linkage_edges(linkage) for linkage in linkages
    )
    return reduce(DataFrame.unionByName, run_concurrently(points.sparkSession, *tasks))


def _add_merge_steps(edges: DataFrame) -> DataFrame:
    numbered = with_row_number(edges, ["group", "height", "id_a", "id_b"], "place")
    group_stats = numbered.groupBy("group").agg(
        F.expr("min(place) first"), F.expr("count(*) n_steps")
    )
    step = F.expr("place - first + 1")
    return (
        join_group_stats(numbered, group_stats, ["group"])
        .withColumn("step", step)
        .drop("place", "first")
    )


def _replay_merges(
    edges: DataFrame, task_points: int, keep: int
) -> Iterator[DataFrame]:
    """Yield batches of merges, with cluster labels and sizes, until ``keep`` clusters remain.

    Each task replays a bounded batch of one group's edges, extended so that ties are not split. A
    join then relabels the remaining edges, so no task has to load an entire group.
    """
    pending = edges.selectExpr(
        "*", f"n_steps - {keep - 1} last_step", "1L size_a", "1L size_b"
    )
    pending = checkpoint(pending.where("step <= last_step"))
    batch_size = MERGES_PER_TASK_POINT * task_points
    last_step = pending.agg(F.max("step")).first()[0] or 0
    for batch_end in range(batch_size, last_step + batch_size, batch_size):
        batch = pending.where(f"step <= {batch_end}").groupBy("group", "linkage")
        merges = checkpoint(
            batch.applyInPandas(
                _replay_edge_batch, f"{_MERGES_SCHEMA}, final_id bigint"
            )
        )
        yield merges
        if batch_end < last_step:
            remaining = _update_cluster_labels(
                pending.where(f"step > {batch_end}"), merges, "id_a", "size_a"
            )
            pending = checkpoint(
                _update_cluster_labels(remaining, merges, "id_b", "size_b")
            )


def _replay_edge_batch(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
    """Return the batch's merges in order, each with its cluster's label at the end of the batch."""
    edges = edges.sort_values("step")
    clusters = UnionFind()
    first_step = edges["step"].min()
    last_step = edges["last_step"].min()
    merges = islice(_iter_ordered_merges(edges, clusters), last_step - first_step + 1)
    merges_pdf = pd.DataFrame(
        merges, columns=["left_id", "right_id", "height", "n_members"]
    )
    final_id = merges_pdf["left_id"].map(clusters.find)
    return merges_pdf.assign(
        group=key[0],
        linkage=key[1],
        step=merges_pdf.index + first_step,
        final_id=final_id,
    )


def _iter_ordered_merges(edges: pd.DataFrame, clusters: UnionFind) -> Iterator[tuple]:
    id_a = edges["id_a"].tolist()
    id_b = edges["id_b"].tolist()
    sizes = dict(zip(id_a + id_b, edges["size_a"].tolist() + edges["size_b"].tolist()))
    for height, tied_edges in groupby(
        zip(edges["height"], id_a, id_b), key=lambda edge: edge[0]
    ):
        adjacency = defaultdict(list)
        for _, *endpoints in tied_edges:
            a, b = map(clusters.find, endpoints)
            adjacency[a].append(b)
            adjacency[b].append(a)
        # Break ties by merging all reachable clusters into the smallest label, smallest first.
        for left in sorted(adjacency):
            frontier = sorted(adjacency.pop(left, []))
            while frontier:
                right = heapq.heappop(frontier)
                if clusters.join(left, right):
                    sizes[left] += sizes[right]
                    yield left, right, height, sizes[left]
                    for neighbour in adjacency.pop(right):
                        heapq.heappush(frontier, neighbour)


def _update_cluster_labels(
    df: DataFrame, merges: DataFrame, label_col: str, size_col: str
) -> DataFrame:
    """Apply ``merges`` to the cluster labels in ``label_col`` and the sizes in ``size_col``."""
    cluster_keys = ["group", "linkage", "final_id"]
    final_sizes = merges.groupBy(*cluster_keys).agg(
        F.max("n_members").alias("final_size")
    )
    merged_clusters = merges.select(
        *cluster_keys, F.col("right_id").alias(label_col)
    ).join(final_sizes, cluster_keys)
    updates = merged_clusters.unionByName(
        final_sizes.withColumn(label_col, F.col("final_id"))
    )
    return (
        salted_join(df, updates, ["group", "linkage", label_col], "left")
        .withColumns(
            {
                label_col: F.coalesce("final_id", label_col),
                size_col: F.coalesce("final_size", size_col),
            }
        )
        .drop("final_id", "final_size")
    )
