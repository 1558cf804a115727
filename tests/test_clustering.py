"""Test clustering against brute force, using small tasks to exercise distributed code paths."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loanlens.clustering import hierarchy, reciprocal, spanning_tree, tiles
from tests import brute_force as brute
from tests.books import read_pandas_table
from tests.support import assert_same_rows, to_pandas


def load_active_loan_features(book: str) -> pd.DataFrame:
    loans = read_pandas_table(book).query("obs_time == 60").drop_duplicates("id")
    loans = loans.dropna(subset=["default_time", "fico_orig_time", "ltv_time"])
    points = brute.standardize(
        pd.DataFrame({"x": loans.fico_orig_time, "y": -loans.ltv_time})
    )
    return points.assign(id=loans.id)


def load_pooled_loans(book: str) -> pd.DataFrame:
    pools = read_pandas_table(book, "loan_terms")[["id", "pool_id"]].dropna()
    return load_active_loan_features(book).merge(
        pools.rename(columns={"pool_id": "group"})
    )


def generate_points(shape: str, n: int) -> pd.DataFrame:
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(2, n))
    if shape == "stripes":
        x = x.round()
    elif shape == "lattice":
        x, y = (8 * x).round(), (8 * y).round()
    elif shape == "islands":
        scale = 10.0 ** rng.integers(-6, 1, n)
        centre = rng.integers(0, 3, n) ** 6
        x, y = x * scale + centre, y * scale
    elif shape == "copies":
        x[: n // 3], y[: n // 3], x[-4:], y[-4:] = 0.5, 0.5, 1.0, 2.0
    return pd.DataFrame({"group": 0, "id": rng.permutation(n) - 7, "x": x, "y": y})


def to_spark_df(spark, points: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(points, preserve_index=False))


def assert_spanning_tree(edges: pd.DataFrame, points: pd.DataFrame) -> None:
    coords = points.set_index("id")[["x", "y"]]
    np.testing.assert_allclose(
        np.sort(edges.height), brute.mst_edge_lengths(coords.values), atol=1e-12
    )
    lengths = np.linalg.norm(
        coords.loc[edges.id_a].values - coords.loc[edges.id_b].values, axis=1
    )
    np.testing.assert_allclose(edges.height, lengths, atol=1e-12)
    component = pd.Series(coords.index, coords.index)
    for a, b in zip(edges.id_a, edges.id_b):
        assert a < b and component[a] != component[b]
        component[component == component[b]] = component[a]


def lloyd_inertia(points: np.ndarray, k: int, seed: int) -> float:
    centroids = np.random.default_rng(seed).permutation(points)[:k]
    for _ in range(60):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points).groupby(sq_distances.argmin(axis=1)).mean().to_numpy()
        )
    return sq_distances.min(axis=1).sum()


@pytest.mark.parametrize("shape", ["cloud", "stripes", "lattice", "islands", "copies"])
def test_spanning_tree_across_many_tiles_and_regions(spark, shape):
    points = generate_points(shape, 2400)
    points.loc[::7, "group"] = 3
    edges = to_pandas(
        spanning_tree.compute_mst_edges(to_spark_df(spark, points), points_per_tile=4)
    )
    for group, group_points in points.groupby("group"):
        assert_spanning_tree(edges[edges.group == group], group_points)


@pytest.mark.parametrize("shape", ["cloud", "stripes", "islands"])
def test_tile_neighbour_count_is_bounded(spark, shape):
    tiled = tiles.assign_tiles(to_spark_df(spark, generate_points(shape, 32_000)), 32)
    assert tiles.find_neighbouring_tiles(tiled).count() < 20 * 1000


def test_evenly_spaced_points_converge_in_few_sweeps(spark, caplog):
    line = pd.DataFrame(
        {"group": 0, "id": range(3200), "x": np.arange(3200.0), "y": 0.0}
    )
    points = to_spark_df(spark, line)
    linkages = ["complete", "average"]
    with caplog.at_level("INFO", reciprocal.logger.name):
        blockwise_merges = hierarchy.compute_merge_history(points, linkages)
    assert (
        0
        < max(record.args[1] for record in caplog.records if "sweep" in record.msg)
        <= 8
    )
    assert_same_rows(
        blockwise_merges,
        hierarchy.compute_merge_history(points, linkages, task_points=3200),
    )


def test_pruning_distant_blocks_preserves_merge_history(spark, monkeypatch):
    monkeypatch.setattr(reciprocal, "BRANCHING", 4)
    points = to_spark_df(spark, generate_points("cloud", 1500))
    linkages = ["complete", "average"]
    blockwise_merges = hierarchy.compute_merge_history(
        points, linkages, task_points=300
    )
    assert_same_rows(
        blockwise_merges, hierarchy.compute_merge_history(points, linkages)
    )
