"""Test union-find and pivot clustering against an all-pairs reference, plus scratch tables."""

import random

import pytest
from pyspark.sql import functions as F

from loanlens.llm import linking
from loanlens.llm.components import connected_components
from loanlens.llm.linking import (
    SKETCH_FIELDS,
    find_bucket_members,
    cluster_similar_items,
)
from loanlens.llm.scratch import ScratchSpace
from loanlens.runtime import create_local_df
from tests.llm.corpora import find_connected_components


def cluster_within_distance_one(spark, rows) -> dict[int, int]:
    df = create_local_df(spark, rows, "node long, bands array<long>, item double")
    scratch = ScratchSpace(spark, "test")
    empty_sketch = F.struct(*(F.lit(0).alias(name) for name in SKETCH_FIELDS))
    members = find_bucket_members(scratch, df)[0]
    items = df.withColumn("outline", empty_sketch)
    clusters = cluster_similar_items(
        scratch, members, items, lambda a, b: 1 / (1 + F.abs(a - b)), 0.5
    )
    return dict(clusters.df.collect())


def test_connected_components_of_path_star_and_cycle(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((299, i) for i in range(200, 299))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (500, 500)]
    edges_df = create_local_df(spark, edges, "a long, b long")
    components = connected_components(ScratchSpace(spark, "test"), edges_df)
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(range(201, 300), 200)
    assert dict(components.df.collect()) == expected | {-1: -3, -2: -3}


def test_finds_similar_pairs_missed_by_pivots(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_ITEMS", 16)
    rng = random.Random(1)
    rows = [(i, [i % 2, 2 + i % 3], rng.uniform(0, 300)) for i in range(150)]
    labels = find_connected_components(
        rows, lambda a, b: {*a[1]} & {*b[1]} and abs(a[2] - b[2]) <= 1
    )
    assert cluster_within_distance_one(spark, rows) == {
        i: label for i, label in enumerate(labels) if label != i
    }


def test_large_near_duplicate_cluster_needs_linear_comparisons(spark, monkeypatch):
    original_verify = linking._verify
    comparison_counts = []

    def verify_spy(*args):
        result = original_verify(*args)
        comparison_counts.append(result.figures["proposed"])
        return result

    monkeypatch.setattr(linking, "_verify", verify_spy)
    dissimilar_pivot = (-1, [1, 2, 3], 50.0)
    pivot_candidate = (-2, [3], 90.0)
    rows = [
        dissimilar_pivot,
        pivot_candidate,
        *((i, [1, 2], i / 3000) for i in range(3000)),
    ]
    assert cluster_within_distance_one(spark, rows) == dict.fromkeys(range(1, 3000), 0)
    assert sum(comparison_counts) <= 3 * len(rows)


def test_scratch_tables_use_checkpoint_dir_and_only_owner_can_drop(spark):
    owner = ScratchSpace(spark, "test")
    other = ScratchSpace(spark, "test")
    table = owner.store("numbers", spark.range(5), total=F.sum("id"))
    assert table.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (table.n_rows, table.figures["total"]) == (5, 10)
    with pytest.raises(ValueError, match="not stored by this run"):
        other.drop(table)
    assert table.df.count() == 5
