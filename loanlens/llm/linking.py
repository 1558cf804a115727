"""Cluster similar items from LSH band signatures without enumerating all pairs in a bucket.

The result is the same as verifying every pair within every bucket, but a pair is skipped if its
items are already in the same cluster, or if their sketches rule out a match. Each round compares
every item with a single pivot from its buckets, which merges a group of near duplicates of any
size in linear work. Once pivot rounds stop being effective, the sketches of the items still outside
a bucket's largest cluster are compared with those of its other clusters, tile by tile. Bucket sizes
are therefore never capped, and no link is lost.

An item is a weighted set. Its sketch, the ``outline`` struct, holds an upper bound on its weight
(``total``), the weight it shares with no other item (``private``), the minimum weight of its
remaining elements (``unit``), and a bitmap of their hashes in the longs ``w0``, ``w1``, ...
"""

from collections.abc import Callable
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components, with_roots
from loanlens.llm.scratch import ScratchSpace, ScratchTable, session_settings
from loanlens.runtime import get_parallelism

TILE_ITEMS = 256
PAIRS_PER_TASK = 1000

# Pivot rounds stop when the unresolved pairs per member or the match rate drop to these limits.
OPEN_PAIRS_PER_MEMBER = 32
MIN_PIVOT_YIELD = 0.1

BITMAP_WORDS = tuple(f"w{i}" for i in range(64))
SKETCH_FIELDS = ("total", "private", "unit", *BITMAP_WORDS)

_HASH_BITS = 24

# Whole-stage codegen over all sketch columns produces a method that takes the JVM hundreds of
# megabytes of off-heap memory to compile. Run stages this wide operator by operator instead.
_CODEGEN_CONF = {"spark.sql.codegen.maxFields": str(len(BITMAP_WORDS))}


def find_bucket_members(
    scratch: ScratchSpace, signatures: DataFrame
) -> tuple[ScratchTable, ScratchTable]:
    """Return the members of all buckets with more than one member, and their distinct nodes.

    ``signatures`` has one row per ``node``, with the keys of its ``bands``. A node's ``centrality``
    is the total size of its buckets, which is highest for the original of many near duplicates.
    """
    entries = signatures.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = scratch.store(
        "shared", entries.groupBy("bucket").count().filter("count > 1")
    )
    members = shared_buckets.join_to(entries, ["bucket"]).selectExpr(
        "bucket",
        "node",
        "node AS root",
        "sum(count) OVER (PARTITION BY node) AS centrality",
    )
    members = scratch.store("members", members)
    scratch.drop(shared_buckets)
    return members, scratch.store("nodes", members.compact.select("node").distinct())


def cluster_similar_items(
    scratch: ScratchSpace,
    members: ScratchTable,
    items: DataFrame,
    jaccard: Callable[[Column, Column], Column],
    threshold: float,
    refine_sketches: Callable[[DataFrame], DataFrame] | None = None,
) -> ScratchTable:
    """Return the connected components of the verified similar pairs, as ``node`` and ``root``.

    ``members`` comes from :func:`find_bucket_members` and is dropped by this call. ``items`` has
    the ``item`` and ``outline`` of each member node, and ``jaccard`` computes the exact similarity
    of two items. ``refine_sketches`` computes more expensive sketches with a tighter bound, which
    is worthwhile when many pairs remain unresolved.
    """
    with session_settings(scratch.spark, _CODEGEN_CONF):
        candidates = scratch.store("items", items.select("node", "item", "outline.*"))
        return _run_linking_rounds(
            scratch, members, candidates, jaccard, threshold, refine_sketches
        )


def _run_linking_rounds(
    scratch: ScratchSpace,
    members: ScratchTable,
    candidates: ScratchTable,
    jaccard: Callable[[Column, Column], Column],
    threshold: float,
    refine_sketches: Callable[[DataFrame], DataFrame] | None,
) -> ScratchTable:
    """Run pivot rounds while they are effective, then a final round over all unresolved pairs."""
    round_results: list[ScratchTable] = []
    edges = scratch.spark.range(0).selectExpr("id AS a", "id AS b")
    components, stalled = None, False
    for round_index in count():
        ranked_members = members.compact.withColumn("rank", _pivot_rank(round_index))
        buckets = _find_unresolved_buckets(scratch, ranked_members)
        n_unresolved_pairs = buckets.figures["open_pairs"]
        n_members = buckets.figures["members"]
        if components and not buckets.n_rows:
            break
        bucket_members = buckets.join_to(ranked_members, ["bucket"])
        has_many_pairs = (n_unresolved_pairs or 0) > OPEN_PAIRS_PER_MEMBER * (
            n_members or 0
        )
        is_final = stalled or (round_index > 0 and not has_many_pairs)
        if is_final:
            sketched_members = _attach_sketches(
                scratch,
                bucket_members,
                candidates,
                refine_sketches if has_many_pairs else None,
            )
            pairs = _build_unresolved_pairs(sketched_members, threshold)
        else:
            pairs = _build_pivot_pairs(bucket_members)
        round_results.append(
            _verify(
                scratch, pairs, round_results, candidates, jaccard, threshold, is_final
            )
        )
        n_linked = round_results[-1].figures["linked"]
        if n_linked or not components:
            new_edges = round_results[-1].compact.filter("linked").select("a", "b")
            components = connected_components(scratch, edges.union(new_edges))
            edges = components.compact.toDF("a", "b")
        if is_final:
            break
        stalled = (
            round_index > 0
            and n_linked <= MIN_PIVOT_YIELD * round_results[-1].figures["proposed"]
        )
        relabelled = with_roots(bucket_members.select(*members.df.columns), components)
        previous_members = members
        members = scratch.store("members", relabelled)
        scratch.drop(previous_members, buckets)
    scratch.drop(members, buckets, candidates, *round_results)
    return components


def _pivot_rank(round_index: int) -> Column:
    """Rank pivot candidates by centrality in the first round and randomly in later rounds."""
    random_rank = F.shiftrightunsigned(
        F.xxhash64("node", F.lit(round_index)), 64 - _HASH_BITS
    )
    return (
        random_rank
        if round_index
        else F.shiftleft("centrality", _HASH_BITS) + random_rank
    )


def _find_unresolved_buckets(scratch: ScratchSpace, members: DataFrame) -> ScratchTable:
    """Return the buckets that span multiple clusters, each with its pivot and largest cluster."""
    clusters = members.groupBy("bucket", "root").agg(
        F.count("*").alias("n"),
        F.max("rank").alias("rank"),
        F.max_by("node", "rank").alias("node"),
    )
    buckets = clusters.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.max_by("root", "n").alias("main_root"),
        F.max("rank").alias("pivot_rank"),
        F.max_by("node", "rank").alias("pivot"),
        F.max_by("root", "rank").alias("pivot_root"),
    )
    n_unresolved_pairs = F.sum(F.col("outsiders").cast("double") * F.col("size"))
    return scratch.store(
        "buckets",
        buckets.filter("outsiders > 0"),
        open_pairs=n_unresolved_pairs,
        members=F.sum("size"),
    )


def _build_pivot_pairs(bucket_members: DataFrame) -> DataFrame:
    """Pair each item with the highest-ranked pivot in its buckets that is in another cluster."""
    return (
        bucket_members.filter("root != pivot_root")
        .groupBy(F.col("node").alias("a"))
        .agg(F.max_by("pivot", "pivot_rank").alias("b"))
    )


def _attach_sketches(
    scratch: ScratchSpace,
    bucket_members: DataFrame,
    items: ScratchTable,
    refine_sketches: Callable | None,
) -> DataFrame:
    """Add each member's sketch and the list of its unresolved ``buckets``."""
    with_buckets = bucket_members.selectExpr(
        "*", "collect_list(bucket) OVER (PARTITION BY node) AS buckets"
    )
    if not refine_sketches:
        return with_buckets.join(items.df.drop("item"), "node")
    unresolved_items = items.df.join(
        bucket_members.select("node").distinct(), "node", "left_semi"
    )
    sketches = scratch.store(
        "outlines", refine_sketches(unresolved_items).select("node", "outline.*")
    )
    return with_buckets.join(sketches.df, "node")


def _build_unresolved_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs that could still merge two clusters.

    Each pair is emitted only from its first shared bucket. Large buckets are split into tiles.
    """
    n_tiles = F.ceil(F.col("size") / TILE_ITEMS)
    minority_members = members.filter("root != main_root").select(
        "bucket",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        *_alias_as_other("node", "root", "buckets", *SKETCH_FIELDS),
    )
    is_cross_cluster = F.expr("root = main_root OR root < other_root")
    is_first_shared_bucket = F.expr(
        "bucket = array_min(array_intersect(buckets, other_buckets))"
    )
    return (
        members.withColumn("tile", F.pmod("node", n_tiles))
        .join(minority_members.hint("merge"), ["bucket", "tile"])
        .filter(
            is_cross_cluster & _may_reach_threshold(threshold) & is_first_shared_bucket
        )
        .selectExpr("node AS a", "other_node AS b")
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _may_reach_threshold(threshold: float) -> Column:
    """Check from a pair's sketches whether its similarity could reach the threshold.

    Each bit set in only one bitmap implies an element present in only one set (Sandes, Teodoro
    and Melo, 2020), so this filter has no false negatives.
    """
    terms = [f"bit_count({word} ^ other_{word})" for word in BITMAP_WORDS]
    # A balanced expression tree is much faster to plan and compile than a chain of additions.
    while len(terms) > 1:
        terms = [f"({a} + {b})" for a, b in zip(terms[::2], terms[1::2], strict=True)]
    min_distance = f"private + other_private + least(unit, other_unit) * {terms[0]}"
    max_distance_ratio = (1 - threshold) / (1 + threshold) + 1e-6
    return F.expr(f"{min_distance} <= {max_distance_ratio!r}D * (total + other_total)")


def _verify(
    scratch: ScratchSpace,
    pairs: DataFrame,
    earlier: list[ScratchTable],
    items: ScratchTable,
    jaccard: Callable[[Column, Column], Column],
    threshold: float,
    screened: bool,
) -> ScratchTable:
    """Verify the pairs not checked in an earlier round. Popular pivots may skew join key ``b``.

    If the pairs were already ``screened`` by their sketches, the sketches are not read again.
    """
    low = F.least("a", "b").alias("low")
    high = F.greatest("a", "b").alias("high")
    pairs = pairs.select("a", "b", low, high)
    for results in earlier:
        rejected_pairs = results.hinted.filter("NOT linked").select(low, high)
        pairs = pairs.join(rejected_pairs, ["low", "high"], "left_anti")
    new_pairs = scratch.store("pairs", pairs.select("a", "b"))

    n_partitions = min(
        new_pairs.n_rows // PAIRS_PER_TASK + 1, get_parallelism(scratch.spark)
    )
    left_items = items.hinted.withColumnRenamed("node", "a")
    right_items = items.df.select(
        F.col("node").alias("b"), *_alias_as_other("item", *SKETCH_FIELDS)
    )
    compared_pairs = (
        replace(items, df=right_items)
        .join_to(new_pairs.df.repartition(n_partitions), ["b"])
        .join(left_items, "a")
        .filter(F.lit(True) if screened else _may_reach_threshold(threshold))
        .withColumn("linked", jaccard(F.col("item"), F.col("other_item")) >= threshold)
        .select("a", "b", "linked")
    )
    results = scratch.store("verdicts", compared_pairs, linked=F.count_if("linked"))
    scratch.drop(new_pairs)
    return replace(results, figures={**results.figures, "proposed": new_pairs.n_rows})
