"""Connected components via distributed union-find, using only DataFrame operations."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.scratch import ScratchSpace, ScratchTable


def connected_components(scratch: ScratchSpace, edges_df: DataFrame) -> ScratchTable:
    """Map each non-root ``node`` to ``root``, the smallest node in its connected component.

    Input edges have columns ``a`` and ``b``, and are oriented from the larger node to the smaller.
    Each iteration merges a node's parents under the smallest one, then repoints each link to its
    grandparent (path halving). The number of links never grows. Each iteration is materialized
    to the shared scratch directory.
    """
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    directed_df = edges_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links = scratch.store("links", directed_df.filter(node != root))
    while links.n_rows and links.figures.get("moved", True):
        min_parent_df = links.compact.groupBy("node").agg(F.min(root).alias("parent"))
        # There are no more parents than links, so the links' measured size is a safe upper bound.
        parents = replace(links, df=min_parent_df)
        merged_df = parents.join_to(links.compact, ["node"]).select(
            F.when(root == parent, node).otherwise(root).alias("child"),
            parent.alias("node"),
            (root != parent).alias("moved"),
        )
        compressed_df = (
            parents.join_to(merged_df, ["node"], "left")
            .groupBy(
                F.col("child").alias("node"), F.coalesce(parent, node).alias("root")
            )
            .agg(F.bool_or(F.col("moved") | parent.isNotNull()).alias("moved"))
        )
        previous_links = links
        links = scratch.store("links", compressed_df, moved=F.bool_or("moved"))
        scratch.drop(previous_links)
    return replace(links, df=links.df.select("node", "root"))


def with_roots(df: DataFrame, components: ScratchTable) -> DataFrame:
    """Add the component ``root`` of each ``node``. A node without a parent is its own root."""
    joined_df = components.join_to(df.drop("root"), ["node"], "left")
    return joined_df.withColumn("root", F.coalesce("root", "node"))
