"""Connected components of a link table, without holding any component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkit.sources.storage import cut_lineage


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest reachable id.

    Alternates the two star steps of Kiveris et al. ("Connected components in MapReduce
    and beyond"): each node points its larger neighbours, then its smaller ones, at the
    smallest neighbour. Every step aggregates before it shuffles and never gathers the
    neighbours of a node, so a node with very many links is no single task. Null ids and
    self-links are ignored; an empty table has no components.
    """
    edges = cut_lineage(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct())
    state = None
    while True:
        # Large star: of each node's neighbours, link the larger ones to the smallest of all.
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        # Small star: link a node and its smaller neighbours to the smallest of them.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.union(low.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")),
                        F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
