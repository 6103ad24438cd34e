"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of `links`; a component is named by its smallest node.

    Each round hooks every node's larger neighbours, then its smaller ones, to
    the smallest node it knows. Minima combine before they are shuffled and each
    round is checkpointed to the shared folder, so neither a node with very many
    links nor a lost executor stops it. Rounds grow with the logarithm of the
    longest chain. Null ends and links of a node to itself are left out.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = cut_lineage(pairs.where((F.col(a).isNotNull() & F.col(b).isNotNull()) & (F.col("u") > F.col("v"))).distinct())
    before, now = None, _state(edges)
    while before != now:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        hooked = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(hooked.union(lowest.select("u", F.col("m").alias("v"))).distinct())
        before, now = now, _state(edges)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
