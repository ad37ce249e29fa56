"""Connected components of a graph given as a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node that has a link.

    Alternates two steps until nothing changes (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014): every node hands its larger neighbours to its smallest neighbour, then its
    smaller ones. Chains halve in each round and a star stays a star, so a large group costs one
    row per node. Links of a node to itself and null ends are left out.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    links = cut_lineage(links)
    before = None
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("component")).union(
                links.select("to", "to").distinct())
        before = state


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node."""
    both = links.union(links.select("to", "node"))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
    return both.where("to > node").join(least, "node") \
        .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to its smallest neighbour."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    return links.join(least, "node").select(
        F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to")) \
        .where("node > to").distinct()
