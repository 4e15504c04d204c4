"""Connected components of an edge list by alternating stars, one written table
per round.

Every node first hands its larger neighbours to the smallest node it knows,
then its smaller ones. Each round at least halves the length of a chain, and a
group that is already a star, as most groups of copies are, is settled at once.
A round reads only the table that the round before wrote, so a lost executor
costs one round and plans stay short. Neighbours are aggregated before they are
shuffled: a node with very many links is one row per task. Joins sort both sides:
the links of a large corpus take little room in files, but much in a driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.sources.files import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns src, dst) that has a
    neighbour; the component is the smallest node id reachable from the node."""
    stars = components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return (stars.select("node", F.col("root").alias("component"))
            .unionByName(stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (columns a, b, of any type that can
    be ordered) that is not its group's smallest node, ``root``. Links may repeat,
    have either direction or join a node to itself; those with a null are left out."""
    edges, before = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges, before = stored(_small_stars(_large_stars(edges)), "links"), state


def _large_stars(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.filter("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_stars(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(least.hint("merge"), "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(least.select("u", F.col("low").alias("v"))).distinct()
