"""Connected components of a link table by alternating large-star and small-star.

Each step only needs the smallest neighbour of every node, which Spark combines
before the shuffle, and joins it back to the links. No component is ever
gathered in one place, so a component may hold any share of all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.llm.workspace import Workspace
from haulwise.operators.skew import join_spread


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
            .distinct())


def _lowest(links: DataFrame) -> DataFrame:
    """Per node: the smallest of itself and its neighbours, and how many neighbours it has."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (both.groupBy("node").agg(F.min("other").alias("low"), F.count(F.lit(1)).alias("degree"))
            .withColumn("low", F.least("low", "node")))


def large_star(links: DataFrame, low: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    joined = join_spread(both, low, ["node"], "degree", "other").filter("other > node")
    return _oriented(joined.select(F.col("other").alias("a"), F.col("low").alias("b")))


def small_star(links: DataFrame, low: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = join_spread(links, low, ["node"], "degree", "other")
    return _oriented(joined.select(F.col("other").alias("a"), F.col("low").alias("b")).unionByName(
        low.select(F.col("node").alias("a"), F.col("low").alias("b"))))


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Columns `node`, `component`: the smallest node reachable over links (a, b), for every linked node but it.

    Nodes must not be null. A component's smallest node has no row of its own.
    The steps end when every node with a smaller neighbour has no other
    neighbour: then each component is one star around its smallest node.
    """
    links, step, following = work.store(_oriented(links), "links"), large_star, small_star
    while True:
        low = work.store(_lowest(links), "low")
        if low.filter("low < node and degree > 1").isEmpty():
            return low.filter("low < node").select("node", F.col("low").alias("component"))
        links = work.store(step(links, low), "links")
        step, following = following, step
