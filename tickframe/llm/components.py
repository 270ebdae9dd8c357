"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.runtime import cut_lineage


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is named by its smallest node.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. The number of steps grows with the logarithm of the graph's
    size, not with its diameter. Smallest neighbours are aggregated before they are joined back, so a
    node with very many links is a skewed join that Spark can split, never one group.
    """
    a, b = F.col(one), F.col(other)
    edges = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        edges = cut_lineage(_pass_on(both.where("low > node"), _smallest(both)).where("node != low").distinct())
        smallest = _smallest(edges)
        edges = cut_lineage(_pass_on(edges, smallest).unionByName(smallest.select("node", F.col("least").alias("low"))).where("node != low").distinct())
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("low").alias("component"))


def _smallest(edges: DataFrame) -> DataFrame:
    found = edges.groupBy("node").agg(F.min("low").alias("least"))
    return cut_lineage(found.select("node", F.least("node", "least").alias("least")))


def _pass_on(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    return edges.join(smallest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def join_trees(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Joins the trees of each linked pair of rows in place; every row's root is the first row of its tree."""
    while True:
        a, b = root[one], root[other]
        apart = a != b
        if not apart.any():
            return root
        one, other = one[apart], other[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]
