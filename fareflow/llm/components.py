"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that ``links`` (a, b) joins to another.

    ``component`` is the smallest node id reachable.  Each round hangs the larger
    neighbours of every node, then the smaller ones, on the smallest; it ends when
    every node hangs directly on its component's smallest.  The link table lives in
    the shared checkpoint folder between rounds and never reaches the driver.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    while not _is_flat(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        upper = (both.join(smallest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        smallest = upper.groupBy("a").agg(F.min("b").alias("root"))
        edges = written(
            upper.join(smallest, "a").where("b <> root")
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(smallest.select("a", F.col("root").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
            .where("up > 1 or (up = 1 and n > 1)").isEmpty())


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 of one task, the smallest node that the links reach from each."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
