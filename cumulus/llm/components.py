"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.common import saved


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of `edges` (a, b: long), the component being its smallest node.

    Alternates two steps until nothing changes: link every larger neighbour
    of a node to the smallest one, then every smaller neighbour. Both keep
    the components and need a logarithmic number of rounds in practice. The
    minimum per node combines before the shuffle. It is saved before it is
    joined, so that Spark can split a node with very many neighbours.
    """
    links = saved(ordered(edges), "links")
    mark = fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = saved(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")), "lowest")
        large = ordered(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = saved(large, "links")
        lowest = saved(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(lowest, "a")
        links = saved(ordered(small.select("b", "low").toDF("a", "b")
                              .unionByName(lowest.toDF("a", "b"))), "links")
        before, mark = mark, fingerprint(links)
        if mark == before:
            break
    roots = links.select("b").distinct()
    return links.toDF("node", "component").unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def fingerprint(edges: DataFrame) -> tuple:
    """Row count and hash sum: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by (a, b): the smallest node of each one's component."""
    label = np.arange(n)
    while a.size:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        if np.array_equal(label, before):
            break
    return label
