"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import settle


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links ``a``-``b`` with each connected set reduced to a star around its smallest member."""
    if not len(a):
        return a, b
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        joined = label.copy()
        # Hook the roots of both ends to the lower one, then halve the paths.
        np.minimum.at(joined, label[left], low)
        np.minimum.at(joined, label[right], low)
        joined = joined[joined]
        if np.array_equal(joined, label):
            break
        label = joined
    member = label != np.arange(len(nodes))
    return nodes[member], nodes[label[member]]


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps that keep what is connected: every node ties its
    larger neighbours to its smallest one, then its smaller neighbours.  Each
    pair of steps shortens paths by a constant factor at least, and the links
    end as stars.  Hubs are pre-aggregated to their smallest neighbour, and
    joined by a join whose large partitions Spark can split.
    """

    def tie(links: DataFrame, larger: bool) -> DataFrame:
        both = links if not larger else links.union(links.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        lowest = lowest.withColumn("least", F.least("hub", "least"))
        tied = both.join(lowest, both["a"] == lowest["hub"])
        if larger:
            tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                lowest.select(F.col("hub").alias("a"), F.col("least").alias("b"))
            )
        return tied.where("a > b").distinct()

    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = settle(down.distinct(), "links")
    state = None
    while True:
        current = settle(tie(tie(current, larger=True), larger=False), "links")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        state = tuple(seen)
