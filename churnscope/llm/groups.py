"""Groups of linked items: splitting large ones over tasks, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from churnscope.llm.storage import discard, stored


def in_block_pairs(rows: DataFrame, parts: Column, item: str) -> DataFrame:
    """Deal the rows of each group to tasks such that any two rows of it meet in exactly one.

    `parts` says into how many blocks a row's group is split; a group in one block is one task.
    Adds `block`, and `pair`, the two blocks that a task compares, as block_a * parts + block_b.
    """
    split = rows.withColumn("_parts", parts.cast("long")).withColumn("block", F.pmod(F.xxhash64(item), F.col("_parts")))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1),
        lambda other: F.least("block", other) * F.col("_parts") + F.greatest("block", other),
    )
    return split.withColumn("pair", F.explode(pairs)).withColumnRenamed("_parts", "parts")


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that links (a, b) reach, for every node in links.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest. The number of rounds grows with the logarithm of the nodes.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m")).where("a <> b")
        before, edges = edges, stored(small.distinct())
        discard(before)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


class Forest:
    """Union-find over 0 .. n-1; the root of a tree is its smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            above = self.parent[self.parent]
            if (above == self.parent).all():
                return self.parent
            self.parent = above

    def join(self, members: np.ndarray) -> None:
        """Put the trees of all members together."""
        roots = np.unique(self.roots()[members])
        self.parent[roots] = roots[0] if len(roots) else 0
