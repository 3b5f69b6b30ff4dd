"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.tables import saved


class Forest:
    """Components known so far within one task."""

    def __init__(self, most: int = 1 << 20):
        self.parent: dict[int, int] = {}
        self.most = most

    def root(self, node: int) -> int:
        parent = self.parent
        while (above := parent.get(node, node)) != node:
            parent[node] = parent.get(above, above)
            node = above
        return node

    def joins(self, a: int, b: int) -> bool:
        """Join two nodes; False if they were joined already.

        Beyond ``most`` nodes it starts afresh, which repeats links and loses none.
        """
        if len(self.parent) > self.most:
            self.parent.clear()
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the edges (a, b).

    Every round joins each node's neighbours to the smallest among them, first those
    above the node, then those below it, until only stars around the smallest nodes are
    left. The rounds grow with the logarithm of the graph's size. Each is saved, so a lost
    executor costs one round at most. Edges with a null end, and from a node to itself, are
    left out.
    """
    stars = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")

    def fingerprint() -> tuple:
        # Not a sum of fractions: it depends on the order of the rows, and the rounds would go on.
        return tuple(stars.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before = fingerprint()
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = saved(below.where("a <> b").distinct(), "stars")
        now = fingerprint()
        if now == before:
            roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()
        before = now
