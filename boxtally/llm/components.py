"""Connected components of an edge table by alternating stars."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.llm.rows import written


class Forest:
    """Union-find over any keys; the smallest key of a tree is its root."""

    def __init__(self):
        self.parent: dict = {}

    def root(self, node):
        parent = self.parent
        top = node
        while (up := parent.get(top, top)) != top:
            top = up
        while node != top:
            parent[node], node = top, parent.get(node, node)
        return top

    def join(self, a, b) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def thinned(edges: DataFrame) -> DataFrame:
    """Per partition, only edges that join two of its trees, as (node, smaller node)."""
    def run(batches):
        forest = Forest()
        for batch in batches:
            for a, b in zip(*(column.to_pylist() for column in batch.columns)):
                forest.join(a, b)
        nodes = [n for n in forest.parent if forest.root(n) != n]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(forest.root, nodes), pa.int64())],
                                         names=["a", "b"])

    return edges.mapInArrow(run, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); a component is named by its smallest node.

    Each round hangs a node's larger neighbours under its smallest one, then its
    smaller neighbours; the edges end as one star per component.
    """
    stars, before = written(thinned(edges), "components"), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        large = written(large, "components")
        least = large.groupBy("a").agg(F.min("b").alias("top"))
        small = large.join(least, "a").where("b != top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        stars = written(small.union(least.select("a", "top")).distinct(), "components")
