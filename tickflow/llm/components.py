"""Connected components of links between 64-bit nodes, as joins and aggregates.

Large-star and small-star rounds (Kiveris et al., 2014) replace each link by
links to the smallest neighbour until every component is a star. Links are
contracted inside each partition first, which leaves at most one link for a
node and partition. Each round is written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import work_dir


class Forest:
    """Union by smallest root over the numbers 0 to n - 1."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, node: int) -> int:
        parent = self.parent
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars that connect what the links of each batch connect."""
    for batch in batches:
        a, b = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        nodes, numbers = np.unique(np.concatenate([a, b]), return_inverse=True)
        forest = Forest(len(nodes))
        for x, y in zip(numbers[:len(a)].tolist(), numbers[len(a):].tolist(), strict=True):
            forest.join(x, y)
        roots = np.array([forest.root(x) for x in range(len(nodes))], np.int64)
        far = roots != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(nodes[roots[far]])], names=["a", "b"])


def _large_star(links: DataFrame) -> DataFrame:
    """Connects each node's larger neighbours to its smallest neighbour or itself."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connects each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; component is the smallest node.

    ``links`` has two long columns in any order and direction; repeats and
    links of a node to itself do no harm, the latter are left out.
    """
    folder, seen, turn = work_dir(spark, "components"), None, 0
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b")
    links.mapInArrow(_contract, "a long, b long").write.parquet(f"{folder}/{turn}")
    while True:
        links = spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen, turn = now, turn + 1
        _small_star(_large_star(links)).write.parquet(f"{folder}/{turn}")
