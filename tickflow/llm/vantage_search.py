"""Nearest neighbours by inner product, with a vantage-point tree for each shard.

A constant length makes the largest inner product the smallest distance: vectors
get one more component that brings them to the length of the shard's longest.
Each tree node splits its vectors by their distance to a vantage point. By the
triangle inequality, the far side can hold no nearer vector if the query is
farther from the border than from its k-th best so far. ``reach`` scales that
distance: 1 is an exact search, less visits fewer leaves. How much less depends on
the vectors, so the reach is measured on a sample: the least that finds enough of
the nearest. Clustered vectors need a small part of the comparisons then; where all
vectors are about equally far from each other, no tree can skip much.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
#: Vectors, and queries among them, that the reach is measured on.
SAMPLE, ASKED = 16_384, 256


class VantageTree:
    """Distinct vectors in nested halves around vantage points."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.length = math.sqrt(squares.max())
        self.rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self.compared = 0  # pairs of vectors
        self.root = self._split(np.arange(len(vectors)))

    def _split(self, rows: np.ndarray) -> np.ndarray | tuple:
        if len(rows) <= LEAF:
            return rows
        point = rows[np.argmax(self._distances(self.vectors[rows[:1]], self.rest[rows[:1]], rows)[0])]
        away = self._distances(self.vectors[[point]], self.rest[[point]], rows)[0]
        border = float(np.median(away))
        inside = away <= border
        if inside.all():
            return rows
        return int(point), border, self._split(rows[inside]), self._split(rows[~inside])

    def _distances(self, vectors: np.ndarray, rest: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.compared += len(vectors) * len(rows)
        inner = vectors @ self.vectors[rows].T + np.outer(rest, self.rest[rows])
        return np.sqrt(np.maximum(2 * self.length**2 - 2 * inner, 0))

    def search(self, queries: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the k nearest found for each query, row -1 where there are fewer."""
        queries = queries.astype(np.float64)
        queries = queries * (self.length / np.sqrt(np.einsum("ij,ij->i", queries, queries)))[:, None]
        zero = np.zeros(len(queries))
        best, rows = np.full((len(queries), k), np.inf), np.full((len(queries), k), -1)

        def visit(node: np.ndarray | tuple, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                away = np.hstack([best[asked], self._distances(queries[asked], zero[asked], node)])
                found = np.hstack([rows[asked], np.broadcast_to(node, (len(asked), len(node)))])
                order = np.argpartition(away, k - 1, axis=1)[:, :k]
                best[asked], rows[asked] = np.take_along_axis(away, order, 1), np.take_along_axis(found, order, 1)
                return
            point, border, inside, outside = node
            gap = self._distances(queries[asked], zero[asked], np.array([point]))[:, 0] - border
            for near, far, own in ((inside, outside, gap <= 0), (outside, inside, gap > 0)):
                visit(near, asked[own])
                visit(far, asked[own][np.abs(gap[own]) <= reach * best[asked[own]].max(axis=1)])

        visit(self.root, np.arange(len(queries)))
        return rows, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_pylist()).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, size): rows with an id and finite components that aren't all zero.

    Of rows that share an id, the one with the smallest vector counts.
    """
    value = F.col("embedding").cast("array<double>")
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.filter(F.col("vec_id").isNotNull() & good).groupBy(F.col("vec_id").cast("long")).agg(F.min(value).alias("vector"))
    return rows.withColumn("size", F.size("vector"))


def least_reach(tree: VantageTree, queries: np.ndarray, k: int, recall: float) -> float:
    """The smallest reach, in steps of 0.05, with which searches find the share ``recall`` of the k nearest."""
    farthest = tree.search(queries, k, 1.0)[1].max(axis=1, keepdims=True)
    for step in range(1, 20):
        if (tree.search(queries, k, step / 20)[1] <= farthest * (1 + 1e-9)).mean() >= recall:
            return step / 20
    return 1.0


def measured_reach(rows: DataFrame, k: int, recall: float) -> float:
    """least_reach() on ``SAMPLE`` of the usable vectors, chosen by a hash of their id."""

    def measure(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_numpy()
        common = np.bincount(sizes).argmax()
        values = np.unique(_matrix(table.filter(pa.array(sizes == common)).column("vector")), axis=0)
        reach = least_reach(VantageTree(values), values[::-(-len(values) // ASKED)], k, recall) if len(values) > k else 1.0
        return pa.table({"reach": [reach]})

    row = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).groupBy().applyInArrow(measure, "reach double").first()
    return row[0] if row else 1.0


def nearest(vectors: DataFrame, is_query: str, k: int, shard_rows: int = 16_384, query_rows: int = 2048,
            reach: float | None = None, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query among all other rows.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    Score is the inner product in double precision; ties go to the smaller id.
    Unusable vectors take no part, and only vectors of the same size are compared.
    Without a ``reach``, the least is taken that finds the share ``recall`` of them.
    Trees and blocks of queries are single rows, so each pair of them is one unit
    of work of bounded size.
    """
    rows = usable(vectors)
    count = rows.count()
    reach = measured_reach(rows, k + 1, recall) if reach is None else reach
    shards, blocks = max(1, math.ceil(count / shard_rows)), max(1, math.ceil(rows.filter(is_query).count() / query_rows))

    def plant(table: pa.Table) -> pa.Table:
        ids, values = table.column("vec_id").to_numpy(), _matrix(table.column("vector"))
        order = np.argsort(ids)
        distinct, place = np.unique(values[order], axis=0, return_inverse=True)
        owners = [[] for _ in distinct]
        for vec_id, x in zip(ids[order].tolist(), place.ravel().tolist(), strict=True):
            if len(owners[x]) <= k:  # ties go to smaller ids: beyond k and the query itself none can be in a result
                owners[x].append(vec_id)
        return pa.table({"size": table.column("size")[:1], "shard": table.column("shard")[:1],
                         "tree": [pickle.dumps((VantageTree(distinct), owners))]})

    def gather(table: pa.Table) -> pa.Table:
        values = _matrix(table.column("vector"))
        return pa.table({"size": table.column("size")[:1], "block": table.column("block")[:1],
                         "ids": [table.column("vec_id").to_numpy().tobytes()], "vectors": [values.tobytes()]})

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree, owners = pickle.loads(batch.column("tree")[row].as_py())
                asked = np.frombuffer(batch.column("ids")[row].as_py(), np.int64)
                queries = np.frombuffer(batch.column("vectors")[row].as_py()).reshape(len(asked), -1)
                found = []
                for query_id, query, near in zip(asked.tolist(), queries, tree.search(queries, k + 1, reach)[0], strict=True):
                    near = near[near >= 0]
                    scores = np.einsum("ij,j->i", tree.vectors[near], query).tolist()
                    own = [(-score, x) for score, n in zip(scores, near.tolist(), strict=True) for x in owners[n] if x != query_id]
                    found += [(query_id, x, -score) for score, x in sorted(own)[:k]]
                a, b, c = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.float64())],
                                                 names=["query_id", "vec_id", "score"])

    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    trees = rows.withColumn("shard", dealt(shards)).groupBy("size", "shard").applyInArrow(plant, "size int, shard int, tree binary")
    queries = rows.filter(is_query).withColumn("block", dealt(blocks)).groupBy("size", "block").applyInArrow(
        gather, "size int, block int, ids binary, vectors binary")
    pairs = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(trees, ["size", "shard"])
    found = pairs.select("ids", "vectors", "tree").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
