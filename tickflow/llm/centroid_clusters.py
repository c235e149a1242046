"""Exact k-means on integer vectors, with distance bounds loosened by the norm of a sum (ns-bounds).

Lloyd's algorithm compares every vector with every centroid in each round. Here
each vector keeps, for every centroid, its distance when it was last measured and
the round of that. The distance can since have changed by no more than the
centroid has moved in all, from then to now. That norm of the summed moves is
never above the sum of the norms of each round's move, so fewer bounds fail than
with bounds that drift round by round (Newling and Fleuret, 2016). It needs the
centroids of all rounds, which are small. Where bounds don't settle which centroid
is nearest, distances are measured in whole numbers, so that results are exact.

Vectors lie in blocks of some thousand, each with its bounds, that stay where they
are; only sums for each centroid are shuffled. A lost block is computed again from
the rounds before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tickflow.session import work_dir

#: Components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Relative error allowed for in comparing bounds, far above that of their arithmetic.
SLACK = 1e-9
#: A block: ids, vectors, and for each vector its centroid, its distances from all, and the rounds they are from.
BLOCK = "ids binary, points binary, own binary, far binary, seen binary, totals array<bigint>"


def squares(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors from one centroid."""
    apart = points - centroid
    return np.einsum("ij,ij->i", apart, apart)


def reassign(points: np.ndarray, own: np.ndarray, far: np.ndarray, seen: np.ndarray, history: np.ndarray) -> int:
    """Updates the nearest centroid of each vector and its bounds for the latest centroids in ``history``.

    ``own`` is the centroid of each vector, or -1 before the first round; ``far``
    and ``seen`` are distances and the rounds they were measured in. Equally near
    centroids give the smaller number. Returns how many distances were measured.
    """
    now, centroids, rows = len(history) - 1, history[-1], np.arange(len(points))
    if not now:
        low, check = np.zeros_like(far), rows
    else:
        moved = np.sqrt(((history - centroids).astype(float) ** 2).sum(axis=2))  # since each round, for each centroid
        drift = moved[seen, np.arange(len(centroids))]
        low = (far - drift) * (1 - SLACK) - SLACK
        high = (far[rows, own] + drift[rows, own]) * (1 + SLACK) + SLACK
        low[rows, own] = np.inf
        check = np.flatnonzero(low.min(axis=1, initial=np.inf) <= high)
    nearest, best, measured = own[check].copy(), np.full(len(check), np.iinfo(np.int64).max), 0
    for centroid in np.unique(nearest[nearest >= 0]):  # first the own one, which often settles it
        mine = np.flatnonzero(own[check] == centroid)
        best[mine] = squares(points[check[mine]], centroids[centroid])
        far[check[mine], centroid], seen[check[mine], centroid] = np.sqrt(best[mine]), now
        measured += len(mine)
    limit = np.sqrt(best.astype(float)) * (1 + SLACK) + SLACK
    for centroid in range(len(centroids)):
        open_ = np.flatnonzero((low[check, centroid] <= limit) & (own[check] != centroid))
        distance = squares(points[check[open_]], centroids[centroid])
        far[check[open_], centroid], seen[check[open_], centroid] = np.sqrt(distance), now
        nearer = (distance < best[open_]) | ((distance == best[open_]) & (centroid < nearest[open_]))
        best[open_[nearer]], nearest[open_[nearer]] = distance[nearer], centroid
        measured += len(open_)
    own[check] = nearest
    return measured


def _totals(own: np.ndarray, parts: list[np.ndarray], k: int) -> np.ndarray:
    """Sums of all columns of ``parts`` for each centroid, in a row."""
    columns = np.column_stack(parts)
    return np.concatenate([columns[own == centroid].sum(axis=0) for centroid in range(k)])


def _summed(blocks: DataFrame, k: int) -> np.ndarray:
    """Sums over all blocks, one row for each centroid."""
    sums = {row[0]: row[1] for row in blocks.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect()}
    return np.array([sums[place] for place in range(len(sums))], np.int64).reshape(k, -1) if sums else np.empty((k, 0), np.int64)


def cluster(spark: SparkSession, points: DataFrame, centroids: list[list[int]], rounds: int) -> tuple[DataFrame, list[dict]]:
    """Assigns vectors to the nearest of ``centroids``, moved to their vectors' mean in each of ``rounds`` rounds.

    ``points`` has id (long) and point (array<long>), all of one length and with
    components below ``LARGEST`` in size. Means are rounded down by component; a
    centroid without vectors stays; rows without an id or a vector take no part. Returns id, cluster and distance (squared) of
    each vector, written to the shared folder, and for each centroid its
    components, vectors and inertia (summed distances). Without centroids or
    vectors, no rows come out. Repeated rows count and stay.
    """
    k, history = len(centroids), np.array(centroids, np.int64)[None]
    result = "id bigint, cluster int, distance bigint"
    if not k:
        return spark.createDataFrame([], result), []

    def block(ids: bytes, points: bytes, own: np.ndarray, far: np.ndarray, seen: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        values = [ids, points, own.tobytes(), far.tobytes(), seen.tobytes()]
        return pa.RecordBatch.from_arrays([*(pa.array([x], pa.binary()) for x in values), pa.array([totals], pa.list_(pa.int64()))],
                                          names=["ids", "points", "own", "far", "seen", "totals"])

    def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for ids, points, own, far, seen in zip(*(batch.column(name).to_pylist() for name in ("ids", "points", "own", "far", "seen")), strict=True):
                yield (ids, np.frombuffer(points, np.int32).reshape(len(ids) // 8, -1), np.frombuffer(own, np.int32).copy(),
                       np.frombuffer(far).reshape(-1, k).copy(), np.frombuffer(seen, np.int32).reshape(-1, k).copy())

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n:
                vectors = batch.column("point").flatten().to_numpy().astype(np.int32)
                yield block(batch.column("id").to_numpy().tobytes(), vectors.tobytes(), np.full(n, -1, np.int32),
                            np.zeros((n, k)), np.zeros((n, k), np.int32), np.empty(0, np.int64))

    def assigned(history: np.ndarray, last: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, raw, own, far, seen in opened(batches):
                points = raw.astype(np.int64)
                reassign(points, own, far, seen, history)
                columns = [squares(points, history[-1][own])] if last else [points]
                yield block(ids, raw.tobytes(), own, far, seen, _totals(own, [np.ones(len(own), np.int64), *columns], k))
        return run

    def unpacked(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for ids, raw, own, _, _ in opened(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, np.int64)), pa.array(own), pa.array(squares(raw.astype(np.int64), centroids[own]))],
                                             names=["id", "cluster", "distance"])

    blocks = points.select("id", "point").dropna().mapInArrow(packed, BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
    for number in range(rounds + 1):
        before, blocks = blocks, blocks.mapInArrow(assigned(history, number == rounds), BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
        sums = _summed(blocks, k)
        before.unpersist()
        if number < rounds and sums.size:
            means = np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), history[-1])
            history = np.concatenate([history, means[None]])
    final, path = history[-1], work_dir(spark, "clusters")
    blocks.mapInArrow(lambda batches: unpacked(batches, final), result).write.parquet(path)
    blocks.unpersist()
    counts = sums if sums.size else np.zeros((k, 2), np.int64)
    return spark.read.schema(result).parquet(path), [
        {"centroid": centroid, "vectors": vectors, "inertia": inertia}
        for centroid, (vectors, inertia) in zip(final.tolist(), counts.tolist(), strict=True)]
