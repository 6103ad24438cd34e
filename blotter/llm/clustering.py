"""Exact k-means on integer vectors that rescans only what may have changed its cluster.

A vector stays where it is as long as its own centroid is surely nearer than any
other. The gap between the second-nearest distance and its own shrinks by at most
what its centroid and the fastest other one move. So each cluster keeps a heap of
gaps, offset by the movement added up so far: when a round begins, the vectors
whose gap has run out are popped and measured against all centroids; no other
vector is touched.

Vectors lie in blocks, a few thousand to a row, each with a heap for each cluster.
Every round reads the blocks and writes them to the shared folder with their new
heaps, so that a lost executor costs one block's work at most.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import new_folder

BLOCK = 4096
# Integer components stay within this bound, so that all distances are exact; larger ones are set to it.
LARGEST = 1 << 20
# More than the rounding errors of the gaps add up to.
MARGIN = 1e-6
STATE = "ids binary, vectors binary, cluster binary, gaps binary, members binary, sizes binary, sums array<struct<cluster:int,n:bigint,sum:array<bigint>>>"


@dataclass(frozen=True)
class Clusters:
    """Vectors with their cluster and squared distance, and the centroids in the order of their numbers."""

    vectors: DataFrame
    centroids: np.ndarray


def scaled(rows: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """key and the vector's components times `scale`, rounded down to integers.

    Rows are left out whose vector is null, has not exactly `size` components, or
    holds a null, infinite or NaN component.
    """
    whole = F.col(vector).cast("array<double>")
    fine = (F.size(whole) == size) & F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    integer = lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x * scale, F.lit(1e9)), F.lit(-1e9))), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return rows.where(F.coalesce(fine, F.lit(False))).select(F.col(key).cast("bigint").alias("key"), F.transform(whole, integer).alias("v"))


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller on ties), and how much nearer it is than the second."""
    x, c = vectors.astype(np.float64), centroids.astype(np.float64)
    squares = (x * x).sum(1)[:, None] + (c * c).sum(1) - 2 * (x @ c.T)
    best = squares.argmin(1)
    own = squares[np.arange(len(x)), best]
    squares[np.arange(len(x)), best] = np.inf
    return best, np.sqrt(squares.min(1)) - np.sqrt(own)


def _moves(vectors: np.ndarray, old: np.ndarray | None, new: np.ndarray, k: int) -> list[dict]:
    """What the clusters gain: number and sum of the vectors that came, less those that went."""
    sums, n = np.zeros((k, vectors.shape[1]), np.int64), np.zeros(k, np.int64)
    for numbers, sign in ((new, 1), (old, -1)):
        if numbers is not None:
            np.add.at(sums, numbers, sign * vectors.astype(np.int64))
            np.add.at(n, numbers, sign)
    changed = np.flatnonzero(sums.any(1) | (n != 0))
    return [{"cluster": int(i), "n": int(n[i]), "sum": sums[i].tolist()} for i in changed]


def _block(ids: bytes, vectors: np.ndarray, cluster: np.ndarray, heaps: list[list[tuple[float, int]]], sums: list[dict]) -> dict:
    entries = [entry for heap in heaps for entry in heap]
    return {"ids": ids, "vectors": vectors.tobytes(), "cluster": cluster.astype(np.int32).tobytes(),
            "gaps": np.array([g for g, _ in entries], np.float64).tobytes(),
            "members": np.array([m for _, m in entries], np.int16).tobytes(),
            "sizes": np.array([len(h) for h in heaps], np.int32).tobytes(), "sums": sums}


def _first_blocks(batches, centroids: np.ndarray):
    """Blocks of newly read vectors, each vector measured against all centroids."""
    k, size = centroids.shape
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            vectors = part.column("v").flatten().to_numpy().reshape(-1, size).astype(np.int32)
            keys = part.column("key")
            ids = np.array([keys.fill_null(0).to_numpy(), keys.is_null().to_numpy(zero_copy_only=False)], np.int64).tobytes()
            cluster, gaps = _nearest(vectors, centroids)
            heaps = [[(gaps[i], i) for i in np.flatnonzero(cluster == c)] for c in range(k)]
            for heap in heaps:
                heapq.heapify(heap)
            yield _rows([_block(ids, vectors, cluster, heaps, _moves(vectors, None, cluster, k))])


def _next_blocks(batches, centroids: np.ndarray, drift: np.ndarray):
    """The same blocks after the centroids have moved; `drift` is each cluster's movement added up so far."""
    k, size = centroids.shape
    for batch in batches:
        for row in batch.to_pylist():
            vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, size)
            cluster = np.frombuffer(row["cluster"], np.int32).copy()
            gaps, members = np.frombuffer(row["gaps"]).tolist(), np.frombuffer(row["members"], np.int16).tolist()
            heaps, start = [], 0
            for n in np.frombuffer(row["sizes"], np.int32):
                heaps.append(list(zip(gaps[start:start + n], members[start:start + n])))
                start += n
            popped = []
            for heap, moved in zip(heaps, drift):
                while heap and heap[0][0] <= moved + MARGIN:
                    popped.append(heapq.heappop(heap)[1])
            sums = []
            if popped:
                again, left = vectors[popped], cluster[popped]
                found, gap = _nearest(again, centroids)
                for i, c, g in zip(popped, found, gap + drift[found]):
                    heapq.heappush(heaps[c], (g, i))
                cluster[popped] = found
                sums = _moves(again[left != found], left[left != found], found[left != found], k)
            yield _rows([_block(row["ids"], vectors, cluster, heaps, sums)])


def _rows(rows: list[dict]) -> pa.RecordBatch:
    sums = pa.list_(pa.struct([("cluster", pa.int32()), ("n", pa.int64()), ("sum", pa.list_(pa.int64()))]))
    names = ["ids", "vectors", "cluster", "gaps", "members", "sizes"]
    return pa.RecordBatch.from_arrays([*[pa.array([r[n] for r in rows], pa.binary()) for n in names],
                                       pa.array([r["sums"] for r in rows], sums)], [*names, "sums"])


def _members(batches, centroids: np.ndarray):
    """Key, cluster and squared distance of every vector in the blocks."""
    size = centroids.shape[1]
    for batch in batches:
        for ids, vectors, cluster in zip(*(batch.column(c).to_pylist() for c in ("ids", "vectors", "cluster"))):
            keys, unknown = np.frombuffer(ids, np.int64).reshape(2, -1)
            numbers = np.frombuffer(cluster, np.int32)
            apart = np.frombuffer(vectors, np.int32).reshape(-1, size).astype(np.int64) - centroids[numbers]
            yield pa.RecordBatch.from_arrays([pa.array(keys, mask=unknown.astype(bool)), pa.array(numbers), pa.array((apart * apart).sum(1))],
                                             ["key", "cluster", "distance"])


def _sums(blocks: DataFrame, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the vectors that each cluster gained; k rows reach the driver."""
    gained = blocks.select(F.explode("sums").alias("s")).groupBy("s.cluster").agg(
        F.sum("s.n"), F.array(*[F.sum(F.col("s.sum")[i]) for i in range(size)]))
    n, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
    for cluster, number, total in gained.collect():
        n[cluster], sums[cluster] = number, total
    return n, sums


def cluster(spark: SparkSession, vectors: DataFrame, centroids: list[list[int]], rounds: int = 5) -> Clusters:
    """Assign every vector (key, v: integers) to its nearest centroid, `rounds` times with new centroids after it, then once more.

    Distances are Euclidean; ties go to the smaller number. A new centroid is the
    mean of its vectors, each component rounded down; one without vectors stays.
    Results equal those of comparing all vectors with all centroids each time.
    Repeated rows count as often as they occur; a null key stays null. Without
    centroids there are no vectors.
    """
    if not centroids:
        return Clusters(vectors.sparkSession.createDataFrame([], "key bigint, cluster int, distance bigint"), np.zeros((0, 0), np.int64))
    now = np.array(centroids, np.int64)
    k, size = now.shape
    work = new_folder(spark, "clusters")
    first = now
    blocks = vectors.mapInArrow(lambda batches: _first_blocks(batches, first), STATE)
    n, sums, drift = np.zeros(k, np.int64), np.zeros((k, size), np.int64), np.zeros(k)
    for number in range(rounds + 1):
        blocks.write.parquet(f"{work}/{number}")
        blocks = spark.read.parquet(f"{work}/{number}")
        if number:
            _remove(spark, f"{work}/{number - 1}")
        if number == rounds:
            break
        more, gained = _sums(blocks, k, size)
        n, sums = n + more, sums + gained
        before, now = now, np.where(n[:, None] > 0, sums // np.maximum(n, 1)[:, None], now)
        moved = np.sqrt(((now - before) ** 2).sum(1).astype(np.float64))
        others = np.array([np.delete(moved, i).max(initial=0) for i in range(k)])
        drift = drift + moved + others
        blocks = blocks.mapInArrow(lambda batches, c=now, d=drift: _next_blocks(batches, c, d), STATE)
    last = now
    return Clusters(blocks.mapInArrow(lambda batches: _members(batches, last), "key bigint, cluster int, distance bigint"), now)


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a round's blocks, which this run wrote and has replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
