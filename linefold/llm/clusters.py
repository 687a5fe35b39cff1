"""Clusters of integer vectors around centroids, found by the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.workspace import load_table, written

#: Larger components could take a squared distance past 64 bits.
MOST = 1 << 26
#: Vectors worked on at a time.
BLOCK = 2048
_FAR = np.int64(1) << 40


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number on a tie.

    Every dimension has a list of the centroids, sorted by their value in it.
    Each list is walked outward from the vector's own value, and each centroid
    met for the first time is measured exactly. One not met yet is in every
    dimension at least as far away as the last one met there. When these
    distances together strictly exceed the best one, no other can win or tie.
    """
    n, k = len(vectors), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(vectors.shape[1])
    above = np.column_stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dims]).reshape(vectors.shape)
    below = above - 1
    met = np.zeros((n, k), bool)
    best, cluster = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    open_rows = np.arange(n)
    for _ in range(k):
        own, up, down = vectors[open_rows], above[open_rows], below[open_rows]
        higher = np.where(up < k, lists[np.minimum(up, k - 1), dims] - own, _FAR)
        lower = np.where(down >= 0, own - lists[np.maximum(down, 0), dims], _FAR)
        goes_up = higher < lower
        reached = order[np.where(goes_up, np.minimum(up, k - 1), np.maximum(down, 0)), dims]
        above[open_rows], below[open_rows] = up + goes_up, down - ~goes_up
        new = np.zeros((len(open_rows), k), bool)
        np.put_along_axis(new, reached, True, axis=1)
        new &= ~met[open_rows]
        met[open_rows] |= new
        for number in np.flatnonzero(new.any(axis=0)):
            some = new[:, number]
            rows = open_rows[some]
            distance = ((own[some] - centroids[number]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[closer]], cluster[rows[closer]] = distance[closer], number
        frontier = (np.minimum(higher, lower) ** 2).sum(axis=1)
        open_rows = open_rows[frontier <= best[open_rows]]
        if not len(open_rows):
            break
    return cluster, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _cluster_sums(centroids: np.ndarray):
    """For each cluster and dimension, the sum of a task's vectors; dimension -1 counts them."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            for start in range(0, len(vectors), BLOCK):
                block = vectors[start : start + BLOCK]
                cluster, _ = nearest_centroids(block, centroids)
                np.add.at(total, cluster, np.column_stack([np.ones(len(block), np.int64), block]))
        cluster, dim = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(dim - 1), pa.array(total[cluster, dim])], ["cluster", "dim", "total"])

    return sums


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), centroids.shape[1])
            blocks = [nearest_centroids(vectors[s : s + BLOCK], centroids) for s in range(0, len(vectors), BLOCK)]
            cluster, distance = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*blocks, strict=True)) if blocks else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"]
            )

    return assign


def scaled_integers(vector: Column, width: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector of another length or with a component that isn't a number."""
    usable = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) <= MOST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def cluster_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign integer vectors (array<bigint>) of ``width`` components to ``k`` clusters.

    Returns one row per vector: ``id``, ``cluster``, ``distance`` (squared, to
    its centroid), ``cluster_inertia`` and ``inertia`` (the distances added up
    over its cluster and over all) and ``centroid`` (array<bigint>). The first
    centroids are the ``k`` vectors whose ids, with ``seed``, have the smallest
    SHA-256. Each round moves them to the componentwise floor of the mean of
    their vectors; one without vectors stays.

    Null vectors are left out. Fewer vectors than ``k`` make as many clusters
    as there are, an empty table none. A null id hashes like an empty one; of
    rows that repeat an id the smaller vector comes first. What reaches the
    driver are ``k`` times ``width`` sums a round, however many vectors there are.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("vector is not null")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = rows.orderBy(name, "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    if not len(centroids):
        return rows.selectExpr(
            "id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "vector centroid"
        )
    for _ in range(rounds):
        parts = rows.select("vector").mapInArrow(_cluster_sums(centroids), "cluster bigint, dim bigint, total bigint")
        total = np.zeros((len(centroids), width + 1), np.int64)
        for r in parts.groupBy("cluster", "dim").agg(F.sum("total").alias("total")).collect():
            total[r.cluster, r.dim + 1] = r.total
        filled = total[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, 1:] // total[filled, :1]
    kind = rows.schema["id"].dataType.simpleString()
    found = written(rows.mapInArrow(_assigned(centroids), f"id {kind}, cluster int, distance bigint"), "clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = vectors.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in sorted(inertia)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return found.join(F.broadcast(facts), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``embeddings`` table, in 64ths, around 16 centroids after three rounds."""
    vectors = load_table(spark, sf_dir, "embeddings").select("vec_id", scaled_integers(F.col("embedding"), 64, 64).alias("vector"))
    found = cluster_vectors(vectors, "vec_id", "vector", 64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
