"""Clusters against a version that measures every distance, on small rows built here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from linefold.llm import clusters


@pytest.mark.parametrize("k, width, spread", [(1, 3, 5), (7, 4, 3), (16, 64, 40), (60, 5, 1_000_000)])
def test_nearest_centroid_equals_all_distances(k, width, spread):
    rng = np.random.default_rng(k)
    vectors, centroids = rng.integers(-spread, spread, (500, width)), rng.integers(-spread, spread, (k, width))
    centroids[-1] = centroids[0]  # a tie for every vector
    distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    number, best = clusters.nearest_centroids(vectors, centroids)
    assert np.array_equal(number, distance.argmin(axis=1)) and np.array_equal(best, distance.min(axis=1))


def lloyd(rows: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple]:
    ids = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    vectors, centroids = np.array(list(rows.values())), np.array([rows[i] for i in ids[:k]])
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        own, best = distance.argmin(axis=1), distance.min(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else x for c, x in enumerate(centroids)])
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return {i: (int(own[n]), int(best[n]), int(best[own == own[n]].sum()), int(best.sum()), digest[own[n]]) for n, i in enumerate(rows)}


def test_embeddings_equal_plain_rounds(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = {k * 3: rng.normal(size=64).astype(np.float32).tolist() for k in range(300)}
    rows |= {1000 + k: rows[0] for k in range(150)}  # a very common vector
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] * 64, [math.nan] * 64, [math.inf] * 64, [1e30] * 64]
    table = [(i, v, 0) for i, v in rows.items()] + [(9000 + k, v, 1) for k, v in enumerate(odd)]
    spark.createDataFrame(table, "vec_id bigint, embedding array<float>, cluster int").repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = clusters.embedding_clusters(spark, str(tmp_path)).collect()
    expected = lloyd({i: [math.floor(64 * x) for x in v] for i, v in rows.items()}, 16, 3)
    assert len(got) == len(rows) and {r.vec_id: tuple(r)[1:] for r in got} == expected


def test_few_or_no_vectors(spark):
    schema = "id bigint, vector array<bigint>"
    assert clusters.cluster_vectors(spark.createDataFrame([], schema), "id", "vector", 2).collect() == []
    few = spark.createDataFrame([(1, [0, 4]), (None, [9, 9]), (1, [0, 4]), (2, None)], schema)
    got = clusters.cluster_vectors(few, "id", "vector", 2).collect()
    assert sorted(r.distance for r in got) == [0, 0, 0] and len({r.cluster for r in got}) == 2
