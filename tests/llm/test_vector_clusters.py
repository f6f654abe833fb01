"""Clusters of small made-up vectors against a plain k-means over whole numbers."""

import hashlib
import math
import random

import numpy as np

from lectern.llm import vector_clusters


def plain_clusters(vectors, clusters, rounds, seed):
    """``{vec_id: (cluster, distance)}`` and the final centroids, every distance computed."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
                for i, v in whole.items()}

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            mine = [whole[i] for i, (_, c) in nearest.items() if c == k]
            if mine:
                centroids[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (k, d) for i, (d, k) in assign().items()}, centroids


def test_clusters_are_exact(spark):
    source = random.Random(4)
    rows = [(i, [round(source.gauss(i % 5, 0.4), 2) for _ in range(6)]) for i in range(200)]
    rows += [(200, [2.0] * 6), (201, [2.0] * 6), (202, [0.0] * 6), (203, [-9000.5] * 6)]
    odd = [(300, None), (301, [None] + [0.0] * 5), (302, [float("nan")] * 6), (303, [float("-inf")] * 6),
           (304, [1.0] * 5), (305, []), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v, 7, "x") for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, cluster int, distance string").repartition(5)
    got = vector_clusters.cluster_vectors(table, clusters=7, rounds=4, width=6).collect()
    expected, centroids = plain_clusters(rows, 7, 4, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == expected and len(got) == len(rows)
    for r in got:
        assert r["cluster_inertia"] == sum(d for k, d in expected.values() if k == r["cluster"])
        assert r["inertia"] == sum(d for _, d in expected.values())
        text = ",".join(map(str, centroids[r["cluster"]]))
        assert r["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_nearest_centroid_among_ties():
    source = np.random.default_rng(1)
    vectors, centroids = source.integers(-3, 4, (500, 5)), source.integers(-3, 4, (12, 5))
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    number, distance = vector_clusters.nearest_centroids(vectors, centroids)
    assert (number == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_few_repeated_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert vector_clusters.cluster_vectors(spark.createDataFrame([], schema), width=2).count() == 0
    two = spark.createDataFrame([(1, [1e30, -1e30]), (2, [0.0, 0.0]), (2, [0.0, 0.0])], schema)
    rows = vector_clusters.cluster_vectors(two, clusters=8, width=2).collect()
    assert len(rows) == 3 and all(r["distance"] == 0 for r in rows)
