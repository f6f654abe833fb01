"""K-means over whole-number vectors, with the nearest centroid found by a threshold algorithm.

For every component the centroids are listed by value. A vector walks each list outward
from its own value, all lists in step, and the exact distance is computed for every centroid
that comes up. The gaps to the next entries bound the distance of all centroids not yet met
from below: once the sum of their squares exceeds the best distance found, the search is
over. It stops only then, so the result is exact and ties go to the smaller centroid number.

Components become ``floor(1024 * x)`` and centroids are exact floored means, so every run
gives the same clusters whatever the partitioning. A pass over the vectors sends one line of
totals per centroid and component from each task; the driver holds the centroids alone. The
vectors are read once a pass: store them first if they come from an expensive plan.

Defined results: vectors that are NULL, of another length, without an id, or holding NULL or
non-finite components take no part; repeated rows each count; with fewer vectors than
clusters every vector is a centroid; an empty table gives no rows. Components so large that
squared distances would pass 64 bits are taken as the largest that fit.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import read_table

SCALE = 1024
# Vectors compared at a time; bounds the memory of one comparison.
ROWS_AT_ONCE = 1024
LARGEST = 2**63 - 1


def usable_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") == width) & finite)
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")))


def whole_numbers(components: np.ndarray, width: int) -> np.ndarray:
    """Vectors of ``width`` whole components from a flat array of numbers."""
    limit = math.isqrt(2**62 // width) // 2
    return np.clip(np.floor(SCALE * components), -limit, limit).astype(np.int64).reshape(-1, width)


def first_centroids(rows: DataFrame, clusters: int, width: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 under ``seed``, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = rows.orderBy(digest, "vec_id", "embedding").limit(clusters).collect()
    return whole_numbers(np.array([r["embedding"] for r in chosen], np.float64), width)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and its squared distance."""
    clusters, width = centroids.shape
    component = np.arange(width)
    listed = np.argsort(centroids.T, axis=1, kind="stable")
    values = np.take_along_axis(centroids.T, listed, 1)
    far = np.full((width, 1), 2**40)
    fenced = np.hstack([-far, values, far])

    # Entries of the fenced lists just below and from each vector's value on.
    below = np.stack([np.searchsorted(v, x) for v, x in zip(values, vectors.T, strict=True)], 1)
    above = below + 1
    met = np.zeros((len(vectors), clusters), bool)
    best = np.full(len(vectors), LARGEST)
    number = np.zeros(len(vectors), np.int64)
    open_rows = np.arange(len(vectors))
    while len(open_rows):
        v, low, high = vectors[open_rows], below[open_rows], above[open_rows]
        down, up = v - fenced[component, low], fenced[component, high] - v
        frontier = (np.minimum(down, up) ** 2).sum(1)
        going = frontier <= best[open_rows]
        open_rows, v, low, high = open_rows[going], v[going], low[going], high[going]
        downward = (down <= up)[going]
        came_up = np.zeros((len(open_rows), clusters), bool)
        came_up[np.arange(len(open_rows))[:, None], listed[component, np.where(downward, low, high) - 1]] = True
        row, centroid = np.nonzero(came_up & ~met[open_rows])
        distances = np.full(came_up.shape, LARGEST)
        distances[row, centroid] = ((v[row] - centroids[centroid]) ** 2).sum(1)
        least, at = distances.min(1), distances.argmin(1)
        closer = (least < best[open_rows]) | ((least == best[open_rows]) & (at < number[open_rows]))
        best[open_rows[closer]], number[open_rows[closer]] = least[closer], at[closer]
        met[open_rows] |= came_up
        below[open_rows] = low - downward
        above[open_rows] = high + ~downward
        open_rows = open_rows[~met[open_rows].all(1)]
    return number, best


def _assigned(batches, centroids: np.ndarray):
    """Ids, vectors, centroid numbers and distances, a bounded number of rows at a time."""
    width = centroids.shape[1]
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            vectors = whole_numbers(part["embedding"].flatten().to_numpy(), width)
            yield part["vec_id"], vectors, *nearest_centroids(vectors, centroids)


def cluster_totals(rows: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """Per centroid and component the sum over its vectors; past the components, rows and distances."""
    clusters, width = centroids.shape

    def add_up(batches):
        totals = np.zeros((clusters, width + 2), object)
        for _, vectors, number, distance in _assigned(batches, centroids):
            for c in np.unique(number).tolist():
                mine = number == c
                totals[c, :width] += vectors[mine].sum(0)
                totals[c, width] += int(mine.sum())
                totals[c, width + 1] += sum(distance[mine].tolist())
        held = np.flatnonzero(totals[:, width])
        yield pa.record_batch([pa.array(np.repeat(held, width + 2), pa.int32()),
                               pa.array(np.tile(np.arange(width + 2), len(held)), pa.int32()),
                               pa.array([str(t) for t in totals[held].ravel()], pa.string())],
                              ["cluster", "component", "total"])

    sums = (rows.mapInArrow(add_up, "cluster int, component int, total string")
            .groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    return {(r["cluster"], r["component"]): int(r["total"]) for r in sums.collect()}


def moved_centroids(centroids: np.ndarray, totals: dict[tuple[int, int], int]) -> np.ndarray:
    """Every centroid with vectors at their floored mean, the others where they were."""
    moved = centroids.copy()
    clusters, width = centroids.shape
    for c in range(clusters):
        if (c, width) in totals:
            moved[c] = [totals[c, i] // totals[c, width] for i in range(width)]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64,
                    seed: int = 3) -> DataFrame:
    """Every usable vector's cluster and squared distance, with totals and the centroid's digest.

    Columns: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.
    """
    rows = usable_vectors(vectors, width)
    centroids = first_centroids(rows, clusters, width, seed)
    totals: dict[tuple[int, int], int] = {}
    if len(centroids):
        for _ in range(rounds):
            moved = moved_centroids(centroids, cluster_totals(rows, centroids))
            if (moved == centroids).all():
                break  # further rounds would change nothing
            centroids = moved
        totals = cluster_totals(rows, centroids)
    spread = [min(totals.get((c, width + 1), 0), LARGEST) for c in range(len(centroids))]
    inertia = min(sum(spread), LARGEST)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def describe(batches):
        for vec_id, _, number, distance in _assigned(batches, centroids):
            yield pa.record_batch([vec_id, pa.array(number, pa.int32()), pa.array(distance),
                                   pa.array(np.array(spread, np.int64)[number]),
                                   pa.array(np.full(len(number), inertia, np.int64)),
                                   pa.array([digests[c] for c in number], pa.string())],
                                  ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return rows.mapInArrow(describe, "vec_id long, cluster int, distance long, cluster_inertia long, "
                                     "inertia long, centroid_sha256 string")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all ``embeddings``."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
