"""Exact top-k search by inner product, with most candidates ruled out by pivots.

Squared distances from every vector to a set of pivots are computed once. Taken
together they fix where a vector lies in the flat space through the pivots and how
far outside it, which gives the greatest lower bound on the distance between two
vectors that these distances allow, and so an upper bound on their inner product.
Candidates are visited in the order of that bound, and a query is done when the next
bound cannot reach its k-th score: the result is exact, whatever the pivots.

Vectors are packed into blocks. Blocks of candidates form cells of bounded size, and
each pair of a query block and a cell is a key of its own, so neither a task's memory
nor its share of the work grows with the table. Each pair of blocks keeps k rows per
query; a window over those gives the answer.

Components become ``floor(256 * x)``, and scores are computed in whole numbers.
Defined results: vectors that are NULL or empty, have NULL or non-finite components, or
differ in length from the query take no part; of rows repeating an id each counts, except against
a query of that id; equal scores go to the smaller id; fewer than k candidates give
fewer rows; components and scores beyond 64 bits count as the outermost 64-bit number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.storage import stored
from lectern.sources.tables import read_table

# Evenly spread vectors of 64 components need many pivots: 57 rule out 97% of the candidates, 33 only 14%.
PIVOTS = 57
BLOCK_ROWS = 4096
QUERY_ROWS = 8192
# Candidate blocks that one task compares with a query block.
CELL_BLOCKS = 64
# Queries whose bounds are held at a time, and candidates evaluated between two looks at the bound.
QUERIES_AT_ONCE = 1024
STRIDE = 64
LARGEST = 2**63 - 1

BLOCK_SCHEMA = "dimension int, block long, ids binary, vectors binary, reach binary"


@dataclass(frozen=True)
class PivotTable:
    """Pivots, and the map from distances to a place in the space through them."""

    points: np.ndarray
    between: np.ndarray
    to_place: np.ndarray
    least_axis: float

    @classmethod
    def of(cls, points: np.ndarray) -> PivotTable:
        sides = points[1:] - points[0]
        turn, axes, _ = np.linalg.svd(sides, full_matrices=False)
        # Axes along which the pivots hardly differ would magnify rounding.
        kept = axes > 1e-3 * axes.max(initial=0)
        return cls(points, (sides ** 2).sum(1), turn[:, kept] / axes[kept], axes[kept].min(initial=np.inf))

    def reach(self, vectors: np.ndarray) -> np.ndarray:
        """Rows whose products bound inner products from above: place, distance outside, and an offset to add."""
        away = np.stack([((vectors - p) ** 2).sum(1) for p in self.points], 1)
        place = (away[:, :1] + self.between - away[:, 1:]) / 2 @ self.to_place
        squares = (vectors ** 2).sum(1)
        # Both terms are widened by more than rounding can take from them.
        size = squares + (self.points ** 2).sum(1).max()
        slack = 1e-9 * size * (1 + np.sqrt(size) / self.least_axis)
        outside = np.sqrt(np.maximum(0, away[:, 0] - (place ** 2).sum(1)) + slack)
        return np.column_stack([place, outside, (squares - away[:, 0]) / 2 + 1e-12 * size])


def quantised(vectors: DataFrame) -> DataFrame:
    """Usable rows with whole-number components: ``vec_id, v, dimension``."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
            .select(F.col("vec_id").cast("long"), whole.alias("v"), F.size("embedding").alias("dimension")))


def choose_pivots(rows: DataFrame, n: int = PIVOTS) -> dict[int, PivotTable]:
    """Up to ``n`` pivots per vector length, spread by hash; they affect speed only."""
    rank = F.row_number().over(Window.partitionBy("dimension").orderBy("h", "vec_id"))
    few = (rows.withColumn("h", F.xxhash64("vec_id")).withColumn("part", F.pmod("h", F.lit(64)))
           .groupBy("dimension", "part").agg(F.min(F.struct("h", "vec_id", "v")).alias("s"))
           .select("dimension", "s.*").withColumn("rank", rank).filter(F.col("rank") <= n).collect())
    found: dict[int, list] = {}
    for r in few:
        found.setdefault(r["dimension"], []).append(r["v"])
    return {d: PivotTable.of(np.array(v, np.float64).reshape(-1, d)) for d, v in found.items()}


def pack_blocks(rows: DataFrame, pivots: dict[int, PivotTable], size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors of one length, with their bounds' terms."""
    def pack(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for d in np.unique(dimensions).tolist():
                part = batch.filter(pa.array(dimensions == d))
                for start in range(0, part.num_rows, size):
                    cut = part.slice(start, size)
                    v = cut["v"].flatten().to_numpy().reshape(-1, d)
                    reach = pivots[d].reach(v.astype(np.float64))
                    number += 1
                    yield pa.record_batch([[d], [number], [cut["vec_id"].to_numpy().tobytes()],
                                           [v.astype("<i8").tobytes()], [reach.astype("<f8").tobytes()]],
                                          schema=pa.schema([("dimension", pa.int32()), ("block", pa.int64()),
                                                            ("ids", pa.binary()), ("vectors", pa.binary()),
                                                            ("reach", pa.binary())]))

    return rows.mapInArrow(pack, BLOCK_SCHEMA)


def _exact_type(queries: np.ndarray, vectors: np.ndarray):
    """The fastest number type in which all inner products of the two sets are exact."""
    largest = [np.abs(x.astype(np.float64)).max(initial=0) for x in (queries, vectors)]
    size = largest[0] * largest[1] * vectors.shape[1]
    return np.float64 if size < 2**53 else np.int64 if size < 2**62 else object


def best_in_block(query_ids, queries, query_reach, ids, vectors, reach, k: int):
    """For each query its k best rows of the block: ``(query_id, vec_id, score)`` arrays."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors, reach = ids[by_id], vectors[by_id], reach[by_id]
    exact = _exact_type(queries, vectors)
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    out = []
    for at, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        if at % QUERIES_AT_ONCE == 0:
            near = query_reach[at:at + QUERIES_AT_ONCE]
            limits = near[:, :-1] @ reach[:, :-1].T + near[:, -1:] + reach[:, -1]
        limit = limits[at % QUERIES_AT_ONCE]
        order = np.argsort(-limit, kind="stable")
        order = order[ids[order] != query_id]
        chosen, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(order), STRIDE):
            if len(chosen) >= k and limit[order[start]] < scores[k - 1]:
                break
            more = order[start:start + STRIDE]
            found = np.clip(vectors[more] @ query, -LARGEST, LARGEST) if exact is object else vectors[more] @ query
            chosen, scores = np.append(chosen, more), np.append(scores, found.astype(np.int64))
            top = np.lexsort((ids[chosen], -scores))[:k]
            chosen, scores = chosen[top], scores[top]
        out.append((np.full(len(chosen), query_id), ids[chosen], scores))
    return [np.concatenate(x) for x in zip(*out, strict=True)]


def search(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every row that ``is_query`` holds for, against all others."""
    rows = stored(quantised(vectors), "whole-vectors")
    pivots = choose_pivots(rows)
    candidates = stored(pack_blocks(rows, pivots, BLOCK_ROWS), "vector-blocks")
    queries = stored(pack_blocks(rows.filter(is_query).coalesce(8), pivots, QUERY_ROWS), "query-blocks")
    cells = 1 + candidates.count() // CELL_BLOCKS
    numbers = queries.groupBy("dimension").agg(F.collect_list("block").alias("numbers"))
    asked = queries.select(F.col("block").alias("query_block"),
                           *[F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "reach")],
                           F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"))
    pairs = (candidates.join(F.broadcast(numbers), "dimension")
             .select("dimension", "ids", "vectors", "reach", F.explode("numbers").alias("query_block"),
                     F.pmod(F.xxhash64("block"), F.lit(cells)).cast("int").alias("cell"))
             .join(asked, ["query_block", "cell"]))

    def compare(batches):
        for batch in batches:
            for r in batch.to_pylist():
                def read(name, kind, r=r):
                    ids = r["query_ids" if name.startswith("query") else "ids"]
                    return np.frombuffer(r[name], kind).reshape(len(ids) // 8, -1)

                found = best_in_block(read("query_ids", "<i8")[:, 0], read("query_vectors", "<i8"),
                                      read("query_reach", "<f8"), read("ids", "<i8")[:, 0],
                                      read("vectors", "<i8"), read("reach", "<f8"), k)
                yield pa.record_batch(found, ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(compare, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
