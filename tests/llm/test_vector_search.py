"""Exact vector search on vectors made here, against a scan of all pairs in Python's whole numbers."""

import random
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import vector_search

SOURCE = random.Random(5)


def ranked(rows, query, k):
    """The ``k`` best rows for a query of ``(id, whole-number vector)``; scores end at 64 bits."""
    def score(v):
        return max(-vector_search.LARGEST, min(vector_search.LARGEST, sum(map(mul, query[1], v))))

    scores = sorted((-score(v), i) for i, v in rows if i != query[0] and len(v) == len(query[1]))
    return [(i, -s) for s, i in scores[:k]]


@pytest.mark.parametrize("size", [1.0, 1e4, 1e6, 1e7])
def test_scores_are_exact_at_any_size(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "CELL_BLOCKS", 2)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 4)
    rows = [(i, [SOURCE.uniform(-size, size) for _ in range(5 if i % 7 else 3)]) for i in range(150)]
    # Vectors a hair apart, one id on two rows, one vector far larger than the rest, and no vector.
    rows += [(200 + i, [size / 3 + i / 256] * 5) for i in range(9)] + [(20, [size / 2] * 5), (301, [size * 900] * 5)]
    vectors = spark.createDataFrame([*rows, (302, []), (310, None)], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.search(vectors, F.col("vec_id") % 10 == 0, 4).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = [(i, [int(256 * x // 1) for x in v]) for i, v in rows]
    queries = [q for q in whole if q[0] % 10 == 0 and q[0] != 20]
    assert {q[0]: got[q[0]] for q in queries} == {q[0]: ranked(whole, q, 4) for q in queries}


def test_scores_beyond_64_bits():
    ids, vectors = np.arange(3), np.array([[2**62, 1], [-2**62, 1], [1, 1]])
    table = vector_search.PivotTable.of(vectors.astype(float))
    reach = table.reach(vectors.astype(float))
    _, found, scores = vector_search.best_in_block(ids[:1], vectors[:1], reach[:1], ids, vectors, reach, 2)
    assert list(zip(found, scores, strict=True)) == [(2, 2**62 + 1), (1, -(2**63 - 1))]


def test_bounds_hold_and_rule_out_most_candidates():
    spread = np.random.default_rng(4).normal(size=(3000, 64))
    whole = np.floor(256 * spread / np.linalg.norm(spread, axis=1, keepdims=True))
    reach = vector_search.PivotTable.of(whole[:vector_search.PIVOTS]).reach(whole)
    scores = whole[:50] @ whole.T
    limits = reach[:50, :-1] @ reach[:, :-1].T + reach[:50, -1:] + reach[:, -1]
    assert (limits >= scores).all()
    fifth = np.sort(scores, 1)[:, -6]
    assert (limits >= fifth[:, None]).mean() < 0.1
