"""Components of graphs built for the test."""

import random

from lectern.operators.components import connected_components


def test_long_path_with_shuffled_keys(spark):
    keys = list(range(3000))
    random.Random(1).shuffle(keys)
    edges = spark.createDataFrame(list(zip(keys, keys[1:])), "src long, dst long")
    rows = connected_components(edges).collect()
    assert len(rows) == 3000 and {r["component"] for r in rows} == {0}


def test_separate_parts_loops_and_missing_ends(spark):
    edges = spark.createDataFrame([(5, 4), (4, 9), (7, 7), (1, 2), (2, 1), (None, 3)], "src long, dst long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {
        (4, 4), (5, 4), (9, 4), (7, 7), (1, 1), (2, 1)}
