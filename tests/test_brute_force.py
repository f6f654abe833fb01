"""Jobs without reference SQL, checked against plain-Python brute force on the test tables."""

import math
import unicodedata

import duckdb
import numpy as np
import pytest

from lectern.operators import graph as graph_operators
from lectern.plans import graph, quality
from lectern.plans.catalog import catalog_from_exports

from support import scale_dir

SCALES = ("sf0.001", "odd")


def edges(data):
    return duckdb.sql(
        f"SELECT internalId s, relatedId t FROM '{data}/related_videos.parquet' "
        "WHERE internalId IS NOT NULL AND relatedId IS NOT NULL").fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    data = scale_dir(scale)
    pairs = edges(data)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in pairs:
        parent[find(s)] = find(t)
    groups = {}
    for node in {n for p in pairs for n in p}:
        groups.setdefault(find(node), []).append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["node"]: (r["component"], r["size"])
           for r in graph.related_components(spark, data).collect()}
    assert got == expected


def test_pagerank_rounds_do_not_shuffle_the_links(spark, monkeypatch):
    related = spark.createDataFrame([(str(i), str(i * 7 % 50)) for i in range(100)], "internalId string, relatedId string")
    join, plans = graph_operators.join_known_hot_keys, []

    def seen(links, *others):
        per_source = links.groupBy("src").count()
        plans.append(per_source._jdf.queryExecution().executedPlan().toString())
        return join(links, *others)

    monkeypatch.setattr(graph_operators, "join_known_hot_keys", seen)
    assert graph_operators.pagerank(related).count() == 100
    assert plans and not any("ENSURE_REQUIREMENTS" in plan.partition("InMemoryRelation")[0] for plan in plans)


@pytest.mark.parametrize("scale", SCALES)
def test_pagerank_matches_linear_solve(spark, scale):
    data = scale_dir(scale)
    pairs = edges(data)
    nodes = sorted({n for p in pairs for n in p})
    index = {n: i for i, n in enumerate(nodes)}
    links = {(s, t) for s, t in pairs if s != t}
    out = {}
    for s, _ in links:
        out[s] = out.get(s, 0) + 1
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t in links:
        m[index[t], index[s]] += 1.0 / out[s]
    dangling = np.array([0.0 if v in out else 1.0 for v in nodes])
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {r["node"]: r["rank"] for r in graph.related_rank(spark, data).collect()}
    assert set(got) == set(nodes)
    worst = max(abs(got[v] - exact[index[v]]) / exact[index[v]] for v in nodes)
    assert worst <= 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6


@pytest.mark.parametrize("scale", SCALES)
def test_tag_variants_match_python(spark, scale):
    data = scale_dir(scale)
    rows = duckdb.sql(f"SELECT id, tag FROM '{data}/tags.parquet' WHERE tag IS NOT NULL").fetchall()
    normal = {t: unicodedata.normalize("NFC", t).strip().lower() for _, t in rows}
    groups = {}
    for t, f in normal.items():
        groups.setdefault(f, set()).add(t)
    expected = {}
    for f, raws in groups.items():
        if len(raws) >= 2:
            for raw in raws:
                ids = [i for i, t in rows if t == raw]
                expected[raw] = (f, len({i for i in ids if i is not None}), len(ids))
    got = {r["tag"]: (r["normal"], r["talks"], r["rows"])
           for r in quality.tag_variants(spark, data).collect()}
    assert got == expected


def within(estimate, exact, relative=0.05, small=40, slack=2):
    return abs(estimate - exact) <= (slack if exact < small else relative * exact)
