"""Analytics over the related-video graph, keyed by internal talk keys.

An edge ``internalId -> relatedId`` says "after this talk, watch that one".
All operators are DataFrame jobs: aggregates pre-combine on the map side;
joins that meet a hot node (one target may hold a large share of all edges)
serve that node's rows from a broadcast copy, found by a combinable count
(:mod:`lectern.operators.joins`); and iterative jobs cut their lineage with a
checkpoint every round, so a lost executor recomputes one round, not the whole
history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.counts import leading_integer
from lectern.operators.components import connected_components
from lectern.operators.joins import hot_keys, join_known_hot_keys, join_splitting_hot_keys
from lectern.operators.numbering import number_within_groups
from lectern.session import checkpoint_root, fresh_work_path, shuffle_partitions


def keyed_edges(related: DataFrame) -> DataFrame:
    """Edge rows with both ends present, as (src, dst), repeats kept."""
    return (related.filter(F.col("internalId").isNotNull() & F.col("relatedId").isNotNull())
            .select(F.col("internalId").alias("src"), F.col("relatedId").alias("dst")))


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct())


def related_degrees(related: DataFrame) -> DataFrame:
    """In- and out-degree of every node (rows and distinct neighbours)."""
    out = (related.filter(F.col("internalId").isNotNull()).groupBy(F.col("internalId").alias("node"))
           .agg(F.count(F.lit(1)).alias("out_rows"), F.count_distinct("relatedId").alias("out_targets")))
    inc = (related.filter(F.col("relatedId").isNotNull()).groupBy(F.col("relatedId").alias("node"))
           .agg(F.count(F.lit(1)).alias("in_rows"), F.count_distinct("internalId").alias("in_sources")))
    both = out.join(inc, "node", "full")
    zero = F.lit(0).cast("bigint")
    return both.select("node",
                       F.coalesce("out_rows", zero).alias("out_rows"),
                       F.coalesce("in_rows", zero).alias("in_rows"),
                       F.coalesce("out_targets", zero).alias("out_targets"),
                       F.coalesce("in_sources", zero).alias("in_sources"))


def reciprocal_pairs(related: DataFrame) -> DataFrame:
    """Unordered pairs a < b with edges both ways, and the edge rows each way."""
    counts = (keyed_edges(related).filter(F.col("src") != F.col("dst"))
              .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows")))
    forward = counts.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("node_a"), F.col("dst").alias("node_b"), F.col("rows").alias("a_to_b_rows"))
    backward = counts.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("node_a"), F.col("src").alias("node_b"), F.col("rows").alias("b_to_a_rows"))
    return forward.join(backward, ["node_a", "node_b"])


def node_view_counts(related: DataFrame) -> DataFrame:
    """Per target node, the greatest leading-integer view count of its incoming rows (NULL if none)."""
    return (related.filter(F.col("relatedId").isNotNull())
            .groupBy(F.col("relatedId").alias("node"))
            .agg(F.max(leading_integer("viewedCount")).alias("view_count")))


def two_hop_watch_next(related: DataFrame, k: int = 5) -> DataFrame:
    """For every source, the ``k`` most viewed nodes two hops away that it does not link to.

    Exact with pruning: every middle node's targets are ranked once, globally,
    by (view count desc, key). A source ``s`` excludes at most ``d(s) + 1``
    nodes (itself and its direct targets), so from each middle it only ever
    needs that middle's first ``k + d(s) + 1`` targets; anything further down
    is beaten by ``k`` valid targets of the same middle. Each (s, middle) pair
    therefore asks for at most ``min(k + d(s) + 1, out-degree of the middle)``
    ranks, joined on (middle, rank), instead of the full product of in- and
    out-edges of hot middles; ranks a hot middle is asked for by many sources
    are served from a broadcast copy.
    """
    checkpoint_root(related.sparkSession)
    edges = keyed_edges(related).distinct().checkpoint(eager=True)
    views = node_view_counts(related)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("__d"))

    targets = edges.join(views, edges["dst"] == views["node"], "left").select(
        F.col("src").alias("mid"), F.col("dst").alias("target"), "view_count")
    ranked = number_within_groups(
        targets, "mid", [F.col("view_count").desc_nulls_last(), F.col("target").asc()],
        name="__r")

    mid_deg = out_deg.select(F.col("src").alias("mid"), F.col("__d").alias("__mid_d"))
    pairs = join_splitting_hot_keys(
        edges.join(out_deg, "src").select("src", F.col("dst").alias("mid"), "__d"),
        mid_deg, "mid").checkpoint(eager=True)
    need = pairs.select(
        "src", "mid",
        F.explode(F.sequence(F.lit(1), F.least(F.col("__d") + k + 1, F.col("__mid_d"))))
        .alias("__r"))
    paths = join_splitting_hot_keys(need, ranked.select("mid", "__r", "target", "view_count"),
                                    ["mid", "__r"]).select("src", "mid", "target", "view_count")
    paths = paths.filter(F.col("target") != F.col("src"))
    direct = edges.select("src", F.col("dst").alias("target"))
    paths = paths.join(direct, ["src", "target"], "left_anti")
    per_pair = paths.groupBy("src", "target").agg(
        F.count(F.lit(1)).alias("middles"), F.max("view_count").alias("view_count"))
    order = Window.partitionBy("src").orderBy(F.col("view_count").desc_nulls_last(),
                                              F.col("target").asc())
    best = per_pair.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select(F.col("src").alias("source"), F.col("rank").cast("bigint").alias("rank"),
                       "target", "middles", "view_count")


def component_sizes(related: DataFrame) -> DataFrame:
    """Each node with the least key of its weakly connected component and the component's size."""
    pairs = keyed_edges(related)
    # Self-loops keep nodes without other edges in the result.
    nodes = graph_nodes(pairs)
    labels = connected_components(pairs.select("src", "dst").union(nodes.select("node", "node")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_splitting_hot_keys(labels, sizes, "component").select("node", "component", "size")


def pagerank(related: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_rounds: int = 500) -> DataFrame:
    """PageRank of every node over distinct non-loop links; dangling rank spreads evenly.

    Power iteration until the largest relative change of any rank falls under
    ``tolerance``. The links, weighted by 1 / out-degree, are checkpointed once
    and kept partitioned by source, which a checkpoint alone does not remember;
    each round shuffles only the rank vector and the pre-combined contributions,
    and is checkpointed.
    """
    spark = related.sparkSession
    checkpoint_root(spark)
    pairs = keyed_edges(related)
    nodes = graph_nodes(pairs).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    links = pairs.filter(F.col("src") != F.col("dst")).distinct()
    weights = links.groupBy("src").agg((1.0 / F.count(F.lit(1))).alias("__w"))
    links = links.join(weights, "src").checkpoint(eager=True)
    links = links.repartition(shuffle_partitions(spark), "src").persist(StorageLevel.DISK_ONLY)
    hubs = hot_keys(links, "src")
    has_out = weights.select(F.col("src").alias("node"), F.lit(True).alias("__has_out"))

    ranks = (nodes.join(has_out, "node", "left")
             .select("node", F.lit(1.0 / n).alias("rank"),
                     F.col("__has_out").isNotNull().alias("__has_out"))
             .checkpoint(eager=True))
    dangling = ranks.agg(F.sum(F.when(~F.col("__has_out"), F.col("rank")))).first()[0] or 0.0
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        flow = (join_known_hot_keys(links, ranks.select(F.col("node").alias("src"), "rank"),
                                    "src", hubs)
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("__w")).alias("__in")))
        nxt = ranks.join(flow, "node", "left").select(
            "node", (F.lit(base) + damping * F.coalesce(F.col("__in"), F.lit(0.0))).alias("rank"),
            "__has_out", F.col("rank").alias("__old")).checkpoint(eager=True)
        change, dangling = nxt.agg(
            F.max(F.abs(F.col("rank") - F.col("__old")) / F.col("rank")),
            F.sum(F.when(~F.col("__has_out"), F.col("rank")))).first()
        dangling = dangling or 0.0
        ranks = nxt.drop("__old")
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
    links.unpersist()
    return ranks.select("node", "rank")


def links_from(start: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, links``: the fewest edges on any path from a ``start`` node to each node reached.

    ``start`` has a ``node`` column and ``edges`` have ``src, dst``. Works outward step by step, for
    as many steps as the longest shortest path has. Each step stores the nodes it reaches first
    in a folder of its own, so that lost executors cost one step and the plan stays small.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL").distinct().checkpoint()
    path = fresh_work_path(spark, "reached")

    def reached(step: str) -> DataFrame:
        return spark.read.schema("node string").parquet(f"{path}/links={step}")

    start.select("node").filter("node IS NOT NULL").distinct().write.parquet(f"{path}/links=0")
    step = 0
    while not reached(str(step)).isEmpty():
        ahead = edges.join(reached(str(step)).withColumnRenamed("node", "src"), "src", "left_semi")
        (ahead.select(F.col("dst").alias("node")).distinct().join(reached("*"), "node", "left_anti")
         .write.parquet(f"{path}/links={step + 1}"))
        step += 1
    return spark.read.schema("node string, links long").parquet(path)
