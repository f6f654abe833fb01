"""Connected components of a large graph in few rounds.

Alternates two steps on the edge set until it stops changing. The large-star
step links every node's larger neighbours to its smallest one, the small-star
step links its smaller neighbours and itself to the smallest. Components end as
stars around their smallest node. The number of rounds grows with the logarithm
of the graph, also for one long path, and no round limit decides the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import fresh_work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``edges`` (``src, dst``).

    ``component`` is the smallest node of the component. Rows with a NULL end
    are ignored; a self-loop makes a component of its own.
    """
    # Read three times below, and callers may pass the result of an expensive comparison.
    links = _written(edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL"))
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    stars, state = _settled(_oriented(links))
    while True:
        stars, changed = _settled(_small_star(_large_star(stars)))
        if changed == state:
            break
        state = changed
    return (nodes.join(stars.select(F.col("src").alias("node"), F.col("dst").alias("component")), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    return links.filter("src <> dst").select(F.greatest("src", "dst").alias("src"),
                                             F.least("src", "dst").alias("dst")).distinct()


def _written(edges: DataFrame) -> DataFrame:
    """The edges, computed once and read back from the shared folder."""
    path = fresh_work_path(edges.sparkSession, "stars")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _settled(edges: DataFrame):
    """The edges written to the shared folder, and a fingerprint of them."""
    stored = _written(edges)
    state = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return stored, tuple(state)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low"))
    return _oriented(both.join(least, "src").filter("dst > src")
                     .select(F.col("dst").alias("src"), F.least("low", "src").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Edges point from larger to smaller, so a node's rows are its smaller neighbours.
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return _oriented(moved.union(least.select("src", F.col("low").alias("dst"))))
