"""Jobs over the related-video graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import graph
from lectern.operators.requests import settle
from lectern.operators.search import filter_by_tag
from lectern.plans.catalog import catalog_from_exports
from lectern.sources.tables import read_table


def _related(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "related_videos")


def related_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every talk in the related-video graph."""
    return graph.related_degrees(_related(spark, data_dir))


def reciprocal_related_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of talks that each list the other as related."""
    return graph.reciprocal_pairs(_related(spark, data_dir))


def two_hop_watch_next(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per talk, the most viewed talks two hops away that it does not already link to."""
    return graph.two_hop_watch_next(_related(spark, data_dir), k)


def related_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of the related-video graph, ignoring edge direction."""
    return graph.component_sizes(_related(spark, data_dir))


def related_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every talk in the related-video graph."""
    return graph.pagerank(_related(spark, data_dir))


def reach_from_home_feed(spark: SparkSession, data_dir: str, tag: str = "education") -> DataFrame:
    """How many related-video links each talk lies from the talks of the home feed.

    ``links`` is 0 for talks with the feed's tag and NULL where no path of links leads.
    """
    catalog = settle(catalog_from_exports(spark, data_dir, ("_id", "watch_next", "tags")))
    edges = catalog.select(F.col("_id").alias("src"), F.explode("watch_next").alias("e")).select(
        "src", F.col("e.watch_next_id").alias("dst"))
    reached = graph.links_from(filter_by_tag(catalog, tag).select(F.col("_id").alias("node")), edges)
    return catalog.select("_id").join(reached.withColumnRenamed("node", "_id"), "_id", "left")
