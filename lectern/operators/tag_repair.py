"""Mending the catalog's tags: suggestions for untagged talks, and one spelling per tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import normal_tags
from lectern.operators.joins import join_splitting_hot_keys
from lectern.operators.requests import settle


def suggest_missing_tags(catalog: DataFrame) -> DataFrame:
    """Tags for talks without any, voted for by the talks they link to: ``_id, rank, tag, votes``.

    Every distinct related talk has one vote for each of its tags. A talk that very many others
    link to is served from a broadcast copy of its tags.
    """
    untagged = catalog.filter(F.coalesce(F.size("tags"), F.lit(0)) <= 0)
    links = settle(untagged.select("_id", F.explode(F.array_distinct(F.transform(
        "watch_next", lambda e: e["watch_next_id"]))).alias("related")).filter("related IS NOT NULL"))
    tagged = catalog.filter(F.size("tags") > 0).select(
        F.col("_id").alias("related"), F.array_compact(F.array_distinct("tags")).alias("tags"))
    votes = (join_splitting_hot_keys(links, tagged, "related").select("_id", F.explode("tags").alias("tag"))
             .groupBy("_id", "tag").agg(F.count(F.lit(1)).alias("votes")))
    order = Window.partitionBy("_id").orderBy(F.desc("votes"), "tag")
    return votes.select("_id", F.row_number().over(order).cast("bigint").alias("rank"), "tag", "votes")


def merge_tag_variants(catalog: DataFrame) -> DataFrame:
    """The catalog with every tag in its normal form, each once per talk and sorted.

    Variants in case, surrounding white space and Unicode form become one tag.
    """
    return catalog.withColumn("tags", normal_tags("tags"))
