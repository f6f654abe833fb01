"""Jobs that help clients find talks: text search, and better tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import requests as rq
from lectern.operators import tag_repair, text_search
from lectern.operators.requests import settle
from lectern.operators.search import tag_memberships
from lectern.plans.catalog import catalog_from_exports
from lectern.plans.requests import decode_tag_requests
from lectern.session import fresh_work_path
from lectern.sources import documents


def talk_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every talk's title and description, with its hits and number of talks."""
    return text_search.search_index(catalog_from_exports(spark, data_dir, ("_id", "title", "description")))


def search_unknown_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talks whose text matches the requested tags that no talk carries, ten for each tag."""
    catalog = settle(catalog_from_exports(spark, data_dir, ("_id", "title", "description", "views", "tags")))
    asked = decode_tag_requests(spark, data_dir).filter(F.col("status") == rq.OK).select("tag").distinct()
    unknown = asked.join(tag_memberships(catalog).select("tag").distinct(), "tag", "left_anti")
    return text_search.search_by_words(catalog, unknown)


def suggest_missing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags for untagged talks, by how many of their related talks carry them."""
    return tag_repair.suggest_missing_tags(settle(catalog_from_exports(spark, data_dir, ("_id", "watch_next", "tags"))))


def merge_tag_variants(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The catalog with spelling variants of a tag merged, stored as documents and read back."""
    target = out_path or fresh_work_path(spark, "merged-tags")
    merged = tag_repair.merge_tag_variants(catalog_from_exports(spark, data_dir))
    documents.write_catalog(merged, target)
    return documents.read_catalog(spark, target, schema=merged.schema)
