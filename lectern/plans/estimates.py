"""Estimate jobs: approximate counts and quantiles for frequently refreshed dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import estimates
from lectern.operators import requests as answers
from lectern.plans.catalog import catalog_from_exports
from lectern.sources.tables import read_table


def approx_tag_talk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated catalog talks per tag."""
    return estimates.approx_tag_talk_counts(read_table(spark, data_dir, "talks"),
                                            read_table(spark, data_dir, "tags"))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of catalog talk views, estimated."""
    return estimates.approx_view_quantiles(catalog_from_exports(spark, data_dir, ("_id", "views")))


def approx_hot_requested_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags with at least 1% of all ok tag requests."""
    return estimates.hot_requested_tags(
        answers.decode_tag_requests(read_table(spark, data_dir, "tag_requests")))


def approx_distinct_requested_talks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct talks asked for watch-next per day."""
    return estimates.approx_distinct_talks_daily(
        answers.decode_watch_next_requests(read_table(spark, data_dir, "watch_next_requests")))
