"""Export audits: key health, orphans, dangling targets, conflicting rows and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import quality
from lectern.plans.catalog import catalog_from_exports
from lectern.session import fresh_work_path
from lectern.sources.publish import path_exists
from lectern.sources.tables import read_exports, read_table


def export_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, keyed rows, distinct and repeated keys, and exact repeats of every export."""
    e = read_exports(spark, data_dir)
    return (quality.key_audit(e.talks, "id", "talks")
            .unionByName(quality.key_audit(e.details, "id", "details"))
            .unionByName(quality.key_audit(e.images, "id", "images"))
            .unionByName(quality.key_audit(e.related_videos, "internalId", "related_videos"))
            .unionByName(quality.key_audit(e.tags, "id", "tags")))


def orphan_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-export rows that attach to no keyed talk and would vanish in a build."""
    e = read_exports(spark, data_dir)
    return quality.orphan_export_rows(e.talks, e.details, e.images, e.related_videos, e.tags)


def dangling_related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-video targets that no details row knows."""
    return quality.dangling_related_edges(read_table(spark, data_dir, "related_videos"),
                                          read_table(spark, data_dir, "details"))


def parse_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge's raw view count with the integer the ranking reads from it."""
    return quality.parse_view_counts(read_table(spark, data_dir, "related_videos"))


def conflicting_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talks whose incoming edges disagree on the view count, with the value kept."""
    return quality.conflicting_view_counts(read_table(spark, data_dir, "related_videos"))


def unparseable_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw view-count texts that are not clean integers."""
    return quality.unparseable_view_counts(read_table(spark, data_dir, "related_videos"))


def conflicting_talk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talk and details ids exported more than once with differing contents."""
    return quality.conflicting_talk_rows(read_table(spark, data_dir, "talks"),
                                         read_table(spark, data_dir, "details"))


def quarantine_related_edges(spark: SparkSession, data_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Every edge with the first quarantine reason that applies (NULL when clean).

    Clean edges are stored under ``clean`` and the others, with their reason, under
    ``quarantined`` in the new folder ``out_path`` (default: under the checkpoint
    folder); the result reads both back.
    """
    target = out_path or fresh_work_path(spark, "related-edges")
    if path_exists(spark, target):
        raise FileExistsError(f"{target} exists; give a new folder")
    classified = quality.classify_related_edges(read_table(spark, data_dir, "related_videos"),
                                                read_table(spark, data_dir, "details"))
    clean, quarantined = f"{target}/clean", f"{target}/quarantined"
    quality.write_related_edges(classified, clean, quarantined)
    return (spark.read.parquet(clean).withColumn("reason", F.lit(None).cast("string"))
            .unionByName(spark.read.parquet(quarantined)))


def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags differing only by case, surrounding white space or Unicode form."""
    return quality.tag_variants(read_table(spark, data_dir, "tags"))


def related_title_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose copied target title no longer matches the catalog title."""
    return quality.related_title_mismatch(read_table(spark, data_dir, "related_videos"),
                                          catalog_from_exports(spark, data_dir,
                                                               ("_id", "internalId", "title")))
