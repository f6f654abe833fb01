"""Jobs over the stored document collection: read model, upsert, and build-vs-store diffs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import changes
from lectern.operators.search import explode_watch_next
from lectern.plans.catalog import catalog_from_exports
from lectern.schema import CATALOG_COLUMNS
from lectern.session import fresh_work_path
from lectern.sources import documents
from lectern.sources.publish import versions
from lectern.sources.tables import read_table

STORED = "stored_talks"


def stored_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored collection, through the declared catalog schema."""
    return read_table(spark, data_dir, STORED).select(*CATALOG_COLUMNS)


def read_stored_talks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored collection through the request handlers' read model."""
    return documents.read_model(read_table(spark, data_dir, STORED))


def explode_stored_watch_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored document's related videos in stored order, as the detail screen lists them."""
    rows = explode_watch_next(read_table(spark, data_dir, STORED).select("_id", "watch_next"))
    return rows.select("_id", "position", "watch_next_id", "watch_next_title", "watch_next_views")


def merge_into_collection(stored: DataFrame, catalog: DataFrame, out_path: str) -> None:
    """Write ``stored`` with every document of ``catalog`` replacing its ``_id`` to ``out_path``.

    Into a versioned collection this adds a version; ``stored`` may be an earlier one.
    """
    documents.write_catalog(documents.upsert_documents(stored, catalog), out_path)


def upsert_catalog(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge a fresh build into the stored collection, written to a new folder and read back.

    The merge is deterministic, so a rerun (or a restart after a stop) into
    the same ``out_path`` writes the same collection.
    """
    target = out_path or fresh_work_path(spark, "collection")
    merge_into_collection(stored_collection(spark, data_dir),
                          catalog_from_exports(spark, data_dir), target)
    return documents.read_catalog(spark, target)


def stale_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents that a fresh build no longer has and an upsert would keep."""
    return changes.stale_documents(read_table(spark, data_dir, STORED),
                                   catalog_from_exports(spark, data_dir, ("_id",)),
                                   read_table(spark, data_dir, "details"))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """added / kept / changed / unchanged per document, with the changed fields."""
    return changes.catalog_changes(stored_collection(spark, data_dir),
                                   catalog_from_exports(spark, data_dir))


def view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each talk's view count moved between the stored collection and a fresh build."""
    return changes.view_growth(stored_collection(spark, data_dir),
                               catalog_from_exports(spark, data_dir, ("_id", "views")))


def trending_talks(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The talks whose views grew most since the collection was stored."""
    return changes.trending_talks(view_growth(spark, data_dir), k)


def write_catalog_documents(spark: SparkSession, data_dir: str,
                            json_path: str | None = None,
                            parquet_path: str | None = None) -> DataFrame:
    """Store the built catalog as JSON lines and as Parquet, and return the JSON copy read back.

    Both copies go to new folders; the Parquet copy reads back equal to the
    JSON one (checked by the tests).
    """
    catalog = catalog_from_exports(spark, data_dir)
    json_target = json_path or fresh_work_path(spark, "catalog-json")
    parquet_target = parquet_path or fresh_work_path(spark, "catalog-parquet")
    documents.write_json_documents(catalog, json_target)
    documents.write_catalog(catalog, parquet_target)
    return documents.read_catalog(spark, json_target, fmt="json")


def publish_catalog_versions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The stored collection and its refresh published one after the other, both read back.

    Version 1 is the collection as it was, version 2 has a fresh build merged in and is
    current. A publication that stops midway changes nothing for readers.
    """
    target = path or fresh_work_path(spark, "published")
    documents.write_catalog(stored_collection(spark, data_dir), target)
    merge_into_collection(documents.read_catalog(spark, target), catalog_from_exports(spark, data_dir), target)
    numbers = sorted(versions(spark, target))
    published = [documents.read_catalog(spark, target, version=n).select(
        F.lit(n).cast("bigint").alias("version"), F.lit(n == numbers[-1]).alias("is_current"), "*") for n in numbers]
    return reduce(DataFrame.unionByName, published)
