"""Catalog jobs: build, store and read the document collection, and search it.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.cards import card_columns
from lectern.operators import catalog as cat
from lectern.operators import search
from lectern.operators.requests import settle
from lectern.schema import EXPORT_COLUMNS
from lectern.session import fresh_work_path
from lectern.sources import csv_exports, documents
from lectern.sources.tables import Exports, read_exports

log = logging.getLogger("lectern")

# Catalog columns some jobs read; the build skips the side tables of the others.
TAGGED = ("_id", "tags")
WATCH_NEXT = ("_id", "watch_next")


def catalog_from_exports(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The catalog as a lazy plan over the five exports in ``data_dir``.

    ``columns`` limits the build to the catalog columns a job reads.
    """
    return cat.build_catalog(read_exports(spark, data_dir), columns)


def build_catalog(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the catalog, store it as Parquet documents keyed by ``_id``, and read it back.

    Before writing, the build reports how many talk rows the export has and
    how many carry a key (one pass over the ``id`` column), through the
    ``lectern`` logger. Every build into the same ``out_path`` adds a version that readers
    then take, so re-running it (or restarting it after a stop) gives the same
    collection, and changed exports give the new one. Without ``out_path`` a fresh folder under the checkpoint
    folder is used.
    """
    return _store_build(spark, read_exports(spark, data_dir), out_path)


def build_catalog_from_csv(spark: SparkSession, data_dir: str, out_path: str | None = None,
                           options: dict[str, str] | None = None) -> DataFrame:
    """As :func:`build_catalog`, straight from ``talks.csv``, ``details.csv`` and so on in ``data_dir``.

    Columns are bound by header name. Of the talks file only ``id`` is required and every other
    column becomes a field of the documents. Quoted fields may hold line breaks; ``options`` go
    to the CSV readers.
    """
    paths = {table: f"{data_dir.rstrip('/')}/{table}.csv" for table in EXPORT_COLUMNS}
    exports = csv_exports.read_csv_exports(spark, paths, **{"multiLine": "true", **(options or {})})
    return _store_build(spark, exports, out_path)


def _store_build(spark: SparkSession, exports: Exports, out_path: str | None) -> DataFrame:
    """Report the talk rows, build and store the catalog, and read it back."""
    target = out_path or fresh_work_path(spark, "catalog")
    counts = cat.export_row_counts(exports.talks).first()
    log.info("talk export: %d rows, %d with a key", counts["rows"], counts["keyed_rows"])
    built = cat.build_catalog(exports)
    documents.write_catalog(built, target)
    return documents.read_catalog(spark, target, schema=built.schema)


def store_catalog_with_options(spark: SparkSession, data_dir: str, fmt: str = "orc",
                               destination: str | None = None,
                               options: dict[str, str] | None = None) -> DataFrame:
    """Write the catalog in a format and with options of the caller's choice, and read it back.

    By default it goes to a new folder as ORC with zlib compression.
    """
    target = destination or fresh_work_path(spark, "catalog-copy")
    built = catalog_from_exports(spark, data_dir)
    documents.save_documents(built, fmt, target, {"compression": "zlib"} if options is None else options)
    return spark.read.schema(built.schema).format(fmt).load(target)


def build_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two counts a build reports: raw talk rows and talk rows with a key."""
    return cat.export_row_counts(read_exports(spark, data_dir).talks)


def tag_page(spark: SparkSession, data_dir: str, tag: str, page: int, doc_per_page: int) -> DataFrame:
    """One page of whole documents carrying ``tag``, with their ``position``.

    The page is found among the tag's talk ids alone; only its few documents are built.
    """
    if not isinstance(tag, str):
        raise TypeError("tag must be a string")
    exports = read_exports(spark, data_dir)
    ids = (exports.tags.filter(F.col("tag") == F.lit(tag)).select("id").distinct()
           .join(exports.talks.select("id"), "id", "left_semi"))
    found = settle(search.paginate(ids, page, doc_per_page, order="id"))
    docs = cat.build_documents_for(exports, found)
    return found.withColumnRenamed("id", "_id").join(docs, "_id").select("position", *docs.columns)


def talks_by_tag(spark: SparkSession, data_dir: str, tag: str = "education",
                 page: int = 3, doc_per_page: int = 10) -> DataFrame:
    """One page of whole catalog documents carrying ``tag``."""
    return tag_page(spark, data_dir, tag, page, doc_per_page)


def watch_next_by_id(spark: SparkSession, data_dir: str, talk_id: str = "1") -> DataFrame:
    """One talk's related videos, most viewed first.

    Only the asked talk's document is built: its edges alone are aggregated.
    """
    exports = read_exports(spark, data_dir)
    ids = exports.talks.filter(F.col("id") == F.lit(talk_id)).select("id")
    return search.watch_next_by_id(cat.build_documents_for(exports, ids, WATCH_NEXT), talk_id)


def rank_watch_next_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every talk's ranked related videos at once."""
    return search.rank_watch_next_all(catalog_from_exports(spark, data_dir, WATCH_NEXT))


def talk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog talk in the client's card shape."""
    return catalog_from_exports(spark, data_dir).select(*card_columns())


def education_feed_cards(spark: SparkSession, data_dir: str, tag: str = "education",
                         page: int = 1, doc_per_page: int = search.CLIENT_PAGE_SIZE) -> DataFrame:
    """The app's home feed: one page of a tag as talk cards."""
    return tag_page(spark, data_dir, tag, page, doc_per_page).select("position", *card_columns())


def tag_page_index(spark: SparkSession, data_dir: str,
                   page_size: int = search.CLIENT_PAGE_SIZE) -> DataFrame:
    """Every tag's result pages with the client's and the exact next-page flags."""
    return search.tag_page_index(catalog_from_exports(spark, data_dir, TAGGED), page_size)


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalog talks lack details, an image, views, related videos or tags."""
    c = catalog_from_exports(spark, data_dir)

    def missing(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return c.agg(
        F.count(F.lit(1)).alias("talks"),
        missing(F.col("internalId").isNull()).alias("no_details"),
        missing(F.col("image_url").isNull()).alias("no_image"),
        missing(F.col("views").isNull()).alias("no_views"),
        missing(F.col("watch_next").isNull()).alias("no_watch_next"),
        missing(F.col("tags").isNull()).alias("no_tags"),
        missing(F.size("tags") == 0).alias("empty_tags"),
        missing(F.col("internalId").isNull() | F.col("title").isNull()
                | F.col("description").isNull()).alias("incomplete"),
    )


def tag_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (tag, talk) with its rank in the tag's ``_id`` order and the tag's size.

    Stored, it serves any page of any tag, however deep, by equality filters
    (see :func:`lectern.operators.search.page_from_rank_table`).
    """
    return search.tag_rank_table(catalog_from_exports(spark, data_dir, TAGGED))
