"""Request-log jobs: decode, answer and report on the tag-search and watch-next logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.cards import card_columns
from lectern.functions import requests as rq
from lectern.operators import answer_store as store
from lectern.operators import request_reports as reports
from lectern.operators import requests as answers
from lectern.plans.catalog import TAGGED, WATCH_NEXT, catalog_from_exports
from lectern.operators.archive import archive_requests, read_archive
from lectern.operators.catalog import build_documents_for
from lectern.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, WATCH_NEXT_FIELDS
from lectern.session import fresh_work_path
from lectern.sources.lookup import read_lookup, write_lookup
from lectern.sources.publish import write_once
from lectern.sources.tables import read_exports, read_table

TAG_LOG = "tag_requests"
WATCH_NEXT_LOG = "watch_next_requests"
# Many requests get the same body, which Parquet stores once a file: a small file can take long to decode.
RESPONSES_PER_FILE = 10_000
_DOCUMENT_ARRAY = "array<" + CATALOG_SCHEMA.simpleString() + ">"


def decode_tag_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, tag and paging of every distinct tag-search request, without searching."""
    return answers.decode_tag_requests(read_table(spark, data_dir, TAG_LOG))


def decode_watch_next_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and talk key of every distinct watch-next request."""
    return answers.decode_watch_next_requests(read_table(spark, data_dir, WATCH_NEXT_LOG))


def requests_to_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and talk key of every distinct watch-next request, as the request handler reads them."""
    return answers.decode_watch_next_requests(read_table(spark, data_dir, WATCH_NEXT_LOG), to_answer=True)


def _exports_store(spark: SparkSession, data_dir: str) -> store.AnswerStore:
    """The catalog built from the exports, stored once for all lookups of a job."""
    return store.build_answer_store(catalog_from_exports(spark, data_dir), fresh_work_path(spark, "answer-store"))


def tag_responses(spark: SparkSession, data_dir: str, bodies_path: str | None = None) -> DataFrame:
    """Every tag-search request's status, talk ids and response body, stored as a table."""
    path = bodies_path or fresh_work_path(spark, "tag-responses")
    responses = store.tag_responses(_exports_store(spark, data_dir), decode_tag_requests(spark, data_dir))
    write_once(responses, path, lambda writer, target: writer.option("maxRecordsPerFile", RESPONSES_PER_FILE).parquet(target))
    return spark.read.schema(responses.schema).parquet(path)


def answer_tag_requests(spark: SparkSession, data_dir: str, bodies_path: str | None = None) -> DataFrame:
    """Every logged tag-search request with its status and the talks of its page.

    The response bodies are stored as a table at ``bodies_path``, by default under the
    checkpoint folder.
    """
    return store.returned_talks(tag_responses(spark, data_dir, bodies_path))


def asked_catalog(spark: SparkSession, data_dir: str, decoded: DataFrame) -> DataFrame:
    """Watch-next lists of just the talks the log asks for (a semi-join on the asked keys).

    A key that names no talk gets no document, so it still resolves to not_found.
    """
    asked = decoded.filter(F.col("status") == rq.OK).select(F.col("talk_id").alias("id"))
    return build_documents_for(read_exports(spark, data_dir), asked, WATCH_NEXT)


def resolved_watch_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded watch-next requests with final status and ranked list, the log read once."""
    decoded = answers.settle(requests_to_answer(spark, data_dir))
    return answers.resolve_watch_next_requests(asked_catalog(spark, data_dir, decoded), decoded)


def watch_next_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-next requests with their final status, found from talk ids without building any list."""
    known = read_exports(spark, data_dir).talks.filter("id IS NOT NULL").select(
        F.col("id").alias("__key"), F.lit(None).cast("string").alias("watch_next"), F.lit(True).alias("__found")).distinct()
    return answers.resolve_from_lists(answers.settle(requests_to_answer(spark, data_dir)), known)


def watch_next_responses(spark: SparkSession, data_dir: str, bodies_path: str | None = None) -> DataFrame:
    """Every watch-next request's status, ranked list and response body, stored as a table."""
    path = bodies_path or fresh_work_path(spark, "watch-next-responses")
    responses = answers.encode_watch_next_responses(resolved_watch_next(spark, data_dir))
    write_once(responses, path)
    return spark.read.schema(responses.schema).parquet(path)


def answer_watch_next_requests(spark: SparkSession, data_dir: str, bodies_path: str | None = None) -> DataFrame:
    """Every logged watch-next request with its status and the talk's ranked related videos.

    The response bodies are stored as a table at ``bodies_path``, by default under the
    checkpoint folder.
    """
    return answers.explode_watch_next_answers(watch_next_responses(spark, data_dir, bodies_path))


def encode_tag_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response body sent for every tag-search request."""
    return tag_responses(spark, data_dir).select("request_id", "status", "body")


def encode_watch_next_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response body sent for every watch-next request."""
    return watch_next_responses(spark, data_dir).select("request_id", "status", "body")


def tag_answer_cache(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The finished response body of every result page that clients ask for.

    One row per tag, page and page size, stored for lookups by these three
    (see :mod:`lectern.sources.lookup`), so that a repeated request needs no search.
    """
    path = out_path or fresh_work_path(spark, "tag-answer-cache")
    pages = store.finished_pages(_exports_store(spark, data_dir), store.asked_pages(decode_tag_requests(spark, data_dir)))
    cache = pages.select(*store.PAGE_KEYS, "requests", F.size("ids").cast("bigint").alias("talks"), "body")
    write_lookup(cache, path, store.PAGE_KEYS)
    return read_lookup(spark, path, cache.schema)


def answer_requests_from_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Status and response body of every request in both logs, from the stored collection.

    The catalog is not rebuilt: the collection's documents are laid out for lookups once, at
    ``store_path``, and only the asked pages and talks are read.
    """
    fields = F.struct(*[F.lit(None).cast("string").alias(f) for f in WATCH_NEXT_FIELDS])
    stored = read_table(spark, data_dir, "stored_talks").select(*CATALOG_COLUMNS).withColumn(
        "watch_next", F.transform("watch_next", lambda e: F.coalesce(e, fields)))
    talks = store.build_answer_store(stored, store_path or fresh_work_path(spark, "answer-store"))
    tags = store.tag_responses(talks, decode_tag_requests(spark, data_dir))
    watch_next = answers.encode_watch_next_responses(
        store.resolve_watch_next_requests(talks, answers.settle(requests_to_answer(spark, data_dir))))
    return (tags.select(F.lit(TAG_LOG).alias("log"), "request_id", "status", "body")
            .unionByName(watch_next.select(F.lit(WATCH_NEXT_LOG).alias("log"), "request_id", "status", "body")))


def decode_tag_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client side: the talk cards the app shows for every successful tag-search response.

    The bodies are the ones :func:`encode_tag_responses` sends; each is decoded
    back into documents and mapped to cards with the client's defaults.
    """
    bodies = encode_tag_responses(spark, data_dir).filter(F.col("status") == rq.OK)
    return decode_tag_response_bodies(bodies)


def decode_tag_response_bodies(bodies: DataFrame) -> DataFrame:
    """One card row per (request, array element) of JSON-array response bodies."""
    docs = F.from_json("body", _DOCUMENT_ARRAY)
    exploded = bodies.select("request_id", F.posexplode(docs).alias("__pos", "__doc"))
    return exploded.select("request_id", (F.col("__pos") + 1).cast("bigint").alias("position"),
                           *card_columns(F.col("__doc")))


def redelivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate deliveries in both request logs."""
    return reports.redelivery_summary(read_table(spark, data_dir, TAG_LOG), TAG_LOG).unionByName(
        reports.redelivery_summary(read_table(spark, data_dir, WATCH_NEXT_LOG), WATCH_NEXT_LOG))


def request_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily answered, rejected and not-found counts in both logs."""
    tags = decode_tag_requests(spark, data_dir)
    watch = watch_next_statuses(spark, data_dir)
    return reports.daily_status_counts(tags, TAG_LOG).unionByName(
        reports.daily_status_counts(watch, WATCH_NEXT_LOG))


def hot_requested_tags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most requested tags with the number of catalog talks each returns."""
    return reports.hot_requested_tags(catalog_from_exports(spark, data_dir, TAGGED),
                                      decode_tag_requests(spark, data_dir), k)


def requested_page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep clients page, and how often the page comes back empty."""
    return reports.requested_page_depth(catalog_from_exports(spark, data_dir, TAGGED),
                                        answers.settle(decode_tag_requests(spark, data_dir)))


def repeated_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the same result page is asked for, to size an answer cache."""
    return reports.repeated_page_requests(decode_tag_requests(spark, data_dir))


def unknown_watch_next_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talk keys asked for watch-next that the catalog lacks."""
    return reports.unknown_watch_next_ids(watch_next_statuses(spark, data_dir))


def top_requested_talks(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The talks most asked for watch-next, with the size of their answers."""
    return reports.top_requested_talks(resolved_watch_next(spark, data_dir), k)


def archive_request_logs(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Both request logs archived by day, each request once, and the archive read back.

    Run it again with the same ``archive_path`` to add what has arrived since.
    """
    path = archive_path or fresh_work_path(spark, "request-archive")
    for name in (TAG_LOG, WATCH_NEXT_LOG):
        archive_requests(read_table(spark, data_dir, name), name, path)
    return read_archive(spark, path)
