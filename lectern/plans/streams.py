"""Streaming jobs run over the logs and exports until everything present has arrived.

Each job reads its table as a file stream with ``availableNow``: the stream
processes every file present, records its progress in a checkpoint folder,
and stops. Run again with the same folders, it resumes where it stopped and
adds nothing twice. The returned DataFrame is the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.plans.catalog import TAGGED, WATCH_NEXT, catalog_from_exports
from lectern.session import fresh_work_path
from lectern.sources.tables import landing_pattern, table_path
from lectern.streaming import refresh as refresh_streams
from lectern.streaming import requests as request_streams
from lectern.streaming import views as view_streams
from lectern.streaming.sinks import read_batches, read_latest_snapshot


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_answer_tag_requests(spark: SparkSession, data_dir: str,
                               work_path: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Answer tag-search requests from the streamed log, each request exactly once."""
    work = work_path or fresh_work_path(spark, "tag-answers")
    _run(request_streams.start_tag_answers(
        spark, landing_pattern(data_dir, "tag_requests"),
        catalog_from_exports(spark, data_dir, TAGGED),
        f"{work}/answers", f"{work}/checkpoint", files_per_batch))
    return read_batches(spark, f"{work}/answers", request_streams.TAG_ANSWER_SCHEMA)


def stream_answer_watch_next_requests(spark: SparkSession, data_dir: str,
                                      work_path: str | None = None,
                                      files_per_batch: int | None = None) -> DataFrame:
    """Answer watch-next requests from the streamed log, each request exactly once."""
    work = work_path or fresh_work_path(spark, "watch-next-answers")
    _run(request_streams.start_watch_next_answers(
        spark, landing_pattern(data_dir, "watch_next_requests"),
        catalog_from_exports(spark, data_dir, WATCH_NEXT), f"{work}/answers", f"{work}/checkpoint",
        files_per_batch))
    return read_batches(spark, f"{work}/answers", request_streams.WATCH_NEXT_ANSWER_SCHEMA)


def stream_request_counts_10min(spark: SparkSession, data_dir: str,
                                work_path: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Ten-minute request counts per log and status, from both streamed logs."""
    work = work_path or fresh_work_path(spark, "request-counts")
    _run(request_streams.start_request_counts(
        spark, landing_pattern(data_dir, "tag_requests"), landing_pattern(data_dir, "watch_next_requests"),
        f"{work}/counts", f"{work}/checkpoint", files_per_batch=files_per_batch))
    return read_latest_snapshot(spark, f"{work}/counts", request_streams.REQUEST_COUNT_SCHEMA)


def stream_requested_tags_hourly(spark: SparkSession, data_dir: str,
                                 work_path: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Hourly demand per requested tag, from the streamed tag-request log."""
    work = work_path or fresh_work_path(spark, "tag-demand")
    _run(request_streams.start_requested_tags(
        spark, landing_pattern(data_dir, "tag_requests"), f"{work}/counts", f"{work}/checkpoint",
        files_per_batch=files_per_batch))
    return read_latest_snapshot(spark, f"{work}/counts", request_streams.TAG_DEMAND_SCHEMA)


def stream_view_counts(spark: SparkSession, data_dir: str,
                       work_path: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Each talk's current view count from the streamed related-video edges."""
    work = work_path or fresh_work_path(spark, "view-counts")
    _run(view_streams.start_view_counts(
        spark, landing_pattern(data_dir, "related_videos"), f"{work}/views", f"{work}/checkpoint",
        files_per_batch))
    return read_latest_snapshot(spark, f"{work}/views", view_streams.VIEW_COUNT_SCHEMA)


def stream_catalog_refresh(spark: SparkSession, data_dir: str,
                           work_path: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Refresh the stored collection from streamed export rows instead of a full rebuild.

    Every talk touched by a landed export row gets its document rebuilt from
    the current exports; the result is the stored collection with those
    documents replaced, the same collection a full build merged into the
    store gives.
    """
    work = work_path or fresh_work_path(spark, "catalog-refresh")
    tables = ("talks", "details", "images", "related_videos", "tags")
    exports = {t: table_path(data_dir, t) for t in tables}
    sources = {t: landing_pattern(data_dir, t) for t in tables}
    _run(refresh_streams.start_catalog_refresh(
        spark, sources, exports, f"{work}/updates", f"{work}/checkpoint", files_per_batch))
    stored = spark.read.parquet(table_path(data_dir, "stored_talks"))
    return refresh_streams.refreshed_collection(spark, stored, f"{work}/updates")
