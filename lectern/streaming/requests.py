"""Answering and counting the request logs as they arrive.

The logs are read as file streams (one file after another, in arrival
order). A redelivered ``request_id`` is dropped by streaming deduplication,
whose state lives in the checkpoint, so copies are caught however far apart
they arrive and a late row is handled like any other. The deduplication state
holds one key per request seen; on large logs run it with the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``).

Answers need the catalog as a fixed table. It is stored for lookups once before the
stream starts (:mod:`lectern.operators.answer_store`), and each micro-batch reads only the
parts its own requests ask for. Each micro-batch's
decoded requests are checkpointed once, so the batch (and its deduplication
state) is computed once although the answer reads it several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions import requests as rq
from lectern.operators import answer_store as store
from lectern.operators import requests as answers
from lectern.session import fresh_work_path
from lectern.streaming.sinks import append_batches, snapshot_batches

LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TAG_ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("doc_per_page", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("_id", T.StringType()),
])

REQUEST_COUNT_SCHEMA = T.StructType([
    T.StructField("log", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("requests", T.LongType()),
])

TAG_DEMAND_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("requests", T.LongType()),
])

WATCH_NEXT_ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("talk_id", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("watch_next_id", T.StringType()),
    T.StructField("watch_next_slug", T.StringType()),
    T.StructField("watch_next_title", T.StringType()),
    T.StructField("watch_next_views", T.StringType()),
])


def read_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A request log folder (or file) as a stream, oldest file first."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def unique_requests(stream: DataFrame, keys=("request_id",)) -> DataFrame:
    """Drop redelivered requests, remembering every key seen in the checkpointed state."""
    return stream.dropDuplicates(list(keys))


def _start(stream: DataFrame, sink, checkpoint: str, mode: str = "append",
           available_now: bool = True):
    writer = stream.writeStream.foreachBatch(sink).outputMode(mode).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def start_tag_answers(spark: SparkSession, source: str, catalog: DataFrame, out_path: str,
                      checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Answer tag-search requests as they arrive; answers go to ``out_path``, once each."""
    talks = store.build_answer_store(catalog, fresh_work_path(spark, "answer-store"))

    def answer(batch: DataFrame) -> DataFrame:
        return store.answer_tag_requests(talks, answers.settle(answers.decode_tag_rows(batch)))

    stream = unique_requests(read_log_stream(spark, source, files_per_batch))
    return _start(stream, append_batches(out_path, answer), checkpoint,
                  available_now=available_now)


def start_watch_next_answers(spark: SparkSession, source: str, catalog: DataFrame,
                             out_path: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True):
    """Answer watch-next requests as they arrive; answers go to ``out_path``, once each."""
    talks = store.build_answer_store(catalog, fresh_work_path(spark, "answer-store"))

    def answer(batch: DataFrame) -> DataFrame:
        resolved = store.resolve_watch_next_requests(
            talks, answers.settle(answers.decode_watch_next_rows(batch, to_answer=True)))
        return answers.explode_watch_next_answers(resolved)

    stream = unique_requests(read_log_stream(spark, source, files_per_batch))
    return _start(stream, append_batches(out_path, answer), checkpoint,
                  available_now=available_now)


def start_request_counts(spark: SparkSession, tag_source: str, watch_next_source: str,
                         out_path: str, checkpoint: str, window: str = "10 minutes",
                         files_per_batch: int | None = None, available_now: bool = True):
    """Distinct requests per (log, window, status) of both logs, kept current as rows arrive.

    There is no watermark: a late row still updates its own window, and the
    result is rewritten as a complete snapshot each batch (the table holds one
    row per window and status, so it stays small).
    """
    tags = read_log_stream(spark, tag_source, files_per_batch).select(
        F.lit("tag_requests").alias("log"), "request_id", "received_at",
        rq.tag_request_status(F.col("body")).alias("status"))
    watch = read_log_stream(spark, watch_next_source, files_per_batch).select(
        F.lit("watch_next_requests").alias("log"), "request_id", "received_at",
        rq.decode_watch_next_request(F.col("body"))["status"].alias("status"))
    unique = unique_requests(tags.unionByName(watch), keys=("log", "request_id"))
    counts = (unique.groupBy("log", F.window("received_at", window).alias("__w"), "status")
              .agg(F.count(F.lit(1)).alias("requests")))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("log", F.col("__w.start").alias("window_start"), "status", "requests")

    return _start(counts, snapshot_batches(out_path, shape), checkpoint, mode="complete",
                  available_now=available_now)


def start_requested_tags(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                         window: str = "1 hour", files_per_batch: int | None = None,
                         available_now: bool = True):
    """Distinct ok tag requests per (hour, tag), kept current as the log arrives."""
    rows = unique_requests(read_log_stream(spark, source, files_per_batch))
    decoded = answers.decode_tag_rows(rows)
    ok = decoded.filter(F.col("status") == rq.OK).select("received_at", "tag")
    counts = (ok.groupBy(F.window("received_at", window).alias("__w"), "tag")
              .agg(F.count(F.lit(1)).alias("requests")))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("__w.start").alias("hour_start"), "tag", "requests")

    return _start(counts, snapshot_batches(out_path, shape), checkpoint, mode="complete",
                  available_now=available_now)
