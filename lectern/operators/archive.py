"""An archive of request logs, divided by log and day, that holds each request once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.operators.request_reports import utc_day
from lectern.operators.requests import distinct_requests, settle
from lectern.session import shuffle_partitions
from lectern.sources.publish import path_exists

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()), T.StructField("log", T.StringType()), T.StructField("day", T.DateType())])


def archive_requests(log: DataFrame, name: str, path: str) -> None:
    """Add the requests of ``log`` that the archive at ``path`` lacks, each to its own day.

    Only the days that occur in ``log`` are read to find those. Rows that an interrupted run has
    left behind count as archived, so running it again completes the archive and repeats
    nothing. One run at a time may add to a log.
    """
    spark = log.sparkSession
    rows = settle(distinct_requests(log).select("request_id", "received_at", "body", F.lit(name).alias("log"),
                                                utc_day("received_at").alias("day")))
    if path_exists(spark, path):
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        known = read_archive(spark, path).filter((F.col("log") == name) & F.col("day").isin(days))
        rows = rows.join(known.select("day", "request_id"), ["day", "request_id"], "left_anti")
    (rows.repartitionByRange(shuffle_partitions(spark), "day", "request_id")
     .write.mode("append").partitionBy("log", "day").parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive; filters on ``log`` and ``day`` decide which folders are read."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select("log", "day", "request_id", "received_at", "body")
