"""Keeping each talk's view count current as related-video edges stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.counts import leading_integer
from lectern.schema import RELATED_COLUMNS
from lectern.streaming.sinks import snapshot_batches

RELATED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RELATED_COLUMNS])
VIEW_COUNT_SCHEMA = T.StructType([
    T.StructField("relatedId", T.StringType()),
    T.StructField("views", T.StringType()),
    T.StructField("view_count", T.LongType()),
])


def start_view_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True):
    """Per target, the kept view count: greatest by (leading integer, raw text), NULL lowest.

    A running maximum per key in the checkpointed state, so arrival order does
    not matter and a restart resumes from the recorded offsets and state.
    """
    reader = spark.readStream.schema(RELATED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    edges = reader.parquet(source).filter(F.col("relatedId").isNotNull())
    best = F.max(F.when(F.col("viewedCount").isNotNull(),
                        F.struct(leading_integer("viewedCount").alias("count"),
                                 F.col("viewedCount").alias("raw"))))
    kept = edges.groupBy("relatedId").agg(best.alias("__best"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("relatedId", F.col("__best.raw").alias("views"),
                            F.col("__best.count").alias("view_count"))

    writer = (kept.writeStream.foreachBatch(snapshot_batches(out_path, shape))
              .outputMode("complete").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()
