"""Replay-safe micro-batch sinks.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same input. Both sinks here publish each batch once as the
version of its number (:mod:`lectern.sources.publish`): a replay finds it committed and writes
nothing, and an attempt that stopped before committing is never seen.
Together with the checkpointed source offsets and state this gives
exactly-once output without deleting anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lectern.sources.publish import publish_numbered, versions


def append_batches(out_path: str, transform: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function publishing ``transform(batch)`` under ``out_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_numbered(transform(batch), out_path, batch_id)
    return write


def read_batches(spark: SparkSession, out_path: str, schema) -> DataFrame:
    """Everything appended by :func:`append_batches` (empty before the first batch)."""
    folders = versions(spark, out_path).values()
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def snapshot_batches(out_path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function for complete-mode results: each batch is a full snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch) if transform else batch
        publish_numbered(result, out_path, batch_id)
    return write


def read_latest_snapshot(spark: SparkSession, out_path: str, schema=None) -> DataFrame:
    """The newest snapshot written by :func:`snapshot_batches`.

    Before the first batch there is no snapshot: with ``schema`` given, an
    empty table of that schema comes back.
    """
    found = versions(spark, out_path)
    if schema is not None and not found:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(found[max(found)])
