"""Intermediate tables of multi-pass operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lectern.session import fresh_work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Later passes prune its columns and survive lost executors, since the rows
    no longer depend on the plan that made them.
    """
    path = fresh_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
