"""Reading the exports and logs stored as Parquet tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lectern.schema import REQUIRED_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing_pattern(data_dir: str, name: str) -> str:
    """A file-stream source pattern for a table: the table itself (a file or a folder) and
    any files that land beside it under the same name prefix."""
    return table_path(data_dir, name) + "*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, required, table: str) -> DataFrame:
    """Fail fast when an export lacks a column the build binds by name."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table} export is missing required column(s): {', '.join(missing)}")
    return df


@dataclass(frozen=True)
class Exports:
    """The five flat exports a catalog build reads."""

    talks: DataFrame
    details: DataFrame
    images: DataFrame
    related_videos: DataFrame
    tags: DataFrame


# The details export spells the internal key "interalId"; an export that spells
# it "internalId" is read the same way.
DETAILS_KEY_SPELLINGS = ("interalId", "internalId")


def with_details_key(details: DataFrame) -> DataFrame:
    """The details export with its internal key under the name ``interalId``."""
    first, other = DETAILS_KEY_SPELLINGS
    if first not in details.columns and other in details.columns:
        return details.withColumnRenamed(other, first)
    return details


def exports_from_frames(talks, details, images, related_videos, tags) -> Exports:
    details = with_details_key(details)
    frames = dict(talks=talks, details=details, images=images,
                  related_videos=related_videos, tags=tags)
    for name, df in frames.items():
        require_columns(df, REQUIRED_COLUMNS[name], name)
    return Exports(**frames)


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read the five exports from Parquet, checking their required columns."""
    return exports_from_frames(*(read_table(spark, data_dir, n) for n in
                                 ("talks", "details", "images", "related_videos", "tags")))
