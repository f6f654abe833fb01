"""Reading the flat exports from header CSV.

Two dialects occur. Talks and details are written with doubled quotes for a
literal quote (``"say ""hi"", ok"``) and may hold line breaks inside quoted
fields; images, related videos and tags use Spark's default dialect, where a
backslash escapes a quote. Files are read without a schema, so every column
is a string named by its header; an explicit schema would bind by position
and silently misplace columns written in another order. Empty fields read
as NULL.

Files that may hold line breaks inside fields are cut into records by
:mod:`lectern.sources.csv_records`, so a large one is shared among many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.schema import EXPORT_COLUMNS, REQUIRED_COLUMNS
from lectern.sources.csv_records import read_csv_records
from lectern.sources.tables import (Exports, exports_from_frames, require_columns,
                                   with_details_key)

QUOTED_DIALECT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}
DEFAULT_DIALECT = {"header": "true"}

DIALECT_OF = {
    "talks": QUOTED_DIALECT,
    "details": QUOTED_DIALECT,
    "images": DEFAULT_DIALECT,
    "related_videos": DEFAULT_DIALECT,
    "tags": DEFAULT_DIALECT,
}


def read_csv_export(spark: SparkSession, path: str, table: str, keep_order: bool = False, **options) -> DataFrame:
    """Read one export in its dialect, check its required columns, and order them as declared.

    Extra columns pass through by name after the declared ones, or all columns stay in file
    order with ``keep_order``. ``options`` override the dialect's reader options.
    """
    df = read_csv_records(spark, path, {**DIALECT_OF[table], **options})
    if table == "details":
        df = with_details_key(df)
    require_columns(df, REQUIRED_COLUMNS[table], table)
    if keep_order:
        return df
    declared = [c for c in EXPORT_COLUMNS[table] if c in df.columns]
    return df.select(*declared, *[c for c in df.columns if c not in declared])


def read_csv_exports(spark: SparkSession, paths: dict[str, str], **options) -> Exports:
    """The five exports from CSV paths keyed by table name; ``options`` go to every reader."""
    return exports_from_frames(*(read_csv_export(spark, paths[t], t, keep_order=True, **options) for t in
                                 ("talks", "details", "images", "related_videos", "tags")))


def stack_exports(frames: dict[str, DataFrame], columns) -> DataFrame:
    """Several exports as one table with a ``source`` column; missing columns are NULL."""
    stacked = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias("source"),
                           *[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
                             for c in columns])
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    return stacked
