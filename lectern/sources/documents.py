"""Storing and reading the catalog as a collection of nested documents.

The collection is kept as Parquet (columnar, nested types native, pushdown on
``_id``) and can also be written as JSON lines, one document per line, for
document stores and clients. Every write adds a whole new version under the
path and readers take the newest, so a rebuild from changed exports replaces
what readers see in one step, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.schema import CATALOG_SCHEMA, READ_MODEL_COLUMNS
from lectern.sources.publish import latest_version, publish_version, versions


def write_catalog(catalog: DataFrame, path: str, files: int | None = None) -> str:
    """Write documents as Parquet, range-partitioned and sorted by ``_id``.

    Each file then holds a contiguous, disjoint range of keys, so a lookup by
    ``_id`` skips whole files and row groups by their min/max statistics.
    ``files`` is the number of ranges (default: the session's shuffle
    partitions). Returns the folder of the new version (see :mod:`lectern.sources.publish`).
    """
    n = files or int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = catalog.repartitionByRange(n, "_id").sortWithinPartitions("_id")
    return publish_version(ordered, path, lambda w, p: w.option("compression", "zstd").parquet(p))


def write_json_documents(catalog: DataFrame, path: str) -> str:
    """Write one JSON object per line as a new version; NULL fields are left out of each object."""
    return publish_version(catalog, path, lambda w, p: w.option("compression", "none").json(p))


def save_documents(catalog: DataFrame, fmt: str, destination: str | None = None,
                   options: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Write the catalog through any Spark data source, such as a document store's connector.

    ``options`` reach the source exactly as given; ``destination`` is its path, where it has one.
    """
    catalog.write.format(fmt).options(**(options or {})).mode(mode).save(destination)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet", version: int | None = None,
                 schema: T.StructType = CATALOG_SCHEMA) -> DataFrame:
    """Read the newest version of a stored collection, or an earlier one, through a declared schema.

    Fields a JSON document leaves out read as NULL; extra stored fields are
    dropped. Only the schema's columns come back, in its order.
    """
    folder = latest_version(spark, path) if version is None else versions(spark, path)[version]
    return spark.read.schema(schema).format(fmt).load(folder).select(*schema.fieldNames())


def read_model(stored: DataFrame) -> DataFrame:
    """The request handlers' declared read model: six fields, the rest dropped."""
    return stored.select(*READ_MODEL_COLUMNS)


def upsert_documents(existing: DataFrame, incoming: DataFrame, key: str = "_id") -> DataFrame:
    """Replace documents by key with the incoming ones, wholly; keep every other existing one.

    One shuffle on the key: a full outer join picks the incoming document when
    there is one, else the existing one. Merging the same input again gives
    the same collection.
    """
    columns = list(incoming.columns)
    left = existing.select(*[F.col(c).alias(f"__old_{c}") for c in columns])
    right = incoming.select(*columns, F.lit(True).alias("__new"))
    merged = left.join(right, left[f"__old_{key}"] == right[key], "full")
    new = F.col("__new").isNotNull()
    return merged.select(*[F.when(new, F.col(c)).otherwise(F.col(f"__old_{c}")).alias(c)
                           for c in columns])
