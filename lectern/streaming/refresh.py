"""Refreshing stored catalog documents as new export files land.

Instead of rebuilding the whole catalog, each micro-batch of newly landed
export rows names the talks to refresh. The five exports are read afresh for
just those talks (filters on ``id`` and on their internal keys are pushed
into the scans), their documents are rebuilt with the same build as the full
catalog, and written as that batch's update set. Readers see the stored
collection with, per ``_id``, the newest update applied; compacting folds the
updates into a new base collection written elsewhere.

Batches write once to a folder named by their batch id, so a replayed batch
adds nothing; progress is kept in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.operators.catalog import build_documents_for
from lectern.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, EXPORT_COLUMNS
from lectern.session import checkpoint_root
from lectern.sources import documents
from lectern.sources.publish import publish_numbered
from lectern.sources.tables import exports_from_frames, with_details_key
from lectern.streaming.sinks import read_batches

UPDATE_COLUMN = "batch_id"

EXPORT_SCHEMAS = {
    name: T.StructType([T.StructField(c, T.StringType()) for c in columns])
    for name, columns in EXPORT_COLUMNS.items()
}


def documents_for(spark: SparkSession, export_paths: dict[str, str], ids: DataFrame) -> DataFrame:
    """Catalog documents of the talks in ``ids`` (column ``id``), from the current exports.

    ``export_paths`` maps each export to a path or glob pattern covering all
    of its files, including those that landed since the last batch.
    """
    read = {name: spark.read.parquet(path)
            for name, path in export_paths.items()}
    return build_documents_for(exports_from_frames(**read), ids)


def _touched(spark: SparkSession, table: str, source: str, files_per_batch: int | None):
    """A stream of the keys a landed export file touches: talk ids, or internal keys."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source)
    none = F.lit(None).cast("string")
    if table == "related_videos":
        return rows.select(none.alias("__id"), F.explode(F.array("internalId", "relatedId"))
                           .alias("__key"))
    return rows.select(F.col("id").alias("__id"), none.alias("__key"))


def talks_touched(spark: SparkSession, batch: DataFrame, details_path: str) -> DataFrame:
    """Talk ids named by a batch: directly, or through an internal key of their details."""
    direct = batch.filter(F.col("__id").isNotNull()).select(F.col("__id").alias("id"))
    keys = batch.filter(F.col("__key").isNotNull()).select(F.col("__key").alias("interalId"))
    details = with_details_key(spark.read.parquet(details_path)).select("id", "interalId")
    via_keys = details.join(keys.distinct(), "interalId", "left_semi").select("id")
    return direct.unionByName(via_keys).filter(F.col("id").isNotNull()).distinct()


def start_catalog_refresh(spark: SparkSession, sources: dict[str, str],
                          export_paths: dict[str, str], updates_path: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Watch the export landing ``sources`` and write refreshed documents of the talks they touch.

    ``sources`` maps export names to file-stream patterns (any subset of the
    five exports); ``export_paths`` maps all five to their current tables.
    A talk row, details row, image or tag names its talk; a related-video row
    names both talks it links, since it changes one's watch-next list and the
    other's views.
    """
    streams = [_touched(spark, t, src, files_per_batch) for t, src in sources.items()]
    landed = streams[0]
    for more in streams[1:]:
        landed = landed.unionByName(more)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # Every export is filtered by these ids; settle them so that the batch is read once.
        checkpoint_root(spark)
        ids = talks_touched(spark, batch, export_paths["details"]).checkpoint(eager=True)
        docs = documents_for(spark, export_paths, ids)
        publish_numbered(docs.withColumn(UPDATE_COLUMN, F.lit(batch_id).cast("long")), updates_path, batch_id)

    writer = landed.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def refreshed_collection(spark: SparkSession, stored: DataFrame, updates_path: str) -> DataFrame:
    """The stored collection with the newest refreshed document per ``_id`` applied."""
    base = stored.select(*CATALOG_COLUMNS, F.lit(-1).cast("long").alias(UPDATE_COLUMN))
    schema = T.StructType([*CATALOG_SCHEMA.fields, T.StructField(UPDATE_COLUMN, T.LongType())])
    updates = read_batches(spark, updates_path, schema)
    versions = base.unionByName(updates)
    newest = versions.groupBy("_id").agg(
        F.max_by(F.struct(*CATALOG_COLUMNS), F.col(UPDATE_COLUMN)).alias("__doc"))
    return newest.select("__doc.*")


def compact_collection(spark: SparkSession, stored: DataFrame, updates_path: str,
                       out_path: str) -> DataFrame:
    """Fold the refreshed documents into a new base collection at ``out_path`` and read it back.

    ``out_path`` must be a new folder (not the one ``stored`` is read from);
    readers then move to it, and later updates apply on top of it.
    """
    documents.write_catalog(refreshed_collection(spark, stored, updates_path), out_path)
    return documents.read_catalog(spark, out_path)
