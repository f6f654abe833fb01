"""Audits of the exports before and after a catalog build.

Each audit is an aggregate that Spark can pre-combine on the map side. Where
an audit must relate a skewed column (such as the hot target of many related
edges) to another table, the skewed side is aggregated to one row per key
first, so the join that follows sees no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.counts import is_clean_integer, leading_integer
from lectern.functions.text import normal_tag
from lectern.operators.joins import join_splitting_hot_keys
from lectern.schema import DETAIL_COLUMNS, RELATED_COLUMNS, TALK_COLUMNS
from lectern.sources.publish import write_once


def _one_row(*parts: DataFrame) -> DataFrame:
    """Single-row aggregates with disjoint columns, side by side, without a join."""
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def key_audit(df: DataFrame, key: str, name: str) -> DataFrame:
    """rows, keyed_rows, distinct_keys, repeated_keys and repeat_rows of one export."""
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    keys = per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("keyed_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("__n") > 1, 1)).alias("repeated_keys"))
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    rows = per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("__distinct_rows"))
    return _one_row(rows, keys).select(
        F.lit(name).alias("export"), "rows", "keyed_rows", "distinct_keys", "repeated_keys",
        (F.col("rows") - F.col("__distinct_rows")).alias("repeat_rows"))


def keyed_talk_ids(talks: DataFrame) -> DataFrame:
    return talks.select("id").filter(F.col("id").isNotNull()).distinct()


def internal_keys_of_keyed_talks(talks: DataFrame, details: DataFrame) -> DataFrame:
    return (details.filter(F.col("interalId").isNotNull())
            .join(keyed_talk_ids(talks), "id", "left_semi")
            .select(F.col("interalId").alias("key")).distinct())


def orphan_summary(df: DataFrame, key: str, known: DataFrame, name: str) -> DataFrame:
    """NULL-key rows, rows whose key matches nothing in ``known`` (column ``key``), and such keys."""
    per_key = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("__n"))
    null_rows = per_key.filter(F.col("key").isNull())
    orphans = per_key.filter(F.col("key").isNotNull()).join(known, "key", "left_anti")
    nulls = null_rows.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("null_key_rows"))
    lost = orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys"))
    return _one_row(nulls, lost).select(F.lit(name).alias("export"), "null_key_rows",
                                        "orphan_rows", "orphan_keys")


def orphan_export_rows(talks, details, images, related, tags) -> DataFrame:
    talk_ids = keyed_talk_ids(talks).select(F.col("id").alias("key"))
    internal = internal_keys_of_keyed_talks(talks, details)
    return (orphan_summary(details, "id", talk_ids, "details")
            .unionByName(orphan_summary(images, "id", talk_ids, "images"))
            .unionByName(orphan_summary(related, "internalId", internal, "related_videos"))
            .unionByName(orphan_summary(tags, "id", talk_ids, "tags")))


def known_internal_keys(details: DataFrame) -> DataFrame:
    return (details.filter(F.col("interalId").isNotNull())
            .select(F.col("interalId").alias("key")).distinct())


def dangling_related_edges(related: DataFrame, details: DataFrame) -> DataFrame:
    """Targets no details row knows, with their edge rows and distinct sources."""
    per_target = (related.filter(F.col("relatedId").isNotNull())
                  .groupBy("relatedId")
                  .agg(F.count(F.lit(1)).alias("edge_rows"),
                       F.count_distinct("internalId").alias("sources")))
    known = known_internal_keys(details).withColumnRenamed("key", "relatedId")
    return per_target.join(known, "relatedId", "left_anti")


def parse_view_counts(related: DataFrame) -> DataFrame:
    return related.select("internalId", "relatedId", "viewedCount",
                          leading_integer("viewedCount").alias("view_count"))


def conflicting_view_counts(related: DataFrame) -> DataFrame:
    """Targets whose incoming edges carry two or more different counts, with the kept text."""
    rows = related.filter(F.col("relatedId").isNotNull()).withColumn(
        "__c", leading_integer("viewedCount"))
    kept = F.max(F.when(F.col("viewedCount").isNotNull(),
                        F.struct(F.col("__c"), F.col("viewedCount"))))
    per_target = rows.groupBy("relatedId").agg(
        F.count(F.lit(1)).alias("edge_rows"),
        F.count_distinct("__c").alias("distinct_counts"),
        F.min("__c").alias("min_count"),
        F.max("__c").alias("max_count"),
        kept["viewedCount"].alias("kept_views"))
    return per_target.filter(F.col("distinct_counts") >= 2)


def unparseable_view_counts(related: DataFrame) -> DataFrame:
    """Raw count texts that are not clean integers, with what the ranking reads from each."""
    unclean = related.filter(~is_clean_integer("viewedCount"))
    return (unclean.groupBy("viewedCount").agg(F.count(F.lit(1)).alias("edge_rows"))
            .select("viewedCount", leading_integer("viewedCount").alias("view_count"), "edge_rows"))


def conflicting_rows(df: DataFrame, columns, name: str) -> DataFrame:
    """Ids exported more than once with differing contents (NULLs equal)."""
    versions = (df.filter(F.col("id").isNotNull()).groupBy(*columns)
                .agg(F.count(F.lit(1)).alias("__n")))
    per_id = versions.groupBy("id").agg(F.sum("__n").cast("bigint").alias("rows"),
                                        F.count(F.lit(1)).alias("versions"))
    return per_id.filter(F.col("versions") > 1).select(F.lit(name).alias("export"), "id",
                                                       "rows", "versions")


def conflicting_talk_rows(talks: DataFrame, details: DataFrame) -> DataFrame:
    talk_cols = list(TALK_COLUMNS) + [c for c in talks.columns if c not in TALK_COLUMNS]
    detail_cols = list(DETAIL_COLUMNS) + [c for c in details.columns if c not in DETAIL_COLUMNS]
    return conflicting_rows(talks, talk_cols, "talks").unionByName(
        conflicting_rows(details, detail_cols, "details"))


def classify_related_edges(related: DataFrame, details: DataFrame) -> DataFrame:
    """Every edge row with the first quarantine reason that applies, or NULL when clean.

    Reasons in order: no_source, no_target, self_loop, unknown_source,
    dangling_target, bad_count, repeat. Of k identical otherwise clean rows one
    stays clean and k-1 are ``repeat``; copies are counted per input partition
    first, so a huge group of copies never lands in one task.
    """
    edges = related.select(*RELATED_COLUMNS)
    known = known_internal_keys(details)
    src = known.select(F.col("key").alias("internalId"), F.lit(True).alias("__src_known"))
    dst = known.select(F.col("key").alias("relatedId"), F.lit(True).alias("__dst_known"))
    keyed = edges.filter(F.col("internalId").isNotNull() & F.col("relatedId").isNotNull())
    looked_up = join_splitting_hot_keys(
        join_splitting_hot_keys(keyed, src, "internalId", "left"), dst, "relatedId", "left")
    unkeyed = edges.filter(F.col("internalId").isNull() | F.col("relatedId").isNull()).select(
        *RELATED_COLUMNS, F.lit(None).cast("boolean").alias("__src_known"),
        F.lit(None).cast("boolean").alias("__dst_known"))
    marked = looked_up.unionByName(unkeyed)
    reason = (F.when(F.col("internalId").isNull(), "no_source")
              .when(F.col("relatedId").isNull(), "no_target")
              .when(F.col("internalId") == F.col("relatedId"), "self_loop")
              .when(F.col("__src_known").isNull(), "unknown_source")
              .when(F.col("__dst_known").isNull(), "dangling_target")
              .when(leading_integer("viewedCount").isNull(), "bad_count"))
    marked = marked.select(*RELATED_COLUMNS, reason.alias("reason"))
    flagged = marked.filter(F.col("reason").isNotNull())

    clean = marked.filter(F.col("reason").isNull()).drop("reason")
    pieces = clean.groupBy(*RELATED_COLUMNS, F.spark_partition_id().alias("__p")).agg(
        F.count(F.lit(1)).alias("__n"))
    pieces = pieces.withColumn(
        "__first", F.min("__p").over(Window.partitionBy(*RELATED_COLUMNS)))
    keeps_one = F.col("__p") == F.col("__first")
    repeats = F.when(keeps_one, F.col("__n") - 1).otherwise(F.col("__n"))
    one_clean = pieces.filter(keeps_one).select(*RELATED_COLUMNS, F.lit(None).cast("string").alias("reason"))
    repeated = pieces.filter(repeats > 0).select(
        *RELATED_COLUMNS, F.explode(F.array_repeat(F.lit("repeat"), repeats.cast("int"))).alias("reason"))
    return flagged.unionByName(one_clean).unionByName(repeated)


def split_related_edges(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean edges, quarantined edges with their reason)."""
    clean = classified.filter(F.col("reason").isNull()).drop("reason")
    quarantined = classified.filter(F.col("reason").isNotNull())
    return clean, quarantined


def write_related_edges(classified: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean edges to one table and quarantined rows with their reason to another."""
    clean, quarantined = split_related_edges(classified)
    write_once(clean, clean_path)
    write_once(quarantined, quarantine_path)


def tag_variants(tags: DataFrame) -> DataFrame:
    """Raw tags that share a normal form with another raw tag, with their talks and rows.

    The normal form is computed once per distinct raw tag (a small set), not per row.
    """
    per_tag = (tags.filter(F.col("tag").isNotNull()).groupBy("tag")
               .agg(F.count_distinct("id").alias("talks"), F.count(F.lit(1)).alias("rows")))
    normal = per_tag.withColumn("normal", normal_tag("tag"))
    group_sizes = normal.groupBy("normal").agg(F.count(F.lit(1)).alias("__variants"))
    return (normal.join(group_sizes.filter(F.col("__variants") >= 2), "normal", "left_semi")
            .select("normal", "tag", "talks", "rows"))


def related_title_mismatch(related: DataFrame, catalog: DataFrame) -> DataFrame:
    """Edges whose copied target title differs from the target's catalog title.

    Edges are first counted per (target, title), so the hot target meets the
    catalog as a handful of rows rather than a tenth of all edges.
    """
    per_title = (related.filter(F.col("relatedId").isNotNull())
                 .groupBy("relatedId", F.col("title").alias("edge_title"))
                 .agg(F.count(F.lit(1)).alias("edge_rows")))
    targets = catalog.filter(F.col("internalId").isNotNull()).select(
        F.col("internalId").alias("relatedId"), "_id", F.col("title").alias("catalog_title"))
    joined = per_title.join(targets, "relatedId")
    return joined.filter(~F.col("edge_title").eqNullSafe(F.col("catalog_title"))).select(
        "relatedId", "_id", "catalog_title", "edge_title", "edge_rows")
