"""Catalog build: five flat exports into one nested document per talk.

The public talk key ``id`` joins talks, details, images and tags; the
internal key (details' ``interalId``, spelled that way in the export) joins the
related-video edges. An edge's ``viewedCount`` describes its *target*, so a
talk's views come from its incoming edges while its watch-next list comes from
its outgoing ones.

Plan shape: every side table is reduced to one row per key *before* it is
joined (greatest row, least image URL, greatest view count, collected arrays),
so no join fans out. The four ``id`` sides are aggregated on ``id`` and join
without re-shuffling; the joined row is then shuffled once on the internal key
and meets the two edge aggregates, each already partitioned on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.counts import leading_integer
from lectern.operators.joins import left_join_all_spreading_nulls
from lectern.schema import DETAIL_COLUMNS, TALK_COLUMNS, WATCH_NEXT_ELEMENT
from lectern.sources.tables import Exports


def filter_keyed(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows that carry a key; keyless talks can be neither looked up nor merged."""
    return df.filter(F.col(key).isNotNull())


def export_row_counts(talks: DataFrame, key: str = "id") -> DataFrame:
    """Raw talk rows and talk rows with a key, in one pass."""
    return talks.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(key)).alias("keyed_rows"))


def talk_columns(talks: DataFrame) -> tuple[list[str], list[str]]:
    """The talk columns but ``id`` that lead a document, and those at its end.

    Of a talk export only ``id`` is required. One with all the usual columns gives these first
    and any others last; one that names its columns differently keeps their order.
    """
    others = [c for c in talks.columns if c != "id"]
    if not set(TALK_COLUMNS) <= set(talks.columns):
        return others, []
    return list(TALK_COLUMNS[1:]), [c for c in others if c not in TALK_COLUMNS]


def greatest_row_per_key(df: DataFrame, key: str, columns) -> DataFrame:
    """One row per non-NULL key: the greatest whole row, columns compared in order, NULL lowest."""
    packed = F.max(F.struct(*[F.col(c) for c in columns])).alias("__row")
    # Keep the grouping column itself (not the copy inside the struct), so the
    # result stays hash-partitioned on the key and the joins that follow on it
    # need no further shuffle.
    return filter_keyed(df, key).groupBy(key).agg(packed).select(
        key, *[F.col("__row")[c].alias(c) for c in columns if c != key])


def dedupe_talks(talks: DataFrame) -> DataFrame:
    leading, trailing = talk_columns(talks)
    return greatest_row_per_key(talks, "id", ["id", *leading, *trailing])


def project_details(details: DataFrame) -> DataFrame:
    """One details row per id, with the internal key renamed to ``internalId``."""
    best = greatest_row_per_key(details, "id", DETAIL_COLUMNS)
    return best.select("id", F.col("interalId").alias("internalId"),
                       "description", "duration", "publishedAt")


def least_image(images: DataFrame) -> DataFrame:
    """The least non-NULL image URL per talk id."""
    return (filter_keyed(images).filter(F.col("url").isNotNull())
            .groupBy("id").agg(F.min("url").alias("image_url")))


def view_counts_by_target(related: DataFrame) -> DataFrame:
    """Per internal key, the raw view count its incoming edges report.

    Edges to one target disagree; the kept text is the greatest by (leading
    integer, raw text) with NULL lowest, so ``"1000"`` beats ``"900"`` and a
    parseable count beats ``"n/a"``.
    """
    rows = related.filter(F.col("relatedId").isNotNull() & F.col("viewedCount").isNotNull())
    best = F.max(F.struct(leading_integer("viewedCount").alias("count"),
                          F.col("viewedCount").alias("raw"))).alias("__best")
    return (rows.groupBy("relatedId").agg(best)
            .select(F.col("relatedId").alias("internalId"), F.col("__best.raw").alias("views")))


def watch_next_element(related: DataFrame):
    return F.struct(
        F.col("related_id").alias("watch_next_id"),
        F.col("slug").alias("watch_next_slug"),
        F.col("title").alias("watch_next_title"),
        F.col("viewedCount").alias("watch_next_views"),
    )


def collect_watch_next(related: DataFrame) -> DataFrame:
    """Outgoing edges nested per source internal key, repeats kept, sorted ascending (NULL first)."""
    edges = related.filter(F.col("internalId").isNotNull()).select(
        "internalId", watch_next_element(related).alias("__e"))
    return edges.groupBy("internalId").agg(F.sort_array(F.collect_list("__e")).alias("watch_next"))


def collect_tags(tags: DataFrame) -> DataFrame:
    """Tags nested per talk id: NULL tags dropped, repeats kept, sorted."""
    return (filter_keyed(tags).groupBy("id")
            .agg(F.sort_array(F.collect_list("tag")).alias("tags")))


DETAIL_FIELDS = ("internalId", "description", "duration", "publishedAt")
EDGE_FIELDS = ("views", "watch_next")


def build_catalog(exports: Exports, columns=None, incoming: DataFrame | None = None) -> DataFrame:
    """One nested document per distinct non-NULL talk id, keyed by ``_id``.

    With ``columns``, only those catalog columns are built. Every side table
    is reduced to one row per key before its left join, so a side whose
    columns are not wanted can be left out without changing any row; Spark
    prunes columns but cannot drop such joins by itself.

    Views come from the ``incoming`` edges, by default all of the export's.
    """
    wanted = set(columns) if columns is not None else None

    def needs(*names):
        return wanted is None or any(n in wanted for n in names)

    talks = dedupe_talks(exports.talks)
    leading, trailing = talk_columns(exports.talks)
    docs = talks
    if needs(*DETAIL_FIELDS, *EDGE_FIELDS):
        docs = docs.join(project_details(exports.details), "id", "left")
    else:
        docs = docs.select("*", *[F.lit(None).cast("string").alias(c) for c in DETAIL_FIELDS])
    docs = (docs.join(least_image(exports.images), "id", "left") if needs("image_url")
            else docs.withColumn("image_url", F.lit(None).cast("string")))
    docs = (docs.join(collect_tags(exports.tags), "id", "left") if needs("tags")
            else docs.withColumn("tags", F.lit(None).cast("array<string>")))
    if needs(*EDGE_FIELDS):
        related = exports.related_videos
        sides = []
        if needs("views"):
            sides.append((view_counts_by_target(related if incoming is None else incoming).withColumnRenamed(
                "internalId", "__views_key"), "__views_key"))
        if needs("watch_next"):
            sides.append((collect_watch_next(related).withColumnRenamed(
                "internalId", "__next_key"), "__next_key"))
        docs = left_join_all_spreading_nulls(docs, sides, "internalId", spread_by=F.col("id"))
    for name, kind in (("views", "string"), ("watch_next", T.ArrayType(WATCH_NEXT_ELEMENT))):
        if name not in docs.columns:
            docs = docs.withColumn(name, F.lit(None).cast(kind))
    full = docs.select(
        F.col("id").alias("_id"), *leading, "internalId", "description", "duration",
        "publishedAt", "image_url", "views",
        F.col("watch_next").cast(T.ArrayType(WATCH_NEXT_ELEMENT)).alias("watch_next"), "tags", *trailing)
    return full if wanted is None else full.select(*[c for c in full.columns if c in wanted])


def build_documents_for(exports: Exports, ids: DataFrame, columns=None) -> DataFrame:
    """Catalog documents of just the talks in ``ids`` (a frame with an ``id`` column).

    Exactly the rows :func:`build_catalog` gives for those ids: the four ``id``
    exports are cut to the ids (filters and semi-joins Spark pushes toward the
    scans), and the edges to those touching the talks' internal keys, outgoing
    for their watch-next lists and incoming for their views. A lookup or a
    refresh of a few talks then aggregates only their own edges. Both kinds of
    edges stay tables of their own: Spark takes a union of them as partitioned by
    key, and the joins that follow fail when it changes a join inside while running.
    """
    wanted = ids.select("id").distinct()
    details = exports.details.join(wanted, "id", "left_semi")
    keys = details.filter(F.col("interalId").isNotNull()).select(
        F.col("interalId").alias("__k")).distinct()
    related = exports.related_videos
    outgoing = related.join(keys, related["internalId"] == keys["__k"], "left_semi")
    incoming = related.join(keys, related["relatedId"] == keys["__k"], "left_semi")
    return build_catalog(Exports(
        talks=exports.talks.join(wanted, "id", "left_semi"),
        details=details,
        images=exports.images.join(wanted, "id", "left_semi"),
        related_videos=outgoing,
        tags=exports.tags.join(wanted, "id", "left_semi")), columns, incoming)
