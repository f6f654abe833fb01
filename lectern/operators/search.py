"""Tag search, key lookup, paging and watch-next ranking over the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.counts import descending_key, leading_integer
from lectern.operators.numbering import number_within_groups
from lectern.schema import WATCH_NEXT_FIELDS

DEFAULT_PAGE_SIZE = 10   # server-side page size when a request gives none
CLIENT_PAGE_SIZE = 6     # page size the mobile client asks for


def filter_by_tag(catalog: DataFrame, tag: str) -> DataFrame:
    """Talks whose tags hold ``tag`` exactly; the value is always a literal, never an operator."""
    if not isinstance(tag, str):
        raise TypeError("tag must be a string")
    return catalog.filter(F.array_contains(F.col("tags"), F.lit(tag)))


def lookup_by_id(catalog: DataFrame, talk_id: str) -> DataFrame:
    """The document whose ``_id`` equals ``talk_id`` exactly (pushed into the Parquet scan)."""
    return catalog.filter(F.col("_id") == F.lit(talk_id))


def check_paging(page: int, doc_per_page: int) -> tuple[int, int]:
    if page is None or page == 0:
        page = 1
    if doc_per_page is None or doc_per_page == 0:
        doc_per_page = DEFAULT_PAGE_SIZE
    if not isinstance(page, int) or not isinstance(doc_per_page, int) or page < 0 or doc_per_page < 0:
        raise ValueError("page and doc_per_page must be non-negative integers")
    return page, doc_per_page


def paginate(df: DataFrame, page: int, doc_per_page: int, order: str = "_id") -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` by ``order`` (string order), with ``position`` in the page.

    Spark runs this as a per-partition top-(offset + size) and a merge, so the
    cost does not depend on the table size but on how deep the page is; deep
    pages over a large tag are served from the precomputed page index.
    """
    page, doc_per_page = check_paging(page, doc_per_page)
    skip = (page - 1) * doc_per_page
    window = df.orderBy(order).offset(skip).limit(doc_per_page)
    ranked = Window.orderBy(order)
    return window.select(F.row_number().over(ranked).cast("bigint").alias("position"), *df.columns)


def talks_by_tag(catalog: DataFrame, tag: str, page: int = 1,
                 doc_per_page: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of whole documents carrying ``tag``, ordered by ``_id`` as a string."""
    return paginate(filter_by_tag(catalog, tag), page, doc_per_page)


def rank_key(element: Column) -> Column:
    """Sort key for one watch-next element: most viewed first, no count last, then its fields."""
    count = leading_integer(element["watch_next_views"])
    return F.struct(
        count.isNull().alias("no_count"),
        descending_key(count).alias("count_desc"),
        *[element[f].alias(f) for f in WATCH_NEXT_FIELDS],
    )


def rank_watch_next(catalog: DataFrame, column: str = "watch_next") -> DataFrame:
    """Sort each talk's watch-next array, most viewed first, inside the row (no shuffle)."""
    keyed = F.transform(F.col(column), lambda e: F.struct(rank_key(e).alias("k"), e.alias("e")))
    ranked = F.transform(F.array_sort(keyed), lambda x: x["e"])
    return catalog.withColumn(column, ranked)


def explode_watch_next(df: DataFrame, keep=("_id",), column: str = "watch_next") -> DataFrame:
    """One row per array element in array order, with its 1-based ``position``."""
    exploded = df.select(*keep, F.posexplode(F.col(column)).alias("__pos", "__e"))
    return exploded.select(
        *keep, (F.col("__pos") + 1).cast("bigint").alias("position"),
        *[F.col("__e")[f].alias(f) for f in WATCH_NEXT_FIELDS])


def watch_next_by_id(catalog: DataFrame, talk_id: str) -> DataFrame:
    """One talk's related videos, most viewed first, one row per element."""
    return explode_watch_next(rank_watch_next(lookup_by_id(catalog, talk_id)))


def rank_watch_next_all(catalog: DataFrame) -> DataFrame:
    """Every talk's ranked watch-next list, flattened to (talk, position) rows."""
    return explode_watch_next(rank_watch_next(catalog.select("_id", "watch_next")))


def tag_memberships(catalog: DataFrame) -> DataFrame:
    """Distinct (tag, _id) pairs: a talk repeating a tag counts once."""
    return catalog.select("_id", F.explode(F.array_distinct("tags")).alias("tag"))


def tag_page_index(catalog: DataFrame, page_size: int = CLIENT_PAGE_SIZE) -> DataFrame:
    """Every tag's result pages, with the client's next-page rule and the exact has-more flag.

    The client asks for the next page whenever the current one is full, so a
    full last page leads to one empty request; ``page_full`` reproduces that
    rule and ``has_more`` says whether a later page really holds a talk.
    """
    pairs = tag_memberships(catalog)
    numbered = number_within_groups(pairs, "tag", "_id", name="__rank", total="__tag_talks")
    page = F.floor((F.col("__rank") - 1) / page_size) + 1
    return (numbered
            .select("tag", page.cast("bigint").alias("page"),
                    (((F.col("__rank") - 1) % page_size) + 1).cast("bigint").alias("position"),
                    "_id",
                    (F.least(F.col("__tag_talks"), page * page_size) - (page - 1) * page_size
                     == page_size).alias("page_full"),
                    (F.col("__tag_talks") > page * page_size).alias("has_more")))


def tag_rank_table(catalog: DataFrame, wanted_tags: DataFrame | None = None) -> DataFrame:
    """Every (tag, talk) with its 1-based ``rank`` in the tag's ``_id`` order and the tag's size.

    With ``wanted_tags`` (a frame with a ``tag`` column) only those tags are
    ranked. Stored (sorted by tag and rank within files), the table serves any
    page of any tag by equality filters that reach the Parquet scan, however
    deep the page.
    """
    pairs = tag_memberships(catalog)
    if wanted_tags is not None:
        pairs = pairs.join(wanted_tags.select("tag").distinct(), "tag", "left_semi")
    return number_within_groups(pairs, "tag", "_id", name="rank",
                                total="tag_talks").select("tag", "rank", "_id", "tag_talks")


def page_from_rank_table(ranks: DataFrame, catalog: DataFrame, tag: str, page: int,
                         doc_per_page: int) -> DataFrame:
    """One page of a tag served from a rank table, with whole documents and ``position``."""
    page, doc_per_page = check_paging(page, doc_per_page)
    skip = (page - 1) * doc_per_page
    hits = ranks.filter((F.col("tag") == F.lit(tag)) & (F.col("rank") > skip)
                        & (F.col("rank") <= skip + doc_per_page))
    return hits.join(catalog, "_id").select(
        (F.col("rank") - skip).cast("bigint").alias("position"), *catalog.columns)
