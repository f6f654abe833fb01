"""Reports over the catalog: tag sizes, most viewed talks, speakers, durations, years.

All groupings here are combinable aggregates (counts, sums, min/max), so
Spark pre-aggregates on the map side and a hot tag or speaker costs no more
than a cold one. Top-k per group uses ``row_number() <= k``, which Spark plans
as a partial ``WindowGroupLimit`` before the shuffle: each map task sends at
most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.counts import descending_key, leading_integer
from lectern.operators.joins import join_splitting_hot_keys


def with_view_count(catalog: DataFrame) -> DataFrame:
    """Add ``view_count``: the leading integer of ``views``."""
    return catalog.withColumn("view_count", leading_integer("views"))


def top_rows(df: DataFrame, k: int, order, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank (a bounded global top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), *df.columns)


def top_rows_per_group(df: DataFrame, group: str, k: int, order, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with a 1-based rank."""
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("bigint"))


def tag_talk_counts(catalog: DataFrame) -> DataFrame:
    """Per exact tag: talks carrying it (repeats within a talk once) and array elements equal to it."""
    per_talk = catalog.select(F.explode(F.transform(
        F.array_distinct("tags"),
        lambda t: F.struct(t.alias("tag"),
                           F.size(F.filter("tags", lambda x: x == t)).alias("n")))).alias("__t"))
    return (per_talk.groupBy(F.col("__t.tag").alias("tag"))
            .agg(F.count(F.lit(1)).alias("talks"), F.sum("__t.n").cast("bigint").alias("tag_rows")))


def top_tags(tag_counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tags with the most talks, ties by tag."""
    return top_rows(tag_counts.select("tag", "talks"), k,
                    [F.col("talks").desc(), F.col("tag").asc()]).select("rank", "tag", "talks")


def tag_cooccurrence(catalog: DataFrame) -> DataFrame:
    """Talks per unordered pair of distinct tags found together on a talk.

    Pairs are formed inside each talk's own (small) tag set, then counted with
    a map-side combined aggregate.
    """
    tags = F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())))
    with_tags = catalog.select(tags.alias("__t")).filter(F.size("__t") >= 2)
    n = F.size("__t")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.sequence(i + 1, n),
                              lambda j: F.struct(F.element_at("__t", i).alias("tag_a"),
                                                 F.element_at("__t", j).alias("tag_b")))))
    exploded = with_tags.select(F.explode(pairs).alias("__p"))
    return (exploded.groupBy(F.col("__p.tag_a").alias("tag_a"), F.col("__p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("talks")))


def most_viewed_talks(catalog: DataFrame, k: int = 100) -> DataFrame:
    viewed = with_view_count(catalog).filter(F.col("view_count").isNotNull()).select(
        "_id", "title", "views", "view_count")
    return top_rows(viewed, k, [F.col("view_count").desc(), F.col("_id").asc()]).select(
        "rank", "_id", "title", "views", "view_count")


def most_viewed_per_tag(catalog: DataFrame, k: int = 5) -> DataFrame:
    viewed = with_view_count(catalog).filter(F.col("view_count").isNotNull())
    pairs = viewed.select("_id", "view_count", F.explode(F.array_distinct("tags")).alias("tag"))
    return top_rows_per_group(pairs, "tag", k, [F.col("view_count").desc(), F.col("_id").asc()]
                              ).select("tag", "rank", "_id", "view_count")


def speaker_talk_counts(catalog: DataFrame) -> DataFrame:
    """Per exact speakers string: talks, total views (NULL beyond 64 bits) and the most viewed talk."""
    viewed = with_view_count(catalog).filter(F.col("speakers").isNotNull())
    best = F.min(F.when(F.col("view_count").isNotNull(),
                        F.struct(descending_key("view_count").alias("k"), F.col("_id").alias("_id"))))
    return viewed.groupBy("speakers").agg(
        F.count(F.lit(1)).alias("talks"),
        F.try_sum("view_count").alias("total_views"),
        best["_id"].alias("top_id"))


def duration_seconds(c) -> Column:
    """Seconds of a duration written as plain ASCII digits; NULL for any other form."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"\A[0-9]+\z"), col.try_cast("bigint"))


def duration_by_tag(catalog: DataFrame) -> DataFrame:
    timed = catalog.select(duration_seconds("duration").alias("__s"),
                           F.explode(F.array_distinct("tags")).alias("tag"))
    return timed.groupBy("tag").agg(
        F.count("__s").alias("timed_talks"),
        F.avg("__s").alias("avg_seconds"),
        F.min("__s").alias("min_seconds"),
        F.max("__s").alias("max_seconds"))


def publish_year(c) -> Column:
    """Year of a ``YYYY-MM-DD...`` date text; NULL for other formats."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(col, 1, 4).cast("int"))


def talks_by_publish_year(catalog: DataFrame) -> DataFrame:
    return (catalog.groupBy(publish_year("publishedAt").alias("year"))
            .agg(F.count(F.lit(1)).alias("talks")))


def watch_next_coverage(catalog: DataFrame) -> DataFrame:
    """Per talk with a watch-next list: entries, entries leading to a catalog talk, distinct targets.

    Entries are first counted per (talk, target), so each distinct target is
    looked up once per talk.
    """
    entries = catalog.filter(F.col("watch_next").isNotNull()).select(
        "_id", F.size("watch_next").cast("bigint").alias("entries"))
    per_target = (catalog.select("_id", F.explode("watch_next.watch_next_id").alias("__t"))
                  .groupBy("_id", "__t").agg(F.count(F.lit(1)).alias("__n")))
    known = catalog.select(F.col("_id").alias("__t"), F.lit(True).alias("__known"))
    looked_up = join_splitting_hot_keys(per_target.filter(F.col("__t").isNotNull()), known,
                                        "__t", "left")
    counts = looked_up.groupBy("_id").agg(
        F.coalesce(F.sum(F.when(F.col("__known"), F.col("__n"))), F.lit(0)).cast("bigint")
        .alias("in_catalog"),
        F.count(F.lit(1)).alias("distinct_targets"))
    zero = F.lit(0).cast("bigint")
    return entries.join(counts, "_id", "left").select(
        "_id", "entries", F.coalesce("in_catalog", zero).alias("in_catalog"),
        F.coalesce("distinct_targets", zero).alias("distinct_targets"))
