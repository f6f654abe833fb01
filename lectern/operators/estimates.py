"""Cheap estimates for dashboards that refresh often on a large catalog.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose sketches
merge on the map side, so a hot tag or a busy day costs one small sketch per
task. Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
which returns actual input values. Heavy hitters use Spark's frequent-items
sketch (``approx_top_k``), which merges on the map side too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import requests as rq
from lectern.functions.counts import leading_integer
from lectern.operators.request_reports import utc_day

# Relative standard deviation of the HyperLogLog++ sketches: 1% keeps every
# estimate well inside a 5% error at the cost of a 16k-register sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: errors stay under n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
VIEW_QUANTILES = (0.5, 0.9, 0.99)
# Heavy-hitter report: tags with at least this share of requests, found with this many
# tracked tags, which keeps estimates within 0.03% of all requests.
HOT_TAG_SUPPORT = 0.01
TRACKED_TAGS = 10000


def approx_tag_talk_counts(talks: DataFrame, tags: DataFrame) -> DataFrame:
    """Estimated catalog talks per exact tag, straight from the tag export.

    A catalog talk carries a tag when a tag row names its id and the talk
    export has that id; reading only those two exports skips the catalog
    build entirely.
    """
    keyed = talks.select("id").filter(F.col("id").isNotNull())
    carried = tags.filter(F.col("tag").isNotNull() & F.col("id").isNotNull()).join(
        keyed, "id", "left_semi")
    return carried.groupBy("tag").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("talks_estimate"))


def approx_view_quantiles(catalog: DataFrame, quantiles=VIEW_QUANTILES) -> DataFrame:
    """Estimated quantiles of the catalog's view counts (values taken from the input)."""
    counts = catalog.select(leading_integer("views").alias("v")).filter(F.col("v").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = counts.agg(F.percentile_approx("v", qs, QUANTILE_ACCURACY).alias("__v"))
    return summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("__v").alias("value"))).alias("__p")
                          ).select(F.col("__p.q").cast("double").alias("q"),
                                   F.col("__p.value").cast("bigint").alias("value"))


def hot_requested_tags(decoded: DataFrame, support: float = HOT_TAG_SUPPORT,
                       tracked: int = TRACKED_TAGS) -> DataFrame:
    """Tags with at least ``support`` of all ok requests, with estimated request counts.

    One pass keeps a sketch of ``tracked`` tags per task, however many tags occur. Tags
    are reported from ``0.75 * support`` of the requests up, so every tag at ``support``
    or more is reported and none under half of it is.
    """
    ok = decoded.filter(F.col("status") == rq.OK)
    # Fewer than this many tags can reach half the support.
    most = int(2 / support) + 1
    found = ok.agg(F.count("tag").alias("total"), F.expr(f"approx_top_k(tag, {most}, {tracked})").alias("top"))
    return (found.select("total", F.explode("top").alias("found"))
            .select(F.col("found.item").alias("tag"), F.col("found.count").cast("bigint").alias("requests_estimate"), "total")
            .filter(F.col("requests_estimate") >= 0.75 * support * F.col("total")).drop("total"))


def approx_distinct_talks_daily(decoded: DataFrame) -> DataFrame:
    """Estimated distinct talks asked for watch-next per UTC day (ok requests)."""
    ok = decoded.filter(F.col("status") == rq.OK)
    return ok.groupBy(utc_day("received_at").alias("day")).agg(
        F.approx_count_distinct("talk_id", DISTINCT_RSD).alias("talks_estimate"))
