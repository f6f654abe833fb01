"""Comparing the stored document collection with a fresh catalog build.

Both sides hold one document per ``_id``, so every comparison is one full
outer (or anti) join on ``_id`` with no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.counts import leading_integer
from lectern.operators.analytics import top_rows
from lectern.schema import CATALOG_COLUMNS

ADDED, KEPT, CHANGED, UNCHANGED = "added", "kept", "changed", "unchanged"


def stale_documents(stored: DataFrame, catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Stored documents whose talk the build no longer has, and whether details still know the id."""
    gone = stored.select("_id", "title").join(catalog.select("_id"), "_id", "left_anti")
    known = (details.filter(F.col("id").isNotNull()).select(F.col("id").alias("_id")).distinct()
             .withColumn("__known", F.lit(True)))
    return gone.join(known, "_id", "left").select(
        "_id", "title", F.coalesce(F.col("__known"), F.lit(False)).alias("in_details"))


def catalog_changes(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """added / kept / changed / unchanged per ``_id``, naming the columns that differ."""
    fields = [c for c in CATALOG_COLUMNS if c != "_id"]
    old = stored.select("_id", *[F.col(c).alias(f"__old_{c}") for c in fields],
                        F.lit(True).alias("__in_old"))
    new = catalog.select("_id", *[F.col(c).alias(f"__new_{c}") for c in fields],
                         F.lit(True).alias("__in_new"))
    both = old.join(new, "_id", "full")
    names = sorted(fields)
    differing = F.filter(
        F.array(*[F.when(~F.col(f"__old_{c}").eqNullSafe(F.col(f"__new_{c}")), F.lit(c))
                  for c in names]),
        lambda x: x.isNotNull())
    change = (F.when(F.col("__in_old").isNull(), F.lit(ADDED))
              .when(F.col("__in_new").isNull(), F.lit(KEPT))
              .when(F.size(differing) == 0, F.lit(UNCHANGED))
              .otherwise(F.lit(CHANGED)))
    empty = F.array().cast("array<string>")
    return both.select("_id", change.alias("change"),
                       F.when(change == CHANGED, differing).otherwise(empty).alias("changed_fields"))


def view_growth(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per talk in both, stored and new view counts and their difference."""
    old = stored.select("_id", leading_integer("views").alias("stored_count"))
    new = catalog.select("_id", leading_integer("views").alias("new_count"))
    both = old.join(new, "_id").filter(
        F.col("stored_count").isNotNull() & F.col("new_count").isNotNull())
    return both.select("_id", "stored_count", "new_count",
                       F.try_subtract("new_count", "stored_count").alias("growth"))


def trending_talks(growth: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` talks whose views grew most, ties by ``_id``."""
    return top_rows(growth.select("_id", "growth", "new_count"), k,
                    [F.col("growth").desc(), F.col("_id").asc()]).select(
        "rank", "_id", "growth", "new_count")
