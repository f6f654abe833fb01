"""Exact deduplication of texts, with frequent texts split off from the shuffle.

Two texts are equal when they are identical after all ASCII white space is
deleted. A text copied into a large share of all rows would send that share
to one task, so the job first finds frequent digests with a Misra-Gries style
summary (``approx_top_k`` keeps a fixed number of counters per task and merges
them), verifies them with a map-side combined aggregate, and broadcasts the
verified winners: rows of frequent texts are settled where they are. Only the
remaining digests are shuffled, none of which is frequent.

Defined results: a NULL text counts as the empty text; among equal texts the
row with the most code points stays, then the smallest id (NULL ids last);
rows repeated with the same id and text keep one of them; an empty table gives
an empty result; further columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.storage import stored
from lectern.sources.tables import read_table

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Counters each summary keeps. A digest holding more than about 1/COUNTERS of
# the rows always survives in the summary, so at most COUNTERS winners are
# broadcast whatever the table's size.
COUNTERS = 4096
FREQUENT_DIGESTS = 1024


def text_digest(text="text"):
    """SHA-256 (lowercase hex) of a text without its ASCII white space."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), ASCII_WHITESPACE, ""), 256)


def digest_rows(docs: DataFrame) -> DataFrame:
    """One narrow row per document: its id, digest, length and a key of its own.

    ``row_key`` tells repeated rows apart; it is stored, so later passes agree on it.
    """
    return stored(docs.select(
        F.col("doc_id"),
        text_digest().alias("text_sha256"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_points"),
        F.monotonically_increasing_id().alias("row_key")), "digests")


def _preference():
    """Smallest value first: longest text, then smallest id with NULLs last, then the row key."""
    return F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                    F.col("doc_id").alias("keep_id"), F.col("row_key").alias("keep_row"))


def frequent_digests(rows: DataFrame) -> DataFrame:
    """Winners of the frequent digests: ``text_sha256, winner, group_size``.

    At most ``FREQUENT_DIGESTS`` rows. The summary only nominates; counts and
    winners come from an exact aggregate over the nominated digests.
    """
    nominated = rows.agg(F.expr(
        f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {COUNTERS})").alias("top"))
    nominated = nominated.select(F.explode("top").alias("t")).filter("t.count > 1")
    return _winners(rows.join(F.broadcast(nominated.select(F.col("t.item").alias("text_sha256"))),
                              "text_sha256", "left_semi"))


def _winners(rows: DataFrame) -> DataFrame:
    return rows.groupBy("text_sha256").agg(
        F.min(_preference()).alias("winner"), F.count(F.lit(1)).alias("group_size"))


def match_copies(docs: DataFrame) -> DataFrame:
    """For each document, the row of its group of equal texts that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, n_points`` with one
    row per input row; exactly one row of each group has ``kept`` true.
    """
    rows = digest_rows(docs)
    frequent = stored(frequent_digests(rows), "frequent-digests")
    marked = rows.join(F.broadcast(frequent), "text_sha256", "left")
    settled = marked.filter(F.col("group_size").isNotNull())
    by_digest = Window.partitionBy("text_sha256")
    rest = (marked.filter(F.col("group_size").isNull())
            .withColumn("winner", F.min(_preference()).over(by_digest))
            .withColumn("group_size", F.count(F.lit(1)).over(by_digest)))
    return settled.unionByName(rest).select(
        "doc_id", F.col("winner.keep_id").alias("keep_id"), "group_size",
        (F.col("row_key") == F.col("winner.keep_row")).alias("kept"), "text_sha256", "n_points")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents left when each group of equal texts keeps one row, all columns kept.

    Ids may be missing or repeated, so a row is recognised by its id, digest
    and length together; rows that agree in all three are copies of one row,
    of which ``dropDuplicates`` keeps one.
    """
    names = {"doc_id": "__keep_id", "text_sha256": "__keep_sha", "n_points": "__keep_points"}
    found = stored(match_copies(docs), "copies")
    dropped = found.filter("not kept").select(*[F.col(c).alias(n) for c, n in names.items()])
    kept = found.filter("kept").select(*[F.col(c).alias(n) for c, n in names.items()])
    keyed = (docs.withColumn("__sha", text_digest())
             .withColumn("__points", F.coalesce(F.char_length("text"), F.lit(0))))

    def same(side):
        return (F.col("doc_id").eqNullSafe(side["__keep_id"]) & (F.col("__sha") == side["__keep_sha"])
                & (F.col("__points") == side["__keep_points"]))

    twins = stored(dropped.join(kept, list(names.values()), "left_semi").distinct(), "twins")
    once = keyed.join(dropped, same(dropped), "left_anti")
    if twins.isEmpty():
        return once.select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = keyed.join(twins, same(twins), "left_semi").dropDuplicates(["doc_id", "__sha", "__points"])
    return once.unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal text that stays for it."""
    return match_copies(read_table(spark, data_dir, "documents")).drop("n_points")
