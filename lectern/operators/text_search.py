"""Finding talks by the words of their titles and descriptions.

A word is a longest run of Unicode letters, combining marks and decimal digits, compared in
lower case and Unicode NFC, so that case and the way accents are encoded make no difference.
No word is left out or stemmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.counts import leading_integer
from lectern.functions.text import folded_text
from lectern.operators.joins import join_splitting_hot_keys
from lectern.operators.requests import settle

WORD = r"[\p{L}\p{M}\p{Nd}]+"
DEFAULT_MATCHES = 10


def words_of(text: str) -> Column:
    """The words of a text column in order, repeats kept; NULL for a NULL text."""
    # Only texts beyond ASCII visit Python; the others are the same in every normal form.
    beyond_ascii = F.col(text).rlike(r"[^\x00-\x7F]")
    folded = F.coalesce(folded_text(F.when(beyond_ascii, F.col(text))), F.lower(text))
    return F.regexp_extract_all(folded, F.lit(WORD), F.lit(0))


def talk_words(catalog: DataFrame) -> DataFrame:
    """``word, _id, title_hits, description_hits``: each talk's words and how often they occur.

    Words are counted inside their talk's row: sorted, the places of one word lie side by side.
    """
    def tagged(text, field):
        words = F.coalesce(words_of(text), F.array().cast("array<string>"))
        return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(field).alias("field")))

    def hits(field):
        return F.size(F.filter("places", lambda p: p["field"] == field)).cast("bigint")

    words, starts = F.col("words"), F.col("starts")
    new_word = lambda i: ~F.get(words, i - 1)["word"].eqNullSafe(F.get(words, i - 2)["word"])
    places = lambda start, i: F.slice(words, start, F.coalesce(F.get(starts, i + 1), F.size(words) + 1) - start)
    return (catalog.select("_id", F.sort_array(F.concat(tagged("title", "title"), tagged("description", "text"))).alias("words"))
            .filter(F.size("words") > 0)
            .select("_id", "words", F.filter(F.sequence(F.lit(1), F.size("words")), new_word).alias("starts"))
            .select("_id", F.explode(F.transform(starts, places)).alias("places"))
            .select(F.col("places")[0]["word"].alias("word"), "_id",
                    hits("title").alias("title_hits"), hits("text").alias("description_hits")))


def search_index(catalog: DataFrame) -> DataFrame:
    """:func:`talk_words` with ``talks``, the number of talks that have the word."""
    words = settle(talk_words(catalog))
    talks = words.groupBy("word").agg(F.count(F.lit(1)).alias("talks"))
    return join_splitting_hot_keys(words, talks, "word")


def search_by_words(catalog: DataFrame, tags: DataFrame, k: int = DEFAULT_MATCHES) -> DataFrame:
    """The ``k`` talks whose text matches each of the distinct ``tag`` texts best.

    Matches rank by how many of the tag's words they hold, by how many of these are in the
    title, by views, and by ``_id``. Tags of the same words are searched once.
    """
    asked = (tags.select("tag", F.array_sort(F.array_distinct(words_of("tag"))).alias("wanted"))
             .filter(F.size("wanted") > 0))
    asked = settle(asked)
    wanted = asked.select("wanted").distinct().select("wanted", F.explode("wanted").alias("word"))
    matches = (talk_words(catalog).join(wanted, "word").groupBy("wanted", "_id")
               .agg(F.count(F.lit(1)).alias("words"), F.count(F.when(F.col("title_hits") > 0, 1)).alias("title_words")))
    views = catalog.select("_id", leading_integer("views").alias("views"))
    order = Window.partitionBy("wanted").orderBy(
        F.desc("words"), F.desc("title_words"), F.desc_nulls_last("views"), "_id")
    best = matches.join(views, "_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return asked.join(best, "wanted").select("tag", F.col("rank").cast("bigint").alias("rank"), "_id", "words", "title_words")
