"""Answering whole request logs against the catalog.

A request log is a table of ``request_id, received_at, body``. Deliveries can
repeat (same ``request_id``, identical row), so every job first keeps one row
per ``request_id``. Answers are DataFrames of one row per (request, returned
item); a request with nothing to return still gets one row.

Tag pages are served by joining each request's wanted positions to the
tag's numbered talks on ``(tag, position)``, so no request is compared with
every talk of its tag and a hot tag is spread over many positions. Keys that
many requests share (the first page of a popular tag, a popular talk) are
found by a combinable count and served from a broadcast copy of their few
answer rows (:func:`lectern.operators.joins.join_splitting_hot_keys`), so no
task receives all requests for one hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import requests as rq
from lectern.operators.joins import join_splitting_hot_keys
from lectern.operators.search import rank_watch_next
from lectern.schema import WATCH_NEXT_FIELDS
from lectern.session import checkpoint_root

# Error texts the request handlers answer with.
TAG_MISSING_TEXT = "Could not fetch the talks. Tag is null."
ID_MISSING_TEXT = "Could not fetch the talks. idx is null."
FETCH_FAILED_TEXT = "Could not fetch the talks."


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id: redelivered copies are identical, so any one stands for all."""
    return log.dropDuplicates(["request_id"])


def _parsed(rows: DataFrame) -> DataFrame:
    """Rows with their body parsed once, as the ``__v`` column."""
    return rows.select("request_id", "received_at", "body", rq.parse_body("body").alias("__v"))


def decode_tag_rows(rows: DataFrame) -> DataFrame:
    """Status, tag and paging of each row (rows already one per request)."""
    parts = _parsed(rows).select(
        "request_id", "received_at", *rq.tag_request_parts(F.col("body"), F.col("__v")))
    return parts.select("request_id", "received_at", *rq.tag_request_fields())


def decode_watch_next_rows(rows: DataFrame, to_answer: bool = False) -> DataFrame:
    """Status and talk key of each row (rows already one per request)."""
    decoded = _parsed(rows).select(
        "request_id", "received_at",
        rq.decode_watch_next_request(F.col("body"), F.col("__v"), to_answer).alias("__d"))
    return decoded.select("request_id", "received_at", "__d.*")


def decode_tag_requests(log: DataFrame) -> DataFrame:
    """Status, tag and paging of every distinct tag-search request."""
    return decode_tag_rows(distinct_requests(log))


def decode_watch_next_requests(log: DataFrame, to_answer: bool = False) -> DataFrame:
    """Status and talk key of every distinct watch-next request (no catalog lookup).

    ``to_answer`` applies the request handler's rule for missing keys
    (see :func:`lectern.functions.requests.decode_watch_next_request`).
    """
    return decode_watch_next_rows(distinct_requests(log), to_answer)


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint a table that several branches of a job read (one row per request or edge).

    The hot-key joins count their input before joining it and read it in two
    branches; without this, each pass would recompute everything upstream.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _null(name: str, kind: str = "string"):
    return F.lit(None).cast(kind).alias(name)


def answer_from_index(decoded: DataFrame, index: DataFrame, sizes: DataFrame) -> DataFrame:
    """Answer decoded tag requests from a rank index (see :func:`lectern.operators.search.tag_rank_table`).

    Each ok request asks for ranks ``skip+1 .. min(skip+size, tag size)``;
    these are joined to the index on ``(tag, rank)``. A request with no talks
    on its page, or that is not ok, keeps one row with NULL position.
    """
    ok = decoded.filter(F.col("status") == rq.OK)
    sized = join_splitting_hot_keys(ok, sizes, "tag", "left").withColumn(
        "tag_talks", F.coalesce(F.col("tag_talks"), F.lit(0)))
    first = F.col("skip_rows") + 1
    last = F.least(F.try_add(F.col("skip_rows"), F.col("doc_per_page")), F.col("tag_talks"))
    sized = sized.withColumn("__first", first).withColumn("__last", last)
    has_rows = F.coalesce(F.col("__first") <= F.col("__last"), F.lit(False))

    wanted = sized.filter(has_rows).select(
        "request_id", "status", "page", "doc_per_page", "tag", "skip_rows",
        F.explode(F.sequence("__first", "__last")).alias("rank"))
    found = join_splitting_hot_keys(wanted, index.select("tag", "rank", "_id"),
                                    ["tag", "rank"]).select(
        "request_id", "status", "page", "doc_per_page",
        (F.col("rank") - F.col("skip_rows")).cast("bigint").alias("position"), "_id")
    empty = sized.filter(~has_rows).select(
        "request_id", "status", "page", "doc_per_page", _null("position", "bigint"), _null("_id"))
    rejected = decoded.filter(F.col("status") != rq.OK).select(
        "request_id", "status", _null("page", "bigint"), _null("doc_per_page", "bigint"),
        _null("position", "bigint"), _null("_id"))
    return found.unionByName(empty).unionByName(rejected)


def ranked_lists(catalog: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """Talks' ranked watch-next lists as ``__key, watch_next, __found``.

    With ``asked`` (a frame of requested ``_id`` values) only those talks are
    ranked, each once however often it is asked for.
    """
    talks = catalog.select("_id", "watch_next")
    if asked is not None:
        talks = talks.join(asked.select("_id").distinct(), "_id", "left_semi")
    return rank_watch_next(talks).select(F.col("_id").alias("__key"), "watch_next",
                                         F.lit(True).alias("__found"))


def resolve_from_lists(decoded: DataFrame, lists: DataFrame) -> DataFrame:
    """Decoded watch-next requests with the final status and the talk's ranked list.

    Only ok requests look their talk up; a talk asked for by a large share of
    requests is served from a broadcast copy of its list.
    """
    ok = decoded.filter(F.col("status") == rq.OK)
    found = join_splitting_hot_keys(
        ok, lists.withColumnRenamed("__key", "talk_id"), "talk_id", "left")
    status = F.when(F.col("__found").isNull(), F.lit(rq.NOT_FOUND)).otherwise(F.col("status"))
    answered = found.select("request_id", "received_at", status.alias("status"), "talk_id",
                            "watch_next")
    rejected = decoded.filter(F.col("status") != rq.OK).select(
        "request_id", "received_at", "status", "talk_id",
        F.lit(None).cast(lists.schema["watch_next"].dataType).alias("watch_next"))
    return answered.unionByName(rejected)


def resolve_watch_next_requests(catalog: DataFrame, decoded: DataFrame) -> DataFrame:
    """Decoded watch-next requests with the final status and the talk's ranked list."""
    asked = decoded.filter(F.col("status") == rq.OK).select(F.col("talk_id").alias("_id"))
    return resolve_from_lists(decoded, ranked_lists(catalog, asked))


def explode_watch_next_answers(resolved: DataFrame) -> DataFrame:
    """One row per (request, ranked element); one row with NULL position when there is none."""
    talk_id = F.when(F.col("status").isin(rq.OK, rq.NOT_FOUND), F.col("talk_id"))
    elements = F.when(F.col("status") == rq.OK, F.col("watch_next"))
    exploded = resolved.select(
        "request_id", "status", talk_id.alias("talk_id"),
        F.posexplode_outer(elements).alias("__pos", "__e"))
    return exploded.select(
        "request_id", "status", "talk_id",
        F.when(F.col("__e").isNotNull(), F.col("__pos") + 1).cast("bigint").alias("position"),
        *[F.col("__e")[f].alias(f) for f in WATCH_NEXT_FIELDS])


def encode_watch_next_responses(resolved: DataFrame) -> DataFrame:
    """The response body of every resolved watch-next request: ``{"watch_next": [...]}``, or an error text."""
    empty = F.array().cast(resolved.schema["watch_next"].dataType)
    body = (F.when(F.col("status") == rq.OK,
                   F.to_json(F.struct(F.coalesce("watch_next", empty).alias("watch_next"))))
            .when(F.col("status") == rq.MISSING_KEY, F.lit(ID_MISSING_TEXT))
            .otherwise(F.lit(FETCH_FAILED_TEXT)))
    return resolved.withColumn("body", body)
