"""Streams over logs that arrive in several files, with redeliveries, late rows and a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lectern.operators import requests as answers
from lectern.operators.catalog import build_catalog
from lectern.operators.search import tag_rank_table
from lectern.sources.tables import exports_from_frames
from lectern.streaming import requests as request_streams
from lectern.streaming import views as view_streams
from lectern.streaming.sinks import read_batches, read_latest_snapshot

from support import normalize


def frame(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


@pytest.fixture(scope="module")
def catalog(spark):
    talks = frame(spark, ["id", "slug", "speakers", "title", "url"],
                  [(str(i), f"s{i}", "Sp", f"T{i}", None) for i in range(1, 13)])
    details = frame(spark, ["id", "interalId", "description", "duration", "publishedAt"],
                    [(str(i), str(100 + i), "d", "60", None) for i in range(1, 13)])
    images = frame(spark, ["id", "url"], [])
    related = frame(spark, ["internalId", "related_id", "relatedId", "slug", "title", "viewedCount"],
                    [("101", "2", "102", "s2", "T2", "5"), ("101", "3", "103", "s3", "T3", "50"),
                     ("102", "1", "101", "s1", "T1", "7")])
    tags = frame(spark, ["id", "tag"], [(str(i), "education") for i in range(1, 13)]
                 + [("1", "science"), ("2", "science")])
    return build_catalog(exports_from_frames(talks, details, images, related, tags)).cache()


T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

# A made-up request log split into three arrival files. Request 3 is delivered
# again in the last file; request 6 arrives late (its time is earlier than
# rows before it).
TAG_FILES = [
    [(1, T0, '{"tag": "education", "page": 1, "doc_per_page": 5}'),
     (2, T0 + dt.timedelta(minutes=3), '{"tag": "science"}'),
     (3, T0 + dt.timedelta(minutes=12), '{"tag": "education", "page": 3, "doc_per_page": 5}')],
    [(4, T0 + dt.timedelta(minutes=25), "{bad"),
     (5, T0 + dt.timedelta(minutes=31), '{"tag": "nothing"}')],
    [(6, T0 + dt.timedelta(minutes=1), '{"tag": "education", "page": 2, "doc_per_page": 5}'),
     (3, T0 + dt.timedelta(minutes=12), '{"tag": "education", "page": 3, "doc_per_page": 5}')],
]


def land(spark, folder, batches):
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, request_streams.LOG_SCHEMA)
        df.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def all_rows(batches):
    return [r for rows in batches for r in rows]


def test_tag_answers_exactly_once_across_restart(spark, scratch_dir, catalog):
    src = os.path.join(scratch_dir, "log")
    out, ckpt = os.path.join(scratch_dir, "answers"), os.path.join(scratch_dir, "ckpt")
    land(spark, os.path.join(src, "a"), TAG_FILES[:2])
    request_streams.start_tag_answers(spark, os.path.join(src, "*", "*"), catalog, out, ckpt,
                                      files_per_batch=1).awaitTermination()
    land(spark, os.path.join(src, "b"), TAG_FILES[2:])
    request_streams.start_tag_answers(spark, os.path.join(src, "*", "*"), catalog, out, ckpt,
                                      files_per_batch=1).awaitTermination()
    streamed = read_batches(spark, out, request_streams.TAG_ANSWER_SCHEMA)
    log = spark.createDataFrame(all_rows(TAG_FILES), request_streams.LOG_SCHEMA)
    ranks = tag_rank_table(catalog).cache()
    sizes = ranks.groupBy("tag").agg(F.max("tag_talks").alias("tag_talks"))
    batch = answers.answer_from_index(answers.settle(answers.decode_tag_requests(log)), ranks, sizes)
    assert sorted(map(normalize, streamed.collect())) == sorted(map(normalize, batch.collect()))
    assert streamed.filter(F.col("request_id") == 3).count() == 2   # talks 11 and 12, once


def test_request_counts_count_late_rows_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "tags")
    land(spark, src, TAG_FILES)
    watch = os.path.join(scratch_dir, "watch")
    land(spark, watch, [[(100, T0, '{"_id": "1"}'), (101, T0, '{}')],
                        [(100, T0, '{"_id": "1"}')]])
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    request_streams.start_request_counts(spark, os.path.join(src, "*"), os.path.join(watch, "*"),
                                         out, ckpt, files_per_batch=1).awaitTermination()
    got = {(r["log"], r["window_start"], r["status"]): r["requests"]
           for r in read_latest_snapshot(spark, out).collect()}
    assert got[("tag_requests", T0, "ok")] == 3          # requests 1, 2 and the late 6
    assert got[("tag_requests", T0 + dt.timedelta(minutes=10), "ok")] == 1  # request 3 once
    assert got[("tag_requests", T0 + dt.timedelta(minutes=20), "bad_json")] == 1
    assert got[("watch_next_requests", T0, "ok")] == 1
    assert got[("watch_next_requests", T0, "missing_key")] == 1


def test_view_counts_ignore_arrival_order(spark, scratch_dir):
    cols = ["internalId", "related_id", "relatedId", "slug", "title", "viewedCount"]
    # Made-up edges: target 9 gets "n/a", "900" and "1000" in three files.
    files = [[("1", "9", "9", "s", "t", "900")], [("2", "9", "9", "s", "t", "n/a")],
             [("3", "9", "9", "s", "t", "1000"), ("3", "8", "8", "s", "t", None)]]
    src = os.path.join(scratch_dir, "edges")
    for i, rows in enumerate(reversed(files)):
        frame(spark, cols, rows).coalesce(1).write.parquet(os.path.join(src, f"p{i}"))
    out, ckpt = os.path.join(scratch_dir, "views"), os.path.join(scratch_dir, "ckpt")
    view_streams.start_view_counts(spark, os.path.join(src, "*"), out, ckpt,
                                   files_per_batch=1).awaitTermination()
    got = {r["relatedId"]: (r["views"], r["view_count"])
           for r in read_latest_snapshot(spark, out).collect()}
    assert got == {"9": ("1000", 1000), "8": (None, None)}


def test_catalog_refresh_follows_landed_exports(spark, scratch_dir):
    from lectern.schema import CATALOG_SCHEMA
    from lectern.streaming import refresh

    # Made-up exports: two talks, then a new tag file and a new edge file land.
    cols = {"talks": ["id", "slug", "speakers", "title", "url"],
            "details": ["id", "interalId", "description", "duration", "publishedAt"],
            "images": ["id", "url"],
            "related_videos": ["internalId", "related_id", "relatedId", "slug", "title",
                               "viewedCount"],
            "tags": ["id", "tag"]}
    first = {"talks": [("1", "a", "S", "A", None), ("2", "b", "S", "B", None)],
             "details": [("1", "101", "d", "1", None), ("2", "102", "d", "1", None)],
             "images": [], "related_videos": [], "tags": [("1", "x")]}
    later = {"tags": [("2", "y")], "related_videos": [("101", "2", "102", "b", "B", "77")]}

    def land(table, rows, name):
        frame(spark, cols[table], rows).coalesce(1).write.parquet(
            os.path.join(scratch_dir, "exports", table, name))

    for table, rows in first.items():
        land(table, rows, "f0")
    sources = {t: os.path.join(scratch_dir, "exports", t, "*") for t in cols}
    exports = dict(sources)
    stored = spark.createDataFrame([], CATALOG_SCHEMA)
    updates, ckpt = os.path.join(scratch_dir, "updates"), os.path.join(scratch_dir, "ckpt")
    refresh.start_catalog_refresh(spark, sources, exports, updates, ckpt).awaitTermination()
    for table, rows in later.items():
        land(table, rows, "f1")
    refresh.start_catalog_refresh(spark, sources, exports, updates, ckpt).awaitTermination()
    docs = {r["_id"]: r for r in refresh.refreshed_collection(spark, stored, updates).collect()}
    assert docs["2"]["tags"] == ["y"] and docs["2"]["views"] == "77"
    assert [e["watch_next_id"] for e in docs["1"]["watch_next"]] == ["2"]
    assert docs["1"]["tags"] == ["x"]
    compacted = refresh.compact_collection(spark, stored, updates, os.path.join(scratch_dir, "base"))
    assert sorted(map(normalize, compacted.collect())) == sorted(map(normalize, docs.values()))


def test_outputs_read_empty_before_the_first_batch(spark, scratch_dir):
    from pyspark.sql import types as T

    missing = os.path.join(scratch_dir, "nothing-yet")
    assert read_batches(spark, missing, request_streams.TAG_ANSWER_SCHEMA).count() == 0
    schema = T.StructType([T.StructField("relatedId", T.StringType())])
    assert read_latest_snapshot(spark, missing, schema).count() == 0
