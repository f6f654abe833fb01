"""Versions that readers switch to at once, other sinks, CSV builds and the request archive."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from lectern.plans import catalog, collection, requests
from lectern.sources import documents
from lectern.sources.publish import publish_numbered, publish_version, restore_version, versions
from support import assert_same_rows, scale_dir, spark_rows


def current(spark, path):
    return sorted(r[0] for r in spark.read.parquet(versions(spark, path)[max(versions(spark, path))]).collect())


def test_an_interrupted_publication_is_invisible(spark, scratch_dir):
    path = os.path.join(scratch_dir, "numbers")
    assert versions(spark, path) == {}
    first = publish_version(spark.range(3), path)
    # What a stop leaves behind: part of the rows without a commit, or a commit that was not finished.
    half = os.path.join(path, "_versions", "rows-half")
    shutil.copytree(first, half)
    assert current(spark, path) == [0, 1, 2] and list(versions(spark, path)) == [1]
    with open(os.path.join(path, "_versions", "commits", "2"), "w") as commit:
        commit.write("rows-ha")
    assert current(spark, path) == [0, 1, 2] and list(versions(spark, path)) == [1]
    publish_version(spark.range(5), path)
    assert current(spark, path) == [0, 1, 2, 3, 4] and sorted(versions(spark, path)) == [1, 3]
    restore_version(spark, path, 1)
    assert current(spark, path) == [0, 1, 2]


def test_a_numbered_output_is_written_once_even_after_a_cut_off_commit(spark, scratch_dir):
    path = os.path.join(scratch_dir, "batches")
    assert publish_numbered(spark.range(2), path, 0) and not publish_numbered(spark.range(9), path, 0)
    with open(os.path.join(path, "_versions", "commits", "1"), "w"):
        pass
    assert publish_numbered(spark.range(4), path, 1) and current(spark, path) == [0, 1, 2, 3]


def test_both_catalog_versions_stay_whole(spark):
    data = scale_dir("odd")
    rows = collection.publish_catalog_versions(spark, data).cache()
    for number, expected in ((1, collection.stored_collection(spark, data)), (2, collection.upsert_catalog(spark, data))):
        version = rows.filter(F.col("version") == number)
        assert version.filter(F.col("is_current") != (number == 2)).count() == 0
        assert_same_rows(spark_rows(version.drop("version", "is_current")), spark_rows(expected), str(number))


def test_the_caller_chooses_format_and_options(spark, scratch_dir):
    data, folder = scale_dir("odd"), os.path.join(scratch_dir, "orc")
    stored = catalog.store_catalog_with_options(spark, data, "orc", folder, {"compression": "zlib"})
    assert_same_rows(spark_rows(stored), spark_rows(catalog.catalog_from_exports(spark, data)), "orc")
    assert all(f.endswith(".zlib.orc") for f in os.listdir(folder) if f.startswith("part"))
    # Every option must arrive, so each one shows in the file.
    table = spark.createDataFrame([("a", None), ("b", "x;y")], "k string, v string").coalesce(1)
    text = os.path.join(scratch_dir, "text")
    documents.save_documents(table, "csv", text, {"sep": ";", "header": "true", "nullValue": "-", "quote": "'"})
    part = next(f for f in os.listdir(text) if f.startswith("part"))
    with open(os.path.join(text, part)) as lines:
        assert lines.read().splitlines() == ["k;v", "a;-", "b;'x;y'"]


def test_catalog_from_csv_binds_by_header_and_needs_only_an_id(spark, scratch_dir):
    files = {"talks": 'room,id,headline\nA,1,"two\nlines, ""quoted"""\nB,1,\n,,no key\n',
             "details": "duration,id,interalId,description,publishedAt\n60,1,101,d,\n",
             "images": "url,id\n http://x/1 ,1\n", "tags": 'tag,id\n"a \\"b\\"\n c",1\n',
             "related_videos": "viewedCount,title,slug,relatedId,related_id,internalId\n7,t,s,101,1,101\n"}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as file:
            file.write(text)
    rows = catalog.build_catalog_from_csv(spark, scratch_dir)
    assert rows.columns[:4] == ["_id", "room", "headline", "internalId"]
    assert [tuple(r) for r in rows.collect()] == [
        ("1", "B", None, "101", "d", "60", None, " http://x/1 ", "7", [("1", "s", "t", "7")], ['a "b"\n c'])]
    with open(os.path.join(scratch_dir, "tags.csv"), "w") as file:
        file.write("label,id\na,1\n")
    with pytest.raises(ValueError, match="missing required column"):
        catalog.build_catalog_from_csv(spark, scratch_dir)


def test_archive_takes_late_requests_and_repeats_nothing(spark, scratch_dir):
    from lectern.operators.archive import archive_requests, read_archive

    data, path = scale_dir("odd"), os.path.join(scratch_dir, "archive")
    log = spark.read.parquet(os.path.join(data, "tag_requests.parquet"))
    # Part of the log first, so that the rest holds late requests for days already archived.
    archive_requests(log.filter("request_id % 3 = 0"), requests.TAG_LOG, path)
    early = {r["day"] for r in read_archive(spark, path).select("day").distinct().collect()}
    rows = requests.archive_request_logs(spark, data, path)
    again = requests.archive_request_logs(spark, data, path)
    assert_same_rows(spark_rows(again), spark_rows(rows), "again")
    kept = {r["request_id"]: r for r in again.filter("log = 'tag_requests'").collect()}
    sent = {r["request_id"]: r for r in log.collect()}
    assert again.filter("log = 'tag_requests'").count() == len(kept) and kept.keys() == sent.keys()
    for i, r in kept.items():
        assert (r["body"], r["received_at"], r["day"]) == (sent[i]["body"], sent[i]["received_at"], sent[i]["received_at"].date())
    assert any(kept[i]["day"] in early for i in kept if i % 3)
