"""Stored outputs across stopped writes, reruns and changed input."""

import os
import shutil

import pytest

from lectern.plans.catalog import build_catalog
from lectern.plans.quality import quarantine_related_edges
from lectern.sources import documents
from lectern.sources.publish import publish_version, write_once
from lectern.streaming.refresh import documents_for
from support import scale_dir


def test_a_stopped_write_shows_nothing_and_its_restart_gives_each_row_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "collection")
    rows = spark.range(10)
    # What a write leaves that stops before its last step: files in an attempt folder without a marker.
    stopped = os.path.join(path, "_versions", "_attempt-stopped-v1")
    shutil.copytree(publish_version(rows, os.path.join(scratch_dir, "other")), stopped,
                    ignore=shutil.ignore_patterns("_SUCCESS"))
    assert spark.read.parquet(publish_version(rows, path)).count() == 10


def test_a_rebuild_from_changed_exports_gives_the_new_catalog(spark, scratch_dir):
    path = os.path.join(scratch_dir, "catalog")
    first = build_catalog(spark, scale_dir("odd"), path)
    before = first.count()
    after = build_catalog(spark, scale_dir("sf0.001"), path)
    talks = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "talks.parquet"))
    assert after.count() == talks.filter("id IS NOT NULL").select("id").distinct().count() != before
    assert first.count() == before  # a reader of the older version is not disturbed
    assert documents.read_catalog(spark, path).count() == after.count()


def test_a_replayed_batch_adds_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "answers", "batch_id=0")
    assert write_once(spark.range(5), path) and not write_once(spark.range(5), path)
    assert spark.read.parquet(os.path.dirname(path)).count() == 5


def test_quarantine_job_stores_clean_and_quarantined_edges(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edges")
    result = quarantine_related_edges(spark, scale_dir("odd"), path)
    clean, flagged = (spark.read.parquet(os.path.join(path, part)) for part in ("clean", "quarantined"))
    edges = spark.read.parquet(os.path.join(scale_dir("odd"), "related_videos.parquet"))
    assert clean.count() + flagged.count() == result.count() == edges.count()
    assert "reason" not in clean.columns and flagged.filter("reason IS NULL").count() == 0
    with pytest.raises(FileExistsError):
        quarantine_related_edges(spark, scale_dir("odd"), path)


def test_refresh_reads_the_columns_that_exports_really_have(spark, scratch_dir):
    names = ("talks", "details", "images", "related_videos", "tags")
    paths = {n: os.path.join(scale_dir("sf0.001"), f"{n}.parquet") for n in names}
    ids = spark.read.parquet(paths["talks"]).select("id").distinct()
    expected = documents_for(spark, paths, ids)
    details = spark.read.parquet(paths["details"])
    respelled, lacking = (os.path.join(scratch_dir, n) for n in ("respelled", "lacking"))
    details.withColumnRenamed("interalId", "internalId").write.parquet(respelled)
    details.drop("interalId").write.parquet(lacking)
    same = documents_for(spark, {**paths, "details": respelled}, ids)
    assert same.exceptAll(expected).count() == 0 and same.filter("views IS NOT NULL").count() > 0
    with pytest.raises(ValueError, match="missing required column"):
        documents_for(spark, {**paths, "details": lacking}, ids)
