"""Operator properties: numbering under a hot group, paging, ranking, plan shape."""

import random
from pyspark.sql import functions as F

from lectern.operators import search
from lectern.plans.catalog import catalog_from_exports
from lectern.plans import requests as request_jobs

from support import scale_dir


def test_numbering_spreads_the_hot_group_over_tasks(spark):
    df = spark.createDataFrame([("hot", f"{i:05d}") for i in range(4000)], "g string, k string")
    ranged = df.repartitionByRange(8, "g", "k")
    sizes = [r[1] for r in ranged.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 2 * 4000 / 8


def test_pages_partition_the_matches(spark):
    catalog = catalog_from_exports(spark, scale_dir("sf0.001"))
    matches = [r["_id"] for r in search.filter_by_tag(catalog, "education").orderBy("_id").collect()]
    pages, page = [], 1
    while True:
        got = [r["_id"] for r in search.talks_by_tag(catalog, "education", page, 7).collect()]
        if not got:
            break
        pages.extend(got)
        page += 1
    assert pages == matches


def test_ranking_is_a_permutation(spark):
    catalog = catalog_from_exports(spark, scale_dir("odd"))
    before = {r["_id"]: sorted(map(str, r["watch_next"] or [])) for r in catalog.collect()}
    after = {r["_id"]: sorted(map(str, r["watch_next"] or []))
             for r in search.rank_watch_next(catalog).collect()}
    assert before == after


def test_table_answers_agree_with_single_requests(spark):
    data = scale_dir("sf0.001")
    catalog = catalog_from_exports(spark, data)
    answered = request_jobs.answer_tag_requests(spark, data)
    decoded = request_jobs.decode_tag_requests(spark, data).filter("status = 'ok'")
    for r in decoded.limit(5).collect():
        single = [x["_id"] for x in search.talks_by_tag(
            catalog, r["tag"], r["page"], r["doc_per_page"]).collect()]
        table = [x["_id"] for x in answered.filter(F.col("request_id") == r["request_id"])
                 .orderBy("position").collect() if x["_id"] is not None]
        assert table == single


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_plan_stays_in_the_jvm(spark):
    plan = plan_text(catalog_from_exports(spark, scale_dir("sf0.001")))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_catalog_scans_read_only_needed_sides(spark):
    plan = plan_text(catalog_from_exports(spark, scale_dir("sf0.001"), ("_id", "tags")))
    assert "related_videos" not in plan and "details.parquet" not in plan
    assert "ReadSchema: struct<id:string,tag:string>" in plan


def test_hot_key_join_matches_plain_join(spark):
    from lectern.operators.joins import join_splitting_hot_keys

    big_rows = [("hot", i) for i in range(3000)] + [(f"k{i % 500}", i) for i in range(6000)]
    big = spark.createDataFrame(big_rows, "key string, n int")
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 500, 2)],
                                  "key string, value string")
    for how in ("inner", "left"):
        got = join_splitting_hot_keys(big, small, "key", how)
        expected = big.join(small, "key", how)
        assert sorted(map(tuple, got.select("key", "n", "value").collect())) == \
            sorted(map(tuple, expected.select("key", "n", "value").collect()))


def test_pages_from_a_stored_rank_table_match_direct_search(spark, scratch_dir):
    import os

    catalog = catalog_from_exports(spark, scale_dir("sf0.001"))
    path = os.path.join(scratch_dir, "ranks")
    search.tag_rank_table(catalog).sortWithinPartitions("tag", "rank").write.parquet(path)
    ranks = spark.read.parquet(path)
    for tag, page, size in (("education", 1, 6), ("education", 4, 7), ("education", 99, 10)):
        direct = [tuple(r) for r in search.talks_by_tag(catalog, tag, page, size)
                  .select("position", "_id").collect()]
        served = [tuple(r) for r in search.page_from_rank_table(ranks, catalog, tag, page, size)
                  .select("position", "_id").orderBy("position").collect()]
        assert served == direct


def test_tag_is_a_literal_and_bad_paging_raises(spark):
    import pytest

    catalog = catalog_from_exports(spark, scale_dir("sf0.001"), ("_id", "tags"))
    # Made-up query-operator lookalikes: they must match nothing, not everything.
    for tag in ('{"$ne": null}', "*", "education%"):
        assert search.filter_by_tag(catalog, tag).count() == 0
    with pytest.raises(ValueError):
        search.talks_by_tag(catalog, "education", -1, 6)
    with pytest.raises(TypeError):
        search.filter_by_tag(catalog, {"$ne": None})


def test_quarantine_writes_clean_and_flagged_tables(spark, scratch_dir):
    import os

    from lectern.operators import quality
    from lectern.sources.tables import read_table

    data = scale_dir("odd")
    classified = quality.classify_related_edges(read_table(spark, data, "related_videos"),
                                                read_table(spark, data, "details"))
    clean_path, flagged_path = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "q")
    quality.write_related_edges(classified, clean_path, flagged_path)
    clean, flagged = spark.read.parquet(clean_path), spark.read.parquet(flagged_path)
    assert clean.count() + flagged.count() == read_table(spark, data, "related_videos").count()
    assert "reason" not in clean.columns
    assert flagged.filter(F.col("reason").isNull()).count() == 0


def test_small_side_join_matches_plain_join(spark):
    from lectern.operators.joins import join_small_side

    big = spark.createDataFrame([(i % 7, i) for i in range(100)], "k int, n int")
    small = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "k int, v string")
    for limit in (1, 1000):
        got = join_small_side(big, small, "k", "left", max_rows=limit)
        assert sorted(map(tuple, got.select("k", "n", "v").collect())) == \
            sorted(map(tuple, big.join(small, "k", "left").select("k", "n", "v").collect()))
