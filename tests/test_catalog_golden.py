"""The catalog build and its searches on a small hand-made fixture with known answers.

All rows are made up for the test. They cover a keyless talk, a talk missing
from every side table, two images, a repeated tag, a NULL tag, a case variant,
conflicting view counts, an unparseable count, dangling edges, a tie on
views, and string order of keys ("10" before "2").
"""

import pytest
from pyspark.sql import functions as F
from lectern.operators import catalog as cat
from lectern.operators import search
from lectern.sources.tables import exports_from_frames


def frame(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


@pytest.fixture(scope="module")
def exports(spark):
    talks = frame(spark, ["id", "slug", "speakers", "title", "url"], [
        ("1", "learn", "Ada", 'Learn, "fast"', "https://example.org/1"),
        ("2", "maps", "Bo", "Maps", "https://example.org/2"),
        ("3", "tides", None, "Tides", None),
        ("10", "stars", "Cy", "Stars", "https://example.org/10"),
        ("5", "bare", "Di", "Bare", "https://example.org/5"),
        (None, "nokey", "Ed", "No key", "https://example.org/x"),
    ])
    details = frame(spark, ["id", "interalId", "description", "duration", "publishedAt"], [
        ("1", "101", "On learning", "600", "2020-01-01T00:00:00Z"),
        ("2", "102", "On maps", "700", "2020-02-01T00:00:00Z"),
        ("3", "103", "On tides", "800", "2020-03-01T00:00:00Z"),
        ("10", "110", "On stars", "900", "2020-04-01T00:00:00Z"),
        ("99", "199", "Orphan", "1", "2020-05-01T00:00:00Z"),
    ])
    images = frame(spark, ["id", "url"], [
        ("1", "https://example.org/1b.jpg"), ("1", "https://example.org/1a.jpg"),
        ("2", "https://example.org/2.jpg"),
    ])
    related = frame(spark, ["internalId", "related_id", "relatedId", "slug", "title", "viewedCount"], [
        ("101", "77", "177", "gone", "Gone", "n/a"),
        ("101", "8", "108", "tie", "Tie", "900"),
        ("101", "2", "102", "maps", "Maps", "900"),
        ("101", "3", "103", "tides", "Tides", "10000"),
        ("102", "1", "101", "learn", "Learn", "50"),
        ("103", "1", "101", "learn", "Learn", "50"),
        ("103", "2", "102", "maps", "Maps", "1000"),
    ])
    tags = frame(spark, ["id", "tag"], [
        ("1", "science"), ("1", "education"), ("1", "education"), ("2", "education"),
        ("3", "Education"), ("3", None), ("10", "education"),
    ])
    return exports_from_frames(talks, details, images, related, tags)


@pytest.fixture(scope="module")
def catalog(exports):
    return cat.build_catalog(exports).cache()


def by_id(df):
    return {r["_id"]: r for r in df.collect()}


def test_one_document_per_keyed_talk(catalog):
    assert sorted(r["_id"] for r in catalog.collect()) == ["1", "10", "2", "3", "5"]


def test_document_fields(catalog):
    docs = by_id(catalog)
    assert docs["1"]["internalId"] == "101"
    assert docs["1"]["image_url"] == "https://example.org/1a.jpg"
    assert docs["1"]["views"] == "50"
    assert docs["1"]["tags"] == ["education", "education", "science"]
    assert docs["2"]["views"] == "1000"          # numeric max, not string max
    assert docs["3"]["views"] == "10000"
    assert docs["3"]["tags"] == ["Education"]    # NULL tag dropped, case kept
    assert docs["10"]["watch_next"] is None and docs["10"]["views"] is None
    assert docs["5"]["internalId"] is None and docs["5"]["tags"] is None
    assert docs["1"]["title"] == 'Learn, "fast"'


def test_ranked_watch_next(catalog):
    ids = [r["watch_next_id"] for r in search.watch_next_by_id(catalog, "1").collect()]
    assert ids == ["3", "2", "8", "77"]          # tie 900 broken by id, junk count last
    assert search.watch_next_by_id(catalog, "10").count() == 0
    assert search.watch_next_by_id(catalog, "404").count() == 0


def test_pages_of_a_tag(catalog):
    def page(n):
        return [r["_id"] for r in search.talks_by_tag(catalog, "education", n, 2).collect()]
    assert page(1) == ["1", "10"]
    assert page(2) == ["2"]
    assert page(3) == []


def test_tag_page_index_flags(catalog):
    rows = search.tag_page_index(catalog, 3).filter(F.col("tag") == "education").collect()
    assert {r["page"] for r in rows} == {1}
    assert all(r["page_full"] and not r["has_more"] for r in rows)


def test_plain_joins_would_fan_out(exports):
    joined = (exports.talks
              .join(exports.details.withColumnRenamed("interalId", "internalId"), "id", "left")
              .join(exports.images, "id", "left")
              .join(exports.related_videos.select(F.col("relatedId").alias("internalId")),
                    "internalId", "left"))
    assert joined.count() == 10


def test_greatest_row_wins_for_repeated_ids(spark):
    talks = frame(spark, ["id", "slug", "speakers", "title", "url"], [
        ("7", "a", "X", "Old title", None), ("7", "a", "X", "New title", None),
        ("7", "a", "X", "New title", None), ("8", None, None, None, None),
    ])
    rows = {r["id"]: r for r in cat.dedupe_talks(talks).collect()}
    assert rows["7"]["title"] == "Old title"     # 'O' > 'N': whole-row maximum
    assert rows["8"]["slug"] is None


def test_missing_required_column_fails(spark):
    bad = frame(spark, ["id", "description"], [("1", "x")])
    good = frame(spark, ["id"], [("1",)])
    with pytest.raises(ValueError, match="interalId"):
        exports_from_frames(good, bad, frame(spark, ["id", "url"], []),
                            frame(spark, ["internalId", "related_id", "relatedId", "slug",
                                          "title", "viewedCount"], []),
                            frame(spark, ["id", "tag"], []))


def test_details_key_spelled_either_way(spark, exports):
    renamed = exports.details.withColumnRenamed("interalId", "internalId")
    again = exports_from_frames(exports.talks, renamed, exports.images,
                                exports.related_videos, exports.tags)
    assert sorted(map(tuple, cat.build_catalog(again).collect())) == \
        sorted(map(tuple, cat.build_catalog(exports).collect()))
