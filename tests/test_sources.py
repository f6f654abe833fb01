"""Reading exports from CSV, and storing, reading and merging document collections."""

import os

import pytest
from pyspark.sql import functions as F

from lectern.operators.catalog import build_catalog
from lectern.plans import catalog as catalog_jobs
from lectern.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from lectern.sources import csv_exports, csv_records, documents
from lectern.sources.tables import read_exports

from support import normalize, scale_dir


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


# Made-up export lines exercising each dialect's quoting rules.
CSV_LINES = "\n".join([
    "k,v,w",
    '1,"say ""hi"", ok",7',
    '2,"back \\"x\\"",8',
    '3,"",',
    '5,short',
    '6,a,b,extra',
]) + "\n"


def test_quoted_dialect(spark, scratch_dir):
    path = os.path.join(scratch_dir, "q.csv")
    write_text(path, CSV_LINES)
    rows = spark.read.options(**csv_exports.QUOTED_DIALECT).csv(path).collect()
    got = {r["k"]: (r["v"], r["w"]) for r in rows}
    assert got["1"] == ('say "hi", ok', "7")
    assert got["3"] == (None, None)
    assert got["5"] == ("short", None)
    assert got["6"] == ("a", "b")


def test_default_dialect(spark, scratch_dir):
    path = os.path.join(scratch_dir, "d.csv")
    write_text(path, CSV_LINES)
    rows = spark.read.options(**csv_exports.DEFAULT_DIALECT).csv(path).collect()
    got = {r["k"]: (r["v"], r["w"]) for r in rows}
    assert got["2"] == ('back "x"', "8")


def test_quoted_dialect_keeps_line_breaks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "talks.csv")
    write_text(path, 'url,title,id\nhttps://x,"two\nlines",4\n,"  spaced  ",5\n')
    df = csv_exports.read_csv_export(spark, path, "talks")
    assert df.columns == ["id", "title", "url"]
    got = {r["id"]: (r["title"], r["url"]) for r in df.collect()}
    assert got == {"4": ("two\nlines", "https://x"), "5": ("  spaced  ", None)}


@pytest.mark.parametrize("dialect, quote", [(csv_exports.QUOTED_DIALECT, '""'),
                                            ({**csv_exports.DEFAULT_DIALECT, "multiLine": "true"}, '\\"')])
def test_one_csv_file_with_line_breaks_is_read_in_parts(spark, scratch_dir, monkeypatch, dialect, quote):
    # Made-up titles: line breaks, quotes and separators fall on all sides of the cuts.
    titles = ["\n" * (i % 4) + 'a "b", c\n' * (i % 3) + f"{i}" for i in range(200)]
    path = os.path.join(scratch_dir, "talks.csv")
    write_text(path, "id,title\n" + "".join(
        f'{i},"{title.replace(chr(34), quote)}"\n' for i, title in enumerate(titles)))
    monkeypatch.setattr(csv_records, "PIECE_BITS", 2)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "501")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        assert csv_records.marked_lines(spark, path, dialect, "\n").select("block").distinct().count() > 5
        rows = csv_records.read_csv_records(spark, path, dialect).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((int(r["id"]), r["title"]) for r in rows) == list(enumerate(titles))


def test_csv_missing_required_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "details.csv")
    write_text(path, "id,description\n1,x\n")
    with pytest.raises(ValueError, match="interalId"):
        csv_exports.read_csv_export(spark, path, "details")


def test_json_and_parquet_round_trip(spark, scratch_dir):
    catalog = build_catalog(read_exports(spark, scale_dir("odd")))
    json_path, parquet_path = os.path.join(scratch_dir, "j"), os.path.join(scratch_dir, "p")
    documents.write_json_documents(catalog, json_path)
    documents.write_catalog(catalog, parquet_path)
    original = sorted(map(normalize, catalog.collect()))
    assert sorted(map(normalize, documents.read_catalog(spark, json_path, "json").collect())) == original
    assert sorted(map(normalize, documents.read_catalog(spark, parquet_path).collect())) == original


def test_build_rerun_gives_same_collection(spark, scratch_dir):
    target = os.path.join(scratch_dir, "catalog")
    first = sorted(map(normalize, catalog_jobs.build_catalog(spark, scale_dir("odd"), target).collect()))
    second = sorted(map(normalize, catalog_jobs.build_catalog(spark, scale_dir("odd"), target).collect()))
    assert first == second


def test_upsert_replaces_wholly_and_is_idempotent(spark, scratch_dir):
    schema = CATALOG_SCHEMA
    base = [dict.fromkeys(CATALOG_COLUMNS) for _ in range(3)]
    for i, doc in enumerate(base):
        doc.update(_id=str(i + 1), title=f"t{i + 1}", views="5", tags=["a", "b"])
    stored = spark.createDataFrame([tuple(d[c] for c in CATALOG_COLUMNS) for d in base], schema)
    fresh = spark.createDataFrame([
        ("2", None, None, "changed", None, None, None, None, None, None, None, None, None),
        ("6", None, None, "new", None, None, None, None, None, None, None, None, ["z"]),
    ], schema)
    once_path = os.path.join(scratch_dir, "once")
    documents.write_catalog(documents.upsert_documents(stored, fresh), once_path)
    once = documents.read_catalog(spark, once_path)
    twice = documents.upsert_documents(once, fresh)
    rows = {r["_id"]: r for r in twice.collect()}
    assert sorted(rows) == ["1", "2", "3", "6"]
    assert rows["2"]["title"] == "changed" and rows["2"]["views"] is None and rows["2"]["tags"] is None
    assert rows["1"]["tags"] == ["a", "b"]
    assert sorted(map(normalize, once.collect())) == sorted(map(normalize, twice.collect()))


def test_lookup_is_pushed_into_the_stored_scan(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stored")
    documents.write_catalog(build_catalog(read_exports(spark, scale_dir("sf0.001"))), path)
    plan = documents.read_catalog(spark, path).filter(F.col("_id") == "1")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(_id), EqualTo(_id,1)]" in plan


def test_write_once_keeps_a_committed_copy(spark, scratch_dir):
    from lectern.sources.publish import write_once

    path = os.path.join(scratch_dir, "out")
    first = spark.createDataFrame([("a",), ("b",)], "v string")
    assert write_once(first, path) is True
    assert write_once(spark.createDataFrame([("zzz",)], "v string"), path) is False
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_extra_csv_columns_pass_through(spark, scratch_dir):
    path = os.path.join(scratch_dir, "talks_extra.csv")
    write_text(path, "event,id,title\nCityConf,7,Seven\n")
    df = csv_exports.read_csv_export(spark, path, "talks")
    assert df.columns == ["id", "title", "event"]
    assert tuple(df.first()) == ("7", "Seven", "CityConf")


def test_stored_collection_files_hold_disjoint_key_ranges(spark, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    path = os.path.join(scratch_dir, "ranged")
    version = documents.write_catalog(build_catalog(read_exports(spark, scale_dir("sf0.001"))), path, files=4)
    ranges = []
    for f in sorted(glob.glob(os.path.join(version, "*.parquet"))):
        keys = pq.read_table(f, columns=["_id"]).column("_id").to_pylist()
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_details_csv_with_the_key_spelled_internalid(spark, scratch_dir):
    path = os.path.join(scratch_dir, "details.csv")
    write_text(path, "internalId,id,description,duration,publishedAt\n101,1,d,60,\n")
    df = csv_exports.read_csv_export(spark, path, "details")
    assert df.columns[:2] == ["id", "interalId"] and df.first()["interalId"] == "101"
