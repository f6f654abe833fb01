"""Column functions: view-count parsing and request-body decoding vectors."""

import pytest
from pyspark.sql import functions as F

from lectern.functions import requests as rq
from lectern.functions.counts import is_clean_integer, leading_integer
from lectern.operators.estimates import hot_requested_tags

COUNT_VECTORS = [
    ("900", 900), (" 42", 42), ("+7", 7), ("-3", -3), ("12abc", 12), ("1,234", 1),
    ("3.9", 3), ("1e3", 1), ("12 views", 12), ("0x1A", 0), ("n/a", None), ("", None),
    (None, None), ("9" * 20, None), ("-9223372036854775808", -9223372036854775808),
    ("\t5", 5), ("+", None), ("- 4", None),
]


def test_leading_integer(spark):
    df = spark.createDataFrame([(v,) for v, _ in COUNT_VECTORS], "v string")
    got = [r[0] for r in df.select(leading_integer("v")).collect()]
    assert got == [e for _, e in COUNT_VECTORS]


def test_clean_integer(spark):
    values = ["12", "+7", "-3", " 42", "12 views", "", None, "9" * 20, "007"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(is_clean_integer("v")).collect()] == [
        True, True, True, False, False, False, False, False, True]


# Request bodies as a client might send them; made up for the test.
TAG_VECTORS = [
    ('{"tag":"education"}', "ok", "education", 1, 10),
    ('{"tag":"education","page":0,"doc_per_page":0}', "ok", "education", 1, 10),
    ('{"tag":"education","page":"2","doc_per_page":2}', "ok", "education", 2, 2),
    ('{"tag":"nope"}', "ok", "nope", 1, 10),
    ('{"tag":"education","page":-1}', "bad_paging", None, None, None),
    ('{"tag":"education","page":1.5}', "bad_paging", None, None, None),
    ('{"tag":"education","doc_per_page":"many"}', "bad_paging", None, None, None),
    ('{"tag":"education","page":"0"}', "ok", "education", 1, 10),
    ('{"tag":"education","page":null}', "ok", "education", 1, 10),
    ('{"tag":""}', "missing_key", None, None, None),
    ('{"tag":null,"page":2}', "missing_key", None, None, None),
    ("{}", "missing_key", None, None, None),
    ("", "missing_key", None, None, None),
    (None, "missing_key", None, None, None),
    ("{bad", "bad_json", None, None, None),
    ("null", "bad_json", None, None, None),
    ("[1, 2]", "bad_json", None, None, None),
    ('{"tag": "x"} trailing', "bad_json", None, None, None),
    ('{ "tag":  " education", "page":  3 }', "ok", " education", 3, 10),
    ('{"tag": "m\\u00fasica"}', "ok", "música", 1, 10),
    ('{"tag":"education","page":2,"doc_per_page":6,"_id":"4"}', "ok", "education", 2, 6),
]


def decode(df):
    parts = df.select("body", rq.parse_body("body").alias("v")).select(
        *rq.tag_request_parts(F.col("body"), F.col("v")))
    return parts.select(*rq.tag_request_fields())


def test_decode_tag_request(spark):
    df = spark.createDataFrame([(b,) for b, *_ in TAG_VECTORS], "body string")
    got = [tuple(r) for r in decode(df).select("status", "tag", "page", "doc_per_page").collect()]
    assert got == [tuple(v[1:]) for v in TAG_VECTORS]
    statuses = [r[0] for r in df.select(rq.tag_request_status(F.col("body"))).collect()]
    assert statuses == [v[1] for v in TAG_VECTORS]


def test_skip_rows(spark):
    df = spark.createDataFrame([('{"tag":"a","page":3,"doc_per_page":6}',)], "body string")
    assert decode(df).select("skip_rows").first()[0] == 12


WATCH_VECTORS = [
    ('{"_id":"1"}', "ok", "1"), ('{"_id":1}', "ok", "1"), ('{"_id":" 1"}', "ok", " 1"),
    ('{"_id":""}', "missing_key", None), ('{"id":"1"}', "missing_key", None),
    ("{}", "missing_key", None), ("", "missing_key", None), (None, "missing_key", None),
    ("{bad", "bad_json", None), ('{"_id":"4000000001"}', "ok", "4000000001"),
]


@pytest.mark.parametrize("body, status, talk_id", WATCH_VECTORS)
def test_decode_watch_next_request(spark, body, status, talk_id):
    df = spark.createDataFrame([(body,)], "body string")
    row = df.select(rq.decode_watch_next_request(F.col("body")).alias("d")).select("d.*").first()
    assert (row["status"], row["talk_id"]) == (status, talk_id)


def test_hot_tags_among_more_tags_than_are_tracked(spark):
    # Every 50th and every 200th request name one tag each; the others name 60,000 tags.
    tag = F.when(F.col("id") % 50 == 0, "hot").when(F.col("id") % 200 == 1, "cool").otherwise(
        F.concat(F.lit("t"), F.col("id") % 60_000))
    requests = spark.range(0, 300_000, 1, 6).select(F.lit(rq.OK).alias("status"), tag.alias("tag"))
    found = {r["tag"]: r["requests_estimate"] for r in hot_requested_tags(requests).collect()}
    assert set(found) == {"hot"} and abs(found["hot"] - 6000) <= 0.001 * 300_000
    lower = {r["tag"]: r["requests_estimate"] for r in hot_requested_tags(requests, 0.005).collect()}
    assert set(lower) == {"hot", "cool"} and abs(lower["cool"] - 1500) <= 0.001 * 300_000
    assert hot_requested_tags(requests.filter("false")).count() == 0
