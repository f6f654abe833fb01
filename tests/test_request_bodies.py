"""Request bodies made up for the test: unusual JSON, and text that only looks like one JSON object."""

import pytest

from lectern.functions.requests import decode_watch_next_request, key_text, parse_body
from lectern.operators.requests import decode_tag_rows


@pytest.mark.parametrize("body, bad", [
    ('{"tag":"a"}', False), (' {"tag":"a"} \n', False), ("", False), (None, False),
    ('{"tag":"a"} {"b":1}', True), ('{"tag":"a"} x }', True), ('{"_id":"1"}}', True),
    ('{"tag":"a"},{"b":1}', True), ('{"tag":"a"}] {}', True), ("[1]", True), ("null", True),
    ('[{"tag":"a"}]', True), ("{'tag':'a'}", True), ('{tag:"a"}', True), ('{"tag":NaN}', True), (" ", True)])
def test_text_after_the_object_is_bad_json(spark, body, bad):
    row = spark.createDataFrame([(body,)], "body string").select(parse_body("body").isNull()).first()
    assert row[0] is bad


@pytest.mark.parametrize("body, key", [
    ('{"_id":' + "1" * 45 + "}", "1" * 45), ('{"_id":-' + "9" * 40 + "}", "-" + "9" * 40),
    ('{"_id":12}', "12"), ('{"_id":"x"}', "x"), ('{"_id":null}', None), ("{}", None),
    ('{"_id":1e3}', "1000"), ('{"_id":1.50}', "1.5"), ('{"_id":2.0}', "2"), ('{"_id":25e-4}', "0.0025"),
    ('{"_id":1e25}', "1" + "0" * 25), ('{"_id":true}', "true"), ('{"_id":[1, "a"]}', '[1,"a"]')])
def test_keys_as_text(spark, body, key):
    df = spark.createDataFrame([(body,)], "body string").select("body", parse_body("body").alias("v"))
    assert df.select(key_text("body", df["v"], "_id")).first()[0] == key


TAG_BODIES = [
    ('{"tag":"a","tag":"b"}', ("ok", "b", 1, 10)), ('{"tag":"a","tag":null}', ("missing_key", None, None, None)),
    ('{"tag":false}', ("missing_key", None, None, None)), ('{"tag":0}', ("missing_key", None, None, None)),
    ('{"tag":0.0}', ("missing_key", None, None, None)), ('{"tag":""}', ("missing_key", None, None, None)),
    ('{"tag":true}', ("ok", "true", 1, 10)), ('{"tag":"0"}', ("ok", "0", 1, 10)),
    ('{"tag":"a","page":"","doc_per_page":false}', ("ok", "a", 1, 10)),
    ('{"tag":"a","page":2.0,"doc_per_page":1e1}', ("ok", "a", 2, 10)),
    ('{"tag":"a","page":"3","doc_per_page":"0"}', ("ok", "a", 3, 10)),
    ('{"tag":"a","page":9,"page":4}', ("ok", "a", 4, 10)),
    ('{"tag":"a","page":true}', ("bad_paging", None, None, None)), ('{"tag":"a","page":"x"}', ("bad_paging", None, None, None)),
    ('{"tag":"a","page":-1}', ("bad_paging", None, None, None)), ('{"tag":"a","page":1.5}', ("bad_paging", None, None, None)),
    ('{"tag":"a","page":" 2"}', ("bad_paging", None, None, None)), ('{"tag":"a","page":[]}', ("bad_paging", None, None, None))]


def test_tag_requests(spark):
    rows = [(i, None, body) for i, (body, _) in enumerate(TAG_BODIES)]
    decoded = decode_tag_rows(spark.createDataFrame(rows, "request_id long, received_at timestamp, body string"))
    got = {r["request_id"]: (r["status"], r["tag"], r["page"], r["doc_per_page"]) for r in decoded.collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(TAG_BODIES)}


@pytest.mark.parametrize("body, decoded, answered", [
    ('{"_id":"1","_id":"2"}', ("ok", "2"), ("ok", "2")), ('{"_id":0}', ("ok", "0"), ("missing_key", None)),
    ('{"_id":false}', ("ok", "false"), ("missing_key", None)), ('{"_id":""}', ("missing_key", None), ("missing_key", None)),
    ('{"id":"1"}', ("missing_key", None), ("missing_key", None)), ("[]", ("bad_json", None), ("bad_json", None))])
def test_answering_takes_zero_and_false_as_missing(spark, body, decoded, answered):
    df = spark.createDataFrame([(body,)], "body string")
    row = df.select(decode_watch_next_request("body").alias("d"), decode_watch_next_request("body", to_answer=True).alias("a")).first()
    assert (tuple(row["d"]), tuple(row["a"])) == (decoded, answered)
