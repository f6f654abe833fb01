"""Answers from stored tables: bodies, shared result pages, and reading only what is asked for."""

import json
import os

from pyspark.sql import functions as F
from lectern.plans import requests as jobs
from support import scale_dir


def talk(key, tags, watch_next=None, title="t"):
    return (key, None, None, title, None, None, None, None, None, None, None, watch_next, tags)


def requests(spark, *bodies):
    rows = [(i, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")


def test_both_logs_are_answered_from_the_stored_collection(spark):
    data = scale_dir("odd")
    rows = jobs.answer_requests_from_store(spark, data).collect()
    asked = {(log, r[0]) for log in (jobs.TAG_LOG, jobs.WATCH_NEXT_LOG)
             for r in spark.read.parquet(f"{data}/{log}.parquet").select("request_id").collect()}
    assert len(rows) == len(asked) and {(r["log"], r["request_id"]) for r in rows} == asked
    stored = {r["_id"]: r for r in spark.read.parquet(f"{data}/stored_talks.parquet").collect()}
    answered = 0
    for r in rows:
        if r["status"] == "ok" and r["log"] == jobs.TAG_LOG:
            for document in json.loads(r["body"]):
                answered += 1
                assert document.get("tags") == stored[document["_id"]]["tags"]
                assert document.get("title") == stored[document["_id"]]["title"]
    assert answered > 100


def test_response_files_hold_few_requests(spark, monkeypatch):
    """Equal bodies compress to almost nothing, so the size of a file does not tell how long decoding it takes."""
    monkeypatch.setattr(jobs, "RESPONSES_PER_FILE", 20)
    responses = jobs.tag_responses(spark, scale_dir("sf0.001"))
    files = responses.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) > 20 and max(r["count"] for r in files) <= 20
