"""Watch-next answers when Spark changes its joins while a job runs."""

import datetime as dt

import pytest

from lectern.plans import requests as request_jobs
from lectern.schema import EXPORT_COLUMNS

TALKS = 2000


@pytest.fixture
def late_broadcasts(spark):
    """Joins are planned as shuffles, and only the smallest become broadcasts at run time, as with large exports."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "4KB"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def exports(spark, scratch_dir):
    """Talk i links to talks i + 1 and i + 2; every second talk is asked for once, talk 0 three times."""
    ids = range(TALKS)
    rows = {
        "talks": [(str(i), f"s{i}", "A", f"T{i}", "u") for i in ids],
        "details": [(str(i), f"k{i}", "d", "60", "2020") for i in ids],
        "images": [(str(i), "u") for i in ids],
        "related_videos": [(f"k{i}", str(j % TALKS), f"k{j % TALKS}", f"s{j % TALKS}", f"T{j % TALKS}", str(j % TALKS))
                           for i in ids for j in (i + 1, i + 2)],
        "tags": [(str(i), "art") for i in ids],
    }
    for table, values in rows.items():
        schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS[table])
        spark.createDataFrame(values, schema).write.parquet(f"{scratch_dir}/{table}.parquet")
    asked = [0, 0, *range(0, TALKS, 2), TALKS]
    log = [(n, dt.datetime(2026, 3, 1), f'{{"_id": "{i}"}}') for n, i in enumerate(asked)]
    spark.createDataFrame(log, "request_id long, received_at timestamp, body string").write.parquet(
        f"{scratch_dir}/watch_next_requests.parquet")
    return scratch_dir


def test_answers_hold_every_ranked_link(spark, exports, late_broadcasts):
    rows = request_jobs.answer_watch_next_requests(spark, exports).collect()
    answers = {(r.request_id, r.position): r.watch_next_id for r in rows}
    assert len(rows) == 2 * (TALKS // 2 + 2) + 1
    assert (answers[0, 1], answers[0, 2]) == ("2", "1")
    assert answers[TALKS // 2 + 2, None] is None


def test_response_bodies_hold_the_ranked_links(spark, exports, late_broadcasts):
    bodies = {r.request_id: r.body for r in request_jobs.encode_watch_next_responses(spark, exports).collect()}
    assert len(bodies) == TALKS // 2 + 3
    assert bodies[0].startswith('{"watch_next":[{"watch_next_id":"2"')


def test_most_requested_talk_comes_first(spark, exports, late_broadcasts):
    top = request_jobs.top_requested_talks(spark, exports).collect()
    assert len(top) == 20
    assert tuple(top[0]) == (1, "0", 3, 2)
