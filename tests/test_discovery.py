"""Search by words, tag repair, recommendations and reach against plain Python over the same catalog."""

import re
import unicodedata
from collections import Counter

import pytest

from lectern.functions.text import folded_text
from lectern.operators import text_search
from lectern.plans import catalog, discovery, graph, requests
from lectern.schema import CATALOG_SCHEMA
from support import scale_dir


@pytest.fixture(scope="module")
def data():
    return scale_dir("odd")


@pytest.fixture(scope="module")
def talks(spark, data):
    return {r["_id"]: r for r in catalog.catalog_from_exports(spark, data).collect()}


def fold(text):
    return unicodedata.normalize("NFC", text or "").lower()


def words(text):
    found, word = [], ""
    for c in fold(text) + " ":
        if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd":
            word += c
        elif word:
            found.append(word)
            word = ""
    return found


def test_words_of_unusual_texts(spark):
    # Composed and decomposed accents, an accent that has no composed form, other digits and scripts.
    texts = ["Café CAFÉ", "q́a x_y a-b", "١٢ ½ 3⁄4", "日本語 talk", "İstanbul ΣΑΣ", "", None, "..."]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text_search.words_of("t").alias("w"))
    assert {r["t"]: r["w"] for r in df.collect()} == {t: None if t is None else words(t) for t in texts}
    assert df.filter("t like 'Caf%'").first()["w"] == ["café"] * 2


def test_search_index(spark, data, talks):
    got = {(r["word"], r["_id"]): (r["title_hits"], r["description_hits"], r["talks"])
           for r in discovery.talk_search_index(spark, data).collect()}
    title, text = ({i: Counter(words(t[c])) for i, t in talks.items()} for c in ("title", "description"))
    held = Counter(w for i in talks for w in {*title[i], *text[i]})
    assert got == {(w, i): (title[i][w], text[i][w], held[w]) for i in talks for w in {*title[i], *text[i]}}


def test_unknown_tags_find_talks_by_words(spark, data, talks):
    asked = {r["tag"] for r in requests.decode_tag_requests(spark, data).collect() if r["status"] == "ok"}
    unknown = asked - {tag for t in talks.values() for tag in t["tags"] or []}
    views = lambda t: re.match(r"\s*([+-]?\d+)", t["views"] or "")
    title = {i: set(words(t["title"])) for i, t in talks.items()}
    every = {i: title[i] | set(words(t["description"])) for i, t in talks.items()}
    expected = set()
    for tag in unknown:
        wanted, matches = set(words(tag)), []
        for i, t in talks.items():
            if wanted & every[i]:
                count = views(t)
                matches.append((-len(wanted & every[i]), -len(wanted & title[i]), count is None,
                                -int(count[1]) if count else 0, i))
        expected |= {(tag, rank, m[4], -m[0], -m[1]) for rank, m in enumerate(sorted(matches)[:10], 1)}
    got = [tuple(r) for r in discovery.search_unknown_tags(spark, data).collect()]
    assert set(got) == expected and len(got) == len(expected) > 50


def test_suggested_tags(spark, data, talks):
    expected = set()
    for i, t in talks.items():
        if not t["tags"]:
            related = {e["watch_next_id"] for e in t["watch_next"] or []} & set(talks)
            votes = Counter(tag for r in related for tag in set(talks[r]["tags"] or []))
            ordered = sorted(votes.items(), key=lambda v: (-v[1], v[0]))
            expected |= {(i, rank, tag, n) for rank, (tag, n) in enumerate(ordered, 1)}
    got = [tuple(r) for r in discovery.suggest_missing_tags(spark, data).collect()]
    assert set(got) == expected and len(got) == len(expected) > 50


def test_merged_tag_variants(spark, data, talks):
    merged = {r["_id"]: r for r in discovery.merge_tag_variants(spark, data).collect()}
    assert merged.keys() == talks.keys()
    for i, t in talks.items():
        tags = None if t["tags"] is None else sorted({fold(tag).strip() for tag in t["tags"]})
        assert merged[i]["tags"] == tags
        assert all(merged[i][c] == t[c] for c in CATALOG_SCHEMA.fieldNames() if c != "tags")


def test_reach_from_home_feed(spark, data, talks):
    links = {i: 0 for i, t in talks.items() if "education" in (t["tags"] or [])}
    ahead = list(links)
    for i in ahead:
        for e in talks[i]["watch_next"] or []:
            if e["watch_next_id"] in talks and e["watch_next_id"] not in links:
                links[e["watch_next_id"]] = links[i] + 1
                ahead.append(e["watch_next_id"])
    got = {r["_id"]: r["links"] for r in graph.reach_from_home_feed(spark, data).collect()}
    assert got == {i: links.get(i) for i in talks} and max(links.values()) > 1


def test_a_long_path_is_followed_to_its_end(spark):
    from lectern.operators.graph import links_from

    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(12)] + [("5", "5"), ("7", "2"), (None, "1")], "src string, dst string")
    start = spark.createDataFrame([("0",), (None,)], "node string")
    assert {r["node"]: r["links"] for r in links_from(start, edges).collect()} == {str(i): i for i in range(13)}
    assert links_from(start.filter("false"), edges).count() == 0


def test_text_without_python_is_folded_alike(spark):
    row = spark.createDataFrame([("ABC def",)], "t string").select(folded_text("t"), text_search.words_of("t")).first()
    assert row[0].split() == row[1]


def test_words_are_counted_within_their_talk(spark):
    """No shuffle gathers the words, and repeats and missing texts count as they should."""
    texts = spark.createDataFrame([("1", "Art, art and É", "art"), ("2", None, "b a b"), ("3", None, None), ("4", "-", "")],
                                  "_id string, title string, description string")
    found = text_search.talk_words(texts)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [
        ("a", "2", 0, 1), ("and", "1", 1, 0), ("art", "1", 2, 1), ("b", "2", 0, 2), ("é", "1", 1, 0)]
