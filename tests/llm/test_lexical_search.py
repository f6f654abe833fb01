"""Ranked search on small made-up texts against a plain scan that scores every document."""

import math
import random
import re
from collections import Counter

from lectern.llm import lexical_search

SCHEMA = "doc_id long, text string, item_id long, rank int, score string"


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    total = sum(any(c) for _, c in counted)
    words = sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    found = set()
    for item, query in queries.items():
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * total // words
            score = sum(n * math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w, n in query.items() if c[w])
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def found_rows(df):
    rows = [tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def make_rows():
    source = random.Random(8)
    words = [f"w{i}" for i in range(150)] + ["É", "日本", "ab_c", "x-1"]
    rows = [(i, " ".join(source.choices(words, [1 / (n + 1) for n in range(len(words))], k=source.randint(1, 40))))
            for i in range(400)]
    # One very long text, equal texts, and texts without terms.
    rows += [(400, "w3 W5 " * 60_000), (401, "w7 w9"), (402, "w7 w9"), (403, None), (404, ""), (405, " -_, "), (None, "w7")]
    items = [(i, " ".join(source.choices(words, k=12))) for i in range(20)]
    items += [(20, " ".join(words)), (21, "w7 W7, w9"), (22, None), (23, "..."), (24, "unseen"), (None, "w7")]
    return rows, items


def test_search_equals_a_full_scan(spark, monkeypatch):
    rows, items = make_rows()
    # Small segments, steps and blocks, so that each of them occurs several times.
    for name, value in (("SEGMENT_DOCUMENTS", 60), ("STRIDE", 8), ("BLOCK_QUERIES", 9), ("SLICE", 1000)):
        monkeypatch.setattr(lexical_search, name, value)
    docs = spark.createDataFrame([(i, t, 1, 2, "s") for i, t in rows], SCHEMA).repartition(3)
    queries = spark.createDataFrame([*items, items[0], (1, items[2][1])], "item_id long, text string")
    merged = {i: Counter(terms(t)) for i, t in items if i is not None}
    merged[1] += merged[2]
    assert found_rows(lexical_search.search(docs, queries, 7)) == plain_search(rows, merged, 7)


def test_search_without_documents_or_queries(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "w1", 1, 2, "s")], SCHEMA)
    assert lexical_search.search(nothing, some).count() == 0
    assert lexical_search.search(some, nothing).count() == 0
