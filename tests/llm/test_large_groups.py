"""Near-duplicate groups of hundreds of made-up texts against a comparison of all pairs."""

import random

from lectern.llm import similar_texts


def make_texts():
    source = random.Random(12)
    word = lambda: "".join(source.choices("abcdefghijklmnop", k=6))
    texts = []
    for size in (260, 90):
        base = [word() for _ in range(150)]
        for _ in range(size):
            # Up to six changed words: some copies stay within reach of others, some do not.
            copy = list(base)
            for at in source.sample(range(150), source.choice((0, 1, 1, 2, 3, 4, 5, 6))):
                copy[at] = word()
            texts.append(" ".join(copy))
    shared = " ".join(word() for _ in range(30))
    texts += [f"{shared} {' '.join(word() for _ in range(60))}" for _ in range(80)]
    return texts + [" ".join(word() for _ in range(5000)) + tail for tail in ("", " one more")]


def all_pairs_groups(texts):
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            shared = len(x & sets[j])
            if 100 * shared >= 80 * (len(x) + len(sets[j]) - shared):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: root(i) for i in range(len(texts))}


def test_no_link_of_a_large_group_is_lost(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(similar_texts, "LEADERS", range(2))
    texts = make_texts()
    expected = all_pairs_groups(texts)
    sizes = sorted((list(expected.values()).count(g) for g in set(expected.values())), reverse=True)
    assert sizes[0] > 100 and sizes.count(1) > 80
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r["component_id"] for r in similar_texts.group_similar(docs).collect()}
    assert got == expected
