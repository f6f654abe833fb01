"""Text preparation on small tables built here, against plain Python or the tokenizers' libraries.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import (bpe, exact_dedup, mixing, personal_data, quality, repeated_strings, sharding,
                         similar_texts, token_counts, vector_search)

WORDS = random.Random(3)
LONG = " ".join("".join(WORDS.choices("abcdefghij", k=5)) for _ in range(300))
SCHEMA = "doc_id long, text string, lang string, kept int, text_key string, score double, ids string"


def with_extras(rows):
    """Rows with further columns whose names the operators use themselves."""
    return [(i, t, "en", 1, "x", 0.5, "y") for i, t in rows]


ROWS = [
    (1, LONG), (2, LONG + " "), (3, LONG.replace("a", "a", 1)), (4, LONG + " one more ending here"),
    (5, None), (6, ""), (7, " \n\t "), (8, "Short text."), (8, "Short text."), (None, "no id at all"),
    (9, "mail bob.1@example.com or +1 (234) 555-0101, card 4613 5838 9106 6330, host 10.0.0.255, it's 日本 ½"),
    (10, "word " * 400), (11, "<|endoftext|> 'S ΣΑΣ é"), (12, LONG[700:1300] + " other tail")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(with_extras(ROWS), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing):
    rows = exact_dedup.match_copies(docs).collect()
    groups = {}
    for i, t in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0))
    assert len(rows) == len(ROWS) and sum(r["kept"] for r in rows) == len(groups)
    for r in rows:
        text = next(t for t in groups if hashlib.sha256(t.encode()).hexdigest() == r["text_sha256"])
        assert (r["group_size"], r["keep_id"] or 0) == (len(groups[text]), min(groups[text])[2])
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.match_copies(nothing).count() == 0


def test_frequent_text_is_settled_without_the_shuffle(spark):
    docs = spark.createDataFrame([(i, "same" if i % 2 else f"text {i}") for i in range(200)], "doc_id long, text string")
    frequent = exact_dedup.frequent_digests(exact_dedup.digest_rows(docs)).collect()
    assert [(r["group_size"], r["winner"]["keep_id"]) for r in frequent] == [(100, 1)]


def test_similar_texts(docs, nothing):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in ROWS]
    group = list(range(len(ROWS)))
    for a, b in combinations(range(len(ROWS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    expected = sorted((ROWS[i][0] or 0, len(sets[i]), min((ROWS[j][0] or 0) for j in range(len(ROWS))
                                                           if group[j] == group[i])) for i in range(len(ROWS)))
    got = similar_texts.group_similar(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in got) == expected
    assert similar_texts.group_similar(nothing).count() == 0


def test_shards(docs, nothing, spark, scratch_dir):
    rows = sharding.assign_shards(docs, 3, os.path.join(scratch_dir, "first")).collect()
    assert sorted(r["size"] for r in rows) == sorted(len((t or "").encode()) + 1 for _, t in ROWS)
    for shard in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(
            range(sum(r["shard"] == shard for r in rows)))
    assert sharding.assign_shards(nothing, 3, os.path.join(scratch_dir, "empty")).count() == 0
    loads = {s: 100 + s % 7 for s in range(4096)}
    first = sharding.rebalance(loads, 8)
    grown = sharding.rebalance(loads, 9, first)
    held = [sum(loads[s] for s in loads if grown[s] == k) for k in range(9)]
    assert max(held) <= 1.01 * sum(held) / 9
    assert all(grown[s] == 8 for s in loads if grown[s] != first[s])
    path = os.path.join(scratch_dir, "slot-map")
    assert [sharding.store_map(spark, m, path) for m in (first, grown)] == [1, 2]
    assert sharding.latest_map(spark, path) == (grown, 2)


def test_equal_texts_share_a_shard_and_few_move(spark, scratch_dir):
    # A third of the rows repeat one text, and a few texts outweigh a slot's usual load.
    texts = [f"text {i} " * 40 for i in range(3000)] + ["same text " * 12] * 1500 + [f"long {i} " * 3000 for i in range(40)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    path = os.path.join(scratch_dir, "map")

    def place(table):
        rows = sharding.assign_shards(table, 4, path).collect()
        shards = {}
        for r in rows:
            shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        assert all(len(s) == 1 for s in shards.values())
        for shard in range(4):
            numbers = sorted(r["slot"] for r in rows if r["shard"] == shard)
            assert numbers == list(range(len(numbers)))
        held = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(4)]
        assert max(held) <= 1.02 * min(held)
        return {r["doc_id"]: (r["shard"], r["map_version"]) for r in rows}

    before, after = place(docs.filter("doc_id % 10 < 9")), place(docs)
    assert {v for _, v in before.values()} == {1} and {v for _, v in after.values()} == {2}
    assert sum(before[i][0] != after[i][0] for i in before) < 0.05 * len(before)


def test_mixing_meets_targets(spark, nothing):
    texts = {"en": "the other then that", "de": "und der sind nicht für", "fr": "être où çela ému"}
    docs = spark.createDataFrame([(i, texts[d] * 20, d) for i, d in enumerate(["en"] * 60 + ["de"] * 30 + ["fr"] * 10)]
                                 + [(None, None, None)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.col("lang").alias("domain")).filter("doc_id % 2 = 0")
    targets = {"en": 1.0, "de": 1.0, "fr": 1.0}
    _, members, fitted = mixing.fit_mix(docs, labels, targets)
    sums = members.agg(*[F.sum(F.col("__tokens") * mixing.rate(fitted.multipliers) * F.get("__p", F.lit(i)))
                         for i in range(3)]).first()
    assert max(sums) <= 1.0001 * min(sums)
    mixed = mixing.mix_documents(docs, labels, targets)
    assert mixed.columns == docs.columns and mixed.distinct().count() == 101
    assert mixing.mix_documents(nothing, labels, targets).count() == 0


def test_unmet_targets_are_reported(spark, caplog):
    shares = [(2.0, [0.9, 0.1, 0.0]), (1.0, [0.2, 0.8, 0.0])] * 20
    members = spark.createDataFrame(shares, "__tokens double, __p array<double>")
    # No document belongs to the third domain, so a tenth of the mix is missing.
    fitted = mixing.fit_rates(members, {"a": 0.3, "b": 0.6, "c": 0.1})
    assert fitted.gaps == pytest.approx([0, 0, -0.1], abs=1e-5) and "misses" in caplog.text
    # Documents that must all stay can't make the first domain smaller than it is.
    kept = mixing.fit_rates(members, {"a": 0.05, "b": 0.95}, total_tokens=60.0, least=1.0)
    assert kept.gaps[0] > 0.5 and all(abs(m) < 1e6 for m in kept.multipliers)


def test_tokenizing_matches_the_library(docs, nothing):
    import base64

    import tiktoken

    path = bpe.default_vocabulary()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    import numpy as np

    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    got = sorted((r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"])) for r in rows)
    assert got == sorted((i or 0, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in ROWS)
    assert bpe.encoded_documents(nothing).count() == 0


def test_prepared_corpus_holds_token_ids(spark, docs):
    import corpus_pipeline

    path = bpe.default_vocabulary()
    rows = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert all(r["restores_text"] and r["n_tokens"] == len(r["ids"]) // 4 for r in rows)
    got = bpe.decode(spark.createDataFrame([(r["doc_id"], r["ids"]) for r in rows], "doc_id long, ids binary"), path)
    assert sorted((r["doc_id"] or 0, bytes(r["decoded"])) for r in got.collect()) == sorted(
        (i or 0, (t or "").encode()) for i, t in ROWS)


def test_token_counts_match_the_library(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        library = token_counts.load_tokenizer(file.read())
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, path).collect())
    assert got == sorted((i or 0, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                         for i, t in ROWS)
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_repeated_strings(docs, nothing):
    raw = [(t or "").encode() for _, t in ROWS]
    seen = {}
    for b in raw:
        for i in range(len(b) - 399):
            seen[b[i:i + 400]] = seen.get(b[i:i + 400], 0) + 1
    expected = []
    for (i, _), b in zip(ROWS, raw):
        gone = [False] * len(b)
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = [True] * 400
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        left = bytes(c for c, g in zip(b, gone) if not g)
        expected.append((i or 0, len(b), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    rows = repeated_strings.clean_documents(docs).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in rows) == sorted(expected)
    assert repeated_strings.clean_documents(nothing).count() == 0


def test_vector_search(spark):
    source = random.Random(2)
    rows = [(i, [source.uniform(-1, 1) for _ in range(6)]) for i in range(120)] + [(120, [0.5] * 6), (121, [0.5] * 6)]
    odd = [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    got = {}
    for r in vector_search.search(vectors, F.col("vec_id") % 10 == 0, 4).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows}
    for q in range(0, 121, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:4]]
    assert vector_search.search(vectors.filter("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_personal_data(docs, nothing):
    text = ROWS[10][1]
    kinds = [personal_data.KINDS[k] for _, k, _ in personal_data.pattern_spans(text)]
    assert kinds == ["email", "phone", "card", "ip"]
    weights = personal_data.train(docs)
    _, spans = personal_data.all_spans("call (579) 555-7709 in 2024", weights)
    assert [(s, e) for s, k, e in spans] == [(5, 19)]
    assert personal_data.find_personal_data(docs, weights).count() == len(ROWS)
    assert personal_data.train(nothing) is None
    assert personal_data.pattern_spans("1.2.3.400 999 + 4111 1111 1111 1112 a@b") == []


def test_personal_data_learns_from_all_texts(spark):
    # The phone numbers are made up; they come after many texts with other digits.
    rows = [(i, f"item {i}") for i in range(6000)] + [(6000 + i, f"call +1 (579) 555-{i:04}") for i in range(20)]
    weights = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    _, spans = personal_data.all_spans("ring (234) 555-7709 in 2024", weights)
    assert [(s, personal_data.KINDS[k], e) for s, k, e in spans] == [(5, "phone", 19)]


def test_quality_on_held_out_documents(spark, docs, nothing):
    source = random.Random(5)
    good = lambda: " ".join("".join(source.choices("abcdefgh", k=source.randint(2, 8))) for _ in range(150)) + "."
    bad = lambda: good()[:300] + " " + "BUY!! " * 80
    rows = [(i, bad() if i % 3 == 0 else good(), int(i % 3 != 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table, table.select("doc_id", "quality"))
    scored = quality.score_documents(table, model).join(table, "doc_id").filter(quality.held_out()).collect()
    assert len(scored) > 30
    assert sum((r["score"] >= quality.KEEP_SCORE) == bool(r["quality"]) for r in scored) >= 0.95 * len(scored)
    assert quality.score_documents(docs, model).filter("score BETWEEN 0 AND 1").count() == len(ROWS)
    assert quality.keep_good(docs, None).columns == docs.columns
    assert quality.train(nothing, table.select("doc_id", "quality")) is None


def test_short_bad_passages_of_long_texts_count(monkeypatch):
    source = random.Random(6)
    words = lambda n: " ".join("".join(source.choices("abcdefgh", k=4)) for _ in range(n)) + " "
    bad = "BUY! " * 64
    texts = [words(64 * source.randint(1, 6)) + (bad if i % 2 else "") for i in range(400)]
    features, counts = quality.encode_passages(texts)
    assert counts.max() > 3
    model = quality.fit(features, counts, np.array([1 - i % 2 for i in range(400)], np.float32))
    long = words(9600) + bad + words(10240)
    good = words(19904)
    assert quality.encode_passages([long])[1] == [311]
    clean, spoilt = model.score([good, long])
    assert spoilt < clean
    monkeypatch.setattr(quality, "SLICE", 5 * 64 * 7)
    assert model.score([good, None, long, "abcd"]) == pytest.approx(model.score([good, "", long, "abcd"]))
    # The running sum over slices is the attention over all their passages at once.
    slices = [long[i:i + quality.SLICE] for i in range(0, len(long), quality.SLICE)]
    features, counts = quality.encode_passages(slices)
    held = quality._attend(model.weights, (features - model.mean) / model.scale, np.array([counts.sum()]))
    whole = quality._logit(model.weights, held["summed"] / held["total"][:, None])
    assert len(slices) > 40 and model.score([long]) == pytest.approx(1 / (1 + np.exp(-whole)), abs=1e-5)
