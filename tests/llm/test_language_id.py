"""Language identification on made-up texts built from each language's common words."""

import random

from lectern.llm import language_id

WORDS = {"en": "the and that with which there then this have from", "de": "der und nicht sich auch für über dass eine werden",
         "fr": "le être cette où avec pour dans ça très quelle"}
SCHEMA = "doc_id long, text string, lang string, language string, score string"


def make_rows():
    source = random.Random(6)
    return [(i, " ".join(source.choices(WORDS[lang].split(), k=source.randint(5, 60))), lang, "x", "y")
            for i, lang in enumerate(source.choices(list(WORDS), [8, 2, 1], k=600))]


def test_held_out_accuracy_and_odd_texts(spark):
    rows = make_rows()
    odd = [(1000, None), (1001, ""), (1002, "12 + 3 = 15"), (1003, "ЖЩ ЫЭ"), (1004, "the and that " * 200_000),
           (1005, "der und nicht"), (1005, "der und nicht"), (None, "avec pour")]
    docs = spark.createDataFrame(rows + [(i, t, None, "x", "y") for i, t in odd], SCHEMA).repartition(4)
    model = language_id.train(docs.filter(~language_id.held_out()), per_language=60)
    assert sorted(set(model.languages)) == ["de", "en", "fr"] and len(model.languages) > 3
    got = language_id.identify(docs, model).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    nearest = {r["doc_id"]: (r["nearest"], r["rejected"]) for r in got}
    tested = [r["doc_id"] for r in docs.filter(language_id.held_out()).filter("lang IS NOT NULL").collect()]
    assert len(tested) > 100 and sum(nearest[i][0] == rows[i][2] for i in tested) >= 0.98 * len(tested)
    assert [nearest[i] for i in (1000, 1001, 1002)] == [("und", True)] * 3
    assert nearest[1003] == ("de", True)  # a script never learned: rejected, first language by name
    assert nearest[1004][0] == "en" and nearest[1005][0] == "de" and nearest[None][0] == "fr"
    assert all(r["language"] == ("und" if r["rejected"] else r["nearest"]) for r in got)


def test_without_training_texts(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert language_id.train(nothing) is None
    texts = spark.createDataFrame([(1, "the and", None, "x", "y")], SCHEMA)
    assert [(r["language"], r["nearest"], r["score"]) for r in language_id.identify(texts, None).collect()] == [("und", "und", 0.0)]
    assert language_id.identify(nothing, None).count() == 0


def test_long_texts_are_counted_in_slices(monkeypatch):
    text = " ".join(t for _, t, *_ in make_rows())
    whole = language_id.trigram_counts(text)
    monkeypatch.setattr(language_id, "SLICE", 100)
    assert (language_id.trigram_counts(text) == whole).all() and whole.sum() > len(text) / 2
