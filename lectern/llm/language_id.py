"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its character trigrams, scaled to length one. The training
texts of each language are clustered, so that a language with several kinds of text has a
centroid for each. A text takes the language of the centroid with the highest cosine.
A centroid also knows how far its own training texts lie from it; a text farther away than
nearly all of them is rejected as unlike any language learned.

Trigrams are taken over the bytes of letters, A-Z lower-cased, with every run of other ASCII
characters as one gap, and hashed to ``BUCKETS`` numbers. Texts are read whole. The model
is fitted on at most ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by a hash of
their id, and on at most ``TRAINING_TEXTS`` in all; each language is clustered in a task
of its own, and only centroids reach the driver.

Defined results: NULL texts and texts without a letter are ``und`` with score 0; a text that
shares no trigram with any centroid is as near to all, gets the first language by name with
score 0 and is rejected; repeated rows get the same answer; without any training text every
answer is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.batches import pieces
from lectern.llm.storage import stored
from lectern.sources.tables import read_table

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 500
TRAINING_TEXTS = 50_000
CENTROIDS = 4
CLUSTER_ROUNDS = 10
# Share of a centroid's training texts that lie within its radius.
WITHIN_RADIUS = 0.995

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
PIECE_BYTES = 4 << 20
# Texts whose vectors are held at once, and bytes of one text hashed at once.
TEXTS_AT_ONCE = 256
SLICE = 1 << 20

_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)
_PLACES = np.random.default_rng(5).integers(1, 2**32, (3, 256), np.uint32)


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each trigram bucket occurs in the text."""
    codes = _LETTERS[np.frombuffer(f" {text or ''} ".encode(), np.uint8)]
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes) - 2, SLICE):
        part = codes[start:start + SLICE + 2]
        mixed = (_PLACES[0][part[:-2]] ^ _PLACES[1][part[1:-1]] ^ _PLACES[2][part[2:]]) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount(mixed, minlength=BUCKETS)
    return counts


def unit_vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; zero where a text has no trigram."""
    weighted = counts.astype(np.float32) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids of length one with their languages and radii, ordered by language."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray

    def nearest(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of its nearest centroid and their cosine."""
        counts = np.stack([trigram_counts(t) for t in texts])
        cosine = unit_vectors(counts, self.rarity) @ self.centroids.T
        return cosine.argmax(1), np.clip(cosine.max(1), 0, 1).astype(np.float64)


def cluster_language(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``CENTROIDS`` centroids of one language's texts by cosine, and their radii."""
    chosen = [0]
    while len(chosen) < min(CENTROIDS, len(vectors)):
        # The text least like those chosen starts the next cluster.
        chosen.append(int((vectors @ vectors[chosen].T).max(1).argmin()))
    centroids = vectors[chosen]
    for _ in range(CLUSTER_ROUNDS):
        member = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[member == c].sum(0) if (member == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosine = vectors @ centroids.T
    member, away = cosine.argmax(1), 1 - cosine.max(1)
    radii = [np.quantile(away[member == c], WITHIN_RADIUS) if (member == c).any() else 0.0
             for c in range(len(centroids))]
    return centroids, np.array(radii)


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on ``doc_id, text, lang`` of the given documents; rows lacking any of these are left out."""
    usable = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    # One text of each language for every hash bucket, so that no task sorts all ids of a language.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(per_language)).alias("place")
    chosen = (usable.groupBy("lang", place).agg(F.min(F.struct(F.hash("doc_id").alias("h"), "doc_id")).alias("text_id"))
              .orderBy("place", "lang").limit(TRAINING_TEXTS).select("text_id.doc_id", "lang"))

    def count_rows(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            packed = [trigram_counts(t).astype("<u4").tobytes() for t in piece["text"].to_pylist()]
            yield pa.record_batch([piece["doc_id"].combine_chunks(), piece["language"].combine_chunks(),
                                   pa.array(packed, pa.binary())], ["doc_id", "language", "counts"])

    samples = stored(usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
                     .select(F.col("doc_id").cast("string"), F.col("lang").alias("language"), "text")
                     .mapInArrow(count_rows, "doc_id string, language string, counts binary")
                     .groupBy("doc_id", "language").agg(F.min("counts").alias("counts")), "language-samples")

    def count_texts(batches):
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for counts in batch["counts"].to_pylist():
                held += np.frombuffer(counts, "<u4") > 0
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(held)], ["bucket", "texts"])

    held = np.zeros(BUCKETS)
    for r in (samples.select("counts").mapInArrow(count_texts, "bucket long, texts long")
              .groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()):
        held[r["bucket"]] = r["texts"]
    rarity = np.log((1 + samples.count()) / (1 + held)).astype(np.float32) + 1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        ordered = rows.sort_values("doc_id")
        counts = np.stack([np.frombuffer(c, "<u4") for c in ordered["counts"]])
        centroids, radii = cluster_language(unit_vectors(counts, rarity))
        return pd.DataFrame({"language": rows["language"].iloc[0], "number": range(len(radii)), "radius": radii,
                             "centroid": [c.astype("<f4").tobytes() for c in centroids]})

    found = (samples.groupBy("language").applyInPandas(
        cluster, "language string, number int, radius double, centroid binary").collect())
    if not found:
        return None
    found.sort(key=lambda r: (r["language"], r["number"]))
    return LanguageModel(rarity, [r["language"] for r in found],
                         np.stack([np.frombuffer(r["centroid"], "<f4") for r in found]),
                         np.array([r["radius"] for r in found]))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Every document's ``doc_id, language, nearest, score, rejected``.

    ``language`` is ``und`` where the text was rejected; ``nearest`` names the closest language
    all the same, and is ``und`` only where there is nothing to compare.
    """
    names = np.array([*(model.languages if model else []), UNKNOWN])

    def predict(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            for start in range(0, piece.num_rows, TEXTS_AT_ONCE):
                part = piece.slice(start, TEXTS_AT_ONCE).combine_chunks()
                comparable = part["has_letter"].to_numpy() & (model is not None)
                at, score = np.full(len(comparable), -1), np.zeros(len(comparable))
                if comparable.any():
                    at[comparable], score[comparable] = model.nearest(part.filter(pa.array(comparable))["text"].to_pylist())
                rejected = ~comparable
                rejected[comparable] = 1 - score[comparable] > np.minimum(model.radii[at[comparable]], 1 - 1e-6) \
                    if comparable.any() else False
                yield pa.record_batch([part["doc_id"].combine_chunks(), pa.array(names[np.where(rejected, -1, at)].tolist()),
                                       pa.array(names[at].tolist()), pa.array(score), pa.array(rejected)],
                                      ["doc_id", "language", "nearest", "score", "rejected"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select(F.col("doc_id").cast("long"), "text", has_letter.alias("has_letter"))
            .mapInArrow(predict, "doc_id long, language string, nearest string, score double, rejected boolean"))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the ids that never enter training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs, train(docs.filter(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), F.col("nearest").alias("lang_pred"), "score", "rejected")
