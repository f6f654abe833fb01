"""A quality classifier that learns which passages of a document matter.

Attention-based multiple-instance learning: labels belong to whole documents,
but what makes a document good or bad often sits in a few passages. Every
passage of a text is encoded; gated attention, learned from document labels
alone, weighs the passages; and the weighted sum is scored.

A passage is encoded by how its characters follow each other (letters, capitals,
digits, separators, symbols) and by how its words repeat, so no vocabulary or
language is built in. Texts are read whole, however many passages of
``PASSAGE_WORDS`` words they have: texts over ``SLICE`` characters are read slice by
slice, with a running attention sum.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents, chosen by a
hash of their id, and at most ``TRAINING_PASSAGES`` evenly spaced passages of each;
texts over ``SLICE`` characters are no examples. Only the text enters a score.

Defined results: NULL, empty and blank texts are scored as one passage without
words; rows repeated with the same text get the same score; labels that are NULL
or belong to no document are ignored; without any label every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.batches import pieces
from lectern.sources.tables import read_table

PASSAGE_WORDS = 64
SLICE = 1 << 20
TRAINING_ROWS = 6000
TRAINING_PASSAGES = 64
KEEP_SCORE = 0.3

PIECE_BYTES = 4 << 20

# Character classes: each string's characters share one, letters and the rest have their own.
CLASSES = (" \t\x0b\x0c\r", "\n", ".", ",;:", "|", "!?", "#$%&*@^~", "\"'`", "()[]{}<>", "-_/\\+=", "0123456789")
LOWER, UPPER, WIDE, OTHER, WIDTH = 11, 12, 13, 14, 15
FEATURES = WIDTH * WIDTH + 4


def _class_table() -> np.ndarray:
    table = np.full(256, OTHER, np.int32)
    table[ord("a"):ord("z") + 1], table[ord("A"):ord("Z") + 1], table[128:] = LOWER, UPPER, WIDE
    for i, characters in enumerate(CLASSES):
        table[[ord(c) for c in characters]] = i
    return table


CLASS_OF = _class_table()
WORD_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of the texts, and each text's number of passages."""
    # A line end after each text gives blank texts a passage.
    raw = [(t or "").encode() + b"\n" for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    text_starts = np.cumsum(sizes) - sizes
    kinds = CLASS_OF[data]
    blank = kinds <= 1
    begins = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    stops = np.flatnonzero(blank & np.append(False, ~blank[:-1]))

    first_word = np.searchsorted(begins, text_starts)
    n_words = np.diff(np.append(first_word, len(begins)))
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first_passage = np.cumsum(n_passages) - n_passages
    text_of = np.repeat(np.arange(len(texts)), n_words)
    passage = first_passage[text_of] + (np.arange(len(begins)) - first_word[text_of]) // PASSAGE_WORDS
    total = int(n_passages.sum())

    # Every byte belongs to the passage of the last word begun in its text, or to the first.
    edges = np.append(text_starts, begins)
    owners = np.append(first_passage, passage)
    order = np.argsort(edges, kind="stable")
    lengths = np.diff(np.append(edges[order], len(data)))
    owner = np.repeat(owners[order].astype(np.int32), lengths)
    code = owner[:-1] * (WIDTH * WIDTH) + kinds[:-1] * WIDTH + kinds[1:]
    code = np.delete(code, text_starts[1:] - 1)
    follows = np.bincount(code, minlength=total * WIDTH * WIDTH).reshape(total, -1).astype(np.float32)
    follows /= np.maximum(1, follows.sum(1, keepdims=True))

    sums = np.append(np.uint64(0), np.cumsum(WORD_CODES[data], dtype=np.uint64))
    words = sums[stops] - sums[begins]
    again = np.append(False, (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])) if len(words) else words
    held = np.bincount(passage, minlength=total)
    some = np.maximum(1, held)
    mixed = (words >> np.uint64(24)) * np.uint64(2654435761) ^ passage.astype(np.uint64) << np.uint64(40)
    distinct = np.bincount(passage[np.unique(mixed, return_index=True)[1]], minlength=total)
    extra = np.stack([np.bincount(passage, again, total) / some, distinct / some,
                      np.bincount(passage, stops - begins, total) / some / 10, np.log1p(held) / 5], 1)
    return np.hstack([np.sqrt(follows), extra.astype(np.float32)]), n_passages


@dataclass
class AttentionModel:
    """Weights of the encoder, the two attention gates and the scoring layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def attend(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's highest attention energy, its attention's sum relative to that, and the weighted sum."""
        features, counts = encode_passages(texts)
        held = _attend(self.weights, (features - self.mean) / self.scale, counts)
        return [held[k] for k in ("peak", "total", "summed")]

    def score(self, texts: list[str | None]) -> np.ndarray:
        peak, total, summed = self.attend([(t or "")[:SLICE] for t in texts])
        for i, text in enumerate(texts):
            for start in range(SLICE, len(text or ""), SLICE):
                (more_peak,), (more_total,), (more_summed,) = self.attend([text[start:start + SLICE]])
                top = max(peak[i], more_peak)
                old, new = np.exp(peak[i] - top), np.exp(more_peak - top)
                peak[i], total[i] = top, old * total[i] + new * more_total
                summed[i] = old * summed[i] + new * more_summed
        return _sigmoid(_logit(self.weights, summed / total[:, None]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _attend(w: dict[str, np.ndarray], x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    starts = np.cumsum(counts) - counts
    hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
    content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
    energy = (content * gate) @ w["attend"]
    peak = np.maximum.reduceat(energy, starts)
    raised = np.exp(energy - np.repeat(peak, counts))
    return {"hidden": hidden, "content": content, "gate": gate, "raised": raised, "peak": peak,
            "total": np.add.reduceat(raised, starts), "summed": np.add.reduceat(raised[:, None] * hidden, starts)}


def _logit(w: dict[str, np.ndarray], document: np.ndarray) -> np.ndarray:
    return document @ w["score"] + w["score_bias"][0]


def _gradients(w, x, counts, labels) -> dict[str, np.ndarray]:
    """Gradients of the mean cross entropy of a batch of documents."""
    f = _attend(w, x, counts)
    starts = np.cumsum(counts) - counts
    attention, document = f["raised"] / np.repeat(f["total"], counts), f["summed"] / f["total"][:, None]
    error = (_sigmoid(_logit(w, document)) - labels) / len(labels)
    to_document = np.repeat(error[:, None] * w["score"], counts, axis=0)
    to_attention = (f["hidden"] * to_document).sum(1)
    centre = np.add.reduceat(attention * to_attention, starts)
    to_energy = attention * (to_attention - np.repeat(centre, counts))
    to_pair = to_energy[:, None] * w["attend"]
    to_content = to_pair * f["gate"] * (1 - f["content"] ** 2)
    to_gate = to_pair * f["content"] * f["gate"] * (1 - f["gate"])
    to_hidden = attention[:, None] * to_document + to_content @ w["content"].T + to_gate @ w["gate"].T
    to_input = to_hidden * (1 - f["hidden"] ** 2)
    return {"encode": x.T @ to_input, "encode_bias": to_input.sum(0), "content": f["hidden"].T @ to_content,
            "gate": f["hidden"].T @ to_gate, "attend": (f["content"] * f["gate"]).T @ to_energy,
            "score": document.T @ error, "score_bias": np.array([error.sum()])}


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 64,
        units: int = 24, rate: float = 0.003, decay: float = 1e-4, seed: int = 0) -> AttentionModel:
    """Fit the model with Adam; ``features`` holds the passages of all documents in order."""
    random = np.random.default_rng(seed)
    width = features.shape[1]
    mean, scale = features.mean(0), features.std(0) + 0.02
    x = (features - mean) / scale
    w = {"encode": random.normal(0, width ** -0.5, (width, units)), "encode_bias": np.zeros(units),
         "content": random.normal(0, units ** -0.5, (units, 12)), "gate": random.normal(0, units ** -0.5, (units, 12)),
         "attend": random.normal(0, 0.3, 12), "score": np.zeros(units), "score_bias": np.zeros(1)}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    starts, step = np.cumsum(counts) - counts, 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in chosen])
            step += 1
            for k, g in _gradients(w, x[rows], counts[chosen], labels[chosen]).items():
                g = g + decay * w[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                w[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return AttentionModel(mean.astype(np.float32), scale.astype(np.float32), w)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the ids that never enter training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AttentionModel | None:
    """Fit on at most ``rows`` labelled documents outside the held-out fifth."""
    chosen = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = (docs.select("doc_id", "text").filter(F.coalesce(F.length("text"), F.lit(0)) <= SLICE)
             .join(F.broadcast(chosen), "doc_id"))

    def encode_rows(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            features, counts = encode_passages(piece["text"].to_pylist())
            ends = np.cumsum(counts)
            packed = [features[np.unique(np.linspace(e - c, e - 1, TRAINING_PASSAGES).astype(int))].astype("<f2").tobytes()
                      for e, c in zip(ends, counts, strict=True)]
            yield pa.record_batch([piece["doc_id"].combine_chunks(), pa.array(packed, pa.binary()),
                                   piece["quality"].combine_chunks()], ["doc_id", "features", "quality"])

    bags = (texts.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("quality", F.col("quality").cast("int"))
            .select("doc_id", "text", "quality")
            .mapInArrow(encode_rows, "doc_id long, features binary, quality int")
            .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))
    if not bags.num_rows:
        return None
    features = [np.frombuffer(b, "<f2").reshape(-1, FEATURES) for b in bags["features"].to_pylist()]
    return fit(np.concatenate(features).astype(np.float32), np.array([len(f) for f in features]),
               bags["quality"].to_numpy().astype(np.float32))


def _scores(piece: pa.Table, model: AttentionModel | None) -> np.ndarray:
    if model is None:
        return np.full(piece.num_rows, 0.5)
    return model.score(piece["text"].to_pylist()).astype(np.float64)


def score_documents(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    def score_batches(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            yield pa.record_batch([piece["doc_id"].combine_chunks(), pa.array(_scores(piece, model))],
                                  ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score_batches, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AttentionModel | None, threshold: float = KEEP_SCORE) -> DataFrame:
    """The documents scored at ``threshold`` or more, with all their columns."""
    def filter_batches(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            yield from piece.filter(pa.array(_scores(piece, model) >= threshold)).to_batches()

    return docs.mapInArrow(filter_batches, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether it would be kept."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
