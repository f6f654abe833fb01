"""Token counts by looking pre-tokens up in two tiers, without shuffling them.

A text's token count is the sum over its pre-tokens, and a few thousand
pre-tokens make up most of any corpus. One pass finds frequent words: every
task reports its own most frequent ones, and the merged list, encoded once, is
broadcast as a table of lengths. The counting pass looks each pre-token up in
that table; a miss is encoded by the tokenizer and kept in the worker's cache.
The table and the caches only save time: every pre-token of every text counts.

Defined results: NULL and empty texts have 0 bytes and tokens; the tokenizer's
special strings inside a text count as one token each, as the tokenizer has it
by default; other columns are ignored.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.batches import pieces
from lectern.llm.bpe import SPACE
from lectern.sources.tables import read_table

# How the tokenizer splits its normalised text.
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"
SPECIAL_STRINGS = ("<|startoftext|>", "<|endoftext|>")

# Words in the broadcast table, words each task reports, and words a worker keeps besides.
TABLE_WORDS = 50_000
TASK_WORDS = 20_000
CACHE_WORDS = 400_000

PIECE_BYTES = 4 << 20
CONTEXT_TOKENS = 2048


def frequent_words(docs: DataFrame, words: int = TABLE_WORDS) -> list[str]:
    """The corpus's most frequent lower-cased words, from each task's own most frequent ones."""
    def report(batches):
        counts: Counter[str] = Counter()
        for piece in pieces(batches, "text", PIECE_BYTES):
            for text in piece["text"].to_pylist():
                if text:
                    counts.update(text.lower().split())
            if len(counts) > 4 * TASK_WORDS:
                counts = Counter(dict(counts.most_common(2 * TASK_WORDS)))
        top = [(w, n) for w, n in counts.most_common(TASK_WORDS) if w.isalpha() and len(w) < 64]
        yield pa.record_batch([pa.array([w for w, _ in top], pa.string()),
                               pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    merged = (docs.select("text").mapInArrow(report, "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words))
    return [r["word"] for r in merged.collect()]


class _Lengths(dict):
    """Token counts of pre-tokens; a missing one is encoded and kept while there is room."""

    def __init__(self, known: dict[str, int], tokenizer):
        super().__init__(known)
        self.room, self.tokenizer = len(known) + CACHE_WORDS, tokenizer

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) < self.room and len(word) < 64:
            self[word] = n
        return n


def load_tokenizer(definition: str):
    """The tokenizer, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _normalised(text: str, tokenizer) -> str:
    # Latin-1 characters are composed already and have one lower-case form each.
    try:
        text.encode("latin-1")
        return text.lower()
    except UnicodeEncodeError:
        return tokenizer.normalizer.normalize_str(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Each document's size, token count, and whether it exceeds ``limit`` tokens."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    encode = load_tokenizer(definition).encode
    table = {w: len(encode(w, add_special_tokens=False).ids) for w in frequent_words(docs)}

    def count_batches(batches):
        import regex

        split = regex.compile(SPLIT_PATTERN).findall
        special = regex.compile("|".join(map(regex.escape, SPECIAL_STRINGS)))
        tokenizer = load_tokenizer(definition)
        length = _Lengths(table, tokenizer).__getitem__

        def tokens(text: str | None) -> int:
            if not text:
                return 0
            parts = special.split(text) if "<|" in text else [text]
            return len(parts) - 1 + sum(sum(map(length, split(_normalised(p, tokenizer)))) for p in parts)

        for piece in pieces(batches, "text", PIECE_BYTES):
            counts = np.array([tokens(t) for t in piece["text"].to_pylist()], np.int64)
            sizes = pc.cast(pc.fill_null(pc.binary_length(piece["text"]), 0), pa.int64())
            yield from pa.table({"doc_id": piece["doc_id"], "n_bytes": sizes, "n_tokens": counts,
                                 "over_limit": counts > limit}).combine_chunks().to_batches()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of every document."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
