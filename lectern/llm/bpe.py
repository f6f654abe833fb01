"""Byte-level BPE by replaying merges over a whole batch of texts.

Texts are split into pre-tokens, and each distinct pre-token of a batch is
written once into one long symbol array. An inverted index from mergeable pair
to its positions is then played back in rank order: a merge is applied at all
its positions at once, and only the pairs next to a merged symbol are looked up
anew. Every distinct pre-token is thus encoded once per batch, however often
it occurs, and every text is put together from the pieces.

Ids are kept as packed little-endian unsigned 32-bit integers. Decoding looks
the ids' bytes up again, so a round trip gives back the text's UTF-8 bytes.

Defined results: NULL and empty texts have no ids and decode to no bytes;
special strings inside a text are ordinary text; very long pre-tokens cost
time in proportion to their length; other columns are ignored.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.batches import pieces, runs
from lectern.sources.tables import read_table

# Characters that the vocabulary's split pattern takes as white space (\s).
SPACE = r"\t-\r \x85\xa0  -     　"
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                 rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# Text held by a task at a time.
PIECE_BYTES = 8 << 20
OUTPUT_BYTES = 4 << 20

NEVER = np.int32(2**31 - 1)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, and every pair of ids that merges, as sorted codes with their result."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges into, or ``NEVER``. Ids double as merge ranks."""
        code = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        return np.where(self.pairs[at] == code, self.merged[at], NEVER)

    def byte_merges(self) -> np.ndarray:
        """The merge of every pair of single bytes."""
        left, right = np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)
        return self.merge_of(left, right).astype(np.int32).reshape(256, 256)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    size = max(ranks.values()) + 1
    tokens = [b""] * size
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens])
    found = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
             for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    table = np.array(sorted(found), np.int64)
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths,
                      np.array([ranks[bytes([b])] for b in range(256)], np.int32),
                      table[:, 0].copy(), table[:, 1].astype(np.int32))


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct words together; returns all their ids and each word's number of ids."""
    sizes = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    symbols = vocabulary.byte_ids[data]
    n = len(symbols)
    # One spare position at the end stands for "no neighbour"; its pairs never merge.
    symbols = np.append(symbols, np.int32(-1))
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    ends = np.cumsum(sizes)[sizes > 0]
    after[ends - 1], after[n] = n, n
    before[(ends - sizes[sizes > 0])], before[n] = n, n
    merges = np.append(vocabulary.byte_merges()[data[:-1], data[1:]], np.full(min(n, 1) + 1, NEVER))
    merges[ends - 1] = NEVER
    waiting: dict[int, list[np.ndarray]] = defaultdict(list)
    queue: list[int] = []

    def index(positions: np.ndarray) -> None:
        """File positions under the merge that now starts there."""
        positions = positions[merges[positions] != NEVER]
        if not len(positions):
            return
        ranks = merges[positions]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(ranks)]
        for i, rank in enumerate(ranks[edges[:-1]].tolist()):
            if rank not in waiting:
                heapq.heappush(queue, rank)
            waiting[rank].append(positions[edges[i]:edges[i + 1]])

    index(np.arange(n, dtype=np.int32))
    while queue:
        rank = heapq.heappop(queue)
        filed = waiting.pop(rank)
        at = filed[0] if len(filed) == 1 else np.unique(np.concatenate(filed))
        at = at[merges[at] == rank]
        if not len(at):
            continue
        if len(at) > 1:
            # In a run like "aaa" the pairs overlap: take every other one from the left.
            linked = np.append(False, after[at[:-1]] == at[1:])
            if linked.any():
                spot = np.arange(len(at))
                first = np.maximum.accumulate(np.where(linked, 0, spot))
                at = at[(spot - first) % 2 == 0]
        gone = after[at]
        following = after[gone]
        symbols[at], symbols[gone] = rank, -1
        merges[gone] = NEVER
        after[at], before[following] = following, at
        before[n] = n
        touched = np.concatenate([at, before[at]])
        touched = touched[touched != n]
        merges[touched] = vocabulary.merge_of(symbols[touched], symbols[after[touched]])
        index(np.unique(touched))
    alive = symbols[:n] >= 0
    kept = np.append(0, np.cumsum(alive))
    stops = np.cumsum(sizes)
    return symbols[:n][alive], kept[stops] - kept[stops - sizes]


def _encode_texts(texts: list[str | None], vocabulary: Vocabulary, split) -> list[np.ndarray]:
    numbers: dict[str, int] = defaultdict(count().__next__)
    found = [np.fromiter(map(numbers.__getitem__, split(t)), np.int32) if t else np.empty(0, np.int32)
             for t in texts]
    ids, lengths = replay_merges([w.encode() for w in numbers], vocabulary)
    starts = np.cumsum(lengths) - lengths
    return [ids[runs(starts[words], lengths[words])] for words in found]


def _emit(keys: list, values: Iterator[bytes], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held, size, start = [], 0, 0
    for value in values:
        held.append(value)
        size += len(value)
        if size >= OUTPUT_BYTES:
            yield pa.record_batch([pa.array(keys[start:start + len(held)], schema[0].type),
                                   pa.array(held, pa.binary())], schema)
            start, held, size = start + len(held), [], 0
    if held:
        yield pa.record_batch([pa.array(keys[start:], schema[0].type), pa.array(held, pa.binary())], schema)


def _encoder(vocabulary: Vocabulary):
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode_batches(batches):
        import regex

        split = regex.compile(SPLIT_PATTERN).findall
        for piece in pieces(batches, "text", PIECE_BYTES):
            encoded = _encode_texts(piece["text"].to_pylist(), vocabulary, split)
            yield from _emit(piece["doc_id"].to_pylist(), (x.astype("<u4").tobytes() for x in encoded), schema)

    return encode_batches


def _decoder(vocabulary: Vocabulary):
    def decode_batches(batches):
        for piece in pieces(batches, "ids", OUTPUT_BYTES):
            texts = []
            for packed in piece["ids"].to_pylist():
                ids = np.frombuffer(packed or b"", "<u4")
                texts.append(vocabulary.data[runs(vocabulary.starts[ids], vocabulary.lengths[ids])].tobytes())
            yield from piece.append_column("decoded", pa.array(texts, pa.binary())).combine_chunks().to_batches()

    return decode_batches


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every text: ``doc_id`` and ``ids`` (packed unsigned 32-bit integers)."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encoder(read_vocabulary(vocabulary_path)), "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode packed ids back to UTF-8: ``doc_id``, ``ids`` and ``decoded`` (bytes)."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _decoder(read_vocabulary(vocabulary_path)), "doc_id long, ids binary, decoded binary")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of their decoded bytes.

    One Python worker a task encodes and decodes, since two would need twice the memory.
    """
    vocabulary = read_vocabulary(vocabulary_path or default_vocabulary())
    encode_batches, decode_batches = _encoder(vocabulary), _decoder(vocabulary)

    def there_and_back(batches):
        yield from decode_batches(encode_batches(batches))

    both = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        there_and_back, "doc_id long, ids binary, decoded binary")
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_ids(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document, and whether its ids decode to its text: ``restores_text``.

    A NULL text counts as restored when it decodes to no bytes.
    """
    vocabulary = read_vocabulary(vocabulary_path or default_vocabulary())
    encode_batches, decode_batches = _encoder(vocabulary), _decoder(vocabulary)

    def encode_and_compare(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            texts, done = pc.fill_null(piece["text"], "").cast(pa.binary()), 0
            for rows in decode_batches(encode_batches(piece.to_batches())):
                same = pc.equal(texts.slice(done, len(rows)).combine_chunks(), rows["decoded"])
                done += len(rows)
                yield pa.record_batch([rows["doc_id"], rows["ids"], same], ["doc_id", "ids", "restores_text"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_and_compare, "doc_id long, ids binary, restores_text boolean")
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "restores_text")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return encoded_documents(read_table(spark, data_dir, "documents"))
