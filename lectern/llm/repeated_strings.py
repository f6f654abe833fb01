"""Removing every byte that a long string occurring elsewhere covers.

A string of ``LENGTH`` bytes that starts at two places, in one document or in
two, is repeated, and all bytes it covers are removed. Sorting the suffixes of
a whole corpus would move many times its size, so suffixes are sorted one bucket
at a time, with a sample of positions that covers every long match:

* The cover sample holds, for each string of ``LENGTH`` bytes, the position in it
  whose next ``GRAM`` bytes hash lowest. Like a difference cover, it gives any two
  equal strings a sampled position at the same distance from their starts, but it
  takes about one position in 190.
* A bucket holds the suffixes that share a sampled string. Neighbouring suffixes
  form spans; a span equal to another as a whole is settled by its fingerprint, and
  buckets of one span need no sorting at all.
* The rest are sorted bucket by bucket by the fingerprints of their first ``LENGTH``
  bytes. A bucket with many spans is split by fingerprint, so none is large.

Fingerprints have 64 bits, so results are exact up to hash collisions.

Defined results: NULL counts as the empty text, and texts under ``LENGTH`` bytes
lose nothing; equal longer texts are removed whole; NULL ids and repeated rows are
treated like others; other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.batches import pieces
from lectern.llm.key_filter import keyed_texts, texts_among
from lectern.llm.shingles import mixed
from lectern.llm.storage import stored
from lectern.operators.joins import join_splitting_hot_keys
from lectern.sources.tables import read_table

LENGTH = 400
GRAM = 24

# Starts handled at a time in one text.
SEGMENT = 1 << 20
PIECE_BYTES = 4 << 20
BUCKET_SPANS = 128
STRINGS_PER_TASK = 2_000_000

_CODES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = np.uint64((1 << 21) - 1)


class Fingerprints:
    """Hashes of substrings of one stretch of bytes."""

    tables: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, data: np.ndarray):
        if Fingerprints.tables is None:
            size = SEGMENT + LENGTH + 1
            Fingerprints.tables = tuple(
                np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, np.uint64)))
                for base in (_BASE, pow(_BASE, -1, 2**64)))
        powers, self.inverse = Fingerprints.tables
        self.sums = np.append(np.uint64(0), np.cumsum(_CODES[data] * powers[:len(data)], dtype=np.uint64))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """Hashes of the substrings of ``length`` bytes at every start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def spans(data: np.ndarray) -> list[np.ndarray]:
    """The text's suffix spans: ``start, count, bucket, content``.

    The strings starting at ``start`` and the ``count - 1`` bytes after it share a sampled position.
    """
    out = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]]
    for begin in range(0, len(data) - LENGTH + 1, SEGMENT):
        prints = Fingerprints(data[begin:begin + SEGMENT + LENGTH - 1])
        grams = prints.all(GRAM)
        width = LENGTH - GRAM + 1
        # The place in the low bits makes the leftmost of equal hashes the lowest.
        value = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        padded = np.append(value, np.full(-len(value) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
        ahead = np.minimum.accumulate(padded, 1).ravel()
        behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
        n = len(value) - width + 1
        place = (np.minimum(behind[:n], ahead[width - 1:len(value)]) & _PLACE).astype(np.int64)
        start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        count = np.diff(np.append(start, n))
        content = prints.of(start, start + count - 1 + LENGTH) + count.astype(np.uint64)
        for held, values in zip(out, (start + begin, count, grams[place[start]], content), strict=True):
            held.append(values)
    return [np.concatenate(x) for x in out]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def suffix_spans(docs: DataFrame) -> DataFrame:
    """Spans of every different text: ``text_key, start, count, bucket, content``."""
    def cut(batches):
        seen: set[int] = set()
        for piece in pieces(batches, "text", PIECE_BYTES):
            found, keys = [], []
            for key, text in zip(piece["text_key"].to_pylist(), piece["text"].to_pylist(), strict=True):
                if key not in seen:
                    seen.add(key)
                    found.append(spans(_bytes(text)))
                    keys.append(key)
            if found:
                start, count, bucket, content = (np.concatenate(x) for x in zip(*found, strict=True))
                owner = np.repeat(np.array(keys, np.int64), [len(f[0]) for f in found])
                yield pa.record_batch([owner, start, count.astype(np.int32), bucket.view(np.int64),
                                       content.view(np.int64)], ["text_key", "start", "count", "bucket", "content"])

    return keyed_texts(docs, LENGTH).mapInArrow(cut, "text_key long, start long, count int, bucket long, content long")


def sort_buckets(docs: DataFrame, contents: DataFrame) -> DataFrame:
    """Repeated strings in spans that are not settled: ``bucket, content, first, last`` (offsets).

    ``contents`` has one row per different span: ``bucket, content, times, one``.
    """
    mixed_buckets = (contents.groupBy("bucket").agg(F.count(F.lit(1)).alias("spans"), F.min("times").alias("least"))
                     .filter("spans > 1 AND least = 1")
                     .select("bucket", F.ceil(F.col("spans") / BUCKET_SPANS).cast("int").alias("parts")))
    asked = stored(contents.join(mixed_buckets, "bucket").select("bucket", "content", "parts", "one.*"), "open-spans")
    strings = asked.agg(F.sum("count")).first()[0] or 0
    by_text = asked.groupBy("text_key").agg(
        F.collect_list(F.struct("start", "count", "bucket", "content", "parts")).alias("asked"))

    def fingerprint(batches):
        schema = pa.schema([("bucket", pa.int64()), ("part", pa.int32()), ("content", pa.int64()),
                            ("offsets", pa.binary()), ("prints", pa.binary())])
        for piece in pieces(batches, "text", PIECE_BYTES):
            rows = []
            for text, wanted in zip(piece["text"].to_pylist(), piece["asked"].to_pylist(), strict=True):
                data = _bytes(text)
                for span in wanted:
                    begin = span["start"]
                    prints = Fingerprints(data[begin:begin + span["count"] + LENGTH - 1]).all(LENGTH)
                    part = prints % np.uint64(span["parts"])
                    for p in range(span["parts"]) if span["parts"] == 1 else np.unique(part).tolist():
                        at = np.flatnonzero(part == p)
                        rows.append((span["bucket"], p, span["content"],
                                     b"" if span["parts"] == 1 else at.astype("<i4").tobytes(), prints[at].tobytes()))
                if len(rows) > 5000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def compare(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        packed = rows["prints"].to_pylist()
        lengths = np.array([len(p) // 8 for p in packed])
        prints = np.frombuffer(b"".join(packed), np.uint64)
        offsets = np.concatenate([np.frombuffer(o, "<i4") if o else np.arange(n)
                                  for o, n in zip(rows["offsets"].to_pylist(), lengths, strict=True)])
        order = np.argsort(prints, kind="stable")
        same = prints[order[1:]] == prints[order[:-1]]
        repeated = np.zeros(len(prints), bool)
        repeated[order] = np.append(same, False) | np.append(False, same)
        at = np.flatnonzero(repeated)
        if len(at):
            row = np.repeat(np.arange(len(lengths)), lengths)[at]
            apart = (row[1:] != row[:-1]) | (offsets[at[1:]] != offsets[at[:-1]] + 1)
            first, last = np.flatnonzero(np.append(True, apart)), np.flatnonzero(np.append(apart, True))
            owner = pa.array(row[first])
            yield pa.record_batch([rows["bucket"].combine_chunks().take(owner),
                                   rows["content"].combine_chunks().take(owner),
                                   offsets[at[first]].astype(np.int64), offsets[at[last]].astype(np.int64)],
                                  ["bucket", "content", "first", "last"])

    return (texts_among(docs, by_text, LENGTH).join(by_text, "text_key").select("text", "asked")
            .mapInArrow(fingerprint, "bucket long, part int, content long, offsets binary, prints binary")
            .repartition(1 + int(strings // STRINGS_PER_TASK), "bucket", "part")
            .mapInArrow(compare, "bucket long, content long, first long, last long"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """For each text with repeated strings, the byte ranges they cover: ``text_key, ranges``."""
    found = stored(suffix_spans(docs), "suffix-spans")
    contents = stored(found.groupBy("bucket", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("text_key", "start", "count")).alias("one")), "spans")
    whole = contents.filter("times > 1").select("bucket", "content", F.lit(0).cast("long").alias("first"),
                                                (F.col("one.count") - 1).cast("long").alias("last"))
    settled = stored(whole.unionByName(sort_buckets(docs, contents)).groupBy("bucket", "content").agg(
        F.collect_set(F.struct("first", "last")).alias("parts")), "repeated-strings")
    return (join_splitting_hot_keys(found, settled, ["bucket", "content"])
            .select("text_key", "start", F.explode("parts").alias("part"))
            .groupBy("text_key").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("part.first")).alias("begin"),
                (F.col("start") + F.col("part.last") + LENGTH).alias("end"))).alias("ranges")))


def cut_ranges(text: str | None, ranges: list[dict]) -> tuple[bytes, int]:
    """The text's bytes outside the ranges, and how many separate runs were removed."""
    data, kept, at, runs = (text or "").encode(), [], 0, 0
    for r in sorted(ranges, key=lambda r: r["begin"]):
        if r["begin"] > at or not runs:
            kept.append(data[at:r["begin"]])
            runs += 1
        at = max(at, r["end"])
    return b"".join([*kept, data[at:]]), runs


def remove_repeated(docs: DataFrame) -> DataFrame:
    """The bytes left of every different text that loses some but not all: ``text_key, kept, n_spans``."""
    ranges = stored(repeated_ranges(docs), "ranges")

    def cut(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            left = [cut_ranges(t, r) for t, r in zip(piece["text"].to_pylist(), piece["ranges"].to_pylist(), strict=True)]
            yield pa.record_batch([piece["text_key"].combine_chunks(), pa.array([k for k, _ in left], pa.binary()),
                                   pa.array([n for _, n in left], pa.int64())], ["text_key", "kept", "n_spans"])

    return (texts_among(docs, ranges, LENGTH).join(ranges, "text_key")
            .mapInArrow(cut, "text_key long, kept binary, n_spans long").dropDuplicates(["text_key"]))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Per document how much was removed, in how many runs, and a digest of what is left."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                              F.octet_length(text).cast("long").alias("n_bytes"),
                              F.sha2(text, 256).alias("text_sha256")), "text-digests")
    copied = (rows.filter(F.col("n_bytes") >= LENGTH).groupBy("text_key").count().filter("count > 1")
              .select("text_key", F.lit(0).cast("long").alias("n_kept"), F.lit(1).cast("long").alias("runs"),
                      F.lit(hashlib.sha256(b"").hexdigest()).alias("left_sha256")))
    partly = remove_repeated(docs).select("text_key", F.octet_length("kept").cast("long").alias("n_kept"),
                                          F.col("n_spans").alias("runs"), F.sha2("kept", 256).alias("left_sha256"))
    changed = stored(copied.union(partly.join(copied, "text_key", "left_anti")), "changed-texts")
    return join_splitting_hot_keys(rows, changed, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce(F.col("n_bytes") - F.col("n_kept"), F.lit(0)).alias("n_removed"),
        F.coalesce("runs", F.lit(0)).alias("n_spans"),
        F.coalesce("left_sha256", "text_sha256").alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after removing strings that occur elsewhere too."""
    return clean_documents(read_table(spark, data_dir, "documents"))
