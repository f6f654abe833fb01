"""Ranked search by words: each query's best documents, found group by group.

For one query, documents are grouped by which of its terms they hold, as a bit mask. What
a group can score at most follows from its mask. Groups are scored in descending order of
that bound, and the search ends when no group left can reach the k-th score: the result is
exact, and most documents are never scored.

The documents are read once for a block of queries. Every task packs its documents into
segments that list, for each query term, the documents holding it; these are stored, since
term weights need counts over all documents first. No posting is shuffled, so a term that a
third of all documents hold is no hot key. A task keeps the k best of each query over its
segments, and only those meet in one place.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z
lower-cased. Scores are whole numbers and equal ones rank by ``doc_id``.

Defined results: NULL and empty texts hold no terms; rows without ``doc_id`` take no part;
rows repeating a ``doc_id`` each count and may each rank; queries sharing an ``item_id`` are
one query of their distinct texts; queries without id, terms or matches give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.storage import stored
from lectern.sources.tables import read_table

# Queries and distinct terms of one block; the documents are read once per block.
BLOCK_QUERIES = 4096
BLOCK_TERMS = 100_000
# A segment ends at this many documents or postings.
SEGMENT_DOCUMENTS = 8192
SEGMENT_POSTINGS = 1 << 20
# Documents scored between two looks at the bound.
STRIDE = 64
# Characters of a text split into words at a time.
SLICE = 1 << 20

_KEPT = [b for b in range(256) if b >= 128 or chr(b).isalnum()]
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))

SEGMENT_SCHEMA = ("documents long, words long, doc_ids binary, lengths binary, terms binary, "
                  "sizes binary, holders binary, hits binary")


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    folded, start = text.translate(_FOLD), 0
    while start < len(folded):
        stop = folded.find(b" ", start + SLICE)
        stop = len(folded) if stop < 0 else stop
        yield folded[start:stop].split()
        start = stop


def query_blocks(queries: DataFrame) -> Iterator[dict[int, Counter]]:
    """Blocks of queries as ``{item_id: terms}``, read from one partition at a time."""
    texts = (queries.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .groupBy(F.col("item_id").cast("long")).agg(F.collect_set("text").alias("texts")))
    block, terms = {}, set()
    for row in texts.toLocalIterator():
        counts = Counter(w for t in row["texts"] for part in words_of(t.encode()) for w in part)
        if not counts:
            continue
        block[row["item_id"]] = counts
        terms.update(counts)
        if len(block) >= BLOCK_QUERIES or len(terms) >= BLOCK_TERMS:
            yield block
            block, terms = {}, set()
    if block:
        yield block


def pack_segments(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Segments of documents with the postings of the terms in ``numbers``."""
    def pack(batches):
        ids, lengths, terms, holders, hits = [], [], [], [], []

        def segment():
            term = np.array(terms, np.int32)
            order = np.argsort(term, kind="stable")
            distinct, sizes = np.unique(term, return_counts=True)
            columns = [np.array(ids, np.int64), np.array(lengths, np.int64), distinct, sizes.astype(np.int32),
                       np.array(holders, np.int32)[order], np.array(hits, np.int32)[order]]
            return pa.record_batch([pa.array([sum(n > 0 for n in lengths)], pa.int64()),
                                    pa.array([sum(lengths)], pa.int64()),
                                    *[pa.array([c.tobytes()], pa.binary()) for c in columns]],
                                   ["documents", "words", "doc_ids", "lengths", "terms", "sizes", "holders", "hits"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                length, found = 0, Counter()
                for words in words_of(text.as_py() or b""):
                    length += len(words)
                    found.update(map(numbers.get, words))
                found.pop(None, None)
                terms.extend(found)
                hits.extend(found.values())
                holders.extend([len(ids)] * len(found))
                ids.append(doc_id)
                lengths.append(length)
                if len(ids) >= SEGMENT_DOCUMENTS or len(terms) >= SEGMENT_POSTINGS:
                    yield segment()
                    for column in (ids, lengths, terms, holders, hits):
                        column.clear()
        if ids:
            yield segment()

    return (docs.filter("doc_id IS NOT NULL")
            .select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(pack, SEGMENT_SCHEMA))


def term_weights(segments: DataFrame, n_terms: int, documents: int) -> np.ndarray:
    """Each term's weight, from the number of documents that hold it."""
    def count(batches):
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms, sizes in zip(batch["terms"].to_pylist(), batch["sizes"].to_pylist(), strict=True):
                held[np.frombuffer(terms, "<i4")] += np.frombuffer(sizes, "<i4")
        term = np.flatnonzero(held)
        yield pa.record_batch([pa.array(term), pa.array(held[term])], ["term", "documents"])

    held = [0] * n_terms
    for r in (segments.select("terms", "sizes").mapInArrow(count, "term long, documents long")
              .groupBy("term").agg(F.sum("documents").alias("documents")).collect()):
        held[r["term"]] = r["documents"]
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held], np.int64)


class Segment:
    """One segment's postings with the score that each adds."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, words: int):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.doc_ids, lengths = read("doc_ids", "<i8"), read("lengths", "<i8")
        self.terms, sizes = read("terms", "<i4"), read("sizes", "<i4")
        self.holders, hits = read("holders", "<i4"), read("hits", "<i4").astype(np.int64)
        self.starts = np.append(0, np.cumsum(sizes))
        if len(lengths) and 25 * int(lengths.max()) * documents > 2**63 - 1:
            lengths = lengths.astype(object)
        damping = (75 + (25 * lengths * documents) // max(1, words)).astype(np.int64)
        self.gains = np.repeat(weights[self.terms], sizes) * (
            1_000_000_000 * hits // (1000 * hits + 12 * damping[self.holders]))
        self.most = np.maximum.reduceat(self.gains, self.starts[:-1]) if len(hits) else self.gains

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents holding the ``term``-th listed term, ascending, and what it adds to each."""
        span = slice(self.starts[term], self.starts[term + 1])
        return self.holders[span], self.gains[span]

    def best(self, terms: np.ndarray, repeats: np.ndarray, top: tuple, k: int) -> tuple:
        """The ``k`` best ``(scores, ids)`` among ``top`` and this segment's documents."""
        at = np.searchsorted(self.terms, terms)
        listed = at < len(self.terms)
        listed[listed] = self.terms[at[listed]] == terms[listed]
        at, repeats = at[listed], repeats[listed]
        useful = self.most[at] > 0
        at, repeats = at[useful], repeats[useful]
        if not len(at):
            return top
        masks = np.zeros((-(-len(at) // 64), len(self.doc_ids)), np.uint64)
        for bit, term in enumerate(at.tolist()):
            masks[bit // 64, self.postings(term)[0]] |= np.uint64(1 << bit % 64)
        group = np.zeros(len(self.doc_ids), np.int64)
        for word in masks:
            values, inner = np.unique(word, return_inverse=True)
            _, example, group = np.unique(group * len(values) + inner, return_index=True, return_inverse=True)
        bound = np.zeros(len(example), np.int64)
        for bit, most in enumerate((repeats * self.most[at]).tolist()):
            bound += (masks[bit // 64, example] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64) * most

        scores, ids = top
        # A group that cannot reach the k-th score so far is left out before any sorting.
        floor = max(1, scores[k - 1] if len(scores) >= k else 1)
        reachable = np.flatnonzero(bound[group] >= floor)
        limit = bound[group[reachable]]
        order = np.argsort(-limit, kind="stable")
        reachable, limit = reachable[order], limit[order]
        for start in range(0, len(reachable), STRIDE):
            if len(scores) >= k and limit[start] < scores[k - 1]:
                break
            chosen = np.sort(reachable[start:start + STRIDE])
            sums = np.zeros(len(chosen), np.int64)
            for term, times in zip(at.tolist(), repeats.tolist(), strict=True):
                holders, gains = self.postings(term)
                spot = np.minimum(np.searchsorted(holders, chosen), len(holders) - 1)
                sums += np.where(holders[spot] == chosen, gains[spot], 0) * times
            scores = np.append(scores, sums[sums > 0])
            ids = np.append(ids, self.doc_ids[chosen[sums > 0]])
            first = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[first], ids[first]
        return scores, ids


def search_block(docs: DataFrame, block: dict[int, Counter], k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` of one block of queries."""
    numbers = {w: i for i, w in enumerate(sorted(set().union(*block.values())))}
    queries = [(item, np.array([numbers[w] for w in terms], np.int32), np.array(list(terms.values()), np.int64))
               for item, terms in block.items()]
    segments = stored(pack_segments(docs, numbers), "search-segments")
    documents, words = segments.agg(F.sum("documents"), F.sum("words")).first()
    weights = term_weights(segments, len(numbers), documents or 0)

    def rank(batches):
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        tops = [nothing] * len(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                segment = Segment(batch.slice(i, 1).to_pylist()[0], weights, documents, words)
                tops = [segment.best(terms, repeats, top, k)
                        for (_, terms, repeats), top in zip(queries, tops, strict=True)]
        items = np.repeat([q[0] for q in queries], [len(s) for s, _ in tops])
        scores, ids = (np.concatenate(c) for c in zip(*tops, strict=True))
        yield pa.record_batch([pa.array(items, pa.int64()), pa.array(ids), pa.array(scores)],
                              ["item_id", "doc_id", "score"])

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (segments.mapInArrow(rank, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents (``doc_id, text``) of every query (``item_id, text``)."""
    found = None
    for block in query_blocks(queries):
        # Each block is stored, so that a long list of queries does not build up one huge plan.
        part = stored(search_block(docs, block, k), "search-results")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
