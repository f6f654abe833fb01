"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the plain cases. A semi-Markov conditional random field adds
others: it scores whole candidate spans of up to ``MAX_WORDS`` words by features
that a single word cannot show (digits in all, grouping, check digit, brackets)
and picks boundaries and kinds of all spans in a stretch jointly, by dynamic
programming over segments of bounded length.

The field is fitted on a sample of each kind of span that the patterns find in all
texts, chosen by hash, together with variants (a phone number without its country
code, which the patterns miss, and a card number in groups) and with shortened
numbers that are no personal data. Only stretches of words with digits or an ``@``
are scored. Spans of the patterns always stay; the field's are added where they
overlap none of those.

Offsets count code points and end exclusive. Defined results: NULL and empty
texts have no spans; repeated rows get the same spans; other columns are ignored;
without any example to learn from only the patterns' spans are given.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.batches import pieces
from lectern.llm.storage import stored
from lectern.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
MAX_WORDS = 5
# Longer spans are no examples.
EXAMPLE_LENGTH = 80
PIECE_BYTES = 4 << 20

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails to match from its first digit fails from its later digits too.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNS = re.compile("[0-9@]")
WORD = re.compile(r"\S+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the plain cases, in order."""
    if not text or not SIGNS.search(text):
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() <= 40 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(digits_of(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words with digits or an ``@``, as word positions without outer marks."""
    out, last = [], -2
    at = SIGNS.search(text)
    while at:
        start = at.start()
        while start > 0 and not text[start - 1].isspace():
            start -= 1
        end = WORD.match(text, at.start()).end()
        word = (start, end)
        if out and start == last + 1 and text[last] == " ":
            out[-1].append(word)
        else:
            out.append([word])
        last, at = end, SIGNS.search(text, end)
    return out


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without the punctuation around it."""
    while end > start and text[end - 1] in ".,;:!?\"'<>[]|":
        end -= 1
    while start < end and text[start] in ",;:!?\"'<>[]|":
        start += 1
    return start, end


def span_features(span: str) -> np.ndarray:
    """Features of a whole candidate span."""
    digits = digits_of(span)
    n, short = len(digits), len(span) <= 80
    letters = any(c.isalpha() for c in span)
    groups = re.findall("[0-9]+", span) if short else []
    before, _, after = span.partition("@")
    return np.array([
        1, letters, n == 0, 1 <= n <= 6, 7 <= n <= 8, 9 <= n <= 11, 12 <= n <= 15, 16 <= n <= 19, n > 19,
        span.startswith("+"), "(" in span and ")" in span, span.count("(") != span.count(")"),
        short and 12 <= n <= 19 and not letters and passes_luhn(digits),
        span.count("@") == 1 and bool(before.strip()) and "." in after, span.count("@") > 1,
        len(groups) == 4 and span.count(".") == 3 and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        len(groups) >= 3 and all(len(g) == 4 for g in groups), len(groups) == 1, len(groups) in (3, 4),
        "/" in span or ":" in span or "=" in span, span.count(" ") >= 3, not short], np.float64)


WIDTH = len(span_features("0"))


def segments(text: str, words: list[tuple[int, int]]) -> list[list[tuple[int, tuple[int, int], np.ndarray]]]:
    """For each word the candidate spans ending there: first word, position and features."""
    out = []
    for last in range(len(words)):
        ending = []
        for first in range(max(0, last - MAX_WORDS + 1), last + 1):
            place = trimmed(text, words[first][0], words[last][1])
            ending.append((first, place, span_features(text[place[0]:place[1]])))
        out.append(ending)
    return out


def _scores(weights: np.ndarray, features: np.ndarray, words: int) -> np.ndarray:
    scores = weights @ features
    if words > 1:
        scores[OTHER] = -np.inf
    return scores


def best_spans(weights: np.ndarray, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """The jointly best spans of a stretch, as ``(start, kind, end)``."""
    best, back = [0.0], []
    for last, ending in enumerate(segments(text, words)):
        options = []
        for first, place, features in ending:
            scores = _scores(weights, features, last - first + 1)
            kind = int(scores.argmax())
            options.append((best[first] + scores[kind], first, kind, place))
        top = max(options, key=lambda o: o[0])
        best.append(top[0])
        back.append(top[1:])
    found, at = [], len(words)
    while at:
        first, kind, place = back[at - 1]
        if kind != OTHER and place[1] > place[0]:
            found.append((place[0], kind, place[1]))
        at = first
    return found[::-1]


def fit_field(examples: list[tuple[str, list[tuple[int, int, int]]]], steps: int = 60, rate: float = 0.5,
              decay: float = 1e-3) -> np.ndarray:
    """Fit the weights by gradient ascent on the likelihood of the examples' segmentations.

    An example is a stretch of words and its spans; words outside spans are of kind "other".
    """
    prepared = []
    for text, spans in examples:
        words = [m.span() for m in WORD.finditer(text)]
        table, gold, at = segments(text, words), np.zeros((OTHER + 1, WIDTH)), 0
        marked = {(start, end): kind for start, kind, end in spans}
        while at < len(words):
            for last in range(min(len(words), at + MAX_WORDS) - 1, at - 1, -1):
                place, features = next((p, f) for first, p, f in table[last] if first == at)
                if place in marked or last == at:
                    gold[marked.get(place, OTHER)] += features
                    at = last + 1
                    break
        prepared.append((table, gold))
    weights, total = np.zeros((OTHER + 1, WIDTH)), np.zeros((OTHER + 1, WIDTH))
    for _ in range(steps):
        gradient = -decay * len(prepared) * weights
        for table, gold in prepared:
            gradient += gold - _expected(weights, table)
        gradient /= len(prepared)
        total += gradient ** 2
        weights += rate * gradient / (np.sqrt(total) + 1e-6)
    return weights


def _expected(weights: np.ndarray, table) -> np.ndarray:
    """Expected features of all segmentations, by forward and backward sums."""
    n = len(table)
    scored = [[(first, f, _scores(weights, f, last - first + 1)) for first, _, f in ending]
              for last, ending in enumerate(table)]
    forward = np.full(n + 1, -np.inf)
    forward[0] = 0
    for last, ending in enumerate(scored):
        forward[last + 1] = np.logaddexp.reduce([forward[first] + np.logaddexp.reduce(s) for first, _, s in ending])
    backward = np.full(n + 1, -np.inf)
    backward[n] = 0
    for last in range(n - 1, -1, -1):
        for first, _, s in scored[last]:
            backward[first] = np.logaddexp(backward[first], backward[last + 1] + np.logaddexp.reduce(s))
    out = np.zeros_like(weights)
    for last, ending in enumerate(scored):
        for first, f, s in ending:
            out += np.exp(s + forward[first] + backward[last + 1] - forward[n])[:, None] * f
    return out


def variants(kind: int, span: str) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Training examples made from one found span: itself, a form the patterns miss, and a non-example."""
    out = [(span, [(0, kind, len(span))])]
    digits = digits_of(span)
    if kind == 3 and " " in span:
        local = span.partition(" ")[2]
        out.append((local, [(0, 3, len(local))]))
    if kind == 2:
        grouped = " ".join(digits[i:i + 4] for i in range(0, len(digits), 4))
        out.append((grouped, [(0, 2, len(grouped))]))
        out.append((digits[:-1] + str((int(digits[-1]) + 1) % 10), []))
    if kind == 0:
        out.append((span.partition("@")[0] + "@", []))
    if len(digits) >= 4:
        out += [(digits[:4], []), (digits[:2] + "." + digits[2:4], []), (f"v{digits[:1]}.{digits[1:2]}.{digits[2:3]}", []),
                (f"{digits[:4]}-{digits[:2]}-{digits[1:3]}", []), (f"key={digits}af", [])]
    return out


def train(docs: DataFrame, examples: int = 60) -> np.ndarray | None:
    """Fit the field on ``examples`` of each kind of span that the patterns find in all texts."""
    def find(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            rows = {(k, t[s:e]) for t in piece["text"].to_pylist() for s, k, e in pattern_spans(t)
                    if e - s <= EXAMPLE_LENGTH}
            yield pa.record_batch([pa.array([k for k, _ in rows], pa.int32()),
                                   pa.array([s for _, s in rows], pa.string())], ["kind", "span"])

    found = stored(docs.select("text").filter(F.col("text").rlike("[0-9@]"))
                   .mapInArrow(find, "kind int, span string").distinct(), "personal-data-examples")
    spans = [found.filter(F.col("kind") == k).orderBy(F.xxhash64("span"), "span").limit(examples).collect()
             for k in range(len(KINDS))]
    chosen = [v for rows in spans for r in rows for v in variants(r["kind"], r["span"])]
    return fit_field(chosen) if chosen else None


def all_spans(text: str | None, weights: np.ndarray | None):
    """The patterns' spans, and these together with the field's."""
    base = pattern_spans(text)
    if not text or weights is None or not SIGNS.search(text):
        return base, base
    added = [s for words in stretches(text) for s in best_spans(weights, text, words)
             if not any(s[0] < e and b < s[2] for b, _, e in base)]
    return base, sorted(base + added)


def find_personal_data(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``doc_id, base, spans``: arrays of ``kind, start, end``; ``base`` has the patterns' spans only."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            both = [all_spans(t, weights) for t in piece["text"].to_pylist()]
            columns = [pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x[i]] for x in both],
                                pa.list_(span)) for i in (0, 1)]
            yield pa.record_batch([piece["doc_id"].combine_chunks(), *columns], ["doc_id", "base", "spans"])

    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, base {kind}, spans {kind}")


def _count(kind: str):
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, train(docs))
    counts = [_count(k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
