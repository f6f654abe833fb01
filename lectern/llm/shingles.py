"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[ord("A"):ord("Z") + 1] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)[_LOWERED]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = [np.uint64(pow(0xD6E8FEB86659FD93, k, 2**64)) for k in range(1, SHINGLE_WORDS + 1)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """For each text its distinct 5-word shingles as sorted 64-bit hashes.

    Words are runs without ASCII white space, compared with A-Z lower-cased. A
    text of fewer words has its whole sequence as one shingle; one without words
    has none.
    """
    raw = [(t or "").encode() + b"\n" for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    blank = _BLANK[data]
    begins = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    stops = np.flatnonzero(blank & np.append(False, ~blank[:-1]))
    # A word's hash is a polynomial in its bytes, read off running sums.
    sums = np.append(np.uint64(0), np.cumsum(_CODES[data] * _powers(_BASE, len(data))[:-1], dtype=np.uint64))
    words = mixed((sums[stops] - sums[begins]) * _powers(_INVERSE, len(data))[begins])
    starts = np.append(np.searchsorted(begins, np.cumsum(sizes) - sizes), len(begins)).tolist()
    joined = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k, place in enumerate(_PLACES):
        joined += words[k:len(joined) + k] * place
    joined = mixed(joined)
    out = []
    for first, last in zip(starts[:-1], starts[1:], strict=True):
        n = last - first
        if n >= SHINGLE_WORDS:
            out.append(np.unique(joined[first:last - SHINGLE_WORDS + 1]))
        elif n:
            few = sum((words[first + k:first + k + 1] * _PLACES[k] for k in range(n)), np.uint64(n))
            out.append(mixed(few))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set, equal for equal sets."""
    total = mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)
    return int(total.astype(np.int64)) if len(shingles) else 0
