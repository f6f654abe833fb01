"""Properties of the catalog build on generated exports, against a plain-Python build.

Every table here is generated (made up for the test): small key spaces so
that ids repeat, NULLs in every column, and view counts drawn from clean and
junk texts.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lectern.operators.catalog import build_catalog
from lectern.sources.tables import exports_from_frames

from support import normalize

IDS = st.sampled_from(["1", "2", "10", "3"]) | st.none()
KEYS = st.sampled_from(["101", "102", "110", "999"]) | st.none()
TEXT = st.sampled_from(["a", "b", "", " x", "Éa"]) | st.none()
COUNTS = st.sampled_from(["900", "1000", "12 views", "n/a", "", " 42", "-3", "9" * 20, "1,234"]) | st.none()

TALKS = st.lists(st.tuples(IDS, TEXT, TEXT, TEXT, TEXT), max_size=8)
DETAILS = st.lists(st.tuples(IDS, KEYS, TEXT, TEXT, TEXT), max_size=8)
IMAGES = st.lists(st.tuples(IDS, TEXT), max_size=6)
EDGES = st.lists(st.tuples(KEYS, IDS, KEYS, TEXT, TEXT, COUNTS), max_size=12)
TAGS = st.lists(st.tuples(IDS, TEXT), max_size=10)


def leading(text):
    if text is None:
        return None
    m = re.match(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**63 <= value < 2**63 else None


def null_low(values):
    """Sort key putting None below every value, comparing tuples field by field."""
    return tuple((v is not None, v if v is not None else "") for v in values)


def python_catalog(talks, details, images, edges, tags):
    def greatest(rows):
        best = {}
        for r in rows:
            if r[0] is not None and (r[0] not in best or null_low(r) > null_low(best[r[0]])):
                best[r[0]] = r
        return best

    t, d = greatest(talks), greatest(details)
    docs = []
    for tid, (_, slug, speakers, title, url) in t.items():
        det = d.get(tid)
        iid = det[1] if det else None
        urls = [u for i, u in images if i == tid and u is not None]
        incoming = [c for s, _, r, _, _, c in edges if iid is not None and r == iid and c is not None]
        views = max(incoming, key=lambda c: (leading(c) is not None, leading(c) or 0, c)) if incoming else None
        outgoing = [(rid, sl, ti, c) for s, rid, r, sl, ti, c in edges if iid is not None and s == iid]
        carried = [g for i, g in tags if i == tid]
        docs.append((tid, slug, speakers, title, url, iid,
                     det[2] if det else None, det[3] if det else None, det[4] if det else None,
                     min(urls) if urls else None, views,
                     tuple(sorted(outgoing, key=null_low)) if outgoing else None,
                     tuple(sorted(g for g in carried if g is not None)) if carried else None))
    return sorted(docs, key=null_low)


def frames(spark, talks, details, images, edges, tags):
    def df(rows, cols):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return exports_from_frames(
        df(talks, ["id", "slug", "speakers", "title", "url"]),
        df(details, ["id", "interalId", "description", "duration", "publishedAt"]),
        df(images, ["id", "url"]),
        df(edges, ["internalId", "related_id", "relatedId", "slug", "title", "viewedCount"]),
        df(tags, ["id", "tag"]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(TALKS, DETAILS, IMAGES, EDGES, TAGS)
def test_build_matches_python(spark, talks, details, images, edges, tags):
    got = sorted((normalize(r) for r in
                  build_catalog(frames(spark, talks, details, images, edges, tags)).collect()),
                 key=null_low)
    assert got == python_catalog(talks, details, images, edges, tags)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(TALKS, DETAILS, IMAGES, EDGES, TAGS, st.randoms(use_true_random=False))
def test_build_ignores_row_order_and_partitioning(spark, talks, details, images, edges, tags, rnd):
    plain = build_catalog(frames(spark, talks, details, images, edges, tags))
    shuffled = [rnd.sample(rows, len(rows)) for rows in (talks, details, images, edges, tags)]
    exports = frames(spark, *shuffled)
    split = exports_from_frames(*(getattr(exports, n).repartition(3) for n in
                                  ("talks", "details", "images", "related_videos", "tags")))
    assert sorted(map(normalize, plain.collect()), key=null_low) == \
        sorted(map(normalize, build_catalog(split).collect()), key=null_low)
