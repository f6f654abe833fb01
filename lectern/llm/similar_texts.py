"""Groups of near-duplicate texts by an exact join on word-shingle sets.

Two texts are linked when the Jaccard similarity of their shingle sets is at
least 0.8; a group is everything linked directly or through others.

The join avoids comparing most pairs by how sets relate to each other:

* Equal sets are one set to the join, whatever the number of texts behind it.
* Shingles have one global order, very frequent ones last. Linked sets must share
  one of their first fifth of shingles, so only those are indexed. The index
  lists hold each set's size and the shingle's position in it; a list entry whose
  size or position rules a link out is skipped, and so is a pair that the
  preceding shingle's list already has.
* A set highly similar to another inherits its answers. Sets in a long list are first
  compared with a few leaders only; sets that this puts in one group are never
  compared with each other, so a large group of near-copies costs no pair of all its
  members. A set left outside such a group is compared with the group as a whole, in blocks
  of members, and joins it by any one link; other pairs in long lists are all compared.

Sets are 64-bit hashes of shingles, so results are exact up to hash collisions.

Defined results: NULL, empty and blank texts have no shingles and link with
nothing, not even each other; repeated rows are equal texts; a NULL id can be in a
group but never names it unless all its ids are NULL; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.batches import pieces, runs
from lectern.llm.key_filter import texts_among
from lectern.llm.shingles import mixed, set_key, shingle_sets
from lectern.llm.storage import stored
from lectern.operators.components import connected_components
from lectern.operators.joins import join_splitting_hot_keys
from lectern.sources.tables import read_table

# Similarity of linked sets, in hundredths.
SIMILARITY = 80

PIECE_BYTES = 2 << 20
# A shingle is frequent when more than one in this many texts of a stretch has it. Per stretch
# of texts at most (shingles per text x this) are, so the list does not grow with the corpus.
FREQUENT_ONE_IN = 10_000
STRETCH_SHINGLES = 6_000_000

POSTINGS_PER_TASK = 500_000

# Lists of more sets than this are searched in two steps: with a few leaders, then in full
# for sets that this leaves in different groups.
LONG_LIST = 32
LEADERS = range(12)
POSTING = ["shingle", "previous", "set_key", "n", "position"]
BLOCK_PAIRS = 1 << 20
# Shingles of the sets of a group that are compared at a time.
BLOCK_SHINGLES = 16_384

# Hashes below this, a fifth of all, are in a set's sample.
SAMPLED_BELOW = np.uint64(2**64 // 5)


def prefix_length(n: int) -> int:
    """How many first shingles of a set of ``n`` are indexed."""
    return n - (n * SIMILARITY + 99) // 100 + 1


def summarise_sets(docs: DataFrame) -> DataFrame:
    """One row per text with its set's key and size, and rows listing frequent shingles.

    Text rows have ``doc_id, text_key, n_shingles, set_key``; the others have only ``frequent``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_key", pa.int64()), ("frequent", pa.binary())])

    def summarise(batches):
        held, texts = [], 0

        def report():
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = values[counts > max(3, texts / FREQUENT_ONE_IN)]
            return pa.record_batch([[None], [None], [None], [None], [often.tobytes()]], schema=schema)

        for piece in pieces(batches, "text", PIECE_BYTES):
            sets = shingle_sets(piece["text"].to_pylist())
            yield pa.table([piece["doc_id"], piece["text_key"], np.array([len(s) for s in sets], np.int64),
                            np.array([set_key(s) for s in sets], np.int64),
                            pa.nulls(len(sets), pa.binary())], schema=schema).combine_chunks().to_batches()[0]
            held.append(np.concatenate(sets))
            texts += len(sets)
            if sum(map(len, held)) > STRETCH_SHINGLES:
                yield report()
                held, texts = [], 0
        if held:
            yield report()

    return _texts(docs).mapInArrow(
        summarise, "doc_id long, text_key long, n_shingles long, set_key long, frequent binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))


def frequent_shingles(summary: DataFrame, limit: int = 1_000_000) -> np.ndarray:
    """The shingles reported most often, sorted; at most ``limit``, which affects speed only."""
    def spread(batches):
        for batch in batches:
            for packed in batch["frequent"].to_pylist():
                yield pa.record_batch([np.frombuffer(packed, np.int64)], ["shingle"])

    reports = summary.filter("frequent IS NOT NULL").select("frequent").mapInArrow(spread, "shingle long")
    most = reports.groupBy("shingle").count().orderBy(F.desc("count"), "shingle").limit(limit)
    return np.sort(most.select("shingle").toArrow()["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def index_postings(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The first shingles of every set: ``shingle, previous, set_key, n, position``."""
    def post(batches):
        seen: set[int] = set()
        for piece in pieces(batches, "text", PIECE_BYTES):
            chosen, keys, sizes = [], [], []
            for shingles in shingle_sets(piece["text"].to_pylist()):
                key = set_key(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                n = prefix_length(len(shingles))
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    often = frequent[at] == shingles
                    shingles = np.concatenate([shingles[~often], shingles[often]])
                chosen.append(shingles[:n])
                keys.append(key)
                sizes.append(len(shingles))
            if not chosen:
                continue
            lengths = np.array([len(c) for c in chosen])
            position = runs(np.zeros(len(lengths), np.int64), lengths).astype(np.int32)
            shingle = np.concatenate(chosen).view(np.int64)
            previous = np.where(position > 0, np.append(0, shingle[:-1] >> 32), 0).astype(np.int32)
            yield pa.record_batch([shingle, previous, np.repeat(np.array(keys, np.int64), lengths),
                                   np.repeat(np.array(sizes, np.int32), lengths), position],
                                  ["shingle", "previous", "set_key", "n", "position"])

    return docs.select("text").mapInArrow(
        post, "shingle long, previous int, set_key long, n int, position int")


def _entries(batches, columns: list[str]) -> np.ndarray:
    """Index entries of lists with several sets, as one array with named fields; a set counts once in each.

    ``label`` is the group of the entry's set, at first the set itself.
    """
    held = {c: [] for c in columns}
    for batch in batches:
        for c in columns:
            held[c].append(batch[c].to_numpy())
    entries = np.empty(sum(map(len, held[columns[0]])), [(c, np.int64) for c in [*POSTING, "label"]])
    for c in columns:
        if held[c]:
            entries[c] = np.concatenate(held.pop(c))
    if "label" not in columns:
        entries["label"] = entries["set_key"]
    entries = entries[np.lexsort((entries["set_key"], entries["n"], entries["shingle"]))]
    again = (entries["shingle"][1:] == entries["shingle"][:-1]) & (entries["set_key"][1:] == entries["set_key"][:-1])
    entries = entries[np.append(True, ~again)[:len(entries)]]
    lengths = _lists(entries)[1]
    return entries[np.repeat(lengths > 1, lengths)]


def _lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each shingle's list starts in the sorted entries, and its length."""
    starts = np.flatnonzero(np.append(True, entries["shingle"][1:] != entries["shingle"][:-1])[:len(entries)])
    return starts, np.diff(np.append(starts, len(entries)))


def _linkable(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether the sets of two entries are in different groups and their sizes and positions allow a link."""
    shared = np.minimum(x["n"] - x["position"], y["n"] - y["position"])
    return ((x["label"] != y["label"])
            & (100 * np.minimum(x["n"], y["n"]) >= SIMILARITY * np.maximum(x["n"], y["n"]))
            & ((100 + SIMILARITY) * shared >= SIMILARITY * (x["n"] + y["n"])))


def _listed_before(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether the preceding shingle's list has both sets too."""
    return (x["position"] > 0) & (y["position"] > 0) & (x["previous"] == y["previous"])


def _distinct_pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    x, y = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*found, strict=True)) if found else (
        np.empty(0, np.int64), np.empty(0, np.int64))
    low, high = np.minimum(x, y), np.maximum(x, y)
    order = np.lexsort((high, low))
    low, high = low[order], high[order]
    new = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[:len(low)]
    return pa.record_batch([low[new], high[new]], ["a", "b"])


def pairs_in_lists(entries: np.ndarray) -> pa.RecordBatch:
    """All pairs of sets that share a list and may be linked."""
    at, found = np.arange(len(entries)), []
    for step in range(1, len(entries)):
        at = at[at + step < len(entries)]
        x, y = entries[at], entries[at + step]
        # Lists are sorted by size, so past the first entry that is too large all others are too.
        near = (x["shingle"] == y["shingle"]) & (100 * x["n"] >= SIMILARITY * y["n"])
        at, x, y = at[near], x[near], y[near]
        if not len(at):
            break
        keep = _linkable(x, y) & ~_listed_before(x, y)
        found.append((x["set_key"][keep], y["set_key"][keep]))
    return _distinct_pairs(found)


def pairs_with_leaders(entries: np.ndarray, turns: range) -> pa.RecordBatch:
    """Pairs of each list's leaders, one a turn, with sets that have the same preceding shingle.

    A leader has the least hash of its key, so lists of much the same sets agree on it.
    """
    starts, lengths = _lists(entries)
    found = []
    for turn in turns if len(entries) else ():
        rank = mixed(entries["set_key"].view(np.uint64) + np.uint64(turn))
        first = rank == np.repeat(np.minimum.reduceat(rank, starts), lengths)
        leader = np.repeat(np.flatnonzero(first), lengths)
        keep = np.flatnonzero(entries["previous"][leader] == entries["previous"])
        x, y = entries[leader[keep]], entries[keep]
        keep = _linkable(x, y)
        pairs = _distinct_pairs([(x["set_key"][keep], y["set_key"][keep])])
        found.append((pairs["a"].to_numpy(), pairs["b"].to_numpy()))
    return _distinct_pairs(found)


def pairs_across_groups(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What is left to compare in each list: ``a, b`` for two sets, ``a, label`` for a set and a group.

    The group is the list's largest one; a set outside it is compared with all its members later,
    without a pair for each. Only sets that may link with one of them by size and position count.
    """
    found, near = [], []
    for start, length in zip(*_lists(entries), strict=True):
        part = entries[start:start + length]
        groups, counts = np.unique(part["label"], return_counts=True)
        if len(groups) == 1:
            continue
        inside = part["label"] == groups[np.argmax(counts)]
        rest, largest = part[~inside], part[inside]
        for one in (rest, largest):
            rows = max(1, BLOCK_PAIRS // max(1, len(one)))
            for block in (rest[i:i + rows] for i in range(0, len(rest), rows)):
                x, y = np.repeat(block, len(one)), np.tile(one, len(block))
                keep = _linkable(x, y) & ~_listed_before(x, y)
                if one is largest:
                    chosen = np.unique(x["set_key"][keep])
                    near.append((chosen, np.full(len(chosen), largest["label"][0])))
                else:
                    keep &= x["set_key"] < y["set_key"]
                    found.append((x["set_key"][keep], y["set_key"][keep]))
    pairs = _distinct_pairs(found)
    yield pa.record_batch([*pairs.columns, pa.nulls(len(pairs), pa.int64())], ["a", "b", "label"])
    if near:
        near = np.unique(np.stack([np.concatenate(side) for side in zip(*near, strict=True)], 1), axis=0)
        yield pa.record_batch([near[:, 0].copy(), pa.nulls(len(near), pa.int64()), near[:, 1].copy()], ["a", "b", "label"])


def first_candidates(postings: DataFrame, tasks: int) -> DataFrame:
    """Pairs ``a, b`` to compare first, and the entries of long lists for the second search.

    Short lists give all their pairs, long ones only those with their leaders.
    """
    def search(batches):
        entries = _entries(batches, POSTING)
        lengths = _lists(entries)[1]
        long = np.repeat(lengths > LONG_LIST, lengths)
        for pairs in (pairs_in_lists(entries[~long]), pairs_with_leaders(entries[long], LEADERS)):
            yield pa.record_batch([*pairs.columns, *[pa.nulls(len(pairs), pa.int64())] * 5], ["a", "b", *POSTING])
        left = entries[long]
        yield pa.record_batch([*[pa.nulls(len(left), pa.int64())] * 2, *[left[f].copy() for f in POSTING]],
                              ["a", "b", *POSTING])

    return postings.repartition(tasks, "shingle").mapInArrow(
        search, "a long, b long, " + ", ".join(f"{f} long" for f in POSTING))


def open_candidates(entries: DataFrame, groups: DataFrame, tasks: int) -> DataFrame:
    """What :func:`pairs_across_groups` finds in long lists, given the ``groups`` so far."""
    fields = [*POSTING, "label"]

    def find(batches):
        yield from pairs_across_groups(_entries(batches, fields))

    labelled = entries.join(groups.select(F.col("node").alias("set_key"), "component"), "set_key", "left").withColumn(
        "label", F.coalesce("component", "set_key"))
    return (labelled.select(*fields).repartition(tasks, "shingle")
            .mapInArrow(find, "a long, b long, label long").distinct())


def in_blocks(rows: DataFrame) -> DataFrame:
    """Each label's sets in blocks of about ``BLOCK_SHINGLES``: ``label, blocks, block, sets``."""
    sizes = rows.groupBy("label").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    return (join_splitting_hot_keys(rows, sizes, "label")
            .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
            .groupBy("label", "blocks", "block").agg(F.collect_list(F.struct("set_key", "text")).alias("sets")))


def links_to_groups(near: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between the sets ``a`` of ``near`` and members of the groups named beside them.

    A set joins a group by any one link, so a block of members gives each set one link at most.
    """
    def find(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.array([m["set_key"] for m in row["members"]])
                members = shingle_sets([m["text"] for m in row["members"]])
                outside = shingle_sets([m["text"] for m in row["sets"]])
                sizes = np.array([len(m) for m in members])
                starts, listed = np.cumsum(sizes) - sizes, np.concatenate(members)
                links = []
                for one, shingles in zip(row["sets"], outside, strict=True):
                    at = np.minimum(np.searchsorted(shingles, listed), len(shingles) - 1)
                    shared = np.add.reduceat((shingles[at] == listed).astype(np.int64), starts)
                    linked = np.flatnonzero(100 * shared >= SIMILARITY * (len(shingles) + sizes - shared))
                    links += [(one["set_key"], int(keys[m])) for m in linked[:1]]
                yield pa.record_batch([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    near = stored(near, "near-groups")
    texts = sets.select("set_key", "text", "n")
    labels = near.select("label").distinct()
    members = in_blocks(groups.select(F.col("node").alias("set_key"), F.col("component").alias("label"))
                        .join(labels, "label", "left_semi").join(texts, "set_key")).withColumnRenamed("sets", "members")
    members = stored(members, "group-blocks")
    counts = members.select("label", F.col("blocks").alias("member_blocks")).distinct()
    outside = in_blocks(near.withColumnRenamed("a", "set_key").join(texts, "set_key")).select("label", "sets")
    # Every block of members has a key of its own, so a large group is spread over many tasks.
    spread = outside.join(counts, "label").select(
        "label", "sets", F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("block"))
    return spread.join(members.drop("blocks"), ["label", "block"]).select("sets", "members").mapInArrow(find, "a long, b long")


def with_samples(sets: DataFrame) -> DataFrame:
    """Adds each set's size and its shingles with the lowest hashes: ``set_key, text, n, sample``."""
    def sample(batches):
        for piece in pieces(batches, "text", PIECE_BYTES):
            found = shingle_sets(piece["text"].to_pylist())
            low = [(s[:np.searchsorted(s, SAMPLED_BELOW)] >> np.uint64(16)).astype(np.uint32) for s in found]
            yield from (piece.append_column("n", pa.array([len(s) for s in found], pa.int64()))
                        .append_column("sample", pa.array([np.unique(s).tobytes() for s in low], pa.binary()))
                        .combine_chunks().to_batches())

    return sets.select("set_key", "text").mapInArrow(sample, "set_key long, text string, n long, sample binary")


def not_ruled_out(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that may still be linked when their samples are compared.

    A shingle in one sample only is in one set only, so samples bound the similarity from above.
    """
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y, n, m in zip(*(batch[c].to_pylist() for c in ("x", "y", "n", "m")), strict=True):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                shared = min(n - len(x) + both, m - len(y) + both)
                keep.append(100 * shared >= SIMILARITY * (n + m - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_key").alias("a"), "n", F.col("sample").alias("x"))
    right = sets.select(F.col("set_key").alias("b"), F.col("n").alias("m"), F.col("sample").alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y", "n", "m")
            .mapInArrow(compare, "a long, b long"))


def compare_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose similarity reaches the threshold.

    Texts travel instead of their sets, which take several times the space, and
    only for pairs that the samples leave open.
    """
    def sets_of(keys, texts):
        # Pairs arrive sorted by one side, whose texts repeat.
        _, first, which = np.unique(keys.to_numpy(), return_index=True, return_inverse=True)
        found = shingle_sets(texts.take(pa.array(first)).to_pylist())
        return [found[i] for i in which]

    def verify(batches):
        for piece in pieces(batches, "left", PIECE_BYTES):
            linked = []
            for x, y in zip(sets_of(piece["a"], piece["left"]), sets_of(piece["b"], piece["right"]), strict=True):
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                linked.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
            yield from piece.select(["a", "b"]).filter(pa.array(linked, pa.bool_())).to_batches()

    open_pairs = stored(not_ruled_out(pairs, sets), "open-pairs")
    both = (open_pairs.join(sets.select(F.col("set_key").alias("a"), F.col("text").alias("left")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("text").alias("right")), "b"))
    return both.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def group_sets(docs: DataFrame, summary: DataFrame) -> DataFrame:
    """The group of every set that is linked with another: ``node, component``."""
    texts = summary.filter("set_key IS NOT NULL AND n_shingles > 0")
    indexed = texts.agg(F.sum(F.col("n_shingles") * (100 - SIMILARITY) / 100 + 1)).first()[0] or 0
    tasks = 1 + int(indexed // POSTINGS_PER_TASK)
    found = stored(first_candidates(index_postings(docs, frequent_shingles(summary)), tasks), "candidates")
    pairs = found.filter("a IS NOT NULL").select("a", "b").distinct()
    entries = found.filter("set_key IS NOT NULL").drop("a", "b")
    members = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).union(entries.select("set_key"))
    wanted = stored(texts.join(members.distinct(), "set_key", "left_semi").groupBy("set_key")
                    .agg(F.min("text_key").alias("text_key")), "wanted-texts")
    # A wanted set has one text key, so the join's partitioning serves to drop repeated texts too.
    sets = stored(with_samples(texts_among(docs, wanted).join(wanted, "text_key").dropDuplicates(["text_key"])),
                  "candidate-texts")
    groups = _grouped(compare_sets(pairs, sets))
    left = stored(open_candidates(entries, groups, tasks), "open-candidates")
    links = compare_sets(left.filter("b IS NOT NULL").select("a", "b"), sets).union(
        links_to_groups(left.filter("b IS NULL").select("a", "label"), groups, sets))
    return _grouped(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _grouped(links: DataFrame) -> DataFrame:
    return stored(connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "groups")


def group_similar(docs: DataFrame) -> DataFrame:
    """Every text's group: ``doc_id, n_shingles, component_id, text_key``."""
    summary = stored(summarise_sets(docs), "shingle-sets")
    groups = group_sets(docs, summary)
    texts = summary.filter("set_key IS NOT NULL").drop("frequent")
    named = (texts.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
             .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("component", F.coalesce("component", "set_key")))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = stored(join_splitting_hot_keys(named, first, "component").select("set_key", "component_id"), "set-groups")
    with_words = join_splitting_hot_keys(texts.filter("n_shingles > 0"), ids, "set_key")
    return (with_words.unionByName(texts.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", "text_key"))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """The documents left when each group keeps the one that names it, all columns kept.

    Rows that share the naming id all stay; texts without words do too.
    """
    found = stored(group_similar(docs), "similar")
    dropped = found.filter("component_id <> doc_id OR (component_id IS NOT NULL AND doc_id IS NULL)").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    return docs.join(dropped, same, "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near-duplicates."""
    return group_similar(read_table(spark, data_dir, "documents")).drop("text_key")
