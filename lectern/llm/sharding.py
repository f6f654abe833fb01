"""Sharding a corpus through fixed virtual slots.

Records hash into a fixed number of slots, and a small versioned map sends
slots to shards. Bytes are summed per slot, so the map can give every shard
nearly the same number of bytes, and rebalancing edits the map (and moves the
edited slots' records) instead of hashing everything anew.

Equal texts hash to the same slot and so always share a shard. A slot too heavy to balance
is divided by a second hash of the text into further slots; one text that alone outweighs a
shard's share keeps its shard heavier than the others. Within a slot that holds very many
records, numbers are given out in parts, so that no task sorts all of them.

The map lives in a table of its own, one version after the other. A later run reads the
latest version, edits it where the loads have changed, and stores the next.

Defined results: a NULL text has no bytes and counts one byte like the line
end of any other record; NULL ids and repeated rows are placed like others; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.storage import stored
from lectern.session import fresh_work_path
from lectern.sources.publish import path_exists
from lectern.sources.tables import read_table

SLOTS = 4096
# A slot is heavy, or crowded, above one part in this many of a shard's share of bytes, or of records.
SHARE_PER_SHARD = 16
# Slots that a heavy slot is divided into, and parts that a crowded slot is numbered in.
DIVISIONS = 64

MAP_SCHEMA = "virtual_slot long, shard int, version int"


def hash_to_slots(docs: DataFrame, shards: int, divided: set[int] = frozenset(), slots: int = SLOTS) -> DataFrame:
    """One narrow row per record: ``doc_id, size, text_crc32, row_key, virtual_slot``.

    ``divided`` names slots that an earlier map has divided already; they stay so.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.monotonically_increasing_id().alias("row_key")), "slots")
    slot = F.pmod("text_key", F.lit(slots))
    loads = {r["slot"]: r["bytes"] for r in
             rows.groupBy(slot.alias("slot")).agg(F.sum("size").alias("bytes")).collect()}
    heavy = divided | {s for s, b in loads.items() if b * shards * SHARE_PER_SHARD > sum(loads.values())}
    division = F.pmod(F.floor(F.col("text_key") / slots), F.lit(DIVISIONS)) + 1
    return rows.withColumn("virtual_slot", F.when(slot.isin(list(heavy)), slot + division * slots)
                           .otherwise(slot)).drop("text_key")


def number_in_parts(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with a ``part``: 0 but in crowded slots, whose records are spread over several."""
    records = {r["virtual_slot"]: r["count"] for r in rows.groupBy("virtual_slot").count().collect()}
    crowded = [s for s, n in records.items() if n * shards * SHARE_PER_SHARD > sum(records.values())]
    return rows.withColumn("part", F.when(F.col("virtual_slot").isin(crowded), F.pmod("row_key", F.lit(DIVISIONS)))
                           .otherwise(F.lit(0)))


def rebalance(loads: dict[int, int], shards: int, current: dict[int, int] | None = None,
              tolerance: float = 0.001) -> dict[int, int]:
    """A slot-to-shard map with nearly equal bytes, changing ``current`` as little as needed.

    Unmapped slots (all, for a first map) go heaviest first to the lightest
    shard. Then, while a shard is heavier than the mean by more than
    ``tolerance``, its largest slot that narrows the gap moves to the lightest
    shard. ``loads`` has one entry per slot, so this is small whatever the corpus.
    """
    placed = {slot: shard for slot, shard in (current or {}).items() if shard < shards}
    held = [0] * shards
    for slot, shard in placed.items():
        held[shard] += loads.get(slot, 0)
    lightest = [(bytes_, shard) for shard, bytes_ in enumerate(held)]
    heapq.heapify(lightest)
    for slot in sorted(set(loads) - set(placed), key=lambda s: (-loads[s], s)):
        bytes_, shard = heapq.heappop(lightest)
        placed[slot], held[shard] = shard, bytes_ + loads[slot]
        heapq.heappush(lightest, (held[shard], shard))
    mean = sum(held) / shards
    for _ in range(len(placed)):
        top, low = max(range(shards), key=held.__getitem__), min(range(shards), key=held.__getitem__)
        movable = [s for s, shard in placed.items()
                   if shard == top and 0 < loads.get(s, 0) < held[top] - held[low]]
        if held[top] <= mean * (1 + tolerance) or not movable:
            break
        half = (held[top] - held[low]) / 2
        slot = min(movable, key=lambda s: (abs(loads[s] - half), s))
        placed[slot] = low
        held[top] -= loads[slot]
        held[low] += loads[slot]
    return placed


def map_table(spark: SparkSession, placed: dict[int, int], version: int) -> DataFrame:
    return spark.createDataFrame([(s, k, version) for s, k in sorted(placed.items())], MAP_SCHEMA)


def store_map(spark: SparkSession, placed: dict[int, int], path: str) -> int:
    """Add a version of the map to the table at ``path``; earlier versions stay readable."""
    version = 1 + (latest_map(spark, path)[1] if path_exists(spark, path) else 0)
    map_table(spark, placed, version).coalesce(1).write.mode("append").parquet(path)
    return version


def latest_map(spark: SparkSession, path: str) -> tuple[dict[int, int], int]:
    """The newest slot-to-shard map at ``path`` and its version."""
    table = spark.read.schema(MAP_SCHEMA).parquet(path)
    version = table.agg(F.max("version")).first()[0] or 0
    rows = table.filter(F.col("version") == version).collect()
    return {r["virtual_slot"]: r["shard"] for r in rows}, version


def assign_shards(docs: DataFrame, shards: int, map_path: str) -> DataFrame:
    """Place every record in a shard and number each shard's records from 0.

    The slot map is read from ``map_path`` where one is stored, edited, and stored there as the
    next version. A record's number is its part's offset within the shard plus its rank in the
    part, so no task ever holds a whole shard.
    """
    spark = docs.sparkSession
    current = latest_map(spark, map_path)[0] if path_exists(spark, map_path) else {}
    rows = number_in_parts(hash_to_slots(docs, shards, {s % SLOTS for s in current if s >= SLOTS}), shards)
    counts = (rows.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))
              .orderBy("virtual_slot", "part").collect())
    loads: dict[int, int] = {}
    for r in counts:
        loads[r["virtual_slot"]] = loads.get(r["virtual_slot"], 0) + r["bytes"]
    placed = rebalance(loads, shards, current)
    version = store_map(spark, placed, map_path)
    offsets, filled = [], [0] * shards
    for r in counts:
        shard = placed[r["virtual_slot"]]
        offsets.append((r["virtual_slot"], r["part"], shard, filled[shard]))
        filled[shard] += r["records"]
    offsets = spark.createDataFrame(offsets, "virtual_slot long, part long, shard int, offset long")
    rank = F.row_number().over(Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "row_key"))
    return (rows.withColumn("rank", rank).join(F.broadcast(offsets), ["virtual_slot", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("offset") + F.col("rank") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
                    F.lit(version).alias("map_version")))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8, map_path: str | None = None) -> DataFrame:
    """Every document's shard among ``shards`` of nearly equal bytes.

    Give the same ``map_path`` in every run to keep most documents where they are.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), shards,
                         map_path or fresh_work_path(spark, "slot-map"))
