"""Leaving texts out of a shuffle that the join after it would drop anyway."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the bitmap; its size is fixed whatever the number of keys.
BITS = 1 << 25
PART_BITS = 32768


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap with the slot of every ``text_key`` set."""
    slot = F.pmod("text_key", F.lit(BITS))
    parts = (keys.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    flags = np.zeros(BITS + 2 * PART_BITS, bool)
    for r in parts:
        # Slot 0 has part 0 to itself; parts from 1 on start at slots 1, 32769, ...
        at = np.flatnonzero(np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little"))
        flags[at + (r["part"] - 1) * PART_BITS + 1 if r["part"] else at] = True
    return np.packbits(flags[:BITS])


def texts_among(docs: DataFrame, keys: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``text_key, text`` of texts whose key may be among ``keys``; a join on the key must follow.

    Each task gives a text once however often it reads it. ``text_key`` is the
    text's 64-bit hash.
    """
    wanted = key_bitmap(keys)

    def choose(batches):
        flags, seen = np.unpackbits(wanted), set()
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            keep = flags[keys % BITS].astype(bool)
            for i in np.flatnonzero(keep).tolist():
                keep[i] = keys[i] not in seen
                seen.add(int(keys[i]))
            yield batch.filter(pa.array(keep))

    return keyed_texts(docs, min_bytes).mapInArrow(choose, "text_key long, text string")


def keyed_texts(docs: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``text_key, text`` of every text of at least ``min_bytes`` bytes."""
    return docs.select(F.xxhash64("text").alias("text_key"), "text").filter(F.octet_length("text") >= min_bytes)
