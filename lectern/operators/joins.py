"""Join helpers that keep hot spots out of shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str,
                              right_key: str, spread_by: Column) -> DataFrame:
    """Left outer equi-join ``left.left_key = right.right_key``.

    In a plain left join every left row with a NULL key hashes to the same
    reducer, so a key that is NULL for a large share of rows turns into one
    straggler task. Here a NULL key is replaced by ``spread_by`` (any
    well-spread string, such as the row's own id) for partitioning only; an
    extra join condition keeps such rows from ever matching. The right side
    keeps only non-NULL keys, and its key column is dropped from the result.
    """
    return left_join_all_spreading_nulls(left, [(right, right_key)], left_key, spread_by)


def left_join_all_spreading_nulls(left: DataFrame, sides, left_key: str,
                                  spread_by: Column) -> DataFrame:
    """Several left joins on the same left key, spreading NULL keys as above.

    ``sides`` is a list of ``(right, right_key)``. The salted key is made once,
    so the left side is shuffled once and every right side that is already
    hash-partitioned on its key (an aggregate on it, say) joins without being
    shuffled again.
    """
    flag, salted = "__null_key", "__join_key"
    out = left.withColumn(flag, F.col(left_key).isNull()).withColumn(
        salted, F.coalesce(F.col(left_key), spread_by.cast("string")))
    for right, right_key in sides:
        rhs = right.filter(F.col(right_key).isNotNull())
        cond = (out[salted] == rhs[right_key]) & ~out[flag]
        out = out.join(rhs, cond, "left").drop(rhs[right_key])
    return out.drop(flag, salted)


# Largest number of rows a side table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def join_small_side(big: DataFrame, small: DataFrame, on, how: str = "inner",
                    max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after counting it.

    Broadcasting removes the shuffle of ``big`` (and with it any hot key on
    its side) but copies ``small`` to every task, so it is done only when
    ``small`` has at most ``max_rows`` rows; beyond that this is a plain
    shuffle join, which adaptive execution may still split or broadcast.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


# A key is hot when it holds more than this share of the big side's rows; there
# can be at most 1 / HOT_KEY_SHARE such keys.
HOT_KEY_SHARE = 0.001


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, keys, how: str = "inner",
                            share: float = HOT_KEY_SHARE, total: int | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys`` when a few keys may dominate ``big``.

    ``small`` must hold at most one row per key, and ``big`` no NULL keys.
    Keys holding more than ``share`` of ``big``'s rows are found with a
    map-side combined count; there are at most ``1 / share`` of them, so their
    rows of ``small`` are broadcast and ``big``'s rows with those keys join
    where they are, without a shuffle. All other keys join by shuffle as usual.
    A key holding a third of all rows thus never lands in a single task.
    ``total``, when the caller knows ``big``'s row count, saves counting it.
    """
    return join_known_hot_keys(big, small, keys, hot_keys(big, keys, share, total), how)


def hot_keys(big: DataFrame, keys, share: float = HOT_KEY_SHARE,
             total: int | None = None) -> DataFrame:
    """Keys holding more than ``share`` of ``big``'s rows (at most ``1 / share`` rows).

    Counted with a map-side combined aggregate; the total, unless given, is
    one number brought to the driver.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    per_key = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    if total is None:
        total = per_key.agg(F.sum("__rows")).first()[0] or 0
    return per_key.filter(F.col("__rows") > share * total).select(*keys)


def join_known_hot_keys(big: DataFrame, small: DataFrame, keys, hot: DataFrame,
                        how: str = "inner") -> DataFrame:
    """Join as :func:`join_splitting_hot_keys` with the hot keys already known.

    Iterative jobs find their hot keys once (say, the hub nodes of a graph)
    and reuse them every round.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    marked = big.join(F.broadcast(hot.withColumn("__hot", F.lit(True))), keys, "left")
    hot_rows = marked.filter(F.col("__hot").isNotNull()).drop("__hot")
    cold_rows = marked.filter(F.col("__hot").isNull()).drop("__hot")
    hot_small = small.join(F.broadcast(hot), keys, "left_semi")
    return (hot_rows.join(F.broadcast(hot_small), keys, how)
            .unionByName(cold_rows.join(small, keys, how)))
