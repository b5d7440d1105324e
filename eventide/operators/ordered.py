"""Order-dependent operators that stay parallel on hot keys.

Several jobs need, per key and in a total order, the previous row's values or
the running maximum of the rows before. A window partitioned by the key alone
puts every row of a key into one task; with one slot or one log partition
holding a third of the data that task would sort a third of the data.

These helpers cut each key's order into *blocks* (for example ten minutes of
event time or 65,536 offsets) and work in two levels:

1. a window partitioned by ``(key, block)`` computes the in-block answer, and
2. a per-block summary (one row per key and block, small) gives each block
   the carry from the blocks before it, joined back on ``(key, block)``.

The block must be monotone in the order (a later row never has a smaller
block), which holds for blocks derived from the leading order column.
The summary join is left to adaptive execution: it becomes a broadcast when
the summary is measured small, and a sort-merge join on the already
co-partitioned ``(key, block)`` otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default block of time-ordered sequences, in seconds.
TIME_BLOCK_SECONDS = 600
#: Default block of offset-ordered sequences, in offsets.
OFFSET_BLOCK = 1 << 16


def time_block(ts, seconds: int = TIME_BLOCK_SECONDS) -> Column:
    """Block number of a timestamp: whole ``seconds`` since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def offset_block(offset, size: int = OFFSET_BLOCK) -> Column:
    """Block number of a log offset."""
    offset = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(offset / F.lit(size)).cast("long")


def _with_block(df: DataFrame, block) -> tuple[DataFrame, str]:
    """Attach the block column; a block given as an existing column's name is used as is.

    Reusing the column keeps its identity, so a second pass over data already
    partitioned by ``(key, block)`` is recognized as co-partitioned and not
    shuffled again.
    """
    if isinstance(block, str) and block in df.columns:
        return df, block
    return df.withColumn("_blk", block), "_blk"


def _sort_cols(order: Sequence, descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc() if descending else c.asc() for c in cols]


def _carry_join(inner: DataFrame, carry: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    """Left-join the per-block carry on (keys, block).

    Plain equality on the same columns the window partitioned by, so the big
    side keeps its partitioning and only the small carry table moves. Keys
    must therefore be non-null (slot ids, topics and partitions are).
    The carry's columns are renamed first: both sides derive from the same
    input, and distinct names keep the join condition unambiguous.
    """
    renamed = carry.select(*[F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)],
                           F.col(block).alias("_cblk"), F.col("_carry"))
    cond = F.col(block) == F.col("_cblk")
    for i, k in enumerate(keys):
        cond = cond & (F.col(k) == F.col(f"_ck{i}"))
    return inner.join(renamed, cond, "left")


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence,
                    block: Column | str, cols: Sequence[str], prefix: str = "prev_",
                    has_prev: str = "has_prev", descending: bool = False) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the preceding row of the same key.

    ``keys`` must not be null. ``has_prev`` tells a first row (no predecessor) from a predecessor whose
    value is null. ``order`` must be a total order within a key. With
    ``descending=True`` the "previous" row is the next one in ``order``
    (a lead instead of a lag).
    """
    data, blk = _with_block(df, block)
    sort = _sort_cols(order, descending)
    w_in = Window.partitionBy(*keys, blk).orderBy(*sort)
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    inner = data.select(
        "*",
        F.lag(packed).over(w_in).alias("_lag"),
    )
    # Last row of every (key, block), then the last row of the nearest
    # earlier block with rows: a small table, one row per key and block.
    order_struct = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}")
                              for i, c in enumerate(order)])
    last = F.max_by(packed, order_struct) if not descending else F.min_by(packed, order_struct)
    # Aggregated from the windowed rows, which are already partitioned by
    # (key, block): the summary needs no shuffle of its own.
    summary = inner.groupBy(*keys, blk).agg(last.alias("_last"))
    w_blocks = Window.partitionBy(*keys).orderBy(F.col(blk).desc() if descending else F.col(blk).asc())
    carry = summary.select(*[F.col(k) for k in keys], F.col(blk),
                           F.lag("_last").over(w_blocks).alias("_carry"))
    carry = carry.where(F.col("_carry").isNotNull())
    joined = _carry_join(inner, carry, keys, blk)
    prev = F.coalesce(F.col("_lag"), F.col("_carry"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[prev[c].alias(prefix + c) for c in cols],
        prev.isNotNull().alias(has_prev),
    )
    return out


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence,
                       block: Column | str, value: str, out: str) -> DataFrame:
    """Add ``out``: the highest ``value`` among the rows before each row of its key.

    Null for a key's first row. Used for event-time clocks (stream time) and
    out-of-order detection along log offsets.
    """
    data, blk = _with_block(df, block)
    w_in = (Window.partitionBy(*keys, blk).orderBy(*_sort_cols(order, False))
            .rowsBetween(Window.unboundedPreceding, -1))
    inner = data.select("*", F.max(value).over(w_in).alias("_in_block"))
    summary = inner.groupBy(*keys, blk).agg(F.max(value).alias("_block_max"))
    w_blocks = (Window.partitionBy(*keys).orderBy(blk)
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*[F.col(k) for k in keys], F.col(blk),
                           F.max("_block_max").over(w_blocks).alias("_carry"))
    carry = carry.where(F.col("_carry").isNotNull())
    joined = _carry_join(inner, carry, keys, blk)
    return joined.select(*[F.col(c) for c in df.columns],
                         F.greatest(F.col("_in_block"), F.col("_carry")).alias(out))
