"""Size-checked broadcasts and skew-safe top-k ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_dir

#: Largest number of rows a side table may have to be broadcast.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``limit`` rows.

    Beyond the limit the plain DataFrame is returned and the join stays a
    shuffle join, which adaptive execution may still turn into a broadcast
    from measured sizes.
    """
    rows = df.limit(limit + 1).count()
    return F.broadcast(df) if rows <= limit else df


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread: Column | None = None,
                    buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (a total order), with ``rank_col``.

    Two phases, so a group with very many rows is not ranked in one task:
    candidates are first ranked within ``(group, bucket)``, where the bucket
    is a hash of ``spread`` (the columns that make rows unique within a
    group), and only the best ``k`` of each bucket go on to the final ranking
    per group. The global top ``k`` of a group are always among them.
    """
    if spread is not None:
        bucket = F.pmod(F.xxhash64(spread), F.lit(buckets))
        w1 = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate (decoded readings, churn events) feeds several
    branches of a plan: each branch then reads the checkpoint instead of
    decoding the log again, and a lost executor recomputes nothing upstream.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
