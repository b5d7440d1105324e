"""Gap-free row numbers within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.common import materialize


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``number``, from 0 in each group by ``order`` (nulls first), and ``size``, the group's rows.

    Rows are sorted over all tasks by group and order, so a large group spans many of them. What
    is left is one row per group and task, which says how many rows of the group came before. Rows
    that are equal in ``order`` are numbered in any order. The sorted rows are kept in the
    checkpoint folder: numbers stay the same however often a lost task runs again.
    """
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    keys = [*group, *order, "_row"]
    placed = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .drop("_row").withColumn("_place", F.monotonically_increasing_id()))
    # The task's number is in the upper bits of the place.
    task = F.shiftright("_place", 33)
    parts = placed.groupBy(*[F.col(c).alias(f"_{c}") for c in group], task.alias("_task")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*[f"_{c}" for c in group])
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("*", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                         F.sum("_rows").over(whole).alias("size"))
    same = task == F.col("_task")
    for column in group:
        same &= F.col(column).eqNullSafe(F.col(f"_{column}"))
    return placed.join(parts, same).select(
        *[c for c in rows.columns if c != "_row"],
        (F.col("_place") - F.col("_first") + F.col("_before")).alias("number"), "size")
