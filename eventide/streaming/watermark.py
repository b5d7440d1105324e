"""Word counts on Spark's own watermark: one streaming plan, whose state Spark evicts by itself.

The watermark is one clock for all partitions and moves between micro-batches. So a late
record is dropped later than by the exact rule of :mod:`eventide.streaming.wordcount`, and the counts
depend on how the input is split. In exchange the plan takes any sink, and more stateful
steps can follow. It suits dashboards and alerts, not published counts that others check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import WINDOW_SECONDS, line_tokens, utf8
from eventide.operators.transforms import threshold_filter


def watermarked_counts(log: DataFrame, grace_seconds: int = 0, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Final counts per word and window, each emitted once: ``window, word, count, last_ts``.

    The watermark follows the tokens: a line without any doesn't move it.
    """
    tokens = log.select("record_ts", F.explode(line_tokens(utf8("payload"))).alias("word")) \
        .withWatermark("record_ts", f"{grace_seconds} seconds")
    return tokens.groupBy(F.window("record_ts", f"{window_seconds} seconds"), "word").agg(
        F.count(F.lit(1)).alias("count"), F.max("record_ts").alias("last_ts"))


def hourly_alerts(counts: DataFrame, limit: int = 5) -> DataFrame:
    """Per word and hour: windows that reached ``limit``, and their highest count. A second stateful step."""
    alerts = threshold_filter(counts, "count", limit).withColumn("at", F.window_time("window"))
    return alerts.groupBy(F.window("at", "1 hour").alias("hour"), "word").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("count").alias("peak_count")).select(
        F.col("hour.start").alias("hour"), "word", "alerts", "peak_count")
