"""Tumbling event-time windows, late data and final-only results (batch form).

Semantics of the word count, per text record:

* Tokens are the lower-cased line split on spaces (:mod:`eventide.functions.text`).
* Windows are ``[start, start + size)`` aligned to the epoch, by ``record_ts``.
* Stream time is kept per log partition: a record's *clock* is the highest
  ``record_ts`` among the earlier (lower-offset) token-bearing records of its
  partition. A token-bearing record whose window end plus grace is at or
  before its clock is *late*, and all its tokens are dropped. Records without
  tokens never move the clock and are never late.
* A ``(word, window)`` is final (emitted) once its window end plus grace is at
  or before the highest ``record_ts`` of all token-bearing records; later
  windows are still open and are held back.

The streaming form lives in :mod:`eventide.streaming.wordcount`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import (
    WINDOW_SECONDS, has_tokens, line_tokens, utf8, window_end, window_start,
)
from eventide.operators.ordered import OFFSET_BLOCK, offset_block, running_max_before
from eventide.operators.transforms import drop_late_records
from eventide.sources.logs import distinct_records


def text_records(line_log: DataFrame) -> DataFrame:
    """Distinct text records with the gateway and the line decoded as UTF-8."""
    return distinct_records(line_log).select(
        "topic", "log_partition", "log_offset", "record_ts",
        utf8("record_key").alias("gateway"),
        utf8("payload").alias("line"),
        F.octet_length("payload").alias("value_bytes"),
    )


def record_tokens(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token: the record's columns in ``keep``, ``position`` and ``word``."""
    keep = keep or ["log_partition", "log_offset", "record_ts"]
    return records.select(*keep, F.posexplode(line_tokens("line")).alias("position", "word"))


def mark_late(records: DataFrame, grace_seconds: int = 0,
              window_seconds: int = WINDOW_SECONDS,
              block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Token-bearing records with ``clock``, ``window_start`` and ``late``.

    The clock is a running maximum along offsets within each partition,
    computed in offset blocks so a hot partition is spread over many tasks.
    """
    bearing = records.where(has_tokens("line"))
    clocked = running_max_before(bearing, ["topic", "log_partition"], ["log_offset"],
                                 offset_block("log_offset", block_size), "record_ts", "clock")
    end = window_end("record_ts", window_seconds)
    grace = F.make_dt_interval(secs=F.lit(grace_seconds))
    return clocked.select(
        "*",
        window_start("record_ts", window_seconds).alias("window_start"),
        F.coalesce((end + grace) <= F.col("clock"), F.lit(False)).alias("late"),
    )


def tumbling_count(tokens: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count tokens per ``(word, window)``; ``last_ts`` is the latest token time.

    A hash aggregate with a map-side partial count, so hot words are combined
    before the shuffle on ``(word, window_start)``.
    """
    counted = (tokens
               .groupBy("word", window_start("record_ts", window_seconds).alias("window_start"))
               .agg(F.count(F.lit(1)).alias("count"), F.max("record_ts").alias("last_ts")))
    size = F.make_dt_interval(secs=F.lit(window_seconds))
    return counted.select("word", "window_start", (F.col("window_start") + size).alias("window_end"),
                          "count", "last_ts")


def stream_time(records: DataFrame):
    """Highest record time of all token-bearing records, as a scalar subquery.

    Taken from the decoded records directly, so the subquery does not repeat
    the clock computation.
    """
    return records.where(has_tokens("line")).select(F.max("record_ts")).scalar()


def final_window_counts(counts: DataFrame, clock, grace_seconds: int = 0) -> DataFrame:
    """Keep the windows closed by ``clock``: ``window_end + grace <= clock``."""
    grace = F.make_dt_interval(secs=F.lit(grace_seconds))
    return counts.where((F.col("window_end") + grace) <= clock)


def windowed_counts(line_log: DataFrame, grace_seconds: int = 0,
                    window_seconds: int = WINDOW_SECONDS,
                    block_size: int = OFFSET_BLOCK) -> dict[str, DataFrame]:
    """The whole windowed count, with its intermediate tables.

    Returns ``records`` (distinct decoded records), ``marked`` (token-bearing
    records with clock and late flag), ``counts`` (kept tokens per word and
    window, open windows included) and ``final`` (closed windows only).
    """
    return windowed_counts_of(text_records(line_log), grace_seconds, window_seconds, block_size)


def windowed_counts_of(records: DataFrame, grace_seconds: int = 0,
                       window_seconds: int = WINDOW_SECONDS,
                       block_size: int = OFFSET_BLOCK) -> dict[str, DataFrame]:
    """:func:`windowed_counts` over already decoded records (see :func:`text_records`)."""
    marked = mark_late(records, grace_seconds, window_seconds, block_size)
    kept = drop_late_records(marked)
    counts = tumbling_count(record_tokens(kept), window_seconds)
    final = final_window_counts(counts, stream_time(records), grace_seconds)
    return {"records": records, "marked": marked, "counts": counts, "final": final}
