"""Bounded snapshots of partitioned logs up to captured end offsets.

A snapshot holds every record from the start of each partition up to, and
excluding, the partition's captured end offset (the next offset to be
written when it was captured). Records at or beyond it were written later.
Partitions without a captured end give nothing.

The ends table has one row per partition, so it grows with the number of
partitions and not with the data; it is broadcast after its size is checked,
which turns the bound into a map-side filter with no shuffle of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.common import broadcast_if_small
from eventide.schemas import ENVELOPE
from eventide.sources.logs import distinct_records


def end_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, log_partition) present: end offset (highest + 1) and distinct records."""
    per_offset = records.select("topic", "log_partition", "log_offset").distinct()
    return per_offset.groupBy("topic", "log_partition").agg(
        (F.max("log_offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("records"))


def snapshot(log: DataFrame, ends: DataFrame, keys: Sequence[str] = ("topic", "log_partition")) -> DataFrame:
    """Rows of ``log`` whose partition has an end and whose offset is below it.

    ``keys`` are the columns naming a partition in both tables. Copies are
    kept as they are; apply :func:`distinct_records` for one row per record.
    """
    return _join_ends(log, ends, keys, "left_semi")


def after_snapshot(log: DataFrame, ends: DataFrame, keys: Sequence[str] = ("topic", "log_partition")) -> DataFrame:
    """All other rows of ``log``: those that :func:`snapshot` leaves out."""
    return _join_ends(log, ends, keys, "left_anti")


def _join_ends(log: DataFrame, ends: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    keys = list(keys)
    bounds = broadcast_if_small(ends.select(*[F.col(k).alias(f"_e_{k}") for k in keys],
                                            F.col("end_offset").alias("_e_end")))
    cond = F.col("log_offset") < F.col("_e_end")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_e_{k}"))
    return log.join(bounds, cond, how)


def file_ranges(log: DataFrame) -> DataFrame:
    """Per file and partition of a log folder: its lowest and highest offset, as ``file, first_offset, last_offset``.

    A small table to keep beside a log that only grows: each file is looked at once.
    """
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return log.groupBy(path.alias("file"), "topic", "log_partition").agg(
        F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"))


def snapshot_of_files(ranges: DataFrame, ends: DataFrame) -> DataFrame:
    """The snapshot up to ``ends`` of a log with known :func:`file_ranges`: files written later are never opened."""
    spark = ranges.sparkSession
    wanted = ranges.join(ends, ["topic", "log_partition"]).where("first_offset < end_offset").select("file").distinct()
    files = [row.file for row in wanted.collect()]  # names only, as every scan of a folder lists them
    log = spark.read.schema(ENVELOPE).parquet(*files) if files else spark.createDataFrame([], ENVELOPE)
    return snapshot(log, ends)


def snapshot_records(log: DataFrame, ends: DataFrame) -> DataFrame:
    """Distinct records of the snapshot: filter first, then collapse copies."""
    return distinct_records(snapshot(log, ends))


def completeness(snap: DataFrame, ends: DataFrame) -> DataFrame:
    """Per end row: records read, position reached and whether it reached the end.

    ``position`` is the highest offset read plus one, or 0 when nothing was
    read; the read is complete when ``position >= end_offset``.
    """
    read = (snap.select("topic", "log_partition", "log_offset").distinct()
            .groupBy("topic", "log_partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 (F.max("log_offset") + 1).alias("position")))
    joined = ends.join(read, ["topic", "log_partition"], "left")
    position = F.coalesce("position", F.lit(0)).cast("long")
    return joined.select("topic", "log_partition", "end_offset",
                         F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                         position.alias("position"),
                         (position >= F.col("end_offset")).alias("complete"))
