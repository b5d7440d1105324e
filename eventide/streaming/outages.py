"""Slots that stopped reporting, kept current by a stream.

State is one row per slot and *run*: a stretch of readings without a longer pause than the limit. A new reading
lengthens a run, joins two of them, or begins one. Silences are what lies between runs. So readings may
arrive in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.slots import READING_ORDER, decode_payloads
from eventide.streaming.common import VersionedTable, run_until_caught_up

#: Seconds without a reading after which a slot counts as silent.
SILENCE = 3600

RUNS = T.StructType([
    T.StructField("slot_id", T.StringType()), T.StructField("start", T.TimestampType()),
    T.StructField("last", T.StructType([
        T.StructField("record_ts", T.TimestampType()), T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()), T.StructField("board_id", T.StringType())]))])


def reading_runs(readings: DataFrame, limit: int = SILENCE) -> DataFrame:
    """Runs of readings. All readings of a slot in one stretch of ``limit`` seconds are in one run."""
    last = F.struct(*READING_ORDER, "board_id")
    stretch = F.floor(F.unix_micros("record_ts") / (limit * 1_000_000))
    short = readings.groupBy("slot_id", stretch.alias("stretch")).agg(
        F.min("record_ts").alias("start"), F.max(last).alias("last"))
    return merge_runs(short.drop("stretch"), limit)


def merge_runs(runs: DataFrame, limit: int = SILENCE) -> DataFrame:
    """Join runs of a slot that overlap or have no longer pause than ``limit`` between them."""
    order = Window.partitionBy("slot_id").orderBy("start", "last")
    before = F.max("last.record_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.unix_micros("start") - F.unix_micros(before) > limit * 1_000_000
    runs = runs.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
    runs = runs.withColumn("nth", F.sum("begins").over(order))
    return runs.groupBy("slot_id", "nth").agg(F.min("start").alias("start"), F.max("last").alias("last")).drop("nth")


def silences(runs: DataFrame, limit: int = SILENCE) -> DataFrame:
    """One row per silence: since when, the board at that time, and when the slot came back, if it did."""
    back = F.lead("start").over(Window.partitionBy("slot_id").orderBy("start"))
    now = runs.select(F.max("last.record_ts")).scalar()
    found = runs.select("slot_id", F.col("last.record_ts").alias("silent_from"), F.col("last.board_id").alias("board_id"),
                        back.alias("back_at"))
    still = F.unix_micros(now) - F.unix_micros("silent_from") > limit * 1_000_000
    return found.where(F.col("back_at").isNotNull() | still)


def run_outage_stream(spark: SparkSession, source: DataFrame, root: str, limit: int = SILENCE) -> VersionedTable:
    """Keep the slots' runs current over a slot log stream until caught up; resumable from ``root``."""
    runs = VersionedTable(spark, f"{root}/runs", RUNS)

    def write_batch(batch: DataFrame, number: int) -> None:
        readings = decode_payloads(batch).where("problem IS NULL")
        runs.write(merge_runs(runs.read_before(number).unionByName(reading_runs(readings, limit)), limit), number)

    run_until_caught_up(source.writeStream.foreachBatch(write_batch), f"{root}/checkpoint")
    return runs
