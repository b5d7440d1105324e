"""Partitioned logs written by streams: a record's key decides its partition, offsets have no gaps.

All records of a key stay in one partition, in the order in which they were read. So a job that
keeps state per key can read one partition at a time and needs no log of a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.partitions import key_partition
from eventide.functions.text import utf8_bytes
from eventide.operators.numbering import numbered
from eventide.operators.slots import decode_payloads, quarantine
from eventide.schemas import ENVELOPE
from eventide.sources.logs import as_log
from eventide.streaming.common import (
    SeenRecords, VersionedTable, batch_output, read_outputs, run_until_caught_up,
)

PARTITIONS = 12
_ENDS = T.StructType([T.StructField("log_partition", T.IntegerType()), T.StructField("end_offset", T.LongType())])
#: Where a record was in the log that it was copied from.
SOURCE = [T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType())]


class KeyedLog:
    """A log in ``<root>/log`` that micro-batches append to.

    ``<root>/state/ends`` keeps the partitions' end offsets, one version per micro-batch. A
    repeated micro-batch starts from the same ends and writes the same records again in place.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str, partitions: int = PARTITIONS,
                 extra: Sequence[T.StructField] = ()):
        self.spark, self.root, self.topic, self.partitions = spark, root, topic, partitions
        self.schema = T.StructType([*ENVELOPE.fields, *extra])
        self.ends = VersionedTable(spark, f"{root}/state/ends", _ENDS)

    def append(self, records: DataFrame, order: Sequence[str], version: float) -> None:
        """Add records (``record_key``, ``payload``, ``record_ts`` and extra columns), in ``order`` per partition."""
        placed = numbered(records.withColumn("log_partition", key_partition("record_key", self.partitions)),
                          ["log_partition"], order)
        ends = F.broadcast(self.ends.read_before(version))  # one row per partition
        placed = placed.join(ends, "log_partition", "left").withColumn(
            "log_offset", F.coalesce("end_offset", F.lit(0)) + F.col("number"))
        if "record_ts" in placed.columns:
            placed = placed.withColumn("record_ts", F.coalesce("record_ts", F.current_timestamp()))
        as_log(placed, self.topic).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            batch_output(self.root, "log", version))
        grown = placed.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("end_offset"))
        self.ends.write(grown.unionByName(self.ends.read_before(version)).groupBy("log_partition").agg(
            F.max("end_offset").alias("end_offset")), version)

    def records(self) -> DataFrame:
        return read_outputs(self.spark, self.root, "log", self.schema)


def write_log_stream(records: DataFrame, root: str, topic: str, order: Sequence[str],
                     partitions: int = PARTITIONS) -> KeyedLog:
    """Append a stream of keyed records to a partitioned log until caught up; resumable from ``root``.

    ``records`` have ``record_key``, ``payload`` and the columns to ``order`` each micro-batch by.
    Records without ``record_ts`` are stamped when they are written.
    """
    log = KeyedLog(records.sparkSession, root, topic, partitions)
    run_until_caught_up(records.writeStream.foreachBatch(lambda batch, number: log.append(batch, order, number)),
                        f"{root}/checkpoint")
    return log


def rekey_slot_log(source: DataFrame, root: str, topic: str) -> KeyedLog:
    """Copy the readings of a slot log stream into a log keyed by slot id; the rest goes to a quarantine."""
    spark = source.sparkSession
    log = KeyedLog(spark, root, topic, extra=SOURCE)
    seen = SeenRecords(spark, root)

    def write_batch(batch: DataFrame, number: int) -> None:
        decoded = decode_payloads(seen.new_records(batch, number)).persist()
        try:
            quarantine(decoded).write.mode("overwrite").parquet(batch_output(root, "quarantine", number))
            log.append(decoded.where("problem IS NULL").select(
                utf8_bytes("slot_id").alias("record_key"), "payload", "record_ts",
                F.col("log_partition").alias("source_partition"), F.col("log_offset").alias("source_offset")),
                ["source_partition", "source_offset"], number)
        finally:
            decoded.unpersist()

    run_until_caught_up(source.writeStream.foreachBatch(write_batch), f"{root}/checkpoint")
    return log
