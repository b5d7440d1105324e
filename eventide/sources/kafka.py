"""Kafka topics as envelope logs, through Spark's own ``kafka`` source and sink.

Spark's Kafka connector (``spark-sql-kafka-0-10``) must be on the classpath;
these functions only map its columns to the envelope used by every job:
``key -> record_key``, ``value -> payload``, ``partition -> log_partition``,
``offset -> log_offset``, ``timestamp -> record_ts``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import ENVELOPE


def to_envelope(kafka_rows: DataFrame) -> DataFrame:
    """Rows of Spark's ``kafka`` source as log records."""
    return kafka_rows.select(
        F.col("topic"), F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").alias("log_offset"), F.col("timestamp").alias("record_ts"),
        F.col("key").alias("record_key"), F.col("value").alias("payload"))


def kafka_log_stream(spark: SparkSession, servers: str, topic: str,
                     options: dict[str, str] | None = None) -> DataFrame:
    """A topic as an unbounded envelope stream, from the earliest offset."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return to_envelope(reader.load())


def ending_offsets_option(ends: dict[tuple[str, int], int]) -> str:
    """Kafka's ``endingOffsets`` JSON for exclusive end offsets per (topic, partition)."""
    spec: dict[str, dict[str, int]] = {}
    for (topic, partition), end in sorted(ends.items()):
        spec.setdefault(topic, {})[str(partition)] = int(end)
    return json.dumps(spec, separators=(",", ":"))


def assign_option(ends: dict[tuple[str, int], int]) -> str:
    """Kafka's ``assign`` JSON naming exactly the captured partitions."""
    spec: dict[str, list[int]] = {}
    for topic, partition in sorted(ends):
        spec.setdefault(topic, []).append(int(partition))
    return json.dumps(spec, separators=(",", ":"))


def kafka_snapshot(spark: SparkSession, servers: str, marks: DataFrame) -> DataFrame:
    """Bounded read of the topics in ``marks`` from their start up to the captured ends.

    ``marks`` has one row per (topic, log_partition) with an exclusive
    ``end_offset``; it is bounded by the number of partitions, so it is read
    on the driver to build the connector's offset range. Kafka then serves
    exactly ``offset < end_offset`` for each partition.
    """
    ends = {(r.topic, r.log_partition): r.end_offset
            for r in marks.select("topic", "log_partition", "end_offset").toLocalIterator()}
    rows = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("assign", assign_option(ends)).option("startingOffsets", "earliest")
            .option("endingOffsets", ending_offsets_option(ends)).load())
    return to_envelope(rows)


def write_kafka_log(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish envelope records (``record_key``, ``payload``) to a topic.

    A batch DataFrame is written at once; a streaming one starts a query
    with ``checkpoint`` (at-least-once delivery, as Kafka's producer gives).
    """
    out = records.select(F.col("record_key").alias("key"), F.col("payload").alias("value"))
    if records.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic).save()
    return None


__all__ = ["ENVELOPE", "assign_option", "ending_offsets_option", "kafka_log_stream", "kafka_snapshot",
           "to_envelope", "write_kafka_log"]
