"""Streaming copies of logs and the streaming count-alert job.

All jobs remember the records that they have read in compact bitmaps, so a landing copy in a
later file is dropped. Each micro-batch writes folders of its own, which it replaces if it is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codecs import count_value_problem, decode_long
from eventide.functions.messages import alert_message, reading_audit_line
from eventide.functions.text import utf8, utf8_bytes
from eventide.operators.slots import decode_payloads, quarantine
from eventide.schemas import ALERT_TOPIC, ENVELOPE, ENVELOPE_COLUMNS
from eventide.sources.logs import as_log
from eventide.streaming.common import SeenRecords, batch_output, run_until_caught_up, version_path


#: Alerts of the count-alert stream, by position of the count they were raised on.
COUNT_ALERTS = T.StructType([
    T.StructField("log_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
    T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("message", T.StringType())])
AUDIT_LINES = T.StructType([
    T.StructField("log_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
    T.StructField("line", T.StringType())])


def copy_log_stream(source: DataFrame, target: str, checkpoint: str) -> None:
    """Append each distinct record of a streaming log to ``target``, exactly once."""
    seen = SeenRecords(source.sparkSession, f"{checkpoint}_records")

    def write_batch(batch: DataFrame, number: int) -> None:
        seen.new_records(batch, number).select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(
            version_path(target, number))

    run_until_caught_up(source.writeStream.foreachBatch(write_batch), checkpoint)


def read_copied_log(spark: SparkSession, *targets: str) -> DataFrame:
    """The content of copied log folders."""
    frames = [spark.read.parquet(t).select(*ENVELOPE_COLUMNS) for t in targets]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_alert_stream(source: DataFrame, root: str, limit: int = 5) -> None:
    """Streaming alert job over a count log: alerts, alert log and quarantine.

    Each distinct count record (by log position) is decoded once; records
    whose payload is not 8 bytes go to the quarantine, counts at or above
    ``limit`` become alerts keyed by word.
    """
    seen = SeenRecords(source.sparkSession, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = seen.new_records(batch, batch_id).select(
            "log_partition", "log_offset", "record_ts", "record_key", "payload",
            count_value_problem("payload").alias("reason"), utf8("record_key").alias("word"),
            decode_long("payload").alias("count")).persist()
        try:
            batch.where(F.col("reason").isNotNull()).select(
                "log_partition", "log_offset", "record_key",
                F.octet_length("payload").cast("int").alias("value_bytes"), "reason") \
                .write.mode("overwrite").parquet(batch_output(root, "quarantine", batch_id))
            alerts = batch.where(F.col("reason").isNull() & (F.col("count") >= limit)).select(
                "log_partition", "log_offset", "word", "count",
                alert_message("word", "count").alias("message"))
            alerts.write.mode("overwrite").parquet(batch_output(root, "alerts", batch_id))
            as_log(alerts.select(utf8_bytes("word").alias("record_key"),
                                 utf8_bytes("message").alias("payload")), ALERT_TOPIC, batch_id) \
                .write.mode("overwrite").parquet(batch_output(root, "alert_log", batch_id))
        finally:
            batch.unpersist()

    run_until_caught_up(source.writeStream.foreachBatch(write_batch), f"{root}/checkpoint")


def slot_audit_stream(source: DataFrame, root: str) -> None:
    """Streaming audit of slot records: one audit line per distinct record, plus a quarantine.

    Stateless apart from the de-duplication of landing copies; both outputs
    are exactly-once file sinks fed from one micro-batch function.
    """
    seen = SeenRecords(source.sparkSession, root)
    line = (F.when(F.col("problem").isNull(), reading_audit_line("tester", "slot_id", "board_id", "load_date"))
             .when(F.col("problem") == "null", F.lit(" val: null")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = decode_payloads(seen.new_records(batch, batch_id)).persist()
        try:
            batch.select("log_partition", "log_offset", line.alias("line")) \
                .write.mode("overwrite").parquet(batch_output(root, "audit", batch_id))
            quarantine(batch).write.mode("overwrite").parquet(batch_output(root, "quarantine", batch_id))
        finally:
            batch.unpersist()

    run_until_caught_up(source.writeStream.foreachBatch(write_batch), f"{root}/checkpoint")


__all__ = ["ENVELOPE", "copy_log_stream", "count_alert_stream", "read_copied_log",
           "slot_audit_stream"]
