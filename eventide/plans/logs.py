"""Jobs over whole logs: end offsets, snapshots, de-duplication, health and compaction.

Each function takes the session and the folder holding the log tables
(``slot_log``, ``line_log``, ``count_log``, ``offset_marks``) and returns a
DataFrame. Functions that write also take ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.common import top_k_per_group
from eventide.operators.ordered import offset_block, previous_values, running_max_before
from eventide.operators.snapshot import completeness, end_offsets, snapshot, snapshot_records
from eventide.plans.common import Run
from eventide.schemas import ENVELOPE_COLUMNS, SLOT_TOPIC, TOPIC_TABLES
from eventide.sources.logs import all_logs, distinct_records, read_log, read_offset_marks

PARTITION = ["topic", "log_partition"]


def log_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition present: exclusive end offset implied by the records, and their number."""
    return end_offsets(all_logs(spark, data_dir))


def log_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of all logs below their partition's captured end offset."""
    snap = snapshot_records(all_logs(spark, data_dir), read_offset_marks(spark, data_dir))
    return snap.select(*ENVELOPE_COLUMNS)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured partition: records read, position reached and whether it is complete."""
    marks = read_offset_marks(spark, data_dir)
    snap = snapshot(all_logs(spark, data_dir), marks)
    return completeness(snap, marks.select(*PARTITION, "end_offset"))


def topic_snapshot(spark: SparkSession, data_dir: str, topic: str = SLOT_TOPIC,
                   out_dir: str | None = None) -> DataFrame:
    """Bounded snapshot of one topic with its completeness verdict, both written.

    Writes ``snapshot`` (the records) and ``completeness`` (one row per
    captured partition of the topic) under the run folder.
    """
    if topic not in TOPIC_TABLES:
        raise ValueError(f"unknown topic {topic!r}; expected one of {sorted(TOPIC_TABLES)}")
    run = Run(spark, "topic_snapshot", out_dir)
    marks = read_offset_marks(spark, data_dir).where(F.col("topic") == topic)
    log = read_log(spark, data_dir, TOPIC_TABLES[topic])
    snap = run.write(snapshot_records(log, marks).select(*ENVELOPE_COLUMNS), "snapshot")
    run.write(completeness(snap, marks.select(*PARTITION, "end_offset")), "completeness")
    return snap.select("log_partition", "log_offset", "record_ts", "record_key", "payload")


def dedupe_log_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of all logs, with the number of rows that carried it."""
    return distinct_records(all_logs(spark, data_dir), copies_col="copies").select(
        *ENVELOPE_COLUMNS, "copies")


def dedupe_log_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated logs, one folder per topic."""
    run = Run(spark, "dedupe_log_records", out_dir)
    run.write(dedupe_log_records_table(spark, data_dir), "logs", partition_by=["topic"])
    return run.spark.read.parquet(run.path("logs")).select(*ENVELOPE_COLUMNS, "copies")


def log_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: volume, offset range and gaps, nulls, bytes, time range, copies."""
    records = distinct_records(all_logs(spark, data_dir), copies_col="copies")
    return records.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        (F.max("log_offset") - F.min("log_offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.count_if(F.col("record_key").isNull()).alias("null_keys"),
        F.count_if(F.col("payload").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("long").alias("value_bytes"),
        F.min("record_ts").alias("min_ts"),
        F.max("record_ts").alias("max_ts"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
    )


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stamped earlier than some record at a lower offset of their partition."""
    records = distinct_records(all_logs(spark, data_dir).select(*PARTITION, "log_offset", "record_ts"))
    clocked = running_max_before(records, PARTITION, ["log_offset"], offset_block("log_offset"),
                                 "record_ts", "running_max")
    late = clocked.where(F.col("record_ts") < F.col("running_max"))
    return late.select(*PARTITION, "log_offset", "record_ts",
                       (F.unix_micros("running_max") - F.unix_micros("record_ts")).alias("behind_us"))


def producer_retry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating key, value and time of the record just before them."""
    records = distinct_records(all_logs(spark, data_dir))
    prev = previous_values(records, PARTITION, ["log_offset"], offset_block("log_offset"),
                           ["log_offset", "record_key", "payload", "record_ts"])
    same = (F.col("has_prev") & F.col("record_key").eqNullSafe(F.col("prev_record_key"))
            & F.col("payload").eqNullSafe(F.col("prev_payload"))
            & F.col("record_ts").eqNullSafe(F.col("prev_record_ts")))
    return prev.where(same).select(*PARTITION, "log_offset",
                                   F.col("prev_log_offset").alias("original_offset"))


def hot_keys_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest record keys per topic and their share of the topic's records."""
    records = distinct_records(all_logs(spark, data_dir).select(*PARTITION, "log_offset", "record_key"))
    per_key = records.groupBy("topic", "record_key").agg(F.count(F.lit(1)).alias("records"))
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    ranked = top_k_per_group(per_key, ["topic"],
                             [F.col("records").desc(), F.col("record_key").asc_nulls_first()], k,
                             spread=F.col("record_key"))
    out = ranked.join(totals, "topic")
    return out.select("topic", "record_key", "records",
                      (F.col("records") / F.col("_total")).cast("double").alias("share"),
                      F.col("rank").cast("int"))


def compacted_view_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per (topic, key); a tombstone as the latest record deletes the key."""
    records = distinct_records(all_logs(spark, data_dir)).where(F.col("record_key").isNotNull())
    order = F.struct("record_ts", "log_partition", "log_offset")
    latest = records.groupBy("topic", "record_key").agg(
        F.max_by(F.struct("payload", "record_ts", "log_partition", "log_offset"), order).alias("r"))
    return latest.where(F.col("r.payload").isNotNull()).select(
        "topic", "record_key", F.col("r.payload").alias("payload"),
        F.col("r.record_ts").alias("record_ts"), F.col("r.log_partition").alias("log_partition"),
        F.col("r.log_offset").alias("log_offset"))


def compacted_view(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the compacted view, one folder per topic."""
    run = Run(spark, "compacted_view", out_dir)
    run.write(compacted_view_table(spark, data_dir), "compacted", partition_by=["topic"])
    return run.spark.read.parquet(run.path("compacted")).select(
        "topic", "record_key", "payload", "record_ts", "log_partition", "log_offset")
