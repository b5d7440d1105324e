"""Streaming jobs as bounded runs: stream the given log tables until caught up, return the output.

Each job reads its log table as a stream (explicit envelope schema, earliest
file first), keeps progress in a checkpoint under its run folder and returns
the committed output. Calling a job again with the same ``out_dir`` resumes
from the checkpoint and only processes files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions.text import has_tokens, utf8
from eventide.operators.common import materialize
from eventide.operators.slots import READING_COLUMNS, READING_ORDER, decode_payloads, readings
from eventide.operators.snapshot import after_snapshot, snapshot
from eventide.operators.stateful import (
    SLOT_EVENT_SCHEMA, SLOT_STATE_SCHEMA, rocksdb_states, silent_slot, slot_machine, stateful_transform,
    stateful_transform_stream, stored_states,
)
from eventide.plans.common import Run
from eventide.schemas import ENVELOPE, RECORD_ID, SLOT_TOPIC, TOPIC_TABLES
from eventide.sources.logs import read_log, read_offset_marks
from eventide.streaming.churn import run_churn_stream
from eventide.streaming.common import read_outputs, run_until_caught_up, table_stream
from eventide.streaming.keyed_log import rekey_slot_log
from eventide.streaming.logs import (
    AUDIT_LINES, COUNT_ALERTS, copy_log_stream, count_alert_stream, read_copied_log, slot_audit_stream,
)
from eventide.streaming.outages import run_outage_stream, silences
from eventide.streaming.watermark import hourly_alerts, watermarked_counts
from eventide.streaming.wordcount import WordCountStream, log_partitions, run_word_count_stream


def _line_stream_job(spark: SparkSession, data_dir: str, job: str, out_dir: str | None,
                     mode: str = "final", alert_limit: int | None = None, complete: bool = True):
    run = Run(spark, job, out_dir)
    source = table_stream(spark, data_dir, "line_log")
    partitions = materialize(log_partitions(read_log(spark, data_dir, "line_log")))
    return run_word_count_stream(spark, source, run.root, mode=mode, partitions=partitions,
                                 alert_limit=alert_limit, flush=complete)


def windowed_word_count_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               complete: bool = True) -> DataFrame:
    """Streaming word count: final counts emitted once per closed window, count log published.

    ``complete`` says that the log has ended, which closes its last windows. Leave it out
    (``complete=False``) as long as more files may come and the job shall go on with them.
    """
    return _line_stream_job(spark, data_dir, "windowed_word_count_stream", out_dir, complete=complete).final_counts()


def word_alert_windows_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              complete: bool = True) -> DataFrame:
    """Streaming text-to-alert job: alerts raised as each window closes; ``complete`` as for the word count."""
    job = _line_stream_job(spark, data_dir, "word_alert_windows_stream", out_dir, alert_limit=5, complete=complete)
    return job.alerts()


def word_count_metrics_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              complete: bool = True) -> DataFrame:
    """Live report of the streaming word count: one row per micro-batch, written as it ends."""
    return _line_stream_job(spark, data_dir, "word_count_metrics_stream", out_dir, complete=complete).metrics()


def hourly_word_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts per word and hour from one streaming plan: final counts by watermark, then their alerts counted."""
    run = Run(spark, "hourly_word_alerts_stream", out_dir)
    counts = watermarked_counts(table_stream(spark, data_dir, "line_log").dropDuplicates(RECORD_ID))
    alerts = hourly_alerts(counts)
    run_until_caught_up(alerts.writeStream.format("parquet").option("path", run.path("alerts")), run.path("checkpoint"))
    return spark.read.schema(alerts.schema).parquet(run.path("alerts"))


def word_count_scheduled_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word count in scheduled runs: up to the captured end offsets, then the records after them.

    A run publishes the windows that no later text can change, and keeps the others for the next one.
    """
    run = Run(spark, "word_count_scheduled_runs", out_dir)
    log = read_log(spark, data_dir, "line_log")
    partitions = materialize(log_partitions(log.where(has_tokens(utf8("payload")))))
    job = WordCountStream(spark, run.root, partitions=partitions)
    ends = read_offset_marks(spark, data_dir)
    job.run_next(snapshot(log, ends))
    job.run_next(after_snapshot(log, ends))
    return job.final_counts_by_run()


def running_window_counts_stream(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Always-current per-word window counts, open windows included, upserted per micro-batch."""
    job = _line_stream_job(spark, data_dir, "running_window_counts_stream", out_dir,
                           mode="running")
    return job.running_counts().select("word", "window_start", "count")


def word_count_alerts_stream(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Streaming alert job over the published count log."""
    run = Run(spark, "word_count_alerts_stream", out_dir)
    count_alert_stream(table_stream(spark, data_dir, "count_log"), run.root)
    return read_outputs(spark, run.root, "alerts", COUNT_ALERTS)


def board_churn_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming board churn with per-slot state across micro-batches and restarts."""
    run = Run(spark, "board_churn_stream", out_dir)
    job = run_churn_stream(spark, table_stream(spark, data_dir, "slot_log"), run.root)
    return job.events().select("board_id", "date", "type", "log_partition", "log_offset")


def board_move_alerts_stream(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Streaming board-move alert: once per board, at its fifth insertion."""
    run = Run(spark, "board_move_alerts_stream", out_dir)
    job = run_churn_stream(spark, table_stream(spark, data_dir, "slot_log"), run.root)
    return job.move_alerts()


def board_locations_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming table of where each board is, or was last; current after every micro-batch."""
    run = Run(spark, "board_locations_stream", out_dir)
    job = run_churn_stream(spark, table_stream(spark, data_dir, "slot_log"), run.root, locate=True)
    return job.locations.latest()


def slot_reading_audit_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming audit job: one audit line per slot record as it arrives, non-readings quarantined."""
    run = Run(spark, "slot_reading_audit_stream", out_dir)
    slot_audit_stream(table_stream(spark, data_dir, "slot_log"), run.root)
    return read_outputs(spark, run.root, "audit", AUDIT_LINES)


def slot_log_rekey_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy slot readings into a log of twelve partitions keyed by slot id, non-readings quarantined.

    State per slot then no longer needs a log of a single partition.
    """
    run = Run(spark, "slot_log_rekey_stream", out_dir)
    log = rekey_slot_log(table_stream(spark, data_dir, "slot_log"), run.root, SLOT_TOPIC)
    return log.records().select("source_partition", "source_offset", "log_partition", "log_offset", "record_ts",
                                "record_key", "payload")


def slot_outages_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Slots that stopped reporting for over an hour, and the board that each held; current after every micro-batch."""
    run = Run(spark, "slot_outages_stream", out_dir)
    return silences(run_outage_stream(spark, table_stream(spark, data_dir, "slot_log"), run.root).latest())


def log_stream_copy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy each log as a stream into its own folder, once per record."""
    run = Run(spark, "log_stream_copy", out_dir)
    targets = []
    for table in TOPIC_TABLES.values():
        target = run.path(f"logs/{table}")
        copy_log_stream(table_stream(spark, data_dir, table), target,
                        run.path(f"checkpoints/{table}"))
        targets.append(target)
    return read_copied_log(spark, *targets).select(*[f.name for f in ENVELOPE.fields])


def stateful_transform_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic stateful transform, applied with the slot state machine as user function."""
    return stateful_transform(readings(read_log(spark, data_dir, "slot_log")), ["slot_id"], READING_ORDER,
                              slot_machine, SLOT_EVENT_SCHEMA, as_lists=True)


def _slot_machine_run(spark: SparkSession, data_dir: str, run: Run) -> None:
    """Run the slot state machine as a stream until caught up; a slot without readings for an hour is told."""
    source = table_stream(spark, data_dir, "slot_log").withWatermark("record_ts", "1 hour")
    found = decode_payloads(source).where("problem IS NULL").select("topic", *READING_COLUMNS)
    events = stateful_transform_stream(found, ["slot_id"], READING_ORDER, slot_machine, SLOT_EVENT_SCHEMA,
                                       SLOT_STATE_SCHEMA, time="record_ts", idle_seconds=3600, on_idle=silent_slot,
                                       as_lists=True, record_id=RECORD_ID)
    with rocksdb_states(spark):
        run_until_caught_up(events.writeStream.format("parquet").option("path", run.path("events")),
                            run.path("checkpoint"))


def stateful_transform_stream_slots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The generic stateful transform as a stream: slot events, and ``SILENT`` for slots that stop reporting."""
    run = Run(spark, "stateful_transform_stream", out_dir)
    _slot_machine_run(spark, data_dir, run)
    return spark.read.schema(SLOT_EVENT_SCHEMA).parquet(run.path("events"))


def slot_state_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The state of every slot, read from the checkpoint of the stream that keeps it."""
    run = Run(spark, "slot_state_stream", out_dir)
    _slot_machine_run(spark, data_dir, run)
    return stored_states(spark, run.path("checkpoint"))
