"""Whole jobs: published logs read back unchanged, reruns are safe, outputs are never clobbered."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff, spark_rows
from eventide.plans import churn, counts, wordcount
from eventide.plans.common import Run
from eventide.schemas import BOARD_EVENT_JSON_FIELDS, ENVELOPE
from eventide.sources.logs import distinct_records, read_log
from eventide.operators.transforms import ingest_json
from pyspark.sql import types as T


def test_published_counts_read_back(spark, sf001, scratch):
    result = wordcount.windowed_word_count(spark, sf001, out_dir=scratch)
    published = spark.read.parquet(os.path.join(scratch, "count_log"))
    decoded = counts.decode_counts(published.withColumn("log_partition", F.lit(0))
                                   .withColumn("log_offset", F.lit(0)))
    assert not diff(spark_rows(decoded.select("word", "count", "record_ts")),
                    spark_rows(result.select("word", "count", "last_ts")))
    report = spark.read.parquet(os.path.join(scratch, "report")).first()
    assert report.tokens == report.late_tokens + report.emitted_tokens + report.open_tokens
    assert report.emitted_windows == result.count()


def test_board_event_log_reads_back(spark, sf001, scratch):
    events = churn.board_churn(spark, sf001, out_dir=scratch)
    log = spark.read.parquet(os.path.join(scratch, "event_log"))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in BOARD_EVENT_JSON_FIELDS])
    back = ingest_json(log, schema).select(
        F.col("boardId").alias("board_id"), "date", "type",
        F.col("record_key").cast("string").alias("key"))
    assert back.where(~F.col("key").eqNullSafe(F.col("board_id"))).count() == 0
    assert not diff(spark_rows(back.select("board_id", "date", "type")),
                    spark_rows(events.select("board_id", "date", "type")))


def test_merge_follows_a_growing_log(spark, sf001, scratch):
    """Three growths equal a batch run if each slot's readings arrive in order; a stopped run is made up for."""
    log = distinct_records(read_log(spark, sf001, "slot_log")).where("log_partition = 0")
    in_order = Window.orderBy("log_offset")
    log = log.withColumn("record_ts", F.timestamp_seconds(F.row_number().over(in_order) + 1_772_000_000))
    data, state = os.path.join(scratch, "data"), os.path.join(scratch, "state")
    log.write.parquet(os.path.join(data, "slot_log.parquet"))
    log = spark.read.parquet(os.path.join(data, "slot_log.parquet"))
    last = log.agg(F.max("log_offset")).first()[0]
    for share in (0.3, 0.5, 1):
        got = churn.merge_slot_records(spark, log.where(F.col("log_offset") <= last * share), state)
        # A run that stopped after its first table.
        spark.range(1).write.parquet(os.path.join(state, f"run={int(share * 10) * 100:08d}", "decoded"))
    expected = spark_rows(churn.slot_state(spark, data))
    assert not diff(spark_rows(got.select(*churn.STATE_COLUMNS)), expected)
    folders = sorted(os.listdir(state))
    again = churn.merge_slot_records(spark, log, state)
    assert not diff(spark_rows(again.select(*churn.STATE_COLUMNS)), expected)
    assert sorted(os.listdir(state)) == folders
    published = [os.path.join(state, f, "event_log") for f in folders if "event_log" in os.listdir(os.path.join(state, f))]
    assert spark.read.parquet(*published).count() == churn.slot_transitions(spark, data).count()


def test_merge_rerun_changes_nothing(spark, sf001, scratch):
    first = spark_rows(churn.slot_state_merge(spark, sf001, out_dir=scratch))
    folders = sorted(os.listdir(scratch))
    again = spark_rows(churn.slot_state_merge(spark, sf001, out_dir=scratch))
    assert first == again
    assert len(folders) == 2 and sorted(os.listdir(scratch)) == folders


def test_recovery_of_readings_with_wrong_field_names(spark, scratch):
    # Made-up payloads with the fields they should give, or the reason why they stay out.
    cases = [
        ('{"SlotId":"S1","boardId":"","fw":{"v":4}}', (None, "S1", "", None)),
        ('{"slotId":"S1","x":1,"x":{"a":1,"a":2},"BOARDID":1.10}', (None, "S1", "1.10", None)),
        ('{"slotid":"\\u00e9\\n","TESTER":true,"loaddate":null}', ("true", "\u00e9\n", None, None)),
        ('{"slotId":"S1","SLOTID":"S1"}', "malformed"),
        ('{"SLOTID":"S1","boardId":["b"]}', "bad_type"),
        ('{"slot":"S1"}', "no_slot"),
        ('{"SLOTID":"S1"} x', "malformed"),
        ('{"SLOTID":NaN}', "malformed"),
        ('{"slotId":null}', "no_slot"),
        ('[{"SLOTID":"S1"}]', "malformed"),
        (None, "null"), ("", "empty"),
        ('{"slotId":"S1"}', None),
    ]
    rows = [("slot-data", 0, i, None, None, None if text is None else bytearray(text.encode()))
            for i, (text, _) in enumerate(cases)] * 2
    spark.createDataFrame(rows, ENVELOPE).write.parquet(os.path.join(scratch, "slot_log.parquet"))
    out = os.path.join(scratch, "out")
    got = {r.log_offset: (r.tester, r.slot_id, r.board_id, r.load_date)
           for r in churn.slot_quarantine_recovery(spark, scratch, out).collect()}
    kept = {r.log_offset: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert got | kept == {i: result for i, (_, result) in enumerate(cases) if result is not None}


def test_runs_never_replace_existing_tables(spark, scratch):
    run = Run(spark, "demo", scratch)
    run.write(spark.range(3), "table")
    with pytest.raises(Exception):
        run.write(spark.range(5), "table")
    assert spark.read.parquet(run.path("table")).count() == 3
