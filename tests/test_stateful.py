"""The generic stateful transform, with the slot state machine as its user function."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from compare import diff, spark_rows
from eventide.operators.slots import readings
from eventide.plans import churn, streams
from eventide.sources.logs import read_log


def _write_part(spark, frame, tables, number):
    """One more file of the slot log, later than those before."""
    path = os.path.join(tables, "slot_log.parquet", f"part-{number}.parquet")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    frame = frame.assign(record_ts=frame["record_ts"].dt.tz_localize("UTC"))
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), path, coerce_timestamps="us")
    os.utime(path, (1_700_000_000 + number * 10, 1_700_000_000 + number * 10))


def test_stream_form_equals_batch_after_every_restart(spark, sf001, scratch):
    """Events, and the states in the checkpoint, over files in time order with landing copies."""
    log = read_log(spark, sf001, "slot_log").toPandas()
    cut = log["record_ts"].quantile(0.5)
    tables, root = os.path.join(scratch, "tables"), os.path.join(scratch, "run")
    early = log[log["record_ts"] <= cut]
    for number, part in enumerate([early, pd.concat([log[log["record_ts"] > cut], early.head(50)])]):
        _write_part(spark, part, tables, number)
        events = streams.stateful_transform_stream_slots(spark, tables, root).where("type != 'SILENT'")
        assert not diff(spark_rows(events), spark_rows(churn.slot_transitions(spark, tables).select(*events.columns)))
        states = streams.slot_state_stream(spark, tables, root)
        assert not diff(spark_rows(states), spark_rows(churn.slot_state(spark, tables)))


def test_slot_stream_keeps_no_stored_row_for_each_record(spark, sf001, scratch):
    """Only a few for each slot."""
    streams.slot_state_stream(spark, sf001, scratch)
    checkpoint = os.path.join(scratch, "checkpoint")
    assert spark.read.format("state-metadata").load(checkpoint).select("operatorName").distinct().count() == 1
    seen = spark.read.format("statestore").option("stateVarName", "seen").load(checkpoint)
    assert seen.count() == readings(read_log(spark, sf001, "slot_log")).select("slot_id").distinct().count()
