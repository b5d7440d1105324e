"""Bounded snapshots and completeness at the offset boundaries."""

import os

from eventide.operators.snapshot import completeness, end_offsets, file_ranges, snapshot, snapshot_of_files
from eventide.schemas import ENVELOPE


def test_snapshot_bounds(spark):
    present = {0: [0, 1, 2, 3], 1: [0, 2, 5], 2: [], 3: [0]}
    rows = [("t", p, o) for p, offs in present.items() for o in offs]
    rows.append(("t", 1, 2))  # a landing copy
    log = spark.createDataFrame(rows, "topic string, log_partition int, log_offset long")
    ends = spark.createDataFrame([("t", 0, 3), ("t", 1, 6), ("t", 2, 0), ("t", 3, 2)],
                                 "topic string, log_partition int, end_offset long")
    snap = snapshot(log, ends)
    got = sorted((r.log_partition, r.log_offset) for r in snap.distinct().collect())
    assert got == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 2), (1, 5), (3, 0)]
    verdict = {r.log_partition: (r.records, r.position, r.complete)
               for r in completeness(snap, ends).collect()}
    assert verdict == {0: (3, 3, True), 1: (3, 6, True), 2: (0, 0, True), 3: (1, 1, False)}
    assert {r.log_partition: r.end_offset for r in end_offsets(log).collect()} == {0: 4, 1: 6, 3: 1}


def test_kafka_offset_options():
    from eventide.sources.kafka import assign_option, ending_offsets_option
    ends = {("slot-data", 1): 629, ("slot-data", 0): 592, ("wc-input", 3): 74}
    assert ending_offsets_option(ends) == '{"slot-data":{"0":592,"1":629},"wc-input":{"3":74}}'
    assert assign_option(ends) == '{"slot-data":[0,1],"wc-input":[3]}'


def test_files_past_the_end_are_not_opened(spark, scratch):
    folder = os.path.join(scratch, "a log+1")
    for start in (0, 10, 20):
        rows = [("t", p, start + i, None, None, b"x") for p in (0, 1) for i in range(10)]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
    log = spark.read.schema(ENVELOPE).parquet(folder)
    ends = spark.createDataFrame([("t", 0, 12), ("t", 1, 3)], "topic string, log_partition int, end_offset long")
    found = snapshot_of_files(file_ranges(log), ends)
    assert len(found.inputFiles()) == 2
    assert sorted(found.collect()) == sorted(snapshot(log, ends).collect())
    assert snapshot_of_files(file_ranges(log), ends.where("false")).count() == 0


def test_kafka_rows_become_log_records(spark):
    from eventide.sources.kafka import to_envelope
    rows = spark.createDataFrame([(b"k", b"v", "t", 3, 9, None, 0)], "key binary, value binary, topic string, "
                                 "partition int, offset long, timestamp timestamp, timestampType int")
    records = to_envelope(rows)
    assert records.schema.simpleString() == ENVELOPE.simpleString()
    assert tuple(records.first()) == ("t", 3, 9, None, b"k", b"v")

