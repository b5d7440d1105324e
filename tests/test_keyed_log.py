"""Partitioned logs and slot outages from streams, over any split of the input and restarts."""

import os
import random

import pandas as pd
from pyspark.sql import functions as F

from compare import diff, spark_rows
from eventide.functions.partitions import key_partition, murmur2
from eventide.plans import churn, streams
from eventide.sources.logs import read_log
from eventide.streaming.common import table_stream
from eventide.streaming.outages import run_outage_stream, silences
from test_streams import _split_by_offset, _write_files


def _murmur2(data):
    factor, word = 0x5BD1E995, 0xFFFFFFFF
    found = 0x9747B28C ^ len(data)
    for i in range(0, len(data) - 3, 4):
        k = int.from_bytes(data[i:i + 4], "little") * factor & word
        found = (found * factor & word) ^ ((k ^ k >> 24) * factor & word)
    if len(data) % 4:
        found = (found ^ int.from_bytes(data[len(data) // 4 * 4:], "little")) * factor & word
    found = (found ^ found >> 13) * factor & word
    return found ^ found >> 15


def test_keys_are_placed_as_usual(spark):
    rng = random.Random(3)
    keys = [rng.randbytes(n) for n in range(40) for _ in range(5)] + [b"slot1", b"T0000000-S01", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k binary").select(
        "k", murmur2("k").alias("h"), key_partition("k", 12).alias("p")).collect()
    assert all(r.h == (None if r.k is None else _murmur2(bytes(r.k))) for r in rows)
    assert [r.p for r in rows[-3:]] == [11, 8, 0]


def test_rekeyed_log_keeps_keys_together_and_in_order(spark, sf001, scratch):
    pdf, copies = _split_by_offset(spark, sf001, "slot_log")
    tables, root = os.path.join(scratch, "tables"), os.path.join(scratch, "rekeyed")
    landing = os.path.join(tables, "slot_log.parquet")
    _write_files(pdf, landing, [0])
    streams.slot_log_rekey_stream(spark, tables, root)
    _write_files(pd.concat([pdf, copies]), landing, [0, 1, 2, 3])
    log = streams.slot_log_rekey_stream(spark, tables, root)
    found = log.toPandas().sort_values(["log_partition", "log_offset"])
    expected = churn.ingest_slot_readings_table(spark, sf001).select(
        "log_partition", "log_offset", "record_ts", F.encode("slot_id", "UTF-8"))
    assert not diff(spark_rows(log.select("source_partition", "source_offset", "record_ts", "record_key")),
                    spark_rows(expected))
    for partition, own in found.groupby("log_partition"):
        assert list(own["log_offset"]) == list(range(len(own)))
        assert {_murmur2(bytes(k)) % 2**31 % 12 for k in own["record_key"]} == {partition}
    for _, own in found.groupby([found["record_key"].map(bytes), "source_partition"]):
        assert own["source_offset"].is_monotonic_increasing
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == \
        churn.slot_payload_quarantine_table(spark, sf001).count()


def test_outages_do_not_depend_on_arrival(spark, sf001, scratch):
    pdf = read_log(spark, sf001, "slot_log").toPandas()
    rng = random.Random(5)
    pdf["part"] = [rng.randrange(3) for _ in range(len(pdf))]
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "outages")
    _write_files(pdf, landing, [0, 1])
    run_outage_stream(spark, table_stream(spark, landing, max_files_per_trigger=1), root)
    _write_files(pdf, landing, [0, 1, 2, 0])
    runs = run_outage_stream(spark, table_stream(spark, landing, max_files_per_trigger=1), root)
    expected = streams.slot_outages_stream(spark, sf001)
    assert expected.count() > 0
    assert not diff(spark_rows(silences(runs.latest())), spark_rows(expected))
