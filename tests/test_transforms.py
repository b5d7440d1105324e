"""Record-level operators on small made-up rows, odd rows included."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.transforms import (
    drop_null_values, ingest_counts, ingest_json, publish_counts, publish_json, rekey, tap,
    threshold_filter, unwindow,
)
from eventide.schemas import ENVELOPE
from eventide.streaming.keyed_log import write_log_stream


def test_rekey_filters_and_unwindow(spark):
    df = spark.createDataFrame([("a", 4, None), ("b", 5, "x"), (None, 7, "y"), ("b", -3, "z")],
                               "word string, count long, value string")
    assert [r.key for r in rekey(df, F.upper("word")).collect()] == ["A", "B", None, "B"]
    assert drop_null_values(df).count() == 3
    assert sorted(r["count"] for r in threshold_filter(df, "count", 5).collect()) == [5, 7]
    assert unwindow(df).columns == ["word", "count"]


def test_tap_reports_without_changing_rows(spark):
    df = spark.range(10)
    tapped, observation = tap(df, "ten", F.count(F.lit(1)).alias("rows"), F.sum("id").alias("total"))
    assert tapped.collect() == df.collect()
    assert observation.get == {"rows": 10, "total": 45}


def test_json_and_count_codecs_round_trip(spark):
    # Made-up events, with a null board, quotes and non-ASCII text.
    rows = [('b"1', "2026-03-02T00:00", "INIT"), (None, "d", "REMOVE"), ("ß", "", "ADD")]
    df = spark.createDataFrame(rows, "board string, date string, type string")
    published = publish_json(df, [("boardId", "board"), ("date", "date"), ("type", "type")], key="board")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("boardId", "date", "type")])
    back = ingest_json(published, schema).select("boardId", "date", "type").collect()
    assert [tuple(r) for r in back] == rows
    assert bytes(published.first().payload).decode() == '{"boardId":"b\\"1","date":"2026-03-02T00:00","type":"INIT"}'
    counts = spark.createDataFrame([("a", 5), ("", -1), (None, 256)], "word string, count long")
    decoded = ingest_counts(publish_counts(counts)).select("word", "count").collect()
    assert [tuple(r) for r in decoded] == [("a", 5), ("", -1), (None, 256)]


def test_write_log_stream_appends_once(spark, scratch):
    src = os.path.join(scratch, "src")
    rows = [("t", 0, i, None, None, bytearray(b"x")) for i in range(5)]
    spark.createDataFrame(rows, "topic string, log_partition int, log_offset long, "
                                "record_ts timestamp, record_key binary, payload binary") \
        .write.parquet(src)
    stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(src)
    root = os.path.join(scratch, "out")
    write_log_stream(stream, root, "copies", ["log_offset"])
    write_log_stream(stream, root, "copies", ["log_offset"])
    out = spark.read.schema(ENVELOPE).parquet(os.path.join(root, "log"))
    rows = [(r.topic, r.log_partition, r.log_offset, r.record_ts is not None) for r in out.collect()]
    assert sorted(rows) == [("copies", 0, i, True) for i in range(5)]
