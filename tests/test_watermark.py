"""Counts on Spark's watermark: what late arrivals change, and a second stateful step on top."""

import datetime as dt
import os
from collections import Counter

import pytest

from eventide.schemas import ENVELOPE
from eventide.streaming.common import run_until_caught_up, table_stream
from eventide.streaming.watermark import hourly_alerts, watermarked_counts

START = dt.datetime(2026, 3, 2)


def _land(spark, folder, batches):
    """Made-up words with their second, one file per micro-batch."""
    offset = 0
    for number, batch in enumerate(batches):
        rows = [("wc-input", 0, offset + i, START + dt.timedelta(seconds=second), None, word.encode())
                for i, (word, second) in enumerate(batch)]
        offset += len(rows)
        part = os.path.join(folder, f"batch-{number}")
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(os.path.join(part, name), (1_700_000_000 + number * 10,) * 2)


def _run(spark, scratch, batches, step=lambda counts: counts, parts="landing/*"):
    _land(spark, os.path.join(scratch, "landing"), batches)
    stream = step(watermarked_counts(table_stream(spark, os.path.join(scratch, parts), max_files_per_trigger=1)))
    target = os.path.join(scratch, "out")
    run_until_caught_up(stream.writeStream.format("parquet").option("path", target), os.path.join(scratch, "checkpoint"))
    return spark.read.schema(stream.schema).parquet(target)


@pytest.mark.parametrize("batches, count", [
    ([[("a", 1), ("b", 10), ("a", 2)]], 2),
    ([[("a", 1)], [("b", 10)], [("a", 2)]], 2),
    ([[("a", 1)], [("b", 10)], [("b", 11)], [("a", 2)]], 1),
    ([[("a", 8)], [("a", 9)], [("a", 3)], [("b", 10)]], 3),
    ([[("a", 1)], [("a", 9)]], None),
])
def test_late_arrivals(spark, scratch, batches, count):
    found = [r["count"] for r in _run(spark, scratch, batches).where("word = 'a'").collect()]
    assert found == ([] if count is None else [count])


def test_alerts_follow_from_the_counts_in_one_plan(spark, scratch):
    words = [(f"w{i % 7 % 3}", i) for i in range(0, 7200, 1)]
    found = _run(spark, scratch, [words, [("end", 20_000)], [("end", 30_000)]], hourly_alerts)
    windows = Counter((word, second // 10) for word, second in words)
    expected = Counter((START + dt.timedelta(hours=window // 360), word) for (word, window), n in windows.items() if n >= 5)
    got = {(r.hour, r.word): (r.alerts, r.peak_count) for r in found.collect()}
    assert {key: alerts for key, (alerts, _) in got.items()} == expected
    assert all(5 <= peak <= 10 for _, peak in got.values())
