"""Late data and window closing in batch, per arrival order within a partition."""

import datetime as dt

from eventide.operators.windows import windowed_counts

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _log(spark, arrivals, partition=0):
    rows = [("wc-input", partition, i, EPOCH + dt.timedelta(seconds=s), None, bytearray(w.encode()))
            for i, (w, s) in enumerate(arrivals)]
    return spark.createDataFrame(
        rows, "topic string, log_partition int, log_offset long, record_ts timestamp, "
              "record_key binary, payload binary")


def _count_a(spark, arrivals):
    final = windowed_counts(_log(spark, arrivals))["final"]
    rows = final.where("word = 'a' AND unix_seconds(window_start) = 0").collect()
    return rows[0]["count"] if rows else None




def test_arrival_patterns(spark):
    assert _count_a(spark, [("a", 1), ("b", 10), ("a", 2)]) == 1
    assert _count_a(spark, [("a", 1), ("b", 10), ("b", 11), ("a", 2)]) == 1
    assert _count_a(spark, [("a", 8), ("a", 9), ("a", 3), ("b", 10)]) == 3
    assert _count_a(spark, [("a", 1), ("a", 9)]) is None


def test_clock_is_per_partition(spark):
    # Partition 1 runs ahead; partition 0's record at 2 s is not late for its own clock.
    log = _log(spark, [("a", 1), ("a", 2)], partition=0).unionByName(
        _log(spark, [("b", 30)], partition=1))
    final = windowed_counts(log)["final"]
    got = {(r.word, int(r.window_start.timestamp())): r["count"] for r in final.collect()}
    assert got == {("a", 0): 2}


def test_tokenless_records_do_not_move_the_clock(spark):
    assert _count_a(spark, [("a", 1), ("   ", 50), ("a", 2), ("b", 10)]) == 2
