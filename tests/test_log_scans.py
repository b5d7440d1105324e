"""How jobs go over a log: each payload is parsed once, and totals are held per word."""

import datetime as dt
import os

from eventide.operators.slots import readings
from eventide.operators.snapshot import after_snapshot, snapshot
from eventide.plans import churn, wordcount
from eventide.schemas import ENVELOPE
from eventide.sources.logs import read_log

AT = dt.datetime(2026, 3, 2)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _write(spark, folder, table, topic, payloads):
    """A log of made-up payloads, its first record delivered twice."""
    rows = [(topic, 0, number, AT + dt.timedelta(seconds=number), None, payload)
            for number, payload in enumerate(payloads)]
    spark.createDataFrame([*rows, rows[0]], ENVELOPE).write.parquet(os.path.join(folder, f"{table}.parquet"))


def test_totals_hold_one_count_per_word(spark, scratch):
    _write(spark, scratch, "line_log", "wc-input", [b"b a B  a", b"a", b"", None, b"  ", b"c a "])
    found = wordcount.token_totals(spark, scratch)
    assert {tuple(r) for r in found.collect()} == {("a", 4, 3), ("b", 2, 1), ("c", 1, 1), ("", 2, 2)}
    grouped = [line for line in _plan(found).splitlines() if "HashAggregate(keys=[word" in line]
    assert grouped and not any("log_offset" in line for line in grouped)


def test_filters_on_readings_do_not_parse_payloads_again(spark, scratch):
    _write(spark, scratch, "slot_log", "slot-data", [b'{"slotId":"s","boardId":""}', b"{}"])
    found = readings(read_log(spark, scratch, "slot_log")).where("board_id = ''")
    assert found.count() == 1
    assert sum("JsonToStructs" in line or "from_json" in line for line in _plan(found).splitlines()) == 1


def test_changes_read_decoded_readings(spark, scratch):
    """Both passes over the readings read them from a table instead of parsing the log twice."""
    texts = [f'{{"tester":"t","slotId":"s","boardId":"{board}","loadDate":"d"}}'.encode() for board in "AABB"]
    _write(spark, scratch, "slot_log", "slot-data", texts)
    changes, swaps = churn.slot_reading_changes(spark, scratch), churn.direct_swaps(spark, scratch)
    assert [(r.log_offset, r.previous_board, r.board_id) for r in changes.orderBy("log_offset").collect()] == [
        (0, None, "A"), (2, "A", "B")]
    assert [(r.from_board, r.to_board) for r in swaps.collect()] == [("A", "B")]
    assert not any("payload" in _plan(found) for found in (changes, swaps))


def test_a_log_is_its_snapshot_and_the_rest(spark, scratch):
    _write(spark, scratch, "line_log", "wc-input", [b"a", b"b", b"c"])
    log = read_log(spark, scratch, "line_log")
    for partition, expected in ((0, [2]), (1, [0, 0, 1, 2])):
        ends = spark.createDataFrame([("wc-input", partition, 2)], "topic string, log_partition int, end_offset long")
        assert sorted(r.log_offset for r in after_snapshot(log, ends).collect()) == expected
        assert snapshot(log, ends).count() + len(expected) == 4
