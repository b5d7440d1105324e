"""Column functions: tokenizing, windows, count and JSON codecs, messages."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions import codecs
from eventide.functions.codecs import (
    decode_long, encode_long, reading_fields, reading_json, reading_problem,
)
from eventide.functions.messages import alert_message, reading_audit_line
from eventide.functions.text import line_tokens, window_end, window_start


def java_split_tokens(line: str) -> list[str]:
    """Java's line.toLowerCase().split(" ") written out: trailing empties dropped."""
    low = line.lower()
    if low == "":
        return [""]
    parts = low.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_token_golden_cases(spark):
    cases = {
        "Board1 BOARD1": ["board1", "board1"],
        "a  b": ["a", "", "b"],
        " a ": ["", "a"],
        "": [""],
        "   ": [],
        "a,\tb\nc d.": ["a,\tb\nc", "d."],
        "İstanbul ΟΔΟΣ ΟΔΟΣ. wuΣx": ["i̇stanbul", "οδος", "οδος.", "wuσx"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: list(r.t) for r in df.select("line", line_tokens("line").alias("t")).collect()}
    assert got == cases
    assert spark.range(1).select(line_tokens(F.lit(None).cast("string"))).first()[0] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" aBΣİß\t ,.", max_size=12), min_size=1, max_size=20))
def test_tokens_match_java_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [list(r.t) for r in df.select(line_tokens("line").alias("t")).collect()]
    assert got == [java_split_tokens(x) for x in lines]


def test_window_bounds(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(seconds=9.999),), (base + dt.timedelta(seconds=10),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = df.select(window_start("ts").alias("s"), window_end("ts").alias("e")).collect()
    starts = [r.s.replace(tzinfo=None) for r in got]
    assert starts == [dt.datetime(2026, 3, 2, 0, 0, 0), dt.datetime(2026, 3, 2, 0, 0, 10)]
    assert [(r.e - r.s).total_seconds() for r in got] == [10.0, 10.0]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)), min_size=1, max_size=30))
def test_long_codec_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c long")
    got = [r.back for r in df.select(decode_long(encode_long("c")).alias("back")).collect()]
    assert got == values


def test_long_codec_bytes(spark):
    df = spark.createDataFrame([(4,), (5,), (256,), (-1,)], "c long")
    got = [bytes(r.b).hex() for r in df.select(encode_long("c").alias("b")).collect()]
    assert got == ["0000000000000004", "0000000000000005", "0000000000000100", "ffffffffffffffff"]


def test_count_decode_rejects_other_sizes(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x05"),), (None,)], "p binary")
    assert [r.c for r in df.select(decode_long("p").alias("c")).collect()] == [None, None]


# Payloads below are made up for the test; they mimic the dirty records a
# producer can deliver.
JSON_CASES = [
    ('{"tester":"t","slotId":"s","boardId":"","loadDate":"x"}', None, ("t", "s", "", "x")),
    ('  {"boardId" : "b",\n "slotId":"s"}\n', None, (None, "s", "b", None)),
    ('{"slotId":"s","boardId":12345}', None, (None, "s", "12345", None)),
    ('{"slotId":"s","boardId":true}', None, (None, "s", "true", None)),
    ('{"slotId":"s","boardId":null}', None, (None, "s", None, None)),
    (None, "null", None),
    ("null", "null", None),
    (" null ", "null", None),
    ("", "empty", None),
    ("   ", "malformed", None),
    ("{'tester':'t','slotId':'s'}", "malformed", None),
    ('[{"slotId":"s"}]', "malformed", None),
    ('{"slotId":"s"', "malformed", None),
    ('{"slotId":"s"} junk', "malformed", None),
    ('{"slotId":"s"},{"slotId":"t"}', "malformed", None),
    ('"text"', "malformed", None),
    ('{"slotId":"s","SlotId":"x"}', "unknown_field", None),
    ('{"slotId":"s","extra":1}', "unknown_field", None),
    ('{"slotId":"s","boardId":{"id":"b"}}', "bad_type", None),
    ('{"slotId":"s","boardId":["b"]}', "bad_type", None),
    ('{"slotId":null,"boardId":"b"}', "no_slot", None),
    ('{"boardId":"b"}', "no_slot", None),
    ("{}", "no_slot", None),
]


def test_reading_payload_cases(spark):
    rows = [(None if p is None else bytearray(p.encode()),) for p, _, _ in JSON_CASES]
    df = spark.createDataFrame(rows, "payload binary")
    got = df.select(reading_problem("payload").alias("why"),
                    reading_fields("payload").alias("f")).collect()
    for (payload, reason, fields), row in zip(JSON_CASES, got):
        assert row.why == reason, payload
        if reason is None:
            assert tuple(row.f) == fields, payload


def test_invalid_utf8_is_malformed(spark):
    df = spark.createDataFrame([(bytearray(b'{"slotId":"\xff"}'),)], "payload binary")
    assert df.select(reading_problem("payload")).first()[0] == "malformed"


def test_reading_json_round_trip(spark):
    # Made-up readings, including escapes, control characters and non-ASCII.
    rows = [("t\"1", "s\\1", None, "2026-03-02T00:00"), ("tä", "s\n2", "", "ß")]
    df = spark.createDataFrame(rows, "tester string, slot_id string, board_id string, load_date string")
    enc = df.select(reading_json("tester", "slot_id", "board_id", "load_date").alias("j"))
    texts = [r.j for r in enc.collect()]
    assert texts[0] == '{"tester":"t\\"1","slotId":"s\\\\1","boardId":null,"loadDate":"2026-03-02T00:00"}'
    back = enc.select(F.encode("j", "UTF-8").alias("p")).select(
        reading_problem("p").alias("why"), reading_fields("p").alias("f")).collect()
    assert [r.why for r in back] == [None, None]
    assert [tuple(r.f) for r in back] == [tuple(r) for r in rows]


def test_messages(spark):
    df = spark.createDataFrame([("b", 5), (None, 256)], "w string, c long")
    got = [r.m for r in df.select(alert_message("w", "c").alias("m")).collect()]
    assert got == ["Alert triggered for board: b; Moved 5times",
                   "Alert triggered for board: null; Moved 256times"]
    line = spark.range(1).select(reading_audit_line(F.lit("t"), F.lit("s"), F.lit(None), F.lit("d"))).first()[0]
    assert line == " val: SlotData(tester=t, slotId=s, boardId=null, loadDate=d)"


def test_utc_day_and_hour_ignore_session_zone(spark):
    from eventide.functions.text import utc_day, utc_hour
    ts = dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_day("ts").alias("d"), F.unix_seconds(utc_hour("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2026, 3, 2)
    assert row.h == int(dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc).timestamp())


def test_numbers_in_readings_keep_their_text(spark):
    # Made-up payloads; the last one has a number only inside a string.
    cases = {'{"slotId":1.10}': "1.10", '{"slotId": 1e2}': "1e2", '{"slotId" :1E400,"boardId":"x"}': "1E400",
             '{"slotId":-0}': "-0", '{"slotId":true,"boardId":7}': "true",
             '{"boardId":"\\"slotId\\":5","slotId":"s"}': "s"}
    rows = spark.createDataFrame([(text, bytearray(text.encode())) for text in cases], "text string, payload binary")
    fields = codecs.reading_fields("payload")
    got = rows.select("text", fields["slotId"], codecs.reading_problem("payload", fields)).collect()
    assert {r[0]: r[1] for r in got} == cases
    assert all(r[2] is None for r in got)


def test_only_canonical_payloads_without_escapes_skip_the_json_parser(spark):
    plain = '{"tester":":5","slotId":"s","boardId":"","loadDate":"é"}'
    # Made-up payloads that are nearly canonical.
    others = [plain + " ", plain + "{}", plain.replace(":5", "a\\u0041"), plain.replace(":5", "a\t"),
              plain.replace('":5"', "null"), plain.replace("tester", "Tester"), ""]
    payloads = [plain.encode(), *[text.encode() for text in others], plain.encode().replace(b"5", b"\xff"), None]
    rows = spark.createDataFrame([(i, p and bytearray(p)) for i, p in enumerate(payloads)], "i int, p binary")
    found = rows.select("i", codecs.plain_fields("p", codecs.quoted_parts("p")).alias("f")).orderBy("i").collect()
    assert tuple(found[0].f) == (":5", "s", "", "é")
    assert [row.f for row in found[1:]] == [None] * (len(payloads) - 1)
