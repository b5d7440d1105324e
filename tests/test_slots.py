"""Board churn state machine: golden cases, a sequential model and incremental runs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.operators.ordered import time_block
from eventide.operators.slots import state_of_events, transitions

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = ("log_partition int, log_offset long, record_ts timestamp, tester string, "
          "slot_id string, board_id string, load_date string")


def model(boards):
    """The state machine written out sequentially: (type, board, position) per event."""
    events, stored, has_state = [], None, False
    for i, b in enumerate(boards):
        occupied = b != ""
        if not has_state:
            if occupied:
                events.append(("INIT", b, i))
                stored, has_state = b, True
        elif stored != "" and not occupied:
            events.append(("REMOVE", stored, i))
            stored = ""
        elif stored == "" and occupied:
            events.append(("ADD", b, i))
            stored = b
    return events, stored


def _frame(spark, sequences, spacing=400):
    rows = []
    for slot, seq in sequences.items():
        for j, b in enumerate(seq):
            rows.append((0, len(rows), BASE + dt.timedelta(seconds=j * spacing), "t", slot, b, f"d{j}"))
    return spark.createDataFrame(rows, SCHEMA)


def _events(spark, sequences, block_seconds=600, spacing=400):
    df = _frame(spark, sequences, spacing)
    ev = transitions(df, block=time_block("record_ts", block_seconds)).collect()
    out = {}
    for e in sorted(ev, key=lambda e: e.log_offset):
        out.setdefault(e.slot_id, []).append((e.type, e.event_board, int(e.load_date[1:])))
    return out


GOLDEN = {
    "full": (["A", "", "A", ""], [("INIT", "A", 0), ("REMOVE", "A", 1), ("ADD", "A", 2), ("REMOVE", "A", 3)]),
    "never": (["", ""], []),
    "lead": (["", "", "A"], [("INIT", "A", 2)]),
    "repeats": (["A", "A", "", "", "B"], [("INIT", "A", 0), ("REMOVE", "A", 2), ("ADD", "B", 4)]),
    "swap": (["A", "B"], [("INIT", "A", 0)]),
    "swap_empty": (["A", "B", ""], [("INIT", "A", 0), ("REMOVE", "A", 2)]),
    "null": ([None, ""], [("INIT", None, 0), ("REMOVE", None, 1)]),
    "restart": (["", "A", "A", "B", "", "", "B", ""],
                [("INIT", "A", 1), ("REMOVE", "A", 4), ("ADD", "B", 6), ("REMOVE", "B", 7)]),
}


def test_golden_cases(spark):
    for block in (600, 1):
        got = _events(spark, {k: v[0] for k, v in GOLDEN.items()}, block_seconds=block)
        for name, (_, expected) in GOLDEN.items():
            assert got.get(name, []) == expected, (name, block)


def test_tester_is_not_part_of_the_key(spark):
    rows = [(0, 0, BASE, "tester1", "slot1", "A", "d0"),
            (0, 1, BASE + dt.timedelta(seconds=1), "tester2", "slot1", "", "d1")]
    ev = transitions(spark.createDataFrame(rows, SCHEMA)).orderBy("log_offset").collect()
    assert [(e.type, e.event_board) for e in ev] == [("INIT", "A"), ("REMOVE", "A")]


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(["s1", "s2", "s3"]),
                       st.lists(st.sampled_from(["", "A", "B", None]), min_size=1, max_size=12),
                       min_size=1))
def test_matches_sequential_model(spark, sequences):
    got = _events(spark, sequences, block_seconds=1000)
    for slot, seq in sequences.items():
        expected, _ = model(seq)
        assert got.get(slot, []) == expected
        types = [t for t, _, _ in got.get(slot, [])]
        assert types[:1] in ([], ["INIT"])
        assert all(t == ("REMOVE" if i % 2 else "ADD") for i, t in enumerate(types) if i)


def test_initial_state_continues_a_run(spark):
    seq = ["", "A", "A", "B", "", "", "B", "", "C", "C", ""]
    for cut in range(len(seq) + 1):
        first = _frame(spark, {"s": seq}).where(f"log_offset < {cut}")
        second = _frame(spark, {"s": seq}).where(f"log_offset >= {cut}")
        ev1 = transitions(first)
        state = state_of_events(ev1.withColumnRenamed("board_id", "reading_board")
                                .withColumnRenamed("event_board", "board_id"))
        ev2 = transitions(second, initial_state=state.select("slot_id", "stored_board",
                                                             "stored_occupied"))
        got = sorted([(e.log_offset, e.type, e.event_board) for e in ev1.collect() + ev2.collect()])
        expected, _ = model(seq)
        assert got == [(i, t, b) for t, b, i in expected], cut
