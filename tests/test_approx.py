"""Approximate jobs against exact brute-force answers, within their stated error bounds."""

import math

from eventide.operators.windows import record_tokens, text_records
from eventide.plans import churn, counts, wordcount
from eventide.sources.logs import read_log
from test_graph import union_find


def _rank_ok(values: list, returned, q: float) -> bool:
    """``returned`` is one of the values whose possible ranks lie within the allowed distance."""
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == returned]
    return bool(ranks) and any(abs(r - exact) <= slack for r in ranks)


def _close(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_count_quantiles(spark, sf001):
    got = {r.word: r for r in counts.approx_count_quantiles(spark, sf001).collect()}
    per_word = {}
    for r in counts.ingest_counts_table(spark, sf001).where("word IS NOT NULL").collect():
        per_word.setdefault(r.word, []).append(r["count"])
    assert set(got) == set(per_word)
    for word, values in per_word.items():
        row = got[word]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q), (word, q)


def test_dwell_quantiles(spark, sf001):
    stays = churn.board_dwell_times(spark, sf001).where("dwell_us IS NOT NULL").collect()
    per_day = {}
    for r in stays:
        per_day.setdefault(r.start_ts.date(), []).append(r.dwell_us)
    got = {r.day: r for r in churn.approx_dwell_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        assert got[day].stays == len(values)
        assert _rank_ok(values, got[day].p50_us, 0.5)
        assert _rank_ok(values, got[day].p90_us, 0.9)


def test_distinct_boards_per_day(spark, sf001):
    exact = {}
    for r in churn.ingest_slot_readings_table(spark, sf001).collect():
        if r.board_id not in (None, ""):
            exact.setdefault(r.record_ts.date(), set()).add(r.board_id)
    got = {r.day: r.approx_boards for r in churn.approx_distinct_boards_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[d], len(exact[d])) for d in exact)


def test_distinct_words_per_window(spark, sf001):
    exact = {}
    tokens = record_tokens(text_records(read_log(spark, sf001, "line_log")))
    for r in tokens.selectExpr("unix_seconds(record_ts) div 10 AS w", "word").distinct().collect():
        exact[r.w] = exact.get(r.w, 0) + 1
    got = {int(r.window_start.timestamp()) // 10: r.approx_words
           for r in wordcount.approx_distinct_words_per_window(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[w], exact[w]) for w in exact)


def test_heavy_hitters_bounds(spark, sf001):
    totals = {r.word: r.tokens for r in wordcount.token_totals(spark, sf001).collect()}
    n = sum(totals.values())
    got = {r.word: r.est_count for r in wordcount.heavy_hitter_words(spark, sf001).collect()}
    assert all(w in got for w, f in totals.items() if f >= 0.001 * n)
    assert all(totals[w] >= 0.0009 * n and abs(c - totals[w]) <= 0.0001 * n for w, c in got.items())


def test_board_slot_groups_match_union_find(spark, sf001):
    events = churn.slot_transitions(spark, sf001).where("type <> 'REMOVE' AND board_id IS NOT NULL")
    edges = [(r.slot_id, r.board_id) for r in events.select("slot_id", "board_id").distinct().collect()]
    nodes = sorted({s for s, _ in edges})
    expected = union_find(nodes, edges)
    got = {r.slot_id: (r.group_id, r.group_size) for r in churn.board_slot_groups(spark, sf001).collect()}
    assert {s: g for s, (g, _) in got.items()} == expected
    sizes = {}
    for g in expected.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert all(size == sizes[g] for g, size in got.values())
