"""Blocked order-dependent operators against a plain sequential computation."""

import random

from pyspark.sql import functions as F

from eventide.operators.ordered import offset_block, previous_values, running_max_before


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", "c"])
        out.append((key, i * 3 + rnd.randint(0, 2), rnd.randint(0, 50), rnd.choice([None, "x", "y"])))
    return out


def test_previous_values_and_lead(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k string, o long, v long, s string")
    for size in (1, 7, 1000):
        prev = previous_values(df, ["k"], ["o"], offset_block("o", size), ["v", "s"]).collect()
        nxt = previous_values(df, ["k"], ["o"], offset_block("o", size), ["v", "s"],
                              prefix="next_", has_prev="has_next", descending=True).collect()
        by_key = {}
        for r in sorted(rows, key=lambda r: (r[0], r[1])):
            by_key.setdefault(r[0], []).append(r)
        expect_prev, expect_next = {}, {}
        for seq in by_key.values():
            for i, r in enumerate(seq):
                expect_prev[(r[0], r[1])] = (seq[i - 1][2], seq[i - 1][3], True) if i else (None, None, False)
                expect_next[(r[0], r[1])] = ((seq[i + 1][2], seq[i + 1][3], True)
                                             if i + 1 < len(seq) else (None, None, False))
        assert {(r.k, r.o): (r.prev_v, r.prev_s, r.has_prev) for r in prev} == expect_prev
        assert {(r.k, r.o): (r.next_v, r.next_s, r.has_next) for r in nxt} == expect_next


def test_running_max_before(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "k string, o long, v long, s string")
    for size in (1, 5, 1000):
        got = running_max_before(df, ["k"], ["o"], offset_block("o", size), "v", "m").collect()
        expect = {}
        best = {}
        for r in sorted(rows, key=lambda r: (r[0], r[1])):
            expect[(r[0], r[1])] = best.get(r[0])
            best[r[0]] = max(best.get(r[0], r[2]), r[2])
        assert {(r.k, r.o): r.m for r in got} == expect


def test_hot_key_spreads_over_blocks(spark):
    df = spark.range(0, 20000).select(F.lit("hot").alias("k"), F.col("id").alias("o"),
                                      (F.col("id") % 97).alias("v"))
    out = running_max_before(df, ["k"], ["o"], offset_block("o", 1000), "v", "m")
    assert out.where(F.col("m").isNull()).count() == 1
    assert out.agg(F.max("m")).first()[0] == 96
