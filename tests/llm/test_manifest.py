"""Merkle manifests against a plain recursive model."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import manifest
from eventide.operators.numbering import numbered

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, replica_text string, score int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top of ``nodes`` and each one's proof, as (digests before, digests after) per level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
    top, above = tree([digest("".join(run)) for run in runs])
    return top, [[(run[:i], run[i + 1:]), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def expected(rows):
    low = lambda v: (v is not None, v or 0)
    text = lambda v: (v is not None, (v or "").encode())
    langs = sorted({r[2] for r in rows}, key=text)
    found = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (low(r[0]), leaf(r, r[4])))
        found[lang] = own, *tree([leaf(r, r[4]) for r in own])
    root, above = tree([found[lang][1] for lang in langs])
    out = []
    for lang, top in zip(langs, above):
        own, subroot, proofs = found[lang]
        for row, proof in zip(own, proofs):
            proof, now = [*proof, *top], leaf(row, row[5])
            for before, after in proof:
                now = digest("".join([*before, now, *after]))
            siblings = "".join("".join([*before, *after]) for before, after in proof)
            out.append((row[0], leaf(row, row[4]), subroot, root, digest(siblings), now, now == root))
    return sorted(out, key=str)


# Rows made up for the test: hot and lone languages, nulls, repeated rows and ids, and a long text.
ROWS = [(i, f"s{i % 3}", "en", i, f"Text {i}", f"Text {i}" if i % 3 else f"text {i}", 1) for i in range(139)]
ROWS += [(i, None, "dé", None, None, None, 1) for i in range(9)] + [(7, "x", "en", 1, "a", "b", 1)] * 20
ROWS += [(None, "x", None, 5, "", "", 2), (1, "x", "one", 5, "word " * 90_000, "word " * 90_000, 2)]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:64], ROWS[:8], ROWS[:1], [r for i, r in enumerate(ROWS) if i % 20 == 0], []])
def test_replicas_are_checked_like_the_plain_model(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("other"))
    got = manifest.check_replica(docs, str(tmp_path / "records"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == (expected(rows) if rows else [])


def test_single_requests_open_only_their_way(spark, tmp_path):
    leaves = spark.range(600).select(F.lit("en").alias("tree"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    placed, root = manifest.write_manifest(leaves, ["id"], str(tmp_path / "records"))
    one = manifest.find_proofs(placed.where("id = 599"), root, str(tmp_path / "records"))
    row = one.select("proof", manifest.folded("digest").alias("found")).first()
    assert row.found == root.first().root
    assert [step.place for step in row.proof] == [7, 2, 1, 1]


def test_numbers_have_no_gaps_in_groups_over_many_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, "hot").alias("k"), (F.col("id") % 700).alias("v"))
    got = numbered(rows.repartition(7), ["k"], ["v"]).collect()
    for key in (None, "hot"):
        own = sorted((r.number, r.v, r.size) for r in got if r.k == key)
        assert [r[0] for r in own] == list(range(len(own))) and {r[2] for r in own} == {len(own)}
        assert [r[1] for r in own] == sorted(r[1] for r in own)
