"""Near-duplicate documents and vectors, and repeated text, against brute force on small rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import minhash_dedup, repeated_text, vector_dedup
from eventide.llm.suffix_array import common_prefixes, suffix_array
from eventide.llm.text import shingles


def words(rnd, n, kinds=500):
    return [f"w{rnd.randrange(kinds)}" for _ in range(n)]


def shingle_counts(text):
    parts = text.split()
    return Counter(tuple(parts[i:i + 5]) for i in range(max(1, len(parts) - 4))) if parts else Counter()


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicate_documents_match_brute_force(spark):
    rnd = random.Random(4)
    base = words(rnd, 120)
    rows = [(1, None), (2, ""), (3, "  "), (4, "only four words here"), (5, "only four words here")]
    for i in range(60):  # copies with more and more changed words, so similarities straddle the limit
        copy = list(base)
        for _ in range(i % 12):
            copy[rnd.randrange(len(copy))] = "changed"
        rows.append((10 + i, " ".join(copy)))
    rows += [(100 + i, " ".join(words(rnd, rnd.randrange(1, 200)))) for i in range(40)]
    rows += [rows[20], (200, "the same words " * 300), (201, "the same words " * 290)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(docs).collect()}
    counts = {i: shingle_counts(t or "") for i, t in rows}
    linked = [(a, b) for a in counts for b in counts if a < b and counts[a]
              and sum((counts[a] & counts[b]).values()) >= 0.8 * sum((counts[a] | counts[b]).values())]
    want = components(counts, linked)
    assert {i: r.class_id for i, r in got.items()} == want
    assert all(r.kept == (r.doc_id == r.class_id) for r in got.values())


def test_signatures_estimate_weighted_similarity():
    rnd = random.Random(2)
    a = words(rnd, 600, kinds=9)
    b = a[:400] + words(rnd, 200, kinds=9)
    keys, weights = shingles(pa.array([" ".join(a), " ".join(b)]), 2)
    assert weights.max() > 4
    both = minhash_dedup.signatures(keys, weights, 2)
    x, y = (Counter(zip(t, t[1:])) for t in (a, b))
    true = sum((x & y).values()) / sum((x | y).values())
    assert abs((both[0] == both[1]).mean() - true) < 0.12


@pytest.mark.parametrize("schema", ["doc_id long, text string", "doc_id long, text string, copy int, bands int"])
def test_empty_tables_and_clashing_columns(spark, schema):
    docs = spark.createDataFrame([], schema)
    assert minhash_dedup.near_duplicates(docs).count() == 0
    assert repeated_text.document_repeats(docs).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    x = np.concatenate([centres[rng.integers(0, 30, 200)] + rng.normal(size=(200, 16)) * 0.2,
                        rng.normal(size=(100, 16))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, x[5].tolist()), (301, (3 * x[5]).tolist())]
    odd = [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] + [1.0] * 15),
           (404, [None] + [1.0] * 15), (405, [float("inf")] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vector_dedup.near_vectors(df).collect()}
    unit = np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    ids = [i for i, _ in rows]
    root = components(ids, [(ids[a], ids[b]) for a, b in np.argwhere(near)])
    assert near.sum() > 300
    assert {i: (got[i].n_links, got[i].component_id) for i in ids} == {
        i: (int(n), root[i]) for i, n in zip(ids, near.sum(1))}
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert vector_dedup.near_vectors(df.limit(0)).count() == 0


def test_links_between_vectors_of_few_directions_count_for_both(spark):
    rng = np.random.default_rng(6)
    x = np.zeros((3000, 64))
    x[:, :4] = rng.normal(size=(3000, 4))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_dedup.near_vectors(df).collect()}
    expected = (x @ x.T >= vector_dedup.THRESHOLD).sum(1) - 1
    assert [got[i] for i in range(3000)] == expected.tolist()


def test_suffix_array_matches_sorting():
    rnd = random.Random(1)
    for _ in range(500):
        text = [rnd.randint(1, rnd.choice((1, 2, 3, 9))) for _ in range(rnd.randint(0, 40))] + [0]
        order = suffix_array(text)
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(text, order)
        for r in range(1, len(text)):
            a, b = text[order[r - 1]:], text[order[r]:]
            assert a[:shared[r]] == b[:shared[r]] and a[shared[r]:shared[r] + 1] != b[shared[r]:shared[r] + 1]


def test_repeated_text_matches_brute_force(spark):
    rnd = random.Random(6)
    prose = lambda n: " ".join(words(rnd, n, 9000))
    passage, other = prose(110), "é" * 260
    texts = [None, "", "short", prose(300), passage, prose(80) + passage + prose(60), passage[7:520] + prose(9),
             prose(30) + passage + passage, "a" * 900, "a" * 399, "x" + "a" * 450, other, other + "z",
             prose(5) + other, passage[:399], "tail " + passage[-400:]]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    seen = Counter(data[i:i + 400] for _, t in rows for data in [(t or "").encode()]
                   for i in range(len(data) - 399))
    want = []
    for doc_id, text in rows:
        data = (text or "").encode()
        cut = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 399):
            if seen[data[i:i + 400]] > 1:
                cut[i:i + 400] = True
        kept = np.frombuffer(data, np.uint8)[~cut[:-1]].tobytes()
        want.append((doc_id, len(data), int(cut.sum()), int((cut[1:] < cut[:-1]).sum()),
                     hashlib.sha256(kept).hexdigest(), len(kept)))
    got = [tuple(r) for r in repeated_text.document_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
