"""Byte-pair encoding against the reference tokenizer, and back."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from eventide.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=table, special_tokens={})


def texts():
    rng = random.Random(4)
    letters = "aabcdeth  \n\t'.=-7é漢字かß 😀\x00"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(1500)]
    return [*made, "", None, " ", "a" * 5001, "= " * 3000, "ab" * 700, "it's  \n  don't", "<|endoftext|>",
            "thé cat sat " * 200_000, "\n" * 999 + "x"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS ids")
    got = {r.doc_id: r for r in byte_pairs.round_trips(docs, ranks).collect()}
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    for doc_id, ids, decoded in coded.select("doc_id", "ids", "decoded").collect():
        text = rows[doc_id][1] or ""
        assert ids == library.encode_ordinary(text), text[:60]
        assert bytes(decoded) == text.encode()
        row = got[doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pairs.round_trips(docs.limit(0), ranks).count() == 0


def test_vocabularies_with_unreachable_tokens_are_refused(tmp_path):
    tokens = [*[bytes([i]) for i in range(256)], b"abc"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    with pytest.raises(ValueError):
        byte_pairs.load_ranks(str(path))
