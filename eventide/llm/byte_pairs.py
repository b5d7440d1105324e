"""Byte-level BPE encoding and decoding, as queries that DuckDB runs inside each task.

A text is split into words by the vocabulary's pattern. New words become a table with one row per
token and position, at first one token per byte. A recursive query joins neighbours to the table of merges and
contracts the pair of lowest rank in every word, from the left, until no word has a pair that merges. Words
that a worker has seen before are looked up. Decoding joins ids to the vocabulary and puts their
bytes together in order.

Equal pairs of a word are contracted in the same step. That gives the same tokens as one at a time if
every token of the vocabulary is what its own bytes are encoded to; :func:`load_ranks` makes sure of it.
What is a letter or a number follows the Unicode tables of the ``regex`` module.
"""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventide.llm.text import WordMemory, gather, row_slices, utf8

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before merging: contractions, words, numbers and signs with a space before them, white space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A single space between two words, where a long text can be cut without changing how it is split.
_GAP = regex.compile(r"(?<=\S) (?=\S)")
#: Characters of a text that are split at once, words that are looked up at once, and
#: bytes or tokens that one query works on.
PIECE, WORDS, RUN = 1 << 20, 500_000, 1 << 20

_TABLES = """
CREATE TABLE vocabulary AS SELECT id, hex(token) AS bytes FROM ranks;
CREATE TABLE merges AS
WITH halves AS (
    SELECT id, bytes[:2 * cut] AS head, bytes[2 * cut + 1:] AS tail
    FROM (SELECT *, unnest(range(1, len(bytes) // 2)) AS cut FROM vocabulary))
SELECT l.id AS token, r.id AS following, halves.id AS merged
FROM halves JOIN vocabulary l ON l.bytes = head JOIN vocabulary r ON r.bytes = tail;
"""

#: ``letters`` has a row per byte: word, place, token.
_ENCODE = """
WITH RECURSIVE parts AS (
    SELECT word, place, token, false AS done FROM letters
    UNION ALL (
    WITH neighbours AS (
        SELECT word, place, token, row_number() OVER here AS nth, lead(token) OVER here AS following
        FROM parts WHERE NOT done WINDOW here AS (PARTITION BY word ORDER BY place)),
    pairs AS (SELECT word, place, nth, token, merged FROM neighbours LEFT JOIN merges USING (token, following)),
    lowest AS (SELECT word, min(merged) AS rank FROM pairs GROUP BY word),
    -- Pairs of one token with itself can overlap: of such a run every second one is contracted.
    found AS (
        SELECT word, nth, rank, nth - row_number() OVER (PARTITION BY word ORDER BY nth) AS run
        FROM pairs JOIN lowest USING (word) WHERE merged = rank),
    contracted AS (
        SELECT word, nth, rank FROM found
        QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY nth) % 2 = 1),
    changes AS (
        SELECT word, nth, rank AS becomes FROM contracted
        UNION ALL SELECT word, nth + 1, NULL FROM contracted)
    SELECT pairs.word, place, coalesce(becomes, token), rank IS NULL
    FROM pairs JOIN lowest USING (word)
    LEFT JOIN changes ON changes.word = pairs.word AND changes.nth = pairs.nth
    WHERE changes.word IS NULL OR becomes IS NOT NULL))
SELECT word, token FROM parts WHERE done ORDER BY word, place
"""

#: ``tokens`` has a row per id: text, place, id.
_DECODE = """
SELECT text, unhex(array_to_string(list(bytes ORDER BY place), '')) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


class BytePairs:
    """One worker's database with the vocabulary, and the words that it has encoded."""

    def __init__(self, ranks: bytes) -> None:
        lines = [line.split() for line in ranks.splitlines() if line]
        tokens = [base64.b64decode(token) for token, _ in lines]
        ids = np.array([int(rank) for _, rank in lines], np.int32)
        self.database = duckdb.connect(config={
            "threads": 1, "memory_limit": "500MB", "temp_directory": tempfile.mkdtemp(prefix="byte-pairs-")})
        self._query_table("ranks", pa.table({"id": ids, "token": pa.array(tokens, pa.binary())}), _TABLES)
        self.byte_ids = np.full(256, -1, np.int32)
        for token, rank in zip(tokens, ids):
            if len(token) == 1:
                self.byte_ids[token[0]] = rank
        self.memory = WordMemory()

    def _query_table(self, name: str, table: pa.Table, sql: str) -> duckdb.DuckDBPyConnection:
        self.database.register(name, table)
        return self.database.execute(sql)

    def encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as bytes with offsets, and the ids' offsets."""
        found, sizes, start = [np.zeros(0, np.int32)], np.zeros(len(offsets) - 1, np.int64), 0
        while start < len(sizes):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + RUN, side="right")) - 1)
            word = np.repeat(np.arange(start, stop), np.diff(offsets[start:stop + 1]))
            letters = pa.table({"word": word, "place": np.arange(len(word), dtype=np.int32),
                                "token": self.byte_ids[data[offsets[start]:offsets[stop]]]})
            result = self._query_table("letters", letters, _ENCODE).fetchnumpy()
            found.append(np.asarray(result["token"], np.int32))
            sizes += np.bincount(np.asarray(result["word"], np.int64), minlength=len(sizes))
            start = stop
        return np.concatenate(found), np.concatenate([[0], np.cumsum(sizes)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and their offsets; null reads as empty."""
        found, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        words: list[str] = []
        owners: list[tuple[int, int]] = []

        def look_up() -> None:
            distinct = pa.array(words, pa.large_string()).dictionary_encode()
            places, (ids, offsets) = self.memory.look_up(
                distinct.dictionary, lambda new: self.encode_words(*utf8(new)))
            ids, ends = gather(ids, offsets, places[np.asarray(distinct.indices)])
            found.append(ids)
            at = np.cumsum([0, *[count for _, count in owners]])
            np.add.at(sizes, [text for text, _ in owners], np.diff(ends[at]))
            words.clear(), owners.clear()

        for number, text in enumerate(texts):
            for piece in _pieces(text or ""):
                own = SPLIT.findall(piece)
                words.extend(own)
                owners.append((number, len(own)))
                if len(words) >= WORDS:
                    look_up()
        if words:
            look_up()
        return np.concatenate(found), np.concatenate([[0], np.cumsum(sizes)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes that each run of ids stands for."""
        parts: list[list[bytes]] = [[] for _ in offsets[1:]]
        text = np.repeat(np.arange(len(parts)), np.diff(offsets))
        for start in range(0, len(ids), RUN):
            some = ids[start:start + RUN]
            tokens = pa.table({"text": text[start:start + RUN], "place": np.arange(len(some)), "id": some})
            for number, found in self._query_table("tokens", tokens, _DECODE).fetchall():
                parts[number].append(found)
        return [b"".join(found) for found in parts]


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces that split into the same words as the whole."""
    start = 0
    while len(text) - start > PIECE:
        gap = _GAP.search(text, start + PIECE)
        if gap is None:
            break
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


@lru_cache(maxsize=1)
def _worker(ranks: bytes) -> BytePairs:
    """This worker process's database."""
    return BytePairs(ranks)


def load_ranks(path: str | None = None) -> bytes:
    """Read a rank file: per line a token in base64 and its rank, which is its id.

    ``path`` defaults to the multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names. Raises
    ``ValueError`` if a byte is missing or a token is not what its own bytes are encoded to.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        ranks = file.read()
    pairs = BytePairs(ranks)
    lines = [line.split() for line in ranks.splitlines() if line]
    tokens = pa.array([base64.b64decode(token) for token, _ in lines], pa.large_binary())
    if (pairs.byte_ids < 0).any():
        raise ValueError("the vocabulary lacks single bytes")
    data = np.frombuffer(b"".join(tokens.to_pylist()), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(token) for token in tokens.to_pylist()])])
    ids, _ = pairs.encode_words(data, offsets)
    if not np.array_equal(ids, [int(rank) for _, rank in lines]):
        raise ValueError("some tokens of the vocabulary can't be reached by merging")
    return ranks


def _with(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*docs.schema.fields, T.StructField(name, kind)])


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as ``ids``, which replaces a column of that name. Null reads as empty."""
    docs = docs.drop(ids)

    def encode(batches):
        for batch in batches:
            for rows in row_slices(batch, text):
                found, offsets = _worker(ranks).encode(rows[text].to_pylist())
                yield rows.append_column(ids, pa.ListArray.from_arrays(offsets.astype(np.int32), found))

    return docs.mapInArrow(encode, _with(docs, ids, T.ArrayType(T.IntegerType())))


def decode_ids(docs: DataFrame, ranks: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for as ``out``, which replaces a column of that name. Null ids give none."""
    docs = docs.drop(out)

    def decode(batches):
        for batch in batches:
            column = batch[ids].fill_null([])
            found = _worker(ranks).decode(*_flat(column))
            yield batch.append_column(out, pa.array(found, pa.binary()))

    return docs.mapInArrow(decode, _with(docs, out, T.BinaryType()))


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.asarray(column.offsets, np.int64)
    return np.asarray(column.values)[offsets[0]:offsets[-1]], offsets - offsets[0]


def round_trips(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256`` (ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256``, for every row.
    """
    def check(batches):
        for batch in batches:
            for rows in row_slices(batch, "text"):
                ids, offsets = _worker(ranks).encode(rows["text"].to_pylist())
                decoded = _worker(ranks).decode(ids, offsets)
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_tokens": np.diff(offsets),
                    "ids_sha256": [hashlib.sha256(found).hexdigest() for found in own],
                    "decoded_sha256": [hashlib.sha256(found).hexdigest() for found in decoded]})

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(check, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
