"""Token ids in compressed files with random access, by Re-Pair grammars.

Documents are tokenized in id order and cut into blocks. Each block gets a grammar
of its own: the most frequent pairs of neighbouring symbols are replaced by new
symbols, again and again. A file stores the remaining symbols, the rules, and how many
ids each symbol expands to; sums of these lengths lead straight to the symbols
that hold a document, so one document is read without expanding its block.

A file is a Parquet table with one row per block, so Spark's writer commits it as a
whole and a lost executor leaves no half-written block.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import WordMemory, cut, gather, row_slices, utf8

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Rounds of pair replacement, new symbols per round, and occurrences that a pair needs.
ROUNDS, RULES, OCCURRENCES = 5, 4096, 8
#: Distinct words that are tokenized as one text.
RUN = 120

#: Bytes after which a space surely begins a new token: visible ASCII and letters' lead bytes.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xE0] = True
#: ASCII letters and digits, and the signs that surely begin a new token after one of them.
_LETTER, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[list(b"0123456789" + string.ascii_letters.encode())] = True
_SIGN[list(string.punctuation.encode() + b"\n")] = True

_BLOCKS = ("partition int, block int, doc_ids array<long>, sizes array<int>, symbols array<int>, "
           "lefts array<int>, rights array<int>, lengths array<int>, first_symbol int")


class TextEncoder:
    """Token ids of whole columns; distinct words are tokenized once per worker."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.memory = WordMemory(1_500_000)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # The vocabulary writes every byte of a token as one character.
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        # Control tokens are found as a whole, so nothing is cut at their signs.
        self.signs = _SIGN.copy()
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self.signs[list(token.content.encode())] = False

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        return np.array(list(chain.from_iterable(found)), np.int32), offsets

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words. Words with a space before them are tokenized in long runs.

        The tokens of a run have as many bytes as its words, which tells them apart again.
        """
        data, at = utf8(words)
        spaced = np.zeros(len(words), bool)
        long = np.flatnonzero(np.diff(at) > 1)
        spaced[long] = (data[at[long]] == 32) & _VISIBLE[data[at[long] + 1]]
        special = pc.match_substring(words, "<|")
        spaced &= ~np.asarray(special)
        # The words stand back to back, so a run is a slice of their bytes.
        run_data, word_at = utf8(words.filter(pa.array(spaced)))
        run_starts = np.append(word_at[:-1:RUN], len(run_data))
        runs = pa.LargeStringArray.from_buffers(len(run_starts) - 1, pa.py_buffer(run_starts), pa.py_buffer(run_data))
        ids, _ = self._ids(runs.to_pylist())
        ends = np.cumsum(self.token_bytes[ids])
        run_at = np.searchsorted(ends, np.cumsum(np.diff(at)[spaced]), side="left") + 1
        others, other_at = self._ids(words.filter(pa.array(~spaced)).to_pylist())
        sizes = np.zeros(len(words), np.int64)
        sizes[spaced], sizes[~spaced] = np.diff(run_at, prepend=0), np.diff(other_at)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        out, own = np.zeros(offsets[-1], np.int32), np.repeat(spaced, sizes)
        out[own], out[~own] = ids, others
        return out, offsets

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with the end id after each, and the offsets of the texts."""
        data, offsets = utf8(column)
        # A single space before a visible character always starts a token of the tokenizer.
        first = np.zeros(len(data) + 1, bool)
        if len(data):
            first[:-2] = (data[:-1] == 32) & _VISIBLE[data[1:]]
            # So does a sign after a letter, which leaves fewer distinct words. The lead byte 0xC3 has two signs.
            letter = _LETTER[data]
            letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            first[1:-1] |= letter[:-1] & self.signs[data[1:]]
        first[offsets] = True
        starts = np.flatnonzero(first[:-1])
        words = cut(data, starts)
        place, (ids, id_at) = self.memory.look_up(words.dictionary, self._tokenize)
        tokens, at = gather(ids, id_at, place[np.asarray(words.indices)])
        ends = at[np.searchsorted(starts, offsets[1:])]
        sizes = np.diff(ends, prepend=0) + 1
        out_at = np.concatenate([[0], np.cumsum(sizes)])
        out = np.full(out_at[-1], END_ID, np.int32)
        keep = np.ones(len(out), bool)
        keep[out_at[1:] - 1] = False
        out[keep] = tokens
        return out, out_at


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the remaining symbols and each rule's left and right symbol.

    Rule ``k`` is the symbol ``first_symbol + k``; ids must be smaller than that.
    """
    symbols = ids.astype(np.int64)
    lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    next_symbol = first_symbol
    for _ in range(ROUNDS):
        pairs = symbols[:-1] << 32 | symbols[1:]
        ordered = np.sort(pairs)
        heads = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
        heads = np.concatenate([[0], heads]) if len(ordered) else heads
        counts = np.diff(np.append(heads, len(ordered)))
        common = np.flatnonzero(counts >= OCCURRENCES)
        if len(common) == 0:
            break
        if len(common) > RULES:
            common = common[np.argpartition(-counts[common], RULES)[:RULES]]
        chosen = np.sort(ordered[heads[common]])
        # A small hash table finds a pair's rule; of pairs that share a place, one is replaced.
        # It takes few bytes, so that it stays in the processor's cache.
        table = np.zeros(1 << 18, np.int16)
        place = lambda x: (x * 0x9E3779B97F4A7C1 >> 40) & (len(table) - 1)
        table[place(chosen)] = np.arange(len(chosen))
        rule = table[place(pairs)]
        hits = np.flatnonzero(chosen[rule] == pairs)
        # Where chosen pairs overlap, every second one is replaced.
        runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        nth = np.arange(len(hits)) - np.repeat(runs, np.diff(np.append(runs, len(hits))))
        hits = hits[nth % 2 == 0]
        symbols[hits] = next_symbol + rule[hits].astype(np.int64)
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        symbols = symbols[keep]
        lefts.append(chosen >> 32)
        rights.append(chosen & 0xFFFFFFFF)
        next_symbol += len(chosen)
    return symbols, np.concatenate(lefts), np.concatenate(rights)


def expansion_lengths(lefts: np.ndarray, rights: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids every rule stands for; a rule only uses rules before it."""
    lengths = np.ones(first_symbol + len(lefts), np.int64)
    pending = np.arange(len(lefts))
    lengths[first_symbol:] = 0
    while len(pending):
        left, right = lengths[lefts[pending]], lengths[rights[pending]]
        ready = (left > 0) & (right > 0)
        lengths[first_symbol + pending[ready]] = (left + right)[ready]
        pending = pending[~ready]
    return lengths[first_symbol:]


def _replace_rules(symbols: np.ndarray, lefts: np.ndarray, rights: np.ndarray, first_symbol: int,
                   ) -> tuple[np.ndarray, np.ndarray]:
    """The ids that symbols stand for back to back, and for each the place of its symbol."""
    owner = np.arange(len(symbols))
    while True:
        rule = symbols >= first_symbol
        if not rule.any():
            return symbols, owner
        at = np.arange(len(symbols)) + np.cumsum(rule) - rule
        out = np.empty(len(symbols) + int(rule.sum()), symbols.dtype)
        number = symbols[rule] - first_symbol
        out[at[~rule]] = symbols[~rule]
        out[at[rule]], out[at[rule] + 1] = lefts[number], rights[number]
        symbols, owner = out, np.repeat(owner, 1 + rule)


def expand(symbols: np.ndarray, lefts: np.ndarray, rights: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that symbols stand for. Each distinct symbol is expanded once."""
    used = np.zeros(first_symbol + len(lefts), bool)
    used[symbols] = True
    distinct = np.flatnonzero(used)
    ids, owner = _replace_rules(distinct, lefts, rights, first_symbol)
    place = np.cumsum(used) - 1
    return gather(ids, np.searchsorted(owner, np.arange(len(distinct) + 1)), place[symbols])[0]


def read_ids(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``[start, stop)`` of a block (a row of a token file), expanding only what holds them."""
    symbols, first = np.asarray(block["symbols"]), block["first_symbol"]
    lefts, rights = np.asarray(block["lefts"], np.int64), np.asarray(block["rights"], np.int64)
    lengths = np.ones(len(symbols), np.int64)
    rule = symbols >= first
    lengths[rule] = np.asarray(block["lengths"], np.int64)[symbols[rule] - first]
    ends = np.cumsum(lengths)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    before = ends[a - 1] if a else 0
    return expand(symbols[a:b].astype(np.int64), lefts, rights, first)[start - before:stop - before]


def write_token_files(docs: DataFrame, path: str, folder: str | None = None,
                      tokenizer: str = TOKENIZER_FILE) -> None:
    """Tokenize ``doc_id, text`` rows and write their ids to a new folder ``path`` in id order.

    Every document ends with id 0. A null text is empty; rows with equal ids are
    ordered by text, those without an id come first. ``folder`` holds the tokenizer
    file, by default the one that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(shared), 0
        first = max(END_ID + 1, encoder.tokenizer.get_vocab_size(with_added_tokens=True))
        for batch in batches:
            for part in row_slices(batch, "text"):
                ids, at = encoder.encode(part.column("text"))
                symbols, lefts, rights = compress(ids, first)
                lists = [part.column("doc_id"), np.diff(at), symbols, lefts, rights,
                         expansion_lengths(lefts, rights, first)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()], pa.int32()),
                     pa.array([number], pa.int32()),
                     *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, kind))
                       for x, kind in zip(lists, [pa.int64()] + [pa.int32()] * 5)),
                     pa.array([first], pa.int32())],
                    [f.split()[0] for f in _BLOCKS.split(", ")])
                number += 1

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _BLOCKS).write.mode("errorifexists").parquet(path))


_encoders: dict[int, TextEncoder] = {}


def _encoder(shared) -> TextEncoder:
    """This worker's encoder for a broadcast tokenizer; its word memory outlives a task."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(shared.value)
    return _encoders[key]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = {name: np.asarray(column[i].values) if pa.types.is_list(column.type) else column[i].as_py()
                     for name, column in zip(batch.schema.names, batch.columns)}
            sizes = block["sizes"].astype(np.int64)
            ends = np.cumsum(sizes)
            ids = memoryview(read_ids(block, 0, int(ends[-1])).astype("<u4").tobytes())
            sums = [zlib.crc32(ids[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block[c]] * len(sizes), pa.int32()) for c in ("partition", "block")]
                + [batch.column("doc_ids")[i].values, pa.array(ends - sizes), pa.array(sizes),
                   pa.array(sums, pa.int64())],
                ["partition", "block", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is taken over
    the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    sizes = files.select("partition", "block", F.aggregate(
        "sizes", F.lit(0).cast("long"), lambda total, n: total + n).alias("n"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so that only this small table is summed up in one task.
    parts = sizes.groupBy("partition").agg(F.sum("n").alias("n")).select(
        "partition", F.coalesce(F.sum("n").over(earlier(Window.orderBy("partition"))),
                                F.lit(0)).alias("before"))
    blocks = (sizes.withColumn("inside", F.coalesce(F.sum("n").over(
        earlier(Window.partitionBy("partition").orderBy("block"))), F.lit(0)))
        .join(parts, "partition").select("partition", "block", (F.col("before") + F.col("inside")).alias("base")))
    documents = files.mapInArrow(_documents, "partition int, block int, doc_id long, at long, "
                                             "n_tokens long, ids_crc32 long")
    return documents.join(blocks, ["partition", "block"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
