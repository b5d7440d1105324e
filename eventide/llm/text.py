"""Whole columns of text as flat numpy arrays: bytes, words and shingles.

Functions that run inside tasks read an Arrow column as one byte array plus
offsets and work on all its texts at once. ``row_slices`` bounds the memory a
task needs: it cuts a batch into runs of rows with a few MB of text each (one
longer text forms a run of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass works on.
SLICE_BYTES = 1 << 21
#: Rows in one numpy pass at most: row numbers are packed into 16 bits beside hashes.
SLICE_ROWS = 1 << 16

U = np.uint64
_ODD = U(0x9E3779B97F4A7C15)
_ODD_INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, separators, space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True

_powers: dict[str, np.ndarray] = {"up": np.ones(1, U), "down": np.ones(1, U)}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and their n + 1 offsets; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(batch: pa.RecordBatch, *text_columns: str,
               max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold ``max_bytes`` together, or one longer row."""
    if batch.num_rows == 0:
        return
    sizes = sum(np.asarray(pc.fill_null(pc.binary_length(batch.column(c)), 0), np.int64)
                for c in text_columns)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, done + max_bytes, side="right"))
        stop = min(max(stop, start + 1), start + SLICE_ROWS, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), _ODD if kind == "up" else _ODD_INVERSE, U)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a byte array, for ``span_hash``."""
    out = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE_CODES[data] * _power("up", len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``[start, end)``, equal for equal bytes anywhere."""
    down = _power("down", len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(U))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space), and words per text."""
    letter = ~SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    start, end = letter.copy(), letter.copy()
    start[1:] &= ~letter[:-1] | begins[1:-1]
    end[:-1] &= ~letter[1:] | begins[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiset of ``size``-word shingles of every text.

    Returns sorted distinct keys, the text's row number in the upper 16 bits and
    a shingle hash in the lower 48, and how often each occurs. A text with fewer
    words than ``size`` has one shingle of all its words; one without words has none.
    """
    data, offsets = utf8(column)
    starts, ends, counts = word_spans(data, offsets)
    if len(starts) == 0:
        return np.zeros(0, U), np.zeros(0, np.int64)
    words = span_hash(prefix_hash(data), starts, ends)
    rows = np.repeat(np.arange(len(counts), dtype=U), counts)
    firsts = np.cumsum(counts) - counts
    n = len(words) - size + 1
    if n > 0:
        whole = rows[:n] == rows[size - 1:]
        hashes = np.zeros(n, U)
        for k in range(size):
            hashes = hashes * _ODD + words[k:k + n]
        keys = [rows[:n][whole] << U(48) | mix(hashes[whole]) >> U(16)]
    else:
        keys = []
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        hashes = np.full(len(short), k, U)
        for i in range(k):
            hashes = hashes * _ODD + words[firsts[short] + i]
        keys.append(short.astype(U) << U(48) | mix(hashes) >> U(16))
    return np.unique(np.concatenate(keys), return_counts=True)


class WordMemory:
    """What a worker worked out per distinct word, kept for the batches to come.

    Entries are id lists, stored flat with offsets, and any number of values beside
    them. Words are known by two 64-bit hashes, the first of them sorted. The memory
    starts anew once it holds more than ``limit`` words.
    """

    def __init__(self, limit: int = 700_000) -> None:
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.hashes, self.checks = np.zeros(0, U), np.zeros(0, U)
        self.places = np.zeros(0, np.int64)
        self.columns: list[np.ndarray] = []

    def look_up(self, words: pa.Array, solve) -> tuple[np.ndarray, list[np.ndarray]]:
        """Places of distinct ``words`` in the columns ids, offsets and further values.

        ``solve`` gets the words not seen before and returns these columns for them.
        """
        if len(self.hashes) > self.limit:
            self.forget()
        data, at = utf8(words)
        hashes = span_hash(prefix_hash(data), at[:-1], at[1:])
        checks = span_hash(prefix_hash(data ^ np.uint8(0x55)), at[:-1], at[1:])
        near = np.searchsorted(self.hashes, hashes)
        place = np.full(len(words), -1)
        if len(self.hashes):
            hit = np.minimum(near, len(self.hashes) - 1)
            known = (self.hashes[hit] == hashes) & (self.checks[hit] == checks)
            place[known] = self.places[hit[known]]
        new = np.flatnonzero(place < 0)
        if len(new) or not self.columns:
            ids, offsets, *values = solve(words.take(pa.array(new)))
            if self.columns:
                offsets = np.concatenate([self.columns[1], offsets[1:] + self.columns[1][-1]])
                ids, *values = (np.concatenate([old, more]) for old, more in zip(
                    [self.columns[0], *self.columns[2:]], [ids, *values]))
            self.columns = [ids, offsets, *values]
            place[new] = len(offsets) - 1 - len(new) + np.arange(len(new))
            new = new[np.argsort(hashes[new])]
            self.hashes, self.checks, self.places = (
                np.insert(old, near[new], more[new]) for old, more in (
                    (self.hashes, hashes), (self.checks, checks), (self.places, place)))
        return place, self.columns


def cut(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """Distinct values of the byte strings that begin at ``starts``, with their occurrences."""
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()


def gather(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists ``which`` of a flat list column back to back, and the offsets of each."""
    sizes = (offsets[1:] - offsets[:-1])[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(offsets[which] - ends[:-1], sizes) + np.arange(ends[-1])], ends
