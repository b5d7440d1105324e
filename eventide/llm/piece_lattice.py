"""Encode texts with a SentencePiece vocabulary, with the N best segmentations, and decode.

Every piece of the vocabulary that matches somewhere is an edge of a lattice, scored
as in the model; a byte that no piece covers has its byte piece as a costly edge. No
piece crosses the start of a word, so a text's lattice is a chain of word lattices.
Each distinct word of a batch is solved once, all words together: a forward Viterbi
pass finds the best and second-best score of every word.

The N best segmentations of a text can only differ from the best one in the N - 1
words whose second-best score costs least. For those words the lattice is searched
backward by A*. The forward scores are the exact cost of the way still to go, so
segmentations come out in order and nothing is explored in vain.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventide.llm.text import U, WordMemory, cut, gather, prefix_hash, row_slices, span_hash, utf8

MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 4
SPACE, SPACE_MARK = 32, "▁"
#: Words whose N best segmentations a worker remembers.
REMEMBERED_WORDS = 40_000
#: Text whose lattices are in memory at once.
LATTICE_BYTES = 1 << 19
_FILTER_BITS = 22
_CHANGE = pa.struct([("piece", pa.int32()), ("pieces", pa.int32()), ("ids", pa.list_(pa.int32()))])
_ALTERNATIVES = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(_CHANGE))]))
_ENCODED = ("ids array<int>, score double, alternatives array<struct<loss: double, "
            "changes: array<struct<piece: int, pieces: int, ids: array<int>>>>>")


@dataclass
class Vocabulary:
    """Bytes and score of every piece id; ids without bytes are never produced."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    edges: dict[bytes, tuple[int, float]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        ids = [i for i, p in enumerate(self.pieces) if p and self.scores[i] > -np.inf]
        self.edges = {self.pieces[i]: (i, float(self.scores[i])) for i in ids}
        ids = np.array([i for i, _ in self.edges.values()])
        sizes = np.array([len(self.pieces[i]) for i in ids])
        ends = np.cumsum(sizes)
        hashes = span_hash(prefix_hash(np.frombuffer(b"".join(self.edges), np.uint8)),
                           ends - sizes, ends)
        order = np.argsort(hashes)
        self.hashes, self.hash_ids = hashes[order], ids[order]
        self.lengths = np.unique(sizes)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[hashes >> U(64 - _FILTER_BITS)] = True
        self.remembered: dict[tuple[bytes, int], list[tuple[float, list[int]]]] = {}
        self.memory = WordMemory()


def load_vocabulary(folder: str | None = None, name: str = MODEL_FILE) -> Vocabulary:
    """Read a model file from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    ids = range(model.get_piece_size())
    pieces, scores, byte_ids = [], np.full(len(ids), -np.inf), np.zeros(256, np.int64)
    for i in ids:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(piece[3:5], 16)]))
            byte_ids[pieces[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            pieces.append(piece.replace(SPACE_MARK, " ").encode())
            # A piece with a space inside a word would cross words; runs of spaces don't.
            if b" " not in pieces[-1].lstrip(b" "):
                scores[i] = model.get_score(i)
    usual = scores[scores > -1e8]
    return Vocabulary(pieces, scores, byte_ids, float(usual.min()) - 10)


def n_best(word: bytes, vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of one word as (score, ids), best first."""
    if known := vocabulary.remembered.get((word, n)):
        return known
    size = len(word)
    into: list[list[tuple[int, int, float]]] = [[] for _ in range(size + 1)]
    forward = [0.0] + [-np.inf] * size
    for end in range(1, size + 1):
        byte = word[end - 1]
        into[end].append((end - 1, int(vocabulary.byte_ids[byte]), vocabulary.byte_score))
        for length in vocabulary.lengths:
            if length > end:
                break
            if edge := vocabulary.edges.get(word[end - length:end]):
                into[end].append((end - int(length), *edge))
        forward[end] = max(forward[start] + score for start, _, score in into[end])
    found, count = [], 0
    heap = [(-forward[size], 0, size, 0.0, None)]
    while heap and len(found) < n:
        total, _, at, behind, path = heapq.heappop(heap)
        if at == 0:
            ids = []
            while path:
                ids.append(path[0])
                path = path[1]
            found.append((-total, ids))
            continue
        for start, piece, score in into[at]:
            count += 1
            heapq.heappush(heap, (-(forward[start] + score + behind), count, start,
                                  behind + score, (piece, path)))
    if len(vocabulary.remembered) >= REMEMBERED_WORDS:
        vocabulary.remembered.clear()
    vocabulary.remembered[word, n] = found
    return found


def _edges(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
    """All lattice edges of words laid end to end: start, end, piece id and score."""
    at = np.arange(len(data))
    left = np.repeat(offsets[1:], np.diff(offsets)) - at
    prefix = prefix_hash(data)
    starts, sizes, ids = [at], [np.ones(len(at), np.int64)], [vocabulary.byte_ids[data]]
    scores = [np.full(len(at), vocabulary.byte_score)]
    for length in vocabulary.lengths:
        own = at[left >= length]
        hashes = span_hash(prefix, own, own + length)
        maybe = vocabulary.maybe[hashes >> U(64 - _FILTER_BITS)]
        own, hashes = own[maybe], hashes[maybe]
        place = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
        hit = vocabulary.hashes[place] == hashes
        piece = vocabulary.hash_ids[place[hit]]
        starts.append(own[hit])
        sizes.append(np.full(len(piece), length))
        ids.append(piece)
        scores.append(vocabulary.scores[piece])
    start = np.concatenate(starts)
    return start, start + np.concatenate(sizes), np.concatenate(ids), np.concatenate(scores)


def _solve(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
    """Per word: pieces (flat ids and offsets), best score and what the second best costs."""
    words = len(offsets) - 1
    start, end, piece, score = _edges(data, offsets, vocabulary)
    word = np.repeat(np.arange(words), np.diff(offsets))[start]
    depth = end - offsets[word]
    # Every word has one node more than bytes.
    start, end = start + word, end + word
    steps = np.bincount(depth)
    order = np.argsort(depth.astype(np.uint16) if len(steps) < 1 << 16 else depth, kind="stable")
    start, end, piece, score = start[order], end[order], piece[order], score[order]
    best = np.full(len(data) + words, -np.inf)
    best[offsets[:-1] + np.arange(words)] = 0
    second, back = np.full(len(best), -np.inf), np.zeros(len(best), np.int64)
    done = 0
    for n in steps:
        own = np.arange(done, done + n)
        done += n
        if n:
            to, first = end[own], best[start[own]] + score[own]
            np.maximum.at(best, to, first)
            top = first == best[to]
            back[to[top]] = own[top]
            rest = np.where(back[to] == own, second[start[own]] + score[own], first)
            np.maximum.at(second, to, rest)
    last = offsets[1:] + np.arange(words)
    total, loss = best[last], best[last] - second[last]
    trail, at, open_words = [], last.copy(), np.flatnonzero(np.diff(offsets) > 0)
    first_node = offsets[:-1] + np.arange(words)
    while len(open_words):
        edge = back[at[open_words]]
        trail.append((open_words, piece[edge]))
        at[open_words] = start[edge]
        open_words = open_words[at[open_words] > first_node[open_words]]
    counts = np.zeros(words, np.int64)
    for own, _ in trail:
        counts[own] += 1
    ends = np.cumsum(counts)
    ids = np.zeros(int(counts.sum()), np.int32)
    for k, (own, pieces) in enumerate(trail):
        ids[ends[own] - 1 - k] = pieces
    return ids, np.concatenate([[0], ends]), total, loss


def _combine(options: list[list[tuple[float, tuple]]], n: int) -> list[tuple[float, tuple]]:
    """The ``n`` cheapest ways to take one option of every list: (cost, what was taken)."""
    best: list[tuple[float, tuple]] = [(0.0, ())]
    for own in options:
        best = heapq.nsmallest(n, ((a + b, x + y) for a, x in best for b, y in own),
                               key=lambda way: way[0])
    return best


def _encode(column: pa.Array, vocabulary: Vocabulary, n: int) -> list[pa.Array]:
    text, text_at = utf8(column)
    rows, sizes = len(column), np.diff(text_at)
    # Every text that is not empty starts with an extra space, as if it were inside a sentence.
    marks = np.cumsum(sizes > 0)
    offsets = text_at + np.concatenate([[0], marks])
    data = np.full(len(text) + int(marks[-1]), SPACE, np.uint8)
    data[np.arange(len(text)) + np.repeat(marks, sizes)] = text
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    word_start = (data == SPACE) & (begins[:-1] | np.concatenate([[True], data[:-1] != SPACE]))
    starts = np.flatnonzero(word_start)
    words = cut(data, starts)
    own = np.asarray(words.indices).astype(np.int64)
    distinct = words.dictionary
    place, (ids, id_at, total, loss) = vocabulary.memory.look_up(
        distinct, lambda new: _solve(*utf8(new), vocabulary))
    which = place[own]

    row = np.repeat(np.arange(rows), np.diff(np.searchsorted(starts, offsets)))
    out, piece_at = gather(ids, id_at, which)
    counts = np.diff(piece_at)
    row_at = piece_at[np.searchsorted(starts, offsets)]

    # The words of each text whose second-best segmentation costs least.
    order = np.argsort(loss[place], kind="stable")
    rank = np.empty(len(order), U)
    rank[order] = np.arange(len(order), dtype=U)
    keys = np.sort(row.astype(U) << U(48) | rank[own] << U(24) | np.arange(len(row), dtype=U))
    head = np.append(np.searchsorted(keys, np.arange(rows, dtype=U) << U(48)), len(keys))
    nearest = (keys & U((1 << 24) - 1)).astype(np.int64)
    alternatives = []
    for i in range(rows):
        options = []
        for k in nearest[head[i]:min(head[i] + n - 1, head[i + 1])]:
            ways = n_best(distinct[int(own[k])].as_py().encode(), vocabulary, n)
            where, old = int(piece_at[k] - row_at[i]), int(counts[k])
            options.append([(0.0, ())] + [
                (ways[0][0] - s, ({"piece": where, "pieces": old, "ids": p},)) for s, p in ways[1:]])
        alternatives.append([{"loss": cost, "changes": sorted(changes, key=lambda c: c["piece"])}
                             for cost, changes in _combine(options, n)[1:]])
    return [pa.ListArray.from_arrays(pa.array(row_at, pa.int32()), pa.array(out, pa.int32())),
            pa.array(np.bincount(row, total[which], rows)), pa.array(alternatives, _ALTERNATIVES)]


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, n: int = N_BEST, verify: bool = False) -> DataFrame:
    """Add ``ids``, ``score`` and ``alternatives`` to every row with a ``text``.

    ``ids`` is the best segmentation. ``alternatives`` are the next ``n - 1`` in order
    (fewer if the text has no more): what they lose against the best score, and which
    runs of pieces they replace by which ids. Null and empty texts have no ids.
    ``verify`` also decodes the ids at once, and adds whether that gave the text back as
    ``round_trip``; a decoding step of its own would move all texts and ids once more.
    Other columns pass through; older columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = ["ids", "score", "alternatives", *(["round_trip"] if verify else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text", max_bytes=LATTICE_BYTES):
                text = part.column("text")
                columns = _encode(text, shared.value, n)
                if verify:
                    decoded = decode_ids(columns[0], shared.value)
                    columns.append(pc.equal(decoded, pc.fill_null(text.cast(pa.string()), "")))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    docs = docs.drop(*added)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(encode, ", ".join([*fields, _ENCODED, *(["round_trip boolean"] if verify else [])]))


def decode_ids(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Texts of an Arrow column of id lists."""
    offsets = np.asarray(column.offsets).astype(np.int64)
    ids = np.asarray(column.values)[offsets[0]:offsets[-1]]
    sizes = np.array([len(p) for p in vocabulary.pieces])
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
    out, ends = gather(data, np.append(starts, len(data)), ids)
    text_at = ends[offsets - offsets[0]]
    keep = np.ones(len(out), bool)
    keep[text_at[:-1][np.diff(text_at) > 0]] = False  # the extra space before every text
    kept = np.concatenate([[0], np.cumsum(keep)])[text_at]
    return pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(out[keep])).cast(pa.string())


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, name: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for; an empty or null list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, decode_ids(batch.column("ids"), shared.value)],
                    [*batch.schema.names, name])

    encoded = encoded.drop(name)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(decode, ", ".join([*fields, f"`{name}` string"]))
