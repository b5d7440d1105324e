"""Remove long byte strings that occur more than once anywhere in a corpus.

Every window of ``LENGTH`` bytes is filed under an anchor: the place of its smallest
32-byte hash, leftmost if tied. Equal windows have equal anchors, so only places
whose surroundings agree are ever compared, and one record stands for the run of
windows around an anchor, about one per 120 bytes.

* Runs whose whole text occurs more than once are repeated from end to end. That
  settles copies of documents and the inside of long shared passages without
  touching the text again.
* Runs that only share their anchor's surroundings with others are compared piece
  by piece. They are cut into phrases at places that the content decides, and a
  suffix array over the phrases shows how far each continues elsewhere. Windows
  whose phrases all recur together are then compared exactly.

What is removed is judged on the input, not on what is left after other removals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.suffix_array import common_prefixes, suffix_array
from eventide.llm.text import U, mix, prefix_hash, row_slices, span_hash, utf8
from eventide.operators.common import materialize

#: Bytes that a string needs to be removed when it recurs.
LENGTH = 400
GRAM = 32
#: Bytes beside the anchor that equal windows share at least.
SIDE = 200
#: Bytes of text whose phrases go into one suffix array, about.
GROUP_BYTES = 1 << 21
PHRASE_BYTES = 64
_CUT_GRAM = 8
_NO_ID = -(1 << 63)

_DOC = "doc_id long, text_hash int"
_SPAN = f"{_DOC}, start int, stop int"


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first and last start, key and content hash."""
    sizes = np.diff(offsets)
    long = np.flatnonzero(sizes >= LENGTH)
    if len(long) == 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, U),) * 2
    prefix = prefix_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hash(prefix, at, at + GRAM) >> U(32) << U(32) | at.astype(U)
    anchors = (_sliding_minimum(grams, LENGTH - GRAM + 1) & U(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int64)
    change[offsets[long]] += 1
    change[offsets[long + 1] - LENGTH + 1] -= 1
    start = np.flatnonzero(np.cumsum(change)[:len(anchors)])
    anchor = anchors[start]
    left = anchor - start >= SIDE
    head = np.ones(len(start), bool)
    head[1:] = (np.diff(start) > 1) | (np.diff(anchor) != 0) | (left[1:] != left[:-1])
    heads = np.flatnonzero(head)
    first, last = start[heads], start[np.append(heads[1:], len(start)) - 1]
    anchor, left = anchor[heads], left[heads]
    key = span_hash(prefix, np.where(left, anchor - SIDE, anchor),
                    np.where(left, anchor + GRAM, anchor + SIDE))
    whole = mix(span_hash(prefix, first, last + LENGTH) + (anchor - first).astype(U))
    return np.searchsorted(offsets, first, side="right") - 1, first, last, key, whole


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            text, first, last, key, whole = _runs(data, offsets)
            # Texts without bytes share their offset with the next; searchsorted names the last.
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(rows), part.column("text_hash").take(rows),
                 pa.array(first - offsets[text], pa.int32()),
                 pa.array(last - offsets[text] + LENGTH, pa.int32()),
                 pa.array(key.view(np.int64)), pa.array(whole.view(np.int64))],
                ["doc_id", "text_hash", "start", "stop", "key", "whole"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the asked-for runs out of their texts."""
    for batch in batches:
        for part in row_slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            asked = part.column("asked")
            row = np.repeat(np.arange(part.num_rows), np.diff(np.asarray(asked.offsets)))
            runs = asked.flatten()
            start = np.asarray(runs.field("start")).astype(np.int64) + offsets[row]
            size = np.asarray(runs.field("stop")) - np.asarray(runs.field("start"))
            ends = np.concatenate([[0], np.cumsum(size)])
            out = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(rows), part.column("text_hash").take(rows),
                 runs.field("start"), runs.field("copies"), runs.field("part"),
                 pa.LargeBinaryArray.from_buffers(
                     pa.large_binary(), len(size),
                     [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)]).cast(pa.binary())],
                ["doc_id", "text_hash", "start", "copies", "part", "bytes"])


def _continued(data: np.ndarray, offsets: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts between phrases, and how many phrases after each cut recur elsewhere in this order."""
    at = np.arange(max(0, len(data) - _CUT_GRAM + 1))
    cut = span_hash(prefix, at, at + _CUT_GRAM) % U(PHRASE_BYTES) == 0
    # A cut is decided by the bytes after it, which must belong to the same piece.
    piece = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    cuts = at[cut & (piece[at] == piece[at + _CUT_GRAM - 1])]
    if len(cuts) == 0:
        return cuts, cuts
    ends = np.append(cuts[1:], len(data))
    inner = np.append(piece[cuts[1:]] == piece[cuts[:-1]], False)
    _, symbols = np.unique(span_hash(prefix, cuts, ends), return_inverse=True)
    # What follows a piece's last cut is no whole phrase; a symbol of its own ends the piece.
    symbols = np.where(inner, symbols, len(cuts) + np.arange(len(cuts))) + 1
    text = [*symbols.tolist(), 0]
    order = suffix_array(text)
    shared = common_prefixes(text, order) + [0]
    longest = np.zeros(len(text), np.int64)
    longest[order] = np.maximum(shared[:-1], shared[1:])
    return cuts, longest[:-1]


def _repeated_spans(group: pa.Table) -> pa.Table:
    """Repeated windows of the pieces in one group, as spans of their documents."""
    data, offsets = utf8(group.column("bytes").combine_chunks().cast(pa.large_binary()).view(
        pa.large_string()))
    prefix = prefix_hash(data)
    cuts, phrases = _continued(data, offsets, prefix)
    windows = np.diff(offsets) - LENGTH + 1
    piece = np.repeat(np.arange(len(windows)), windows)
    begin = np.cumsum(windows) - windows
    start = offsets[piece] + np.arange(len(piece)) - begin[piece]
    # All whole phrases of a window must recur together for the window to recur.
    first = np.searchsorted(cuts, start)
    last = np.searchsorted(cuts, start + LENGTH - _CUT_GRAM, side="right") - 1
    possible = np.append(phrases, 0)[first] >= last - first
    start, piece = start[possible], piece[possible]
    copies = np.asarray(group.column("copies"))[piece]
    _, same = np.unique(span_hash(prefix, start, start + LENGTH), return_inverse=True)
    again = (np.bincount(same, copies)[same] > 1) & (copies == 1)  # others are settled already
    start, piece = start[again], piece[again]
    head = np.ones(len(start), bool)
    head[1:] = (np.diff(start) > 1) | (piece[1:] != piece[:-1])
    heads = np.flatnonzero(head)
    tails = np.append(heads[1:], len(start)) - 1 if len(heads) else heads
    owner = piece[heads]
    shift = np.asarray(group.column("start")).astype(np.int64)[owner] - offsets[owner]
    return pa.table({"doc_id": group.column("doc_id").take(pa.array(owner)),
                     "text_hash": group.column("text_hash").take(pa.array(owner)),
                     "start": pa.array(start[heads] + shift, pa.int32()),
                     "stop": pa.array(start[tails] + shift + LENGTH, pa.int32())})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans of ``doc_id, text_hash, text`` rows that are covered by repeated strings.

    Returns ``doc_id, text_hash, start, stop``; spans of one document may overlap.
    """
    doc = ["doc_id", "text_hash"]
    runs = materialize(docs.mapInArrow(_anchored, f"{_SPAN}, key long, whole long"))
    kinds = materialize(runs.groupBy("key", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct(*doc, "start", "stop")).alias("one")))
    settled = runs.join(kinds.where("copies > 1").select("key", "whole"), ["key", "whole"], "left_semi")
    # Other runs under one key: those that differ as a whole but may share windows.
    mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    open_runs = materialize(kinds.join(mixed.where("kinds > 1 AND fewest = 1"), "key", "left_semi")
                            .select("key", "copies", "one.*"))
    size = open_runs.agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0
    asked = (open_runs.withColumn("part", F.pmod("key", F.lit(1 + size // GROUP_BYTES)))
             .groupBy(*doc).agg(F.collect_list(F.struct("start", "stop", "copies", "part")).alias("asked")))
    pieces = (docs.join(asked, doc)
              .mapInArrow(_pieces, f"{_DOC}, start int, copies long, part long, bytes binary"))
    found = pieces.groupBy("part").applyInArrow(_repeated_spans, _SPAN)
    return settled.select(*doc, "start", "stop").union(found)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            data = (text or "").encode()
            kept, done, runs = [], 0, 0
            for span in spans or []:
                if span["start"] > done or runs == 0:
                    kept.append(data[done:span["start"]])
                    runs += 1
                done = max(done, span["stop"])
            kept = b"".join([*kept, data[done:]])
            rows.append((doc_id, len(data), len(data) - len(kept), runs, kept))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])]
            if rows else [pa.array([], k) for k in [pa.int64()] * 4 + [pa.binary()]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Cut every byte out of ``text`` that lies in a repeated string of ``LENGTH`` bytes.

    A string counts as repeated if it starts anywhere else too, in the same text or
    another one; matches never cross texts. Takes ``doc_id, text`` and returns one row
    per row: ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and ``kept`` (the
    remaining bytes). A null text is empty. Repeated rows repeat each other's text.
    """
    # A missing id gets a value of its own, so that its row finds its spans again.
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    docs = docs.select(doc_id.alias("doc_id"), F.hash("text").alias("text_hash"), "text")
    spans = (repeated_spans(docs).groupBy("doc_id", "text_hash")
             .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")))
    return (docs.join(spans, ["doc_id", "text_hash"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))))


def document_repeats(docs: DataFrame) -> DataFrame:
    """``remove_repeated_text`` with the remaining bytes as a digest, ``kept_sha256``, and their number, ``n_kept``."""
    return remove_repeated_text(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_bytes") - F.col("n_removed")).alias("n_kept"))
