r"""Render conversations as training text with a loss mask, by columnar byte assembly.

A turn becomes ``<|im_start|>role\ntext<|im_end|>\n``. Control strings inside
texts are made harmless reversibly: ``<|`` gets a backslash in the middle, and one
more if it has some already. The loss mask covers exactly the assistants' texts.

Rows arrive sorted by conversation and turn. The lengths of all headers and texts
of a batch give cumulative offsets, and numpy copies every byte to its place in one
preallocated buffer, which becomes the Arrow string column. A conversation longer
than ``PIECE_BYTES`` comes as several pieces in order, so no task ever holds a
whole long conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import utf8

#: Conversations above this size are split into pieces at turn borders.
PIECE_BYTES = 1 << 22
LOSS_ROLE = "assistant"
_START, _END = b"<|im_start|>", b"<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_FORMATTED = ("conv_id long, piece int, formatted string, "
              "loss array<struct<start: int, end: int>>")


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def _unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    roles = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    return _escape(roles)


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescape(role))


def _scatter(out: np.ndarray, to: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy text ``i`` of a flat column to ``out[to[i]:]``, all texts at once."""
    out[np.repeat(to - offsets[:-1], np.diff(offsets)) + np.arange(len(data))] = data


def _assemble(turns: pa.Table, first: np.ndarray, pieces: np.ndarray) -> pa.RecordBatch:
    """Format rows of whole conversations (or one piece); ``first`` are their first rows."""
    columns = [pc.fill_null(turns.column(c), "").combine_chunks() for c in ("role", "text")]
    loss = np.asarray(pc.equal(columns[0], LOSS_ROLE))
    roles, role_at = utf8(_escape_role(columns[0]))
    texts, text_at = utf8(_escape(columns[1]))
    role_size, text_size = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(role_size + text_size + len(_START) + 1 + len(_END))
    starts = np.concatenate([[0], ends[:-1]])
    out = np.full(ends[-1], ord("\n"), np.uint8)
    out[starts[:, None] + np.arange(len(_START))] = np.frombuffer(_START, np.uint8)
    out[ends[:, None] - len(_END) + np.arange(len(_END))] = np.frombuffer(_END, np.uint8)
    text_to = starts + len(_START) + role_size + 1
    _scatter(out, starts + len(_START), roles, role_at)
    _scatter(out, text_to, texts, text_at)

    bounds = np.append(starts[first], ends[-1]).astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(out))
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    owner = np.searchsorted(first, np.flatnonzero(loss), side="right") - 1
    zero = points[starts[first]][owner]
    spans = pa.StructArray.from_arrays(
        [pa.array(points[text_to[loss]] - zero, pa.int32()),
         pa.array(points[(text_to + text_size)[loss]] - zero, pa.int32())], ["start", "end"])
    lists = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(first)))])
    return pa.RecordBatch.from_arrays(
        [turns.column("conv_id").combine_chunks().take(pa.array(first)),
         pa.array(pieces, pa.int32()), formatted,
         pa.ListArray.from_arrays(pa.array(lists, pa.int32()), spans)],
        ["conv_id", "piece", "formatted", "loss"])


def _first_rows(turns: pa.Table) -> np.ndarray:
    """Row numbers at which another conversation begins; a null id is a conversation too."""
    ids = turns.column("conv_id").combine_chunks()
    values = np.asarray(pc.fill_null(ids, 0))
    nulls = np.asarray(ids.is_null())
    return np.concatenate([[0], 1 + np.flatnonzero(
        (values[1:] != values[:-1]) | (nulls[1:] != nulls[:-1]))])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, int]]:
    """Rows of whole conversations, or the next piece of a long one, with that piece's number."""
    held, piece, written = None, 0, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        turns = pa.Table.from_batches([batch])
        if held is not None:
            turns = pa.concat_tables([held, turns])
        elif piece and turns.column("conv_id")[0].as_py() != written:
            piece = 0
        last = int(_first_rows(turns)[-1])
        if last:
            yield turns.slice(0, last), piece
            piece = 0
        held = turns.slice(last).combine_chunks()
        if held.nbytes >= PIECE_BYTES:
            yield held, piece
            held, piece, written = None, piece + 1, held.column("conv_id")[0].as_py()
    if held is not None:
        yield held, piece


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for turns, piece in _parts(batches):
        first = _first_rows(turns)
        ends = np.append(first[1:], turns.num_rows)
        size = np.asarray(pc.fill_null(pc.binary_length(turns.column("text")), 0)).cumsum()
        part = size[ends - 1] // PIECE_BYTES
        for own in np.split(np.arange(len(first)), 1 + np.flatnonzero(np.diff(part))):
            start, stop = int(first[own[0]]), int(ends[own[-1]])
            pieces = np.where(own == 0, piece, 0)
            yield _assemble(turns.slice(start, stop - start), first[own] - start, pieces)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows; one row per conversation (or piece of a long one).

    Returns ``conv_id, piece, formatted, loss``; the mask's offsets are code points
    in ``formatted``. Turns with equal numbers are ordered by role, then text, and
    repeated rows stay. Null roles and texts read as empty, rows with a null
    ``conv_id`` form one conversation, other columns are ignored.
    """
    keys = ["conv_id", "turn", "role", "text"]
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), *keys[1:])
            .repartition("conv_id").sortWithinPartitions(*keys).drop("turn")
            .mapInArrow(_format, _FORMATTED))


def parse_formatted(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    return [(_unescape_role(role), _unescape(body)) for role, body in _TURN.findall(text)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["piece"] == 0:
                current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                rows.append(current)
            for role, text in parse_formatted(row["formatted"]):
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
            for span in row["loss"]:
                text = _unescape(row["formatted"][span["start"]:span["end"]])
                current[3] += len(text)
                current[4].update(text.encode())
            current[5] += len(row["formatted"])
        done, rows = rows[:-1], rows[-1:]
        if done:
            yield _digest_rows(done, names)
    if rows:
        yield _digest_rows(rows, names)


def _digest_rows(rows: list[list], names: list[str]) -> pa.RecordBatch:
    plain = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*plain), kinds)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: what they say and what the loss mask covers.

    Returns per conversation ``conv_id, n_turns, turns_sha256`` (role, line feed,
    text, line feed per turn), ``loss_chars, loss_sha256`` (the masked text) and
    ``formatted_chars``.
    """
    return format_conversations(turns).mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")
