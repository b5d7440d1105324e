"""Find secrets in texts: fixed credential formats, and values that are hard to guess.

Three fixed formats are found first: ``assign`` (a credential word, a separator
and a value), ``access`` (cloud access keys) and ``hex`` (long hexadecimal runs).
Then every value that follows a credential word is priced: dynamic programming
finds the cheapest way to build it from known words, dates, repeats, keyboard
walks and brute-force characters. A value that takes more than ``GUESSES``
guesses is reported as ``guess`` unless a fixed format covers all of it already.
Words of a sentence, as in "the password is incorrect", are no values: see ``_in_a_sentence``.

Arrow's linear-time matcher first picks the texts that can hold a finding, so
Python's matcher sees only few of them, though always their whole text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import row_slices

KINDS = ("assign", "access", "hex", "guess")
#: Guesses (as a power of ten) from which a value counts as a secret.
GUESSES = 8.0

_WORDS = r"password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(rf"""((?i:{_WORDS}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?)["']?\s{0,3}"""
    r"""(?:=>|:=|[:=]|is\s)\s{0,3}(?:"((?:[^"\\\n]|\\.){6,}+)"|'((?:[^'\\\n]|\\.){6,}+)'|"""
    r""""([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"']{6,}))""",
    re.ASCII)
#: A word with what may follow it in a sentence. Made-up letters rarely read as one.
_SPOKEN = re.compile(r"([^\W\d_]+(?:['\u2019-][^\W\d_]+)*)[.,;:!?)]*")
_UNSPOKEN = re.compile(r"[bcdfghjklmnpqrstvwxz]{5}")
_SILENT = re.compile(r"[bcdfghjklmnpqrstvwxz'\u2019-]")
_WORD = re.compile(r"[^\W\d_]{3,}")
#: Linear-time filters: a text that matches none of them holds no finding.
_MAYBE = (r"(?i)(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?)"
          r"[\"']?\s*(?:=|:|is\s)|AKIA[A-Z0-9]{12}|[0-9a-f]{32}")

_COMMON = ("password", "qwerty", "letmein", "welcome", "admin", "login", "secret", "changeme",
           "dragon", "monkey", "football", "iloveyou", "master", "hello", "test", "guest", "root",
           "user", "example", "default", "summer", "winter", "pass", "token", "key", "love")
_PLAIN = str.maketrans("0134578@$!", "oieastbasi")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_NEXT = {a + b for row in _ROWS for s in (row, row[::-1]) for a, b in zip(s, s[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)[01]\d\1[0-3]\d)?|[0-3]\d([-/.]?)[01]\d\2(?:19|20)?\d\d")


def guess_cost(value: str, known: frozenset[str] | set[str] = frozenset(),
               limit: float = math.inf) -> float:
    """Guesses (as a power of ten) to find ``value``, by its cheapest segmentation.

    ``known`` are lower-case words that an attacker would try, beside the common ones.
    Costs from ``limit`` on are not told apart, which keeps long values quick.
    """
    n, lower = len(value), value.lower()
    plain = lower.translate(_PLAIN)
    words = {w: math.log10(i + 2) for i, w in enumerate(_COMMON)}
    rare = math.log10(len(known) + len(_COMMON) + 2)
    lengths = sorted({len(w) for w in (*words, *known)})
    best = [0.0] + [math.inf] * n
    for i in range(n):
        if best[i] >= limit:
            continue
        now = best[i] + 0.3  # another segment to combine

        def offer(end: int, cost: float) -> None:
            best[end] = min(best[end], now + cost)

        best[i + 1] = min(best[i + 1], best[i] + 1.0)  # brute force: ten guesses a character
        if match := _DATE.match(value, i):
            offer(match.end(), 4.6)  # days in about a century
        same = walk = i + 1
        while same < n and value[same] == value[i]:
            same += 1
        while walk < n and lower[walk - 1:walk + 1] in _NEXT:
            walk += 1
        if same - i >= 3:
            offer(same, 1.5 + math.log10(same - i))
        if walk - i >= 4:
            offer(walk, 1.9 + math.log10(walk - i))
        for j in (i + length for length in lengths if i + length <= n):
            piece, spelled = lower[i:j], plain[i:j]
            cost = min(words.get(piece, math.inf), words.get(spelled, math.inf),
                       rare if piece in known or spelled in known else math.inf)
            if cost < math.inf:
                offer(j, cost + 0.3 * (value[i:j] != piece) + 0.3 * (spelled != piece))
    return best[n]


def _words_outside(text: str, spans: list[tuple[int, int]]) -> set[str]:
    """Lower-case words of ``text`` beside ``spans``, so that copies of a secret don't count."""
    kept, done = [], 0
    for start, end in sorted(spans):
        kept.append(text[done:start])
        done = max(done, end)
    return set(_WORD.findall(" ".join([*kept, text[done:]]).lower()))


def _in_a_sentence(match: re.Match) -> bool:
    """Whether an unquoted value after "is" or a colon and a space is just the next word of a sentence.

    That is one word in ordinary case that can be spoken: a fifth of it are vowels, and no five consonants
    stand in a row. After "=" or without a space, every value is priced.
    """
    start = match.start(match.lastindex) - match.start()
    before, spoken = match[0][:start], _SPOKEN.fullmatch(match[match.lastindex])
    if not spoken or not before[-1].isspace() or not before.rstrip().lower().endswith(("is", ":")):
        return False
    word = spoken[1].lower()
    return (spoken[1][1:] in (word[1:], word[1:].upper()) and not _UNSPOKEN.search(word)
            and 5 * len(_SILENT.findall(word)) <= 4 * len(word))


def text_secrets(text: str) -> list[tuple[int, int, int]]:
    """Findings in one text as (start, place in ``KINDS``, end), ordered; offsets in code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base = [(s, e) for s, _, e in found]
    values = [m.span(m.lastindex) for m in _CONTEXT.finditer(text) if not _in_a_sentence(m)]
    known = None
    for start, end in values:
        if any(s <= start and end <= e for s, e in base):
            continue
        if known is None:  # prose after a credential word is made of the text's other words
            known = _words_outside(text, base + values)
        others = known.intersection(_WORD.findall(text[start:end].lower()))
        if guess_cost(text[start:end], others, GUESSES) >= GUESSES:
            found.append((start, 3, end))
    return sorted(found)


def _redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _scan(part: pa.RecordBatch, redact: bool) -> pa.RecordBatch:
    column = part.column("text")
    maybe = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, _MAYBE), False))
    texts = {int(i): t for i, t in zip(maybe, column.take(pa.array(maybe)).to_pylist())}
    found = {i: text_secrets(t) for i, t in texts.items()}
    counts = np.zeros(part.num_rows + 1, np.int32)
    for i, spans in found.items():
        counts[i + 1] = len(spans)
    flat = [s for i in sorted(found) for s in found[i]]
    secrets = pa.ListArray.from_arrays(
        pa.array(np.cumsum(counts), pa.int32()),
        pa.StructArray.from_arrays([pa.array([KINDS[k] for _, k, _ in flat], pa.string()),
                                    pa.array([s for s, _, _ in flat], pa.int32()),
                                    pa.array([e for _, _, e in flat], pa.int32())],
                                   ["kind", "start", "end"]))
    if redact and flat:
        changed = {i: _redacted(texts[i], spans) for i, spans in found.items() if spans}
        mask = np.zeros(part.num_rows, bool)
        mask[list(changed)] = True
        column = pc.replace_with_mask(column, pa.array(mask), pa.array(
            [changed[i] for i in sorted(changed)], column.type))
    columns = [column if c == "text" else part.column(c) for c in part.schema.names]
    return pa.RecordBatch.from_arrays([*columns, secrets], [*part.schema.names, "secrets"])


def find_secrets(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Add ``secrets`` (kind, start and end in code points, end exclusive) to every row.

    With ``redact`` each finding in ``text`` is replaced by its kind in brackets;
    overlapping findings become one. A null or empty text has no findings and
    stays as it is; other columns pass through, except an older ``secrets``.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                yield _scan(part, redact)

    docs = docs.drop("secrets")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(scan, ", ".join(
        [*fields, "secrets array<struct<kind: string, start: int, end: int>>"]))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(docs: DataFrame) -> DataFrame:
    """Findings of every document: counts of the fixed formats, their digest and all spans.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. Spans read
    ``kind:start:end``, comma-joined in order; the digest covers the fixed formats only.
    """
    found = find_secrets(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_joined(F.filter("secrets", lambda s: s.kind != KINDS[3])), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"))
