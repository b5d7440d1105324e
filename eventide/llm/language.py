"""Language spans of mixed-language texts: script ranges, then Viterbi over words.

A model holds, per language, log probabilities of hashed letter trigrams and the
scripts it is written in. Every word gets a score per language: the sum over its
trigrams, where languages that don't use the word's script drop out first. The
best labelling of a text's words is then found by Viterbi with a fixed penalty
for switching, so single odd words don't break a span.

All texts of a batch run through Viterbi together, in blocks of words: each block
is solved for every possible language before it, and the blocks are then chained.
A text of a million words needs a few thousand numpy steps, not a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import row_slices, utf8, word_spans

#: Texts of each language that a model learns from, about; more are thinned by a hash.
TRAINING_TEXTS = 1500
#: Score that a change of language costs, in units of log probability.
SWITCH_PENALTY = 12.0
TRIGRAM_CODES = 1 << 16
BLOCK_WORDS = 128
UNKNOWN = "und"

#: Scripts by their UTF-8 lead bytes: name, first and last lead byte.
SCRIPT_RANGES = [
    ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xC3, 0xCA), ("greek", 0xCD, 0xCF),
    ("cyrillic", 0xD0, 0xD4), ("hebrew", 0xD6, 0xD7), ("arabic", 0xD8, 0xDB),
    ("indic", 0xE0, 0xE0), ("other", 0xE1, 0xE2), ("cjk", 0xE3, 0xE9), ("hangul", 0xEA, 0xED),
    ("other", 0xF0, 0xF4)]
SCRIPTS = ["none", *dict.fromkeys(name for name, _, _ in SCRIPT_RANGES)]
_SCRIPT_OF = np.zeros(256, np.uint8)
for _name, _first, _last in SCRIPT_RANGES:
    _SCRIPT_OF[_first:_last + 1] = SCRIPTS.index(_name)
#: ASCII letters in lower case; digits and punctuation all alike.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[0x41:0x5B] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class LanguageModel:
    """``scores[code, language]`` of trigrams and ``barred[script, language]`` penalties."""

    languages: list[str]
    scores: np.ndarray
    barred: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte's trigram with its neighbours; the neighbour beyond either end of a text is a space."""
    folded = _FOLDED[data]
    around = np.full(len(folded) + 2, 32, np.uint32)
    around[1:-1] = folded
    before, after = around[:-2].copy(), around[2:].copy()
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = 32
    after[offsets[1:][filled] - 1] = 32
    code = (before * np.uint32(961) + folded) * np.uint32(961) + after
    return (code * np.uint32(2654435769)) >> np.uint32(16)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in row_slices(batch, "text"):
            langs = part.column("lang").dictionary_encode()
            codes = np.asarray(langs.indices)
            data, offsets = utf8(part.column("text"))
            grams, scripts = _trigrams(data, offsets), _SCRIPT_OF[data]
            of_byte = np.repeat(codes, np.diff(offsets))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                own = of_byte == i
                letters = own & (_FOLDED[data] != 32)
                counts = np.concatenate([np.bincount(grams[letters], minlength=TRIGRAM_CODES),
                                         np.bincount(scripts[own], minlength=len(SCRIPTS))])
                totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        codes = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()),
                               "code": codes.astype(np.int32), "n": counts[codes].astype(np.int64)})


def train_language_model(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled documents (``doc_id, text, lang``).

    About ``texts`` of every language are used, chosen by a hash of id and text, and
    all of a language that has fewer. So the model's cost is bounded, and a rare
    language is learnt however many other documents there are. Rows without text or
    label are ignored. What reaches the driver is one table of trigram counts per language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    shares = labelled.groupBy("lang").agg((F.lit(texts) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / (1 << 40)
    sample = labelled.join(F.broadcast(shares), "lang").where(place < F.col("share"))
    counts = (sample.select("text", "lang")
              .mapInArrow(_count_trigrams, "lang string, code int, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((TRIGRAM_CODES, 0), np.float32),
                             np.zeros((len(SCRIPTS), 0), np.float32))
    table = np.zeros((TRIGRAM_CODES + len(SCRIPTS), len(languages)))
    table[counts["code"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    grams, scripts = table[:TRIGRAM_CODES] + 0.5, table[TRIGRAM_CODES:]
    scores = np.log(grams / grams.sum(0))
    scripts[0] = 0
    used = scripts >= 0.001 * np.maximum(scripts.sum(0), 1)
    # A script that no language uses tells nothing, so it bars none.
    barred = np.where(used | ~used.any(1, keepdims=True), 0.0, -50.0)
    barred[0] = 0
    return LanguageModel(languages, scores.astype(np.float32), barred.astype(np.float32))


def _step(scores: np.ndarray, before: np.ndarray, penalty: float) -> np.ndarray:
    return scores + np.maximum(before, before.max(-1, keepdims=True) - penalty)


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word: ``scores`` is words x labels, ``counts`` words per text."""
    labels = scores.shape[1]
    kind = np.min_scalar_type(labels)
    blocks = -(-counts // BLOCK_WORDS)
    text_start, first_block = np.cumsum(counts) - counts, np.cumsum(blocks) - blocks
    nth = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    start = np.repeat(text_start, blocks) + nth * BLOCK_WORDS
    length = np.minimum(BLOCK_WORDS, np.repeat(text_start + counts, blocks) - start)
    order = np.argsort(-length, kind="stable")
    start, length, place = start[order], length[order], np.argsort(order)
    active = [int(np.searchsorted(-length, -t, side="left")) for t in range(BLOCK_WORDS)]

    # Every block for every label before it: best score by label before and last label.
    through = np.full((len(start), labels, labels), -np.inf, np.float32)
    through[:, np.arange(labels), np.arange(labels)] = 0
    for t, n in enumerate(active):
        if n:
            through[:n] = _step(scores[start[:n] + t][:, None, :], through[:n], penalty)

    # Chain the blocks of each text, then walk back to the labels at the blocks' borders.
    by_blocks = np.argsort(-blocks, kind="stable")
    most = int(blocks.max(initial=0))
    longer = [int(np.searchsorted(-blocks[by_blocks], -t, side="left")) for t in range(most)]
    ahead = np.zeros((len(counts), labels), np.float32)
    came = np.zeros((len(start), labels), kind)
    for t, n in enumerate(longer):
        texts = by_blocks[:n]
        at = place[first_block[texts] + t]
        options = ahead[texts][:, :, None] + through[at]
        came[at] = options.argmax(1)
        ahead[texts] = options.max(1)
        ahead[texts] -= ahead[texts].max(1, keepdims=True)
    last, entry = np.zeros(len(start), kind), np.zeros(len(start), kind)
    now = ahead.argmax(1).astype(kind)
    for t in reversed(range(most)):
        texts = by_blocks[:longer[t]]
        at = place[first_block[texts] + t]
        last[at] = now[texts]
        now[texts] = entry[at] = came[at, now[texts]]

    # Inside the blocks, now that the label before each of them is known.
    best = np.full((len(start), labels), -np.inf, np.float32)
    best[np.arange(len(start)), entry] = 0
    back = np.zeros((BLOCK_WORDS, len(start), labels), kind)
    for t, n in enumerate(active):
        if n:
            top = best[:n].argmax(1)
            stay = best[:n] >= best[np.arange(n), top][:, None] - penalty
            back[t, :n] = np.where(stay, np.arange(labels), top[:, None])
            best[:n] = _step(scores[start[:n] + t], best[:n], penalty)
    out, now = np.zeros(len(scores), kind), last
    for t in reversed(range(BLOCK_WORDS)):
        n = active[t]
        out[start[:n] + t] = now[:n]
        now[:n] = back[t, np.arange(n), now[:n]]
    return out


def _label(part: pa.RecordBatch, model: LanguageModel, penalty: float,
           names_kept: list[str]) -> pa.RecordBatch:
    column = part.column("text")
    data, offsets = utf8(column)
    starts, ends, counts = word_spans(data, offsets)
    rows, size = len(counts), len(model.languages)
    lettered = np.asarray(pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False))
    lettered = lettered & (counts > 0) & (size > 0)
    names = np.array([*model.languages, UNKNOWN], object)
    pred, share = np.full(rows, size), np.zeros(rows)
    span_rows = span_labels = begins = stops = np.zeros(0, np.int64)
    if size and len(starts):
        scripts = np.maximum.reduceat(_SCRIPT_OF[data], starts)
        grams = model.scores[_trigrams(data, offsets)]
        grams[_FOLDED[data] == 32] = 0
        scores = np.add.reduceat(grams, starts, axis=0) + model.barred[scripts]
        labels = viterbi(scores, counts, penalty)
        owner = np.repeat(np.arange(rows), counts)
        # Words without letters belong to the span around them but don't vote.
        weight = np.where(scripts > 0, ends - starts, 0)
        votes = np.bincount(owner * size + labels, weight, rows * size).reshape(rows, size)
        total = np.maximum(votes.sum(1), 1)
        pred = np.where(lettered, votes.argmax(1), size)
        share = np.where(lettered, votes.max(1) / total, 0.0)
        # Runs of one label; offsets count code points, that is bytes which don't continue one.
        turn = np.ones(len(labels), bool)
        turn[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
        heads = np.flatnonzero(turn & lettered[owner])
        tails = np.append(np.flatnonzero(turn), len(labels))
        tails = tails[np.searchsorted(tails, heads, side="right")] - 1
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        span_rows, span_labels = owner[heads], labels[heads]
        zero = points[offsets[span_rows]]
        begins, stops = points[starts[heads]] - zero, points[ends[tails]] - zero
    spans = pa.StructArray.from_arrays(
        [pa.array(names[span_labels], pa.string()), pa.array(begins, pa.int32()),
         pa.array(stops, pa.int32())], ["lang", "start", "end"])
    lists = np.concatenate([[0], np.cumsum(np.bincount(span_rows, minlength=rows))])
    return pa.RecordBatch.from_arrays(
        [*(part.column(c) for c in names_kept),
         pa.array(names[pred], pa.string()), pa.array(share, pa.float64()),
         pa.ListArray.from_arrays(pa.array(lists, pa.int32()), spans)],
        [*names_kept, "lang_pred", "score", "spans"])


def identify_language(docs: DataFrame, model: LanguageModel,
                      penalty: float = SWITCH_PENALTY, keep_text: bool = False) -> DataFrame:
    """Label the language spans of every ``text`` and name the language of most of it.

    Adds ``lang_pred`` (a language of the model, or ``und`` when the text is null,
    has no letters or the model knows no language), ``score`` (share of the words'
    bytes that are in that language, 0 for ``und``) and ``spans`` (language, start
    and end in code points). Other columns pass through, ``text`` with ``keep_text``. Rows
    are judged one by one, so repeated rows and ties give the same answer each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                yield _label(part, shared.value, penalty, [f.name for f in kept])

    docs = docs.drop("lang_pred", "score", "spans")
    kept = [f for f in docs.schema if keep_text or f.name != "text"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.mapInArrow(label, ", ".join([
        *fields, "lang_pred string", "score double",
        "spans array<struct<lang: string, start: int, end: int>>"]))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document with a model learnt from three quarters of them.

    Documents whose ``crc32(doc_id) mod 4`` is 2 are held out of training. Returns
    ``doc_id, held_out, lang_pred, score, spans``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
