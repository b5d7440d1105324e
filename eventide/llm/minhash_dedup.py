"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Signatures follow BagMinHash. The weights of a text's shingles (how often each
occurs) are cut into levels, grouped in blocks 0, 1, 2-3, 4-7 and so on. Every
shingle and block has one Poisson process, seeded by both, whose points carry a
time, a slot of the signature and a level. A text sees the points up to its own
weights and keeps the first per slot, so two texts agree in a slot with exactly
their weighted Jaccard similarity, and a heavy shingle costs a few blocks instead
of one hash per level and slot.

Equal texts become one node first. Nodes that agree in all slots of a band share a
bucket. Each member is compared with its bucket's first member by exact multiset
overlap; where a bucket then still holds several groups, members outside its
largest group are compared with those of the other groups. So a bucket of
thousands of copies costs thousands of comparisons, not their square, and every
pair that could join two groups is still looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import U, mix, row_slices, shingles
from eventide.operators.common import materialize
from eventide.operators.graph import component_roots

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at similarity 0.8 misses all bands with a chance below 0.001.
BANDS, BAND_SLOTS = 24, 6
SLOTS = BANDS * BAND_SLOTS
#: Texts on either side of a tile in which members of one bucket are compared.
TILE = 512

_LOW_48 = U((1 << 48) - 1)
_STRIDE = U(0xD1342543DE82EF95)


def _first_points(keys: np.ndarray, weights: np.ndarray, limit: np.ndarray,
                  first: np.ndarray, name: np.ndarray) -> None:
    """Enter all points up to each text's time ``limit`` into the signatures."""
    texts = (keys >> U(48)).astype(np.int64)
    block = 0
    while True:
        low, width = (0, 1) if block == 0 else (1 << (block - 1), 1 << (block - 1))
        own = np.flatnonzero(weights > low)
        if len(own) == 0:
            return
        state = mix(mix((keys[own] & _LOW_48) + _STRIDE) + U(block))
        text, weight, time = texts[own], weights[own], np.zeros(len(own))
        while len(text):
            state = mix(state + _STRIDE)
            time = time - np.log(((state >> U(11)) + U(1)) * 2.0 ** -53) / (SLOTS * width)
            on = time <= limit[text]
            state, text, weight, time = state[on], text[on], weight[on], time[on]
            mark = mix(state ^ _STRIDE)
            level = low + (((mark & U(0xFFFFFFFF)) * U(width)) >> U(32)).astype(np.int64)
            seen = level < weight
            place = text[seen] * SLOTS + (((mark[seen] >> U(32)) * U(SLOTS)) >> U(32)).astype(np.int64)
            np.minimum.at(first, place, time[seen])
            won = first[place] == time[seen]
            name[place[won]] = state[seen][won]
        block += 1


def signatures(keys: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures, ``texts`` x ``SLOTS``, of multisets as ``shingles`` returns them."""
    owner = (keys >> U(48)).astype(np.int64)
    total = np.bincount(owner, weights, minlength=texts)
    first, name = np.full(texts * SLOTS, np.inf), np.zeros(texts * SLOTS, U)
    limit = (np.log(SLOTS) + 4) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():  # nearly all slots are filled at once; the rest look further
        own = todo[owner]
        _first_points(keys[own], weights[own], limit, first, name)
        todo &= np.isinf(first.reshape(texts, SLOTS)).any(1)
        limit[todo] *= 2
    return name.reshape(texts, SLOTS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_slices(batch, "text"):
            keys, weights = shingles(part.column("text"), SHINGLE_WORDS)
            slots = signatures(keys, weights, part.num_rows).reshape(-1, BANDS, BAND_SLOTS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=U), slots.shape[:2])
            for i in range(BAND_SLOTS):
                bands = mix(bands * _STRIDE + slots[:, :, i])
            filled = np.bincount((keys >> U(48)).astype(np.int64), minlength=part.num_rows) > 0
            sizes = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))])
            lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                             pa.array(bands[filled].reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("copy"), lists], ["doc_id", "copy", "bands"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_slices(batch, "text_a", "text_b"):
            a, in_a = shingles(part.column("text_a"), SHINGLE_WORDS)
            b, in_b = shingles(part.column("text_b"), SHINGLE_WORDS)
            both, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            size = lambda keys, n: np.bincount((keys >> U(48)).astype(np.int64), n, part.num_rows)
            shared = size(both, np.minimum(in_a[at_a], in_b[at_b]))
            union = size(a, in_a) + size(b, in_b) - shared
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(shared / np.maximum(union, 1))],
                ["a", "b", "similarity"])


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Of the pairs ``a, b``, those whose texts are similar enough."""
    side = lambda s: texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .mapInArrow(_overlaps, "a long, b long, similarity double")
            .where(F.col("similarity") >= threshold).select("a", "b"))


def _texts_of(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The text of every document that occurs in ``pairs``."""
    used = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    return materialize(docs.join(nodes.join(used, "doc_id").select("doc_id", "copy"),
                                 ["doc_id", "copy"], "left_semi").dropDuplicates(["doc_id"]))


def _joining_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Links from every outsider of a tile to each other group in it, one per group."""
    keys, weights = shingles(tile.column("text").combine_chunks(), SHINGLE_WORDS)
    owner, shingle = (keys >> U(48)).astype(np.int64), keys & _LOW_48
    total = np.bincount(owner, weights, tile.num_rows)
    start = np.searchsorted(owner, np.arange(tile.num_rows + 1))
    node, group = np.asarray(tile.column("node")), np.asarray(tile.column("group"))
    found: list[tuple[int, int]] = []
    for x in np.flatnonzero(tile.column("outsider")):
        own = slice(start[x], start[x + 1])
        at = np.minimum(np.searchsorted(shingle[own], shingle), start[x + 1] - start[x] - 1)
        same = shingle[own][at] == shingle
        shared = np.bincount(owner[same], np.minimum(weights[same], weights[own][at[same]]),
                             tile.num_rows)
        near = shared >= threshold * (total + total[x] - shared)
        others = np.flatnonzero(near & (group != group[x]))
        _, one = np.unique(group[others], return_index=True)
        found += [(int(node[x]), int(node[y])) for y in others[one]]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                     "b": pa.array([b for _, b in found], pa.int64())})


def _links_between_groups(placed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links that join groups sharing a bucket: ``placed`` has ``bucket, node, group``.

    Members outside a bucket's largest group meet all its members, in tiles of
    about ``TILE`` x ``TILE`` texts; buckets with equal members are looked at once.
    """
    sizes = placed.groupBy("bucket", "group").agg(
        F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("who"))
    split = (sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "group")).alias("top"), F.count("*").alias("groups"),
        F.sum("n").alias("n"), F.expr("bit_xor(who)").alias("who"))
        .where("groups > 1").groupBy("who", "n").agg(F.min(F.struct("bucket", "top")).alias("one"))
        .select("one.bucket", F.col("one.top.group").alias("top"),
                F.ceil(F.col("n") / TILE).cast("int").alias("across"),
                F.ceil((F.col("n") - F.col("one.top.n")) / TILE).cast("int").alias("down")))
    members = materialize(placed.join(split, "bucket").withColumn("outsider", F.expr("group != top")))
    part = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["bucket", "node", "group", "outsider"]
    rows = members.where("NOT outsider OR across > 1 OR down > 1").select(
        *columns[:3], F.lit(False).alias("outsider"), part("across").alias("i"), every("down").alias("j"))
    rows = rows.union(members.where("outsider").select(
        *columns, every("across").alias("i"), part("down").alias("j")))
    tiles = rows.join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
    return (tiles.groupBy("bucket", "i", "j")
            .applyInArrow(lambda tile: _joining_pairs(tile, threshold), "a long, b long"))


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Group documents (``doc_id, text``) whose texts are near copies of each other.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (smallest id of
    the group) and ``kept`` (true for one document of each group). Equal texts are
    always grouped. Texts without words (null, empty, blank) are near copies of
    nothing but equal ones; a null text is in no group at all. A text below five
    words is compared as a whole. Several texts under one id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.md5("text").alias("copy"))
    signed = materialize(docs.mapInArrow(_bands, "doc_id long, copy string, bands array<long>"))
    nodes = materialize(signed.where("copy IS NOT NULL").groupBy("copy")
                        .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")))
    members = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    firsts = (members.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last"))
              .where("b != last").select("bucket", "b"))
    members = materialize(members.join(firsts, "bucket"))
    stars = materialize(members.where("node != b").select(F.col("node").alias("a"), "b").distinct())
    texts = _texts_of(docs, nodes, stars)
    links = materialize(_similar(stars, texts, threshold))

    roots = component_roots(links, "a", "b")
    placed = (members.join(roots, "node", "left")
              .select("bucket", "node", F.coalesce("root", "node").alias("group")))
    more = _links_between_groups(placed, texts, threshold)
    roots = component_roots(links.union(more), "a", "b")

    classes = (nodes.select("copy", F.col("doc_id").alias("node")).join(roots, "node", "left")
               .select("copy", F.coalesce("root", "node").alias("class_id")))
    return (signed.select("doc_id", "copy").join(classes, "copy", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))
