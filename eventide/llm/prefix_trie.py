"""The prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

A node is a distinct sequence of first turns. It is named by the smallest id among its
conversations, its owner, and its depth. A prefix is known by two 64-bit digests: each turn's hash depends on
its place, and the digest of a prefix is the exclusive or of its turns' hashes.

Most prefixes occur in one conversation only. A count-min sketch of all prefix digests never counts too
few, so an estimate of one proves it: the nodes of such tails are written where they are, without
grouping. Only prefixes that are possibly shared go through a shuffle to be grouped exactly.

Sums over subtrees need no walk through the trie. Each node has one owner, and below a node that a
conversation owns it owns all of its own nodes. So every conversation adds up what it owns from
its end to its start, and a node sums these figures over its conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.numbering import numbered
from eventide.llm.text import U, mix
from eventide.operators.common import materialize

#: Turns of one conversation that a window function sees at once.
BLOCK = 4096
#: Rows of the sketch, and its largest number of counters per row. A smaller sketch only leaves more to group.
ROWS, MOST_COUNTERS = 4, 1 << 22
#: Counters of one row of the sketch's table.
SLICE = 4096
#: A node with more than this share of all prefixes is joined by broadcast: there are at most 1000 of them.
HOT_SHARE = 0.001


def _running(rows: DataFrame, place: str, values: dict[str, Column], fold, join, backwards: bool = False) -> DataFrame:
    """Add running ``values`` along each conversation, in blocks so that a long one spans many tasks."""
    rows = rows.select("*", F.floor(F.col(place) / BLOCK).alias("_block"),
                       *[value.alias(f"_{name}") for name, value in values.items()])
    order = F.col(place).desc() if backwards else F.col(place)
    inside = Window.partitionBy("conv_id", "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[fold(f"_{name}").over(inside).alias(f"_in_{name}") for name in values])
    blocks = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("_block").alias("_at")).agg(
        *[fold(f"_{name}").alias(f"_all_{name}") for name in values])
    order = F.col("_at").desc() if backwards else F.col("_at")
    before = Window.partitionBy("_conv").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_conv", "_at", *[fold(f"_all_{name}").over(before).alias(f"_to_{name}") for name in values])
    rows = rows.join(blocks, (F.col("conv_id") == F.col("_conv")) & (F.col("_block") == F.col("_at")))
    return rows.select(*[c for c in rows.columns if not c.startswith("_")], *[
        join(F.col(f"_in_{name}"), F.coalesce(F.col(f"_to_{name}"), F.lit(0))).alias(name) for name in values])


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth: ``conv_id, depth, turns, bytes, a, b, up_a, up_b``.

    ``a`` and ``b`` are the prefix's digests, ``up_a`` and ``up_b`` those of the prefix one turn shorter.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("x"),
        F.xxhash64(text, role, F.lit(1)).alias("y"), F.octet_length(text).cast("long").alias("bytes"))
    said = numbered(said, ["conv_id"], ["turn", "role", "x", "y"]).select(
        "conv_id", (F.col("number") + 1).alias("depth"), F.col("size").alias("turns"), "bytes", "x", "y")
    said = said.select("conv_id", "depth", "turns", "bytes", F.xxhash64("depth", "x", "y").alias("x"),
                       F.xxhash64("y", "x", "depth").alias("y"))
    said = _running(said, "depth", {"a": F.col("x"), "b": F.col("y")}, F.bit_xor, Column.bitwiseXOR)
    starts = said.where("depth = 1").select("conv_id", "turns")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(
            starts, "conv_id", "left_anti")
        starts = starts.union(silent.select("conv_id", F.lit(0).cast("long")))
    zero = F.lit(0).cast("long")
    roots = starts.select("conv_id", zero.alias("depth"), "turns", zero.alias("bytes"), zero.alias("a"),
                          zero.alias("b"), zero.alias("up_a"), zero.alias("up_b"))
    return said.select("conv_id", "depth", "turns", "bytes", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
                       F.col("b").bitwiseXOR(F.col("y")).alias("up_b")).union(roots)


def _counters(a: pa.Array, b: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The counter of each digest in every row of the sketch, whose rows lie one behind the other."""
    a, b = (np.asarray(column).view(U) for column in (a, b))
    for row in range(ROWS):
        yield (mix(a + U(row) * b) & U(width - 1)).astype(np.int64) + row * width


def count_digests(prefixes: DataFrame, width: int) -> np.ndarray:
    """A count-min sketch of the digests ``a, b``, with counters that stop at 2.

    Tasks count on their own; their counters are then added up slice by slice. The whole sketch
    has ``ROWS * width`` bytes.
    """
    schema = "slice long, counters binary"

    def count(batches):
        sketch = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            for at in _counters(batch["a"], batch["b"], width):
                places, times = np.unique(at, return_counts=True)
                sketch[places] = np.minimum(sketch[places] + np.minimum(times, 2), 2)
        slices = sketch.reshape(-1, SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        for some in np.array_split(used, len(used) // 1000 + 1):
            yield pa.record_batch({"slice": pa.array(some, pa.int64()),
                                   "counters": pa.array([slices[i].tobytes() for i in some], pa.binary())})

    def add(batches):
        at, total = None, None
        for batch in batches:
            for one, counters in zip(batch["slice"].to_pylist(), batch["counters"]):
                counters = np.frombuffer(counters.as_buffer(), np.uint8)
                if one == at:
                    total = np.minimum(total + counters, 2)
                    continue
                if at is not None:
                    yield pa.record_batch({"slice": [at], "counters": [total.tobytes()]})
                at, total = one, counters
        if at is not None:
            yield pa.record_batch({"slice": [at], "counters": [total.tobytes()]})

    counted = prefixes.select("a", "b").mapInArrow(count, schema)
    added = counted.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, schema)
    sketch = np.zeros((ROWS * width // SLICE, SLICE), np.uint8)
    for row in added.toLocalIterator():
        sketch[row["slice"]] = np.frombuffer(row["counters"], np.uint8)
    return sketch.reshape(-1)


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add ``alone`` and ``up_alone``: the prefix, or the one a turn shorter, surely has one conversation only."""
    inner = prefixes.where("depth > 0")
    width = SLICE
    while width < min(2 * prefixes.count(), MOST_COUNTERS):
        width *= 2
    sketch = prefixes.sparkSession.sparkContext.broadcast(count_digests(inner, width))

    def alone(batch: pa.RecordBatch, a: str, b: str) -> np.ndarray:
        found = np.zeros(batch.num_rows, bool)
        for at in _counters(batch[a], batch[b], width):
            found |= sketch.value[at] == 1
        return found

    def screen(batches):
        for batch in batches:
            deep = np.asarray(batch["depth"])
            yield (batch.append_column("alone", pa.array(alone(batch, "a", "b") & (deep > 0)))
                   .append_column("up_alone", pa.array(alone(batch, "up_a", "up_b") & (deep > 1))))

    schema = ", ".join(f"{name} {kind}" for name, kind in prefixes.dtypes)
    return prefixes.mapInArrow(screen, f"{schema}, alone boolean, up_alone boolean")


def _with_nodes(shared: DataFrame) -> DataFrame:
    """Add each prefix's node: ``n_convs``, its ``owner`` and its ``longest`` conversation's turns."""
    nodes = materialize(shared.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("owner"), F.max("turns").alias("longest")))
    hot = F.col("n_convs") > HOT_SHARE * shared.count()
    busy = F.broadcast(nodes.where(hot))
    return shared.join(busy, ["a", "b"]).unionByName(
        shared.join(busy, ["a", "b"], "left_anti").join(nodes.where(~hot), ["a", "b"]))


def _ends(known: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in chunks first. One task then reads the chunks of a node in order, one at a time.
    """
    chunks = known.where("depth = turns").groupBy("a", "b", F.floor(F.col("conv_id") / BLOCK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        node, said = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[batch[name].to_pylist() for name in ("a", "b", "ids")]):
                if (a, b) == node:
                    said.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, said.hexdigest()))
                node, said = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(*node, said.hexdigest())])

    return chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").mapInArrow(
        digest, "a long, b long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, (
        pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns of ``turns`` (conv_id, turn, role, text), from the empty one.

    Turns are ordered by ``turn``, null first, and equal ones by role and then in a fixed order. Null roles and texts
    are empty. Rows without ``conv_id`` are left out. ``conversations`` may name more ids, of conversations without turns.

    Returns ``conv_id`` (the node's owner), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_bytes`` (text that need not be
    stored or computed again in its subtree if every node is kept once) and ``ends_sha256`` (the
    conversations that end here). An empty table has no nodes.
    """
    prefixes = materialize(_screened(materialize(_prefixes(turns, conversations))))
    known = materialize(_with_nodes(prefixes.where("NOT alone").drop("alone", "up_alone", "up_a", "up_b")))
    own, last = F.col("owner") == F.col("conv_id"), F.col("depth") == F.col("turns")

    # Per conversation: its deepest node that another one owns, and whether it ends in a leaf of its own.
    convs = materialize(known.groupBy("conv_id").agg(
        F.max(F.when(~own, F.struct("depth", "owner"))).alias("joint"),
        F.coalesce(F.bool_and(F.when(last, own & (F.col("longest") == F.col("turns")))), F.lit(True)).alias("leaf")))
    parent = F.when(F.col("depth") == F.col("joint.depth") + 1, F.col("joint.owner")).when(
        F.col("depth") > 0, F.col("conv_id"))

    saved = F.when(own, (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0)
    rows = _running(known, "depth", {"saved": saved}, F.sum, Column.__add__, backwards=True).join(convs, "conv_id")
    below = ~last & (F.col("depth") >= F.coalesce("joint.depth", F.lit(0)))
    shared = rows.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.max(F.when(own, parent)).alias("parent_conv_id"), F.first("n_convs").alias("n_convs"),
        F.count_if(below).alias("n_children"), F.count_if("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    none = F.sha2(F.lit(""), 256)
    shared = shared.join(_ends(known), ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))

    def tail(rows: DataFrame, parent: Column) -> DataFrame:
        return rows.select(
            "conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
            (~last).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_bytes"),
            F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256"))

    tails = tail(prefixes.where("alone AND up_alone"), F.col("conv_id"))
    firsts = tail(prefixes.where("alone AND NOT up_alone").join(convs, "conv_id"), parent)
    return shared.select(*tails.columns).union(tails).union(firsts)
