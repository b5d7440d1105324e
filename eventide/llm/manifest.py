"""A Merkle manifest of a document table: digests that prove each document belongs to one root.

Every document is a leaf. The leaves of a language, by document id, are hashed in runs of
``FAN_OUT``, the digests again, and so on up to one subroot. The subroots, by language, lead to
the root in the same way. The manifest stores one record per inner node: its digest and its
children's digests. Nodes are found by digest alone, so equal subtrees are stored once.

A node's address is the way to it from the root: one digit for each step down. Proofs come
from descending that way: at each step the record of the present digest is looked up, the
address picks a child, and the other children are what a proof needs of this level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.numbering import numbered
from eventide.operators.common import broadcast_if_small, materialize

#: Children of a node. Addresses write it as a digit's base.
FAN_OUT = 8
#: What a leaf hashes, in this order.
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values as text, each after its length in bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def _address(number: str, size: str) -> Column:
    """The digits that lead from a tree's top to its leaf ``number`` of ``size``."""
    last = F.conv(F.col(size) - 1, 10, FAN_OUT)
    levels = F.when(F.col(size) > 1, F.length(last)).otherwise(0)
    return F.lpad(F.conv(F.col(number), 10, FAN_OUT), levels, "0")


def _grow(leaves: DataFrame, path: str) -> DataFrame:
    """Write the records above ``leaves`` (tree, number, size, digest); return each tree's top node."""
    tops, nodes, level = leaves.select("tree", "size", "digest"), leaves, 0
    while level == 0 or nodes.where("size > 1").take(1):
        runs = nodes.where("size > 1").groupBy(
            "tree", F.floor(F.col("number") / FAN_OUT).alias("number"),
            F.ceil(F.col("size") / FAN_OUT).alias("size")).agg(
            F.array_sort(F.collect_list(F.struct("number", "digest")))["digest"].alias("children"))
        runs = runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        runs.write.mode("errorifexists").parquet(f"{path}/level={level}")
        nodes = leaves.sparkSession.read.schema(runs.schema).parquet(f"{path}/level={level}")
        tops = tops.union(nodes.select("tree", "size", "digest"))
        level += 1
    return tops.where("size = 1").drop("size")


def write_manifest(leaves: DataFrame, order: Sequence[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Write the records above ``leaves`` under ``path``.

    ``leaves`` have a ``tree`` (the language), a ``digest``, and columns to ``order`` them by.
    Returns them with their ``address`` and their tree's ``subroot``, and the ``root`` as a table of
    one row. An empty table has no root.
    """
    placed = numbered(leaves, ["tree"], order)
    subroots = numbered(_grow(placed, f"{path}/tier=1"), [], ["tree"])
    root = _grow(subroots.withColumn("tree", F.lit(0)), f"{path}/tier=0")
    known = broadcast_if_small(subroots.select(
        F.col("tree").alias("_tree"), F.col("digest").alias("subroot"),
        _address("number", "size").alias("_way")))
    placed = placed.join(known, F.col("tree").eqNullSafe(F.col("_tree"))).select(
        *leaves.columns, "subroot", F.concat("_way", _address("number", "size")).alias("address"))
    return placed, root.select(F.col("digest").alias("root"))


def _step(place: Column) -> Column:
    """The way so far and one step more, to the child at ``place``: the other children stay behind."""
    siblings = F.array_join(F.filter("children", lambda child, at: at != place), "")
    return F.concat("way", F.array(F.struct(place.cast("int").alias("place"), siblings.alias("siblings"))))


def find_proofs(requests: DataFrame, root: DataFrame, path: str) -> DataFrame:
    """Add ``proof`` to leaves with an ``address``: what has to be hashed with each, from its own run up.

    A step of a proof has the leaf side's ``place`` in its run, and the run's other digests as one string,
    ``siblings``. All requests descend together: a node on the way to many leaves is looked up
    once, and subtrees without requested leaves are never opened. A leaf that is itself the
    root has an empty proof.
    """
    records = materialize(requests.sparkSession.read.schema("digest string, children array<string>").parquet(path)
                          .select("digest", "children").dropDuplicates(["digest"]))
    run = F.expr("left(address, length(address) - 1)")
    runs = materialize(requests.where("address != ''").select(run.alias("run")).distinct())
    nodes = root.select(F.lit("").alias("at"), F.col("root").alias("digest"),
                        F.array().cast("array<struct<place:int,siblings:string>>").alias("way"))
    opened = nodes.where("false").select("at", "way", F.array().cast("array<string>").alias("children"))
    for depth in range(1, 2 + (runs.agg(F.max(F.length("run"))).first()[0] or 0)):
        found = materialize(nodes.join(records, "digest").select("at", "way", "children"))
        opened = opened.union(found)
        asked = runs.where(F.length("run") >= depth).select(F.left("run", F.lit(depth)).alias("at")).distinct()
        nodes = found.select("*", F.posexplode("children").alias("place", "digest")).select(
            F.concat("at", F.conv("place", 10, FAN_OUT)).alias("at"), "digest", _step(F.col("place")).alias("way"))
        nodes = nodes.join(asked, "at", "left_semi")
    place = F.conv(F.right("address", F.lit(1)), FAN_OUT, 10)
    way = F.when(F.col("way").isNotNull(), F.reverse(_step(place)))
    return requests.join(opened, run == F.col("at"), "left").select(
        *requests.columns, F.coalesce(way, F.array()).alias("proof"))


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    def run_digest(digest: Column, step: Column) -> Column:
        before = step["place"] * _HEX
        return F.sha2(F.concat(F.left(step["siblings"], before), digest,
                               F.substring(step["siblings"], before + 1, F.length(step["siblings"]))), 256)
    return F.aggregate(proof, F.col(leaf), run_digest)


def check_replica(docs: DataFrame, path: str) -> DataFrame:
    """Write the manifest of ``docs`` and check a replica's texts against its root.

    ``docs`` have the columns of ``DOCUMENT`` and ``replica_text``, the text as the replica
    holds it; others are ignored. Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified`` for every row, repeated ones included. Nulls are values of their own: null ids and
    languages come first. Rows with equal ids are ordered by their digests.
    """
    others = [F.col(c) for c in DOCUMENT if c != "text"]
    leaves = docs.select(F.col("lang").alias("tree"), "doc_id", leaf_digest(*others, F.col("text")).alias("digest"),
                         leaf_digest(*others, F.col("replica_text")).alias("replica"))
    leaves, root = write_manifest(leaves, ["doc_id", "digest"], path)
    proofs = find_proofs(leaves, root, path).join(F.broadcast(root))
    siblings = F.array_join(F.transform("proof", lambda step: step["siblings"]), "")
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                         F.sha2(siblings, 256).alias("proof_sha256"), folded("replica").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
