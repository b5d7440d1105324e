"""Connected components of link tables, by star contraction.

Every round rewires each node's neighbours to the smallest node it knows
(first its larger neighbours, then its smaller ones), which halves long chains
again and again: the number of rounds grows with the logarithm of the longest
chain, not with its length. A round is two aggregates with map-side partial
minimums, two equi-joins and a ``distinct`` over at most as many rows as there
are links, so a node with very many neighbours is combined before it is
shuffled, and adaptive execution can split it in the joins.

The link table is checkpointed to the shared checkpoint folder each round,
which cuts the lineage: a lost executor recomputes the current round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.common import materialize


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"),
                    F.expr("bit_xor(xxhash64(v, u))")).first()
    return tuple(row)


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node of its component for every linked node but that smallest one.

    ``links`` has one row per undirected link between ``a`` and ``b``; repeated
    rows, links in both directions and links of a node with itself are fine,
    links with a null end are ignored. Returns ``(node, root)`` with
    ``root < node``; a node that is missing from the result is its own root.
    """
    links = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, now = None, _fingerprint(links)
    while now != before and now[0]:
        both = links.select(F.col("u").alias("n"), F.col("v").alias("m")).union(
            links.select(F.col("v").alias("n"), F.col("u").alias("m")))
        lowest = both.groupBy("n").agg(F.min("m").alias("low")).select(
            "n", F.least("low", "n").alias("low"))
        larger = (both.where("m > n").join(lowest, "n")
                  .select(F.col("m").alias("u"), F.col("low").alias("v")).distinct())
        parents = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = (larger.join(parents, "u").where("v != low")
                   .select(F.col("v").alias("u"), F.col("low").alias("v")))
        links = materialize(
            smaller.union(parents.select("u", F.col("low").alias("v"))).distinct())
        before, now = now, _fingerprint(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def connected_components(edges: DataFrame, nodes: DataFrame, node: str, item: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Nodes (for example slots) are linked through shared items (for example
    boards). ``edges`` has columns ``node`` and ``item``; ``nodes`` has column
    ``node`` and lists every node, linked or not. Returns ``(node, label)``.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(item).alias("i")).distinct()
    first = pairs.groupBy("i").agg(F.min("n").alias("first"))
    roots = component_roots(pairs.join(first, "i"), "n", "first")
    return (nodes.select(F.col(node).alias("node")).distinct().join(roots, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("root", "node").alias("label")))
