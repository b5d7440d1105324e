"""Connected components against a union-find."""

import random

from eventide.operators.graph import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = {}
    for n, i in edges:
        by_item.setdefault(i, []).append(n)
    for members in by_item.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"s{i:03d}" for i in range(60)]
    edges = [(rnd.choice(nodes), f"b{rnd.randint(0, 40)}") for _ in range(70)]
    # A long chain, so labels need many rounds to settle.
    edges += [(nodes[i], f"chain{i}") for i in range(20)] + [(nodes[i + 1], f"chain{i}") for i in range(20)]
    edge_df = spark.createDataFrame(edges, "slot string, board string")
    node_df = spark.createDataFrame([(n,) for n in nodes], "slot string")
    got = {r.slot: r.label for r in connected_components(edge_df, node_df, "slot", "board").collect()}
    assert got == union_find(nodes, edges)


def test_a_chain_of_thousands_of_nodes_is_one_component(spark):
    links = spark.range(5000).selectExpr("id AS slot", "id AS board").union(
        spark.range(5000).selectExpr("id + 1 AS slot", "id AS board"))
    labels = connected_components(links, links.select("slot"), "slot", "board")
    assert labels.count() == 5001
    assert [r.label for r in labels.select("label").distinct().collect()] == [0]
