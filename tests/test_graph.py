"""Connected components on chains, stars and random links."""

import random

from shoppulse.operators.graph import components, connected_components, coupon_links


def expected(links):
    group = {}

    def root(node):
        while group.setdefault(node, node) != node:
            node = group[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        group[high] = low
    return {node: root(node) for node in group}


def test_long_chain_with_the_least_nodes_at_its_ends(spark, monkeypatch):
    order = [0, *range(2, 1000), 1]
    links = list(zip(order, order[1:]))
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {row.node: row.component for row in found.collect()} == expected(links)


def test_random_links(spark):
    pick = random.Random(8)
    links = [(pick.randint(0, 300), pick.randint(0, 300)) for _ in range(170)]
    rows = spark.createDataFrame([*links, (None, 5), (7, None)], "a long, b long")
    found = {row.node: row.component for row in connected_components(rows, "a", "b").collect()}
    assert found == expected([link for link in links if link[0] != link[1]])
    assert connected_components(rows.where("false"), "a", "b").count() == 0


def test_rings_of_accounts_in_a_chain(spark):
    order = ["a00", *[f"a{i:02}" for i in range(2, 70)], "a01"]
    rows = [(uid, f"m{i + j}", "coupon") for i, uid in enumerate(order) for j in (0, 1)]
    links = coupon_links(spark.createDataFrame(rows, "uid string, mid string, evid string"))
    assert {row.label for row in components(links).collect()} == {"a00"}
