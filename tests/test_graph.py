"""Tests that root tracing and connected components match naive Python implementations."""

import random

from cardloom.operators.graph import connected_components, trace_roots
from tests.support import make_df


def test_trace_roots_handles_chains_branches_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 71)}
    parents |= {
        100: 35,
        101: 35,
        200: 200,
        201: 200,
        300: 301,
        301: 302,
        302: 300,
        303: 302,
    }

    def find_root(node):
        for hops in range(len(parents) + 1):
            if node not in parents:
                return node, hops
            node = parents[node]
        return None, None

    roots_df = trace_roots(
        make_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert sorted(map(tuple, roots_df.collect())) == [
        (node, *find_root(node)) for node in sorted(parents)
    ]


def test_connected_components_are_labelled_by_min_node_id(spark):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    edges += [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)]

    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    components_df = connected_components(
        make_df(spark, "left bigint, right bigint", edges)
    )
    assert sorted(map(tuple, components_df.collect())) == expected
