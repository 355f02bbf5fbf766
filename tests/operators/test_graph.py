import random
from collections import defaultdict

import pytest

from daybook.operators.graph import connected_components, resolve_roots
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture(autouse=True)
def salt_small_hubs(monkeypatch):
    monkeypatch.setattr("daybook.operators.skew.MIN_PIECE_ROWS", 50)


def find_root(parents, node):
    for depth in range(len(parents)):
        if parents[node] not in parents:
            return node, depth
        node = parents[node]
    return None, None


def test_resolve_roots_handles_deep_chains_hubs_cycles_and_missing_parents(spark):
    parents = {n: n - 1 for n in range(600)}
    parents |= {n: 300 for n in range(1000, 1400)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 3000: None}
    parents |= {n: n - 1 for n in range(2004, 2100)}
    roots_df = resolve_roots(make_df(spark, parents.items(), "node int, parent int"))
    assert collect_sorted_tuples(roots_df) == [
        (node, *find_root(parents, node)) for node in sorted(parents)
    ]


def test_resolve_roots_terminates_when_graph_has_only_cycles(spark):
    roots_df = resolve_roots(make_df(spark, [(1, 2), (2, 1)], "node int, parent int"))
    assert collect_sorted_tuples(roots_df) == [(1, None, None), (2, None, None)]


def test_connected_components_handles_long_chains_hubs_and_random_clusters(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2001, 3000)]
    edges += [tuple(rng.sample(range(4000, 4600), 2)) for _ in range(300)]
    expected = {}
    for a, b in edges:
        merged = expected.setdefault(a, {a})
        merged |= expected.get(b, {b})
        expected |= dict.fromkeys(merged, merged)

    actual = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, [*edges, (9, 9)], "a int, b int")
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_empty_graphs(spark):
    assert resolve_roots(make_df(spark, [], "node int, parent int")).count() == 0
    assert connected_components(make_df(spark, [], "a int, b int")).count() == 0
