"""Compare graph operators with brute-force implementations on random and worst-case graphs."""

from __future__ import annotations

import random

import pytest

from bankstrata.operators.components import connected_components, build_star_edges
from bankstrata.operators.hierarchy import resolve_hierarchy
from bankstrata.operators.reachability import find_earliest_arrivals
from tests.support import create_df, sort_nulls_first, to_sorted_tuples


def random_parents(seed: int) -> dict:
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *range(60)]) for node in range(60)}


HIERARCHIES = {
    "empty": {},
    "flat": {1: None, 2: 999},
    "own manager": {1: 1},
    "one long cycle": {node: (node + 1) % 37 for node in range(37)},
    "deep chain": {node: node - 1 if node else None for node in range(200)},
    "long tail into a short cycle": {
        0: 1,
        **{node: node - 1 for node in range(1, 70)},
        100: None,
        101: 100,
    },
    **{f"random {seed}": random_parents(seed) for seed in range(3)},
}


def compute_expected_hierarchy(parents: dict) -> list[tuple]:
    ancestor_paths = {node: [node] for node in parents}
    for path in ancestor_paths.values():
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
    rows = []
    for node, path in ancestor_paths.items():
        next_parent = parents[path[-1]]
        root_fields = (
            (None, None, None)
            if next_parent in parents
            else (path[-1], len(path) - 1, next_parent is None)
        )
        child_count = sum(parent == node != child for child, parent in parents.items())
        rows.append(
            (
                node,
                *root_fields,
                child_count,
                sum(node in other_path[1:] for other_path in ancestor_paths.values()),
            )
        )
    return sort_nulls_first(rows)


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_resolve_hierarchy(spark, parents):
    nodes_df = create_df(spark, {"node": "int", "parent": "int"}, list(parents.items()))
    assert to_sorted_tuples(resolve_hierarchy(nodes_df)) == compute_expected_hierarchy(
        parents
    )


def test_resolve_hierarchy_with_skewed_parent(spark, without_broadcast):
    parents = {0: None, 1: 0, **dict.fromkeys(range(2, 300), 1), 300: 301, 301: 300}
    nodes_df = create_df(spark, {"node": "int", "parent": "int"}, list(parents.items()))
    assert to_sorted_tuples(resolve_hierarchy(nodes_df)) == compute_expected_hierarchy(
        parents
    )


def random_edges(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]


GRAPHS = {
    "empty": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "long chain": [(node, node + 1) for node in range(500)],
    "random": random_edges(0),
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(spark, edges):
    components: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    result_df = connected_components(create_df(spark, {"a": "int", "b": "int"}, edges))
    assert to_sorted_tuples(result_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_shared_token_produces_star_graph(spark, without_broadcast):
    edges_df = build_star_edges(
        spark.range(3000).selectExpr("id AS node", "if(id < 1000, 0, id) AS token")
    )
    assert edges_df.count() == 999
    assert set(
        to_sorted_tuples(connected_components(edges_df), "smallest", "size")
    ) == {(0, 1000)}


def compute_expected_arrivals(edges: list[tuple]) -> list[tuple]:
    arrival_times: dict = {}
    for source, target, time, is_start in sorted(edges, key=lambda edge: edge[2]):
        if is_start or arrival_times.get(source, time) < time:
            arrival_times.setdefault(target, time)
    direct_targets = {target for _, target, _, is_start in edges if is_start}
    return sorted(
        (node, time, node in direct_targets) for node, time in arrival_times.items()
    )


TEMPORAL_EDGE_COLUMNS = {
    "source": "int",
    "target": "int",
    "time": "int",
    "is_start": "boolean",
}


@pytest.mark.parametrize("plain_passes", [0, 100])
@pytest.mark.parametrize("seed", range(3))
def test_earliest_arrivals(spark, seed, plain_passes):
    rng = random.Random(seed)
    edges = [(0, 1, 0, True)]
    for _ in range(120):
        source = rng.randrange(40)
        is_start = rng.choices([True, False, None], [1, 40, 5])[0]
        edges.append(
            (
                source,
                source + rng.choice([-2, 1, 2, 3]),
                source + rng.randrange(4),
                is_start,
            )
        )
    assert to_sorted_tuples(
        find_earliest_arrivals(
            create_df(spark, TEMPORAL_EDGE_COLUMNS, edges), plain_passes
        )
    ) == compute_expected_arrivals(edges)


def test_earliest_arrivals_on_thousand_hop_path(spark):
    edges = [(hop, hop + 1, min(hop, 990), hop == 0) for hop in range(1000)]
    arrivals = to_sorted_tuples(
        find_earliest_arrivals(create_df(spark, TEMPORAL_EDGE_COLUMNS, edges))
    )
    assert arrivals == compute_expected_arrivals(edges) and len(arrivals) == 991
