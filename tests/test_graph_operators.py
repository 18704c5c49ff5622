"""Test chain, path and connected component operators against pure-Python references."""

import random
from collections import Counter, defaultdict

import pytest

from starforge.operators.chains import traverse_chains
from starforge.operators.components import connected_components
from starforge.operators.paths import expand_quantities, shortest_paths
from tests.support import assert_rows, frame

EDGES_SCHEMA = "source long, target long"
WEIGHTED_EDGES_SCHEMA = "source string, target string, quantity long"


def random_edges(num_nodes: int, num_edges: int, seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def hop_distances(start, edges) -> dict:
    hops, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in hops:
                hops[target] = hops[node] + 1
                frontier.append(target)
    return hops


@pytest.mark.parametrize("max_in_row", [0, 3, 100])
def test_traversal_stops_at_cycles_terminal_nodes_and_missing_entries(
    spark, max_in_row
):
    entries = [
        *[
            ("long", str(node), 1, str(node + 1) if node < 8 else None)
            for node in range(9)
        ],
        ("long", "4", 2, "0"),
        ("long", "unreached", 1, "3"),
        ("loop", "a", 1, "b"),
        ("loop", "b", 1, "c"),
        ("loop", "c", 1, "b"),
        ("cut", "a", 1, "gone"),
    ]
    starts = [
        ("long", "0", 1, 11),
        ("loop", "a", 5, 3),
        ("cut", "a", 1, 1),
        ("none", "a", 1, 0),
    ]
    visits = traverse_chains(
        frame(spark, "chain string, node string, turn int, next string", entries),
        frame(spark, "chain string, node string, step int, size long", starts),
        "turn",
        max_in_row,
    )
    expected = [
        *[("long", str(node), node + 1, 1) for node in range(9)],
        *[("loop", node, step, 1) for step, node in enumerate("abc", start=5)],
        ("cut", "a", 1, 1),
        ("cut", "gone", 2, None),
        ("none", "a", 1, None),
    ]
    assert_rows(visits.select("chain", "node", "step", "turn"), expected)


def test_shortest_paths_with_cycles_and_long_chain(spark):
    edges = random_edges(25, 35, seed=1) + [
        (node, node + 1) for node in range(100, 133)
    ]
    expected = [
        (source, target, hops)
        for source in {source for source, _ in edges}
        for target, hops in hop_distances(source, edges).items()
        if hops
    ]
    assert_rows(
        shortest_paths(frame(spark, EDGES_SCHEMA, [*edges, (None, 1), (2, None)])),
        expected,
    )


@pytest.mark.parametrize("edges_per_block", [16, 10_000])
def test_connected_components_with_chains_hubs_and_self_loops(spark, edges_per_block):
    edges = [
        *random_edges(80, 50, seed=2),
        *[(node, node + 1) for node in range(100, 170)],
        *[(200, node) for node in range(201, 260)],
        (300, 300),
    ]
    undirected_edges = edges + [(target, source) for source, target in edges]
    expected = {
        frozenset(hop_distances(node, undirected_edges)) for node, _ in undirected_edges
    }

    nodes_by_component = defaultdict(list)
    graph = frame(spark, EDGES_SCHEMA, [*edges, (None, 400)])
    for node, component in connected_components(graph, edges_per_block).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_quantities_multiply_along_paths_and_sum_across_paths(spark):
    rng = random.Random(3)
    edges = [
        (str(min(pair)), str(max(pair)), rng.randint(1, 3))
        for pair in random_edges(14, 30, seed=3)
        + [(node, node + 1) for node in range(13, 22)]
        if pair[0] != pair[1]
    ]

    def expand_node(node: str) -> Counter:
        totals = Counter()
        for _, target, quantity in (edge for edge in edges if edge[0] == node):
            totals[target] += quantity
            totals.update(
                {
                    descendant: quantity * n
                    for descendant, n in expand_node(target).items()
                }
            )
        return totals

    totals, cyclic = expand_quantities(frame(spark, WEIGHTED_EDGES_SCHEMA, edges))
    sources = {source for source, _, _ in edges}
    assert_rows(
        totals,
        [(node, *entry) for node in sources for entry in expand_node(node).items()],
    )
    assert_rows(cyclic, [])


def test_nodes_that_reach_a_cycle_are_reported_and_excluded_from_totals(spark):
    cycle = [(f"ring{n}", f"ring{(n + 1) % 5}", 2**40) for n in range(5)]
    path_to_cycle = [(f"way{n}", f"way{n + 1}", 2**40) for n in range(6)] + [
        ("way6", "ring0", 1)
    ]
    other_edges = [("self", "self", 1), ("ring2", "box", 1), ("box", "brick", 2)]
    totals, cyclic = expand_quantities(
        frame(spark, WEIGHTED_EDGES_SCHEMA, cycle + path_to_cycle + other_edges)
    )
    assert_rows(totals, [("box", "brick", 2)])
    assert_rows(
        cyclic, [["self"], *[[source] for source, _, _ in cycle + path_to_cycle]]
    )


def test_quantity_overflow_in_acyclic_graph_raises(spark):
    edges = frame(
        spark,
        WEIGHTED_EDGES_SCHEMA,
        [("a", "b", 2**40), ("b", "c", 2**40), ("a", "c", 1)],
    )
    with pytest.raises(Exception, match="exceeds 64 bits"):
        expand_quantities(edges).totals.collect()
