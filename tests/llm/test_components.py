"""Test connected components on worst-case graph topologies."""

from collections import defaultdict

from skyledger.llm.components import find_connected_components


def test_handles_long_chain_large_star_and_duplicate_edges_across_tasks(table):
    chain = [(n, n + 1) for n in range(300)]
    star = [(-1, n) for n in range(1000, 3000)]
    edges_df = table(
        "source long, target long",
        [*chain, *star, (-5, -6), (-6, -5), (-5, -6), (-9, -9)],
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(
        find_connected_components(edges_df, rows_per_task=100).collect()
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-6, -5],
        [-1, *range(1000, 3000)],
        list(range(301)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
