"""Optimal binary labeling of a graph with smoothness costs, solved as a minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable


def solve_min_cut(
    gains: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximize the sum of their ``gains`` minus the cost of the cut edges.

    Each edge is (node, node, cost). A positive gain is the capacity of an edge from the source, and a negative
    gain that of an edge to the sink. At maximum flow, the nodes still reachable from the source in the residual
    graph form the smallest optimal selection.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    while True:
        parents, sinks = _find_augmenting_paths(excess, residual)
        if not sinks:
            return [node in parents for node in range(len(gains))]
        for sink in sinks:
            path, source = [], sink
            while (parent := parents[source]) is not None and residual[parent][source]:
                path.append((parent, source))
                source = parent
            flow = min(
                excess[source], -excess[sink], *(residual[u][v] for u, v in path)
            )
            if flow > 0:
                excess[source] -= flow
                excess[sink] += flow
                for u, v in path:
                    residual[u][v] -= flow
                    residual[v][u] += flow


def _find_augmenting_paths(
    excess: list[int], residual: list[dict[int, int]]
) -> tuple[dict[int, int | None], list[int]]:
    """Run a multi-source BFS from all nodes with positive excess, stopping at nodes with capacity to the sink."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    parents, sinks = dict.fromkeys(queue), []
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in parents:
                parents[neighbor] = node
                (sinks if excess[neighbor] < 0 else queue).append(neighbor)
    return parents, sinks
