"""Minimum s-t cut of a sparse graph in which every node is connected to the source or the sink."""

from collections import deque
from collections.abc import Iterable


def min_cut_source_mask(
    terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source-side nodes of the minimum cut with the smallest source side.

    Positive terminal capacities are edges from the source; negative ones are edges to the sink.
    `edges` are undirected (node, node, capacity) tuples. Each node's supply is pushed along shortest
    augmenting paths to the nearest demand. Nodes that cannot reach any demand stay on the source
    side and are skipped in later searches, which keeps the runtime near linear on long chains.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    is_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not is_source_side[start]:
            end, parents = _find_augmenting_path(
                start, supply, residual, is_source_side
            )
            if end is None:
                for node in parents:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual sink capacity (or None) and the BFS parent map."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not is_source_side[neighbour]:
                parents[neighbour] = node
                if supply[neighbour] < 0:
                    return neighbour, parents
                queue.append(neighbour)
    return None, parents
