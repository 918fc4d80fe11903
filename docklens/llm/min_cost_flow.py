"""Minimum-cost maximum flow for sparse networks with few distinct path costs."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence

# (tail, head, capacity, unit cost). The cost must be non-negative.
Arc = tuple[Hashable, Hashable, int, int]


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc using successive shortest paths, saturating all equal-length paths in one phase."""
    # Input arc i maps to forward residual arc 2i and reverse residual arc 2i + 1.
    heads = [endpoint for tail, head, _, _ in arcs for endpoint in (head, tail)]
    residual = [amount for _, _, capacity, _ in arcs for amount in (capacity, 0)]
    costs = [amount for _, _, _, cost in arcs for amount in (cost, -cost)]
    outgoing_arcs = defaultdict(list)
    for arc in range(len(heads)):
        outgoing_arcs[heads[arc ^ 1]].append(arc)

    def compute_distances() -> dict[Hashable, tuple[int, int]]:
        """Return ``(cost, hops)`` from the source to each reachable node, minimizing cost and then hops."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in outgoing_arcs[node]:
                new_distance = (distances[node][0] + costs[arc], distances[node][1] + 1)
                if residual[arc] and (
                    heads[arc] not in distances or new_distance < distances[heads[arc]]
                ):
                    distances[heads[arc]] = new_distance
                    queue.append(heads[arc])
        return distances

    while sink in (distances := compute_distances()):
        admissible_arcs = {
            node: [
                arc
                for arc in outgoing_arcs[node]
                if residual[arc]
                and distances[heads[arc]] == (cost + costs[arc], hops + 1)
            ]
            for node, (cost, hops) in distances.items()
        }
        path: list[int] = []
        while path or admissible_arcs[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc], residual[arc ^ 1] = (
                        residual[arc] - bottleneck,
                        residual[arc ^ 1] + bottleneck,
                    )
                path = []
            elif not admissible_arcs[node]:
                admissible_arcs[heads[path.pop() ^ 1]].pop()
            elif residual[admissible_arcs[node][-1]]:
                path.append(admissible_arcs[node][-1])
            else:
                admissible_arcs[node].pop()
    return residual[1::2]
